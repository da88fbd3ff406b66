"""Declared schemas and value domains of the event-operations tables.

Every table is read with its declared schema rather than an inferred one, so a
file whose types drift fails at read time instead of producing a silently
different result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
MONEY = DecimalType(10, 2)
TS = TimestampNTZType()


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


REQUEST = _s(
    ("RequestID", ID), ("Kind", StringType()), ("RequestedRole", StringType()),
    ("PackageID", ID), ("CompanyName", StringType()), ("CompanyEmail", StringType()),
    ("CompanyPhone", StringType()), ("Details", StringType()), ("Status", StringType()),
    ("RequestTimestamp", TS),
)
CHECKIN = _s(
    ("CheckinID", ID), ("ActualCheckinDate", TS), ("ActualCheckoutDate", TS),
    ("Status", StringType()), ("Notes", StringType()),
)
STAY = _s(
    ("AllocationID", ID), ("RoomID", ID), ("CheckInDate", DateType()),
    ("CheckOutDate", DateType()), ("AllocationTimestamp", TS), ("checkin", CHECKIN),
)

TABLES: dict[str, StructType] = {
    "categories": _s(("CategoryID", ID), ("CategoryName", StringType())),
    "packages": _s(
        ("PackageID", ID), ("PackageName", StringType()), ("PackageDetails", StringType()),
        ("PackageCost", MONEY),
    ),
    "venues": _s(
        ("Venue_ID", ID), ("VenueName", StringType()), ("Location", StringType()),
        ("Capacity", IntegerType()), ("Status", StringType()),
    ),
    "rooms": _s(
        ("RoomID", ID), ("RoomNumber", StringType()), ("Capacity", IntegerType()),
        ("Price", MONEY), ("AvailabilityStatus", StringType()),
    ),
    "accounts": _s(
        ("UserID", ID), ("UserName", StringType()), ("Phone", StringType()),
        ("Email", StringType()), ("RoleID", ID), ("RegistrationTimestamp", TS),
        ("participant", _s(("Participant_ID", ID), ("University", StringType()), ("TeamID", ID))),
        ("judge", _s(("JudgeID", ID), ("Expertise", StringType()))),
        ("sponsor", _s(
            ("Sponsor_ID", ID), ("CompanyName", StringType()), ("Email", StringType()),
            ("PhoneNo", StringType()),
        )),
        ("requests", ArrayType(REQUEST, True)),
    ),
    "contests": _s(
        ("Event_ID", ID), ("EventName", StringType()), ("EventDescription", StringType()),
        ("Rules", StringType()), ("MaxParticipants", IntegerType()), ("EventDateTime", TS),
        ("RegistrationFee", MONEY), ("CategoryID", ID), ("CreatedTimestamp", TS),
        ("rounds", ArrayType(_s(("RoundID", ID), ("RoundName", StringType())), True)),
        ("panel", ArrayType(_s(("JudgeID", ID), ("JudgeRole", StringType())), True)),
    ),
    "entries": _s(
        ("RegistrationID", ID), ("EventID", ID), ("TeamID", ID), ("ParticipantID", ID),
        ("RegistrationTimestamp", TS), ("PaymentStatus", StringType()),
    ),
    "payments": _s(
        ("Payment_ID", ID), ("Amount", MONEY), ("PaymentDate", TS), ("PaymentType", StringType()),
        ("RegistrationID", ID), ("ContractID", ID),
    ),
    "contracts": _s(
        ("ContractID", ID), ("ContractDate", DateType()), ("ContractStatus", StringType()),
        ("PaymentStatus", StringType()), ("SponsorID", ID), ("PackageID", ID),
    ),
    "bookings": _s(
        ("ScheduleID", ID), ("ScheduleDate", DateType()), ("StartTime", IntegerType()),
        ("EndTime", IntegerType()), ("VenueID", ID), ("Event_RoundID", ID),
    ),
    "scores": _s(
        ("EvaluationID", ID), ("JudgeID", ID), ("ParticipantID", ID), ("RoundID", ID),
        ("TechnicalScore", IntegerType()), ("PresentationScore", IntegerType()),
        ("InnovationScore", IntegerType()), ("Score", DoubleType()), ("Comments", StringType()),
        ("EvaluationDate", TS),
    ),
    "lodging": _s(
        ("AccommodationID", ID), ("AccommodationStatus", StringType()),
        ("NumberOfPeople", IntegerType()), ("Budget", MONEY), ("RegistrationID", ID),
        ("stays", ArrayType(STAY, True)),
    ),
}

TABLE_NAMES = tuple(TABLES)

# Feeds and side tables that some jobs read beside the stored tables.
FEEDS: dict[str, StructType] = {
    "teams": _s(("TeamID", ID), ("TeamName", StringType())),
    "party_requests": _s(
        ("RequestID", ID), ("EventID", ID), ("UserID", ID), ("RegistrationType", StringType()),
        ("TeamName", StringType()), ("Members", ArrayType(StringType(), True)), ("Amount", MONEY),
        ("PaymentMethod", StringType()),
    ),
    "desk_actions": _s(
        ("ActionID", ID), ("AllocationID", ID), ("ActionTime", TS), ("Action", StringType()), ("UserID", ID),
        ("Notes", StringType()),
    ),
    "site_links": _s(("LinkID", ID), ("SiteID", ID), ("RoomID", ID), ("AccommodationID", ID)),
}
SCHEMAS = {**TABLES, **FEEDS}

# Primary key of each table: its first column.
PRIMARY_KEY = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Role ids and names, in the declared order of the role table.
ROLE_NAMES = ["Admin", "Event Organizer", "Participant", "Sponsor", "Judge"]
ROLE_ID = {name: i + 1 for i, name in enumerate(ROLE_NAMES)}

# Declared round names, in round order.
ROUND_NAMES = ["Prelims", "Semi-Finals", "Finals"]

# Panel roles a judge may hold on a contest.
JUDGE_ROLES = ["Head Judge", "Assistant Judge", "Panel Member"]

# Value domains of the enumerated columns, as (table, column path) -> allowed values.
DOMAINS: dict[tuple[str, str], list[str]] = {
    ("categories", "CategoryName"): ["Tech Events", "Business Competitions", "Gaming Tournaments", "General Events"],
    ("packages", "PackageName"): ["Title Sponsor", "Gold Sponsor", "Silver Sponsor", "Media Partner"],
    ("venues", "Status"): ["Available", "Booked", "Under Maintenance"],
    ("rooms", "AvailabilityStatus"): ["Available", "Occupied"],
    ("accounts", "requests.Kind"): ["role", "sponsorship"],
    ("accounts", "requests.RequestedRole"): ["Event Organizer", "Judge", "Sponsor"],
    ("accounts", "requests.Status"): ["Pending", "Approved", "Rejected"],
    ("contests", "rounds.RoundName"): ROUND_NAMES,
    ("contests", "panel.JudgeRole"): JUDGE_ROLES,
    ("entries", "PaymentStatus"): ["Paid", "Pending"],
    ("payments", "PaymentType"): ["Online", "Manual"],
    ("contracts", "ContractStatus"): ["Signed", "Pending", "Expired"],
    ("contracts", "PaymentStatus"): ["Paid", "Pending", "Overdue"],
    ("lodging", "AccommodationStatus"): ["Requested", "Allocated", "Cancelled"],
    ("lodging", "stays.checkin.Status"): ["Reserved", "Checked In", "Checked Out"],
}

# Maximum text lengths by column name, wherever the column occurs.
MAX_LENGTH = {
    "VenueName": 100, "TeamName": 100, "UserName": 100, "Email": 100,
    "EventName": 150, "CompanyName": 150,
    "Phone": 20, "PhoneNo": 20,
}

# Columns that must be above zero, and columns that must not be negative.
POSITIVE = ["Capacity", "MaxParticipants", "NumberOfPeople", "Amount"]
NON_NEGATIVE = ["Price", "PackageCost", "RegistrationFee"]
SCORE_PARTS = ["TechnicalScore", "PresentationScore", "InnovationScore"]

# A room number is one of A, B, C, a dash and three digits, with nothing after.
ROOM_NUMBER_PATTERN = r"^[ABC]-[0-9]{3}\z"

__all__ = [
    "TABLES", "TABLE_NAMES", "FEEDS", "SCHEMAS", "PRIMARY_KEY", "ROLE_NAMES", "ROLE_ID", "ROUND_NAMES",
    "JUDGE_ROLES", "DOMAINS", "MAX_LENGTH", "POSITIVE", "NON_NEGATIVE", "SCORE_PARTS",
    "ROOM_NUMBER_PATTERN",
]
