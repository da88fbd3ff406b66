"""Listings and rosters: the joins behind the operations pages.

Dimension lookups that must yield one owner per id go through
:mod:`convene.operators.records`, which settles the owner with a partial
aggregate before any join, so no join fans out on a repeated id unless the
listing asks for one row per matching account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import as_date, global_position, is_word, null_safe_bool, role_name
from convene.operators import records as R


def event_participants(entries: DataFrame, contests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roster: every entry of a known contest whose participant has an account."""
    people = R.participant_records(accounts).select("Participant_ID", "UserName", "University")
    return (
        entries.select("RegistrationID", "EventID", "ParticipantID", "RegistrationTimestamp")
        .join(contests.select(F.col("Event_ID").alias("EventID"), "EventName"), "EventID", "inner")
        .join(people, F.col("ParticipantID") == F.col("Participant_ID"), "inner")
        .select("RegistrationID", "EventName", "Participant_ID", "UserName", "University",
                "RegistrationTimestamp")
    )


def _contract_with_company(contracts: DataFrame, accounts: DataFrame, packages: DataFrame) -> DataFrame:
    owner = R.sponsor_owner(accounts).select(F.col("Sponsor_ID").alias("SponsorID"), "CompanyName")
    return (
        contracts.join(owner, "SponsorID", "inner")
        .join(F.broadcast(packages.select("PackageID", "PackageName", "PackageCost")), "PackageID", "inner")
    )


def sponsorship_summary(contracts: DataFrame, accounts: DataFrame, packages: DataFrame,
                        payments: DataFrame) -> DataFrame:
    """Each contract with company, package, cost and status, once per payment or once unpaid."""
    pays = R.distinct_payments(payments).where(F.col("ContractID").isNotNull()).select(
        "ContractID", "Payment_ID", F.col("Amount").alias("PaymentAmount"), "PaymentDate"
    )
    return (
        _contract_with_company(contracts, accounts, packages)
        .join(pays, "ContractID", "left")
        .select("ContractID", "CompanyName", "PackageName", "PackageCost", "ContractStatus",
                "Payment_ID", "PaymentAmount", "PaymentDate")
    )


def has_lodging(lodging: DataFrame) -> DataFrame:
    """RegistrationIDs with at least one lodging request, whatever its status."""
    return lodging.select("RegistrationID").where(F.col("RegistrationID").isNotNull()).distinct() \
        .withColumn("HasAccommodation", F.lit(True))


def registrations_overview(entries: DataFrame, contests: DataFrame, lodging: DataFrame,
                           participant_id: int | None = None) -> DataFrame:
    """Every entry of a known contest (one participant's if given) with contest, team, payment and lodging flag."""
    entries = _only(entries, "ParticipantID", participant_id)
    return (
        entries.join(contests.select(F.col("Event_ID").alias("EventID"), "EventName", "EventDateTime"),
                     "EventID", "inner")
        .join(has_lodging(lodging), "RegistrationID", "left")
        .select("RegistrationID", "EventID", "EventName", "EventDateTime", "ParticipantID", "TeamID",
                "RegistrationTimestamp", "PaymentStatus",
                F.coalesce("HasAccommodation", F.lit(False)).alias("HasAccommodation"))
    )


def request_chain(lodging: DataFrame, entries: DataFrame, contests: DataFrame,
                  accounts: DataFrame) -> DataFrame:
    """Lodging requests resolved to their entry, contest and guest account.

    Requests whose entry, contest or participant account is missing drop out.
    Adds EventName, GuestUserID and GuestName.
    """
    guest = R.participant_owner(accounts).select(
        "Participant_ID", F.col("UserID").alias("GuestUserID"), F.col("UserName").alias("GuestName")
    )
    e = entries.select("RegistrationID", "EventID", F.col("ParticipantID").alias("Participant_ID"))
    return (
        lodging.join(e, "RegistrationID", "inner")
        .join(contests.select(F.col("Event_ID").alias("EventID"), "EventName"), "EventID", "inner")
        .join(guest, "Participant_ID", "inner")
    )


def _room_numbers(rooms: DataFrame) -> DataFrame:
    return rooms.select("RoomID", "RoomNumber")


def accommodation_overview(lodging: DataFrame, entries: DataFrame, contests: DataFrame,
                           accounts: DataFrame, rooms: DataFrame, accommodation_id: int | None = None) -> DataFrame:
    """Lodging requests (one if given) with guest, contest and each allocated room and stay dates."""
    lodging = _only(lodging, "AccommodationID", accommodation_id)
    chain = request_chain(lodging, entries, contests, accounts).select(
        "AccommodationID", "AccommodationStatus", "NumberOfPeople", "Budget", "RegistrationID",
        "EventName", "GuestName", F.explode_outer("stays").alias("_s"),
    )
    return (
        chain.select(
            "AccommodationID", "AccommodationStatus", "NumberOfPeople", "Budget", "RegistrationID",
            "EventName", "GuestName",
            F.col("_s.AllocationID").alias("AllocationID"), F.col("_s.RoomID").alias("RoomID"),
            F.col("_s.CheckInDate").alias("CheckInDate"), F.col("_s.CheckOutDate").alias("CheckOutDate"),
        )
        .join(_room_numbers(rooms), "RoomID", "left")
        .select("AccommodationID", "AccommodationStatus", "NumberOfPeople", "Budget", "RegistrationID",
                "EventName", "GuestName", "AllocationID", "RoomID", "RoomNumber", "CheckInDate",
                "CheckOutDate")
    )


def guest_stays(lodging: DataFrame, entries: DataFrame, contests: DataFrame, accounts: DataFrame,
                rooms: DataFrame, user_id: int | None = None) -> DataFrame:
    """The guest's view of each request: status, contest, first room if allocated, check-in.

    With ``user_id`` only that guest's requests are listed.
    """
    chain = request_chain(lodging, entries, contests, accounts)
    chain = _only(chain, "GuestUserID", user_id).select(
        "AccommodationID", F.col("GuestUserID").alias("UserID"), "AccommodationStatus", "EventName",
        F.array_min(F.filter("stays", lambda s: s["AllocationID"].isNotNull())).alias("_first"),
    )
    allocated = is_word("AccommodationStatus", "Allocated") & F.col("_first").isNotNull()
    return (
        chain.join(_room_numbers(rooms), F.col("_first.RoomID") == F.col("RoomID"), "left")
        .select(
            "AccommodationID", "UserID", "AccommodationStatus", "EventName",
            F.when(null_safe_bool(allocated), F.struct(
                F.col("_first.RoomID").alias("RoomID"), F.col("RoomNumber"),
                F.col("_first.CheckInDate").alias("CheckInDate"),
                F.col("_first.CheckOutDate").alias("CheckOutDate"),
            )).alias("RoomDetails"),
            F.col("_first.checkin.Status").alias("CheckinStatus"),
        )
    )


def _stay_chain(lodging, entries, contests, accounts, rooms) -> DataFrame:
    chain = request_chain(lodging, entries, contests, accounts).select(
        "AccommodationID", "EventName", "GuestName", F.explode("stays").alias("_s")
    ).select("AccommodationID", "EventName", "GuestName", "_s.*")
    return chain.join(_room_numbers(rooms), "RoomID", "inner")


def pending_arrivals(lodging: DataFrame, entries: DataFrame, contests: DataFrame,
                     accounts: DataFrame, rooms: DataFrame, today: str) -> DataFrame:
    """Stays with no check-in record whose check-out date has not passed."""
    return (
        _stay_chain(lodging.select("AccommodationID", "RegistrationID", F.filter(
            "stays", lambda s: s["checkin"].isNull() & (s["CheckOutDate"] >= as_date(today))
        ).alias("stays")), entries, contests, accounts, rooms)
        .select("AllocationID", "AccommodationID", "GuestName", "EventName", "RoomID", "RoomNumber",
                "CheckInDate", "CheckOutDate")
    )


SELF_SERVICE_MARKS = ["Self check-in", "requested by participant"]


def checkin_ledger(lodging: DataFrame, entries: DataFrame, contests: DataFrame, accounts: DataFrame,
                   rooms: DataFrame) -> DataFrame:
    """Every check-in record with guest, contest, room, dates and a self-service flag."""
    notes = F.col("checkin.Notes")
    self_flag = None
    for mark in SELF_SERVICE_MARKS:
        c = notes.contains(mark)
        self_flag = c if self_flag is None else self_flag | c
    return (
        _stay_chain(lodging.select("AccommodationID", "RegistrationID", F.filter(
            "stays", lambda s: s["checkin"].isNotNull()).alias("stays")), entries, contests, accounts, rooms)
        .select(
            F.col("checkin.CheckinID").alias("CheckinID"), "AllocationID", "GuestName", "EventName",
            "RoomNumber", "CheckInDate", "CheckOutDate",
            F.col("checkin.ActualCheckinDate").alias("ActualCheckinDate"),
            F.col("checkin.ActualCheckoutDate").alias("ActualCheckoutDate"),
            F.col("checkin.Status").alias("Status"), F.col("checkin.Notes").alias("Notes"),
            null_safe_bool(self_flag).alias("SelfCheckin"),
        )
    )


def sponsor_directory(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every sponsor company with its contact person; Active when it holds any contract."""
    holders = contracts.select(F.col("SponsorID").alias("Sponsor_ID")).distinct() \
        .withColumn("_has", F.lit(True))
    return R.sponsor_records(accounts).join(holders, "Sponsor_ID", "left").select(
        F.col("Sponsor_ID").alias("SponsorID"), "UserID", "CompanyName",
        F.col("UserName").alias("ContactPerson"), F.col("SponsorEmail").alias("Email"),
        F.col("PhoneNo").alias("Phone"),
        F.when(F.col("_has"), "Active").otherwise("Inactive").alias("Status"),
    )


def contract_ledger(contracts: DataFrame, accounts: DataFrame, packages: DataFrame,
                    user_id: int | None = None) -> DataFrame:
    """Every contract with its company, each owning account and its package (one account's if given)."""
    owners = R.sponsor_records(_only(accounts, "UserID", user_id)).select(F.col("Sponsor_ID").alias("SponsorID"), "UserID",
                                                "CompanyName")
    return (
        contracts.join(owners, "SponsorID", "inner")
        .join(F.broadcast(packages.select("PackageID", "PackageName", "PackageCost")), "PackageID", "inner")
        .select("ContractID", "ContractDate", "ContractStatus", "PaymentStatus", "UserID", "CompanyName",
                "PackageName", "PackageCost")
    )


def sponsor_payments(payments: DataFrame, contracts: DataFrame, accounts: DataFrame,
                     packages: DataFrame) -> DataFrame:
    """Every distinct payment on a contract of a known sponsor and package."""
    c = _contract_with_company(contracts.select("ContractID", "SponsorID", "PackageID"), accounts, packages)
    return (
        R.distinct_payments(payments).where(F.col("ContractID").isNotNull())
        .join(c, "ContractID", "inner")
        .select("Payment_ID", "Amount", "PaymentDate", "PaymentType", "ContractID", "CompanyName",
                "PackageName")
    )


def unassigned_judges(contests: DataFrame, accounts: DataFrame) -> DataFrame:
    """(contest, judge) pairs where the judge is not on the contest's panel.

    The result is close to contests times judges by definition. It is one
    theta join whose condition tests each contest's list of panel judge ids,
    so pairs are produced where they are tested and never shuffled; Spark
    broadcasts the smaller side when it fits.
    """
    judges = R.judge_records(accounts).select("JudgeID", "UserID", F.col("UserName").alias("JudgeName"),
                                              "Expertise")
    seated = contests.select("Event_ID", F.filter(F.transform("panel", lambda p: p["JudgeID"]),
                                                  lambda j: j.isNotNull()).alias("_seated"))
    return seated.join(judges, ~F.array_contains(F.col("_seated"), F.col("JudgeID")), "inner").select(
        "Event_ID", "JudgeID", "UserID", "JudgeName", "Expertise"
    )


def _only(df: DataFrame, col: str, value) -> DataFrame:
    """``df`` restricted to one id when an id is given (the filter reaches the scan)."""
    return df if value is None else df.where(F.col(col) == F.lit(value))


def judge_panel(contests: DataFrame, accounts: DataFrame, event_id: int | None = None) -> DataFrame:
    """Each contest's panel seats with the judge's name, expertise and role (one contest if given)."""
    owner = R.judge_owner(accounts).select("JudgeID", F.col("UserName").alias("JudgeName"), "Expertise")
    return R.panel_seats(_only(contests, "Event_ID", event_id)).join(owner, "JudgeID", "inner").select(
        "Event_ID", "Seat", "JudgeID", "JudgeName", "Expertise", "JudgeRole",
        null_safe_bool(F.col("JudgeRole") == F.lit("Head Judge")).alias("IsHead"),
    )


def round_catalog(contests: DataFrame, event_id: int | None = None) -> DataFrame:
    """All rounds (of one contest if given) with their contest name and declared position."""
    return R.rounds(_only(contests, "Event_ID", event_id)).select("Event_ID", "RoundOrder", "RoundID", "RoundName", "EventName")


def venue_agenda(bookings: DataFrame, contests: DataFrame, venue_id: int | None = None) -> DataFrame:
    """Bookings (of one venue if given) with the round and contest they serve; unknown rounds drop out."""
    r = R.rounds(contests).select("RoundID", "RoundName", "Event_ID", "EventName")
    bookings = _only(bookings, "VenueID", venue_id)
    return bookings.join(r, bookings.Event_RoundID == r.RoundID, "inner").select(
        "ScheduleID", "VenueID", "ScheduleDate", "StartTime", "EndTime", "RoundID", "RoundName",
        "Event_ID", "EventName",
    )


def user_profiles(accounts: DataFrame) -> DataFrame:
    """Every account with its role name and only the subtype details of its current role."""
    rid = F.col("RoleID")
    return accounts.select(
        "UserID", "UserName", "Email", "Phone", "RoleID", role_name("RoleID").alias("RoleName"),
        "RegistrationTimestamp",
        F.when(rid == 3, F.col("participant.University")).alias("University"),
        F.when(rid == 3, F.col("participant.TeamID")).alias("TeamID"),
        F.when(rid == 5, F.col("judge.Expertise")).alias("Expertise"),
        F.when(rid == 4, F.col("sponsor.CompanyName")).alias("CompanyName"),
    )


def participant_directory(accounts: DataFrame) -> DataFrame:
    return R.participant_records(accounts).select("UserID", "Participant_ID", "UserName", "Email")


def judge_directory(accounts: DataFrame) -> DataFrame:
    return R.judge_records(accounts).select("UserID", "JudgeID", "UserName", "Email", "Expertise")


STAFF_ROLES = ["Admin", "Event Organizer"]


def audience_of(role: str) -> str:
    """The listing a role sees: 'staff' for Admin and Event Organizer, else 'public'."""
    return "staff" if role in STAFF_ROLES else "public"


def event_catalog(contests: DataFrame, categories: DataFrame, role: str | None = None,
                  category_id: int | None = None) -> DataFrame:
    """The contest listing for staff (rules and limit shown) and for everyone else.

    With ``role`` only that role's view is returned; with ``category_id`` only
    that category's contests.
    """
    contests = _only(contests, "CategoryID", category_id)
    base = contests.join(F.broadcast(categories.select("CategoryID", "CategoryName")), "CategoryID", "left")
    audience = F.explode(F.array(F.lit("staff"), F.lit("public"))).alias("Audience")
    staff = F.col("Audience") == "staff"
    return base.select("*", audience).select(
        "Event_ID", "Audience", "EventName", "EventDescription", "EventDateTime", "RegistrationFee",
        "CategoryID", "CategoryName",
        F.when(staff, F.col("Rules")).alias("Rules"),
        F.when(staff, F.col("MaxParticipants")).alias("MaxParticipants"),
    ).where(F.lit(role is None) | (F.col("Audience") == F.lit(audience_of(role) if role else "")))


def request_queue(accounts: DataFrame) -> DataFrame:
    """Role and sponsorship requests in review order: pending first, then newest.

    ``QueuePosition`` is the 1-based place within the request's Kind, numbered
    by :func:`convene.functions.global_position` so that no task holds a whole
    kind.
    """
    q = R.requests(accounts).select(
        "Kind", "RequestID", "UserID", "UserName", "Email", "RequestedRole", "PackageID", "CompanyName",
        F.coalesce("Status", F.lit("Pending")).alias("Status"), "RequestTimestamp",
        F.when(null_safe_bool(is_word("Status", "Pending")) | F.col("Status").isNull(), 0)
        .otherwise(1).alias("_pending_last"),
    )
    order = [F.col("_pending_last").asc(), F.col("RequestTimestamp").desc_nulls_last(),
             F.col("RequestID").asc_nulls_last(), F.col("UserID").asc_nulls_last()]
    return global_position(q, order, keys=["Kind"], out="QueuePosition").select(
        "Kind", "RequestID", "UserID", "UserName", "Email", "RequestedRole", "PackageID", "CompanyName",
        "Status", "RequestTimestamp", "QueuePosition",
    )


def record_owners(entries: DataFrame, lodging: DataFrame, contracts: DataFrame,
                  accounts: DataFrame) -> DataFrame:
    """Which account owns each entry, lodging request, stay and contract.

    Used to scope self-service views: a record is visible to the accounts
    listed for it. A broken chain gives no row; several matching accounts give
    one row each.
    """
    people = R.participant_records(accounts).select(F.col("Participant_ID").alias("ParticipantID"),
                                                    "UserID")
    entry_owner = entries.select("RegistrationID", "ParticipantID").join(people, "ParticipantID", "inner") \
        .select("RegistrationID", "UserID").distinct()
    lodge_owner = lodging.select("AccommodationID", "RegistrationID").join(entry_owner, "RegistrationID",
                                                                           "inner")
    stay_owner = (
        lodging.select("AccommodationID", F.explode("stays.AllocationID").alias("AllocationID"))
        .join(lodge_owner.select("AccommodationID", "UserID"), "AccommodationID", "inner")
    )
    sponsors = R.sponsor_records(accounts).select(F.col("Sponsor_ID").alias("SponsorID"), "UserID")
    contract_owner = contracts.select("ContractID", "SponsorID").join(sponsors, "SponsorID", "inner")
    parts = [
        entry_owner.select(F.lit("entry").alias("Kind"), F.col("RegistrationID").alias("RecordID"), "UserID"),
        lodge_owner.select(F.lit("lodging").alias("Kind"), F.col("AccommodationID").alias("RecordID"),
                           "UserID"),
        stay_owner.select(F.lit("stay").alias("Kind"), F.col("AllocationID").alias("RecordID"), "UserID"),
        contract_owner.select(F.lit("contract").alias("Kind"), F.col("ContractID").alias("RecordID"),
                              "UserID"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def event_reminders(entries: DataFrame, contests: DataFrame, accounts: DataFrame) -> DataFrame:
    """The reminder sent the day before each entry's contest, for every day at once.

    The daily job for day ``d`` is this result filtered on ``NotificationDate = d``
    (:func:`reminders_for_day`).
    """
    owner = R.participant_owner(accounts).select(F.col("Participant_ID").alias("ParticipantID"), "UserID")
    when = F.date_format("EventDateTime", "yyyy-MM-dd HH:mm")
    return (
        entries.select("RegistrationID", "EventID", "ParticipantID")
        .join(contests.select(F.col("Event_ID").alias("EventID"), "EventName", "EventDateTime"), "EventID", "inner")
        .join(owner, "ParticipantID", "inner")
        .select(
            "RegistrationID", "UserID",
            F.concat(F.lit('Reminder: Event "'), F.col("EventName"), F.lit('" starts tomorrow at '), when)
            .alias("Message"),
            F.date_sub(F.to_date("EventDateTime"), 1).alias("NotificationDate"),
        )
    )


def reminders_for_day(entries: DataFrame, contests: DataFrame, accounts: DataFrame, day: str) -> DataFrame:
    """Messages the daily job sends on ``day``: entries whose contest is the next day."""
    tomorrow = F.date_add(as_date(day), 1)
    soon = contests.where(F.to_date("EventDateTime") == tomorrow)
    return event_reminders(entries, soon, accounts)


def sponsor_details(contracts: DataFrame, accounts: DataFrame, packages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` contracts with the lowest ids among those of a known sponsor and package.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own ``n`` best, then one merge of ``n`` rows per task).
    """
    return (
        _contract_with_company(contracts, accounts, packages)
        .select("ContractID", "CompanyName", "PackageName", F.col("PackageCost").alias("Amount"),
                "ContractStatus", "PaymentStatus")
        .orderBy("ContractID").limit(n)
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each listing returns. Tests compare the DataFrame plans with it.

_OWNER_CTE = """owner AS (
  SELECT participant.Participant_ID AS Participant_ID, min(UserID) AS UserID
  FROM accounts WHERE participant IS NOT NULL GROUP BY 1),
guest AS (SELECT o.Participant_ID, a.UserID, a.UserName FROM owner o JOIN accounts a ON a.UserID = o.UserID)"""

EVENT_PARTICIPANTS_SQL = """
SELECT e.RegistrationID, c.EventName, a.participant.Participant_ID AS Participant_ID, a.UserName,
       a.participant.University AS University, e.RegistrationTimestamp
FROM entries e
JOIN contests c ON c.Event_ID = e.EventID
JOIN accounts a ON a.participant.Participant_ID = e.ParticipantID
"""

REGISTRATIONS_OVERVIEW_SQL = """
SELECT e.RegistrationID, e.EventID, c.EventName, c.EventDateTime, e.ParticipantID, e.TeamID,
       e.RegistrationTimestamp, e.PaymentStatus,
       EXISTS (SELECT 1 FROM lodging l WHERE l.RegistrationID = e.RegistrationID) AS HasAccommodation
FROM entries e JOIN contests c ON c.Event_ID = e.EventID
"""

PENDING_ARRIVALS_SQL = """
WITH """ + _OWNER_CTE + """,
s AS (SELECT AccommodationID, RegistrationID, UNNEST(stays) AS s FROM lodging)
SELECT s.s.AllocationID AS AllocationID, s.AccommodationID, g.UserName AS GuestName, c.EventName,
       s.s.RoomID AS RoomID, r.RoomNumber, s.s.CheckInDate AS CheckInDate, s.s.CheckOutDate AS CheckOutDate
FROM s
JOIN rooms r ON r.RoomID = s.s.RoomID
JOIN entries e ON e.RegistrationID = s.RegistrationID
JOIN contests c ON c.Event_ID = e.EventID
JOIN guest g ON g.Participant_ID = e.ParticipantID
WHERE s.s.checkin IS NULL AND s.s.CheckOutDate >= DATE '2026-01-15'
"""

CHECKIN_LEDGER_SQL = """
WITH """ + _OWNER_CTE + """,
s AS (SELECT AccommodationID, RegistrationID, UNNEST(stays) AS s FROM lodging)
SELECT s.s.checkin.CheckinID AS CheckinID, s.s.AllocationID AS AllocationID, g.UserName AS GuestName,
       c.EventName, r.RoomNumber, s.s.CheckInDate AS CheckInDate, s.s.CheckOutDate AS CheckOutDate,
       s.s.checkin.ActualCheckinDate AS ActualCheckinDate, s.s.checkin.ActualCheckoutDate AS ActualCheckoutDate,
       s.s.checkin.Status AS Status, s.s.checkin.Notes AS Notes,
       COALESCE(contains(s.s.checkin.Notes, 'Self check-in') OR contains(s.s.checkin.Notes, 'requested by participant'),
                false) AS SelfCheckin
FROM s
JOIN rooms r ON r.RoomID = s.s.RoomID
JOIN entries e ON e.RegistrationID = s.RegistrationID
JOIN contests c ON c.Event_ID = e.EventID
JOIN guest g ON g.Participant_ID = e.ParticipantID
WHERE s.s.checkin IS NOT NULL
"""

SPONSOR_DIRECTORY_SQL = """
SELECT a.sponsor.Sponsor_ID AS SponsorID, a.UserID, a.sponsor.CompanyName AS CompanyName,
       a.UserName AS ContactPerson, a.sponsor.Email AS Email, a.sponsor.PhoneNo AS Phone,
       CASE WHEN EXISTS (SELECT 1 FROM contracts k WHERE k.SponsorID = a.sponsor.Sponsor_ID)
            THEN 'Active' ELSE 'Inactive' END AS Status
FROM accounts a WHERE a.sponsor IS NOT NULL
"""

CONTRACT_LEDGER_SQL = """
SELECT k.ContractID, k.ContractDate, k.ContractStatus, k.PaymentStatus, a.UserID,
       a.sponsor.CompanyName AS CompanyName, p.PackageName, p.PackageCost
FROM contracts k
JOIN accounts a ON a.sponsor.Sponsor_ID = k.SponsorID
JOIN packages p ON p.PackageID = k.PackageID
"""

JUDGE_PANEL_SQL = """
WITH seats AS (SELECT Event_ID, UNNEST(panel) AS p, generate_subscripts(panel, 1) AS Seat FROM contests),
owner AS (SELECT judge.JudgeID AS JudgeID, min(UserID) AS UserID FROM accounts WHERE judge IS NOT NULL GROUP BY 1)
SELECT s.Event_ID, CAST(s.Seat AS INTEGER) AS Seat, s.p.JudgeID AS JudgeID, a.UserName AS JudgeName,
       a.judge.Expertise AS Expertise, s.p.JudgeRole AS JudgeRole,
       COALESCE(s.p.JudgeRole = 'Head Judge', false) AS IsHead
FROM seats s JOIN owner o ON o.JudgeID = s.p.JudgeID JOIN accounts a ON a.UserID = o.UserID
"""

ROUND_CATALOG_SQL = """
SELECT Event_ID, CAST(generate_subscripts(rounds, 1) AS INTEGER) AS RoundOrder,
       UNNEST(rounds).RoundID AS RoundID, UNNEST(rounds).RoundName AS RoundName, EventName
FROM contests
"""

VENUE_AGENDA_SQL = """
WITH r AS (SELECT Event_ID, EventName, UNNEST(rounds) AS r FROM contests)
SELECT b.ScheduleID, b.VenueID, b.ScheduleDate, b.StartTime, b.EndTime, r.r.RoundID AS RoundID,
       r.r.RoundName AS RoundName, r.Event_ID, r.EventName
FROM bookings b JOIN r ON r.r.RoundID = b.Event_RoundID
"""

USER_PROFILES_SQL = """
SELECT UserID, UserName, Email, Phone, RoleID,
       CASE RoleID WHEN 1 THEN 'Admin' WHEN 2 THEN 'Event Organizer' WHEN 3 THEN 'Participant'
                   WHEN 4 THEN 'Sponsor' WHEN 5 THEN 'Judge' END AS RoleName,
       RegistrationTimestamp,
       CASE WHEN RoleID = 3 THEN participant.University END AS University,
       CASE WHEN RoleID = 3 THEN participant.TeamID END AS TeamID,
       CASE WHEN RoleID = 5 THEN judge.Expertise END AS Expertise,
       CASE WHEN RoleID = 4 THEN sponsor.CompanyName END AS CompanyName
FROM accounts
"""

PARTICIPANT_DIRECTORY_SQL = """
SELECT UserID, participant.Participant_ID AS Participant_ID, UserName, Email
FROM accounts WHERE participant IS NOT NULL
"""

JUDGE_DIRECTORY_SQL = """
SELECT UserID, judge.JudgeID AS JudgeID, UserName, Email, judge.Expertise AS Expertise
FROM accounts WHERE judge IS NOT NULL
"""

EVENT_REMINDERS_SQL = """
WITH owner AS (SELECT participant.Participant_ID AS Participant_ID, min(UserID) AS UserID
               FROM accounts WHERE participant IS NOT NULL GROUP BY 1)
SELECT e.RegistrationID, o.UserID,
       'Reminder: Event "' || c.EventName || '" starts tomorrow at ' || strftime(c.EventDateTime, '%Y-%m-%d %H:%M')
         AS Message,
       CAST(CAST(c.EventDateTime AS DATE) - INTERVAL 1 DAY AS DATE) AS NotificationDate
FROM entries e JOIN contests c ON c.Event_ID = e.EventID JOIN owner o ON o.Participant_ID = e.ParticipantID
"""

SPONSOR_DETAILS_SQL = """
WITH owner AS (SELECT sponsor.Sponsor_ID AS Sponsor_ID, min(UserID) AS UserID
               FROM accounts WHERE sponsor IS NOT NULL GROUP BY 1)
SELECT k.ContractID, a.sponsor.CompanyName AS CompanyName, p.PackageName, p.PackageCost AS Amount,
       k.ContractStatus, k.PaymentStatus
FROM contracts k JOIN owner o ON o.Sponsor_ID = k.SponsorID JOIN accounts a ON a.UserID = o.UserID
JOIN packages p ON p.PackageID = k.PackageID
ORDER BY k.ContractID LIMIT 10
"""

ACCOMMODATION_OVERVIEW_SQL = """
WITH """ + _OWNER_CTE + """
SELECT l.AccommodationID, l.AccommodationStatus, l.NumberOfPeople, l.Budget, l.RegistrationID, c.EventName,
       g.UserName AS GuestName, s.AllocationID, s.RoomID, r.RoomNumber, s.CheckInDate, s.CheckOutDate
FROM lodging l
JOIN entries e ON e.RegistrationID = l.RegistrationID
JOIN contests c ON c.Event_ID = e.EventID
JOIN guest g ON g.Participant_ID = e.ParticipantID
LEFT JOIN LATERAL (SELECT UNNEST(CASE WHEN len(l.stays) = 0 THEN [NULL] ELSE l.stays END, recursive := true)) s ON true
LEFT JOIN rooms r ON r.RoomID = s.RoomID
"""

GUEST_STAYS_SQL = """
WITH """ + _OWNER_CTE + """,
firsts AS (SELECT AccommodationID, list_sort(list_filter(stays, lambda x: x.AllocationID IS NOT NULL))[1] AS f FROM lodging)
SELECT l.AccommodationID, g.UserID, l.AccommodationStatus, c.EventName,
       CASE WHEN lower(trim(l.AccommodationStatus)) = 'allocated' AND f.f IS NOT NULL
            THEN {'RoomID': f.f.RoomID, 'RoomNumber': r.RoomNumber, 'CheckInDate': f.f.CheckInDate,
                  'CheckOutDate': f.f.CheckOutDate} END AS RoomDetails,
       f.f.checkin.Status AS CheckinStatus
FROM lodging l
JOIN firsts f ON f.AccommodationID = l.AccommodationID
JOIN entries e ON e.RegistrationID = l.RegistrationID
JOIN contests c ON c.Event_ID = e.EventID
JOIN guest g ON g.Participant_ID = e.ParticipantID
LEFT JOIN rooms r ON r.RoomID = f.f.RoomID
"""

_SPONSOR_OWNER_CTE = """sowner AS (SELECT sponsor.Sponsor_ID AS sid, min(UserID) AS UserID FROM accounts
            WHERE sponsor IS NOT NULL GROUP BY 1),
company AS (SELECT o.sid, a.sponsor.CompanyName AS CompanyName FROM sowner o JOIN accounts a ON a.UserID = o.UserID)"""

SPONSORSHIP_SUMMARY_SQL = """
WITH """ + _SPONSOR_OWNER_CTE + """,
pay AS (SELECT DISTINCT Payment_ID, Amount, PaymentDate, ContractID FROM payments WHERE ContractID IS NOT NULL)
SELECT k.ContractID, co.CompanyName, p.PackageName, p.PackageCost, k.ContractStatus, pay.Payment_ID,
       pay.Amount AS PaymentAmount, pay.PaymentDate
FROM contracts k JOIN company co ON co.sid = k.SponsorID JOIN packages p ON p.PackageID = k.PackageID
LEFT JOIN pay ON pay.ContractID = k.ContractID
"""

SPONSOR_PAYMENTS_SQL = """
WITH """ + _SPONSOR_OWNER_CTE + """,
pay AS (SELECT DISTINCT Payment_ID, Amount, PaymentDate, PaymentType, ContractID FROM payments
        WHERE ContractID IS NOT NULL)
SELECT pay.Payment_ID, pay.Amount, pay.PaymentDate, pay.PaymentType, pay.ContractID, co.CompanyName, p.PackageName
FROM pay JOIN contracts k ON k.ContractID = pay.ContractID JOIN company co ON co.sid = k.SponsorID
JOIN packages p ON p.PackageID = k.PackageID
"""

UNASSIGNED_JUDGES_SQL = """
SELECT c.Event_ID, a.judge.JudgeID AS JudgeID, a.UserID, a.UserName AS JudgeName, a.judge.Expertise AS Expertise
FROM contests c CROSS JOIN accounts a
WHERE a.judge IS NOT NULL
  AND NOT list_contains(list_transform(c.panel, lambda x: x.JudgeID), a.judge.JudgeID)
"""

EVENT_CATALOG_SQL = """
SELECT c.Event_ID, a.Audience, c.EventName, c.EventDescription, c.EventDateTime, c.RegistrationFee, c.CategoryID,
       cat.CategoryName,
       CASE WHEN a.Audience = 'staff' THEN c.Rules END AS Rules,
       CASE WHEN a.Audience = 'staff' THEN c.MaxParticipants END AS MaxParticipants
FROM contests c CROSS JOIN (VALUES ('staff'), ('public')) a(Audience)
LEFT JOIN categories cat ON cat.CategoryID = c.CategoryID
"""

RECORD_OWNERS_SQL = """
WITH p AS (SELECT participant.Participant_ID AS pid, UserID FROM accounts WHERE participant IS NOT NULL),
eo AS (SELECT DISTINCT e.RegistrationID, p.UserID FROM entries e JOIN p ON p.pid = e.ParticipantID),
lo AS (SELECT DISTINCT l.AccommodationID, eo.UserID FROM lodging l JOIN eo ON eo.RegistrationID = l.RegistrationID),
so AS (SELECT DISTINCT s.AllocationID, lo.UserID
       FROM (SELECT AccommodationID, UNNEST(stays).AllocationID AS AllocationID FROM lodging) s
       JOIN lo ON lo.AccommodationID = s.AccommodationID),
ko AS (SELECT DISTINCT k.ContractID, a.UserID FROM contracts k JOIN accounts a ON a.sponsor.Sponsor_ID = k.SponsorID)
SELECT 'entry' AS Kind, RegistrationID AS RecordID, UserID FROM eo
UNION SELECT 'lodging', AccommodationID, UserID FROM lo
UNION SELECT 'stay', AllocationID, UserID FROM so
UNION SELECT 'contract', ContractID, UserID FROM ko
"""

REQUEST_QUEUE_SQL = """
WITH q AS (SELECT a.UserID, a.UserName, a.Email, UNNEST(a.requests) AS q FROM accounts a)
SELECT q.q.Kind AS Kind, q.q.RequestID AS RequestID, UserID, UserName, Email, q.q.RequestedRole AS RequestedRole,
       q.q.PackageID AS PackageID, q.q.CompanyName AS CompanyName, COALESCE(q.q.Status, 'Pending') AS Status,
       q.q.RequestTimestamp AS RequestTimestamp,
       row_number() OVER (PARTITION BY q.q.Kind
                          ORDER BY CASE WHEN q.q.Status IS NULL OR lower(trim(q.q.Status)) = 'pending' THEN 0 ELSE 1 END,
                                   q.q.RequestTimestamp DESC NULLS LAST, q.q.RequestID, UserID) AS QueuePosition
FROM q
"""
