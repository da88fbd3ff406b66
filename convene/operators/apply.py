"""New table versions derived from the decisions of the rule jobs.

A rule job decides once (its decision frame); every table it changes is
derived here from that decision, so all outputs agree. Nested lists are
updated element by element with ``transform``, which needs no regrouping,
or, where a decision must be looked up, by joining the decision to the
flattened elements and rebuilding each row's list in its original order
(one row's list is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import as_date, as_timestamp, is_word, null_safe_bool
from convene.functions.ranking import global_position
from convene.operators import records as R
from convene.schema import ROLE_ID, TABLES


def _replace(df: DataFrame, **cols) -> DataFrame:
    """``df`` with the named columns replaced by expressions, column order kept."""
    return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in df.columns])


def admitted_rows(table: DataFrame, decisions: DataFrame, key: str, keep: str) -> DataFrame:
    """Rows of ``table`` whose decision is ``keep``."""
    ok = decisions.where(F.col("Decision") == keep).select(key).distinct()
    return table.join(ok, key, "left_semi")


def rejected_rows(decisions: DataFrame, keep: str) -> DataFrame:
    """Decisions other than ``keep``: the refused requests with their reason."""
    return decisions.where(F.col("Decision") != keep)


def panel_table(seat_decisions: DataFrame) -> DataFrame:
    """The panel table: assigned seats only."""
    return seat_decisions.where(F.col("Decision") == "assigned").select("Event_ID", "Seat", "JudgeID", "JudgeRole")


def bookings_after_cancel(bookings: DataFrame, cancelled: DataFrame) -> DataFrame:
    return bookings.join(cancelled.select("ScheduleID"), "ScheduleID", "left_anti")


def venues_with_status(venues: DataFrame, status: DataFrame) -> DataFrame:
    """Venues with ``Status`` taken from (Venue_ID, NewStatus) where given."""
    s = status.select(F.col("Venue_ID").alias("_v"), "NewStatus")
    return _replace(venues.join(s, F.col("Venue_ID") == F.col("_v"), "left"),
                    Status=F.coalesce(F.col("NewStatus"), F.col("Status"))).select(*venues.columns)


def venues_freed(venues: DataFrame, cancel_decisions: DataFrame) -> DataFrame:
    freed = cancel_decisions.where(F.col("VenueFreed")).select(F.col("VenueID").alias("Venue_ID")).distinct() \
        .withColumn("NewStatus", F.lit("Available"))
    return venues_with_status(venues, freed)


def merge_venues(venues: DataFrame, bookings: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(venues without merged rows, bookings with VenueID remapped to the survivor)."""
    m = moves.select(F.col("OldVenueID").alias("_old"), "NewVenueID")
    kept = venues.join(m, F.col("Venue_ID") == F.col("_old"), "left_anti")
    moved = _replace(bookings.join(m, F.col("VenueID") == F.col("_old"), "left"),
                     VenueID=F.coalesce(F.col("NewVenueID"), F.col("VenueID"))).select(*bookings.columns)
    return kept, moved


def lodging_kept(lodging: DataFrame, dedupe_decisions: DataFrame) -> DataFrame:
    return admitted_rows(lodging, dedupe_decisions, "AccommodationID", "kept")


def contracts_settled(contracts: DataFrame, settled: DataFrame) -> DataFrame:
    s = settled.select(F.col("ContractID").alias("_c"), "NewPaymentStatus", "NewContractStatus")
    j = contracts.join(s, F.col("ContractID") == F.col("_c"), "left")
    return _replace(j, PaymentStatus=F.coalesce("NewPaymentStatus", "PaymentStatus"),
                    ContractStatus=F.coalesce("NewContractStatus", "ContractStatus")).select(*contracts.columns)


def payments_appended(payments: DataFrame, settled: DataFrame) -> DataFrame:
    new = settled.select("Payment_ID", "Amount", "PaymentDate", "PaymentType",
                         F.lit(None).cast("long").alias("RegistrationID"), "ContractID")
    return payments.unionByName(new)


def _top(df_ids: DataFrame, col: str):
    """The highest stored id as a scalar subquery (0 for an empty table)."""
    return df_ids.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def lodging_checked_in(lodging: DataFrame, as_of: str) -> DataFrame:
    """Lodging with every due stay checked in: a new record, or Reserved moved to Checked In.

    New CheckinIDs are ``highest stored CheckinID + AllocationID``, unique for
    unique allocation ids and the same on a rerun.
    """
    today = as_date(as_of)
    top = _top(R.stays(lodging).select(F.col("checkin.CheckinID").alias("CheckinID")), "CheckinID")
    allocated = null_safe_bool(is_word("AccommodationStatus", "Allocated"))

    def update(s):
        rec = s["checkin"]
        due = null_safe_bool(s["CheckInDate"] <= today) & (
            rec.isNull() | rec["Status"].isNull() | null_safe_bool(is_word(rec["Status"], "Reserved")))
        created = F.struct(
            (F.col("_top") + s["AllocationID"]).alias("CheckinID"), as_timestamp(as_of).alias("ActualCheckinDate"),
            F.lit(None).cast("timestamp_ntz").alias("ActualCheckoutDate"), F.lit("Checked In").alias("Status"),
            F.lit(None).cast("string").alias("Notes"),
        )
        moved = rec.withField("Status", F.lit("Checked In"))
        return F.when(allocated & due, s.withField("checkin", F.when(rec.isNull(), created).otherwise(moved))) \
            .otherwise(s)

    out = lodging.withColumn("_top", top)
    return _replace(out, stays=F.transform("stays", update)).select(*lodging.columns)


def lodging_checked_out(lodging: DataFrame, as_of: str) -> DataFrame:
    """Lodging with every due checked-in stay moved to Checked Out at ``as_of``."""
    today = as_date(as_of)

    def update(s):
        rec = s["checkin"]
        due = null_safe_bool(is_word(rec["Status"], "Checked In")) & null_safe_bool(s["CheckOutDate"] <= today)
        return F.when(due, s.withField("checkin", rec.withField("Status", F.lit("Checked Out"))
                                       .withField("ActualCheckoutDate", as_timestamp(as_of)))).otherwise(s)

    return _replace(lodging, stays=F.transform("stays", update))


def rooms_with_status(rooms: DataFrame, room_ids: DataFrame, status: str) -> DataFrame:
    ids = room_ids.select(F.col("RoomID").alias("_r")).where(F.col("_r").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    j = rooms.join(ids, F.col("RoomID") == F.col("_r"), "left")
    return _replace(j, AvailabilityStatus=F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("AvailabilityStatus"))) \
        .select(*rooms.columns)


def lodging_allocated(lodging: DataFrame, allocations: DataFrame) -> DataFrame:
    """Lodging with allocated requests set to Allocated and one new stay per allocated room.

    New AllocationIDs follow the highest stored one, in order of request and room.
    """
    got = global_position(allocations.where(F.col("Decision") == "allocated"), [F.col("AccommodationID"), F.col("RoomID")],
                          out="_n")
    top = _top(R.stays(lodging).select("AllocationID"), "AllocationID")
    new = got.groupBy("AccommodationID").agg(
        F.array_sort(F.collect_list(F.struct("_n", "RoomID"))).alias("_rooms"))
    new_stays = new.withColumn("_top", top).select("AccommodationID", F.transform("_rooms", lambda r: F.struct(
        (F.col("_top") + r["_n"]).alias("AllocationID"),
        r["RoomID"].alias("RoomID"), F.lit(None).cast("date").alias("CheckInDate"),
        F.lit(None).cast("date").alias("CheckOutDate"), F.lit(None).cast("timestamp_ntz").alias("AllocationTimestamp"),
        F.lit(None).cast(TABLES["lodging"]["stays"].dataType.elementType["checkin"].dataType).alias("checkin"),
    )).alias("_new"))
    j = lodging.join(new_stays.withColumnRenamed("AccommodationID", "_a"), F.col("AccommodationID") == F.col("_a"),
                     "left")
    return _replace(
        j,
        AccommodationStatus=F.when(F.col("_new").isNotNull(), F.lit("Allocated")).otherwise(F.col("AccommodationStatus")),
        stays=F.when(F.col("_new").isNotNull(), F.concat(F.col("stays"), F.col("_new"))).otherwise(F.col("stays")),
    ).select(*lodging.columns)


def accounts_with_roles(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accounts after role approvals: new role, placeholder subtype records, request statuses.

    The last approved request of an account (in request order) sets its role.
    New JudgeIDs and Sponsor_IDs are ``highest stored id + UserID``.
    """
    ok = decisions.where(F.col("Decision") == "approved")
    reqs = R.requests(accounts).select("UserID", "RequestID", "RequestTimestamp")
    ranked = ok.join(reqs, ["UserID", "RequestID"], "inner")
    per_user = ranked.groupBy("UserID").agg(
        F.max(F.struct(F.col("RequestTimestamp").isNull().alias("a"), F.col("RequestTimestamp").alias("b"),
                       F.col("RequestID").alias("c"), F.col("NewRoleID").alias("role"))).alias("_last"),
        F.collect_set("RequestID").alias("_approved"),
        F.max((F.col("NewRoleID") == ROLE_ID["Judge"]).cast("int")).alias("_judge"),
        F.max((F.col("NewRoleID") == ROLE_ID["Sponsor"]).cast("int")).alias("_sponsor"),
    ).withColumnRenamed("UserID", "_u")
    top_judge = _top(accounts.select(F.col("judge.JudgeID").alias("JudgeID")), "JudgeID")
    top_sponsor = _top(accounts.select(F.col("sponsor.Sponsor_ID").alias("Sponsor_ID")), "Sponsor_ID")
    j = accounts.join(per_user, F.col("UserID") == F.col("_u"), "left")
    judge = F.when(F.col("judge").isNull() & (F.col("_judge") == 1), F.struct(
        (top_judge + F.col("UserID")).alias("JudgeID"), F.lit("Not specified").alias("Expertise"))) \
        .otherwise(F.col("judge"))
    sponsor = F.when(F.col("sponsor").isNull() & (F.col("_sponsor") == 1), F.struct(
        (top_sponsor + F.col("UserID")).alias("Sponsor_ID"), F.lit("Not specified").alias("CompanyName"),
        F.lit(None).cast("string").alias("Email"), F.lit(None).cast("string").alias("PhoneNo"))) \
        .otherwise(F.col("sponsor"))
    approved = F.coalesce(F.col("_approved"), F.array().cast("array<bigint>"))
    requests = F.transform("requests", lambda q: F.when(F.array_contains(approved, q["RequestID"]),
                                                        q.withField("Status", F.lit("Approved"))).otherwise(q))
    return _replace(j, RoleID=F.coalesce(F.col("_last.role"), F.col("RoleID")), judge=judge, sponsor=sponsor,
                    requests=requests).select(*accounts.columns)


def accounts_onboarded(accounts: DataFrame, onboarded: DataFrame) -> DataFrame:
    """Accounts after sponsor onboarding: role Sponsor and the company record created or overwritten.

    The last onboarded request of an account (in request order) wins.
    """
    reqs = R.requests(accounts).select("UserID", "RequestID", "RequestTimestamp", "CompanyEmail", "CompanyPhone")
    ok = onboarded.where(F.col("Decision") == "onboarded").join(reqs, ["UserID", "RequestID"], "inner")
    last = ok.groupBy("UserID").agg(F.max(F.struct(
        F.col("RequestTimestamp").isNull().alias("a"), F.col("RequestTimestamp").alias("b"),
        F.col("RequestID").alias("c"), "CompanyName", "CompanyEmail", "CompanyPhone")).alias("_w")) \
        .withColumnRenamed("UserID", "_u")
    top_sponsor = _top(accounts.select(F.col("sponsor.Sponsor_ID").alias("Sponsor_ID")), "Sponsor_ID")
    j = accounts.join(last, F.col("UserID") == F.col("_u"), "left")
    hit = F.col("_w").isNotNull()
    sponsor = F.when(hit, F.struct(
        F.coalesce(F.col("sponsor.Sponsor_ID"), top_sponsor + F.col("UserID")).alias("Sponsor_ID"),
        F.col("_w.CompanyName").alias("CompanyName"), F.col("_w.CompanyEmail").alias("Email"),
        F.col("_w.CompanyPhone").alias("PhoneNo"))).otherwise(F.col("sponsor"))
    return _replace(j, RoleID=F.when(hit, F.lit(ROLE_ID["Sponsor"]).cast("long")).otherwise(F.col("RoleID")),
                    sponsor=sponsor).select(*accounts.columns)


def contracts_opened(contracts: DataFrame, accounts: DataFrame, onboarded: DataFrame) -> DataFrame:
    """Contracts with one Pending contract appended per onboarded request."""
    ok = onboarded.where(F.col("Decision") == "onboarded")
    owner = accounts.select("UserID", F.col("sponsor.Sponsor_ID").alias("_sid"))
    top_sponsor = _top(accounts.select(F.col("sponsor.Sponsor_ID").alias("Sponsor_ID")), "Sponsor_ID")
    new = ok.join(owner, "UserID", "left").select(
        "ContractID", "ContractDate", "ContractStatus", "PaymentStatus",
        F.coalesce(F.col("_sid"), top_sponsor + F.col("UserID")).alias("SponsorID"), "PackageID")
    return contracts.unionByName(new)


def rounds_table(contests: DataFrame) -> DataFrame:
    """The stored rounds as a flat table (RoundID, RoundName, EventID)."""
    return R.rounds(contests).select("RoundID", "RoundName", F.col("Event_ID").alias("EventID"))


def rounds_appended(contests: DataFrame, generated: DataFrame) -> DataFrame:
    return rounds_table(contests).unionByName(
        generated.select("RoundID", "RoundName", F.col("Event_ID").alias("EventID")))
