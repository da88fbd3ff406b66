"""Check-ins and check-outs of chosen stays, by desk staff or by the guests themselves.

A stay only moves forward: open (no record, or Reserved), Checked In, Checked
Out. So at most two actions of a stay can move it, the first fitting check-in
and the first check-out after it. Both are found with ``min``, and no stay's
actions are collected.

Decisions, the first that applies: ``unknown_stay``; ``unknown_action``;
``not_owner`` (a guest who doesn't hold the stay's entry); ``not_allocated`` (a
guest checking in to a request that isn't allocated; staff may); ``moved``; ``not_allowed`` (the
move doesn't fit the stay's status). Refused actions change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import folded, is_word, null_safe_bool
from convene.operators import records as R

DECISION_COLUMNS = ["ActionID", "AllocationID", "ActionTime", "Action", "UserID", "Notes", "OldStatus", "NewStatus", "Decision"]
SELF_CHECK_IN = "Self check-in by participant"


def _known_stays(lodging: DataFrame) -> DataFrame:
    """One row per AllocationID: its request's entry, whether that is allocated, and the stored status."""
    first = F.min(F.struct("AccommodationID", "RegistrationID", "AccommodationStatus", F.col("checkin.Status").alias("Status")))
    return R.stays(lodging).where(F.col("AllocationID").isNotNull()).groupBy("AllocationID").agg(first.alias("_s")).select(
        "AllocationID", F.col("_s.RegistrationID").alias("_entry"), F.lit(True).alias("_known"),
        null_safe_bool(is_word("_s.AccommodationStatus", "Allocated")).alias("_allocated"),
        F.col("_s.Status").alias("_stored"))


def decide_actions(actions: DataFrame, lodging: DataFrame, entries: DataFrame, accounts: DataFrame,
                   moved: DataFrame | None = None) -> DataFrame:
    """Decide desk actions in ActionID order; copies of an action count once.

    ``moved`` (AllocationID, Status) holds statuses reached since ``lodging`` was stored.
    """
    guests = R.participant_records(accounts).groupBy("UserID").agg(F.min("Participant_ID").alias("_guest"))
    holders = entries.groupBy(F.col("RegistrationID").alias("_entry")).agg(F.min("ParticipantID").alias("_holder"))
    a = actions.dropDuplicates(["ActionID"]).join(_known_stays(lodging), "AllocationID", "left")
    if moved is not None:
        a = a.join(moved.select("AllocationID", F.col("Status").alias("_since")), "AllocationID", "left") \
            .withColumn("_stored", F.coalesce("_since", "_stored"))
    a = a.join(holders, "_entry", "left").join(guests, "UserID", "left")
    arriving = null_safe_bool(folded("Action") == "check in")
    leaving = null_safe_bool(folded("Action") == "check out")
    a = a.withColumn("_bad", F.when(F.col("_known").isNull(), "unknown_stay")
                     .when(~(arriving | leaving), "unknown_action")
                     .when(F.col("UserID").isNotNull() & ~null_safe_bool(F.col("_guest") == F.col("_holder")), "not_owner")
                     .when(F.col("UserID").isNotNull() & arriving & ~F.col("_allocated"), "not_allocated"))
    inside, left = null_safe_bool(is_word("_stored", "Checked In")), null_safe_bool(is_word("_stored", "Checked Out"))
    fits = F.col("_bad").isNull()
    came = a.groupBy("AllocationID").agg(F.min(F.when(fits & arriving & ~inside & ~left, F.col("ActionID"))).alias("_in"))
    a = a.join(came, "AllocationID", "left")
    # Someone already inside may leave at once; nobody leaves twice.
    may_leave = fits & leaving & ~left & (inside | null_safe_bool(F.col("ActionID") > F.col("_in")))
    went = a.groupBy("AllocationID").agg(F.min(F.when(may_leave, F.col("ActionID"))).alias("_out"))
    a = a.join(went, "AllocationID", "left")
    at = F.col("ActionID")
    old = F.when(at > F.col("_out"), "Checked Out").when(at > F.col("_in"), "Checked In").otherwise(F.col("_stored"))
    new = F.when(at == F.col("_in"), "Checked In").when(at == F.col("_out"), "Checked Out")
    return a.withColumn("OldStatus", old).withColumn("_new", new).select(
        *DECISION_COLUMNS[:7], F.coalesce("_new", "OldStatus").alias("NewStatus"),
        F.coalesce("_bad", F.when(F.col("_new").isNotNull(), "moved"), F.lit("not_allowed")).alias("Decision"))


def checkin_records(decisions: DataFrame, lodging: DataFrame) -> DataFrame:
    """The check-in record of every moved stay after all its moves, notes included."""
    act = F.struct(F.lit(True).alias("done"), "ActionTime", "UserID", "Notes")
    d = decisions.where(F.col("Decision") == "moved").withColumn("Notes", F.when(F.col("Notes") != "", F.col("Notes")))
    moves = d.groupBy("AllocationID").agg(
        F.min(F.when(F.col("NewStatus") == "Checked In", act)).alias("_in"),
        F.min(F.when(F.col("NewStatus") == "Checked Out", act)).alias("_out"))
    stored = R.stays(lodging).groupBy("AllocationID").agg(F.min(F.struct(
        "AccommodationID", F.col("checkin").isNotNull().alias("had"), F.col("checkin.ActualCheckinDate").alias("came"),
        F.col("checkin.ActualCheckoutDate").alias("went"), F.col("checkin.Notes").alias("notes"))).alias("_r"))
    came, went = F.col("_in.done").isNotNull(), F.col("_out.done").isNotNull()
    after_in = F.when(came & F.col("_in.UserID").isNull(), F.col("_in.Notes")) \
        .when(came & ~F.col("_r.had"), F.coalesce("_in.Notes", F.lit(SELF_CHECK_IN))).otherwise(F.col("_r.notes"))
    remark = F.coalesce(F.concat(F.lit("\nCheckout Notes: "), F.col("_out.Notes")), F.lit("\nChecked out"))
    return moves.join(stored, "AllocationID").withColumn("_notes", after_in).select(
        "AllocationID", F.when(went, "Checked Out").otherwise("Checked In").alias("Status"),
        F.coalesce("_in.ActionTime", "_r.came").alias("ActualCheckinDate"),
        F.coalesce("_out.ActionTime", "_r.went").alias("ActualCheckoutDate"),
        F.when(went & F.col("_out.UserID").isNull(), F.concat(F.coalesce("_notes", F.lit("")), remark))
        .otherwise(F.col("_notes")).alias("Notes"))


def lodging_with_records(lodging: DataFrame, records: DataFrame) -> DataFrame:
    """Lodging with the given check-in records; new ones get ``highest stored CheckinID + AllocationID``."""
    top = R.stays(lodging).agg(F.coalesce(F.max("checkin.CheckinID"), F.lit(0)).cast("long")).scalar()
    new = R.stays(lodging).select("AccommodationID", "AllocationID").distinct().join(records, "AllocationID") \
        .groupBy(F.col("AccommodationID").alias("_a")).agg(F.map_from_entries(F.collect_list(F.struct(
            "AllocationID", F.struct("ActualCheckinDate", "ActualCheckoutDate", "Status", "Notes")))).alias("_new"))

    def update(s):
        to = F.try_element_at(F.col("_new"), s["AllocationID"])
        record = F.struct(F.coalesce(s["checkin"]["CheckinID"], F.col("_top") + s["AllocationID"]).alias("CheckinID"),
                          to["ActualCheckinDate"].alias("ActualCheckinDate"), to["ActualCheckoutDate"].alias("ActualCheckoutDate"),
                          to["Status"].alias("Status"), to["Notes"].alias("Notes"))
        return F.when(to.isNotNull(), s.withField("checkin", record)).otherwise(s)

    joined = lodging.withColumn("_top", top).join(new, F.col("AccommodationID") == F.col("_a"), "left")
    return joined.select(*[F.transform("stays", update).alias(c) if c == "stays" else F.col(c) for c in lodging.columns])


def freed_rooms(lodging: DataFrame, records: DataFrame) -> DataFrame:
    """Rooms that a check-out leaves without any checked-in guest; ``lodging`` holds the new records."""
    s = R.stays(lodging).where(F.col("RoomID").isNotNull())
    busy = s.where(null_safe_bool(is_word("checkin.Status", "Checked In"))).select("RoomID")
    gone = records.where(F.col("Status") == "Checked Out").select("AllocationID")
    return s.join(gone, "AllocationID", "left_semi").select("RoomID").distinct().join(busy, "RoomID", "left_anti")
