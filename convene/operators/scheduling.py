"""Venue scheduling: clashes, free slots, admission of bookings and venue status.

Clash detection is an interval self-join. Its equi-keys are (VenueID,
ScheduleDate), so it is quadratic only inside one venue-day, whose size is
bounded by the hours of a day, and the shuffle is spread over all
venue-days. The theta condition runs as a residual filter of the
sort-merge (or broadcast-hash) join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convene.functions import as_date, clock_label, hours_between, is_word, overlaps, running_total, strip
from convene.operators import records as R

FIRST_SLOT_HOUR = 8
LAST_SLOT_HOUR = 21
SLOT_SECONDS = 3600


#: Bookings are compared only with those that share a stretch of so many seconds.
STRETCH = 3600


def _pairs(bookings: DataFrame, mode: str, ordered: bool) -> DataFrame:
    """Pairs of bookings in one venue and day that overlap under ``mode``.

    Overlapping bookings share a stretch of the day, so they meet in a join on
    it; a pair that shares several counts in the first.
    """
    def side(n: int) -> DataFrame:
        first = F.floor(F.least("StartTime", "EndTime") / STRETCH)
        last = F.floor(F.greatest("StartTime", "EndTime") / STRETCH)
        return bookings.select(
            "VenueID", "ScheduleDate", F.col("ScheduleID").alias(f"id{n}"), F.col("StartTime").alias(f"s{n}"),
            F.col("EndTime").alias(f"e{n}"), F.col("Event_RoundID").alias(f"r{n}"), first.alias(f"_first{n}"),
            F.explode(F.sequence(first, last)).alias("_stretch"))

    order = (F.col("id1") < F.col("id2")) if ordered else (F.col("id1") != F.col("id2"))
    cond = overlaps(F.col("s1"), F.col("e1"), F.col("s2"), F.col("e2"), mode)
    return side(1).join(side(2), ["VenueID", "ScheduleDate", "_stretch"], "inner") \
        .where(order & cond & (F.col("_stretch") == F.greatest("_first1", "_first2"))).drop("_stretch", "_first1", "_first2")


def schedule_conflicts(bookings: DataFrame, contests: DataFrame, mode: str = "endpoint") -> DataFrame:
    """Booking pairs (lower id first) in one venue and day that overlap under ``mode``.

    The default ``endpoint`` test is the stored view's: the lower-id booking's
    start or end lies within the other, so a lower-id booking that strictly
    contains the other is not reported, while back-to-back bookings are.
    """
    owner = R.round_owner(contests)
    e1 = owner.select(F.col("RoundID").alias("r1"), F.col("EventName").alias("Event1"))
    e2 = owner.select(F.col("RoundID").alias("r2"), F.col("EventName").alias("Event2"))
    return (
        _pairs(bookings, mode, ordered=True)
        .join(e1, "r1", "inner").join(e2, "r2", "inner")
        .select(F.col("id1").alias("ScheduleID"), F.col("id2").alias("OtherScheduleID"), "ScheduleDate",
                F.col("s1").alias("StartTime"), F.col("e1").alias("EndTime"), "Event1", "Event2")
    )


_OFFSET = 1 << 31
_TIE_SPLIT = 1024


def _count_before(events: DataFrame, queries: DataFrame, keys: list[str], out: str) -> DataFrame:
    """For each query row, the number of event rows of its key ordered before it.

    Both frames carry ``_o`` (an order value; events and queries at the same
    value are ordered by it) and ``_salt``. Ties are split over ``_TIE_SPLIT``
    sub-ranges by the salt, so even a key holding a large share of all rows is
    counted by many tasks (:func:`convene.functions.running_total`).
    """
    order = (F.col("_o") * _TIE_SPLIT + F.col("_salt")).alias("_order")
    ev = events.select(*keys, order, F.lit(1).alias("_n"), F.lit(None).cast("long").alias("_qid"))
    qs = queries.select(*keys, order, F.lit(0).alias("_n"), F.col("_qid"))
    summed = running_total(ev.unionByName(qs), keys, "_order", "_n", out="_upto", range_width=_TIE_SPLIT)
    return summed.where(F.col("_qid").isNotNull()).select("_qid", F.col("_upto").alias(out))


def _clash_counts(rows: DataFrame) -> DataFrame:
    """(VenueID, ScheduleDate, ScheduleID, ClashCount) for bookings clashing with at least one other.

    Two rows clash when s1 <= e2 and s2 <= e1 and their ScheduleIDs differ.
    For a well-formed booking b (s <= e) the well-formed partners are
    #{a: a.s <= b.e} - #{a: a.e < b.s} minus its own copies, two running
    counts per venue-day instead of all pairs. Malformed bookings (end before
    start, rare) are paired with their venue-day directly.
    """
    keys = ["VenueID", "ScheduleDate"]
    salt = F.abs(F.xxhash64("ScheduleID", "s", "e")) % _TIE_SPLIT
    b = rows.select(*keys, "ScheduleID", F.col("StartTime").alias("s"), F.col("EndTime").alias("e")) \
        .withColumn("_salt", salt)
    ident = b.select(*keys, "ScheduleID", "s", "e", "_salt").distinct() \
        .withColumn("_qid", F.xxhash64(*keys, "ScheduleID", "s", "e"))
    good = b.where(F.col("s") <= F.col("e"))
    bad = b.where(F.col("s") > F.col("e"))
    # Starts at or before the query's end: at equal times the start (kind 0) comes first.
    le = _count_before(good.withColumn("_o", (F.col("s").cast("long") + _OFFSET) * 2),
                       ident.withColumn("_o", (F.col("e").cast("long") + _OFFSET) * 2 + 1), keys, "_le")
    # Ends strictly before the query's start: at equal times the query (kind 0) comes first.
    lt = _count_before(good.withColumn("_o", (F.col("e").cast("long") + _OFFSET) * 2 + 1),
                       ident.withColumn("_o", (F.col("s").cast("long") + _OFFSET) * 2), keys, "_lt")
    same_id = ident.join(good.select(*keys, "ScheduleID", F.col("s").alias("_as"), F.col("e").alias("_ae")),
                         [*keys, "ScheduleID"], "inner") \
        .where((F.col("_as") <= F.col("e")) & (F.col("s") <= F.col("_ae"))) \
        .groupBy("_qid").agg(F.count(F.lit(1)).alias("_own"))
    swept = ident.where(F.col("s") <= F.col("e")).join(le, "_qid", "left").join(lt, "_qid", "left") \
        .join(same_id, "_qid", "left").select(
            "_qid", (F.coalesce("_le", F.lit(0)) - F.coalesce("_lt", F.lit(0)) - F.coalesce("_own", F.lit(0)))
            .alias("_n"))
    a_side = b.select(*keys, F.col("ScheduleID").alias("_aid"), F.col("s").alias("_as"), F.col("e").alias("_ae"),
                      (F.col("s") <= F.col("e")).alias("_agood"))
    q_side = ident.select(*keys, "_qid", "ScheduleID", "s", "e")
    touch = (F.col("_as") <= F.col("e")) & (F.col("s") <= F.col("_ae")) & (F.col("_aid") != F.col("ScheduleID"))
    # Pairs with a malformed partner, for every booking.
    with_bad = bad.select(*keys, F.col("ScheduleID").alias("_aid"), F.col("s").alias("_as"),
                          F.col("e").alias("_ae")) \
        .join(q_side, keys, "inner").where(touch).groupBy("_qid").agg(F.count(F.lit(1)).alias("_n"))
    # Malformed bookings against their well-formed partners.
    bad_q = q_side.where(F.col("s") > F.col("e"))
    bad_good = bad_q.join(a_side.where(F.col("_agood")), keys, "inner").where(touch) \
        .groupBy("_qid").agg(F.count(F.lit(1)).alias("_n"))
    total = swept.unionByName(with_bad).unionByName(bad_good).groupBy("_qid").agg(F.sum("_n").alias("ClashCount"))
    return ident.join(total, "_qid", "inner").where(F.col("ClashCount") > 0).select(
        *keys, "ScheduleID", F.col("ClashCount").cast("long").alias("ClashCount"))


def clashing_bookings(bookings: DataFrame, mode: str = "closed") -> DataFrame:
    """Bookings that touch another booking of the same venue and day, with the count.

    The default closed test is counted without pairing every booking of a
    venue-day (:func:`_clash_counts`); other modes pair the bookings.
    """
    if mode == "closed":
        counted = _clash_counts(bookings)
        return counted.groupBy("ScheduleID", "VenueID", "ScheduleDate").agg(
            F.sum("ClashCount").cast("long").alias("ClashCount"))
    return (
        _pairs(bookings, mode, ordered=False)
        .groupBy(F.col("id1").alias("ScheduleID"), "VenueID", "ScheduleDate")
        .agg(F.count(F.lit(1)).alias("ClashCount"))
    )


def booking_conflicts(bookings: DataFrame, proposed: DataFrame, mode: str = "closed") -> DataFrame:
    """Proposed slots (VenueID, ScheduleDate, StartTime, EndTime) that touch a stored booking."""
    stored = bookings.select(F.col("VenueID").alias("_v"), F.col("ScheduleDate").alias("_d"),
                             F.col("StartTime").alias("_s"), F.col("EndTime").alias("_e"))
    cond = (
        (F.col("VenueID") == F.col("_v")) & (F.col("ScheduleDate") == F.col("_d"))
        & overlaps(F.col("StartTime"), F.col("EndTime"), F.col("_s"), F.col("_e"), mode)
    )
    return proposed.join(stored, cond, "left_semi")


def _venue_days(bookings: DataFrame, venues: DataFrame) -> DataFrame:
    return bookings.join(venues.select(F.col("Venue_ID").alias("VenueID")), "VenueID", "left_semi")


def _slots(days: DataFrame) -> DataFrame:
    hours = F.explode(F.sequence(F.lit(FIRST_SLOT_HOUR), F.lit(LAST_SLOT_HOUR))).alias("_h")
    return days.select("VenueID", "ScheduleDate", hours).select(
        "VenueID", "ScheduleDate", (F.col("_h") * SLOT_SECONDS).alias("SlotStart"), "_h"
    )


def _taken_slots(known: DataFrame) -> DataFrame:
    """(VenueID, ScheduleDate, _h) for every candidate hour a booking overlaps (half-open test).

    Slot ``h`` is [h*3600, (h+1)*3600); it overlaps (s, e) when h*3600 < e and
    s < (h+1)*3600, i.e. floor(s/3600) <= h <= ceil(e/3600) - 1. Each booking
    expands to at most 14 rows, so taking slots is linear in the bookings,
    however many share one venue-day.
    """
    lo = F.greatest(F.floor(F.col("StartTime") / 3600.0), F.lit(FIRST_SLOT_HOUR)).cast("int")
    hi = F.least(F.floor((F.col("EndTime") - 1) / 3600.0), F.lit(LAST_SLOT_HOUR)).cast("int")
    hours = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return known.select("VenueID", "ScheduleDate", F.explode(hours).alias("_h")).distinct()


def free_slots(bookings: DataFrame, venues: DataFrame) -> DataFrame:
    """Free one-hour slots between 08:00 and 22:00 for every venue-day with bookings.

    A slot is taken when a booking overlaps it under the half-open test, so a
    booking 10:00-11:00 leaves 11:00 free.
    """
    known = _venue_days(bookings, venues)
    days = known.select("VenueID", "ScheduleDate").distinct()
    free = _slots(days).join(_taken_slots(known), ["VenueID", "ScheduleDate", "_h"], "left_anti")
    return free.select(
        "VenueID", "ScheduleDate", F.col("SlotStart").cast("int").alias("SlotStart"),
        clock_label("_h").alias("SlotLabel"),
    )


def venue_day_load(bookings: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue-day: bookings, hours, bookings that clash, and free hourly slots left."""
    known = _venue_days(bookings, venues)
    load = known.groupBy("VenueID", "ScheduleDate").agg(
        F.count(F.lit(1)).alias("Bookings"),
        F.sum(hours_between("StartTime", "EndTime")).alias("BookedHours"),
    )
    clashing = (
        _clash_counts(known).select("VenueID", "ScheduleDate", "ScheduleID").distinct()
        .groupBy("VenueID", "ScheduleDate").agg(F.count(F.lit(1)).alias("ClashingBookings"))
    )
    taken = _taken_slots(known).groupBy("VenueID", "ScheduleDate").agg(F.count(F.lit(1)).alias("_taken"))
    slot_count = LAST_SLOT_HOUR - FIRST_SLOT_HOUR + 1
    free = taken.select("VenueID", "ScheduleDate", (F.lit(slot_count) - F.col("_taken")).cast("int").alias("FreeSlots"))
    return (
        load.join(clashing, ["VenueID", "ScheduleDate"], "left")
        .join(free, ["VenueID", "ScheduleDate"], "left")
        .select("VenueID", "ScheduleDate", "Bookings", "BookedHours",
                F.coalesce("ClashingBookings", F.lit(0).cast("long")).alias("ClashingBookings"),
                F.coalesce("FreeSlots", F.lit(LAST_SLOT_HOUR - FIRST_SLOT_HOUR + 1)).alias("FreeSlots"))
    )


def admit_bookings(bookings: DataFrame, today: str, seq_col: str = "ScheduleID") -> DataFrame:
    """Decide booking requests in ``seq_col`` order: past, bad_time, clash or admitted.

    A request clashes when it closed-overlaps a request admitted earlier in
    the same venue-day; rejected requests block nothing, so the decision is a
    fold in arrival order. A request that spans an earlier one can't win:
    either that one was admitted, or what blocked it blocks both. Those with
    the same start or the same end are dropped beforehand, in parallel, so the
    fold sees few of a busy day's requests. A request without a start or an end
    is admitted and blocks nothing. Of equal rows one can be admitted.
    """
    slot = ["VenueID", "ScheduleDate", "StartTime", "EndTime"]
    base = bookings.select(
        F.col(seq_col).alias("_seq"), "ScheduleID", *slot,
        F.when(F.col("ScheduleDate") < as_date(today), "past")
        .when(F.col("EndTime") <= F.col("StartTime"), "bad_time")
        .when(F.col("StartTime").isNull() | F.col("EndTime").isNull(), "admitted").alias("_pre"),
    )
    early = base.where(F.col("_pre").isNotNull()).select("ScheduleID", F.col("_pre").alias("Decision"))
    live = base.where(F.col("_pre").isNull()).groupBy("_seq", "ScheduleID", *slot).agg(F.count(F.lit(1)).alias("_copies"))

    able = live.groupBy(*slot).agg(F.min(F.struct("_seq", "ScheduleID")).alias("_first"))
    for spans in (F.col("EndTime") >= F.min("EndTime").over(_earlier("StartTime")),
                  F.col("StartTime") <= F.max("StartTime").over(_earlier("EndTime"))):
        able = able.withColumn("_spans", spans).where(F.coalesce(~F.col("_spans"), F.lit(True))).drop("_spans")

    def step(admitted, r):
        clash = F.exists(admitted, lambda a: (r["StartTime"] <= a["EndTime"]) & (a["StartTime"] <= r["EndTime"]))
        return F.when(clash, admitted).otherwise(F.concat(admitted, F.array(r)))

    days = able.groupBy("VenueID", "ScheduleDate").agg(
        F.array_sort(F.collect_list(F.struct("_first", "StartTime", "EndTime"))).alias("_requests"))
    none = F.filter("_requests", lambda r: F.lit(False))
    admitted = days.select("VenueID", "ScheduleDate", F.explode(F.aggregate("_requests", none, step)).alias("_a")) \
        .select("VenueID", "ScheduleDate", "_a._first.*", "_a.StartTime", "_a.EndTime", F.lit(True).alias("_won")).alias("a")

    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ("_seq", "ScheduleID", *slot)]
    decided = live.alias("r").join(admitted, same, "left")
    return early.unionByName(decided.select(
        "r.ScheduleID", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"), "_won",
    ).select("ScheduleID", F.when(F.col("_won") & (F.col("_copy") == 1), "admitted").otherwise("clash").alias("Decision")))


def _earlier(edge: str):
    """Earlier requests of the venue-day with the same ``edge``."""
    return Window.partitionBy("VenueID", "ScheduleDate", edge).orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)


def refresh_venue_status(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booked when any booking uses the venue; a Booked venue without bookings becomes Available."""
    used = bookings.select(F.col("VenueID").alias("Venue_ID")).distinct().withColumn("_used", F.lit(True))
    return venues.select("Venue_ID", "Status").join(used, "Venue_ID", "left").select(
        "Venue_ID", F.col("Status").alias("OldStatus"),
        F.when(F.col("_used"), "Booked")
        .when(F.coalesce(is_word("Status", "Booked"), F.lit(False)), "Available")
        .otherwise(F.col("Status")).alias("NewStatus"),
    )


def cancel_bookings(bookings: DataFrame, contests: DataFrame, venues: DataFrame) -> DataFrame:
    """Cancel bookings whose round no longer exists and report which venues are freed."""
    known_rounds = R.rounds(contests).select(F.col("RoundID").alias("Event_RoundID")).distinct()
    cancelled = bookings.join(known_rounds, "Event_RoundID", "left_anti").select("ScheduleID", "VenueID")
    remaining = bookings.join(known_rounds, "Event_RoundID", "left_semi") \
        .select("VenueID").distinct().withColumn("_busy", F.lit(True))
    venue_ids = venues.select(F.col("Venue_ID").alias("VenueID")).distinct().withColumn("_known", F.lit(True))
    return (
        cancelled.join(remaining, "VenueID", "left").join(venue_ids, "VenueID", "left")
        .select("ScheduleID", "VenueID",
                (F.coalesce("_known", F.lit(False)) & F.col("_busy").isNull()).alias("VenueFreed"))
    )


def merge_duplicate_venues(venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Venues whose names differ only in case or surrounding space, mapped to the lowest id."""
    named = venues.select("Venue_ID", F.lower(strip("VenueName")).alias("_name"))
    survivors = named.groupBy("_name").agg(F.min("Venue_ID").alias("NewVenueID"))
    moves = named.join(survivors, "_name", "inner").where(F.col("Venue_ID") != F.col("NewVenueID")).select(
        F.col("Venue_ID").alias("OldVenueID"), "NewVenueID"
    )
    counts = bookings.groupBy(F.col("VenueID").alias("OldVenueID")).agg(F.count(F.lit(1)).alias("_n"))
    return moves.join(counts, "OldVenueID", "left").select(
        "OldVenueID", "NewVenueID", F.coalesce("_n", F.lit(0).cast("long")).alias("MovedBookings")
    )


def venue_bookings(bookings: DataFrame, venues: DataFrame, contests: DataFrame) -> DataFrame:
    """Every booking of a known venue with hall, contest and round names and hours."""
    owner = R.round_owner(contests).select(F.col("RoundID").alias("Event_RoundID"), "EventName", "RoundName")
    v = venues.select(F.col("Venue_ID").alias("VenueID"), "VenueName")
    return (
        bookings.join(v, "VenueID", "inner").join(owner, "Event_RoundID", "left")
        .select("ScheduleID", "VenueName",
                F.coalesce("EventName", F.lit("Unknown")).alias("EventName"),
                F.coalesce("RoundName", F.lit("Unknown")).alias("RoundName"),
                "ScheduleDate", "StartTime", "EndTime",
                hours_between("StartTime", "EndTime").alias("HoursBooked"))
    )



def check_booking_requests(bookings: DataFrame, proposals: DataFrame, today: str) -> DataFrame:
    """Judge proposed slots (seq, VenueID, ScheduleDate, StartTime, EndTime) against stored bookings.

    Each proposal is checked alone, as the booking form checks it: 'past',
    'bad_time' (end not after start), 'clash' (closed overlap with a stored
    booking of the same venue and day, so back-to-back clashes), else 'free'.
    """
    clashing = booking_conflicts(bookings, proposals.select("seq", "VenueID", "ScheduleDate", "StartTime",
                                                            "EndTime")).select("seq").withColumn("_clash", F.lit(True))
    return proposals.join(clashing, "seq", "left").select(
        "seq", "VenueID", "ScheduleDate", "StartTime", "EndTime",
        F.when(F.col("ScheduleDate") < as_date(today), "past")
        .when(F.col("EndTime") <= F.col("StartTime"), "bad_time")
        .when(F.col("_clash").isNotNull(), "clash")
        .otherwise("free").alias("Decision"),
    )



def undersized_bookings(bookings: DataFrame, venues: DataFrame, contests: DataFrame,
                        entries: DataFrame) -> DataFrame:
    """Bookings whose hall holds fewer people than the contest has entrants.

    Entrants are the distinct people entered for the contest of the booked
    round; halls with no recorded capacity are not judged. Entrants are
    counted per contest first, so the check joins small per-contest counts to
    the bookings.
    """
    owner = R.round_owner(contests).select(F.col("RoundID").alias("Event_RoundID"), "Event_ID")
    people = R.entrants(contests, entries).groupBy("Event_ID").agg(F.count(F.lit(1)).alias("Entrants"))
    halls = venues.select(F.col("Venue_ID").alias("VenueID"), "VenueName", "Capacity") \
        .where(F.col("Capacity").isNotNull())
    return (
        bookings.select("ScheduleID", "VenueID", "ScheduleDate", "Event_RoundID")
        .join(halls, "VenueID", "inner").join(owner, "Event_RoundID", "inner").join(people, "Event_ID", "inner")
        .where(F.col("Entrants") > F.col("Capacity"))
        .select("ScheduleID", "VenueID", "VenueName", "ScheduleDate", "Event_ID", "Capacity", "Entrants",
                (F.col("Entrants") - F.col("Capacity")).alias("Shortfall"))
    )


def timetable_clashes(bookings: DataFrame, contests: DataFrame, entries: DataFrame) -> DataFrame:
    """Participants and judges who are due at two contests at once.

    Starts from the days on which a person is due at two contests, and counts
    the clashes of those contests without pairing their sessions.
    """
    of_round = R.rounds(contests).select("Event_ID", F.col("RoundID").alias("Event_RoundID")).distinct()
    sessions = bookings.where(F.col("EndTime") > F.col("StartTime")) \
        .select("Event_RoundID", "ScheduleDate", "StartTime", "EndTime").join(of_round, "Event_RoundID").drop("Event_RoundID")
    days = sessions.groupBy("Event_ID", "ScheduleDate").agg(F.count("*").alias("_n"))
    due = entries.select(F.lit("participant").alias("PersonRole"), F.col("ParticipantID").alias("PersonID"), F.col("EventID").alias("Event_ID")) \
        .unionByName(R.panel_seats(contests).select(F.lit("judge").alias("PersonRole"), F.col("JudgeID").alias("PersonID"), "Event_ID"))
    due = due.where(F.col("PersonID").isNotNull()).distinct().join(days, "Event_ID")
    first, second = (due.select("PersonRole", "PersonID", "ScheduleDate", F.col("Event_ID").alias(f"EventID{i}"), F.col("_n").alias(f"_n{i}"))
                     for i in (1, 2))
    people = first.join(second, ["PersonRole", "PersonID", "ScheduleDate"]).where(F.col("EventID1") < F.col("EventID2"))
    clashes = _contest_clashes(people.select("EventID1", "EventID2", "ScheduleDate", "_n1", "_n2").distinct(), sessions) \
        .groupBy("EventID1", "EventID2").agg(F.min("ScheduleDate").alias("ScheduleDate"), F.sum("_clashes").alias("Clashes"))
    # A person has one row for two contests on the day of their first clash.
    return people.join(clashes, ["EventID1", "EventID2", "ScheduleDate"]).select(
        "PersonRole", "PersonID", "EventID1", "EventID2", F.col("ScheduleDate").alias("FirstClash"), "Clashes")


def _contest_clashes(pairs: DataFrame, sessions: DataFrame) -> DataFrame:
    """(EventID1, EventID2, ScheduleDate, _clashes): session pairs of two contests that overlap on a day, where there are any.

    ``pairs`` has the contests, the day and how many sessions each has then
    (``_n1``, ``_n2``). A session overlaps those of the other contest that start
    before its end, less those that end by its start. Both are read off running
    counts over the busier contest's day, at the times of the other's sessions.
    """
    day = ["_busy", "ScheduleDate"]
    busier = F.col("_n1") >= F.col("_n2")
    pairs = pairs.select("EventID1", "EventID2", "ScheduleDate", F.when(busier, F.col("EventID1")).otherwise(F.col("EventID2")).alias("_busy"),
                         F.when(busier, F.col("EventID2")).otherwise(F.col("EventID1")).alias("Event_ID"))

    def edges(df: DataFrame, *cols: str) -> DataFrame:
        return df.select(*cols, F.explode(F.array(*(F.struct(F.col(c).alias("at"), F.lit(c == "StartTime").alias("start"))
                                                    for c in ("StartTime", "EndTime")))).alias("_e")) \
            .select(*cols, F.col("_e.at").alias("_at"), F.col("_e.start").alias("_start"))

    asked = edges(pairs.join(sessions, ["Event_ID", "ScheduleDate"]), "EventID1", "EventID2", *day)
    # At equal times ends come first and starts last, as sessions back to back don't clash.
    steps = edges(sessions.withColumnRenamed("Event_ID", "_busy"), *day).select(*day, "_at", F.when(F.col("_start"), 2).otherwise(0).alias("_kind")) \
        .unionByName(asked.select(*day, "_at").distinct().withColumn("_kind", F.lit(1)))
    so_far = Window.partitionBy(*day).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = steps.select(*day, "_at", "_kind", F.count(F.when(F.col("_kind") == 2, 1)).over(so_far).alias("_started"),
                          F.count(F.when(F.col("_kind") == 0, 1)).over(so_far).alias("_ended")).where(F.col("_kind") == 1).drop("_kind")
    return asked.join(counts, [*day, "_at"]).groupBy("EventID1", "EventID2", "ScheduleDate").agg(
        F.sum(F.when(F.col("_start"), -F.col("_ended")).otherwise(F.col("_started"))).alias("_clashes")).where(F.col("_clashes") > 0)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

SCHEDULE_CONFLICTS_SQL = """
WITH r AS (SELECT RoundID, min_by(EventName, Event_ID) AS EventName
           FROM (SELECT Event_ID, EventName, UNNEST(rounds).RoundID AS RoundID FROM contests) GROUP BY 1)
SELECT b1.ScheduleID, b2.ScheduleID AS OtherScheduleID, b1.ScheduleDate, b1.StartTime, b1.EndTime,
       r1.EventName AS Event1, r2.EventName AS Event2
FROM bookings b1
JOIN bookings b2 ON b1.VenueID = b2.VenueID AND b1.ScheduleDate = b2.ScheduleDate
 AND b1.ScheduleID < b2.ScheduleID
 AND (b1.StartTime BETWEEN b2.StartTime AND b2.EndTime OR b1.EndTime BETWEEN b2.StartTime AND b2.EndTime)
JOIN r r1 ON r1.RoundID = b1.Event_RoundID
JOIN r r2 ON r2.RoundID = b2.Event_RoundID
"""

CLASHING_BOOKINGS_SQL = """
SELECT b1.ScheduleID, b1.VenueID, b1.ScheduleDate, COUNT(*) AS ClashCount
FROM (SELECT DISTINCT ScheduleID, VenueID, ScheduleDate, StartTime, EndTime FROM bookings) b1 JOIN bookings b2 ON b1.VenueID = b2.VenueID AND b1.ScheduleDate = b2.ScheduleDate
 AND b1.ScheduleID <> b2.ScheduleID AND b1.StartTime <= b2.EndTime AND b2.StartTime <= b1.EndTime
GROUP BY 1, 2, 3
"""

FREE_SLOTS_SQL = """
WITH days AS (SELECT DISTINCT b.VenueID, b.ScheduleDate FROM bookings b JOIN venues v ON v.Venue_ID = b.VenueID),
slots AS (SELECT d.VenueID, d.ScheduleDate, h FROM days d, range(8, 22) t(h))
SELECT s.VenueID, s.ScheduleDate, CAST(s.h * 3600 AS INTEGER) AS SlotStart, lpad(CAST(s.h AS VARCHAR), 2, '0') || ':00'
       AS SlotLabel
FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.VenueID = s.VenueID AND b.ScheduleDate = s.ScheduleDate
                  AND s.h * 3600 < b.EndTime AND b.StartTime < s.h * 3600 + 3600)
"""

VENUE_DAY_LOAD_SQL = """
WITH k AS (SELECT b.* FROM bookings b WHERE b.VenueID IN (SELECT Venue_ID FROM venues)),
days AS (SELECT VenueID, ScheduleDate, COUNT(*) AS Bookings, SUM((EndTime - StartTime) / 3600.0) AS BookedHours
         FROM k GROUP BY 1, 2)
SELECT d.VenueID, d.ScheduleDate, d.Bookings, d.BookedHours,
  (SELECT COUNT(*) FROM k b1 WHERE b1.VenueID = d.VenueID AND b1.ScheduleDate = d.ScheduleDate AND EXISTS (
     SELECT 1 FROM k b2 WHERE b2.VenueID = b1.VenueID AND b2.ScheduleDate = b1.ScheduleDate
       AND b2.ScheduleID <> b1.ScheduleID AND b1.StartTime <= b2.EndTime AND b2.StartTime <= b1.EndTime))
    AS ClashingBookings,
  CAST((SELECT COUNT(*) FROM range(8, 22) t(h) WHERE NOT EXISTS (
     SELECT 1 FROM k b WHERE b.VenueID = d.VenueID AND b.ScheduleDate = d.ScheduleDate
       AND h * 3600 < b.EndTime AND b.StartTime < h * 3600 + 3600)) AS INTEGER) AS FreeSlots
FROM days d
"""

REFRESH_VENUE_STATUS_SQL = """
SELECT v.Venue_ID, v.Status AS OldStatus,
       CASE WHEN EXISTS (SELECT 1 FROM bookings b WHERE b.VenueID = v.Venue_ID) THEN 'Booked'
            WHEN lower(trim(v.Status)) = 'booked' THEN 'Available' ELSE v.Status END AS NewStatus
FROM venues v
"""

CANCEL_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT UNNEST(rounds).RoundID AS RoundID FROM contests),
gone AS (SELECT * FROM bookings WHERE Event_RoundID NOT IN (SELECT RoundID FROM r WHERE RoundID IS NOT NULL))
SELECT g.ScheduleID, g.VenueID,
       (g.VenueID IN (SELECT Venue_ID FROM venues)
        AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.VenueID = g.VenueID
                        AND b.Event_RoundID IN (SELECT RoundID FROM r))) AS VenueFreed
FROM gone g
"""

VENUE_BOOKINGS_SQL = """
WITH r AS (SELECT RoundID, min_by(EventName, Event_ID) AS EventName, min_by(RoundName, Event_ID) AS RoundName
           FROM (SELECT Event_ID, EventName, UNNEST(rounds).RoundID AS RoundID, UNNEST(rounds).RoundName AS RoundName
                 FROM contests) GROUP BY 1)
SELECT b.ScheduleID, v.VenueName, COALESCE(r.EventName, 'Unknown') AS EventName,
       COALESCE(r.RoundName, 'Unknown') AS RoundName, b.ScheduleDate, b.StartTime, b.EndTime,
       (b.EndTime - b.StartTime) / 3600.0 AS HoursBooked
FROM bookings b JOIN venues v ON v.Venue_ID = b.VenueID LEFT JOIN r ON r.RoundID = b.Event_RoundID
"""

MERGE_DUPLICATE_VENUES_SQL = """
WITH v AS (SELECT Venue_ID, lower(trim(VenueName)) AS name FROM venues),
s AS (SELECT name, min(Venue_ID) AS keep FROM v GROUP BY 1)
SELECT v.Venue_ID AS OldVenueID, s.keep AS NewVenueID,
       (SELECT COUNT(*) FROM bookings b WHERE b.VenueID = v.Venue_ID) AS MovedBookings
FROM v JOIN s ON s.name = v.name WHERE v.Venue_ID <> s.keep
"""

UNDERSIZED_BOOKINGS_SQL = """
WITH r AS (SELECT RoundID, min(Event_ID) AS Event_ID
           FROM (SELECT Event_ID, UNNEST(rounds).RoundID AS RoundID FROM contests) GROUP BY 1),
people AS (SELECT EventID AS Event_ID, COUNT(DISTINCT ParticipantID) AS Entrants FROM entries
           WHERE ParticipantID IS NOT NULL AND EventID IN (SELECT Event_ID FROM contests) GROUP BY 1)
SELECT b.ScheduleID, b.VenueID, v.VenueName, b.ScheduleDate, r.Event_ID, v.Capacity, p.Entrants,
       p.Entrants - v.Capacity AS Shortfall
FROM bookings b JOIN venues v ON v.Venue_ID = b.VenueID JOIN r ON r.RoundID = b.Event_RoundID
JOIN people p ON p.Event_ID = r.Event_ID
WHERE v.Capacity IS NOT NULL AND p.Entrants > v.Capacity
"""

TIMETABLE_CLASHES_SQL = """
WITH r AS (SELECT DISTINCT Event_ID, UNNEST(rounds).RoundID AS RoundID FROM contests),
s AS (SELECT r.Event_ID, b.ScheduleDate, b.StartTime, b.EndTime FROM bookings b JOIN r ON r.RoundID = b.Event_RoundID
      WHERE b.EndTime > b.StartTime),
c AS (SELECT x.Event_ID AS EventID1, y.Event_ID AS EventID2, min(x.ScheduleDate) AS FirstClash, count(*) AS Clashes
      FROM s x JOIN s y ON x.ScheduleDate = y.ScheduleDate AND x.Event_ID < y.Event_ID
        AND x.StartTime < y.EndTime AND y.StartTime < x.EndTime GROUP BY ALL),
due AS (SELECT DISTINCT 'participant' AS PersonRole, ParticipantID AS PersonID, EventID FROM entries
        UNION SELECT DISTINCT 'judge', UNNEST(panel).JudgeID, Event_ID FROM contests)
SELECT a.PersonRole, a.PersonID, c.EventID1, c.EventID2, c.FirstClash, c.Clashes
FROM c JOIN due a ON a.EventID = c.EventID1
JOIN due b ON b.EventID = c.EventID2 AND b.PersonRole = a.PersonRole AND b.PersonID = a.PersonID
"""
