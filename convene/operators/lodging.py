"""Lodging: room suggestions, allocation, check-in and check-out.

Room choice depends on a request only through (Budget, NumberOfPeople) and on
a room only through its (Capacity, Price) class and RoomID. Suggestions are
therefore computed once per distinct (Budget, NumberOfPeople) pair against
room classes, whose number is bounded by the price list and room sizes, and
joined back to the requests. The budget test is a range join between these
two small tables, never between requests and rooms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convene.functions import as_date, as_timestamp, is_word, null_safe_bool, ordered_position
from convene.operators import records as R
from convene.session import ship_package


def open_requests(lodging: DataFrame) -> DataFrame:
    return lodging.where(null_safe_bool(is_word("AccommodationStatus", "Requested"))).select(
        "AccommodationID", "NumberOfPeople", "Budget"
    )


def room_pool(rooms: DataFrame) -> DataFrame:
    return rooms.where(
        null_safe_bool(is_word("AvailabilityStatus", "Available"))
        & F.col("Capacity").isNotNull() & F.col("Price").isNotNull()
    ).select("RoomID", "Capacity", "Price")


def _pair_choices(pairs: DataFrame, pool: DataFrame) -> DataFrame:
    """(Budget, NumberOfPeople, RoomID, Decision) per distinct pair, each pair judged alone."""
    classes = pool.groupBy("Capacity", "Price").agg(
        F.min("RoomID").alias("_first_room"), F.count(F.lit(1)).alias("_rooms")
    )
    in_budget = F.col("Price") <= F.col("Budget")
    fits = in_budget & (F.col("Capacity") >= F.col("NumberOfPeople"))
    single = pairs.join(classes, fits, "inner").groupBy("Budget", "NumberOfPeople").agg(
        F.max(F.struct(F.col("Price"), (-F.col("_first_room")).alias("_neg"))).alias("_best")
    ).select("Budget", "NumberOfPeople", (-F.col("_best._neg")).alias("RoomID"),
             F.lit("suggested").alias("Decision"))
    rest = pairs.join(single.select("Budget", "NumberOfPeople"), ["Budget", "NumberOfPeople"], "left_anti")
    totals = rest.join(classes, in_budget, "left").groupBy("Budget", "NumberOfPeople").agg(
        F.count("Price").alias("_classes"),
        F.coalesce(F.sum(F.when(F.col("Capacity") > 0, F.col("Capacity") * F.col("_rooms"))), F.lit(0))
        .alias("_cap"),
    )
    failed = totals.where(F.col("_cap") < F.col("NumberOfPeople")).select(
        "Budget", "NumberOfPeople", F.lit(None).cast("long").alias("RoomID"),
        F.when(F.col("_classes") == 0, "no_room_in_budget").otherwise("not_enough_capacity").alias("Decision"),
    )
    fill_pairs = totals.where(F.col("_cap") >= F.col("NumberOfPeople")).select("Budget", "NumberOfPeople")
    most = fill_pairs.agg(F.max("NumberOfPeople")).scalar()
    ranked = ordered_position(pool.where(F.col("Capacity") > 0), ["Capacity", "Price"], "RoomID", out="_pos") \
        .where(F.col("_pos") <= most)
    cand = fill_pairs.join(ranked, in_budget & (F.col("_pos") <= F.col("NumberOfPeople")), "inner")
    order = Window.partitionBy("Budget", "NumberOfPeople").orderBy(
        F.col("Capacity").desc(), F.col("Price").desc(), F.col("RoomID").asc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    filled = cand.withColumn("_before", F.coalesce(F.sum("Capacity").over(order), F.lit(0))).where(
        F.col("_before") < F.col("NumberOfPeople")
    ).select("Budget", "NumberOfPeople", "RoomID", F.lit("suggested").alias("Decision"))
    return single.unionByName(failed).unionByName(filled)


def suggest_rooms(lodging: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms the allocator would choose for each open request, judged alone against all rooms.

    The dearest room (then lowest RoomID) within budget that holds the whole
    party; otherwise rooms by capacity, price (both descending) and RoomID
    until the party fits; otherwise a failure row.
    """
    req = open_requests(lodging)
    pairs = req.select("Budget", "NumberOfPeople").distinct()
    choices = _pair_choices(pairs, room_pool(rooms))
    return req.join(choices, ["Budget", "NumberOfPeople"], "inner").select("AccommodationID", "RoomID", "Decision")


ALLOCATION_SCHEMA = "AccommodationID long, RoomID long, Decision string, _pool long"


def _allocate_pool(pdf: pd.DataFrame) -> pd.DataFrame:
    """Greedy allocation of one pool in request order, with rooms used up as given.

    Rooms of one (Capacity, Price) class are interchangeable apart from their
    id, so the state is one id queue per class and each request looks at the
    class table, not at every room.
    """
    rooms = pdf[pdf["_kind"] == 1].sort_values(["Capacity", "Price", "RoomID"])
    reqs = pdf[pdf["_kind"] == 0].sort_values("AccommodationID")
    keys = list(dict.fromkeys(zip(rooms["Capacity"], rooms["Price"])))
    queues = {k: [] for k in keys}
    for cap, price, rid in zip(rooms["Capacity"], rooms["Price"], rooms["RoomID"]):
        queues[(cap, price)].append(int(rid))
    cap_arr = np.array([k[0] for k in keys], dtype=np.int64)
    price_arr = np.array([float(k[1]) for k in keys], dtype=np.float64)
    head = np.zeros(len(keys), dtype=np.int64)
    size = np.array([len(queues[k]) for k in keys], dtype=np.int64)
    fill_order = sorted(range(len(keys)), key=lambda i: (-cap_arr[i], -price_arr[i]))
    out_acc, out_room, out_dec = [], [], []

    def emit(acc_id, room, decision):
        out_acc.append(acc_id)
        out_room.append(room)
        out_dec.append(decision)

    for acc_id, n, budget in zip(reqs["AccommodationID"], reqs["NumberOfPeople"], reqs["Budget"]):
        n = int(n)
        live = (price_arr <= float(budget)) & (head < size)
        if not live.any():
            emit(acc_id, None, "no_room_in_budget")
            continue
        fit = live & (cap_arr >= n)
        if fit.any():
            top = price_arr[fit].max()
            best, best_room = -1, None
            for i in np.flatnonzero(fit & (price_arr == top)):
                rid = queues[keys[i]][head[i]]
                if best_room is None or rid < best_room:
                    best, best_room = i, rid
            head[best] += 1
            emit(acc_id, best_room, "allocated")
            continue
        room_cap = np.where(live & (cap_arr > 0), cap_arr * (size - head), 0).sum()
        if room_cap < n:
            emit(acc_id, None, "not_enough_capacity")
            continue
        total = 0
        for i in fill_order:
            while total < n and live[i] and head[i] < size[i]:
                emit(acc_id, queues[keys[i]][head[i]], "allocated")
                head[i] += 1
                total += int(cap_arr[i])
            if total >= n:
                break
    return pd.DataFrame({"AccommodationID": pd.array(out_acc, dtype="Int64"),
                         "RoomID": pd.array(out_room, dtype="Int64"), "Decision": out_dec, "_pool": pdf["_pool"].iloc[0]})


def _allocated(req: DataFrame, pool: DataFrame) -> DataFrame:
    """Serve the requests of each ``_pool`` from its rooms; pools run in parallel."""
    both = req.select("_pool", F.lit(0).alias("_kind"), "AccommodationID", "NumberOfPeople",
                      F.col("Budget").cast("double").alias("Budget"),
                      F.lit(None).cast("long").alias("RoomID"), F.lit(None).cast("int").alias("Capacity"),
                      F.lit(None).cast("double").alias("Price")).unionByName(
        pool.select("_pool", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("AccommodationID"),
                    F.lit(None).cast("int").alias("NumberOfPeople"), F.lit(None).cast("double").alias("Budget"),
                    "RoomID", "Capacity", F.col("Price").cast("double").alias("Price"))
    )
    ship_package(both.sparkSession)
    return both.groupBy("_pool").applyInPandas(_allocate_pool, ALLOCATION_SCHEMA)


def allocate_rooms(lodging: DataFrame, rooms: DataFrame) -> DataFrame:
    """Allocate one shared pool of rooms to open requests in AccommodationID order.

    Each request's choice depends on every earlier one, so one task decides the
    whole pool. For more than a few million requests divide the rooms into
    sites and use :func:`allocate_rooms_by_site`.
    """
    one = F.lit(0).cast("long")
    decided = _allocated(open_requests(lodging).withColumn("_pool", one), room_pool(rooms).withColumn("_pool", one))
    return decided.select("AccommodationID", "RoomID", "Decision",
                          F.lit(None).cast("date").alias("CheckInDate"),
                          F.lit(None).cast("date").alias("CheckOutDate"))


def allocate_rooms_by_site(lodging: DataFrame, rooms: DataFrame, site_links: DataFrame) -> DataFrame:
    """Allocate each site's rooms to the requests for that site, in AccommodationID order.

    A room or request linked to several sites belongs to the lowest. Requests
    without a site are refused with ``no_site``.
    """
    def sited(rows: DataFrame, key: str) -> DataFrame:
        site = site_links.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("SiteID").alias("_pool"))
        return rows.join(site, key, "left")

    req = sited(open_requests(lodging), "AccommodationID")
    decided = _allocated(req.where(F.col("_pool").isNotNull()), sited(room_pool(rooms), "RoomID").where(F.col("_pool").isNotNull()))
    homeless = req.where(F.col("_pool").isNull()).select(
        "AccommodationID", F.col("_pool").alias("SiteID"), F.lit(None).cast("long").alias("RoomID"), F.lit("no_site").alias("Decision"))
    return decided.select("AccommodationID", F.col("_pool").alias("SiteID"), "RoomID", "Decision").unionByName(homeless)


def lodging_nights(lodging: DataFrame) -> DataFrame:
    """Stays, rooms and people lodged each night, and the rooms that several requests hold at once.

    People are counted within their own row, so only counts for each room and
    night are shuffled.
    """
    held = F.filter("stays", lambda s: s["RoomID"].isNotNull() & (s["CheckInDate"] < s["CheckOutDate"]))
    rows = lodging.where(null_safe_bool(is_word("AccommodationStatus", "Allocated"))).select(
        "AccommodationID", "NumberOfPeople", F.transform(held, lambda s: F.struct(
            s["RoomID"].alias("RoomID"), F.sequence(s["CheckInDate"], F.date_sub(s["CheckOutDate"], 1)).alias("nights"))).alias("_held"))
    rooms = rows.select("AccommodationID", F.explode("_held").alias("_h")) \
        .select("AccommodationID", "_h.RoomID", F.explode("_h.nights").alias("Night")) \
        .groupBy("Night", "RoomID").agg(F.count("*").alias("n"), (F.min("AccommodationID") < F.max("AccommodationID")).alias("twice"))
    people = rows.select("NumberOfPeople", F.explode(F.array_distinct(F.flatten(F.transform("_held", lambda h: h["nights"])))).alias("Night"))
    zero = F.lit(0).cast("long")
    parts = rooms.groupBy("Night").agg(
        F.sum("n").alias("Stays"), F.count("*").alias("RoomsUsed"), F.count_if("twice").alias("DoubleBookedRooms")).withColumn("People", zero)
    heads = people.groupBy("Night").agg(F.sum("NumberOfPeople").alias("People"))
    parts = parts.unionByName(heads.select("Night", *[zero.alias(c) for c in parts.columns[1:4]], "People"))
    return parts.groupBy("Night").agg(*[F.sum(c).alias(c) for c in parts.columns[1:]])


def check_in(lodging: DataFrame, as_of: str) -> DataFrame:
    """Check in every stay due by ``as_of`` that has no record yet or is still Reserved."""
    today = as_date(as_of)
    s = R.stays(lodging)
    status = F.col("checkin.Status")
    due = s.where(
        null_safe_bool(F.col("CheckInDate") <= today)
        & (F.col("checkin").isNull() | status.isNull() | null_safe_bool(is_word(status, "Reserved")))
    )
    allocated = null_safe_bool(is_word("AccommodationStatus", "Allocated"))
    decision = F.when(~allocated, "not_allocated").when(F.col("checkin").isNull(), "created").otherwise("updated")
    return due.select(
        "AllocationID", decision.alias("Decision"),
        F.when(allocated, F.lit("Checked In")).alias("NewStatus"),
        F.when(~allocated, F.lit(None).cast("timestamp_ntz"))
        .when(F.col("checkin").isNull(), as_timestamp(as_of))
        .otherwise(F.col("checkin.ActualCheckinDate")).alias("ActualCheckinDate"),
    )


def check_out(lodging: DataFrame, as_of: str, release_early: bool = False) -> DataFrame:
    """Check out every checked-in stay due to leave; free the room only when nobody remains.

    A guest leaving on the scheduled day keeps the room Occupied, as does any
    other checked-in stay in the room that runs past today. With
    ``release_early`` a room is freed as soon as its last guest leaves,
    whatever the scheduled date.
    """
    today = as_date(as_of)
    s = R.stays(lodging)
    checked_in = null_safe_bool(is_word("checkin.Status", "Checked In"))
    busy = s.where(checked_in & null_safe_bool(F.col("CheckOutDate") > today) & F.col("RoomID").isNotNull()) \
        .select(F.col("RoomID").alias("_busy_room")).distinct()
    leaving = s.where(checked_in & null_safe_bool(F.col("CheckOutDate") <= today))
    return leaving.join(busy, F.col("RoomID") == F.col("_busy_room"), "left").select(
        "AllocationID", "RoomID", F.lit("Checked Out").alias("NewStatus"),
        as_timestamp(as_of).alias("ActualCheckoutDate"),
        ((F.lit(release_early) | null_safe_bool(F.col("CheckOutDate") < today)) & F.col("RoomID").isNotNull()
         & F.col("_busy_room").isNull()).alias("RoomFreed"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

LODGING_NIGHTS_SQL = """
WITH s AS (SELECT AccommodationID, NumberOfPeople, UNNEST(stays) AS s FROM lodging WHERE lower(trim(AccommodationStatus)) = 'allocated'),
n AS (SELECT AccommodationID, NumberOfPeople, s.RoomID AS RoomID,
             CAST(UNNEST(generate_series(CAST(s.CheckInDate AS TIMESTAMP), s.CheckOutDate - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS Night
      FROM s WHERE s.RoomID IS NOT NULL AND s.CheckInDate < s.CheckOutDate),
r AS (SELECT Night, RoomID, count(*) AS n, count(DISTINCT AccommodationID) AS requests FROM n GROUP BY ALL),
p AS (SELECT Night, sum(NumberOfPeople) AS People FROM (SELECT DISTINCT Night, AccommodationID, NumberOfPeople FROM n) GROUP BY Night)
SELECT Night, CAST(sum(r.n) AS BIGINT) AS Stays, count(*) AS RoomsUsed, count(*) FILTER (WHERE requests > 1) AS DoubleBookedRooms,
       CAST(any_value(People) AS BIGINT) AS People
FROM r JOIN p USING (Night) GROUP BY Night
"""

CHECK_IN_SQL = """
WITH s AS (SELECT AccommodationStatus, UNNEST(stays) AS s FROM lodging)
SELECT s.s.AllocationID AS AllocationID,
       CASE WHEN lower(trim(AccommodationStatus)) IS DISTINCT FROM 'allocated' THEN 'not_allocated'
            WHEN s.s.checkin IS NULL THEN 'created' ELSE 'updated' END AS Decision,
       CASE WHEN lower(trim(AccommodationStatus)) = 'allocated' THEN 'Checked In' END AS NewStatus,
       CASE WHEN lower(trim(AccommodationStatus)) IS DISTINCT FROM 'allocated' THEN NULL
            WHEN s.s.checkin IS NULL THEN TIMESTAMP '2026-01-15 12:00:00'
            ELSE s.s.checkin.ActualCheckinDate END AS ActualCheckinDate
FROM s
WHERE s.s.CheckInDate <= DATE '2026-01-15'
  AND (s.s.checkin IS NULL OR s.s.checkin.Status IS NULL OR lower(trim(s.s.checkin.Status)) = 'reserved')
"""

CHECK_OUT_SQL = """
WITH s AS (SELECT UNNEST(stays) AS s FROM lodging),
busy AS (SELECT DISTINCT s.s.RoomID AS RoomID FROM s
         WHERE lower(trim(s.s.checkin.Status)) = 'checked in' AND s.s.CheckOutDate > DATE '2026-01-15')
SELECT s.s.AllocationID AS AllocationID, s.s.RoomID AS RoomID, 'Checked Out' AS NewStatus,
       TIMESTAMP '2026-01-15 12:00:00' AS ActualCheckoutDate,
       (s.s.CheckOutDate < DATE '2026-01-15' AND s.s.RoomID IS NOT NULL
        AND s.s.RoomID NOT IN (SELECT RoomID FROM busy WHERE RoomID IS NOT NULL)) AS RoomFreed
FROM s
WHERE lower(trim(s.s.checkin.Status)) = 'checked in' AND s.s.CheckOutDate <= DATE '2026-01-15'
"""
