"""Order-dependent operators against straightforward Python replays of their rules."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from convene.functions import global_position, ordered_position, rank_desc
from convene.operators import catalog, judging, lodging, scheduling, workflows
from convene.sources import Tables

TODAY = "2026-01-15"


@pytest.fixture(params=["sf001", "odd"])
def tables(request, spark):
    return Tables(spark, request.getfixturevalue(request.param))


def _norm(s):
    return None if s is None else s.strip().lower()


def test_admit_bookings_matches_replay(tables):
    rows = sorted(tables.bookings.collect(), key=lambda r: r.ScheduleID)
    admitted, want = {}, {}
    import datetime as dt
    today = dt.date.fromisoformat(TODAY)
    for r in rows:
        if r.ScheduleDate < today:
            want[r.ScheduleID] = "past"
        elif r.EndTime <= r.StartTime:
            want[r.ScheduleID] = "bad_time"
        elif any(r.StartTime <= e and s <= r.EndTime for s, e in admitted.get((r.VenueID, r.ScheduleDate), [])):
            want[r.ScheduleID] = "clash"
        else:
            want[r.ScheduleID] = "admitted"
            admitted.setdefault((r.VenueID, r.ScheduleDate), []).append((r.StartTime, r.EndTime))
    got = {r.ScheduleID: r.Decision for r in scheduling.admit_bookings(tables.bookings, TODAY).collect()}
    assert got == want


def test_one_busy_hall_is_decided_in_order(spark):
    """Many requests for one hall and day, repeated rows and open ends among them. All are made up."""
    rng = random.Random(8)
    rows = []
    for i in range(20_000):
        start = rng.randrange(8 * 3600, 21 * 3600, 60)
        rows.append((i, 1, start, start + rng.randrange(60, 7200, 60)))
    rows += [rows[0], (20_000, 1, None, 36_000), (20_001, 1, 36_000, None)]
    bookings = spark.createDataFrame(rows, "ScheduleID long, VenueID long, StartTime int, EndTime int") \
        .withColumn("ScheduleDate", F.to_date(F.lit("2026-03-01")))
    admitted, want = [], Counter()
    for i, _, start, end in sorted(rows, key=lambda r: r[0]):
        whole = start is not None and end is not None
        clash = whole and any(start <= e and s <= end for s, e in admitted)
        want[i, "clash" if clash else "admitted"] += 1
        if whole and not clash:
            admitted.append((start, end))
    got = Counter((r.ScheduleID, r.Decision) for r in scheduling.admit_bookings(bookings, TODAY).collect())
    assert got == want


def test_admit_registrations_matches_replay(tables):
    caps = {r.Event_ID: r.MaxParticipants for r in tables.contests.collect()}
    seen, admitted, want = set(), {}, {}
    for r in sorted(tables.entries.collect(), key=lambda r: r.RegistrationID):
        if r.EventID not in caps:
            want[r.RegistrationID] = "unknown_event"
            continue
        if r.ParticipantID is not None and (r.EventID, r.ParticipantID) in seen:
            want[r.RegistrationID] = "duplicate"
            continue
        if r.ParticipantID is not None:
            seen.add((r.EventID, r.ParticipantID))
        cap = caps[r.EventID]
        if cap is None or admitted.get(r.EventID, 0) < cap:
            admitted[r.EventID] = admitted.get(r.EventID, 0) + 1
            want[r.RegistrationID] = "admitted"
        else:
            want[r.RegistrationID] = "full"
    got = {r.RegistrationID: r.Decision for r in workflows.admit_registrations(tables.entries, tables.contests).collect()}
    assert got == want


def test_assign_judges_matches_replay(tables):
    judges = {r.judge.JudgeID for r in tables.accounts.collect() if r.judge is not None}
    want = {}
    for c in tables.contests.collect():
        seated, head = set(), False
        for i, p in enumerate(c.panel or [], start=1):
            if p.JudgeID not in judges:
                dec = "unknown_judge"
            elif p.JudgeRole not in ("Head Judge", "Assistant Judge", "Panel Member"):
                dec = "bad_role"
            elif p.JudgeID in seated:
                dec = "duplicate"
            elif p.JudgeRole == "Head Judge" and head:
                dec = "second_head"
            else:
                dec = "assigned"
                seated.add(p.JudgeID)
                head = head or p.JudgeRole == "Head Judge"
            want[(c.Event_ID, i)] = dec
    got = {(r.Event_ID, r.Seat): r.Decision for r in judging.assign_judges(tables.contests, tables.accounts).collect()}
    assert got == want


def _ordered_requests(accounts, kind):
    out = []
    for a in accounts:
        for q in a.requests or []:
            if q.Kind == kind:
                out.append((a, q))
    return sorted(out, key=lambda x: (x[1].RequestTimestamp is None, x[1].RequestTimestamp or 0, x[1].RequestID,
                                      x[0].UserID))


def test_approve_role_requests_matches_replay(tables):
    accounts = tables.accounts.collect()
    has_judge = {a.UserID for a in accounts if a.judge is not None}
    has_sponsor = {a.UserID for a in accounts if a.sponsor is not None}
    placeholder = any(a.sponsor is not None and a.sponsor.CompanyName is not None
                      and a.sponsor.CompanyName.lower() == "not specified" for a in accounts)
    want = {}
    for a, q in _ordered_requests(accounts, "role"):
        if q.Status not in (None, "Pending"):
            continue
        role, reason = q.RequestedRole, None
        if role == "Judge":
            if a.UserID in has_judge:
                reason = "judge_record_exists"
            else:
                has_judge.add(a.UserID)
        elif role == "Sponsor":
            if a.UserID in has_sponsor:
                reason = "sponsor_record_exists"
            elif placeholder:
                reason = "company_name_taken"
            else:
                has_sponsor.add(a.UserID)
                placeholder = True
        elif role != "Event Organizer":
            reason = "unknown_role"
        want[(q.RequestID, a.UserID)] = reason
    got = {(r.RequestID, r.UserID): r.Reason for r in workflows.approve_role_requests(tables.accounts).collect()}
    assert got == want


def test_onboard_sponsors_matches_replay(tables):
    accounts = tables.accounts.collect()
    packages = {r.PackageID for r in tables.packages.collect()}
    holders = {}
    for a in accounts:
        if a.sponsor is not None and a.sponsor.CompanyName is not None:
            holders.setdefault(a.sponsor.CompanyName.lower(), set()).add(a.UserID)
    claimed, want = {}, {}
    for a, q in _ordered_requests(accounts, "sponsorship"):
        if q.Status != "Approved":
            continue
        name = None if q.CompanyName is None else q.CompanyName.lower()
        if q.PackageID not in packages:
            dec = "unknown_package"
        elif name is not None and (holders.get(name, set()) - {a.UserID}):
            dec = "company_taken"
        elif name is not None and claimed.get(name, a.UserID) != a.UserID:
            dec = "company_taken"
        else:
            dec = "onboarded"
            if name is not None:
                claimed[name] = a.UserID
        want[(q.RequestID, a.UserID)] = dec
    got = workflows.onboard_sponsors(tables.accounts, tables.packages, tables.contracts, TODAY).collect()
    assert {(r.RequestID, r.UserID): r.Decision for r in got} == want
    ids = [r.ContractID for r in got if r.Decision == "onboarded"]
    top = max(r.ContractID for r in tables.contracts.collect())
    assert len(set(ids)) == len(ids) and all(i > top for i in ids)


def _pool(rooms):
    return [(r.RoomID, r.Capacity, float(r.Price)) for r in rooms
            if _norm(r.AvailabilityStatus) == "available" and r.Capacity is not None and r.Price is not None]


def _choose(pool, n, budget):
    cand = [x for x in pool if x[2] <= budget]
    if not cand:
        return None, "no_room_in_budget"
    fit = [x for x in cand if x[1] >= n]
    if fit:
        best = sorted(fit, key=lambda x: (-x[2], x[0]))[0]
        return [best[0]], None
    taken, total = [], 0
    for x in sorted(cand, key=lambda x: (-x[1], -x[2], x[0])):
        if total >= n:
            break
        taken.append(x)
        total += x[1]
    if total < n:
        return None, "not_enough_capacity"
    return [x[0] for x in taken], None


def _open_requests(lodging_rows):
    return sorted([r for r in lodging_rows if _norm(r.AccommodationStatus) == "requested"],
                  key=lambda r: r.AccommodationID)


def test_suggest_rooms_matches_brute_force(tables):
    pool = _pool(tables.rooms.collect())
    want = set()
    for r in _open_requests(tables.lodging.collect()):
        rooms, why = _choose(pool, r.NumberOfPeople, float(r.Budget))
        if rooms is None:
            want.add((r.AccommodationID, None, why))
        else:
            want |= {(r.AccommodationID, x, "suggested") for x in rooms}
    got = {(r.AccommodationID, r.RoomID, r.Decision) for r in lodging.suggest_rooms(tables.lodging, tables.rooms).collect()}
    assert got == want


def test_allocate_rooms_matches_sequential_replay(tables):
    pool = _pool(tables.rooms.collect())
    want = []
    for r in _open_requests(tables.lodging.collect()):
        rooms, why = _choose(pool, r.NumberOfPeople, float(r.Budget))
        if rooms is None:
            want.append((r.AccommodationID, None, why))
        else:
            want += [(r.AccommodationID, x, "allocated") for x in rooms]
            pool = [x for x in pool if x[0] not in set(rooms)]
    got = [(r.AccommodationID, r.RoomID, r.Decision) for r in lodging.allocate_rooms(tables.lodging, tables.rooms).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    given = [x[1] for x in got if x[1] is not None]
    assert len(given) == len(set(given))


def test_positions_and_ranks(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("k"), (F.col("id") * 7919 % 100003).alias("v"), (F.col("id") % 13).alias("score")
    )
    rows = df.collect()
    got = {(r.k, r.v): r.position for r in ordered_position(df, ["k"], "v", range_width=97).collect()}
    for k in range(7):
        vs = sorted(r.v for r in rows if r.k == k)
        assert [got[(k, v)] for v in vs] == list(range(1, len(vs) + 1))
    gp = {(r.k, r.v): r.position for r in global_position(df, [F.col("v").desc()], keys=["k"]).collect()}
    for k in range(7):
        vs = sorted((r.v for r in rows if r.k == k), reverse=True)
        assert [gp[(k, v)] for v in vs] == list(range(1, len(vs) + 1))
    rk = {(r.k, r.v): r.Rank for r in rank_desc(df, ["k"], "score").collect()}
    for r in rows:
        assert rk[(r.k, r.v)] == 1 + sum(1 for x in rows if x.k == r.k and x.score > r.score)


def test_request_queue_positions(tables):
    accounts = tables.accounts.collect()
    items = [(a, q) for a in accounts for q in (a.requests or [])]
    want = {}
    for kind in {q.Kind for _, q in items}:
        mine = [(a, q) for a, q in items if q.Kind == kind]
        mine.sort(key=lambda x: (0 if (x[1].Status is None or _norm(x[1].Status) == "pending") else 1,
                                 x[1].RequestTimestamp is None,
                                 -(x[1].RequestTimestamp.timestamp()) if x[1].RequestTimestamp else 0,
                                 x[1].RequestID, x[0].UserID))
        for i, (a, q) in enumerate(mine, start=1):
            want[(kind, q.RequestID, a.UserID)] = i
    got = {(r.Kind, r.RequestID, r.UserID): r.QueuePosition for r in catalog.request_queue(tables.accounts).collect()}
    assert got == want


def test_positions_keep_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v long")
    got = {(r.k, r.v): r.position for r in ordered_position(df, ["k"], "v").collect()}
    assert got == {(None, 1): 1, (None, 2): 2, ("a", 3): 1}
    gp = {(r.k, r.v): r.position for r in global_position(df, [F.col("v").desc()], keys=["k"]).collect()}
    assert gp == {(None, 1): 2, (None, 2): 1, ("a", 3): 1}
    rk = {(r.k, r.v): r.Rank for r in rank_desc(df, ["k"], "v").collect()}
    assert rk == {(None, 1): 2, (None, 2): 1, ("a", 3): 1}
