"""Property tests on small random inputs (all rows are made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from convene.operators import lodging, rows, scheduling, workflows
from tests.tables import table, ts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(caps=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=1, max_size=3),
       reqs=st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 5))), min_size=1, max_size=25))
def test_admissions_equal_one_by_one(spark, caps, reqs):
    contests = table(spark, "contests", [dict(Event_ID=i + 1, EventName="c", EventDateTime=ts("2026-01-01 09:00"),
                                              MaxParticipants=c, rounds=[], panel=[]) for i, c in enumerate(caps)])
    entries = table(spark, "entries", [dict(RegistrationID=i + 1, EventID=e, ParticipantID=p, PaymentStatus="Paid")
                                       for i, (e, p) in enumerate(reqs)])
    got = {r.RegistrationID: r.Decision for r in workflows.admit_registrations(entries, contests).collect()}
    assert len(got) == len(reqs)
    limits = {i + 1: c for i, c in enumerate(caps)}
    seen, taken = set(), {}
    for i, (e, p) in enumerate(reqs, start=1):
        if e not in limits:
            want = "unknown_event"
        elif p is not None and (e, p) in seen:
            want = "duplicate"
        else:
            if p is not None:
                seen.add((e, p))
            if limits[e] is None or taken.get(e, 0) < limits[e]:
                taken[e] = taken.get(e, 0) + 1
                want = "admitted"
            else:
                want = "full"
        assert got[i] == want


@SETTINGS
@given(reqs=st.lists(st.tuples(st.integers(1, 2), st.integers(8, 20), st.integers(0, 4)), min_size=1, max_size=20))
def test_admitted_bookings_never_overlap(spark, reqs):
    bookings = table(spark, "bookings", [
        dict(ScheduleID=i + 1, ScheduleDate=dt.date(2026, 3, 1), StartTime=s * 3600, EndTime=(s + n) * 3600,
             VenueID=v, Event_RoundID=1) for i, (v, s, n) in enumerate(reqs)])
    got = {r.ScheduleID: r.Decision for r in scheduling.admit_bookings(bookings, "2026-01-15").collect()}
    assert len(got) == len(reqs)
    kept = [(v, s * 3600, (s + n) * 3600) for i, (v, s, n) in enumerate(reqs) if got[i + 1] == "admitted"]
    for a in range(len(kept)):
        for b in range(a + 1, len(kept)):
            va, sa, ea = kept[a]
            vb, sb, eb = kept[b]
            assert va != vb or not (sa <= eb and sb <= ea)
    for i, (v, s, n) in enumerate(reqs):
        if got[i + 1] == "clash":
            assert any(v == kv and s * 3600 <= ke and ks <= (s + n) * 3600 for kv, ks, ke in kept)


@SETTINGS
@given(rooms=st.lists(st.tuples(st.integers(0, 5), st.sampled_from([300, 500, 700, 1000])), min_size=1, max_size=15),
       reqs=st.lists(st.tuples(st.integers(1, 9), st.sampled_from([200, 500, 800, 1200])), min_size=1, max_size=15))
def test_no_room_is_given_twice(spark, rooms, reqs):
    room_rows = table(spark, "rooms", [dict(RoomID=i + 1, Capacity=c, Price=p, AvailabilityStatus="Available")
                                       for i, (c, p) in enumerate(rooms)])
    lodge = table(spark, "lodging", [dict(AccommodationID=i + 1, AccommodationStatus="Requested", NumberOfPeople=n,
                                          Budget=b, RegistrationID=i + 1, stays=[]) for i, (n, b) in enumerate(reqs)])
    got = lodging.allocate_rooms(lodge, room_rows).collect()
    given_rooms = [r.RoomID for r in got if r.RoomID is not None]
    assert len(given_rooms) == len(set(given_rooms))
    assert {r.AccommodationID for r in got} == set(range(1, len(reqs) + 1))
    prices = {i + 1: p for i, (_, p) in enumerate(rooms)}
    budgets = {i + 1: b for i, (_, b) in enumerate(reqs)}
    assert all(prices[r.RoomID] <= budgets[r.AccommodationID] for r in got if r.RoomID is not None)


@SETTINGS
@given(entries=st.lists(st.integers(1, 4), min_size=1, max_size=12), doomed=st.sets(st.integers(1, 4), max_size=3))
def test_cascade_leaves_no_orphans(spark, entries, doomed):
    contests = table(spark, "contests", [dict(Event_ID=i, EventName="c", EventDateTime=ts("2026-01-01 09:00"),
                                              rounds=[], panel=[]) for i in range(1, 5)])
    ent = table(spark, "entries", [dict(RegistrationID=i + 1, EventID=e, PaymentStatus="Paid")
                                   for i, e in enumerate(entries)])
    pays = table(spark, "payments", [dict(Payment_ID=i + 1, Amount=1, PaymentDate=ts("2026-01-01 00:00"),
                                          PaymentType="Online", RegistrationID=i + 1) for i in range(len(entries))])
    keys = spark.createDataFrame([(k,) for k in sorted(doomed)] or [(0,)], "Event_ID long")
    out, _ = rows.cascade_delete(dict(contests=contests, entries=ent, payments=pays), "contests", keys)
    alive = {r.Event_ID for r in out["contests"].collect()}
    left = out["entries"].collect()
    assert all(r.EventID in alive for r in left)
    regs = {r.RegistrationID for r in left}
    assert all(r.RegistrationID in regs for r in out["payments"].collect())
    assert len(left) == sum(1 for e in entries if e not in doomed)


@SETTINGS
@given(rows_=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2), st.integers(0, 12), st.integers(0, 12)),
                      min_size=1, max_size=25),
       copies=st.lists(st.integers(0, 24), max_size=3))
def test_clash_counts_match_pairs(spark, rows_, copies):
    data = [(i + 1, v, day, s * 1800, e * 1800) for i, (v, day, s, e) in enumerate(rows_)]
    data += [data[c] for c in copies if c < len(data)]
    bookings = table(spark, "bookings", [
        dict(ScheduleID=i, ScheduleDate=dt.date(2026, 3, day), StartTime=s, EndTime=e, VenueID=v, Event_RoundID=1)
        for i, v, day, s, e in data])
    got = {(r.ScheduleID, r.VenueID): r.ClashCount for r in scheduling.clashing_bookings(bookings).collect()}
    want = {}
    for i, v, day, s, e in set(data):
        n = sum(1 for j, v2, day2, s2, e2 in data
                if (v2, day2) == (v, day) and j != i and s <= e2 and s2 <= e)
        if n:
            want[(i, v)] = n
    assert got == want


def test_clash_counts_count_copies_as_one_booking(spark):
    rows_ = [(1, 9, 11), (2, 10, 12), (2, 10, 12), (3, 13, 11)]
    bookings = table(spark, "bookings", [
        dict(ScheduleID=i, ScheduleDate=dt.date(2026, 3, 1), StartTime=s * 3600, EndTime=e * 3600, VenueID=1,
             Event_RoundID=1) for i, s, e in rows_])
    got = {r.ScheduleID: r.ClashCount for r in scheduling.clashing_bookings(bookings).collect()}
    assert got == {1: 2, 2: 1}
