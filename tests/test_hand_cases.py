"""Hand-worked cases for the documented quirks of the reports and rules.

All names, ids and amounts below are made up for the tests.
"""

from pyspark.sql import functions as F

from convene.operators import catalog, changes, judging, lodging, reports, scheduling, workflows
from tests.tables import d, hours, table, ts

AS_OF = "2026-01-15 12:00:00"


def some_contests(spark):
    rows = [
        dict(Event_ID=11, EventName="Kite race", EventDateTime=ts("2025-09-14 13:00"), RegistrationFee=35, CategoryID=4,
             MaxParticipants=12),
        dict(Event_ID=12, EventName="Sand castles", EventDateTime=ts("2026-08-21 10:30"), RegistrationFee=8,
             CategoryID=4, MaxParticipants=90),
        dict(Event_ID=13, EventName="Night quiz", EventDateTime=ts("2025-11-30 20:00"), RegistrationFee=61, CategoryID=2,
             MaxParticipants=None),
    ]
    return table(spark, "contests", rows)


def all_categories(spark):
    names = ["Tech Events", "Business Competitions", "Gaming Tournaments", "General Events"]
    return table(spark, "categories", [dict(CategoryID=i + 1, CategoryName=n) for i, n in enumerate(names)])


def test_event_report_charges_one_fee_without_entries(spark):
    empty = table(spark, "entries", [])
    rows = {r.Event_ID: r for r in reports.event_report(some_contests(spark), empty, all_categories(spark), AS_OF)
            .collect()}
    assert [float(rows[i].Revenue) for i in (11, 12, 13)] == [35, 8, 61]
    assert all(rows[i].ParticipantCount == 0 and float(rows[i].BilledRevenue) == 0 for i in rows)
    assert rows[12].Status == "Upcoming" and rows[11].Status == "Completed"


def test_event_report_counts_entries(spark):
    entries = table(spark, "entries", [dict(RegistrationID=i, EventID=13, PaymentStatus="Pending") for i in range(4)])
    row = [r for r in reports.event_report(some_contests(spark), entries, all_categories(spark), AS_OF).collect()
           if r.Event_ID == 13][0]
    assert row.ParticipantCount == 4 and float(row.Revenue) == 244


def test_financial_report_without_sponsors_and_guests(spark):
    contracts = table(spark, "contracts", [])
    packages = table(spark, "packages", [dict(PackageID=1, PackageName="Title Sponsor", PackageCost=3300)])
    rooms = table(spark, "rooms", [dict(RoomID=i, Capacity=2, Price=48, AvailabilityStatus="Available")
                                   for i in range(7)])
    got = {r.Category: (float(r.Amount), r.Percentage)
           for r in reports.financial_report(some_contests(spark), contracts, packages, rooms).collect()}
    assert got == {"Event Registration": (104.0, 100.0), "Sponsorship": (0.0, 0.0), "Accommodation": (0.0, 0.0)}


def test_occupancy_summary(spark):
    rooms = table(spark, "rooms", [dict(RoomID=i, AvailabilityStatus="Occupied" if i < 3 else " available ")
                                   for i in range(12)])
    r = reports.occupancy_summary(rooms).collect()[0]
    assert (r.TotalRooms, r.OccupiedRooms, r.AvailableRooms, r.OccupancyRate) == (12, 3, 9, 25.0)
    empty = reports.occupancy_summary(table(spark, "rooms", [])).collect()[0]
    assert empty.OccupancyRate == 0.0


def test_university_demographics_counts_joined_rows(spark):
    accounts = table(spark, "accounts", [
        dict(UserID=1, UserName="p1", Email="p1@x", participant=dict(Participant_ID=10, University="U")),
        dict(UserID=2, UserName="p2", Email="p2@x", participant=dict(Participant_ID=11, University="U")),
        dict(UserID=3, UserName="p3", Email="p3@x", participant=dict(Participant_ID=12, University=None)),
        dict(UserID=4, UserName="p4", Email="p4@x", participant=dict(Participant_ID=13, University="Unknown")),
    ])
    entries = table(spark, "entries", [dict(RegistrationID=i, EventID=i, ParticipantID=10, PaymentStatus="Paid")
                                       for i in (1, 2, 3)])
    got = {r.RawUniversity: r for r in reports.university_demographics(accounts, entries).collect()}
    assert (got["U"].ParticipantCount, got["U"].EventCount, got["U"].DistinctParticipants) == (4, 3, 2)
    assert got[None].University == "Unknown" and got["Unknown"].University == "Unknown"


def test_category_event_counts_keep_zeros(spark):
    got = {r.CategoryID: r.EventCount
           for r in reports.category_event_counts(all_categories(spark), some_contests(spark)).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 2}


def bookings(spark, spans):
    return table(spark, "bookings", [
        dict(ScheduleID=i, ScheduleDate=d("2026-03-01"), StartTime=hours(s), EndTime=hours(e), VenueID=1,
             Event_RoundID=100) for i, s, e in spans
    ])


def one_round_contest(spark):
    return table(spark, "contests", [dict(Event_ID=1, EventName="A", EventDateTime=ts("2026-03-01 09:00"),
                                          rounds=[dict(RoundID=100, RoundName="Prelims")], panel=[])])


def test_schedule_conflicts_overlap_modes(spark):
    c = one_round_contest(spark)
    contained = bookings(spark, [(1, 9, 13), (2, 10, 11)])
    assert scheduling.schedule_conflicts(contained, c, "endpoint").count() == 0
    assert scheduling.schedule_conflicts(contained, c, "closed").count() == 1
    swapped = bookings(spark, [(2, 9, 13), (1, 10, 11)])
    assert scheduling.schedule_conflicts(swapped, c, "endpoint").count() == 1
    assert scheduling.schedule_conflicts(swapped, c, "closed").count() == 1


def test_booking_conflicts_and_free_slots(spark):
    stored = bookings(spark, [(1, 10, 11)])
    proposed = stored.select(F.lit(1).cast("long").alias("VenueID"), "ScheduleDate",
                             F.lit(hours(11)).alias("StartTime"), F.lit(hours(12)).alias("EndTime"))
    assert scheduling.booking_conflicts(stored, proposed).count() == 1
    venues = table(spark, "venues", [dict(Venue_ID=1, VenueName="Hall", Status="Available")])
    slots = [r.SlotLabel for r in scheduling.free_slots(stored, venues).collect()]
    assert len(slots) == 13 and "11:00" in slots and "10:00" not in slots
    half = bookings(spark, [(1, 10.5, 11.5)])
    assert scheduling.free_slots(half, venues).count() == 12


def test_admit_bookings_in_order(spark):
    b = bookings(spark, [(1, 9, 11), (2, 10, 13), (3, 12, 14)])
    got = {r.ScheduleID: r.Decision for r in scheduling.admit_bookings(b, "2026-01-15").collect()}
    assert got == {1: "admitted", 2: "clash", 3: "admitted"}
    past = bookings(spark, [(1, 9, 11)]).withColumn("ScheduleDate", F.lit(d("2025-01-01")))
    assert scheduling.admit_bookings(past, "2026-01-15").collect()[0].Decision == "past"
    bad = bookings(spark, [(1, 11, 9)])
    assert scheduling.admit_bookings(bad, "2026-01-15").collect()[0].Decision == "bad_time"


def test_admit_registrations_capacity_and_repeats(spark):
    contests = table(spark, "contests", [dict(Event_ID=1, EventName="A", EventDateTime=ts("2026-01-01 09:00"),
                                              MaxParticipants=2, rounds=[], panel=[])])
    people = [("a", 1), ("a", 2), ("b", 3), ("c", 4)]
    ids = {"a": 10, "b": 11, "c": 12}
    entries = table(spark, "entries", [dict(RegistrationID=r, EventID=1, ParticipantID=ids[p], PaymentStatus="Pending")
                                       for p, r in people] + [dict(RegistrationID=9, EventID=7, PaymentStatus="Paid")])
    got = {r.RegistrationID: r.Decision for r in workflows.admit_registrations(entries, contests).collect()}
    assert got == {1: "admitted", 2: "duplicate", 3: "admitted", 4: "full", 9: "unknown_event"}


def test_generate_rounds_names(spark):
    c = one_round_contest(spark)
    assert judging.generate_rounds(c, 0).count() == 0
    assert [r.RoundName for r in judging.generate_rounds(c, 2).orderBy("RoundNumber").collect()] == \
        ["Prelims", "Semi-Finals"]
    four = judging.generate_rounds(c, 4).orderBy("RoundNumber").collect()
    assert four[-1].RoundName == "Round 4"
    assert all(r.RoundID > 100 for r in four) and len({r.RoundID for r in four}) == 4


def test_record_evaluations_last_accepted_wins(spark):
    accounts = table(spark, "accounts", [dict(UserID=1, UserName="j", Email="j@x", judge=dict(JudgeID=5))])
    scores = table(spark, "scores", [
        dict(EvaluationID=1, JudgeID=5, ParticipantID=9, RoundID=3, TechnicalScore=80, PresentationScore=90,
             InnovationScore=100, Score=90.0, EvaluationDate=ts("2025-01-01 10:00")),
        dict(EvaluationID=2, JudgeID=5, ParticipantID=9, RoundID=3, TechnicalScore=60, PresentationScore=70,
             InnovationScore=80, Score=70.0, EvaluationDate=ts("2025-01-02 10:00")),
        dict(EvaluationID=3, JudgeID=5, ParticipantID=9, RoundID=3, TechnicalScore=101, PresentationScore=70,
             InnovationScore=80, Score=83.7, EvaluationDate=ts("2025-01-03 10:00")),
        dict(EvaluationID=4, JudgeID=6, ParticipantID=9, RoundID=3, TechnicalScore=1, PresentationScore=1,
             InnovationScore=1, Score=1.0, EvaluationDate=ts("2025-01-03 10:00")),
    ])
    rows = judging.record_evaluations(scores, accounts).collect()
    assert len(rows) == 1 and rows[0].Score == 70.0 and rows[0].EvaluationID == 2
    reasons = {r.EvaluationID: r.Reason for r in judging.rejected_evaluations(scores, accounts).collect()}
    assert reasons == {3: "out_of_range", 4: "not_a_judge"}


def test_leaderboard_ties_share_rank(spark):
    contests = table(spark, "contests", [dict(Event_ID=1, EventName="A", EventDateTime=ts("2026-01-01 09:00"),
                                              rounds=[dict(RoundID=7, RoundName="Prelims")], panel=[])])
    entries = table(spark, "entries", [dict(RegistrationID=i, EventID=1, ParticipantID=i, PaymentStatus="Paid")
                                       for i in (1, 2, 3, 4)])
    scores = table(spark, "scores", [
        dict(EvaluationID=p, JudgeID=1, ParticipantID=p, RoundID=7, TechnicalScore=s, PresentationScore=s,
             InnovationScore=s, Score=float(s), EvaluationDate=ts("2025-01-01 10:00"))
        for p, s in ((1, 90), (2, 90), (3, 80))
    ])
    ranks = {r.ParticipantID: r.Rank for r in judging.leaderboard(contests, entries, scores).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}
    winners = {r.ParticipantID for r in judging.winners(contests, entries, scores).collect()}
    assert winners == {1, 2}


def guest_rooms(spark):
    """Three doubles (rooms 1-3), three triples (4-6) and two rooms for six (7, 8), all made up."""
    kinds = [(2, 60)] * 3 + [(3, 110)] * 3 + [(6, 240)] * 2
    return table(spark, "rooms", [dict(RoomID=i, Capacity=n, Price=price, AvailabilityStatus="Available")
                                  for i, (n, price) in enumerate(kinds, 1)])


def requests(spark, parties):
    return table(spark, "lodging", [dict(AccommodationID=i + 1, AccommodationStatus="Requested", NumberOfPeople=n,
                                         Budget=b, RegistrationID=i + 1, stays=[])
                                    for i, (n, b) in enumerate(parties)])


def test_suggest_rooms_rules(spark):
    parties = [(2, 120), (7, 120), (1, 50), (16, 120), (5, 900)]
    by = {}
    for r in lodging.suggest_rooms(requests(spark, parties), guest_rooms(spark)).collect():
        by.setdefault(r.AccommodationID, []).append((r.RoomID, r.Decision))
    # The dearest room that holds the party; for seven people all triples, since no room in budget holds them.
    assert by[1] == [(4, "suggested")] and by[5] == [(7, "suggested")]
    assert sorted(by[2]) == [(4, "suggested"), (5, "suggested"), (6, "suggested")]
    assert by[3] == [(None, "no_room_in_budget")]
    # Doubles and triples sleep fifteen.
    assert by[4] == [(None, "not_enough_capacity")]


def test_allocate_rooms_uses_rooms_up(spark):
    got = lodging.allocate_rooms(requests(spark, [(2, 120)] * 7), guest_rooms(spark)).collect()
    by = {r.AccommodationID: r.RoomID for r in got}
    assert [by[i] for i in range(1, 8)] == [4, 5, 6, 1, 2, 3, None]


def stay(spark, status, checkin_status, check_in, check_out, room=1, alloc=1, actual=None):
    rec = None if checkin_status is None else dict(CheckinID=alloc, ActualCheckinDate=actual, Status=checkin_status)
    return dict(AccommodationID=alloc, AccommodationStatus=status, NumberOfPeople=2, Budget=500, RegistrationID=alloc,
                stays=[dict(AllocationID=alloc, RoomID=room, CheckInDate=d(check_in), CheckOutDate=d(check_out),
                            checkin=rec)])


def test_check_out_keeps_room_until_stay_is_over(spark):
    lodge = table(spark, "lodging", [
        stay(spark, "Allocated", "Checked In", "2026-01-13", "2026-01-15", room=1, alloc=1),
        stay(spark, "Allocated", "Checked In", "2026-01-10", "2026-01-14", room=2, alloc=2),
        stay(spark, "Allocated", "Checked In", "2026-01-10", "2026-01-14", room=3, alloc=3),
        stay(spark, "Allocated", "Checked In", "2026-01-12", "2026-01-20", room=3, alloc=4),
    ])
    got = {r.AllocationID: r.RoomFreed for r in lodging.check_out(lodge, AS_OF).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_check_in_decisions(spark):
    lodge = table(spark, "lodging", [
        stay(spark, "Allocated", None, "2026-01-14", "2026-01-16", alloc=1),
        stay(spark, " allocated", "Reserved", "2026-01-15", "2026-01-16", alloc=2, actual=ts("2026-01-14 08:00")),
        stay(spark, "Requested", None, "2026-01-10", "2026-01-16", alloc=3),
        stay(spark, "Allocated", None, "2026-01-16", "2026-01-17", alloc=4),
        stay(spark, "Allocated", "Checked In", "2026-01-10", "2026-01-17", alloc=5),
    ])
    got = {r.AllocationID: (r.Decision, r.ActualCheckinDate) for r in lodging.check_in(lodge, AS_OF).collect()}
    assert got == {1: ("created", ts(AS_OF)), 2: ("updated", ts("2026-01-14 08:00")), 3: ("not_allocated", None)}


def test_payment_propagation_normalises_status(spark):
    entries = table(spark, "entries", [dict(RegistrationID=1, EventID=1, PaymentStatus="paid "),
                                       dict(RegistrationID=2, EventID=1, PaymentStatus="Paid"),
                                       dict(RegistrationID=3, EventID=1, PaymentStatus="Pending")])
    contracts = table(spark, "contracts", [dict(ContractID=5, ContractDate=d("2025-01-01"), ContractStatus="Signed",
                                                PaymentStatus="Pending", SponsorID=1, PackageID=1)])
    pays = table(spark, "payments", [
        dict(Payment_ID=1, Amount=10, PaymentDate=ts("2025-01-01 00:00"), PaymentType="Online", RegistrationID=1,
             ContractID=5),
        dict(Payment_ID=2, Amount=10, PaymentDate=ts("2025-01-01 00:00"), PaymentType="Online", RegistrationID=2),
        dict(Payment_ID=3, Amount=0, PaymentDate=ts("2025-01-01 00:00"), PaymentType="Online", RegistrationID=3),
    ])
    got = {(r.TableName, r.RecordID): r.OldStatus
           for r in changes.payment_propagation(pays, entries, contracts).collect()}
    assert got == {("entries", 1): "paid ", ("contracts", 5): "Pending"}


def test_assign_judges_seat_rules(spark):
    accounts = table(spark, "accounts", [dict(UserID=i, UserName=f"j{i}", Email=f"j{i}@x", judge=dict(JudgeID=i))
                                         for i in (1, 2, 3)])
    contests = table(spark, "contests", [dict(Event_ID=1, EventName="A", EventDateTime=ts("2026-01-01 09:00"),
                                              rounds=[], panel=[
        dict(JudgeID=1, JudgeRole="Head Judge"), dict(JudgeID=9, JudgeRole="Panel Member"),
        dict(JudgeID=2, JudgeRole="head judge"), dict(JudgeID=1, JudgeRole="Panel Member"),
        dict(JudgeID=2, JudgeRole="Head Judge"), dict(JudgeID=2, JudgeRole="Panel Member"),
        dict(JudgeID=3, JudgeRole="Assistant Judge")])])
    got = [r.Decision for r in judging.assign_judges(contests, accounts).orderBy("Seat").collect()]
    assert got == ["assigned", "unknown_judge", "bad_role", "duplicate", "second_head", "assigned", "assigned"]


def test_sponsor_details_takes_lowest_ids(spark):
    accounts = table(spark, "accounts", [dict(UserID=1, UserName="s", Email="s@x",
                                              sponsor=dict(Sponsor_ID=1, CompanyName="Acme"))])
    packages = table(spark, "packages", [dict(PackageID=1, PackageName="Gold Sponsor", PackageCost=7000)])
    contracts = table(spark, "contracts", [dict(ContractID=i, ContractDate=d("2025-01-01"), ContractStatus="Signed",
                                                PaymentStatus="Paid", SponsorID=1, PackageID=1)
                                           for i in range(30, 0, -1)])
    got = [r.ContractID for r in catalog.sponsor_details(contracts, accounts, packages).collect()]
    assert sorted(got) == list(range(1, 11))


def test_register_parties_all_or_nothing(spark):
    from convene.operators import parties

    contests = table(spark, "contests", [dict(Event_ID=1, EventName="A", EventDateTime=ts("2026-01-01 09:00"),
                                              MaxParticipants=3, rounds=[], panel=[])])
    accounts = table(spark, "accounts", [dict(UserID=i, UserName=f"u{i}", Email=f"u{i}@example.test",
                                              participant=dict(Participant_ID=i)) for i in range(1, 6)])
    held = table(spark, "entries", [dict(RegistrationID=1, EventID=1, ParticipantID=5, PaymentStatus="Paid")])
    reqs = spark.createDataFrame([
        (1, 1, "Red", "u1@example.test", ["u2@example.test", "new@example.test"], None, "Online"),
        (2, 1, None, "u3@example.test", [], None, "Online"),
        (3, 1, None, "u4@example.test", [], None, "Online"),
        (4, 1, None, "u3@example.test", [], None, "Online"),
        (5, 1, "Blue", "u5@example.test", ["x"], None, "Online"),
        (6, 2, None, "u1@example.test", [], None, "Online"),
    ], parties.PARTY_SCHEMA)
    got = {r.seq: r.Decision for r in parties.register_parties(reqs, contests, held, accounts).collect()}
    assert got == {1: "full", 2: "admitted", 3: "admitted", 4: "duplicate", 5: "already_registered",
                   6: "unknown_event"}


def test_optional_filters_narrow_the_listing(spark, sf001):
    from convene.sources import Tables

    t = Tables(spark, sf001)
    full = judging.round_scores(t.contests, t.entries, t.accounts, t.scores)
    rid = full.select("RoundID").first().RoundID
    one = judging.round_scores(t.contests, t.entries, t.accounts, t.scores, round_id=rid)
    assert sorted(one.collect()) == sorted(full.where(F.col("RoundID") == rid).collect())
    stats = reports.event_statistics(t.contests, t.entries, t.payments, t.scores)
    single = reports.event_statistics(t.contests, t.entries, t.payments, t.scores, event_id=1)
    assert single.collect() == stats.where("Event_ID = 1").collect()
    staff = catalog.event_catalog(t.contests, t.categories, role="Event Organizer")
    assert {r.Audience for r in staff.collect()} == {"staff"}
    public = catalog.event_catalog(t.contests, t.categories, role="Judge").collect()
    assert {r.Audience for r in public} == {"public"} and all(r.Rules is None for r in public)
    panel = catalog.judge_panel(t.contests, t.accounts, event_id=1).collect()
    assert panel and all(r.Event_ID == 1 for r in panel)
    work = judging.judge_worklist(t.contests, t.entries, t.accounts, t.scores, round_id=rid)
    assert sorted(work.collect()) == sorted(
        judging.judge_worklist(t.contests, t.entries, t.accounts, t.scores).where(F.col("RoundID") == rid).collect())


def test_booking_requests_against_stored(spark):
    stored = bookings(spark, [(1, 10, 11)])
    proposals = spark.createDataFrame([
        (1, 1, d("2026-03-01"), hours(11), hours(12)), (2, 1, d("2026-03-01"), hours(12), hours(13)),
        (3, 1, d("2025-03-01"), hours(9), hours(10)), (4, 1, d("2026-03-01"), hours(15), hours(14)),
    ], "seq long, VenueID long, ScheduleDate date, StartTime int, EndTime int")
    got = {r.seq: r.Decision for r in scheduling.check_booking_requests(stored, proposals, "2026-01-15").collect()}
    assert got == {1: "clash", 2: "free", 3: "past", 4: "bad_time"}


def test_command_line_lists_and_runs(spark, sf001, capsys):
    from convene.__main__ import jobs, main

    table = jobs()
    assert "event_report" in table and "write_check_in" in table and not table["event_report"][1]
    assert main(["run", "occupancy_summary", sf001]) == 0
    assert "TotalRooms" in capsys.readouterr().out


def test_party_rows_write_one_entry_per_person_and_one_payment(spark):
    from decimal import Decimal

    from convene.operators import parties

    contests = table(spark, "contests", [dict(Event_ID=1, EventName="A", EventDateTime=ts("2026-01-01 09:00"),
                                              rounds=[], panel=[])])
    accounts = table(spark, "accounts", [dict(UserID=i, UserName=f"u{i}", Email=f"u{i}@example.test",
                                              participant=dict(Participant_ID=i)) for i in range(1, 4)])
    stored = table(spark, "entries", [dict(RegistrationID=50, EventID=9, TeamID=7, ParticipantID=3,
                                           PaymentStatus="Paid")])
    pays = table(spark, "payments", [dict(Payment_ID=70, Amount=1, PaymentDate=ts("2025-01-01 00:00"),
                                          PaymentType="Online", RegistrationID=50)])
    reqs = spark.createDataFrame([
        (1, 1, "Red", "u1@example.test", ["u2@example.test", "new@example.test"], Decimal("300"), "Online"),
        (2, 1, None, "u3@example.test", [], Decimal("0"), "Manual"),
    ], parties.PARTY_SCHEMA)
    d = parties.register_parties(reqs, contests, stored, accounts)
    temporary = parties.temporary_participants(reqs, d, accounts)
    teams = spark.createDataFrame([], "TeamID long, TeamName string")
    new_entries, new_payments, _ = parties.party_rows(reqs, d, accounts, stored, pays, teams, temporary, AS_OF)
    rows_ = sorted(new_entries.collect(), key=lambda r: r.RegistrationID)
    assert [r.RegistrationID for r in rows_] == [51, 52, 53, 54]
    assert [r.ParticipantID for r in rows_] == [1, 2, 4, 3] and [r.TeamID for r in rows_] == [8, 8, 8, None]
    got = new_payments.collect()
    assert len(got) == 1 and got[0].Payment_ID == 71 and got[0].RegistrationID == 51


def test_sessions_of_busy_contests_are_counted_not_paired(spark):
    # A hundred thousand sessions each, all at ten: ten thousand million pairs.
    n = 100_000
    contests = table(spark, "contests", [
        dict(Event_ID=i, EventName=f"Contest {i}", EventDateTime=ts("2026-01-01 09:00"), rounds=[dict(RoundID=i, RoundName="Prelims")], panel=[])
        for i in (1, 2, 3)])
    bookings = spark.range(2 * n).selectExpr(
        "id AS ScheduleID", "DATE'2026-01-01' AS ScheduleDate", "36000 AS StartTime", "39600 AS EndTime", "1L AS VenueID", "id % 2 + 1 AS Event_RoundID")
    late = table(spark, "bookings", [  # back to back with the others, then one that overlaps them by a second
        dict(ScheduleID=-1, ScheduleDate=d("2026-01-01"), StartTime=39600, EndTime=43200, VenueID=1, Event_RoundID=3),
        dict(ScheduleID=-2, ScheduleDate=d("2026-01-01"), StartTime=39599, EndTime=43200, VenueID=1, Event_RoundID=3)])
    entries = table(spark, "entries", [dict(RegistrationID=i, EventID=i, ParticipantID=7, PaymentStatus="Paid") for i in (1, 2, 3)])
    found = scheduling.timetable_clashes(bookings.unionByName(late), contests, entries).collect()
    assert {(r.PersonID, r.EventID1, r.EventID2, r.FirstClash, r.Clashes) for r in found} == {
        (7, 1, 2, d("2026-01-01"), n * n), (7, 1, 3, d("2026-01-01"), n), (7, 2, 3, d("2026-01-01"), n)}
    assert len(found) == 3
