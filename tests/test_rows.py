"""Generic row operations on small made-up tables."""

from pyspark.sql import functions as F

from convene.operators import rows
from tests.tables import d, table, ts


def venues(spark):
    return table(spark, "venues", [dict(Venue_ID=i, VenueName=f"Hall {i}", Status=s)
                                   for i, s in ((1, "Available"), (2, " booked"), (3, "Under Maintenance"))])


def test_append_rows_gives_fresh_ids_in_order(spark):
    new = spark.createDataFrame([(2, "Annex"), (1, "Dome")], "seq long, VenueName string")
    out = rows.append_rows(venues(spark), new, "Venue_ID", defaults={"Status": F.lit("Available")})
    got = {r.VenueName: (r.Venue_ID, r.Status) for r in out.collect()}
    assert got["Dome"] == (4, "Available") and got["Annex"] == (5, "Available") and len(got) == 5


def test_lookup_status_and_order(spark):
    v = venues(spark)
    assert rows.lookup(v, [1, 3], "Venue_ID").count() == 2
    assert [r.Venue_ID for r in rows.with_status(v, "Status", ["Booked"]).collect()] == [2]
    assert rows.with_status(v, "Status", ["Booked"], negate=True).count() == 2
    order = [r.Status for r in rows.by_priority(v, "Status", ["Under Maintenance", "Available"]).collect()]
    assert order == ["Under Maintenance", "Available", " booked"]


def test_update_transition_upsert_insert(spark):
    v = venues(spark)
    changes = spark.createDataFrame([(1, 1, "Main Hall"), (2, 1, "Great Hall"), (1, 9, "Ghost")],
                                    "seq long, Venue_ID long, VenueName string")
    out, refused = rows.update_rows(v, changes, "Venue_ID")
    assert {r.Venue_ID: r.VenueName for r in out.collect()}[1] == "Great Hall"
    assert [r.Venue_ID for r in refused.collect()] == [9]
    reqs = spark.createDataFrame([(1, 1, "Booked"), (1, 3, "Booked")], "seq long, Venue_ID long, To string")
    moved, no = rows.transition(v, reqs, "Venue_ID", "Status", [("Available", "Booked")])
    assert {r.Venue_ID: r.Status for r in moved.collect()}[1] == "Booked"
    assert [r.Venue_ID for r in no.collect()] == [3]
    new = spark.createDataFrame([(3, "Dome", None, 40, "Available", 1), (3, "Dome 2", None, 50, "Available", 2),
                                 (7, "Tent", None, 10, "Available", 1)],
                                "Venue_ID long, VenueName string, Location string, Capacity int, Status string, seq long")
    up = {r.Venue_ID: r.VenueName for r in rows.upsert(v, new, "Venue_ID").collect()}
    assert up[3] == "Dome 2" and up[7] == "Tent" and len(up) == 4
    ins, refused = rows.insert_if_absent(v, new, ["Venue_ID"])
    assert ins.count() == 4 and {r.Reason for r in refused.collect()} == {"exists"}


def test_cascade_delete_follows_edges_and_restricts(spark):
    contests = table(spark, "contests", [dict(Event_ID=i, EventName="A", EventDateTime=ts("2026-01-01 09:00"),
                                              CategoryID=1, rounds=[], panel=[]) for i in (1, 2)])
    entries = table(spark, "entries", [dict(RegistrationID=10, EventID=1, PaymentStatus="Paid"),
                                       dict(RegistrationID=11, EventID=2, PaymentStatus="Paid")])
    payments = table(spark, "payments", [dict(Payment_ID=100, Amount=5, PaymentDate=ts("2026-01-01 00:00"),
                                              PaymentType="Online", RegistrationID=10)])
    lodging = table(spark, "lodging", [dict(AccommodationID=5, AccommodationStatus="Requested", NumberOfPeople=1,
                                            Budget=1, RegistrationID=10, stays=[])])
    categories = table(spark, "categories", [dict(CategoryID=1, CategoryName="Tech Events")])
    t = dict(contests=contests, entries=entries, payments=payments, lodging=lodging, categories=categories)
    keys = spark.createDataFrame([(1,)], "Event_ID long")
    out, refused = rows.cascade_delete(t, "contests", keys)
    assert [r.Event_ID for r in out["contests"].collect()] == [2]
    assert [r.RegistrationID for r in out["entries"].collect()] == [11]
    assert out["payments"].count() == 0 and out["lodging"].count() == 0 and refused.count() == 0
    cats, _ = rows.cascade_delete(t, "categories", spark.createDataFrame([(1,)], "CategoryID long"))
    assert cats["contests"].where("CategoryID IS NULL").count() == 2
    rooms = table(spark, "rooms", [dict(RoomID=1, AvailabilityStatus="Available"),
                                   dict(RoomID=2, AvailabilityStatus="Available")])
    held = table(spark, "lodging", [dict(AccommodationID=5, AccommodationStatus="Allocated", NumberOfPeople=1, Budget=1,
                                         RegistrationID=10, stays=[dict(AllocationID=1, RoomID=1,
                                                                        CheckInDate=d("2026-01-01"),
                                                                        CheckOutDate=d("2026-01-02"))])])
    out, refused = rows.cascade_delete(dict(rooms=rooms, lodging=held), "rooms",
                                       spark.createDataFrame([(1,), (2,)], "RoomID long"))
    assert [r.RoomID for r in out["rooms"].collect()] == [1]
    assert [(r.RecordID, r.BlockedBy) for r in refused.collect()] == [(1, "lodging")]


def test_small_helpers(spark):
    b = table(spark, "bookings", [dict(ScheduleID=1, ScheduleDate=d("2026-01-01"), StartTime=1, EndTime=2, VenueID=4,
                                       Event_RoundID=7),
                                  dict(ScheduleID=2, ScheduleDate=d("2026-01-01"), StartTime=1, EndTime=2, VenueID=4,
                                       Event_RoundID=8)])
    assert [r.VenueID for r in rows.affected_venues(b, spark.createDataFrame([(7,)], "RoundID long")).collect()] == [4]
    assert rows.check_unique(b, ["VenueID", "ScheduleDate", "StartTime"]).collect()[0].Occurrences == 2
    moved = rows.remap_keys(b, "VenueID", spark.createDataFrame([(4, 9)], "OldID long, NewID long"))
    assert {r.VenueID for r in moved.collect()} == {9}
    t = spark.createDataFrame([("2026-01-15T12:00:05.123Z",), ("nonsense",)], "s string")
    got = [r.t for r in t.select(rows.parse_client_time("s").alias("t")).collect()]
    assert got[0] == ts("2026-01-15 12:00:05") and got[1] is None
