"""A batch of staff edits against one edit after another. Rooms, contests and values are made up."""

import random
from decimal import Decimal

import pytest

from convene.operators import rows
from convene.operators.edits import EDITABLE, decide_edits, tables_after_edits
from convene.plans import publish
from convene.sources import published
from tests.tables import table, ts

MOVES = {("requested", "allocated"), ("requested", "cancelled"), ("allocated", "cancelled")}


def stored():
    return dict(
        categories=[dict(CategoryID=i, CategoryName="Tech Events") for i in (1, 2)],
        packages=[dict(PackageID=1, PackageName="Gold Sponsor", PackageCost=9)],
        rooms=[dict(RoomID=i, RoomNumber=f"A-10{min(i, 5)}", Capacity=2, Price=50, AvailabilityStatus="Available") for i in range(1, 7)],
        contests=[dict(Event_ID=i, EventName=f"E{i}", EventDateTime=ts("2026-03-01 09:00"), CategoryID=1, MaxParticipants=5, rounds=[], panel=[]) for i in (1, 2)],
        lodging=[dict(AccommodationID=i, AccommodationStatus=("Requested", " allocated", "Cancelled", "odd")[i % 4], NumberOfPeople=1, Budget=1,
                      RegistrationID=i, stays=[]) for i in range(1, 9)])


CHOICES = {
    "rooms": {"RoomNumber": ["A-101", "A-105", "B-201", "B-202", "b-1", ""], "Price": ["70", "-1", "x", ""], "Capacity": ["4", "0"],
              "AvailabilityStatus": ["Occupied", "Gone"]},
    "contests": {"EventName": ["New", " "], "CategoryID": ["2", "7"], "Rules": ["", "Be kind"], "EventDateTime": ["2026-05-01 10:00:00", "soon"]},
    "packages": {"PackageCost": ["12.5", "free"], "Color": ["red"]},
    "lodging": {"AccommodationStatus": ["Allocated", "Cancelled", "Requested"], "Budget": ["30", ""]},
    "venues": {"Status": ["Booked"]},
}
TYPES = {"Price": float, "Capacity": int, "PackageCost": float, "Budget": float, "CategoryID": int}


def wrong(column, value):
    """Whether a value can't stand in a column."""
    if column in TYPES:
        try:
            number = TYPES[column](value)
        except ValueError:
            return True
        return number <= 0 if column == "Capacity" else column in ("Price", "PackageCost") and number < 0
    return value in ("b-1", "Gone", "soon")


def replay(data, edits):
    """One edit after another; a room number given up stays taken."""
    keys = dict(rooms="RoomID", contests="Event_ID", packages="PackageID", lodging="AccommodationID")
    state = {t: {r[k]: dict(r) for r in data[t]} for t, k in keys.items()}
    taken: dict[str, set[int]] = {}
    for r in data["rooms"]:
        taken.setdefault(r["RoomNumber"], set()).add(r["RoomID"])
    reasons = {}
    for seq, name, record, changes in sorted(edits, key=lambda x: x[0]):
        given = {c: v if v.strip() else None for c, v in changes.items()}
        row, status = state.get(name, {}).get(record), given.get("AccommodationStatus")
        number = given.get("RoomNumber")
        if name not in keys:
            reason = "unknown_table"
        elif row is None:
            reason = "unknown_record"
        elif not given or not given.keys() <= EDITABLE[name].keys():
            reason = "unknown_field"
        elif any(v is None and EDITABLE[name][c] for c, v in given.items()):
            reason = "missing_field"
        elif any(v is not None and wrong(c, v) for c, v in given.items()):
            reason = "bad_value"
        elif given.get("CategoryID", "1") not in ("1", "2"):
            reason = "unknown_reference"
        elif number and taken.get(number, {record}) != {record}:
            reason = "value_taken"
        elif status and (row["AccommodationStatus"].strip().lower(), status.lower()) not in MOVES:
            reason = "move_not_allowed"
        else:
            reason = None
            row.update(given)
            if number:
                taken[number] = {record}
        reasons[seq] = reason
    return reasons, state


def test_a_batch_equals_one_edit_after_another(spark, scratch):
    rng, data = random.Random(9), stored()
    edits = []
    for seq in rng.sample(range(100_000), 500):
        name = rng.choice(["rooms", "rooms", "contests", "packages", "lodging", "lodging", "venues"])
        columns = rng.sample(sorted(CHOICES[name]), rng.randint(0 if rng.random() < 0.1 else 1, min(2, len(CHOICES[name]))))
        edits.append((seq, name, rng.randint(1, 9 if name == "lodging" else 7 if name == "rooms" else 2), {c: rng.choice(CHOICES[name][c]) for c in columns}))
    for name, held in data.items():
        table(spark, name, held).write.parquet(f"{scratch}/{name}.parquet")
    df = spark.createDataFrame(edits, "seq long, TableName string, RecordID long, Changes map<string,string>")
    found = {r.seq: r.Reason for r in publish.apply_record_edits(spark, scratch, f"{scratch}/out", df).collect()}
    reasons, state = replay(data, edits)
    assert found == reasons and set(reasons.values()) > {None, "value_taken", "move_not_allowed", "bad_value"}
    for name, records in state.items():
        for r in published(spark, f"{scratch}/out", name).collect():
            for c in EDITABLE[name]:
                want, got = records[r[0]].get(c), r[c]
                assert got == want or str(got) == str(want) or isinstance(got, Decimal) and got == Decimal(str(want)), (name, c, want, got)


@pytest.mark.parametrize("stretch", [3, 256])
def test_moves_of_one_record_are_followed_in_order(spark, monkeypatch, stretch):
    monkeypatch.setattr(rows, "FOLLOWED", stretch)
    rng, rules = random.Random(2), [("a", "b"), ("b", "c"), ("c", "a"), ("b", "a")]
    asked = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice(["A", "b ", "C", "d", None])) for i in range(200)]
    state, want = {1: "a", 2: "x"}, {}
    for seq, key, to in asked:
        new = to and to.strip().lower()
        want[seq] = (state.get(key), new) in rules
        state[key] = new if want[seq] else state.get(key)
    found = rows.follow_moves(spark.createDataFrame(asked, "seq long, k long, To string"), spark.createDataFrame([(1, "A"), (2, "x")], "k long, From string"), "k", rules)
    assert {r.seq: r.Allowed for r in found.collect()} == want


def test_no_edits(spark):
    tables = {n: table(spark, n, x) for n, x in stored().items()}
    none = spark.createDataFrame([], "seq long, TableName string, RecordID long, Changes map<string,string>")
    decided = decide_edits(none, tables)
    assert decided.count() == 0
    assert tables_after_edits(none, decided, tables)["rooms"].collect() == tables["rooms"].collect()
