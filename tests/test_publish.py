"""Rule jobs that write tables: outputs agree with the decisions, and reruns replace them."""

from pyspark.sql import functions as F

import pytest

from convene.plans import publish
from convene.sources import latest_tables, publish_tables, published, versions


def _read(spark, path):
    """A published table, by its store and name."""
    return published(spark, *path.rsplit("/", 1))


def test_a_job_that_stops_halfway_changes_nothing(spark, scratch, monkeypatch):
    old, new = spark.range(3).toDF("n"), spark.range(5).toDF("n")
    assert publish_tables({"one": old, "two": old, "three": old}, scratch) == 1
    write, written = versions.write_table, []

    def failing(df, path):
        written.append(path)
        if len(written) == 2:
            raise OSError("disk lost")
        write(df, path)

    monkeypatch.setattr(versions, "write_table", failing)
    with pytest.raises(OSError):
        publish_tables({"one": new, "two": new}, scratch)
    assert [published(spark, scratch, n).count() for n in ("one", "two", "three")] == [3, 3, 3]
    monkeypatch.undo()
    assert publish_tables({"one": new, "two": new}, scratch) == 2
    assert [published(spark, scratch, n).count() for n in ("one", "two", "three")] == [5, 5, 3]
    with pytest.raises(KeyError):
        published(spark, scratch, "four")


def test_jobs_go_on_from_published_tables(spark, sf001, scratch):
    publish.admit_registrations(spark, sf001, scratch)
    t = latest_tables(spark, sf001, scratch)
    assert t.entries.count() == _read(spark, f"{scratch}/entries").count()
    assert t.payments.count() == spark.read.parquet(f"{sf001}/payments.parquet").count()


def test_admissions_write_admitted_entries_and_rejects(spark, sf001, scratch):
    d = publish.admit_registrations(spark, sf001, scratch)
    n = _read(spark, f"{scratch}/entries").count()
    assert n == d.where("Decision = 'admitted'").count()
    assert _read(spark, f"{scratch}/rejected").count() == d.where("Decision <> 'admitted'").count()
    publish.admit_registrations(spark, sf001, scratch)
    assert _read(spark, f"{scratch}/entries").count() == n
    assert versions.current_version(spark, scratch)[0] == 2


def test_check_in_then_out_updates_nested_records(spark, sf001, scratch):
    d = publish.check_in(spark, sf001, f"{scratch}/in")
    lodging = _read(spark, f"{scratch}/in/lodging")
    stays = lodging.select(F.explode("stays").alias("s")).select("s.*")
    ids = [r.AllocationID for r in d.where("Decision <> 'not_allocated'").collect()]
    checked = stays.where(F.col("AllocationID").isin(ids)).where("checkin.Status = 'Checked In'").count()
    assert checked == len(ids)
    ids_ck = stays.select("checkin.CheckinID").where("CheckinID IS NOT NULL")
    assert ids_ck.count() == ids_ck.distinct().count()


def test_allocation_marks_rooms_and_writes_stays(spark, sf001, scratch):
    d = publish.allocate_rooms(spark, sf001, scratch)
    rooms = _read(spark, f"{scratch}/rooms")
    taken = [r.RoomID for r in d.where("Decision = 'allocated'").collect()]
    assert rooms.where(F.col("RoomID").isin(taken)).where("AvailabilityStatus <> 'Occupied'").count() == 0
    lodging = _read(spark, f"{scratch}/lodging")
    new = lodging.select(F.explode("stays").alias("s")).where(F.col("s.RoomID").isin(taken)
                                                              & F.col("s.CheckInDate").isNull())
    assert new.count() >= len(set(taken))


def test_role_approvals_update_accounts(spark, sf001, scratch):
    d = publish.approve_role_requests(spark, sf001, scratch)
    accounts = _read(spark, f"{scratch}/accounts")
    approved = d.where("Decision = 'approved'")
    judges = approved.where("NewRoleID = 5").select("UserID").distinct()
    assert accounts.join(judges, "UserID").where("judge IS NULL").count() == 0
    reqs = accounts.select(F.explode("requests").alias("q")).where("q.Status = 'Approved'").count()
    stored = spark.read.parquet(f"{sf001}/accounts.parquet").select(F.explode("requests").alias("q")) \
        .where("q.Status = 'Approved'").count()
    assert reqs == stored + approved.count()


def test_daily_reminders_replace_their_day(spark, sf001, scratch):
    day = "2025-08-03"
    first = publish.daily_reminders(spark, sf001, scratch, day).count()
    publish.daily_reminders(spark, sf001, scratch, day)
    assert spark.read.parquet(scratch).where(f"day = '{day}'").count() == first


def test_settlement_appends_payments_and_updates_contracts(spark, sf001, scratch):
    d = publish.settle_contracts(spark, sf001, scratch)
    pays = _read(spark, f"{scratch}/payments")
    stored = spark.read.parquet(f"{sf001}/payments.parquet")
    assert pays.count() == stored.count() + d.count()
    assert pays.select("Payment_ID").distinct().count() == stored.select("Payment_ID").distinct().count() + d.count()
    contracts = _read(spark, f"{scratch}/contracts")
    settled = [r.ContractID for r in d.collect()]
    rows = contracts.where(F.col("ContractID").isin(settled)).collect()
    assert rows and all(r.PaymentStatus == "Paid" and r.ContractStatus == "Signed" for r in rows)


def test_payment_propagation_writes_paid_statuses(spark, sf001, scratch):
    d = publish.payment_propagation(spark, sf001, scratch)
    entries = _read(spark, f"{scratch}/entries")
    marked = [r.RecordID for r in d.where("TableName = 'entries'").collect()]
    assert entries.where(F.col("RegistrationID").isin(marked)).where("PaymentStatus <> 'Paid'").count() == 0
    assert entries.count() == spark.read.parquet(f"{sf001}/entries.parquet").count()


def test_onboarding_opens_contracts_and_sets_roles(spark, sf001, scratch):
    d = publish.onboard_sponsors(spark, sf001, scratch)
    ok = d.where("Decision = 'onboarded'")
    contracts = _read(spark, f"{scratch}/contracts")
    stored = spark.read.parquet(f"{sf001}/contracts.parquet").count()
    assert contracts.count() == stored + ok.count()
    accounts = _read(spark, f"{scratch}/accounts")
    users = [r.UserID for r in ok.collect()]
    got = accounts.where(F.col("UserID").isin(users)).collect()
    assert got and all(r.RoleID == 4 and r.sponsor is not None for r in got)


def test_venue_jobs(spark, sf001, scratch):
    d = publish.cancel_bookings(spark, sf001, f"{scratch}/c")
    kept = _read(spark, f"{scratch}/c/bookings")
    assert kept.count() == spark.read.parquet(f"{sf001}/bookings.parquet").count() - d.count()
    freed = [r.VenueID for r in d.where("VenueFreed").collect()]
    venues = _read(spark, f"{scratch}/c/venues")
    assert venues.where(F.col("Venue_ID").isin(freed)).where("Status <> 'Available'").count() == 0
    r = publish.refresh_venue_status(spark, sf001, f"{scratch}/r")
    got = {x.Venue_ID: x.Status for x in _read(spark, f"{scratch}/r/venues").collect()}
    assert got == {x.Venue_ID: x.NewStatus for x in r.collect()}


def test_round_and_evaluation_tables(spark, sf001, scratch):
    g = publish.generate_rounds(spark, sf001, f"{scratch}/g")
    rounds = _read(spark, f"{scratch}/g/rounds")
    assert rounds.count() == rounds.select("RoundID").distinct().count()
    assert rounds.join(g.select("RoundID"), "RoundID", "left_semi").count() == g.count()
    e = publish.record_evaluations(spark, sf001, f"{scratch}/e")
    assert _read(spark, f"{scratch}/e/evaluations").count() == e.count()
    keys = _read(spark, f"{scratch}/e/evaluations").select("JudgeID", "ParticipantID", "RoundID")
    assert keys.count() == keys.distinct().count()
