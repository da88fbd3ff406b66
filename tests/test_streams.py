"""Each stream equals its batch twin over several micro-batches and across a restart."""

import os
import time
import uuid

import pyarrow.parquet as pq
import pytest

from convene.operators import changes, desk, reports, workflows
from convene.plans import streams
from convene.sources import Tables

PARTS = 4


def _split(src_root: str, dst_root: str, name: str, order: str, parts: int, first: int = 0, last: int | None = None):
    """Write table ``name`` as ``parts`` files in ``order``; only parts[first:last] are written."""
    table = pq.read_table(f"{src_root}/{name}.parquet").sort_by(order)
    folder = f"{dst_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts)[first:last]:
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
        time.sleep(1.1)


def _static(src_root: str, dst_root: str, names):
    for name in names:
        pq.write_table(pq.read_table(f"{src_root}/{name}.parquet"), f"{dst_root}/{name}.parquet")


def _same(a, b):
    assert a.count() == b.count()
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


@pytest.fixture(params=["sf001", "odd"])
def src(request):
    return request.getfixturevalue(request.param)


def test_admissions_stream_equals_batch(spark, src, scratch):
    _static(src, scratch, ["contests"])
    _split(src, scratch, "entries", "RegistrationID", PARTS)
    t = Tables(spark, scratch)
    got = streams.stream_admissions(spark, scratch, max_files=1)
    _same(got, workflows.admit_registrations(t.entries, t.contests))


def test_admissions_stream_resumes_after_stop(spark, sf001, scratch):
    _static(sf001, scratch, ["contests"])
    _split(sf001, scratch, "entries", "RegistrationID", PARTS, 0, 2)
    run = uuid.uuid4().hex
    streams.stream_admissions(spark, scratch, max_files=1, run_id=run)
    _split(sf001, scratch, "entries", "RegistrationID", PARTS, 2, None)
    got = streams.stream_admissions(spark, scratch, max_files=1, run_id=run)
    t = Tables(spark, scratch)
    _same(got, workflows.admit_registrations(t.entries, t.contests))


def test_payment_streams_equal_batch(spark, src, scratch):
    _static(src, scratch, ["entries", "contracts"])
    _split(src, scratch, "payments", "Payment_ID", PARTS)
    t = Tables(spark, scratch)
    _same(streams.stream_payment_status(spark, scratch, max_files=1),
          changes.payment_propagation(t.payments, t.entries, t.contracts))
    _same(streams.stream_payment_ledger(spark, scratch, max_files=1), changes.merge_payments(None, t.payments))


def test_payment_ledger_resumes_without_duplicates(spark, sf001, scratch):
    _split(sf001, scratch, "payments", "Payment_ID", PARTS, 0, 3)
    run = uuid.uuid4().hex
    streams.stream_payment_ledger(spark, scratch, max_files=1, run_id=run)
    _split(sf001, scratch, "payments", "Payment_ID", PARTS, 3, None)
    got = streams.stream_payment_ledger(spark, scratch, max_files=1, run_id=run)
    t = Tables(spark, scratch)
    assert got.count() == got.select("Payment_ID").distinct().count()
    _same(got, changes.merge_payments(None, t.payments))


def test_daily_trend_within_late_row_allowance(spark, sf001, scratch):
    _split(sf001, scratch, "entries", "RegistrationID", PARTS)
    got = {r.Day: r.Registrations for r in streams.stream_daily_trend(spark, scratch, max_files=1).collect()}
    t = Tables(spark, scratch)
    exact = {r.Day: r.Registrations for r in reports.daily_registrations(t.entries).collect()}
    rows = sorted((r.RegistrationID, r.RegistrationTimestamp) for r in t.entries.collect())
    late, top = {}, None
    import datetime as dt
    for _, ts in rows:
        if ts is None:
            continue
        if top is not None and ts < top - dt.timedelta(days=2):
            late[ts.date()] = late.get(ts.date(), 0) + 1
        top = ts if top is None else max(top, ts)
    for day, n in exact.items():
        if day in got:
            assert n - late.get(day, 0) <= got[day] <= n
        else:
            assert late.get(day, 0) == n
    assert set(got) <= set(exact)


def test_admissions_from_several_files_at_once(spark, src, scratch):
    _static(src, scratch, ["contests"])
    _split(src, scratch, "entries", "RegistrationID", PARTS)
    t = Tables(spark, scratch)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        for files in (None, 3):
            _same(streams.stream_admissions(spark, scratch, max_files=files), workflows.admit_registrations(t.entries, t.contests))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_stay_stream_equals_batch_after_a_stop(spark, src, scratch):
    _static(src, scratch, ["lodging", "entries", "accounts"])
    run = uuid.uuid4().hex
    _split(src, scratch, "desk_actions", "ActionID", PARTS, 0, 2)
    streams.stream_stay_status(spark, scratch, max_files=1, run_id=run)
    _split(src, scratch, "desk_actions", "ActionID", PARTS, 2, None)
    got = streams.stream_stay_status(spark, scratch, run_id=run)
    t = Tables(spark, scratch)
    _same(got, desk.decide_actions(t.desk_actions, t.lodging, t.entries, t.accounts))


def test_daily_trend_final_days_are_written_once(spark, sf001, scratch):
    from convene.streaming import trend
    from convene.streaming.feeds import job_folder, read_feed, run_to_end

    _split(sf001, scratch, "entries", "RegistrationID", PARTS)
    base = job_folder(spark, "trend_final")
    run_to_end(trend.start_daily_trend(read_feed(spark, scratch, "entries", 1), "RegistrationTimestamp",
                                       "Registrations", f"{base}/out", f"{base}/checkpoint"))
    got = spark.read.parquet(f"{base}/out").collect()
    days = [r.Day for r in got]
    assert len(days) == len(set(days)) and days and len({r.batch for r in got}) == PARTS
    exact = {r.Day: r.Registrations for r in reports.daily_registrations(Tables(spark, scratch).entries).collect()}
    assert all(r.Registrations <= exact[r.Day] for r in got)
    # The last days are still open: counted, but not written as final.
    assert max(days) < max(exact) == max(r.Day for r in trend.read_trend(spark, f"{base}/out", "Registrations").collect())


def test_batches_read_only_the_state_before_them(spark, sf001, scratch):
    """What a batch needs from earlier ones doesn't grow with their decisions."""
    from convene.streaming import admissions
    from convene.streaming.feeds import read_feed, run_to_end

    _static(sf001, scratch, ["contests"])
    _split(sf001, scratch, "entries", "RegistrationID", PARTS)
    t = Tables(spark, scratch)
    run_to_end(admissions.start_admissions(read_feed(spark, scratch, "entries", 1), t.contests, f"{scratch}/out", f"{scratch}/checkpoint"))
    held = {r.batch: r["count"] for r in spark.read.parquet(f"{scratch}/out-state").groupBy("batch").count().collect()}
    assert len(held) == PARTS and max(held.values()) <= t.contests.count()
