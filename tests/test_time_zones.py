"""Results do not depend on the session time zone: timestamps are wall-clock readings."""

import pytest

from convene.plans import catalog, lodging, reports, streams
from tests.compare import rows_of_spark

JOBS = [reports.event_report, reports.daily_registrations, reports.daily_checkins, catalog.pending_arrivals,
        catalog.event_reminders, lodging.check_in, lodging.check_out]


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_same_result_in_another_session_zone(spark, sf001, job):
    utc = rows_of_spark(job(spark, sf001))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc


def test_daily_trend_stream_in_another_zone(pacific, sf001):
    got = {r.Day: r.Registrations for r in streams.stream_daily_trend(pacific, sf001).collect()}
    exact = {r.Day: r.Registrations for r in reports.daily_registrations(pacific, sf001).collect()}
    assert got == exact
