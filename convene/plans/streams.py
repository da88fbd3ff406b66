"""Streaming jobs over a folder of tables, run until the feed is drained.

Each job streams its feed table, writes to a sink under the shared
checkpoint folder (``spark.checkpoint.dir``) and returns the sink's content
once the available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.sources import Tables
from convene.streaming import admissions, payments, stays, trend
from convene.streaming.feeds import job_folder, read_feed, run_to_end


def stream_payment_status(spark: SparkSession, root: str, max_files: int | None = None,
                          run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = job_folder(spark, "stream_payment_status", run_id)
    feed = read_feed(spark, root, "payments", max_files)
    run_to_end(payments.start_payment_status(feed, t.entries, t.contracts, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("TableName", "RecordID", "OldStatus", "NewStatus")


def stream_payment_ledger(spark: SparkSession, root: str, max_files: int | None = None,
                          run_id: str | None = None) -> DataFrame:
    base = job_folder(spark, "stream_payment_ledger", run_id)
    feed = read_feed(spark, root, "payments", max_files)
    run_to_end(payments.start_payment_ledger(feed, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(
        "Payment_ID", "Amount", "PaymentDate", "PaymentType", "RegistrationID", "ContractID"
    )


def stream_admissions(spark: SparkSession, root: str, max_files: int | None = None,
                      run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    base = job_folder(spark, "stream_admissions", run_id)
    feed = read_feed(spark, root, "entries", max_files)
    run_to_end(admissions.start_admissions(feed, t.contests, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("RegistrationID", "EventID", "Decision")


def stream_daily_trend(spark: SparkSession, root: str, max_files: int | None = None,
                       run_id: str | None = None) -> DataFrame:
    base = job_folder(spark, "stream_daily_trend", run_id)
    feed = read_feed(spark, root, "entries", max_files)
    run_to_end(trend.start_daily_trend(feed, "RegistrationTimestamp", "Registrations", f"{base}/out",
                                       f"{base}/checkpoint"))
    return trend.read_trend(spark, f"{base}/out", "Registrations")


def stream_stay_status(spark: SparkSession, root: str, max_files: int | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Every desk action with the status it found and left, or why it was refused."""
    t = Tables(spark, root)
    base = job_folder(spark, "stream_stay_status", run_id)
    feed = read_feed(spark, root, "desk_actions", max_files)
    run_to_end(stays.start_stay_status(feed, t.lodging, t.entries, t.accounts, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").drop("batch")
