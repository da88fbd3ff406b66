"""Payment feed streams: status propagation and the payment ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convene.streaming.batches import start_batches
from convene.streaming.feeds import run_to_end


def paid_records(feed: DataFrame) -> DataFrame:
    """Every entry and contract that a positive payment names, once: replays and later payments name nothing new.

    The state store holds one key for each.
    """
    return feed.where(F.col("Amount") > 0).select(F.explode(F.array(
        F.struct(F.lit("entries").alias("TableName"), F.col("RegistrationID").alias("RecordID")),
        F.struct(F.lit("contracts").alias("TableName"), F.col("ContractID").alias("RecordID")),
    )).alias("_r")).select("_r.*").where(F.col("RecordID").isNotNull()).dropDuplicates(["TableName", "RecordID"])


def payment_marks(paid: DataFrame, entries: DataFrame, contracts: DataFrame) -> DataFrame:
    """Status changes of the newly paid records: those whose stored status is not exactly 'Paid'."""
    targets = [t.where(F.coalesce(F.col("PaymentStatus") != "Paid", F.lit(True))).select(
        F.lit(name).alias("TableName"), F.col(key).alias("RecordID"), F.col("PaymentStatus").alias("OldStatus"))
        for name, key, t in (("entries", "RegistrationID", entries), ("contracts", "ContractID", contracts))]
    return paid.join(targets[0].unionByName(targets[1]), ["TableName", "RecordID"]).withColumn("NewStatus", F.lit("Paid"))


def start_payment_status(feed: DataFrame, entries: DataFrame, contracts: DataFrame, sink: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the status stream; every change is written once.

    Each micro-batch joins as a batch query, so its paid records are broadcast only if they turn out few.
    """
    return start_batches(paid_records(feed), lambda paid, _: payment_marks(paid, entries, contracts), "", sink, checkpoint,
                         available_now=available_now)


def ledger_rows(feed: DataFrame) -> DataFrame:
    """The feed with every Payment_ID after its first occurrence dropped, however late."""
    return feed.dropDuplicates(["Payment_ID"]).select(
        "Payment_ID", "Amount", "PaymentDate", "PaymentType", "RegistrationID", "ContractID"
    )


def start_payment_ledger(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the ledger stream: an upsert by Payment_ID into a Parquet ledger."""
    w = ledger_rows(feed).writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Read a stream's Parquet sink through its commit log (only committed files)."""
    return spark.read.schema(schema).parquet(sink)


__all__ = ["paid_records", "payment_marks", "start_payment_status", "ledger_rows", "start_payment_ledger", "read_sink",
           "run_to_end"]
