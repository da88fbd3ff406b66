"""Live count of rows per calendar day; each day is written once, when it is final."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convene.streaming.batches import start_batches

#: Days still open with their counts so far; the row without a day holds the largest timestamp seen.
STATE = "Day date, rows long, top timestamp_ntz"


def counted(rows: DataFrame, state: DataFrame, ts_col: str, delay_days: int) -> DataFrame:
    """The state after further rows, with days that are final still in it. Rows of days final before are dropped."""
    before = state.agg(F.max("top")).first()[0]
    new = rows.where(F.col(ts_col).isNotNull())
    if before is not None:
        new = new.where(~_final(F.to_date(ts_col), F.lit(before), delay_days))
    days = new.groupBy(F.to_date(ts_col).alias("Day")).agg(F.count("*").alias("rows"), F.lit(None).cast("timestamp_ntz").alias("top"))
    top = rows.agg(F.max(ts_col).alias("top")).select(F.lit(None).cast("date").alias("Day"), F.lit(0).cast("long").alias("rows"), "top")
    return state.unionByName(days).unionByName(top).groupBy("Day").agg(F.sum("rows").alias("rows"), F.max("top").alias("top"))


def _final(day, top, delay_days: int):
    """Whether the latest timestamp, less the delay, has passed the day's end."""
    return F.date_add(day, 1 + delay_days).cast("timestamp_ntz") <= top


def start_daily_trend(feed: DataFrame, ts_col: str, out: str, sink: str, checkpoint: str, delay_days: int = 2,
                      available_now: bool = True) -> StreamingQuery:
    """Start the trend stream: final days go to ``sink``, open ones wait in the state.

    A day is final once a row more than ``delay_days`` days after its end has come;
    rows that come for it later are dropped.
    """
    def split(rows: DataFrame, state: DataFrame, final: bool) -> DataFrame:
        days = counted(rows, state, ts_col, delay_days)
        done = F.coalesce(_final(F.col("Day"), days.agg(F.max("top")).scalar(), delay_days), F.lit(False))
        return days.where(done if final else ~done)

    return start_batches(
        feed.select(ts_col), lambda rows, state: split(rows, state, True).select("Day", F.col("rows").alias(out)), f"Day date, {out} long",
        sink, checkpoint, lambda rows, state, _: split(rows, state, False), STATE, available_now)


def read_trend(spark: SparkSession, sink: str, out: str) -> DataFrame:
    """Final days, and those still open with their counts so far."""
    final = spark.read.parquet(sink).select("Day", out)
    states = spark.read.parquet(f"{sink}-state")
    last = states.agg(F.max("batch")).first()[0]
    return final.unionByName(states.where((F.col("batch") == last) & F.col("Day").isNotNull()).select("Day", F.col("rows").alias(out)))
