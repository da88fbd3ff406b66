"""Streams that decide each micro-batch with a batch operator and carry a compact state to the next.

Every micro-batch has its own folder ``batch=<id>`` in the sink and in the
state, so a retried one replaces its output. It reads no state but that of
the batch before it, so its cost depends on its own rows and on how much the
state has to hold, not on how long the stream has run. Rows may arrive in any
number of files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(feed: DataFrame, decide: Callable[[DataFrame, DataFrame], DataFrame], schema: str, sink: str, checkpoint: str,
                  carry: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] | None = None, state_schema: str = "none int",
                  available_now: bool = True) -> StreamingQuery:
    """Write ``decide(rows, state)`` for every micro-batch.

    ``carry(rows, state, decided)`` then gives the state for the next one.
    States lie beside the sink, in ``<sink>-state``.
    """
    spark, states = feed.sparkSession, f"{sink}-state"
    if carry:
        spark.createDataFrame([], state_schema).write.mode("overwrite").parquet(f"{states}/batch=-1")

    def run(rows: DataFrame, number: int) -> None:
        session, here = rows.sparkSession, f"{sink}/batch={number}"
        # Read more than once, and each time would go through the stream's state store again.
        rows = rows.persist()
        state = session.read.schema(state_schema).parquet(f"{states}/batch={number - 1}") if carry else None
        decide(rows, state).write.mode("overwrite").parquet(here)
        if carry:
            decided = session.read.schema(schema).parquet(here)
            carry(rows, state, decided).write.mode("overwrite").parquet(f"{states}/batch={number}")
        rows.unpersist()

    writer = feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
