"""Stay status on a live desk-action feed, decided as :func:`convene.operators.desk.decide_actions` does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convene.operators.desk import decide_actions
from convene.streaming.batches import start_batches

SCHEMA = ("ActionID long, AllocationID long, ActionTime timestamp_ntz, Action string, UserID long, Notes string, "
          "OldStatus string, NewStatus string, Decision string")
#: The status of every stay that has moved since it was stored.
STATE = "AllocationID long, Status string"


def moved_stays(state: DataFrame, decided: DataFrame) -> DataFrame:
    """The state after further actions."""
    moved = decided.where("Decision = 'moved'").groupBy("AllocationID").agg(F.max_by("NewStatus", "ActionID").alias("Status"))
    return state.join(moved, "AllocationID", "left_anti").unionByName(moved)


def start_stay_status(feed: DataFrame, lodging: DataFrame, entries: DataFrame, accounts: DataFrame, sink: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stay stream; actions that came before are ignored."""
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    return start_batches(
        feed.dropDuplicates(["ActionID"]), lambda rows, state: decide_actions(rows, lodging, entries, accounts, state).select(*columns),
        SCHEMA, sink, checkpoint, lambda _, state, decided: moved_stays(state, decided), STATE, available_now)
