"""The capacity rule on a live registration feed.

Who has asked for which contest is kept in the stream's state store, one key
per person and contest. Each micro-batch is decided by the batch rule
(:func:`convene.operators.workflows.admit_registrations`), given the seats
taken before, so a batch boundary changes no decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convene.operators.records import contest_caps
from convene.operators.workflows import admit_registrations
from convene.streaming.batches import start_batches

SCHEMA = "RegistrationID long, EventID long, Decision string"
#: Seats taken by contest.
STATE = "EventID long, taken long"
REQUEST = ["EventID", "ParticipantID"]


def with_newcomers(feed: DataFrame) -> DataFrame:
    """The requests, and a row without a RegistrationID for every person who asks for a contest for the first time."""
    new = feed.where(F.col("ParticipantID").isNotNull()).dropDuplicates(REQUEST)
    return feed.select("RegistrationID", *REQUEST).union(new.select(F.lit(None).cast("long"), *REQUEST))


def admit_more(rows: DataFrame, state: DataFrame, contests: DataFrame) -> DataFrame:
    """Decide a micro-batch of :func:`with_newcomers`; ``state`` has the seats taken before it."""
    requests, new = rows.where("RegistrationID is not null"), rows.where("RegistrationID is null").select(*REQUEST)
    caps = contest_caps(contests, "_known")
    left = caps.join(state, "EventID", "left").select(
        F.col("EventID").alias("Event_ID"),
        # A null limit stays null.
        F.when(F.col("MaxParticipants").isNotNull(),
               F.greatest(F.col("MaxParticipants") - F.coalesce("taken", F.lit(0)), F.lit(0))).alias("MaxParticipants"))
    seen = requests.where(F.col("ParticipantID").isNotNull()).join(new, REQUEST, "left_anti")
    repeats = seen.join(caps.select("EventID", "_known"), "EventID", "left").select(
        "RegistrationID", "EventID", F.when(F.col("_known").isNull(), "unknown_event").otherwise("duplicate").alias("Decision"))
    first = requests.join(new, REQUEST, "left_semi").unionByName(requests.where(F.col("ParticipantID").isNull()))
    return admit_registrations(first, left).select("RegistrationID", "EventID", "Decision").unionByName(repeats)


def seats_taken(state: DataFrame, decided: DataFrame) -> DataFrame:
    """The state after further decisions."""
    admitted = decided.where("Decision = 'admitted'").select("EventID", F.lit(1).cast("long").alias("taken"))
    return state.unionByName(admitted).groupBy("EventID").agg(F.sum("taken").alias("taken"))


def start_admissions(feed: DataFrame, contests: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the admission stream; each decision is written once, as it is made."""
    return start_batches(
        with_newcomers(feed), lambda rows, state: admit_more(rows, state, contests), SCHEMA, sink, checkpoint,
        lambda _, state, decided: seats_taken(state, decided), STATE, available_now)
