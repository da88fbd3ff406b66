"""Flattened views of the nested tables and one-owner lookups.

Accounts carry their participant, judge and sponsor records as structs;
contests carry rounds and panels, lodging carries stays with their check-in
records. The operators work on the flat views built here.

Where several accounts carry the same record id, lookups that need exactly
one owner take the account with the lowest ``UserID``. That choice is made
with ``min(struct(UserID, ...))``, a declarative aggregate that Spark
pre-aggregates on the map side, so a hot id never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import valid_rubric


def participant_records(accounts: DataFrame) -> DataFrame:
    """One row per account with a participant record."""
    return accounts.where(F.col("participant").isNotNull()).select(
        "UserID", "UserName", "Email", "Phone", "RoleID",
        F.col("participant.Participant_ID").alias("Participant_ID"),
        F.col("participant.University").alias("University"),
        F.col("participant.TeamID").alias("TeamID"),
    )


def judge_records(accounts: DataFrame) -> DataFrame:
    """One row per account with a judge record."""
    return accounts.where(F.col("judge").isNotNull()).select(
        "UserID", "UserName", "Email", "RoleID",
        F.col("judge.JudgeID").alias("JudgeID"),
        F.col("judge.Expertise").alias("Expertise"),
    )


def sponsor_records(accounts: DataFrame) -> DataFrame:
    """One row per account with a sponsor record."""
    return accounts.where(F.col("sponsor").isNotNull()).select(
        "UserID", "UserName", "Email", "Phone", "RoleID",
        F.col("sponsor.Sponsor_ID").alias("Sponsor_ID"),
        F.col("sponsor.CompanyName").alias("CompanyName"),
        F.col("sponsor.Email").alias("SponsorEmail"),
        F.col("sponsor.PhoneNo").alias("PhoneNo"),
    )


def _lowest_user(records: DataFrame, key: str, cols: list[str]) -> DataFrame:
    best = F.min(F.struct("UserID", *cols)).alias("_best")
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_best.{c}").alias(c) for c in ["UserID", *cols]])
    )


def participant_owner(accounts: DataFrame) -> DataFrame:
    """Participant_ID -> the lowest-UserID account carrying it (UserName, Email, University)."""
    return _lowest_user(
        participant_records(accounts), "Participant_ID", ["UserName", "Email", "University", "TeamID"]
    )


def judge_owner(accounts: DataFrame) -> DataFrame:
    """JudgeID -> the lowest-UserID account carrying it."""
    return _lowest_user(judge_records(accounts), "JudgeID", ["UserName", "Email", "Expertise"])


def sponsor_owner(accounts: DataFrame) -> DataFrame:
    """Sponsor_ID -> the lowest-UserID account carrying it."""
    return _lowest_user(
        sponsor_records(accounts), "Sponsor_ID", ["UserName", "CompanyName", "SponsorEmail", "PhoneNo"]
    )


def rounds(contests: DataFrame) -> DataFrame:
    """One row per element of a contest's rounds list, with its 1-based position."""
    return contests.select(
        "Event_ID", "EventName", F.posexplode("rounds").alias("_pos", "_r")
    ).select(
        "Event_ID",
        (F.col("_pos") + 1).cast("int").alias("RoundOrder"),
        F.col("_r.RoundID").alias("RoundID"),
        F.col("_r.RoundName").alias("RoundName"),
        "EventName",
    )


def panel_seats(contests: DataFrame) -> DataFrame:
    """One row per element of a contest's panel list, with its 1-based seat."""
    return contests.select("Event_ID", F.posexplode("panel").alias("_pos", "_p")).select(
        "Event_ID",
        (F.col("_pos") + 1).cast("int").alias("Seat"),
        F.col("_p.JudgeID").alias("JudgeID"),
        F.col("_p.JudgeRole").alias("JudgeRole"),
    )


def stays(lodging: DataFrame) -> DataFrame:
    """One row per stays element, with its request's columns and check-in record."""
    return lodging.select(
        "AccommodationID", "AccommodationStatus", "NumberOfPeople", "Budget", "RegistrationID",
        F.explode("stays").alias("_s"),
    ).select(
        "AccommodationID", "AccommodationStatus", "NumberOfPeople", "Budget", "RegistrationID",
        F.col("_s.AllocationID").alias("AllocationID"),
        F.col("_s.RoomID").alias("RoomID"),
        F.col("_s.CheckInDate").alias("CheckInDate"),
        F.col("_s.CheckOutDate").alias("CheckOutDate"),
        F.col("_s.AllocationTimestamp").alias("AllocationTimestamp"),
        F.col("_s.checkin").alias("checkin"),
    )


def requests(accounts: DataFrame) -> DataFrame:
    """One row per element of an account's requests list, with the owning account."""
    return accounts.select(
        "UserID", "UserName", "Email", "RoleID", F.explode("requests").alias("_q")
    ).select("UserID", "UserName", "Email", "RoleID", "_q.*")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """The payment feed with replays removed: one row per Payment_ID.

    Rows sharing a Payment_ID are exact copies, so any one may be kept.
    """
    return payments.dropDuplicates(["Payment_ID"])


def effective_scores(scores: DataFrame) -> DataFrame:
    """The score in force per (JudgeID, ParticipantID, RoundID).

    Among submissions whose three rubric parts lie in 0-100, the latest by
    EvaluationDate, then by the higher EvaluationID.
    """
    latest = F.max(F.struct("EvaluationDate", "EvaluationID", "Score")).alias("_w")
    return (
        scores.where(valid_rubric())
        .groupBy("JudgeID", "ParticipantID", "RoundID")
        .agg(latest)
        .select(
            "JudgeID", "ParticipantID", "RoundID",
            F.col("_w.EvaluationID").alias("EvaluationID"),
            F.col("_w.EvaluationDate").alias("EvaluationDate"),
            F.col("_w.Score").alias("Score"),
        )
    )


def people_by_contest(entries: DataFrame) -> DataFrame:
    """Distinct non-null ParticipantID per contest that entries name, known or not: (Event_ID, ParticipantID)."""
    return entries.where(F.col("ParticipantID").isNotNull()).select(F.col("EventID").alias("Event_ID"), "ParticipantID").distinct()


def entrants(contests: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct non-null ParticipantID per known contest: (Event_ID, ParticipantID)."""
    return people_by_contest(entries).join(contests.select("Event_ID"), "Event_ID", "left_semi")


def round_entrants(contests: DataFrame, entries: DataFrame) -> DataFrame:
    """Every entrant of a contest in every round of its list: (RoundID, Event_ID, ParticipantID).

    Joins on the contest once only, so that adaptive execution can split a contest with very many entrants.
    """
    r = rounds(contests).select("Event_ID", "RoundID", "RoundOrder")
    return r.join(people_by_contest(entries), "Event_ID", "inner")


def round_owner(contests: DataFrame) -> DataFrame:
    """RoundID -> one contest and round name (the lowest Event_ID if a RoundID repeats)."""
    best = F.min(F.struct("Event_ID", "EventName", "RoundName", "RoundOrder")).alias("_o")
    return rounds(contests).where(F.col("RoundID").isNotNull()).groupBy("RoundID").agg(best).select(
        "RoundID", F.col("_o.Event_ID").alias("Event_ID"), F.col("_o.EventName").alias("EventName"),
        F.col("_o.RoundName").alias("RoundName"), F.col("_o.RoundOrder").alias("RoundOrder"),
    )


def contest_caps(contests: DataFrame, flag: str) -> DataFrame:
    """EventID -> MaxParticipants plus a true ``flag`` column, one row per contest id.

    A repeated contest id keeps its smallest limit (a null limit only when
    every copy has none), so the choice is the same on every evaluation.
    """
    return contests.groupBy(F.col("Event_ID").alias("EventID")).agg(
        F.min("MaxParticipants").alias("MaxParticipants")
    ).withColumn(flag, F.lit(True))
