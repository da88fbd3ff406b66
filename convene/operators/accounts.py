"""Merging accounts that belong to one person.

Accounts with the same e-mail, ignoring case and surrounding space, are one
person's. The lowest UserID survives. Of their participant records the one of
the lowest UserID survives, on the surviving account; likewise judge and
sponsor records. References to the others move to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import folded

RECORD_IDS = {"participant": "Participant_ID", "judge": "JudgeID", "sponsor": "Sponsor_ID"}


def _grouped(accounts: DataFrame) -> DataFrame:
    """Accounts that share an e-mail, with ``KeptUserID`` and each kind's surviving record."""
    rows = accounts.withColumn("_email", folded("Email")).where(F.col("_email") != "")
    kept = [F.min(F.when(F.col(kind).isNotNull(), F.struct("UserID", kind)))[kind].alias(f"_{kind}") for kind in RECORD_IDS]
    groups = rows.groupBy("_email").agg(F.min("UserID").alias("KeptUserID"), F.max("UserID").alias("_last"), *kept)
    return rows.join(groups.where(F.col("KeptUserID") < F.col("_last")), "_email").drop("_email", "_last")


def moved_ids(accounts: DataFrame, kind: str) -> DataFrame:
    """(OldID, NewID, UserID) of the records of ``kind`` that give way; an id held twice follows its lowest account."""
    name = RECORD_IDS[kind]
    moves = _grouped(accounts).where(F.col(kind)[name].isNotNull()).groupBy(F.col(kind)[name].alias("OldID")).agg(
        F.min(F.struct("UserID", F.col(f"_{kind}")[name].alias("NewID"))).alias("_m"))
    return moves.select("OldID", F.col("_m.NewID").alias("NewID"), F.col("_m.UserID").alias("UserID")).where("OldID <> NewID")


def _with_move(rows: DataFrame, column: str, moves: DataFrame, tag: str) -> DataFrame:
    """``rows`` with the new id of ``column`` in ``_new<tag>`` and the absorbed account in ``_user<tag>``."""
    to = moves.select(F.col("OldID").alias(f"_old{tag}"), F.col("NewID").alias(f"_new{tag}"), F.col("UserID").alias(f"_user{tag}"))
    return rows.join(to, F.col(column) == F.col(f"_old{tag}"), "left").drop(f"_old{tag}")


def merge_duplicate_accounts(accounts: DataFrame, entries: DataFrame, scores: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row for each absorbed account: where it went, and how many rows move with its records."""
    people, judges, sponsors = (moved_ids(accounts, kind) for kind in RECORD_IDS)

    def count(rows: DataFrame, user: str, name: str) -> DataFrame:
        return rows.where(F.col(user).isNotNull()).groupBy(F.col(user).alias("UserID")).agg(F.count("*").alias(name))

    in_entries = count(_with_move(entries.select("ParticipantID"), "ParticipantID", people, ""), "_user", "EntriesMoved")
    in_contracts = count(_with_move(contracts.select("SponsorID"), "SponsorID", sponsors, ""), "_user", "ContractsMoved")
    both = _with_move(_with_move(scores.select("JudgeID", "ParticipantID"), "JudgeID", judges, "1"), "ParticipantID", people, "2")
    # A row that moves for both ids of one account counts once.
    in_scores = count(both.select(F.explode(F.array_distinct(F.array("_user1", "_user2"))).alias("_user")), "_user", "ScoresMoved")
    absorbed = _grouped(accounts).where(F.col("UserID") != F.col("KeptUserID")).select("UserID", "KeptUserID").distinct()
    for part in (in_entries, in_scores, in_contracts):
        absorbed = absorbed.join(part, "UserID", "left")
    return absorbed.select("UserID", "KeptUserID", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("EntriesMoved", "ScoresMoved", "ContractsMoved")])


def merged_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts without the absorbed ones; survivors hold the surviving records and all requests."""
    grouped = _grouped(accounts)
    whole = F.min(F.when(F.col("UserID") == F.col("KeptUserID"), F.struct(*accounts.columns[:6])))
    requests = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("UserID", "requests"))), lambda x: x["requests"]))
    merged = grouped.groupBy("KeptUserID").agg(whole.alias("_a"), *[F.first(f"_{kind}").alias(kind) for kind in RECORD_IDS],
                                               requests.alias("requests")).select("_a.*", *RECORD_IDS, "requests")
    return accounts.join(grouped.select("UserID").distinct(), "UserID", "left_anti").select(*accounts.columns).unionByName(merged)


def with_moved_ids(rows: DataFrame, accounts: DataFrame, **kinds: str) -> DataFrame:
    """``rows`` with the ids in the given columns replaced, as ``ParticipantID="participant"``."""
    out = rows
    for column, kind in kinds.items():
        out = _with_move(out, column, moved_ids(accounts, kind), "").withColumn(column, F.coalesce("_new", column)).drop("_new", "_user")
    return out.select(*rows.columns)


def with_moved_judges(contests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Contests whose panels name the surviving judge records."""
    seats = contests.select("Event_ID", F.explode("panel.JudgeID").alias("OldID")).distinct() \
        .join(moved_ids(accounts, "judge"), "OldID").groupBy(F.col("Event_ID").alias("_e")) \
        .agg(F.map_from_entries(F.collect_list(F.struct("OldID", "NewID"))).alias("_new"))

    def seat(s):
        return F.when(s.isNotNull(), s.withField("JudgeID", F.coalesce(F.try_element_at("_new", s["JudgeID"]), s["JudgeID"])))

    panel = F.when(F.col("_new").isNotNull(), F.transform("panel", seat)).otherwise(F.col("panel"))
    joined = contests.join(seats, F.col("Event_ID") == F.col("_e"), "left")
    return joined.select(*[panel.alias(c) if c == "panel" else F.col(c) for c in contests.columns])


# Reference SQL (DuckDB dialect, tables registered as views under their names).

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH g AS (SELECT *, lower(trim(Email)) AS e, min(UserID) OVER (PARTITION BY lower(trim(Email))) AS Kept FROM accounts
           WHERE trim(Email) <> ''),
m AS (SELECT UserID, Kept,
             participant.Participant_ID AS p, first_value(participant.Participant_ID) OVER (PARTITION BY e ORDER BY participant IS NULL, UserID) AS p2,
             judge.JudgeID AS j, first_value(judge.JudgeID) OVER (PARTITION BY e ORDER BY judge IS NULL, UserID) AS j2,
             sponsor.Sponsor_ID AS s, first_value(sponsor.Sponsor_ID) OVER (PARTITION BY e ORDER BY sponsor IS NULL, UserID) AS s2
      FROM g)
SELECT DISTINCT UserID, Kept AS KeptUserID,
       (SELECT count(*) FROM entries x WHERE x.ParticipantID = p AND p <> p2) AS EntriesMoved,
       (SELECT count(*) FROM scores x WHERE (x.ParticipantID = p AND p <> p2) OR (x.JudgeID = j AND j <> j2)) AS ScoresMoved,
       (SELECT count(*) FROM contracts x WHERE x.SponsorID = s AND s <> s2) AS ContractsMoved
FROM m WHERE UserID <> Kept
"""
