"""Rounds, panels, scoring and rankings.

Scores in force are settled per (judge, participant, round) by a partial
``max(struct(...))`` aggregate (:func:`convene.operators.records.effective_scores`).
Ranks are computed on the small table of distinct (round, score) values and
joined back, so a very large round never sorts on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import rank_desc, valid_rubric
from convene.operators import records as R
from convene.schema import JUDGE_ROLES, ROUND_NAMES


def _round_score_stats(contests: DataFrame, entries: DataFrame, scores: DataFrame) -> DataFrame:
    """(RoundID, ParticipantID, EvaluationCount, _avg) for every entrant of every round."""
    ent = R.round_entrants(contests, entries).select("RoundID", "ParticipantID").distinct()
    stats = R.effective_scores(scores).groupBy("RoundID", "ParticipantID").agg(
        F.count(F.lit(1)).alias("EvaluationCount"), F.avg("Score").alias("_avg")
    )
    return ent.join(stats, ["RoundID", "ParticipantID"], "left")


def round_scores(contests: DataFrame, entries: DataFrame, accounts: DataFrame,
                 scores: DataFrame, round_id: int | None = None) -> DataFrame:
    """Per round and entrant: judges who scored, mean score, Evaluated or Pending (one round if given)."""
    if round_id is not None:
        scores = scores.where(F.col("RoundID") == round_id)
        contests = contests.where(F.exists("rounds", lambda r: r["RoundID"] == round_id))
    who = R.participant_owner(accounts).select(F.col("Participant_ID").alias("ParticipantID"),
                                               F.col("UserName").alias("Name"), "University")
    n = F.coalesce("EvaluationCount", F.lit(0).cast("long"))
    stats = _round_score_stats(contests, entries, scores)
    if round_id is not None:
        stats = stats.where(F.col("RoundID") == round_id)
    return stats.join(who, "ParticipantID", "left").select(
        "RoundID", "ParticipantID", "Name", "University", F.lit("Registered").alias("Status"),
        F.when(n > 0, "Evaluated").otherwise("Pending").alias("EvaluationStatus"),
        n.alias("EvaluationCount"), F.col("_avg").alias("AverageScore"),
    )


def leaderboard(contests: DataFrame, entries: DataFrame, scores: DataFrame,
                top_k: int | None = None) -> DataFrame:
    """Scored entrants of each round ranked by rounded mean score; ties share a rank."""
    scored = _round_score_stats(contests, entries, scores).where(F.col("_avg").isNotNull()).select(
        "RoundID", "ParticipantID", F.round("_avg", 2).alias("AverageScore")
    )
    ranked = rank_desc(scored, ["RoundID"], "AverageScore", out="Rank")
    if top_k is not None:
        ranked = ranked.where(F.col("Rank") <= top_k)
    return ranked.select("RoundID", "ParticipantID", "AverageScore", "Rank")


def winners(contests: DataFrame, entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank-1 entrants of each contest's last round (in list order) that has any score."""
    board = leaderboard(contests, entries, scores)
    placed = R.rounds(contests).select("Event_ID", "RoundID", "RoundOrder") \
        .join(board.select("RoundID").distinct(), "RoundID", "left_semi")
    deciding = placed.groupBy("Event_ID").agg(F.max(F.struct("RoundOrder", "RoundID")).alias("_d")) \
        .select("Event_ID", F.col("_d.RoundID").alias("RoundID"))
    return deciding.join(board.where(F.col("Rank") == 1), "RoundID", "inner").select(
        "Event_ID", "RoundID", "ParticipantID", "AverageScore"
    )


def judge_worklist(contests: DataFrame, entries: DataFrame, accounts: DataFrame,
                   scores: DataFrame, round_id: int | None = None, judge_user_id: int | None = None) -> DataFrame:
    """For each panel judge, round and entrant of the contest: the judge's score or Pending.

    An entrant carries the scores they have in a contest and meets the
    contest's seats and rounds as one list, so rows are shuffled before they
    are multiplied by judges and rounds, not after.
    """
    judges = R.judge_records(accounts).select("JudgeID").distinct()
    seats = R.panel_seats(contests).select("Event_ID", "JudgeID").join(judges, "JudgeID", "left_semi") \
        .distinct()
    work = seats.join(R.rounds(contests).select("Event_ID", "RoundID"), "Event_ID", "inner")
    if round_id is not None:
        work = work.where(F.col("RoundID") == round_id)
    who = R.participant_owner(accounts).select(F.col("Participant_ID").alias("ParticipantID"),
                                               F.col("UserName").alias("Name"))
    given = R.effective_scores(scores).select("JudgeID", "ParticipantID", "RoundID", "Score") \
        .join(work.distinct(), ["JudgeID", "RoundID"], "inner").groupBy("Event_ID", "ParticipantID") \
        .agg(F.map_from_entries(F.collect_list(F.struct(F.struct("JudgeID", "RoundID"), "Score"))).alias("_given"))
    tasks = work.groupBy("Event_ID").agg(F.collect_list(F.struct("JudgeID", "RoundID")).alias("_tasks"))
    return (
        R.people_by_contest(entries).join(given, ["Event_ID", "ParticipantID"], "left")
        .join(who, "ParticipantID", "left")
        .join(tasks, "Event_ID", "inner")
        .select("Event_ID", "ParticipantID", "Name", "_given", F.explode("_tasks").alias("_task"))
        .select("_task.JudgeID", "Event_ID", "_task.RoundID", "ParticipantID", "Name",
                F.try_element_at("_given", F.col("_task")).alias("Score"))
        .withColumn("Status", F.when(F.col("Score").isNotNull(), "Evaluated").otherwise("Pending"))
    )


def _judged_submissions(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    judges = R.judge_records(accounts).select("JudgeID").distinct().withColumn("_judge", F.lit(True))
    return scores.join(judges, "JudgeID", "left").withColumn(
        "Reason",
        F.when(~valid_rubric(), "out_of_range")
        .when(F.col("_judge").isNull(), "not_a_judge"),
    ).drop("_judge")


def record_evaluations(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Upsert rubric submissions in order; the last accepted one per key wins.

    The score is recomputed as the mean of the three rubric parts.
    """
    latest = F.max(F.struct(
        "EvaluationDate", "EvaluationID", "TechnicalScore", "PresentationScore", "InnovationScore"
    )).alias("_w")
    return (
        _judged_submissions(scores, accounts).where(F.col("Reason").isNull())
        .groupBy("JudgeID", "ParticipantID", "RoundID").agg(latest)
        .select(
            "JudgeID", "ParticipantID", "RoundID",
            F.col("_w.EvaluationID").alias("EvaluationID"),
            F.col("_w.TechnicalScore").alias("TechnicalScore"),
            F.col("_w.PresentationScore").alias("PresentationScore"),
            F.col("_w.InnovationScore").alias("InnovationScore"),
            ((F.col("_w.TechnicalScore") + F.col("_w.PresentationScore") + F.col("_w.InnovationScore"))
             .cast("double") / 3.0).alias("Score"),
            F.col("_w.EvaluationDate").alias("EvaluationDate"),
        )
    )


def judge_leniency(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each judge's mean score beside their fellow judges', over the performances that several judges scored."""
    performance = ["ParticipantID", "RoundID"]
    held = record_evaluations(scores, accounts).select(
        "JudgeID", *performance, (F.col("TechnicalScore") + F.col("PresentationScore") + F.col("InnovationScore")).alias("_own"))
    shared = held.groupBy(*performance).agg(F.count("*").alias("_n"), F.sum("_own").alias("_all")).where(F.col("_n") > 1)
    peers = (F.col("_all") - F.col("_own")) / (3 * (F.col("_n") - 1))
    return held.join(shared, performance).groupBy("JudgeID").agg(
        F.count("*").alias("SharedPerformances"), (F.sum("_own") / (3 * F.count("*"))).alias("OwnMean"), F.avg(peers).alias("PeerMean"))


def rejected_evaluations(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Submissions refused by :func:`record_evaluations`, with the reason."""
    return _judged_submissions(scores, accounts).where(F.col("Reason").isNotNull()).select(
        "EvaluationID", "JudgeID", "ParticipantID", "RoundID", "Reason"
    )


def assign_judges(contests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate each contest's panel seat by seat, in list order.

    A seat is refused for an unknown judge, an invalid role, a judge already
    seated, or a second Head Judge; refused seats block nothing, so seats are
    folded in order per contest (a panel is a short list) with a JVM-side
    ``aggregate``.
    """
    known = R.judge_records(accounts).select("JudgeID").distinct().withColumn("_known", F.lit(True))
    seats = R.panel_seats(contests).join(known, "JudgeID", "left").select(
        "Event_ID", "Seat", "JudgeID", "JudgeRole",
        F.when(F.col("_known").isNull(), "unknown_judge")
        .when(~F.coalesce(F.col("JudgeRole").isin(JUDGE_ROLES), F.lit(False)), "bad_role").alias("_pre"),
    )
    grouped = seats.groupBy("Event_ID").agg(F.array_sort(F.collect_list(F.struct(
        "Seat", "JudgeID", "JudgeRole", "_pre"))).alias("_seats"))
    start = F.struct(
        F.array().cast("array<bigint>").alias("judges"), F.lit(False).alias("head"),
        F.array().cast("array<struct<Seat:int,JudgeID:bigint,JudgeRole:string,Decision:string>>").alias("out"),
    )

    def step(acc, s):
        is_head = F.coalesce(s["JudgeRole"] == F.lit("Head Judge"), F.lit(False))
        decision = (
            F.when(s["_pre"].isNotNull(), s["_pre"])
            .when(F.array_contains(acc["judges"], s["JudgeID"]), "duplicate")
            .when(is_head & acc["head"], "second_head")
            .otherwise("assigned")
        )
        ok = decision == F.lit("assigned")
        return F.struct(
            F.when(ok, F.concat(acc["judges"], F.array(s["JudgeID"]))).otherwise(acc["judges"]).alias("judges"),
            (acc["head"] | (ok & is_head)).alias("head"),
            F.concat(acc["out"], F.array(F.struct(
                s["Seat"].alias("Seat"), s["JudgeID"].alias("JudgeID"), s["JudgeRole"].alias("JudgeRole"),
                decision.alias("Decision"),
            ))).alias("out"),
        )

    return grouped.select("Event_ID", F.explode(F.aggregate("_seats", start, step)["out"]).alias("_o")) \
        .select("Event_ID", "_o.Seat", "_o.JudgeID", "_o.JudgeRole", "_o.Decision")


def standard_round_name(i):
    """Prelims, Semi-Finals, Finals for 1-3, then ``Round i``."""
    expr = F.when(i == 1, ROUND_NAMES[0]).when(i == 2, ROUND_NAMES[1]).when(i == 3, ROUND_NAMES[2])
    return expr.otherwise(F.concat(F.lit("Round "), i.cast("string")))


def generate_rounds(contests: DataFrame, n: int) -> DataFrame:
    """n numbered rounds per contest with the standard names and fresh, repeatable ids.

    ``RoundID = max existing RoundID + (Event_ID - min Event_ID) * n + i``: unique
    for unique contest ids, above every stored id, and the same on every run,
    without numbering rows on one task.
    """
    if n < 1:
        return contests.sparkSession.createDataFrame(
            [], "Event_ID long, RoundNumber int, RoundName string, RoundID long")
    top_round = contests.agg(F.coalesce(F.max(F.array_max("rounds.RoundID")), F.lit(0)).cast("long")).scalar()
    low_event = contests.agg(F.min("Event_ID")).scalar()
    i = F.col("RoundNumber")
    return (
        contests.select("Event_ID", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("RoundNumber"))
        .select(
            "Event_ID", i.cast("int").alias("RoundNumber"), standard_round_name(i).alias("RoundName"),
            (top_round + (F.col("Event_ID") - low_event) * n + i).cast("long").alias("RoundID"),
        )
    )


def enrol_rounds(contests: DataFrame, entries: DataFrame) -> DataFrame:
    """Every distinct entrant of a contest enrolled in each of its rounds, once."""
    return R.round_entrants(contests, entries).select(
        "RoundID", "ParticipantID", "Event_ID", F.lit("Registered").alias("Status")
    ).distinct()


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_EFFECTIVE_CTE = """r AS (SELECT Event_ID, UNNEST(rounds).RoundID AS RoundID,
              CAST(generate_subscripts(rounds, 1) AS INTEGER) AS RoundOrder FROM contests),
ent AS (SELECT DISTINCT r.RoundID, e.ParticipantID FROM r JOIN entries e ON e.EventID = r.Event_ID
        WHERE e.ParticipantID IS NOT NULL),
eff AS (SELECT * FROM scores WHERE TechnicalScore BETWEEN 0 AND 100 AND PresentationScore BETWEEN 0 AND 100
          AND InnovationScore BETWEEN 0 AND 100
        QUALIFY row_number() OVER (PARTITION BY JudgeID, ParticipantID, RoundID
                                   ORDER BY EvaluationDate DESC, EvaluationID DESC) = 1)"""

ROUND_SCORES_SQL = """
WITH """ + _EFFECTIVE_CTE + """,
owner AS (SELECT participant.Participant_ID AS pid, min(UserID) AS UserID FROM accounts
          WHERE participant IS NOT NULL GROUP BY 1)
SELECT ent.RoundID, ent.ParticipantID, a.UserName AS Name, a.participant.University AS University,
       'Registered' AS Status,
       CASE WHEN COUNT(eff.Score) > 0 THEN 'Evaluated' ELSE 'Pending' END AS EvaluationStatus,
       COUNT(eff.Score) AS EvaluationCount, AVG(eff.Score) AS AverageScore
FROM ent
LEFT JOIN eff ON eff.RoundID = ent.RoundID AND eff.ParticipantID = ent.ParticipantID
LEFT JOIN owner o ON o.pid = ent.ParticipantID LEFT JOIN accounts a ON a.UserID = o.UserID
GROUP BY ent.RoundID, ent.ParticipantID, a.UserName, a.participant.University
"""

LEADERBOARD_SQL = """
WITH """ + _EFFECTIVE_CTE + """,
avgs AS (SELECT ent.RoundID, ent.ParticipantID, round(AVG(eff.Score), 2) AS AverageScore
         FROM ent JOIN eff ON eff.RoundID = ent.RoundID AND eff.ParticipantID = ent.ParticipantID GROUP BY 1, 2)
SELECT RoundID, ParticipantID, AverageScore,
       CAST(rank() OVER (PARTITION BY RoundID ORDER BY AverageScore DESC) AS INTEGER) AS Rank
FROM avgs
"""

WINNERS_SQL = """
WITH """ + _EFFECTIVE_CTE + """,
avgs AS (SELECT ent.RoundID, ent.ParticipantID, round(AVG(eff.Score), 2) AS AverageScore
         FROM ent JOIN eff ON eff.RoundID = ent.RoundID AND eff.ParticipantID = ent.ParticipantID GROUP BY 1, 2),
board AS (SELECT *, rank() OVER (PARTITION BY RoundID ORDER BY AverageScore DESC) AS Rank FROM avgs),
deciding AS (SELECT r.Event_ID, arg_max(r.RoundID, r.RoundOrder) AS RoundID
             FROM r WHERE r.RoundID IN (SELECT RoundID FROM board) GROUP BY 1)
SELECT d.Event_ID, d.RoundID, b.ParticipantID, b.AverageScore
FROM deciding d JOIN board b ON b.RoundID = d.RoundID AND b.Rank = 1
"""

ENROL_ROUNDS_SQL = """
SELECT DISTINCT r.RoundID, e.ParticipantID, c.Event_ID, 'Registered' AS Status
FROM (SELECT Event_ID, UNNEST(rounds) AS r FROM contests) c
CROSS JOIN LATERAL (SELECT c.r.RoundID AS RoundID) r
JOIN entries e ON e.EventID = c.Event_ID
WHERE e.ParticipantID IS NOT NULL
"""

RECORD_EVALUATIONS_SQL = """
SELECT JudgeID, ParticipantID, RoundID, EvaluationID, TechnicalScore, PresentationScore, InnovationScore,
       (TechnicalScore + PresentationScore + InnovationScore) / 3.0 AS Score, EvaluationDate
FROM scores
WHERE TechnicalScore BETWEEN 0 AND 100 AND PresentationScore BETWEEN 0 AND 100 AND InnovationScore BETWEEN 0 AND 100
  AND JudgeID IN (SELECT judge.JudgeID FROM accounts WHERE judge IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY JudgeID, ParticipantID, RoundID
                           ORDER BY EvaluationDate DESC, EvaluationID DESC) = 1
"""

JUDGE_WORKLIST_SQL = """
WITH """ + _EFFECTIVE_CTE + """,
seats AS (SELECT DISTINCT Event_ID, UNNEST(panel).JudgeID AS JudgeID FROM contests),
judged AS (SELECT * FROM seats WHERE JudgeID IN (SELECT judge.JudgeID FROM accounts WHERE judge IS NOT NULL)),
people AS (SELECT DISTINCT EventID AS Event_ID, ParticipantID FROM entries
           WHERE ParticipantID IS NOT NULL AND EventID IN (SELECT Event_ID FROM contests)),
owner AS (SELECT participant.Participant_ID AS pid, min(UserID) AS UserID FROM accounts
          WHERE participant IS NOT NULL GROUP BY 1)
SELECT j.JudgeID, j.Event_ID, r.RoundID, p.ParticipantID, a.UserName AS Name, eff.Score,
       CASE WHEN eff.Score IS NOT NULL THEN 'Evaluated' ELSE 'Pending' END AS Status
FROM judged j JOIN r ON r.Event_ID = j.Event_ID JOIN people p ON p.Event_ID = j.Event_ID
LEFT JOIN owner o ON o.pid = p.ParticipantID LEFT JOIN accounts a ON a.UserID = o.UserID
LEFT JOIN eff ON eff.JudgeID = j.JudgeID AND eff.ParticipantID = p.ParticipantID AND eff.RoundID = r.RoundID
"""

JUDGE_LENIENCY_SQL = """
WITH e AS (""" + RECORD_EVALUATIONS_SQL + """)
SELECT a.JudgeID, count(*) AS SharedPerformances, avg(a.Score) AS OwnMean, avg(a.peers) AS PeerMean
FROM (SELECT x.JudgeID, x.ParticipantID, x.RoundID, x.Score, avg(y.Score) AS peers
      FROM e x JOIN e y ON y.ParticipantID = x.ParticipantID AND y.RoundID = x.RoundID AND y.JudgeID <> x.JudgeID
      GROUP BY ALL) a
GROUP BY a.JudgeID
"""
