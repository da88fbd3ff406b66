"""Judging and round jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.operators import judging as J
from convene.plans.clock import ROUND_COUNT
from convene.sources import Tables


def round_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.round_scores(t.contests, t.entries, t.accounts, t.scores)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.leaderboard(t.contests, t.entries, t.scores)


def winners(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.winners(t.contests, t.entries, t.scores)


def judge_worklist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.judge_worklist(t.contests, t.entries, t.accounts, t.scores)


def record_evaluations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.record_evaluations(t.scores, t.accounts)


def assign_judges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.assign_judges(t.contests, t.accounts)


def generate_rounds(spark: SparkSession, root: str, n: int = ROUND_COUNT) -> DataFrame:
    return J.generate_rounds(Tables(spark, root).contests, n)


def enrol_rounds(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.enrol_rounds(t.contests, t.entries)


def judge_leniency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.judge_leniency(t.scores, t.accounts)
