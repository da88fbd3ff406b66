"""Report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.operators import reports as A
from convene.plans.clock import AS_OF
from convene.sources import Tables


def event_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return A.event_report(t.contests, t.entries, t.categories, as_of)


def category_participation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.category_participation(t.contests, t.entries, t.categories)


def approx_category_reach(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.approx_category_reach(t.contests, t.entries, t.categories)


def category_event_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.category_event_counts(t.categories, t.contests)


def venue_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.venue_utilization(t.venues, t.bookings, t.contests)


def financial_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.financial_report(t.contests, t.contracts, t.packages, t.rooms)


def occupancy_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.occupancy_summary(Tables(spark, root).rooms)


def university_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.university_demographics(t.accounts, t.entries)


def event_statistics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.event_statistics(t.contests, t.entries, t.payments, t.scores)


def sponsorship_payment_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.sponsorship_payment_stats(t.payments, t.contracts)


def package_uptake(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.package_uptake(t.packages, t.contracts)


def daily_registrations(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_registrations(Tables(spark, root).entries)


def daily_checkins(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_checkins(Tables(spark, root).lodging)


def room_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.room_report(t.rooms, t.lodging, t.entries, t.accounts)


def capacity_watch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.capacity_watch(t.contests, t.entries)


def contest_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.contest_scorecard(t.contests, t.entries, t.payments, t.lodging, t.bookings, t.scores)


def sponsor_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.sponsor_balances(t.accounts, t.contracts, t.packages, t.payments)


def participant_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.participant_activity(t.accounts, t.entries, t.lodging, t.scores)


def judge_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.judge_load(t.contests, t.entries, t.accounts, t.scores)


def lodging_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.lodging_demand(t.contests, t.entries, t.lodging)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.payment_reconciliation(t.contests, t.entries, t.payments)


def daily_receipts(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_receipts(Tables(spark, root).payments)
