"""Venue scheduling jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.operators import scheduling as V
from convene.plans.clock import TODAY
from convene.sources import Tables


def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.schedule_conflicts(t.bookings, t.contests)


def clashing_bookings(spark: SparkSession, root: str) -> DataFrame:
    return V.clashing_bookings(Tables(spark, root).bookings)


def free_slots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.free_slots(t.bookings, t.venues)


def venue_day_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.venue_day_load(t.bookings, t.venues)


def admit_bookings(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    return V.admit_bookings(Tables(spark, root).bookings, today)


def refresh_venue_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.refresh_venue_status(t.venues, t.bookings)


def cancel_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.cancel_bookings(t.bookings, t.contests, t.venues)


def merge_duplicate_venues(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.merge_duplicate_venues(t.venues, t.bookings)


def venue_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.venue_bookings(t.bookings, t.venues, t.contests)


def undersized_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.undersized_bookings(t.bookings, t.venues, t.contests, t.entries)


def timetable_clashes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.timetable_clashes(t.bookings, t.contests, t.entries)
