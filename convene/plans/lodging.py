"""Lodging jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.operators import desk as D
from convene.operators import lodging as L
from convene.plans.clock import AS_OF
from convene.sources import Tables


def suggest_rooms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.suggest_rooms(t.lodging, t.rooms)


def allocate_rooms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.allocate_rooms(t.lodging, t.rooms)


def check_in(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return L.check_in(Tables(spark, root).lodging, as_of)


def check_out(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return L.check_out(Tables(spark, root).lodging, as_of)


def allocate_rooms_by_site(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.allocate_rooms_by_site(t.lodging, t.rooms, t.site_links)


def lodging_nights(spark: SparkSession, root: str) -> DataFrame:
    return L.lodging_nights(Tables(spark, root).lodging)


def apply_desk_actions(spark: SparkSession, root: str) -> DataFrame:
    """The check-in records that the desk actions leave behind."""
    t = Tables(spark, root)
    return D.checkin_records(D.decide_actions(t.desk_actions, t.lodging, t.entries, t.accounts), t.lodging)
