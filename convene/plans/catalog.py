"""Listing, roster and search jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.operators import catalog as C
from convene.operators import search as S
from convene.plans.clock import TODAY
from convene.sources import Tables


def event_participants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.event_participants(t.entries, t.contests, t.accounts)


def sponsorship_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.sponsorship_summary(t.contracts, t.accounts, t.packages, t.payments)


def registrations_overview(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.registrations_overview(t.entries, t.contests, t.lodging)


def accommodation_overview(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.accommodation_overview(t.lodging, t.entries, t.contests, t.accounts, t.rooms)


def guest_stays(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.guest_stays(t.lodging, t.entries, t.contests, t.accounts, t.rooms)


def pending_arrivals(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    t = Tables(spark, root)
    return C.pending_arrivals(t.lodging, t.entries, t.contests, t.accounts, t.rooms, today)


def checkin_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.checkin_ledger(t.lodging, t.entries, t.contests, t.accounts, t.rooms)


def sponsor_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.sponsor_directory(t.accounts, t.contracts)


def contract_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.contract_ledger(t.contracts, t.accounts, t.packages)


def sponsor_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.sponsor_payments(t.payments, t.contracts, t.accounts, t.packages)


def unassigned_judges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.unassigned_judges(t.contests, t.accounts)


def judge_panel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.judge_panel(t.contests, t.accounts)


def round_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.round_catalog(Tables(spark, root).contests)


def venue_agenda(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.venue_agenda(t.bookings, t.contests)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return C.user_profiles(Tables(spark, root).accounts)


def participant_directory(spark: SparkSession, root: str) -> DataFrame:
    return C.participant_directory(Tables(spark, root).accounts)


def judge_directory(spark: SparkSession, root: str) -> DataFrame:
    return C.judge_directory(Tables(spark, root).accounts)


def event_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.event_catalog(t.contests, t.categories)


def request_queue(spark: SparkSession, root: str) -> DataFrame:
    return C.request_queue(Tables(spark, root).accounts)


def record_owners(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.record_owners(t.entries, t.lodging, t.contracts, t.accounts)


def search_users(spark: SparkSession, root: str, term: str = "ar") -> DataFrame:
    return S.search_users(Tables(spark, root).accounts, term)


def search_events(spark: SparkSession, root: str, term: str = "cup") -> DataFrame:
    return S.search_events(Tables(spark, root).contests, term)


def search_payments(spark: SparkSession, root: str, term: str = "12") -> DataFrame:
    t = Tables(spark, root)
    return S.search_payments(t.payments, t.contracts, t.accounts, t.packages, term)


def event_reminders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.event_reminders(t.entries, t.contests, t.accounts)


def sponsor_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.sponsor_details(t.contracts, t.accounts, t.packages)
