"""Bulk change and workflow jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convene.operators import accounts as A
from convene.operators import changes as M
from convene.operators import parties as P
from convene.operators import workflows as W
from convene.plans.clock import AS_OF, TODAY
from convene.sources import Tables


def payment_propagation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.payment_propagation(t.payments, t.entries, t.contracts)


def payment_ledger_merge(spark: SparkSession, root: str) -> DataFrame:
    return M.merge_payments(None, Tables(spark, root).payments)


def sync_sponsor_phones(spark: SparkSession, root: str) -> DataFrame:
    return M.sync_sponsor_phones(Tables(spark, root).accounts)


def dedupe_lodging_requests(spark: SparkSession, root: str) -> DataFrame:
    return M.dedupe_lodging_requests(Tables(spark, root).lodging)


def settle_contracts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return M.settle_contracts(t.contracts, t.packages, t.accounts, t.payments, as_of)


def admit_registrations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return W.admit_registrations(t.entries, t.contests)


def approve_role_requests(spark: SparkSession, root: str) -> DataFrame:
    return W.approve_role_requests(Tables(spark, root).accounts)


def onboard_sponsors(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    t = Tables(spark, root)
    return W.onboard_sponsors(t.accounts, t.packages, t.contracts, today)


def remove_sponsors(spark: SparkSession, root: str) -> DataFrame:
    """Remove every sponsor that holds no live (non-expired) contract."""
    t = Tables(spark, root)
    chosen = W.inactive_sponsors(t.accounts, t.contracts)
    return W.remove_sponsors(t.accounts, t.contracts, t.payments, chosen)


def register_parties(spark: SparkSession, root: str) -> DataFrame:
    """Decide every registration form of the feed against the stored entries and teams."""
    t = Tables(spark, root)
    return P.register_parties(P.party_forms(t.party_requests, t.accounts), t.contests, t.entries, t.accounts, t.teams)


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.merge_duplicate_accounts(t.accounts, t.entries, t.scores, t.contracts)
