"""Bulk table changes: payment propagation, ledger merges, phone sync, dedupe, settlement.

Nothing is changed in place. Each operator returns the decision or change
rows; companion ``apply_*`` functions derive the new table versions from
those decisions, so a job decides once and writes every table from the same
decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import as_timestamp, is_word, null_safe_bool
from convene.operators import records as R

PAID = "Paid"


def _positive(payments: DataFrame, ref: str) -> DataFrame:
    return payments.where(null_safe_bool(F.col("Amount") > 0) & F.col(ref).isNotNull()) \
        .select(ref).distinct()


def payment_propagation(payments: DataFrame, entries: DataFrame, contracts: DataFrame) -> DataFrame:
    """Entries and contracts a positive payment marks Paid, with their old status.

    Only rows whose stored status is not exactly 'Paid' are reported, so a
    stored 'paid ' is reported and normalised.
    """
    not_paid = F.coalesce(F.col("PaymentStatus") != F.lit(PAID), F.lit(True))
    e = entries.join(_positive(payments, "RegistrationID"), "RegistrationID", "left_semi").where(not_paid) \
        .select(F.lit("entries").alias("TableName"), F.col("RegistrationID").alias("RecordID"),
                F.col("PaymentStatus").alias("OldStatus"))
    c = contracts.join(_positive(payments, "ContractID"), "ContractID", "left_semi").where(not_paid) \
        .select(F.lit("contracts").alias("TableName"), F.col("ContractID").alias("RecordID"),
                F.col("PaymentStatus").alias("OldStatus"))
    return e.unionByName(c).distinct().withColumn("NewStatus", F.lit(PAID))


def apply_payments(payments: DataFrame, entries: DataFrame, contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (entries, contracts) with every positively paid row set to 'Paid'."""
    def mark(df: DataFrame, key: str) -> DataFrame:
        paid = _positive(payments, key).withColumn("_paid", F.lit(True))
        cols = [F.when(F.col("_paid"), F.lit(PAID)).otherwise(F.col(c)).alias(c) if c == "PaymentStatus"
                else F.col(c) for c in df.columns]
        return df.join(paid, key, "left").select(*cols)
    return mark(entries, "RegistrationID"), mark(contracts, "ContractID")


LEDGER_COLUMNS = ["Payment_ID", "Amount", "PaymentDate", "PaymentType", "RegistrationID", "ContractID"]


def merge_payments(ledger: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Ledger keyed by Payment_ID after merging ``feed``: ids already held are left alone.

    Copies of a Payment_ID are equal, so merging the same feed (or any part of
    it) again leaves the ledger unchanged.
    """
    fresh = feed.select(*LEDGER_COLUMNS).dropDuplicates(["Payment_ID"])
    if ledger is None:
        return fresh
    held = ledger.select("Payment_ID")
    return ledger.select(*LEDGER_COLUMNS).unionByName(fresh.join(held, "Payment_ID", "left_anti"))


def sync_sponsor_phones(accounts: DataFrame) -> DataFrame:
    """Accounts whose phone differs from their sponsor company's phone: old and new value."""
    phone_no = F.col("sponsor.PhoneNo")
    differs = phone_no.isNotNull() & (F.col("Phone").isNull() | (F.col("Phone") != phone_no))
    return accounts.where(F.col("sponsor").isNotNull() & null_safe_bool(differs)).select(
        "UserID", F.col("Phone").alias("OldPhone"), phone_no.alias("NewPhone")
    )


def apply_sponsor_phones(accounts: DataFrame) -> DataFrame:
    """Accounts with the sponsor phone copied over, every other column unchanged."""
    phone_no = F.col("sponsor.PhoneNo")
    cols = [F.coalesce(phone_no, F.col("Phone")).alias("Phone") if c == "Phone" else F.col(c)
            for c in accounts.columns]
    return accounts.select(*cols)


def dedupe_lodging_requests(lodging: DataFrame) -> DataFrame:
    """One lodging request per entry: the lowest AccommodationID wins, the rest are duplicates."""
    first = lodging.groupBy(F.col("RegistrationID").alias("_reg")).agg(F.min("AccommodationID").alias("_first"))
    return lodging.select("AccommodationID", "RegistrationID").join(
        first, F.col("RegistrationID").eqNullSafe(F.col("_reg")), "left"
    ).select(
        "AccommodationID", "RegistrationID",
        F.when(F.col("AccommodationID") == F.col("_first"), "kept").otherwise("duplicate").alias("Decision"),
    )


def _fresh_ids(df: DataFrame, key: str, taken: DataFrame, taken_col: str, out: str) -> DataFrame:
    """``out`` = highest taken id + (key - lowest key + 1): unique and repeatable for unique keys."""
    top = taken.agg(F.coalesce(F.max(taken_col), F.lit(0)).cast("long")).scalar()
    low = df.agg(F.min(key)).scalar()
    return df.withColumn(out, (top + F.col(key) - low + 1).cast("long"))


def settle_contracts(contracts: DataFrame, packages: DataFrame, accounts: DataFrame, payments: DataFrame,
                     as_of: str) -> DataFrame:
    """Pay the package cost of every pending contract of a known sponsor and package."""
    sponsors = R.sponsor_records(accounts).select(F.col("Sponsor_ID").alias("SponsorID")).distinct()
    due = (
        contracts.where(null_safe_bool(is_word("PaymentStatus", "Pending")))
        .join(sponsors, "SponsorID", "left_semi")
        .join(F.broadcast(packages.select("PackageID", "PackageCost")), "PackageID", "inner")
        .select("ContractID", F.col("PackageCost").alias("Amount"))
    )
    return _fresh_ids(due, "ContractID", payments, "Payment_ID", "Payment_ID").select(
        "ContractID", "Payment_ID", "Amount", as_timestamp(as_of).alias("PaymentDate"),
        F.lit(None).cast("string").alias("PaymentType"),
        F.lit(PAID).alias("NewPaymentStatus"), F.lit("Signed").alias("NewContractStatus"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

PAYMENT_PROPAGATION_SQL = """
SELECT DISTINCT 'entries' AS TableName, e.RegistrationID AS RecordID, e.PaymentStatus AS OldStatus, 'Paid' AS NewStatus
FROM entries e WHERE e.PaymentStatus IS DISTINCT FROM 'Paid'
  AND e.RegistrationID IN (SELECT RegistrationID FROM payments WHERE Amount > 0)
UNION ALL
SELECT DISTINCT 'contracts', k.ContractID, k.PaymentStatus, 'Paid'
FROM contracts k WHERE k.PaymentStatus IS DISTINCT FROM 'Paid'
  AND k.ContractID IN (SELECT ContractID FROM payments WHERE Amount > 0)
"""

PAYMENT_LEDGER_MERGE_SQL = """
SELECT DISTINCT Payment_ID, Amount, PaymentDate, PaymentType, RegistrationID, ContractID FROM payments
"""

SYNC_SPONSOR_PHONES_SQL = """
SELECT UserID, Phone AS OldPhone, sponsor.PhoneNo AS NewPhone FROM accounts
WHERE sponsor IS NOT NULL AND sponsor.PhoneNo IS NOT NULL AND Phone IS DISTINCT FROM sponsor.PhoneNo
"""

DEDUPE_LODGING_REQUESTS_SQL = """
SELECT AccommodationID, RegistrationID,
       CASE WHEN AccommodationID = min(AccommodationID) OVER (PARTITION BY RegistrationID) THEN 'kept'
            ELSE 'duplicate' END AS Decision
FROM lodging
"""
