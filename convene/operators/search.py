"""Text search over accounts, contests and sponsorship payments.

All matching is done with built-in string functions on lower-cased text, so
the filters run inside generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import null_safe_bool, role_name
from convene.operators import catalog


def _any(conds):
    out = None
    for c in conds:
        c = null_safe_bool(c)
        out = c if out is None else out | c
    return out


def search_users(accounts: DataFrame, term: str, role_id: int | None = None) -> DataFrame:
    """Accounts with a known role whose name, e-mail or phone matches ``%term%``.

    ``%`` and ``_`` inside the term act as wildcards, as users of the search expect.
    """
    pattern = "%" + term.lower() + "%"
    known = F.col("RoleID").between(1, 5)
    if role_id is not None:
        known = known & (F.col("RoleID") == role_id)
    hit = _any([F.lower(F.col(c)).like(pattern) for c in ("UserName", "Email", "Phone")])
    return accounts.where(null_safe_bool(known) & hit).select(
        "UserID", "UserName", "Email", "Phone", role_name("RoleID").alias("RoleName")
    )


def search_events(contests: DataFrame, term: str) -> DataFrame:
    """Contests whose name or description contains ``term`` literally, case ignored."""
    t = F.lit(term.lower())
    hit = _any([F.lower(F.col(c)).contains(t) for c in ("EventName", "EventDescription")])
    return contests.where(hit).select("Event_ID", "EventName")


def search_payments(payments: DataFrame, contracts: DataFrame, accounts: DataFrame,
                    packages: DataFrame, term: str) -> DataFrame:
    """Sponsorship payments whose company, package or ids contain ``term``, case ignored."""
    t = F.lit(term.lower())
    rows = catalog.sponsor_payments(payments, contracts, accounts, packages)
    hit = _any([
        F.lower("CompanyName").contains(t), F.lower("PackageName").contains(t),
        F.col("Payment_ID").cast("string").contains(t), F.col("ContractID").cast("string").contains(t),
    ])
    return rows.where(hit).select("Payment_ID", "ContractID", "CompanyName", "PackageName", "Amount")


# Reference SQL (DuckDB dialect) for the default search terms.

SEARCH_USERS_SQL = """
SELECT UserID, UserName, Email, Phone,
       CASE RoleID WHEN 1 THEN 'Admin' WHEN 2 THEN 'Event Organizer' WHEN 3 THEN 'Participant'
                   WHEN 4 THEN 'Sponsor' WHEN 5 THEN 'Judge' END AS RoleName
FROM accounts
WHERE RoleID BETWEEN 1 AND 5
  AND (lower(UserName) LIKE '%ar%' OR lower(Email) LIKE '%ar%' OR lower(Phone) LIKE '%ar%')
"""

SEARCH_EVENTS_SQL = """
SELECT Event_ID, EventName FROM contests
WHERE contains(lower(EventName), 'cup') OR contains(lower(EventDescription), 'cup')
"""

SEARCH_PAYMENTS_SQL = """
WITH sowner AS (SELECT sponsor.Sponsor_ID AS sid, min(UserID) AS UserID FROM accounts WHERE sponsor IS NOT NULL
                GROUP BY 1),
rows AS (SELECT DISTINCT p.Payment_ID, p.ContractID, a.sponsor.CompanyName AS CompanyName, pk.PackageName, p.Amount
         FROM (SELECT DISTINCT Payment_ID, Amount, ContractID FROM payments WHERE ContractID IS NOT NULL) p
         JOIN contracts k ON k.ContractID = p.ContractID JOIN sowner o ON o.sid = k.SponsorID
         JOIN accounts a ON a.UserID = o.UserID JOIN packages pk ON pk.PackageID = k.PackageID)
SELECT * FROM rows
WHERE contains(lower(CompanyName), '12') OR contains(lower(PackageName), '12')
   OR contains(CAST(Payment_ID AS VARCHAR), '12') OR contains(CAST(ContractID AS VARCHAR), '12')
"""
