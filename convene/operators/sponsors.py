"""Sponsors that staff enter directly: account, company and contract in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import as_date, folded, global_position
from convene.operators import records as R
from convene.operators.roles import highest_id
from convene.schema import ROLE_ID


def enter_sponsors(forms: DataFrame, accounts: DataFrame, packages: DataFrame, contracts: DataFrame) -> DataFrame:
    """Decide entry forms: ``seq``, ``ContactPerson``, ``Email``, ``Phone``, ``CompanyName``, ``PackageID``.

    The form's e-mail finds the account (case and outer space ignored, the
    lowest UserID of several) or makes a new one. The account's company record is
    written over or added, and each accepted form opens a contract. A company
    name and a company's e-mail belong to one account: a form is refused where
    another account holds either, or where an earlier accepted form gave the
    name to another. Names that such a form gives up stay taken until all forms
    are decided.

    Returns ``seq``, ``UserID``, ``SponsorID``, ``ContractID``, ``NewAccount`` and ``Decision``.
    New ids follow the highest stored ones in order of ``seq``.
    """
    keyed = forms.withColumn("_email", folded("Email")).withColumn("_company", folded("CompanyName"))
    users = accounts.groupBy(folded("Email").alias("_email")).agg(
        F.min(F.struct("UserID", F.col("sponsor.Sponsor_ID").alias("sponsor"))).alias("_user"))
    held = R.sponsor_records(accounts)
    # Of several accounts that hold a key, one other than the form's is enough to refuse it.
    names, addresses = ([held.where(F.col(c).isNotNull()).groupBy(folded(c).alias(k)).agg(
        F.min("UserID").alias(f"{k}_first"), F.max("UserID").alias(f"{k}_last"))
        for c, k in (("CompanyName", "_company"), ("SponsorEmail", "_email"))])
    missing = F.lit(False)
    for c in ("ContactPerson", "Email", "CompanyName"):
        missing |= F.coalesce(F.trim(c), F.lit("")) == ""
    known = packages.select("PackageID").distinct().withColumn("_package", F.lit(True))

    def others(key: str):
        user = F.coalesce("_user.UserID", F.lit(-1))
        return F.coalesce((F.col(f"{key}_first") != user) | (F.col(f"{key}_last") != user), F.lit(False))

    checked = keyed.join(users, "_email", "left").join(names, "_company", "left").join(addresses, "_email", "left") \
        .join(known, "PackageID", "left").withColumn(
            "_no", F.when(missing, "missing_field").when(F.col("_package").isNull(), "unknown_package")
            .when(others("_email"), "company_email_taken").when(others("_company"), "company_taken"))
    owner = checked.where("_no is null").groupBy("_company").agg(F.min(F.struct("seq", "_email")).alias("_owner"))
    decided = checked.join(owner, "_company", "left").withColumn("Decision", F.coalesce(
        "_no", F.when(F.col("_owner._email") != F.col("_email"), "company_taken"), F.lit("entered")))
    entered = decided.where("Decision = 'entered'")
    # Each account's first form numbers what is new about it.
    first = entered.groupBy("_email").agg(F.min("seq").alias("seq"), F.first("_user").alias("_user"))
    new_user = global_position(first.where("_user is null"), [F.col("seq")], out="_u").select("_email", "_u")
    new_sponsor = global_position(first.where("_user.sponsor is null"), [F.col("seq")], out="_s").select("_email", "_s")
    top_user = accounts.agg(F.coalesce(F.max("UserID"), F.lit(0)).cast("long")).scalar()
    top_contract = contracts.agg(F.coalesce(F.max("ContractID"), F.lit(0)).cast("long")).scalar()
    done = global_position(entered, [F.col("seq")], out="_c").join(new_user, "_email", "left").join(new_sponsor, "_email", "left").select(
        "seq", F.coalesce("_user.UserID", top_user + F.col("_u")).alias("UserID"),
        F.coalesce("_user.sponsor", highest_id(accounts, "Sponsor") + F.col("_s")).alias("SponsorID"),
        (top_contract + F.col("_c")).alias("ContractID"), F.col("_u").isNotNull().alias("NewAccount"), "Decision")
    none = F.lit(None).cast("long")
    return done.unionByName(decided.where("Decision <> 'entered'").select(
        "seq", F.col("_user.UserID").alias("UserID"), none.alias("SponsorID"), none.alias("ContractID"), F.lit(False).alias("NewAccount"), "Decision"))


def tables_with_sponsors(forms: DataFrame, decisions: DataFrame, accounts: DataFrame, contracts: DataFrame,
                         today: str) -> tuple[DataFrame, DataFrame]:
    """(accounts, contracts) after the accepted forms; of an account's forms the last one writes its company."""
    done = forms.join(decisions.where("Decision = 'entered'"), "seq")
    last = done.groupBy(F.col("UserID").alias("_id")).agg(
        F.max(F.struct("seq", "SponsorID", F.trim("CompanyName").alias("CompanyName"), F.trim("Email").alias("Email"), "Phone")).alias("_last"),
        F.min(F.struct("seq", "NewAccount", "ContactPerson", F.trim("Email").alias("Email"), "Phone")).alias("_first"))
    company = F.struct(F.col("_last.SponsorID").alias("Sponsor_ID"), F.col("_last.CompanyName").alias("CompanyName"),
                       F.col("_last.Email").alias("Email"), F.col("_last.Phone").alias("PhoneNo"))
    role = F.lit(ROLE_ID["Sponsor"]).cast("long")
    hit = F.col("_id").isNotNull()
    changed = {"RoleID": F.when(hit, role).otherwise(F.col("RoleID")), "sponsor": F.when(hit, company).otherwise(F.col("sponsor"))}
    kept = accounts.join(last, F.col("UserID") == F.col("_id"), "left") \
        .select(*[changed[c].alias(c) if c in changed else F.col(c) for c in accounts.columns])
    values = {"UserID": F.col("_id"), "UserName": F.col("_first.ContactPerson"), "Email": F.col("_first.Email"), "Phone": F.col("_first.Phone"),
              "RoleID": role, "sponsor": company, "requests": F.array()}
    new = last.where("_first.NewAccount").select(*[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in accounts.schema.fields])
    opened = done.select("ContractID", as_date(today).alias("ContractDate"), F.lit("Pending").alias("ContractStatus"),
                         F.lit("Pending").alias("PaymentStatus"), "SponsorID", "PackageID")
    return kept.unionByName(new), contracts.unionByName(opened)
