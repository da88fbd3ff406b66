"""Role edits of accounts, applied in order, with the records that come and go with a role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convene.functions import as_timestamp, ordered_position
from convene.operators import records as R
from convene.schema import ROLE_ID

#: Roles that come with a record of their own: the account's column and the record's key.
RECORDS = {"Participant": ("participant", "Participant_ID"), "Judge": ("judge", "JudgeID"), "Sponsor": ("sponsor", "Sponsor_ID")}
DEFAULT_EXPERTISE = "General"
#: What an edit may say about the new role's record.
DETAILS = ("University", "Expertise", "CompanyName", "CompanyEmail", "CompanyPhone")


def with_details(edits: DataFrame) -> DataFrame:
    """``edits`` with a column for every detail, null where none was given."""
    missing = [F.lit(None).cast("string").alias(c) for c in DETAILS if c not in edits.columns]
    return edits.select("*", *missing)


def by_role(role: Column, value) -> Column:
    """``value(name)`` for the role name that the id stands for; null for roles without a record."""
    out = F.lit(None)
    for name in RECORDS:
        out = F.when(role == ROLE_ID[name], value(name)).otherwise(out)
    return out


def change_roles(accounts: DataFrame, edits: DataFrame, contests: DataFrame, entries: DataFrame, contracts: DataFrame) -> DataFrame:
    """Decide role edits (``seq``, ``UserID``, ``NewRoleID``, and any of DETAILS), each account's in order of ``seq``.

    An edit to another role deletes the record of the role that is left and adds
    one for the new role if there is none. An edit that keeps the role only adds
    a missing record. Refused edits (unknown user or role, a sponsor without a
    company) change nothing for later ones. Returns one row per edit;
    ``RemovedID`` is set where a stored record goes, and the counts say how many
    stored entries, panel seats or contracts go with it.
    """
    stored = accounts.groupBy("UserID").agg(F.min(F.struct(
        F.col("RoleID").alias("role"), *[F.col(f"{c}.{k}").alias(c) for c, k in RECORDS.values()])).alias("_stored"))
    new, company = F.col("NewRoleID"), F.coalesce(F.trim("CompanyName"), F.lit(""))
    checked = with_details(edits).select("seq", "UserID", F.col("NewRoleID").cast("long").alias("NewRoleID"), "CompanyName") \
        .join(stored, "UserID", "left").withColumn(
            "Decision", F.when(F.col("_stored").isNull(), "unknown_user")
            .when(new.isNull() | ~new.between(1, len(ROLE_ID)), "unknown_role")
            .when((new == ROLE_ID["Sponsor"]) & (company == ""), "company_required"))
    # The role before an edit is that of the account's edit before it, found by position: no account is gathered in one task.
    placed = ordered_position(checked.where("Decision is null"), ["UserID"], "seq", out="_n")
    before = placed.select("UserID", (F.col("_n") + 1).alias("_n"), F.col("NewRoleID").alias("_before"))
    first = F.col("_n") == 1
    old = F.when(first, F.col("_stored.role")).otherwise(F.col("_before"))
    steps = placed.join(before, ["UserID", "_n"], "left").withColumn("OldRoleID", old) \
        .withColumn("_moved", ~F.col("OldRoleID").eqNullSafe(new))
    # A stored record goes with the first edit that leaves its role.
    left = steps.where("_moved").groupBy("UserID").agg(F.struct(*[
        F.min(F.when(F.col("OldRoleID") == ROLE_ID[name], F.col("seq"))).alias(c) for name, (c, _) in RECORDS.items()]).alias("_left"))
    steps = steps.join(left, "UserID", "left")

    def stored_id(name: str) -> Column:
        return F.col(f"_stored.{RECORDS[name][0]}")

    def left_at(name: str) -> Column:
        return F.col(f"_left.{RECORDS[name][0]}")

    old = F.col("OldRoleID")
    removed_id = F.when(F.col("_moved"), by_role(old, lambda n: F.when(left_at(n) == F.col("seq"), stored_id(n))))
    removed = F.when(F.col("_moved"), by_role(old, lambda n: F.when(~first | stored_id(n).isNotNull(), RECORDS[n][0])))
    kept = by_role(new, lambda n: stored_id(n).isNotNull() & F.coalesce(left_at(n) >= F.col("seq"), F.lit(True)))
    had = ~F.col("_moved") & ~first
    steps = steps.select(
        "seq", "UserID", "OldRoleID", "NewRoleID", F.when(F.col("_moved"), "changed").otherwise("unchanged").alias("Decision"),
        removed.alias("RemovedRecord"), removed_id.cast("long").alias("RemovedID"),
        F.when(~kept & ~had, by_role(new, lambda n: F.lit(RECORDS[n][0]))).alias("AddedRecord"))
    refused = checked.where("Decision is not null").select(
        "seq", "UserID", F.col("_stored.role").alias("OldRoleID"), "NewRoleID", "Decision", F.lit(None).cast("string").alias("RemovedRecord"),
        F.lit(None).cast("long").alias("RemovedID"), F.lit(None).cast("string").alias("AddedRecord"))
    out = steps.unionByName(refused)
    for record, column, refs in (("participant", "RemovedEntries", entries.select(F.col("ParticipantID").alias("_id"))),
                                 ("judge", "RemovedPanelSeats", R.panel_seats(contests).select(F.col("JudgeID").alias("_id"))),
                                 ("sponsor", "RemovedContracts", contracts.select(F.col("SponsorID").alias("_id")))):
        counts = refs.where("_id is not null").groupBy("_id").agg(F.count("*").alias("_count"))
        hit = (F.col("RemovedRecord") == record) & (F.col("RemovedID") == F.col("_id"))
        out = out.join(counts, hit, "left").withColumn(column, F.coalesce("_count", F.lit(0).cast("long"))).drop("_id", "_count")
    return out


def removed_records(decisions: DataFrame) -> dict[str, DataFrame]:
    """Keys of the stored records that go, by kind, as ``rows.cascade`` takes them."""
    return {f"{c}s": decisions.where(F.col("RemovedRecord") == c).select(F.col("RemovedID").alias(k)).where(F.col(k).isNotNull())
            for c, k in RECORDS.values()}


def new_record(name: str, record_id: Column, detail) -> Column:
    """A role's record; ``detail(column)`` gives what is known about it."""
    if name == "Participant":
        return F.struct(record_id.alias("Participant_ID"), detail("University").alias("University"), F.lit(None).cast("long").alias("TeamID"))
    if name == "Judge":
        return F.struct(record_id.alias("JudgeID"), F.coalesce(detail("Expertise"), F.lit(DEFAULT_EXPERTISE)).alias("Expertise"))
    return F.struct(record_id.alias("Sponsor_ID"), detail("CompanyName").alias("CompanyName"),
                    F.coalesce(detail("CompanyEmail"), F.col("Email")).alias("Email"),
                    F.coalesce(detail("CompanyPhone"), F.col("Phone")).alias("PhoneNo"))


def highest_id(accounts: DataFrame, name: str) -> Column:
    """The highest stored key of a role's records, as a scalar subquery."""
    column, key = RECORDS[name]
    return accounts.agg(F.coalesce(F.max(f"{column}.{key}"), F.lit(0)).cast("long")).scalar()


def accounts_after_edits(accounts: DataFrame, edits: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accounts with the role of their last accepted edit, without the records that went, and with those added.

    A record added on the way and left again leaves no trace. New keys are the
    highest stored one plus the UserID, so a rerun gives the same.
    """
    done = with_details(edits).select("seq", "UserID", *DETAILS).join(
        decisions.where(F.col("Decision").isin("changed", "unchanged")), ["seq", "UserID"])
    last = done.groupBy(F.col("UserID").alias("_user")).agg(
        F.max(F.struct("seq", "NewRoleID", *DETAILS)).alias("_last"),
        *[F.max(F.when(F.col("RemovedRecord") == c, F.col("RemovedID"))).alias(f"_no_{c}") for c, _ in RECORDS.values()],
        *[F.max(F.when(F.col("AddedRecord") == c, True)).alias(f"_new_{c}") for c, _ in RECORDS.values()])
    changed = {"RoleID": F.coalesce("_last.NewRoleID", "RoleID")}
    for name, (c, _) in RECORDS.items():
        added = new_record(name, highest_id(accounts, name) + F.col("UserID"), lambda d: F.col(f"_last.{d}"))
        changed[c] = F.when(F.col(f"_new_{c}") & (F.col("_last.NewRoleID") == ROLE_ID[name]), added) \
            .when(F.col(f"_no_{c}").isNull(), F.col(c))
    return accounts.join(last, F.col("UserID") == F.col("_user"), "left") \
        .select(*[changed[c].alias(c) if c in changed else F.col(c) for c in accounts.columns])


def accounts_with_signups(accounts: DataFrame, forms: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """Accounts with those that accepted sign-up forms create at ``as_of``, each with the record of its role.

    New record keys follow the highest stored one as new UserIDs do theirs.
    """
    made = with_details(forms).select("seq", "UserName", "Phone", *DETAILS).join(decisions.where("Decision = 'created'"), "seq")
    base = accounts.agg(F.coalesce(F.max("UserID"), F.lit(0)).cast("long")).scalar()
    values = {"RegistrationTimestamp": as_timestamp(as_of), "requests": F.array()}
    for name, (c, _) in RECORDS.items():
        values[c] = F.when(F.col("RoleID") == ROLE_ID[name],
                           new_record(name, highest_id(accounts, name) + F.col("UserID") - base, F.col))
    new = made.select(*[
        (values[f.name] if f.name in values else F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in accounts.schema.fields])
    return accounts.unionByName(new)
