"""Request workflows replayed in bulk: admissions, role approvals, sponsor onboarding.

Requests arrive one at a time, each decided inside a transaction. Here a
whole table of requests is decided at once. Where a decision depends on
earlier decisions, the dependency is resolved with aggregates (first request
per key, first claimant per name) or with skew-safe positions
(:func:`convene.functions.ordered_position`), never by collecting a key's
requests into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import as_date, global_position, is_word, null_safe_bool, ordered_position
from convene.operators import records as R
from convene.operators.records import contest_caps
from convene.schema import ROLE_ID


def admit_registrations(entries: DataFrame, contests: DataFrame, seq_col: str = "RegistrationID") -> DataFrame:
    """Decide registration requests in ``seq_col`` order: unknown_event, duplicate, full or admitted.

    A repeat of (EventID, ParticipantID) is a duplicate whatever the earlier
    request's decision. Every request that is neither unknown nor a repeat
    takes one seat, so the k-th such request of a contest is admitted exactly
    when k <= MaxParticipants; k comes from a range-split position, so a
    contest holding a large share of all entries is numbered in parallel.
    """
    req = entries.select(F.col(seq_col).alias("_seq"), "RegistrationID", "EventID", "ParticipantID")
    caps = contest_caps(contests, "_known")
    first = req.where(F.col("ParticipantID").isNotNull()).groupBy("EventID", "ParticipantID").agg(
        F.min("_seq").alias("_first")
    )
    tagged = (
        req.join(caps, "EventID", "left")
        .join(first, ["EventID", "ParticipantID"], "left")
        .withColumn("_pre", F.when(F.col("_known").isNull(), "unknown_event")
                    .when(F.col("_first").isNotNull() & (F.col("_seq") != F.col("_first")), "duplicate"))
    )
    decided = tagged.where(F.col("_pre").isNotNull() | F.col("MaxParticipants").isNull()).select(
        "RegistrationID", "EventID", F.coalesce("_pre", F.lit("admitted")).alias("Decision")
    )
    limited = ordered_position(
        tagged.where(F.col("_pre").isNull() & F.col("MaxParticipants").isNotNull()),
        ["EventID"], "_seq", out="_k",
    ).select("RegistrationID", "EventID",
             F.when(F.col("_k") <= F.col("MaxParticipants"), "admitted").otherwise("full").alias("Decision"))
    return decided.unionByName(limited)


def _request_order():
    return F.struct(
        F.col("RequestTimestamp").isNull().alias("a"), F.col("RequestTimestamp").alias("b"),
        F.col("RequestID").alias("c"), F.col("UserID").alias("d"),
    )


PLACEHOLDER_COMPANY = "Not specified"

# Roles an account may request.
REQUESTABLE_ROLES = ["Event Organizer", "Judge", "Sponsor"]
ROLE_RECORD_KINDS = {"Judge": "judge", "Sponsor": "sponsor"}


def approve_role_requests(accounts: DataFrame) -> DataFrame:
    """Approve pending role requests in order; reject those the unique rules refuse.

    A second judge or sponsor record for one account is refused, and only one
    placeholder company 'Not specified' may exist, so only the first eligible
    Sponsor request overall is approved when none is stored. Both rules
    resolve to "first request per account" and "first request overall",
    which are plain aggregates.
    """
    q = R.requests(accounts).where(
        null_safe_bool(F.col("Kind") == "role")
        & (F.col("Status").isNull() | null_safe_bool(F.col("Status") == "Pending"))
    ).select("RequestID", "UserID", "RequestedRole", "RequestTimestamp", _request_order().alias("_o"))
    owners = accounts.select(
        "UserID", F.col("judge").isNotNull().alias("_has_judge"), F.col("sponsor").isNotNull().alias("_has_sponsor")
    ).groupBy("UserID").agg(F.max("_has_judge").alias("_has_judge"), F.max("_has_sponsor").alias("_has_sponsor"))
    stored_placeholder = accounts.where(
        F.lower(F.col("sponsor.CompanyName")) == F.lower(F.lit(PLACEHOLDER_COMPANY))
    ).agg(F.count(F.lit(1)) > 0).scalar()
    per_user = q.groupBy("UserID", "RequestedRole").agg(F.min("_o").alias("_user_first"))
    sponsor_first = (
        q.where(F.col("RequestedRole") == "Sponsor").join(owners, "UserID", "left")
        .where(~F.coalesce("_has_sponsor", F.lit(False)))
        .agg(F.min("_o")).scalar()
    )
    t = (
        q.join(owners, "UserID", "left")
        .join(per_user, ["UserID", "RequestedRole"], "left")
    )
    role = F.col("RequestedRole")
    first_of_user = F.col("_o") == F.col("_user_first")
    user_won = (F.col("_user_first") == sponsor_first) & ~stored_placeholder
    reason = (
        F.when(~role.isin(REQUESTABLE_ROLES) | role.isNull(), "unknown_role")
        .when((role == "Judge") & (F.coalesce("_has_judge", F.lit(False)) | ~first_of_user), "judge_record_exists")
        .when((role == "Sponsor") & F.coalesce("_has_sponsor", F.lit(False)), "sponsor_record_exists")
        .when((role == "Sponsor") & ~first_of_user & user_won, "sponsor_record_exists")
        .when((role == "Sponsor") & ~null_safe_bool(first_of_user & user_won), "company_name_taken")
    )
    role_id = F.when(role == "Event Organizer", ROLE_ID["Event Organizer"]).when(role == "Judge", ROLE_ID["Judge"]) \
        .when(role == "Sponsor", ROLE_ID["Sponsor"])
    return t.select(
        "RequestID", "UserID",
        F.when(reason.isNull(), "approved").otherwise("rejected").alias("Decision"),
        reason.alias("Reason"),
        F.when(reason.isNull(), role_id).cast("long").alias("NewRoleID"),
    )


def onboard_sponsors(accounts: DataFrame, packages: DataFrame, contracts: DataFrame, today: str) -> DataFrame:
    """Turn approved sponsorship requests into sponsors with a pending contract.

    Within one company name (case ignored) the first request, in order, whose
    package exists and whose name no other account stores claims the name;
    requests of any other account for that name are 'company_taken'.
    """
    q = R.requests(accounts).where(
        null_safe_bool(F.col("Kind") == "sponsorship") & null_safe_bool(F.col("Status") == "Approved")
    ).select("RequestID", "UserID", "CompanyName", "PackageID", _request_order().alias("_o"),
             F.lower("CompanyName").alias("_name"))
    known_pkg = packages.select("PackageID").distinct().withColumn("_pkg", F.lit(True))
    stored = R.sponsor_records(accounts).where(F.col("CompanyName").isNotNull()).select(
        F.lower("CompanyName").alias("_name"), F.col("UserID").alias("_holder")
    ).distinct()
    blocked = q.join(stored, "_name", "inner").where(F.col("_holder") != F.col("UserID")) \
        .select("RequestID", "UserID").distinct().withColumn("_blocked", F.lit(True))
    staged = q.join(known_pkg, "PackageID", "left").join(blocked, ["RequestID", "UserID"], "left")
    claim = staged.where(F.col("_pkg").isNotNull() & F.col("_blocked").isNull() & F.col("_name").isNotNull()) \
        .groupBy("_name").agg(F.min(F.struct("_o", "UserID")).alias("_c")) \
        .select("_name", F.col("_c.UserID").alias("_claimant"))
    decided = staged.join(claim, "_name", "left").withColumn(
        "Decision",
        F.when(F.col("_pkg").isNull(), "unknown_package")
        .when(F.col("_blocked").isNotNull(), "company_taken")
        .when(F.col("_claimant").isNotNull() & (F.col("_claimant") != F.col("UserID")), "company_taken")
        .otherwise("onboarded"),
    )
    ok = F.col("Decision") == "onboarded"
    top = contracts.agg(F.coalesce(F.max("ContractID"), F.lit(0)).cast("long")).scalar()
    numbered = global_position(decided.where(ok), [F.col("_o").asc()], out="_n")
    with_ids = numbered.select(
        "RequestID", "UserID", "Decision", "CompanyName", "PackageID",
        (top + F.col("_n")).alias("ContractID"),
    )
    rejected = decided.where(~ok).select(
        "RequestID", "UserID", "Decision", "CompanyName", F.lit(None).cast("long").alias("PackageID"),
        F.lit(None).cast("long").alias("ContractID"),
    )
    return with_ids.unionByName(rejected).select(
        "RequestID", "UserID", "Decision", "CompanyName", "PackageID", "ContractID",
        F.when(F.col("ContractID").isNotNull(), as_date(today)).alias("ContractDate"),
        F.when(F.col("ContractID").isNotNull(), F.lit("Pending")).alias("ContractStatus"),
        F.when(F.col("ContractID").isNotNull(), F.lit("Pending")).alias("PaymentStatus"),
    )


def inactive_sponsors(accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Sponsor records holding no contract other than Expired ones: (Sponsor_ID)."""
    live = contracts.where(~null_safe_bool(is_word("ContractStatus", "Expired"))) \
        .select(F.col("SponsorID").alias("Sponsor_ID")).distinct()
    return R.sponsor_records(accounts).select("Sponsor_ID").where(F.col("Sponsor_ID").isNotNull()) \
        .distinct().join(live, "Sponsor_ID", "left_anti")


def remove_sponsors(accounts: DataFrame, contracts: DataFrame, payments: DataFrame,
                    chosen: DataFrame) -> DataFrame:
    """Per removed sponsor account: contracts and contract payments removed; the user becomes a Participant.

    ``chosen`` holds the ``Sponsor_ID`` values to remove. Deleting a sponsor
    cascades to its contracts and from there to their payments.
    """
    ids = chosen.select("Sponsor_ID").distinct()
    owners = R.sponsor_records(accounts).join(ids, "Sponsor_ID", "left_semi").select("UserID", "Sponsor_ID")
    gone = contracts.join(ids.withColumnRenamed("Sponsor_ID", "SponsorID"), "SponsorID", "left_semi") \
        .select("ContractID", F.col("SponsorID").alias("Sponsor_ID"))
    pays = R.distinct_payments(payments).where(F.col("ContractID").isNotNull()).groupBy("ContractID") \
        .agg(F.count(F.lit(1)).alias("_p"))
    per_sponsor = gone.join(pays, "ContractID", "left").groupBy("Sponsor_ID").agg(
        F.count(F.lit(1)).alias("ContractsRemoved"), F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("PaymentsRemoved")
    )
    zero = F.lit(0).cast("long")
    return owners.join(per_sponsor, "Sponsor_ID", "left").select(
        "UserID", F.col("Sponsor_ID").alias("SponsorID"),
        F.coalesce("ContractsRemoved", zero).alias("ContractsRemoved"),
        F.coalesce("PaymentsRemoved", zero).alias("PaymentsRemoved"),
        F.lit(ROLE_ID["Participant"]).cast("long").alias("NewRoleID"),
    )


def apply_remove_sponsors(accounts: DataFrame, contracts: DataFrame, payments: DataFrame,
                          chosen: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New (accounts, contracts, payments) with the chosen sponsors and their cascade removed."""
    ids = chosen.select(F.col("Sponsor_ID").alias("_gone")).distinct().withColumn("_hit", F.lit(True))
    acc = accounts.join(ids, F.col("sponsor.Sponsor_ID") == F.col("_gone"), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_accounts = acc.select(*[
        F.when(hit, F.lit(ROLE_ID["Participant"]).cast("long")).otherwise(F.col("RoleID")).alias("RoleID")
        if c == "RoleID" else
        F.when(hit, F.lit(None)).otherwise(F.col("sponsor")).alias("sponsor") if c == "sponsor" else F.col(c)
        for c in accounts.columns
    ])
    kept_contracts = contracts.join(ids, F.col("SponsorID") == F.col("_gone"), "left_anti")
    gone_contracts = contracts.join(ids, F.col("SponsorID") == F.col("_gone"), "left_semi").select(
        F.col("ContractID").alias("_cid"))
    kept_payments = payments.join(gone_contracts, F.col("ContractID") == F.col("_cid"), "left_anti")
    return new_accounts, kept_contracts, kept_payments


def onboard_users(accounts: DataFrame, forms: DataFrame) -> DataFrame:
    """Create accounts with their subtype record from sign-up forms.

    ``forms``: seq, UserName, Email, Phone, RoleID (null means Participant),
    University, Expertise, CompanyName. A form is rejected when its e-mail
    (trimmed, case ignored) is taken by a stored account or an earlier accepted
    form, or when a sponsor form has no company. New UserIDs follow the highest
    stored id in form order.
    """
    email = F.lower(F.trim(F.col("Email")))
    taken = accounts.select(email.alias("_email")).distinct().withColumn("_taken", F.lit(True))
    f = forms.withColumn("_email", email).withColumn(
        "RoleID", F.coalesce(F.col("RoleID").cast("long"), F.lit(ROLE_ID["Participant"]).cast("long"))
    )
    company = F.coalesce(F.trim(F.col("CompanyName")), F.lit(""))
    complete = F.col("RoleID").between(1, 5) & ((F.col("RoleID") != ROLE_ID["Sponsor"]) | (company != ""))
    first = f.where(complete).groupBy("_email").agg(F.min("seq").alias("_first"))
    decided = f.join(taken, "_email", "left").join(first, "_email", "left").withColumn(
        "Decision",
        F.when(F.col("_email").isNull() | ~F.col("_email").contains("@"), "bad_email")
        .when(F.col("_taken").isNotNull() | null_safe_bool(F.col("seq") > F.col("_first")), "email_taken")
        .when((F.col("RoleID") == ROLE_ID["Sponsor"]) & (company == ""), "company_required")
        .when(~F.col("RoleID").between(1, 5), "unknown_role")
        .otherwise("created"),
    )
    ok = F.col("Decision") == "created"
    top = accounts.agg(F.coalesce(F.max("UserID"), F.lit(0)).cast("long")).scalar()
    numbered = global_position(decided.where(ok), [F.col("seq").asc()], out="_n") \
        .withColumn("UserID", top + F.col("_n"))
    rejected = decided.where(~ok).withColumn("UserID", F.lit(None).cast("long"))
    cols = ["seq", "UserID", "Email", "RoleID", "Decision"]
    out = numbered.select(*cols).unionByName(rejected.select(*cols))
    return out.withColumn(
        "SubtypeRecord",
        F.when(F.col("Decision") != "created", F.lit(None))
        .when(F.col("RoleID") == ROLE_ID["Participant"], "participant")
        .when(F.col("RoleID") == ROLE_ID["Judge"], "judge")
        .when(F.col("RoleID") == ROLE_ID["Sponsor"], "sponsor"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

ADMIT_REGISTRATIONS_SQL = """
WITH t AS (
  SELECT e.RegistrationID, e.EventID, e.ParticipantID, c.Event_ID IS NOT NULL AS known, c.MaxParticipants,
         e.ParticipantID IS NOT NULL AND row_number() OVER (PARTITION BY e.EventID, e.ParticipantID
                                                            ORDER BY e.RegistrationID) > 1 AS dup
  FROM entries e LEFT JOIN contests c ON c.Event_ID = e.EventID),
k AS (SELECT *, row_number() OVER (PARTITION BY EventID ORDER BY RegistrationID) AS seat
      FROM t WHERE known AND NOT dup)
SELECT RegistrationID, EventID, 'unknown_event' AS Decision FROM t WHERE NOT known
UNION ALL SELECT RegistrationID, EventID, 'duplicate' FROM t WHERE known AND dup
UNION ALL SELECT RegistrationID, EventID,
       CASE WHEN MaxParticipants IS NULL OR seat <= MaxParticipants THEN 'admitted' ELSE 'full' END FROM k
"""
