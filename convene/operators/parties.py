"""Paid registration of a person or a whole team, all or nothing.

A party request names a contest, a leader (an account's e-mail), the other
members' e-mails, a team name for teams, and the amount paid. Requests are
decided in ``seq`` order:

``unknown_event``      the contest does not exist;
``not_a_participant``  the leader's e-mail belongs to no participant account;
``already_registered`` the leader already holds an entry for the contest;
``team_name_required`` a team (any other member) without a name;
``team_too_large``     1 + members exceeds the contest's limit;
``invalid_member_email`` a member e-mail without '@';
``duplicate``          an earlier valid request has the same leader and contest;
``team_name_taken``    a stored team or an earlier valid request has the same name;
``full``               the party does not fit in the seats left;
``admitted``           otherwise: one entry per person, one payment per party.

Unknown member e-mails become temporary participant accounts. A request is
valid when it passes its own checks. A valid request holds its leader's place
and its team name even if the contest turns out full, so only the capacity
rule depends on earlier decisions.

Capacity with parties of different sizes is an ordered fold, decided
exactly without collecting a contest's requests: while the running total of
party sizes stays within the seats left, every party fits (a range-split
running sum). After the first party that overflows, fewer seats remain than
that party's size; from then on at most that many parties can still get in,
and for each party size only the first few later requests can be among them,
so a short per-contest fold over those few settles the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convene.functions import as_timestamp, global_position, is_word, null_safe_bool, ordered_position, running_total
from convene.operators import records as R
from convene.operators.records import contest_caps
from convene.schema import ROLE_ID
from convene.session import checkpoint_root

PARTY_SCHEMA = ("seq long, EventID long, TeamName string, Leader string, Members array<string>, "
                "Amount decimal(10,2), PaymentType string")


def _email_key(c) -> F.Column:
    return F.lower(F.trim(c))


def _participants_by_email(accounts: DataFrame) -> DataFrame:
    return R.participant_records(accounts).groupBy(_email_key(F.col("Email")).alias("_email")).agg(
        F.min(F.struct("UserID", "Participant_ID")).alias("_p")
    ).select("_email", F.col("_p.UserID").alias("_uid"), F.col("_p.Participant_ID").alias("_pid"))


def _pre_decisions(parties: DataFrame, contests: DataFrame, entries: DataFrame, accounts: DataFrame,
                   teams: DataFrame | None) -> DataFrame:
    people = _participants_by_email(accounts)
    caps = contest_caps(contests, "_known")
    members = F.coalesce(F.col("Members"), F.array().cast("array<string>"))
    p = (
        parties.withColumn("Members", members)
        .withColumn("PartySize", (F.size("Members") + 1).cast("long"))
        .withColumn("_team", F.size("Members") > 0)
        .withColumn("_lead", _email_key(F.col("Leader")))
        .withColumn("_name", F.when(F.col("_team"), _email_key(F.col("TeamName"))))
        .join(caps, "EventID", "left")
        .join(people.withColumnRenamed("_email", "_lead"), "_lead", "left")
    )
    held = entries.where(F.col("ParticipantID").isNotNull()).select(
        "EventID", F.col("ParticipantID").alias("_pid")).distinct().withColumn("_held", F.lit(True))
    bad_member = F.exists("Members", lambda m: m.isNull() | ~m.contains("@"))
    p = p.join(held, ["EventID", "_pid"], "left").withColumn(
        "_pre",
        F.when(F.col("_known").isNull(), "unknown_event")
        .when(F.col("_pid").isNull(), "not_a_participant")
        .when(F.col("_held").isNotNull(), "already_registered")
        .when(F.col("_team") & (F.coalesce(F.col("_name"), F.lit("")) == ""), "team_name_required")
        .when(F.col("_team") & F.col("MaxParticipants").isNotNull()
              & (F.col("PartySize") > F.col("MaxParticipants")), "team_too_large")
        .when(bad_member, "invalid_member_email"))
    if teams is not None:
        stored = teams.select(_email_key(F.col("TeamName")).alias("_name")).distinct().withColumn("_stored", F.lit(True))
        p = p.join(stored, "_name", "left").withColumn(
            "_pre", F.coalesce("_pre", F.when(F.col("_stored"), "team_name_taken"))).drop("_stored")
    # Only requests that pass their own checks stand in the way of later ones.
    valid = F.when(F.col("_pre").isNull(), F.col("seq"))
    first_lead = p.groupBy("EventID", "_lead").agg(F.min(valid).alias("_first_lead"))
    p = p.join(first_lead, ["EventID", "_lead"], "left").withColumn(
        "_pre", F.coalesce("_pre", F.when(F.col("seq") != F.col("_first_lead"), "duplicate")))
    first_name = p.where(F.col("_name").isNotNull()).groupBy("_name").agg(F.min(valid).alias("_first_name"))
    return p.join(first_name, "_name", "left").withColumn(
        "_pre", F.coalesce("_pre", F.when(F.col("_team") & (F.col("seq") != F.col("_first_name")), "team_name_taken")))


def party_forms(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Registration forms as party requests: the sender leads, and an individual comes alone."""
    leader = accounts.groupBy("UserID").agg(F.min("Email").alias("Leader"))
    team = null_safe_bool(is_word("RegistrationType", "team"))
    return requests.join(leader, "UserID", "left").select(
        F.col("RequestID").alias("seq"), "EventID", F.when(team, F.col("TeamName")).alias("TeamName"), "Leader",
        F.when(team, F.col("Members")).otherwise(F.array().cast("array<string>")).alias("Members"), "Amount",
        F.col("PaymentMethod").alias("PaymentType"))


def register_parties(parties: DataFrame, contests: DataFrame, entries: DataFrame, accounts: DataFrame,
                     teams: DataFrame | None = None) -> DataFrame:
    """Decide every party request: (seq, EventID, PartySize, Decision).

    Names of stored ``teams`` are taken.

    The compact pre-decision columns are written once with ``checkpoint()``;
    the capacity steps read that copy instead of re-deriving it per branch.
    """
    staged = _pre_decisions(parties, contests, entries, accounts, teams).select(
        "seq", "EventID", "PartySize", "MaxParticipants", "_pre")
    checkpoint_root(staged.sparkSession)
    staged = staged.checkpoint(eager=True)
    out_cols = ["seq", "EventID", "PartySize", "Decision"]
    early = staged.where(F.col("_pre").isNotNull() | F.col("MaxParticipants").isNull()).select(
        "seq", "EventID", "PartySize", F.coalesce("_pre", F.lit("admitted")).alias("Decision"))
    live = staged.where(F.col("_pre").isNull() & F.col("MaxParticipants").isNotNull()) \
        .select("seq", "EventID", "PartySize", "MaxParticipants")
    held = entries.groupBy("EventID").agg(F.count(F.lit(1)).alias("_held_n"))
    live = live.join(held, "EventID", "left").withColumn(
        "_seats", F.col("MaxParticipants") - F.coalesce(F.col("_held_n"), F.lit(0)))
    summed = running_total(live, ["EventID"], "seq", "PartySize", out="_upto")
    fits = summed.where(F.col("_upto") <= F.col("_seats")).select(
        "seq", "EventID", "PartySize", F.lit("admitted").alias("Decision"))
    over = summed.where(F.col("_upto") > F.col("_seats"))
    first = over.groupBy("EventID").agg(F.min(F.struct("seq", "_upto", "PartySize", "_seats")).alias("_f")).select(
        "EventID", F.col("_f.seq").alias("_p"),
        (F.col("_f._seats") - (F.col("_f._upto") - F.col("_f.PartySize"))).alias("_left"))
    tail = over.join(first, "EventID", "inner")
    chances = tail.where((F.col("seq") > F.col("_p")) & (F.col("PartySize") <= F.col("_left")))
    few = ordered_position(chances, ["EventID", "PartySize"], "seq", out="_k").where(F.col("_k") <= F.col("_left"))
    grouped = few.groupBy("EventID", "_left").agg(
        F.array_sort(F.collect_list(F.struct("seq", "PartySize"))).alias("_q"))

    def step(acc, r):
        ok = r["PartySize"] <= acc["left"]
        return F.struct(
            F.when(ok, acc["left"] - r["PartySize"]).otherwise(acc["left"]).alias("left"),
            F.concat(acc["got"], F.when(ok, F.array(r["seq"])).otherwise(F.array().cast("array<bigint>")))
            .alias("got"),
        )

    start = F.struct(F.col("_left").cast("long").alias("left"), F.array().cast("array<bigint>").alias("got"))
    late = grouped.select("EventID", F.explode(F.aggregate("_q", start, step)["got"]).alias("seq")) \
        .withColumn("_late", F.lit(True))
    decided_tail = tail.join(late, ["EventID", "seq"], "left").select(
        "seq", "EventID", "PartySize",
        F.when(F.col("_late").isNotNull(), "admitted").otherwise("full").alias("Decision"))
    return early.select(*out_cols).unionByName(fits).unionByName(decided_tail)


def _admitted(parties: DataFrame, decisions: DataFrame) -> DataFrame:
    return parties.join(decisions.where(F.col("Decision") == "admitted").select("seq"), "seq", "left_semi")


def temporary_participants(parties: DataFrame, decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Member e-mails of admitted parties with no participant account: one temporary participant each.

    UserName is the part of the e-mail before '@'; University is 'Temporary'.
    New UserIDs and Participant_IDs follow the highest stored ones in order of
    the e-mails. A member with an account that is no participant's keeps that
    account: ``UserID`` is the stored one and ``NewAccount`` is false.
    """
    known = _participants_by_email(accounts).select("_email")
    emails = _admitted(parties, decisions).select(F.explode("Members").alias("Email")).withColumn("_email", _email_key(F.col("Email")))
    fresh = emails.join(known, "_email", "left_anti").groupBy("_email").agg(F.min("Email").alias("Email"))
    held = accounts.groupBy(_email_key(F.col("Email")).alias("_email")).agg(F.min("UserID").alias("_held"))
    top = accounts.agg(F.struct(F.coalesce(F.max("UserID"), F.lit(0)).cast("long").alias("user"),
                                F.coalesce(F.max("participant.Participant_ID"), F.lit(0)).cast("long").alias("participant"))).scalar()
    return global_position(fresh, [F.col("_email").asc()], out="_n").join(held, "_email", "left").select(
        F.coalesce("_held", top["user"] + F.col("_n")).alias("UserID"), (top["participant"] + F.col("_n")).alias("Participant_ID"),
        F.trim("Email").alias("Email"), F.substring_index(F.trim("Email"), "@", 1).alias("UserName"), F.lit("Temporary").alias("University"),
        F.col("_held").isNull().alias("NewAccount"))


def accounts_with_temporary(accounts: DataFrame, temporary: DataFrame, as_of: str) -> DataFrame:
    """Accounts with a participant record for every temporary participant, and new accounts for those who had none."""
    record = F.struct("Participant_ID", "University", F.lit(None).cast("long").alias("TeamID"))
    values = {"RoleID": F.lit(ROLE_ID["Participant"]), "RegistrationTimestamp": as_timestamp(as_of), "participant": record, "requests": F.array()}
    new = temporary.where("NewAccount").select(*[
        values.get(f.name, F.col(f.name) if f.name in temporary.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in accounts.schema.fields])
    held = temporary.where("not NewAccount").select(F.col("UserID").alias("_user"), record.alias("_record"))
    kept = accounts.join(held, F.col("UserID") == F.col("_user"), "left").select(*[
        F.coalesce("participant", "_record").alias(c) if c == "participant" else F.col(c) for c in accounts.columns])
    return kept.unionByName(new)


def party_rows(parties: DataFrame, decisions: DataFrame, accounts: DataFrame, entries: DataFrame, payments: DataFrame,
               teams: DataFrame, temporary: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New (entries, payments, teams) rows for the admitted parties.

    One Paid entry per person (leader first), sharing a new TeamID for teams,
    and one payment per party on the leader's entry when the amount is
    positive. Members without a participant account get the id of their
    ``temporary`` one (:func:`temporary_participants`). Ids follow the highest
    stored ones and are the same on a rerun.
    """
    ok = _admitted(parties, decisions)
    people = ok.select("seq", "EventID", "Amount", "PaymentType",
                       F.posexplode(F.concat(F.array("Leader"), F.coalesce("Members", F.array().cast("array<string>"))))
                       .alias("_pos", "_email"))
    known = _participants_by_email(accounts).select("_email", "_pid") \
        .unionByName(temporary.select(_email_key(F.col("Email")).alias("_email"), F.col("Participant_ID").alias("_pid")))
    resolved = people.withColumn("_email", _email_key(F.col("_email"))).join(known, "_email", "left")
    top_reg = entries.agg(F.coalesce(F.max("RegistrationID"), F.lit(0)).cast("long")).scalar()
    # Entries may name teams that the teams table lacks.
    top_team = entries.select("TeamID").unionByName(teams.select("TeamID")).agg(F.coalesce(F.max("TeamID"), F.lit(0)).cast("long")).scalar()
    numbered = global_position(resolved, [F.col("seq").asc(), F.col("_pos").asc()], out="_n")
    new_teams = global_position(ok.where(F.size(F.coalesce("Members", F.array())) > 0).select("seq", "TeamName"),
                                [F.col("seq").asc()], out="_t").select("seq", (top_team + F.col("_t")).alias("TeamID"), F.trim("TeamName").alias("TeamName"))
    new_entries = numbered.join(new_teams, "seq", "left").select(
        (top_reg + F.col("_n")).alias("RegistrationID"), "EventID", "TeamID", F.col("_pid").alias("ParticipantID"),
        as_timestamp(as_of).alias("RegistrationTimestamp"), F.lit("Paid").alias("PaymentStatus"),
        "seq", "_pos", "Amount", "PaymentType",
    )
    top_pay = payments.agg(F.coalesce(F.max("Payment_ID"), F.lit(0)).cast("long")).scalar()
    leaders = new_entries.where((F.col("_pos") == 0) & (F.col("Amount") > 0))
    new_payments = global_position(leaders, [F.col("seq").asc()], out="_p").select(
        (top_pay + F.col("_p")).alias("Payment_ID"), "Amount", as_timestamp(as_of).alias("PaymentDate"),
        F.coalesce("PaymentType", F.lit("Online")).alias("PaymentType"), "RegistrationID",
        F.lit(None).cast("long").alias("ContractID"),
    )
    entry_cols = ["RegistrationID", "EventID", "TeamID", "ParticipantID", "RegistrationTimestamp", "PaymentStatus"]
    return new_entries.select(*entry_cols), new_payments, new_teams.select("TeamID", "TeamName")
