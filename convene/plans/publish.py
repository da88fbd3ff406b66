"""Rule jobs that write their changed tables.

Each job decides once, materialises the decision with ``checkpoint()`` (so
every table is derived from the same decision even if an executor is lost
and work is recomputed) and publishes every changed table as one new version
of the store at ``out`` (:mod:`convene.sources.versions`): all of them change
together or none does. Read them with ``published(spark, out, name)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators import accounts as A
from convene.operators import apply as X
from convene.operators import catalog as C
from convene.operators import changes as M
from convene.operators import desk as D
from convene.operators import edits as B
from convene.operators import judging as J
from convene.operators import lodging as L
from convene.operators import parties as P
from convene.operators import roles as E
from convene.operators import rows
from convene.operators import scheduling as V
from convene.operators import sponsors as S
from convene.operators import workflows as W
from convene.plans.clock import AS_OF, ROUND_COUNT, TODAY
from convene.session import checkpoint_root
from convene.sources import Tables, publish_tables, write_dated


def decide(df: DataFrame) -> DataFrame:
    """Materialise a decision frame once, in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def admit_registrations(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(W.admit_registrations(t.entries, t.contests))
    publish_tables({"entries": X.admitted_rows(t.entries, d, "RegistrationID", "admitted"),
             "rejected": X.rejected_rows(d, "admitted")}, out)
    return d


def admit_bookings(spark: SparkSession, root: str, out: str, today: str = TODAY) -> DataFrame:
    t = Tables(spark, root)
    d = decide(V.admit_bookings(t.bookings, today))
    publish_tables({"bookings": X.admitted_rows(t.bookings, d, "ScheduleID", "admitted"),
             "rejected": X.rejected_rows(d, "admitted")}, out)
    return d


def assign_judges(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(J.assign_judges(t.contests, t.accounts))
    publish_tables({"panel": X.panel_table(d)}, out)
    return d


def cancel_bookings(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(V.cancel_bookings(t.bookings, t.contests, t.venues))
    publish_tables({"bookings": X.bookings_after_cancel(t.bookings, d), "venues": X.venues_freed(t.venues, d)}, out)
    return d


def refresh_venue_status(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(V.refresh_venue_status(t.venues, t.bookings))
    publish_tables({"venues": X.venues_with_status(t.venues, d)}, out)
    return d


def merge_duplicate_venues(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(V.merge_duplicate_venues(t.venues, t.bookings))
    venues, bookings = X.merge_venues(t.venues, t.bookings, d)
    publish_tables({"venues": venues, "bookings": bookings}, out)
    return d


def dedupe_lodging_requests(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(M.dedupe_lodging_requests(t.lodging))
    publish_tables({"lodging": X.lodging_kept(t.lodging, d)}, out)
    return d


def enrol_rounds(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(J.enrol_rounds(t.contests, t.entries))
    publish_tables({"round_participants": d}, out)
    return d


def generate_rounds(spark: SparkSession, root: str, out: str, n: int = ROUND_COUNT) -> DataFrame:
    t = Tables(spark, root)
    d = decide(J.generate_rounds(t.contests, n))
    publish_tables({"rounds": X.rounds_appended(t.contests, d)}, out)
    return d


def record_evaluations(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(J.record_evaluations(t.scores, t.accounts))
    publish_tables({"evaluations": d, "rejected": J.rejected_evaluations(t.scores, t.accounts)}, out)
    return d


def settle_contracts(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    d = decide(M.settle_contracts(t.contracts, t.packages, t.accounts, t.payments, as_of))
    publish_tables({"payments": X.payments_appended(t.payments, d), "contracts": X.contracts_settled(t.contracts, d)}, out)
    return d


def payment_propagation(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(M.payment_propagation(t.payments, t.entries, t.contracts))
    entries, contracts = M.apply_payments(t.payments, t.entries, t.contracts)
    publish_tables({"entries": entries, "contracts": contracts}, out)
    return d


def payment_ledger_merge(spark: SparkSession, root: str, out: str, ledger: str | None = None) -> DataFrame:
    """Merge the payment feed into the ledger stored at ``ledger`` (none yet: empty)."""
    t = Tables(spark, root)
    held = spark.read.schema(t.payments.schema).parquet(ledger) if ledger else None
    merged = decide(M.merge_payments(held, t.payments))
    publish_tables({"ledger": merged}, out)
    return merged


def sync_sponsor_phones(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(M.sync_sponsor_phones(t.accounts))
    publish_tables({"accounts": M.apply_sponsor_phones(t.accounts)}, out)
    return d


def check_in(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    d = decide(L.check_in(t.lodging, as_of))
    publish_tables({"lodging": X.lodging_checked_in(t.lodging, as_of)}, out)
    return d


def check_out(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    d = decide(L.check_out(t.lodging, as_of))
    freed = d.where(F.col("RoomFreed")).select("RoomID")
    publish_tables({"lodging": X.lodging_checked_out(t.lodging, as_of),
             "rooms": X.rooms_with_status(t.rooms, freed, "Available")}, out)
    return d


def allocate_rooms(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(L.allocate_rooms(t.lodging, t.rooms))
    taken = d.where(F.col("Decision") == "allocated").select("RoomID")
    publish_tables({"lodging": X.lodging_allocated(t.lodging, d), "rooms": X.rooms_with_status(t.rooms, taken, "Occupied")},
            out)
    return d


def allocate_rooms_by_site(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(L.allocate_rooms_by_site(t.lodging, t.rooms, t.site_links))
    taken = d.where(F.col("Decision") == "allocated").select("RoomID")
    publish_tables({"lodging": X.lodging_allocated(t.lodging, d), "rooms": X.rooms_with_status(t.rooms, taken, "Occupied")}, out)
    return d


def apply_desk_actions(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(D.decide_actions(t.desk_actions, t.lodging, t.entries, t.accounts))
    records = decide(D.checkin_records(d, t.lodging))
    lodging = D.lodging_with_records(t.lodging, records)
    publish_tables({"lodging": lodging, "rooms": X.rooms_with_status(t.rooms, D.freed_rooms(lodging, records), "Available"),
             "rejected": X.rejected_rows(d, "moved")}, out)
    return records


def merge_duplicate_accounts(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(A.merge_duplicate_accounts(t.accounts, t.entries, t.scores, t.contracts))
    publish_tables({"accounts": A.merged_accounts(t.accounts),
             "entries": A.with_moved_ids(t.entries, t.accounts, ParticipantID="participant"),
             "scores": A.with_moved_ids(t.scores, t.accounts, ParticipantID="participant", JudgeID="judge"),
             "contracts": A.with_moved_ids(t.contracts, t.accounts, SponsorID="sponsor"),
             "contests": A.with_moved_judges(t.contests, t.accounts)}, out)
    return d


def register_parties(spark: SparkSession, root: str, out: str, as_of: str = AS_OF) -> DataFrame:
    """Write entries, payments, teams and accounts with those of the admitted parties, and the refusals."""
    t = Tables(spark, root)
    forms = P.party_forms(t.party_requests, t.accounts)
    d = decide(P.register_parties(forms, t.contests, t.entries, t.accounts, t.teams))
    temporary = decide(P.temporary_participants(forms, d, t.accounts))
    entries, payments, teams = P.party_rows(forms, d, t.accounts, t.entries, t.payments, t.teams, temporary, as_of)
    publish_tables({"entries": t.entries.unionByName(entries), "payments": t.payments.unionByName(payments),
                    "teams": t.teams.unionByName(teams), "accounts": P.accounts_with_temporary(t.accounts, temporary, as_of),
                    "rejected": X.rejected_rows(d, "admitted")}, out)
    return d


def approve_role_requests(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = Tables(spark, root)
    d = decide(W.approve_role_requests(t.accounts))
    publish_tables({"accounts": X.accounts_with_roles(t.accounts, d)}, out)
    return d


def onboard_sponsors(spark: SparkSession, root: str, out: str, today: str = TODAY) -> DataFrame:
    t = Tables(spark, root)
    d = decide(W.onboard_sponsors(t.accounts, t.packages, t.contracts, today))
    publish_tables({"accounts": X.accounts_onboarded(t.accounts, d),
             "contracts": X.contracts_opened(t.contracts, t.accounts, d)}, out)
    return d


def remove_sponsors(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Remove every sponsor that holds no live contract, with what hangs on it."""
    t = Tables(spark, root)
    d = decide(W.remove_sponsors(t.accounts, t.contracts, t.payments, W.inactive_sponsors(t.accounts, t.contracts)))
    accounts, contracts, payments = W.apply_remove_sponsors(
        t.accounts, t.contracts, t.payments, d.select(F.col("SponsorID").alias("Sponsor_ID")))
    publish_tables({"accounts": accounts, "contracts": contracts, "payments": payments}, out)
    return d


def apply_record_edits(spark: SparkSession, root: str, out: str, edits: DataFrame) -> DataFrame:
    """Write the tables that a batch of staff edits changes, and the refused edits."""
    t = Tables(spark, root)
    held = {n: t[n] for n in (*B.EDITABLE, "categories")}
    d = decide(B.decide_edits(edits, held))
    publish_tables(B.tables_after_edits(edits, d, held) | {"rejected": X.rejected_rows(d, "applied")}, out)
    return d


def enter_sponsors(spark: SparkSession, root: str, out: str, forms: DataFrame, today: str = TODAY) -> DataFrame:
    """Write accounts and contracts with the sponsors that staff entered, and the refused forms."""
    t = Tables(spark, root)
    d = decide(S.enter_sponsors(forms, t.accounts, t.packages, t.contracts))
    accounts, contracts = S.tables_with_sponsors(forms, d, t.accounts, t.contracts, today)
    publish_tables({"accounts": accounts, "contracts": contracts, "rejected": X.rejected_rows(d, "entered")}, out)
    return d


def change_roles(spark: SparkSession, root: str, out: str, edits: DataFrame) -> DataFrame:
    """Write all tables that role edits touch: accounts, and what hung on the records that went."""
    t = Tables(spark, root)
    d = decide(E.change_roles(t.accounts, edits, t.contests, t.entries, t.contracts))
    held = {n: t[n] for n in ("contests", "entries", "contracts", "payments", "lodging", "scores")}
    publish_tables(rows.cascade(held, E.removed_records(d)) | {"accounts": E.accounts_after_edits(t.accounts, edits, d)}, out)
    return d


def onboard_users(spark: SparkSession, root: str, out: str, forms: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Write the accounts with those of accepted sign-up forms, and the refused forms."""
    t = Tables(spark, root)
    d = decide(W.onboard_users(t.accounts, forms))
    publish_tables({"accounts": E.accounts_with_signups(t.accounts, forms, d, as_of), "rejected": X.rejected_rows(d, "created")}, out)
    return d


def daily_reminders(spark: SparkSession, root: str, out: str, day: str) -> DataFrame:
    """The reminder job for one day: writes that day's messages to ``out/day=<day>``, replacing a rerun's."""
    t = Tables(spark, root)
    msgs = C.reminders_for_day(t.entries, t.contests, t.accounts, day)
    write_dated(msgs, out, "NotificationDate")
    return msgs
