"""Desk actions, allocation by site and merged accounts against plain replays."""

import pytest

from convene.operators import accounts, desk, lodging
from convene.plans import publish
from convene.sources import Tables, latest_tables, published


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_desk_actions_match_a_replay(spark, folder):
    t = Tables(spark, folder)
    stays, holder, guest = {}, {}, {}
    for r in sorted(t.lodging.collect(), key=lambda r: r.AccommodationID):
        for s in r.stays:
            stays.setdefault(s.AllocationID, (r, s.checkin))
    for e in t.entries.collect():
        holder[e.RegistrationID] = e.ParticipantID
    for a in t.accounts.collect():
        if a.participant:
            guest[a.UserID] = a.participant.Participant_ID
    status = {k: (c.Status if c else None) for k, (_, c) in stays.items()}
    records, want = {}, {}
    for a in sorted({r.ActionID: r for r in t.desk_actions.collect()}.values(), key=lambda r: r.ActionID):
        kind, key = a.Action.strip().lower(), a.AllocationID
        if key not in stays:
            want[a.ActionID] = "unknown_stay"
            continue
        request, stored = stays[key]
        came, went, notes = records.get(key, (
            (stored.ActualCheckinDate, stored.ActualCheckoutDate, stored.Notes) if stored else (None, None, None)))
        now = (status[key] or "").strip().lower()
        if a.UserID is not None and (guest.get(a.UserID) is None or guest[a.UserID] != holder.get(request.RegistrationID)):
            want[a.ActionID] = "not_owner"
        elif kind == "check in" and a.UserID is not None and request.AccommodationStatus.strip().lower() != "allocated":
            want[a.ActionID] = "not_allocated"
        elif kind == "check in" and now in ("", "reserved"):
            want[a.ActionID], status[key] = "moved", "Checked In"
            notes = (a.Notes or None) if a.UserID is None else notes if stored else a.Notes or "Self check-in by participant"
            records[key] = a.ActionTime, went, notes
        elif kind == "check out" and now == "checked in":
            want[a.ActionID], status[key] = "moved", "Checked Out"
            if a.UserID is None:
                notes = (notes or "") + (f"\nCheckout Notes: {a.Notes}" if a.Notes else "\nChecked out")
            records[key] = came, a.ActionTime, notes
        else:
            want[a.ActionID] = "not_allowed"
    decided = desk.decide_actions(t.desk_actions, t.lodging, t.entries, t.accounts)
    assert {r.ActionID: r.Decision for r in decided.collect()} == want
    found = {r.AllocationID: (r.Status, r.ActualCheckinDate, r.ActualCheckoutDate, r.Notes)
             for r in desk.checkin_records(decided, t.lodging).collect()}
    assert found == {k: (status[k], *r) for k, r in records.items()}


def test_each_site_is_served_alone(spark, folder):
    t = Tables(spark, folder)
    site = {}
    for r in t.site_links.collect():
        for key in (("room", r.RoomID), ("request", r.AccommodationID)):
            if key[1] is not None:
                site[key] = min(site.get(key, r.SiteID), r.SiteID)
    found = lodging.allocate_rooms_by_site(t.lodging, t.rooms, t.site_links).collect()
    assert all(r.SiteID == site.get(("request", r.AccommodationID)) for r in found)
    assert all((r.Decision == "no_site") == (r.SiteID is None) for r in found)
    for number in sorted({r.SiteID for r in found if r.SiteID is not None})[:3]:
        here = [[k for (kind, k), s in site.items() if kind == what and s == number] for what in ("request", "room")]
        alone = lodging.allocate_rooms(t.lodging.where(t.lodging.AccommodationID.isin(here[0])), t.rooms.where(t.rooms.RoomID.isin(here[1])))
        assert sorted((r.AccommodationID, r.RoomID or 0, r.Decision) for r in alone.collect()) == sorted(
            (r.AccommodationID, r.RoomID or 0, r.Decision) for r in found if r.SiteID == number)


def test_merged_accounts_leave_nothing_behind(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    merged = publish.merge_duplicate_accounts(spark, root, scratch).collect()
    before = Tables(spark, root)
    after = Tables(spark, **{n: published(spark, scratch, n) for n in ("accounts", "entries", "scores", "contracts", "contests")})
    assert merged and after.accounts.count() == before.accounts.count() - len(merged)
    assert accounts.merge_duplicate_accounts(after.accounts, after.entries, after.scores, after.contracts).count() == 0
    assert sum(len(r.requests) for r in after.accounts.collect()) == sum(len(r.requests) for r in before.accounts.collect())
    gone = {kind: {r.OldID for r in accounts.moved_ids(before.accounts, kind).collect()} for kind in accounts.RECORD_IDS}
    assert gone["participant"] and gone["judge"]
    assert not gone["participant"] & {r.ParticipantID for r in after.entries.collect()}
    assert not gone["judge"] & {r.JudgeID for r in after.scores.collect()}
    assert not gone["judge"] & {s.JudgeID for r in after.contests.collect() for s in r.panel}
    for name in ("entries", "scores", "contracts", "contests"):
        assert after[name].count() == before[name].count()


def test_desk_actions_and_parties_are_written(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    records = {r.AllocationID: r for r in publish.apply_desk_actions(spark, root, f"{scratch}/desk").collect()}
    rows = published(spark, f"{scratch}/desk", "lodging").collect()
    stored = {s.AllocationID: s.checkin for r in rows for s in r.stays}
    assert records and all(stored[k].Status == r.Status and stored[k].Notes == r.Notes for k, r in records.items())
    decisions = publish.register_parties(spark, root, f"{scratch}/parties").where("Decision = 'admitted'").collect()
    old, new = Tables(spark, root), latest_tables(spark, root, f"{scratch}/parties")
    entries = new.entries.join(old.entries, "RegistrationID", "left_anti")
    assert decisions and entries.count() == sum(r.PartySize for r in decisions)
    # Whatever the new entries name exists, once.
    people = new.accounts.select("participant.Participant_ID").where("Participant_ID is not null")
    assert entries.where("ParticipantID is null").count() == 0
    assert entries.join(people, entries.ParticipantID == people.Participant_ID, "left_anti").count() == 0
    assert entries.where("TeamID is not null").join(new.teams, "TeamID", "left_anti").count() == 0
    for name, key in (("accounts", "UserID"), ("teams", "TeamID")):
        assert new[name].count() == new[name].select(key).distinct().count() > old[name].count()
    assert people.join(old.accounts.select("participant.Participant_ID"), "Participant_ID", "left_anti").distinct().count() > 0
