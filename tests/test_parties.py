"""Party registration against a plain replay of its rules."""

import pytest

from convene.operators import parties
from convene.sources import Tables


def _key(s):
    return None if s is None else s.strip(" ").lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_parties_matches_replay(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    forms = parties.party_forms(t.party_requests, t.accounts)
    found = parties.register_parties(forms, t.contests, t.entries, t.accounts, t.teams)
    got = {r.seq: r.Decision for r in found.collect()}
    caps, people, held, seats, want = {}, {}, set(), {}, {}
    for c in t.contests.collect():
        caps[c.Event_ID] = min((x for x in (caps.get(c.Event_ID), c.MaxParticipants) if x is not None), default=None)
    for a in sorted(t.accounts.collect(), key=lambda a: a.UserID):
        if a.participant is not None:
            people.setdefault(_key(a.Email), a.participant.Participant_ID)
    for e in t.entries.collect():
        held.add((e.EventID, e.ParticipantID))
        seats[e.EventID] = seats.get(e.EventID, 0) + 1
    names, leads = {_key(r.TeamName) for r in t.teams.collect()}, set()
    stored = set(names)
    for r in sorted(forms.collect(), key=lambda r: r.seq):
        members = r.Members or []
        size, team, cap = 1 + len(members), len(members) > 0, caps.get(r.EventID)
        lead, name = _key(r.Leader), _key(r.TeamName) if members else None
        if r.EventID not in caps:
            decision = "unknown_event"
        elif people.get(lead) is None:
            decision = "not_a_participant"
        elif (r.EventID, people[lead]) in held:
            decision = "already_registered"
        elif team and not name:
            decision = "team_name_required"
        elif team and cap is not None and size > cap:
            decision = "team_too_large"
        elif any(m is None or "@" not in m for m in members):
            decision = "invalid_member_email"
        elif team and name in stored:
            decision = "team_name_taken"
        else:
            again, used = (r.EventID, lead) in leads, team and name in names
            leads.add((r.EventID, lead))
            if team:
                names.add(name)
            if again:
                decision = "duplicate"
            elif used:
                decision = "team_name_taken"
            elif cap is None or seats.get(r.EventID, 0) + size <= cap:
                seats[r.EventID] = seats.get(r.EventID, 0) + size
                decision = "admitted"
            else:
                decision = "full"
        want[r.seq] = decision
    assert got == want
