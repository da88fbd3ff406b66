"""Role edits, sign-ups and entered sponsors: decisions against a one-by-one replay, and no dangling ids afterwards.

People and companies are made up.
"""

import random

from convene.operators import roles, rows, sponsors, workflows
from convene.plans import publish
from convene.schema import ROLE_ID, TABLES
from convene.sources import Tables, published
from tests.tables import d, table, ts

SUBTYPES = {3: ("participant", "Participant_ID"), 5: ("judge", "JudgeID"), 4: ("sponsor", "Sponsor_ID")}


def people(spark, n=12):
    out = []
    for i in range(1, n + 1):
        role = (1, 3, 4, 5, None)[i % 5]
        row = dict(UserID=i, UserName=f"P{i}", Email=f"p{i}@example.org", RoleID=role, requests=[])
        if role == 3 or i % 4 == 0:
            row["participant"] = dict(Participant_ID=100 + i)
        if role == 5:
            row["judge"] = dict(JudgeID=200 + i)
        if role == 4 and i != 7:
            row["sponsor"] = dict(Sponsor_ID=300 + i, CompanyName=f"C{i}", Email=f"c{i}@example.org")
        out.append(row)
    return out


def replay(accounts, edits):
    """Role edits one by one."""
    state = {a["UserID"]: dict(role=a["RoleID"], **{c: (a.get(c) or {}).get(k) for c, k in SUBTYPES.values()}) for a in accounts}
    log = []
    for seq, user, role, company in sorted(edits, key=lambda x: x[0]):
        if user not in state:
            log.append((seq, "unknown_user", None, None, None))
        elif role not in range(1, 6):
            log.append((seq, "unknown_role", None, None, None))
        elif role == 4 and not (company or "").strip():
            log.append((seq, "company_required", None, None, None))
        else:
            a, gone, gone_id, added = state[user], None, None, None
            old = a["role"]
            if old != role and old in SUBTYPES:
                c = SUBTYPES[old][0]
                if a[c] is not None:
                    gone, gone_id = c, a[c] if a[c] != "new" else None
                a[c] = None
            if role in SUBTYPES and a[SUBTYPES[role][0]] is None:
                added = SUBTYPES[role][0]
                a[added] = "new"
            log.append((seq, "unchanged" if old == role else "changed", gone, gone_id, added))
            a["role"] = role
    return log, state


def test_role_edits_equal_a_replay(spark):
    rng, accounts = random.Random(5), people(spark)
    edits = [(i, rng.randint(1, 14), rng.choice([1, 2, 3, 4, 5, 9, None]), rng.choice(["Acme", " ", None, "Bolt"])) for i in rng.sample(range(1000), 120)]
    log, state = replay(accounts, edits)
    acc, df = table(spark, "accounts", accounts), spark.createDataFrame(edits, "seq long, UserID long, NewRoleID long, CompanyName string")
    none = {n: table(spark, n, []) for n in ("contests", "entries", "contracts")}
    found = roles.change_roles(acc, df, **none)
    assert sorted((r.seq, r.Decision, r.RemovedRecord, r.RemovedID, r.AddedRecord) for r in found.collect()) == log
    after = roles.accounts_after_edits(acc, df, found).collect()
    assert len(after) == len(accounts)
    for r in after:
        assert r.RoleID == state[r.UserID]["role"]
        for c, k in SUBTYPES.values():
            want = state[r.UserID][c]
            assert (r[c] is None) == (want is None) and (want in (None, "new") or r[c][k] == want)


def write(frames, root):
    for name, df in frames.items():
        df.write.parquet(f"{root}/{name}.parquet")


def test_a_role_left_takes_its_rows_along(spark, scratch):
    accounts = [dict(UserID=1, UserName="Ann", Email="a@example.org", RoleID=3, participant=dict(Participant_ID=11), requests=[]),
                dict(UserID=2, UserName="Ben", Email="b@example.org", RoleID=5, judge=dict(JudgeID=21), requests=[]),
                dict(UserID=3, UserName="Cy", Email="c@example.org", RoleID=3, participant=dict(Participant_ID=13), requests=[])]
    held = dict(
        accounts=accounts,
        contests=[dict(Event_ID=1, EventName="Quiz", EventDateTime=ts("2026-02-01 09:00"), rounds=[dict(RoundID=1, RoundName="Prelims")],
                       panel=[dict(JudgeID=21, JudgeRole="Head Judge"), dict(JudgeID=22, JudgeRole="Panel Member")])],
        entries=[dict(RegistrationID=i, EventID=1, ParticipantID=p, PaymentStatus="Paid") for i, p in ((1, 11), (2, 13))],
        payments=[dict(Payment_ID=i, Amount=5, PaymentDate=ts("2026-01-01 00:00"), PaymentType="Online", RegistrationID=i) for i in (1, 2)],
        lodging=[dict(AccommodationID=1, AccommodationStatus="Requested", NumberOfPeople=1, Budget=1, RegistrationID=1, stays=[])],
        scores=[dict(EvaluationID=i, JudgeID=j, ParticipantID=p, RoundID=1, TechnicalScore=1, PresentationScore=1, InnovationScore=1, Score=1.0,
                     EvaluationDate=ts("2026-02-01 10:00")) for i, (j, p) in enumerate([(21, 13), (22, 11), (22, 13)])],
        contracts=[])
    write({n: table(spark, n, x) for n, x in held.items()}, scratch)
    # Ann becomes a judge and a participant again, so her entries are gone; Ben leaves the panel.
    edits = spark.createDataFrame([(1, 1, 5), (2, 1, 3), (3, 2, 1)], "seq long, UserID long, NewRoleID long")
    log = {r.seq: r for r in publish.change_roles(spark, scratch, f"{scratch}/out", edits).collect()}
    assert log[1].RemovedEntries == 1 and log[2].RemovedEntries == 0 and log[3].RemovedPanelSeats == 1
    new = {n: published(spark, f"{scratch}/out", n).collect() for n in held}
    assert [r.RegistrationID for r in new["entries"]] == [r.Payment_ID for r in new["payments"]] == [2]
    assert new["lodging"] == [] and [r.EvaluationID for r in new["scores"]] == [2]
    assert [s.JudgeID for s in new["contests"][0].panel] == [22]
    ann, ben = sorted(new["accounts"], key=lambda r: r.UserID)[:2]
    assert ann.participant.Participant_ID > 13 and ann.judge is None and ben.judge is None and ben.RoleID == 1


def test_a_deleted_contest_leaves_no_orphan(spark):
    contests = table(spark, "contests", [dict(Event_ID=i, EventName="c", EventDateTime=ts("2026-01-01 09:00"), rounds=[dict(RoundID=10 + i)], panel=[])
                                         for i in (1, 2)])
    bookings = table(spark, "bookings", [dict(ScheduleID=i, ScheduleDate=d("2026-01-01"), StartTime=1, EndTime=2, VenueID=4, Event_RoundID=10 + i)
                                         for i in (1, 2, 9)])
    scores = table(spark, "scores", [dict(EvaluationID=i, JudgeID=1, ParticipantID=1, RoundID=10 + i) for i in (1, 2)])
    out, _ = rows.cascade_delete(dict(contests=contests, bookings=bookings, scores=scores), "contests", spark.createDataFrame([(1,)], "Event_ID long"))
    assert sorted(r.ScheduleID for r in out["bookings"].collect()) == [2, 9]
    assert [r.EvaluationID for r in out["scores"].collect()] == [2]


def test_sign_ups_make_accounts_with_records(spark, scratch):
    write({"accounts": table(spark, "accounts", people(spark))}, scratch)
    forms = [(1, "Dee", "D@example.org", None, 5, None, "Chess", None), (2, "Eve", "d@example.org ", None, 3, None, None, None),
             (3, "Fay", "f@example.org", "12", 4, None, None, "Fay Ltd"), (4, "Gus", "g@example.org", None, None, "North", None, None),
             (5, "Hal", "h@example.org", None, 4, None, None, " ")]
    df = spark.createDataFrame(forms, "seq long, UserName string, Email string, Phone string, RoleID long, University string, Expertise string, CompanyName string")
    log = publish.onboard_users(spark, scratch, f"{scratch}/out", df)
    assert {r.seq: r.Decision for r in log.collect()} == {1: "created", 2: "email_taken", 3: "created", 4: "created", 5: "company_required"}
    made = {r.UserName: r for r in published(spark, f"{scratch}/out", "accounts").where("UserID > 12").collect()}
    assert made["Dee"].judge.Expertise == "Chess" and made["Gus"].participant.University == "North"
    assert (made["Fay"].sponsor.CompanyName, made["Fay"].sponsor.PhoneNo, made["Fay"].RoleID) == ("Fay Ltd", "12", 4)
    keys = [made["Dee"].judge.JudgeID, made["Fay"].sponsor.Sponsor_ID, made["Gus"].participant.Participant_ID]
    assert all(k > top for k, top in zip(keys, (208, 312, 112)))


def entered(accounts, forms, packages):
    """Entry forms one by one; what a company gives up stays taken."""
    users = {a["Email"].strip().lower(): a["UserID"] for a in reversed(accounts)}
    names = {a["sponsor"]["CompanyName"].lower(): a["UserID"] for a in accounts if a.get("sponsor")}
    addresses = {a["sponsor"]["Email"].lower(): a["UserID"] for a in accounts if a.get("sponsor")}
    log, top = {}, max(a["UserID"] for a in accounts)
    for seq, person, email, _, company, package in sorted(forms, key=lambda x: x[0]):
        key, name = (email or "").strip().lower(), (company or "").strip().lower()
        user = users.get(key)
        if not (person and key and name):
            log[seq] = "missing_field"
        elif package not in packages:
            log[seq] = "unknown_package"
        elif addresses.get(key, user) != user or user is None and key in addresses:
            log[seq] = "company_email_taken"
        elif names.get(name, user) != user or user is None and name in names:
            log[seq] = "company_taken"
        else:
            if user is None:
                top += 1
                user = users[key] = top
            names[name] = user
            log[seq] = ("entered", user)
    return log


def test_entered_sponsors_equal_a_replay(spark):
    rng, accounts = random.Random(3), people(spark)
    emails = [f"p{i}@example.org" for i in range(1, 9)] + [" P2@example.org", "c7@example.org", "c2@example.org", "new@example.org", "new2@example.org", None]
    forms = [(i, rng.choice(["Jo", "Jo", "Jo", None]), rng.choice(emails), "1", rng.choice(["C2", "c12", "Acme", "ACME ", "Bolt", "Core", "Dune", ""]), rng.choice([1, 2, 2, 9]))
             for i in range(150)]
    acc, contracts = table(spark, "accounts", accounts), table(spark, "contracts", [dict(ContractID=40, ContractDate=d("2025-01-01"), SponsorID=302, PackageID=1)])
    df = spark.createDataFrame(forms, "seq long, ContactPerson string, Email string, Phone string, CompanyName string, PackageID long")
    packages = table(spark, "packages", [dict(PackageID=i, PackageName="Gold", PackageCost=9) for i in (1, 2)])
    found = sponsors.enter_sponsors(df, acc, packages, contracts)
    log = found.collect()
    assert {r.seq: ("entered", r.UserID) if r.Decision == "entered" else r.Decision for r in log} == entered(accounts, forms, (1, 2))
    after, opened = (x.collect() for x in sponsors.tables_with_sponsors(df, found, acc, contracts, "2026-01-15"))
    companies = [a.sponsor.CompanyName.strip().lower() for a in after if a.sponsor]
    assert len(companies) == len(set(companies)) and len({a.UserID for a in after}) == len(after)
    known = {a.sponsor.Sponsor_ID for a in after if a.sponsor}
    assert len(opened) == 1 + sum(r.Decision == "entered" for r in log) and {c.SponsorID for c in opened} <= known
    assert all(a.RoleID == ROLE_ID["Sponsor"] for a in after if a.UserID in {r.UserID for r in log if r.Decision == "entered"})


def test_removed_sponsors_leave_nothing_behind(spark, sf001, scratch):
    gone = {r.SponsorID for r in publish.remove_sponsors(spark, sf001, scratch).collect()}
    accounts, contracts, payments = (published(spark, scratch, n) for n in ("accounts", "contracts", "payments"))
    assert gone and not gone & {r.SponsorID for r in contracts.collect()}
    assert accounts.schema == TABLES["accounts"] and not gone & {r[0] for r in accounts.select("sponsor.Sponsor_ID").collect()}
    lost = Tables(spark, sf001).contracts.join(contracts, "ContractID", "left_anti")
    assert payments.join(lost, "ContractID", "left_semi").count() == 0 and workflows.inactive_sponsors(accounts, contracts).count() == 0
