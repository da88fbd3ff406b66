"""Management reports: contests, categories, venues, money, rooms, people.

Each report aggregates its fact table first and joins the (much smaller)
aggregate to the dimension afterwards, so no join multiplies rows before a
count and every shuffle carries partial aggregates, not raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convene.functions import as_timestamp, hours_between, is_word, money_sum, valid_rubric
from convene.operators import records as R

UNCATEGORIZED = "Uncategorized"


def _count_distinct(col: str, alias: str):
    return F.count_distinct(F.col(col)).alias(alias)


def event_report(contests: DataFrame, entries: DataFrame, categories: DataFrame,
                 as_of: str) -> DataFrame:
    """Per contest: category, entries, list-fee revenue, billed revenue and status.

    ``Revenue`` is the list-fee figure of the contest report, which sums the
    fee over a left join and so charges one fee to a contest without entries:
    ``fee * greatest(n, 1)``. ``BilledRevenue`` is the plain ``fee * n``.
    """
    counts = entries.groupBy(F.col("EventID").alias("Event_ID")).agg(
        F.count("RegistrationID").alias("ParticipantCount")
    )
    fee = F.coalesce(F.col("RegistrationFee"), F.lit(0).cast("decimal(10,2)"))
    n = F.coalesce(F.col("ParticipantCount"), F.lit(0).cast("long"))
    return (
        contests.select("Event_ID", "EventName", "EventDateTime", "RegistrationFee", "CategoryID")
        .join(counts, "Event_ID", "left")
        .join(F.broadcast(categories.select("CategoryID", "CategoryName")), "CategoryID", "left")
        .select(
            "Event_ID", "EventName", "EventDateTime", "CategoryName",
            n.alias("ParticipantCount"),
            (fee * F.greatest(n, F.lit(1))).cast("decimal(20,2)").alias("Revenue"),
            (fee * n).cast("decimal(20,2)").alias("BilledRevenue"),
            F.when(F.col("EventDateTime") > as_timestamp(as_of), "Upcoming")
            .otherwise("Completed").alias("Status"),
        )
    )


def contest_groups(contests: DataFrame, categories: DataFrame) -> DataFrame:
    """(Event_ID, CategoryName) with unnamed contests under 'Uncategorized'."""
    return contests.select("Event_ID", "CategoryID").join(
        F.broadcast(categories.select("CategoryID", "CategoryName")), "CategoryID", "left"
    ).select("Event_ID", F.coalesce("CategoryName", F.lit(UNCATEGORIZED)).alias("CategoryName"))


def category_participation(contests: DataFrame, entries: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Distinct entries per contest category; a category without contests is absent."""
    groups = contest_groups(contests, categories)
    per_group = (
        entries.select(F.col("EventID").alias("Event_ID"), "RegistrationID")
        .join(groups, "Event_ID", "inner")
        .groupBy("CategoryName")
        .agg(_count_distinct("RegistrationID", "ParticipantCount"))
    )
    return groups.select("CategoryName").distinct().join(per_group, "CategoryName", "left").select(
        "CategoryName", F.coalesce("ParticipantCount", F.lit(0).cast("long")).alias("ParticipantCount")
    )


def approx_category_reach(contests: DataFrame, entries: DataFrame, categories: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per category, with the exact entry count.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    error well inside 5 % while each partial sketch stays a few kilobytes.
    """
    groups = contest_groups(contests, categories)
    per_group = (
        entries.select(F.col("EventID").alias("Event_ID"), "ParticipantID")
        .join(groups, "Event_ID", "inner")
        .groupBy("CategoryName")
        .agg(
            F.approx_count_distinct("ParticipantID", rsd).cast("double").alias("ApproxParticipants"),
            F.count(F.lit(1)).alias("ExactEntries"),
        )
    )
    return groups.select("CategoryName").distinct().join(per_group, "CategoryName", "left").select(
        "CategoryName",
        F.coalesce("ApproxParticipants", F.lit(0.0)).alias("ApproxParticipants"),
        F.coalesce("ExactEntries", F.lit(0).cast("long")).alias("ExactEntries"),
    )


def category_event_counts(categories: DataFrame, contests: DataFrame) -> DataFrame:
    """Every category with its number of contests, zeros kept."""
    counts = contests.where(F.col("CategoryID").isNotNull()).groupBy("CategoryID").agg(
        F.count(F.lit(1)).alias("EventCount")
    )
    return categories.select("CategoryID", "CategoryName").join(counts, "CategoryID", "left").select(
        "CategoryID", "CategoryName", F.coalesce("EventCount", F.lit(0).cast("long")).alias("EventCount")
    )


def venue_utilization(venues: DataFrame, bookings: DataFrame, contests: DataFrame) -> DataFrame:
    """Per venue: capacity, bookings, distinct contests hosted and hours booked."""
    load = bookings.groupBy("VenueID").agg(
        F.count(F.lit(1)).alias("EventCount"),
        F.sum(hours_between("StartTime", "EndTime")).alias("TotalHoursBooked"),
    )
    reach = (
        bookings.select("VenueID", F.col("Event_RoundID").alias("RoundID"))
        .join(R.rounds(contests).select("RoundID", "Event_ID"), "RoundID", "inner")
        .groupBy("VenueID")
        .agg(_count_distinct("Event_ID", "UniqueEvents"))
    )
    v = venues.select("Venue_ID", "VenueName", "Capacity")
    return (
        v.join(load, v.Venue_ID == load.VenueID, "left").drop("VenueID")
        .join(reach, F.col("Venue_ID") == reach.VenueID, "left")
        .select(
            "Venue_ID", "VenueName",
            F.coalesce("Capacity", F.lit(0)).alias("Capacity"),
            F.coalesce("EventCount", F.lit(0).cast("long")).alias("EventCount"),
            F.coalesce("UniqueEvents", F.lit(0).cast("long")).alias("UniqueEvents"),
            F.coalesce("TotalHoursBooked", F.lit(0.0)).alias("TotalHoursBooked"),
        )
    )


def share_of_total(df: DataFrame, amount: str, out: str = "Percentage") -> DataFrame:
    """Percent of the grand total, 0 for every row unless the total is positive.

    Meant for already-aggregated rows: the window has no partition key.
    """
    total = F.sum(F.col(amount)).over(Window.partitionBy())
    pct = F.when(total > 0, F.col(amount).cast("double") / total.cast("double") * 100.0) \
        .otherwise(F.lit(0.0))
    return df.withColumn(out, pct)


def stack_measures(**frames: DataFrame) -> DataFrame:
    """UNION ALL of one-row aggregates, each labelled with its keyword name."""
    out = None
    for label, frame in frames.items():
        row = frame.select(F.lit(label).alias("Category"), "Amount")
        out = row if out is None else out.unionByName(row)
    return out


def financial_report(contests: DataFrame, contracts: DataFrame, packages: DataFrame,
                     rooms: DataFrame) -> DataFrame:
    """Three revenue lines (contest fees, paid sponsorship, occupied rooms) with shares.

    Each contest's fee counts once and each occupied room's price once,
    whatever the entries or nights: the lines are list prices, not cash.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    fees = contests.agg(F.coalesce(money_sum("RegistrationFee"), zero).alias("Amount"))
    sponsorship = (
        contracts.where(is_word("PaymentStatus", "Paid")).select("PackageID")
        .join(F.broadcast(packages.select("PackageID", "PackageCost")), "PackageID", "inner")
        .agg(F.coalesce(money_sum("PackageCost"), zero).alias("Amount"))
    )
    lodging = rooms.where(is_word("AvailabilityStatus", "Occupied")).agg(
        F.coalesce(money_sum("Price"), zero).alias("Amount")
    )
    stacked = stack_measures(**{
        "Event Registration": fees, "Sponsorship": sponsorship, "Accommodation": lodging,
    })
    return share_of_total(stacked, "Amount").select("Category", "Amount", "Percentage")


def occupancy_summary(rooms: DataFrame) -> DataFrame:
    """One row: total, occupied and available rooms and the percentage occupied."""
    total = F.count(F.lit(1))
    occupied = F.count_if(is_word("AvailabilityStatus", "Occupied"))
    return rooms.agg(
        total.alias("TotalRooms"),
        occupied.alias("OccupiedRooms"),
        F.count_if(is_word("AvailabilityStatus", "Available")).alias("AvailableRooms"),
    ).select(
        "TotalRooms", "OccupiedRooms", "AvailableRooms",
        F.when(F.col("TotalRooms") > 0,
               F.col("OccupiedRooms").cast("double") / F.col("TotalRooms") * 100.0)
        .otherwise(F.lit(0.0)).alias("OccupancyRate"),
    )


def university_demographics(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per stored university value: participant-entry rows, contests and people.

    ``ParticipantCount`` is the report's count of joined rows: a
    person with three entries counts three, one with none counts one.
    ``DistinctParticipants`` is the head count. A stored null is shown as
    'Unknown', which may collide with a stored literal 'Unknown'; the raw value
    stays in ``RawUniversity`` and is the group key.
    """
    people = R.participant_records(accounts).select("Participant_ID", F.col("University").alias("RawUniversity"))
    per_person = entries.where(F.col("ParticipantID").isNotNull()).groupBy(
        F.col("ParticipantID").alias("Participant_ID")
    ).agg(F.count(F.lit(1)).alias("_n"))
    rows = (
        people.join(per_person, "Participant_ID", "left")
        .groupBy("RawUniversity")
        .agg(
            F.sum(F.greatest(F.coalesce("_n", F.lit(0)), F.lit(1))).cast("long").alias("ParticipantCount"),
            _count_distinct("Participant_ID", "DistinctParticipants"),
        )
    )
    events = (
        entries.where(F.col("ParticipantID").isNotNull() & F.col("EventID").isNotNull())
        .select(F.col("ParticipantID").alias("Participant_ID"), "EventID").distinct()
        .join(people, "Participant_ID", "inner")
        .groupBy("RawUniversity")
        .agg(_count_distinct("EventID", "EventCount"))
    )
    return rows.join(events, rows.RawUniversity.eqNullSafe(events.RawUniversity), "left").select(
        rows.RawUniversity,
        F.coalesce(rows.RawUniversity, F.lit("Unknown")).alias("University"),
        "ParticipantCount",
        F.coalesce("EventCount", F.lit(0).cast("long")).alias("EventCount"),
        "DistinctParticipants",
    )


def _contest_revenue(entries: DataFrame, payments: DataFrame) -> DataFrame:
    """Event_ID -> sum of Amount over distinct payments on its entries."""
    links = entries.select(F.col("EventID").alias("Event_ID"), "RegistrationID").distinct()
    paid = R.distinct_payments(payments).where(F.col("RegistrationID").isNotNull()) \
        .groupBy("RegistrationID").agg(F.sum("Amount").alias("_amt"))
    return links.join(paid, "RegistrationID", "inner").groupBy("Event_ID").agg(
        money_sum("_amt").alias("TotalRevenue")
    )


def event_statistics(contests: DataFrame, entries: DataFrame, payments: DataFrame,
                     scores: DataFrame, event_id: int | None = None) -> DataFrame:
    """Per contest: distinct participants, payments received and mean judged score.

    The three figures are separate aggregates joined to the contest, so none
    multiplies another; each is 0 when there is nothing to count. With
    ``event_id`` only that contest is computed (its filter reaches every scan).
    """
    if event_id is not None:
        contests = contests.where(F.col("Event_ID") == event_id)
        entries = entries.where(F.col("EventID") == event_id)
    people = entries.where(F.col("ParticipantID").isNotNull()).groupBy(
        F.col("EventID").alias("Event_ID")
    ).agg(_count_distinct("ParticipantID", "TotalParticipants"))
    revenue = _contest_revenue(entries, payments)
    eff = R.effective_scores(scores).select("RoundID", "Score")
    by_round = eff.groupBy("RoundID").agg(F.sum("Score").alias("_s"), F.count("Score").alias("_c"))
    avg = (
        R.rounds(contests).select("Event_ID", "RoundID")
        .join(by_round, "RoundID", "inner")
        .groupBy("Event_ID")
        .agg((F.sum("_s") / F.sum("_c")).alias("_avg"))
    )
    return (
        contests.select("Event_ID")
        .join(people, "Event_ID", "left")
        .join(revenue, "Event_ID", "left")
        .join(avg, "Event_ID", "left")
        .select(
            "Event_ID",
            F.coalesce("TotalParticipants", F.lit(0).cast("long")).alias("TotalParticipants"),
            F.coalesce("TotalRevenue", F.lit(0).cast("decimal(20,2)")).alias("TotalRevenue"),
            F.coalesce(F.round("_avg", 2), F.lit(0.0)).alias("AverageScore"),
        )
    )


def sponsorship_payment_stats(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row: number and sum of contract payments; Paid and Pending contract counts."""
    pay = (
        R.distinct_payments(payments).where(F.col("ContractID").isNotNull())
        .join(contracts.select("ContractID").distinct(), "ContractID", "left_semi")
    )
    return contracts.agg(
        F.count_if(is_word("PaymentStatus", "Paid")).alias("PaidContracts"),
        F.count_if(is_word("PaymentStatus", "Pending")).alias("PendingContracts"),
    ).select(
        pay.agg(F.count(F.lit(1))).scalar().alias("TotalPayments"),
        pay.agg(money_sum("Amount")).scalar().alias("TotalAmount"),
        "PaidContracts", "PendingContracts",
    )


def package_uptake(packages: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per package: contracts not Expired, and all contracts."""
    counts = contracts.groupBy("PackageID").agg(
        F.count_if(~F.coalesce(is_word("ContractStatus", "Expired"), F.lit(False))).alias("ActiveContracts"),
        F.count(F.lit(1)).alias("TotalContracts"),
    )
    return packages.select("PackageID", "PackageName", "PackageCost").join(counts, "PackageID", "left").select(
        "PackageID", "PackageName", "PackageCost",
        F.coalesce("ActiveContracts", F.lit(0).cast("long")).alias("ActiveContracts"),
        F.coalesce("TotalContracts", F.lit(0).cast("long")).alias("TotalContracts"),
    )


def daily_trend(df: DataFrame, ts_col: str, out: str) -> DataFrame:
    """Rows per calendar day of a wall-clock timestamp; null timestamps left out."""
    return df.where(F.col(ts_col).isNotNull()).groupBy(F.to_date(ts_col).alias("Day")).agg(
        F.count(F.lit(1)).alias(out)
    )


def daily_registrations(entries: DataFrame) -> DataFrame:
    """Contest entries per calendar day."""
    return daily_trend(entries, "RegistrationTimestamp", "Registrations")


def daily_checkins(lodging: DataFrame) -> DataFrame:
    """Guest check-ins per calendar day of ActualCheckinDate."""
    recs = R.stays(lodging).where(F.col("checkin").isNotNull()).select(
        F.col("checkin.ActualCheckinDate").alias("ts")
    )
    return daily_trend(recs, "ts", "CheckIns")


def room_report(rooms: DataFrame, lodging: DataFrame, entries: DataFrame,
                accounts: DataFrame) -> DataFrame:
    """Every room with its stored status and the guest now checked in there."""
    current = (
        R.stays(lodging).where(is_word("checkin.Status", "Checked In") & F.col("RoomID").isNotNull())
        .groupBy("RoomID")
        .agg(F.max(F.struct(
            F.col("checkin.ActualCheckinDate").alias("a"),
            (-F.col("AllocationID")).alias("b"),
            F.col("CheckInDate"), F.col("CheckOutDate"),
            F.col("NumberOfPeople"), F.col("RegistrationID"),
        )).alias("_c"))
        .select("RoomID", "_c.CheckInDate", "_c.CheckOutDate",
                F.col("_c.NumberOfPeople").alias("Occupants"), "_c.RegistrationID")
    )
    guest = (
        entries.select("RegistrationID", F.col("ParticipantID").alias("Participant_ID"))
        .join(current.select("RegistrationID"), "RegistrationID", "left_semi")
        .join(R.participant_owner(accounts).select("Participant_ID", "UserName"), "Participant_ID", "inner")
        .groupBy("RegistrationID").agg(F.min("UserName").alias("CurrentGuest"))
    )
    return (
        rooms.select("RoomID", "RoomNumber", "Capacity", "Price", "AvailabilityStatus")
        .join(current, "RoomID", "left")
        .join(guest, "RegistrationID", "left")
        .select("RoomID", "RoomNumber", "Capacity", "Price", "AvailabilityStatus", "CurrentGuest",
                "CheckInDate", "CheckOutDate", "Occupants")
    )


def capacity_watch(contests: DataFrame, entries: DataFrame) -> DataFrame:
    """Per contest: entries against the participant limit, fill and excess."""
    counts = entries.groupBy(F.col("EventID").alias("Event_ID")).agg(F.count(F.lit(1)).alias("Entries"))
    n = F.coalesce(F.col("Entries"), F.lit(0).cast("long"))
    cap = F.col("MaxParticipants")
    return contests.select("Event_ID", "MaxParticipants").join(counts, "Event_ID", "left").select(
        "Event_ID", n.alias("Entries"), "MaxParticipants",
        F.when(cap.isNull(), F.lit(None).cast("double"))
        .otherwise(F.try_divide(n.cast("double"), cap.cast("double")) * 100.0).alias("FillPercent"),
        F.when(cap.isNull(), F.lit(None).cast("long"))
        .otherwise(F.greatest(n - cap, F.lit(0).cast("long"))).alias("OverLimit"),
        F.when(cap.isNull(), "unlimited").when(n >= cap, "full").otherwise("open").alias("Status"),
    )


def contest_scorecard(contests: DataFrame, entries: DataFrame, payments: DataFrame,
                      lodging: DataFrame, bookings: DataFrame, scores: DataFrame) -> DataFrame:
    """One wide row per contest; every figure is its own aggregate joined on Event_ID."""
    e = entries.groupBy(F.col("EventID").alias("Event_ID")).agg(
        F.count(F.lit(1)).alias("Entries"),
        _count_distinct("ParticipantID", "DistinctParticipants"),
        F.count_if(is_word("PaymentStatus", "Paid")).alias("PaidEntries"),
    )
    money = _contest_revenue(entries, payments).withColumnRenamed("TotalRevenue", "PaymentsReceived")
    links = entries.select(F.col("EventID").alias("Event_ID"), "RegistrationID").distinct()
    per_request = lodging.select(
        "RegistrationID",
        F.aggregate(
            F.col("stays"), F.lit(0).cast("long"),
            lambda acc, s: acc + F.when(
                F.datediff(s["CheckOutDate"], s["CheckInDate"]) > 0,
                F.datediff(s["CheckOutDate"], s["CheckInDate"]),
            ).otherwise(0).cast("long"),
        ).alias("_nights"),
    ).groupBy("RegistrationID").agg(F.count(F.lit(1)).alias("_req"), F.sum("_nights").alias("_nights"))
    lodge = links.join(per_request, "RegistrationID", "inner").groupBy("Event_ID").agg(
        F.sum("_req").alias("LodgingRequests"), F.sum("_nights").alias("RoomNights")
    )
    r = R.rounds(contests).select("Event_ID", "RoundID")
    hours = (
        bookings.groupBy(F.col("Event_RoundID").alias("RoundID"))
        .agg(F.sum(hours_between("StartTime", "EndTime")).alias("_h"))
        .join(r, "RoundID", "inner").groupBy("Event_ID").agg(F.sum("_h").alias("BookedHours"))
    )
    scored = (
        scores.where(valid_rubric()).select("RoundID", "ParticipantID").distinct()
        .join(r, "RoundID", "inner")
        .groupBy("Event_ID").agg(_count_distinct("ParticipantID", "ScoredEntrants"))
    )
    zero = F.lit(0).cast("long")
    return (
        contests.select("Event_ID")
        .join(e, "Event_ID", "left").join(money, "Event_ID", "left")
        .join(lodge, "Event_ID", "left").join(hours, "Event_ID", "left")
        .join(scored, "Event_ID", "left")
        .select(
            "Event_ID",
            F.coalesce("Entries", zero).alias("Entries"),
            F.coalesce("DistinctParticipants", zero).alias("DistinctParticipants"),
            F.coalesce("PaidEntries", zero).alias("PaidEntries"),
            F.coalesce("PaymentsReceived", F.lit(0).cast("decimal(20,2)")).alias("PaymentsReceived"),
            F.coalesce("LodgingRequests", zero).alias("LodgingRequests"),
            F.coalesce("RoomNights", zero).cast("long").alias("RoomNights"),
            F.coalesce("BookedHours", F.lit(0.0)).alias("BookedHours"),
            F.coalesce("ScoredEntrants", zero).alias("ScoredEntrants"),
        )
    )


def sponsor_balances(accounts: DataFrame, contracts: DataFrame, packages: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Per sponsor account: contracts, package cost due, payments received, balance."""
    due = (
        contracts.select("ContractID", "SponsorID", "PackageID")
        .join(F.broadcast(packages.select("PackageID", "PackageCost")), "PackageID", "left")
        .groupBy("SponsorID")
        .agg(F.count(F.lit(1)).alias("Contracts"), money_sum("PackageCost").alias("AmountDue"))
    )
    paid_per_contract = (
        R.distinct_payments(payments).where(F.col("ContractID").isNotNull())
        .groupBy("ContractID").agg(F.sum("Amount").alias("_p"))
    )
    paid = (
        contracts.select("ContractID", "SponsorID").distinct()
        .join(paid_per_contract, "ContractID", "inner")
        .groupBy("SponsorID").agg(money_sum("_p").alias("AmountPaid"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    s = R.sponsor_records(accounts).select("UserID", F.col("Sponsor_ID").alias("SponsorID"), "CompanyName")
    return (
        s.join(due, "SponsorID", "left").join(paid, "SponsorID", "left")
        .select(
            "UserID", "SponsorID", "CompanyName",
            F.coalesce("Contracts", F.lit(0).cast("long")).alias("Contracts"),
            F.coalesce("AmountDue", zero).alias("AmountDue"),
            F.coalesce("AmountPaid", zero).alias("AmountPaid"),
        )
        .withColumn("Balance", (F.col("AmountDue") - F.col("AmountPaid")).cast("decimal(21,2)"))
    )


def participant_activity(accounts: DataFrame, entries: DataFrame, lodging: DataFrame,
                         scores: DataFrame) -> DataFrame:
    """Per participant account: entries, contests, paid entries, lodging and scores."""
    people = R.participant_records(accounts).select("UserID", "Participant_ID", "University")
    e = entries.where(F.col("ParticipantID").isNotNull()).groupBy(
        F.col("ParticipantID").alias("Participant_ID")
    ).agg(
        F.count(F.lit(1)).alias("Entries"),
        _count_distinct("EventID", "DistinctContests"),
        F.count_if(is_word("PaymentStatus", "Paid")).alias("PaidEntries"),
    )
    req = lodging.groupBy("RegistrationID").agg(F.count(F.lit(1)).alias("_req"))
    lodge = (
        entries.where(F.col("ParticipantID").isNotNull())
        .select(F.col("ParticipantID").alias("Participant_ID"), "RegistrationID").distinct()
        .join(req, "RegistrationID", "inner")
        .groupBy("Participant_ID").agg(F.sum("_req").alias("LodgingRequests"))
    )
    ev = R.effective_scores(scores).groupBy(F.col("ParticipantID").alias("Participant_ID")).agg(
        F.count(F.lit(1)).alias("EvaluationCount"), F.avg("Score").alias("MeanScore")
    )
    zero = F.lit(0).cast("long")
    return (
        people.join(e, "Participant_ID", "left").join(lodge, "Participant_ID", "left")
        .join(ev, "Participant_ID", "left")
        .select(
            "UserID", "Participant_ID", "University",
            F.coalesce("Entries", zero).alias("Entries"),
            F.coalesce("DistinctContests", zero).alias("DistinctContests"),
            F.coalesce("PaidEntries", zero).alias("PaidEntries"),
            F.coalesce("LodgingRequests", zero).cast("long").alias("LodgingRequests"),
            F.coalesce("EvaluationCount", zero).alias("EvaluationCount"),
            "MeanScore",
        )
    )



def judge_load(contests: DataFrame, entries: DataFrame, accounts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per judge account: panel contests, rounds, scores due, submitted and pending.

    A judge owes one score per round and entrant of every contest whose panel
    lists them. The amount due is summed from per-contest (rounds x
    entrants) products, never by listing every (judge, round, entrant) row;
    submitted scores are the judge's effective scores on those rounds for
    those entrants.
    """
    seats = R.panel_seats(contests).select("Event_ID", "JudgeID").where(F.col("JudgeID").isNotNull()).distinct()
    rounds = R.rounds(contests).select("Event_ID", "RoundID")
    round_counts = rounds.groupBy("Event_ID").agg(F.count(F.lit(1)).alias("_rounds"))
    people = R.entrants(contests, entries)
    people_counts = people.groupBy("Event_ID").agg(F.count(F.lit(1)).alias("_people"))
    due = (
        seats.join(round_counts, "Event_ID", "left").join(people_counts, "Event_ID", "left")
        .groupBy("JudgeID").agg(
            F.count(F.lit(1)).alias("Contests"),
            F.sum(F.coalesce("_rounds", F.lit(0))).cast("long").alias("Rounds"),
            F.sum(F.coalesce("_rounds", F.lit(0)) * F.coalesce("_people", F.lit(0))).cast("long").alias("ScoresDue"),
        )
    )
    done = (
        R.effective_scores(scores).select("JudgeID", "ParticipantID", "RoundID")
        .join(rounds, "RoundID", "inner")
        .join(seats, ["Event_ID", "JudgeID"], "left_semi")
        .join(people, ["Event_ID", "ParticipantID"], "left_semi")
        .groupBy("JudgeID").agg(F.count(F.lit(1)).alias("ScoresSubmitted"))
    )
    zero = F.lit(0).cast("long")
    return (
        R.judge_records(accounts).select("UserID", "JudgeID")
        .join(due, "JudgeID", "left").join(done, "JudgeID", "left")
        .select(
            "UserID", "JudgeID",
            F.coalesce("Contests", zero).alias("Contests"), F.coalesce("Rounds", zero).alias("Rounds"),
            F.coalesce("ScoresDue", zero).alias("ScoresDue"),
            F.coalesce("ScoresSubmitted", zero).alias("ScoresSubmitted"),
            (F.coalesce("ScoresDue", zero) - F.coalesce("ScoresSubmitted", zero)).alias("ScoresPending"),
        )
    )


def lodging_demand(contests: DataFrame, entries: DataFrame, lodging: DataFrame) -> DataFrame:
    """Per contest: lodging requests, open requests, people to house, rooms held and people still waiting."""
    links = entries.select(F.col("EventID").alias("Event_ID"), "RegistrationID").distinct()
    status = F.col("AccommodationStatus")
    per_request = lodging.select(
        "RegistrationID",
        F.coalesce(is_word(status, "Requested"), F.lit(False)).alias("_open"),
        F.coalesce(is_word(status, "Cancelled"), F.lit(False)).alias("_cancelled"),
        F.coalesce(is_word(status, "Allocated"), F.lit(False)).alias("_allocated"),
        "NumberOfPeople", F.size("stays").alias("_rooms"),
    )
    per_contest = links.join(per_request, "RegistrationID", "inner").groupBy("Event_ID").agg(
        F.count(F.lit(1)).alias("LodgingRequests"),
        F.count_if("_open").alias("OpenRequests"),
        F.sum(F.when(~F.col("_cancelled"), F.col("NumberOfPeople")).otherwise(0)).cast("long").alias("PeopleToHouse"),
        F.sum(F.when(F.col("_allocated"), F.col("_rooms")).otherwise(0)).cast("long").alias("RoomsAllocated"),
        F.sum(F.when(F.col("_open"), F.col("NumberOfPeople")).otherwise(0)).cast("long").alias("PeopleWaiting"),
    )
    zero = F.lit(0).cast("long")
    cols = ["LodgingRequests", "OpenRequests", "PeopleToHouse", "RoomsAllocated", "PeopleWaiting"]
    return contests.select("Event_ID").join(per_contest, "Event_ID", "left").select(
        "Event_ID", *[F.coalesce(c, zero).alias(c) for c in cols]
    )



def payment_reconciliation(contests: DataFrame, entries: DataFrame, payments: DataFrame) -> DataFrame:
    """Per paying party (a team within a contest, or a solo entry): fee due against money received.

    A team pays once for all its members, so amounts are compared per party:
    Expected is the contest fee times the members, Received the sum of
    distinct payments on any of the party's entries. Status is 'free',
    'unpaid', 'under', 'over' or 'settled'. Payments are summed per entry
    before the party aggregate, so no join multiplies them.
    """
    party = F.when(F.col("TeamID").isNotNull(), F.concat(F.lit("t"), F.col("TeamID").cast("string"))) \
        .otherwise(F.concat(F.lit("r"), F.col("RegistrationID").cast("string")))
    paid = R.distinct_payments(payments).where(F.col("RegistrationID").isNotNull()).groupBy("RegistrationID") \
        .agg(F.sum("Amount").alias("_paid"))
    per_entry = entries.select("RegistrationID", "EventID", "TeamID", party.alias("_party")) \
        .join(paid, "RegistrationID", "left")
    parties = per_entry.groupBy("EventID", "_party").agg(
        F.min("TeamID").alias("TeamID"), F.min("RegistrationID").alias("LeadRegistrationID"),
        F.count(F.lit(1)).alias("Members"), money_sum("_paid").alias("_received"),
    )
    fees = contests.groupBy(F.col("Event_ID").alias("EventID")).agg(F.min("RegistrationFee").alias("Fee"))
    zero = F.lit(0).cast("decimal(20,2)")
    out = parties.join(fees, "EventID", "inner").select(
        "EventID", "TeamID", "LeadRegistrationID", "Members", "Fee",
        (F.coalesce(F.col("Fee"), F.lit(0).cast("decimal(10,2)")) * F.col("Members")).cast("decimal(20,2)")
        .alias("Expected"),
        F.coalesce(F.col("_received"), zero).alias("Received"),
    )
    diff = (F.col("Received") - F.col("Expected")).cast("decimal(21,2)")
    return out.withColumn("Difference", diff).withColumn(
        "Status",
        F.when((F.col("Expected") == 0) & (F.col("Received") == 0), "free")
        .when(F.col("Received") == 0, "unpaid")
        .when(F.col("Received") < F.col("Expected"), "under")
        .when(F.col("Received") > F.col("Expected"), "over")
        .otherwise("settled"),
    )


def daily_receipts(payments: DataFrame) -> DataFrame:
    """Money received per calendar day of PaymentDate, split by what it pays for (replays once)."""
    p = R.distinct_payments(payments)
    reg = F.col("RegistrationID").isNotNull()
    con = F.col("RegistrationID").isNull() & F.col("ContractID").isNotNull()
    none = F.col("RegistrationID").isNull() & F.col("ContractID").isNull()
    zero = F.lit(0).cast("decimal(20,2)")
    return p.groupBy(F.to_date("PaymentDate").alias("Day")).agg(
        F.count(F.lit(1)).alias("Payments"),
        F.coalesce(money_sum(F.when(reg, F.col("Amount"))), zero).alias("RegistrationAmount"),
        F.coalesce(money_sum(F.when(con, F.col("Amount"))), zero).alias("SponsorshipAmount"),
        F.coalesce(money_sum(F.when(none, F.col("Amount"))), zero).alias("UnlinkedAmount"),
        F.coalesce(money_sum("Amount"), zero).alias("TotalAmount"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each report returns, written join-then-aggregate so that it
# checks the aggregate-first plans above. Tests compare the two.

EVENT_REPORT_SQL = """
SELECT c.Event_ID, c.EventName, c.EventDateTime, cat.CategoryName,
       COUNT(DISTINCT e.RegistrationID) AS ParticipantCount,
       CAST(COALESCE(c.RegistrationFee, 0) * GREATEST(COUNT(DISTINCT e.RegistrationID), 1) AS DECIMAL(20,2)) AS Revenue,
       CAST(COALESCE(c.RegistrationFee, 0) * COUNT(DISTINCT e.RegistrationID) AS DECIMAL(20,2)) AS BilledRevenue,
       CASE WHEN c.EventDateTime > TIMESTAMP '2026-01-15 12:00:00' THEN 'Upcoming' ELSE 'Completed' END AS Status
FROM contests c
LEFT JOIN entries e ON e.EventID = c.Event_ID
LEFT JOIN categories cat ON cat.CategoryID = c.CategoryID
GROUP BY c.Event_ID, c.EventName, c.EventDateTime, cat.CategoryName, c.RegistrationFee
"""

CATEGORY_PARTICIPATION_SQL = """
SELECT COALESCE(cat.CategoryName, 'Uncategorized') AS CategoryName,
       COUNT(DISTINCT e.RegistrationID) AS ParticipantCount
FROM contests c
LEFT JOIN categories cat ON cat.CategoryID = c.CategoryID
LEFT JOIN entries e ON e.EventID = c.Event_ID
GROUP BY 1
"""

CATEGORY_EVENT_COUNTS_SQL = """
SELECT cat.CategoryID, cat.CategoryName,
       (SELECT COUNT(*) FROM contests c WHERE c.CategoryID = cat.CategoryID) AS EventCount
FROM categories cat
"""

VENUE_UTILIZATION_SQL = """
WITH r AS (SELECT c.Event_ID, UNNEST(c.rounds).RoundID AS RoundID FROM contests c)
SELECT v.Venue_ID, v.VenueName, COALESCE(v.Capacity, 0) AS Capacity,
       COUNT(b.ScheduleID) AS EventCount,
       (SELECT COUNT(DISTINCT r.Event_ID) FROM bookings b2 JOIN r ON r.RoundID = b2.Event_RoundID
        WHERE b2.VenueID = v.Venue_ID) AS UniqueEvents,
       COALESCE(SUM((b.EndTime - b.StartTime) / 3600.0), 0) AS TotalHoursBooked
FROM venues v LEFT JOIN bookings b ON b.VenueID = v.Venue_ID
GROUP BY v.Venue_ID, v.VenueName, v.Capacity
"""

FINANCIAL_REPORT_SQL = """
WITH lines AS (
  SELECT 'Event Registration' AS Category, CAST(COALESCE(SUM(RegistrationFee), 0) AS DECIMAL(20,2)) AS Amount
  FROM contests
  UNION ALL
  SELECT 'Sponsorship', CAST(COALESCE(SUM(p.PackageCost), 0) AS DECIMAL(20,2))
  FROM contracts k JOIN packages p ON p.PackageID = k.PackageID
  WHERE lower(trim(k.PaymentStatus)) = 'paid'
  UNION ALL
  SELECT 'Accommodation', CAST(COALESCE(SUM(Price), 0) AS DECIMAL(20,2))
  FROM rooms WHERE lower(trim(AvailabilityStatus)) = 'occupied'
)
SELECT Category, Amount,
       CASE WHEN SUM(Amount) OVER () > 0 THEN CAST(Amount AS DOUBLE) / CAST(SUM(Amount) OVER () AS DOUBLE) * 100
            ELSE 0.0 END AS Percentage
FROM lines
"""

OCCUPANCY_SUMMARY_SQL = """
SELECT COUNT(*) AS TotalRooms,
       COUNT(*) FILTER (WHERE lower(trim(AvailabilityStatus)) = 'occupied') AS OccupiedRooms,
       COUNT(*) FILTER (WHERE lower(trim(AvailabilityStatus)) = 'available') AS AvailableRooms,
       CASE WHEN COUNT(*) > 0
            THEN CAST(COUNT(*) FILTER (WHERE lower(trim(AvailabilityStatus)) = 'occupied') AS DOUBLE) / COUNT(*) * 100
            ELSE 0.0 END AS OccupancyRate
FROM rooms
"""

UNIVERSITY_DEMOGRAPHICS_SQL = """
SELECT a.participant.University AS RawUniversity,
       COALESCE(a.participant.University, 'Unknown') AS University,
       COUNT(*) AS ParticipantCount,
       COUNT(DISTINCT e.EventID) AS EventCount,
       COUNT(DISTINCT a.participant.Participant_ID) AS DistinctParticipants
FROM accounts a
LEFT JOIN entries e ON e.ParticipantID = a.participant.Participant_ID
WHERE a.participant IS NOT NULL
GROUP BY 1, 2
"""

EVENT_STATISTICS_SQL = """
WITH r AS (SELECT c.Event_ID, UNNEST(c.rounds).RoundID AS RoundID FROM contests c),
pay AS (SELECT DISTINCT Payment_ID, Amount, RegistrationID FROM payments),
ok AS (SELECT * FROM scores WHERE TechnicalScore BETWEEN 0 AND 100 AND PresentationScore BETWEEN 0 AND 100
       AND InnovationScore BETWEEN 0 AND 100),
eff AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY JudgeID, ParticipantID, RoundID
                                                    ORDER BY EvaluationDate DESC, EvaluationID DESC) = 1)
SELECT c.Event_ID,
  (SELECT COUNT(DISTINCT e.ParticipantID) FROM entries e WHERE e.EventID = c.Event_ID) AS TotalParticipants,
  CAST(COALESCE((SELECT SUM(p.Amount) FROM pay p WHERE p.RegistrationID IN
      (SELECT e.RegistrationID FROM entries e WHERE e.EventID = c.Event_ID)), 0) AS DECIMAL(20,2)) AS TotalRevenue,
  COALESCE((SELECT round(AVG(s.Score), 2) FROM eff s JOIN r ON r.RoundID = s.RoundID
            WHERE r.Event_ID = c.Event_ID), 0.0) AS AverageScore
FROM contests c
"""

SPONSORSHIP_PAYMENT_STATS_SQL = """
WITH pay AS (SELECT DISTINCT p.Payment_ID, p.Amount FROM payments p
             WHERE p.ContractID IN (SELECT ContractID FROM contracts))
SELECT (SELECT COUNT(*) FROM pay) AS TotalPayments,
       (SELECT CAST(SUM(Amount) AS DECIMAL(20,2)) FROM pay) AS TotalAmount,
       (SELECT COUNT(*) FROM contracts WHERE lower(trim(PaymentStatus)) = 'paid') AS PaidContracts,
       (SELECT COUNT(*) FROM contracts WHERE lower(trim(PaymentStatus)) = 'pending') AS PendingContracts
"""

PACKAGE_UPTAKE_SQL = """
SELECT p.PackageID, p.PackageName, p.PackageCost,
       COUNT(k.ContractID) FILTER (WHERE lower(trim(k.ContractStatus)) <> 'expired') AS ActiveContracts,
       COUNT(k.ContractID) AS TotalContracts
FROM packages p LEFT JOIN contracts k ON k.PackageID = p.PackageID
GROUP BY p.PackageID, p.PackageName, p.PackageCost
"""

DAILY_REGISTRATIONS_SQL = """
SELECT CAST(RegistrationTimestamp AS DATE) AS Day, COUNT(*) AS Registrations
FROM entries WHERE RegistrationTimestamp IS NOT NULL GROUP BY 1
"""

DAILY_CHECKINS_SQL = """
WITH s AS (SELECT UNNEST(stays) AS s FROM lodging)
SELECT CAST(s.checkin.ActualCheckinDate AS DATE) AS Day, COUNT(*) AS CheckIns
FROM s WHERE s.checkin IS NOT NULL GROUP BY 1
"""

CAPACITY_WATCH_SQL = """
SELECT c.Event_ID, COUNT(e.RegistrationID) AS Entries, c.MaxParticipants,
       CASE WHEN c.MaxParticipants IS NULL THEN NULL
            ELSE CAST(COUNT(e.RegistrationID) AS DOUBLE) / c.MaxParticipants * 100 END AS FillPercent,
       CASE WHEN c.MaxParticipants IS NULL THEN NULL
            ELSE GREATEST(COUNT(e.RegistrationID) - c.MaxParticipants, 0) END AS OverLimit,
       CASE WHEN c.MaxParticipants IS NULL THEN 'unlimited'
            WHEN COUNT(e.RegistrationID) >= c.MaxParticipants THEN 'full' ELSE 'open' END AS Status
FROM contests c LEFT JOIN entries e ON e.EventID = c.Event_ID
GROUP BY c.Event_ID, c.MaxParticipants
"""

SPONSOR_BALANCES_SQL = """
WITH s AS (SELECT UserID, sponsor.Sponsor_ID AS SponsorID, sponsor.CompanyName AS CompanyName
           FROM accounts WHERE sponsor IS NOT NULL),
due AS (SELECT k.SponsorID, COUNT(*) AS n, SUM(p.PackageCost) AS due
        FROM contracts k LEFT JOIN packages p ON p.PackageID = k.PackageID GROUP BY 1),
paid AS (SELECT k.SponsorID, SUM(x.Amount) AS paid
         FROM (SELECT DISTINCT Payment_ID, Amount, ContractID FROM payments) x
         JOIN (SELECT DISTINCT ContractID, SponsorID FROM contracts) k ON k.ContractID = x.ContractID GROUP BY 1)
SELECT s.UserID, s.SponsorID, s.CompanyName, COALESCE(due.n, 0) AS Contracts,
       CAST(COALESCE(due.due, 0) AS DECIMAL(20,2)) AS AmountDue,
       CAST(COALESCE(paid.paid, 0) AS DECIMAL(20,2)) AS AmountPaid,
       CAST(COALESCE(due.due, 0) - COALESCE(paid.paid, 0) AS DECIMAL(21,2)) AS Balance
FROM s LEFT JOIN due ON due.SponsorID = s.SponsorID LEFT JOIN paid ON paid.SponsorID = s.SponsorID
"""

JUDGE_LOAD_SQL = """
WITH seats AS (SELECT DISTINCT Event_ID, UNNEST(panel).JudgeID AS JudgeID FROM contests),
r AS (SELECT Event_ID, UNNEST(rounds).RoundID AS RoundID FROM contests),
ent AS (SELECT DISTINCT e.EventID AS Event_ID, e.ParticipantID FROM entries e
        WHERE e.ParticipantID IS NOT NULL AND e.EventID IN (SELECT Event_ID FROM contests)),
work AS (SELECT s.JudgeID, s.Event_ID, r.RoundID, ent.ParticipantID
         FROM seats s JOIN r ON r.Event_ID = s.Event_ID JOIN ent ON ent.Event_ID = s.Event_ID
         WHERE s.JudgeID IS NOT NULL),
eff AS (SELECT * FROM scores WHERE TechnicalScore BETWEEN 0 AND 100 AND PresentationScore BETWEEN 0 AND 100
          AND InnovationScore BETWEEN 0 AND 100
        QUALIFY row_number() OVER (PARTITION BY JudgeID, ParticipantID, RoundID
                                   ORDER BY EvaluationDate DESC, EvaluationID DESC) = 1),
due AS (SELECT JudgeID, COUNT(*) AS ScoresDue,
               COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM eff WHERE eff.JudgeID = work.JudgeID
                   AND eff.ParticipantID = work.ParticipantID AND eff.RoundID = work.RoundID)) AS ScoresSubmitted
        FROM work GROUP BY 1),
per AS (SELECT s.JudgeID, COUNT(*) AS Contests,
               SUM((SELECT COUNT(*) FROM r WHERE r.Event_ID = s.Event_ID)) AS Rounds
        FROM seats s WHERE s.JudgeID IS NOT NULL GROUP BY 1)
SELECT a.UserID, a.judge.JudgeID AS JudgeID, COALESCE(per.Contests, 0) AS Contests,
       CAST(COALESCE(per.Rounds, 0) AS BIGINT) AS Rounds, COALESCE(due.ScoresDue, 0) AS ScoresDue,
       COALESCE(due.ScoresSubmitted, 0) AS ScoresSubmitted,
       COALESCE(due.ScoresDue, 0) - COALESCE(due.ScoresSubmitted, 0) AS ScoresPending
FROM accounts a LEFT JOIN per ON per.JudgeID = a.judge.JudgeID LEFT JOIN due ON due.JudgeID = a.judge.JudgeID
WHERE a.judge IS NOT NULL
"""

LODGING_DEMAND_SQL = """
WITH l AS (SELECT DISTINCT e.EventID AS Event_ID, e.RegistrationID FROM entries e)
SELECT c.Event_ID, COUNT(x.AccommodationID) AS LodgingRequests,
       COUNT(x.AccommodationID) FILTER (WHERE lower(trim(x.AccommodationStatus)) = 'requested') AS OpenRequests,
       CAST(COALESCE(SUM(x.NumberOfPeople) FILTER (WHERE lower(trim(x.AccommodationStatus)) IS DISTINCT FROM 'cancelled'), 0)
            AS BIGINT) AS PeopleToHouse,
       CAST(COALESCE(SUM(len(x.stays)) FILTER (WHERE lower(trim(x.AccommodationStatus)) = 'allocated'), 0) AS BIGINT)
            AS RoomsAllocated,
       CAST(COALESCE(SUM(x.NumberOfPeople) FILTER (WHERE lower(trim(x.AccommodationStatus)) = 'requested'), 0) AS BIGINT)
            AS PeopleWaiting
FROM contests c
LEFT JOIN (SELECT l.Event_ID, lg.* FROM l JOIN lodging lg ON lg.RegistrationID = l.RegistrationID) x
  ON x.Event_ID = c.Event_ID
GROUP BY c.Event_ID
"""

PAYMENT_RECONCILIATION_SQL = """
WITH paid AS (SELECT RegistrationID, SUM(Amount) AS paid
              FROM (SELECT DISTINCT Payment_ID, Amount, RegistrationID FROM payments) WHERE RegistrationID IS NOT NULL
              GROUP BY 1),
e AS (SELECT e.*, CASE WHEN TeamID IS NOT NULL THEN 't' || TeamID ELSE 'r' || RegistrationID END AS party FROM entries e),
fees AS (SELECT Event_ID, min(RegistrationFee) AS Fee FROM contests GROUP BY 1),
parties AS (SELECT e.EventID, e.party, min(e.TeamID) AS TeamID, min(e.RegistrationID) AS LeadRegistrationID,
                   COUNT(*) AS Members, SUM(paid.paid) AS received
            FROM e LEFT JOIN paid ON paid.RegistrationID = e.RegistrationID GROUP BY 1, 2)
SELECT p.EventID, p.TeamID, p.LeadRegistrationID, p.Members, f.Fee,
       CAST(COALESCE(f.Fee, 0) * p.Members AS DECIMAL(20,2)) AS Expected,
       CAST(COALESCE(p.received, 0) AS DECIMAL(20,2)) AS Received,
       CAST(COALESCE(p.received, 0) - COALESCE(f.Fee, 0) * p.Members AS DECIMAL(21,2)) AS Difference,
       CASE WHEN COALESCE(f.Fee, 0) * p.Members = 0 AND COALESCE(p.received, 0) = 0 THEN 'free'
            WHEN COALESCE(p.received, 0) = 0 THEN 'unpaid'
            WHEN COALESCE(p.received, 0) < COALESCE(f.Fee, 0) * p.Members THEN 'under'
            WHEN COALESCE(p.received, 0) > COALESCE(f.Fee, 0) * p.Members THEN 'over'
            ELSE 'settled' END AS Status
FROM parties p JOIN fees f ON f.Event_ID = p.EventID
"""

DAILY_RECEIPTS_SQL = """
WITH p AS (SELECT DISTINCT Payment_ID, Amount, PaymentDate, RegistrationID, ContractID FROM payments)
SELECT CAST(PaymentDate AS DATE) AS Day, COUNT(*) AS Payments,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE RegistrationID IS NOT NULL), 0) AS DECIMAL(20,2)) AS RegistrationAmount,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE RegistrationID IS NULL AND ContractID IS NOT NULL), 0) AS DECIMAL(20,2))
         AS SponsorshipAmount,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE RegistrationID IS NULL AND ContractID IS NULL), 0) AS DECIMAL(20,2))
         AS UnlinkedAmount,
       CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(20,2)) AS TotalAmount
FROM p GROUP BY 1
"""

ROOM_REPORT_SQL = """
WITH s AS (SELECT l.AccommodationID, l.NumberOfPeople, l.RegistrationID, UNNEST(l.stays) AS s FROM lodging l),
cur AS (SELECT * FROM s WHERE lower(trim(s.s.checkin.Status)) = 'checked in' AND s.s.RoomID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY s.s.RoomID
                                   ORDER BY s.s.checkin.ActualCheckinDate DESC NULLS LAST, s.s.AllocationID) = 1),
owner AS (SELECT participant.Participant_ID AS pid, min(UserID) AS UserID FROM accounts
          WHERE participant IS NOT NULL GROUP BY 1),
guest AS (SELECT e.RegistrationID, min(a.UserName) AS UserName FROM entries e JOIN owner o ON o.pid = e.ParticipantID
          JOIN accounts a ON a.UserID = o.UserID GROUP BY 1)
SELECT r.RoomID, r.RoomNumber, r.Capacity, r.Price, r.AvailabilityStatus, g.UserName AS CurrentGuest,
       cur.s.CheckInDate AS CheckInDate, cur.s.CheckOutDate AS CheckOutDate, cur.NumberOfPeople AS Occupants
FROM rooms r LEFT JOIN cur ON cur.s.RoomID = r.RoomID LEFT JOIN guest g ON g.RegistrationID = cur.RegistrationID
"""

CONTEST_SCORECARD_SQL = """
WITH r AS (SELECT Event_ID, UNNEST(rounds).RoundID AS RoundID FROM contests),
links AS (SELECT DISTINCT EventID AS Event_ID, RegistrationID FROM entries),
pay AS (SELECT DISTINCT Payment_ID, Amount, RegistrationID FROM payments),
nights AS (SELECT l.RegistrationID, COUNT(*) AS req,
                  SUM(COALESCE(list_sum(list_transform(l.stays, lambda x: CASE WHEN x.CheckOutDate - x.CheckInDate > 0
                      THEN x.CheckOutDate - x.CheckInDate ELSE 0 END)), 0)) AS n
           FROM lodging l GROUP BY 1)
SELECT c.Event_ID,
  (SELECT COUNT(*) FROM entries e WHERE e.EventID = c.Event_ID) AS Entries,
  (SELECT COUNT(DISTINCT e.ParticipantID) FROM entries e WHERE e.EventID = c.Event_ID) AS DistinctParticipants,
  (SELECT COUNT(*) FROM entries e WHERE e.EventID = c.Event_ID AND lower(trim(e.PaymentStatus)) = 'paid') AS PaidEntries,
  CAST(COALESCE((SELECT SUM(p.Amount) FROM pay p WHERE p.RegistrationID IN
       (SELECT RegistrationID FROM links WHERE Event_ID = c.Event_ID)), 0) AS DECIMAL(20,2)) AS PaymentsReceived,
  COALESCE((SELECT SUM(n.req) FROM nights n JOIN links k ON k.RegistrationID = n.RegistrationID
            WHERE k.Event_ID = c.Event_ID), 0) AS LodgingRequests,
  CAST(COALESCE((SELECT SUM(n.n) FROM nights n JOIN links k ON k.RegistrationID = n.RegistrationID
            WHERE k.Event_ID = c.Event_ID), 0) AS BIGINT) AS RoomNights,
  COALESCE((SELECT SUM((b.EndTime - b.StartTime) / 3600.0) FROM bookings b JOIN r ON r.RoundID = b.Event_RoundID
            WHERE r.Event_ID = c.Event_ID), 0) AS BookedHours,
  (SELECT COUNT(DISTINCT s.ParticipantID) FROM scores s JOIN r ON r.RoundID = s.RoundID
   WHERE r.Event_ID = c.Event_ID AND s.TechnicalScore BETWEEN 0 AND 100 AND s.PresentationScore BETWEEN 0 AND 100
     AND s.InnovationScore BETWEEN 0 AND 100) AS ScoredEntrants
FROM contests c
"""

PARTICIPANT_ACTIVITY_SQL = """
WITH eff AS (SELECT * FROM scores WHERE TechnicalScore BETWEEN 0 AND 100 AND PresentationScore BETWEEN 0 AND 100
               AND InnovationScore BETWEEN 0 AND 100
             QUALIFY row_number() OVER (PARTITION BY JudgeID, ParticipantID, RoundID
                                        ORDER BY EvaluationDate DESC, EvaluationID DESC) = 1),
p AS (SELECT UserID, participant.Participant_ID AS pid, participant.University AS University FROM accounts
      WHERE participant IS NOT NULL)
SELECT p.UserID, p.pid AS Participant_ID, p.University,
  (SELECT COUNT(*) FROM entries e WHERE e.ParticipantID = p.pid) AS Entries,
  (SELECT COUNT(DISTINCT e.EventID) FROM entries e WHERE e.ParticipantID = p.pid) AS DistinctContests,
  (SELECT COUNT(*) FROM entries e WHERE e.ParticipantID = p.pid AND lower(trim(e.PaymentStatus)) = 'paid') AS PaidEntries,
  (SELECT COUNT(*) FROM lodging l WHERE l.RegistrationID IN
     (SELECT e.RegistrationID FROM entries e WHERE e.ParticipantID = p.pid)) AS LodgingRequests,
  (SELECT COUNT(*) FROM eff WHERE eff.ParticipantID = p.pid) AS EvaluationCount,
  (SELECT AVG(Score) FROM eff WHERE eff.ParticipantID = p.pid) AS MeanScore
FROM p
"""
