"""Reference SQL of each query whose result SQL can state, by query name.

The statements live beside the operators they describe; this index lets
tests (and any caller) run them with DuckDB or Spark SQL over the same
tables, registered as views under their table names.
"""

from convene.operators import accounts, catalog, changes, judging, lodging, reports, scheduling, search, workflows

REFERENCE_SQL = {
    "event_report": reports.EVENT_REPORT_SQL,
    "category_participation": reports.CATEGORY_PARTICIPATION_SQL,
    "category_event_counts": reports.CATEGORY_EVENT_COUNTS_SQL,
    "venue_utilization": reports.VENUE_UTILIZATION_SQL,
    "financial_report": reports.FINANCIAL_REPORT_SQL,
    "occupancy_summary": reports.OCCUPANCY_SUMMARY_SQL,
    "university_demographics": reports.UNIVERSITY_DEMOGRAPHICS_SQL,
    "event_statistics": reports.EVENT_STATISTICS_SQL,
    "sponsorship_payment_stats": reports.SPONSORSHIP_PAYMENT_STATS_SQL,
    "package_uptake": reports.PACKAGE_UPTAKE_SQL,
    "daily_registrations": reports.DAILY_REGISTRATIONS_SQL,
    "daily_checkins": reports.DAILY_CHECKINS_SQL,
    "capacity_watch": reports.CAPACITY_WATCH_SQL,
    "sponsor_balances": reports.SPONSOR_BALANCES_SQL,
    "judge_load": reports.JUDGE_LOAD_SQL,
    "lodging_demand": reports.LODGING_DEMAND_SQL,
    "payment_reconciliation": reports.PAYMENT_RECONCILIATION_SQL,
    "daily_receipts": reports.DAILY_RECEIPTS_SQL,
    "room_report": reports.ROOM_REPORT_SQL,
    "contest_scorecard": reports.CONTEST_SCORECARD_SQL,
    "participant_activity": reports.PARTICIPANT_ACTIVITY_SQL,
    "event_participants": catalog.EVENT_PARTICIPANTS_SQL,
    "registrations_overview": catalog.REGISTRATIONS_OVERVIEW_SQL,
    "pending_arrivals": catalog.PENDING_ARRIVALS_SQL,
    "checkin_ledger": catalog.CHECKIN_LEDGER_SQL,
    "sponsor_directory": catalog.SPONSOR_DIRECTORY_SQL,
    "contract_ledger": catalog.CONTRACT_LEDGER_SQL,
    "judge_panel": catalog.JUDGE_PANEL_SQL,
    "round_catalog": catalog.ROUND_CATALOG_SQL,
    "venue_agenda": catalog.VENUE_AGENDA_SQL,
    "user_profiles": catalog.USER_PROFILES_SQL,
    "participant_directory": catalog.PARTICIPANT_DIRECTORY_SQL,
    "judge_directory": catalog.JUDGE_DIRECTORY_SQL,
    "event_reminders": catalog.EVENT_REMINDERS_SQL,
    "sponsor_details": catalog.SPONSOR_DETAILS_SQL,
    "accommodation_overview": catalog.ACCOMMODATION_OVERVIEW_SQL,
    "guest_stays": catalog.GUEST_STAYS_SQL,
    "sponsorship_summary": catalog.SPONSORSHIP_SUMMARY_SQL,
    "sponsor_payments": catalog.SPONSOR_PAYMENTS_SQL,
    "unassigned_judges": catalog.UNASSIGNED_JUDGES_SQL,
    "event_catalog": catalog.EVENT_CATALOG_SQL,
    "record_owners": catalog.RECORD_OWNERS_SQL,
    "search_payments": search.SEARCH_PAYMENTS_SQL,
    "merge_duplicate_venues": scheduling.MERGE_DUPLICATE_VENUES_SQL,
    "undersized_bookings": scheduling.UNDERSIZED_BOOKINGS_SQL,
    "request_queue": catalog.REQUEST_QUEUE_SQL,
    "search_users": search.SEARCH_USERS_SQL,
    "search_events": search.SEARCH_EVENTS_SQL,
    "schedule_conflicts": scheduling.SCHEDULE_CONFLICTS_SQL,
    "clashing_bookings": scheduling.CLASHING_BOOKINGS_SQL,
    "free_slots": scheduling.FREE_SLOTS_SQL,
    "venue_day_load": scheduling.VENUE_DAY_LOAD_SQL,
    "refresh_venue_status": scheduling.REFRESH_VENUE_STATUS_SQL,
    "cancel_bookings": scheduling.CANCEL_BOOKINGS_SQL,
    "venue_bookings": scheduling.VENUE_BOOKINGS_SQL,
    "round_scores": judging.ROUND_SCORES_SQL,
    "leaderboard": judging.LEADERBOARD_SQL,
    "winners": judging.WINNERS_SQL,
    "enrol_rounds": judging.ENROL_ROUNDS_SQL,
    "record_evaluations": judging.RECORD_EVALUATIONS_SQL,
    "judge_worklist": judging.JUDGE_WORKLIST_SQL,
    "payment_propagation": changes.PAYMENT_PROPAGATION_SQL,
    "payment_ledger_merge": changes.PAYMENT_LEDGER_MERGE_SQL,
    "sync_sponsor_phones": changes.SYNC_SPONSOR_PHONES_SQL,
    "dedupe_lodging_requests": changes.DEDUPE_LODGING_REQUESTS_SQL,
    "admit_registrations": workflows.ADMIT_REGISTRATIONS_SQL,
    "lodging_nights": lodging.LODGING_NIGHTS_SQL,
    "judge_leniency": judging.JUDGE_LENIENCY_SQL,
    "timetable_clashes": scheduling.TIMETABLE_CLASHES_SQL,
    "merge_duplicate_accounts": accounts.MERGE_DUPLICATE_ACCOUNTS_SQL,
    "check_in": lodging.CHECK_IN_SQL,
    "check_out": lodging.CHECK_OUT_SQL,
}
