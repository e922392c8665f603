"""Every job with an independent SQL statement must return exactly that statement's rows,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

import compare
from eventloom.plans import events, history, profiles, reference_sql as sql, reports, users
from eventloom.streaming import jobs as streams

CASES = {
    "subscription_state_summary": (events.subscription_state_summary, sql.SUBSCRIPTION_STATE_SUMMARY),
    "profiles_by_country_platform": (events.profiles_by_country_platform, sql.PROFILES_BY_COUNTRY_PLATFORM),
    "build_profiles": (events.build_profiles, sql.BUILD_PROFILES),
    "parse_subscription_times": (events.parse_subscription_times, sql.PARSE_SUBSCRIPTION_TIMES),
    "parse_analytics_times": (events.parse_analytics_times, sql.PARSE_ANALYTICS_TIMES),
    "parse_money_amounts": (events.parse_money_amounts, sql.PARSE_MONEY_AMOUNTS),
    "normalize_subscription_rows": (events.normalize_subscription_rows, sql.NORMALIZE_SUBSCRIPTION_ROWS),
    "quarantine_subscription_rows": (events.quarantine_subscription_rows, sql.QUARANTINE_SUBSCRIPTION_ROWS),
    "quarantine_analytics_records": (events.quarantine_analytics_records, sql.QUARANTINE_ANALYTICS_RECORDS),
    "dispatch_profile_events": (events.dispatch_profile_events, sql.DISPATCH_PROFILE_EVENTS),
    "unhandled_profile_events": (events.unhandled_profile_events, sql.UNHANDLED_PROFILE_EVENTS),
    "daily_active_users": (reports.daily_active_users, sql.DAILY_ACTIVE_USERS),
    "daily_event_counts": (reports.daily_event_counts, sql.DAILY_EVENT_COUNTS),
    "revenue_by_product_daily": (reports.revenue_by_product_daily, sql.REVENUE_BY_PRODUCT_DAILY),
    "cancellation_reason_counts": (reports.cancellation_reason_counts, sql.CANCELLATION_REASON_COUNTS),
    "install_cohort_retention": (reports.install_cohort_retention, sql.INSTALL_COHORT_RETENTION),
    "time_to_first_purchase": (reports.time_to_first_purchase, sql.TIME_TO_FIRST_PURCHASE),
    "trial_conversion": (reports.trial_conversion, sql.TRIAL_CONVERSION),
    "top_users_by_events": (reports.top_users_by_events, sql.TOP_USERS_BY_EVENTS),
    "app_version_adoption": (reports.app_version_adoption, sql.APP_VERSION_ADOPTION),
    "orphan_events_by_source": (reports.orphan_events_by_source, sql.ORPHAN_EVENTS_BY_SOURCE),
    "profile_revenue_reconciliation": (reports.profile_revenue_reconciliation, sql.PROFILE_REVENUE_RECONCILIATION),
    "file_ingest_audit": (reports.file_ingest_audit, sql.FILE_INGEST_AUDIT),
    "error_summary_by_code": (reports.error_summary_by_code, sql.ERROR_SUMMARY_BY_CODE),
    "late_arrival_report": (reports.late_arrival_report, sql.LATE_ARRIVAL_REPORT),
    "apply_purchases": (profiles.apply_purchases, sql.APPLY_PURCHASES),
    "apply_expirations": (profiles.apply_expirations, sql.APPLY_EXPIRATIONS),
    "apply_cancellations": (profiles.apply_cancellations, sql.APPLY_CANCELLATIONS),
    "apply_renewals": (profiles.apply_renewals, sql.APPLY_RENEWALS),
    "apply_cancellation_reasons": (profiles.apply_cancellation_reasons, sql.APPLY_CANCELLATION_REASONS),
    "insert_profiles": (profiles.insert_profiles, sql.INSERT_PROFILES),
    "sessionize_events": (history.sessionize_events, sql.SESSIONIZE_EVENTS),
    "profile_state_history": (history.profile_state_history, sql.PROFILE_STATE_HISTORY),
    "stored_profile_state_history": (history.stored_profile_state_history, sql.STORED_PROFILE_STATE_HISTORY),
    "profile_state_daily": (history.profile_state_daily, sql.PROFILE_STATE_DAILY),
    "partition_event_table": (profiles.partition_event_table, sql.PARTITION_EVENT_TABLE),
    "cohort_lifetime_value": (reports.cohort_lifetime_value, sql.COHORT_LIFETIME_VALUE),
    "screen_before_purchase": (reports.screen_before_purchase, sql.SCREEN_BEFORE_PURCHASE),
    "subscription_renewal_curve": (reports.subscription_renewal_curve, sql.SUBSCRIPTION_RENEWAL_CURVE),
    "resolve_event_users": (users.resolve_event_users, sql.RESOLVE_EVENT_USERS),
    "stream_sessions": (streams.stream_sessions, sql.STREAM_SESSIONS),
    "stream_event_counts_hourly": (streams.stream_event_counts_hourly, sql.STREAM_EVENT_COUNTS_HOURLY),
    "stream_dedupe_messages": (streams.stream_dedupe_messages, sql.STREAM_DEDUPE_MESSAGES),
}

# The incremental build runs one job per event date; it is compared on the small scale only.
SLOW = {"incremental_profile_build": (history.incremental_profile_build, sql.INCREMENTAL_PROFILE_BUILD)}

JSON_COLUMNS = ("row", "line", "record", "value", "event_parameters")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, statement = CASES[name]
    missing, extra = compare.diff(job(spark, base), compare.duck(base), statement, json_columns=JSON_COLUMNS)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_jobs_match_reference_sql(spark, small_dir, name):
    job, statement = SLOW[name]
    missing, extra = compare.diff(job(spark, small_dir), compare.duck(small_dir), statement)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
