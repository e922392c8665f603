"""Report jobs over the stored exports (see ``operators.reports`` for the rules)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.operators import normalize as N
from eventloom.operators import profiles as P
from eventloom.operators import renewals as RN
from eventloom.operators import reports as RP
from eventloom.operators import screens as SC
from eventloom.session import checkpoint_dir, prepare_session
from eventloom.sources.tables import read_table


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "subscription_rows")


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "analytics_records")


def billing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalize_subscription(_rows(spark, base_dir))


def analytics_events(spark: SparkSession, base_dir: str, flatten: bool = False) -> DataFrame:
    return N.valid_analytics(_records(spark, base_dir)).select(*N.analytics_event_columns(flatten))


def all_events(spark: SparkSession, base_dir: str, flatten: bool = False) -> DataFrame:
    return N.unify(billing_events(spark, base_dir), analytics_events(spark, base_dir, flatten))


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profiles_with_creation_time(billing_events(spark, base_dir), N.valid_analytics(_records(spark, base_dir)))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.daily_active_users(analytics_events(spark, base_dir))


def daily_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.daily_event_counts(all_events(spark, base_dir))


def revenue_by_product_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.revenue_by_product_daily(billing_events(spark, base_dir))


def cancellation_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.cancellation_reason_counts(billing_events(spark, base_dir))


def install_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.install_cohort_retention(profiles(spark, base_dir), analytics_events(spark, base_dir))


def time_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.time_to_first_purchase(profiles(spark, base_dir), billing_events(spark, base_dir))


def trial_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.trial_conversion(billing_events(spark, base_dir))


def top_users_by_events(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return RP.top_users_by_events(analytics_events(spark, base_dir), k)


def app_version_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.app_version_adoption(N.valid_analytics(_records(spark, base_dir)))


def orphan_events_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.orphan_events_by_source(all_events(spark, base_dir), profiles(spark, base_dir))


def profile_revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.profile_revenue_reconciliation(profiles(spark, base_dir), billing_events(spark, base_dir))


def file_ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    sub = N.check_subscription_rows(_rows(spark, base_dir)).select(
        F.lit(N.SUBSCRIPTION).alias("source"), "source_file", "error", F.col("_ts").alias("event_ts"))
    ana = N.check_analytics_records(_records(spark, base_dir)).select(
        F.lit(N.ANALYTICS).alias("source"), "source_file", "error",
        F.timestamp_micros("micros").alias("event_ts"))
    return RP.file_ingest_audit(sub.unionByName(ana)).select(
        "source_file", "source", "records", "valid", "rejected", "min_event_ts", "max_event_ts")


def error_summary_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.error_summary_by_code(N.error_rows(_rows(spark, base_dir), _records(spark, base_dir)))


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.dedupe_events(all_events(spark, base_dir, flatten=True))


def cohort_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    billing = billing_events(spark, base_dir)
    purchases = RP.dedupe_events(billing.where(F.col("event_name").isin(*RP.PAID_EVENTS)))
    last_day = F.lit(billing.agg(F.max(F.to_date("event_ts"))).first()[0]).cast("date")
    return RP.cohort_lifetime_value(profiles(spark, base_dir), purchases, last_day)


def screen_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and proceeds per product and the app screen that the buyer saw last."""
    checkpoint_dir(spark)
    billing = billing_events(spark, base_dir)
    purchases = RP.dedupe_events(billing.where(F.col("event_name").isin(*schemas.PURCHASE_EVENTS) & F.col("user_id").isNotNull()))
    user = R.json_string_field(F.col("parsed"), "$.user_id").alias("user_id")
    views = RP.screen_views(N.valid_analytics(_records(spark, base_dir)), user, F.timestamp_micros("micros").alias("event_ts"))
    return SC.screen_before_purchase(purchases, views.where("user_id is not null"))


def subscription_renewal_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many subscriptions of each product see their first, second and later renewals."""
    prepare_session(spark)
    checkpoint_dir(spark)
    return RN.renewal_curve(read_table(spark, base_dir, "stored_events"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.late_arrival_report(all_events(spark, base_dir))


def event_param_key_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.event_param_key_inventory(N.valid_analytics(_records(spark, base_dir)))


def approx_distinct_users_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.approx_distinct_users_daily(analytics_events(spark, base_dir))


def approx_top_screens(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.top_screens(N.valid_analytics(_records(spark, base_dir)))
