"""Jobs over time: sessions, profile history and as-of views, daily incremental
profile builds, identity stitching and churn risk scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.operators import history as H
from eventloom.operators import identity as ID
from eventloom.operators import normalize as N
from eventloom.operators import profiles as P
from eventloom.operators import sessions as SS
from eventloom.session import checkpoint_dir, new_work_dir, prepare_session
from eventloom.sinks import tables as T
from eventloom.sources.tables import read_table

# Default moment for as-of views: the date the stored profile table was taken.
DEFAULT_AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, name)


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = _read(spark, base_dir, "subscription_rows")
    records = _read(spark, base_dir, "analytics_records")
    return N.normalize_subscription(rows), N.valid_analytics(records)


def sessionize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = N.valid_analytics(_read(spark, base_dir, "analytics_records"))
    events = valid.select(R.json_string_field(F.col("parsed"), "$.user_id").alias("user_id"),
                          F.timestamp_micros("micros").alias("event_ts"))
    return SS.sessionize(events)


def profile_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    billing, valid = _inputs(spark, base_dir)
    return H.profile_state_history(P.all_creations(billing, valid), P.all_writes(billing, valid))


def stored_profile_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile versions from the lasting event table, whose events are ordered by time and id."""
    checkpoint_dir(spark)
    events = _read(spark, base_dir, "stored_events")
    creations = events.where(F.col("event_name").isin(*schemas.CREATION_EVENTS) & F.col("user_id").isNotNull())
    order = ["event_ts", "event_id"]
    return H.profile_state_history(creations, P.write_events(events, order), order)


def profile_state_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles per subscription state at the end of each day on which the state changed."""
    return H.state_daily(profile_state_history(spark, base_dir))


def profile_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """build_profiles over the valid events at or before ``as_of``."""
    billing, valid = _inputs(spark, base_dir)
    moment = F.lit(as_of).cast("timestamp")
    billing = H.as_of(billing, moment)
    valid = valid.where(F.timestamp_micros("micros") <= moment)
    return P.build_profiles(billing, valid)


def stage_daily_events(spark: SparkSession, base_dir: str, root: str) -> str:
    """Write the profile-relevant rows (creations and writes) partitioned by event date,
    the layout daily increments arrive in."""
    billing, valid = _inputs(spark, base_dir)
    rows = P.profile_inputs(P.all_creations(billing, valid), P.all_writes(billing, valid))
    path = f"{root}/daily_events"
    rows.withColumn("event_date", F.to_date("event_ts")).write.mode("overwrite").partitionBy("event_date").parquet(path)
    return path


def build_increment(spark: SparkSession, daily_path: str, state_root: str, day: dt.date) -> int:
    """Fold one day of events into the stored per-user state; writes a new state version.

    Re-running a day folds the same rows again, which the min/max state absorbs.
    """
    batch = spark.read.parquet(daily_path).where(F.col("event_date") == F.lit(day)).drop("event_date")
    delta = batch.groupBy("user_id").agg(*P.profile_state_aggregates())
    current = T.latest_version(spark, state_root)
    merged = delta if current is None else H.merge_states(
        spark.read.parquet(f"{state_root}/version={current}"), delta)
    return T.write_new_version(merged, state_root)


def incremental_profile_build(spark: SparkSession, base_dir: str, work_root: str | None = None) -> DataFrame:
    """Build profiles one event date at a time (latest dates first, to show order does
    not matter), carrying the per-user state between runs."""
    root = work_root or new_work_dir(spark, "incremental_profiles")
    daily = stage_daily_events(spark, base_dir, root)
    days = [r[0] for r in spark.read.parquet(daily).select("event_date").distinct().orderBy(F.desc("event_date")).collect()]
    state_root = f"{root}/state"
    for day in days:
        build_increment(spark, daily, state_root, day)
    final = T.read_latest(spark, state_root)
    return P.finish_profiles(final).select(*schemas.PROFILE_COLUMNS)


def identity_stitching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of user, billing profile and analytics pseudo ids linked by any chain."""
    checkpoint_dir(spark)
    rows = _read(spark, base_dir, "subscription_rows")
    records = N.check_analytics_records(_read(spark, base_dir, "analytics_records"))
    objects = records.where(~F.col("error").eqNullSafe("bad_json"))
    # Each pair of ids is kept once and stored, so that no later step parses a record again.
    pairs = (rows.select(F.col("user_id").alias("u"), F.col("profile_id").alias("other"), F.lit(ID.PROFILE).alias("kind"))
             .unionByName(objects.select(R.json_string_field(F.col("parsed"), "$.user_id").alias("u"),
                                         R.json_string_field(F.col("parsed"), "$.user_pseudo_id").alias("other"),
                                         F.lit(ID.PSEUDO).alias("kind")))
             .distinct().checkpoint())
    user = ID.node(ID.USER, F.col("u"))
    other = F.when(F.col("kind") == ID.PROFILE, ID.node(ID.PROFILE, F.col("other"))).otherwise(ID.node(ID.PSEUDO, F.col("other")))
    nodes = (pairs.where(F.col("u").isNotNull()).select(user.alias("n"))
             .unionByName(pairs.where(F.col("other").isNotNull()).select(other.alias("n"))))
    edges = pairs.where(F.col("u").isNotNull() & F.col("other").isNotNull()).select(user.alias("a"), other.alias("b"))
    return ID.connected_components(nodes, edges)


def churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk in [0, 1) that a subscribed profile cancels or expires, from three signals:
    days since the user's last analytics activity (relative to the latest event of
    the export), billing issues and refunds. risk = 1 - exp(-(d/7 + 0.5 b + 0.75 r)).
    """
    billing, valid = _inputs(spark, base_dir)
    profiles = P.build_profiles(billing, valid)
    subscribed = profiles.where(F.col("state").isNotNull() & ~F.col("state").isin("Cancelled", "Expired"))
    activity = (valid.select(R.json_string_field(F.col("parsed"), "$.user_id").alias("user_id"),
                             F.timestamp_micros("micros").alias("event_ts"))
                .where(F.col("user_id").isNotNull()))
    # One scalar: the latest activity of the whole export.
    horizon = F.lit(activity.agg(F.max("event_ts")).first()[0]).cast("timestamp")
    last_seen = activity.groupBy("user_id").agg(F.max("event_ts").alias("last_seen"))
    issues = (billing.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count_if(F.col("event_name") == "billing_issue_detected").alias("billing_issues"),
                   F.count_if(F.col("event_name") == "subscription_refunded").alias("refunds")))
    never_seen = horizon - F.expr("INTERVAL 30 DAYS")
    scored = (subscribed.join(last_seen, "user_id", "left").join(issues, "user_id", "left")
              .select("user_id", "state",
                      F.datediff(horizon, F.coalesce(F.col("last_seen"), never_seen)).alias("days_inactive"),
                      F.coalesce("billing_issues", F.lit(0)).alias("billing_issues"),
                      F.coalesce("refunds", F.lit(0)).alias("refunds")))
    hazard = F.col("days_inactive") / F.lit(7.0) + F.lit(0.5) * F.col("billing_issues") + F.lit(0.75) * F.col("refunds")
    return scored.withColumn("risk_score", F.lit(1.0) - F.exp(-hazard))
