"""Jobs over the stored export tables: parsing, normalization, quarantine and profiles.

Every job takes a session and the folder that holds the input tables, reads the
whole tables and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.functions import text as X
from eventloom.operators import normalize as N
from eventloom.operators import profiles as P
from eventloom.session import prepare_session
from eventloom.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, base_dir, n) for n in names]


# Text parsing ---------------------------------------------------------------

def parse_subscription_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch seconds of every distinct billing time text (null when unreadable)."""
    (rows,) = _tables(spark, base_dir, "subscription_rows")
    texts = rows.select("event_datetime").where(F.col("event_datetime").isNotNull()).distinct()
    return texts.select("event_datetime",
                        X.billing_time_to_epoch_seconds(F.col("event_datetime")).alias("epoch_seconds"))


def parse_money_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact decimal of every distinct billing amount text (null when not a number)."""
    (rows,) = _tables(spark, base_dir, "subscription_rows")
    texts = (rows.select(F.explode(F.array("proceeds_usd", "profile_total_revenue_usd")).alias("amount_text"))
             .where(F.col("amount_text").isNotNull()).distinct())
    return texts.select("amount_text", X.parse_amount(F.col("amount_text")).alias("amount"))


def _distinct_positions(records: DataFrame) -> DataFrame:
    """One row per (source_file, member, record_index); repeated rows are identical copies."""
    return records.dropDuplicates(["source_file", "member", "record_index"])


def parse_analytics_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of every analytics record position; null when missing or malformed."""
    (records,) = _tables(spark, base_dir, "analytics_records")
    checked = N.check_analytics_records(_distinct_positions(records))
    return checked.select("source_file", "member", "record_index",
                          F.col("micros").alias("event_micros"),
                          F.timestamp_micros(F.col("micros")).alias("event_ts"))


def flatten_event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path-to-leaf pairs of every parsed analytics record; leaf values as JSON text."""
    (records,) = _tables(spark, base_dir, "analytics_records")
    parsed = (_distinct_positions(records)
              .withColumn("parsed", R.parse_record(F.col("record")))
              .where(F.col("parsed").isNotNull()))
    leaves = F.from_json(R.flattened_record(F.col("record")), "map<string,variant>")
    pairs = parsed.select("source_file", "member", "record_index", F.explode(leaves).alias("path", "leaf"))
    return pairs.select("source_file", "member", "record_index", "path", F.to_json("leaf").alias("value"))


# Normalization and quarantine ------------------------------------------------------

def normalize_subscription_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    (rows,) = _tables(spark, base_dir, "subscription_rows")
    return N.normalize_subscription(rows)


def normalize_analytics_records(spark: SparkSession, base_dir: str) -> DataFrame:
    (records,) = _tables(spark, base_dir, "analytics_records")
    return N.normalize_analytics(records)


def quarantine_subscription_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    (rows,) = _tables(spark, base_dir, "subscription_rows")
    return N.quarantine_subscription(rows)


def quarantine_analytics_records(spark: SparkSession, base_dir: str, mode: str = N.SKIP_RECORD) -> DataFrame:
    (records,) = _tables(spark, base_dir, "analytics_records")
    return N.quarantine_analytics(records, mode)


def unify_event_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, records = _tables(spark, base_dir, "subscription_rows", "analytics_records")
    return N.unified_events(rows, records)


def format_error_records(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Error rows of both feeds as JSON lines stamped with ``now`` (default: the query time)."""
    rows, records = _tables(spark, base_dir, "subscription_rows", "analytics_records")
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return N.format_error_lines(N.error_rows(rows, records), stamp)


# Profiles -------------------------------------------------------------------

def _events_without_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, records = _tables(spark, base_dir, "subscription_rows", "analytics_records")
    return N.unified_events(rows, records, flatten=False)


def dispatch_profile_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.dispatch(_events_without_parameters(spark, base_dir))


def unhandled_profile_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.unhandled(_events_without_parameters(spark, base_dir))


def extract_profile_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Static profile columns of every valid creation event (one row per position)."""
    (records,) = _tables(spark, base_dir, "analytics_records")
    creations = P.creation_events(N.valid_analytics(_distinct_positions(records)))
    return creations.select("source_file", "member", "record_index", "user_id", *P.STATIC_COLUMNS)


def profiles_from_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, records = _tables(spark, base_dir, "subscription_rows", "analytics_records")
    return P.build_profiles(N.normalize_subscription(rows), N.valid_analytics(records))


def build_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table from the whole billing and analytics history."""
    return profiles_from_exports(spark, base_dir)


def subscription_state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and exact revenue per subscription state."""
    return P.state_summary(profiles_from_exports(spark, base_dir))


def profiles_by_country_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles, active subscribers and revenue per (country, platform)."""
    profiles = profiles_from_exports(spark, base_dir)
    subscribed = F.col("state").isNotNull() & ~F.col("state").isin("Cancelled", "Expired")
    return profiles.groupBy("country", "os").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(subscribed).alias("subscribers"),
        F.sum("profile_total_revenue_usd").cast(schemas.MONEY).alias("total_revenue"),
    )
