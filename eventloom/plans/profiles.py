"""Jobs that keep the stored profile table and enrich events with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import messages as MS
from eventloom.operators import normalize as N
from eventloom.operators import profiles as P
from eventloom.operators import snapshot as S
from eventloom.session import new_work_dir, prepare_session
from eventloom.sinks import buckets as B
from eventloom.sinks import tables as T
from eventloom.sources.tables import read_table


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, name)


def _stored_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing events matched to stored profiles by their own user_id (no profile_id fallback)."""
    return N.normalize_subscription(_read(spark, base_dir, "subscription_rows"), fall_back_to_profile_id=False)


def _snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "profile_snapshot")


def apply_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.apply_purchases(_stored_billing(spark, base_dir), _snapshot(spark, base_dir))


def apply_expirations(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.apply_expirations(_stored_billing(spark, base_dir), _snapshot(spark, base_dir))


def apply_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.apply_cancellations(_stored_billing(spark, base_dir), _snapshot(spark, base_dir))


def apply_renewals(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.apply_renewals(_stored_billing(spark, base_dir), _snapshot(spark, base_dir))


def apply_cancellation_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.apply_cancellation_reasons(_stored_billing(spark, base_dir), _snapshot(spark, base_dir))


def insert_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    records = _read(spark, base_dir, "analytics_records")
    return S.insert_profiles(P.creation_events(N.valid_analytics(records)), _snapshot(spark, base_dir))


def merged_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored profiles upserted with every later event (not yet written)."""
    rows = _read(spark, base_dir, "subscription_rows")
    records = _read(spark, base_dir, "analytics_records")
    billing = N.normalize_subscription(rows)
    valid = N.valid_analytics(records)
    state = P.profile_state(P.all_creations(billing, valid), P.all_writes(billing, valid))
    return S.merge_snapshot(state, _snapshot(spark, base_dir), F.current_timestamp())


def merge_profile_snapshot(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the stored profiles with later events and write the result as a new table version.

    The version read is never overwritten; the returned DataFrame reads the version written.
    """
    root = table_root or new_work_dir(spark, "profiles")
    T.ensure_table(spark, root, schemas.PROFILE_SNAPSHOT)
    merged = merged_profiles(spark, base_dir).select(*[f.name for f in schemas.PROFILE_SNAPSHOT.fields])
    version = T.write_new_version(merged, root)
    return spark.read.parquet(f"{root}/version={version}")


def profile_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a copy of the stored profiles must insert or update to include all later events."""
    return S.change_feed(merged_profiles(spark, base_dir), _snapshot(spark, base_dir))


def _valid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _read(spark, base_dir, "subscription_rows")
    records = _read(spark, base_dir, "analytics_records")
    return N.unified_events(rows, records, flatten=False)


def enriched_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events stamped with their user's stored profile columns (not yet written)."""
    # Writers sample the rows to find their ranges. Dealt out here, events are not parsed again for that.
    events = _valid_events(spark, base_dir).repartition("source_file", "member", "record_index")
    return S.enrich(events, _snapshot(spark, base_dir))


def enrich_events(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Enrich every valid event and write the table clustered by user_id; returns the written rows."""
    root = output_root or new_work_dir(spark, "enriched_events")
    version = T.write_new_version(T.clustered_by_user(enriched_events(spark, base_dir)), root)
    return spark.read.parquet(f"{root}/version={version}")


def refresh_table(spark: SparkSession, root: str, profiles: DataFrame, since: dt.datetime) -> list[int]:
    """Re-stamp the stored enriched events of users whose profile changed after ``since``.

    Only buckets that hold an event with an outdated stamp are rewritten; returns their numbers.
    """
    changed = profiles.where(F.col("updated_at") > F.lit(since))
    bucket = B.user_bucket(B.bucket_count(spark, root) or B.BUCKETS).alias("bucket")

    def buckets(rows: DataFrame) -> list[int]:
        return sorted(r.bucket for r in rows.select(bucket).distinct().collect())

    outdated = buckets(S.with_stale_stamps(B.read_buckets(spark, root, schemas.ENRICHED_EVENTS, buckets(changed)), changed))
    if outdated:
        B.write_buckets(S.restamp(B.read_buckets(spark, root, schemas.ENRICHED_EVENTS, outdated), changed), root, outdated)
    return outdated


def refresh_enriched_events(spark: SparkSession, base_dir: str, table_root: str | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Bring the stored enriched events up to date with the profiles that later events changed.

    The table is created from the stored profiles where there is none yet. Then the profiles are
    upserted, and only events of users whose profile changed after ``since`` (by default, after the
    stored profiles' last update) are stamped again. Returns the table.
    """
    root = table_root or new_work_dir(spark, "enriched_events")
    if B.bucket_count(spark, root) is None:
        B.write_buckets(enriched_events(spark, base_dir), root)
    since = since or _snapshot(spark, base_dir).agg(F.max("updated_at")).first()[0] or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    refresh_table(spark, root, merge_profile_snapshot(spark, base_dir), since)
    return B.read_buckets(spark, root, schemas.ENRICHED_EVENTS)


def partition_event_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Rewrite the lasting event table by day and user, and read it back."""
    path = table_path or new_work_dir(spark, "events_by_day")
    events = _read(spark, base_dir, "stored_events")
    T.write_days(events, path)
    return spark.read.parquet(path).select("event_date", *events.columns)


# Messages -------------------------------------------------------------------

def decode_trigger_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.decode_distinct(_read(spark, base_dir, "trigger_messages"))


def profiles_in_arrival_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.profiles_in_arrival_order(_read(spark, base_dir, "trigger_messages"))


def profiles_from_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.profiles_from_messages(_read(spark, base_dir, "trigger_messages"))


def approx_delivery_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.delivery_delay_quantiles(_read(spark, base_dir, "trigger_messages"))
