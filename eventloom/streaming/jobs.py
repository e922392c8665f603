"""Structured Streaming jobs.

Sources are file streams over folders where tables land; each job keeps its progress
in a checkpoint below its output root and can be stopped and restarted at any point.

Sinks follow two patterns:

* append-only outputs (events, messages, error rows) are written per micro-batch
  into a folder named by the batch id, replacing only that folder, so a replayed
  batch writes nothing twice; Spark's file sink does the same for plain appends;
* keyed results (counts, sketches) come from stateful aggregations in update mode;
  each micro-batch writes its changed keys under its batch id and readers take the
  latest row per key. Profiles are read from the state store itself.

No job sets a watermark: late data must still count, so state is kept per key for
as long as the query runs (use the RocksDB state store provider at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.operators import ingest as I
from eventloom.operators import messages as MS
from eventloom.operators import normalize as N
from eventloom.operators import sessions as SS
from eventloom.plans.ingest import ingest_notified
from eventloom.session import new_work_dir, prepare_session
from eventloom.sinks import tables as T
from eventloom.sources.tables import read_stream_table, read_table


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_batches(root: str):
    """foreachBatch function writing each micro-batch's changed keys under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        T.write_batch(batch, root, batch_id)
    return write


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The last written row of every key across the upserted micro-batches."""
    try:
        rows = spark.read.parquet(root)
    except AnalysisException:
        raise FileNotFoundError(f"no micro-batches written under {root}") from None
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(F.col("batch").cast("bigint").alias("b"),
                                                    *[F.col(v) for v in values])).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{v}").alias(v) for v in values])


def aggregation_state(spark: SparkSession, checkpoint: str, aggregates: list[str]) -> DataFrame:
    """What a stream's only aggregation has come to, read from its state store: keys, then aggregates.

    The store holds one row per key however many messages there were, and Spark drops its old
    versions, so that no history of updates is written or read.
    """
    state = spark.read.format("statestore").load(checkpoint)
    # Aggregates are stored under their function's name, which repeats; so they are named by position.
    fields = state.schema["value"].dataType.fields
    named = StructType([StructField(name, field.dataType) for name, field in zip(aggregates, fields, strict=True)])
    return state.select("key.*", F.col("value").cast(named).alias("value")).select("*", "value.*").drop("value")


PROFILE_STATE = ["creation", "state_w", "revenue_w", "reason_w"]


def _valid_stream_events(records: DataFrame) -> DataFrame:
    valid = N.check_analytics_records(records).where(F.col("error").isNull())
    return valid.select(R.json_string_field(F.col("parsed"), "$.user_id").alias("user_id"),
                        R.json_string_field(F.col("parsed"), "$.event_name").alias("event_name"),
                        F.timestamp_micros("micros").alias("event_ts"))


# Jobs ---------------------------------------------------------------------------

def stream_ingest_files(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest uploads as their notices stream in; notice ids already handled are skipped."""
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "stream_ingest")
    objects = read_table(spark, base_dir, "landed_objects")
    notices = read_stream_table(spark, base_dir, "object_notices").dropDuplicates(["notice_id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_notified(df, objects, root, batch_id)

    run_until_caught_up(notices.writeStream.foreachBatch(batch), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/unified_events").select(*I.EVENT_COLUMNS)


def stream_profile_updates(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep per-user profile state current from the message stream; undecodable
    messages go to a quarantine table."""
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "stream_profiles")
    messages = read_stream_table(spark, base_dir, "trigger_messages")
    bad = MS.decode(messages).where(F.col("error").isNotNull()).select("message_id", "publish_time", "error")
    run_until_caught_up(bad.writeStream.format("parquet").option("path", f"{root}/quarantine"),
                        f"{root}/_checkpoint_quarantine")
    # A message that is delivered again leaves minima and maxima as they are, so no ids are kept.
    decoded = MS.decode(messages, with_static=True)
    state = MS.profile_message_rows(decoded).groupBy("user_id").agg(*MS.message_state_aggregates())
    run_until_caught_up(state.writeStream.outputMode("update").format("noop"), f"{root}/_checkpoint_state")
    return MS.profiles_from_message_state(aggregation_state(spark, f"{root}/_checkpoint_state", PROFILE_STATE))


def uploads_to_profiles(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep profiles current straight from uploads: notices -> events and messages -> profiles.

    The first stream stores the events of newly announced files and publishes lifecycle messages;
    an invalid record ends its ZIP member. The second one updates profiles from those messages alone.
    """
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "uploads_to_profiles")
    T.ensure_batches(spark, f"{root}/unified_events", schemas.UNIFIED_EVENTS)
    T.ensure_batches(spark, f"{root}/outbox", schemas.OUTBOX)
    objects = read_table(spark, base_dir, "landed_objects")
    notices = read_stream_table(spark, base_dir, "object_notices").dropDuplicates(["notice_id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_notified(df, objects, root, batch_id, mode=N.STOP_MEMBER)

    run_until_caught_up(notices.writeStream.foreachBatch(batch), f"{root}/_checkpoint")
    outbox = spark.readStream.schema(schemas.OUTBOX).parquet(f"{root}/outbox/batch=*")
    state = MS.published_profile_state(outbox)
    run_until_caught_up(state.writeStream.outputMode("update").format("noop"), f"{root}/_checkpoint_profiles")
    return MS.profiles_from_message_state(aggregation_state(spark, f"{root}/_checkpoint_profiles", PROFILE_STATE))


def stream_event_counts_hourly(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly event counts per event name; late records still count."""
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "stream_hourly")
    events = _valid_stream_events(read_stream_table(spark, base_dir, "analytics_records"))
    counts = (events.groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), "event_name")
              .agg(F.count(F.lit(1)).alias("events")))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{root}/counts")),
                        f"{root}/_checkpoint")
    return latest_per_key(spark, f"{root}/counts", ["window_start", "event_name"])


def stream_dedupe_messages(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Pass every message_id on once; the seen ids live in the checkpointed state."""
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "stream_dedupe")
    messages = read_stream_table(spark, base_dir, "trigger_messages")
    unique = messages.dropDuplicates(["message_id"]).select("message_id", "publish_time", "data")
    run_until_caught_up(unique.writeStream.format("parquet").option("path", f"{root}/messages"),
                        f"{root}/_checkpoint")
    return spark.read.schema(schemas.TRIGGER_MESSAGES).parquet(f"{root}/messages")


def stream_active_users_approx(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Running HyperLogLog estimate of distinct users per UTC day (sketches kept in state)."""
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "stream_dau")
    events = _valid_stream_events(read_stream_table(spark, base_dir, "analytics_records"))
    daily = (events.groupBy(F.to_date("event_ts").alias("event_date"))
             .agg(F.approx_count_distinct("user_id", 0.01).cast("double").alias("users_estimate")))
    run_until_caught_up(daily.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{root}/daily")),
                        f"{root}/_checkpoint")
    return latest_per_key(spark, f"{root}/daily", ["event_date"])


def stream_sessions(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Thirty-minute-gap sessions kept current as records stream in, late ones included.

    Stored sessions are intervals; each micro-batch sums up its own events as intervals and
    merges them with the stored ones (overlapping or near intervals join, as the events
    behind them would; other sessions stay as they are). Version ``batch_id`` is
    computed from version ``batch_id - 1`` only, so a replayed batch rewrites the same
    version.
    """
    prepare_session(spark)
    root = out_root or new_work_dir(spark, "stream_sessions")
    store = f"{root}/sessions"
    events = _valid_stream_events(read_stream_table(spark, base_dir, "analytics_records"))

    def batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        fresh = SS.activity_intervals(df)
        try:
            stored = session.read.parquet(f"{store}/version={batch_id - 1}")
        except AnalysisException:
            stored = None
        known = fresh if stored is None else stored.drop("session_index").unionByName(fresh)
        SS.merge_intervals(known).write.mode("overwrite").parquet(f"{store}/version={batch_id}")

    run_until_caught_up(events.writeStream.foreachBatch(batch), f"{root}/_checkpoint")
    return T.read_latest(spark, store).select("user_id", "session_index", "session_start", "session_end", "events")
