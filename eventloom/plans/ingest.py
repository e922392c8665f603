"""Ingest jobs: notified uploads, one-off backfills, the error log, the trigger outbox
and byte-budget samples of the export members.

A batch is parsed once into a staging folder (the Python unpacking never runs
twice), then written to its three outputs, each into a folder named by the batch
id that a rerun replaces. What a run has handled is recorded beside its outputs, so
later runs over overlapping inputs add only what is new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventloom import schemas
from eventloom.operators import ingest as I
from eventloom.operators import normalize as N
from eventloom.operators import notices as NT
from eventloom.operators import trim as TR
from eventloom.session import new_work_dir, prepare_session
from eventloom.sinks import progress as PR
from eventloom.sinks import tables as T
from eventloom.sources import landing as L
from eventloom.sources.tables import read_table


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, name)


# Notices and objects ----------------------------------------------------------

def filter_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return NT.filter_notifications(_read(spark, base_dir, "object_notices"))


def split_object_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return NT.split_object_ids(_read(spark, base_dir, "object_notices"))


def route_objects_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return NT.route_objects_by_type(_read(spark, base_dir, "object_notices"), _read(spark, base_dir, "landed_objects"))


def notice_redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return NT.notice_redelivery_report(_read(spark, base_dir, "object_notices"))


def read_subscription_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.read_subscription_csv(_read(spark, base_dir, "landed_objects"))


def csv_header_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.csv_header_variants(_read(spark, base_dir, "landed_objects"))


def explode_zip_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.explode_zip_members(_read(spark, base_dir, "landed_objects"))


def explode_json_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.explode_json_arrays(_read(spark, base_dir, "landed_objects"))


# Writing one batch ----------------------------------------------------------------

def stage_parsed(billing: DataFrame, zips: DataFrame, stage_root: str, batch_id) -> tuple[DataFrame, DataFrame]:
    """Materialize the parsed rows of a batch once; later steps read the staged copy."""
    spark = billing.sparkSession
    billing_path = T.write_batch(billing, f"{stage_root}/billing_rows", batch_id)
    zip_path = T.write_batch(zips, f"{stage_root}/zip_records", batch_id)
    return (spark.read.schema(L.CSV_ROWS).parquet(billing_path),
            spark.read.schema(L.ZIP_RECORDS).parquet(zip_path))


def write_outputs(result: I.IngestResult, out_root: str, batch_id, now: dt.datetime) -> DataFrame:
    """Write events (clustered by user), trigger messages and the error log for one batch.

    Returns the events as written.
    """
    spark = result.events.sparkSession
    events_root = f"{out_root}/unified_events"
    T.ensure_batches(spark, events_root, schemas.UNIFIED_EVENTS)
    events_path = T.write_batch(T.clustered_by_user(result.events), events_root, batch_id)
    T.write_batch(result.triggers, f"{out_root}/outbox", batch_id)
    lines = I.error_log_lines(result.errors, F.lit(now).cast("timestamp"))
    T.write_text_batch(lines.select(F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"})),
                       f"{out_root}/error_log", batch_id)
    return spark.read.schema(schemas.UNIFIED_EVENTS).parquet(events_path)


def ingest_notified(notices: DataFrame, objects: DataFrame, out_root: str, batch_id,
                    now: dt.datetime | None = None, mode: str = N.SKIP_RECORD) -> DataFrame:
    """Ingest the uploads announced by ``notices`` (a batch or a micro-batch)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    fetched, missing = I.fetch_notified(NT.accepted_uploads(notices), objects)
    billing, zips = I.parse_notified(fetched)
    billing, zips = stage_parsed(billing, zips, f"{out_root}/_stage", batch_id)
    return write_outputs(I.ingest_parsed(billing, zips, missing, mode), out_root, batch_id, now)


def ingest_objects(objects: DataFrame, out_root: str, batch_id, now: dt.datetime | None = None) -> DataFrame:
    """Ingest every CSV and ZIP object of a listing (others are skipped)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    billing, zips = I.parse_objects(objects)
    billing, zips = stage_parsed(billing, zips, f"{out_root}/_stage", batch_id)
    return write_outputs(I.ingest_parsed(billing, zips), out_root, batch_id, now)


def _written_events(spark: SparkSession, root: str, batches: list[str]) -> DataFrame:
    folders = [f"{root}/unified_events/batch={batch}" for batch in batches]
    events = spark.read.schema(schemas.UNIFIED_EVENTS).parquet(*folders) if folders else spark.createDataFrame([], schemas.UNIFIED_EVENTS)
    return events.select(*I.EVENT_COLUMNS)


def ingest_uploaded_files(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest every upload whose notice no earlier run below ``out_root`` has handled; returns the
    events that this run stored."""
    root = out_root or new_work_dir(spark, "ingest")
    objects = _read(spark, base_dir, "landed_objects")
    T.ensure_batches(spark, f"{root}/unified_events", schemas.UNIFIED_EVENTS)
    batches = PR.handle_new(_read(spark, base_dir, "object_notices"), ["notice_id"], f"{root}/handled_notices",
                            lambda notices, batch: ingest_notified(notices, objects, root, batch))
    return _written_events(spark, root, batches)


def backfill_landed_objects(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest every landed CSV and ZIP object, without notices, that no earlier backfill below
    ``out_root`` has read in its present state; returns the events that this run stored."""
    root = out_root or new_work_dir(spark, "backfill")
    objects = _read(spark, base_dir, "landed_objects")
    state = ["path", "modification_time", "length"]
    T.ensure_batches(spark, f"{root}/unified_events", schemas.UNIFIED_EVENTS)
    batches = PR.handle_new(objects.select(state), state, f"{root}/handled_objects",
                            lambda listed, batch: ingest_objects(objects.join(listed, state, "left_semi"), root, batch))
    return _written_events(spark, root, batches)


# Error log and outbox over the stored exports --------------------------------------

ERROR_LINE = "source_file string, member string, record_index bigint, row string, error string, logged_at string"


def read_error_log(spark: SparkSession, root: str) -> DataFrame | None:
    """All lines of an error log; null where there is none."""
    try:
        return spark.read.text(f"{root}/batch=*").select(F.from_json("value", ERROR_LINE).alias("e")).select("e.*")
    except AnalysisException:
        return None


def write_error_log(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Log every rejected row of both stored exports that is not in the log yet, as timestamped
    JSON lines; returns the whole log."""
    root = out_root or new_work_dir(spark, "error_log")
    errors = N.error_rows(_read(spark, base_dir, "subscription_rows"), _read(spark, base_dir, "analytics_records"))
    place = F.to_json(F.struct("source_file", "member", "record_index", "error")).alias("place")
    logged = read_error_log(spark, root)
    if logged is not None:
        errors = errors.withColumn("place", place).join(logged.select(place), "place", "left_anti").drop("place")
    if logged is None or not errors.isEmpty():
        lines = I.error_log_lines(errors, F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
        T.write_text_batch(lines.select(F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"})),
                           root, T.input_id(errors, "source_file", "member", "record_index"))
    return read_error_log(spark, root)


def publish_trigger_outbox(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Encode every lifecycle event of the stored exports as a message and write the outbox."""
    root = out_root or new_work_dir(spark, "outbox")
    events = N.unified_events(_read(spark, base_dir, "subscription_rows"), _read(spark, base_dir, "analytics_records"))
    path = T.write_batch(I.trigger_messages(events), root, T.input_id(events, "source_file", "member", "record_index"))
    return spark.read.parquet(path).select("user_id", "event_name", "data")


def trim_records_by_bytes(spark: SparkSession, base_dir: str, budget: int = 10 * 1024 * 1024) -> DataFrame:
    return TR.trim_records_by_bytes(_read(spark, base_dir, "analytics_records"), budget)
