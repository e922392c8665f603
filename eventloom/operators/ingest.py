"""Ingest uploaded objects: parse, normalize, quarantine and fan out to three outputs.

One batch of objects (from notices or a backfill listing) becomes:

* valid events in the unified layout,
* error rows (billing rows, analytics records, broken members, corrupt archives and
  objects that could not be fetched),
* trigger messages for lifecycle events, keyed by user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import messages as M
from eventloom.operators import normalize as N
from eventloom.sources import landing as L

# Output columns of ingested events (the unified layout without event_ts).
EVENT_COLUMNS = [c for c in schemas.UNIFIED_EVENT_COLUMNS if c != "event_ts"]


@dataclass
class IngestResult:
    events: DataFrame
    errors: DataFrame
    triggers: DataFrame


def parse_objects(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Billing rows of CSV objects and records (with member errors) of ZIP objects."""
    return L.read_subscription_csv(objects), L.unpack_zip_records(objects)


def ingest_parsed(billing_rows: DataFrame, zip_rows: DataFrame, missing: DataFrame | None = None,
                  mode: str = N.SKIP_RECORD) -> IngestResult:
    """Normalize parsed objects into events, errors and trigger messages.

    With ``mode`` stop_member, the first invalid record of a ZIP member ends the member.
    """
    records = zip_rows.where(F.col("error").isNull()).select("source_file", "member", "record_index", "record")
    member_errors = zip_rows.where(F.col("error").isNotNull()).select(
        F.lit(N.ANALYTICS).alias("source"), "source_file", "member", "record_index",
        F.lit(None).cast("string").alias("row"), "error")
    events = N.unify(N.normalize_subscription(billing_rows), N.normalize_analytics(records, mode))
    errors = N.error_rows(billing_rows, records, mode)
    if mode == N.STOP_MEMBER:  # a syntax error further on is never reached
        ended = errors.where(F.col("source") == N.ANALYTICS).select("source_file", "member")
        member_errors = member_errors.join(ended, ["source_file", "member"], "left_anti").select(errors.columns)
    errors = errors.unionByName(member_errors)
    if missing is not None:
        errors = errors.unionByName(missing)
    return IngestResult(events.select(*schemas.UNIFIED_EVENT_COLUMNS), errors, trigger_messages(events))


def trigger_messages(events: DataFrame) -> DataFrame:
    """One message per lifecycle event, in the layout of ``schemas.OUTBOX``.

    The id follows from the event's place in its export, so an event published again keeps it.
    """
    place = ["source_file", "member", "record_index"]
    return (events.where(F.col("event_name").isin(*schemas.HANDLED_EVENTS))
            .select(F.xxhash64("source", *place).alias("message_id"), F.current_timestamp().alias("publish_time"),
                    M.encode_event().alias("data"), "user_id", "event_name", *place))


def fetch_notified(accepted: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Objects named by accepted notices (one row per notice) and error rows for absent ones.

    The notice side is one row per upload, so adaptive execution can broadcast it
    and the object contents are read where they lie. Uploads of one time have similar
    paths: the first and last of them bound what is read of the stored objects at all.
    """
    first, last = accepted.agg(F.min("object_id"), F.max("object_id")).first()
    objects = objects.where(F.col("path").between(F.lit(first).cast("string"), F.lit(last).cast("string")))
    joined = accepted.join(objects.select("path", "content"), accepted.object_id == objects.path, "left")
    fetched = (joined.where(F.col("path").isNotNull())
               .select("path", "content", (F.col("content_type") == "text/csv").alias("is_csv")))
    source = F.when(F.col("content_type") == "text/csv", N.SUBSCRIPTION).otherwise(N.ANALYTICS)
    missing = joined.where(F.col("path").isNull()).select(
        source.alias("source"), F.col("object_id").alias("source_file"),
        F.lit(None).cast("string").alias("member"), F.lit(None).cast("bigint").alias("record_index"),
        F.lit(None).cast("string").alias("row"), F.lit("missing_object").alias("error"))
    return fetched, missing


def parse_notified(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse fetched objects by notice content type (CSV reader or archive reader)."""
    csv_objects = fetched.where(F.col("is_csv")).select("path", "content")
    zip_objects = fetched.where(~F.col("is_csv")).select("path", "content")
    return L.parse_csv_objects(csv_objects), L.parse_zip_objects(zip_objects)


def error_log_lines(errors: DataFrame, now: Column) -> DataFrame:
    """Error rows as JSON lines with a UTC processing time (``logged_at``)."""
    stamp = F.date_format(now, N.ERROR_TIME_FORMAT)
    return errors.select("source_file", "member", "record_index", "row", "error", stamp.alias("logged_at"))
