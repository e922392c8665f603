"""Storage notices: which uploads to ingest and where to fetch them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import text as X

CSV_TYPE = "text/csv"
ZIP_TYPE = "application/zip"
FINALIZE = "OBJECT_FINALIZE"


def content_type() -> F.Column:
    return F.col("attributes").getItem("body.contentType")


def object_id() -> F.Column:
    return F.col("attributes").getItem("body.id")


def filter_notifications(notices: DataFrame) -> DataFrame:
    """Notices announcing a billing CSV or analytics ZIP (exact content type), once per id."""
    return (notices.dropDuplicates(["notice_id"])
            .where(content_type().isin(CSV_TYPE, ZIP_TYPE))
            .select("notice_id", content_type().alias("content_type"), object_id().alias("object_id")))


def accepted_uploads(notices: DataFrame) -> DataFrame:
    """Finalized uploads to ingest: event type OBJECT_FINALIZE and an accepted content type."""
    return (notices.dropDuplicates(["notice_id"])
            .where((F.col("attributes").getItem("eventType") == FINALIZE) & content_type().isin(CSV_TYPE, ZIP_TYPE))
            .select("notice_id", "publish_time", content_type().alias("content_type"),
                    object_id().alias("object_id")))


def split_object_ids(notices: DataFrame) -> DataFrame:
    ids = notices.select(object_id().alias("object_id")).where(F.col("object_id").isNotNull()).distinct()
    return ids.select("object_id", X.split_object_id(F.col("object_id")).alias("s")).select(
        "object_id", "s.bucket", "s.name", "s.is_valid")


def route_objects_by_type(notices: DataFrame, objects: DataFrame) -> DataFrame:
    """Accepted notices with their reader ('csv' or 'zip') and whether the object exists."""
    accepted = filter_notifications(notices)
    lengths = objects.select(F.col("path").alias("object_id"), F.col("length"))
    return (accepted.join(lengths, "object_id", "left")
            .select("notice_id", "object_id",
                    F.when(F.col("content_type") == CSV_TYPE, "csv").otherwise("zip").alias("route"),
                    F.col("length").isNotNull().alias("found"), "length"))


def notice_redelivery_report(notices: DataFrame) -> DataFrame:
    return (notices.groupBy(F.col("attributes").getItem("eventType").alias("event_type"),
                            content_type().alias("content_type"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("notice_id").alias("notices")))
