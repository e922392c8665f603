"""Readers for the stored input tables, one Parquet table per name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom import schemas

_DECLARED = {
    "object_notices": schemas.OBJECT_NOTICES,
    "landed_objects": schemas.LANDED_OBJECTS,
    "subscription_rows": schemas.SUBSCRIPTION_ROWS,
    "analytics_records": schemas.ANALYTICS_RECORDS,
    "trigger_messages": schemas.TRIGGER_MESSAGES,
    "profile_snapshot": schemas.PROFILE_SNAPSHOT,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir``; known tables use their declared schema.

    A table stored in fewer splits than the cluster has cores (one small file) is
    spread round-robin so that parsing runs on every core; large tables keep their
    scan splits and are not reshuffled. Object listings are spread per object later.
    """
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    df = reader.parquet(table_path(base_dir, name))
    if name != "landed_objects":
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` below ``base_dir``, one file or a folder of files, as a stream.

    New files that land in the folder, or beside it under the same name pattern, are picked up by
    later micro-batches; progress is tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(_DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
