"""Writers for the engine's output tables.

Parquet tables do not take row-level updates, so changing tables are written as
new versions (``version=N`` folders below the table root) and the version that is
read is never overwritten. Append-only outputs (events, error log, outbox) are
written one folder per batch id, replacing only that folder, so repeating a batch
writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Create an empty table (version 0) with the declared schema when the root is empty."""
    if not _exists(spark, root):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/version=0")


def ensure_batches(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Create an append-only table with its declared schema, as an empty batch, when absent."""
    if not _exists(spark, root):
        write_batch(spark.createDataFrame([], schema), root, "none")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest version folder below ``root``, from a file listing (an empty version counts)."""
    if not _exists(spark, root):
        return None
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root)
               .select(F.max("version")))
    row = listing.first()
    return None if row is None or row[0] is None else int(row[0])


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no table at {root}")
    return spark.read.parquet(f"{root}/version={version}")


def write_new_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version below ``root``; returns its number."""
    spark = df.sparkSession
    current = latest_version(spark, root)
    version = 0 if current is None else current + 1
    df.write.mode("errorifexists").parquet(f"{root}/version={version}")
    return version


def clustered_by_user(df: DataFrame) -> DataFrame:
    """Range-partition and sort rows by user_id so files carry tight user_id ranges.

    A hash of each row's lineage splits a very large user over as many range
    partitions as its rows need; adaptive execution sizes the partitions.
    """
    salt = F.xxhash64(*[c for c in ("source_file", "member", "record_index") if c in df.columns])
    return (df.withColumn("_salt", salt)
            .repartitionByRange("user_id", "_salt")
            .sortWithinPartitions("user_id")
            .drop("_salt"))


def write_days(events: DataFrame, path: str) -> None:
    """Write whole days of events below ``path``, partitioned by ``event_date`` (UTC) and
    clustered by user within a day.

    Only the days that ``events`` holds are replaced, so writing a day again changes nothing.
    """
    (events.withColumn("event_date", F.to_date("event_ts"))
     .repartitionByRange("event_date", "user_id", "event_id")
     .sortWithinPartitions("event_date", "user_id", "event_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def input_id(rows: DataFrame, *keys: str) -> str:
    """A batch id derived from the distinct keys of its input: equal for a repeated batch only."""
    mark = rows.select(F.xxhash64(*keys).alias("h"), F.hash(*keys).alias("g")).distinct().agg(
        F.count("*").alias("n"), F.sum(F.col("h").cast("decimal(20,0)")).alias("h"), F.sum(F.col("g").cast("long")).alias("g")).first()
    return f"in-{mark.n}-{int(mark.h or 0) % (1 << 64):x}-{int(mark.g or 0) % (1 << 64):x}"


def write_batch(df: DataFrame, root: str, batch_id: int | str) -> str:
    """Write one batch of an append-only table into its own folder (idempotent per batch id)."""
    path = f"{root}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_text_batch(lines: DataFrame, root: str, batch_id: int | str) -> str:
    """Write one batch of text lines (a single string column) into its own folder."""
    path = f"{root}/batch={batch_id}"
    lines.write.mode("overwrite").text(path)
    return path
