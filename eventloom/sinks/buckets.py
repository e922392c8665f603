"""Tables that are kept current bucket by bucket.

Rows lie in buckets by a hash of their user. A write puts its rows into a new folder and then
records which buckets it replaced or added to; a reader takes what was recorded last. So a
write touches no other bucket's files, never changes a file that is being read, and leaves nothing
behind that counts if it fails half-way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BUCKETS = 64

_RECORD = "bucket int, replaces boolean, folder string, buckets int"


def _record(spark: SparkSession, root: str) -> list:
    """The writes that still count, one row per bucket and version; bounded by buckets and appends."""
    try:
        rows = spark.read.schema(_RECORD + ", version int").parquet(f"{root}/record")
    except AnalysisException:
        return []
    last = rows.groupBy("bucket").agg(F.coalesce(F.max(F.when(F.col("replaces"), F.col("version"))), F.lit(-1)).alias("since"))
    return rows.join(last, "bucket").where(F.col("version") >= F.col("since")).collect()


def user_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, root: str) -> int | None:
    """The number of buckets that the table was created with; null for a table that is not there."""
    record = _record(spark, root)
    return record[0].buckets if record else None


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame:
    """The rows of the table, or of some of its buckets."""
    folders = [f"{root}/rows/{r.folder}/bucket={r.bucket}" for r in _record(spark, root)
               if r.folder and (only is None or r.bucket in only)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, root: str, replaced: list[int] | None = None, buckets: int = BUCKETS) -> None:
    """Put ``rows`` in place of all rows of the ``replaced`` buckets, or add them to the table.

    ``rows`` may be read from the table itself. ``buckets`` counts for a new table only. Rows are
    clustered by user, and those of a user with very many are spread over several files.
    """
    spark = rows.sparkSession
    record = _record(spark, root)
    buckets = record[0].buckets if record else buckets
    version = max((r.version for r in record), default=-1) + 1
    folder = uuid.uuid4().hex
    spread = F.xxhash64(*[c for c in ("source_file", "member", "record_index", "event_id") if c in rows.columns])
    (rows.withColumns({"bucket": user_bucket(buckets), "_spread": spread}).repartitionByRange("bucket", "user_id", "_spread")
     .sortWithinPartitions("bucket", "user_id").drop("_spread").write.partitionBy("bucket").parquet(f"{root}/rows/{folder}"))
    filled = {r.bucket for r in spark.read.schema("bucket int").parquet(f"{root}/rows/{folder}").distinct().collect()}
    done = [(b, replaced is not None, folder if b in filled else None, buckets) for b in sorted(filled.union(replaced or []))]
    spark.createDataFrame(done, _RECORD).coalesce(1).write.parquet(f"{root}/record/version={version}")
