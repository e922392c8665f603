"""Which inputs a job has handled, kept beside its outputs.

A batch is recorded before it is handled and marked as done afterwards. A run that was cut off left
a batch without that mark: the next run handles the same batch again, into the same folders, before
it takes what is new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventloom.sinks import tables as T


def recorded(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows recorded below ``root``, with their ``batch``; null before the first run."""
    try:
        return spark.read.parquet(root).withColumn("batch", F.col("batch").cast("string"))
    except AnalysisException:
        return None


def handle_new(rows: DataFrame, keys: list[str], root: str, handle: Callable[[DataFrame, str], object]) -> list[str]:
    """Call ``handle(batch, batch_id)`` for the rows whose ``keys`` no earlier run has recorded.

    Keys are not null, and rows with equal keys count once. What ``handle`` writes must go to
    folders named by the batch id, so that a repeated batch replaces its own output. Returns the
    ids of the batches that this run handled.
    """
    spark = rows.sparkSession
    known = recorded(spark, f"{root}/inputs")
    new = rows.dropDuplicates(keys)
    if known is not None:
        new = new.join(known.select(*keys), keys, "left_anti").select(rows.columns)
    if not new.isEmpty():
        T.write_batch(new, f"{root}/inputs", T.input_id(new, *keys))
        known = recorded(spark, f"{root}/inputs")
    if known is None:
        return []
    open_batches = known.select("batch").distinct()
    done = recorded(spark, f"{root}/done")
    if done is not None:
        open_batches = open_batches.join(done.select("batch"), "batch", "left_anti")
    batches = [r.batch for r in open_batches.orderBy("batch").collect()]  # one, or two after a run that was cut off
    for batch in batches:
        handle(known.where(F.col("batch") == batch).drop("batch"), batch)
        T.write_batch(spark.range(1), f"{root}/done", batch)
    return batches
