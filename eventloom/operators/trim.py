"""Byte-budget samples: the leading complete records of each member that fit a budget.

The running byte total is a prefix sum in record_index order within a member. It is
computed in two levels so that no task has to hold a whole member: records are cut
into blocks of ``block_size`` consecutive positions, block totals are aggregated and
summed over the (few) blocks of a member, and the running total inside a block adds
the total of all earlier blocks. Sizes are never negative, so the kept records are
exactly those whose running total stays within the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEMBER = ["source_file", "member"]


def trim_records_by_bytes(records: DataFrame, budget: int, block_size: int = 4096) -> DataFrame:
    positions = (records.dropDuplicates(["source_file", "member", "record_index"])
                 .select(*MEMBER, "record_index", "record",
                         F.coalesce(F.octet_length("record"), F.lit(0)).cast("bigint").alias("bytes"),
                         F.floor(F.col("record_index") / F.lit(block_size)).alias("block")))
    blocks = positions.groupBy(*MEMBER, "block").agg(F.sum("bytes").alias("block_bytes"))
    before = Window.partitionBy(*MEMBER).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*MEMBER, "block", F.coalesce(F.sum("block_bytes").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*MEMBER, "block").orderBy("record_index").rowsBetween(Window.unboundedPreceding, 0)
    running = (positions.join(offsets, [*MEMBER, "block"])
               .withColumn("total", F.col("offset") + F.sum("bytes").over(within)))
    return (running.where(F.col("total") <= F.lit(budget))
            .select("source_file", "member", "record_index", "record"))
