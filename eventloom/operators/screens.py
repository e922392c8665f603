"""What users looked at last before something else happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom import schemas

BILLING_PRECISION = "INTERVAL 60 SECONDS"  # billing times stop at the minute


def screen_before_purchase(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Purchases and proceeds per product and the screen that the buyer saw last.

    ``purchases`` has ``user_id, vendor_product_id, event_ts, proceeds_usd``, ``views`` has
    ``user_id, event_ts, screen``. A view counts if it is earlier than the purchase's minute has
    ended; of several at that moment the first screen in byte order. ``screen`` is null where
    there is none.

    The time lines of all users are cut into blocks of similar size, so a user with very many views
    spans many of them. One row per user and block, its last view, is carried to the later blocks.
    """
    seen = views.groupBy("user_id", "event_ts").agg(F.min("screen").alias("screen"))
    bought = purchases.groupBy("user_id", "event_ts", "vendor_product_id").agg(
        F.count("*").alias("purchases"), F.sum("proceeds_usd").alias("proceeds"))
    # At equal times a purchase stands before the view, which is then too late for it.
    lines = seen.select("user_id", F.col("event_ts").alias("at"), F.lit(True).alias("is_view"), "screen").unionByName(
        bought.select("user_id", (F.col("event_ts") + F.expr(BILLING_PRECISION)).alias("at"), F.lit(False).alias("is_view"),
                      "vendor_product_id", "purchases", "proceeds"), allowMissingColumns=True)
    blocks = lines.repartitionByRange("user_id", "at", "is_view").withColumn("block", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.groupBy("user_id", "block").agg(F.max(F.when(F.col("is_view"), F.struct("at", "screen")))["screen"].alias("last")).select(
        "user_id", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("user_id", "block").orderBy("at", "is_view").rowsBetween(Window.unboundedPreceding, 0)
    return (blocks.join(carried, ["user_id", "block"])
            .withColumn("screen", F.coalesce(F.last("screen", ignorenulls=True).over(so_far), F.col("carried")))
            .where(~F.col("is_view")).groupBy("vendor_product_id", "screen")
            .agg(F.sum("purchases").alias("purchases"), F.sum("proceeds").cast(schemas.MONEY).alias("proceeds")))
