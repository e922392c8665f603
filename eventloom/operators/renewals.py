"""How long subscriptions live, counted in renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom import schemas

START = "subscription_started"


def subscriptions(events: DataFrame) -> DataFrame:
    """One row per subscription: ``vendor_product_id, renewals, ended``.

    A subscription begins with a start event and lasts until the same user's next start of the same
    product; a null product is one of its own. Renewals before any start belong to none. It has ended
    when the next one has begun, or when an expiry follows its last renewal or its start.

    Events are cut into blocks along (user, product, time), so a user with very many of them spans
    several tasks. Only the number of starts per block is carried on to later blocks.
    """
    name = F.col("event_name")
    line = F.struct("user_id", "vendor_product_id").alias("line")
    blocks = (events.where(F.col("user_id").isNotNull() & name.isin(START, schemas.RENEWAL_EVENT, schemas.EXPIRY_EVENT))
              .select(line, F.struct("event_ts", "event_id").alias("at"), "event_name")
              .repartitionByRange("line", "at").withColumn("block", F.spark_partition_id()).checkpoint())
    of_line = Window.partitionBy("line")
    starts = (blocks.groupBy("line", "block").agg(F.count_if(name == START).alias("n"))
              .select("line", "block", (F.sum("n").over(of_line.orderBy("block")) - F.col("n")).alias("before"), F.sum("n").over(of_line).alias("all")))
    so_far = Window.partitionBy("line", "block").orderBy("at")
    numbered = (blocks.join(starts, ["line", "block"])
                .withColumn("number", F.col("before") + F.count_if(name == START).over(so_far)).where("number > 0"))
    expiry = name == schemas.EXPIRY_EVENT
    return (numbered.groupBy("line", "number", "all")
            .agg(F.count_if(name == schemas.RENEWAL_EVENT).alias("renewals"),
                 F.max(F.when(expiry, F.col("at"))).alias("expired"), F.max(F.when(~expiry, F.col("at"))).alias("alive"))
            .select("line.vendor_product_id", "renewals",
                    ((F.col("number") < F.col("all")) | F.coalesce(F.col("expired") > F.col("alive"), F.lit(False))).alias("ended")))


def renewal_curve(events: DataFrame) -> DataFrame:
    """Per product and number of renewals, how many subscriptions got that far, and how many of those
    that got no further have ended or are still open. Numbers run from 0 to the product's highest."""
    exact = (subscriptions(events).groupBy(F.struct("vendor_product_id").alias("product"), "renewals")
             .agg(F.count_if("ended").alias("ended"), F.count_if(~F.col("ended")).alias("still_open")))
    steps = exact.groupBy("product").agg(F.max("renewals").alias("most")).select(
        "product", F.explode(F.sequence(F.lit(0).cast("long"), "most")).alias("renewals"))
    ended, still_open = (F.coalesce(c, F.lit(0).cast("long")) for c in ("ended", "still_open"))
    further = Window.partitionBy("product").orderBy(F.desc("renewals"))
    return steps.join(exact, ["product", "renewals"], "left").select(
        "product.vendor_product_id", "renewals", F.sum(ended + still_open).over(further).alias("reached"),
        ended.alias("ended"), still_open.alias("still_open"))
