"""Profile history: dated versions of each profile's state, revenue and reason,
profiles as of a moment, and profiles built in daily increments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import profiles as P


VALUES = {"state": "string", "profile_total_revenue_usd": schemas.MONEY, "cancellation_reason": "string"}


def _ordered_blocks(creations: DataFrame, writes: DataFrame, order_fields: list[str]) -> DataFrame:
    """Creations and the writes that count, cut into blocks that follow each other in event order.

    A block is one range of (user, order), so a user with very many writes spans many blocks.
    ``set_<value>`` holds the value a row writes (in a struct, as null is a value too).
    """
    order = F.struct(*[F.col(c) for c in order_fields])
    first = creations.groupBy("user_id").agg(F.min(order).alias("c"))
    sets = {"state": (P.PURCHASE, P.CANCEL, P.EXPIRE), "profile_total_revenue_usd": (P.PURCHASE, P.RENEW),
            "cancellation_reason": (P.CANCEL,)}
    new = {"state": "new_state", "profile_total_revenue_usd": "new_revenue", "cancellation_reason": "new_reason"}
    changes = (writes.join(first, "user_id")
               .where(F.col("event_ts") >= F.date_trunc("minute", F.col("c.event_ts")))
               .select("user_id", order.alias("o"), F.lit(False).alias("creates"), (order > F.col("c")).alias("later"),
                       *[F.when(F.col("action").isin(*sets[v]), F.struct(F.col(new[v]).cast(VALUES[v]).alias("v"))).alias(f"set_{v}")
                         for v in VALUES]))
    starts = first.select("user_id", F.col("c").alias("o"), F.lit(True).alias("creates"), F.lit(False).alias("later"),
                          *[F.lit(None).cast(changes.schema[f"set_{v}"].dataType).alias(f"set_{v}") for v in VALUES])
    return (changes.unionByName(starts).repartitionByRange("user_id", "o", "creates")
            .withColumn("block", F.spark_partition_id()).checkpoint())


def profile_state_history(creations: DataFrame, writes: DataFrame, order_fields: list[str] = P.ORDER_FIELDS) -> DataFrame:
    """One row per user and version (version 1 from the creation event's time).

    ``creations`` and ``writes`` are the inputs of ``profiles.profile_state``. Writes
    earlier than the creation minute are ignored; writes between that minute and the
    creation event fold into version 1; every later write that changes a value starts
    a version at its event time. Events are ordered by ``order_fields``, time first.

    Rows are compared within blocks of the event order. What a block needs from earlier and
    later ones (values, version count, next start) comes from one summary row per user and
    block, so no task holds all writes of a user.
    """
    rows = _ordered_blocks(creations, writes, order_fields)
    of_user = Window.partitionBy("user_id").orderBy("block")
    in_block = Window.partitionBy("user_id", "block").orderBy("o", "creates")
    earlier = of_user.rowsBetween(Window.unboundedPreceding, -1)

    last = rows.groupBy("user_id", "block").agg(*[
        F.max(F.when(F.col(f"set_{v}").isNotNull(), F.struct("o", f"set_{v}")))[f"set_{v}"].alias(f"last_{v}") for v in VALUES])
    carried = last.select("user_id", "block", *[
        F.last(f"last_{v}", ignorenulls=True).over(earlier).alias(f"carried_{v}") for v in VALUES])

    def value(v: str, until: int) -> Column:
        window = in_block.rowsBetween(Window.unboundedPreceding, until)
        return F.coalesce(F.last(f"set_{v}", ignorenulls=True).over(window), F.col(f"carried_{v}"))["v"]

    valued = rows.join(carried, ["user_id", "block"]).select(
        "user_id", "block", "o", "creates", "later",
        *[value(v, 0).alias(v) for v in VALUES], *[value(v, -1).alias(f"before_{v}") for v in VALUES])
    same = F.lit(True)
    for v in VALUES:
        same = same & F.col(v).eqNullSafe(F.col(f"before_{v}"))
    versions = valued.where(F.col("creates") | (F.col("later") & ~same)).select(
        "user_id", "block", "o", "creates", F.col("o.event_ts").alias("valid_from"), *VALUES)

    spans = versions.groupBy("user_id", "block").agg(F.count("*").alias("n"), F.min("valid_from").alias("starts"))
    around = spans.select("user_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"),
                          F.lead("starts").over(of_user).alias("next_start"))
    return versions.join(around, ["user_id", "block"]).select(
        "user_id", (F.col("versions_before") + F.row_number().over(in_block)).cast("bigint").alias("version"), "valid_from",
        F.coalesce(F.lead("valid_from").over(in_block), F.col("next_start")).alias("valid_to"), *VALUES)


def state_daily(history: DataFrame) -> DataFrame:
    """Profiles per state at the end of each UTC day, and how many entered and left it.

    ``history`` is the output of ``profile_state_history``. Only a profile's last version of a
    day counts. One row per day and state that changed; null is a state of its own.
    """
    ends = (history.groupBy("user_id", F.to_date("valid_from").alias("day"))
            .agg(F.max(F.struct("version", "state"))["state"].alias("state")))
    by_user = Window.partitionBy("user_id").orderBy("day")
    moves = (ends.select("day", "state", F.lag(F.struct("state")).over(by_user).alias("before"))
             .where(F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state"))))
    counted = (moves.select("day", "state", F.lit(1).alias("entered"), F.lit(0).alias("departed"))
               .unionByName(moves.where("before is not null").select(
                   "day", F.col("before.state").alias("state"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))
               .groupBy("day", "state").agg(F.sum("entered").alias("entered"), F.sum("departed").alias("departed")))
    running = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select("day", "state", F.sum(F.col("entered") - F.col("departed")).over(running).alias("closing"),
                          "entered", "departed")


def as_of(events: DataFrame, moment: Column) -> DataFrame:
    """Events whose event time is at or before ``moment``."""
    return events.where(F.col("event_ts") <= moment)


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine per-user profile aggregates (``profiles.profile_state``) of disjoint or
    overlapping event sets; min and max make the merge order-free and idempotent."""
    unioned = states[0]
    for s in states[1:]:
        unioned = unioned.unionByName(s)
    return unioned.groupBy("user_id").agg(
        F.min("creation").alias("creation"), F.max("state_w").alias("state_w"),
        F.max("revenue_w").alias("revenue_w"), F.max("reason_w").alias("reason_w"))
