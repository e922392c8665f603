"""Apply events to a stored profile table (the snapshot) and enrich events with it.

Updates against a stored profile only take events later than the profile's
``updated_at``. For "the last such event" the engine aggregates each user's
events first (latest event per user, partial aggregation before the shuffle) and
joins the single resulting row to the snapshot: the latest event is later than
``updated_at`` exactly when any event is, so the filter can follow the aggregate.
That keeps a user with a huge share of events from skewing the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import profiles as P

BILLING_ORDER = ["event_ts", "source_file", "record_index"]


def _latest(events: DataFrame, names: tuple[str, ...], *values: str) -> DataFrame:
    """Per user, the latest event among ``names`` with the chosen value columns."""
    order = F.struct(*[F.col(c) for c in BILLING_ORDER])
    return (events.where(F.col("event_name").isin(*names) & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max(F.struct(order.alias("o"), *[F.col(v) for v in values])).alias("last")))


def _after_snapshot(latest: DataFrame, snapshot: DataFrame, *extra: str) -> DataFrame:
    return (latest.join(snapshot.select("user_id", "updated_at", *extra), "user_id")
            .where(F.col("last.o.event_ts") > F.col("updated_at")))


def apply_purchases(billing_events: DataFrame, snapshot: DataFrame) -> DataFrame:
    latest = _latest(billing_events, schemas.PURCHASE_EVENTS, "vendor_product_id", "profile_total_revenue_usd")
    return _after_snapshot(latest, snapshot).select(
        "user_id", F.col("last.vendor_product_id").alias("state"),
        F.col("last.profile_total_revenue_usd").alias("profile_total_revenue_usd"))


def apply_expirations(billing_events: DataFrame, snapshot: DataFrame) -> DataFrame:
    latest = _latest(billing_events, (schemas.EXPIRY_EVENT,))
    return _after_snapshot(latest, snapshot).select("user_id", F.lit("Expired").alias("state"))


def apply_cancellations(billing_events: DataFrame, snapshot: DataFrame) -> DataFrame:
    latest = _latest(billing_events, (schemas.CANCELLATION_EVENT,))
    return _after_snapshot(latest, snapshot).select("user_id", F.lit("Cancelled").alias("state"))


def apply_renewals(billing_events: DataFrame, snapshot: DataFrame) -> DataFrame:
    latest = _latest(billing_events, (schemas.RENEWAL_EVENT,), "profile_total_revenue_usd")
    return _after_snapshot(latest, snapshot, "state").select(
        "user_id", F.col("last.profile_total_revenue_usd").alias("profile_total_revenue_usd"), "state")


def apply_cancellation_reasons(billing_events: DataFrame, snapshot: DataFrame) -> DataFrame:
    latest = _latest(billing_events, (schemas.CANCELLATION_EVENT,), "cancellation_reason")
    return _after_snapshot(latest, snapshot).select(
        "user_id", F.col("last.cancellation_reason").alias("cancellation_reason"))


def insert_profiles(creations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """New profiles for users with a creation event and no stored profile."""
    order = F.struct(*[F.col(c) for c in P.ORDER_FIELDS])
    first = (creations.groupBy("user_id")
             .agg(F.min(F.struct(order.alias("o"), *[F.col(s) for s in P.STATIC_COLUMNS])).alias("c")))
    new = first.join(snapshot.select("user_id"), "user_id", "left_anti")
    return new.select(
        "user_id", *[F.col(f"c.{s}").alias(s) for s in P.STATIC_COLUMNS],
        F.lit(None).cast(schemas.MONEY).alias("profile_total_revenue_usd"),
        F.lit(None).cast("string").alias("cancellation_reason"),
        F.lit(None).cast("string").alias("state"))


def merge_snapshot(state: DataFrame, snapshot: DataFrame, run_time: Column) -> DataFrame:
    """Upsert: stored users take writes later than their updated_at; new users are built
    from all their events. ``state`` is the per-user aggregate of ``profiles.profile_state``.

    updated_at keeps the stored value when no column changed, else becomes ``run_time``.
    """
    stored = snapshot.alias("s").join(state.alias("a"), "user_id", "left")

    def merged(w: str, col: str) -> Column:
        return F.when(F.col(f"a.{w}.o.event_ts") > F.col("s.updated_at"), F.col(f"a.{w}.v")).otherwise(F.col(f"s.{col}"))

    new_state = merged("state_w", "state")
    new_revenue = merged("revenue_w", "profile_total_revenue_usd").cast(schemas.MONEY)
    new_reason = merged("reason_w", "cancellation_reason")
    changed = (~new_state.eqNullSafe(F.col("s.state"))
               | ~new_revenue.eqNullSafe(F.col("s.profile_total_revenue_usd"))
               | ~new_reason.eqNullSafe(F.col("s.cancellation_reason")))
    updated = stored.select(
        "user_id", *[F.col(f"s.{c}") for c in P.STATIC_COLUMNS],
        new_revenue.alias("profile_total_revenue_usd"), new_reason.alias("cancellation_reason"),
        new_state.alias("state"),
        F.when(changed, run_time).otherwise(F.col("s.updated_at")).alias("updated_at"))
    created = (P.finish_profiles(state.join(snapshot.select("user_id"), "user_id", "left_anti"))
               .select(*schemas.PROFILE_COLUMNS, run_time.alias("updated_at")))
    return updated.unionByName(created)


def change_feed(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Inserts and updates that turn a copy of ``stored`` into ``merged``, one row per profile.

    ``changed_columns`` names the differing columns of an update; it is null for an insert.
    Applying the rows again changes nothing.
    """
    old = stored.select("user_id", F.struct(*P.FEED_COLUMNS).alias("old"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in P.FEED_COLUMNS]))
    is_new = F.col("old").isNull()
    return (merged.join(old, "user_id", "left").where(is_new | (F.size(changed) > 0))
            .select(F.when(is_new, "insert").otherwise("update").alias("change"), *schemas.PROFILE_COLUMNS,
                    F.when(~is_new, changed).alias("changed_columns")))


ENRICH_COLUMNS = ["city", "region", "country", "os", "app_version", "state"]


def enrich(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stamp each event with the six profile columns of its user's stored profile.

    A plain left join on user_id: adaptive execution broadcasts the profile side
    when its measured size is small and splits skewed user partitions otherwise.
    """
    prof = profiles.select("user_id", *ENRICH_COLUMNS)
    return (events.join(prof, "user_id", "left")
            .select("source", "source_file", "member", "record_index", "user_id", "event_name",
                    "event_datetime", *ENRICH_COLUMNS))


def with_stale_stamps(enriched: DataFrame, profiles: DataFrame) -> DataFrame:
    """The events whose stamp differs from their user's row in ``profiles``."""
    new = profiles.select("user_id", F.struct(*ENRICH_COLUMNS).alias("new"))
    return enriched.join(new, "user_id").where(~F.struct(*ENRICH_COLUMNS).eqNullSafe(F.col("new"))).drop("new")


def restamp(enriched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stamp the events of users in ``profiles`` anew; every other event keeps its stamp."""
    new = profiles.select("user_id", F.struct(*ENRICH_COLUMNS).alias("new"))
    kept = [c for c in enriched.columns if c not in ENRICH_COLUMNS]
    return enriched.join(new, "user_id", "left").select(
        *kept, *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in ENRICH_COLUMNS])
