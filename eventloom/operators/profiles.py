"""Profiles: the per-user table kept by lifecycle events.

Rules, by exact event name:

* first_open, first_event: the earliest one creates the profile and supplies its
  static columns (location, platform, app version, install time, device);
* subscription_started, non_subscription_purchase: state := product id and
  revenue := the event's running total;
* subscription_renewed: revenue := the event's running total (state is kept);
* subscription_cancelled: state := 'Cancelled' and reason := the event's reason;
* subscription_expired: state := 'Expired'.

The last write in event order wins and a null value overwrites. Updates never
create a profile. A write earlier than the creation time truncated to the minute
is ignored (billing times stop at the minute).

Replaying events one at a time is inherently sequential; here the net effect is a
single ``groupBy(user_id)``: the earliest creation is ``min(struct(order, ...))``
and each mutable column takes ``max(struct(order, value))`` over the events that
write it. The aggregate is commutative and idempotent, partial aggregation runs
before the shuffle (so one very active user costs one row per task), and the
same aggregate serves batch, incremental and streaming runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.operators.normalize import analytics_event_columns

CREATE, PURCHASE, RENEW, CANCEL, EXPIRE = "create", "purchase", "renew", "cancel", "expire"

STATIC_COLUMNS = ["city", "region", "country", "os", "app_version", "install_date", "device", "os_version"]
MUTABLE_COLUMNS = ["state", "profile_total_revenue_usd", "cancellation_reason"]
FEED_COLUMNS = ["profile_total_revenue_usd", "cancellation_reason", "state"]  # in the order of the profile table

# Order of events: event time, then lineage (member null first, as struct ordering does).
ORDER_FIELDS = ["event_ts", "source_file", "member", "record_index"]


def action_of(event_name: Column) -> Column:
    """The profile change an event name makes; null for names the rules do not handle."""
    return (F.when(event_name.isin(*schemas.CREATION_EVENTS), CREATE)
            .when(event_name.isin(*schemas.PURCHASE_EVENTS), PURCHASE)
            .when(event_name == schemas.RENEWAL_EVENT, RENEW)
            .when(event_name == schemas.CANCELLATION_EVENT, CANCEL)
            .when(event_name == schemas.EXPIRY_EVENT, EXPIRE))


def dispatch(events: DataFrame) -> DataFrame:
    """Map each unified event to its action, new values and per-column write flags."""
    action = F.col("action")
    return (events.withColumn("action", action_of(F.col("event_name")))
            .select(
                "source", "source_file", "member", "record_index", "user_id", "event_name", "action",
                F.when(action == PURCHASE, F.col("vendor_product_id"))
                 .when(action == CANCEL, F.lit("Cancelled"))
                 .when(action == EXPIRE, F.lit("Expired")).alias("new_state"),
                F.when(action.isin(PURCHASE, RENEW), F.col("profile_total_revenue_usd")).alias("new_revenue"),
                F.when(action == CANCEL, F.col("cancellation_reason")).alias("new_reason"),
                F.coalesce(action.isin(PURCHASE, CANCEL, EXPIRE), F.lit(False)).alias("writes_state"),
                F.coalesce(action.isin(PURCHASE, RENEW), F.lit(False)).alias("writes_revenue"),
                F.coalesce(action == CANCEL, F.lit(False)).alias("writes_reason"),
            ))


def unhandled(events: DataFrame) -> DataFrame:
    """Count events whose names the rules do not handle, by event name (null its own group)."""
    return (events.where(action_of(F.col("event_name")).isNull())
            .groupBy("event_name").agg(F.count(F.lit(1)).alias("events")))


def static_attributes(parsed: Column) -> list[Column]:
    """The static profile columns read from a parsed creation record."""
    platform = R.json_text_field(parsed, "$.platform")
    return [
        R.json_text_field(parsed, "$.geo.city").alias("city"),
        R.json_text_field(parsed, "$.geo.region").alias("region"),
        R.json_text_field(parsed, "$.geo.country").alias("country"),
        platform.alias("os"),
        R.json_text_field(parsed, "$.app_info.version").alias("app_version"),
        F.try_variant_get(parsed, "$.user_first_touch_timestamp", "bigint").alias("install_date"),
        F.when(F.upper(platform) == "ANDROID", R.json_text_field(parsed, "$.device.mobile_marketing_name"))
         .when(F.upper(platform) == "IOS", R.json_text_field(parsed, "$.device.mobile_model_name"))
         .alias("device"),
        R.json_text_field(parsed, "$.device.operating_system_version").alias("os_version"),
    ]


def creation_events(valid_analytics: DataFrame) -> DataFrame:
    """Creation events of checked analytics records, with their static columns.

    Input is the output of ``normalize.valid_analytics`` (it carries ``parsed``).
    Output: lineage, user_id, event_ts and the static columns; null users dropped.
    """
    user = R.json_string_field(F.col("parsed"), "$.user_id")
    name = R.json_string_field(F.col("parsed"), "$.event_name")
    return (valid_analytics
            .select("source_file", "member", "record_index", "parsed", "micros",
                    user.alias("user_id"), name.alias("event_name"))
            .where(F.col("event_name").isin(*schemas.CREATION_EVENTS) & F.col("user_id").isNotNull())
            .select("source_file", "member", "record_index", "user_id",
                    F.timestamp_micros(F.col("micros")).alias("event_ts"),
                    *static_attributes(F.col("parsed"))))


def write_events(events: DataFrame, order_fields: list[str] = ORDER_FIELDS) -> DataFrame:
    """Events that write a mutable column, dispatched: order fields, user and new values."""
    action = action_of(F.col("event_name"))
    return (events.where(F.col("user_id").isNotNull() & action.isin(PURCHASE, RENEW, CANCEL, EXPIRE))
            .withColumn("action", action)
            .select(*order_fields, "user_id", "action",
                    F.when(F.col("action") == PURCHASE, F.col("vendor_product_id"))
                     .when(F.col("action") == CANCEL, F.lit("Cancelled"))
                     .when(F.col("action") == EXPIRE, F.lit("Expired")).alias("new_state"),
                    F.col("profile_total_revenue_usd").alias("new_revenue"),
                    F.col("cancellation_reason").alias("new_reason")))


def profile_inputs(creations: DataFrame, writes: DataFrame) -> DataFrame:
    """One narrow row layout for the aggregate: creations and writes side by side."""
    null_str = F.lit(None).cast("string")
    c = creations.select(*ORDER_FIELDS, "user_id", F.lit(CREATE).alias("action"),
                         null_str.alias("new_state"), F.lit(None).cast(schemas.MONEY).alias("new_revenue"),
                         null_str.alias("new_reason"), *STATIC_COLUMNS)
    w = writes.select(*ORDER_FIELDS, "user_id", "action", "new_state", "new_revenue", "new_reason",
                      *[F.lit(None).cast("bigint" if s == "install_date" else "string").alias(s)
                        for s in STATIC_COLUMNS])
    return c.unionByName(w)


def _order() -> Column:
    return F.struct(*[F.col(f) for f in ORDER_FIELDS])


def profile_state_aggregates() -> list[Column]:
    """The per-user aggregate: earliest creation and the latest write of each column."""
    action = F.col("action")
    return [
        F.min(F.when(action == CREATE, F.struct(_order().alias("o"), *[F.col(s) for s in STATIC_COLUMNS])))
         .alias("creation"),
        F.max(F.when(action.isin(PURCHASE, CANCEL, EXPIRE), F.struct(_order().alias("o"), F.col("new_state").alias("v"))))
         .alias("state_w"),
        F.max(F.when(action.isin(PURCHASE, RENEW), F.struct(_order().alias("o"), F.col("new_revenue").alias("v"))))
         .alias("revenue_w"),
        F.max(F.when(action == CANCEL, F.struct(_order().alias("o"), F.col("new_reason").alias("v"))))
         .alias("reason_w"),
    ]


def finish_profiles(state: DataFrame) -> DataFrame:
    """Turn per-user aggregate rows into profiles: drop users never created and writes
    earlier than the creation minute."""
    created = state.where(F.col("creation").isNotNull())
    minute = F.date_trunc("minute", F.col("creation.o.event_ts"))

    def kept(w: str) -> Column:
        return F.when(F.col(f"{w}.o.event_ts") >= minute, F.col(f"{w}.v"))

    return created.select(
        "user_id",
        *[F.col(f"creation.{s}").alias(s) for s in STATIC_COLUMNS],
        kept("revenue_w").cast(schemas.MONEY).alias("profile_total_revenue_usd"),
        kept("reason_w").alias("cancellation_reason"),
        kept("state_w").alias("state"),
        F.col("creation.o.event_ts").alias("created_at"),
    )


def profile_state(creations: DataFrame, writes: DataFrame) -> DataFrame:
    """Per-user aggregate state (one row per user seen), before ``finish_profiles``."""
    return profile_inputs(creations, writes).groupBy("user_id").agg(*profile_state_aggregates())


def billing_creation_events(subscription_events: DataFrame) -> DataFrame:
    """Creation events found in the billing feed; they carry no static columns."""
    return (subscription_events
            .where(F.col("event_name").isin(*schemas.CREATION_EVENTS) & F.col("user_id").isNotNull())
            .select(*ORDER_FIELDS, "user_id",
                    *[F.lit(None).cast("bigint" if s == "install_date" else "string").alias(s)
                      for s in STATIC_COLUMNS]))


def all_creations(subscription_events: DataFrame, valid_analytics: DataFrame) -> DataFrame:
    return creation_events(valid_analytics).unionByName(billing_creation_events(subscription_events))


def all_writes(subscription_events: DataFrame, valid_analytics: DataFrame) -> DataFrame:
    ana = valid_analytics.select(*analytics_event_columns(flatten=False))
    cols = schemas.UNIFIED_EVENT_COLUMNS
    return write_events(subscription_events.select(*cols).unionByName(ana.select(*cols)))


def build_profiles(subscription_events: DataFrame, valid_analytics: DataFrame) -> DataFrame:
    """Profiles from the whole event history of both feeds.

    ``subscription_events`` are normalized billing events; ``valid_analytics`` the
    checked analytics records (``normalize.valid_analytics``).
    """
    return profiles_with_creation_time(subscription_events, valid_analytics).select(*schemas.PROFILE_COLUMNS)


def _rows_of(events: DataFrame, static: list[Column] | None) -> DataFrame:
    """Creation and write rows of one feed in the aggregate's layout, in one projection."""
    action = F.col("action")
    statics = static if static is not None else [
        F.lit(None).cast("bigint" if s == "install_date" else "string").alias(s) for s in STATIC_COLUMNS]
    return (events.where(F.col("user_id").isNotNull() & F.col("action").isNotNull())
            .select(*ORDER_FIELDS, "user_id", "action",
                    F.when(action == PURCHASE, F.col("vendor_product_id"))
                     .when(action == CANCEL, F.lit("Cancelled"))
                     .when(action == EXPIRE, F.lit("Expired")).alias("new_state"),
                    F.when(action != CREATE, F.col("profile_total_revenue_usd")).alias("new_revenue"),
                    F.when(action != CREATE, F.col("cancellation_reason")).alias("new_reason"),
                    *statics))


def profile_rows(subscription_events: DataFrame, valid_analytics: DataFrame) -> DataFrame:
    """Every creation and write of both feeds, each feed read in a single pass."""
    billing = subscription_events.withColumn("action", action_of(F.col("event_name")))
    parsed = F.col("parsed")
    name = R.json_string_field(parsed, "$.event_name")
    analytics = (valid_analytics
                 .select(F.timestamp_micros("micros").alias("event_ts"), "source_file", "member", "record_index",
                         R.json_string_field(parsed, "$.user_id").alias("user_id"),
                         action_of(name).alias("action"), "parsed",
                         F.lit(None).cast("string").alias("vendor_product_id"),
                         F.lit(None).cast(schemas.MONEY).alias("profile_total_revenue_usd"),
                         F.lit(None).cast("string").alias("cancellation_reason")))
    created = F.col("action") == CREATE
    static = [F.when(created, c) for c in static_attributes(parsed)]
    static = [col.alias(n) for col, n in zip(static, STATIC_COLUMNS)]
    return _rows_of(billing, None).unionByName(_rows_of(analytics, static))


def profiles_with_creation_time(subscription_events: DataFrame, valid_analytics: DataFrame) -> DataFrame:
    """``build_profiles`` plus ``created_at``, the time of the creating event."""
    state = profile_rows(subscription_events, valid_analytics).groupBy("user_id").agg(*profile_state_aggregates())
    return finish_profiles(state)


def state_summary(profiles: DataFrame) -> DataFrame:
    """Users per subscription state with their exact revenue total and null-revenue count."""
    return profiles.groupBy("state").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum("profile_total_revenue_usd").cast(schemas.MONEY).alias("total_revenue"),
        F.count_if(F.col("profile_total_revenue_usd").isNull()).alias("null_revenue"),
    )
