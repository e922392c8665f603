"""Reports over unified events and profiles.

Each report is one or two grouped aggregations. Where a report needs a per-key
figure next to the rows (the latest event of a file, a profile's creation time),
the figure is aggregated first and joined back on its key, rather than computed
with a window, so a key holding a large share of the rows never lands whole in
one sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R


def event_date() -> Column:
    return F.to_date(F.col("event_ts"))


def daily_active_users(analytics_events: DataFrame) -> DataFrame:
    return (analytics_events.groupBy(event_date().alias("event_date"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("user_id").isNull()).alias("anonymous_events")))


def daily_event_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(event_date().alias("event_date"), "source", "event_name")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


PAID_EVENTS = ("subscription_started", "subscription_renewed", "non_subscription_purchase")


def revenue_by_product_daily(billing_events: DataFrame) -> DataFrame:
    return (billing_events.where(F.col("event_name").isin(*PAID_EVENTS))
            .groupBy(event_date().alias("event_date"), "vendor_product_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("proceeds_usd").cast(schemas.MONEY).alias("proceeds"),
                 F.count_distinct("user_id").alias("users")))


def cancellation_reason_counts(billing_events: DataFrame) -> DataFrame:
    return (billing_events.where(F.col("event_name") == schemas.CANCELLATION_EVENT)
            .groupBy("cancellation_reason")
            .agg(F.count(F.lit(1)).alias("cancellations"), F.count_distinct("user_id").alias("users")))


def install_cohort_retention(profiles: DataFrame, analytics_events: DataFrame, days: int = 30) -> DataFrame:
    """Per install-day cohort and day offset 0..days, how many cohort users were active."""
    cohorts = profiles.select("user_id", F.to_date("created_at").alias("cohort_date"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    active_days = (analytics_events.where(F.col("user_id").isNotNull())
                   .select("user_id", event_date().alias("active_date")).distinct())
    offsets = (cohorts.join(active_days, "user_id")
               .select("cohort_date", F.datediff("active_date", "cohort_date").alias("day_n"))
               .where(F.col("day_n").between(0, days)))
    counts = offsets.groupBy("cohort_date", "day_n").agg(F.count(F.lit(1)).alias("active_users"))
    return (counts.join(sizes, "cohort_date")
            .select("cohort_date", F.col("day_n").cast("int").alias("day_n"), "cohort_users", "active_users"))


def time_to_first_purchase(profiles: DataFrame, billing_events: DataFrame) -> DataFrame:
    # Billing times are whole minutes: few distinct ones are left of a user with very many rows.
    purchases = (billing_events.where(F.col("event_name").isin(*schemas.PURCHASE_EVENTS)
                                      & F.col("user_id").isNotNull())
                 .select("user_id", "event_ts").distinct())
    joined = (profiles.select("user_id", "created_at").join(purchases, "user_id")
              .where(F.col("event_ts") >= F.date_trunc("minute", F.col("created_at"))))
    first = joined.groupBy("user_id", "created_at").agg(F.min("event_ts").alias("first_purchase_at"))
    micros = F.unix_micros("first_purchase_at") - F.unix_micros("created_at")
    return first.select("user_id", "created_at", "first_purchase_at",
                        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("seconds"))


def trial_conversion(billing_events: DataFrame, window_seconds: int = 7 * 86400) -> DataFrame:
    trials = (billing_events.where((F.col("event_name") == "trial_started") & F.col("user_id").isNotNull())
              .groupBy("user_id", "vendor_product_id").agg(F.min("event_ts").alias("trial_ts")))
    starts = (billing_events.where((F.col("event_name") == "subscription_started") & F.col("user_id").isNotNull())
              .select(F.col("user_id").alias("s_user"), F.col("vendor_product_id").alias("s_product"),
                      F.col("event_ts").alias("start_ts")).distinct())
    hits = (trials.join(starts, (trials.user_id == starts.s_user)
                        & trials.vendor_product_id.eqNullSafe(starts.s_product))
            .where((F.col("start_ts") >= F.col("trial_ts"))
                   & (F.col("start_ts") <= F.col("trial_ts") + F.make_dt_interval(secs=F.lit(window_seconds))))
            .select("user_id", "vendor_product_id").distinct()
            .withColumn("converted", F.lit(True)))
    # A null product is a product of its own: pairs match null-safely.
    pairs = trials.alias("t").join(
        hits.alias("h"),
        (F.col("t.user_id") == F.col("h.user_id")) & F.col("t.vendor_product_id").eqNullSafe(F.col("h.vendor_product_id")),
        "left")
    return (pairs.groupBy(F.col("t.vendor_product_id").alias("vendor_product_id"))
            .agg(F.count(F.lit(1)).alias("trial_users"),
                 F.count_if(F.col("h.converted").isNotNull()).alias("converted_users")))


def top_users_by_events(analytics_events: DataFrame, k: int = 100) -> DataFrame:
    """The k users with most events; a distributed top-k, then ranks over those k rows."""
    counts = (analytics_events.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "events")


def app_version_adoption(valid_analytics: DataFrame) -> DataFrame:
    events = valid_analytics.select(
        F.to_date(F.timestamp_micros("micros")).alias("event_date"),
        R.json_text_field(F.col("parsed"), "$.app_info.version").alias("app_version"),
        R.json_string_field(F.col("parsed"), "$.user_id").alias("user_id"))
    return (events.groupBy("event_date", "app_version")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")))


def orphan_events_by_source(events: DataFrame, profiles: DataFrame) -> DataFrame:
    known = profiles.select("user_id", F.lit(True).alias("_known"))
    tagged = events.select("source", "user_id").join(known, "user_id", "left")
    orphan = F.col("_known").isNull()
    return (tagged.groupBy("source")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(orphan).alias("orphan_events"),
                 F.count_distinct(F.when(orphan, F.col("user_id"))).alias("orphan_users")))


def profile_revenue_reconciliation(profiles: DataFrame, billing_events: DataFrame) -> DataFrame:
    per_user = (billing_events.where(F.col("event_name").isin(*PAID_EVENTS) & F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("purchases"),
                     F.sum("proceeds_usd").cast(schemas.MONEY).alias("proceeds_sum")))
    return (profiles.select("user_id", "profile_total_revenue_usd").join(per_user, "user_id")
            .select("user_id", "profile_total_revenue_usd", "purchases", "proceeds_sum"))


def file_ingest_audit(checked_rows: DataFrame) -> DataFrame:
    """checked_rows: source, source_file, error, event_ts (null unless valid)."""
    valid = F.col("error").isNull()
    return (checked_rows.groupBy("source_file", "source")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(valid).alias("valid"),
                 F.count_if(~valid).alias("rejected"),
                 F.min(F.when(valid, F.col("event_ts"))).alias("min_event_ts"),
                 F.max(F.when(valid, F.col("event_ts"))).alias("max_event_ts")))


def error_summary_by_code(errors: DataFrame) -> DataFrame:
    return (errors.groupBy("source", "error")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("source_file").alias("files")))


BILLING_COPY_KEY = ["user_id", "event_name", "event_datetime", "proceeds_usd",
                    "profile_total_revenue_usd", "cancellation_reason", "vendor_product_id"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """Keep one event per set of copies: the one with the smallest lineage.

    Billing copies agree on every billing field; analytics copies have parameters that are equal
    as JSON, however numbers and characters are spelled. Events are dealt out by a hash of that
    content before they are grouped: grouping sorts whole events, and a task that reads a file
    has far more of them than one that gets its share of the hashes.
    """
    lineage = ["source_file", "member", "record_index"]
    rest = [c for c in schemas.UNIFIED_EVENT_COLUMNS if c not in lineage]
    parameters = F.coalesce(F.to_json(F.try_parse_json("event_parameters")), F.col("event_parameters"))
    key = F.when(F.col("source") == "analytics", parameters).otherwise(
        F.to_json(F.struct(*[F.col(c) for c in BILLING_COPY_KEY]), {"ignoreNullFields": "false"}))
    keyed = events.withColumn("_key", F.sha2(F.coalesce(key, F.lit("")), 256))
    first = keyed.repartition("source", "_key").groupBy("source", "_key").agg(
        F.min(F.struct(*[F.col(c) for c in lineage + rest if c != "source"])).alias("e"))
    return first.select("source", *[F.col(f"e.{c}").alias(c) for c in schemas.UNIFIED_EVENT_COLUMNS if c != "source"]) \
        .select(*schemas.UNIFIED_EVENT_COLUMNS)


def late_arrival_report(events: DataFrame, lateness_seconds: int = 86400) -> DataFrame:
    latest = events.groupBy("source_file").agg(F.max("event_ts").alias("_latest"))
    tagged = events.select("source", "source_file", "event_ts").join(latest, "source_file")
    late = F.unix_micros("event_ts") < F.unix_micros("_latest") - F.lit(lateness_seconds * 1_000_000)
    return (tagged.groupBy("source", event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events")))


def event_param_key_inventory(valid_analytics: DataFrame) -> DataFrame:
    """(event_name, param key, value kind) triples, counted once per event row carrying them."""
    params = F.try_variant_get(F.col("parsed"), "$.event_params", "array<variant>")
    pairs = F.array_distinct(F.flatten(F.filter(F.transform(params, lambda p: F.transform(
        F.map_keys(F.map_filter(F.try_variant_get(p, "$.value", "map<string,variant>"),
                                lambda k, v: ~F.is_variant_null(v))),
        lambda kind: F.struct(F.try_variant_get(p, "$.key", "string").alias("param_key"), kind.alias("value_kind")))),
        lambda kinds: kinds.isNotNull())))
    rows = valid_analytics.select(R.json_string_field(F.col("parsed"), "$.event_name").alias("event_name"),
                                  F.explode(pairs).alias("pair"))
    return (rows.groupBy("event_name", F.col("pair.param_key").alias("param_key"),
                         F.col("pair.value_kind").alias("value_kind"))
            .agg(F.count(F.lit(1)).alias("records")))


def approx_distinct_users_daily(analytics_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (relative standard deviation ``rsd``)."""
    return (analytics_events.groupBy(event_date().alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def cohort_lifetime_value(profiles: DataFrame, purchases: DataFrame, last_day: Column, days: int = 30) -> DataFrame:
    """Payers and revenue of each install day and country, up to each of the first ``days`` days.

    ``profiles`` carry ``created_at``; ``purchases`` are free of copies. Purchases are summed per
    user and day before they meet the profiles. Days after ``last_day`` give no row.
    """
    cohorts = profiles.select("user_id", F.to_date("created_at").alias("cohort_date"), "country")
    daily = (purchases.where(F.col("user_id").isNotNull()).groupBy("user_id", event_date().alias("day"))
             .agg(F.sum("proceeds_usd").alias("revenue")))
    bought = (daily.join(cohorts, "user_id").withColumn("day_n", F.datediff("day", "cohort_date"))
              .where(F.col("day_n").between(0, days)))
    is_first = F.col("day_n") == F.min("day_n").over(Window.partitionBy("user_id"))
    none = F.lit(0).cast("bigint")
    facts = (cohorts.select("cohort_date", "country", F.lit(0).alias("day_n"), F.lit(1).cast("bigint").alias("profiles"),
                            none.alias("payers"), F.lit(0).cast(schemas.MONEY).alias("revenue"))
             .unionByName(bought.select("cohort_date", "country", "day_n", none.alias("profiles"),
                                        is_first.cast("bigint").alias("payers"), F.col("revenue").cast(schemas.MONEY).alias("revenue"))))
    sums = [F.sum("profiles").alias("profiles"), F.sum("payers").alias("payers"), F.sum("revenue").cast(schemas.MONEY).alias("revenue")]
    # What happened on a day counts for that day and all later ones.
    return (facts.groupBy("cohort_date", "country", "day_n").agg(*sums)
            .withColumn("day_n", F.explode(F.sequence("day_n", F.lit(days))))
            .where(F.date_add("cohort_date", F.col("day_n")) <= last_day)
            .groupBy("cohort_date", "country", "day_n").agg(*sums))


def screen_views(valid_analytics: DataFrame, *kept: Column) -> DataFrame:
    """The screen of every view, beside the columns ``kept`` of its event."""
    params = F.try_variant_get(F.col("parsed"), "$.event_params", "array<variant>")
    screens = F.filter(F.transform(params, lambda p: F.when(
        F.try_variant_get(p, "$.key", "string") == "screen_name",
        F.when(R.variant_type(F.try_variant_get(p, "$.value.string_value", "variant")) == "STRING",
               F.try_variant_get(p, "$.value.string_value", "string")))),
        lambda s: s.isNotNull())
    return valid_analytics.select(*kept, F.explode(screens).alias("screen"))


def top_screens(valid_analytics: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed screens. Counts are exact (grouped with map-side combining),
    which is within any error bound a sketch would be held to."""
    counts = screen_views(valid_analytics).groupBy("screen").agg(F.count(F.lit(1)).cast("double").alias("count_estimate"))
    return counts.orderBy(F.col("count_estimate").desc(), F.col("screen").asc()).limit(k)
