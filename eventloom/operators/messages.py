"""Profile-update messages: decoding, profiles rebuilt from messages and delivery delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import messages as M
from eventloom.operators import profiles as P

DECODED_COLUMNS = ["message_id", "error", "user_id", "event_name", "event_datetime", "vendor_product_id",
                   "revenue", "cancellation_reason", "source"]


def decode(messages: DataFrame, with_static: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message; fields are null and ``error`` names the failing step when
    a message cannot be read. Keeps ``publish_time`` and the columns in ``keep``."""
    steps = M.decode_steps(F.col("data"))
    parts = messages.select("message_id", "publish_time", *keep, steps["parsed"].alias("parsed"),
                            steps["error"].alias("error"))
    extra = M.message_static_attributes(F.col("parsed")) if with_static else []
    return parts.select("message_id", "publish_time", *keep, "error", *M.message_fields(F.col("parsed")), *extra)


def decode_distinct(messages: DataFrame) -> DataFrame:
    """One decoded row per message_id (redeliveries repeat the whole message)."""
    return decode(messages.dropDuplicates(["message_id"])).select(*DECODED_COLUMNS)


def _writes_and_creations(decoded: DataFrame, order: Column) -> DataFrame:
    """Rows in the layout of ``profiles.profile_inputs`` with a custom order struct ``o``."""
    action = P.action_of(F.col("event_name"))
    return (decoded.where(F.col("error").isNull() & F.col("user_id").isNotNull() & action.isNotNull())
            .select(F.col("user_id"), action.alias("action"), order.alias("o"),
                    F.when(action == P.PURCHASE, F.col("vendor_product_id"))
                     .when(action == P.CANCEL, F.lit("Cancelled"))
                     .when(action == P.EXPIRE, F.lit("Expired")).alias("new_state"),
                    F.when(action.isin(P.PURCHASE, P.RENEW), F.col("revenue")).alias("new_revenue"),
                    F.when(action == P.CANCEL, F.col("cancellation_reason")).alias("new_reason"),
                    *[F.when(action == P.CREATE, F.col(s)).alias(s) if s != "install_date"
                      else F.when(action == P.CREATE, F.col(s)).cast("bigint").alias(s)
                      for s in P.STATIC_COLUMNS]))


def message_state_aggregates() -> list[Column]:
    action = F.col("action")
    return [
        F.min(F.when(action == P.CREATE, F.struct(F.col("o"), *[F.col(s) for s in P.STATIC_COLUMNS]))).alias("creation"),
        F.max(F.when(action.isin(P.PURCHASE, P.CANCEL, P.EXPIRE), F.struct(F.col("o"), F.col("new_state").alias("v")))).alias("state_w"),
        F.max(F.when(action.isin(P.PURCHASE, P.RENEW), F.struct(F.col("o"), F.col("new_revenue").alias("v")))).alias("revenue_w"),
        F.max(F.when(action == P.CANCEL, F.struct(F.col("o"), F.col("new_reason").alias("v")))).alias("reason_w"),
    ]


def event_order() -> Column:
    """Messages in event order: event time, then message_id."""
    return F.struct(M.message_event_ts(F.col("source"), F.col("event_datetime")).alias("event_ts"),
                    F.col("message_id"))


def profile_message_rows(decoded: DataFrame) -> DataFrame:
    return _writes_and_creations(decoded, event_order())


def published_profile_state(outbox: DataFrame) -> DataFrame:
    """Per-user aggregates of published messages, in the order of the events behind them.

    Minima and maxima only: a message that comes late or again leaves the right state.
    """
    place = tuple(P.ORDER_FIELDS[1:])
    time = M.message_event_ts(F.col("source"), F.col("event_datetime")).alias("event_ts")
    rows = _writes_and_creations(decode(outbox, with_static=True, keep=place), F.struct(time, *place))
    return rows.groupBy("user_id").agg(*message_state_aggregates())


def profiles_from_message_state(state: DataFrame) -> DataFrame:
    """Profiles from per-user message aggregates in event order (minute rule applies)."""
    created = state.where(F.col("creation").isNotNull())
    minute = F.date_trunc("minute", F.col("creation.o.event_ts"))

    def kept(w: str) -> Column:
        return F.when(F.col(f"{w}.o.event_ts") >= minute, F.col(f"{w}.v"))

    return created.select(
        "user_id", *[F.col(f"creation.{s}").alias(s) for s in P.STATIC_COLUMNS],
        kept("revenue_w").cast(schemas.MONEY).alias("profile_total_revenue_usd"),
        kept("reason_w").alias("cancellation_reason"), kept("state_w").alias("state"))


def profiles_from_messages(messages: DataFrame) -> DataFrame:
    """Profiles from the message backlog in event order, each message_id once."""
    decoded = decode(messages.dropDuplicates(["message_id"]), with_static=True)
    state = profile_message_rows(decoded).groupBy("user_id").agg(*message_state_aggregates())
    return profiles_from_message_state(state)


def profiles_in_arrival_order(messages: DataFrame) -> DataFrame:
    """Profiles as one update per message in arrival order (publish_time, message_id) would leave them.

    The first creation inserts; updates that arrive before it are lost; no minute rule.
    Redelivered copies are identical, so applying them again changes nothing.
    """
    decoded = decode(messages, with_static=True)
    order = F.struct(F.col("publish_time"), F.col("message_id"))
    state = _writes_and_creations(decoded, order).groupBy("user_id").agg(*message_state_aggregates())
    created = state.where(F.col("creation").isNotNull())

    def kept(w: str) -> Column:
        return F.when(F.col(f"{w}.o") > F.col("creation.o"), F.col(f"{w}.v"))

    return created.select(
        "user_id", *[F.col(f"creation.{s}").alias(s) for s in P.STATIC_COLUMNS],
        kept("revenue_w").cast(schemas.MONEY).alias("profile_total_revenue_usd"),
        kept("reason_w").alias("cancellation_reason"), kept("state_w").alias("state"))


def delivery_delay_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 of publish time minus event time, per feed.

    ``percentile_approx`` returns observed values whose rank error is at most
    n / accuracy, far inside one percent of n.
    """
    decoded = decode(messages.dropDuplicates(["message_id"])).where(
        F.col("error").isNull() & F.col("source").isNotNull() & F.col("event_datetime").isNotNull())
    event_ts = M.message_event_ts(F.col("source"), F.col("event_datetime"))
    delay = (F.unix_micros("publish_time") - F.unix_micros(event_ts)) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (decoded.groupBy("source").agg(q.alias("q"))
            .select("source", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
