"""Normalize billing rows and analytics records into unified events, and quarantine the rest.

Billing rows are text as exported; a row is valid when its time reads and each
amount is null or plain decimal text. Analytics records are JSON text; a record
is valid when it is a JSON object whose event_timestamp is an integer or a digit
string. Valid and rejected rows come from the same checked projection, so every
input row lands on exactly one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.functions import text as X

SUBSCRIPTION = "subscription"
ANALYTICS = "analytics"

SKIP_RECORD = "skip_record"
STOP_MEMBER = "stop_member"

def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_money() -> Column:
    return F.lit(None).cast(schemas.MONEY)


# Billing rows -------------------------------------------------------------------

def check_subscription_rows(rows: DataFrame) -> DataFrame:
    """Add the parsed time and amounts and an ``error`` code (null when the row is valid).

    bad_timestamp is reported first, then bad_amount.
    """
    ts = X.billing_time_to_timestamp(F.col("event_datetime"))
    checked = rows.withColumns({
        "_ts": ts,
        "_proceeds": X.parse_amount(F.col("proceeds_usd")),
        "_total": X.parse_amount(F.col("profile_total_revenue_usd")),
    })
    amounts_ok = ((F.col("proceeds_usd").isNull() | F.col("_proceeds").isNotNull())
                  & (F.col("profile_total_revenue_usd").isNull() | F.col("_total").isNotNull()))
    return checked.withColumn(
        "error",
        F.when(F.col("_ts").isNull(), "bad_timestamp").when(~amounts_ok, "bad_amount"),
    )


def _subscription_event_columns(user_id: Column) -> list[Column]:
    return [
        F.lit(SUBSCRIPTION).alias("source"),
        F.col("source_file"),
        _null_str().alias("member"),
        F.col("record_index"),
        user_id.alias("user_id"),
        F.col("Event_Name").alias("event_name"),
        F.unix_seconds(F.col("_ts")).alias("event_datetime"),
        F.col("_proceeds").alias("proceeds_usd"),
        F.col("_total").alias("profile_total_revenue_usd"),
        F.col("cancellation_reason"),
        F.col("vendor_product_id"),
        _null_str().alias("event_parameters"),
        F.col("_ts").alias("event_ts"),
    ]


def normalize_subscription(rows: DataFrame, fall_back_to_profile_id: bool = True) -> DataFrame:
    """Valid billing rows as unified events (epoch-second times, exact amounts).

    user_id falls back to profile_id when it is null, unless ``fall_back_to_profile_id``
    is false (then such rows keep a null user and match no stored profile).
    """
    user = F.coalesce(F.col("user_id"), F.col("profile_id")) if fall_back_to_profile_id else F.col("user_id")
    return (check_subscription_rows(rows)
            .where(F.col("error").isNull())
            .select(*_subscription_event_columns(user)))


def subscription_row_json() -> Column:
    """The eight data columns of a billing row as JSON object text, nulls written out."""
    return F.to_json(F.struct(*[F.col(c) for c in schemas.SUBSCRIPTION_DATA_COLUMNS]),
                     {"ignoreNullFields": "false"})


def quarantine_subscription(rows: DataFrame) -> DataFrame:
    """Billing rows that do not normalize, with the raw row as JSON and an error code."""
    return (check_subscription_rows(rows)
            .where(F.col("error").isNotNull())
            .select("source_file", "record_index", subscription_row_json().alias("row"), "error"))


# Analytics records ----------------------------------------------------------------

def check_analytics_records(records: DataFrame) -> DataFrame:
    """Parse each record once and add ``parsed`` (variant), ``micros`` and ``error``.

    error is bad_json when the text is not a JSON object and bad_timestamp when
    event_timestamp is missing, null or not an integer; null for valid records.
    """
    # The variant comes out of a one-element generator: later filters on it then stay
    # above it instead of being rewritten onto the raw text, so each record is parsed once.
    parsed = records.select("*", F.inline(F.array(F.struct(R.parse_record(F.col("record")).alias("parsed")))))
    is_object = R.is_json_object(F.col("record"), F.col("parsed"))
    with_time = parsed.withColumn("micros", F.when(is_object, R.event_micros(F.col("parsed"))))
    return with_time.withColumn(
        "error",
        F.when(~is_object, "bad_json").when(F.col("micros").isNull(), "bad_timestamp"),
    )


def _stop_member_cut(checked: DataFrame) -> DataFrame:
    """First bad record_index per (source_file, member), for stop_member mode."""
    return (checked.where(F.col("error").isNotNull())
            .groupBy("source_file", "member")
            .agg(F.min("record_index").alias("_first_bad")))


def valid_analytics(records: DataFrame, mode: str = SKIP_RECORD) -> DataFrame:
    """Checked analytics records that are valid, keeping ``parsed`` for later field reads.

    In stop_member mode every record at or after a member's first bad record is dropped.
    """
    checked = check_analytics_records(records)
    valid = checked.where(F.col("error").isNull())
    if mode == STOP_MEMBER:
        cut = _stop_member_cut(checked)
        valid = (valid.join(cut, ["source_file", "member"], "left")
                 .where(F.col("_first_bad").isNull() | (F.col("record_index") < F.col("_first_bad")))
                 .drop("_first_bad"))
    elif mode != SKIP_RECORD:
        raise ValueError(f"unknown quarantine mode {mode!r}")
    return valid


def analytics_event_columns(flatten: bool = True) -> list[Column]:
    return [
        F.lit(ANALYTICS).alias("source"),
        F.col("source_file"),
        F.col("member"),
        F.col("record_index"),
        R.json_string_field(F.col("parsed"), "$.user_id").alias("user_id"),
        R.json_string_field(F.col("parsed"), "$.event_name").alias("event_name"),
        F.col("micros").alias("event_datetime"),
        _null_money().alias("proceeds_usd"),
        _null_money().alias("profile_total_revenue_usd"),
        _null_str().alias("cancellation_reason"),
        _null_str().alias("vendor_product_id"),
        (R.flattened_json("parsed") if flatten else _null_str()).alias("event_parameters"),
        F.timestamp_micros(F.col("micros")).alias("event_ts"),
    ]


def normalize_analytics(records: DataFrame, mode: str = SKIP_RECORD) -> DataFrame:
    """Valid analytics records as unified events with microsecond times and the record flattened."""
    return valid_analytics(records, mode).select(*analytics_event_columns())


def quarantine_analytics(records: DataFrame, mode: str = SKIP_RECORD) -> DataFrame:
    """Analytics records that do not normalize; ``row`` is always null.

    skip_record: one error row per bad row. stop_member: positions count once and only
    the first bad record of each member is reported.
    """
    checked = check_analytics_records(records)
    cols = ["source_file", "member", "record_index", _null_str().alias("row"), "error"]
    if mode == SKIP_RECORD:
        return checked.where(F.col("error").isNotNull()).select(*cols)
    if mode == STOP_MEMBER:
        bad = (checked.where(F.col("error").isNotNull())
               .select("source_file", "member", "record_index", "error")
               .dropDuplicates(["source_file", "member", "record_index"]))
        first = bad.groupBy("source_file", "member").agg(
            F.min(F.struct("record_index", "error")).alias("first"))
        return first.select("source_file", "member", F.col("first.record_index").alias("record_index"),
                            _null_str().alias("row"), F.col("first.error").alias("error"))
    raise ValueError(f"unknown quarantine mode {mode!r}")


# Both feeds -----------------------------------------------------------------------

def unify(subscription_events: DataFrame, analytics_events: DataFrame) -> DataFrame:
    """Bag union of the two normalized feeds; duplicates are kept."""
    cols = schemas.UNIFIED_EVENT_COLUMNS
    return subscription_events.select(*cols).unionByName(analytics_events.select(*cols))


def unified_events(subscription_rows: DataFrame, analytics_records: DataFrame,
                   flatten: bool = True, mode: str = SKIP_RECORD) -> DataFrame:
    """All valid events of both exports in the unified layout."""
    ana = valid_analytics(analytics_records, mode).select(*analytics_event_columns(flatten))
    return unify(normalize_subscription(subscription_rows), ana)


def error_rows(subscription_rows: DataFrame, analytics_records: DataFrame, mode: str = SKIP_RECORD) -> DataFrame:
    """Every rejected row of both feeds: source, lineage, row text (billing only) and error code."""
    sub = quarantine_subscription(subscription_rows).select(
        F.lit(SUBSCRIPTION).alias("source"), "source_file", _null_str().alias("member"),
        "record_index", "row", "error")
    ana = quarantine_analytics(analytics_records, mode).select(
        F.lit(ANALYTICS).alias("source"), "source_file", "member", "record_index", "row", "error")
    return sub.unionByName(ana)


ERROR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def format_error_lines(errors: DataFrame, now: Column) -> DataFrame:
    """Serialize error rows as JSON lines stamped with ``now`` in UTC, nulls written out."""
    stamp = F.date_format(now, ERROR_TIME_FORMAT)
    line = F.to_json(F.struct("source_file", "member", "record_index", "row", "error",
                              stamp.alias("timestamp")), {"ignoreNullFields": "false"})
    return errors.select("source_file", "member", "record_index", line.alias("line"))
