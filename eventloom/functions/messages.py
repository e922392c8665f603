"""Encode events as profile-update messages and decode them again.

A message body is UTF-8 JSON object text, carried as standard base64 without line
breaks. Decoding checks each step and reports the first one that fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.functions import text as X

# Keys of a message body, as the profile updater reads them.
MESSAGE_KEYS = [
    "user_id", "event_name", "event_datetime", "city", "region", "country", "os", "app_version",
    "state", "event_parameters", "proceeds_usd", "profile_total_revenue_usd", "cancellation_reason",
    "vendor_product_id", "source",
]

_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def encode_event(event_parameters: Column | None = None) -> Column:
    """Base64 (no line breaks) of the event as UTF-8 JSON text with every message key.

    Profile columns are null; event_parameters is embedded as a JSON object; amounts
    are decimal text. Expects unified event columns.
    """
    params = F.try_parse_json(F.col("event_parameters")) if event_parameters is None else event_parameters
    null = F.lit(None).cast("string")
    body = F.struct(
        F.col("user_id"), F.col("event_name"), F.col("event_datetime"),
        null.alias("city"), null.alias("region"), null.alias("country"), null.alias("os"),
        null.alias("app_version"), null.alias("state"), params.alias("event_parameters"),
        F.col("proceeds_usd").cast("string").alias("proceeds_usd"),
        F.col("profile_total_revenue_usd").cast("string").alias("profile_total_revenue_usd"),
        F.col("cancellation_reason"), F.col("vendor_product_id"), F.col("source"),
    )
    text = F.to_json(body, {"ignoreNullFields": "false"})
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def decode_steps(data: Column) -> dict[str, Column]:
    """Decoded message parts: ``text``, ``parsed`` (variant) and ``error``."""
    well_formed = data.rlike(_BASE64)
    raw = F.when(well_formed, F.unbase64(data))
    text = raw.cast("string")
    utf8_ok = F.is_valid_utf8(text)
    parsed = F.when(utf8_ok, R.parse_record(text))
    is_object = text.rlike(r"^[ \t\r\n]*\{")
    error = (F.when(~well_formed, "bad_base64")
             .when(~utf8_ok, "bad_utf8")
             .when(parsed.isNull(), "bad_json")
             .when(~is_object, "not_object"))
    return {"parsed": F.when(error.isNull(), parsed), "error": error}


def _amount(parsed: Column, key: str) -> Column:
    value = R.variant_field(parsed, f"$.{key}")
    kind = R.variant_type(value)
    return (F.when(kind == "STRING", X.parse_amount(F.try_variant_get(value, "$", "string")))
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
                  | (kind == "DOUBLE") | (kind == "FLOAT"),
                  F.try_variant_get(value, "$", "decimal(38,9)")))


def message_fields(parsed: Column) -> list[Column]:
    """Typed payload fields of a decoded message."""
    present = R.variant_field(parsed, "$.profile_total_revenue_usd").isNotNull()
    revenue = F.when(present, _amount(parsed, "profile_total_revenue_usd")).otherwise(
        _amount(parsed, "total_revenue_usd"))
    ts = R.variant_field(parsed, "$.event_datetime")
    return [
        R.json_string_field(parsed, "$.user_id").alias("user_id"),
        R.json_string_field(parsed, "$.event_name").alias("event_name"),
        F.when(R.variant_type(ts).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
               F.try_variant_get(ts, "$", "bigint")).alias("event_datetime"),
        R.json_string_field(parsed, "$.vendor_product_id").alias("vendor_product_id"),
        revenue.cast(schemas.MONEY).alias("revenue"),
        R.json_string_field(parsed, "$.cancellation_reason").alias("cancellation_reason"),
        R.json_string_field(parsed, "$.source").alias("source"),
    ]


def message_static_attributes(parsed: Column) -> list[Column]:
    """Static profile columns from a message's flattened event_parameters object."""
    def p(key: str) -> Column:
        return R.json_text_field(parsed, f"$.event_parameters.{key}")

    platform = p("platform")
    return [
        p("geo_city").alias("city"), p("geo_region").alias("region"), p("geo_country").alias("country"),
        platform.alias("os"), p("app_info_version").alias("app_version"),
        F.try_variant_get(parsed, "$.event_parameters.user_first_touch_timestamp", "bigint").alias("install_date"),
        F.when(F.upper(platform) == "ANDROID", p("device_mobile_marketing_name"))
         .when(F.upper(platform) == "IOS", p("device_mobile_model_name")).alias("device"),
        p("device_operating_system_version").alias("os_version"),
    ]


def message_event_ts(source: Column, event_datetime: Column) -> Column:
    """Event time of a message: seconds for billing events, microseconds otherwise."""
    micros = F.when(source == "subscription", F.try_multiply(event_datetime, F.lit(1_000_000))).otherwise(
        event_datetime)
    return F.timestamp_micros(micros)
