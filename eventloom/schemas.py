"""Declared schemas of the tables the engine reads and writes.

Inputs are read with these schemas instead of inferring them, so a scan only
decodes the columns a job selects and a malformed file cannot change a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

# Raw inputs -----------------------------------------------------------------

OBJECT_NOTICES = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

LANDED_OBJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The eight data columns of a billing export row, in their usual order.
SUBSCRIPTION_DATA_COLUMNS = [
    "user_id", "profile_id", "Event_Name", "event_datetime", "proceeds_usd",
    "profile_total_revenue_usd", "cancellation_reason", "vendor_product_id",
]

SUBSCRIPTION_ROWS = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("record_index", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SUBSCRIPTION_DATA_COLUMNS]
)

ANALYTICS_RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("record_index", T.LongType()),
    T.StructField("record", T.StringType()),
])

TRIGGER_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

# Published messages: what the profile updater reads, and the place of the event in its export.
OUTBOX = T.StructType([
    *TRIGGER_MESSAGES.fields,
    T.StructField("user_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("record_index", T.LongType()),
])

PROFILE_COLUMNS = [
    "user_id", "city", "region", "country", "os", "app_version", "install_date",
    "device", "os_version", "profile_total_revenue_usd", "cancellation_reason", "state",
]

PROFILES = T.StructType([
    T.StructField("user_id", T.StringType(), True, {"comment": "app user id of the creation event; the key"}),
    T.StructField("city", T.StringType(), True, {"comment": "geo.city of the creation event"}),
    T.StructField("region", T.StringType(), True, {"comment": "geo.region of the creation event"}),
    T.StructField("country", T.StringType(), True, {"comment": "geo.country of the creation event"}),
    T.StructField("os", T.StringType(), True, {"comment": "platform of the creation event"}),
    T.StructField("app_version", T.StringType(), True, {"comment": "app_info.version of the creation event"}),
    T.StructField("install_date", T.LongType(), True, {"comment": "user_first_touch_timestamp, epoch microseconds"}),
    T.StructField("device", T.StringType(), True, {"comment": "marketing name on Android, model name on iOS"}),
    T.StructField("os_version", T.StringType(), True, {"comment": "device.operating_system_version"}),
    T.StructField("profile_total_revenue_usd", MONEY, True, {"comment": "total of the last purchase or renewal"}),
    T.StructField("cancellation_reason", T.StringType(), True, {"comment": "reason of the last cancellation"}),
    T.StructField("state", T.StringType(), True, {"comment": "product id, Cancelled, Expired or null"}),
])

PROFILE_SNAPSHOT = T.StructType(
    PROFILES.fields + [T.StructField("updated_at", T.TimestampType(), True, {"comment": "time of the last change"})]
)

# Unified events ----------------------------------------------------------------

UNIFIED_EVENT_COLUMNS = [
    "source", "source_file", "member", "record_index", "user_id", "event_name",
    "event_datetime", "proceeds_usd", "profile_total_revenue_usd", "cancellation_reason",
    "vendor_product_id", "event_parameters", "event_ts",
]

UNIFIED_EVENTS = T.StructType([
    T.StructField("source", T.StringType(), True, {"comment": "subscription or analytics"}),
    T.StructField("source_file", T.StringType(), True, {"comment": "export file the event came from"}),
    T.StructField("member", T.StringType(), True, {"comment": "archive member; null for billing rows"}),
    T.StructField("record_index", T.LongType(), True, {"comment": "0-based record position in file or member"}),
    T.StructField("user_id", T.StringType(), True, {"comment": "app user id (billing: profile_id when absent)"}),
    T.StructField("event_name", T.StringType(), True, {"comment": "Event_Name (billing) or event_name (analytics)"}),
    T.StructField("event_datetime", T.LongType(), True, {"comment": "epoch seconds (billing), microseconds (analytics)"}),
    T.StructField("proceeds_usd", MONEY, True, {"comment": "billing proceeds"}),
    T.StructField("profile_total_revenue_usd", MONEY, True, {"comment": "billing running total"}),
    T.StructField("cancellation_reason", T.StringType(), True, {"comment": "billing cancellation reason"}),
    T.StructField("vendor_product_id", T.StringType(), True, {"comment": "billing product id"}),
    T.StructField("event_parameters", T.StringType(), True, {"comment": "flattened analytics record, JSON object text"}),
    T.StructField("event_ts", T.TimestampType(), True, {"comment": "event time as a timestamp"}),
])

ENRICHED_EVENTS = T.StructType(
    [f for f in UNIFIED_EVENTS.fields if f.name in ("source", "source_file", "member", "record_index", "user_id", "event_name", "event_datetime")]
    + [T.StructField(c, T.StringType(), True, {"comment": "from the user's stored profile"})
       for c in ("city", "region", "country", "os", "app_version", "state")])

ERROR_ROWS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("record_index", T.LongType()),
    T.StructField("row", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Lifecycle event names -------------------------------------------------------

CREATION_EVENTS = ("first_open", "first_event")
PURCHASE_EVENTS = ("subscription_started", "non_subscription_purchase")
RENEWAL_EVENT = "subscription_renewed"
CANCELLATION_EVENT = "subscription_cancelled"
EXPIRY_EVENT = "subscription_expired"
HANDLED_EVENTS = CREATION_EVENTS + PURCHASE_EVENTS + (RENEWAL_EVENT, CANCELLATION_EVENT, EXPIRY_EVENT)
