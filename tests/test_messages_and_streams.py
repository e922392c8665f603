from __future__ import annotations

import base64
import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import messages as MS
from eventloom.operators import normalize as N
from eventloom.operators import ingest as I
from eventloom.streaming import jobs as streams

PUBLISHED = dt.datetime(2026, 3, 2, 0, 0, 0)


def messages(spark, payloads):
    rows = [(i, PUBLISHED, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TRIGGER_MESSAGES)


def write_file(df, path: str) -> None:
    """Write a small DataFrame as one Parquet file, the way a table lands in its folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    frame = df.toPandas()
    for name in frame.columns:
        if str(frame[name].dtype).startswith("datetime64"):
            frame[name] = frame[name].dt.tz_localize("UTC")
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), path, coerce_timestamps="us")


def b64(obj) -> str:
    text = obj if isinstance(obj, (str, bytes)) else json.dumps(obj)
    raw = text if isinstance(text, bytes) else text.encode()
    return base64.b64encode(raw).decode()


def test_decode_steps(spark):
    good = {"user_id": "u", "event_name": "subscription_started", "event_datetime": 1772329020,
            "vendor_product_id": "p", "total_revenue_usd": 4.99, "source": "subscription"}
    payloads = [b64(good), "not base64!", b64(b"\xff\xfe"), b64('{"a": '), b64("[1, 2]"),
                b64(dict(good, profile_total_revenue_usd="4,99"))]
    out = {r.message_id: r for r in MS.decode_distinct(messages(spark, payloads)).collect()}
    assert out[0].error is None and out[0].revenue == Decimal("4.99") and out[0].event_datetime == 1772329020
    assert [out[i].error for i in range(1, 5)] == ["bad_base64", "bad_utf8", "bad_json", "not_object"]
    # A present but unreadable total does not fall back to the short name.
    assert out[5].error is None and out[5].revenue is None


def test_encode_then_decode_round_trip(spark):
    rows = spark.createDataFrame([
        ("f.csv", 0, "u1", "p1", "subscription_started", "September 5, 2024, 3:07 PM", "1.25", "9.99", None, "pro"),
        ("f.csv", 1, None, "p2", "subscription_cancelled", "September 5, 2024, 4:07 PM", None, None, "too\nexpensive", None),
    ], schemas.SUBSCRIPTION_ROWS)
    events = N.normalize_subscription(rows)
    triggers = I.trigger_messages(events)
    msgs = triggers.select(F.monotonically_increasing_id().alias("message_id"),
                           F.lit(PUBLISHED).cast("timestamp").alias("publish_time"), "data")
    assert all("\n" not in r.data and "\r" not in r.data for r in msgs.collect())
    decoded = sorted(MS.decode_distinct(msgs).collect(), key=lambda r: r.event_datetime)
    assert [(r.user_id, r.event_name, r.revenue, r.cancellation_reason, r.source) for r in decoded] == [
        ("u1", "subscription_started", Decimal("9.99"), None, "subscription"),
        ("p2", "subscription_cancelled", None, "too\nexpensive", "subscription")]
    assert decoded[0].event_datetime == 1725548820


def test_stream_dedupe_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch1 = messages(spark, [b64({"a": 1}), b64({"a": 2})])
    write_file(batch1, os.path.join(base, "trigger_messages_1.parquet"))
    first = streams.stream_dedupe_messages(spark, base, out).count()
    # A redelivery of message 1 and a new message 7 arrive after a restart.
    later = spark.createDataFrame([(1, PUBLISHED, b64({"a": 2})), (7, PUBLISHED, b64({"a": 3}))],
                                  schemas.TRIGGER_MESSAGES)
    write_file(later, os.path.join(base, "trigger_messages_2.parquet"))
    result = streams.stream_dedupe_messages(spark, base, out)
    assert first == 2
    assert sorted(r.message_id for r in result.collect()) == [0, 1, 7]


def test_stream_hourly_counts_late_data_across_batches(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def recs(items):
        return spark.createDataFrame(
            [("f.zip", "m", i, json.dumps({"event_timestamp": t, "event_name": n})) for i, (t, n) in enumerate(items)],
            schemas.ANALYTICS_RECORDS)

    hour = 1772323200000000
    write_file(recs([(hour + 1, "a"), (hour + 2, "a"), (hour + 3_600_000_000, "b")]),
               os.path.join(base, "analytics_records_1.parquet"))
    streams.stream_event_counts_hourly(spark, base, out)
    # A late record for the first hour arrives in a later run.
    write_file(recs([(hour + 5, "a")]), os.path.join(base, "analytics_records_2.parquet"))
    result = {(r.window_start, r.event_name): r.events for r in streams.stream_event_counts_hourly(spark, base, out).collect()}
    assert sorted(result.values()) == [1, 3]


def test_stream_profiles_equal_a_rebuild_after_a_restart(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    backlog = spark.read.parquet(f"{small_dir}/trigger_messages.parquet")
    path = os.path.join(base, "trigger_messages.parquet")
    backlog.where("message_id % 2 = 0").coalesce(1).write.parquet(path)
    streams.stream_profile_updates(spark, base, out).collect()
    # The whole backlog follows after a restart, so half of it is delivered again.
    backlog.coalesce(1).write.mode("append").parquet(path)
    got = sorted(map(tuple, streams.stream_profile_updates(spark, base, out).collect()), key=repr)
    assert got and got == sorted(map(tuple, MS.profiles_from_messages(backlog).collect()), key=repr)
