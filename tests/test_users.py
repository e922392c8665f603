"""Erasure of users and subscription lives, on rows made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import tempfile

import pytest

from eventloom import schemas
from eventloom.operators.renewals import renewal_curve
from eventloom.plans import users
from eventloom.sinks import buckets

T0 = dt.datetime(2026, 3, 1)
EVENTS = "event_id long, user_id string, event_name string, vendor_product_id string, event_ts timestamp"


@pytest.fixture
def tables(spark):
    """A folder with two users, of whom ``gone`` is to be erased."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))

    def record(**fields):
        return json.dumps({"event_timestamp": "1772323200000000", "event_name": "screen_view", **fields})

    def billing(at, user, profile, time="March 5, 2026, 3:07 PM"):
        known = {"source_file": "a.csv", "record_index": at, "user_id": user, "profile_id": profile, "Event_Name": "trial_started", "event_datetime": time}
        return tuple(known.get(f.name) for f in schemas.SUBSCRIPTION_ROWS.fields)

    def message(n, payload):
        return n, T0, base64.b64encode(payload.encode()).decode()

    write("profile_snapshot", [tuple({"user_id": u, "state": s, "updated_at": T0}.get(f.name) for f in schemas.PROFILE_SNAPSHOT.fields)
                               for u, s in (("gone", "Expired"), ("stays", None))], schemas.PROFILE_SNAPSHOT)
    write("stored_events", [(i, u, "x", None, T0) for i, u in enumerate(["gone", "gone", "stays", None, *[f"u{i}" for i in range(40)]])], EVENTS)
    write("trigger_messages", [message(1, '{"user_id": "gone"}'), message(1, '{"user_id": "gone"}'), message(2, '{"user_id": "stays"}'),
                               message(3, '["gone"]'), (4, T0, "gone")], schemas.TRIGGER_MESSAGES)
    write("subscription_rows", [billing(0, "gone", "p1"), billing(1, None, "p1", "never"), billing(2, "stays", "p2"), billing(3, None, "p2"),
                                billing(4, "gone", "p3"), billing(5, "stays", "p3"), billing(6, None, "p3"), billing(7, None, None)], schemas.SUBSCRIPTION_ROWS)
    write("analytics_records", [("a.zip", "m", i, r) for i, r in enumerate([
        record(user_id="gone", user_pseudo_id="d"), record(user_pseudo_id="d"), record(user_pseudo_id="e"), '{"user_id": "gone"', record(user_id=7)])],
        schemas.ANALYTICS_RECORDS)
    return base


def test_erased_users_leave_all_tables(spark, tables):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = spark.read.parquet(f"{tables}/stored_events.parquet")
    buckets.write_buckets(before, f"{out}/stored_events")
    files = set(buckets.read_buckets(spark, f"{out}/stored_events", before.schema).inputFiles())
    assert [tuple(r) for r in users.erase_users(spark, tables, output_root=out).collect()] == [("gone", 2, 2, 3, 2)]

    after = buckets.read_buckets(spark, f"{out}/stored_events", before.schema)
    assert after.count() == 42 and len(files - set(after.inputFiles())) == 1  # one bucket was rewritten
    left = {name: spark.read.parquet(f"{out}/{name}/version=0") for name in ("profile_snapshot", *users.ERASED_FROM[1:])}
    assert {name: rows.count() for name, rows in left.items()} == {
        "profile_snapshot": 1, "trigger_messages": 3, "subscription_rows": 5, "analytics_records": 3}
    assert left["subscription_rows"].columns == schemas.SUBSCRIPTION_ROWS.fieldNames()
    assert sorted(r.record_index for r in left["subscription_rows"].collect()) == [2, 3, 5, 6, 7]

    for name, rows in left.items():  # the law: nothing is left to erase
        rows.write.parquet(f"{out}/again/{name}.parquet")
    after.write.parquet(f"{out}/again/stored_events.parquet")
    assert [tuple(r) for r in users.erase_users(spark, f"{out}/again", ["gone", "nobody", "gone"]).orderBy("user_id").collect()] == [
        ("gone", 0, 0, 0, 0), ("nobody", 0, 0, 0, 0)]


def test_renewals_of_one_user_in_many_blocks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    life = ["renewed", "started", "renewed", "renewed", "expired", "renewed", "started", "expired", "started", "renewed", "renewed", "renewed", "renewed"]
    rows = [(i, "u", f"subscription_{name}", None, T0 + dt.timedelta(minutes=i // 2)) for i, name in enumerate(life)]
    rows += [(99, "v", "subscription_started", "p", T0), (100, "v", "Subscription_Renewed", "p", T0), (101, None, "subscription_started", "p", T0)]
    got = {tuple(r) for r in renewal_curve(spark.createDataFrame(rows, EVENTS)).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {(None, 0, 3, 1, 0), (None, 1, 2, 0, 0), (None, 2, 2, 0, 0), (None, 3, 2, 1, 0), (None, 4, 1, 0, 1), ("p", 0, 1, 0, 1)}
