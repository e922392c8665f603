"""Jobs over the lasting event table and the stored profiles, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import history as H
from eventloom.operators import profiles as P
from eventloom.operators import snapshot as S
from eventloom.plans import profiles as jobs
from eventloom.sinks import tables as T

EVENT = ("event_id long, user_id string, event_name string, event_ts timestamp, vendor_product_id string, "
         "profile_total_revenue_usd decimal(38,9), cancellation_reason string")


def test_history_of_one_user_with_most_writes(spark):
    start = dt.datetime(2026, 3, 1, 10)
    rows = [(0, "heavy", "first_open", start, None, None, None), (1, "light", "first_open", start, None, None, None)]
    # Ten writes a minute; every other one repeats the values before it.
    rows += [(i, "heavy", "subscription_started", start + dt.timedelta(minutes=i // 10), f"p{i // 2}", Decimal(i // 2), None)
             for i in range(2, 6002)]
    rows.append((9000, "light", "subscription_expired", start + dt.timedelta(days=1), None, None, None))
    events = spark.createDataFrame(rows, EVENT).repartition(8)
    order = ["event_ts", "event_id"]
    creations = events.where("event_name = 'first_open'")
    writes = P.write_events(events, order)
    # Small partitions would be merged into one block; keep them apart, as large ones are.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = H._ordered_blocks(creations, writes, order).where("user_id = 'heavy'").select("block").distinct().count()
        got = {(r.user_id, r.version): r for r in H.profile_state_history(creations, writes, order).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert blocks > 4
    heavy = [got["heavy", v] for v in range(1, 3002)]
    assert len(got) == 3001 + 2
    assert [r.state for r in heavy] == [None] + [f"p{i}" for i in range(1, 3001)]
    assert all(a.valid_to == b.valid_from for a, b in zip(heavy, heavy[1:])) and heavy[-1].valid_to is None
    assert got["light", 2].state == "Expired"


def _files(table):
    return {r[0] for r in table.select(F.input_file_name()).distinct().collect()}


def test_day_is_rewritten_alone_and_read_alone(spark, small_dir, capsys):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "events")
    table = jobs.partition_event_table(spark, small_dir, path)
    before, files = table.count(), _files(table)
    day = table.agg(F.max("event_date")).first()[0]
    one_day = table.where(F.col("event_date") == F.lit(day))
    one_day.explain()
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out
    own = _files(one_day)
    assert own and all(f"event_date={day}" in f for f in own)
    T.write_days(spark.read.parquet(f"{small_dir}/stored_events.parquet").where(F.to_date("event_ts") == F.lit(day)), path)
    again = spark.read.parquet(path)
    assert again.count() == before
    assert files - own == {f for f in _files(again) if f"event_date={day}" not in f}


def test_change_feed_brings_a_copy_up_to_date(spark, small_dir):
    merged = jobs.merged_profiles(spark, small_dir).checkpoint()
    stored = spark.read.parquet(f"{small_dir}/profile_snapshot.parquet")
    columns = schemas.PROFILE_COLUMNS
    feed = S.change_feed(merged, stored).collect()
    copy = {r.user_id: tuple(r) for r in stored.select(*columns).collect()}
    for r in feed:
        assert (r.change == "insert") == (r.user_id not in copy) == (r.changed_columns is None)
        new = tuple(r[c] for c in columns)
        if r.changed_columns is not None:
            old = copy[r.user_id]
            assert r.changed_columns == [c for i, c in enumerate(columns) if old[i] != new[i]]
        copy[r.user_id] = new
    assert feed and copy == {r.user_id: tuple(r) for r in merged.select(*columns).collect()}
