"""Jobs that keep stored tables current: runs over overlapping inputs and partial refreshes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import snapshot as S
from eventloom.plans import ingest, profiles
from eventloom.sinks import buckets as B
from eventloom.sinks import progress as PR
from eventloom.sources import unpack


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def half_dir(spark, small_dir):
    """The stored tables, with only the older half of the notices, objects and export rows."""
    half = fresh()
    for name, column in [("object_notices", "notice_id"), ("landed_objects", "path"), ("subscription_rows", "source_file"), ("analytics_records", "source_file")]:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        middle = table.select(F.percentile_approx(F.xxhash64(column), 0.5)).first()[0]
        table.where(F.xxhash64(column) <= middle).write.parquet(f"{half}/{name}.parquet")
    return half


def rows(df):
    return Counter(map(tuple, df.collect()))


def outputs(spark, root):
    events = spark.read.schema(schemas.UNIFIED_EVENTS).parquet(f"{root}/unified_events")
    messages = spark.read.parquet(f"{root}/outbox").select("message_id", "data")
    errors = ingest.read_error_log(spark, f"{root}/error_log").drop("logged_at")
    return rows(events.select(*schemas.UNIFIED_EVENT_COLUMNS)), rows(messages), rows(errors)


@pytest.mark.parametrize("job", [ingest.ingest_uploaded_files, ingest.backfill_landed_objects])
def test_overlapping_runs_store_each_upload_once(spark, small_dir, half_dir, job):
    whole, steps = fresh(), fresh()
    want = rows(job(spark, small_dir, whole))
    first = rows(job(spark, half_dir, steps))
    assert 0 < first.total() < want.total()
    assert first + rows(job(spark, small_dir, steps)) == want
    assert outputs(spark, steps) == outputs(spark, whole)
    assert job(spark, small_dir, steps).isEmpty()
    assert outputs(spark, steps) == outputs(spark, whole)


def test_a_run_that_was_cut_off_is_repeated_first(spark):
    root, out = fresh(), []
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")

    def fails(batch, batch_id):
        out.append((batch_id, {r.id for r in batch.collect()}))
        raise OSError("lost")

    with pytest.raises(OSError):
        PR.handle_new(ids(1, 2, 2), ["id"], root, fails)
    PR.handle_new(ids(2, 3), ["id"], root, lambda batch, batch_id: out.append((batch_id, {r.id for r in batch.collect()})))
    PR.handle_new(ids(1, 3), ["id"], root, fails)
    assert out[0] in out[1:] and sorted(map(sorted, dict(out).values())) == [[1, 2], [3]] and len(out) == 3


def test_error_log_appends_new_errors_only(spark, small_dir, half_dir):
    root = fresh()
    want = rows(ingest.write_error_log(spark, small_dir).drop("logged_at"))
    ingest.write_error_log(spark, half_dir, root)
    assert rows(ingest.write_error_log(spark, small_dir, root).drop("logged_at")) == want
    files = os.listdir(root)
    assert rows(ingest.write_error_log(spark, small_dir, root).drop("logged_at")) == want and os.listdir(root) == files


def test_words_that_are_not_json_end_an_array():
    for word in ("NaN", "Infinity", "-Infinity"):
        text = f"[1, {word}, 2]".encode()
        parts = iter([text, b""])
        got = []
        with pytest.raises(unpack.BrokenJson):
            for element in unpack.json_array_elements(lambda *_: next(parts, b"")):
                got.append(element)
        assert got == ["1"]


def test_refresh_rewrites_only_buckets_with_outdated_stamps(spark, small_dir):
    root, before = fresh(), dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    events, stored = profiles.enriched_events(spark, small_dir), spark.read.parquet(f"{small_dir}/profile_snapshot.parquet")
    B.write_buckets(events, root, buckets=16)
    table = lambda: B.read_buckets(spark, root, schemas.ENRICHED_EVENTS)
    files = lambda: {r[0] for r in table().select(F.input_file_name()).distinct().collect()}
    old = files()
    assert rows(table()) == rows(events)

    user = events.where("user_id is not null and country is not null").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first().user_id
    changed = F.col("user_id") == user
    # Another profile changes in a column that events do not carry, and one user has no events.
    touched = F.col("user_id") != user
    new = (stored.withColumn("state", F.when(changed, "moved").otherwise(F.col("state")))
           .withColumn("device", F.when(touched, "new device").otherwise(F.col("device")))
           .withColumn("updated_at", F.lit(before + dt.timedelta(days=1))))
    assert len(profiles.refresh_table(spark, root, new, before)) == 1
    assert rows(table()) == rows(S.enrich(events.drop(*S.ENRICH_COLUMNS), new))
    assert len(old & files()) >= 14
    assert profiles.refresh_table(spark, root, new, before) == []


def test_refreshed_events_equal_a_full_join(spark, small_dir):
    got = profiles.refresh_enriched_events(spark, small_dir)
    want = S.enrich(profiles.enriched_events(spark, small_dir).drop(*S.ENRICH_COLUMNS), profiles.merge_profile_snapshot(spark, small_dir))
    assert rows(got) == rows(want)
