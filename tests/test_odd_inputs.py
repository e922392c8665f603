"""Inputs that once ended a job, lost rows or passed as valid. All of them are made up for these tests."""

from __future__ import annotations

import io
import json
import os
import random
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.functions import records as R
from eventloom.functions import text as X
from eventloom.operators import identity
from eventloom.plans import ingest
from eventloom.sources import unpack
from eventloom.streaming import jobs


@pytest.mark.parametrize("text,flat", [
    ('{"a": {"b": [1, {"c": null}], "d": {}}, "e": []}', {"a_b_0": "1", "a_b_1_c": "null"}),
    ('{"n": 12345678901234567.89, "s": "\\ud83d", "q": "a\\"b,{}"}', {"n": "12345678901234567.89", "s": '"\\ud83d"', "q": '"a\\"b,{}"'}),
    ('{"a_b": 1, "a": {"b": 2}}', {"a_b": "2"}),
    ('{"a": {"x": 1}, "a": {"y": [2, 3]}}', {"a_y_0": "2", "a_y_1": "3"}),
    ("7", {"": "7"}), ("[[], [true]]", {"1_0": "true"}), ("{}", {}),
])
def test_leaves(text, flat):
    assert R.leaf_texts(text) == flat


def test_deep_nesting():
    assert R.leaf_texts('{"a":' * 990 + "1" + "}" * 990) == {"_".join("a" * 990): "1"}


def test_strict_text(spark):
    json_texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}, 2', '{"a": 1', "", '{"a": 1}]']
    df = spark.createDataFrame([(t,) for t in json_texts], "t string")
    assert [r[0] for r in df.select(R.parse_record(F.col("t")).isNotNull()).collect()] == [True, True] + [False] * 6
    df = spark.createDataFrame([("8.49", "March 5, 2026, 3:07 PM"), ("8.49\n", "March 5, 2026, 3:07 PM\n")], "m string, t string")
    got = df.select(X.parse_amount(F.col("m")).isNotNull(), X.billing_time_to_timestamp(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_damaged_archives_give_rows():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.json", json.dumps([{"n": i, "s": "x" * (i % 50)} for i in range(400)]))
    rng = random.Random(0)
    for _ in range(200):
        raw = bytearray(data.getvalue())
        for _ in range(3):
            raw[rng.randrange(len(raw))] = rng.randrange(256)
        rows = list(unpack.zip_records(bytes(raw)))
        assert sum(r[3] is not None for r in rows) <= 1
    encrypted = bytearray(data.getvalue())
    for at in (encrypted.find(b"PK\x03\x04") + 6, encrypted.find(b"PK\x01\x02") + 8):
        encrypted[at] |= 1
    assert [r[3] for r in unpack.zip_records(bytes(encrypted))] == ["bad_member"]


def test_long_field_and_broken_json():
    assert len(list(unpack.csv_records(b'a,b\n1,"' + b"x,y\n" * 60_000, ["a"]))) == 1
    for text, whole in ((b'[1, {"a": 2}, oops, 3' + b" 4" * 3_000_000, 2), (b'[1, "abc', 1), (b"[1, tru", 1)):
        found = []
        with pytest.raises(unpack.BrokenJson):
            found.extend(0 for _ in iter([])) or [found.append(x) for x in unpack.json_array_elements(io.BytesIO(text).read)]
        assert len(found) == whole


def test_streams_read_folder_tables(spark, small_dir, scratch_dir):
    base = os.path.join(scratch_dir, "folders")
    rows = spark.read.parquet(f"{small_dir}/trigger_messages.parquet")
    rows.repartition(3).write.parquet(f"{base}/trigger_messages.parquet")
    assert jobs.stream_dedupe_messages(spark, base).count() == rows.select("message_id").distinct().count()


def test_second_upload_is_appended(spark, small_dir, scratch_dir):
    root, seen = os.path.join(scratch_dir, "appended"), []
    notices = spark.read.parquet(f"{small_dir}/object_notices.parquet")
    for part in (0, 1, 1):
        base = os.path.join(scratch_dir, f"upload-{len(seen)}")
        notices.where(F.col("notice_id") % 2 == part).write.parquet(f"{base}/object_notices.parquet")
        shutil.copy(f"{small_dir}/landed_objects.parquet", f"{base}/landed_objects.parquet")
        written = ingest.ingest_uploaded_files(spark, base, root).count()
        seen.append((written, spark.read.schema(schemas.UNIFIED_EVENTS).parquet(f"{root}/unified_events").count()))
    assert seen[0][0] and seen[1][0] and seen[0][1] == seen[0][0]
    assert seen[1][1] == seen[2][1] == seen[0][0] + seen[1][0]


def test_long_identity_chain(spark):
    ids = [f"{(i * 37) % 151:03}" for i in range(151)]
    node = lambda c: identity.node(identity.PROFILE, F.col(c))
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "x string, y string").select(node("x").alias("a"), node("y").alias("b"))
    nodes = spark.createDataFrame([(i,) for i in ids], "x string").select(node("x").alias("n"))
    assert {r.component for r in identity.connected_components(nodes, edges).collect()} == {"000"}
