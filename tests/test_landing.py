"""Uploaded objects built by the tests: CSV files and ZIP archives with the usual defects."""

from __future__ import annotations

import io
import json
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import ingest as I
from eventloom.operators import trim as TR
from eventloom.sources import landing as L
from eventloom.sources import unpack


def objects(spark, items):
    return spark.createDataFrame([(p, None, len(c), c) for p, c in items], schemas.LANDED_OBJECTS)


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


REC = {"event_timestamp": 1725548810000000, "event_name": "first_open", "user_id": "u1"}


def test_csv_binds_by_header_per_file(spark):
    a = b"user_id,Event_Name,event_datetime\r\nu1,subscription_started,\"September 5, 2024, 3:07 PM\"\r\n"
    b = (b"\xef\xbb\xbfuser_id,event_datetime,Event_Name,cancellation_reason,store\n"
         b"u2,\"September 5, 2024, 3:07 PM\",subscription_cancelled,\"too, much\nmoney\",x\n"
         b"u3,short\n\n"
         b"u4,\"September 5, 2024, 3:07 PM\",subscription_expired,,x,extra\n")
    rows = L.read_subscription_csv(objects(spark, [("bk/a.csv", a), ("bk/B.CSV", b), ("bk/empty.csv", b""),
                                                  ("bk/head.csv", b"user_id,Event_Name\n"),
                                                  ("bk/x.json", b"[]")])).collect()
    got = {(r.source_file, r.record_index): r for r in rows}
    assert len(rows) == 4
    assert got[("bk/a.csv", 0)].user_id == "u1"
    assert got[("bk/a.csv", 0)].event_datetime == "September 5, 2024, 3:07 PM"
    # The byte-order mark stays part of the first name, so user_id is absent in B.CSV.
    second = got[("bk/B.CSV", 0)]
    assert second.user_id is None and second.Event_Name == "subscription_cancelled"
    assert second.cancellation_reason == "too, muchmoney"
    assert got[("bk/B.CSV", 1)].event_datetime == "short"
    assert got[("bk/B.CSV", 2)].cancellation_reason is None


def test_zip_members_and_arrays(spark):
    good = json.dumps([REC, dict(REC, user_id="u2")])
    cut = json.dumps([REC, REC, REC])[:-30]
    archive = make_zip([("dir/", ""), ("events_000.json", good), ("events_001.txt", cut),
                        ("events_002.json", "[]"), ("events_003.json", '{"a": 1}')])
    objs = objects(spark, [("bk/a.zip", archive), ("bk/bad.zip", b"not a zip")])
    members = L.explode_zip_members(objs).orderBy("member_index").collect()
    assert [m.member for m in members] == ["events_000.json", "events_001.txt", "events_002.json", "events_003.json"]
    assert [m.member_index for m in members] == [0, 1, 2, 3]
    rows = L.unpack_zip_records(objs).collect()
    records = sorted((r.member, r.record_index) for r in rows if r.error is None)
    assert records == [("events_000.json", 0), ("events_000.json", 1), ("events_001.txt", 0), ("events_001.txt", 1)]
    errors = sorted((r.source_file, r.member, r.record_index, r.error) for r in rows if r.error is not None)
    assert errors == [("bk/a.zip", "events_001.txt", 2, "bad_json"), ("bk/bad.zip", None, None, "bad_archive")]


def test_json_array_elements_across_chunks():
    text = json.dumps([{"n": i, "s": "x" * i} for i in range(50)] + [123456789])
    data = io.BytesIO(text.encode())
    elements = list(unpack.json_array_elements(data.read, chunk_size=7))
    assert [json.loads(e) for e in elements] == json.loads(text)


def test_ingest_parsed_splits_events_and_errors(spark):
    billing = spark.createDataFrame([
        ("f.csv", 0, "u1", "p1", "subscription_started", "September 5, 2024, 3:07 PM", "1.00", "2.00", None, "pro"),
        ("f.csv", 1, "u1", "p1", "subscription_started", "Sep 5, 2024, 3:07 PM", "1.00", "2.00", None, "pro"),
        ("f.csv", 2, "u1", "p1", "subscription_started", "September 5, 2024, 3:07 PM", "abc", None, None, "pro"),
    ], schemas.SUBSCRIPTION_ROWS)
    zips = spark.createDataFrame([
        ("a.zip", "m", 0, json.dumps(REC), None),
        ("a.zip", "m", 1, json.dumps({"event_name": "x"}), None),
        ("a.zip", "m", 2, None, "bad_json"),
    ], L.ZIP_RECORDS)
    result = I.ingest_parsed(billing, zips)
    assert result.events.count() == 2
    assert sorted(r.error for r in result.errors.collect()) == ["bad_amount", "bad_json", "bad_timestamp", "bad_timestamp"]
    assert sorted(r.event_name for r in result.triggers.collect()) == ["first_open", "subscription_started"]


def test_trim_by_bytes(spark):
    rec = "x" * 40
    records = spark.createDataFrame([("f", "m", i, rec) for i in range(3)] + [("f", "m", 1, rec)],
                                    schemas.ANALYTICS_RECORDS)
    for budget, kept in [(100, 2), (80, 2), (39, 0), (120, 3)]:
        assert TR.trim_records_by_bytes(records, budget, block_size=2).count() == kept


def test_workers_get_and_give_small_batches(spark):
    """Forty made-up files of one megabyte each do not reach a Python worker together."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])

    files = spark.range(40).select(F.col("id").cast("string").alias("path"), F.repeat(F.lit("x"), 1 << 20).cast("binary").alias("content"))
    taken = [r.files for r in L._spread(files).coalesce(1).mapInArrow(sizes, "files long").collect()]
    assert sum(taken) == 40 and max(taken) <= 5
    given = L._batches((("a", "m", i, "x" * (1 << 20), None) for i in range(9)), L._ZIP_ARROW)
    assert [batch.num_rows for batch in given] == [2, 2, 2, 2, 1]
