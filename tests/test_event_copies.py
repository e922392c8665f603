"""Copies of events, single archive members and pruned objects, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from eventloom import schemas
from eventloom.operators import ingest as I
from eventloom.operators.reports import dedupe_events
from eventloom.sources import landing as L

AT = dt.datetime(2026, 3, 1)


def analytics(file, index, parameters):
    return ("analytics", file, "m", index, "u", "view", 1, None, None, None, None, parameters, AT)


def billing(file, index, reason, proceeds="1.5"):
    return ("subscription", file, None, index, "u", "subscription_cancelled", 1, Decimal(proceeds), None, reason, None, None, AT)


def test_copies_are_equal_as_json(spark):
    rows = [analytics("b", 0, '{"a":1.50,"b":"é"}'), analytics("a", 3, '{"a":1.5,"b":"\\u00e9"}'), analytics("a", 4, '{"a":"1.5","b":"é"}'),
            billing("b", 1, None), billing("a", 9, None, "1.50"), billing("a", 7, ""), billing("c", 0, "x")]
    got = dedupe_events(spark.createDataFrame(rows, schemas.UNIFIED_EVENTS)).collect()
    assert sorted((r.source_file, r.record_index) for r in got) == [("a", 3), ("a", 4), ("a", 7), ("a", 9), ("c", 0)]


def test_members_of_one_archive_are_read_by_many_tasks(spark):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for i in range(40):
            archive.writestr(zipfile.ZipInfo(f"events_{i:03}.json"), json.dumps([{"i": i, "n": n} for n in range(i % 4)]),
                             [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2][i % 3])
    objects = spark.createDataFrame([("b/a.zip", content.getvalue())], "path string, content binary")
    records = L.parse_zip_objects(objects).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.member, r.record_index, r.record) for r in records) == [
        (f"events_{i:03}.json", n, json.dumps({"i": i, "n": n})) for i in range(40) for n in range(i % 4)]
    assert len({r.task for r in records}) > 4


def test_only_paths_near_the_notices_are_read(spark, capsys):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "objects")
    spark.createDataFrame([(f"b/{i:03}.csv", b"x") for i in range(100)], "path string, content binary").write.parquet(path)
    accepted = spark.createDataFrame([(1, "text/csv", "b/040.csv"), (2, "text/csv", "b/041.csv"), (3, "text/csv", "b/0405.csv")],
                                     "notice_id long, content_type string, object_id string")
    fetched, missing = I.fetch_notified(accepted, spark.read.parquet(path))
    assert {r.path for r in fetched.collect()} == {"b/040.csv", "b/041.csv"}
    assert [r.source_file for r in missing.collect()] == ["b/0405.csv"]
    fetched.explain()
    assert "GreaterThanOrEqual(path,b/040.csv), LessThanOrEqual(path,b/041.csv)" in capsys.readouterr().out
    assert I.fetch_notified(accepted.where("false"), spark.read.parquet(path))[0].count() == 0
