from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from eventloom.functions import records as R
from eventloom.functions import text as X


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {typ}")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_billing_times(spark):
    cases = {
        "September 5, 2024, 3:07 PM": 1725548820,
        "September 05, 2024, 03:07 PM": 1725548820,
        "september 5, 2024, 3:7 pm": 1725548820,
        "January 1, 2024, 12:00 AM": 1704067200,
        "January 1, 2024, 12:00 PM": 1704110400,
        "September  5, 2024,  3:07 PM": 1725548820,
        "September 5, 2024, 3:07 PM": 1725548820,
        "September 5, 2024, 3:07 PM": 1725548820,
        "Sep 5, 2024, 3:07 PM": None,
        "February 30, 2024, 1:00 PM": None,
        "September 5, 2024, 13:07 PM": None,
        "September 5, 2024, 0:07 PM": None,
        "September 5, 2024, 3:60 PM": None,
        " September 5, 2024, 3:07 PM": None,
        "September 5, 2024, 3:07 PM ": None,
        "September 5 , 2024, 3:07 PM": None,
        "2024-09-05T15:07:00": None,
        "": None,
    }
    got = _one_col(spark, list(cases), X.billing_time_to_epoch_seconds)
    assert dict(zip(cases, got)) == cases


def test_amounts(spark):
    cases = {
        "8.49": Decimal("8.49"), "10": Decimal("10"), "-1.5": Decimal("-1.5"), "+2": Decimal("2"),
        "0.123456789": Decimal("0.123456789"), "0.1234567891": None, "4,99": None, "N/A": None,
        " 1.00": None, "$3": None, "1.": None, ".5": None, "": None, "1e3": None,
    }
    got = _one_col(spark, list(cases), X.parse_amount)
    assert dict(zip(cases, got)) == cases


def test_split_object_id(spark):
    df = spark.createDataFrame([("b/dir/x.csv",), ("nobucket",), ("b/",), ("/x",)], "t string")
    got = [tuple(r) for r in df.select(X.split_object_id(F.col("t")).alias("s")).select("s.*").collect()]
    assert got == [("b", "dir/x.csv", True), ("nobucket", None, False), ("b", "", True), ("", "x", True)]


def test_event_micros(spark):
    cases = {
        '{"event_timestamp": 1725548810000000}': 1725548810000000,
        '{"event_timestamp": "1725548810000000"}': 1725548810000000,
        '{"event_timestamp": -5}': -5,
        '{"event_timestamp": "-5"}': None,
        '{"event_timestamp": 1.5}': None,
        '{"event_timestamp": "1.5"}': None,
        '{"event_timestamp": 1e3}': None,
        '{"event_timestamp": ""}': None,
        '{"event_timestamp": null}': None,
        '{"event_timestamp": true}': None,
        '{"other": 1}': None,
        '{"event_timestamp": 17255': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = [r[0] for r in df.select(R.event_micros(R.parse_record(F.col("t")))).collect()]
    assert dict(zip(cases, got)) == cases


def test_flatten(spark):
    cases = {
        '{"a":{"b":1,"c":[{"d":null},"x"]}}': {"a_b": 1, "a_c_0_d": None, "a_c_1": "x"},
        '{"a":[],"b":{},"c":true}': {"c": True},
        '{"a":[[1,2],[3]]}': {"a_0_0": 1, "a_0_1": 2, "a_1_0": 3},
        '{"a":{"b":1},"a_b":2}': {"a_b": 2},
        '{"a_b":2,"a":{"b":1}}': {"a_b": 1},
        "7": {"": 7},
        "{}": {},
        '{"k":"v","k":"w"}': {"k": "w"},
        '{"e":[{"key":"n","value":{"int_value":"7"}}]}': {"e_0_key": "n", "e_0_value_int_value": "7"},
    }
    import json
    df = spark.createDataFrame([(k,) for k in cases], "t string").withColumn("p", R.parse_record(F.col("t")))
    got = [json.loads(r[0]) for r in df.select(R.flattened_json("p", "t")).collect()]
    assert dict(zip(cases, got)) == cases
