"""Last screens before purchases, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventloom.operators.screens import screen_before_purchase

START = dt.datetime(2026, 3, 1, 10)
PURCHASES = "user_id string, vendor_product_id string, event_ts timestamp, proceeds_usd decimal(38,9)"
VIEWS = "user_id string, event_ts timestamp, screen string"


def at(minute, second=0):
    return START + dt.timedelta(minutes=minute, seconds=second)


def result(spark, purchases, views):
    got = screen_before_purchase(spark.createDataFrame(purchases, PURCHASES), spark.createDataFrame(views, VIEWS)).collect()
    return {(r.vendor_product_id, r.screen): (r.purchases, r.proceeds) for r in got}


def test_rules(spark):
    views = [("a", at(0), "home"), ("a", at(5, 59), "Shop "), ("a", at(5, 59), "shop"), ("a", at(5, 59), "Shop "), ("a", at(6), "late"), ("b", at(9), "b")]
    purchases = [("a", "p", at(5), Decimal("1.5")), ("a", "p", at(5), None), ("a", None, at(4), None), ("b", "p", at(7), Decimal(2)), ("c", "p", at(7), Decimal(3))]
    assert result(spark, purchases, views) == {
        ("p", "Shop "): (2, Decimal("1.5")), (None, "home"): (1, None), ("p", None): (2, Decimal(5))}


@pytest.fixture
def many_blocks(spark):
    """Small partitions would be merged into one block; keep them apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_one_user_with_a_third_of_all_views(spark, many_blocks):
    views = [("heavy", at(i), f"s{i % 97}") for i in range(0, 9000, 3)] + [(f"u{i % 500}", at(i), "other") for i in range(6000)]
    buys = [("heavy", "p", at(i), Decimal(1)) for i in range(-5, 9400, 7)]
    times = [m for m in range(0, 9000, 3)]
    want = Counter()
    for _, _, when, _ in buys:
        i = bisect_left(times, (when - START) / dt.timedelta(minutes=1) + 1)
        want["p", f"s{times[i - 1] % 97}" if i else None] += 1
    assert {k: v[0] for k, v in result(spark, buys, views).items()} == want
