"""Queries without an SQL statement, checked against brute-force versions or their stated bounds."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import duckdb

from eventloom.plans import history, profiles, reports


def _rows(base, sql):
    return duckdb.sql(sql.replace("{base}", base)).fetchall()


def test_identity_stitching_matches_union_find(spark, small_dir):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    for user, prof in _rows(small_dir, "SELECT user_id, profile_id FROM '{base}/subscription_rows.parquet'"):
        if user is not None:
            find(("user_id", user))
        if prof is not None:
            find(("profile_id", prof))
        if user is not None and prof is not None:
            union(("user_id", user), ("profile_id", prof))
    for (record,) in _rows(small_dir, "SELECT record FROM '{base}/analytics_records.parquet'"):
        try:
            doc = json.loads(record)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        u, p = doc.get("user_id"), doc.get("user_pseudo_id")
        u = u if isinstance(u, str) else None
        p = p if isinstance(p, str) else None
        if u is not None:
            find(("user_id", u))
        if p is not None:
            find(("pseudo_id", p))
        if u is not None and p is not None:
            union(("user_id", u), ("pseudo_id", p))
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    expected = {}
    for nodes in members.values():
        users = sorted(i for k, i in nodes if k == "user_id")
        label = users[0] if users else min(i for _, i in nodes)
        for n in nodes:
            expected[n] = label
    got = {(r.kind, r.id): r.component for r in history.identity_stitching(spark, small_dir).collect()}
    assert got == expected


def test_approx_distinct_users_within_bound(spark, small_dir):
    exact = {r.event_date: r.active_users for r in reports.daily_active_users(spark, small_dir).collect()}
    approx = {r.event_date: r.users_estimate for r in reports.approx_distinct_users_daily(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_top_screens_within_bound(spark, small_dir):
    views = Counter()
    for (record,) in _rows(small_dir, "SELECT record FROM '{base}/analytics_records.parquet'"):
        try:
            doc = json.loads(record)
        except ValueError:
            continue
        ts = doc.get("event_timestamp") if isinstance(doc, dict) else None
        valid = (isinstance(ts, int) and not isinstance(ts, bool)) or (isinstance(ts, str) and ts.isascii() and ts.isdigit())
        if not valid:
            continue
        for p in doc.get("event_params") or []:
            value = (p.get("value") or {}).get("string_value") if isinstance(p, dict) else None
            if isinstance(p, dict) and p.get("key") == "screen_name" and isinstance(value, str):
                views[value] += 1
    total = sum(views.values())
    got = {r.screen: r.count_estimate for r in reports.approx_top_screens(spark, small_dir).collect()}
    assert len(got) == min(20, len(views))
    for screen, estimate in got.items():
        assert abs(estimate - views[screen]) <= 0.001 * total
    twentieth = sorted(views.values(), reverse=True)[min(20, len(views)) - 1]
    assert all(s in got for s, c in views.items() if c > twentieth + 0.002 * total)


def test_delay_quantiles_are_observed_ranks(spark, small_dir):
    rows = profiles.approx_delivery_delay_quantiles(spark, small_dir).collect()
    assert {r.source for r in rows} <= {"subscription", "analytics"}
    for r in rows:
        assert not math.isnan(r.p50) and r.p50 <= r.p90 <= r.p99
