"""Stored sessions take in later micro-batches without a join."""

from __future__ import annotations

import json

from eventloom import schemas
from eventloom.operators import sessions as SS
from eventloom.streaming import jobs


def _write(spark, path: str, times: list[tuple[str, int]], first: int) -> None:
    """Analytics records made up for the test."""
    rows = [("f.zip", "m.json", first + i, json.dumps({"user_id": u, "event_name": "open", "event_timestamp": t * 1_000_000}))
            for i, (u, t) in enumerate(times)]
    spark.createDataFrame(rows, schemas.ANALYTICS_RECORDS).coalesce(1).write.mode("append").parquet(path)


def test_late_events_join_stored_sessions(spark, tmp_path, monkeypatch):
    plans = []
    merge = SS.merge_intervals
    monkeypatch.setattr(SS, "merge_intervals", lambda df, *a: plans.append(merge(df, *a)) or plans[-1])
    base, out = str(tmp_path), str(tmp_path / "out")
    _write(spark, f"{base}/analytics_records.parquet", [("a", 0), ("a", 3000), ("b", 0)], 0)
    jobs.stream_sessions(spark, base, out)
    _write(spark, f"{base}/analytics_records.parquet", [("a", 1500), ("c", 9)], 10)
    got = jobs.stream_sessions(spark, base, out)
    assert sorted((r.user_id, r.session_index, r.events) for r in got.collect()) == [("a", 1, 3), ("b", 1, 1), ("c", 1, 1)]
    assert len(plans) == 2 and not any("Join" in p._jdf.queryExecution().optimizedPlan().toString() for p in plans)
