"""Sessions come from short intervals, whatever the gap and the order of events."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventloom.operators import sessions as SS


def _expected(times: list[int], gap: int) -> list[tuple[int, int, int, int]]:
    out: list[list[int]] = []
    for t in sorted(times):
        if out and t - out[-1][1] <= gap:
            out[-1][1:] = [t, out[-1][2] + 1]
        else:
            out.append([t, t, 1])
    return [(i, *s) for i, s in enumerate(out, 1)]


def test_sessions_match_a_scan_in_time_order(spark):
    rng = random.Random(3)
    gap = 1_800_000_000
    times = {"a": [rng.randrange(-40, 40) * gap // 3 + rng.choice((-1, 0, 1)) for _ in range(60)],
             "b": [0, gap, 2 * gap, 3 * gap + 1, 3 * gap + 1]}
    rows = [(u, t) for u, ts in times.items() for t in ts] + [(None, 5)]
    events = spark.createDataFrame(rows, "user_id string, t long").select("user_id", F.timestamp_micros("t").alias("event_ts"))
    found = SS.sessionize(events)
    got = sorted(tuple(r) for r in found.select("user_id", "session_index", F.unix_micros("session_start"),
                                                F.unix_micros("session_end"), "events").collect())
    assert got == sorted((u, *s) for u, ts in times.items() for s in _expected(ts, gap))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()  # so no table has to fit into memory
