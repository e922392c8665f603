"""Copies are grouped after events are dealt out by content."""

from __future__ import annotations

from eventloom.plans import reports


def test_whole_events_are_not_sorted_where_files_are_read(spark, small_dir):
    plan = reports.dedupe_events(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.index("Exchange"):]
    assert "Aggregate" in plan and "Aggregate" not in below
