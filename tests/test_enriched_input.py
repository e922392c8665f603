"""Enriched events are shuffled once before a writer samples them."""

from __future__ import annotations

from eventloom.plans import profiles


def test_records_are_parsed_below_a_shuffle(spark, small_dir):
    plan = profiles.enriched_events(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    join, dealt, parsed = (plan.index(x) for x in ("Join", "RepartitionByExpression", "Generate"))
    assert join < dealt < parsed
