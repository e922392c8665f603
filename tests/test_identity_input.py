"""Identity stitching reads its records once."""

from __future__ import annotations

from eventloom.operators import identity
from eventloom.plans import history


def test_links_are_stored_before_they_are_followed(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(identity, "connected_components", lambda nodes, edges: seen.extend((nodes, edges)) or nodes)
    history.identity_stitching(spark, small_dir)
    for part in seen:
        assert "json" not in part._jdf.queryExecution().optimizedPlan().toString().lower()
        assert part.count() > 0
