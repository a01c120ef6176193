"""Tests that explaining dropped routes computes metrics only where needed, using synthetic routes."""

from __future__ import annotations

from unittest.mock import Mock

from freightpaths.audit import comparison
from tests.support.sql import collect_sorted_rows
from tests.support.world import collect_sorted_column, frame


def test_metrics_are_not_recomputed_for_routes_built_by_run(
    spark, sample_run, monkeypatch
):
    def create_routes_df(*hubs: str):
        return frame(
            spark,
            "origin string, dest string, route string",
            *(("A", "B", f"A-{hub}-B") for hub in hubs),
        )

    monkeypatch.setattr(
        comparison,
        "with_route_measures",
        measures_spy := Mock(wraps=comparison.with_route_measures),
    )
    reasons_df = comparison.explain_dropped_routes(
        create_routes_df("X", "Y", "Z"),
        create_routes_df("X"),
        {"no_slot": create_routes_df("Y")},
        sample_run.edges,
        sample_run.limits,
    )
    assert collect_sorted_rows(reasons_df.select("route", "reason")) == [
        ("A-Y-B", "no_slot"),
        ("A-Z-B", "missing_leg"),
    ]
    assert collect_sorted_column(measures_spy.call_args.args[0], "route") == ["A-Z-B"]
