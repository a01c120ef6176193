"""Tests for audits on handcrafted rows and on empty inputs."""

from __future__ import annotations

import pytest

from freightpaths.audit import (
    comparison,
    coverage,
    earlier,
    guides,
    input_quality,
    ledger,
)
from freightpaths.operators.ranking import GUIDE_SCHEMA
from freightpaths.planning import outages, what_if
from freightpaths.plans import stages
from tests.support.sql import collect_sorted_rows
from tests.support.world import CONFIG, frame

INVARIANT_COLUMNS = [
    "priorities_ok",
    "routes_unique",
    "ends_ok",
    "distances_ok",
    "nonstop_first",
]


@pytest.fixture
def guide(spark):
    routes = [("A-X-Y-B", 1, 100), ("A-X-B", 2, 90), ("A-Y-X-B", 3, 130)]
    return frame(
        spark,
        GUIDE_SCHEMA,
        *(("A", "B", *route) for route in routes),
        ("X", "C", "X-Y-X-C", 1, 50),
    )


def test_integrity_check_flags_each_violated_invariant(spark):
    markets = {
        "sound": [("-", 1, 5), ("-X-", 2, 5)],
        "priorities_ok": [("-X-", 1, 5), ("-Y-", 3, 5)],
        "routes_unique": [("-X-", 1, 5), ("-X-", 2, 5)],
        "ends_ok": [("-1-2-3-4-5-", 1, 5)],
        "distances_ok": [("-X-", 1, None)],
        "nonstop_first": [("-X-", 1, 5), ("-", 2, 5)],
    }
    rows = [
        (name, "D", f"{name}{via}D", *metrics)
        for name, routes in markets.items()
        for via, *metrics in routes
    ]
    results = guides.check_integrity(
        frame(spark, GUIDE_SCHEMA, *rows), CONFIG
    ).collect()
    violations = {
        row.origin: [invariant for invariant in INVARIANT_COLUMNS if not row[invariant]]
        for row in results
    }
    assert violations == {
        "sound": [],
        **{invariant: [invariant] for invariant in INVARIANT_COLUMNS},
    }
    assert [row.origin for row in results if row.valid] == ["sound"]


def test_diff_uses_min_priority_and_distance_for_duplicate_old_routes(spark, guide):
    old_routes = [
        ("A-X-Y-B", 3, 95),
        ("A-X-Y-B", 1, 99),
        ("A-X-B", None, None),
        ("A-B", 1, 80),
        (None, 1, 1),
    ]
    diff_df = comparison.diff_routes(
        frame(spark, GUIDE_SCHEMA, *(("A", "B", *route) for route in old_routes)), guide
    )
    assert collect_sorted_rows(
        diff_df.where("origin = 'A'").select("route", "change", "km_change")
    ) == [
        ("A-B", "dropped", None),
        ("A-X-B", "moved", None),
        ("A-X-Y-B", "same", 5),
        ("A-Y-X-B", "added", None),
    ]


def test_outage_disconnects_market_only_if_all_routes_connect_at_station(guide):
    assert collect_sorted_rows(outages.station_outage_impact(guide)) == [
        ("X", 3, 1, 1, 1),
        ("Y", 3, 2, 2, 1),
    ]


def test_fallback_avoids_failed_leg_in_same_direction(guide):
    fallbacks_df = outages.leg_outage_fallbacks(guide).select(
        "leg_origin", "leg_dest", "fallback_priority", "extra_km"
    )
    assert collect_sorted_rows(fallbacks_df.where("origin = 'A'")) == [
        ("A", "X", 3, 30),
        ("X", "Y", 2, -10),
        ("Y", "B", 2, -10),
    ]
    assert {
        row[2:] for row in collect_sorted_rows(fallbacks_df.where("origin = 'X'"))
    } == {(None, None)}


def test_labels_skip_blank_connections_and_ignore_stored_stop_count(world):
    world.add(
        "earlier_paths",
        stage="all",
        origin="AAA ",
        cp_1=" ",
        cp_2="\tBBB",
        dest="ccc",
        stops=3,
    )
    labels_df = earlier.build_path_labels(world.inputs().read("earlier_paths"))
    assert collect_sorted_rows(labels_df.drop("stage", "path")) == [
        (1, "AAA -BBB-ccc", '"AAA ,BBB,ccc"', "AAABBBccc", "AAA ccc")
    ]


def test_rerank_excludes_legacy_routes_with_conflicting_rows(world):
    defaults = {
        "mode": "F",
        "tot_freq": 1.0,
        "tot_wb": 0.0,
        "wb_available": 0,
        "circuity": 1.1,
        "distance": 621.4,
    }
    variants = [
        ("X", {}),
        ("X", {}),
        ("Y", {}),
        ("Y", {"tot_freq": 2.0}),
        ("Z", {"circuity": float("nan")}),
    ]
    for via, overrides in variants:
        world.add(
            "earlier_paths",
            stage="all",
            origin="A",
            dest="B",
            cp_1=via,
            **(defaults | overrides),
        )
    assert collect_sorted_rows(
        earlier.rerank_legacy_paths(world.inputs().read("earlier_paths"), CONFIG)
    ) == [("A", "B", "A-X-B", 1, 1000)]


def test_reports_return_zero_counts_for_empty_inputs(world):
    run = world.run()
    summary_df = input_quality.summarize_network(
        run.geography, run.truck_only_stations, run.lanes, run.edges.frame
    )
    assert collect_sorted_rows(summary_df) == [(0,) * 11]
    assert [
        row[1]
        for row in collect_sorted_rows(
            ledger.stage_ledger(stages.build_run_stages(run))
        )
    ] == [0] * 14
    assert collect_sorted_rows(
        coverage.compute_country_pair_coverage(run.paths, run.geography)
    ) == [(None, None, 0, 0, 0, 0, None)]
    assert collect_sorted_rows(what_if.circuity_limit_what_if(run.search, [100])) == [
        (100, 0, 0, 0)
    ]
