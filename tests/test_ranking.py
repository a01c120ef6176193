"""Tests for shipment pools, slot interleaving and the current routes overlay."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from freightpaths.operators import published, ranking
from tests.support.sql import collect_sorted_rows
from tests.support.world import CONFIG, frame


def create_single_market_df(spark, *paths: tuple):
    df = frame(
        spark,
        "route string, stops int, mode string, tot_freq double, circuity double, wb_available int",
        *paths,
    )
    constants = {
        "'O'": "origin",
        "'D'": "dest",
        "1": "source_priority",
        "0D": "tot_wb",
        "9BD": "miles",
        "14BD": "distance_km",
    }
    return df.selectExpr(
        "*", *(f"{value} AS {name}" for value, name in constants.items())
    )


@pytest.fixture
def paths(spark):
    return create_single_market_df(
        spark,
        ("n", 0, "F", 3, 1.00, 1),
        ("a", 1, "F", 9, 1.10, 1),
        ("b", 1, "F", 8, 1.05, 0),
        ("c", 1, "F", 7, 1.20, 0),
        ("d", 1, "F", 6, 1.02, 0),
        ("e", 1, "F", 2, 1.01, 1),
        ("f", 1, "T", 1000, 1.03, 1),
        ("g", 2, "F", 20, 1.15, 1),
    )


def concat_sorted_routes(df, sort_col: str) -> str:
    return "".join(row.route for row in df.orderBy(sort_col).collect())


def test_small_pool_ranks_by_frequency_and_large_pool_by_directness(paths):
    assert (
        concat_sorted_routes(
            ranking.small_shipment_pool(paths, replace(CONFIG, small_pool_size=7)),
            "grade",
        )
        == "nabcdef"
    )
    assert concat_sorted_routes(ranking.large_shipment_pool(paths), "grade") == "neafg"


def test_route_in_both_pools_consumes_two_frequency_slots(paths):
    assert collect_sorted_rows(
        ranking.interleaved_pool(paths, CONFIG).select(
            "position", "route", "slot", "pool"
        )
    ) == [
        (1, "n", 1, "large"),
        (2, "a", 2, "large"),
        (3, "e", 3, "large"),
        (4, "f", 6, "large"),
        (5, "b", 7, "small"),
        (6, "c", 8, "small"),
        (7, "g", 9, "large"),
    ]


@pytest.mark.parametrize(
    ("cap", "expected"),
    [
        ({"small_pool_size": 3}, "naefbg"),
        ({"large_pool_offers": 1}, "naebc"),
        ({"interleaved_size": 3}, "nae"),
        ({"export_size": 2}, "na"),
    ],
)
def test_pool_size_limits_are_configurable(paths, cap, expected):
    config = replace(CONFIG, **cap)
    assert (
        concat_sorted_routes(
            ranking.export_pool(ranking.interleaved_pool(paths, config), config),
            "priority",
        )
        == expected
    )


def test_pruning_to_slot_candidates_preserves_ranking(spark):
    rng = random.Random(5)
    random_paths = [
        (
            f"r{n}",
            rng.randint(1, 2),
            rng.choice("FT"),
            rng.randint(1, 60),
            rng.randint(10, 40) / 10,
            rng.randint(0, 1),
        )
        for n in range(600)
    ]
    paths = create_single_market_df(spark, ("n", 0, "F", 1, 1.0, 1), *random_paths)
    candidates = ranking.select_slot_candidates(paths, CONFIG)
    assert candidates.count() <= 30
    pruned_pool, full_pool = (
        ranking.interleaved_pool(df, CONFIG).drop("grade") for df in (candidates, paths)
    )
    assert collect_sorted_rows(pruned_pool) == collect_sorted_rows(full_pool)


def test_overlay_fills_only_unused_slots_between_active_endpoints(spark):
    export_df = frame(
        spark,
        ranking.GUIDE_SCHEMA,
        ("A", "B", "A-B", 1, 100),
        ("C", "D", "C-D", 1, 300),
    )
    current_df = frame(
        spark,
        ranking.GUIDE_SCHEMA,
        ("A", "B", "A-B", 4, 999),
        ("A", "B", "A-B", 5, 999),
        ("A", "B", "A-Y-B", 10, 150),
        ("A", "B", "A-X-B", 2, None),
        ("A", "D", None, None, 200),
        ("B", "A", "B-A", 1, 100),
        (None, "B", "A-B", 1, 100),
    )
    guide = published.overlay_current_routes(
        export_df, current_df, replace(CONFIG, guide_size=3)
    )
    assert collect_sorted_rows(guide) == [
        ("A", "B", "A-B", 1, 100),
        ("A", "B", "A-B", 2, 100),
        ("A", "B", "A-X-B", 3, None),
        ("A", "D", None, 1, 200),
        ("C", "D", "C-D", 1, 300),
    ]


def test_current_routes_are_not_read_when_overlay_is_disabled(world):
    world.add(
        "current_routes",
        origin="AAA",
        dest="BBB",
        route="AAA-BBB ",
        priority=" 1",
        distance_km="99.5",
    )
    assert world.run().current_routes.count() == 0
    assert collect_sorted_rows(
        world.run(overlay_current_routes=True).current_routes
    ) == [("AAA", "BBB", "AAA-BBB", 1, 100)]
