"""Tests for path search: individual rules on small networks, and end-to-end results against brute force."""

from __future__ import annotations

import pytest

from freightpaths.operators import selection, trucks
from tests.support.brute_force import RandomNetwork
from tests.support.sql import collect_sorted_rows
from tests.support.world import WIDE, collect_sorted_column


@pytest.fixture
def line(world):
    """Add five domestic gateways along the equator, about 345 miles apart."""
    for index, code in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE"]):
        world.station(code, 0, 5 * index)
    return world


def collect_market_routes(paths, origin: str, dest: str) -> list[tuple]:
    return collect_sorted_rows(
        paths.where(f"origin = '{origin}' AND dest = '{dest}'").select("route", "kind")
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_guide_matches_brute_force(world, seed):
    expected = RandomNetwork(world, seed).guide()
    assert len(expected) > 200
    assert collect_sorted_rows(world.run().guide) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_guide_matches_brute_force_with_salted_joins_and_more_partitions(
    world, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "5")
    monkeypatch.setattr("freightpaths.runtime.joins.ROWS_PER_SALT", 2)
    expected = RandomNetwork(world, seed=3).guide()
    assert collect_sorted_rows(world.run().guide) == expected


def test_gateway_rule_applies_to_domestic_connections_but_not_endpoints(world):
    for index, code in enumerate(["AAA", "GTW", "NOT", "DDD"]):
        world.station(code, 0, 5 * index, gateway=code == "GTW")
    world.flights("AAA-GTW", "GTW-DDD", "AAA-NOT", "NOT-DDD")
    assert collect_market_routes(
        selection.strict_paths(world.run().search), "AAA", "DDD"
    ) == [("AAA-GTW-DDD", "strict")]


def test_sub_leg_check_rejects_missing_band_and_allows_missing_distance(line):
    line.station("TWN", 0, 0)
    line.band(0, 600, 2)
    line.band(800, 5000, 2)
    line.flights("AAA-BBB", "BBB-CCC", "CCC-EEE", "BBB-TWN", "TWN-EEE")
    run = line.run()
    assert "AAA-BBB-CCC-EEE" in collect_sorted_column(
        selection.candidate_paths(run.search), "route"
    )
    assert collect_market_routes(selection.strict_paths(run.search), "AAA", "EEE") == [
        ("AAA-BBB-TWN-EEE", "strict")
    ]


def test_relaxed_selection_considers_only_top_ranked_path(line):
    line.band(0, 1200, 1.05)
    line.station("FAR", 6, 5)
    line.station("NOT", -4, 5, gateway=False)
    line.flights("AAA-CCC")
    line.flights(
        "AAA-FAR",
        "FAR-CCC",
        "CCC-FAR",
        "FAR-AAA",
        "CCC-NOT",
        "NOT-AAA",
        "AAA-EEE",
        equipment=WIDE,
    )
    run = line.run()
    rejected_df = selection.rejected_recoveries(run.search, run.config).where(
        "origin = 'CCC' AND dest = 'AAA'"
    )
    assert collect_sorted_rows(
        rejected_df.select("route", "gateway_ok", "runner_up_route")
    ) == [("CCC-NOT-AAA", False, "CCC-FAR-AAA")]
    paths = run.stored_flight_only.frame
    assert collect_market_routes(paths, "AAA", "CCC") == [
        ("AAA-CCC", "strict"),
        ("AAA-FAR-CCC", "relaxed"),
    ]
    assert (
        collect_market_routes(paths, "CCC", "AAA") == []
    ), "the best path breaks the gateway rule, and there is no runner-up"
    assert collect_market_routes(paths, "AAA", "EEE") == [
        ("AAA-EEE", "relaxed")
    ], "a market without a band can still be recovered"
    assert collect_market_routes(paths, "FAR", "AAA") == [("FAR-AAA", "strict")]


def test_manual_route_parser_reads_destination_before_connections(world):
    for text in [
        "AAABBBCCC",
        "AAABBBCCCDDD via depot",
        "AAABBBCCCDD",
        "AAABBB",
        " AAABBBCCC",
        "",
    ]:
        world.add("manual_route_lines", line=text)
    assert collect_sorted_rows(
        world.run().manual_routes.select("line_no", "status", "route")
    ) == [
        (1, "ok", "AAA-CCC-BBB"),
        (2, "ok", "AAA-CCC-DDD-BBB"),
        (3, "ok", "AAA-CCC-BBB"),
        (4, "short", None),
        (5, "bad_code", None),
        (6, "short", None),
    ]


def test_manual_paths_need_only_valid_geography_but_truck_extensions_need_flights(line):
    line.station("NOT", 1, 5, gateway=False)
    line.station("MEX", -1, 5, "MX")
    line.flights("AAA-BBB", "BBB-CCC", "AAA-NOT", "NOT-CCC", "AAA-MEX", "MEX-CCC")
    line.trucks("CCC-EEE", "DDD-EEE")
    for text in [
        "AAACCCBBB",
        "AAACCCNOT",
        "AAACCCMEX",
        "AAACCCMEX",
        "AAADDDBBB",
        "AAABBBEEE",
        "AAACCC???",
    ]:
        line.add("manual_route_lines", line=text)
    paths = line.run().stored_paths.frame
    manual_df = paths.where("kind = 'manual'").select(
        "route", "tot_freq", "source_priority", "grade"
    )
    assert collect_sorted_rows(manual_df) == [
        (route, 0, 2, 999) for route in ("AAA-BBB-DDD", "AAA-MEX-CCC", "AAA-NOT-CCC")
    ]
    extended_df = paths.where("origin = 'AAA' AND dest = 'EEE'").select(
        "route", "tot_freq"
    )
    assert collect_sorted_rows(extended_df) == [
        ("AAA-BBB-CCC-EEE", 1001),
        ("AAA-MEX-CCC-EEE", 1001),
    ]


def test_deduplication_prefers_front_truck_and_any_widebody_leg_sets_availability(line):
    line.flights("AAA-BBB", "BBB-CCC", "DDD-EEE")
    line.flights("CCC-DDD", equipment=WIDE)
    line.trucks("AAA-BBB", "DDD-EEE")
    variants = line.run().truck_candidates.where("origin = 'AAA' AND dest = 'EEE'")
    assert variants.count() == 3
    deduplicated_df = trucks.deduplicate_variants(variants).select(
        "front_truck", "end_truck", "stops", "wb_available"
    )
    assert collect_sorted_rows(deduplicated_df) == [(True, False, 3, 1)]


def test_truck_paths_are_limited_to_ten_per_new_market_and_three_per_served_market(
    world,
):
    for code, west in [("NEW", 0), ("OLD", 1), ("AIR", 2), ("END", 20)]:
        world.station(code, 0, west)
    for index in range(12):
        world.station(f"H{index:02}", 1 + index / 4, 10)
        world.flights(f"AIR-H{index:02}", f"H{index:02}-END")
    world.flights("OLD-END")
    world.trucks("NEW-AIR", "OLD-AIR")
    paths = world.run().paths.where("dest = 'END' AND kind = 'truck'")
    assert collect_sorted_rows(
        paths.select("origin", "served", "truck_rank", "route")
    ) == [
        (origin, served, index + 1, f"{origin}-AIR-H{index:02}-END")
        for origin, served, max_paths in [("NEW", False, 10), ("OLD", True, 3)]
        for index in range(max_paths)
    ]
