"""Tests for truck lane selection for unserved demand, against a greedy reference that rescores all lanes per pick."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
import pytest

from freightpaths.planning import demand_lanes
from freightpaths.planning.demand_lanes import Lane, select_lanes_greedily
from freightpaths.queries.planning import demand_truck_design
from tests.support.sql import SqlResults, collect_sorted_rows
from tests.support.world import CONFIG, frame

LANE_TYPE = "struct<origin: string, dest: string, miles: int>"
ROUTING_OPTIONS_SCHEMA = (
    f"origin string, dest string, kg bigint, pickup {LANE_TYPE}, delivery {LANE_TYPE}"
)


def compute_reference_greedy_selection(
    lanes: Iterable[Lane], get_served_demand: Callable[[set[Lane]], dict], budget: int
) -> list[tuple]:
    selected_lanes, picks = set(), []
    while True:
        served_demand = get_served_demand(selected_lanes)
        gains = {
            lane: [
                kg
                for market, kg in get_served_demand(selected_lanes | {lane}).items()
                if market not in served_demand
            ]
            for lane in lanes
            if lane.miles <= budget
        }
        best_lane = min(
            gains,
            key=lambda lane: (Fraction(-sum(gains[lane]), lane.miles), lane),
            default=None,
        )
        if not gains.get(best_lane):
            return picks
        picks.append(
            (len(picks) + 1, *best_lane, len(gains[best_lane]), sum(gains[best_lane]))
        )
        selected_lanes, budget = selected_lanes | {best_lane}, budget - best_lane.miles


@pytest.mark.parametrize(
    ("budget", "picks_per_pass", "lanes_per_pass"), [(200, 128, 1024), (12, 3, 2)]
)
def test_batched_selection_matches_greedy_reference(
    spark, monkeypatch, budget, picks_per_pass, lanes_per_pass
):
    monkeypatch.setattr(demand_lanes, "PICKS_PER_PASS", picks_per_pass)
    monkeypatch.setattr(demand_lanes, "LANES_PER_PASS", lanes_per_pass)
    passes = []
    original_prospects = demand_lanes._prospects
    monkeypatch.setattr(
        demand_lanes,
        "_prospects",
        lambda *args: passes.append(1) or original_prospects(*args),
    )
    rng = random.Random(budget)
    lanes = [
        Lane(*endpoints, rng.randint(1, 9))
        for endpoints in permutations("ABCDEFGHIJ", 2)
    ]
    routing_options = [
        (f"M{market}", "X", kg, *rng.sample([*rng.sample(lanes, 2), None], 2))
        for market, kg in enumerate(rng.choices([6, 12, 60], k=160))
        for _ in range(rng.randint(1, 2))
    ]

    def get_served_demand(selected_lanes: set[Lane]) -> dict:
        return {
            market: kg
            for market, _, kg, *required_lanes in routing_options
            if set(required_lanes) - {None} <= selected_lanes
        }

    expected = compute_reference_greedy_selection(lanes, get_served_demand, budget)
    assert (
        collect_sorted_rows(
            select_lanes_greedily(
                frame(spark, ROUTING_OPTIONS_SCHEMA, *routing_options), budget
            )
        )
        == expected
    )
    assert len(passes) < len(expected) / 2 or lanes_per_pass == 2


def test_gains_per_mile_are_compared_exactly(spark):
    routing_options = [
        ("M", "1", 3 * 2**60, Lane("A", "B", 3), None),
        ("M", "2", 2 * 2**60 + 1, Lane("C", "D", 2), None),
    ]
    assert collect_sorted_rows(
        select_lanes_greedily(frame(spark, ROUTING_OPTIONS_SCHEMA, *routing_options), 4)
    ) == [(1, "C", "D", 2, 1, 2 * 2**60 + 1)]
    assert (
        collect_sorted_rows(
            select_lanes_greedily(
                frame(spark, ROUTING_OPTIONS_SCHEMA, *routing_options), 1
            )
        )
        == []
    )


def test_truck_design_selects_expected_lanes_on_small_network(spark, world):
    world.on_equator(WES=0, AAA=1, BBB=20, EAS=21, OLD=22, BAK=-30)
    world.station("SHU", 0, 2, gateway=False)
    world.station("ISL", 0, -1, "GB")
    world.flights("AAA-BBB", "SHU-BBB")
    world.trucks("BBB-OLD")
    for lane, miles, sea_crossing in [
        (" WES-AAA", 100, "N"),
        ("WES-AAA", 150, "N"),
        ("WES-AAA", 5, "Y"),
        ("WES-SHU", 1, "N"),
        ("ISL-AAA", 1, "N"),
        ("BBB-BAK", 1, "N"),
        ("BBB-OLD", 1, "N"),
        ("BBB-EAS", 0, "N"),
        ("BBB-EAS\t", 70, "N"),
    ]:
        origin, dest = lane.split("-")
        world.add(
            "road_distances",
            origin=origin,
            dest=dest,
            miles=miles,
            sea_crossing=sea_crossing,
        )
    demand = {
        "WES-BBB": 1,
        "WES-OLD": 20,
        "WES-EAS": 300,
        "AAA-BBB": 4000,
        "ISL-BBB": 5000,
        "AAA-BAK": 6000,
    }
    for demand_id, (market, kg) in enumerate(
        [*demand.items(), ("WES-BBB ", 1), ("WES-BBB", -9)]
    ):
        origin, dest = market.split("-")
        world.add(
            "freight_demand",
            demand_id=demand_id,
            origin=origin,
            dest=dest,
            ship_date=CONFIG.as_of,
            weight_kg=kg,
        )
    assert collect_sorted_rows(
        demand_truck_design(spark, world.inputs(), budget_miles=170)
    ) == [
        (1, "WES", "AAA", 100, 2, 22),
        (2, "BBB", "EAS\t", 70, 1, 300),
    ]


def test_reported_gains_match_guide_rebuilt_with_selected_lanes(
    spark, sample, sample_sql
):
    picks = demand_truck_design(spark, sample).toArrow().sort_by("pick_no")
    assert len(picks) > 5 and sum(picks["miles"].to_pylist()) <= 5000
    served_demand_sql = """SELECT count(DISTINCT (trim(d.origin, ' '), trim(d.dest, ' '))), sum(weight_kg) FROM freight_demand d
        SEMI JOIN guide_publish g ON g.origin = trim(d.origin, ' ') AND g.dest = trim(d.dest, ' ')
        WHERE weight_kg > 0 AND ship_date IS NOT NULL"""
    (totals_before,) = collect_sorted_rows(
        sample_sql.query(served_demand_sql, "guide_publish")
    )
    for applied_picks in (picks[:3], picks):
        lanes = (
            sample_sql.table("truck_lanes").to_pylist()
            + applied_picks.select(["origin", "dest"]).to_pylist()
        )
        rerun = SqlResults(sample).assume("truck_lanes", pa.Table.from_pylist(lanes))
        (totals_after,) = collect_sorted_rows(
            rerun.query(served_demand_sql, "guide_publish")
        )
        reported_gains = [
            sum(applied_picks[column].to_pylist())
            for column in ("markets_gained", "gain_kg")
        ]
        assert [
            after - before for after, before in zip(totals_after, totals_before)
        ] == reported_gains
