"""Tests for planning scenarios, verified by brute force or by applying the plan."""

from __future__ import annotations

import random
import shutil
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from freightpaths.functions.geodesy import METRES_PER_MILE, geodesic_metres
from freightpaths.planning import truck_design, truck_network, what_if
from freightpaths.queries.planning import (
    demand_allocation,
    guide_without_withdrawn_flights,
    near_term_guide_diff,
    truck_lane_proposals,
    truck_network_design,
)
from tests.support.brute_force import RandomNetwork
from tests.support.sql import SqlResults, collect_sorted_rows
from tests.support.traffic import measure_rows_and_scratch_bytes
from tests.support.world import (
    CONFIG,
    MILES_PER_DEGREE,
    WIDE,
    InputBuilder,
    frame,
    format_station_line,
)


def compute_market_coverage(builder: InputBuilder) -> dict[tuple[str, str], int]:
    """Map each served market to its widebody availability flag."""
    markets = SqlResults(builder.write()).query(
        "SELECT origin, dest, max(wb_available) FROM all_paths GROUP BY ALL",
        "all_paths",
    )
    return {
        (origin, dest): wb_available
        for origin, dest, wb_available in collect_sorted_rows(markets)
    }


def test_gateway_selection_matches_brute_force_greedy_search(world):
    network = RandomNetwork(world, seed=4, size=9)

    def count_covered(gateways: set[str]) -> int:
        return sum(
            bool(network.strict_trips(*market, gateways))
            for market in permutations(network.codes, 2)
        )

    candidates = {
        code for lane in network.flown for code in lane if network.country[code] == "US"
    }
    selected, expected = set(), []
    while selected != candidates:
        best = max(
            sorted(candidates - selected),
            key=lambda code: count_covered(selected | {code}),
        )
        expected.append(
            (
                len(selected) + 1,
                best,
                count_covered(selected | {best}),
                count_covered(selected | {best}) - count_covered(selected),
            )
        )
        selected.add(best)
    assert (
        collect_sorted_rows(what_if.select_gateways(world.run().search, CONFIG))
        == expected
    )


def test_each_gateway_pick_maximizes_coverage_on_sample_network(sample_run, sample_sql):
    paths = sample_sql.table("paths_but_for_gateways").select(
        ["origin", "dest", "home_connections"]
    )
    options = {
        (origin, dest, frozenset(connections))
        for origin, dest, connections in collect_sorted_rows(paths)
    }
    candidates = {
        row["code"]
        for row in sample_sql.table("flight_nodes").to_pylist()
        if row["country"] == "US"
    }
    picks = (
        what_if.select_gateways(sample_run.search, CONFIG).orderBy("pick_no").collect()
    )
    selected = set()
    assert len(picks) == 14
    for pick in picks:
        coverage_by_candidate = {
            code: len(
                {option[:2] for option in options if option[2] <= selected | {code}}
            )
            for code in sorted(candidates - selected)
        }
        assert (pick.code, pick.markets_covered) == max(
            coverage_by_candidate.items(), key=lambda item: item[1]
        )
        selected.add(pick.code)


def test_market_requiring_two_gateways_is_attributed_to_second_pick(world):
    for index, (code, country) in enumerate(
        [("FRA", "FR"), ("AAA", "US"), ("BBB", "US"), ("MEX", "MX")]
    ):
        world.station(code, 0, 5 * index, country, gateway=False)
    world.station("TWO", 0, -5, "US", gateway=False)
    world.flights("FRA-AAA", "AAA-BBB", "BBB-MEX", "TWO-FRA")
    picks = what_if.select_gateways(world.run().search, CONFIG)
    assert collect_sorted_rows(picks) == [
        (1, "AAA", 5, 1),
        (2, "BBB", 7, 2),
        (3, "TWO", 7, 0),
    ]


def test_finds_nearby_stations_across_pole_and_antimeridian(world):
    rng = random.Random(2)
    locations = [(rng.randint(340, 360) / 4, rng.randint(-179, 180)) for _ in range(25)]
    locations += [
        (rng.randint(-20, 20) / 4, rng.choice([-1, 1]) * rng.randint(700, 719) / 4)
        for _ in range(25)
    ]
    stations = {f"S{index:02}": location for index, location in enumerate(locations)}
    for code, location in stations.items():
        world.station(code, *location)
    pairs = list(permutations(stations, 2))
    miles = (
        geodesic_metres(*np.array([(*stations[a], *stations[b]) for a, b in pairs]).T)
        / METRES_PER_MILE
    )
    geography = world.run().geography
    lanes = truck_network.drivable_lanes(
        geography.stations.frame, geography.stations.frame, geography, CONFIG, 300.0
    )
    assert collect_sorted_rows(lanes.drop("distance")) == [
        pair
        for pair, distance in zip(pairs, miles, strict=True)
        if 1e-6 < distance <= 300
    ]


def test_applying_truck_design_achieves_reported_gains_without_losing_coverage(
    spark, world
):
    airports = {"AAA": (0, 0), "BBB": (0, 4), "CCC": (0, 20), "DDD": (8, 30)}
    towns = {"OLD": (1, 0), "NEW": (0, -1), "MID": (0, 2), "FAR": (-4, 20)}
    for code, location in (airports | towns).items():
        world.station(code, *location)
    world.flights(*map("-".join, permutations(airports, 2)), equipment=WIDE)
    world.trucks("OLD-AAA", "AAA-BBB", "AAA-BBB", "???-AAA", "CCC-CCC")
    before = compute_market_coverage(world)
    existing_miles = 68.7 + 276.7

    plan = truck_network_design(spark, world.write()).collect()
    opened, closed = (
        [row for row in plan if row.action == action] for action in ("open", "close")
    )
    assert [(row.origin, row.dest) for row in closed] == [("AAA", "BBB")]
    assert {(row.origin, row.dest) for row in opened} >= {
        ("NEW", "AAA"),
        ("AAA", "NEW"),
    }
    assert (
        sum(row.distance for row in opened) <= closed[0].distance + 0.1 * existing_miles
    )

    world.rows["truck_schedule"].clear()
    world.trucks("OLD-AAA", *(f"{row.origin}-{row.dest}" for row in opened))
    after = compute_market_coverage(world)
    assert all(
        after.get(market, -1) >= wb_available for market, wb_available in before.items()
    )
    assert len(after) - len(before) >= sum(row.markets_gained for row in opened) > 0


def compute_network_design(builder: InputBuilder, growth: float) -> list[tuple]:
    plan = truck_network_design(builder.spark, builder.write(), growth=growth)
    return collect_sorted_rows(
        plan.withColumn(
            "distance", (plan.distance / MILES_PER_DEGREE + 0.5).cast("int")
        )
    )


def test_design_opens_long_lanes_and_lanes_to_yard_without_air_freight(world):
    world.on_equator(AAA=0, BBB=40, OLD=-1)
    world.add("station_lines", line=format_station_line("YRD", 0, -6))
    world.flights("AAA-BBB", "BBB-AAA")
    world.trucks("OLD-AAA")
    assert compute_network_design(world, growth=20) == [
        ("open", "AAA", "OLD", 1, 1, 0, 0),
        ("open", "AAA", "YRD", 6, 1, 0, 0),
        ("open", "YRD", "AAA", 6, 1, 0, 0),
    ]


def test_design_opens_lane_whose_gain_depends_on_existing_truck_lane(world):
    world.on_equator(AAA=0, NEW=3, BBB=4, END=20)
    world.flights("AAA-BBB")
    world.trucks("BBB-END")
    # NEW-AAA-BBB is seven times the direct distance, but NEW-AAA-BBB-END is within the circuity limit.
    assert compute_network_design(world, growth=0.3) == [
        ("open", "BBB", "NEW", 1, 1, 0, 0),
        ("open", "NEW", "AAA", 3, 1, 0, 0),
    ]


def test_lane_closure_reports_removed_published_routes(world):
    world.on_equator(AAA=0, BBB=1, CCC=6, DDD=7, EEE=20)
    world.flights("AAA-CCC", "CCC-DDD", "DDD-EEE", "BBB-EEE")
    world.trucks("AAA-BBB")
    assert compute_network_design(world, growth=-1) == [
        ("close", "AAA", "BBB", 1, 0, 1, 1)
    ]


@pytest.mark.parametrize("lanes_per_pass", [1, 2000])
def test_lane_selection_breaks_ties_and_fills_remaining_budget(
    spark, monkeypatch, lanes_per_pass
):
    monkeypatch.setattr(truck_design, "LANES_PER_PASS", lanes_per_pass)
    lanes = [("A", 100.0, 5), ("B", 100.0, 5), ("C", 40.0, 1)]
    rows = [
        (town, str(market), town, "HUB", miles)
        for town, miles, markets in lanes
        for market in range(markets)
    ]
    markets = frame(
        spark,
        "origin string, dest string, lane_origin string, lane_dest string, driven double",
        *rows,
    )
    opened_df = truck_design.select_lanes_to_open(
        Mock(markets=lambda *_: markets), miles=150
    )
    assert collect_sorted_rows(opened_df) == [("A", "HUB", 100, 5), ("C", "HUB", 40, 1)]


def test_competing_lanes_use_bounded_scratch_space_and_exclude_served_markets(spark):
    pairs = spark.range(400_000, numPartitions=2).selectExpr(
        "concat('T', id DIV 100000) AS origin",
        "string(id % 1000) AS dest",
        "origin AS lane_origin",
        "concat('A', id DIV 1000 % 100) AS lane_dest",
        "10D + id DIV 1000 % 100 AS driven",
    )
    candidates = Mock(
        markets=lambda _, max_miles: pairs.where(f"driven <= {max_miles}")
    )
    served_df = frame(spark, "origin string, dest string", ("T0", "7"), ("7", "T1"))
    results = []

    def select_lanes():
        results.append(truck_design.select_lanes_to_open(candidates, 109, served_df))
        return results[0]

    assert measure_rows_and_scratch_bytes(spark, select_lanes)[1] < 3_000_000
    assert collect_sorted_rows(results[0]) == [
        (f"T{town}", "A0", 10, 1000 - (town == 0)) for town in range(4)
    ]


def test_demand_allocation_matches_reference_implementation(spark, sample, sample_sql):
    unallocated = Counter()
    capacity = Counter()
    flight_legs = defaultdict(set)
    for _, origin, dest, day, kg in collect_sorted_rows(
        pq.read_table(f"{sample}/freight_demand.parquet")
    ):
        if None not in (origin, dest, day, kg) and kg > 0:
            unallocated[
                origin.strip(" "), dest.strip(" "), day - timedelta(day.weekday())
            ] += kg
    for origin, dest, week, flights, wb_flights, *_ in collect_sorted_rows(
        sample_sql.table("lane_weekly_capacity")
    ):
        capacity[origin, dest, week] = 150 * wb_flights + 20 * (flights - wb_flights)
    for origin, dest, _, priority, _, start, end, mode, *_ in collect_sorted_rows(
        sample_sql.table("guide_route_legs")
    ):
        if mode == "F":
            flight_legs[origin, dest, priority].add((start, end))

    demand = dict(unallocated)
    allocated = defaultdict(list)
    for priority in range(1, 8):
        lanes = {
            key: [(*lane, key[2]) for lane in flight_legs[*key[:2], priority]]
            for key in +unallocated
        }
        requested = sum(
            (
                Counter(dict.fromkeys(legs, unallocated[key]))
                for key, legs in lanes.items()
            ),
            Counter(),
        )
        shares = {
            key: [unallocated[key] * capacity[lane] // requested[lane] for lane in legs]
            for key, legs in lanes.items()
        }
        for key, legs in lanes.items():
            allocated[key].append(kg := min(unallocated[key], *shares[key] or [0]))
            unallocated[key] -= kg
            capacity.subtract(dict.fromkeys(legs, kg))
    expected = [
        (*key, kg, allocated[key][0], sum(allocated[key][1:]), unallocated[key])
        for key, kg in sorted(demand.items())
    ]
    assert (
        collect_sorted_rows(
            demand_allocation(spark, sample, widebody_kg=150, narrowbody_kg=20)
        )
        == expected
    )
    assert any(all(row[4:]) for row in expected)


def test_guide_without_withdrawn_flights_matches_guide_from_filtered_schedule(
    spark, sample, sample_sql, tmp_path
):
    filtered_schedule = sample_sql.query(
        "FROM (SELECT * REPLACE (trim(origin, ' ') AS origin, trim(dest, ' ') AS dest) FROM flight_schedule)"
        " ANTI JOIN withdrawn_flights_still_counted USING (op_carrier, op_flight, origin, dest, dep_date, dep_minute)",
        "withdrawn_flights_still_counted",
    )
    for table_path in Path(sample).glob("*.parquet"):
        shutil.copyfile(table_path, tmp_path / table_path.name)
    pq.write_table(filtered_schedule, tmp_path / "flight_schedule.parquet")
    changes = guide_without_withdrawn_flights(spark, sample).toArrow()
    for priority_col, results in [
        ("old_priority", sample_sql),
        ("new_priority", SqlResults(tmp_path)),
    ]:
        expected = results.table("guide_publish").select(["route", "priority"])
        assert collect_sorted_rows(
            changes.select(["route", priority_col]).drop_null()
        ) == collect_sorted_rows(expected)


def test_near_term_guide_drops_nonstop_starting_after_four_weeks(spark, world):
    for code, lat, west in [("AAA", 0, 0), ("BBB", 1, 5), ("CCC", 0, 10)]:
        world.station(code, lat, west)
    world.flight("AAA", "BBB", day=0)
    world.flight("BBB", "CCC", day=27)
    world.flight("AAA", "CCC", day=28)
    world.flight("AAA", None, day=1)
    changes = near_term_guide_diff(spark, world.write()).select(
        "route", "change", "old_priority", "new_priority"
    )
    assert collect_sorted_rows(changes) == [
        ("AAA-BBB-CCC", "moved", 2, 1),
        ("AAA-CCC", "dropped", 1, None),
    ]


def test_proposes_three_nearest_airports_for_off_network_stations(spark, world):
    world.on_equator(OUT=0, ONE=1, TWO=-2, TIE=2, FOU=4, END=40, FAR=8.4, TRK=0.2)
    world.station("NOG", 0, 0.5, gateway=False)
    world.station("INB", 0, 0.1, direction="I")
    world.station("ISL", 0, -3, "GB")
    world.station("LON", 0, -7, "GB")
    world.flights(
        *(f"{airport}-END" for airport in ("ONE", "TWO", "TIE", "FOU", "NOG", "LON"))
    )
    world.trucks("TRK-ONE")
    proposals = collect_sorted_rows(truck_lane_proposals(spark, world.inputs()))
    assert [(*row[:3], round(row[3] / MILES_PER_DEGREE, 6)) for row in proposals] == [
        ("ISL", 1, "LON", 4),
        ("OUT", 1, "ONE", 1),
        ("OUT", 2, "TIE", 2),
        ("OUT", 3, "TWO", 2),
    ]
