"""Tests for stations, lanes, edges and circuity limits on hand-built inputs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import permutations

import pytest

from freightpaths.operators import geography, network, schedule
from freightpaths.operators.stations import station_coordinates
from tests.support.sql import collect_sorted_rows
from tests.support.world import (
    CONFIG,
    NARROW,
    WIDE,
    collect_sorted_column,
    frame,
    format_station_line,
)


@pytest.fixture
def two_stations(world):
    world.station("AAA", 40, 100)
    world.station("BBB", 40, 90)
    return world


def test_station_coordinates_use_last_valid_line(world):
    # Synthetic lines, several of them deliberately truncated or malformed.
    lines = [
        "CODE NAME",
        format_station_line("AAA", 1, 1),
        format_station_line("AAA", -33.5, -151.25),
        format_station_line("AAA", 2, 2).replace("0200", "02??"),
        format_station_line("BBB", 10, -20)[:-1],
        format_station_line("CCC", 5, 7).replace("050000N007", " 5 0 0N  7")
        + " remarks",
        format_station_line("DDD", 5, 7)[:44],
        format_station_line("   ", 5, 7),
        "",
    ]
    for line in lines:
        world.add("station_lines", line=line)
    coordinates_df = station_coordinates(world.inputs().read("station_lines"))
    assert collect_sorted_rows(coordinates_df) == [
        ("AAA", -33.5, -151.25),
        ("BBB", 10, 20),
        ("CCC", 5, 7),
    ]


def test_station_flags_are_true_if_any_row_matches(world):
    products = [
        ("AAA\t", "EXPRESS", "I"),
        ("AAA", "LIVE", " O"),
        ("BBB", "MAIL ", "B"),
        ("BBB", None, "B"),
        (" ", "X", "B"),
    ]
    for code, product_type, direction in products:
        world.add(
            "station_products",
            code=code,
            product_type=product_type,
            direction=direction,
        )
    for code, facility_type, port in [
        ("AAA", "CUSTOMS", "N"),
        ("AAA", "CUSTOMS", "Y"),
        ("BBB", "COOLER", "Y"),
    ]:
        world.add(
            "station_facilities",
            code=code,
            facility_type=facility_type,
            customs_port=port,
        )
    for code, country, gateway in [
        (" AAA", "CA", "N"),
        ("AAA", "US ", "Y"),
        ("ccc", None, "y"),
        (None, "US", "Y"),
    ]:
        world.add("station_master", code=code, country=country, gateway=gateway)
    assert collect_sorted_rows(world.run().station_dimension().drop("lat", "lon")) == [
        ("AAA", "US", True, True, True, True),
        ("BBB", "", False, False, False, False),
        ("ccc", "", False, False, False, False),
    ]


def test_operated_flights_include_only_own_passenger_flights_within_horizon(world):
    for day in (-1, 0, 120, 121):
        world.flight("AAA", "BBB", day=day, op_flight=day)
    for overrides in (
        {"mkt_carrier": "YY"},
        {"mkt_flight": 999},
        {"passenger": "N"},
        {"publish_code": "X"},
        {"publish_code": None},
    ):
        world.flight("AAA", "BBB", **overrides)
    world.flight("AAA", "BBB", op_carrier="YY", op_flight=77, day=130)
    assert collect_sorted_column(world.run().operated_flights, "op_flight") == [0, 120]
    other_run = world.run(carrier="YY", as_of=date(2024, 5, 1), horizon_days=9)
    assert collect_sorted_column(other_run.operated_flights, "op_flight") == [77]


def test_latest_schedule_keeps_ties_and_ignores_withdrawals(two_stations):
    versions = [
        (1, "P", "320"),
        (2, "C", WIDE),
        (2, "C", WIDE),
        (2, "C", NARROW),
        (3, "X", NARROW),
    ]
    for day, code, equipment in versions:
        two_stations.flight(
            "AAA ",
            "BBB",
            equipment,
            op_flight=1,
            published=date(2023, 12, day),
            publish_code=code,
        )
    two_stations.flight("AAA", "BBB", dep_minute=None)
    two_stations.flight("AAA", "BBB", published=None)
    run = two_stations.run()
    assert collect_sorted_column(run.latest_schedule, "equipment") == [
        NARROW,
        WIDE,
        WIDE,
    ]
    assert collect_sorted_rows(run.lanes) == [("AAA", "BBB", 1, 3.0, 2.0, 1)]


def test_explode_copies_restores_large_duplicate_count(world):
    world.flight("AAA", "BBB")
    duplicates_df = world.run().operated_flights.selectExpr(
        "*", "explode(sequence(1, 25000)) AS delivery"
    )
    deduplicated_df = schedule.latest_rows(duplicates_df)
    assert (
        deduplicated_df.count(),
        schedule.explode_copies(deduplicated_df).count(),
    ) == (1, 25_000)


def test_widebody_availability_requires_more_than_one_in_twenty_service_days(
    two_stations,
):
    for lane, days in ((("AAA", "BBB"), 20), (("BBB", "AAA"), 19)):
        for day in range(days):
            two_stations.flight(*lane, NARROW if day else WIDE, day=6 * day)
    lanes = two_stations.run().lanes.select("origin", "avg_freq", "wb_available")
    assert collect_sorted_rows(lanes) == [("AAA", 1.0, 0), ("BBB", 1.0, 1)]


def test_edges_are_filtered_by_border_and_freight_direction_rules(world):
    world.station("NOC", 40, 80, customs=False)
    world.station("TWN", 40, 80)
    world.station("LON", 51, 0, "GB")
    world.station("MAN", 53, 2, "GB", direction="I")
    world.station("PAR", 49, -2, "FR")
    world.flights(
        "NOC-LON", "LON-NOC", "TWN-LON", "NOC-TWN", "LON-MAN", "MAN-LON", "LON-???"
    )
    world.trucks("LON-PAR", "PAR-LON", "MAN-LON", "MAN-LON/2", "LON-LON", "LON-MA")
    assert collect_sorted_rows(
        world.run().edges.frame.select("mode", "origin", "dest", "freq")
    ) == [
        ("F", "LON", "MAN", 1),
        ("F", "LON", "NOC", 1),
        ("F", "TWN", "LON", 1),
        ("T", "MAN", "LON", 999),
        ("T", "PAR", "LON", 999),
    ]


@pytest.mark.parametrize("inlined_bands", [256, 2], ids=["compiled", "joined"])
def test_circuity_limit_uses_first_matching_band(world, monkeypatch, inlined_bands):
    monkeypatch.setattr(geography, "MAX_INLINED_BANDS", inlined_bands)
    for band in [
        (None, 900, 9),
        (100, 200, 2),
        (200, 300, None),
        (150, 400, 1.5),
        (500, float("inf"), 1.1),
    ]:
        world.band(*band)
    distances = frame(
        world.spark, "gcd double", *zip([None, 99.9, 100, 199.9, 200, 300, 400, 12_000])
    )
    limits = world.run().limits.with_limit(distances).orderBy("gcd").collect()
    assert [row.max_circuity for row in limits] == [
        None,
        None,
        2,
        2,
        None,
        1.5,
        None,
        1.1,
    ]
    assert [row.band for row in limits] == [None, None, 2, 2, 3, 4, None, 5]


def test_each_market_appears_once_across_salt_buckets(world, monkeypatch):
    monkeypatch.setattr(network, "ROWS_PER_SALT", 2)
    codes = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
    for index, code in enumerate(codes):
        world.station(code, 30 + index, 90, direction="I" if code == "FFF" else "B")
    world.flights("AAA-BBB", "CCC-DDD", "EEE-FFF")
    markets = world.run().markets.select("origin", "dest")
    assert collect_sorted_rows(markets) == [
        pair for pair in permutations(codes, 2) if pair[0] != "FFF"
    ]


@pytest.mark.parametrize(
    "fault", [{"carrier": ""}, {"horizon_days": -1}, {"guide_size": 0}]
)
def test_invalid_config_raises_value_error(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        replace(CONFIG, **fault)
