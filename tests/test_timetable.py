"""Boundary-condition tests for timetable service gaps and weekly capacity."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from freightpaths.timetable import capacity
from tests.support.sql import collect_sorted_rows
from tests.support.world import CONFIG, NARROW, WIDE, frame

TIMED_FLIGHTS_SCHEMA = "op_flight bigint, origin string, dest string, dep_gmt timestamp_ntz, arr_gmt timestamp_ntz, widebody int"
START = datetime(2024, 3, 9)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def flights() -> list[tuple]:
    """Generate synthetic flights on even hours so that many departures tie or fall exactly on a window boundary."""
    rng = random.Random(8)
    departures = [START + 2 * HOUR * rng.randint(-3, 70) for _ in range(130)]
    return [
        (
            flight_number,
            *rng.sample("GHABC", 2),
            departure,
            departure + 2 * HOUR * rng.randint(1, 14),
            rng.randint(0, 1),
        )
        for flight_number, departure in enumerate(departures)
    ]


def test_finds_service_gaps_of_at_least_seven_days_including_horizon_boundaries(world):
    world.station("AAA", 0, 0)
    world.station("BBB", 0, 5)
    for day in [7, 14, 22, *range(23, 115)]:
        world.flight("AAA", "BBB", WIDE if day == 14 else NARROW, day=day)
    gaps_df = capacity.find_service_gaps(world.run().counted_flights, CONFIG)
    assert collect_sorted_rows(gaps_df.select("service", "gap_start", "gap_days")) == [
        ("any", date(2024, 1, 1), 7),
        ("any", date(2024, 1, 16), 7),
        ("widebody", date(2024, 1, 1), 14),
        ("widebody", date(2024, 1, 16), 106),
    ]


def test_weekly_capacity_starts_on_first_monday_and_includes_empty_weeks(world):
    world.station("AAA", 0, 0)
    world.station("BBB", 0, 5)
    for day in (3, 7, 13, 21):
        world.flight("AAA", "BBB", day=day)
    run = world.run(as_of=date(2024, 1, 3), horizon_days=27)
    weekly_df = capacity.compute_weekly_capacity(run.counted_flights, run.config).drop(
        "origin", "dest", "widebody_flights"
    )
    assert collect_sorted_rows(weekly_df) == [
        (date(2024, 1, 8), 2, None, 2.0),
        (date(2024, 1, 15), 0, -2, 1.0),
        (date(2024, 1, 22), 1, 1, 1.0),
    ]
