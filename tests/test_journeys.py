"""Compare dated journeys and quotes with brute-force and hand-computed results. All flights are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import pairwise, product

import pytest

from freightpaths.sources.schemas import INPUTS
from freightpaths.timetable.quotes import quote_consignments
from tests.support.sql import collect_sorted_rows
from tests.support.traffic import measure_rows_and_scratch_bytes
from tests.support.world import frame

TIMED_FLIGHTS_SCHEMA = "origin string, dest string, dep_gmt timestamp_ntz, arr_gmt timestamp_ntz, widebody int, op_flight long"
PATHS_SCHEMA = "origin string, dest string, via array<string>"
JOURNEYS_SCHEMA = "origin string, dest string, departure timestamp_ntz, arrival timestamp_ntz, legs int, route string"
START = datetime(2024, 3, 9)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)


def at(hours: float) -> datetime:
    return START + hours * HOUR


def flight(
    lane: str,
    departure_hour: float,
    arrival_hour: float,
    widebody: int = 0,
    flight_number: int = 1,
) -> tuple:
    return *lane, at(departure_hour), at(arrival_hour), widebody, flight_number


def compute_pareto_set(labels: set[tuple]) -> list[tuple]:
    def dominates(a: tuple, b: tuple) -> bool:
        return a != b and a[0] >= b[0] and a[1] <= b[1] and a[2] <= b[2]

    return sorted(
        label
        for label in labels
        if not any(dominates(other, label) for other in labels)
    )


def brute_force_journeys(routes: list[str], flights: list[tuple]) -> list[tuple]:
    markets: dict[tuple, dict[tuple, str]] = {}
    for route in sorted(routes):
        for journey in product(
            *([f for f in flights if f[:2] == leg] for leg in pairwise(route))
        ):
            if all(
                outbound[2] - inbound[3] >= 2 * HOUR
                for inbound, outbound in pairwise(journey)
            ):
                label = journey[0][2], journey[-1][3], len(journey)
                markets.setdefault((route[0], route[-1]), {}).setdefault(
                    label, "-".join(route)
                )
    return [
        (*market, *label, route_by_label[label], (label[1] - label[0]) // MINUTE)
        for market, route_by_label in sorted(markets.items())
        for label in compute_pareto_set(set(route_by_label))
    ]


def test_quote_scratch_usage_does_not_scale_with_consignments_times_route_legs(spark):
    legs = [
        ("A", "Z", f"A-{hub}-Y-Z", priority, leg_no, *leg, "F", 1.0)
        for priority, hub in enumerate("BCDEFGH", 1)
        for leg_no, leg in enumerate(pairwise(f"A{hub}YZ"), 1)
    ]
    schema = (
        "origin string, dest string, route string, priority int,"
        " leg_no int, leg_origin string, leg_dest string, mode string, distance double"
    )
    flights_df = frame(
        spark,
        TIMED_FLIGHTS_SCHEMA,
        *(flight(leg[5:7], 4 * leg[4], 4 * leg[4] + 1) for leg in legs),
    )
    demand_df = spark.range(20_000).selectExpr(
        "id AS demand_id",
        "'A' AS origin",
        "'Z' AS dest",
        "DATE '2024-03-09' - int(id) AS ship_date",
        "5 AS weight_kg",
    )
    row_count, scratch_bytes = measure_rows_and_scratch_bytes(
        spark,
        lambda: quote_consignments(
            demand_df, frame(spark, schema, *legs), flights_df
        ).where("priority = 1"),
    )
    assert row_count == 20_000 and scratch_bytes < 1_500_000


def test_quotes_match_hand_computed_results(spark):
    routes = [("TAC", 1, "TF"), ("TABC", 2, "TFT"), ("TBC", 3, "FF"), ("AB", 1, "F")]
    legs = [
        (route[0], route[-1], "-".join(route), priority, leg_no, *leg, mode, 40.1)
        for route, priority, modes in routes
        for leg_no, (leg, mode) in enumerate(zip(pairwise(route), modes), 1)
    ]
    leg_schema = (
        "leg_no int, leg_origin string, leg_dest string, mode string, distance double"
    )
    # A truck leg takes 61 minutes, so freight from T is ready at A at 03:01.
    flights = [
        *(
            flight("AC", 3, 4, 1),
            flight("AC", 4, 20),
            flight("AC", 5, 12),
            flight("AC", 30, 40, 1),
        ),
        *(
            flight("AB", 3 + 1 / 60, 6),
            flight("AB", 60, 62, 1),
            flight("TB", 24, 26),
            flight("BC", 28, 40),
        ),
    ]
    ship_dates = [date(2024, 3, day) for day in (9, 10, 11, 12)]
    demand = [
        (1, " T", "C ", ship_dates[0], 2000),
        (2, "T", "C", ship_dates[0], 2001),
        (3, "T", "C", ship_dates[1], 5),
        (4, "T", "C", ship_dates[2], 9000),
        (5, "T", "C", ship_dates[3], 5),
        (6, "t", "C", ship_dates[0], 5),
        (7, "T", "C", None, 5),
        (8, "T", "C", ship_dates[0], 0),
    ]
    quotes_df = quote_consignments(
        frame(spark, INPUTS["freight_demand"].schema, *demand),
        frame(
            spark,
            f"origin string, dest string, route string, priority int, {leg_schema}",
            *legs,
        ),
        frame(spark, TIMED_FLIGHTS_SCHEMA, *flights),
    )
    assert collect_sorted_rows(quotes_df.drop("origin", "dest")) == [
        (1, "ok", "T-A-B-C", 2, at(9) + MINUTE, at(12)),
        (2, "ok", "T-A-C", 1, at(40), at(40)),
        (3, "ok", "T-A-C", 1, at(40), at(40)),
        (4, "ok", "T-A-B-C", 2, at(65) + MINUTE, None),
        (5, "no_service", None, None, None, None),
        (6, "no_route", None, None, None, None),
    ]
