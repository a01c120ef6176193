"""Arrival time estimates and earliest-arrival route selection for expected consignments, using the guide's routes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY
from freightpaths.functions.times import MICROSECOND
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.runs import (
    MISSING,
    Record,
    Run,
    map_groups_to_runs,
    pack_runs,
    unpack_run,
)
from freightpaths.runtime.stage import Stage, store
from freightpaths.timetable.connections import MIN_CONNECTION
from freightpaths.timetable.journeys import lane_timetable
from freightpaths.timetable.tiles import Lanes, map_tiles

# A quote depends only on this key and the ship date, so consignments that share the key are quoted together.
_REQUEST_KEY = [*MARKET_KEY, "is_large"]
_ARRIVALS_SCHEMA = "origin string, dest string, is_large boolean, priority int, route string, day int, arrival timestamp_ntz"
_MICROSECONDS_PER_DAY = timedelta(days=1) // MICROSECOND


@dataclass(frozen=True)
class HandlingConfig:
    """Transfer time, trucking time and weight limit settings for moving freight along a route."""

    #: The time from the end of any leg until the freight is ready for the next.
    transfer: timedelta = MIN_CONNECTION
    truck_minutes_per_mile: float = 1.5
    #: Consignments above this weight require wide-body aircraft.
    max_narrowbody_kg: int = 2000


def quote_consignments(
    freight_demand: DataFrame,
    legs: DataFrame,
    flights: DataFrame,
    handling: HandlingConfig = HandlingConfig(),
) -> DataFrame:
    """Select the earliest-arriving published route for each consignment with no nulls and a positive weight.

    Freight is ready at midnight on its ship date. Truck legs depart immediately; all other ``legs``
    use the scheduled flight that arrives first. Ties are broken by route priority.
    ``status`` is ok, no_route if the market is not in the guide, or no_service if no route can be
    completed. ``first_choice_arrival`` is the arrival time on the top-priority route.
    """
    consignments = (
        freight_demand.dropna()
        .where("weight_kg > 0")
        .selectExpr(
            "demand_id",
            *(f"trim({column}) AS {column}" for column in MARKET_KEY),
            "unix_date(ship_date) AS day",
            f"weight_kg > {handling.max_narrowbody_kg} AS is_large",
        )
    )
    size_class_expr = (
        "explode(IF(widebody = 1, array(false, true), array(false))) AS is_large"
    )
    timetable, routings = run_concurrently(
        flights.sparkSession,
        lambda: lane_timetable(flights.selectExpr("*", size_class_expr), ["is_large"]),
        lambda: _build_routings(legs, handling),
    )
    requests = consignments.groupBy(*_REQUEST_KEY).agg(
        *exprs("sort_array(collect_set(day)) AS days")
    )
    candidates = store(requests.join(routings.lookup(), MARKET_KEY)).frame
    compute_arrivals = partial(
        _compute_route_arrivals, transfer=handling.transfer // MICROSECOND
    )
    arrivals = union_by_name(
        map_tiles(
            candidates.where(size_filter),
            timetable.where(size_filter),
            compute_arrivals,
            _ARRIVALS_SCHEMA,
        )
        for size_filter in ("is_large", "NOT is_large")
    )
    arrivals_by_route = pack_runs(
        arrivals, [*_REQUEST_KEY, "priority", "route"], ["day", "arrival"]
    )
    quotes = store(
        map_groups_to_runs(
            arrivals_by_route,
            _REQUEST_KEY,
            _select_earliest_arrivals,
            f"{_ARRIVALS_SCHEMA}, first_choice_arrival timestamp_ntz",
        )
    )
    return consignments.join(
        quotes.lookup("*", "true AS has_route"), [*_REQUEST_KEY, "day"], "left"
    ).selectExpr(
        "demand_id",
        *MARKET_KEY,
        "CASE WHEN arrival IS NOT NULL THEN 'ok' WHEN has_route THEN 'no_service' ELSE 'no_route' END AS status",
        "IF(arrival IS NULL, NULL, route) AS route",
        "IF(arrival IS NULL, NULL, priority) AS priority",
        "arrival",
        "first_choice_arrival",
    )


def _compute_route_arrivals(
    routes: Iterator[Record], lanes: Lanes, transfer: int
) -> Iterator[Run]:
    """Yield each route's arrival times for the ship dates in its ``days``."""
    for route in routes:
        days = np.array(route["days"], np.int64)
        ready_times = days * _MICROSECONDS_PER_DAY + route["pickup"]
        for leg in pairwise(route["stations"]):
            ready_times = lanes.next_flights(leg, ready_times)[1] + transfer
        arrivals = np.minimum(ready_times + (route["delivery"] - transfer), MISSING)
        yield itemgetter(*_REQUEST_KEY, "priority", "route")(route), (days, arrivals)


def _select_earliest_arrivals(
    request: tuple[str, str, bool], routes: list[Record]
) -> Iterator[Run]:
    """Select the earliest-arriving route for each ship date of a request, along with the top-priority route's arrival."""
    routes.sort(key=itemgetter("priority", "route"))
    runs = [unpack_run(route) for route in routes]
    days = np.unique(np.concatenate([run[0] for run in runs]))
    arrivals = np.full((len(routes), len(days)), MISSING)
    for row, (route_days, route_arrivals) in zip(arrivals, runs):
        row[days.searchsorted(route_days)] = route_arrivals
    first_choice_arrivals = arrivals[[route["priority"] == 1 for route in routes]].min(
        axis=0, initial=MISSING
    )
    best_indices = arrivals.argmin(axis=0)
    quotes = np.array([days, arrivals.min(axis=0), first_choice_arrivals])
    for index in set(best_indices.tolist()):
        yield (
            *request,
            routes[index]["priority"],
            routes[index]["route"],
        ), quotes.compress(best_indices == index, axis=1)


def _build_routings(legs: DataFrame, handling: HandlingConfig) -> Stage:
    """Aggregate legs into each route's flight ``stations`` and truck pickup and delivery durations in microseconds."""
    drive_time_expr = f"ceil(distance * {literal(float(handling.truck_minutes_per_mile))}) * INTERVAL 1 MINUTE"

    def truck_duration_expr(leg_filter: str) -> str:
        duration_expr = f"max(IF(mode = 'T' AND {leg_filter}, {drive_time_expr} + {literal(handling.transfer)}, INTERVAL 0 MINUTE))"
        return f"{duration_expr} DIV {literal(MICROSECOND)}"

    routings = legs.groupBy(*ROUTE_KEY, "priority").agg(
        *exprs(
            "sort_array(collect_list(IF(mode = 'F', struct(leg_no, leg_origin, leg_dest), NULL))) AS flown",
            f"{truck_duration_expr('leg_no = 1')} AS pickup",
            f"{truck_duration_expr('leg_no > 1')} AS delivery",
        )
    )
    stations_expr = "array_prepend(flown.leg_dest, flown[0].leg_origin) AS stations"
    return store(routings.selectExpr("* EXCEPT (flown)", stations_expr))
