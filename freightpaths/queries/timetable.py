"""Queries on the dated flight schedule: data quality, revisions, capacity and feasible connections."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from freightpaths.config import RoutingConfig
from freightpaths.operators import ranking, schedule, selection
from freightpaths.plans import backfill, stages
from freightpaths.plans.quarantine import quarantine_schedule
from freightpaths.plans.run import Run
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.scratch import scratch_folder
from freightpaths.runtime.stage import Stage, materialize
from freightpaths.sources.sinks import overwrite_table
from freightpaths.timetable import (
    capacity,
    connections,
    disruptions,
    journeys,
    quotes,
    revisions,
)


def schedule_quarantine(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split the raw feed into clean and quarantine tables and report validation failures per carrier."""
    folder = scratch_folder(spark, "schedule")
    return quarantine_schedule(
        open_inputs(spark, source), f"{folder}/clean", f"{folder}/quarantine"
    )


def schedule_revisions(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a change log of withdrawals, reinstatements and aircraft swaps from successive publications."""
    return revisions.schedule_revisions(
        open_inputs(spark, source).read("flight_schedule")
    )


def withdrawn_flights_still_counted(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find flights that count towards lane frequencies although a later publication withdrew them."""
    run = open_run(spark, source, config)
    return revisions.withdrawn_but_counted(
        run.counted_flights, run.inputs.read("flight_schedule")
    )


def lane_weekly_capacity(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute weekly flight counts and their trend for each lane."""
    return capacity.compute_weekly_capacity(
        open_run(spark, source, config).counted_flights, config
    )


def lane_service_gaps(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find gaps of at least a week in which a lane has no flights or no wide-body flights."""
    return capacity.find_service_gaps(
        open_run(spark, source, config).counted_flights, config
    )


def carrier_lane_shares(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute every carrier's flight and wide-body counts and shares per lane."""
    run = open_run(spark, source, config)
    flights = schedule.filter_passenger_flights(
        run.inputs.read("flight_schedule"), config
    )
    return capacity.compute_carrier_shares(
        run.between_freight_stations(schedule.count_flights(flights))
    )


def lane_statistics_backfill(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill lane statistics for past weekly run dates, using only the data loaded as of each date."""
    run_dates = backfill.weekly_run_dates(config.as_of)
    return backfill.backfill_lanes(
        open_inputs(spark, source), config, run_dates, scratch_folder(spark, "lanes")
    )


def approx_station_flights(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate monthly and overall distinct flight counts per origin from persisted monthly sketches."""
    sketches = capacity.build_monthly_flight_sketches(
        open_inputs(spark, source).read("flight_schedule")
    )
    return capacity.estimate_distinct_flights(
        overwrite_table(sketches, scratch_folder(spark, "sketches"))
    )


def gateway_connection_counts(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the feasible onward connections for each flight into a gateway."""
    run = open_run(spark, source, config)
    return connections.onward_connections(
        connections.timed_flights(run.latest_rows), materialize(run.gateways)
    )


def guide_transit_times(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute arrival times on the guide's flight-only routes for freight tendered one week into the horizon."""
    run = open_run(spark, source, config)
    routes = ranking.select_published_routes(
        ranking.export_pool(run.interleaved_pool.where("mode = 'F'"), config), config
    )
    return connections.transit_times(
        routes, connections.timed_flights(run.latest_rows), _freight_ready_time(config)
    )


def earliest_arrivals(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find earliest arrivals from each gateway at all other stations for freight tendered one week into the horizon."""
    run = open_run(spark, source, config)
    flights = connections.timed_flights(run.latest_rows)
    return connections.earliest_arrivals(
        flights, run.gateways, _freight_ready_time(config)
    )


def market_journey_options(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each market's dated journeys on strict paths that are Pareto-optimal by departure, arrival and legs."""
    return journeys.market_journeys(
        *_paths_and_timetable(open_run(spark, source, config))
    )


def market_journey_flights(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the flights to book for each Pareto-optimal journey, with the layover at each connection."""
    paths, timetable = _paths_and_timetable(open_run(spark, source, config))
    return journeys.journey_flights(
        journeys.market_journeys(paths, timetable), timetable
    )


def market_service_levels(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each market's best, mean and worst tender-to-arrival time by air, over all tender times."""
    start = datetime.combine(config.as_of, time())
    return journeys.service_levels(market_journey_options(spark, source, config), start)


def journey_connection_risks(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the slack at each connection of a Pareto-optimal journey and the delay if it is missed."""
    paths, timetable = _paths_and_timetable(open_run(spark, source, config))
    return disruptions.missed_connections(
        journeys.market_journeys(paths, timetable), timetable
    )


def withdrawn_journey_replacements(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the Pareto-optimal journeys lost to flight withdrawals and the replacement for each."""
    run = open_run(spark, source, config)
    carrier_schedule = schedule.filter_by_carrier(
        run.inputs.read("flight_schedule"), config
    )
    active_flights = connections.timed_flights(
        revisions.without_withdrawn(run.latest_rows, carrier_schedule)
    )
    return disruptions.lost_journeys(
        *_paths_and_timetable(run), journeys.lane_timetable(active_flights)
    )


def consignment_quotes(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the published route with the earliest delivery for each expected consignment, given its ship date."""
    run = open_run(spark, source, config)
    flights = connections.timed_flights(run.latest_rows)
    return quotes.quote_consignments(
        run.inputs.read("freight_demand"), stages.published_legs(run), flights
    )


def _paths_and_timetable(run: Run) -> tuple[DataFrame, Stage]:
    flights = connections.timed_flights(run.latest_rows)
    search, timetable = run_concurrently(
        run.spark, lambda: run.search, lambda: journeys.lane_timetable(flights)
    )
    return selection.strict_paths(search), timetable


def _freight_ready_time(config: RoutingConfig) -> datetime:
    return datetime.combine(config.as_of + timedelta(weeks=1), time())
