"""Queries for the network of stations, lanes and edges used by the path search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.audit import input_quality
from freightpaths.config import RoutingConfig
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.operators import network, stations
from freightpaths.operators.schedule import FLIGHT_COLUMNS
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run


def station_coordinates(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse one coordinate pair per station from the fixed-width station file; north and west are positive."""
    return stations.station_coordinates(
        open_inputs(spark, source).read("station_lines")
    )


def station_dimension(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each station's coordinates, country, freight directions, and customs and gateway status."""
    return open_run(spark, source, config).station_dimension()


def operated_flights(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return carrier-operated passenger flights within the horizon from all publications, with a wide-body flag."""
    return open_run(spark, source, config).operated_flights.selectExpr(*FLIGHT_COLUMNS)


def latest_schedule(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest publication's rows for each carrier-operated flight between freight stations."""
    return open_run(spark, source, config).latest_schedule


def lane_statistics(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute daily frequency and wide-body service for each flight lane."""
    return open_run(spark, source, config).lanes


def truck_lanes(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the distinct directed lanes in the truck schedule."""
    return open_run(spark, source, config).truck_lanes


def truck_only_stations(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stations that are served by truck but handle no air freight."""
    return open_run(spark, source, config).truck_only_stations


def flight_edges(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return flight lanes with their distances, excluding exports from domestic stations without customs."""
    return open_run(spark, source, config).flight_edges.frame.selectExpr(
        *MARKET_KEY, *network.EDGE_MEASURES
    )


def network_edges(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the union of flight and truck edges."""
    return open_run(spark, source, config).edges.frame.selectExpr(
        *MARKET_KEY, "mode", *network.EDGE_MEASURES
    )


def market_distances(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every market between stations with flights, with its direct distance and circuity limit."""
    return open_run(spark, source, config).markets


def network_summary(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count stations, lanes and edges as a completeness check on the run's inputs."""
    run = open_run(spark, source, config)
    edges = run.edges.frame
    return input_quality.summarize_network(
        run.geography, run.truck_only_stations, run.lanes, edges
    )


def station_data_gaps(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find station codes in use that have incomplete reference data, and the traffic affected by each gap."""
    run = open_run(spark, source, config)
    return input_quality.find_station_data_gaps(
        run.operated_flights, run.truck_lanes, run.geography
    )
