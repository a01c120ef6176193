"""Graph queries on the network topology, with no limit on path length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.config import RoutingConfig
from freightpaths.graph import shortest
from freightpaths.graph.components import find_connected_components
from freightpaths.graph.pagerank import pagerank
from freightpaths.operators import network
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_run
from freightpaths.runtime.stage import materialize


def network_components(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find strongly connected components, which reveal isolated subnetworks and dead ends."""
    return find_connected_components(open_run(spark, source, config).edges.frame)


def market_fewest_legs(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the minimum number of flights between each pair of stations via allowed gateways."""
    return shortest.compute_min_legs(open_run(spark, source, config).flight_edges)


def market_shortest_miles(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute all-pairs shortest distances by flight and truck, as a baseline for the guide's circuity."""
    run = open_run(spark, source, config)
    return shortest.compute_shortest_distances(run.edges, run.geography)


def gateway_truck_catchments(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find each station's nearest gateway by shortest path over truck lanes."""
    run = open_run(spark, source, config)
    geography = run.geography_from("station_lines", "station_master")
    edges = network.network_edges(
        network.truck_services(run.truck_lanes, config), geography, config
    )
    return shortest.find_nearest_gateways(
        materialize(edges), geography.stations.frame.where("gateway")
    )


def station_pagerank(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each station's PageRank in the flight network, weighted by daily frequency."""
    return pagerank(open_run(spark, source, config).flight_edges.frame)
