"""Queries for ranking, publishing and reading the guide."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from freightpaths.audit import guides, roads
from freightpaths.config import RoutingConfig
from freightpaths.operators import published, ranking
from freightpaths.plans import stages
from freightpaths.plans.history import GuideHistory
from freightpaths.plans.publish import GuideOutputs, publish_guide
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run
from freightpaths.runtime.scratch import scratch_folder


def small_shipment_pool(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each market's top paths for small shipments, favouring fewer stops and higher frequency."""
    return ranking.small_shipment_pool(open_run(spark, source, config).paths, config)


def large_shipment_pool(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each market's wide-body paths for large shipments, favouring fewer stops and lower circuity."""
    return ranking.large_shipment_pool(open_run(spark, source, config).paths)


def interleaved_pool(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Interleave the small and large shipment rankings into one list per market using the slot pattern."""
    return open_run(spark, source, config).interleaved_pool


def export_pool(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each market's prioritised candidate routes, from which the guide is selected."""
    return open_run(spark, source, config).export_pool


def guide_publish(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the full pipeline, publish a table and two CSV files, and return the table read back from storage."""
    outputs = GuideOutputs.in_folder(scratch_folder(spark, "guide"))
    return publish_guide(open_inputs(spark, source), config, outputs).guide


def guide_publish_with_current_routes(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the guide, using current routes to fill any slots not taken by computed routes."""
    return guide_publish(spark, source, replace(config, overlay_current_routes=True))


def current_routes_load(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load the current routes file as the typed, deduplicated rows used by the overlay."""
    return open_run(
        spark, source, replace(config, overlay_current_routes=True)
    ).current_routes


def guide_market_lookup(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Look up the published routes, in priority order, for each market requested by an itinerary."""
    run = open_run(spark, source, config)
    return guides.look_up_markets(
        run.guide, guides.count_requests_by_market(run.inputs.read("itineraries"))
    )


def published_guide_lookup(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Look up routes in an already published guide for each market with freight demand, without recomputing it."""
    inputs = open_inputs(spark, source)
    return guides.list_routes(
        published.load_guide_file(inputs.read("earlier_guide")),
        inputs.read("freight_demand"),
    )


def market_review_sample(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a reproducible random sample of five markets per origin, with all their routes, for spot checks."""
    return guides.sample_markets(open_run(spark, source, config).guide)


def guide_history_merge(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a history table by merging the legacy guide, dated the previous month, and then this run's guide."""
    run = open_run(spark, source, config)
    history = GuideHistory(spark, scratch_folder(spark, "history"))
    previous_month = (config.as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    history.merge(
        published.load_guide_file(run.inputs.read("earlier_guide")), previous_month
    )
    history.merge(run.guide, config.as_of)
    return history.read()


def guide_route_legs(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per published route leg, with its transport mode and, for flights, its frequency."""
    return stages.published_legs(open_run(spark, source, config))


def edge_guide_usage(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the published and top-priority routes using each flight and truck edge, with its service metrics."""
    run = open_run(spark, source, config)
    return guides.compute_edge_usage(stages.published_legs(run), run.edges.frame)


def guide_road_detours(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure published truck routes in road miles, flagging ferry crossings and circuity limit violations."""
    run = open_run(spark, source, config)
    return roads.compute_road_detours(
        stages.published_legs(run), run.inputs.read("road_distances"), run.limits
    )
