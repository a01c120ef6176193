"""Validation queries for submitted itineraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.config import RoutingConfig
from freightpaths.operators import itineraries
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run
from freightpaths.timetable import notices


def itinerary_mode_check(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check that each itinerary is well formed and uses trucks only before and after its flights."""
    return itineraries.check_modes(open_inputs(spark, source).read("itineraries"))


def itinerary_legs(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each itinerary's legs with distance and service metrics, flagging legs missing from the network."""
    run = open_run(spark, source, config)
    return itineraries.itinerary_legs(run.inputs.read("itineraries"), run.edges)


def itinerary_scores(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Validate each itinerary against all routing rules and score those that pass."""
    run = open_run(spark, source, config)
    itineraries_df = run.inputs.read("itineraries")
    return itineraries.score_itineraries(
        itineraries_df, run.edges, run.stored_truck_only, run.limits, config
    )


def frequent_itinerary_legs(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the most frequent itinerary legs using constant memory."""
    return itineraries.frequent_legs(open_inputs(spark, source).read("itineraries"))


def itinerary_publications_as_of(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each flight leg to its lane's latest publication loaded into the warehouse as of submission time."""
    inputs = open_inputs(spark, source)
    legs = itineraries.flight_legs(inputs.read("itineraries"))
    return notices.join_latest_publications(
        legs, inputs.read("flight_schedule"), config
    )
