"""Queries for out-of-sample model predictions and station role clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.config import RoutingConfig
from freightpaths.models import flights, preference, roles
from freightpaths.operators.published import load_current_routes
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run


def block_time_model(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict block times from geographic features only and return them with the scheduled times."""
    run = open_run(spark, source, config)
    return flights.predict_block_times(
        run.inputs.read("flight_schedule"), run.geography_from("station_lines")
    )


def widebody_imputation(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the wide-body probability of flights, including those with a missing aircraft type."""
    run = open_run(spark, source, config)
    return flights.impute_widebodies(
        run.inputs.read("flight_schedule"), run.geography_from("station_lines"), config
    )


def withdrawal_risk_model(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict a flight's withdrawal probability from its first publication."""
    return flights.predict_withdrawals(
        open_inputs(spark, source).read("flight_schedule")
    )


def route_preference_model(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score current routes using a model of how planners trade off stops against distance."""
    return preference.score_routes(
        load_current_routes(open_inputs(spark, source).read("current_routes"))
    )


def station_role_clusters(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster the flight network's stations into five roles based on their service metrics."""
    return roles.cluster_station_roles(
        open_run(spark, source, config).flight_edges.frame
    )
