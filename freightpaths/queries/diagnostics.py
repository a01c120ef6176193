"""Diagnostic reports on a run and on the routes currently in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.audit import coverage, current, ledger
from freightpaths.config import RoutingConfig
from freightpaths.operators.published import load_current_routes
from freightpaths.plans import stages
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_run


def run_stage_ledger(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count rows, markets and routes per stage, and register each stage as a temporary view of the same name."""
    run = open_run(spark, source, config)
    stages.register_views(stages.build_run_stages(run))
    return stages.build_run_ledger(run)


def run_path_mix(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the run's path sets by mode, provenance and stops, with each group's market coverage."""
    return ledger.summarize_path_types(
        stages.path_sets(open_run(spark, source, config))
    )


def guide_slot_mix(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize each slot of the interleaved ranking by pool, mode and number of stops."""
    return ledger.summarize_slots(open_run(spark, source, config).interleaved_pool)


def circuity_quantiles(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute approximate circuity quantiles for each path type."""
    return ledger.compute_circuity_quantiles(open_run(spark, source, config).paths)


def unserved_market_reasons(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Explain why each unserved market between stations with flights has no route."""
    run = open_run(spark, source, config)
    return coverage.explain_unserved_markets(run.markets, run.search.paths(), run.paths)


def country_pair_coverage(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize served markets by country pair, with subtotals, truck dependence and wide-body availability."""
    run = open_run(spark, source, config)
    return coverage.compute_country_pair_coverage(run.paths, run.geography)


def station_rule_verdicts(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Validate each current route against the gateway, truck-only and country rules."""
    run = open_run(spark, source, config)
    geography = run.geography_from("station_master")
    return current.check_station_rules(
        run.inputs.read("current_routes"), geography, run.stored_truck_only, config
    )


def current_route_audit(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Audit current routes against the network for discontinued legs, incorrect distances and excess circuity."""
    run = open_run(spark, source, config)
    return current.audit_routes(
        load_current_routes(run.inputs.read("current_routes")), run.edges, run.limits
    )


def circuity_band_fit(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the circuity limit that would cover 95% of current routes in each mileage band."""
    run = open_run(spark, source, config)
    return current.fit_circuity_bands(
        run.inputs.read("current_routes"), run.inputs.read("circuity_bands"), run.limits
    )
