"""Queries for a run's paths, from the initial candidates to the full set used for ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.audit import coverage
from freightpaths.config import RoutingConfig
from freightpaths.operators import manual, ranking, selection, trucks
from freightpaths.operators.paths import PATH_COLUMNS, finalize_paths, to_wide
from freightpaths.plans.backfill import weekly_run_dates
from freightpaths.plans.path_updates import PathStore
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run
from freightpaths.runtime.scratch import scratch_folder


def manual_route_parse(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse the manual route file, returning each line's status and, if valid, its route."""
    routes = open_run(spark, source, config).manual_routes
    return routes.selectExpr("line_no", "status", "origin", "dest", "route", "stops")


def flight_path_candidates(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all flight paths of up to two stops within their circuity limit, before applying station rules."""
    run = open_run(spark, source, config)
    return selection.candidate_paths(run.search).selectExpr(*PATH_COLUMNS)


def strict_flight_paths(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return flight paths that satisfy the circuity, gateway, country and sub-leg rules, graded per market."""
    run = open_run(spark, source, config)
    return finalize_paths(selection.strict_paths(run.search)).selectExpr(
        *PATH_COLUMNS, "grade"
    )


def strict_path_updates(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Incrementally compute the strict paths added, removed or updated in each weekly run from its changed lanes."""
    path_store = PathStore(
        open_inputs(spark, source), config, scratch_folder(spark, "paths")
    )
    path_store.catch_up(weekly_run_dates(config.as_of))
    return path_store.changes()


def markets_without_widebody(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find markets with no strict all-wide-body path for large shipments."""
    run = open_run(spark, source, config)
    return coverage.find_markets_without_widebody(
        run.markets, selection.strict_paths(run.search)
    )


def widebody_recovery_paths(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one fallback wide-body path under relaxed circuity limits for each market without a strict one."""
    run = open_run(spark, source, config)
    paths = selection.flight_only_paths(run.search, config)
    return paths.where("kind = 'relaxed'").selectExpr(*PATH_COLUMNS)


def manual_paths(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return manual routes that are within their circuity limit and were not found by the search."""
    return (
        open_run(spark, source, config)
        .flight_only_paths.where("kind = 'manual'")
        .selectExpr(*PATH_COLUMNS)
    )


def truck_base_pool(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return flight paths eligible for truck extension: each market's top paths and any with wide-body service."""
    base_paths = trucks.base_pool(
        open_run(spark, source, config).flight_only_paths, config
    )
    return finalize_paths(base_paths).selectExpr(
        *PATH_COLUMNS, "source_priority", "base_rank"
    )


def truck_path_candidates(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return base paths extended by truck at either or both ends that satisfy the circuity and gateway rules."""
    candidates = trucks.deduplicate_variants(
        open_run(spark, source, config).truck_candidates
    )
    position_expr = trucks.truck_position("front_truck", "end_truck")
    return candidates.selectExpr(*PATH_COLUMNS, f"{position_expr} AS truck_position")


def truck_paths(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each market's top new truck-assisted paths, with a higher cap where no flight-only path exists."""
    paths = open_run(spark, source, config).paths
    return paths.where("kind = 'truck'").selectExpr(
        *PATH_COLUMNS, "served", "truck_rank"
    )


def all_paths(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all strict, relaxed, manual and truck paths and register them as the view ``all_paths``.

    Raises ``NoPathsError`` if there are no paths.
    """
    run = open_run(spark, source, config)
    run.require_paths()
    paths = to_wide(run.paths)
    paths.createOrReplaceTempView("all_paths")
    return paths


def widebody_recovery_rejections(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find markets that lack wide-body service because their best relaxed path violated a station rule."""
    return selection.rejected_recoveries(open_run(spark, source, config).search, config)


def manual_route_outcomes(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the outcome of each manual route line so that maintainers can fix or remove it."""
    run = open_run(spark, source, config)
    paths = run.stored_paths.frame
    return manual.line_outcomes(
        run.manual_routes, run.limits, paths, ranking.rank_guide(paths, config)
    )
