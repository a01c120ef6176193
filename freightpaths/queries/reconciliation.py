"""Queries that audit the legacy routing system's output and reconcile a run against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.audit import comparison, earlier, guides
from freightpaths.config import RoutingConfig
from freightpaths.operators.published import load_guide_file
from freightpaths.plans import reconcile, stages
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run
from freightpaths.runtime.scratch import scratch_folder


def earlier_guide_load(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load the legacy guide file, trimming keys and casting numeric columns."""
    return load_guide_file(open_inputs(spark, source).read("earlier_guide"))


def guide_integrity_check(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report which integrity checks each market in the legacy guide passes."""
    return guides.check_integrity(earlier_guide_load(spark, source), config)


def earlier_path_labels(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Convert flat legacy paths to station lists and the labels used by other systems."""
    return earlier.build_path_labels(open_inputs(spark, source).read("earlier_paths"))


def earlier_path_mix(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the legacy truck, full and small-shipment tables by mode, provenance and stops."""
    return earlier.summarize_legacy_paths(
        open_inputs(spark, source).read("earlier_paths")
    )


def earlier_stage_delta(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the routes added or removed by each legacy pipeline stage."""
    return earlier.diff_consecutive_stages(
        open_inputs(spark, source).read("earlier_paths")
    )


def earlier_paths_rerank(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rerank legacy paths with the current rules to separate ranking differences from search differences."""
    return earlier.rerank_legacy_paths(
        open_inputs(spark, source).read("earlier_paths"), config
    )


def earlier_stage_ledger(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the rows, markets and routes in the legacy stage tables and guide file."""
    inputs = open_inputs(spark, source)
    return reconcile.build_legacy_ledger(
        inputs, reconcile.register_stage_tables(inputs.read("earlier_paths"))
    )


def approx_stage_ledger(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the legacy stage ledger in fixed memory, using approximate market and route counts."""
    inputs = open_inputs(spark, source)
    tables = reconcile.register_stage_tables(inputs.read("earlier_paths"))
    return reconcile.build_legacy_ledger(inputs, tables, approximate=True)


def stage_parity_report(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the run with the legacy system stage by stage to show where markets and routes diverge."""
    run = open_run(spark, source, config)
    return reconcile.parity_report(
        run, reconcile.register_stage_tables(run.inputs.read("earlier_paths"))
    )


def run_reconciliation(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the markets lost and gained by comparing persisted snapshots of the current and legacy exports."""
    run = open_run(spark, source, config)
    tables = reconcile.register_stage_tables(run.inputs.read("earlier_paths"))
    return reconcile.reconcile(
        run.export_pool, tables["export"], scratch_folder(spark, "snapshots")
    ).markets


def guide_route_diff(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Diff the new and legacy guides by route, reporting additions, removals and rank changes."""
    return comparison.diff_routes(
        earlier_guide_load(spark, source), open_run(spark, source, config).guide
    )


def dropped_route_trace(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trace each legacy route missing from the new guide to the step that dropped it."""
    run = open_run(spark, source, config)
    guide, progress = stages.route_progress(run)
    return comparison.explain_dropped_routes(
        earlier_guide_load(spark, source), guide, progress, run.edges, run.limits
    )
