"""Jobs that reconcile a run against the legacy routing system."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from freightpaths.audit.comparison import diff_markets, get_route_keys
from freightpaths.audit.earlier import extract_legacy_routes
from freightpaths.audit.ledger import stage_ledger, stage_parity
from freightpaths.functions.expressions import literal
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.operators.published import load_guide_file
from freightpaths.plans.run import Run
from freightpaths.plans.stages import register_views, build_run_stages
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.stage import materialize
from freightpaths.sources.inputs import Inputs
from freightpaths.sources.sinks import overwrite_table

log = logging.getLogger(__name__)

LEDGER_STAGES = ("lanes", "flight", "small", "large", "combined", "export")
FINAL_STAGE = "final"
STATUSES = ("missing", "extra")

#: Maximum number of markets per status that a reconciliation lists for manual review.
LISTED_MARKETS = 200

# Spark error classes for missing tables, paths or columns, and for corrupt files.
_UNREADABLE_ERROR_CLASSES = (
    "TABLE_OR_VIEW_NOT_FOUND",
    "SCHEMA_NOT_FOUND",
    "PATH_NOT_FOUND",
    "UNRESOLVED_COLUMN",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
)


def register_stage_tables(legacy_paths: DataFrame) -> dict[str, str]:
    """Register a temporary view for each stage in ``legacy_paths`` and return the view names by stage."""
    prefix = "earlier_table_"
    register_views(
        {
            stage: legacy_paths.where(f"stage = {literal(stage)}")
            for stage in LEDGER_STAGES
        },
        prefix,
    )
    return {stage: prefix + stage for stage in LEDGER_STAGES}


def build_legacy_ledger(
    inputs: Inputs, tables: Mapping[str, str], approximate: bool = False
) -> DataFrame:
    """Build the legacy system's stage ledger from its catalog ``tables`` and its guide file (stage 'final').

    Missing, unreadable or empty stages are logged and skipped, but an empty guide file is kept with a
    count of 0. Registers each stage as the view ``earlier_<stage>`` and the result as
    ``earlier_stage_ledger``, or ``earlier_stage_estimates`` if ``approximate`` is set.
    """
    view_name = "earlier_stage_estimates" if approximate else "earlier_stage_ledger"
    return _count_legacy_stages(
        inputs,
        tables,
        partial(stage_ledger, approximate=approximate),
        "row_count",
        view_name,
    )


def parity_report(run: Run, tables: Mapping[str, str]) -> DataFrame:
    """Compare each stage of :func:`build_legacy_ledger` with the run's, counting shared markets and routes.

    Also registers the result as the view ``stage_parity_report``.
    """
    new_stages = build_run_stages(run)
    new_stages["export"] = materialize(new_stages["export"]).frame
    new_stages |= {
        "flight": new_stages["strict"],
        FINAL_STAGE: run.guide_from(new_stages["export"]),
    }
    return _count_legacy_stages(
        run.inputs,
        tables,
        partial(stage_parity, new=new_stages),
        "old_rows",
        "stage_parity_report",
    )


@dataclass(frozen=True)
class Reconciliation:
    """The markets present in only one of two exports, with counts by status."""

    markets: DataFrame
    counts: Mapping[str, int]

    def first_markets(self, status: str, limit: int = LISTED_MARKETS) -> DataFrame:
        """Return up to ``limit`` missing or extra markets, ordered by origin and destination."""
        return (
            self.markets.where(f"status = {literal(status)}")
            .orderBy(*MARKET_KEY)
            .limit(limit)
        )


def reconcile(
    new_export: DataFrame,
    old_export_table: str,
    output_dir: str,
    table_format: str = "parquet",
) -> Reconciliation:
    """Write a snapshot of each export's routes to ``output_dir`` and compare the snapshots' markets."""
    spark = new_export.sparkSession
    old_snapshot, new_snapshot = run_concurrently(
        spark,
        lambda: overwrite_table(
            get_route_keys(spark.table(old_export_table)),
            f"{output_dir}/old_export",
            table_format,
        ),
        lambda: overwrite_table(
            get_route_keys(new_export), f"{output_dir}/new_export", table_format
        ),
    )
    differences = materialize(
        diff_markets(old_snapshot, new_snapshot),
        **{status: f"count_if(status = '{status}')" for status in STATUSES},
    )
    result = Reconciliation(differences.frame, differences.metrics)
    for status in STATUSES:
        preview = ", ".join(
            f"{row.origin}-{row.dest}" for row in result.first_markets(status).collect()
        )
        log.info(
            "%d %s markets, beginning with: %s", result.counts[status], status, preview
        )
    return result


def _count_legacy_stages(
    inputs: Inputs,
    tables: Mapping[str, str],
    count_fn: Callable[[Mapping[str, DataFrame]], DataFrame],
    row_count_col: str,
    view_name: str,
) -> DataFrame:
    """Apply ``count_fn`` to the readable stages; keep the final stage and any with a positive ``row_count_col``."""
    if unknown := sorted(set(tables) - set(LEDGER_STAGES)):
        raise ValueError(
            f"unknown stages {unknown}; the stages are {list(LEDGER_STAGES)}"
        )

    def read_stage(stage: str) -> DataFrame:
        return extract_legacy_routes(stage, inputs.spark.table(tables[stage]))

    readers = {stage: partial(read_stage, stage) for stage in tables}
    stages = _load_readable_stages(
        readers | {FINAL_STAGE: lambda: load_guide_file(inputs.read("earlier_guide"))}
    )
    empty_stages_expr = f"collect_set(IF({row_count_col} = 0, stage, NULL))"
    try:
        stage_counts = materialize(count_fn(stages), empty=empty_stages_expr)
    except (PySparkException, Py4JJavaError) as error:
        if not _is_unreadable(error):
            raise
        # Corrupt files are only detected on scan. Scan each stage and retry with the readable ones.
        stages = _load_readable_stages(
            {name: partial(_scan_stage, stage) for name, stage in stages.items()}
        )
        stage_counts = materialize(count_fn(stages), empty=empty_stages_expr)
    for stage in sorted(stage_counts.metrics["empty"]):
        log.warning("The earlier stage %s has no rows", stage)

    result = stage_counts.frame.where(
        f"{row_count_col} > 0 OR stage = {literal(FINAL_STAGE)}"
    )
    register_views(stages, "earlier_")
    register_views({view_name: result})
    return result


def _is_unreadable(error: Exception) -> bool:
    """Return whether the error indicates missing or corrupt data, as opposed to a cancelled job or lost executor."""
    message = str(error)
    return any(
        f"[{error_class}" in message for error_class in _UNREADABLE_ERROR_CLASSES
    )


def _load_readable_stages(
    readers: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    stages = {}
    for name, read in readers.items():
        try:
            stages[name] = read()
        except (PySparkException, Py4JJavaError) as error:
            if not _is_unreadable(error):
                raise
            log.warning(
                "Leaving out the earlier stage %s, which cannot be read: %s",
                name,
                error,
            )
    if not stages:
        raise RuntimeError("no stage of the earlier system can be read")
    return stages


def _scan_stage(stage: DataFrame) -> DataFrame:
    stage.write.format("noop").mode("overwrite").save()
    return stage
