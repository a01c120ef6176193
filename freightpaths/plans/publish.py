"""The main job: build the guide from the raw inputs and publish it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.plans.run import Run
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.sources.inputs import Inputs
from freightpaths.sources.sinks import overwrite_table, write_csv_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GuideOutputs:
    """Output locations for a published guide."""

    table: str
    #: CSV file loaded by booking systems, sorted by market and priority.
    csv_file: str
    #: Human-readable report, sorted by market and route.
    report_file: str
    #: Any format that the session can write, such as ``delta`` if it is installed.
    table_format: str = "parquet"

    @classmethod
    def in_folder(cls, output_dir: str, table_format: str = "parquet") -> GuideOutputs:
        """Return the default locations of all three outputs under ``output_dir``."""
        return cls(
            f"{output_dir}/guide",
            f"{output_dir}/guide.csv",
            f"{output_dir}/guide_report.csv",
            table_format,
        )


@dataclass(frozen=True)
class Publication:
    """The published guide, read back from its table, and the row count shared by the table and both files."""

    guide: DataFrame
    rows: int


def publish_guide(
    inputs: Inputs, config: RoutingConfig, outputs: GuideOutputs
) -> Publication:
    """Build the guide for the configured carrier and date, and overwrite the table and both CSV files.

    Nothing is written if no paths are found. The files are exported from the written table, so all
    three outputs are consistent. Rerunning after a failure overwrites any partial output.
    """
    run = Run(inputs, config)
    run.require_paths()
    guide = overwrite_table(run.guide, outputs.table, outputs.table_format)
    row_count, *_ = run_concurrently(
        inputs.spark,
        guide.count,
        lambda: write_csv_file(guide, outputs.csv_file, [*MARKET_KEY, "priority"]),
        lambda: write_csv_file(
            guide, outputs.report_file, [*MARKET_KEY, "route", "priority"]
        ),
    )
    log.info(
        "Published %d routes for %s as of %s to %s",
        row_count,
        config.carrier,
        config.as_of,
        outputs.table,
    )
    return Publication(guide, row_count)
