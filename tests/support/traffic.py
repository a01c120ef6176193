"""Helpers to measure a job's scratch disk usage."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession


def measure_rows_and_scratch_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[int, int]:
    """Evaluate a DataFrame and return its row count and the bytes of shuffle and checkpoint files it leaves."""
    existing_files = _get_file_sizes(spark)
    result_df = build_df()
    row_count = result_df.toArrow().num_rows
    return row_count, sum(
        size
        for path, size in _get_file_sizes(spark).items()
        if path not in existing_files
    )


def _get_file_sizes(spark: SparkSession) -> dict[str, int]:
    sizes = {}
    for root in (
        spark.conf.get("spark.checkpoint.dir"),
        spark.conf.get("spark.local.dir"),
    ):
        for dirpath, _, filenames in os.walk(root):
            for path in (os.path.join(dirpath, name) for name in filenames):
                # Spark may be concurrently cleaning up files from earlier jobs.
                with suppress(FileNotFoundError):
                    sizes[path] = os.path.getsize(path)
    return sizes
