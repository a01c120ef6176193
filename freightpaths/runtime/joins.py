"""Helpers for high fan-out joins, repartitioning and unions of many DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.runtime.stage import Stage, materialize

#: Upper bound on the average number of left rows per salted key in :func:`fan_out_join`.
ROWS_PER_SALT = 128

# Minimum number of output rows that justifies a separate task.
_ROWS_PER_TASK = 30_000

# A path uses about 1 KB across all ranking sorts, so this caps a task at about 500 MB.
_MOST_ROWS_HELD = 500_000


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def spread(frame: DataFrame, num_tasks: int, *keys: str, holding: int = 0) -> DataFrame:
    """Repartition into ``num_tasks`` partitions, capped at ``spark.sql.shuffle.partitions``.

    The explicit count prevents AQE from coalescing them. ``holding`` is the total number of rows the
    tasks will keep in memory. The count is raised, even above the cap, if needed to bound rows per task.
    """
    return frame.repartition(_clamp_task_count(frame, num_tasks, holding), *keys)


def repartition_for_sort(frame: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition with :func:`spread` to bound partition size, given an upper bound of ``rows`` rows."""
    return spread(frame, estimate_task_count(rows), *keys, holding=rows)


def repartition_fully(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition into ``spark.sql.shuffle.partitions`` partitions, for data that is compute-heavy for its size."""
    return frame.repartition(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def compact_partitions(stage: Stage) -> Stage:
    """Coalesce the stage based on its row count. Unions of small stages otherwise accumulate empty partitions."""
    return stage.narrowed(
        lambda frame: frame.coalesce(max(estimate_task_count(stage.rows), 1))
    )


def has_too_few_partitions(stage: Stage, num_tasks: int, holding: int = 0) -> bool:
    """Return whether :func:`spread` would more than double the partition count, justifying a shuffle."""
    target_partitions = _clamp_task_count(stage.frame, num_tasks, holding)
    return (
        target_partitions > 2
        and target_partitions > 2 * stage.frame.rdd.getNumPartitions()
    )


def estimate_task_count(rows: float) -> int:
    """Estimate the number of tasks to use for the given output row count."""
    return ceil(rows / _ROWS_PER_TASK)


def fan_out_join(
    left: Stage, right: Stage, on: list[str], growth: float = 20
) -> DataFrame:
    """Perform a many-to-many inner equi-join with evenly partitioned output, regardless of key skew.

    AQE balances a join by input size. It treats a hub with a few thousand rows on each side as
    small, even though that key produces millions of rows in one task. The task count is therefore
    based on the expected output of ``growth`` rows per left row.

    The right side is broadcast if its measured size is small enough. Otherwise each hot key is
    salted in proportion to its left row count and its right rows are replicated per salt, which
    adds about one shuffled row for every ``ROWS_PER_SALT`` output rows.
    """
    num_tasks = estimate_task_count(left.rows * growth)
    if right.is_small:
        return (spread(left.frame, num_tasks) if num_tasks > 1 else left.frame).join(
            right.lookup(), on
        )

    # Salted keys are hash-partitioned, so the load is balanced only if each task gets several.
    rows_per_task = max(
        _ROWS_PER_TASK / growth, left.rows / _clamp_task_count(left.frame, num_tasks)
    )
    rows_per_salt = min(ROWS_PER_SALT, ceil(rows_per_task / 8))
    hot_keys = materialize(
        left.frame.groupBy(*on)
        .agg(*exprs(f"ceil(count(*) / {rows_per_salt}) AS salts"))
        .where("salts > 1")
    ).lookup()
    salted = left.frame.join(hot_keys, on, "left").selectExpr(
        "* EXCEPT (salts)", "pmod(xxhash64(*), coalesce(salts, 1)) AS salt"
    )
    replicated = right.frame.join(hot_keys, on, "left").selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt"
    )
    keys = [*on, "salt"]
    return (
        spread(salted, num_tasks, *keys)
        .join(spread(replicated, num_tasks, *keys).hint("merge"), keys)
        .drop("salt")
    )


def _clamp_task_count(frame: DataFrame, num_tasks: int, holding: int = 0) -> int:
    shuffle_partitions = int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(1, min(num_tasks, shuffle_partitions), ceil(holding / _MOST_ROWS_HELD))
