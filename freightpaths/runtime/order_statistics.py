"""Exact order statistics of groups that are too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.runtime.stage import materialize, store

#: Maximum number of distinct values per group to sort in one task.
MAX_SORTED_VALUES = 100_000


def value_at_cumulative_weight(
    rows: DataFrame, group: str, value: str, weight: str, target: str
) -> DataFrame:
    """Return the smallest ``value`` per ``group`` at which the cumulative ``weight`` reaches ``target``.

    ``group``, ``value`` and ``weight`` are SQL expressions that yield a key, a finite double and a
    positive integer, respectively. ``target`` may reference ``total``, the group's total weight.
    Groups that never reach the target are omitted.

    High-cardinality groups are iteratively narrowed to the histogram bucket that contains the target.
    The result has the columns ``grp`` and ``value``.
    """
    values = materialize(
        rows.selectExpr(f"{group} AS grp", f"{value} AS value", f"{weight} AS weight")
        .groupBy("grp", "value")
        .agg(*exprs("sum(weight) AS weight"))
    ).frame
    range_aggs = ("count(*) AS size", "min(value) AS low", "max(value) AS high")
    initial_ranges = values.groupBy("grp").agg(
        *exprs("sum(weight) AS total", *range_aggs)
    )
    ranges = materialize(
        initial_ranges.selectExpr("* EXCEPT (total)", f"{target} AS wanted"),
        largest="max(size)",
    )

    def filter_to_range() -> DataFrame:
        return values.join(ranges.lookup("* EXCEPT (size)"), "grp").where(
            "value BETWEEN low AND high"
        )

    while (ranges.metrics["largest"] or 0) > MAX_SORTED_VALUES:
        buckets = (
            filter_to_range()
            .selectExpr(
                "*", f"width_bucket(value, low, high, {MAX_SORTED_VALUES}) AS bucket"
            )
            .groupBy("grp", "wanted", "bucket")
            .agg(*exprs("sum(weight) AS weight", *range_aggs))
        )
        target_buckets = _first_row_reaching_weight(buckets, "bucket").selectExpr(
            "grp", "size", "low", "high", "wanted - below AS wanted"
        )
        ranges = store(target_buckets, largest="max(size)")
    return _first_row_reaching_weight(filter_to_range(), "value").selectExpr(
        "grp", "value"
    )


def with_positions(
    rows: DataFrame, group_cols: list[str], order: list[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``. Group keys must not be null.

    Rows are range-partitioned and sorted, so a large group spans several partitions. Computing the
    offsets then requires shuffling only one count per group and partition.
    """
    # Include the source partition ID so that many identical rows do not all land in one range partition.
    keys = [*group_cols, *order, "source_part"]
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    sorted_rows = store(
        rows.selectExpr("*", "spark_partition_id() AS source_part")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .selectExpr(
            *rows.columns,
            "spark_partition_id() AS range",
            "monotonically_increasing_id() AS row_id",
        )
    ).frame
    offsets = materialize(
        sorted_rows.groupBy(*group_cols, "range")
        .agg(*exprs("count(*) AS size", "max(row_id) AS last_id"))
        .selectExpr(
            *group_cols,
            "range",
            f"sum(size) OVER ({partition_by} ORDER BY range) - last_id AS shift",
            f"sum(size) OVER ({partition_by}) AS group_size",
        )
    )
    with_offsets = sorted_rows.join(offsets.lookup(), [*group_cols, "range"])
    return with_offsets.selectExpr(
        *rows.columns, "row_id + shift AS position", "group_size"
    )


def _first_row_reaching_weight(rows: DataFrame, order: str) -> DataFrame:
    """Return the first row per group whose cumulative weight reaches the target in ``wanted``."""
    cumulative = rows.selectExpr(
        "*", f"sum(weight) OVER (PARTITION BY grp ORDER BY {order}) - weight AS below"
    )
    return cumulative.where("below < wanted AND wanted <= below + weight")
