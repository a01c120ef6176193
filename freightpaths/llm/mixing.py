"""Mix sources to match target weights using systematic sampling.

A word budget is allocated to sources by weight. A source's target divided by its size is the
expected number of copies of each of its documents. These values are summed cumulatively from a
random offset, and a document is emitted once for every integer that falls in its interval.

Each document's copy count is therefore its expected value rounded down or up, and is unbiased.
Documents are sorted by size so that adjacent rounding errors cancel. A source deviates from its
target by less than its longest document, whereas the error of independent sampling would grow
with the size of the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.functions.expressions import array_literal, exprs, literal
from freightpaths.runtime.order_statistics import with_positions
from freightpaths.runtime.stage import Stage
from freightpaths.runtime.workspace import Workspace, workspace

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "struct(string(source) AS source) AS source_key"
_ROW_KEY = "struct(bigint(doc_id) AS doc_id, xxhash64(string(text), source IS NULL, string(source)) AS hash) AS row_key"
# Decimal addition is exact, so prefix sums do not depend on partitioning.
_COPIES_TYPE = "decimal(28, 15)"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size_column: str | None = None,
) -> DataFrame:
    """Return the mixed dataset, with all input columns and one row per copy assigned by :func:`plan_mix`.

    ``copy`` is the zero-based copy index and replaces any existing column of that name. Rows with
    the same id, source and text are interchangeable, and their copies share one index sequence.
    """
    copy_counts_df = (
        plan_mix(docs, weights, budget, max_epochs, seed, size_column)
        .where("copies > 0")
        .groupBy("row_key")
        .agg(*exprs("sum(copies) AS copies"))
    )
    deduplicated_df = (
        docs.drop("copy")
        .selectExpr(_ROW_KEY, "struct(*) AS row")
        .dropDuplicates(["row_key"])
    )
    return deduplicated_df.join(copy_counts_df, "row_key").selectExpr(
        "row.*", "explode(sequence(0L, copies - 1)) AS copy"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size_column: str | None = None,
) -> DataFrame:
    """Compute ``copies`` and the sampled word count ``taken`` for each row of ``doc_id``, ``source`` and ``text``.

    ``budget`` times the total word count is allocated in proportion to each ``source``'s ``weight``
    in ``weights``. Each source is capped at ``max_epochs`` times its own word count, and the excess
    is redistributed. If all sources are capped, the mix is under budget. Each row also includes its
    ``size`` in words (split on ASCII whitespace), ``expected_copies``, ``source_size`` and
    ``target``. If given, ``size_column`` (such as a token count) replaces word counts throughout;
    its null and negative values are treated as 0.

    A null source is treated like any other. Sources without a positive weight get no copies, and
    duplicate weight entries are summed. Null or blank texts have size 0 and no copies, and long
    texts are never truncated. Rows with null or duplicate ids are counted individually, and ties in
    size are broken by a seeded hash. The result depends on the seed but not on row order or
    partitioning. Other columns are ignored, and empty input returns no rows.
    """
    if not (budget >= 0 and max_epochs > 0):
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    with workspace(docs.sparkSession) as work:
        sizes_df = work.step(
            docs.selectExpr(_ROW_KEY, _SOURCE_KEY, _size_expr(size_column))
        ).frame
        valid_weights_df = weights.where("weight > 0 AND NOT isnan(weight)").selectExpr(
            _SOURCE_KEY, "double(weight) AS weight"
        )
        source_stats = work.step(
            sizes_df.unionByName(valid_weights_df, allowMissingColumns=True)
            .groupBy("source_key")
            .agg(
                *exprs(
                    "coalesce(sum(size), 0) AS source_size",
                    "coalesce(sum(weight), 0) AS weight",
                )
            ),
            words="coalesce(sum(source_size), 0)",
        )
        targets = _compute_capped_targets(
            source_stats, budget * source_stats.metrics["words"], max_epochs
        )
        expected_copies_df = sizes_df.join(targets.lookup(), "source_key").selectExpr(
            "*",
            "IF(size > 0, target / source_size, 0D) AS expected_copies",
            f"xxhash64({seed}L, row_key) AS draw",
        )
        plan_df = systematic_resample(
            work, expected_copies_df, "source_key", ["size", "draw"], seed
        ).selectExpr(
            "row_key.doc_id",
            "source_key.source",
            "size",
            "source_size",
            "target",
            "expected_copies",
            "copies",
            "copies * size AS taken",
            "row_key",
        )
        return work.keep(plan_df).frame


def systematic_resample(
    work: Workspace,
    df: DataFrame,
    group_column: str,
    order_columns: Sequence[str],
    seed: int,
) -> DataFrame:
    """Add ``copies``, the number of integers that the cumulative sum of ``expected_copies`` crosses at each row.

    Each group is sorted by ``order_columns`` and summed from its own random offset in [0, 1). Large
    groups span several range partitions, and only the partition totals are sent to a single task.
    """
    # Salt with the input partition id so that many identical rows do not skew one range partition.
    partitioned_df = work.step(
        df.withColumn("arrival", F.spark_partition_id())
        .repartitionByRange(group_column, *order_columns, "arrival")
        .selectExpr(
            *df.columns,
            "spark_partition_id() AS range",
            f"CAST(expected_copies AS {_COPIES_TYPE}) AS stretch",
        )
    ).frame
    offset_expr = f"CAST(pmod(xxhash64({seed}L, {group_column}), {1 << 40}) / {1 << 40} AS {_COPIES_TYPE})"
    preceding_window = f"PARTITION BY {group_column} ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    range_offsets = work.step(
        partitioned_df.groupBy(group_column, "range")
        .agg(*exprs("sum(stretch) AS total"))
        .selectExpr(
            group_column,
            "range",
            f"CAST(coalesce(sum(total) OVER ({preceding_window}), 0) AS {_COPIES_TYPE}) AS before",
        )
        .selectExpr(group_column, "range", f"before + {offset_expr} AS range_start")
    )
    cumulative_window = f"PARTITION BY {group_column}, range ORDER BY {', '.join(order_columns)} ROWS UNBOUNDED PRECEDING"
    return (
        partitioned_df.join(range_offsets.lookup(), [group_column, "range"])
        .selectExpr(
            "*",
            f"range_start + CAST(sum(stretch) OVER ({cumulative_window}) AS {_COPIES_TYPE}) AS reached",
        )
        .selectExpr(
            *df.columns, "bigint(floor(reached) - floor(reached - stretch)) AS copies"
        )
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order and nulls last."""
    sources_df = docs.selectExpr(
        "string(source) AS source", "source IS NULL AS last", "0 AS one"
    ).distinct()
    weight_expr = f"get({array_literal(map(float, pattern))}, int((position - 1) % {len(pattern)}))"
    return with_positions(sources_df, ["one"], ["last", "source"]).selectExpr(
        "source", f"{weight_expr} AS weight"
    )


def compute_temperature_weights(
    docs: DataFrame, temperature: float, size_column: str | None = None
) -> DataFrame:
    """Compute each ``source``'s ``weight`` as ``size ** (1 / temperature)``.

    A temperature of 1 preserves the original proportions; higher values make the weights more uniform.
    """
    if not temperature >= 1:
        raise ValueError("the temperature must be at least 1")
    sizes_df = docs.selectExpr("string(source) AS source", _size_expr(size_column))
    return sizes_df.groupBy("source").agg(
        *exprs(f"pow(sum(size), {literal(1 / temperature)}) AS weight")
    )


def build_mix_report(plan_df: DataFrame) -> DataFrame:
    """Summarize a :func:`plan_mix` result by ``source``: sampled versus target size, and omitted and repeated documents."""
    return plan_df.groupBy("source", "source_size", "target").agg(
        *exprs(
            "sum(taken) AS taken",
            "try_divide(sum(taken), source_size) AS epochs",
            "count(*) AS documents",
            "count_if(copies = 0) AS left_out",
            "count_if(copies > 1) AS repeated",
        )
    )


def _size_expr(size_column: str | None) -> str:
    raw_size_expr = (
        f"`{size_column}`"
        if size_column
        else f"regexp_count(string(text), {_WORD_PATTERN})"
    )
    return f"greatest(bigint({raw_size_expr}), 0L) AS size"


def _compute_capped_targets(
    source_stats: Stage, total_budget: float, max_epochs: float
) -> Stage:
    """Compute each source's ``target``, redistributing excess budget until no more sources reach their cap."""
    cap_expr = f"{literal(float(max_epochs))} * source_size"
    allocation_expr, prev_capped_count = "0D", -1
    while True:
        is_capped = f"{allocation_expr} >= {cap_expr}"
        capped_count, capped_total, uncapped_weight = source_stats.frame.selectExpr(
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {cap_expr}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return source_stats.select(
                "source_key",
                "source_size",
                f"least({allocation_expr}, {cap_expr}) AS target",
            )
        allocation_expr = f"{literal(float(total_budget - capped_total))} * weight / {literal(uncapped_weight)}"
        prev_capped_count = capped_count
