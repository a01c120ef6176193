"""DataFrame helpers shared by operators: deduplication, sizing, prefiltered joins, and running totals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import Batches, lengths_to_bounds, column_to_numpy
from freightpaths.runtime.stage import Stage
from freightpaths.runtime.workspace import Workspace

#: Maximum size, in 64-bit words, of the bitmap filter that :func:`join_with_prefilter` broadcasts.
FILTER_WORDS = 1 << 20

#: Composite key of ID and text hash, usable even when IDs are null or duplicated.
ROW_KEY = (
    "struct(bigint(doc_id) AS doc_id, xxhash64(string(text)) AS text_hash) AS row_key"
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.selectExpr("sum(octet_length(text))").first()[0] or 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null ID are all kept.

    If there are no duplicates, only the IDs are shuffled.
    """
    non_null_df = docs.where("doc_id IS NOT NULL")
    if not non_null_df.groupBy("doc_id").count().where("count > 1").count():
        return docs
    deduplicated_df = non_null_df.groupBy("doc_id").agg(
        F.expr("max_by(struct(*), struct(text, to_json(struct(*)))) AS row")
    )
    return deduplicated_df.select("row.*").union(docs.where("doc_id IS NULL"))


def join_with_prefilter(
    docs: DataFrame, right: Stage, on: str, how: str = "inner"
) -> DataFrame:
    """Inner, left or anti join wide rows to a table that matches only a minority of them.

    If ``right`` is too large to broadcast, a bitmap of its hashed join keys is broadcast instead, and only
    rows whose bit is set are shuffled. Falls back to a full shuffle if the keys would saturate the bitmap.
    """
    if right.is_small or right.rows > 32 * FILTER_WORDS:
        return docs.join(right.lookup(), on, how)
    key_hash = F.xxhash64(F.col(on).cast(right.frame.schema[on].dataType))
    word_idx = F.pmod(
        F.shiftright(key_hash, 6), F.lit(min(right.rows // 2 + 1, FILTER_WORDS))
    )
    bit_idx = F.pmod(key_hash, F.lit(64))
    bitmap_df = (
        right.frame.select(word_idx.alias("filter_word"), bit_idx.alias("bit"))
        .groupBy("filter_word")
        .agg(*exprs("bit_or(shiftleft(1L, int(bit))) AS filter_bits"))
    )
    with_bitmap_df = docs.join(
        F.broadcast(bitmap_df), word_idx == F.col("filter_word"), "left"
    )
    may_match = F.getbit("filter_bits", bit_idx.cast("int")).eqNullSafe(1)
    candidates_df, unmatched_df = (
        with_bitmap_df.where(condition).drop(*bitmap_df.columns)
        for condition in (may_match, ~may_match)
    )
    joined_df = candidates_df.join(right.frame, on, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def exclude_rows(docs: DataFrame, excluded_keys: Stage) -> DataFrame:
    """Anti join documents against a relatively small set of :data:`ROW_KEY` values, preserving all columns."""
    return join_with_prefilter(
        docs.selectExpr(ROW_KEY, "struct(*) AS row"),
        excluded_keys,
        "row_key",
        "left_anti",
    ).select("row.*")


def with_running_total(
    workspace: Workspace, df: DataFrame, order_by: list[str | Column], weight_col: str
) -> DataFrame:
    """Add a ``before`` column with the sum of ``weight_col`` over all preceding rows, ordered by ``order_by``.

    Each range partition is summed independently and materialized, which keeps the sampled boundaries
    stable even if executors are lost. Only the per-partition totals are then moved to a single partition.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("range", F.spark_partition_id())
    )

    def add_prefix_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.int64(0)
        for batch in batches:
            prefix_sums = total + lengths_to_bounds(column_to_numpy(batch, weight_col))
            total = prefix_sums[-1]
            yield batch.append_column("before", pa.array(prefix_sums[:-1]))

    local_sums_df = workspace.step(
        partitioned_df.mapInArrow(
            add_prefix_sums,
            StructType([*partitioned_df.schema, StructField("before", LongType())]),
        )
    ).frame
    partition_offsets = workspace.step(
        local_sums_df.groupBy("range")
        .agg(*exprs(f"sum({weight_col}) AS total"))
        .selectExpr("range", "sum(total) OVER (ORDER BY range) - total AS base")
    )
    return (
        local_sums_df.join(partition_offsets.lookup(), "range")
        .withColumn("before", F.expr("base + before"))
        .drop("range", "base")
    )
