"""Intermediate results materialized to reliable storage, with size statistics.

Catalyst can only estimate the output size of a join or aggregation. A :class:`Stage` records size
statistics in the same pass that writes the data, and is the only source of broadcast hints in the
library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from freightpaths.functions.expressions import exprs
from freightpaths.runtime.scratch import checkpoint_folder, scratch_folder

# Small row groups limit heap usage when reading and writing wide rows.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


@dataclass(frozen=True)
class Stage:
    """A materialized DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the stage is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size_bytes <= _broadcast_limit(self.frame.sparkSession)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Stage:
        """Apply a transformation that adds no data, keeping the existing statistics as upper bounds."""
        return replace(self, frame=transform(self.frame))

    def where(self, condition: str, row_count: int | None = None) -> Stage:
        """Filter the stage, updating its row count if the caller provides one."""
        return replace(
            self,
            frame=self.frame.where(condition),
            rows=self.rows if row_count is None else row_count,
        )

    def select(self, *columns: str) -> Stage:
        """Select a subset of the stage's columns, optionally with aliases."""
        return self.narrowed(lambda frame: frame.selectExpr(*columns))

    def union(self, other: Stage) -> Stage:
        """Union two stages by column name."""
        return Stage(
            self.frame.unionByName(other.frame),
            self.rows + other.rows,
            self.size_bytes + other.size_bytes,
            {},
        )

    def lookup(self, *columns: str) -> DataFrame:
        """Return the given columns (all by default) as a join input: broadcast if small, otherwise shuffled.

        In both cases the other side may have skewed keys. AQE splits the skewed partitions of a
        shuffle join, which it cannot do when the join reads directly from an aggregation.
        """
        projected = self.frame.selectExpr(*columns) if columns else self.frame
        return projected.hint("broadcast") if self.is_small else projected


def materialize(frame: DataFrame, **metrics: str) -> Stage:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage.

    ``metrics`` maps names to additional aggregate expressions to compute in the same pass.
    """
    checkpoint_folder(frame.sparkSession)
    return _save_with_metrics(frame, metrics, lambda observed: observed.checkpoint())


def store(frame: DataFrame, location: str | None = None, /, **metrics: str) -> Stage:
    """Like :func:`materialize`, but write a compressed Parquet table, by default to a new scratch path.

    Use this in loops. A checkpoint preserves Catalyst's size estimate, which each iteration's joins
    multiply until planning alone takes minutes. A table's estimate is the size of its files.
    """
    spark = frame.sparkSession
    location = location or scratch_folder(spark, "stage")

    def write(observed: DataFrame) -> DataFrame:
        observed.write.options(**_TABLE_OPTIONS).parquet(location)
        return spark.read.schema(frame.schema).parquet(location)

    return _save_with_metrics(frame, metrics, write)


def _save_with_metrics(
    frame: DataFrame, metrics: Mapping[str, str], save: Callable[[DataFrame], DataFrame]
) -> Stage:
    metric_exprs = {
        "stage_rows": "count(*)",
        "stage_bytes": f"sum({_row_bytes(frame.schema)})",
        **metrics,
    }
    observation = Observation()
    stored = save(
        frame.observe(
            observation,
            *exprs(*(f"{expr} AS {name}" for name, expr in metric_exprs.items())),
        )
    )
    metric_values = dict(observation.get)
    return Stage(
        stored,
        metric_values.pop("stage_rows"),
        metric_values.pop("stage_bytes") or 0,
        metric_values,
    )


def _row_bytes(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's in-memory size: 8 bytes per field plus variable-length data."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`) + 4, 0)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            terms.append(f"coalesce(8L * array_size(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(
                f"coalesce(4 * octet_length(CAST(`{field.name}` AS string)), 0)"
            )
    return " + ".join(terms)


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
