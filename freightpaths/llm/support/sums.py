"""Broadcast model arrays to training tasks and aggregate the updates they return."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freightpaths.llm.support.arrays import Batches
from freightpaths.runtime.workspace import Workspace

#: Output schema of :func:`to_sparse_terms`.
TERMS_SCHEMA = "part long, start long, places binary, amounts binary"

_CHUNK_SIZE = 1 << 16
# Terms are summed as integer multiples of this unit, so the result does not depend on their order.
_FIXED_POINT_UNIT = 2.0**-24


def broadcast_compressed[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` in compressed form and return a function that deserializes a new copy on each call."""
    broadcast = spark.sparkContext.broadcast(zlib.compress(pickle.dumps(value), 1))
    return lambda: pickle.loads(zlib.decompress(broadcast.value))


def to_sparse_terms(arrays: Iterable[np.ndarray]) -> pa.Table:
    """Encode the nonzero entries of the arrays as one row per chunk, so chunks can be summed in parallel."""
    rows = []
    for array_idx, values in enumerate(map(np.ravel, arrays)):
        for start in range(0, len(values), _CHUNK_SIZE):
            indices = np.flatnonzero(values[start : start + _CHUNK_SIZE])
            rows.append(
                (
                    array_idx,
                    start,
                    np.uint16(indices).tobytes(),
                    np.float32(values[start + indices]).tobytes(),
                )
            )
    return pa.table(
        [pa.array(values) for values in zip(*rows)],
        ["part", "start", "places", "amounts"],
    )


def accumulate_terms(
    workspace: Workspace,
    terms_df: DataFrame,
    arrays: Sequence[np.ndarray],
    factor: float = 1.0,
) -> None:
    """Add ``factor`` times the sum of ``terms_df`` to the arrays in place. Only the sum is sent to the driver."""

    def sum_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (array_idx, start), chunk_rows in groupby(
            rows, itemgetter("part", "start")
        ):
            total = np.zeros(_CHUNK_SIZE, np.int64)
            for row in chunk_rows:
                quantized = np.rint(
                    np.frombuffer(row["amounts"], np.float32) / _FIXED_POINT_UNIT
                )
                total[np.frombuffer(row["places"], np.uint16)] += quantized.astype(
                    np.int64
                )
            yield pa.record_batch(
                {
                    "part": [array_idx],
                    "start": [start],
                    "total": [np.float32(total * _FIXED_POINT_UNIT).tobytes()],
                }
            )

    partitioned_df = terms_df.repartition("part", "start").sortWithinPartitions(
        "part", "start"
    )
    totals_df = workspace.step(
        partitioned_df.mapInArrow(sum_chunks, "part long, start long, total binary")
    ).frame
    for array_idx, start, total in totals_df.toLocalIterator():
        chunk = arrays[array_idx].reshape(-1)[start : start + _CHUNK_SIZE]
        chunk += factor * np.frombuffer(total, np.float32, len(chunk))
