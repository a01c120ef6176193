"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Each piece, longest first, is assigned to the open sequence with the tightest fit. If it fits in
none, a new sequence is opened, using the capacity with the lowest cost per token among those large
enough. Finally, every sequence is downsized to the cheapest capacity that fits its contents.

The cost per token depends on whether shorter pieces later fill the gaps, which does not happen when
a corpus is dominated by documents of one length. Both assumptions are tried and the cheaper plan is used.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.llm.support.arrays import column_to_numpy
from freightpaths.llm.support.tables import get_shuffle_partitions
from freightpaths.runtime.stage import store

_OUTPUT_COLUMNS = [
    "sequence_id",
    "capacity",
    "filled",
    "offset",
    "doc_id",
    "start",
    "length",
]


class PackingPlan(NamedTuple):
    """The ``sequence`` and ``offset`` assigned to each piece, and the ``filled`` token count of each sequence."""

    sequence: np.ndarray
    offset: np.ndarray
    filled: np.ndarray


def estimate_transformer_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32768,
) -> dict[int, float]:
    """Estimate the training cost of each sequence length, in token equivalents.

    The cost is the sum of a fixed ``overhead``, the token count, and a quadratic attention term
    that equals the token count at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 20_000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``n_tokens`` into sequences; ``costs`` maps each allowed length to its cost.

    A document is split only if it exceeds the maximum length, into pieces of that length plus a
    remainder. The result has one row per piece: its ``doc_id``, ``start`` in the document and
    ``length``, its ``sequence_id`` and ``offset``, and that sequence's ``capacity`` and ``filled`` tokens.

    Pieces are hash-partitioned into independently packed shards, which adds a few partially filled
    sequences per shard. Ties are broken by id, so the result does not depend on input partitioning.
    Rows with a null, zero or negative length are dropped. Rows with null or duplicate ids are packed
    normally; the integer columns in ``carry`` are passed through to distinguish their pieces.
    Other columns are ignored, and empty input returns no rows.
    """
    costs = estimate_transformer_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be at least one sequence length, and all must be positive"
        )
    max_length = max(costs)
    key_columns = ["doc_id", *carry]
    columns = [*_OUTPUT_COLUMNS, *carry]
    doc_counts = store(
        lengths.selectExpr(
            *(f"bigint({name}) AS {name}" for name in (*key_columns, "n_tokens"))
        )
        .groupBy(*key_columns, "n_tokens")
        .count()
        .where("n_tokens > 0"),
        pieces=f"sum(count * ceil(n_tokens / {max_length}))",
    )
    n_shards = ceil((doc_counts.metrics["pieces"] or 1) / pieces_per_shard)

    def pack_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in (*key_columns, "start")),
            ]
        )
        sequence, offset, filled = select_cheapest_plan(
            column_to_numpy(pieces, "length").tolist(), costs
        )
        plan_arrays = [
            column_to_numpy(pieces, "shard") << 32 | sequence,
            downsize_capacities(filled, costs)[sequence],
            filled[sequence],
            offset,
        ]
        return pa.table(
            [*plan_arrays, *pieces.select(columns[len(plan_arrays) :]).columns], columns
        )

    return (
        doc_counts.frame.selectExpr("*", "explode(sequence(1L, count)) AS copy")
        .selectExpr("*", f"explode(sequence(0L, n_tokens - 1, {max_length})) AS start")
        .selectExpr(
            f"pmod(xxhash64(doc_id, n_tokens, copy, start), {n_shards}) AS shard",
            *key_columns,
            "start",
            f"least(n_tokens - start, {max_length}) AS length",
        )
        .repartition(get_shuffle_partitions(lengths.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, ", ".join(f"{name} long" for name in columns))
    )


def select_cheapest_plan(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> PackingPlan:
    """Run :func:`pack_best_fit` under both gap-filling assumptions and return the cheaper plan after downsizing."""
    plans = (
        pack_best_fit(lengths, costs, assume_gaps_filled)
        for assume_gaps_filled in (True, False)
    )
    return min(
        plans,
        key=lambda plan: sum(
            map(costs.get, downsize_capacities(plan.filled, costs).tolist())
        ),
    )


def pack_best_fit(
    lengths: Iterable[int], costs: Mapping[int, float], assume_gaps_filled: bool = True
) -> PackingPlan:
    """Assign pieces to sequences in input order using best-fit bin packing."""

    def select_capacity(length: int) -> int:
        usable_tokens = {
            size: size if assume_gaps_filled else size - size % length
            for size in costs
            if size >= length
        }
        return min(
            usable_tokens, key=lambda size: (costs[size] / usable_tokens[size], -size)
        )

    gap_sizes: list[int] = []
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequences, offsets, filled = [], [], []
    for length in lengths:
        best_idx = bisect_left(gap_sizes, length)
        if best_idx < len(gap_sizes):
            gap = gap_sizes[best_idx]
            sequence = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del gap_sizes[best_idx]
        else:
            gap = select_capacity(length)
            sequence = len(filled)
            filled.append(0)
        sequences.append(sequence)
        offsets.append(filled[sequence])
        filled[sequence] += length
        if remaining := gap - length:
            if not sequences_by_gap[remaining]:
                insort(gap_sizes, remaining)
            sequences_by_gap[remaining].append(sequence)
    return PackingPlan(
        *(np.array(values, np.int64) for values in (sequences, offsets, filled))
    )


def downsize_capacities(filled: np.ndarray, costs: Mapping[int, float]) -> np.ndarray:
    """Return the cheapest allowed capacity that fits each sequence, preferring the smaller on ties."""
    capacities = np.array(
        sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    )
    return capacities[(capacities >= filled[:, None]).argmax(axis=1)]
