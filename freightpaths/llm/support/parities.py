"""A parity bitmap filter that prunes candidate groups using a few bits per token, before full sets are shuffled.

Each token flips one bit of its set's parity bitmap. Shared tokens cancel out, so the Hamming distance of two
bitmaps is a lower bound on the size of their sets' symmetric difference, and distant pairs can be safely pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import (
    Batches,
    lengths_to_bounds,
    column_to_numpy,
    find_run_bounds,
    unpack_ragged,
    rebatch_by_key,
)
from freightpaths.llm.support.collisions import merge_buckets_by_leader
from freightpaths.llm.support.tables import get_shuffle_partitions
from freightpaths.runtime.workspace import Workspace

#: Upper limits on the average block size, in bitmaps and in bytes.
BLOCK_BITMAPS = 2048
BLOCK_BYTES = 8 << 20
#: Each bitmap is replicated once per block in its group. Above this limit, shuffling the full set is cheaper.
MOST_BLOCKS = 64


def build_parity_bitmaps(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of per-set bitmaps with two to four bits per token, in a power-of-two count of 64-bit words."""
    sizes = np.diff(bounds)
    num_bits = np.int64(1) << np.maximum(np.frexp(sizes)[1] + 1, 6)
    bit_offsets = lengths_to_bounds(num_bits)
    bit_idx = np.repeat(bit_offsets[:-1], sizes) + (
        tokens.view(np.int64) & np.repeat(num_bits - 1, sizes)
    )
    parity = np.bincount(bit_idx, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    return np.packbits(parity).view(np.uint64), bit_offsets // 64


def refine_candidate_groups(
    work: Workspace, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split candidate groups (``group``, ``node``, ``size``, ``parity``) into smaller ones (``group``, ``node``).

    Two nodes in a group still share a group if their Jaccard similarity meets the threshold. Nodes
    that only share a passage, which is increasingly common as the corpus grows, are separated or
    dropped. Groups with more than ``MOST_BLOCKS`` blocks are not split.
    """

    def prune_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tile_bounds in rebatch_by_key(batches, *tile_key):
            nodes, sizes, (words, bounds) = (
                column_to_numpy(batch, "node"),
                column_to_numpy(batch, "size"),
                unpack_ragged(batch["parity"], np.uint64),
            )
            roots = np.arange(len(nodes))
            leaders = nodes.copy()
            for start, stop in pairwise(tile_bounds.tolist()):
                roots[start:stop] = start + _find_candidate_roots(
                    sizes[start:stop], words, bounds[start : stop + 1], threshold
                )
            np.minimum.at(leaders, roots, nodes)
            yield pa.record_batch({"leader": leaders[roots], "owner": nodes}).filter(
                np.bincount(roots)[roots] > 1
            )

    members = work.step(members).frame
    tile_key = ["group", "low_block", "high_block"]
    blocks_expr = f"ceil(greatest(count(*) / {BLOCK_BITMAPS}, sum(length(parity)) / {BLOCK_BYTES})) AS blocks"
    large_groups = work.step(
        members.groupBy("group")
        .agg(*exprs(blocks_expr, "min(node) AS leader"))
        .where("blocks > 1")
    )
    members_with_blocks = members.join(large_groups.lookup(), "group", "left").fillna(
        {"blocks": 1}
    )
    pruned_buckets = (
        members_with_blocks.where(f"blocks <= {MOST_BLOCKS}")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
        .select(*tile_key, "node", "size", "parity")
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_key)
        .sortWithinPartitions(*tile_key, "size")
        .mapInArrow(prune_candidates, "leader long, owner long")
    )
    oversized_buckets = members_with_blocks.where(f"blocks > {MOST_BLOCKS}").select(
        "leader", "node"
    )
    return merge_buckets_by_leader(
        work, pruned_buckets.union(oversized_buckets)
    ).withColumnRenamed("owner", "node")


def _find_candidate_roots(
    sizes: np.ndarray, words: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's component root in the graph of candidate pairs. Sets must be sorted by ascending size."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    candidate_stops = np.searchsorted(sizes, sizes * denominator // numerator, "right")
    roots = np.arange(len(sizes))
    widths = np.diff(bounds)
    for start, stop in pairwise(find_run_bounds(widths).tolist()):
        # XOR-folding a wider bitmap gives the narrower bitmap of the same set.
        offsets = bounds[start : candidate_stops[stop - 1] + 1]
        width = widths[start]
        chunks = words[offsets[0] : offsets[-1]].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(chunks, (offsets[:-1] - offsets[0]) // width)
        for i in range(start, stop):
            candidates = (
                i + 1 + np.flatnonzero(roots[i + 1 : candidate_stops[i]] != roots[i])
            )
            if len(candidates):
                hamming_distances = np.bitwise_count(
                    folded[candidates - start] ^ folded[i - start]
                ).sum(axis=1, dtype=np.int64)
                neighbours = candidates[
                    hamming_distances * (denominator + numerator)
                    <= (sizes[i] + sizes[candidates]) * (denominator - numerator)
                ]
                should_merge = np.zeros(len(roots), bool)
                should_merge[roots[neighbours]] = True
                roots[should_merge[roots]] = roots[i]
    return roots
