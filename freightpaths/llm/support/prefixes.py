"""An exact prefix filter that splits a large candidate group by its members' rarest tokens.

Templated documents collide on boilerplate without being similar, and comparing all pairs would take
quadratic time. If all sets use the same token order, two similar sets must share a token in their
prefixes (Xiao, Wang, Lin and Yu, 2008). Any order preserves all similar pairs. Sorting template
tokens last avoids comparing members that share only the template.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import (
    column_to_numpy,
    mix64,
    row_indices,
    concat_ranges,
    unpack_ragged,
)
from freightpaths.llm.support.collisions import merge_buckets_by_leader
from freightpaths.llm.support.tables import get_shuffle_partitions
from freightpaths.runtime.workspace import Workspace

_BLOCK_KEY = ["group", "block"]


def split_groups_by_prefix(
    work: Workspace, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``group`` and ``node`` rows that keep a group's similar pairs together, unless they share a component.

    ``members`` has columns ``group``, ``blocks``, ``block``, ``node``, ``tokens`` and ``component``.
    Block 0 is a random sample of its group and is used to estimate token frequencies.
    """

    def find_common_tokens(sample: pa.Table) -> pa.Table:
        tokens, frequencies = np.unique(
            _unpack_tokens(sample, "tokens")[0], return_counts=True
        )
        by_frequency = tokens[np.argsort(frequencies, kind="stable")][
            np.count_nonzero(frequencies == 1) :
        ]
        return sample.select(["group", "blocks"])[:1].append_column(
            "common", [[by_frequency.tobytes()]]
        )

    def extract_prefix_keys(block: pa.Table, template: pa.Table) -> pa.Table:
        tokens, bounds = _unpack_tokens(block, "tokens")
        sizes = np.diff(bounds)
        frequency_rank = pd.Index(_unpack_tokens(template, "common")[0]).get_indexer(
            tokens
        )
        sorted_tokens = tokens[np.lexsort((tokens, frequency_rank, row_indices(sizes)))]
        # The smaller of two similar sets shares a larger fraction of its tokens, so its prefix can be shorter.
        long_prefix_len, short_prefix_len = (
            _prefix_length(sizes, ratio)
            for ratio in (threshold, 2 * threshold / (1 + threshold))
        )
        member_idx = row_indices(long_prefix_len)
        positions = concat_ranges(0, long_prefix_len)
        keys = mix64(
            sorted_tokens[bounds[member_idx] + positions]
            + mix64(column_to_numpy(block, "group").view(np.uint64))[member_idx]
        )
        exploded = block.select(["node", "component"]).take(member_idx)
        return exploded.append_column("key", [keys.view(np.int64)]).append_column(
            "early", [positions < short_prefix_len[member_idx]]
        )

    templates = (
        members.where("block = 0")
        .groupBy("group", "blocks")
        .applyInArrow(find_common_tokens, "group long, blocks int, common binary")
        .selectExpr("group", "explode(sequence(0L, blocks - 1)) AS block", "common")
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    blocks, templates = (
        df.repartition(num_partitions, *_BLOCK_KEY).groupBy(*_BLOCK_KEY)
        for df in (members, templates)
    )
    entries = work.step(
        blocks.cogroup(templates).applyInArrow(
            extract_prefix_keys, "node long, component long, key long, early boolean"
        )
    ).frame
    candidate_keys = work.step(
        entries.groupBy("key")
        .agg(
            *exprs(
                "min(node) AS leader",
                "bool_or(early) AND min(component) < max(component) AS may_link",
            )
        )
        .where("may_link")
    )
    buckets = entries.join(candidate_keys.lookup(), "key").selectExpr(
        "leader", "node AS owner"
    )
    return merge_buckets_by_leader(work, buckets).withColumnRenamed("owner", "node")


def _prefix_length(sizes: np.ndarray, overlap_ratio: Fraction) -> np.ndarray:
    """Return the prefix length guaranteed to intersect any subset holding at least ``overlap_ratio`` of the set."""
    return (
        sizes
        * (overlap_ratio.denominator - overlap_ratio.numerator)
        // overlap_ratio.denominator
        + 1
    )


def _unpack_tokens(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    return unpack_ragged(table[name].combine_chunks(), np.uint64)
