"""Exact Jaccard similarity self-join on document word shingles, using signature trees.

A single tree over the whole corpus would have all bits set in its upper nodes and prune nothing.
Instead, Spark first assigns documents to candidate groups such that every similar pair shares a
group, and trees are built per group:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Hash-partition each set's shingles. Two similar sets differ in at most ``d`` shingles, so they
   match on all but at most ``d`` partitions, including one of their ``d + 1`` rarest. Those
   partitions are the set's blocking keys, and sets that share a key form a group. Boilerplate
   partitions are never among the rarest unless the document contains little else.
3. Use short parity bitmaps to prune most candidates that only share a passage, before shuffling sets.
4. Find similar pairs (links) within each group by dual traversal of signature trees, tile by tile.
5. Compute connected components over the links to get the near-duplicate clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.signature_tree import similar_pairs
from freightpaths.llm.support.arrays import (
    Batches,
    lengths_to_bounds,
    mix64,
    row_indices,
    pack_ragged,
    concat_ranges,
    row_sums,
    rebatch_by_text_size,
    unpack_ragged,
)
from freightpaths.llm.support.bitmaps import as_fraction
from freightpaths.llm.support.collisions import (
    KeyEntries,
    build_candidate_groups,
    find_shared_keys,
)
from freightpaths.llm.support.components import connected_components
from freightpaths.llm.support.parities import (
    build_parity_bitmaps,
    refine_candidate_groups,
)
from freightpaths.llm.support.tables import (
    join_with_prefilter,
    deduplicate_by_id,
    get_shuffle_partitions,
)
from freightpaths.llm.support.tiles import connect, count_links, assign_member_blocks
from freightpaths.llm.support.words import PhraseHasher, Words
from freightpaths.runtime.stage import Stage
from freightpaths.runtime.workspace import Workspace, workspace

# Shingle frequencies are estimated with a fixed-size sketch, whose rows are summed by separate tasks.
# The counts only determine which partitions become blocking keys; they do not affect the links found.
_SKETCH_ROWS, _SKETCH_COLUMNS = 64, 1 << 14
_COUNTER_MASK = _SKETCH_ROWS * _SKETCH_COLUMNS - 1
_MAX_RARITY_WEIGHT = 64
_MAX_PARTITION_WEIGHT = (1 << 12) - 1


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    with_links: bool = False,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. Documents are linked
    if their Jaccard similarity is at least ``threshold``. ``component_id`` is the minimum id in the
    connected component. ``with_links`` adds ``n_links``, the number of linked documents including
    exact duplicates. This compares every near-duplicate pair, whereas clustering alone is linear.

    Null or blank texts have an empty set and no links. Rows with a null id also have no links, and
    their component is null. Rows are deduplicated by id, keeping the greatest text. Long texts are
    not truncated. Other columns are ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession) as work:
        self_join = _SelfJoin(
            work,
            deduplicate_by_id(docs.select("doc_id", "text")),
            shingle_words,
            threshold,
        )
        if not with_links:
            return work.keep(self_join.classes()).frame
        links_df = work.step(count_links(self_join.sets, self_join.find_links)).frame
        degrees_df = links_df.groupBy("node").agg(*exprs("sum(links) AS links"))
        return work.keep(
            self_join.per_document(
                connected_components(work, links_df).frame.join(degrees_df, "node")
            )
        ).frame


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id row of each :func:`find_jaccard_components` cluster and null-id rows, with all columns."""
    docs = deduplicate_by_id(docs)
    with workspace(docs.sparkSession) as work:
        components_df = _SelfJoin(work, docs, shingle_words, threshold).classes()
        duplicate_ids = work.keep(
            components_df.where("doc_id > component_id").select("doc_id")
        )
    return join_with_prefilter(
        docs.selectExpr("doc_id", "struct(*) AS row"),
        duplicate_ids,
        "doc_id",
        "left_anti",
    ).select("row.*")


class _SelfJoin:
    """Deduplicates shingle sets and builds candidate groups. ``sets`` holds the distinct sets that belong to a group."""

    def __init__(
        self, work: Workspace, docs: DataFrame, width: int, threshold: float
    ) -> None:
        if width < 1:
            raise ValueError("a shingle has at least one word")
        exact_threshold = as_fraction(threshold)
        docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        self._work = work
        self._threshold = exact_threshold
        self.find_links = partial(similar_pairs, threshold=exact_threshold)
        self._described, sketches_df = _compute_set_summaries(work, docs, width)
        self._distinct = work.step(
            self._described.frame.where("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("owner", "check")
            .agg(
                *exprs(
                    "min(doc_id) AS node",
                    "count(*) AS copies",
                    "min(n_shingles) AS size",
                )
            )
        )
        rarity_weights = docs.sparkSession.sparkContext.broadcast(
            _compute_rarity_weights(sketches_df)
        )

        def generate_blocking_keys(batches: Batches) -> Iterator[KeyEntries]:
            for batch in rebatch_by_text_size(batches):
                yield _select_rarest_partition_keys(
                    *_build_shingle_sets(batch, width),
                    rarity_weights.value,
                    exact_threshold,
                )

        def shingle_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                yield batch.drop_columns("text").append_column(
                    "tokens", pack_ragged(*_build_shingle_sets(batch, width))
                )

        estimated_key_count = 2 * (
            _max_symmetric_difference(
                self._described.metrics["shingles"] or 0, exact_threshold
            )
            + self._described.rows
        )
        groups_df = build_candidate_groups(
            work,
            find_shared_keys(
                docs.select("text"), generate_blocking_keys, estimated_key_count
            ),
        )
        rarity_weights.unpersist()
        candidates_df = groups_df.join(self._distinct.lookup(), "owner").select(
            "group", "node", "size"
        )
        pruned_df = refine_candidate_groups(
            work,
            candidates_df.join(
                self._described.lookup("doc_id AS node", "parity"), "node"
            ),
            exact_threshold,
        )
        members_df = pruned_df.join(self._distinct.lookup(), "node").select(
            "group", "node", "size", "copies"
        )
        assignments_df, self._most_blocks = assign_member_blocks(work, members_df)
        member_texts_df = join_with_prefilter(
            docs.selectExpr("doc_id AS node", "text"), work.step(assignments_df), "node"
        )
        self.sets = member_texts_df.mapInArrow(
            shingle_texts,
            f"{member_texts_df.drop('text').schema.toDDL()}, tokens binary",
        )

    def classes(self) -> DataFrame:
        """Return each document's component, skipping comparisons of pairs that are already connected."""
        labels_df = connect(
            self._work, self.sets, self.find_links, self._most_blocks, self._threshold
        ).frame
        return self.per_document(labels_df.selectExpr("*", "0L AS links")).drop(
            "n_links"
        )

    def per_document(self, labels_df: DataFrame) -> DataFrame:
        """Propagate each ``node``'s ``links`` and the minimum id in its ``component`` to all documents with the same set."""
        min_ids = self._work.step(
            labels_df.groupBy("component").agg(*exprs("min(node) AS least"))
        )
        matched_sets = self._work.step(
            self._distinct.frame.join(
                labels_df.join(min_ids.lookup(), "component"), "node", "left"
            )
            .where("copies > 1 OR least IS NOT NULL")
            .selectExpr(
                "owner",
                "check",
                "nvl(least, node) AS least",
                "nvl(links, 0) + copies - 1 AS n_links",
            )
        )
        return self._described.frame.join(
            matched_sets.lookup(), ["owner", "check"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(doc_id IS NULL, NULL, coalesce(least, doc_id)) AS component_id",
            "IF(doc_id IS NULL, 0, coalesce(n_links, 0)) AS n_links",
        )


def _build_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(batch["text"])
    return PhraseHasher(words).shingle_sets(words.bounds[:-1], words.counts, width)


def _compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each set's 128-bit hash as two rows of 64-bit halves. The first half is enough to route a set."""
    digests = b"".join(
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(bounds.tolist())
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _compute_set_summaries(
    work: Workspace, docs: DataFrame, width: int
) -> tuple[Stage, DataFrame]:
    """Compute each document's set size, fingerprint and parity bitmap, plus per-task shingle counts, in one pass."""

    def summarize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTER_MASK + 1, np.uint32)
        for batch in rebatch_by_text_size(batches):
            shingles, bounds = _build_shingle_sets(batch, width)
            np.add.at(counts, (shingles & _COUNTER_MASK).view(np.int64), np.uint32(1))
            null_columns = pa.nulls(len(batch), pa.int64()), pa.nulls(
                len(batch), pa.binary()
            )
            digests = *_compute_fingerprints(shingles, bounds), pack_ragged(
                *build_parity_bitmaps(shingles, bounds)
            )
            yield pa.record_batch(
                [batch["doc_id"], np.diff(bounds), *digests, *null_columns],
                column_names,
            )
        if counts.any():
            sketch_rows = np.arange(_SKETCH_ROWS + 1)
            null_columns = [pa.nulls(_SKETCH_ROWS, pa.int64())] * 4 + [
                pa.nulls(_SKETCH_ROWS, pa.binary())
            ]
            yield pa.record_batch(
                [
                    *null_columns,
                    sketch_rows[:-1],
                    pack_ragged(counts, sketch_rows * _SKETCH_COLUMNS),
                ],
                column_names,
            )

    column_names = [
        "doc_id",
        "n_shingles",
        "owner",
        "check",
        "parity",
        "line",
        "counts",
    ]
    schema = "doc_id long, n_shingles long, owner long, check long, parity binary, line long, counts binary"
    combined = work.step(
        docs.mapInArrow(summarize_partition, schema), shingles="sum(n_shingles)"
    )
    return combined.where("line IS NULL").select(
        *column_names[:5]
    ), combined.frame.where("line IS NOT NULL").select(*column_names[5:])


def _compute_rarity_weights(sketches_df: DataFrame) -> np.ndarray:
    """Return a weight per sketch counter, from ``_MAX_RARITY_WEIGHT`` at the noise floor down to 1 for boilerplate."""

    def merge_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            counts = unpack_ragged(batch["counts"], np.uint32)[0].reshape(
                -1, _SKETCH_COLUMNS
            )
            for sketch_row, values in zip(batch["line"].to_pylist(), counts):
                sums[sketch_row] = sums.get(sketch_row, np.int64(0)) + values
        for sketch_row, values in sums.items():
            yield pa.record_batch({"line": [sketch_row], "counts": [values.tobytes()]})

    # Pre-aggregate within each task so the reducer for a sketch row receives few partial counts.
    partial_sums_df = sketches_df.coalesce(
        get_shuffle_partitions(sketches_df.sparkSession)
    ).mapInArrow(merge_sketches, sketches_df.schema)
    counts = np.zeros((_SKETCH_ROWS, _SKETCH_COLUMNS))
    for sketch_row, values in (
        partial_sums_df.repartition("line")
        .mapInArrow(merge_sketches, sketches_df.schema)
        .collect()
    ):
        counts[sketch_row] = np.frombuffer(values, np.int64)
    median_count = np.median(counts)
    noise = 4 * np.sqrt(median_count + 1)
    return np.ceil(
        _MAX_RARITY_WEIGHT
        * noise
        / (noise + np.maximum(counts.ravel() - median_count, 0))
    ).astype(np.uint8)


def _max_symmetric_difference(
    size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the maximum size of the symmetric difference between a set of this size and any similar set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _select_rarest_partition_keys(
    shingles: np.ndarray,
    bounds: np.ndarray,
    rarity_weights: np.ndarray,
    threshold: Fraction,
) -> KeyEntries:
    """Return the blocking keys for the distinct sets in a batch.

    Two sets are only comparable if they are split into the same number of partitions. That number
    depends on the next power of two above the larger set's size, so each set is partitioned once
    for every such scale that a similar set of equal or greater size could have.
    """
    fingerprints, unique_indices = np.unique(
        _compute_fingerprints(shingles, bounds)[0], return_index=True
    )
    sizes = np.diff(bounds)[unique_indices]
    min_scales = np.frexp(sizes)[1]
    max_scales = np.frexp(sizes + _max_symmetric_difference(sizes, threshold))[1]
    scale_counts = np.where(sizes > 0, max_scales - min_scales + 1, 0)
    parent_indices = row_indices(scale_counts)
    scales = concat_ranges(min_scales, scale_counts)
    fingerprints = fingerprints[parent_indices]
    sizes = sizes[parent_indices]
    # Allocate extra partitions so that empty and common ones can be skipped.
    partition_counts = _max_symmetric_difference(1 << scales, threshold) * 5 // 4 + 8
    partition_offsets = lengths_to_bounds(partition_counts)

    # Sets are sorted by hash and partitioned by the leading bits, so each partition is contiguous.
    replicated_shingles = shingles[
        concat_ranges(bounds[unique_indices[parent_indices]], sizes)
    ]
    partition_ids = (
        (replicated_shingles >> 33).view(np.int64) * np.repeat(partition_counts, sizes)
        >> 31
    ) + np.repeat(partition_offsets[:-1], sizes)
    partition_bounds = lengths_to_bounds(
        np.bincount(partition_ids, minlength=partition_offsets[-1])
    )
    partition_hashes = row_sums(replicated_shingles, partition_bounds, np.uint64)
    partition_weights = row_sums(
        rarity_weights[(replicated_shingles & _COUNTER_MASK).view(np.int64)],
        partition_bounds,
    )

    ranked = np.sort(
        row_indices(partition_counts) << 44
        | np.maximum(_MAX_PARTITION_WEIGHT - partition_weights, 0) << 32
        | concat_ranges(0, partition_counts)
    )
    key_counts = _max_symmetric_difference(sizes, threshold) + 1
    selected_partitions = (
        ranked[concat_ranges(partition_offsets[:-1], key_counts)] & 0xFFFFFFFF
    )
    parent_indices = row_indices(key_counts)
    salts = mix64((scales[parent_indices] << 32 | selected_partitions).view(np.uint64))
    return KeyEntries(
        mix64(
            partition_hashes[partition_offsets[parent_indices] + selected_partitions]
            + salts
        ),
        fingerprints[parent_indices],
    )
