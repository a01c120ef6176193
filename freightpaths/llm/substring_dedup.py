"""Cross-document substring deduplication using MinHash LSH banding of paragraphs.

Each line of a text is a paragraph. Paragraphs whose MinHash signatures match in a band are compared
exactly and clustered into connected components. Each component is kept only in its first document.

Quotations and licences are often embedded in a paragraph or wrapped over many short lines, where
whole-line comparison misses them. Every sliding window of ``min_words`` words is therefore also
treated as a floating paragraph. Its single band is its minimum shingle hash, which adjacent windows
usually share. A window is removed if an earlier document contains exactly the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import (
    Batches,
    column_to_numpy,
    mix64,
    row_indices,
    pack_ragged,
    concat_ranges,
    row_sums,
    find_run_bounds,
    rebatch_by_text_size,
    list_to_ragged,
    unpack_ragged,
    rebatch_by_key,
)
from freightpaths.llm.support.bitmaps import as_fraction, meets_jaccard_threshold
from freightpaths.llm.support.collisions import (
    KeyEntries,
    build_candidate_groups,
    find_shared_keys,
)
from freightpaths.llm.support.tables import (
    join_with_prefilter,
    deduplicate_by_id,
    text_bytes,
)
from freightpaths.llm.support.tiles import Pairs, Tile, connect, assign_member_blocks
from freightpaths.llm.support.words import PhraseHasher, Words
from freightpaths.runtime.workspace import Workspace, workspace

_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("paragraph_words", pa.int32())]
)
_SPANS_DDL = "array<struct<start: int, stop: int, paragraph_words: int>>"
# Low estimate of the bytes per word, including its separator. Used only for task sizing.
_BYTES_PER_WORD = 4


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for detecting duplicate text."""

    #: Paragraphs and passages with fewer words are ignored.
    min_words: int = 50
    shingle_words: int = 5
    #: Minimum Jaccard similarity between shingle sets for two paragraphs to be duplicates.
    threshold: float = 0.8
    #: Minimum collision probability for two paragraphs exactly at the threshold. It rises with similarity.
    recall: float = 0.999
    max_hashes: int = 128
    #: Whether to also remove duplicate passages that are not whole paragraphs.
    floating: bool = True

    def __post_init__(self) -> None:
        if min(self.min_words, self.shingle_words) < 1:
            raise ValueError("paragraphs and shingles have at least one word")
        as_fraction(self.threshold)
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the band count and hashes per band that meet the recall, preferring longer bands, then fewer."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def deduplicate_substrings(
    docs: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_words`` and ``removed_spans`` columns.

    Text is split into words on ASCII whitespace and compared after ASCII lowercasing. Spans are
    zero-based, half-open ranges of word indices. The document with the lowest id keeps all of its
    occurrences of a duplicate; other documents may end up with empty text. A span's
    ``paragraph_words`` counts the words removed as whole paragraphs; the rest matched sliding windows.

    Null texts, short texts and rows with a null id are unchanged. Very long texts are searched in
    full. Among rows with the same id, the one with the greatest text is returned. Other columns pass
    through, except those named like the two added columns. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs.drop("removed_words", "removed_spans"))
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    )
    with workspace(docs.sparkSession) as work:
        with workspace(docs.sparkSession) as paragraph_work:
            paragraphs = work.step(
                _find_duplicate_paragraphs(paragraph_work, texts, rules)
            )
        duplicates = paragraphs.frame.selectExpr("*", "stop - start AS paragraph_words")
        if rules.floating:
            duplicates = duplicates.unionByName(
                _find_duplicate_windows(work, texts, rules).selectExpr(
                    "*", "0 AS paragraph_words"
                )
            )
        removal_spans = work.keep(_merge_spans(duplicates))

    deduplicated_text = F.arrow_udf(_cut, "string")(
        F.expr("IF(spans IS NULL, NULL, row.text)"), "spans"
    )
    return (
        join_with_prefilter(
            docs.selectExpr("doc_id", "struct(*) AS row"),
            removal_spans,
            "doc_id",
            "left",
        )
        .withColumn("shortened", deduplicated_text)
        .withColumn(
            "row", F.col("row").withField("text", F.coalesce("shortened", "row.text"))
        )
        .selectExpr(
            "row.*",
            "coalesce(aggregate(spans, 0L, (total, span) -> total + span.stop - span.start), 0) AS removed_words",
            "coalesce(spans, array()) AS removed_spans",
        )
    )


def _find_duplicate_paragraphs(
    work: Workspace, texts: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` of paragraphs whose component also appears in an earlier document."""
    num_bands, _ = rules.banding()
    signature_schema = (
        "doc_id long, start int, stop int, node long, size long, keys binary"
    )
    paragraphs = work.step(
        texts.mapInArrow(
            partial(_compute_paragraph_signatures, rules=rules), signature_schema
        )
    )
    paragraph_spans = paragraphs.frame.drop("keys")

    def extract_band_keys(batches: Batches) -> Iterator[KeyEntries]:
        for batch in batches:
            nodes, first_idx = np.unique(
                column_to_numpy(batch, "node"), return_index=True
            )
            yield KeyEntries(
                unpack_ragged(batch["keys"], np.uint64)[0]
                .reshape(-1, num_bands)[first_idx]
                .ravel(),
                nodes.repeat(num_bands),
            )

    collisions = find_shared_keys(
        paragraphs.frame.select("node", "keys"),
        extract_band_keys,
        paragraphs.rows * num_bands,
    )
    members = (
        paragraph_spans.groupBy("node")
        .agg(*exprs("min(struct(doc_id, start, stop, size)) AS example"))
        .join(
            build_candidate_groups(work, collisions).withColumnRenamed("owner", "node"),
            "node",
        )
        .select("group", "node", "example.*")
    )
    assignments, max_blocks = assign_member_blocks(work, members)
    candidates_by_doc = work.step(
        assignments.groupBy("doc_id").agg(
            *exprs("collect_list(struct(node, start, stop, places)) AS wanted")
        )
    )
    shingle_sets = join_with_prefilter(texts, candidates_by_doc, "doc_id").mapInArrow(
        partial(_shingle_paragraphs, width=rules.shingle_words),
        "node long, places array<struct<group: long, blocks: int>>, tokens binary",
    )
    threshold = as_fraction(rules.threshold)
    components = connect(
        work,
        shingle_sets,
        partial(_verify_pairs, threshold=threshold),
        max_blocks,
        threshold,
    )

    clustered = work.step(
        paragraph_spans.join(components.lookup(), "node", "left").selectExpr(
            "doc_id", "start", "stop", "coalesce(component, node) AS component"
        )
    ).frame
    doc_id_ranges = clustered.groupBy("component").agg(
        *exprs("min(doc_id) AS keeper", "max(doc_id) AS last")
    )
    canonical_docs = work.step(doc_id_ranges.where("keeper < last"))
    return (
        clustered.join(canonical_docs.lookup(), "component")
        .where("doc_id > keeper")
        .select("doc_id", "start", "stop")
    )


def _compute_paragraph_signatures(
    batches: Batches, rules: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the span, shingle set hash (``node``), set size and band keys of each sufficiently long paragraph."""
    num_bands, rows_per_band = rules.banding()
    # Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(num_bands, -1)
        | 1
    )
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        line_bounds = np.union1d(
            words.bounds,
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        )
        long_lines = np.flatnonzero(np.diff(line_bounds) >= rules.min_words)
        starts = line_bounds[long_lines]
        lengths = np.diff(line_bounds)[long_lines]
        shingles, bounds = PhraseHasher(words).shingle_sets(
            starts, lengths, rules.shingle_words
        )

        hashes32, keys = shingles.astype(np.uint32), np.tile(
            np.arange(num_bands, dtype=np.uint64), (len(long_lines), 1)
        )
        for row in multipliers.T:
            min_hashes = [
                np.minimum.reduceat(hashes32 * multiplier, bounds[:-1])
                for multiplier in row
            ]
            keys = mix64(keys) + np.stack(min_hashes, axis=1)
        doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": column_to_numpy(batch, "doc_id")[doc_idx],
                "start": pa.array(starts - words.bounds[doc_idx], pa.int32()),
                "stop": pa.array(starts + lengths - words.bounds[doc_idx], pa.int32()),
                "node": row_sums(shingles, bounds, np.uint64).view(np.int64),
                "size": np.diff(bounds),
                "keys": pack_ragged(
                    mix64(keys).ravel(), np.arange(len(long_lines) + 1) * num_bands
                ),
            }
        )


def _shingle_paragraphs(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the shingle sets of the paragraphs listed in each row's ``wanted`` column."""
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        doc_offsets = words.bounds[
            row_indices(batch["wanted"].value_lengths().to_numpy())
        ]
        start = column_to_numpy(candidates, "start")
        stop = column_to_numpy(candidates, "stop")
        shingle_sets = PhraseHasher(words).shingle_sets(
            doc_offsets + start, stop - start, width
        )
        yield candidates.select(["node", "places"]).append_column(
            "tokens", pack_ragged(*shingle_sets)
        )


def _verify_pairs(tile: Tile, threshold: Fraction) -> Iterator[Pairs]:
    """Yield the tile's pairs whose exact similarity meets the threshold, skipping pairs already connected."""
    sets, is_self_join = tile.sets, tile.right is None
    for member in tile.left[:-1] if is_self_join else tile.left:
        candidates = tile.left[member + 1 :] if is_self_join else tile.right
        candidates = candidates[tile.root[candidates] != tile.root[member]]
        if len(candidates):
            left = np.full(len(candidates), member)
            is_similar = meets_jaccard_threshold(
                sets.overlap(left, candidates),
                sets.sizes[member],
                sets.sizes[candidates],
                threshold,
            )
            yield left[is_similar], candidates[is_similar]


def _find_duplicate_windows(
    work: Workspace, texts: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` of each ``min_words``-word window also found in an earlier document."""
    width = rules.min_words
    windows_per_band = max(width // 4, 1)

    def extract_band_keys(batches: Batches) -> Iterator[KeyEntries]:
        for batch in rebatch_by_text_size(batches):
            windows = _Windows(batch["text"], width)
            run_starts = find_run_bounds(windows.band, windows.doc)[:-1]
            yield KeyEntries(
                windows.band[run_starts],
                column_to_numpy(batch, "doc_id")[windows.doc[run_starts]],
            )

    def hash_candidate_windows(batches: Batches) -> Iterator[KeyEntries]:
        for batch in rebatch_by_text_size(batches):
            windows = _Windows(batch["text"], width)
            run_bounds = find_run_bounds(windows.band)
            is_candidate = np.isin(
                windows.band[run_bounds[:-1]].view(np.int64),
                list_to_ragged(batch["bands"])[0],
            ).repeat(np.diff(run_bounds))
            starts = windows.first[is_candidate]
            doc_idx = windows.doc[is_candidate]
            positions = starts - windows.words.bounds[doc_idx]
            yield KeyEntries(
                windows.phrases.hashes(starts, width),
                column_to_numpy(batch, "doc_id")[doc_idx],
                positions,
            )

    shared_bands = work.step(
        find_shared_keys(
            texts,
            extract_band_keys,
            text_bytes(texts) // _BYTES_PER_WORD // windows_per_band,
        )
        .groupBy(F.col("owner").alias("doc_id"))
        .agg(*exprs("collect_list(key) AS bands")),
        bands="sum(size(bands))",
    )
    expected_entries = (shared_bands.metrics["bands"] or 0) * windows_per_band
    return (
        find_shared_keys(
            join_with_prefilter(texts, shared_bands, "doc_id").sortWithinPartitions(
                "doc_id"
            ),
            hash_candidate_windows,
            expected_entries,
        )
        .where("NOT first")
        .selectExpr(
            "owner AS doc_id", "position AS start", f"position + {width} AS stop"
        )
    )


class _Windows:
    """All sliding windows of ``width`` words, each with its document, first word and minimum half-width shingle hash."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.words = Words.of(texts)
        self.phrases = PhraseHasher(self.words)
        counts = np.maximum(self.words.counts - width + 1, 0)
        self.doc, self.first = row_indices(counts), concat_ranges(
            self.words.bounds[:-1], counts
        )

        shingle_width = (width + 1) // 2
        min_hashes = self.phrases.hashes(
            np.arange(len(self.words.starts) - shingle_width + 1), shingle_width
        )
        covered = 1
        while step := min(covered, width - shingle_width + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        self.band = min_hashes[self.first]


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Return one row per document with its duplicate ranges merged into sorted, disjoint ``spans``."""

    def merge_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, doc_bounds in rebatch_by_key(batches, "doc_id"):
            doc_offsets = row_indices(np.diff(doc_bounds)) << 32
            start_order = np.argsort(doc_offsets + column_to_numpy(batch, "start"))
            start, stop = doc_offsets + column_to_numpy(batch, "start")[
                start_order
            ], np.sort(doc_offsets + column_to_numpy(batch, "stop"))
            is_span_start = np.append(True, start[1:] > stop[:-1])
            paragraph_words = np.add.reduceat(
                column_to_numpy(batch, "paragraph_words")[start_order],
                np.flatnonzero(is_span_start),
            )
            fields = [
                values.astype(np.int32)
                for values in (
                    start[is_span_start],
                    stop[np.roll(is_span_start, -1)],
                    paragraph_words,
                )
            ]
            spans = pa.ListArray.from_arrays(
                find_run_bounds(doc_offsets[is_span_start]),
                pa.StructArray.from_arrays(fields, type=_SPAN_TYPE),
            )
            yield pa.record_batch(
                {
                    "doc_id": column_to_numpy(batch, "doc_id")[doc_bounds[:-1]],
                    "spans": spans,
                }
            )

    return (
        duplicates.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(merge_partition, f"doc_id long, spans {_SPANS_DDL}")
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, keeping the whitespace on whichever side of a span has more line breaks."""
    deduplicated_texts = []
    for batch in rebatch_by_text_size(
        [pa.record_batch({"text": texts, "spans": spans})]
    ):
        words = Words.of(batch["text"], lower=False)
        for doc_idx, doc_spans in enumerate(batch["spans"].to_pylist()):
            deduplicated_texts.append(
                doc_spans
                and b"".join(_iter_retained_segments(words, doc_idx, doc_spans))
            )
    return pa.array(deduplicated_texts, pa.binary()).view(pa.string())


def _iter_retained_segments(
    words: Words, doc_idx: int, spans: list[dict[str, int]]
) -> Iterator[bytes]:
    doc_start, doc_stop = words.bounds[doc_idx : doc_idx + 2]
    byte_offsets = [words.offsets[doc_idx]]
    for span in spans:
        start = doc_start + span["start"]
        stop = doc_start + span["stop"]
        left = words.ends[start - 1] if start > doc_start else words.offsets[doc_idx]
        right = words.starts[stop] if stop < doc_stop else words.offsets[doc_idx + 1]
        if start > doc_start and stop < doc_stop:
            space_before = words.data[left : words.starts[start]]
            space_after = words.data[words.ends[stop - 1] : right]
            if space_before.tobytes().count(b"\n") >= space_after.tobytes().count(
                b"\n"
            ):
                left += len(space_before)
            else:
                right -= len(space_after)
        byte_offsets += [left, right]
    for start, stop in list(pairwise([*byte_offsets, words.offsets[doc_idx + 1]]))[::2]:
        yield words.data[start:stop].tobytes()
