"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a suffix array over one shard of training words at a time and binary-searches it
for the suffixes of the benchmark items. Suffixes that start with the same window of words share that
part of the search, and the resulting range identifies the matched words. The search then continues in
each document's subrange to find the item's longest match in that document. This avoids a Cartesian
product when many items share a prefix that a document repeats.

The corpus is never shuffled; the benchmark is broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import (
    Batches,
    lengths_to_bounds,
    row_indices,
    slice_by_weight,
    concat_ranges,
    row_sums,
    find_run_bounds,
    rebatch_by_text_size,
)
from freightpaths.llm.support.suffixes import (
    SENTINEL,
    common_lengths,
    build_suffix_array,
)
from freightpaths.llm.support.tables import ROW_KEY, deduplicate_by_id, exclude_rows
from freightpaths.llm.support.words import ALPHANUMERIC, Words
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import store
from freightpaths.runtime.workspace import workspace

#: Approximate size of the training text covered by one suffix array.
SHARD_BYTES = 4 << 20
#: Approximate size of each broadcast benchmark block. Every block requires one pass over the corpus.
BLOCK_BYTES = 16 << 20

_MATCH_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, n_words long, hits array<struct<start: long, stop: long>>,"
    " matches array<struct<doc_start: long, length: long, item_id: string, item_start: long>>"
)
_SEARCH_BATCH_SIZE = 1 << 18
# Benchmark word ids start at 0. In training text, out-of-vocabulary words and document ends map to
# SENTINEL. Items end with a different sentinel so that an item's end never matches.
_ITEM_END_SENTINEL = SENTINEL - 1


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return one row per document describing its verbatim overlap with the benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A match is a common run of at least ``window`` words, or an entire item if the item is shorter.
    Positions are zero-based word offsets. In addition to ``doc_id`` and ``n_words``, the result has:

    - ``n_hit``, the number of matched words, their spans as ``hits``, and ``contaminated`` if there are any;
    - ``n_items`` and ``items_sha256``, the count and digest of the matched ids, sorted as strings;
    - ``matches``, with one longest match per matched item, and ``longest_match``, the maximum match length.

    Null text has no words and matches nothing, and long texts are searched in full. Items that share
    an id count as one; items with a null id produce hits but are not counted. Documents are
    deduplicated by id, keeping the greatest text; those with a null id each get their own row.
    Other columns are ignored, and empty input returns no rows.
    """
    matches_df = _find_matches(
        deduplicate_by_id(docs.select("doc_id", "text")),
        benchmark,
        window,
        with_matches=True,
    )
    n_hit_expr = (
        "aggregate(hits, named_struct('words', 0L, 'stop', 0L), (seen, hit) -> named_struct("
        "'words', seen.words + greatest(hit.stop - greatest(hit.start, seen.stop), 0), "
        "'stop', greatest(hit.stop, seen.stop)), seen -> seen.words)"
    )
    return matches_df.selectExpr(
        "*", "array_sort(array_distinct(array_compact(matches.item_id))) AS items"
    ).selectExpr(
        "row_key.doc_id",
        "n_words",
        f"{n_hit_expr} AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hits) > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
        "hits",
        "sort_array(matches) AS matches",
    )


def longest_matches(report: DataFrame) -> DataFrame:
    """Return each item's longest match from :func:`build_contamination_report`, breaking ties by lowest ``doc_id``."""
    return (
        report.selectExpr("doc_id", "inline(matches)")
        .groupBy("item_id")
        .agg(
            *exprs(
                "min(struct(-length AS shortness, doc_id, doc_start, item_start)) AS best"
            )
        )
        .selectExpr(
            "item_id",
            "-best.shortness AS length",
            "best.item_start",
            "best.doc_id",
            "best.doc_start",
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop rows with a benchmark match, as defined by :func:`build_contamination_report`, keeping all columns.

    Each row is checked on its own full text, even if its id is null or duplicated. An empty
    benchmark removes nothing, and empty input returns no rows.
    """
    matches_df = _find_matches(docs, benchmark, window, with_matches=False)
    with workspace(docs.sparkSession) as work:
        return exclude_rows(
            docs, work.keep(matches_df.where("size(hits) > 0").select("row_key"))
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, with_matches: bool
) -> DataFrame:
    """Return each row's ``row_key``, ``n_words``, sorted ``hits`` and ``matches`` (empty unless ``with_matches``)."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .where("text <> ''")
        .distinct()
    )
    benchmark_bytes = (
        items.selectExpr(
            "sum(octet_length(concat_ws('', item_id, text)) + 32)"
        ).first()[0]
        or 1
    )
    n_blocks = ceil(benchmark_bytes / BLOCK_BYTES)
    texts = docs.selectExpr(ROW_KEY, "string(text) AS text")

    def search(block: int) -> DataFrame:
        block_items = items.where(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        )
        return _search_block(texts, block_items, window, with_matches)

    if n_blocks == 1:
        return search(0)
    array_columns = ["hits", "matches"]
    other_blocks_df = union_by_name(
        store(search(block).where("size(hits) > 0")).frame
        for block in range(1, n_blocks)
    )
    extra_matches_df = (
        other_blocks_df.distinct()
        .groupBy("row_key")
        .agg(
            *exprs(
                *(
                    f"flatten(collect_list({name})) AS more_{name}"
                    for name in array_columns
                )
            )
        )
    )
    merge_exprs = (
        f"sort_array(concat({name}, coalesce(more_{name}, array()))) AS {name}"
        for name in array_columns
    )
    return (
        search(0)
        .join(extra_matches_df, "row_key", "left")
        .selectExpr("row_key", "n_words", *merge_exprs)
    )


def _search_block(
    texts: DataFrame, items: DataFrame, window: int, with_matches: bool
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        benchmark = _BenchmarkIndex(broadcast_items.value, window)
        for batch in rebatch_by_text_size(batches, SHARD_BYTES):
            word_ids, counts = map(
                np.concatenate,
                zip(
                    *(
                        benchmark.numbers_of(chunk["text"])
                        for chunk in rebatch_by_text_size([batch])
                    )
                ),
            )
            shard = _Shard(word_ids, counts, benchmark)
            hits_batch = pa.record_batch(
                {"row_key": batch["row_key"], "n_words": counts, "hits": shard.hits()}
            )
            for doc_slice, matches in shard.longest_matches(with_matches):
                yield hits_batch[doc_slice].append_column("matches", matches)

    return texts.mapInArrow(search_partition, _MATCH_SCHEMA)


class _BenchmarkIndex:
    """Benchmark items as one sequence of word ids, with an index of the suffixes long enough to match.

    Suffixes are grouped by their leading window: window ``w`` has ``widths[w]`` words and is the
    prefix of the suffixes from ``window_bounds[w]`` to the next bound.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        word_ids, hashes = pd.factorize(words.hashes(), sort=True)
        self._vocabulary = pd.Index(hashes)
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self.words, self.item_starts = _append_sentinels(
            word_ids, words.counts, _ITEM_END_SENTINEL
        )

        min_match_lengths = np.minimum(words.counts, window)
        suffix_counts = np.where(
            min_match_lengths > 0, words.counts - min_match_lengths + 1, 0
        )
        suffixes = concat_ranges(self.item_starts[:-1], suffix_counts)
        widths = min_match_lengths.repeat(suffix_counts)
        sort_keys = [
            self.words[suffixes + np.minimum(depth, widths)]
            for depth in range(widths.max(initial=1))
        ]
        window_order = np.lexsort(sort_keys)
        self.suffixes = suffixes[window_order]
        self.window_bounds = find_run_bounds(*(key[window_order] for key in sort_keys))
        self.widths = widths[window_order][self.window_bounds[:-1]]

    def numbers_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' benchmark word ids (-1 if out of vocabulary) and the word count of each text."""
        words = Words.of(texts, ALPHANUMERIC)
        return self._vocabulary.get_indexer(words.hashes()), words.counts


class _Shard:
    """A shard of training texts with all benchmark window occurrences, sorted by document, window and suffix order."""

    def __init__(
        self, word_ids: np.ndarray, counts: np.ndarray, benchmark: _BenchmarkIndex
    ) -> None:
        self._test = benchmark
        self._words, self._doc_starts = _append_sentinels(word_ids, counts, SENTINEL)
        order = build_suffix_array(self._words)
        low, high = self._window_ranges(order)
        positions = order[concat_ranges(low, high - low)]
        doc_indices = np.searchsorted(self._doc_starts, positions, side="right") - 1
        doc_order = np.argsort(doc_indices, kind="stable")
        self._at = positions[doc_order]
        self._doc = doc_indices[doc_order]
        self._window = row_indices(high - low)[doc_order]

    def hits(self) -> pa.Array:
        """Merge each text's matched windows into disjoint spans."""
        start = np.sort(self._at)
        stop = np.sort(self._at + self._test.widths[self._window])
        is_span_start = start > np.append(-1, stop)[:-1]
        doc_offsets = self._doc_starts[self._doc[is_span_start]]
        spans = pa.StructArray.from_arrays(
            [
                start[is_span_start] - doc_offsets,
                stop[np.roll(is_span_start, -1)] - doc_offsets,
            ],
            ["start", "stop"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(start[is_span_start], self._doc_starts), spans
        )

    def longest_matches(self, with_matches: bool) -> Iterator[tuple[slice, pa.Array]]:
        """Yield the longest match per document and item in batches, or empty lists if ``with_matches`` is false."""
        benchmark = self._test
        group_bounds = find_run_bounds(self._doc, self._window)[
            : None if with_matches else 1
        ]
        group_docs = self._doc[group_bounds[:-1]]
        group_windows = self._window[group_bounds[:-1]]
        prev_words = self._words[self._at[: group_bounds[-1]] - 1]
        min_prev, max_prev = (
            ufunc.reduceat(prev_words, group_bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        common_prev_words = np.where(min_prev == max_prev, min_prev, SENTINEL)
        suffix_counts = np.diff(benchmark.window_bounds)[group_windows]

        doc_bounds = np.searchsorted(group_docs, np.arange(len(self._doc_starts)))
        for doc_slice in slice_by_weight(
            row_sums(suffix_counts, doc_bounds), _SEARCH_BATCH_SIZE
        ):
            groups = np.arange(doc_bounds[doc_slice.start], doc_bounds[doc_slice.stop])
            suffixes = benchmark.suffixes[
                concat_ranges(
                    benchmark.window_bounds[group_windows[groups]],
                    suffix_counts[groups],
                )
            ]
            groups = groups.repeat(suffix_counts[groups])
            # Skip suffixes whose matches all extend to the left, since longer matches contain them.
            is_left_maximal = benchmark.words[suffixes - 1] != common_prev_words[groups]
            suffixes = suffixes[is_left_maximal]
            groups = groups[is_left_maximal]
            positions, lengths = self._closest(
                suffixes, group_bounds[groups], group_bounds[groups + 1]
            )

            item_indices = (
                np.searchsorted(benchmark.item_starts, suffixes, side="right") - 1
            )
            ranked = np.lexsort(
                (suffixes, positions, -lengths, item_indices, group_docs[groups])
            )
            best = ranked[
                find_run_bounds(group_docs[groups][ranked], item_indices[ranked])[:-1]
            ]
            doc_indices = group_docs[groups][best]
            item_indices = item_indices[best]
            fields = {
                "doc_start": positions[best] - self._doc_starts[doc_indices],
                "length": lengths[best],
                "item_id": benchmark.item_ids.take(item_indices),
                "item_start": suffixes[best] - benchmark.item_starts[item_indices],
            }
            bounds = np.searchsorted(
                doc_indices, np.arange(doc_slice.start, doc_slice.stop + 1)
            )
            yield doc_slice, pa.ListArray.from_arrays(
                bounds, pa.record_batch(fields).to_struct_array()
            )

    def _window_ranges(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each window's range in the suffix array, narrowing all ranges together one word at a time."""
        benchmark = self._test
        window_starts = benchmark.suffixes[benchmark.window_bounds[:-1]]
        low = np.zeros(len(window_starts), np.int64)
        high = np.full(len(window_starts), len(order))
        active, depth = np.arange(len(window_starts)), 0
        while len(active):
            targets, shifted_words = (
                benchmark.words[window_starts[active] + depth],
                self._words[depth:],
            )
            low[active] = _bisect(
                low[active],
                high[active],
                lambda ranges, middle: shifted_words[order[middle]] < targets[ranges],
            )
            high[active] = _bisect(
                low[active],
                high[active],
                lambda ranges, middle: shifted_words[order[middle]] <= targets[ranges],
            )
            depth += 1
            active = active[
                (low[active] < high[active]) & (benchmark.widths[active] > depth)
            ]
        return low, high

    def _closest(
        self, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length in words of each benchmark suffix's longest match within its range.

        Binary search visits both neighbours of the suffix's insertion point, and one of them is the longest match.
        """
        positions, lengths = np.zeros((2, len(suffixes)), np.int64)

        def sorts_before(ranges: np.ndarray, middle: np.ndarray) -> np.ndarray:
            corpus_pos = self._at[middle]
            benchmark_pos = suffixes[ranges]
            prefix_lengths = common_lengths(
                self._words, corpus_pos, self._test.words, benchmark_pos
            )
            is_longer = prefix_lengths > lengths[ranges]
            positions[ranges[is_longer]], lengths[ranges[is_longer]] = (
                corpus_pos[is_longer],
                prefix_lengths[is_longer],
            )
            return (
                self._words[corpus_pos + prefix_lengths]
                < self._test.words[benchmark_pos + prefix_lengths]
            )

        _bisect(low, high, sorts_before)
        return positions, lengths


def _append_sentinels(
    word_ids: np.ndarray, counts: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``sentinel`` to each text's word ids, and return the combined array and the texts' new offsets."""
    terminated_ids = np.full(len(word_ids) + len(counts), sentinel, np.int32)
    terminated_ids[np.arange(len(word_ids)) + row_indices(counts)] = word_ids
    return terminated_ids, lengths_to_bounds(counts + 1)


def _bisect(
    low: np.ndarray,
    high: np.ndarray,
    is_before: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run a vectorized binary search for the first index in each range where ``is_before(ranges, indices)`` is false."""
    low, high = low.copy(), high.copy()
    active_ranges = np.flatnonzero(low < high)
    while len(active_ranges):
        middle = (low[active_ranges] + high[active_ranges]) >> 1
        before = is_before(active_ranges, middle)
        low[active_ranges[before]] = middle[before] + 1
        high[active_ranges[~before]] = middle[~before]
        active_ranges = active_ranges[low[active_ranges] < high[active_ranges]]
    return low
