"""Detect and collapse periodic runs (tandem repeats) in text, as found in spam and looping model output.

Uses Stoye and Gusfield's test for branching squares on an enhanced suffix array (Abouelhoda, Kurtz
and Ohlebusch, 2004). A square is a phrase that occurs twice in a row. It is branching if the next
word breaks the pattern, which holds if and only if the suffixes starting at its two halves are in
different children of an LCP interval whose depth equals the phrase length. Only the suffixes in the
smaller child need checking, so the search is O(n log n) for periods of any length.

Every run ends in a branching square, and left-rotating that square finds the start of the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.functions.expressions import literal
from freightpaths.llm.support.arrays import (
    lengths_to_bounds,
    row_indices,
    pack_ragged,
    slice_by_weight,
    concat_ranges,
    find_run_bounds,
    rebatch_by_text_size,
)
from freightpaths.llm.support.suffixes import (
    SENTINEL,
    common_lengths,
    build_lcp_array,
    find_next_below,
    build_suffix_array,
)
from freightpaths.llm.support.words import Words

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"runs": pa.list_(_RUN_TYPE), "dropped_words": pa.int64(), "collapsed": pa.string()}
)
_RESULT_DDL = "runs array<struct<start: long, length: long, period: long>>, dropped_words long, collapsed string"
_SUFFIXES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Thresholds a periodic span must meet to count as a run."""

    min_words: int = 24
    #: Minimum ratio of a run's length to its period.
    min_exponent: float = 3

    def __post_init__(self) -> None:
        if not self.min_exponent >= 2:
            raise ValueError("a run has its period at least twice")


def collapse_runs(
    docs: DataFrame, rules: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Collapse each run in ``text`` to its first period, and add ``runs`` and ``dropped_words`` columns.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span,
    described by its smallest ``period``, its 0-based ``start`` in the original text and its
    ``length``. Runs are sorted by start and period and may overlap. A word is removed, along with
    its preceding whitespace, if it lies in any run beyond that run's first period. The rest of the
    text is unchanged.

    Null, blank and short texts have no runs. Very long texts are not chunked and need about 200 bytes
    per word. Rows, including duplicates, are processed independently with no shuffle. Existing ``runs``
    and ``dropped_words`` columns are replaced; others are passed through. Empty input returns no rows.
    """
    # Marked nondeterministic so that a filter on the result does not make Spark evaluate the UDF twice.
    collapse_udf = F.arrow_udf(
        lambda texts: _collapse_batch(texts, rules), _RESULT_DDL
    ).asNondeterministic()
    return (
        docs.drop("runs", "dropped_words")
        .select(
            F.struct("*").alias("row"),
            collapse_udf(F.col("text").cast("string")).alias("found"),
        )
        .withColumn(
            "row",
            F.col("row").withField("text", F.coalesce("found.collapsed", "row.text")),
        )
        .select("row.*", "found.runs", "found.dropped_words")
    )


def build_run_report(
    docs: DataFrame, rules: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Summarize the result of :func:`collapse_runs` for each row.

    Reports ``doc_id``, ``n_runs`` and the run with the highest exponent (length / period), using the
    first on ties and nulls if there are no runs. ``runs_sha256`` hashes one line per run, and
    ``collapsed_sha256`` hashes the remaining words joined by single spaces.
    """
    best_run_expr = (
        "aggregate(runs, get(runs, 0),"
        " (best, run) -> IF(run.length * best.period > best.length * run.period, run, best))"
    )
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    whitespace_pattern = literal(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
    return (
        collapse_runs(docs.select("doc_id", "text"), rules)
        .selectExpr("*", f"{best_run_expr} AS best")
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length DIV best.period AS exponent_milli",
            f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
            f"sha2(trim(regexp_replace(coalesce(text, ''), {whitespace_pattern}, ' ')), 256) AS collapsed_sha256",
            "dropped_words",
        )
    )


def find_runs(words: np.ndarray) -> np.ndarray:
    """The starts, lengths and periods, as three rows, of all runs that have their period at least twice.

    The word numbers begin and end with a gap. Of the squares that end at one place, the shortest is
    rotated first. Those that fit into its run only repeat it with a multiple of the period and merge
    into it unrotated, which keeps a text of one repeated word from taking quadratic time.
    """
    end, period = np.hstack(
        [np.zeros((2, 0), np.int64), *_iter_branching_squares(words)]
    )
    order = np.lexsort((period, end))
    end, period = end[order], period[order]
    reversed_words = words[::-1]
    runs = [np.zeros((3, 0), np.int64)]
    while len(end):
        bounds = find_run_bounds(end)
        stop = end[bounds[:-1]]
        min_period = period[bounds[:-1]]
        midpoint = len(words) - stop + min_period
        length = 2 * min_period + common_lengths(
            reversed_words, midpoint, reversed_words, midpoint + min_period
        )
        runs.append(np.stack([stop - length, length, min_period]))
        exceeds_run = 2 * period > length.repeat(np.diff(bounds))
        end = end[exceeds_run]
        period = period[exceeds_run]
    all_runs = np.hstack(runs)
    return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]


def _iter_branching_squares(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the end positions and periods of all branching squares, in batches of bounded size.

    An LCP interval is split wherever the LCP array equals its depth. At each split, the next child is
    compared with all preceding children, so intervals never need to be materialized as tree nodes.
    """
    suffix_array = build_suffix_array(words)
    lcp = build_lcp_array(words, suffix_array)
    ranks = np.full(len(words), -1)
    ranks[suffix_array] = np.arange(len(suffix_array))
    split = np.flatnonzero(lcp)
    depth = lcp[split]
    low = len(suffix_array) - find_next_below(
        lcp[::-1], len(suffix_array) - split + 1, depth
    )
    high = find_next_below(lcp, split + 1, depth + 1)

    left_smaller = split - low < high - split
    smaller_start = np.where(left_smaller, low, split)
    larger_start = np.where(left_smaller, split, low)
    smaller_size = np.minimum(split - low, high - split)
    larger_size = np.maximum(split - low, high - split)
    for batch in slice_by_weight(smaller_size, _SUFFIXES_AT_ONCE):
        counts = smaller_size[batch]
        suffix = suffix_array[concat_ranges(smaller_start[batch], counts)]
        period, start, size = (
            values[batch].repeat(counts)
            for values in (depth, larger_start, larger_size)
        )
        for candidate in (suffix + period, suffix - period):
            offset = ranks.take(candidate, mode="clip") - start
            matches = np.flatnonzero((offset >= 0) & (offset < size))
            yield np.stack(
                [
                    np.maximum(suffix[matches], candidate[matches]) + period[matches],
                    period[matches],
                ]
            )


def _collapse_batch(texts: pa.Array, rules: PeriodicRunConfig) -> pa.Array:
    """Return each text's runs, dropped word count and collapsed text (null if unchanged)."""
    results = [pa.array([], _RESULT_TYPE)]
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
        words = Words.of(batch["text"], lower=False)
        runs = find_runs(_encode_words(words))
        start, length, period = runs[
            :, runs[1] >= np.maximum(rules.min_words, rules.min_exponent * runs[2])
        ]
        start = start - 1
        bounds = np.searchsorted(start, words.bounds)
        run_structs = pa.StructArray.from_arrays(
            [start - words.bounds[row_indices(np.diff(bounds))], length, period],
            type=_RUN_TYPE,
        )
        fields = [
            pa.ListArray.from_arrays(bounds, run_structs),
            *_remove_spans(words, start + period, start + length),
        ]
        results.append(pa.StructArray.from_arrays(fields, type=_RESULT_TYPE))
    return pa.concat_arrays(results)


def _encode_words(words: Words) -> np.ndarray:
    """Encode words as integer ids between two sentinels. Texts never share ids, which prevents cross-text matches."""
    offsets = np.append(np.stack([words.starts, words.ends], axis=1), len(words.data))
    word_bytes = pack_ragged(words.data, offsets).take(
        np.arange(0, len(offsets) - 1, 2)
    )
    return np.concatenate(
        [
            [SENTINEL],
            row_indices(words.counts) << 32
            | word_bytes.dictionary_encode().indices.to_numpy(),
            [SENTINEL],
        ]
    )


def _remove_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Remove possibly overlapping word spans. Return the dropped word counts and remaining texts (null if unchanged)."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = starts > np.append(-1, stops)[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    span_bounds = np.searchsorted(starts, words.bounds)
    n_dropped = np.diff(lengths_to_bounds(stops - starts)[span_bounds])

    byte_starts = words.ends[starts - 1]
    byte_lengths = words.ends[stops - 1] - words.ends[starts - 1]
    remaining = pack_ragged(
        np.delete(words.data, concat_ranges(byte_starts, byte_lengths)),
        words.offsets - lengths_to_bounds(byte_lengths)[span_bounds],
    )
    return n_dropped, remaining.view(pa.string()).take(
        pa.array(np.arange(len(remaining)), mask=n_dropped == 0)
    )
