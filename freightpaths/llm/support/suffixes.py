"""Suffix arrays over word IDs, and the auxiliary arrays needed to emulate a suffix tree."""

from __future__ import annotations

import numpy as np

from freightpaths.llm.support.arrays import find_run_bounds

#: Separator word ID that never matches, not even itself. All other IDs are non-negative.
SENTINEL = -1

_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return all non-sentinel positions, sorted by their suffix up to the next sentinel.

    ``word_ids`` must end with a sentinel. Uses prefix doubling: suffixes tied on their first ``prefix_len``
    words are ordered by the rank of the remaining suffix. Each sentinel has a unique rank, which breaks all ties.
    """
    rank = np.arange(-len(word_ids), 0)
    suffix_array = np.flatnonzero(word_ids != SENTINEL)
    tied = np.arange(len(suffix_array))
    sort_key = word_ids[suffix_array].astype(np.int64)
    prefix_len = 1
    while len(tied):
        sort_order = np.argsort(sort_key)
        suffix_array[tied] = positions = suffix_array[tied[sort_order]]
        bounds = find_run_bounds(sort_key[sort_order])
        run_lengths = np.diff(bounds)
        rank[positions] = tied[bounds[:-1]].repeat(run_lengths)
        still_tied = (run_lengths > 1).repeat(run_lengths)
        tied = tied[still_tied]
        positions = positions[still_tied]
        sort_key = (rank[positions] << 32) + rank[positions + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array


def common_lengths(
    left: np.ndarray, left_at: np.ndarray, right: np.ndarray, right_at: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in words, for each pair of positions in two sequences.

    ``left`` must end with a sentinel, and ``right`` with a sentinel or a word absent from ``left``. Words
    are compared in blocks of doubling width, so the cost is proportional to the match lengths.
    """
    lengths = np.zeros(len(left_at), np.int64)
    active_pairs, width = np.arange(len(left_at)), 1
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + np.arange(width)
        left_words = left[
            np.minimum(left_at[active_pairs, None] + offsets, len(left) - 1)
        ]
        right_words = right[
            np.minimum(right_at[active_pairs, None] + offsets, len(right) - 1)
        ]
        mismatches = (left_words != right_words) | (left_words == SENTINEL)
        has_mismatch = mismatches.any(axis=1)
        lengths[active_pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active_pairs = active_pairs[~has_mismatch]
        width = min(2 * width, _COMPARISON_BATCH_SIZE // (len(active_pairs) + 1) + 1)
    return lengths


def build_lcp_array(word_ids: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, with a zero at both ends.

    If both suffixes are preceded by the same word, the LCP is one less than at that word. Only the remaining
    (irreducible) values are computed directly, and they sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    first_words = word_ids[suffix_array]
    match_idx = np.flatnonzero(first_words[1:] == first_words[:-1])
    suffix = suffix_array[match_idx + 1]
    previous = suffix_array[match_idx]
    irreducible = (word_ids[suffix - 1] != word_ids[previous - 1]) | (
        word_ids[suffix - 1] == SENTINEL
    )
    match_end = np.zeros(len(word_ids), np.int64)
    match_end[suffix[irreducible]] = (
        suffix[irreducible]
        + 1
        + common_lengths(
            word_ids, suffix[irreducible] + 1, word_ids, previous[irreducible] + 1
        )
    )
    lcp = np.zeros(len(suffix_array) + 1, np.int64)
    lcp[match_idx + 1] = np.maximum.accumulate(match_end)[suffix] - suffix
    return lcp


def find_next_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is below the corresponding limit.

    The last value must be below every limit. Each search ascends a tree of block minima until a block
    contains a match and then descends into it, so it takes time logarithmic in the distance covered.
    """
    indices, levels = starts.copy(), []
    active, block = np.arange(len(starts)), starts
    while len(active):
        has_match = values[block] < limits[active]
        indices[active[has_match]] = block[has_match]
        levels.append((values, active[has_match]))
        active = active[~has_match]
        block = (block[~has_match] + 1) >> 1
        values = np.append(np.minimum(values[:-1:2], values[1::2]), values[-1])
    for values, matched in reversed(levels):
        left_child = 2 * indices[active]
        indices[active] = left_child + (values[left_child] >= limits[active])
        active = np.concatenate([active, matched])
    return indices
