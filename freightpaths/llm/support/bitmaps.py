"""Bitmap-encoded token sets for vectorized computation of exact pairwise overlaps."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from freightpaths.llm.support.arrays import (
    lengths_to_bounds,
    slice_by_weight,
    concat_ranges,
    row_sums,
)

#: Maximum total size, in bits, of the bitmaps in one collection.
BITMAP_BITS = 1 << 26

_WORD_BATCH_SIZE = 1 << 18


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that boundary cases use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def meets_jaccard_threshold(
    overlap: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return whether sets with the given sizes and overlap have a Jaccard similarity of at least ``threshold``."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


def common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits set in both ``left`` and ``right``, row by row."""
    return np.bitwise_count(left & right).sum(axis=1, dtype=np.int64)


class TokenBitmaps:
    """A collection of sets, built from a ragged array of distinct tokens.

    Tokens that occur in only one set cannot add to an overlap and are only counted in ``sizes``. The others
    get one bit each, by descending frequency. Any beyond the bitmap capacity are ``spilled`` to a sorted array.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        self.sizes = np.diff(bounds)
        num_sets = len(self.sizes)
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        shared_ids = np.flatnonzero(frequencies > 1)
        rank = np.full(len(frequencies), -1, np.int32)
        rank[shared_ids[np.argsort(-frequencies[shared_ids])]] = np.arange(
            len(shared_ids)
        )
        bit_idx = rank[token_ids]
        set_idx = np.repeat(np.arange(num_sets, dtype=np.int32), self.sizes)

        self.bits = np.zeros(
            (num_sets, min(len(shared_ids), BITMAP_BITS // num_sets) // 64 + 1),
            np.uint64,
        )
        is_spilled = bit_idx >= 64 * self.bits.shape[1]
        in_bitmap = (bit_idx >= 0) & ~is_spilled
        word_idx = set_idx[in_bitmap] * self.bits.shape[1] + (bit_idx[in_bitmap] >> 6)
        np.add.at(
            self.bits.ravel(),
            word_idx,
            np.uint64(1) << (bit_idx[in_bitmap] & 63).astype(np.uint64),
        )
        self.spilled = np.bincount(set_idx[is_spilled], minlength=num_sets)
        self._spills = np.sort(
            set_idx[is_spilled].astype(np.int64) << 32 | bit_idx[is_spilled]
        )

    @property
    def pairs_at_once(self) -> int:
        """Number of pairs that can be compared in one batch using a few megabytes of memory."""
        return _WORD_BATCH_SIZE // self.bits.shape[1] + 1

    def overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of set indices."""
        return common_bits(self.bits[left], self.bits[right]) + self.spilled_overlap(
            left, right
        )

    def spilled_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the spilled tokens shared by each pair, which the bitmaps do not include."""
        overlaps = np.zeros(len(left), np.int64)
        if len(self._spills):
            starts = lengths_to_bounds(self.spilled)
            for pair_slice in slice_by_weight(self.spilled[left], _WORD_BATCH_SIZE):
                counts = self.spilled[left[pair_slice]]
                left_keys = self._spills[
                    concat_ranges(starts[left[pair_slice]], counts)
                ]
                probe_keys = left_keys + np.repeat(
                    (right[pair_slice] - left[pair_slice]) << 32, counts
                )
                found_keys = self._spills.take(
                    np.searchsorted(self._spills, probe_keys), mode="clip"
                )
                overlaps[pair_slice] = row_sums(
                    found_keys == probe_keys, lengths_to_bounds(counts)
                )
        return overlaps
