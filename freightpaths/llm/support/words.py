"""Vectorized word tokenization, shingling and hashing over UTF-8 bytes.

Words and word sequences are always compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from freightpaths.llm.support.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    row_sums,
    unpack_ragged,
)

#: An alphabet is a lookup table of the bytes allowed in words. This one allows all but ASCII whitespace.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
#: ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# An odd multiplier, 2^64 divided by the golden ratio, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and word ``bounds[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = True
    ) -> Words:
        """Split texts into maximal runs of ``alphabet`` bytes, optionally lowercasing ASCII. Nulls yield no words."""
        content, offsets = unpack_ragged(texts)
        raw = content.tobytes().lower() if lower else content.tobytes()
        in_word = np.frombuffer(raw.translate(alphabet), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        # Pad the buffer so an 8-byte read from any position stays in bounds.
        return cls(
            np.frombuffer(raw + bytes(8), np.uint8),
            offsets,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.hash_bytes(self.starts, self.ends - self.starts)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash arbitrary byte ranges of ``data``, reading them in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _HASH_BASE
            )

        hashes = hash_chunks(starts, lengths)
        long_ranges = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ranges] - 1) // 8
        range_idx = np.repeat(long_ranges, tail_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_chunks(
            starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
        )
        hashes[long_ranges] += row_sums(
            tail_hashes, lengths_to_bounds(tail_counts), np.uint64
        )
        return hashes


class PhraseHasher:
    """Hashes any span of consecutive words in constant time, using a polynomial rolling hash of the word hashes."""

    def __init__(self, words: Words) -> None:
        num_words = len(words.starts)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            words.hashes() * np.cumprod(np.full(num_words, _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._scale = np.cumprod(np.full(num_words, _INVERSE_HASH_BASE, np.uint64))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the spans of ``lengths`` words beginning at the word indices ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._scale[starts]
        )

    def shingle_sets(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each span's ``width``-word shingles as a ragged array.

        A span shorter than ``width`` yields one shingle, and an empty span yields none.
        """
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        shingles = self.hashes(
            concat_ranges(starts, counts), np.repeat(np.minimum(lengths, width), counts)
        )
        bounds = lengths_to_bounds(counts)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        unique_idx = np.flatnonzero(is_first[:-1])
        return shingles[unique_idx], np.searchsorted(unique_idx, bounds)
