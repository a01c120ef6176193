"""Count greedy WordPiece tokens in linear time, without materializing them.

Uses LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021). The vocabulary is stored as a
byte-level trie. When the next byte has no edge, a failure link leads to the node for the suffix left
after popping the longest matching tokens from the front. Since only counts are needed, each link
stores just the number of popped tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.llm.support.arrays import (
    lengths_to_bounds,
    concat_ranges,
    row_sums,
    find_run_bounds,
    rebatch_by_text_size,
)
from freightpaths.llm.support.words import Words

#: Maximum number of trie nodes per vocabulary. The trie is broadcast, at 56 bytes per node.
MAX_NODES = 1 << 21

_ROOT, _NO_LINK = 0, -1
# Long words are split into parts of about this size for counting.
_PART_BYTES = 32
# Parts still longer than this would stall the vectorized loop, so they are processed individually.
_ALONE_BYTES = 512
_TRANSITION_CACHE_SIZE = 1 << 16
_COUNT_COLUMNS = ["n_words", "n_tokens", "n_unknown"]


def read_vocabulary(path: str | Path) -> list[bytes]:
    """Read tokens from a ``.tiktoken`` rank file, or a text file with one per line and ``##`` marking continuations."""
    lines = Path(path).read_bytes().splitlines()
    if Path(path).suffix == ".tiktoken":
        return [base64.b64decode(line.split()[0]) for line in lines if line]
    return [
        line[2:] if line.startswith(b"##") else b" " + line for line in lines if line
    ]


@dataclass(frozen=True)
class WordPieceAutomaton:
    """Vocabulary trie, with nodes numbered breadth-first so that each node's children are consecutive.

    Each node has four 64-bit words in ``edges``, with one bit per byte value. ``first_child`` holds the
    first child encoded by each of them. ``joined[a, b]`` is true if any token contains the byte bigram ``a, b``.
    """

    edges: np.ndarray
    first_child: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    joined: np.ndarray
    word_start: int

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> WordPieceAutomaton:
        """Build the automaton from a vocabulary whose word-initial tokens start with a space."""
        vocabulary = set(vocabulary)
        prefixes = {
            b"",
            b" ",
            *(token[:end] for token in vocabulary for end in range(1, len(token) + 1)),
        }
        if len(prefixes) > MAX_NODES:
            raise ValueError(f"the vocabulary needs more than {MAX_NODES} trie nodes")
        labels = sorted(sorted(prefixes), key=len)
        node_ids = {label: node for node, label in enumerate(labels)}

        edges = [0] * (4 * len(labels))
        failure = [_NO_LINK] * len(labels)
        popped = [0] * len(labels)
        for node, label in enumerate(labels[1:], 1):
            parent, byte = node_ids[label[:-1]], label[-1:]
            edges[4 * parent + byte[0] // 64] |= 1 << byte[0] % 64
            if label in vocabulary:
                failure[node], popped[node] = _ROOT, 1
                continue
            fallback = failure[parent]
            pop_count = popped[parent]
            while fallback != _NO_LINK and labels[fallback] + byte not in node_ids:
                fallback, pop_count = failure[fallback], pop_count + popped[fallback]
            if fallback != _NO_LINK:
                failure[node], popped[node] = (
                    node_ids[labels[fallback] + byte],
                    pop_count,
                )

        edge_bits = np.array(edges, np.uint64)
        first_child = (
            1 + lengths_to_bounds(np.bitwise_count(edge_bits).astype(np.int64))[:-1]
        )
        has_bigram = np.zeros((256, 256), bool)
        bigrams = b"".join(label[-2:] for label in labels if len(label) > 1)
        has_bigram.ravel()[np.frombuffer(bigrams, ">u2")] = True
        link_arrays = (
            np.array(values, np.int32) for values in (first_child, failure, popped)
        )
        return cls(edge_bits, *link_arrays, has_bigram, node_ids[b" "])

    def count(self, words: Words) -> np.ndarray:
        """Return each word's token count, or 0 if greedy matching cannot tokenize it.

        Matching always restarts between two bytes that are not adjacent in any token. Long words are
        split at these points, so that text without spaces also yields enough parts to vectorize.
        """
        long_words = np.flatnonzero(words.ends - words.starts > 2 * _PART_BYTES)
        positions = concat_ranges(
            words.starts[long_words] + 1, (words.ends - words.starts)[long_words] - 1
        )
        split_candidates = positions[
            ~self.joined[words.data[positions - 1], words.data[positions]]
        ]
        split_points = split_candidates[
            find_run_bounds(split_candidates // _PART_BYTES)[:-1]
        ]
        insert_idx = np.searchsorted(words.starts, split_points)
        start_nodes = np.insert(
            np.full(len(words.starts), self.word_start), insert_idx, _ROOT
        )
        starts = np.insert(words.starts, insert_idx, split_points)
        ends = np.insert(words.ends, insert_idx - 1, split_points)
        counts = self._count_parts(words.data, starts, ends, start_nodes)
        bounds = np.append(np.flatnonzero(start_nodes != _ROOT), len(start_nodes))
        return np.where(row_sums(counts == 0, bounds) > 0, 0, row_sums(counts, bounds))

    def _count_parts(
        self, data: np.ndarray, pos: np.ndarray, end: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in each byte range, starting from its ``node``. Vectorized across ranges."""
        part_idx, counts, num_tokens = (
            np.arange(len(pos)),
            np.zeros(len(pos), np.int64),
            np.zeros(len(pos), np.int64),
        )
        is_long = end - pos > _ALONE_BYTES
        long_parts = np.stack(
            [values[is_long] for values in (part_idx, pos, end, node, num_tokens)]
        )
        if is_long.any():
            part_idx, pos, end, node, num_tokens = (
                values[~is_long] for values in (part_idx, pos, end, node, num_tokens)
            )
        # A vectorized step costs as much for a few parts as for hundreds, so finish the last few individually.
        while len(part_idx) > 16:
            byte = data[pos]
            slot = 4 * node + (byte >> 6)
            shifted_edges = self.edges[slot] << (63 - (byte & 63))
            can_advance = (shifted_edges.view(np.int64) < 0) & (pos < end)
            num_tokens += np.where(can_advance, 0, self.popped[node])
            node = np.where(
                can_advance,
                self.first_child[slot] + np.bitwise_count(shifted_edges) - 1,
                self.failure[node],
            )
            pos = pos + can_advance
            is_complete = (node == _ROOT) & (pos == end)
            counts[part_idx[is_complete]] = num_tokens[is_complete]
            active = np.flatnonzero(~is_complete & (node != _NO_LINK))
            part_idx, pos, end, node, num_tokens = (
                values[active] for values in (part_idx, pos, end, node, num_tokens)
            )
        # Cache transitions: text with no split points has few distinct bytes, so the same ones recur.
        transition = lru_cache(_TRANSITION_CACHE_SIZE)(self._move)
        for idx, start, stop, state, partial_count in np.hstack(
            [long_parts, [part_idx, pos, end, node, num_tokens]]
        ).T.tolist():
            counts[idx] = self._finish(
                data[start:stop].tobytes(), state, partial_count, transition
            )
        return counts

    def _finish(
        self,
        remaining: bytes,
        node: int,
        num_tokens: int,
        transition: Callable[[int, int], tuple[int, int]],
    ) -> int:
        """Consume one part's ``remaining`` bytes from ``node`` and return its token count, or 0 if matching fails."""
        for byte in remaining:
            node, popped = transition(node, byte)
            num_tokens += popped
        while node not in (_ROOT, _NO_LINK):
            node, num_tokens = self.failure.item(node), num_tokens + self.popped.item(
                node
            )
        return 0 if node == _NO_LINK else num_tokens

    def _move(self, node: int, byte: int) -> tuple[int, int]:
        """Consume one byte and return the next node and the number of tokens popped by failure links."""
        num_tokens, bit = 0, byte % 64
        while node != _NO_LINK:
            slot = 4 * node + byte // 64
            if (edges := self.edges.item(slot)) >> bit & 1:
                return (
                    self.first_child.item(slot) + (edges % (1 << bit)).bit_count(),
                    num_tokens,
                )
            node, num_tokens = self.failure.item(node), num_tokens + self.popped.item(
                node
            )
        return node, num_tokens


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns.

    Words are delimited by ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or blank text gets zero counts. Rows are counted independently,
    including duplicates, with no shuffle. Empty input returns no rows.
    """
    automaton_broadcast = docs.sparkSession.sparkContext.broadcast(vars(automaton))

    def count_batch(texts: pa.Array) -> pa.Array:
        trie = WordPieceAutomaton(**automaton_broadcast.value)
        batch_counts = [np.zeros((3, 0), np.int64)]
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
            words = Words.of(batch["text"], lower=False)
            token_counts = trie.count(words)
            unknown_counts = row_sums(token_counts == 0, words.bounds)
            batch_counts.append(
                np.stack(
                    [
                        words.counts,
                        row_sums(token_counts, words.bounds) + unknown_counts,
                        unknown_counts,
                    ]
                )
            )
        return pa.StructArray.from_arrays(list(np.hstack(batch_counts)), _COUNT_COLUMNS)

    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    count_udf = F.arrow_udf(
        count_batch, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    ).asNondeterministic()
    counts_col = count_udf(F.col("text").cast("string"))
    return (
        docs.drop(*_COUNT_COLUMNS)
        .select(F.struct("*").alias("row"), counts_col.alias("found"))
        .select("row.*", "found.*")
    )
