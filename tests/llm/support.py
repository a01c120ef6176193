"""Synthetic test data and naive reference implementations of the text operators."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Hashable, Iterable
from fractions import Fraction
from hashlib import sha256
from itertools import groupby
from operator import eq, itemgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.world import frame

DOCUMENTS_SCHEMA = "doc_id long, text string"

#: Edge cases for tokenization, hashing and offset calculation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE ",
    "two words",
    "É é non breaking 日本語 🙂 \x00 \x1c",
    "x" * 5000,
    "la " * 300,
    "\n\nblank  lines\r\n\r\nand   spaces \n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame, using each text's index as its ``doc_id``."""
    return frame(spark, DOCUMENTS_SCHEMA, *enumerate(texts)).repartition(num_partitions)


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 11))) for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randint(0, 1)] = generate_random_words(rng, rng.randint(0, 1))
    return words


def tokenize_words(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def build_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def label_connected_components[T: Hashable](
    nodes: Iterable[T], edges: list[tuple[T, T]]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_periodic_runs(
    words: list, min_words: int = 24, min_exponent: float = 3
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every periodic run by scanning the text once per period."""
    period_by_span: dict[tuple[int, int], int] = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        start = 0
        for is_match, pairs in groupby(map(eq, words, words[period:])):
            count = len(list(pairs))
            if is_match and count + period >= max(min_words, min_exponent * period):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=itemgetter(0, 2),
    )


def summarize_periodic_runs(words: list[str]) -> tuple:
    """Return the expected periodic-run report values for a tokenized text."""
    runs = brute_force_periodic_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        sha256(
            " ".join(
                word for i, word in enumerate(words) if i not in dropped_indices
            ).encode()
        ).hexdigest(),
        len(dropped_indices),
    )
