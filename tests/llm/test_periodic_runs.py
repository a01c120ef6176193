"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightpaths.llm import periodic_runs
from freightpaths.llm.periodic_runs import (
    PeriodicRunConfig,
    collapse_runs,
    find_runs,
    build_run_report,
)
from freightpaths.llm.support.suffixes import (
    SENTINEL,
    build_lcp_array,
    find_next_below,
    build_suffix_array,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    brute_force_periodic_runs,
    summarize_periodic_runs,
)
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame


def find_word_runs(words: list[int]) -> list[tuple[int, int, int]]:
    return [
        (start - 1, length, period)
        for start, length, period in find_runs(
            np.array([SENTINEL, *words, SENTINEL])
        ).T.tolist()
    ]


def generate_repetitive_text(rng: random.Random) -> str:
    """Generate random text containing periodic runs, some of them nested."""
    words = []
    for _ in range(rng.randint(1, 4)):
        phrase = rng.choices(["a", "A", "b", "é"], k=rng.randint(1, 4)) * rng.choice(
            [1, 1, 9]
        )
        phrase += generate_random_words(rng, rng.choice([0, 1, 12]))
        words += (
            generate_random_words(rng, rng.choice([0, 0, 5]))
            + (phrase * 30)[: rng.randint(20, 150)]
        )
    return "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words)


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for words in (
        list(words) for length in range(11) for words in product((0, 1), repeat=length)
    ):
        assert find_word_runs(words) == brute_force_periodic_runs(words, 0, 2)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=6), st.integers(1, 6)),
        max_size=8,
    )
)
def test_nested_and_overlapping_runs_are_all_found(phrases):
    words = [word for phrase, repeats in phrases for word in phrase * repeats] * 2
    assert find_word_runs(words) == brute_force_periodic_runs(words, 0, 2)


def test_batched_search_matches_brute_force_on_fibonacci_word(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_SUFFIXES_AT_ONCE", 50)
    previous, words = [0], [0, 1]
    while len(words) < 600:
        previous, words = words, words + previous
    assert find_word_runs(words) == brute_force_periodic_runs(words, 0, 2)


def test_single_repeated_word_needs_only_linear_prefix_matching(monkeypatch):
    original_fn = periodic_runs.common_lengths
    match_lengths = []

    def record_common_lengths(*args):
        match_lengths.append(original_fn(*args))
        return match_lengths[-1]

    monkeypatch.setattr(periodic_runs, "common_lengths", record_common_lengths)
    assert find_word_runs([7] * 200_000) == [(0, 200_000, 1)]
    assert sum(lengths.sum() for lengths in match_lengths) < 200_000


@settings(deadline=None)
@given(st.lists(st.integers(SENTINEL, 2), max_size=40))
def test_lcp_array_and_find_next_below_match_brute_force(values):
    words = np.array([*values, SENTINEL])
    suffix_array = build_suffix_array(words)
    expected_lcp = [
        next(
            n
            for n in range(len(words))
            if words[a + n] == SENTINEL or words[a + n] != words[b + n]
        )
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    lcp = build_lcp_array(words, suffix_array)
    assert lcp[1:-1].tolist() == expected_lcp
    positions = np.flatnonzero(lcp)
    expected = [
        next(i for i in range(position, len(lcp)) if lcp[i] < lcp[position])
        for position in positions
    ]
    assert find_next_below(lcp, positions, lcp[positions]).tolist() == expected


def test_report_matches_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(5)
    edge_cases = [
        "a " * 23,
        "a " * 24,
        "a " * 24,
        "a b c d e f g h i " * 3,
        "a " * 30 + "b " * 30,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        *(generate_repetitive_text(rng) for _ in range(120)),
    ]
    expected = [
        (i, *summarize_periodic_runs(re.findall(r"[^ \t-\r]+", text or "")))
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(build_run_report(create_documents_df(spark, texts)))
        == expected
    )
    assert sum(row[1] > 2 for row in expected) > 20


def test_collapse_keeps_first_period_and_preserves_surrounding_whitespace(spark):
    docs = create_documents_df(
        spark, [" Title\n\nbuy now  buy now\nbuy now buy\n\nThe end. ", "no  no\n"]
    )
    actual = (
        collapse_runs(docs, PeriodicRunConfig(min_words=6)).orderBy("doc_id").collect()
    )
    assert [(row.text, row.dropped_words) for row in actual] == [
        (" Title\n\nbuy now\n\nThe end. ", 5),
        ("no  no\n", 0),
    ]
    assert [tuple(run) for run in actual[0].runs] == [(1, 7, 2)]


def test_collapses_run_with_very_long_period(spark):
    phrase = " ".join(f"w{i}" for i in range(70_000))
    (row,) = collapse_runs(
        create_documents_df(spark, [f"first {phrase} {phrase} {phrase} last"])
    ).collect()
    assert [tuple(run) for run in row.runs] == [(1, 210_000, 70_000)]
    assert row.text == f"first {phrase} last"


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    schema = f"{DOCUMENTS_SCHEMA}, runs string, found int, row int"
    docs = frame(
        spark,
        schema,
        *[(None, "ha " * 40, "old", 1, 2)] * 2,
        (3, None, None, None, None),
    )
    result = collapse_runs(docs)
    assert result.columns == ["doc_id", "text", "found", "row", "runs", "dropped_words"]
    assert collect_sorted_rows(result.drop("runs")) == [(None, "ha ", 1, 2, 39)] * 2 + [
        (3, None, None, None, 0)
    ]
    assert build_run_report(docs).count() == 3
    assert build_run_report(frame(spark, DOCUMENTS_SCHEMA)).collect() == []


def test_rejects_min_exponent_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        PeriodicRunConfig(min_exponent=1.5)
