"""Test benchmark decontamination against a brute-force comparison of all position pairs."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise, product, takewhile
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightpaths.llm import decontamination
from freightpaths.llm.decontamination import (
    build_contamination_report,
    decontaminate,
    longest_matches,
)
from freightpaths.llm.support.suffixes import build_suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, tokenize_words
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(st.lists(st.integers(-1, 2), max_size=60))
def test_suffix_array_is_sorted_up_to_each_separator(word_ids):
    words = [*word_ids, -1]
    suffix_array = build_suffix_array(np.array(words, np.int32)).tolist()
    assert sorted(suffix_array) == [pos for pos, word in enumerate(words) if word >= 0]
    assert all(
        a <= b
        for a, b in pairwise(
            list(takewhile(lambda word: word >= 0, words[pos:])) for pos in suffix_array
        )
    )


def brute_force_contamination_report(
    text: str | None, items: list[tuple[int | None, str | None]]
) -> tuple:
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    max_length = 0
    for item_id, item_words in (
        (item_id, tokenize_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        for pos, item_pos in product(range(len(words)), range(len(item_words))):
            length = len(
                commonprefix(
                    [words[pos : pos + len(item_words)], item_words[item_pos:]]
                )
            )
            if length >= min(10, len(item_words)):
                hit_positions.update(range(pos, pos + length))
                matched_ids.add(item_id)
                max_length = max(max_length, length)
    ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        len(ids),
        hashlib.sha256(",".join(ids).encode()).hexdigest(),
        bool(hit_positions),
        max_length,
    )


@pytest.mark.parametrize("split_finely", [False, True])
def test_report_matches_brute_force(spark, monkeypatch, split_finely):
    if split_finely:
        monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    rng = random.Random(9)

    def random_words(count: int) -> list[str]:
        return rng.choices(["ab", "c7", "é", "dd"], k=count)

    long_items = [
        random_words(length) for length in (3, 9, 10, 11, 25, 25, 40, 40, 60, 12, 13)
    ]
    items = [
        *enumerate(map(" ".join, long_items)),
        (2, "other words"),
        (None, "no id"),
        (50, None),
        (51, "?!"),
    ]
    items += [(52, "la " * 15), items[4]]
    texts = [*EDGE_CASE_TEXTS, "Other, WORDS_and no-id", "other", "words"]
    for item in long_items * 3:
        start = rng.choice([0, 0, 1, 5])
        excerpt = item[start : start + rng.choice([9, 10, 11, 99])]
        separator = rng.choice([" ", ", ", "\n"])
        texts.append(
            separator.join(
                [
                    *random_words(20),
                    "unknown",
                    *excerpt,
                    *random_words(rng.randint(0, 9)),
                ]
            )
        )

    report_df = build_contamination_report(
        create_documents_df(spark, texts), frame(spark, ITEMS_SCHEMA, *items)
    )
    expected = [
        (doc_id, *brute_force_contamination_report(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(report_df.drop("hits", "matches")) == expected


def find_longest_matches(
    texts: list[str], items: list[str], window: int
) -> list[list[dict]]:
    benchmark_index = decontamination._BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), window
    )
    shard = decontamination._Shard(
        *benchmark_index.numbers_of(pa.array(texts)), benchmark_index
    )
    return [
        text_matches
        for _, matches in shard.longest_matches(True)
        for text_matches in matches.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    *(
        st.lists(st.text(alphabet, max_size=25), min_size=1, max_size=4)
        for alphabet in ("abx", "ab")
    ),
    st.integers(1, 4),
)
def test_finds_longest_match_per_text_and_item(texts, items, window):
    actual = find_longest_matches(
        list(map(" ".join, texts)), list(map(" ".join, items)), window
    )
    for text, matches in zip(texts, actual, strict=True):
        expected = {}
        for item_index, item in enumerate(items):
            position_pairs = product(range(len(text)), range(len(item)))
            max_length = max(
                (
                    len(commonprefix([text[pos:], item[item_pos:]]))
                    for pos, item_pos in position_pairs
                ),
                default=0,
            )
            if item and max_length >= min(window, len(item)):
                expected[str(item_index)] = max_length
        assert [(match["item_id"], match["length"]) for match in matches] == list(
            expected.items()
        )
        for pos, length, item_id, item_pos in map(dict.values, matches):
            assert (
                text[pos : pos + length]
                == items[int(item_id)][item_pos : item_pos + length]
            )


def test_comparison_cost_is_linear_in_match_length(monkeypatch):
    original_common_lengths = decontamination.common_lengths
    compared_lengths = []

    def common_lengths_spy(*args):
        compared_lengths.extend(lengths := original_common_lengths(*args))
        return lengths

    monkeypatch.setattr(decontamination, "common_lengths", common_lengths_spy)
    item = " ".join(f"w{i}" for i in range(20_000))
    assert [
        match["length"]
        for match in find_longest_matches([f"said {item} and {item}"], [item], 10)[0]
    ] == [20_000]
    assert sum(compared_lengths) <= 2 * 20_000


def test_repeated_shared_preamble_yields_one_match_per_item(spark):
    preamble = "read the following question with care and choose the one best answer"
    benchmark_df = frame(
        spark,
        ITEMS_SCHEMA,
        *((item_id, f"{preamble} q{item_id} end") for item_id in range(2000)),
    )
    text = " ".join(f"{preamble} own{i}" for i in range(500)) + f" {preamble} q7"
    row = build_contamination_report(
        create_documents_df(spark, [text]), benchmark_df
    ).first()
    assert (row.n_hit, row.n_items, len(row.matches), len(row.hits)) == (
        500 * 12 + 13,
        2000,
        2000,
        501,
    )
    assert [tuple(match) for match in row.matches if match.length > 12] == [
        (500 * 13, 13, "7", 0)
    ]


def test_report_handles_duplicate_and_null_ids_column_collisions_and_long_text(spark):
    rows = [(1, "a secret answer"), (1, "zero"), *[(None, "secret answer")] * 2]
    rows.append((2, "word " * 900_000 + "secret answer"))
    docs_df = frame(spark, "doc_id long, text string", *rows).selectExpr(
        "*", "0 AS matches", "0 AS row_key"
    )
    report_df = build_contamination_report(
        docs_df, frame(spark, ITEMS_SCHEMA, (0, "secret answer"))
    )
    assert collect_sorted_rows(report_df.select("doc_id", "n_words", "n_hit")) == [
        (None, 2, 2)
    ] * 2 + [(1, 1, 0), (2, 900_002, 2)]


def test_locates_longest_match_per_item(spark):
    benchmark_df = frame(
        spark, ITEMS_SCHEMA, (7, "a b c d e f"), (8, "never quoted anywhere")
    )
    report_df = build_contamination_report(
        create_documents_df(spark, ["a b c", "x y z b c d e x", "b c d e"]),
        benchmark_df,
        window=3,
    )
    assert collect_sorted_rows(longest_matches(report_df)) == [("7", 4, 1, 1, 3)]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_removes_contaminated_rows_independently_of_doc_id(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [
        (1, "the secret answer", 0),
        (1, "clean", 1),
        (None, "Secret answer!", 2),
        (None, None, 3),
        (2, "", 4),
    ] * 2
    docs_df = frame(spark, "doc_id long, text string, row_key int", *rows)
    clean_df = decontaminate(docs_df, frame(spark, ITEMS_SCHEMA, (0, "secret answer")))
    assert (
        collect_sorted_rows(clean_df) == [rows[3]] * 2 + [rows[1]] * 2 + [rows[4]] * 2
    )


def test_empty_tables(spark):
    assert (
        decontaminate(
            create_documents_df(spark, ["text", None]), frame(spark, ITEMS_SCHEMA)
        ).count()
        == 2
    )
    assert (
        build_contamination_report(
            create_documents_df(spark, []), frame(spark, ITEMS_SCHEMA, (0, "text"))
        ).count()
        == 0
    )
