"""Test substring deduplication against a brute-force comparison of all word windows and paragraph pairs."""

from __future__ import annotations

import random
from itertools import accumulate, combinations

import pytest

from freightpaths.llm.substring_dedup import (
    SubstringDedupConfig,
    deduplicate_substrings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    label_connected_components,
    generate_random_words,
    build_shingles,
    tokenize_words,
)
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame


def generate_corpus() -> list[str | None]:
    rng = random.Random(7)

    def generate_text(count: int) -> str:
        return " ".join(generate_random_words(rng, count))

    texts = [generate_text(rng.randint(1, 200)) for _ in range(10)]
    for length in (49, 50, 51, 68, 300):
        passage = generate_random_words(rng, length)
        wrapped = "\n".join(" ".join(passage[i : i + 9]) for i in range(0, length, 9))
        texts += [
            f"{generate_text(70)} {' '.join(passage)} {generate_text(90)}",
            f"{generate_text(3)}\n{wrapped.upper()}",
            f"{wrapped} {generate_text(200)}",
        ]
    paragraph = generate_random_words(rng, 90)
    for _ in range(45):
        near_duplicate = [
            *paragraph[:40],
            generate_text(1),
            *apply_random_edits(rng, paragraph[41:], rng.randint(0, 2)),
        ]
        texts.append(
            f"{generate_text(20)}\n\n{' '.join(near_duplicate)}\nA short line that many have.\n{generate_text(60)}"
        )
    texts += [generate_text(120)] * 40 + [
        "\n".join([generate_text(60)] * 3),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def brute_force_removed_positions(texts: list[str | None]) -> list[set[int]]:
    removed_positions = [set() for _ in texts]
    first_seen = {}
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        words = tokenize_words(text)
        lines = [tokenize_words(line) for line in (text or "").split("\n")]
        for i in range(len(words) - 49):
            if first_seen.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                removed_positions[doc_id].update(range(i, i + 50))
        for line, stop in zip(lines, accumulate(map(len, lines))):
            if len(line) >= 50:
                paragraphs[doc_id, stop - len(line), stop] = build_shingles(line, 5)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(paragraphs.items(), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    for (doc_id, start, stop), (first_doc_id, _, _) in label_connected_components(
        paragraphs, edges
    ).items():
        if first_doc_id < doc_id:
            removed_positions[doc_id].update(range(start, stop))
    return removed_positions


@pytest.mark.parametrize("split_finely", [False, True])
def test_removes_exactly_the_duplicate_spans_in_later_documents(
    request, spark, split_finely
):
    if split_finely:
        request.getfixturevalue("tiny_limits")
    texts = generate_corpus()
    rows = (
        deduplicate_substrings(create_documents_df(spark, texts))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for row, text, removed in zip(
        rows, texts, brute_force_removed_positions(texts), strict=True
    ):
        assert [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["stop"])
        ] == sorted(removed)
        assert row["removed_words"] == len(removed)
        assert tokenize_words(row["text"]) == [
            word for i, word in enumerate(tokenize_words(text)) if i not in removed
        ]
        assert removed or row["text"] == text


def test_preserves_line_breaks_extra_columns_and_rows_with_nulls(spark):
    rows = [
        (1, "a b c d", "first"),
        (2, "Keep a b c d\n\nthis", "break after"),
        (3, "Hold\nA B C D that\n", "break before"),
        (4, " a b c d ", None),
        (4, " a b c d ", None),
        (None, "a b c d", "no id"),
        (5, None, "no text"),
    ]
    docs = frame(spark, "doc_id long, text string, spans string", *rows).selectExpr(
        "*", "'old' AS removed_words"
    )
    result = deduplicate_substrings(
        docs, SubstringDedupConfig(min_words=4, shingle_words=4)
    ).drop("removed_spans")
    assert collect_sorted_rows(result) == [
        (None, "a b c d", "no id", 0),
        (1, "a b c d", "first", 0),
        (2, "Keep\n\nthis", "break after", 4),
        (3, "Hold\nthat\n", "break before", 4),
        (4, "", None, 4),
        (5, None, "no text", 0),
    ]


@pytest.mark.parametrize(
    ("floating", "spans"), [(True, [(1, 10, 5)]), (False, [(5, 10, 5)])]
)
def test_removed_spans_distinguish_whole_paragraphs_from_floating_matches(
    spark, floating, spans
):
    docs = create_documents_df(
        spark, ["a b c d e f g h\nk l m n o", "x a b c d\nk l m n o\nend"]
    )
    result = deduplicate_substrings(
        docs, SubstringDedupConfig(min_words=4, shingle_words=2, floating=floating)
    )
    assert list(map(tuple, result.where("doc_id = 1").first().removed_spans)) == spans


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(create_documents_df(spark, [])).count() == 0


def test_lsh_banding_meets_target_recall():
    bands, rows = SubstringDedupConfig().banding()
    assert (bands, rows) == (18, 5)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 > 1 - (1 - 0.8**rows) ** (bands - 1)
    with pytest.raises(ValueError, match="cannot reach"):
        SubstringDedupConfig(threshold=0.1, max_hashes=8)
