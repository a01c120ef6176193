"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from freightpaths.llm import signature_tree
from freightpaths.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from freightpaths.llm.support import bitmaps, tiles
from freightpaths.llm.support.arrays import lengths_to_bounds
from freightpaths.llm.support.tiles import Tile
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
from tests.support.world import collect_sorted_column, frame


def generate_corpus() -> list[str | None]:
    """Generate near-duplicates of varied length and edit distance, a transitive chain, skewed groups, boilerplate and edge cases."""
    rng = random.Random(3)
    word_lists = []
    for length in [*range(1, 20), 31, 32, 33, 60, 64, 66, 127, 130, 400, 3000]:
        base = generate_random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base, edits * (1 + length // 150))
            for edits in (0, 1, 1, 2, 3)
        ]
    chain_words = generate_random_words(rng, 260)
    word_lists += [chain_words[start : start + 100] for start in range(0, 160, 4)]
    hot_words = generate_random_words(rng, 90)
    boilerplate = generate_random_words(rng, 70)
    word_lists += [hot_words] * 60 + [
        apply_random_edits(rng, hot_words, rng.randint(1, 3)) for _ in range(70)
    ]
    word_lists += [
        boilerplate + generate_random_words(rng, suffix_length)
        for suffix_length in range(1, 40)
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(
    sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple]:
    sets = [build_shingles(tokenize_words(text), width) for text in texts]
    edges = brute_force_similar_pairs(sets, Fraction(threshold))
    component_ids = label_connected_components(range(len(sets)), edges)
    degree = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), component_ids[doc_id], degree[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (1, "0.4")])
def test_components_and_edge_counts_match_brute_force(spark, width, threshold):
    actual_df = find_jaccard_components(
        create_documents_df(spark, generate_corpus()),
        width,
        float(threshold),
        with_links=True,
    )
    assert collect_sorted_rows(actual_df) == brute_force_clusters(
        generate_corpus(), width, threshold
    )


def test_tiling_skewed_groups_preserves_results(spark, tiny_limits):
    actual_df = find_jaccard_components(
        create_documents_df(spark, generate_corpus()), with_links=True
    )
    assert collect_sorted_rows(actual_df) == brute_force_clusters(
        generate_corpus(), 5, "0.8"
    )


def test_skipping_connected_blocks_preserves_outlier_edges(spark, tiny_limits):
    expected_ids = sorted(
        {
            component_id
            for _, _, component_id, _ in brute_force_clusters(
                generate_corpus(), 5, "0.8"
            )
        }
    )
    assert (
        collect_sorted_column(
            drop_near_duplicates(create_documents_df(spark, generate_corpus())),
            "doc_id",
        )
        == expected_ids
    )


@pytest.fixture
def shipped(monkeypatch, tiny_limits) -> list[int]:
    """Record the number of sets sent to each tile comparison call."""
    set_counts, original_compare = [], tiles._compare

    def compare_spy(members, partners, find_links):
        set_counts.append(members.selectExpr(f"explode({partners})").count())
        return original_compare(members, partners, find_links)

    monkeypatch.setattr(tiles, "_compare", compare_spy)
    return set_counts


def test_templated_documents_match_only_their_near_duplicates(spark, shipped):
    rng = random.Random(6)
    template = generate_random_words(rng, 48)
    # Jaccard similarity is 44/60 between templated documents and 51/53 between a document and its edited copy.
    templated_docs = [template + generate_random_words(rng, 8) for _ in range(700)]
    texts = [
        " ".join(words)
        for words in templated_docs
        + [[*doc[:-1], "changed"] for doc in templated_docs[:300]]
    ]
    expected = [row[:3] for row in brute_force_clusters(texts, 5, "0.8")]
    assert (
        collect_sorted_rows(find_jaccard_components(create_documents_df(spark, texts)))
        == expected
    )
    assert sum(shipped) < 10 * len(texts)


def test_large_near_duplicate_cluster_is_connected_with_linear_work(spark, shipped):
    base_text = " ".join(generate_random_words(random.Random(6), 100))
    assert collect_sorted_column(
        drop_near_duplicates(
            create_documents_df(spark, [f"{base_text} {i}" for i in range(1200)])
        ),
        "doc_id",
    ) == [0]
    # Comparing all pairs of the cluster's 100 blocks would require 100 rows per document.
    assert sum(shipped) < 10 * 1200


def build_tile(sets: list[set[int]], split: int | None = None) -> Tile:
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    members = np.arange(len(sets))
    right = None if split is None else members[split:]
    return Tile(
        bitmaps.TokenBitmaps(
            tokens, lengths_to_bounds([len(token_set) for token_set in sets])
        ),
        members[:split],
        right,
        members,
    )


def collect_similar_pairs(tile: Tile, threshold: Fraction) -> list[tuple[int, int]]:
    return sorted(
        (min(pair), max(pair))
        for batch in signature_tree.similar_pairs(tile, threshold)
        for pair in zip(*batch)
    )


@pytest.mark.parametrize("bits", [64, 1 << 26])
@pytest.mark.parametrize("split", [None, 1, 90])
def test_dual_traversal_finds_each_pair_once_with_inclusive_threshold(
    monkeypatch, bits, split
):
    monkeypatch.setattr(bitmaps, "BITMAP_BITS", bits)
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(low, low + 10), rng.randint(7, 10)))
        for low in rng.choices(range(90), k=200)
    ]
    expected = [
        (a, b)
        for a, b in brute_force_similar_pairs(sets, Fraction(4, 5))
        if split is None or a < split <= b
    ]
    assert collect_similar_pairs(build_tile(sets, split), Fraction(4, 5)) == expected


def test_signature_trees_prune_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []

    def common_bits_spy(left, right):
        comparison_counts.append(len(left))
        return bitmaps.common_bits(left, right)

    monkeypatch.setattr(signature_tree, "common_bits", common_bits_spy)
    sets = [
        set(range(20 * (member % 500), 20 * (member % 500) + 20))
        for member in range(1000)
    ]
    assert collect_similar_pairs(build_tile(sets), Fraction(9, 10)) == [
        (member, member + 500) for member in range(500)
    ]
    assert sum(comparison_counts) < 0.02 * 1000 * 999 / 2


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = "a b c d e f g"
    rows = [
        (5, text, 1),
        (2, text.upper(), 2),
        (2, text.upper(), 2),
        (None, text, 3),
        (7, None, 4),
        (8, "", None),
    ]
    docs_df = frame(spark, "doc_id long, text string, row int", *rows).selectExpr(
        "*", "0 AS component_id", "1 AS node"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "row")) == [
        (None, 3),
        (2, 2),
        (7, 4),
        (8, None),
    ]


def test_empty_input_returns_no_components(spark):
    assert (
        collect_sorted_rows(find_jaccard_components(create_documents_df(spark, [])))
        == []
    )
