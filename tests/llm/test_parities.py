"""Test that parity bitmaps prune sets before the shuffle without losing similar pairs. All texts are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from freightpaths.llm import jaccard_join
from freightpaths.llm.support import parities
from freightpaths.llm.support.arrays import lengths_to_bounds, mix64
from freightpaths.runtime.workspace import workspace
from tests.llm.support import create_documents_df
from tests.support.sql import collect_sorted_rows


def words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}x{i}" for i in range(count))


def test_texts_sharing_only_a_passage_are_pruned_before_the_shuffle(spark):
    texts = [
        f"{words(f'quoted{doc_id // 2}', 200)} {words(f'own{doc_id}', 200)}"
        for doc_id in range(40)
    ]
    with workspace(spark) as ws:
        join = jaccard_join._SelfJoin(
            ws, create_documents_df(spark, [*texts, f"{texts[7]} again"]), 5, 0.8
        )
        assert collect_sorted_rows(join.sets.selectExpr("node", "size(places)")) == [
            (7, 1),
            (40, 1),
        ]


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_a_candidate_root_regardless_of_bitmap_width(threshold):
    rng = random.Random(1)
    for _ in range(300):
        size = rng.choice([5, 30, 60, 125, 500])
        sets = [
            range(rng.randint(0, size // 5), rng.randint(size, size * 5 // 4))
            for _ in range(3)
        ]
        sets.sort(key=len)
        sizes = np.array([len(elements) for elements in sets])
        bitmaps = parities.build_parity_bitmaps(
            mix64(np.concatenate(sets).astype(np.uint64)), lengths_to_bounds(sizes)
        )
        roots = parities._find_candidate_roots(sizes, *bitmaps, threshold)
        for (left, left_root), (right, right_root) in combinations(
            zip(map(set, sets), roots), 2
        ):
            assert left_root == right_root or len(left & right) < threshold * len(
                left | right
            )


@pytest.mark.parametrize("most_blocks", [1, 64])
def test_all_links_are_found_with_or_without_block_splitting(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(parities, "BLOCK_BITMAPS", 3)
    monkeypatch.setattr(parities, "MOST_BLOCKS", most_blocks)
    sizes = range(40, 100, 2)
    result = jaccard_join.find_jaccard_components(
        create_documents_df(spark, [words("w", size) for size in sizes]), 1, 0.8, True
    )
    link_counts = [
        sum(5 * min(size, other) >= 4 * max(size, other) for other in sizes) - 1
        for size in sizes
    ]
    assert collect_sorted_rows(result.select("doc_id", "n_links")) == list(
        enumerate(link_counts)
    )
