"""Test Hilbert curve nearest-neighbour search against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from freightpaths.llm import neighbours
from freightpaths.llm.neighbours import (
    HilbertSearchConfig,
    compute_hilbert_keys,
    find_nearest_neighbours,
)
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("spread", [0.15, 100.0])
def test_recall_on_clustered_and_unclustered_vectors(spark, monkeypatch, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=3000)] + rng.normal(
        0, spread, (3000, 32)
    )
    vectors = vectors.astype(np.float32).astype(float)
    df = frame(spark, EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist())).repartition(3)
    window_radii = []
    original_fn = neighbours._window_reach
    monkeypatch.setattr(
        neighbours,
        "_window_reach",
        lambda *args: window_radii.append(original_fn(*args)) or window_radii[0],
    )
    config = HilbertSearchConfig(sample_queries=60, page_rows=512)
    actual = collect_sorted_rows(
        find_nearest_neighbours(df, df.where("vec_id % 10 = 0"), search=config)
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    ground_truth = {
        (query, neighbour)
        for query in range(0, 3000, 10)
        for neighbour in np.argsort(-cosines[query])[:5]
    }
    assert [row[:2] for row in actual] == list(product(range(0, 3000, 10), range(1, 6)))
    assert len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.9 * len(ground_truth)
    assert [score for *_, score in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual], abs=1e-14
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert 2 * window_radii[0] < 0.02 * len(vectors)


def test_heavily_duplicated_vector_spans_pages_and_ties_break_by_smallest_id(spark):
    df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        *(
            (vec_id, [1.0, 2.0, 3.0 if vec_id < 60 else -vec_id])
            for vec_id in range(90)
        ),
    )
    result = find_nearest_neighbours(
        df,
        df.where("vec_id < 60"),
        k=2,
        search=HilbertSearchConfig(curves=2, page_rows=8),
    )
    expected = [
        (query, *rank_and_id)
        for query in range(60)
        for rank_and_id in enumerate(sorted({0, 1, 2} - {query})[:2], 1)
    ]
    assert collect_sorted_rows(result.drop("score")) == expected


def test_one_pass_per_curve_matches_single_pass(spark):
    df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        *enumerate(np.random.default_rng(2).normal(size=(400, 16)).tolist()),
    )
    single_pass, multi_pass = (
        collect_sorted_rows(
            find_nearest_neighbours(
                df,
                df,
                search=HilbertSearchConfig(curves=3, recall=0.5, pass_bytes=size),
            )
        )
        for size in (1 << 30, 1)
    )
    assert len(single_pass) == 5 * 400
    assert multi_pass == single_pass


def test_invalid_rows_are_ignored(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [3.0, 0.0]),
        (1, [0.0, 1e-30]),
        (1, [0.0, 1e-30]),
        (2, [-1e30, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = frame(
        spark, EMBEDDINGS_SCHEMA, *rows, *enumerate(invalid_vectors, 3)
    ).selectExpr("*", "7 AS score")
    assert collect_sorted_rows(find_nearest_neighbours(df, df)) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (2, 1, 1, 0.0),
        (2, 2, 0, -1.0),
    ]


def test_queries_only_match_vectors_of_the_same_dimension(spark):
    rows_2d = [(vec_id, [1.0, 0.0]) for vec_id in range(3)]
    df = frame(
        spark, EMBEDDINGS_SCHEMA, *rows_2d, (3, [0.0, 0.0, 2.0]), (4, [0.0, 0.0, -1.0])
    )
    result = find_nearest_neighbours(
        df, df.where("vec_id IN (0, 3)"), search=HilbertSearchConfig(curves=2)
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (3, 1, 4, -1.0),
    ]


@pytest.mark.parametrize(("vectors", "queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    df = frame(spark, EMBEDDINGS_SCHEMA, (0, [1.0]))
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(df.limit(vectors), df.limit(queries))
        )
        == []
    )
