"""Tests for iterative graph algorithms on cases the sample network lacks: chains, disconnected components, sinks and ties."""

from __future__ import annotations

import numpy as np
import pytest

from freightpaths.graph import fixpoint, shortest
from freightpaths.graph.components import find_connected_components
from freightpaths.graph.pagerank import pagerank
from freightpaths.runtime.stage import materialize, store
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame


def create_edges_df(spark, closed: str = "", **miles: float):
    """Materialize edges between one-letter stations. ``ab=3.0`` is an edge from a to b with distance and frequency 3.0."""
    rows = [
        (*lane, distance, distance, lane[0] not in closed)
        for lane, distance in miles.items()
    ]
    return materialize(
        frame(
            spark,
            "origin string, dest string, distance double, freq double, origin_open boolean",
            *rows,
        )
    )


def test_cycles_linked_one_way_are_separate_strongly_connected_components(spark):
    lanes = "ab ba bc cd de ec ef fg gf gh xy".split()
    components_df = find_connected_components(
        create_edges_df(spark, **dict.fromkeys(lanes, 1.0)).frame
    )
    expected = [
        (code, strong_component[0], len(strong_component), weak_id, weak_size)
        for weak_id, weak_size, strong_components in [
            ("a", 8, ["ab", "cde", "fg", "h"]),
            ("x", 2, ["x", "y"]),
        ]
        for strong_component in strong_components
        for code in strong_component
    ]
    assert collect_sorted_rows(components_df) == expected


def test_min_legs_counts_paths_and_avoids_closed_connections(spark):
    edges = create_edges_df(
        spark,
        closed="ax",
        **dict.fromkeys("ab ac bd cd de df eg fg gh ax xh ha".split(), 1.0),
    )
    actual = {
        (origin, dest): (legs, path_count)
        for origin, dest, legs, path_count in collect_sorted_rows(
            shortest.compute_min_legs(edges)
        )
    }
    assert (actual["a", "d"], actual["a", "h"], actual["x", "a"]) == (
        (2, 2),
        (5, 4),
        (2, 1),
    )
    assert ("h", "b") not in actual


@pytest.mark.usefixtures("no_broadcast")
def test_shortest_distance_prefers_multi_leg_path_over_longer_direct_leg(spark, world):
    edges = create_edges_df(spark, ab=0.1, bc=0.2, cd=0.1, de=0.3, ae=0.8, ac=0.5)
    result_df = shortest.compute_shortest_distances(edges, world.run().geography).where(
        "origin = 'a'"
    )
    assert collect_sorted_rows(result_df.select("dest", "distance")) == [
        ("b", 0.1),
        ("c", 0.3),
        ("d", 0.4),
        ("e", 0.7),
    ]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("by_miles", [False, True])
def test_iterations_write_only_new_pairs_and_keep_plan_size_estimates_bounded(
    spark, world, monkeypatch, by_miles
):
    stored_stages, size_estimates = [], []

    def store_spy(df, *args, **metrics):
        size_estimates.append(
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        stored_stages.append(store(df, *args, **metrics))
        return stored_stages[-1]

    monkeypatch.setattr(fixpoint, "store", store_spy)
    edges = create_edges_df(
        spark,
        **{chr(code) + chr(code + 1): 1.0 for code in range(ord("A"), ord("A") + 30)},
    )
    result_df = (
        shortest.compute_shortest_distances(edges, world.run().geography)
        if by_miles
        else shortest.compute_min_legs(edges)
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        end - start for start in range(31) for end in range(start + 1, 31)
    ]
    assert [stage.rows for stage in stored_stages] == list(range(30, -1, -1))
    assert max(size_estimates).bit_length() <= 2 * size_estimates[1].bit_length()


def test_nearest_gateway_breaks_ties_by_gateway_code_then_leg_count(spark):
    edges = create_edges_df(
        spark, ab=0.1, bg=0.2, ah=0.3, cb=0.5, cg=0.7, gh=0.1, hz=1.0
    )
    catchments_df = shortest.find_nearest_gateways(
        edges, frame(spark, "code string", ("g",), ("h",))
    )
    assert collect_sorted_rows(catchments_df) == [
        ("a", "g", 0.3, 2),
        ("b", "g", 0.2, 1),
        ("c", "g", 0.7, 1),
    ]


def test_pagerank_matches_exact_solution_with_dangling_and_unreachable_nodes(spark):
    weights = {"ab": 3.0, "ac": 1.0, "ba": 2.0, "bc": 2.0, "cd": 1.0, "ea": 5.0}
    transition_matrix = np.array(
        [[weights.get(a + b, 0.0) for b in "abcde"] for a in "abcde"]
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * transition_matrix.T, np.full(5, 0.15 / 5)
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            pagerank(create_edges_df(spark, **weights).frame)
        )
    ]
    assert scores == pytest.approx(expected, abs=1e-8)


def test_empty_graph_has_no_components_ranks_or_paths(spark):
    empty_edges = create_edges_df(spark)
    assert [
        df.count()
        for df in (
            find_connected_components(empty_edges.frame),
            pagerank(empty_edges.frame),
            shortest.compute_min_legs(empty_edges),
        )
    ] == [0] * 3
