"""Test sequence packing against hand-computed cases and a naive reference, and check its invariants on Spark."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from freightpaths.llm.packing import (
    pack_best_fit,
    select_cheapest_plan,
    downsize_capacities,
    pack_sequences,
)
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

# A capacity of 16 has the lowest cost per token.
COSTS = {4: 6.0, 8: 9.0, 16: 16.0, 32: 40.0}
LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def test_packing_opens_cheapest_capacity_applies_best_fit_and_downsizes():
    sequence_ids, offsets, filled = pack_best_fit([20, 13, 11, 10, 7, 3], COSTS)
    assert sequence_ids.tolist() == [0, 1, 0, 2, 3, 1]
    assert offsets.tolist() == [0, 0, 20, 0, 0, 13]
    assert downsize_capacities(filled, COSTS).tolist() == [32, 16, 16, 8]


def test_downsizing_minimizes_cost_rather_than_capacity():
    assert downsize_capacities(
        np.array([3, 9]), {4: 5.0, 8: 2.0, 16: 7.0}
    ).tolist() == [8, 16]


@given(st.lists(st.integers(1, 32), max_size=60))
def test_each_piece_is_assigned_to_the_tightest_fitting_sequence(lengths):
    lengths = sorted(lengths, reverse=True)
    free_space = []
    for length, sequence_id in zip(
        lengths, pack_best_fit(lengths, COSTS)[0], strict=True
    ):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            assert free_space[sequence_id] == min(candidates)
        else:
            assert sequence_id == len(free_space)
            free_space.append(16 if length <= 16 else 32)
        free_space[sequence_id] -= length


def brute_force_min_cost(lengths: list[int], filled: tuple[int, ...] = ()) -> float:
    if not lengths:
        return sum(
            min(cost for capacity, cost in COSTS.items() if capacity >= tokens)
            for tokens in filled
        )
    first, *rest = lengths
    candidates = [
        (*filled[:i], tokens + first, *filled[i + 1 :])
        for i, tokens in enumerate([*filled, 0])
    ]
    return min(
        brute_force_min_cost(rest, candidate)
        for candidate in candidates
        if max(candidate) <= max(COSTS)
    )


def test_small_cases_cost_at_most_a_third_more_than_the_exhaustive_optimum():
    rng, ratios = random.Random(3), []
    for _ in range(300):
        lengths = sorted(
            (rng.randint(1, rng.choice([12, 32])) for _ in range(7)), reverse=True
        )
        cost = sum(
            map(
                COSTS.get,
                downsize_capacities(
                    select_cheapest_plan(lengths, COSTS).filled, COSTS
                ).tolist(),
            )
        )
        ratios.append(cost / brute_force_min_cost(lengths))
    assert 1 <= min(ratios) and max(ratios) <= 4 / 3
    assert sum(ratios) / len(ratios) <= 1.05


def test_mixed_lengths_are_packed_tightly():
    rng = random.Random(8)
    plan = select_cheapest_plan(
        sorted(
            (rng.randint(1, rng.choice([12, 32])) for _ in range(1500)), reverse=True
        ),
        COSTS,
    )
    assert plan.filled.sum() > 0.98 * downsize_capacities(plan.filled, COSTS).sum()


def test_uniform_lengths_use_the_capacity_with_lowest_cost_per_piece():
    # Capacity 16 holds one piece at a cost of 16; capacity 32 holds three at a cost of 40.
    assert downsize_capacities(
        select_cheapest_plan([9] * 7, COSTS).filled, COSTS
    ).tolist() == [32, 32, 16]


def test_every_token_is_packed_once(spark):
    rng = random.Random(8)
    rows = [
        (doc_id, rng.choice([rng.randint(1, 12), rng.randint(1, 70)]))
        for doc_id in range(1500)
    ]
    rows += [
        (2000, 32),
        (2001, 5000),
        (None, 7),
        (2002, 0),
        (2003, None),
        (2004, -1),
        *[(2005, 9)] * 700,
    ]
    lengths = frame(spark, LENGTHS_SCHEMA, *rows).selectExpr(
        "*", "0 AS start", "0 AS count"
    )
    result = pack_sequences(lengths, COSTS, pieces_per_shard=1000)
    packed = result.toArrow().to_pandas().fillna(-1).astype(int)

    tokens = [
        (row.doc_id, i)
        for row in packed.itertuples()
        for i in range(row.start, row.start + row.length)
    ]
    assert sorted(tokens) == sorted(
        (-1 if doc_id is None else doc_id, i)
        for doc_id, count in rows
        for i in range(count or 0)
    )
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert (
            pieces.offset + pieces.length
        ).tolist() == pieces.length.cumsum().tolist()
        assert set(pieces.filled) == {pieces.length.sum()}
        assert set(pieces.capacity) == {
            min(capacity for capacity in COSTS if capacity >= pieces.length.sum())
        }
    assert collect_sorted_rows(
        pack_sequences(lengths.repartition(5), COSTS, pieces_per_shard=1000)
    ) == collect_sorted_rows(result)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(pack_sequences(frame(spark, LENGTHS_SCHEMA))) == []
