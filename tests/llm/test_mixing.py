"""Test source mixing against iterative redistribution and a plain running sum. Generated texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import Row

from freightpaths.llm.mixing import (
    build_mix_report,
    mix_sources,
    plan_mix,
    systematic_resample,
    compute_temperature_weights,
    assign_cyclic_weights,
)
from freightpaths.llm.queries import plan_source_mix, read_table
from freightpaths.runtime.workspace import workspace
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, tokenize_words
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

SOURCED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, remaining = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    while remaining > 1e-9 and (
        uncapped := [
            s for s in sizes if weights.get(s) and targets[s] < max_epochs * sizes[s]
        ]
    ):
        for source in uncapped:
            targets[source] += (
                remaining * weights[source] / sum(weights[s] for s in uncapped)
            )
        remaining = sum(max(targets[s] - max_epochs * sizes[s], 0) for s in sizes)
        targets = {s: min(targets[s], max_epochs * sizes[s]) for s in sizes}
    return targets


def assert_mix(
    plan: list[Row], docs: list[tuple], weights: dict, budget: float, max_epochs: float
) -> None:
    doc_sizes = [
        (doc_id, source, len(tokenize_words(text))) for doc_id, text, source in docs
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(
        sizes, weights, budget, max_epochs
    ).items():
        rows, epochs = rows_by_source[source], round(target / (sizes[source] or 1), 9)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(
            row.target == pytest.approx(target) and row.taken == row.copies * row.size
            for row in rows
        )
        assert {row.copies for row in rows if row.size} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def generate_corpus(count: int) -> list[tuple]:
    rng = random.Random(count)
    sources = rng.choices(
        ["web", "books", "Code", "é", "", None], [30, 6, 3, 1, 1, 2], k=count
    )
    docs = [
        (i, "word " * rng.randint(1, 60), source) for i, source in enumerate(sources)
    ]
    edge_cases = [(count + i, text, "books") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *docs,
        *edge_cases,
        *[docs[0]] * 5,
        (None, "no id", "web"),
        (0, "same id", "é"),
        (-1, None, "silent"),
    ]


@pytest.mark.parametrize(
    ("budget", "max_epochs"), [(0.3, 4), (1.5, 2), (9, 2.5), (0, 1)]
)
def test_sources_reach_their_capped_targets(spark, budget, max_epochs):
    docs = generate_corpus(600)
    weights = {
        "web": 1,
        "books": 2,
        "Code": 7,
        "é": 0.5,
        None: 3,
        "silent": 4,
        "absent": 9,
    }
    weights_df = frame(
        spark,
        WEIGHTS_SCHEMA,
        *((source, float(weight)) for source, weight in weights.items()),
        ("", None),
    )
    plan = plan_mix(
        frame(spark, SOURCED_DOCUMENTS_SCHEMA, *docs), weights_df, budget, max_epochs
    )
    assert_mix(plan.collect(), docs, weights, budget, max_epochs)


def test_plan_source_mix_assigns_cyclic_weights_to_sample_sources(spark, sample):
    docs = (
        read_table(spark, sample, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    weights = dict(zip(sorted({row.source for row in docs}), cycle([5, 2, 1])))
    assert_mix(plan_source_mix(spark, sample).collect(), docs, weights, 1.5, 2)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "é", "～", "🙂", None]
    docs = frame(
        spark, SOURCED_DOCUMENTS_SCHEMA, *((0, "", name) for name in names[::-1] * 2)
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(names, cycle([5, 2, 1]))
    )


def test_resampling_uses_one_offset_per_group_across_range_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "9")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [
        ("hot" if i % 9 else "cold", i, rng.randint(0, 160) / 64) for i in range(900)
    ]
    with workspace(spark) as ws:
        input_df = frame(spark, "name string, place int, expected_copies double", *rows)
        actual = collect_sorted_rows(
            systematic_resample(ws, input_df, "name", ["place"], seed=4)
        )
    for name in ("hot", "cold"):
        running_error = [
            0,
            *accumulate(
                copies - expected
                for group, _, expected, copies in actual
                if group == name
            ),
        ]
        assert max(running_error) - min(running_error) < 1


def test_resampling_yields_expected_copies_on_average(spark):
    rows = [
        (group, position, expected)
        for group in range(3000)
        for position, expected in enumerate([0.2, 1.5, 0.9])
    ]
    with workspace(spark) as ws:
        input_df = frame(spark, "name int, place int, expected_copies double", *rows)
        means = (
            systematic_resample(ws, input_df, "name", ["place"], seed=0)
            .groupBy("place")
            .avg("copies")
        )
        assert [mean for _, mean in collect_sorted_rows(means)] == pytest.approx(
            [0.2, 1.5, 0.9], abs=0.03
        )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, configure):
    docs = frame(spark, SOURCED_DOCUMENTS_SCHEMA, *generate_corpus(300))
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    baseline = collect_sorted_rows(plan_mix(docs, weights).drop("row_key"))
    configure("spark.sql.shuffle.partitions", "7")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        collect_sorted_rows(plan_mix(docs.repartition(5), weights).drop("row_key"))
        == baseline
    )
    assert (
        collect_sorted_rows(plan_mix(docs, weights, seed=1).drop("row_key")) != baseline
    )


def test_mix_emits_planned_copies_and_preserves_input_columns(spark):
    rows = [
        (*doc, "old", 7, 8)
        for doc in [*generate_corpus(80), (500, "long " * 200_000, "web")]
    ]
    docs = frame(
        spark, f"{SOURCED_DOCUMENTS_SCHEMA}, copy string, size int, copies int", *rows
    )
    weights = assign_cyclic_weights(docs, (1, 3))
    planned_copies = Counter()
    for row in plan_mix(docs, weights, budget=1.7).collect():
        planned_copies[row.doc_id, row.source, row.size] += row.copies
    mixed_rows = mix_sources(docs, weights, budget=1.7).collect()
    assert (
        Counter(
            (row.doc_id, row.source, len(tokenize_words(row.text)))
            for row in mixed_rows
        )
        == +planned_copies
    )
    assert {(row.size, row.copies) for row in mixed_rows} == {(7, 8)}
    assert len(set(mixed_rows)) == len(mixed_rows)


def test_temperature_mix_by_token_count_matches_hand_computed_values(spark):
    counts = [*[("web", 10)] * 90, *[(None, 25)] * 4, ("broken", None), ("broken", -5)]
    docs = frame(
        spark,
        f"{SOURCED_DOCUMENTS_SCHEMA}, n_tokens int",
        *((i, "word", *row) for i, row in enumerate(counts)),
    )
    weights = compute_temperature_weights(docs, 2, "n_tokens")
    assert dict(weights.collect()) == {"web": 30, None: 10, "broken": 0}
    assert collect_sorted_rows(
        build_mix_report(plan_mix(docs, weights, budget=0.6, size_column="n_tokens"))
    ) == [
        (None, 100, 150, 150, 1.5, 4, 0, 2),
        ("broken", 0, 0, 0, None, 2, 2, 0),
        ("web", 900, 450, 450, 0.5, 90, 45, 0),
    ]
    with pytest.raises(ValueError, match="temperature"):
        compute_temperature_weights(docs, 0)


def test_empty_input_returns_no_rows(spark):
    docs = frame(spark, SOURCED_DOCUMENTS_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []
