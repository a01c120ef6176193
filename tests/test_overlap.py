"""Tests comparing sketch-based market overlap estimates with exact counts."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from freightpaths.planning.overlap import estimate_overlap, gateway_sketches
from freightpaths.queries.planning import approx_gateway_overlap
from freightpaths.runtime.stage import materialize, store
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame


def test_overlap_is_exact_at_low_cardinality(spark, scuffed, scuffed_sql):
    gateways = {
        row["code"]
        for row in scuffed_sql.table("station_dimension").to_pylist()
        if row["gateway"]
    }
    markets_by_gateway = defaultdict(set)
    for path in scuffed_sql.table("strict_flight_paths").to_pylist():
        for gateway in gateways.intersection(path["route"].split("-")[1:-1]):
            markets_by_gateway[gateway].add((path["origin"], path["dest"]))
    pairs = combinations(sorted(markets_by_gateway.items()), 2)
    expected = [
        (a, b, len(set_a), len(set_b), len(set_a & set_b))
        for (a, set_a), (b, set_b) in pairs
    ]
    assert len(expected) > 5
    assert collect_sorted_rows(approx_gateway_overlap(spark, scuffed)) == expected


def test_overlap_is_within_error_bound_at_high_cardinality(spark):
    # Synthetic gateways, each covering a range of market IDs with two paths per market.
    bounds = {
        "BIG": (0, 1_000_000),
        "FAR": (2_000_000, 2_300_000),
        "HALF": (700_000, 1_200_000),
        "TINY": (5, 45),
    }
    gateways_df = frame(
        spark,
        "code string, low long, high long",
        *((code, *span) for code, span in bounds.items()),
    )
    paths = (
        gateways_df.selectExpr("*", "explode(sequence(low, high - 1, 5)) AS first")
        .repartition(4)
        .selectExpr(
            "array(code, 'OTHER') AS via",
            "first AS origin",
            "explode(sequence(0, 9)) AS path",
        )
        .selectExpr("*", "path % 5 AS dest")
    )
    sketches = store(
        gateway_sketches(paths, materialize(gateways_df)), largest="max(length(sketch))"
    )
    assert sketches.rows == 4 and sketches.metrics["largest"] <= 1 << 20

    estimates = collect_sorted_rows(estimate_overlap(sketches.frame))
    assert [row[:2] for row in estimates] == list(combinations(bounds, 2))
    for a, b, markets_a, markets_b, shared in estimates:
        ids_a = range(*bounds[a])
        ids_b = range(*bounds[b])
        exact_shared = len(
            range(max(ids_a.start, ids_b.start), min(ids_a.stop, ids_b.stop))
        )
        assert abs(markets_a - len(ids_a)) <= 0.02 * len(ids_a) and abs(
            markets_b - len(ids_b)
        ) <= 0.02 * len(ids_b)
        assert abs(shared - exact_shared) <= 0.02 * (
            len(ids_a) + len(ids_b) - exact_shared
        )
    assert estimate_overlap(sketches.frame.where("gateway = 'BIG'")).collect() == []
