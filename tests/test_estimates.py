"""Compare approximate aggregations and samples with exact results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from math import sqrt
from statistics import mean

import pyarrow.parquet as pq
import pytest

from freightpaths.audit import guides, ledger
from freightpaths.operators.itineraries import frequent_legs
from freightpaths.queries.catalog import QUERIES
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame


def approx_count(count: int | None):
    return None if count is None else pytest.approx(count, abs=max(2, 0.05 * count))


def test_approximate_ledger_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    stage_df = spark.range(400_000).selectExpr(
        "string(id % 300) AS origin", "string(id % 301) AS dest", "string(id) AS route"
    )
    ledger_df = ledger.stage_ledger({"big": stage_df}, approximate=True)
    assert collect_sorted_rows(ledger_df) == [
        ("big", 400_000, approx_count(90_300), approx_count(400_000))
    ]


def test_monthly_sketches_and_rollup_approximate_exact_counts(
    spark, scuffed, scuffed_sql
):
    exact_counts = scuffed_sql.query(
        """SELECT station, month_start, count(*), count(DISTINCT flight)
           FROM (SELECT trim(origin, ' ') AS station, CAST(date_trunc('month', dep_date) AS DATE) AS month_start,
                        op_carrier || '/' || op_flight || station || trim(dest, ' ') || dep_date || dep_minute AS flight
                 FROM flight_schedule)
           WHERE flight IS NOT NULL GROUP BY station, ROLLUP (month_start)"""
    )
    expected = [
        (*row[:3], approx_count(row[3])) for row in collect_sorted_rows(exact_counts)
    ]
    assert (
        collect_sorted_rows(QUERIES["approx_station_flights"](spark, scuffed))
        == expected
    )


def test_circuity_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(6)
    groups = {
        ("F", 1, 0): [1.0] * 500,
        ("F", 2, 1): [1.7],
        ("T", 9, 2): [1 + rng.expovariate(5) for _ in range(20_000)] + [1.25] * 10_000,
    }
    rows = [(*key, value) for key, values in groups.items() for value in values]
    paths_df = frame(
        spark, "mode string, source_priority int, stops int, circuity double", *rows
    ).repartition(5)
    estimates = collect_sorted_rows(ledger.compute_circuity_quantiles(paths_df))
    assert [row[:4] for row in estimates] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert (
                mean(value <= estimate + 1e-9 for value in groups[row[:3]])
                >= quantile - 0.01
            )
            assert (
                mean(value < estimate - 1e-9 for value in groups[row[:3]])
                <= quantile + 0.01
            )


def test_circuity_quantiles_include_all_paths(sample_run, sample_sql):
    expected = sample_sql.query(
        "SELECT mode, source_priority, stops, count(*) FROM all_paths GROUP BY ALL",
        "all_paths",
    )
    assert [
        row[:4]
        for row in collect_sorted_rows(
            ledger.compute_circuity_quantiles(sample_run.paths)
        )
    ] == collect_sorted_rows(expected)


def test_frequent_legs_match_exact_counts_within_tolerance(spark, scuffed):
    stations_by_itinerary = {
        row["itinerary_id"]: row["stations"] or []
        for row in pq.read_table(f"{scuffed}/itineraries.parquet").to_pylist()
    }
    leg_counts = Counter(
        leg
        for stations in stations_by_itinerary.values()
        for leg in pairwise(stations)
        if None not in leg
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            QUERIES["frequent_itinerary_legs"](spark, scuffed)
        )
    }
    assert {
        leg for leg, count in leg_counts.items() if count >= 0.002 * leg_counts.total()
    } <= set(actual)
    for leg, counts in actual.items():
        assert leg_counts[leg] >= 0.0015 * leg_counts.total()
        assert counts == (
            pytest.approx(leg_counts[leg], abs=0.0005 * leg_counts.total()),
            leg_counts.total(),
        )


def test_frequent_legs_are_found_when_cardinality_exceeds_sketch_size(spark):
    dest_expr = "CASE WHEN id % 500 = 0 THEN 'busy' WHEN id % 1000 = 1 THEN 'quiet' ELSE string(id) END"
    itineraries_df = spark.range(200_000).selectExpr(
        "id AS itinerary_id", f"array('hub', {dest_expr}) AS stations"
    )
    assert collect_sorted_rows(frequent_legs(itineraries_df)) == [
        ("hub", "busy", pytest.approx(400, abs=100), 200_000)
    ]


def test_market_sample_keeps_whole_markets_and_is_uniform_and_deterministic(spark):
    guide_df = spark.range(200 * 40 * 2).selectExpr(
        "string(id DIV 80) AS origin",
        "lpad(string(id DIV 2 % 40), 2, '0') AS dest",
        "string(id) AS route",
        "id % 2 + 1 AS priority",
        "1 AS distance_km",
    )
    guide_df = guide_df.where("origin <> '0' OR dest < '03'")
    sampled_rows = collect_sorted_rows(guides.sample_markets(guide_df))
    markets = Counter(row[:2] for row in sampled_rows)
    assert set(markets.values()) == {2}
    assert Counter(origin for origin, _ in markets) == {
        str(origin): 5 if origin else 3 for origin in range(200)
    }
    assert mean((int(dest) + 0.5) / 40 for _, dest in markets) == pytest.approx(
        0.5, abs=1.5 / sqrt(len(markets))
    )
    assert (
        collect_sorted_rows(guides.sample_markets(guide_df.repartition(7)))
        == sampled_rows
    )
    assert collect_sorted_rows(guides.sample_markets(guide_df, seed=1)) != sampled_rows
