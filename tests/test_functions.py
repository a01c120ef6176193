"""Tests for column functions and SQL expression helpers."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightpaths.functions import rules, text
from freightpaths.functions.expressions import literal, is_in
from freightpaths.functions.geodesy import (
    cartesian_miles,
    geodesic_metres,
    geodesic_miles,
    upper_bound_miles,
)
from freightpaths.functions.routes import miles_to_rounded_km, round_miles
from tests.support.brute_force import countries_allowed
from tests.support.world import CONFIG, frame

positions = st.tuples(st.integers(-8900, 8900), st.integers(-7500, 7500)).map(
    lambda p: (p[0] / 150, p[1] / 100)
)


def compute_distances_metres(*pairs: tuple[float, float, float, float]) -> np.ndarray:
    return geodesic_metres(*np.array(pairs, dtype=float).T)


def evaluate(spark, expression: str, sql_type: str, values: list) -> list:
    return [
        row[0]
        for row in frame(spark, f"x {sql_type}", *zip(values))
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("pair", "expected"),
    [
        ((0, 0, 0, 1), 111_319.491),
        ((0, 0, 1, 0), 110_574.389),
        ((0, 0, 90, 0), 10_001_965.729),
        ((0, 179.5, 0, -179.5), 111_319.491),
    ],
)
def test_geodesic_matches_known_distances(pair, expected):
    assert compute_distances_metres(pair)[0] == pytest.approx(expected, abs=1e-3)


@settings(deadline=None, database=None)
@given(positions, positions)
def test_geodesic_is_symmetric_and_independent_of_batch(a, b):
    single_distance = compute_distances_metres((*a, *b))[0]
    reverse_distance, batched_distance, _ = compute_distances_metres(
        (*b, *a), (*a, *b), (0, 0, 0.5, 179.7)
    )
    assert np.array_equal(single_distance, batched_distance, equal_nan=True)
    assert reverse_distance == pytest.approx(single_distance, abs=1e-4, nan_ok=True)


def test_distance_is_null_for_missing_identical_or_antipodal_positions(spark):
    pairs_df = frame(
        spark,
        "a double, b double, c double, d double",
        (None, 0, 1, 1),
        (5, 5, 5, 5),
        (0, 0, 0.5, 179.7),
        (0, 0, 0, 1),
    )
    assert [row[0] for row in pairs_df.select(geodesic_miles(*"abcd")).collect()] == [
        None,
        None,
        None,
        69.170725,
    ]


def test_chord_is_slightly_shorter_than_geodesic(spark):
    pairs_df = frame(
        spark,
        "a double, b double, c double, d double",
        (0, 0, 4, 0),
        (88, 10, 88, -170),
        (-40, 179, -41, -178),
    )
    axes = zip(cartesian_miles("a", "b"), cartesian_miles("c", "d"), strict=True)
    squared_chord = " + ".join(f"pow({start} - {end}, 2)" for start, end in axes)
    ratios_df = pairs_df.withColumn("miles", geodesic_miles(*"abcd")).selectExpr(
        f"sqrt({squared_chord}) / miles"
    )
    assert all(0.999 < row[0] < 1 for row in ratios_df.collect())


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's \\ ${env:HOME}",
        "",
        -7,
        0.1,
        float("inf"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
        timedelta(hours=30),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert evaluate(spark, is_in("x", []), "string", ["GB"]) == [False]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padded = [" AAA\t", " A A　", "  ", None]
    assert evaluate(spark, text.strip("x"), "string", padded) == [
        "AAA",
        "A A",
        "",
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_numbers_are_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    raw_values = [
        " +12 ",
        "-3",
        "2.5",
        "-.5",
        "99999999.5",
        "3000000000",
        "1 2",
        "tbd",
        "",
        None,
    ]
    assert (
        evaluate(spark, text.parse_int("x"), "string", raw_values)
        == [12, -3] + [None] * 8
    )
    assert (
        evaluate(spark, text.parse_rounded_number("x", 8), "string", raw_values)
        == [12, -3, 3, -1] + [None] * 6
    )


def test_distances_round_half_up(spark):
    assert evaluate(spark, round_miles("x"), "double", [0.5, 2.5, 2.49]) == [1, 3, 2]
    assert evaluate(spark, miles_to_rounded_km("x"), "double", [621.37119]) == [
        Decimal(1000)
    ]


def test_is_widebody_matches_equipment_prefix(spark):
    equipment_codes = [" 77W", "332", "738", "B77", "7", None]
    assert (
        evaluate(spark, rules.is_widebody("x", CONFIG), "string", equipment_codes)
        == [True, True] + [False] * 4
    )


def test_country_rules_match_reference_for_all_sequences(spark):
    sequences_df = frame(
        spark,
        "a string, b string, c string, d string",
        *product(["US", "GB", "FR", ""], repeat=4),
    )
    result_df = sequences_df.selectExpr(
        "*",
        rules.one_stop_countries_ok(*"abc", CONFIG),
        rules.two_stop_countries_ok(*"abcd", CONFIG),
    )
    for *countries, one_stop_ok, two_stop_ok in result_df.collect():
        assert (one_stop_ok, two_stop_ok) == (
            countries_allowed(countries[:3]),
            countries_allowed(countries),
        ), countries


def test_distance_upper_bound_is_valid_and_tight(spark):
    coordinate_exprs = [
        f"(2 * rand({ord(name)}) - 1) * {limit} AS {name}"
        for name, limit in zip("abcd", [90, 180] * 2)
    ]
    far_df = spark.range(20_000).selectExpr(*coordinate_exprs)
    near_df = far_df.selectExpr("a", "b", "a * 0.9999 AS c", "b + d / 1000 AS d")
    distances_df = far_df.union(near_df).withColumn("miles", geodesic_miles(*"abcd"))
    assert (
        distances_df.where(
            f"{upper_bound_miles(*'abcd')} NOT BETWEEN miles AND 1.011 * miles + 1.001"
        ).count()
        == 0
    )


def test_geodesic_handles_duplicate_pairs_in_batch(spark):
    coordinate_exprs = "0D AS a", "0D AS b", "0D AS c", "double(nullif(id % 4, 3)) AS d"
    pairs_df = spark.range(60, numPartitions=1).selectExpr(*coordinate_exprs)
    miles = [row[0] for row in pairs_df.select(geodesic_miles(*"abcd")).collect()]
    assert miles == [None, 69.170725, 138.341449, None] * 15
