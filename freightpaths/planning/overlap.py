"""Estimate market overlap from one small sketch per gateway, to find gateways that could substitute for each other.

A theta sketch retains the markets whose hashes fall below a threshold. All gateways use the same hash
function, so both sketches are complete below the lower of their thresholds, and their intersection in
that range is an unbiased sample of the full intersection.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.runtime.joins import spread
from freightpaths.runtime.stage import Stage, materialize

# Sketches are sized so that the error bound covers this many standard deviations.
_DEVIATIONS = 5


def gateway_sketches(
    paths: DataFrame, gateways: Stage, relative_error: float = 0.02
) -> DataFrame:
    """Build a theta ``sketch`` of the markets connecting through each ``gateway`` that at least one path uses.

    Estimates are off by at most ``relative_error`` times the number of markets involved, except in about one
    case in a million. Sketch size depends only on the error: by default it is at most 1 MB, and exact up to
    65,536 markets. Each task pre-aggregates its own paths, so the busiest gateway does not become a hot key.
    """
    if not 0.001 <= relative_error < 1:
        raise ValueError("the error must be at least 0.001 and below 1")
    lg_nom_entries = ceil(2 * log2(_DEVIATIONS / relative_error))
    return (
        paths.selectExpr("xxhash64(origin, dest) AS market", "explode(via) AS gateway")
        .join(gateways.lookup("code AS gateway"), "gateway", "left_semi")
        .groupBy("gateway")
        .agg(*exprs(f"theta_sketch_agg(market, {lg_nom_entries}) AS sketch"))
    )


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the individual and shared market counts for each pair of materialized :func:`gateway_sketches`.

    Returns one row per pair. Pairs are generated from gateway codes and repartitioned before the sketches are joined.
    """
    indexed_gateways = materialize(
        sketches.selectExpr("gateway", "row_number() OVER (ORDER BY gateway) AS place")
    )
    pairs = (
        indexed_gateways.frame.where("place > 1")
        .selectExpr("gateway AS gateway_b", "explode(sequence(1, place - 1)) AS place")
        .join(indexed_gateways.lookup("gateway AS gateway_a", "place"), "place")
    )
    sketches_with_counts = materialize(
        sketches.selectExpr("*", "theta_sketch_estimate(sketch) AS markets")
    )
    pairs = spread(pairs, indexed_gateways.rows, "gateway_a")
    for side in "ab":
        lookup = sketches_with_counts.lookup(
            *(f"{name} AS {name}_{side}" for name in ("gateway", "sketch", "markets"))
        )
        pairs = pairs.join(lookup, f"gateway_{side}")
    overlap_expr = "least(theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)), markets_a, markets_b)"
    return pairs.selectExpr(
        "gateway_a",
        "gateway_b",
        "markets_a",
        "markets_b",
        f"{overlap_expr} AS shared_markets",
    )
