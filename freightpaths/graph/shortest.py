"""Shortest paths by leg count and by distance. Distances are summed as integers so that ties are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, to_micromiles
from freightpaths.graph.fixpoint import SearchState, propagate_min_values
from freightpaths.operators.geography import Geography
from freightpaths.runtime.joins import fan_out_join
from freightpaths.runtime.stage import Stage, materialize


def compute_min_legs(flight_edges: Stage) -> DataFrame:
    """Return the minimum flight legs and the number of shortest paths for each pair reachable via open connections.

    Runs a breadth-first search from all stations at once. Paths are counted without being enumerated.
    """
    onward_edges = flight_edges.where("origin_open").select(
        "origin AS dest", "dest AS onward"
    )
    state = SearchState(
        flight_edges.frame.selectExpr(*MARKET_KEY, "1 AS legs", "1L AS shortest_chains")
    )
    while state.frontier.rows:
        extended_df = (
            fan_out_join(state.frontier, onward_edges, ["dest"])
            .where("origin <> onward")
            .groupBy(*exprs("origin", "onward AS dest"))
            .agg(
                *exprs(
                    "min(legs) + 1 AS legs", "sum(shortest_chains) AS shortest_chains"
                )
            )
        )
        state.add(
            extended_df.join(
                state.read(searches=["origin"]).select(*MARKET_KEY),
                MARKET_KEY,
                "left_anti",
            )
        )
    return state.read()


def compute_shortest_distances(edges: Stage, geography: Geography) -> DataFrame:
    """Return the shortest ``distance`` over flight and truck edges, and its ``circuity``, for each reachable pair."""
    weighted_edges = materialize(
        edges.frame.selectExpr(
            *MARKET_KEY, f"{to_micromiles('distance')} AS length"
        ).distinct()
    )
    onward_edges = weighted_edges.select(
        "origin AS dest", "dest AS onward", "length AS onward_length"
    )

    def extend_paths(frontier: Stage) -> DataFrame:
        return (
            fan_out_join(frontier, onward_edges, ["dest"])
            .where("origin <> onward")
            .selectExpr("origin", "onward AS dest", "length + onward_length AS length")
        )

    shortest_df = propagate_min_values(
        weighted_edges.frame, MARKET_KEY, "length", extend_paths, searches=["origin"]
    )
    return geography.with_distance(shortest_df).selectExpr(
        *MARKET_KEY, "length / 1e6 AS distance", "distance / gcd AS circuity"
    )


def find_nearest_gateways(truck_edges: Stage, gateways_df: DataFrame) -> DataFrame:
    """Return the nearest gateway by road miles for each non-gateway station that can reach one by truck.

    Searches backwards from all gateways at once. Ties are broken by lowest gateway code, then fewest legs.
    """
    inbound_df = truck_edges.frame.selectExpr(
        "dest AS code", "origin", f"{to_micromiles('distance')} AS lane_length"
    )

    def extend_paths_backwards(frontier: Stage) -> DataFrame:
        return inbound_df.join(frontier.lookup(), "code").selectExpr(
            "origin AS code",
            "struct(chain.length + lane_length AS length, chain.gateway AS gateway, chain.legs + 1 AS legs) AS chain",
        )

    seeds_df = gateways_df.selectExpr(
        "code", "struct(0L AS length, code AS gateway, 0 AS legs) AS chain"
    )
    return (
        propagate_min_values(seeds_df, ["code"], "chain", extend_paths_backwards)
        .where("chain.legs > 0")
        .selectExpr(
            "code",
            "chain.gateway AS gateway",
            "chain.length / 1e6 AS distance",
            "chain.legs AS legs",
        )
    )
