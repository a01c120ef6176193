"""Queries and integrity checks for a finished guide."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY, split_route
from freightpaths.operators.network import EDGE_MEASURES
from freightpaths.operators.paths import MAX_CONNECTIONS
from freightpaths.operators.ranking import GUIDE_COLUMNS
from freightpaths.operators.sequences import LEG_KEY, legs_with_edges
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.order_statistics import with_positions
from freightpaths.runtime.stage import Stage, materialize


def group_routes_by_market(guide: DataFrame) -> DataFrame:
    """Return one row per market of a computed guide, with a small ``choices`` array sorted by priority."""
    return guide.groupBy(*MARKET_KEY).agg(
        *exprs(
            "sort_array(collect_list(struct(priority, route, distance_km))) AS choices"
        )
    )


def count_requests_by_market(itineraries: DataFrame) -> DataFrame:
    """Count distinct itineraries as ``requests`` per market, taking the market from the first and last station."""
    return (
        itineraries.where("size(stations) >= 2")
        .selectExpr(
            "itinerary_id",
            "trim(get(stations, 0)) AS origin",
            "trim(try_element_at(stations, -1)) AS dest",
        )
        .dropna(subset=MARKET_KEY)
        .groupBy(*MARKET_KEY)
        .agg(*exprs("count(DISTINCT itinerary_id) AS requests"))
    )


def look_up_markets(guide: DataFrame, markets: DataFrame) -> DataFrame:
    """Add each market's published routes and their distances as arrays, which are empty if it has no routes."""
    return markets.join(group_routes_by_market(guide), MARKET_KEY, "left").selectExpr(
        "* EXCEPT (choices)",
        "coalesce(array_size(choices), 0) AS route_count",
        "coalesce(choices.route, array()) AS routes",
        "coalesce(choices.distance_km, array()) AS distances_km",
    )


def list_routes(guide: DataFrame, markets: DataFrame) -> DataFrame:
    """Return any loaded guide's rows for the given markets, with their ``position`` by priority and ``route_count``.

    The requested codes are trimmed, and pairs containing a null are skipped. Duplicate and invalid
    guide rows are included. A market missing from the guide gets one row with position 0.
    """
    requested = materialize(
        markets.selectExpr(*(f"trim({name}) AS {name}" for name in MARKET_KEY))
        .dropna()
        .distinct()
    )
    detail_columns = ["route", "priority", "distance_km"]
    matched = with_positions(
        guide.join(requested.lookup(), MARKET_KEY, "left_semi").select(
            *MARKET_KEY, *detail_columns
        ),
        MARKET_KEY,
        ["priority", "route", "distance_km"],
    )
    unmatched = requested.frame.join(
        matched.where("position = 1"), MARKET_KEY, "left_anti"
    )
    return union_by_name([matched, unmatched]).selectExpr(
        *MARKET_KEY,
        "int(coalesce(position, 0)) AS position",
        "int(coalesce(group_size, 0)) AS route_count",
        *detail_columns,
    )


def sample_markets(guide: DataFrame, per_origin: int = 5, seed: int = 0) -> DataFrame:
    """Randomly sample up to ``per_origin`` markets for each origin and return all of their routes.

    Markets are ordered by a seeded hash, so the sample does not depend on row order or task retries.
    """
    sample_rank = f"dense_rank() OVER (PARTITION BY origin ORDER BY xxhash64({seed}L, origin, dest), dest)"
    return (
        guide.selectExpr("*", f"{sample_rank} AS draw")
        .where(f"draw <= {per_origin}")
        .selectExpr(*GUIDE_COLUMNS)
    )


def explode_route_legs(guide: DataFrame, paths: DataFrame, edges: Stage) -> DataFrame:
    """Explode computed routes into legs with their mode and edge measures (null for manual route legs with no flight)."""
    mode_expr = "IF((front_truck AND leg_index = 0) OR (end_truck AND leg_index = stops), 'T', 'F')"
    path_details = paths.selectExpr(
        *ROUTE_KEY,
        "concat(array(origin), via, array(dest)) AS stations",
        f"transform(sequence(0, stops), leg_index -> {mode_expr}) AS modes",
    )
    legs = legs_with_edges(
        guide.join(path_details, ROUTE_KEY), edges, *ROUTE_KEY, "priority"
    )
    return legs.selectExpr(
        *ROUTE_KEY, "priority", "leg_no", *LEG_KEY, "mode", *EDGE_MEASURES
    )


def compute_edge_usage(legs: DataFrame, edges: DataFrame) -> DataFrame:
    """Count routes, first choices and markets per edge from :func:`explode_route_legs`, including unused edges."""
    usage = (
        legs.groupBy(*LEG_KEY, "mode", *MARKET_KEY)
        .agg(
            *exprs(
                "count(DISTINCT priority) AS routes",
                "bool_or(priority = 1) AS is_first",
            )
        )
        .groupBy(*exprs("leg_origin AS origin", "leg_dest AS dest", "mode"))
        .agg(
            *exprs(
                "sum(routes) AS routes",
                "count(*) AS markets",
                "count_if(is_first) AS first_choices",
            )
        )
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("routes", "markets", "first_choices")
    )
    return edges.join(usage, [*MARKET_KEY, "mode"], "left").selectExpr(
        *MARKET_KEY, "mode", "freq", "wb", *count_exprs
    )


def check_integrity(guide: DataFrame, config: RoutingConfig) -> DataFrame:
    """Check the integrity constraints for each market of any loaded guide. A null result counts as a failure."""

    def all_rows_satisfy(condition: str) -> str:
        return f"bool_and(coalesce({condition}, false))"

    constraints = {
        "priorities_ok": (
            f"count(*) <= {config.guide_size} AND count(DISTINCT priority) = count(*)"
            " AND min(priority) <=> 1 AND max(priority) <=> count(*)"
        ),
        "routes_unique": "count(DISTINCT struct(route)) = count(*)",
        "ends_ok": all_rows_satisfy(
            f"size(stations) BETWEEN 2 AND {MAX_CONNECTIONS + 2}"
            " AND get(stations, 0) = origin AND try_element_at(stations, -1) = dest"
        ),
        "distances_ok": all_rows_satisfy("distance_km > 0"),
        "nonstop_first": all_rows_satisfy(
            "route IS NULL OR size(stations) <> 2 OR priority = 1"
        ),
    }
    return (
        guide.selectExpr("*", f"{split_route()} AS stations")
        .groupBy(*MARKET_KEY)
        .agg(
            *exprs(
                "count(*) AS row_count",
                *(
                    f"{constraint} AS {name}"
                    for name, constraint in constraints.items()
                ),
            )
        )
        .selectExpr("*", f"{' AND '.join(constraints)} AS valid")
    )
