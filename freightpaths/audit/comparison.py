"""Differences between two route lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import array_literal, exprs
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY
from freightpaths.operators.geography import DetourLimits
from freightpaths.operators.published import deduplicate_guide_routes
from freightpaths.operators.sequences import with_route_measures
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import Stage, materialize


def get_route_keys(routes: DataFrame) -> DataFrame:
    """Return the distinct trimmed route keys (market and route)."""
    return routes.selectExpr(
        *(f"trim({name}) AS {name}" for name in ROUTE_KEY)
    ).distinct()


def diff_markets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the markets that are ``missing`` from the new list or ``extra`` in it, with their route counts.

    A market with a null origin or destination never matches.
    """
    combined = union_by_name(
        [
            old.selectExpr(*MARKET_KEY, "true AS is_old"),
            new.selectExpr(*MARKET_KEY, "false AS is_old"),
        ]
    )
    return (
        combined.groupBy(*MARKET_KEY)
        .agg(
            *exprs(
                "count_if(is_old) AS old_routes", "count_if(NOT is_old) AS new_routes"
            )
        )
        .where("old_routes = 0 OR new_routes = 0 OR origin IS NULL OR dest IS NULL")
        .selectExpr(
            *MARKET_KEY,
            "stack(2, 'missing', old_routes, 'extra', new_routes) AS (status, routes)",
        )
        .where("routes > 0")
    )


def diff_routes(old_guide: DataFrame, new_guide: DataFrame) -> DataFrame:
    """Classify each route in either guide as added, dropped, moved or same, with its priorities and distance change."""

    def prefix_columns(guide: DataFrame, side: str) -> DataFrame:
        return guide.selectExpr(
            *ROUTE_KEY,
            f"true AS in_{side}",
            f"priority AS {side}_priority",
            f"distance_km AS {side}_km",
        )

    return (
        prefix_columns(deduplicate_guide_routes(old_guide), "old")
        .join(prefix_columns(new_guide, "new"), ROUTE_KEY, "full")
        .selectExpr(
            *ROUTE_KEY,
            """CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'dropped'
                    WHEN old_priority = new_priority THEN 'same' ELSE 'moved' END AS change""",
            "old_priority",
            "new_priority",
            "bigint(new_km - old_km) AS km_change",
        )
    )


def explain_dropped_routes(
    old_guide: DataFrame,
    new_guide: DataFrame,
    routes_by_reason: Mapping[str, DataFrame],
    edges: Stage,
    limits: DetourLimits,
) -> DataFrame:
    """Return a ``reason`` for each route that is in the old guide but not in the new one.

    ``routes_by_reason`` maps each reason to the routes that reached the corresponding stage, latest
    stage first. Routes the run never built are checked against the network and detour limits instead.
    """
    route_occurrences = union_by_name(
        [
            old_guide.dropna(subset=ROUTE_KEY).selectExpr(*ROUTE_KEY, "true AS is_old"),
            *(
                routes.selectExpr(*ROUTE_KEY, f"{steps_from_end} AS steps_short")
                for steps_from_end, routes in enumerate(
                    [new_guide, *routes_by_reason.values()]
                )
            ),
        ]
    )
    dropped = materialize(
        route_occurrences.groupBy(*ROUTE_KEY)
        .agg(*exprs("bool_or(is_old) AS is_old", "min(steps_short) AS steps_short"))
        .where("is_old AND steps_short IS DISTINCT FROM 0")
    )
    unbuilt = dropped.frame.where("steps_short IS NULL")
    unbuilt_reasons = with_route_measures(unbuilt, limits, edges).selectExpr(
        *ROUTE_KEY,
        """CASE WHEN legs = 0 OR substring_index(route, '-', 1) <> origin
                     OR substring_index(route, '-', -1) <> dest THEN 'malformed'
                WHEN unserved_legs > 0 THEN 'missing_leg'
                WHEN max_circuity IS NULL THEN 'no_band'
                WHEN circuity > max_circuity THEN 'too_circuitous'
                ELSE 'other' END AS reason""",
    )
    built = dropped.frame.where("steps_short IS NOT NULL")
    return union_by_name(
        [
            built.selectExpr(
                *ROUTE_KEY,
                f"get({array_literal(routes_by_reason)}, steps_short - 1) AS reason",
            ),
            unbuilt_reasons,
        ]
    )
