"""Validation of the routes in use against the current network and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import split_route, miles_to_rounded_km
from freightpaths.operators.geography import DetourLimits, Geography
from freightpaths.operators.ranking import GUIDE_COLUMNS
from freightpaths.operators.sequences import with_route_measures, with_rule_verdicts
from freightpaths.runtime.order_statistics import value_at_cumulative_weight
from freightpaths.runtime.stage import Stage, materialize

_HAS_LEG = "contains(route, '-')"


def check_station_rules(
    current_routes: DataFrame,
    geography: Geography,
    truck_only: Stage,
    config: RoutingConfig,
) -> DataFrame:
    """Check each distinct route against the truck-only, gateway and country rules."""
    return with_rule_verdicts(
        _get_distinct_routes(current_routes), geography, truck_only, config
    ).selectExpr(
        "route",
        f"size({split_route()}) - 2 AS stops",
        "truck_only_ok",
        "gateway_ok",
        "country_ok",
        "truck_only_ok AND gateway_ok AND country_ok AS valid",
    )


def audit_routes(
    current_routes: DataFrame,
    edges: Stage,
    limits: DetourLimits,
    tolerance_percent: int = 2,
) -> DataFrame:
    """Check each loaded route for unserved legs, an incorrect stated distance and excessive circuity."""
    return with_route_measures(
        current_routes.where(_HAS_LEG), limits, edges
    ).selectExpr(
        *GUIDE_COLUMNS,
        "legs",
        "unserved_legs",
        f"{miles_to_rounded_km('length', 'bigint')} AS computed_km",
        f"100 * abs(distance_km - computed_km) > {tolerance_percent} * computed_km AS km_wrong",
        "circuity",
        "circuity <= max_circuity AS within_limit",
    )


def fit_circuity_bands(
    current_routes: DataFrame,
    circuity_bands: DataFrame,
    limits: DetourLimits,
    percent: int = 95,
) -> DataFrame:
    """Count total and over-limit routes per mileage band, and suggest the lowest limit allowing ``percent`` of its routes."""
    routes = materialize(
        with_route_measures(_get_distinct_routes(current_routes), limits)
        .where("band IS NOT NULL AND circuity IS NOT NULL")
        .selectExpr("band AS line_no", "circuity", "circuity > max_circuity AS is_over")
    ).frame
    counts = routes.groupBy("line_no").agg(
        *exprs("count(*) AS routes", "count_if(is_over) AS over_limit")
    )
    suggested_limits = value_at_cumulative_weight(
        routes, "line_no", "circuity", "1", f"(total * {percent} + 99) DIV 100"
    )
    return (
        circuity_bands.join(counts, "line_no", "left")
        .join(
            suggested_limits.selectExpr("grp AS line_no", "value AS suggested_limit"),
            "line_no",
            "left",
        )
        .selectExpr(
            "line_no",
            "coalesce(routes, 0) AS routes",
            "IF(max_circuity IS NULL, NULL, coalesce(over_limit, 0)) AS over_limit",
            "suggested_limit",
        )
    )


def _get_distinct_routes(current_routes: DataFrame) -> DataFrame:
    return current_routes.where(_HAS_LEG).selectExpr("trim(route) AS route").distinct()
