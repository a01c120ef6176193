"""Analyze the impact of a station or leg outage on a published guide, without rebuilding the guide."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.audit.guides import group_routes_by_market
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, split_route
from freightpaths.operators.sequences import LEG_KEY, explode_legs


def station_outage_impact(guide: DataFrame) -> DataFrame:
    """Count the affected routes, markets, first-choice markets and markets with no alternative per connecting station.

    A station's counts exclude markets that have it as their origin or destination.
    """
    return (
        guide.selectExpr("*", "count(*) OVER (PARTITION BY origin, dest) AS published")
        .selectExpr(
            "*", f"explode(array_except({split_route()}, array(origin, dest))) AS code"
        )
        .groupBy(*MARKET_KEY, "code")
        .agg(
            *exprs(
                "count(*) AS routes",
                "bool_or(priority = 1) AS is_first",
                "count(*) = max(published) AS is_only",
            )
        )
        .groupBy("code")
        .agg(
            *exprs(
                "sum(routes) AS routes",
                "count(*) AS markets",
                "count_if(is_first) AS first_choice_markets",
                "count_if(is_only) AS stranded_markets",
            )
        )
    )


def leg_outage_fallbacks(guide: DataFrame) -> DataFrame:
    """For each leg of each market's first-choice route, return the best published route that avoids it, if any."""
    markets = group_routes_by_market(guide).selectExpr(
        "*", f"{split_route('choices[0].route')} AS stations"
    )
    avoids_leg = "NOT contains(concat('-', choice.route, '-'), concat('-', leg_origin, '-', leg_dest, '-'))"
    return (
        explode_legs(markets, *MARKET_KEY, "choices")
        .selectExpr("*", f"get(filter(choices, choice -> {avoids_leg}), 0) AS fallback")
        .selectExpr(
            *MARKET_KEY,
            *LEG_KEY,
            "fallback.route AS fallback_route",
            "fallback.priority AS fallback_priority",
            "bigint(fallback.distance_km - choices[0].distance_km) AS extra_km",
        )
        .distinct()
    )
