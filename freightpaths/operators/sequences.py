"""Validate station sequences of any length that come from outside the path search.

Each sequence is exploded into legs, joined to lookup tables, and aggregated back to one row.
Legs carry only a short key, so the cost is linear in the sequence length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import to_micromiles, split_route
from freightpaths.functions.rules import one_stop_countries_ok, two_stop_countries_ok
from freightpaths.operators.geography import DetourLimits, Geography, miles_between
from freightpaths.operators.network import EDGE_MEASURES
from freightpaths.runtime.stage import Stage, materialize

LEG_KEY = ["leg_origin", "leg_dest"]

_ROUTE_ID = "unhex(sha2(route, 256)) AS route_id"


def explode_legs(rows: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode ``stations`` into one row per leg, with ``extra_exprs``, ``leg_no``, ``leg_origin`` and ``leg_dest``.

    An input row with no legs produces one row with null leg columns.
    """
    leg_destinations = (
        "IF(size(stations) > 1, slice(stations, 2, size(stations) - 1), NULL)"
    )
    return rows.selectExpr(
        "*", f"posexplode_outer({leg_destinations}) AS (leg_index, leg_dest)"
    ).selectExpr(
        *extra_exprs,
        "leg_index + 1 AS leg_no",
        "stations[leg_index] AS leg_origin",
        "leg_dest",
    )


def legs_with_edges(rows: DataFrame, edges: Stage, *extra_exprs: str) -> DataFrame:
    """Explode ``stations`` and ``modes`` into legs and left join the edge measures, which are null if unmatched."""
    legs = explode_legs(rows, *extra_exprs, "modes[leg_index] AS mode")
    edge_lookup = edges.lookup(
        "origin AS leg_origin", "dest AS leg_dest", "mode", *EDGE_MEASURES
    )
    return legs.join(edge_lookup, [*LEG_KEY, "mode"], "left")


def with_rule_attributes(
    legs: DataFrame, geography: Geography, truck_only: Stage
) -> DataFrame:
    """Enrich legs with the station attributes required by :func:`rule_verdicts`."""
    return geography.locate(legs, LEG_KEY, ["country", "open"]).join(
        truck_only.lookup("code AS leg_origin", "true AS leg_origin_truck_only"),
        "leg_origin",
        "left",
    )


def rule_verdicts(config: RoutingConfig) -> dict[str, str]:
    """Return the three connection rules as SQL aggregate expressions over a sequence's legs.

    The country rule applies only to one-stop and two-stop sequences.
    """
    country_exprs = ["max(IF(leg_no = 1, leg_origin_country, NULL))"]
    country_exprs += [
        f"max(IF(leg_no = {leg}, leg_dest_country, NULL))" for leg in (1, 2, 3)
    ]
    return {
        "truck_only_ok": "bool_and(leg_no = 1 OR leg_origin_truck_only IS NULL)",
        "gateway_ok": "bool_and(leg_no = 1 OR leg_origin_open)",
        "country_ok": (
            f"CASE count(*) WHEN 2 THEN {one_stop_countries_ok(*country_exprs[:3], config)}"
            f" WHEN 3 THEN {two_stop_countries_ok(*country_exprs, config)} ELSE true END"
        ),
    }


def with_rule_verdicts(
    rows: DataFrame, geography: Geography, truck_only: Stage, config: RoutingConfig
) -> DataFrame:
    """Add the three :func:`rule_verdicts` columns for each row's ``route``, which must have at least one leg."""
    rule_results = (
        with_rule_attributes(_distinct_route_legs(rows), geography, truck_only)
        .groupBy("route_id")
        .agg(
            *exprs(
                *(
                    f"{rule_expr} AS {name}"
                    for name, rule_expr in rule_verdicts(config).items()
                )
            )
        )
    )
    return _join_by_route(rows, rule_results)


def with_route_measures(
    rows: DataFrame, limits: DetourLimits, edges: Stage | None = None
) -> DataFrame:
    """Add distance and circuity measures for each row's ``route``, which must not be null.

    Adds ``legs``, ``length`` and, based on the route's own endpoints, ``gcd``, ``band``,
    ``max_circuity`` and ``circuity``. The length is null if any leg has no distance. If ``edges``
    is given, ``unserved_legs`` counts the legs with no flight or truck service.
    """
    legs = limits.geography.locate(_distinct_route_legs(rows), LEG_KEY, ["lat", "lon"])
    legs = legs.withColumn("miles", miles_between(*LEG_KEY))
    agg_exprs = [
        "int(count(leg_no)) AS legs",
        f"IF(count(miles) = count(*), sum({to_micromiles('miles')}) / 1e6, NULL) AS length",
    ]
    if edges is not None:
        served_legs = edges.narrowed(
            lambda df: df.selectExpr(
                "origin AS leg_origin", "dest AS leg_dest"
            ).distinct()
        )
        legs = legs.join(served_legs.lookup("*", "true AS served"), LEG_KEY, "left")
        agg_exprs.append("int(count(leg_no) - count(served)) AS unserved_legs")

    totals_df = _join_by_route(rows, legs.groupBy("route_id").agg(*exprs(*agg_exprs)))
    endpoints_df = totals_df.selectExpr(
        "struct(*) AS row",
        "substring_index(route, '-', 1) AS origin",
        "substring_index(route, '-', -1) AS dest",
    )
    return limits.measure(endpoints_df).selectExpr(
        "row.*", "gcd", "band", "max_circuity", "row.length / gcd AS circuity"
    )


def _distinct_route_legs(rows: DataFrame) -> DataFrame:
    routes = (
        rows.selectExpr("route")
        .distinct()
        .selectExpr(_ROUTE_ID, f"{split_route()} AS stations")
    )
    return explode_legs(routes, "route_id")


def _join_by_route(rows: DataFrame, route_attributes: DataFrame) -> DataFrame:
    return (
        rows.selectExpr("*", _ROUTE_ID)
        .join(materialize(route_attributes).lookup(), "route_id")
        .drop("route_id")
    )
