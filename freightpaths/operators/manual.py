"""Parse and validate routes entered manually by planners."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from freightpaths.functions.routes import MARKET_KEY, build_route
from freightpaths.functions.text import strip
from freightpaths.operators.geography import DetourLimits, miles_between
from freightpaths.operators.paths import MEASURED_COLUMNS
from freightpaths.operators.search import within_limit

# 1-based position of each three-letter code in a fixed-width line. The destination precedes the connections.
_FIELD_STARTS = {"origin": 1, "dest": 4, "cp_1": 7, "cp_2": 10}


def parse_manual_routes(lines: DataFrame) -> DataFrame:
    """Parse each line into a row with a ``status`` of ok, short or bad_code. Only ok lines have a route.

    An incomplete second connection and any trailing remarks are ignored.
    """
    fields = lines.selectExpr(
        "line_no",
        f"length({strip('line')}) AS line_length",
        *(
            f"{strip(f'substring(line, {start}, 3)')} AS {name}"
            for name, start in _FIELD_STARTS.items()
        ),
    ).selectExpr(
        "line_no",
        "CASE WHEN line_length < 9 THEN 'short' WHEN length(concat(origin, dest, cp_1)) < 9 THEN 'bad_code'"
        " ELSE 'ok' END AS status",
        *MARKET_KEY,
        "cp_1",
        "IF(length(cp_2) = 3, cp_2, NULL) AS cp_2",
    )
    column_exprs = {
        "origin": "origin",
        "dest": "dest",
        "route": build_route("origin", "cp_1", "cp_2", "dest"),
        "stops": "IF(cp_2 IS NULL, 1, 2)",
        "cp_1": "cp_1",
        "cp_2": "cp_2",
    }
    return fields.selectExpr(
        "line_no",
        "status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
    )


def manual_paths(parsed: DataFrame, limits: DetourLimits) -> DataFrame:
    """Return the distinct manual routes that have a distance for every leg and are within their circuity limit.

    No other rule applies. Legs do not have to match a scheduled flight, so the service measures are zero.
    """
    return (
        _with_route_distances(parsed, limits)
        .where(within_limit())
        .selectExpr("*", "0D AS tot_freq", "0D AS tot_wb", "0 AS wb_available")
        .selectExpr(*MEASURED_COLUMNS, "'manual' AS kind")
    )


def line_outcomes(
    parsed: DataFrame, limits: DetourLimits, paths: DataFrame, guide: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each input line, with its route's ``priority`` if the route is published."""
    routes = (
        _with_route_distances(parsed, limits)
        .join(
            paths.where("kind = 'manual'").selectExpr("route", "true AS added"),
            "route",
            "left",
        )
        .join(guide.selectExpr("route", "priority"), "route", "left")
        .selectExpr(
            "route",
            """CASE WHEN circuity IS NULL THEN 'no_distance'
                    WHEN max_circuity IS NULL THEN 'no_band'
                    WHEN circuity > max_circuity THEN 'too_circuitous'
                    WHEN added THEN 'added'
                    ELSE 'already_found' END AS outcome""",
            "circuity",
            "priority",
        )
    )
    return parsed.join(routes, "route", "left").selectExpr(
        "line_no",
        "route",
        "coalesce(outcome, status) AS outcome",
        "circuity",
        "priority",
    )


def _with_route_distances(parsed: DataFrame, limits: DetourLimits) -> DataFrame:
    routes = (
        parsed.where("status = 'ok'")
        .selectExpr(
            *MARKET_KEY, "route", "stops", "cp_1", "coalesce(cp_2, cp_1) AS last_cp"
        )
        .distinct()
    )
    station_cols = ["origin", "cp_1", "last_cp", "dest"]
    leg_distances = {
        f"to_{end}": miles_between(start, end) for start, end in pairwise(station_cols)
    }
    with_coords = limits.geography.locate(routes, station_cols, ["lat", "lon"])
    return limits.with_limit(
        with_coords.withColumns({**leg_distances, "gcd": miles_between(*MARKET_KEY)})
    ).selectExpr(
        "*",
        "slice(array(cp_1, last_cp), 1, stops) AS via",
        "to_cp_1 + IF(stops = 2, to_last_cp, 0) + to_dest AS distance",
        "distance / gcd AS circuity",
    )
