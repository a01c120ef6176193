"""Validation of the guide's truck legs against road distances. The path search uses only great-circle distances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import ROUTE_KEY, to_micromiles
from freightpaths.operators.geography import DetourLimits
from freightpaths.operators.sequences import LEG_KEY
from freightpaths.runtime.stage import materialize


def select_best_drives(road_distances: DataFrame) -> DataFrame:
    """Select the shortest drive with positive mileage per directed pair, preferring drives with no sea crossing."""
    return (
        road_distances.where("miles > 0")
        .groupBy(*exprs("trim(origin) AS leg_origin", "trim(dest) AS leg_dest"))
        .agg(
            *exprs(
                "min(struct(upper(trim(sea_crossing)) <=> 'Y' AS by_sea, miles)) AS drive"
            )
        )
    )


def compute_road_detours(
    legs: DataFrame, road_distances: DataFrame, limits: DetourLimits
) -> DataFrame:
    """Recompute the circuity of published routes with truck legs, using road miles for those legs.

    ``road_miles``, ``road_circuity`` and ``within_limit`` are null if any truck leg has no road distance.
    """
    drives = materialize(
        select_best_drives(road_distances).selectExpr("*", "'T' AS mode")
    )
    routes = (
        legs.join(drives.lookup(), [*LEG_KEY, "mode"], "left")
        .groupBy(*ROUTE_KEY, "priority")
        .agg(
            *exprs(
                "count_if(mode = 'T') AS truck_legs",
                "count_if(mode = 'T' AND drive IS NULL) AS unmeasured_legs",
                "count_if(drive.by_sea) AS sea_crossings",
                "IF(count(drive) = count_if(mode = 'T'), sum(drive.miles), NULL) AS road_miles",
                f"sum(IF(mode = 'F', {to_micromiles('distance')}, 0)) / 1e6 AS flown_miles",
            )
        )
        .where("truck_legs > 0")
    )
    return limits.with_circuity(
        routes.selectExpr("*", "flown_miles + road_miles AS distance")
    ).selectExpr(
        *routes.columns,
        "circuity AS road_circuity",
        "circuity <= max_circuity AS within_limit",
    )
