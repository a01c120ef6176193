"""Generate candidate truck lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import literal
from freightpaths.functions.geodesy import cartesian_miles
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.rules import is_trucking_allowed
from freightpaths.operators.geography import Geography
from freightpaths.runtime.joins import fan_out_join
from freightpaths.runtime.stage import materialize

#: Maximum length of a proposed feeder lane.
MAX_LANE_MILES = 300.0

_AXES = ("x", "y", "z")


def drivable_lanes(
    origins: DataFrame,
    dests: DataFrame,
    geography: Geography,
    config: RoutingConfig,
    max_miles: float,
) -> DataFrame:
    """Return all permitted truck lanes of at most ``max_miles`` from the station codes in ``origins`` to ``dests``.

    The spatial join buckets stations into a 3D grid, which has no discontinuity at the poles or the date
    line, and compares only neighbouring cells. Roads and bodies of water are not taken into account.
    """
    cell_size = literal(max_miles + 1e-3)

    def geocode(codes: DataFrame, endpoint: str) -> DataFrame:
        stations = geography.locate(
            codes.selectExpr(f"code AS {endpoint}"),
            [endpoint],
            ["lat", "lon", "country"],
        )
        coordinates = zip(
            _AXES, cartesian_miles(f"{endpoint}_lat", f"{endpoint}_lon"), strict=True
        )
        return stations.where(f"{endpoint}_lat IS NOT NULL").selectExpr(
            endpoint,
            f"{endpoint}_country",
            *(f"{coordinate} AS {endpoint}_{axis}" for axis, coordinate in coordinates),
        )

    origin_cells = geocode(origins, "origin").selectExpr(
        "*", *(f"floor(origin_{axis} / {cell_size}) AS {axis}" for axis in _AXES)
    )
    dest_cells = geocode(dests, "dest")
    for axis in _AXES:
        cell_index = f"floor(dest_{axis} / {cell_size})"
        dest_cells = dest_cells.selectExpr(
            "*", f"explode(sequence({cell_index} - 1, {cell_index} + 1)) AS {axis}"
        )

    euclidean_distance = (
        f"sqrt({' + '.join(f'pow(origin_{axis} - dest_{axis}, 2)' for axis in _AXES)})"
    )
    nearby_pairs = fan_out_join(
        materialize(origin_cells), materialize(dest_cells), list(_AXES)
    ).where(
        f"{euclidean_distance} <= {cell_size} AND {is_trucking_allowed('origin_country', 'dest_country', config)}"
    )
    return geography.with_distance(
        nearby_pairs.selectExpr(*MARKET_KEY), "distance"
    ).where(f"distance <= {literal(max_miles)}")


def propose_feeder_lanes(
    edges: DataFrame,
    geography: Geography,
    config: RoutingConfig,
    max_choices: int = 3,
    max_miles: float = MAX_LANE_MILES,
) -> DataFrame:
    """Return the nearest connecting airports for each freight station that has no outbound edges."""
    edge_origins = edges.selectExpr("origin AS code").distinct()
    unserved_stations = geography.stations.frame.where("outbound").join(
        edge_origins, "code", "left_anti"
    )
    airports = (
        edges.where("mode = 'F' AND origin_open")
        .selectExpr("origin AS code")
        .distinct()
    )
    return (
        drivable_lanes(unserved_stations, airports, geography, config, max_miles)
        .selectExpr(
            "origin AS code",
            "row_number() OVER (PARTITION BY origin ORDER BY distance, dest) AS choice",
            "dest AS airport",
            "distance",
        )
        .where(f"choice <= {max_choices}")
    )
