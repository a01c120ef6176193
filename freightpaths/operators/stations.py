"""Build the station dimension, with one row per station, from the four station inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.text import strip, parse_int
from freightpaths.runtime.joins import union_by_name
from freightpaths.sources.files import create_empty_df

_STATION_ATTRIBUTES_SCHEMA = (
    "code string, line_no bigint, lat double, lon double, country string,"
    " inbound boolean, outbound boolean, customs boolean, gateway boolean"
)
_LAST_POSITION = ("max_by(lat, line_no) AS lat", "max_by(lon, line_no) AS lon")

FLAGS = ("inbound", "outbound", "customs", "gateway")


def station_coordinates(station_lines: DataFrame) -> DataFrame:
    """Return ``code, lat, lon`` from the last valid line for each code. North and west are positive."""
    return (
        _parse_coordinates(station_lines).groupBy("code").agg(*exprs(*_LAST_POSITION))
    )


def freight_directions(station_products: DataFrame) -> DataFrame:
    """Derive the ``inbound`` and ``outbound`` freight flags for each product row. Mail does not count as freight."""
    return station_products.selectExpr(
        f"{strip('code')} AS code",
        "trim(product_type) <> 'MAIL' AND trim(direction) IN ('I', 'B') AS inbound",
        "trim(product_type) <> 'MAIL' AND trim(direction) IN ('O', 'B') AS outbound",
    )


def station_dimension(
    station_lines: DataFrame | None = None,
    station_products: DataFrame | None = None,
    station_facilities: DataFrame | None = None,
    station_master: DataFrame | None = None,
) -> DataFrame:
    """Return ``code, lat, lon, country`` and the four flags for every station in any of the given inputs.

    The inputs are unioned and aggregated once instead of being joined. A flag is true if any row
    sets it. Conflicting countries resolve to the maximum value, and a missing country defaults to ''.
    """
    sources = (
        (station_lines, _parse_coordinates),
        (station_products, freight_directions),
        (station_facilities, _parse_customs_flags),
        (station_master, _parse_station_master),
    )
    attribute_dfs = [
        extract(source) for source, extract in sources if source is not None
    ]
    if not attribute_dfs:
        raise ValueError("at least one station input is needed")
    return (
        union_by_name(
            [
                create_empty_df(
                    attribute_dfs[0].sparkSession, _STATION_ATTRIBUTES_SCHEMA
                ),
                *attribute_dfs,
            ]
        )
        .where("code <> ''")
        .groupBy("code")
        .agg(
            *exprs(
                *_LAST_POSITION,
                "coalesce(max(country), '') AS country",
                *(f"coalesce(bool_or({flag}), false) AS {flag}" for flag in FLAGS),
            )
        )
    )


def _parse_coordinates(station_lines: DataFrame) -> DataFrame:
    """Parse the fixed-width station file, dropping invalid lines.

    The code is at positions 1-3, latitude at 34-40 and longitude at 41-48.
    """
    return station_lines.selectExpr(
        f"{strip('substring(line, 1, 3)')} AS code",
        "line_no",
        f"{_parse_dms(start=34, degree_digits=2, negative='S')} AS lat",
        f"{_parse_dms(start=41, degree_digits=3, negative='E')} AS lon",
    ).where("code <> '' AND lat IS NOT NULL AND lon IS NOT NULL")


def _parse_dms(start: int, degree_digits: int, negative: str) -> str:
    """Build a SQL expression that converts a DMS coordinate to decimal degrees.

    The field holds degrees, two-digit minutes, two-digit seconds and a hemisphere letter.
    """
    minutes_start = start + degree_digits
    degrees = parse_int(f"substring(line, {start}, {degree_digits})")
    minutes = parse_int(f"substring(line, {minutes_start}, 2)")
    seconds = parse_int(f"substring(line, {minutes_start + 2}, 2)")
    sign = f"IF(substring(line, {minutes_start + 4}, 1) = '{negative}', -1, 1)"
    return f"({degrees} + {minutes} / 60 + {seconds} / 3600) * {sign}"


def _parse_customs_flags(station_facilities: DataFrame) -> DataFrame:
    return station_facilities.selectExpr(
        f"{strip('code')} AS code",
        "trim(facility_type) = 'CUSTOMS' AND trim(customs_port) = 'Y' AS customs",
    )


def _parse_station_master(station_master: DataFrame) -> DataFrame:
    return station_master.selectExpr(
        f"{strip('code')} AS code",
        f"{strip('country')} AS country",
        "trim(gateway) = 'Y' AS gateway",
    )
