"""Build the network of directed flight and truck edges between stations, and the markets it could serve."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import literal
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.rules import is_home_country, is_trucking_allowed
from freightpaths.functions.text import strip
from freightpaths.operators.geography import Geography, miles_between
from freightpaths.operators.stations import freight_directions
from freightpaths.runtime.joins import ROWS_PER_SALT, spread
from freightpaths.runtime.stage import materialize

EDGE_MEASURES = ["distance", "freq", "wb", "wb_available"]


def truck_lanes(truck_schedule: DataFrame) -> DataFrame:
    """Parse the distinct lanes from the truck schedule, where ``lane`` is two concatenated three-letter codes."""
    return (
        truck_schedule.where("length(lane) >= 6")
        .selectExpr("substring(lane, 1, 3) AS origin", "substring(lane, 4, 3) AS dest")
        .distinct()
    )


def trim_lane_endpoints(lanes: DataFrame) -> DataFrame:
    """Trim whitespace from lane endpoints so they match the codes in the station dimension."""
    return lanes.selectExpr(
        *(f"{strip(endpoint)} AS {endpoint}" for endpoint in MARKET_KEY)
    )


def distinct_endpoints(lanes: DataFrame) -> DataFrame:
    """Return each distinct station ``code`` that is the origin or destination of a lane or edge."""
    return lanes.selectExpr("explode(array(origin, dest)) AS code").distinct()


def truck_only_stations(lanes: DataFrame, station_products: DataFrame) -> DataFrame:
    """Return the stations on truck lanes that neither send nor receive air freight."""
    freight_stations = freight_directions(station_products).where("inbound OR outbound")
    return (
        distinct_endpoints(trim_lane_endpoints(lanes))
        .where("code <> ''")
        .join(freight_stations, "code", "left_anti")
    )


def flight_services(
    lane_statistics: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert flight lane statistics to the input schema of :func:`network_edges`."""
    return lane_statistics.selectExpr(
        *group_cols,
        *MARKET_KEY,
        "'F' AS mode",
        "avg_freq AS freq",
        "wb",
        "wb_available",
    )


def truck_services(lanes: DataFrame, config: RoutingConfig) -> DataFrame:
    """Convert truck lanes to the input schema of :func:`network_edges`."""
    frequency = literal(float(config.truck_frequency))
    return (
        trim_lane_endpoints(lanes)
        .distinct()
        .selectExpr(
            "*", "'T' AS mode", f"{frequency} AS freq", "0D AS wb", "0 AS wb_available"
        )
    )


def network_edges(
    services: DataFrame,
    geography: Geography,
    config: RoutingConfig,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build edges from the services that have a distance and may carry freight between their endpoints.

    A flight must go from a station that sends freight to one that receives it, and may leave the
    home country only from a station with customs. A truck may not leave a closed country. Each edge
    includes the ``country`` and ``open`` of both endpoints, so the path search can apply the connection
    rules without another station lookup. ``group_cols`` identifies the network when there are several.
    """
    is_export = f"{is_home_country('origin_country', config)} AND NOT {is_home_country('dest_country', config)}"
    is_flight_allowed = (
        f"origin_outbound AND dest_inbound AND (origin_customs OR NOT ({is_export}))"
    )
    return (
        geography.locate(
            services,
            MARKET_KEY,
            ["lat", "lon", "country", "inbound", "outbound", "customs", "open"],
        )
        .where(
            f"IF(mode = 'F', {is_flight_allowed}, {is_trucking_allowed('origin_country', 'dest_country', config)})"
        )
        .withColumn("distance", miles_between(*MARKET_KEY))
        .where("distance IS NOT NULL")
        .select(
            *group_cols,
            *MARKET_KEY,
            "mode",
            *EDGE_MEASURES,
            "origin_country",
            "dest_country",
            "origin_open",
            "dest_open",
        )
    )


def market_universe(flight_edges: DataFrame, geography: Geography) -> DataFrame:
    """Return every market from a flight network station that sends freight to another that receives it.

    Only coverage reports need this cross product; the path search does not. The join generates about
    as many rows as it returns. Origins are hashed into salt buckets and destinations are replicated to
    each bucket, so the work is evenly distributed for any number of stations.
    """
    nodes = materialize(
        geography.locate(
            distinct_endpoints(flight_edges), ["code"], ["inbound", "outbound"]
        )
    )
    num_salts = max(1, ceil(nodes.rows / ROWS_PER_SALT))
    origins = nodes.frame.where("code_outbound").selectExpr(
        "code AS origin", f"pmod(hash(code), {num_salts}) AS block"
    )
    dests = nodes.frame.where("code_inbound").selectExpr(
        "code AS dest", f"explode(sequence(0, {num_salts - 1})) AS block"
    )
    pairs = spread(origins, num_salts, "block").join(
        spread(dests, num_salts, "block"), "block"
    )
    return pairs.where("origin <> dest").selectExpr(*MARKET_KEY)
