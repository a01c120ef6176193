"""Aggregate the industry schedule into the carrier's service statistics for each lane.

The schedule is by far the largest input. Its filters are pushed down to the scan, and every reduction
starts with a map-side partial aggregation, so a single task never has to hold all the rows of a hub,
a lane or a heavily duplicated record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.counting import count_distinct_days
from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.rules import is_widebody, widebody_available
from freightpaths.operators.stations import freight_directions
from freightpaths.runtime.joins import repartition_fully

#: Identifies one dated departure, which the schedule lists once per publication and marketing carrier.
FLIGHT_KEY = ["op_carrier", "op_flight", "origin", "dest", "dep_date", "dep_minute"]
VERSION_KEY = [*FLIGHT_KEY, "published"]
FLIGHT_COLUMNS = [*VERSION_KEY, "equipment", "widebody", "dep_gmt", "arr_gmt"]

#: The flight key reordered for sorting. The flight number comes first because Spark sorts fastest
#: on a high-cardinality leading column.
FLIGHT_KEY_BY_NUMBER = [
    "op_flight",
    "dep_date",
    "dep_minute",
    "origin",
    "dest",
    "op_carrier",
]
FLIGHT_KEY_SQL = ", ".join(FLIGHT_KEY_BY_NUMBER)

HAS_VERSION_KEY = " AND ".join(f"{column} IS NOT NULL" for column in VERSION_KEY)

_COPIES_PER_CHUNK = 10_000


def trim_codes(schedule: DataFrame) -> DataFrame:
    """Trim space padding from the schedule's station and aircraft codes."""
    code_cols = ("origin", "dest", "equipment")
    return schedule.selectExpr(
        *(
            f"trim({name}) AS {name}" if name in code_cols else name
            for name in schedule.columns
        )
    )


def exclude_codeshares(schedule: DataFrame) -> DataFrame:
    """Keep rows whose operating and marketing carrier and flight number match, to avoid double-counting codeshares."""
    return trim_codes(
        schedule.where("op_carrier = mkt_carrier AND op_flight = mkt_flight")
    )


def filter_passenger_flights(schedule: DataFrame, config: RoutingConfig) -> DataFrame:
    """Return all carriers' passenger flights within the horizon, with a 0/1 ``widebody`` flag.

    Codeshares and withdrawal records are excluded.
    """
    return (
        exclude_codeshares(schedule)
        .where(
            f"dep_date >= {literal(config.as_of)} AND dep_date <= {literal(config.horizon_end)}"
            " AND passenger = 'Y' AND publish_code <> 'X'"
        )
        .selectExpr("*", f"IF({is_widebody('equipment', config)}, 1, 0) AS widebody")
    )


def filter_by_carrier(schedule: DataFrame, config: RoutingConfig) -> DataFrame:
    """Filter to the flights operated by the configured carrier."""
    return schedule.where(f"op_carrier = {literal(config.carrier)}")


def operated_flights(schedule: DataFrame, config: RoutingConfig) -> DataFrame:
    """Apply :func:`filter_passenger_flights` to the configured carrier's flights."""
    return filter_passenger_flights(filter_by_carrier(schedule, config), config)


def between_freight_stations(df: DataFrame, station_products: DataFrame) -> DataFrame:
    """Filter to the rows whose ``origin`` can send freight and whose ``dest`` can receive it."""
    directions = freight_directions(station_products)
    outbound_stations = directions.where("outbound").selectExpr("code AS origin")
    inbound_stations = directions.where("inbound").selectExpr("code AS dest")
    return (
        df.where("origin <> '' AND dest <> ''")
        .join(outbound_stations, "origin", "left_semi")
        .join(inbound_stations, "dest", "left_semi")
        .selectExpr(*df.columns)
    )


def latest_rows(flights: DataFrame) -> DataFrame:
    """Return the distinct rows of each flight's latest version, with their occurrence count in ``copies``."""
    deduplicated = (
        flights.where(HAS_VERSION_KEY)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(*exprs("count(*) AS copies"))
    )
    ranked = deduplicated.selectExpr(
        "*",
        f"rank() OVER (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY published DESC) AS age",
    )
    return ranked.where("age = 1").drop("age")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`latest_rows` ``copies`` times, chunking large counts across tasks to avoid skew."""
    return (
        df.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK}L)) AS made"
        )
        .repartition(*FLIGHT_KEY, "made")
        .selectExpr(
            "*",
            f"explode(sequence(1L, least(copies - made, {_COPIES_PER_CHUNK}))) AS copy",
        )
        .selectExpr(*FLIGHT_COLUMNS)
    )


def version_counts(flights: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count all rows (``flights``) and wide-body rows (``widebodies``) in each published version of each flight."""
    return (
        flights.where(HAS_VERSION_KEY)
        .groupBy(*group_cols, *VERSION_KEY)
        .agg(*exprs("count(*) AS flights", "sum(widebody) AS widebodies"))
    )


def latest_version_counts(versions: DataFrame) -> DataFrame:
    """Filter :func:`version_counts` to each flight's latest version, returning one row per flight."""
    # Use lead(): an aggregation or top-1 would buffer every flight again in the task that just counted its versions.
    next_version = f"lead(published) OVER (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY published) AS successor"
    return (
        versions.selectExpr("*", next_version)
        .where("successor IS NULL")
        .selectExpr(*VERSION_KEY, "flights", "widebodies")
    )


def count_flights(flights: DataFrame) -> DataFrame:
    """Return one row per flight with the ``flights`` and ``widebodies`` counts of its latest version."""
    return latest_version_counts(version_counts(flights))


def add_versions(counted_flights: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge the :func:`version_counts` of an incremental load into the output of :func:`count_flights`.

    Rows for a flight's latest version are added to its counts, a newer version replaces them, and
    older versions are ignored.
    """
    # These rows compress so well that coalescing partitions by size would leave each task hashing millions of flights.
    grouped = repartition_fully(
        counted_flights.unionByName(versions), *FLIGHT_KEY
    ).groupBy(*VERSION_KEY)
    return latest_version_counts(
        grouped.agg(*exprs("sum(flights) AS flights", "sum(widebodies) AS widebodies"))
    )


def lane_statistics(
    counted_flights: DataFrame, config: RoutingConfig, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute average daily flights and wide-bodies per lane from the :func:`latest_version_counts` of one horizon.

    Days without service are excluded from the average, so a weekly flight has a frequency of 1.
    """
    service_days = count_distinct_days("dep_date", config.horizon_days + 1)
    return counted_flights.groupBy(*group_cols, *MARKET_KEY).agg(
        *exprs(
            f"{service_days} AS service_days",
            f"sum(flights) / {service_days} AS avg_freq",
            f"sum(widebodies) / {service_days} AS wb",
            f"{widebody_available(f'sum(widebodies) / {service_days}', config)} AS wb_available",
        )
    )
