"""Columns and transformations shared by all four kinds of path.

A path is a route with its distance, service measures and ``kind``: strict, relaxed, manual or truck.
Paths within their circuity limits are shuffled by market, all kinds together, and then filtered using
window functions partitioned by market.

These windows are robust to input skew. Routes are distinct, so the row count per market is bounded
by the network topology rather than by the number of schedule rows or duplicates in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.routes import (
    MARKET_KEY,
    market_rank,
    miles_to_rounded_km,
    round_miles,
)

PATH_COLUMNS = [
    *MARKET_KEY,
    "route",
    "stops",
    "distance",
    "circuity",
    "tot_freq",
    "tot_wb",
    "wb_available",
]
#: Columns common to every kind of path: the published columns, the connections and the market's direct distance.
MEASURED_COLUMNS = [*PATH_COLUMNS, "via", "gcd"]

MAX_CONNECTIONS = 4

_STRICT_ORDER = "stops, tot_freq DESC, circuity, tot_wb DESC, route"

# Map each kind of path to its published source priority, mode and grade.
SOURCE_PRIORITY = "CASE kind WHEN 'manual' THEN 2 WHEN 'truck' THEN 9 ELSE 1 END"
_MODE = "IF(kind = 'truck', 'T', 'F')"
_GRADE = f"CASE kind WHEN 'strict' THEN {market_rank(_STRICT_ORDER, 'kind')} WHEN 'relaxed' THEN 99 ELSE 999 END"


def deduplicate_routes(paths: DataFrame, order_by: str) -> DataFrame:
    """Deduplicate by route, keeping the row that sorts first by ``order_by``."""
    return (
        paths.selectExpr("*", f"{market_rank(order_by, 'route')} AS variant")
        .where("variant = 1")
        .drop("variant")
    )


def finalize_paths(paths: DataFrame) -> DataFrame:
    """Add ``mode``, ``source_priority``, ``grade``, ``miles`` and ``distance_km`` to selected paths."""
    return paths.selectExpr(
        "*",
        f"{_MODE} AS mode",
        f"{SOURCE_PRIORITY} AS source_priority",
        f"{_GRADE} AS grade",
        f"{round_miles('distance')} AS miles",
        f"{miles_to_rounded_km('distance')} AS distance_km",
    )


def to_wide(paths: DataFrame) -> DataFrame:
    """Flatten finalized paths to the wide schema that downstream systems read, with one column per connection."""
    return paths.selectExpr(
        *PATH_COLUMNS,
        *(f"get(via, {index}) AS cp_{index + 1}" for index in range(MAX_CONNECTIONS)),
        "mode",
        "source_priority",
        "grade",
        "gcd",
        "miles",
        "distance_km",
    )
