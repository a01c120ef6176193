"""Rank each market's paths and select the top routes for the guide.

Small shipments favor frequent service and large ones favor direct wide-body service. The guide
interleaves the two rankings using a fixed pattern of slots. The sort orders here encode the business
rules; each uses the route as a final tie-breaker, so results do not depend on input row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import array_literal
from freightpaths.functions.routes import (
    ROUTE_KEY,
    market_rank,
    cumulative_market_window,
)
from freightpaths.operators.paths import MAX_CONNECTIONS
from freightpaths.runtime.joins import union_by_name

GUIDE_COLUMNS = [*ROUTE_KEY, "priority", "distance_km"]
GUIDE_SCHEMA = (
    "origin string, dest string, route string, priority int, distance_km decimal(8, 0)"
)

_SMALL_ORDER = "stops, mode, tot_freq DESC, circuity, tot_wb DESC, miles, route"
_LARGE_ORDER = "stops, mode, circuity, tot_wb DESC, tot_freq DESC, route"
_FREQUENCY_ORDER = "stops, mode, tot_freq DESC, circuity"
_POSITION_ORDER = "slot, stops, grade, miles, route"

# Slot assignments: the nonstop, the most frequent connections from either pool, the best wide-body
# connections, and one shared overflow slot for the remaining wide-body connections.
_NONSTOP_SLOT = 1
_FREQUENCY_SLOTS = (2, 4, 7, 8)
_WIDEBODY_SLOTS = (3, 5, 6, 9, 10, 11)
_OVERFLOW_SLOT = 19

_LENGTHS = ["miles", "distance_km"]
_POOL_MEASURES = [
    "stops",
    "mode",
    "source_priority",
    "tot_freq",
    "tot_wb",
    "wb_available",
    "circuity",
    *_LENGTHS,
]
_RANKED_MEASURES = ["stops", "mode", "tot_freq", "wb_available", "circuity", *_LENGTHS]
_OFFER_COLUMNS = ["slot", "pool", "grade", "stops", "mode", *_LENGTHS]


def small_shipment_pool(paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Return each market's top paths for small shipments, with their rank as ``grade``."""
    ranked = paths.selectExpr(
        *ROUTE_KEY, f"{market_rank(_SMALL_ORDER)} AS grade", *_POOL_MEASURES
    )
    return ranked.where(f"grade <= {config.small_pool_size}")


def with_pool_flags(paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Add ``in_small`` and ``in_large`` flags for membership in the two shipment pools."""
    in_small = f"{market_rank(_SMALL_ORDER)} <= {config.small_pool_size}"
    return paths.selectExpr(
        "*", f"{in_small} AS in_small", "wb_available = 1 AS in_large"
    )


def large_shipment_pool(paths: DataFrame) -> DataFrame:
    """Return all of each market's wide-body paths, with their rank for large shipments as ``grade``."""
    return paths.where("wb_available = 1").selectExpr(
        *ROUTE_KEY, f"{market_rank(_LARGE_ORDER)} AS grade", *_POOL_MEASURES
    )


def interleaved_pool(paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Return the routes assigned a slot, with their ``position`` in the market and source ``pool`` and ``grade``.

    A route in both pools occupies two frequency slots. Its large-pool row always sorts first
    and so gets the lower slot; the small-pool row is dropped after slots are assigned.
    """
    is_connecting = f"stops BETWEEN 1 AND {MAX_CONNECTIONS}"
    ranked = _combine_shipment_pools(paths, config).selectExpr(
        "*",
        f"{market_rank(f'NOT ({is_connecting}), {_FREQUENCY_ORDER}, pool, route')} AS frequency_place",
        f"IF(pool = 'large' AND {is_connecting}, grade - nonstops_ahead, NULL) AS widebody_place",
    )
    frequency_slot = f"IF({is_connecting}, get({array_literal(_FREQUENCY_SLOTS)}, frequency_place - 1), NULL)"
    widebody_slot = (
        f"IF(widebody_place <= {config.large_pool_offers},"
        f" coalesce(get({array_literal(_WIDEBODY_SLOTS)}, widebody_place - 1), {_OVERFLOW_SLOT}), NULL)"
    )
    return (
        ranked.selectExpr(
            "*",
            f"IF(stops = 0, {_NONSTOP_SLOT}, least({frequency_slot}, {widebody_slot})) AS slot",
        )
        .where("slot IS NOT NULL AND (pool = 'large' OR wb_available <> 1)")
        .selectExpr(
            *ROUTE_KEY, f"{market_rank(_POSITION_ORDER)} AS position", *_OFFER_COLUMNS
        )
        .where(f"position <= {config.interleaved_size}")
    )


def export_pool(interleaved: DataFrame, config: RoutingConfig) -> DataFrame:
    """Return each market's top ``export_size`` routes in the guide schema, with ``position`` as ``priority``."""
    return interleaved.where(f"position <= {config.export_size}").selectExpr(
        *ROUTE_KEY, "position AS priority", "distance_km"
    )


def select_published_routes(export: DataFrame, config: RoutingConfig) -> DataFrame:
    """Select each market's top ``guide_size`` routes from the export pool for publication."""
    return export.where(f"priority <= {config.guide_size}")


def rank_guide(paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Run all ranking steps and return the routes to publish for each market."""
    return select_published_routes(
        export_pool(interleaved_pool(paths, config), config), config
    )


def select_slot_candidates(paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Prefilter each market to the paths that could be assigned a slot; the rest cannot affect any position.

    Call this before :func:`interleaved_pool` for paths that do not come from the search and may be
    heavily skewed by market. Each of the three filters is a top-k, which Spark applies within every
    partition before the shuffle.
    """

    def select_top_k(df: DataFrame, order_by: str, k: int) -> DataFrame:
        return (
            df.selectExpr("*", f"{market_rank(order_by)} AS place")
            .where(f"place <= {k}")
            .drop("place")
        )

    widebody_paths = paths.where("wb_available = 1")
    max_nonstops = 1
    return union_by_name(
        [
            select_top_k(paths, _SMALL_ORDER, config.small_pool_size),
            select_top_k(
                widebody_paths, _LARGE_ORDER, max_nonstops + config.large_pool_offers
            ),
            select_top_k(
                widebody_paths,
                f"{_FREQUENCY_ORDER}, route",
                max_nonstops + len(_FREQUENCY_SLOTS),
            ),
        ]
    ).distinct()


def _combine_shipment_pools(paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Return the rows of both shipment pools. Unlike a union, this preserves the partitioning by market."""
    widebodies_first = f"wb_available <> 1, {_LARGE_ORDER}"
    ranked = paths.selectExpr(
        *ROUTE_KEY,
        *_RANKED_MEASURES,
        f"{market_rank(_SMALL_ORDER)} AS small_grade",
        f"{market_rank(widebodies_first)} AS large_grade",
        f"int(count_if(stops = 0) OVER {cumulative_market_window(widebodies_first)}) AS nonstops_ahead",
    )
    return (
        ranked.selectExpr("*", "explode(array('large', 'small')) AS pool")
        .where(
            f"IF(pool = 'large', wb_available = 1, small_grade <= {config.small_pool_size})"
        )
        .selectExpr("*", "IF(pool = 'large', large_grade, small_grade) AS grade")
    )
