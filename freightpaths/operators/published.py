"""Load route lists published by other systems and merge the current routes into a new guide."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY, market_rank
from freightpaths.functions.text import parse_rounded_number, parse_int
from freightpaths.runtime.stage import materialize

_TYPED_NUMBERS = (
    f"{parse_int('priority')} AS priority",
    f"{parse_rounded_number('distance_km', 8)} AS distance_km",
)

#: Sort priority for current routes that were not computed, which ranks them after every computed route.
_CURRENT_ONLY_PRIORITY = 99


def load_current_routes(raw: DataFrame) -> DataFrame:
    """Return the distinct current routes in the guide schema. Invalid rows are kept; unparseable numbers are null."""
    return raw.selectExpr(
        *MARKET_KEY, "trim(route) AS route", *_TYPED_NUMBERS
    ).distinct()


def load_guide_file(raw: DataFrame) -> DataFrame:
    """Trim the keys and parse the numeric columns of a published guide file, keeping every row."""
    return raw.selectExpr(
        *(f"trim({name}) AS {name}" for name in ROUTE_KEY), *_TYPED_NUMBERS
    )


def deduplicate_guide_routes(guide: DataFrame) -> DataFrame:
    """Drop rows with null keys and return one row per route with its minimum priority and minimum distance."""
    return (
        guide.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(*exprs("min(priority) AS priority", "min(distance_km) AS distance_km"))
    )


def overlay_current_routes(
    export: DataFrame, current: DataFrame, config: RoutingConfig
) -> DataFrame:
    """Build the guide from the computed routes, filling any remaining positions with current routes.

    A current route is eligible only if its origin is still an origin, and its destination still a destination,
    of some computed route. A computed route that is listed twice in ``current`` appears twice in the result.
    """
    active = current.selectExpr(
        *ROUTE_KEY, "priority AS current_priority", "distance_km AS current_km"
    )
    for endpoint in MARKET_KEY:
        active = active.join(
            materialize(export.select(endpoint).distinct()).lookup(),
            endpoint,
            "left_semi",
        )
    active = materialize(active).frame

    # Use a left join plus an anti join, because Spark cannot split skewed partitions in a full outer join.
    existing_routes = active.join(export, ROUTE_KEY, "left")
    new_routes = export.join(
        active.selectExpr(*ROUTE_KEY).distinct(), ROUTE_KEY, "left_anti"
    )
    order_by = f"coalesce(priority, {_CURRENT_ONLY_PRIORITY}), distance_km, current_priority, current_km, route"
    return (
        existing_routes.unionByName(new_routes, allowMissingColumns=True)
        .selectExpr(
            *ROUTE_KEY,
            f"{market_rank(order_by)} AS place",
            "coalesce(distance_km, current_km) AS km",
        )
        .where(f"place <= {config.guide_size}")
        .selectExpr(*ROUTE_KEY, "place AS priority", "km AS distance_km")
    )
