"""SQL expressions for markets and routes.

A market is an ordered pair of stations. A route is a path's stations in travel order, delimited by
``-``. Its intermediate stations are connections, and two consecutive stations form a leg.
"""

from __future__ import annotations

from freightpaths.functions.expressions import literal

MARKET_KEY = ["origin", "dest"]
ROUTE_KEY = ["origin", "dest", "route"]

MILES_PER_KM = 0.62137119


def build_route(*stations: str) -> str:
    """Concatenate stations or arrays of stations into a route string, skipping nulls."""
    return f"concat_ws('-', {', '.join(stations)})"


def split_route(route: str = "route") -> str:
    """Split a route string into an array of stations, keeping empty elements."""
    return f"split({route}, '-')"


def round_miles(miles: str) -> str:
    """Round a distance half up to whole miles."""
    return f"try_cast(round({miles}) AS decimal(6, 0))"


def miles_to_rounded_km(miles: str, sql_type: str = "decimal(8, 0)") -> str:
    """Convert miles to whole kilometres, rounding half up."""
    return f"try_cast(round({miles} / {literal(MILES_PER_KM)}) AS {sql_type})"


def to_micromiles(miles: str) -> str:
    """Convert miles to integer micromiles so that sums are exact and independent of addition order."""
    return f"CAST(rint({miles} * 1e6) AS bigint)"


def market_rank(order_by: str, *extra_partition_cols: str) -> str:
    """Return the 1-based row number in ``order_by`` order, partitioned by market and any extra columns."""
    return f"row_number() OVER (PARTITION BY {', '.join([*MARKET_KEY, *extra_partition_cols])} ORDER BY {order_by})"


def cumulative_market_window(order_by: str) -> str:
    """Return a window over a market's rows through the current row. It shares a pass with :func:`market_rank`."""
    return f"(PARTITION BY {', '.join(MARKET_KEY)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
