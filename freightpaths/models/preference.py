"""Learn how planners trade off stops against distance from the priorities assigned to current routes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY, split_route
from freightpaths.models.linear import fit_linear_regression
from freightpaths.operators.paths import MAX_CONNECTIONS
from freightpaths.operators.published import deduplicate_guide_routes
from freightpaths.runtime.stage import materialize

HOLDOUT_MARKET_CONDITION = "origin > dest"

# Clip the log ratio of distance to the market's geometric mean; outliers are mostly miles entered as kilometres.
_MAX_DETOUR = 0.3


def score_routes(current_routes: DataFrame) -> DataFrame:
    """Return a preference ``score`` for each route in the held-out markets; higher is better.

    Priorities are only comparable within a market. Centring each variable on its market mean lets
    the model learn from within-market comparisons without generating route pairs.
    """
    variables = {
        "place": "ln(greatest(priority, 1))",
        "stops": f"least(size({split_route()}) - 2, {MAX_CONNECTIONS + 1})",
        "length": "ln(greatest(distance_km, 1))",
    }
    routes = materialize(
        deduplicate_guide_routes(current_routes.dropna()).selectExpr(
            *ROUTE_KEY,
            "priority",
            *(f"{expr} AS {name}" for name, expr in variables.items()),
        )
    ).frame
    market_means = materialize(
        routes.groupBy(*MARKET_KEY).agg(
            *exprs(*(f"avg({name}) AS mean_{name}" for name in variables))
        )
    )
    centred = routes.join(market_means.lookup(), MARKET_KEY).selectExpr(
        *ROUTE_KEY,
        "priority",
        *(f"{name} - mean_{name} AS {name}" for name in variables),
    )
    clipped_detour = f"least(greatest(length, -{_MAX_DETOUR}), {_MAX_DETOUR})"
    log_priority_expr = fit_linear_regression(
        centred.where(f"NOT ({HOLDOUT_MARKET_CONDITION})"),
        "place",
        ["stops", clipped_detour],
    )
    return centred.where(HOLDOUT_MARKET_CONDITION).selectExpr(
        *ROUTE_KEY, "priority", f"-{log_priority_expr} AS score"
    )
