"""Select each market's flight-only paths: strict paths, at most one relaxed wide-body path, and manual paths."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import literal
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY, market_rank
from freightpaths.operators.paths import (
    MEASURED_COLUMNS,
    SOURCE_PRIORITY,
    deduplicate_routes,
)
from freightpaths.operators.search import (
    PathSearch,
    sub_legs_within_limit,
    within_limit,
)
from freightpaths.runtime.joins import union_by_name

STATION_RULES = "gateway_ok AND country_ok"

_STRICT_RULES = f"{STATION_RULES} AND {sub_legs_within_limit()}"


def candidate_paths(search: PathSearch, condition: str = "true") -> DataFrame:
    """Return paths that satisfy the condition and their market's detour limit. Markets with no limit are excluded."""
    return search.paths(condition).where(within_limit())


def strict_paths(search: PathSearch) -> DataFrame:
    """Return paths that satisfy the detour, sub-leg, gateway and country rules."""
    return candidate_paths(search, _STRICT_RULES).selectExpr(
        *MEASURED_COLUMNS, "'strict' AS kind"
    )


def flight_only_paths(
    search: PathSearch, config: RoutingConfig, manual_paths: DataFrame | None = None
) -> DataFrame:
    """Return strict, relaxed and manual paths, labeled by ``kind`` and deduplicated by route.

    Only a market with no strict wide-body path gets a relaxed path: the one with the lowest
    circuity. Station rules are checked after ranking, with no fallback if that path fails them.
    A route found by the search takes precedence over a manual duplicate.
    """
    candidates = _strict_and_relaxed_candidates(search, config)
    paths = (
        _with_widebody_rank(
            candidates
            if manual_paths is None
            else union_by_name([candidates, manual_paths])
        )
        .where(f"kind <> 'relaxed' OR (widebody_rank = 1 AND {STATION_RULES})")
        .selectExpr(*MEASURED_COLUMNS, "kind")
    )
    return paths if manual_paths is None else deduplicate_routes(paths, SOURCE_PRIORITY)


def rejected_recoveries(search: PathSearch, config: RoutingConfig) -> DataFrame:
    """Return markets whose top relaxed path failed a station rule, with the best valid but unused alternative."""
    runner_up_expr = f"min(IF({STATION_RULES}, struct(circuity, route), NULL)) OVER (PARTITION BY origin, dest)"
    return (
        _with_widebody_rank(
            _strict_and_relaxed_candidates(search, config).where("wb_available = 1")
        )
        .selectExpr("*", f"{runner_up_expr} AS runner_up")
        .where(f"widebody_rank = 1 AND NOT ({STATION_RULES})")
        .selectExpr(
            *ROUTE_KEY,
            "circuity",
            "gateway_ok",
            "country_ok",
            "runner_up.route AS runner_up_route",
            "runner_up.circuity AS runner_up_circuity",
        )
    )


def _strict_and_relaxed_candidates(
    search: PathSearch, config: RoutingConfig
) -> DataFrame:
    """Return the strict paths and all relaxed candidates from a single search."""
    relaxed_condition = _relaxed_candidate_condition(config)
    kind_expr = (
        f"CASE WHEN {_STRICT_RULES} AND {within_limit()} THEN 'strict'"
        f" WHEN {relaxed_condition} AND {_within_relaxed_limits(config)} THEN 'relaxed' END AS kind"
    )
    return (
        search.paths(f"({_STRICT_RULES}) OR ({relaxed_condition})")
        .selectExpr(*MEASURED_COLUMNS, kind_expr, "gateway_ok", "country_ok")
        .where("kind IS NOT NULL")
    )


def _sub_legs_at_most(max_circuity: float) -> str:
    return " AND ".join(
        f"coalesce({segment}_circuity, 0) <= {literal(max_circuity)}"
        for segment in ("front", "back")
    )


def _relaxed_candidate_condition(config: RoutingConfig) -> str:
    """Build a SQL predicate for the relaxed path checks that do not depend on the market's direct distance.

    Station rules are applied later.
    """
    max_sub_leg_limit = max(
        (sub_leg_limit for _, sub_leg_limit in config.relaxed_tiers), default=0.0
    )
    return f"all_widebody AND distance <= {literal(config.relaxed_max_miles)} AND {_sub_legs_at_most(max_sub_leg_limit)}"


def _within_relaxed_limits(config: RoutingConfig) -> str:
    """Build a SQL predicate for the relaxed detour limits, which ignore the mileage bands."""
    tier_conditions = [
        f"(circuity < {literal(path_limit)} AND {_sub_legs_at_most(sub_leg_limit)})"
        for path_limit, sub_leg_limit in config.relaxed_tiers
    ]
    return f"circuity <= {literal(config.relaxed_max_circuity)} AND ({' OR '.join(['stops < 2', *tier_conditions])})"


def _with_widebody_rank(paths: DataFrame) -> DataFrame:
    """Add ``widebody_rank`` per market: wide-body paths first, then strict before relaxed, then by circuity."""
    widebody_rank = market_rank("wb_available DESC, kind = 'relaxed', circuity, route")
    return paths.repartition(*MARKET_KEY).selectExpr(
        "*", f"{widebody_rank} AS widebody_rank"
    )
