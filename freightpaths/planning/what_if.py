"""What-if analyses of the strict path search with different detour limits or gateways.

Each analysis runs one search under its least restrictive rules and records the conditions that
each path depends on, so individual scenarios do not need separate searches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import array_literal, exprs, literal
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.rules import is_home_country
from freightpaths.operators.network import distinct_endpoints
from freightpaths.operators.search import (
    PathSearch,
    sub_legs_within_limit,
    within_limit,
)
from freightpaths.operators.selection import STATION_RULES, candidate_paths
from freightpaths.runtime.stage import materialize
from freightpaths.sources.files import create_literal_df


def circuity_limit_what_if(
    search: PathSearch, percents: Sequence[int] = (90, 100, 110, 125)
) -> DataFrame:
    """Count strict paths, markets and wide-body markets with all detour limits scaled to each of ``percents``."""
    scales = {percent: literal(percent / 100) for percent in percents}
    predicates = {
        percent: f"{within_limit(scale)} AND {sub_legs_within_limit(scale)}"
        for percent, scale in scales.items()
    }
    markets = (
        search.paths(
            f"{STATION_RULES} AND {sub_legs_within_limit(scales[max(percents)])}"
        )
        .groupBy(*MARKET_KEY)
        .agg(
            *exprs(
                *(
                    f"count_if({predicate}) AS paths_{percent}"
                    for percent, predicate in predicates.items()
                ),
                *(
                    f"bool_or(all_widebody AND {predicate}) AS widebody_{percent}"
                    for percent, predicate in predicates.items()
                ),
            )
        )
    )
    scenarios = ", ".join(
        f"struct({percent} AS percent, coalesce(sum(paths_{percent}), 0) AS paths,"
        f" count_if(paths_{percent} > 0) AS markets, count_if(widebody_{percent}) AS widebody_markets)"
        for percent in scales
    )
    return markets.selectExpr(f"array({scenarios}) AS scenarios").selectExpr(
        "inline(scenarios)"
    )


def gateway_what_if(search: PathSearch) -> DataFrame:
    """For each non-gateway domestic station with flights, count the strict paths and markets gained by adding only it."""
    market_window = "OVER (PARTITION BY origin, dest)"
    gains = (
        _paths_ignoring_gateway_rule(search)
        .where("cp_1_open OR cp_2_open")
        .groupBy(
            *exprs(
                *MARKET_KEY,
                "CASE WHEN NOT cp_1_open THEN cp_1 WHEN NOT cp_2_open THEN cp_2 END AS code",
            )
        )
        .agg(*exprs("count(*) AS paths", "bool_or(all_widebody) AS has_widebody"))
        .selectExpr(
            "*",
            f"bool_or(code IS NULL) {market_window} AS was_served",
            f"bool_or(code IS NULL AND has_widebody) {market_window} AS had_widebody",
        )
        .groupBy("code")
        .agg(
            *exprs(
                "sum(paths) AS new_paths",
                "count(*) AS markets_touched",
                "count_if(NOT was_served) AS new_markets",
                "count_if(has_widebody AND NOT had_widebody) AS new_widebody_markets",
            )
        )
    )
    non_gateways = _flown_stations(search).where("NOT code_open")
    return non_gateways.join(gains, "code", "left").selectExpr(
        "code",
        *(f"coalesce({name}, 0) AS {name}" for name in gains.columns if name != "code"),
    )


def select_gateways(
    search: PathSearch, config: RoutingConfig, num_gateways: int = 14
) -> DataFrame:
    """Greedily select gateways by the number of markets each adds, breaking ties by lowest station code.

    Each market is represented by its options: for each of its paths, the set of at most two domestic
    stations that must be gateways. Markets with identical options are grouped, so each iteration is
    one small aggregation that returns a single row.
    """
    required_gateways = ", ".join(
        f"IF({is_home_country(f'{cp}_country', config)}, {cp}, NULL)"
        for cp in ("cp_1", "cp_2")
    )
    requirements = materialize(
        _paths_ignoring_gateway_rule(search)
        .groupBy(*MARKET_KEY)
        .agg(
            *exprs(
                f"sort_array(collect_set(sort_array(array_compact(array({required_gateways}))))) AS options"
            )
        )
        .groupBy(*exprs("IF(size(options[0]) = 0, NULL, options) AS options"))
        .agg(*exprs("count(*) AS markets")),
        need_none="coalesce(sum(IF(options IS NULL, markets, 0)), 0)",
    )
    # Only the lowest codes are needed to break ties when no station adds a market.
    candidates = _flown_stations(search).where(is_home_country("code_country", config))
    fallback_codes = [row.code for row in candidates.orderBy("code").take(num_gateways)]

    selected = []
    rows = []
    markets_covered = requirements.metrics["need_none"]
    for pick_no in range(1, len(fallback_codes) + 1):
        code, gain = _best_next_gateway(requirements.frame, selected) or (
            min(set(fallback_codes) - set(selected)),
            0,
        )
        selected.append(code)
        markets_covered += gain
        rows.append((pick_no, code, markets_covered, gain))
    return create_literal_df(
        requirements.frame.sparkSession,
        rows,
        "pick_no int, code string, markets_covered bigint, gain bigint",
    )


def _paths_ignoring_gateway_rule(search: PathSearch) -> DataFrame:
    """Return the paths that would be strict if every station were a gateway, with their connection point attributes."""
    paths = candidate_paths(search, f"country_ok AND {sub_legs_within_limit()}")
    connections = paths.selectExpr(
        *MARKET_KEY, "all_widebody", "get(via, 0) AS cp_1", "get(via, 1) AS cp_2"
    )
    return search.limits.geography.locate(
        connections, ["cp_1", "cp_2"], ["country", "open"]
    )


def _flown_stations(search: PathSearch) -> DataFrame:
    return search.limits.geography.locate(
        distinct_endpoints(search.flight_edges.frame), ["code"], ["country", "open"]
    )


def _best_next_gateway(
    requirements: DataFrame, selected: list[str]
) -> tuple[str, int] | None:
    """Return the station that completes an option for the most uncovered markets, with that market count."""
    selected_expr = f"CAST({array_literal(selected)} AS array<string>)"
    return (
        requirements.selectExpr(
            "markets",
            f"transform(options, option -> array_except(option, {selected_expr})) AS lacking",
        )
        .selectExpr(
            "markets",
            "explode(IF(exists(lacking, codes -> size(codes) = 0), NULL,"
            " array_distinct(flatten(filter(lacking, codes -> size(codes) = 1))))) AS code",
        )
        .groupBy("code")
        .agg(*exprs("sum(markets) AS gain"))
        .orderBy(*exprs("-gain", "code"))
        .first()
    )
