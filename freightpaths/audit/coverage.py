"""Market coverage reports: which markets a run serves, with what service, and why others are unserved."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.operators.geography import Geography
from freightpaths.runtime.joins import union_by_name
from freightpaths.sources.files import create_literal_df


def find_markets_without_widebody(
    markets: DataFrame, strict_paths: DataFrame
) -> DataFrame:
    """Return the markets with no strict all-wide-body path, with their distance and strict path count."""
    path_stats = strict_paths.groupBy(*MARKET_KEY).agg(
        *exprs("count(*) AS paths", "max(wb_available) AS wb_available")
    )
    return (
        markets.join(path_stats, MARKET_KEY, "left")
        .where("wb_available IS DISTINCT FROM 1")
        .selectExpr(*MARKET_KEY, "gcd", "coalesce(paths, 0) AS strict_paths")
    )


def explain_unserved_markets(
    markets: DataFrame, simple_paths: DataFrame, paths: DataFrame
) -> DataFrame:
    """Return the first applicable ``reason`` for each market that has no path.

    ``markets`` must include ``gcd`` and ``max_circuity``. A market has no candidates if even its
    shortest flight path exceeds the circuity limit.
    """
    shortest_distances = simple_paths.groupBy(*MARKET_KEY).agg(
        *exprs("min(distance) AS shortest")
    )
    return (
        markets.join(paths.selectExpr(*MARKET_KEY).distinct(), MARKET_KEY, "left_anti")
        .join(shortest_distances, MARKET_KEY, "left")
        .selectExpr(
            *MARKET_KEY,
            "gcd",
            """CASE WHEN gcd IS NULL THEN 'no_distance'
                    WHEN max_circuity IS NULL THEN 'no_band'
                    WHEN shortest IS NULL THEN 'not_connected'
                    WHEN shortest / gcd > max_circuity THEN 'too_circuitous'
                    ELSE 'rules' END AS reason""",
        )
    )


def compute_country_pair_coverage(paths: DataFrame, geography: Geography) -> DataFrame:
    """Summarize served markets by country pair, with a subtotal per origin country and a grand total."""
    markets = paths.groupBy(*MARKET_KEY).agg(
        *exprs(
            "bool_or(stops = 0) AS has_nonstop",
            "bool_or(wb_available = 1) AS has_widebody",
            "bool_and(mode = 'T') AS needs_truck",
            "min(circuity) AS best_circuity",
        )
    )
    # A rollup over empty input has no grand total, so add a placeholder row that does not affect the aggregates.
    placeholder = create_literal_df(paths.sparkSession, [[None]], "origin string")
    return (
        union_by_name([geography.locate(markets, MARKET_KEY, ["country"]), placeholder])
        .rollup(*exprs("origin_country", "dest_country"))
        .agg(
            *exprs(
                "count(origin) AS markets",
                "count_if(has_nonstop) AS nonstop_markets",
                "count_if(has_widebody) AS widebody_markets",
                "count_if(needs_truck) AS truck_dependent_markets",
                "avg(best_circuity) AS mean_best_circuity",
                "grouping(origin_country) = 1 AS is_total",
            )
        )
        .where("markets > 0 OR is_total")
        .drop("is_total")
    )
