"""Sessionize requests per market, merging session windows when a request bridges the gap between them.

Sessions are stored as *partial aggregates*: one row per session and routing, with the session's
``first_at`` and the routing's ``last_at`` and ``requests``. A single request is also a partial
aggregate, so the same merge handles the initial load and incremental updates, including out-of-order requests.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.times import period_of
from freightpaths.runtime.stage import materialize

#: A gap longer than this between consecutive requests starts a new session.
SESSION_GAP = timedelta(hours=6)

SESSION_AGGREGATE_SCHEMA = "origin string, dest string, stations array<string>, first_at timestamp_ntz, last_at timestamp_ntz, requests bigint"


def to_session_aggregates(itineraries: DataFrame) -> DataFrame:
    """Convert deduplicated itineraries to partial aggregates, dropping those missing a timestamp or an endpoint."""
    return (
        itineraries.where("size(stations) >= 2")
        .selectExpr(
            "trim(get(stations, 0)) AS origin",
            "trim(try_element_at(stations, -1)) AS dest",
            "stations",
            "submitted_at AS first_at",
            "submitted_at AS last_at",
            "1L AS requests",
        )
        .dropna()
    )


def merge_session_aggregates(
    aggregates: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each market's sessions that are at most ``gap`` apart and return the updated aggregates.

    Sessions that start in the same time bucket of length ``gap`` always merge. Only one row per
    market and bucket needs sorting, regardless of how many requests and routings a market has.
    """
    bucketed_df = aggregates.selectExpr("*", f"{period_of('first_at', gap)} AS period")
    window_spec = f"PARTITION BY {', '.join(MARKET_KEY)} ORDER BY period"
    previous_session_expiry = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {literal(gap)}"
    session_starts = materialize(
        bucketed_df.groupBy(*MARKET_KEY, "period")
        .agg(*exprs("min(first_at) AS first_at", "max(last_at) AS last_at"))
        .selectExpr(
            "*",
            f"IF(first_at <= {previous_session_expiry}, NULL, first_at) AS new_start",
        )
        .selectExpr(
            *MARKET_KEY, "period", f"max(new_start) OVER ({window_spec}) AS start"
        )
    )
    return (
        bucketed_df.join(session_starts.lookup(), [*MARKET_KEY, "period"])
        .groupBy(*MARKET_KEY, "stations", *exprs("start AS first_at"))
        .agg(*exprs("max(last_at) AS last_at", "sum(requests) AS requests"))
    )


def summarize_sessions(merged_aggregates: DataFrame) -> DataFrame:
    """Roll up merged aggregates to one row per session, with counts of ``requests`` and distinct ``routings``."""
    return merged_aggregates.groupBy(*MARKET_KEY, "first_at").agg(
        *exprs(
            "max(last_at) AS last_at",
            "sum(requests) AS requests",
            "count(*) AS routings",
        )
    )
