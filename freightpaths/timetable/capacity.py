"""Capacity metrics by week, carrier and station.

Flights are always aggregated first, so the size of a lane's window partition or collected list is
bounded by the date range or the number of carriers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.counting import distinct_sketch
from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.operators.schedule import FLIGHT_KEY, trim_codes


def compute_weekly_capacity(
    flight_counts: DataFrame, config: RoutingConfig
) -> DataFrame:
    """Count flights per lane for each full Monday-to-Sunday week in the horizon.

    Includes the week-over-week change and a four-week moving average.
    """
    first_monday = config.as_of + timedelta(days=-config.as_of.weekday() % 7)
    num_weeks = max(0, ((config.horizon_end - first_monday).days + 1) // 7)
    window_spec = "PARTITION BY origin, dest ORDER BY week_start"
    return (
        flight_counts.selectExpr(
            "*", f"int(floor(datediff(dep_date, {literal(first_monday)}) / 7)) AS week"
        )
        .groupBy(*MARKET_KEY, "week")
        .agg(
            *exprs(
                "struct(sum(flights) AS flights, sum(widebodies) AS widebodies) AS service"
            )
        )
        .groupBy(*MARKET_KEY)
        .agg(*exprs("map_from_entries(collect_list(struct(week, service))) AS served"))
        .selectExpr(
            "*", f"explode(slice(sequence(0, {num_weeks}), 1, {num_weeks})) AS week"
        )
        .selectExpr(
            *MARKET_KEY,
            f"date_add({literal(first_monday)}, 7 * week) AS week_start",
            "coalesce(served[week].flights, 0) AS flights",
            "coalesce(served[week].widebodies, 0) AS widebody_flights",
        )
        .selectExpr(
            "*",
            f"flights - lag(flights) OVER ({window_spec}) AS flights_change",
            f"avg(flights) OVER ({window_spec} ROWS 3 PRECEDING) AS mean_4_weeks",
        )
    )


def find_service_gaps(
    flight_counts: DataFrame, config: RoutingConfig, min_days: int = 7
) -> DataFrame:
    """Find gaps of at least ``min_days`` in each lane's overall service and, if it has any, its wide-body service."""
    window_spec = "(PARTITION BY origin, dest, service ORDER BY dep_date)"
    preceding_gap = f"struct(coalesce(previous_day + 1, {literal(config.as_of)}) AS gap_start, dep_date - 1 AS gap_end)"
    trailing_gap = f"IF(next_day IS NULL, struct(dep_date + 1 AS gap_start, {literal(config.horizon_end)} AS gap_end), NULL)"
    return (
        flight_counts.groupBy(*MARKET_KEY, "dep_date")
        .agg(*exprs("sum(widebodies) > 0 AS has_widebody"))
        .selectExpr(
            *MARKET_KEY,
            "dep_date",
            "explode(IF(has_widebody, array('any', 'widebody'), array('any'))) AS service",
        )
        .selectExpr(
            "*",
            f"lag(dep_date) OVER {window_spec} AS previous_day",
            f"lead(dep_date) OVER {window_spec} AS next_day",
        )
        .selectExpr(
            *MARKET_KEY, "service", f"inline(array({preceding_gap}, {trailing_gap}))"
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS gap_days")
        .where(f"gap_days >= {max(min_days, 1)}")
    )


def compute_carrier_shares(flight_counts: DataFrame) -> DataFrame:
    """Compute each carrier's flight share and rank per lane, and the lane's Herfindahl-Hirschman index."""
    lane_window = "PARTITION BY origin, dest"
    return (
        flight_counts.groupBy(*MARKET_KEY, "op_carrier")
        .agg(*exprs("sum(flights) AS flights", "sum(widebodies) AS widebody_flights"))
        .selectExpr(
            "*",
            f"flights / sum(flights) OVER ({lane_window}) AS share",
            f"rank() OVER ({lane_window} ORDER BY flights DESC) AS share_rank",
        )
        .selectExpr("*", f"sum(share * share) OVER ({lane_window}) AS concentration")
    )


def build_monthly_flight_sketches(schedule: DataFrame) -> DataFrame:
    """Compute the schedule row count and a HyperLogLog ``sketch`` of distinct flights per origin and month."""
    return (
        trim_codes(schedule)
        .dropna(subset=FLIGHT_KEY)
        .groupBy(*exprs("origin", "trunc(dep_date, 'month') AS month_start"))
        .agg(
            *exprs("count(*) AS row_count", f"{distinct_sketch(*FLIGHT_KEY)} AS sketch")
        )
    )


def estimate_distinct_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights per origin and month from the sketches, plus a per-origin total with a null month."""
    return sketches.groupingSets(
        [["origin", "month_start"], ["origin"]], "origin", "month_start"
    ).agg(
        *exprs(
            "sum(row_count) AS row_count",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS flights",
        )
    )
