"""Allocate expected freight demand to the guide's routes, subject to weekly flight capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.operators.sequences import LEG_KEY
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import materialize, store

#: Freight capacity per flight.
WIDEBODY_KG, NARROWBODY_KG = 15_000, 2_000

_MARKET_WEEK = [*MARKET_KEY, "week_start"]
_LANE_WEEK = [*LEG_KEY, "week_start"]


def weekly_demand(freight_demand: DataFrame) -> DataFrame:
    """Sum consignment weight per market and week (starting Monday), dropping rows with nulls or non-positive weight."""
    return (
        freight_demand.dropna()
        .where("weight_kg > 0")
        .groupBy(
            *exprs(
                "trim(origin) AS origin",
                "trim(dest) AS dest",
                "trunc(ship_date, 'week') AS week_start",
            )
        )
        .agg(*exprs("sum(weight_kg) AS demand_kg"))
    )


def allocate_demand(
    demand: DataFrame,
    legs: DataFrame,
    weekly_flights: DataFrame,
    widebody_kg: int = WIDEBODY_KG,
    narrowbody_kg: int = NARROWBODY_KG,
) -> DataFrame:
    """Split each market's weekly demand into weight on its first-choice route, weight on other routes, and spill.

    For each priority in turn, every market requests capacity for its remaining demand on each
    flight lane of its route. A lane's free capacity is allocated pro rata, rounding down, and a
    route carries the minimum allocation across its lanes. Only carried weight consumes capacity,
    and truck capacity is unlimited.
    """
    if min(widebody_kg, narrowbody_kg) < 0:
        raise ValueError("capacities must not be negative")
    demand = store(demand).frame
    routes = materialize(
        legs.where("mode = 'F'")
        .groupBy(*MARKET_KEY, "priority")
        .agg(*exprs(f"collect_set(struct({', '.join(LEG_KEY)})) AS lanes")),
        last_priority="coalesce(max(priority), 0)",
    )
    capacity = weekly_flights.selectExpr(
        "origin AS leg_origin",
        "dest AS leg_dest",
        "week_start",
        f"{widebody_kg} * widebody_flights + {narrowbody_kg} * (flights - widebody_flights) AS free_kg",
    )
    remaining_demand = demand.withColumnRenamed("demand_kg", "waiting_kg")
    allocations = []
    for priority in range(1, routes.metrics["last_priority"] + 1):
        lane_demand = remaining_demand.join(
            routes.where(f"priority = {priority}").lookup(), MARKET_KEY
        ).selectExpr("*", "inline(lanes)")
        lane_totals = store(
            union_by_name([capacity, lane_demand.select(*_LANE_WEEK, "waiting_kg")])
            .groupBy(*_LANE_WEEK)
            .agg(
                *exprs(
                    "coalesce(sum(free_kg), 0) AS free_kg",
                    "sum(waiting_kg) AS offered_kg",
                )
            )
        )
        pro_rata_share = "CAST(waiting_kg AS decimal(19, 0)) * least(free_kg, offered_kg) DIV offered_kg"
        allocation = store(
            lane_demand.join(lane_totals.lookup(), _LANE_WEEK)
            .groupBy(*_MARKET_WEEK, "priority", "lanes", "waiting_kg")
            .agg(*exprs(f"min({pro_rata_share}) AS carried_kg"))
        ).frame
        allocations.append(allocation.drop("lanes"))
        capacity_deltas = allocation.selectExpr(
            "inline(lanes)", "week_start", "-carried_kg AS free_kg"
        )
        capacity = union_by_name(
            [lane_totals.frame.drop("offered_kg"), capacity_deltas]
        )
        remaining_demand = allocation.selectExpr(
            *_MARKET_WEEK, "waiting_kg - carried_kg AS waiting_kg"
        ).where("waiting_kg > 0")

    return (
        union_by_name(
            [demand.selectExpr("*", "0 AS priority", "0L AS carried_kg"), *allocations]
        )
        .groupBy(*_MARKET_WEEK)
        .agg(
            *exprs(
                "sum(demand_kg) AS demand_kg",
                "sum(IF(priority = 1, carried_kg, 0)) AS first_choice_kg",
                "sum(IF(priority > 1, carried_kg, 0)) AS other_routes_kg",
                "sum(demand_kg) - sum(carried_kg) AS spilled_kg",
            )
        )
    )
