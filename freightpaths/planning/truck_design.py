"""Select truck lanes to close and open to maximize the markets served per mile."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.routes import MARKET_KEY, market_rank, to_micromiles
from freightpaths.operators.geography import DetourLimits
from freightpaths.operators.trucks import with_flown_legs
from freightpaths.planning.lane_offers import (
    LANE_KEY,
    RemainingCoverage,
    build_coverage_matrices,
)
from freightpaths.planning.truck_network import drivable_lanes
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.joins import fan_out_join, union_by_name
from freightpaths.runtime.stage import Stage, materialize, store
from freightpaths.sources.files import create_literal_df, create_empty_df

#: Number of lowest-cost lanes checked against the budget per pass. Later passes handle the rest.
LANES_PER_PASS = 2000


def find_redundant_lanes(paths: DataFrame, truck_edges: DataFrame) -> DataFrame:
    """Return the truck lanes that can all be closed together without any market losing service or wide-body service.

    One path is retained per market: a wide-body path if available, with as few truck legs as possible.
    """
    rank_expr = market_rank(
        "wb_available DESC, int(front_truck) + int(end_truck), circuity, route"
    )
    best_paths = paths.selectExpr("*", f"{rank_expr} AS place").where("place = 1")
    required_legs = best_paths.selectExpr(
        "stack(2, front_truck, origin, get(via, 0), end_truck, try_element_at(via, -1), dest) AS (driven, origin, dest)"
    )
    return truck_edges.join(
        required_legs.where("driven").distinct(), MARKET_KEY, "left_anti"
    ).selectExpr(*MARKET_KEY, "distance")


class LaneCandidates:
    """Candidate lanes and the markets they would serve via flights, optionally extended by an existing truck lane.

    A lane may link any station that has coordinates to any airport that allows freight connections.
    """

    def __init__(
        self,
        base_paths: DataFrame,
        flight_edges: Stage,
        active_lanes: Stage,
        limits: DetourLimits,
        config: RoutingConfig,
    ) -> None:
        self._limits, self._config = limits, config
        shortest = (
            with_flown_legs(base_paths, flight_edges)
            .groupBy(*MARKET_KEY)
            .agg(*exprs("min(distance) AS beyond"))
        )
        flight_paths = materialize(
            limits.geography.locate(shortest, MARKET_KEY, ["open"])
        )

        def build_connecting_paths(near_col: str, far_col: str) -> tuple[Stage, Stage]:
            """Return the paths that a new lane can connect to at ``near_col``, and their count per airport."""
            air_paths = flight_paths.where(f"{near_col}_open").select(
                f"{near_col} AS airport", far_col, "beyond"
            )
            trucks = active_lanes.where(f"{near_col}_open").select(
                f"{near_col} AS {far_col}", f"{far_col} AS last", "distance"
            )
            air_truck_paths = fan_out_join(air_paths, trucks, [far_col]).selectExpr(
                "airport", f"last AS {far_col}", "beyond + distance AS beyond"
            )
            all_paths = union_by_name([air_paths.frame, air_truck_paths])
            min_distances = all_paths.groupBy("airport", far_col).agg(
                *exprs("min(beyond) AS beyond")
            )
            connecting_paths = store(
                limits.geography.locate(min_distances, [far_col], ["lat", "lon"])
            )
            airports = connecting_paths.frame.groupBy("airport").agg(
                *exprs("count(*) AS reach")
            )
            return connecting_paths, materialize(
                airports, widest="coalesce(max(reach), 1)"
            )

        sides = run_concurrently(
            base_paths.sparkSession,
            lambda: build_connecting_paths("origin", "dest"),
            lambda: build_connecting_paths("dest", "origin"),
        )
        self._sides = dict(
            zip([("origin", "dest"), ("dest", "origin")], sides, strict=True)
        )

    def markets(self, max_cost: float, max_miles: float) -> DataFrame:
        """Return lane-market pairs for all lanes within ``max_miles`` and ``max_cost`` miles per market.

        A lane gains at most one market per connecting path at its airport, which bounds its length.
        """
        extended_paths = []
        for (near_col, far_col), (connecting_paths, airports) in self._sides.items():
            geography = self._limits.geography
            max_fan_out = airports.metrics["widest"]
            endpoints = {
                near_col: geography.stations.frame,
                far_col: airports.frame.selectExpr("airport AS code"),
            }
            max_distance = min(max_miles, max_cost * max_fan_out)
            candidate_lanes = (
                drivable_lanes(
                    endpoints["origin"],
                    endpoints["dest"],
                    geography,
                    self._config,
                    max_distance,
                )
                .selectExpr(*MARKET_KEY, near_col, far_col, "distance")
                .toDF(*LANE_KEY, near_col, "airport", "driven")
                .join(airports.lookup(), "airport")
                .where(f"driven / reach <= {literal(max_cost)}")
            )
            # Add coordinates to both sides before the fan-out join, since the lookup may require a shuffle.
            lanes = materialize(
                geography.locate(candidate_lanes, [near_col], ["lat", "lon"])
            )
            joined = fan_out_join(
                lanes, connecting_paths, ["airport"], growth=max_fan_out
            )
            extended_paths.append(
                joined.selectExpr(
                    "* EXCEPT (airport, reach, beyond)", "driven + beyond AS distance"
                )
            )
        return self._limits.keep_within_limit(union_by_name(extended_paths)).select(
            *MARKET_KEY, *LANE_KEY, "driven"
        )


def select_lanes_to_open(
    candidates: LaneCandidates, miles: float, served_markets: DataFrame | None = None
) -> DataFrame:
    """Greedily select the lanes with the fewest miles per new market until no useful lane fits the ``miles`` budget.

    No lane is excluded by its length or its stations. Low-cost lanes are short, so they are searched
    first, and the search expands only while budget remains. Each market is attributed to one lane.
    Markets that need two new lanes are attributed to neither, so the total gain is a lower bound.
    Markets in ``served_markets`` do not count as gains.
    """
    budget, max_cost = round(miles * 1e6), 1.0
    lane_markets = candidates.markets(max_cost, miles)
    spark = lane_markets.sparkSession
    matrices = build_coverage_matrices(lane_markets)
    gains = [create_empty_df(spark, lane_markets.schema.toDDL())]
    while True:
        coverage = RemainingCoverage(
            matrices,
            union_by_name(
                gains if served_markets is None else [served_markets, *gains]
            ),
        )
        lanes_in_budget = coverage.lanes.where(
            f"{to_micromiles('driven')} <= {budget}L"
        )
        cheapest_lanes = (
            _aggregate_by_lane(coverage.credit_once(lanes_in_budget))
            .selectExpr(
                *MARKET_KEY,
                f"{to_micromiles('distance')} AS length",
                "distance / markets_gained AS price",
            )
            .where(f"price <= {literal(max_cost)}")
            .orderBy("price", *MARKET_KEY)
            .take(LANES_PER_PASS)
        )
        selected_lanes = []
        for lane in cheapest_lanes:
            if lane.length <= budget:
                budget -= lane.length
                selected_lanes.append((lane.origin, lane.dest))
        if selected_lanes:
            selected_df = create_literal_df(
                spark, selected_lanes, "lane_origin string, lane_dest string"
            )
            gains.append(
                store(
                    coverage.credit_once(
                        lanes_in_budget.join(selected_df, LANE_KEY, "left_semi")
                    )
                ).frame
            )

        if max_cost == inf:
            if len(selected_lanes) == len(cheapest_lanes) < LANES_PER_PASS:
                return _aggregate_by_lane(union_by_name(gains))
        elif len(cheapest_lanes) < LANES_PER_PASS:
            # Once a lane exceeds the remaining budget, that budget is small enough to bound the search on its own.
            max_cost = (
                inf
                if len(selected_lanes) < len(cheapest_lanes)
                or 4 * max_cost >= budget / 1e6
                else 4 * max_cost
            )
            matrices = build_coverage_matrices(
                candidates.markets(max_cost, budget / 1e6)
            )


def design_network(
    base_paths: DataFrame,
    paths: DataFrame,
    flight_edges: Stage,
    truck_edges: Stage,
    edge_usage: DataFrame,
    limits: DetourLimits,
    config: RoutingConfig,
    growth: float,
) -> DataFrame:
    """Close redundant lanes and open new ones, budgeting the freed miles plus ``growth`` times the current total miles.

    Closures leave every market served, but they do remove published routes. ``routes_lost`` and
    ``first_choices_lost`` count these from the guide's ``edge_usage``, independently for each lane.
    """
    length_expr = f"coalesce(sum({to_micromiles('distance')}), 0)"
    closed = materialize(
        find_redundant_lanes(paths, truck_edges.frame), length=length_expr
    )
    active = materialize(
        truck_edges.frame.join(closed.lookup(*MARKET_KEY), MARKET_KEY, "left_anti"),
        length=length_expr,
    )
    freed_micromiles = closed.metrics["length"]
    total_micromiles = closed.metrics["length"] + active.metrics["length"]
    candidates = LaneCandidates(base_paths, flight_edges, active, limits, config)
    served_markets = store(paths.select(*MARKET_KEY).distinct()).frame
    opened = select_lanes_to_open(
        candidates,
        max(0, freed_micromiles + growth * total_micromiles) / 1e6,
        served_markets,
    )
    return union_by_name(
        [
            opened.selectExpr(
                "'open' AS action", "*", "0L AS routes_lost", "0L AS first_choices_lost"
            ),
            closed.frame.join(edge_usage.where("mode = 'T'"), MARKET_KEY).selectExpr(
                "'close' AS action",
                *closed.frame.columns,
                "0L AS markets_gained",
                "routes AS routes_lost",
                "first_choices AS first_choices_lost",
            ),
        ]
    )


def _aggregate_by_lane(assigned_markets: DataFrame) -> DataFrame:
    lanes = assigned_markets.groupBy(
        *exprs("lane_origin AS origin", "lane_dest AS dest")
    )
    return lanes.agg(*exprs("min(driven) AS distance", "count(*) AS markets_gained"))
