"""Extend flight paths with a pickup truck leg, a delivery truck leg, or both."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.routes import (
    MARKET_KEY,
    market_rank,
    cumulative_market_window,
    build_route,
)
from freightpaths.functions.rules import widebody_available
from freightpaths.operators.geography import DetourLimits
from freightpaths.operators.paths import SOURCE_PRIORITY, deduplicate_routes
from freightpaths.runtime.joins import (
    fan_out_join,
    has_too_few_partitions,
    spread,
    repartition_for_sort,
    union_by_name,
    estimate_task_count,
)
from freightpaths.runtime.stage import Stage, materialize

_BASE_ORDER = f"stops, {SOURCE_PRIORITY}, tot_freq DESC, circuity, wb_available DESC, tot_wb DESC, route"
_TRUCK_ORDER = "wb_available DESC, stops, circuity, tot_wb DESC, tot_freq DESC, route"

# A lane with both flight and truck service can produce duplicate routes. Order of preference:
# no truck, pickup only, delivery only, then both.
_VARIANT_ORDER = "end_truck, front_truck"

_FLIGHT_LEGS = (1, 2, 3)


@dataclass(frozen=True)
class TruckLegs:
    """Truck edges that can precede or follow a flight, with their average fan-out at hub airports.

    A truck leg turns a path's endpoint into a connection, so lanes that meet flights at stations
    closed to connecting freight are filtered out before the fan-out join.
    """

    pickups: Stage
    deliveries: Stage
    #: Counts of inbound pickups (``arriving``) and outbound deliveries (``leaving``) per station ``code``.
    hubs: Stage
    pickups_per_hub: float
    deliveries_per_hub: float

    @property
    def growth(self) -> float:
        """Estimated fan-out factor for a flight path between hubs, including the original path."""
        return (1 + self.pickups_per_hub) * (1 + self.deliveries_per_hub)

    def count_extensions(self, paths: DataFrame) -> int:
        """Count the possible truck extensions, an upper bound on the rows from :func:`generate_truck_extensions`."""
        return (
            paths.join(self.hubs.lookup("code AS origin", "arriving"), "origin", "left")
            .join(self.hubs.lookup("code AS dest", "leaving"), "dest", "left")
            .selectExpr(
                "coalesce(sum((1 + coalesce(arriving, 0)) * (1 + coalesce(leaving, 0)) - 1), 0)"
            )
            .first()[0]
        )

    @classmethod
    def of(cls, truck_edges: Stage) -> TruckLegs:
        """Split truck edges into pickups and deliveries and compute their average fan-out.

        Airports are weighted by lane count so that hubs dominate the averages.
        """
        unpivot_expr = "stack(2, dest, int(dest_open), 0, origin, 0, int(origin_open)) AS (code, arriving, leaving)"
        hubs = materialize(
            truck_edges.frame.selectExpr(unpivot_expr)
            .groupBy("code")
            .agg(*exprs("sum(arriving) AS arriving", "sum(leaving) AS leaving"))
        )
        weighted_averages = hubs.frame.selectExpr(
            *(
                f"coalesce(try_divide(sum({column} * {column}), sum({column})), 0)"
                for column in ("arriving", "leaving")
            )
        )
        return cls(
            truck_edges.where("dest_open").select(
                "dest AS origin",
                "origin AS pickup",
                "distance AS pickup_distance",
                "freq AS pickup_freq",
            ),
            truck_edges.where("origin_open").select(
                "origin AS dest",
                "dest AS delivery",
                "distance AS delivery_distance",
                "freq AS delivery_freq",
            ),
            hubs,
            *weighted_averages.first(),
        )


def truck_position(front: str, end: str) -> str:
    """Build a SQL expression labeling the position of a path's truck legs: none, front, end or both."""
    return f"CASE WHEN {front} AND {end} THEN 'both' WHEN {front} THEN 'front' WHEN {end} THEN 'end' ELSE 'none' END"


def with_base_rank(flight_paths: DataFrame) -> DataFrame:
    """Add ``base_rank``, each flight path's priority for truck extension within its market."""
    return flight_paths.selectExpr("*", f"{market_rank(_BASE_ORDER)} AS base_rank")


def base_pool(ranked_paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Select each market's top paths by ``base_rank``, plus any above the wide-body service threshold."""
    return ranked_paths.where(
        f"base_rank <= {config.truck_base_size} OR tot_wb > {literal(config.truck_base_widebodies)}"
    )


def generate_truck_extensions(
    base_paths: Stage,
    flight_edges: Stage,
    truck_legs: TruckLegs,
    config: RoutingConfig,
    extension_count: int = 0,
) -> DataFrame:
    """Generate all base path extensions that satisfy the gateway rule, flagged ``front_truck`` and ``end_truck``.

    Each path fans out by the lane counts at both endpoints, so tasks are sized by that product. To avoid
    skew at hubs, paths are partitioned by market if the lanes can be broadcast, and salted otherwise.
    Tasks buffer their output for the next shuffle, so ``extension_count`` may raise the number of
    partitions used when partitioning by market.
    """
    pickup_fan_out = 1 + truck_legs.pickups_per_hub
    delivery_fan_out = 1 + truck_legs.deliveries_per_hub
    extended_df = with_flown_legs(base_paths.frame, flight_edges)
    task_count = estimate_task_count(base_paths.rows * truck_legs.growth)
    # The base paths are already partitioned by market, which broadcast joins to the flight edges preserve.
    if truck_legs.pickups.is_small and (
        not flight_edges.is_small
        or has_too_few_partitions(base_paths, task_count, extension_count)
    ):
        extended_df = spread(
            extended_df, task_count, *MARKET_KEY, holding=extension_count
        )
    extended_df = _expand_with_lanes(
        extended_df,
        truck_legs.pickups,
        "origin",
        "front_truck",
        "pickup",
        pickup_fan_out,
    )
    extended_df = _expand_with_lanes(
        extended_df,
        truck_legs.deliveries,
        "dest",
        "end_truck",
        "delivery",
        delivery_fan_out,
    )

    def sum_in_travel_order(measure: str) -> str:
        prefixes = ["pickup", *(f"leg_{leg}" for leg in _FLIGHT_LEGS), "delivery"]
        return " + ".join(f"coalesce({prefix}_{measure}, 0)" for prefix in prefixes)

    return extended_df.where("front_truck OR end_truck").selectExpr(
        "coalesce(pickup, origin) AS origin",
        "coalesce(delivery, dest) AS dest",
        f"{build_route('pickup', 'route', 'delivery')} AS route",
        "concat(IF(front_truck, array(origin), array()), via, IF(end_truck, array(dest), array())) AS via",
        "stops + int(front_truck) + int(end_truck) AS stops",
        f"{sum_in_travel_order('distance')} AS distance",
        f"{sum_in_travel_order('freq')} AS tot_freq",
        "tot_wb",
        f"{widebody_available('tot_wb', config)} AS wb_available",
        "'truck' AS kind",
        "front_truck",
        "end_truck",
    )


def truck_candidates(extensions: DataFrame, limits: DetourLimits) -> DataFrame:
    """Filter extensions to those within their new market's detour limit. A route may have several variants."""
    return limits.keep_within_limit(extensions).drop("max_circuity")


def deduplicate_variants(
    candidates: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Deduplicate to one row per route, partitioned by market.

    Partitions are sized for up to ``max_rows`` input rows in total if given, otherwise by adaptive query execution.
    """
    partitioned_df = (
        repartition_for_sort(candidates, max_rows, *MARKET_KEY)
        if max_rows
        else candidates.repartition(*MARKET_KEY)
    )
    return deduplicate_routes(partitioned_df, _VARIANT_ORDER)


def add_truck_paths(
    flight_paths: DataFrame,
    candidates: DataFrame,
    config: RoutingConfig,
    max_rows: int | None = None,
) -> DataFrame:
    """Combine flight-only paths with each market's best new truck paths, adding ``served`` and ``truck_rank``.

    Both inputs are shuffled by market together. This identifies new routes and already served
    markets without a join, and leaves the result partitioned for ranking.

    Adaptive query execution sizes tasks by compressed bytes, but these rows are wide and sorted repeatedly.
    Passing ``max_rows``, an upper bound on the combined row count, keeps tasks small here and downstream.
    """
    existing_paths = flight_paths.selectExpr(
        "*", "false AS front_truck", "false AS end_truck"
    )
    max_truck_paths = f"IF(served, {config.served_market_truck_paths}, {config.new_market_truck_paths})"
    cumulative_window = cumulative_market_window(f"kind = 'truck', {_TRUCK_ORDER}")
    return (
        deduplicate_variants(
            union_by_name([existing_paths.selectExpr(*candidates.columns), candidates]),
            max_rows,
        )
        .selectExpr(
            "*",
            f"bool_or(kind <> 'truck') OVER {cumulative_window} AS served",
            f"int(count_if(kind = 'truck') OVER {cumulative_window}) AS truck_rank",
        )
        .where(f"kind <> 'truck' OR truck_rank <= {max_truck_paths}")
    )


def with_flown_legs(base_paths: DataFrame, flight_edges: Stage) -> DataFrame:
    """Add per-leg distance and frequency, needed because a pickup leg changes the summation order.

    Manual paths are dropped unless every leg has flight service and every connection is open.
    Those that remain get their service measures from the matching flight edges.
    """
    # Pad unused station columns with the route: it matches no edge and, unlike null, does not skew the join.
    station_exprs = (
        f"coalesce(get(via, {leg - 1}), IF(stops = {leg - 1}, dest, route)) AS station_{leg}"
        for leg in _FLIGHT_LEGS
    )
    paths = base_paths.selectExpr(
        *MARKET_KEY,
        "route",
        "via",
        "stops",
        "distance",
        "origin AS station_0",
        *station_exprs,
    )
    for leg in _FLIGHT_LEGS:
        join_keys = [f"station_{leg - 1}", f"station_{leg}"]
        measures = (
            f"{name} AS leg_{leg}_{name}"
            for name in ("distance", "freq", "wb", "origin_open")
        )
        paths = paths.join(
            flight_edges.lookup(
                f"origin AS {join_keys[0]}", f"dest AS {join_keys[1]}", *measures
            ),
            join_keys,
            "left",
        )
    return paths.where(
        "leg_1_distance IS NOT NULL AND (stops < 1 OR leg_2_origin_open) AND (stops < 2 OR leg_3_origin_open)"
    ).selectExpr(
        "*", "leg_1_wb + coalesce(leg_2_wb, 0) + coalesce(leg_3_wb, 0) AS tot_wb"
    )


def _expand_with_lanes(
    paths: DataFrame,
    lanes: Stage,
    join_key: str,
    flag_col: str,
    match_col: str,
    fan_out: float,
) -> DataFrame:
    """Return each original path with ``flag_col`` false, plus one row per matching lane with it true."""
    if not lanes.is_small:
        materialized_paths = materialize(paths)
        extended_df = fan_out_join(materialized_paths, lanes, [join_key], fan_out)
        return union_by_name(
            [
                materialized_paths.frame.selectExpr("*", f"false AS {flag_col}"),
                extended_df.selectExpr("*", f"true AS {flag_col}"),
            ]
        )
    exploded_df = paths.selectExpr("*", f"explode(array(false, true)) AS {flag_col}")
    joined_df = exploded_df.join(
        lanes.lookup("*", f"true AS {flag_col}"), [join_key, flag_col], "left"
    )
    return joined_df.where(f"NOT {flag_col} OR {match_col} IS NOT NULL")
