"""What-if scenario queries for network planning."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from freightpaths.audit import comparison, guides
from freightpaths.config import RoutingConfig
from freightpaths.operators import schedule, selection, trucks
from freightpaths.planning import (
    allocation,
    demand_lanes,
    outages,
    overlap,
    truck_design,
    truck_network,
    what_if,
)
from freightpaths.plans import stages
from freightpaths.plans.run import Run
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs, open_run
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import materialize, store
from freightpaths.timetable import capacity, revisions

#: A four-week horizon, including the as-of date.
NEAR_TERM_DAYS = 27


def station_outage_impact(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure the guide's dependence on each connecting station and the markets left unserved if it closes."""
    return outages.station_outage_impact(open_run(spark, source, config).guide)


def leg_outage_fallbacks(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the published fallback route for an outage on each leg of every top-ranked route."""
    return outages.leg_outage_fallbacks(open_run(spark, source, config).guide)


def circuity_limit_what_if(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure how tighter or looser circuity limits affect strict paths and served markets."""
    run = open_run(spark, source, config)
    return what_if.circuity_limit_what_if(run.search)


def gateway_what_if(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the paths and markets gained by adding each home station as a gateway."""
    run = open_run(spark, source, config)
    return what_if.gateway_what_if(run.search)


def gateway_set_selection(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Greedily select 14 gateways to maximize coverage, as a benchmark for the current set."""
    run = open_run(spark, source, config)
    return what_if.select_gateways(run.search, config)


def approx_gateway_overlap(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the market overlap of each gateway pair from one persisted sketch per gateway."""
    run = open_run(spark, source, config)
    sketches = overlap.gateway_sketches(
        selection.strict_paths(run.search), materialize(run.gateways)
    )
    return overlap.estimate_overlap(store(sketches).frame)


def truck_lane_proposals(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Propose truck lanes from off-network freight stations to the nearest connecting airports."""
    run = open_run(spark, source, config)
    return truck_network.propose_feeder_lanes(run.edges.frame, run.geography, config)


def truck_network_design(
    spark: SparkSession,
    source: Source,
    config: RoutingConfig = DEFAULT_CONFIG,
    growth: float = 0.1,
) -> DataFrame:
    """Select truck lanes to close and open to maximize served markets, allowing 10% more lane miles by default."""
    run = open_run(spark, source, config)
    usage = guides.compute_edge_usage(stages.published_legs(run), run.truck_edges.frame)
    base = trucks.base_pool(run.stored_flight_only.frame, config)
    return truck_design.design_network(
        base,
        run.stored_paths.frame,
        run.flight_edges,
        run.truck_edges,
        usage,
        run.limits,
        config,
        growth,
    )


def demand_truck_design(
    spark: SparkSession,
    source: Source,
    config: RoutingConfig = DEFAULT_CONFIG,
    budget_miles: int = 5000,
) -> DataFrame:
    """Greedily select new truck lanes that cover the most unserved demand within a road mileage budget."""
    run = open_run(spark, source, config)
    demand = demand_lanes.unserved_demand(run.inputs.read("freight_demand"), run.guide)
    candidates = demand_lanes.candidate_edges(
        run.inputs.read("road_distances"), run.truck_edges, run.limits, config
    )
    base = trucks.base_pool(run.stored_flight_only.frame, config)
    lanes = union_by_name([run.truck_edges.frame, candidates])
    coverage_options = demand_lanes.find_coverage_options(
        demand, base, run.flight_edges, lanes, run.limits
    )
    return demand_lanes.select_lanes_greedily(coverage_options, budget_miles)


def near_term_guide_diff(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the routes that would be added, dropped or reranked with a four-week horizon."""
    runs = [
        open_run(spark, source, cfg)
        for cfg in (config, replace(config, horizon_days=NEAR_TERM_DAYS))
    ]
    return comparison.diff_routes(*(run.guide for run in runs)).where(
        "change <> 'same'"
    )


def guide_without_withdrawn_flights(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Diff the guide against one built without subsequently withdrawn flights, keeping unchanged routes."""
    inputs = open_inputs(spark, source)
    raw_schedule = inputs.read("flight_schedule")
    counted_flights = materialize(
        schedule.count_flights(schedule.operated_flights(raw_schedule, config))
    ).frame
    active_flights = revisions.without_withdrawn(
        counted_flights, schedule.filter_by_carrier(raw_schedule, config)
    )

    def build_guide(flights: DataFrame) -> DataFrame:
        return Run(
            inputs, config, lanes=schedule.lane_statistics(flights, config)
        ).guide

    old, new = run_concurrently(
        spark, lambda: build_guide(counted_flights), lambda: build_guide(active_flights)
    )
    return comparison.diff_routes(old, new).drop("km_change")


def demand_allocation(
    spark: SparkSession,
    source: Source,
    config: RoutingConfig = DEFAULT_CONFIG,
    widebody_kg: int = allocation.WIDEBODY_KG,
    narrowbody_kg: int = allocation.NARROWBODY_KG,
) -> DataFrame:
    """Split each market's weekly demand into freight on its top-ranked route, on other routes and unallocated."""
    run = open_run(spark, source, config)
    demand = allocation.weekly_demand(run.inputs.read("freight_demand"))
    flights = capacity.compute_weekly_capacity(run.counted_flights, config)
    return allocation.allocate_demand(
        demand, stages.published_legs(run), flights, widebody_kg, narrowbody_kg
    )
