"""The pipeline for a single routing run, from raw inputs to the guide."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.operators import (
    manual,
    network,
    published,
    ranking,
    schedule,
    selection,
    stations,
    trucks,
)
from freightpaths.operators.geography import DetourLimits, Geography
from freightpaths.operators.paths import finalize_paths
from freightpaths.operators.search import PathSearch
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.stage import Stage, materialize
from freightpaths.sources.files import create_empty_df
from freightpaths.sources.inputs import Inputs

_STATION_INPUTS = (
    "station_lines",
    "station_products",
    "station_facilities",
    "station_master",
)


class NoPathsError(RuntimeError):
    """Raised when no market has a path, which indicates incomplete or incorrect inputs."""


class Run:
    """The stages of a run, each built on first access from only the inputs it needs.

    Stages with multiple consumers are checkpointed, so accessing a downstream stage triggers Spark
    jobs for those upstream. The rest stay lazy. Pass precomputed ``lanes`` to avoid deriving them
    from the schedule.
    """

    def __init__(
        self, inputs: Inputs, config: RoutingConfig, lanes: DataFrame | None = None
    ) -> None:
        self.inputs = inputs
        self.config = config
        self.spark = inputs.spark
        if lanes is not None:
            self.flown_lanes = materialize(lanes)

    def station_dimension(self, *sources: str) -> DataFrame:
        """Return one row per station, built from the named station inputs (all four by default)."""
        return stations.station_dimension(
            **{name: self.inputs.read(name) for name in sources or _STATION_INPUTS}
        )

    def geography_from(self, *sources: str) -> Geography:
        """Build a :class:`Geography` from the named station inputs, for jobs that need only a subset."""
        return Geography(self.station_dimension(*sources), self.config)

    @cached_property
    def gateways(self) -> DataFrame:
        """The codes of the domestic stations where freight may connect."""
        return (
            self.station_dimension("station_master").where("gateway").selectExpr("code")
        )

    @cached_property
    def geography(self) -> Geography:
        """Station attributes and distances."""
        return self.geography_from(*_STATION_INPUTS)

    @cached_property
    def limits(self) -> DetourLimits:
        """Circuity limits by direct distance."""
        return DetourLimits(self.inputs.read("circuity_bands"), self.geography)

    def between_freight_stations(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose origin sends freight and whose destination receives it."""
        return schedule.between_freight_stations(
            df, self.inputs.read("station_products")
        )

    @cached_property
    def operated_flights(self) -> DataFrame:
        """Carrier-operated passenger flights within the horizon, across all publications."""
        return schedule.operated_flights(
            self.inputs.read("flight_schedule"), self.config
        )

    @cached_property
    def latest_rows(self) -> DataFrame:
        """Deduplicated rows of each freight-carrying flight's latest publication, with counts in ``copies``."""
        return schedule.latest_rows(
            self.between_freight_stations(self.operated_flights)
        )

    @cached_property
    def latest_schedule(self) -> DataFrame:
        """:attr:`latest_rows`, exploded to restore duplicate rows."""
        return schedule.explode_copies(self.latest_rows)

    @cached_property
    def counted_flights(self) -> DataFrame:
        """The latest schedule aggregated to one row per flight, with counts instead of duplicates."""
        return self.between_freight_stations(
            schedule.count_flights(self.operated_flights)
        )

    @cached_property
    def flown_lanes(self) -> Stage:
        """Statistics for every lane the carrier flies. Downstream stages need no other schedule data."""
        return materialize(
            schedule.lane_statistics(
                schedule.count_flights(self.operated_flights), self.config
            )
        )

    @cached_property
    def lanes(self) -> DataFrame:
        """Daily frequency and wide-body service of the lanes between freight stations."""
        return self.between_freight_stations(self.flown_lanes.frame)

    @cached_property
    def truck_lanes(self) -> DataFrame:
        """The distinct lanes in the truck schedule."""
        return network.truck_lanes(self.inputs.read("truck_schedule"))

    @cached_property
    def truck_only_stations(self) -> DataFrame:
        """Stations on truck lanes that handle no air freight."""
        return network.truck_only_stations(
            self.truck_lanes, self.inputs.read("station_products")
        )

    @cached_property
    def stored_truck_only(self) -> Stage:
        """:attr:`truck_only_stations`, checkpointed for lookups."""
        return materialize(self.truck_only_stations)

    @cached_property
    def flight_edges(self) -> Stage:
        """The network's flight edges."""
        geography = self._beside_schedule(lambda: self.geography)
        services = network.flight_services(self.flown_lanes.frame)
        return materialize(network.network_edges(services, geography, self.config))

    @cached_property
    def truck_edges(self) -> Stage:
        """The network's truck edges."""
        services = network.truck_services(self.truck_lanes, self.config)
        return materialize(network.network_edges(services, self.geography, self.config))

    @cached_property
    def truck_legs(self) -> trucks.TruckLegs:
        """The truck edges that may extend a flight path."""
        return trucks.TruckLegs.of(self.truck_edges)

    @cached_property
    def edges(self) -> Stage:
        """The union of flight and truck edges."""
        return self._beside_schedule(lambda: self.truck_edges).union(self.flight_edges)

    @cached_property
    def markets(self) -> DataFrame:
        """All markets between stations with flights, connected or not, with direct distance and circuity limit."""
        all_markets = network.market_universe(self.flight_edges.frame, self.geography)
        return self.limits.measure(all_markets).selectExpr(
            "origin", "dest", "gcd", "max_circuity"
        )

    @cached_property
    def search(self) -> PathSearch:
        """The search for paths of up to three flights, before routing rules are applied."""
        limits = self._beside_schedule(lambda: self.limits)
        return PathSearch(self.flight_edges, limits, self.config)

    @cached_property
    def manual_routes(self) -> DataFrame:
        """The parsed lines of the manual route file."""
        return manual.parse_manual_routes(self.inputs.read("manual_route_lines"))

    @cached_property
    def entered_paths(self) -> Stage:
        """Manual routes within their circuity limit, including any that the search also finds."""
        return materialize(manual.manual_paths(self.manual_routes, self.limits))

    @cached_property
    def flight_only_paths(self) -> DataFrame:
        """Strict, relaxed and manual paths, ranked as base paths for truck extension."""
        manual_paths = self._beside_schedule(lambda: self.entered_paths)
        return trucks.with_base_rank(
            selection.flight_only_paths(self.search, self.config, manual_paths.frame)
        )

    @cached_property
    def stored_flight_only(self) -> Stage:
        """:attr:`flight_only_paths`, checkpointed for the truck stage."""
        self._beside_schedule(lambda: (self.truck_edges, self.entered_paths))
        return run_concurrently(
            self.spark,
            lambda: materialize(self.flight_only_paths),
            lambda: self.truck_legs,
        )[0]

    @cached_property
    def truck_base(self) -> Stage:
        """The flight-only paths eligible for truck extension."""
        return self.stored_flight_only.narrowed(
            lambda paths: trucks.base_pool(paths, self.config)
        )

    @cached_property
    def truck_extensions(self) -> int:
        """An upper bound on the row count of :attr:`truck_candidates`, computed without generating them."""
        base_paths = self.truck_base
        return self.truck_legs.count_extensions(base_paths.frame)

    @cached_property
    def truck_candidates(self) -> DataFrame:
        """All truck-extended variants of the base paths that satisfy the circuity and gateway rules."""
        extensions = trucks.generate_truck_extensions(
            self.truck_base,
            self.flight_edges,
            self.truck_legs,
            self.config,
            self.truck_extensions,
        )
        return trucks.truck_candidates(extensions, self.limits)

    @cached_property
    def paths(self) -> DataFrame:
        """All selected strict, relaxed, manual and truck paths."""
        flight_paths = self.stored_flight_only
        max_rows = flight_paths.rows + self.truck_extensions
        return finalize_paths(
            trucks.add_truck_paths(
                flight_paths.frame, self.truck_candidates, self.config, max_rows
            )
        )

    @cached_property
    def stored_paths(self) -> Stage:
        """:attr:`paths`, checkpointed for callers that read them more than once."""
        return materialize(self.paths)

    def require_paths(self) -> None:
        """Raise :class:`NoPathsError` if no market has a path."""
        if self.stored_flight_only.rows == 0:
            raise NoPathsError(
                f"no path at all for carrier {self.config.carrier} from {self.config.as_of} to"
                f" {self.config.horizon_end}; check the schedule, station and circuity inputs"
            )

    @cached_property
    def interleaved_pool(self) -> DataFrame:
        """The small and large shipment rankings interleaved into one list per market."""
        return ranking.interleaved_pool(self.paths, self.config)

    @cached_property
    def export_pool(self) -> DataFrame:
        """The prioritised candidate routes for each market."""
        return ranking.export_pool(self.interleaved_pool, self.config)

    @cached_property
    def current_routes(self) -> DataFrame:
        """The routes to overlay. If the overlay is disabled, this is empty and the file is not read."""
        if not self.config.overlay_current_routes:
            return create_empty_df(self.spark, ranking.GUIDE_SCHEMA)
        return published.load_current_routes(self.inputs.read("current_routes"))

    @cached_property
    def guide(self) -> DataFrame:
        """The ranked routes to publish."""
        return self.guide_from(self.export_pool)

    def guide_from(self, export: DataFrame) -> DataFrame:
        """Select the guide from an export pool, overlaying current routes if enabled."""
        if not self.config.overlay_current_routes:
            return ranking.select_published_routes(export, self.config)
        return published.overlay_current_routes(
            materialize(export).frame, self.current_routes, self.config
        )

    def _beside_schedule[T](self, build_fn: Callable[[], T]) -> T:
        """Build small stages concurrently with the aggregation of the schedule, by far the largest input."""
        return run_concurrently(self.spark, build_fn, lambda: self.flown_lanes)[0]
