"""Streaming jobs that consume the flight schedule."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.operators import schedule
from freightpaths.operators.network import flight_services
from freightpaths.operators.ranking import GUIDE_COLUMNS, GUIDE_SCHEMA
from freightpaths.plans.run import Run
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import materialize
from freightpaths.sources.versioned import Version, VersionedTable
from freightpaths.streaming.job import StreamJob
from freightpaths.timetable.revisions import (
    FLIGHT_KEY_SCHEMA,
    listings,
    newest_versions,
)


class ScheduleUpsert(StreamJob):
    """Upserts the latest version of each flight. A micro-batch rewrites only the partitions containing its lanes."""

    source = "flight_schedule"

    @cached_property
    def flights(self) -> VersionedTable:
        """One row per flight across all carriers, including withdrawn flights."""
        schema = (
            f"{FLIGHT_KEY_SCHEMA}, published date, withdrawn boolean, equipment string"
        )
        return self._table("flights", schema, self._hash_of(*MARKET_KEY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = newest_versions(listings(batch_df))
        self.flights.merge(
            updates,
            lambda stored, incoming: newest_versions(union_by_name([stored, incoming])),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.flights.read()


class LaneStatisticsRefresh(StreamJob):
    """Incrementally refreshes the carrier's lane statistics.

    The only state is one row of counts per flight. The flight and lane tables are both partitioned
    by lane, so a micro-batch reads and rewrites only the affected partitions.
    """

    source = "flight_schedule"

    @cached_property
    def flights(self) -> VersionedTable:
        """The carrier's flights within the horizon, with the counts from their latest publication."""
        schema = (
            f"{FLIGHT_KEY_SCHEMA}, published date, flights bigint, widebodies bigint"
        )
        return self._table("flights", schema, self._hash_of(*MARKET_KEY))

    @cached_property
    def lanes(self) -> VersionedTable:
        """The statistics of every lane flown so far."""
        schema = "origin string, dest string, service_days int, avg_freq double, wb double, wb_available int"
        return self._table("lanes", schema, self._hash_of(*MARKET_KEY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = schedule.version_counts(
            schedule.operated_flights(batch_df, self.config)
        )
        self.flights.merge(updates, schedule.add_versions, batch_id)

        flights_version = self.flights.current()
        lanes_version = self.lanes.current()
        if lanes_version.batch_id < flights_version.batch_id:
            # Diff the stored versions so this also works if the job stopped between the two table commits.
            changed_partitions = flights_version.parts_changed_since(
                self.flights.version(flights_version.number - 1)
            )
            flight_counts = Run(self.inputs, self.config).between_freight_stations(
                self.flights.read(changed_partitions, flights_version)
            )
            self.lanes.replace(
                schedule.lane_statistics(flight_counts, self.config),
                changed_partitions,
                lanes_version,
                flights_version.batch_id,
            )

    def result(self) -> DataFrame:
        return self.lanes.read()


class GuideRefresh(LaneStatisticsRefresh):
    """Refreshes the published guide as the schedule changes.

    The route search is skipped if a micro-batch changes no lane's service. Otherwise the whole guide
    is recomputed from the stored lanes, since a single hub lane affects most markets; the schedule
    is never reread. Only markets whose routes changed are replaced, in a single table version.
    """

    @cached_property
    def guide(self) -> VersionedTable:
        """The guide for the schedule rows processed so far."""
        return self._table("guide", GUIDE_SCHEMA, self._hash_of("origin"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        lanes_version = self.lanes.current()
        if (
            lanes_version.batch_id < batch_id
            or self.guide.current().batch_id >= batch_id
            or not self._changes_service(lanes_version)
        ):
            return
        new_guide = materialize(
            Run(self.inputs, self.config, lanes=self.lanes.read()).guide
        ).frame

        def replace_markets(stored: DataFrame, markets: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    stored.join(markets, MARKET_KEY, "left_anti"),
                    new_guide.join(markets, MARKET_KEY, "left_semi"),
                ]
            )

        self.guide.merge(
            find_changed_markets(self.guide.read(), new_guide),
            replace_markets,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.guide.read()

    def _changes_service(self, current: Version) -> bool:
        """Return whether this lane table version differs from the previous one in any input to the route search."""
        previous = self.lanes.version(current.number - 1)
        combined = union_by_name(
            self.lanes.read(current.parts_changed_since(previous), version)
            for version in (previous, current)
        )
        services = flight_services(combined)
        return (
            not services.groupBy(*services.columns).count().where("count = 1").isEmpty()
        )


class PublicationMonitor(StreamJob):
    """Tracks the feed's daily row count, withdrawals and late-arriving rows per carrier."""

    source = "flight_schedule"
    output_mode = "update"

    #: A row that is loaded more than this many days after its publication is late.
    on_time_days = 2

    @cached_property
    def days(self) -> VersionedTable:
        """Feed metrics, with one row per load date and carrier."""
        metrics_schema = (
            "row_count bigint, withdrawals bigint, late_rows bigint, max_lag_days int"
        )
        return self._table(
            "days",
            f"load_date date, op_carrier string, {metrics_schema}",
            "year(load_date)",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where("loaded_at IS NOT NULL")
            .selectExpr(
                "*",
                "date(loaded_at) AS load_date",
                "datediff(load_date, published) AS lag_days",
            )
            .groupBy("load_date", "op_carrier")
            .agg(
                *exprs(
                    "count(*) AS row_count",
                    "count_if(publish_code = 'X') AS withdrawals",
                    f"count_if(lag_days > {self.on_time_days}) AS late_rows",
                    "max(lag_days) AS max_lag_days",
                )
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, ["load_date", "op_carrier"])

    def result(self) -> DataFrame:
        return self.days.read()


def find_changed_markets(old_guide: DataFrame, new_guide: DataFrame) -> DataFrame:
    """Return the markets with at least one row that differs between two computed guides."""
    row_counts = (
        union_by_name([old_guide, new_guide])
        .groupBy(*GUIDE_COLUMNS)
        .agg(*exprs("count(*) AS guides"))
    )
    return row_counts.where("guides = 1").selectExpr(*MARKET_KEY).distinct()
