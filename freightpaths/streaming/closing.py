"""Finalize a feed's daily aggregates using custom event-time watermarks.

Spark's built-in watermark advances at the end of a micro-batch, so lateness would depend on how files
are batched, and late rows would be silently dropped. These watermarks advance with the rows, both
within and across batches, and are committed in the same table version as the state they expire.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs, literal
from freightpaths.operators.schedule import trim_codes
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import Stage, materialize
from freightpaths.sources.files import create_literal_df
from freightpaths.sources.journal import Journal
from freightpaths.sources.schemas import INPUTS
from freightpaths.sources.versioned import VersionMetadata, Version, VersionedTable
from freightpaths.streaming.job import StreamJob

_LANE_DAY_KEY = ["published", "op_carrier", "origin", "dest"]
_LANE_DAY_SCHEMA = "published date, op_carrier string, origin string, dest string"
_FLIGHT_KEY = ["op_flight", "dep_date", "dep_minute"]
_ORIGIN_DAY_KEY = ["submitted_on", "origin"]
_ORIGIN_DAY_SCHEMA = "submitted_on date, origin string"
# The file stream source reads the oldest files first, so this ordering also holds across batches.
_ARRIVAL_ORDER_EXPR = (
    "struct(_metadata.file_modification_time, _metadata.file_path, _metadata.row_index)"
)

# State table partitions: open days and days due for finalization.
_OPEN, _DUE = 0, 1


class FeedProgress(NamedTuple):
    """Feed progress in days since the Unix epoch. Each field is None until the data provides a value."""

    load_day: int | None = None
    #: The latest publication date across completed load days.
    settled: int | None = None
    #: The latest publication date seen so far.
    newest: int | None = None


class DailyFinalizationJob(StreamJob):
    """Base job that keeps state for open days only, emits each day's aggregates once, and stores late rows."""

    working_schema: ClassVar[str]
    figures_schema: ClassVar[str]

    @cached_property
    def working(self) -> VersionedTable:
        """The state table for open days, with event-time progress stored in its version metadata."""
        return self._table("working", f"{self.working_schema}, due boolean", "int(due)")

    @cached_property
    def closed(self) -> Journal:
        """The final aggregates of on-time rows for each closed day."""
        return self._journal("closed", self.figures_schema)

    @cached_property
    def late(self) -> Journal:
        """The unmodified input rows that arrived after their day had closed."""
        return self._journal("late", INPUTS[self.source].schema)

    @abstractmethod
    def figures(self, state_df: DataFrame) -> DataFrame:
        """Compute daily aggregates from the given state table rows."""

    def _remember(
        self,
        state_df: DataFrame,
        is_due: str,
        base_version: Version,
        batch_id: int,
        progress: VersionMetadata,
    ) -> None:
        self.working.replace(
            state_df.selectExpr("*", f"{is_due} AS due"),
            [_OPEN],
            base_version,
            batch_id,
            progress,
        )
        self._close_due()

    def _close_due(self) -> Version:
        """Emit aggregates for days due for finalization and evict their state. Safe to retry after any interruption."""
        version = self.working.current()
        if str(_DUE) in version.folders:
            self.closed.append(
                version.number, self.figures(self.working.read([_DUE], version))
            )
            self.working.replace(None, [_DUE], version)
        return self.working.current()

    def _totals(
        self, keys: list[str], count_columns: list[str], late_df: DataFrame
    ) -> DataFrame:
        """Combine the aggregates of closed and open days, including their ``late_rows`` counts."""
        open_days_df = self.figures(self.working.read([_OPEN])).selectExpr(
            "*", "true AS open"
        )
        return (
            union_by_name(
                [
                    self.closed.read(),
                    open_days_df,
                    late_df.selectExpr(*keys, "1L AS late_rows"),
                ]
            )
            .groupBy(*keys)
            .agg(
                *exprs(
                    *(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns),
                    "count(open) = 0 AS closed",
                )
            )
        )


class PublicationClose(DailyFinalizationJob):
    """Finalizes each publication date once the watermark passes it, and stores late rows separately.

    Files are expected in load day order. A row from an earlier load day is still counted: as on time
    if its publication date is open, and as late otherwise. Rows missing either date are skipped.
    """

    source = "flight_schedule"
    working_schema = f"{_LANE_DAY_SCHEMA}, op_flight bigint, dep_date date, dep_minute int, listings bigint, withdrawn boolean"
    figures_schema = f"{_LANE_DAY_SCHEMA}, on_time_rows bigint, flights bigint, withdrawn_flights bigint"

    #: Allowed lateness. When a load day ends, dates more than this many days before the latest publication close.
    open_days = 2

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("loaded_at IS NOT NULL AND published IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        base_version = self._close_due()
        if batch_id <= base_version.batch_id:
            return
        events_df = batch_df.selectExpr("*", "unix_date(date(loaded_at)) AS load_day")
        watermarks = _compute_load_day_watermarks(
            events_df, FeedProgress(**base_version.marks)
        )
        with_watermark_df = events_df.join(
            watermarks.lookup("load_day", "settled"), "load_day"
        )
        is_late = self._is_closed("settled")
        self.late.append(
            batch_id, with_watermark_df.where(is_late).select(*batch_df.columns)
        )

        on_time_df = trim_codes(with_watermark_df.where(f"NOT {is_late}")).selectExpr(
            *_LANE_DAY_KEY,
            *_FLIGHT_KEY,
            "1L AS listings",
            "publish_code <=> 'X' AS withdrawn",
        )
        flights_df = (
            union_by_name([self.working.read(version=base_version), on_time_df])
            .groupBy(*_LANE_DAY_KEY, *_FLIGHT_KEY)
            .agg(*exprs("sum(listings) AS listings", "bool_or(withdrawn) AS withdrawn"))
        )
        self._advance(
            flights_df, FeedProgress(**watermarks.metrics), base_version, batch_id
        )

    def end_load_day(self) -> None:
        """Mark the current load day complete without waiting for the next day's data. The stream must be stopped."""
        base_version = self._close_due()
        if self.late.has(base_version.batch_id + 1):
            raise RuntimeError(
                "a batch was interrupted; let the job catch up before ending the load day"
            )
        progress = FeedProgress(**base_version.marks)
        if progress.settled != progress.newest:
            flights_df = self.working.read(version=base_version).drop("due")
            self._advance(
                flights_df,
                progress._replace(settled=progress.newest),
                base_version,
                base_version.batch_id,
            )

    def figures(self, state_df: DataFrame) -> DataFrame:
        has_flight_key = " AND ".join(f"{name} IS NOT NULL" for name in _FLIGHT_KEY)
        return state_df.groupBy(*_LANE_DAY_KEY).agg(
            *exprs(
                "sum(listings) AS on_time_rows",
                f"count_if({has_flight_key}) AS flights",
                f"count_if({has_flight_key} AND withdrawn) AS withdrawn_flights",
            )
        )

    def result(self) -> DataFrame:
        count_columns = ["on_time_rows", "late_rows", "flights", "withdrawn_flights"]
        return self._totals(_LANE_DAY_KEY, count_columns, trim_codes(self.late.read()))

    def _is_closed(self, max_published_expr: str) -> str:
        return f"coalesce(unix_date(published) < {max_published_expr} - {self.open_days}, false)"

    def _advance(
        self,
        flights_df: DataFrame,
        progress: FeedProgress,
        base_version: Version,
        batch_id: int,
    ) -> None:
        self._remember(
            flights_df,
            self._is_closed(literal(progress.settled)),
            base_version,
            batch_id,
            progress._asdict(),
        )


class ItineraryClose(DailyFinalizationJob):
    """Finalizes each submission day once the watermark passes it, and stores late itineraries separately.

    Arrival order follows row order in the Parquet files, and any row can advance the watermark. Rows
    dated beyond the horizon do not, since one outlier date would make all subsequent rows late.
    Duplicates count as one request, and IDs are retained for deduplication only while their day is
    open. Rows without a timestamp are skipped, and null origins form their own group.
    """

    source = "itineraries"
    working_schema = f"{_ORIGIN_DAY_SCHEMA}, itinerary_id bigint, by_truck boolean, deliveries bigint"
    figures_schema = f"{_ORIGIN_DAY_SCHEMA}, on_time_rows bigint, requests bigint, truck_requests bigint"

    #: Allowed lateness. A day closes at the first row submitted more than this many days after it.
    open_days = 2

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr("*", f"{_ARRIVAL_ORDER_EXPR} AS place").where(
            "submitted_at IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        base_version = self._close_due()
        if batch_id <= base_version.batch_id:
            return
        events_df = batch_df.selectExpr("*", "unix_date(date(submitted_at)) AS day")
        max_event_day = base_version.marks.get("clock")
        cutoffs = self._closing_places(events_df, max_event_day)
        with_cutoff_df = events_df.join(cutoffs.lookup("day", "closes_at"), "day")
        is_late = f"({self._is_closed('day', max_event_day)} OR coalesce(place > closes_at, false))"
        self.late.append(
            batch_id,
            with_cutoff_df.where(is_late).select(*batch_df.drop("place").columns),
        )

        requests_df = (
            union_by_name(
                [
                    self.working.read(version=base_version),
                    _extract_requests(with_cutoff_df.where(f"NOT {is_late}")),
                ]
            )
            .groupBy(*_ORIGIN_DAY_KEY, "itinerary_id", "by_truck")
            .agg(*exprs("sum(deliveries) AS deliveries"))
        )
        is_due = self._is_closed("unix_date(submitted_on)", cutoffs.metrics["clock"])
        self._remember(
            requests_df, is_due, base_version, batch_id, dict(cutoffs.metrics)
        )

    def figures(self, state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(*_ORIGIN_DAY_KEY).agg(
            *exprs(
                "sum(deliveries) AS on_time_rows",
                "count(*) AS requests",
                "count_if(by_truck) AS truck_requests",
            )
        )

    def result(self) -> DataFrame:
        count_columns = ["on_time_rows", "late_rows", "requests", "truck_requests"]
        return self._totals(
            _ORIGIN_DAY_KEY, count_columns, _extract_requests(self.late.read())
        )

    def _is_closed(self, day_expr: str, max_event_day: int | None) -> str:
        return (
            f"coalesce({day_expr} < {literal(max_event_day)} - {self.open_days}, false)"
        )

    def _closing_places(self, events_df: DataFrame, max_event_day: int | None) -> Stage:
        """Compute ``closes_at``, the arrival position in the batch at which each ``day`` closes, if any.

        The ``clock`` metric is the latest event day within the horizon after this batch. Only a day's
        first row can advance the watermark, so this sorts one row per day instead of the whole batch.
        """
        within_horizon = f"day <= unix_date({literal(self.config.horizon_end)})"
        later_days_window = f"ORDER BY day DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {self.open_days + 1} PRECEDING"
        cutoffs_df = (
            events_df.groupBy("day")
            .agg(*exprs("min(place) AS first_place"))
            .selectExpr(
                "day",
                f"min(IF({within_horizon}, first_place, NULL)) OVER ({later_days_window}) AS closes_at",
            )
        )
        return materialize(
            cutoffs_df,
            clock=f"greatest(max(IF({within_horizon}, day, NULL)), {literal(max_event_day)})",
        )


def _compute_load_day_watermarks(events_df: DataFrame, progress: FeedProgress) -> Stage:
    """Compute ``settled``, the latest publication date seen before each ``load_day``, with updated progress as metrics."""
    progress_rows = [(None, progress.settled), (progress.load_day, progress.newest)]
    progress_df = create_literal_df(
        events_df.sparkSession, progress_rows, "load_day int, day int"
    )
    earlier_days_window = (
        "ORDER BY load_day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    watermarks_df = (
        union_by_name(
            [
                progress_df,
                events_df.selectExpr("load_day", "unix_date(published) AS day"),
            ]
        )
        .groupBy("load_day")
        .agg(*exprs("max(day) AS newest"))
        .selectExpr("*", f"max(newest) OVER ({earlier_days_window}) AS settled")
    )
    return materialize(
        watermarks_df, **{name: f"max({name})" for name in FeedProgress._fields}
    )


def _extract_requests(itineraries_df: DataFrame) -> DataFrame:
    return itineraries_df.selectExpr(
        "date(submitted_at) AS submitted_on",
        "trim(get(stations, 0)) AS origin",
        "itinerary_id",
        "array_contains(modes, 'T') <=> true AS by_truck",
        "1L AS deliveries",
    )
