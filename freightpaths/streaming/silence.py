"""Inactivity alarms for the schedule feed, using per-carrier state and event-time timeouts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.times import (
    MICROSECOND,
    from_microseconds,
    period_of,
    to_microseconds,
    whole_minutes,
)
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import materialize
from freightpaths.sources.versioned import VersionedTable
from freightpaths.streaming.job import StreamJob, year_month_expr

_ALARM_KEY = ["op_carrier", "silent_since", "alarm_at"]
_ALARM_SCHEMA = "op_carrier string, silent_since timestamp_ntz, alarm_at timestamp_ntz, resumed_at timestamp_ntz, raised_in bigint"
# Clamp event times for the timeouts: watermarks start in 1970 and pandas timestamps end in 2262.
_EVENT_TIME = f"timestamp_micros(least(greatest(last, {10**6}), {9 * 10**15}))"


class FeedSilence(StreamJob):
    """Raises one alarm each time a carrier's feed exceeds the inactivity threshold, and records when it resumes.

    The event-time clock is the maximum ``loaded_at`` across all rows. Processing time is not used, so
    replaying old files produces the same alarms. Files must arrive in load order. Rows within a
    micro-batch can be unordered, but rows older than the clock of earlier batches may be dropped. An
    alarm is written no later than when the clock is one millisecond past its ``alarm_at``.
    """

    source = "flight_schedule"

    #: Inactivity threshold; any longer gap raises an alarm.
    patience = timedelta(hours=36)

    @cached_property
    def alarms(self) -> VersionedTable:
        """One row per alarm, with its batch id in ``raised_in``. The version's ``marks`` hold the event-time clock."""
        return self._table("alarms", _ALARM_SCHEMA, year_month_expr("silent_since"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _detect_inactivity_gaps(
            _aggregate_activity_windows(stream, self.patience), self.patience
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        gaps = materialize(
            batch_df,
            clock=f"greatest(max(since), {literal(self.alarms.current().marks.get('clock'))})",
        )
        max_event_time = gaps.metrics["clock"]
        candidate_alarms = gaps.frame.selectExpr(
            "op_carrier",
            f"{from_microseconds('since')} AS silent_since",
            f"silent_since + {literal(self.patience)} AS alarm_at",
            f"{from_microseconds('until')} AS resumed_at",
            f"{batch_id}L AS raised_in",
        )

        def merge_alarms(stored: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                union_by_name([stored, updates])
                .groupBy(*_ALARM_KEY)
                .agg(
                    *exprs(
                        "min(resumed_at) AS resumed_at", "min(raised_in) AS raised_in"
                    )
                )
                .where(
                    f"op_carrier IS NOT NULL AND {_inactivity_end_expr(max_event_time)} > alarm_at"
                )
            )

        self.alarms.merge(
            candidate_alarms, merge_alarms, batch_id, {"clock": max_event_time}
        )

    def result(self) -> DataFrame:
        version = self.alarms.current()
        duration_expr = whole_minutes(
            "silent_since", _inactivity_end_expr(version.marks.get("clock"))
        )
        return self.alarms.read(version=version).selectExpr(
            *_ALARM_KEY, "resumed_at", f"{duration_expr} AS silent_minutes"
        )


def _aggregate_activity_windows(stream: DataFrame, threshold: timedelta) -> DataFrame:
    """Pre-aggregate each carrier's ``first`` and ``last`` load time, in microseconds, per Arrow batch and window.

    Windows are ``threshold`` long, so a gap within one cannot raise an alarm. The rows in between
    need not be shuffled, which keeps the highest-volume carrier from becoming a hot key.
    """
    events = stream.where("loaded_at IS NOT NULL").selectExpr(
        "op_carrier",
        f"{period_of('loaded_at', threshold)} AS period",
        f"{to_microseconds('loaded_at')} AS at",
    )

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(
                ["op_carrier", "period"], use_threads=False
            )
            windows = groups.aggregate([("at", "min"), ("at", "max")]).select(
                ["op_carrier", "at_min", "at_max"]
            )
            yield from windows.rename_columns(
                ["op_carrier", "first", "last"]
            ).to_batches()

    return events.mapInArrow(
        aggregate_batches, "op_carrier string, first long, last long"
    )


def _detect_inactivity_gaps(
    activity_windows: DataFrame, threshold: timedelta
) -> DataFrame:
    """Emit the gaps (``since``, ``until``) between a carrier's loads whenever it has new data or times out.

    The output covers the previously open gap once it closes, later gaps over the threshold, and the
    currently open gap. The state is the carrier's last load time. Timeouts have millisecond precision,
    so they are set early and reset until the watermark reaches the deadline. The exact event-time
    clock then determines whether an alarm is raised.
    """
    threshold_us = threshold // MICROSECOND

    def update_carrier_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        windows = sorted(
            {
                window
                for pdf in pdfs
                for window in zip(pdf["first"].tolist(), pdf["last"].tolist())
            }
        )
        last_seen = initial_last_seen = state.get[0] if state.exists else windows[0][0]
        gaps = []
        for first, last in windows:
            if (
                first - last_seen > threshold_us
                or last_seen == initial_last_seen < last
            ):
                gaps.append((last_seen, max(first, last_seen)))
            last_seen = max(last_seen, last)
        state.update((last_seen,))

        deadline_ms = (last_seen + threshold_us) // 1000
        watermark_ms = state.getCurrentWatermarkMs()
        if watermark_ms < deadline_ms:
            state.setTimeoutTimestamp(max(deadline_ms - 2, watermark_ms))
        gap_starts, gap_ends = (
            pd.array(timestamps, "Int64")
            for timestamps in zip(*gaps, (last_seen, None))
        )
        yield pd.DataFrame(
            {"op_carrier": key[0], "since": gap_starts, "until": gap_ends}
        )

    # Delay the watermark: Spark drops rows exactly at it, and rows with the same timestamp may span two batches.
    watermarked = activity_windows.selectExpr(
        "*", f"{_EVENT_TIME} AS event_time"
    ).withWatermark("event_time", "1 millisecond")
    return watermarked.groupBy("op_carrier").applyInPandasWithState(
        update_carrier_state,
        "op_carrier string, since long, until long",
        "heard long",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _inactivity_end_expr(max_event_time: int | None) -> str:
    return f"coalesce(resumed_at, {from_microseconds(f'bigint({literal(max_event_time)})')})"
