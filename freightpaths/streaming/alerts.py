"""Flight withdrawal alerts from a stream-stream join of itineraries and the flight schedule."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.operators.itineraries import flight_legs
from freightpaths.sources.journal import Journal
from freightpaths.streaming.itineraries import deduplicate_itineraries
from freightpaths.streaming.job import StreamJob
from freightpaths.timetable.notices import (
    AlertWindow,
    build_withdrawal_alerts,
    extract_withdrawals,
)

_ALERT_SCHEMA = (
    "itinerary_id bigint, leg_no int, origin string, dest string, submitted_at timestamp_ntz,"
    " op_flight bigint, dep_date date, dep_minute int, loaded_at timestamp_ntz, already_known boolean"
)


class WithdrawalAlerts(StreamJob):
    """Appends an alert for each matching flight leg and withdrawal, regardless of arrival order.

    Both streams are deduplicated before the join, so each pair is emitted exactly once. There is no
    watermark, so late rows are never dropped and join state is never evicted. The state holds every
    flight leg and the few withdrawals received shortly before departure.
    """

    source = "itineraries"

    window = AlertWindow()

    @cached_property
    def alerts(self) -> Journal:
        """The alert journal. Each alert is stored under the ID of the micro-batch that produced the match."""
        return self._journal("alerts", _ALERT_SCHEMA)

    def open(self, files_per_batch: int | None = None) -> DataFrame:
        legs_df = flight_legs(
            deduplicate_itineraries(self.inputs.stream(self.source, files_per_batch))
        )
        withdrawals_df = extract_withdrawals(
            self.inputs.stream("flight_schedule", files_per_batch), self.config
        )
        return build_withdrawal_alerts(
            legs_df, _distinct(withdrawals_df), self.window, salts=self.parts
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _distinct(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, first within each Arrow batch since streaming deduplication has no map-side combine."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
