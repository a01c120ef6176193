"""Streaming jobs that consume submitted itineraries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, build_route
from freightpaths.functions.times import period_of
from freightpaths.operators import sessions
from freightpaths.operators.itineraries import SCORE_COLUMNS, score_itineraries
from freightpaths.plans.run import Run
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import materialize
from freightpaths.sources.files import create_empty_df
from freightpaths.sources.filesystem import FileSystem
from freightpaths.sources.schemas import INPUTS
from freightpaths.sources.versioned import VersionedTable
from freightpaths.streaming.job import StreamJob, year_month_expr

_ACCEPTED_SCHEMA = (
    "itinerary_id bigint, submitted_at timestamp_ntz, route string, mode string, stops int,"
    " distance double, circuity double, tot_freq double, tot_wb double, wb_available int"
)
_QUARANTINE_SCHEMA = f"{INPUTS['itineraries'].schema}, verdict string"


def deduplicate_itineraries(stream: DataFrame) -> DataFrame:
    """Deduplicate by ``itinerary_id``, emitting each itinerary in the first micro-batch that contains it.

    The state store holds only the ids. Each Arrow batch is deduplicated before the shuffle to avoid
    skew, since all duplicates of a frequently repeated itinerary would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["itinerary_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        ["itinerary_id"]
    )


class ItineraryScoring(StreamJob):
    """Scores each itinerary once against a static network and writes it to the accepted or quarantine table.

    Both tables are partitioned by batch id, so a replayed micro-batch overwrites only its own output.
    """

    source = "itineraries"

    @cached_property
    def network(self) -> Run:
        """The run whose stages are built for the first micro-batch and reused by later ones."""
        return Run(self.inputs, self.config)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_itineraries(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        itineraries = materialize(batch_df).frame
        run = self.network
        scores = score_itineraries(
            itineraries, run.edges, run.stored_truck_only, run.limits, self.config
        )
        scored = materialize(itineraries.join(scores, "itinerary_id")).frame
        tables = {
            "accepted": scored.where("verdict = 'ok'").selectExpr(
                "itinerary_id",
                "submitted_at",
                f"{build_route('stations')} AS route",
                *SCORE_COLUMNS,
            ),
            "quarantine": scored.where("verdict <> 'ok'").selectExpr(
                *itineraries.columns, "verdict"
            ),
        }
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def result(self) -> DataFrame:
        return self._stored("accepted", _ACCEPTED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the rejected itineraries with their verdicts."""
        return self._stored("quarantine", _QUARANTINE_SCHEMA)

    def _stored(self, name: str, schema: str) -> DataFrame:
        spark = self.inputs.spark
        path = f"{self.folder}/{name}"
        if not FileSystem(spark, path).names_in(path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(path).drop("batch")


class OriginDemand(StreamJob):
    """Counts itineraries per origin, in total and with a truck leg, over 24-hour windows sliding every six hours."""

    source = "itineraries"

    @cached_property
    def periods(self) -> VersionedTable:
        """Request counts, with one row per window and origin."""
        schema = "period_start timestamp_ntz, origin string, requests bigint, truck_requests bigint"
        return self._table("periods", schema, year_month_expr("period_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = stream.selectExpr(
            "itinerary_id",
            "submitted_at",
            "trim(get(stations, 0)) AS origin",
            "array_contains(modes, 'T') AS by_truck",
        )
        return deduplicate_itineraries(
            requests.dropna(subset=["submitted_at", "origin"])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so the streaming state advances even when the merge skips a replayed batch.
        batch_counts = (
            materialize(batch_df)
            .frame.groupBy(
                *exprs(
                    "window(submitted_at, '24 hours', '6 hours').start AS period_start",
                    "origin",
                )
            )
            .agg(*exprs("count(*) AS requests", "count_if(by_truck) AS truck_requests"))
        )
        self.periods.merge(batch_counts, _merge_request_counts, batch_id)

    def result(self) -> DataFrame:
        return self.periods.read()


class MarketSessions(StreamJob):
    """Sessionizes requests per market. A late request is fully counted and may merge two sessions.

    Spark's built-in session windows either drop late data or emit every session in every batch, and
    they sort a whole market in one task. This job partitions sessions by start week, and each
    micro-batch merges only the affected markets and weeks, so its cost does not grow with history.
    A session may therefore be split across weeks; its fragments are merged on read.
    """

    source = "itineraries"

    gap = sessions.SESSION_GAP

    @cached_property
    def tallies(self) -> VersionedTable:
        """Partial session aggregates, with one row per routing and session fragment."""
        week_expr = period_of("first_at", timedelta(weeks=1))
        return self._table(
            "tallies",
            sessions.SESSION_AGGREGATE_SCHEMA,
            f"{week_expr} * {self.parts} + {self._hash_of(*MARKET_KEY)}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sessions.to_session_aggregates(
            deduplicate_itineraries(stream.drop("modes"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so the streaming state advances even when the merge skips a replayed batch.
        self.tallies.merge(materialize(batch_df).frame, self._add_tallies, batch_id)

    def result(self) -> DataFrame:
        return sessions.summarize_sessions(
            sessions.merge_session_aggregates(self.tallies.read(), self.gap)
        )

    def _add_tallies(self, stored: DataFrame, arrived: DataFrame) -> DataFrame:
        markets = materialize(arrived.select(*MARKET_KEY).distinct()).lookup()
        merged = sessions.merge_session_aggregates(
            union_by_name([stored.join(markets, MARKET_KEY, "left_semi"), arrived]),
            self.gap,
        )
        return union_by_name([stored.join(markets, MARKET_KEY, "left_anti"), merged])


def _merge_request_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        union_by_name([stored, arrived])
        .groupBy("period_start", "origin")
        .agg(
            *exprs("sum(requests) AS requests", "sum(truck_requests) AS truck_requests")
        )
    )
