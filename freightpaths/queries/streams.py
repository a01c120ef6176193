"""Queries that run each streaming job over its full input from the beginning and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.config import RoutingConfig
from freightpaths.queries.common import DEFAULT_CONFIG, Source, open_inputs
from freightpaths.runtime.scratch import scratch_folder
from freightpaths.streaming.alerts import WithdrawalAlerts
from freightpaths.streaming.closing import ItineraryClose, PublicationClose
from freightpaths.streaming.itineraries import (
    ItineraryScoring,
    MarketSessions,
    OriginDemand,
)
from freightpaths.streaming.job import StreamJob
from freightpaths.streaming.schedule import (
    GuideRefresh,
    LaneStatisticsRefresh,
    PublicationMonitor,
    ScheduleUpsert,
)
from freightpaths.streaming.silence import FeedSilence


def stream_schedule_upsert(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert the latest version of each flight, regardless of publication arrival order."""
    return _run_stream_catch_up(ScheduleUpsert, spark, source, config)


def stream_lane_statistics(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Update lane frequencies and wide-body availability with each micro-batch."""
    return _run_stream_catch_up(LaneStatisticsRefresh, spark, source, config)


def stream_guide_refresh(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Refresh the guide incrementally by replacing the markets changed by each micro-batch."""
    return _run_stream_catch_up(GuideRefresh, spark, source, config)


def stream_publication_monitor(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report daily feed volume, withdrawals and late-arriving data per carrier."""
    return _run_stream_catch_up(PublicationMonitor, spark, source, config)


def stream_itinerary_scores(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each accepted itinerary exactly once, with its score."""
    return _run_stream_catch_up(ItineraryScoring, spark, source, config)


def stream_origin_demand(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count all itineraries and those requiring a truck per origin over 24-hour sliding windows."""
    return _run_stream_catch_up(OriginDemand, spark, source, config)


def stream_publication_close(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report on-time metrics and late rows per publication date and lane after the last load day ends."""
    job = PublicationClose(
        open_inputs(spark, source), config, scratch_folder(spark, "stream")
    )
    job.start().awaitTermination()
    job.end_load_day()
    return job.result()


def stream_itinerary_close(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report final daily itinerary counts per origin and the late rows that arrived after finalization."""
    return _run_stream_catch_up(ItineraryClose, spark, source, config)


def stream_withdrawal_alerts(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Alert on flights on an itinerary's legs that were withdrawn within a week of its submission."""
    return _run_stream_catch_up(WithdrawalAlerts, spark, source, config)


def stream_feed_silence(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Alert whenever a carrier's feed is inactive for more than 36 hours."""
    return _run_stream_catch_up(FeedSilence, spark, source, config)


def stream_market_sessions(
    spark: SparkSession, source: Source, config: RoutingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sessionize itineraries by market and count the routings tried in each session."""
    return _run_stream_catch_up(MarketSessions, spark, source, config)


def _run_stream_catch_up(
    job: type[StreamJob], spark: SparkSession, source: Source, config: RoutingConfig
) -> DataFrame:
    return job(
        open_inputs(spark, source), config, scratch_folder(spark, "stream")
    ).catch_up()
