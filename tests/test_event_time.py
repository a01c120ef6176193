"""Tests for event-time streaming jobs: date finalization, stream-stream joins, timers and session windows."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from freightpaths.sources.versioned import VersionedTable
from freightpaths.streaming.alerts import WithdrawalAlerts
from freightpaths.streaming.closing import ItineraryClose, PublicationClose
from freightpaths.streaming.itineraries import MarketSessions
from freightpaths.streaming.silence import FeedSilence
from tests.support.sql import assert_tables_equal, collect_sorted_rows
from tests.support.streams import Feed, stop_after_next_batch
from tests.support.world import InputBuilder, collect_sorted_column

# Daylight saving time begins in the test time zone one day after START.
START = datetime(2024, 3, 9)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def at(hours: float) -> datetime:
    return START + hours * HOUR


def day(offset: int) -> date:
    return at(24 * offset).date()


def split_into_chunks(table: pa.Table, num_chunks: int) -> list[pa.Table]:
    chunk_size = table.num_rows // num_chunks + 1
    return [table.slice(index * chunk_size, chunk_size) for index in range(num_chunks)]


def submit(
    builder: InputBuilder, itinerary_id: int, submitted_at: datetime | None, route: str
) -> None:
    stations = route.split("-")
    modes = ["F"] * route.count("-")
    builder.add(
        "itineraries",
        itinerary_id=itinerary_id,
        submitted_at=submitted_at,
        stations=stations,
        modes=modes,
    )


def add_published_flight(
    builder: InputBuilder, published: int, loaded: int, **overrides
) -> None:
    builder.flight(
        "AAA",
        "BBB",
        published=day(published),
        loaded_at=at(24 * loaded + 2),
        **overrides,
    )


@pytest.fixture(scope="module")
def in_load_order(scuffed) -> pa.Table:
    return pq.read_table(f"{scuffed}/flight_schedule.parquet").sort_by("loaded_at")


def test_publication_finalizer_is_independent_of_batching_and_evicts_state(
    world, tmp_path, in_load_order, scuffed_sql
):
    feed = Feed(PublicationClose, world, tmp_path)
    for chunk in split_into_chunks(in_load_order, 7):
        feed.deliver("flight_schedule", chunk)
    stop_after_next_batch(feed.job())
    job = feed.job()
    job.catch_up(files_per_batch=1)
    job.end_load_day()
    assert_tables_equal(job.result(), scuffed_sql.table("stream_publication_close"))

    versions = map(job.working.version, range(1, job.working.current().number + 1))
    latest_version_by_batch = {version.batch_id: version for version in versions}
    assert len(latest_version_by_batch) == 7
    for version in latest_version_by_batch.values():
        assert (
            len(
                set(
                    collect_sorted_column(
                        job.working.read(version=version), "published"
                    )
                )
            )
            <= 4
        )

    valid_rows = scuffed_sql.query(
        "FROM flight_schedule WHERE loaded_at IS NOT NULL AND published IS NOT NULL"
    )
    late_rows = collect_sorted_rows(job.late.read())
    assert late_rows and Counter(late_rows) < Counter(
        collect_sorted_rows(valid_rows.select(job.late.read().columns))
    )
    assert (
        sum(collect_sorted_column(job.result(), "on_time_rows")) + len(late_rows)
        == valid_rows.num_rows
    )
    emitted_keys = collect_sorted_rows(
        job.closed.read().select("published", "op_carrier", "origin", "dest")
    )
    assert len(set(emitted_keys)) == len(emitted_keys)


def test_publication_date_is_finalized_only_after_load_day_ends(
    world, tmp_path, monkeypatch
):
    feed = Feed(PublicationClose, world, tmp_path)
    metric_columns = ["on_time_rows", "flights", "withdrawn_flights"]
    add_published_flight(world, 0, loaded=1, op_flight=1)
    add_published_flight(world, 1, loaded=2)
    add_published_flight(world, 3, loaded=4)
    assert collect_sorted_column(feed.flush().catch_up(), "closed") == [False] * 3

    add_published_flight(world, 0, loaded=4, op_flight=1, publish_code="X")
    add_published_flight(world, 0, loaded=4, dep_minute=None)
    add_published_flight(world, 0, loaded=5, op_flight=99, equipment=" 777")
    add_published_flight(world, 1, loaded=5)
    job = feed.flush()
    original_replace = VersionedTable.replace

    def run_with_failure_before(step: str) -> None:
        def replace_or_fail(table, df, *args):
            if step == ("expiry" if df is None else "state"):
                raise OSError("stopped")
            original_replace(table, df, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(VersionedTable, "replace", replace_or_fail)
            job.catch_up()

    run_with_failure_before("state")
    with pytest.raises(RuntimeError, match="interrupted"):
        job.end_load_day()
    run_with_failure_before("expiry")
    assert collect_sorted_rows(
        job.catch_up().select("published", "on_time_rows", "late_rows", "closed")
    ) == [
        (day(0), 3, 1, True),
        (day(1), 2, 0, False),
        (day(3), 1, 0, False),
    ]
    assert collect_sorted_rows(job.closed.read().select(*metric_columns)) == [(3, 1, 1)]
    assert collect_sorted_rows(job.late.read().select("op_flight", "equipment")) == [
        (99, " 777")
    ]
    assert day(0) not in collect_sorted_column(job.working.read(), "published")


def test_itinerary_finalizer_is_independent_of_batching_and_evicts_state(
    world, tmp_path, scuffed, scuffed_sql
):
    feed = Feed(ItineraryClose, world, tmp_path)
    itineraries = pq.read_table(f"{scuffed}/itineraries.parquet")
    for chunk in split_into_chunks(itineraries, 13):
        feed.deliver("itineraries", chunk)
    stop_after_next_batch(feed.job())
    job = feed.job()
    result = job.catch_up(files_per_batch=3).toArrow()
    assert_tables_equal(result, scuffed_sql.table("stream_itinerary_close"))

    versions = map(job.working.version, range(1, job.working.current().number + 1))
    for version in {version.batch_id: version for version in versions}.values():
        open_days = set(
            collect_sorted_column(job.working.read(version=version), "submitted_on")
        )
        assert len({day for day in open_days if day <= job.config.horizon_end}) <= 3

    late_rows = collect_sorted_rows(job.late.read())
    valid_rows = itineraries.filter(itineraries["submitted_at"].is_valid())
    assert late_rows and Counter(map(repr, late_rows)) < Counter(
        map(repr, collect_sorted_rows(valid_rows))
    )
    assert (
        sum(result["on_time_rows"].to_pylist()) + len(late_rows) == valid_rows.num_rows
    )


def test_itinerary_watermark_advances_per_row_and_ignores_outlier_timestamps(
    world, tmp_path
):
    feed = Feed(ItineraryClose, world, tmp_path)
    outlier = datetime(9999, 1, 1)
    for itinerary_id, submitted_at in [
        (1, at(5)),
        (2, outlier),
        (3, at(72) - TICK),
        (1, at(5)),
        (4, at(72)),
        (5, at(24) - TICK),
    ]:
        submit(world, itinerary_id, submitted_at, " AAA-BBB")
    submit(world, 6, None, "AAA-BBB")
    job = feed.flush()
    job.catch_up()
    assert collect_sorted_rows(job.closed.read()) == [(day(0), "AAA", 2, 1, 0)]

    submit(world, 7, at(24), "AAA-BBB")
    submit(world, 1, at(5), " AAA-BBB")
    submit(world, 8, at(-30), "AAA-BBB")
    assert collect_sorted_rows(
        feed.flush().catch_up().drop("origin", "truck_requests")
    ) == [
        (day(-2), 0, 1, 0, True),
        (day(0), 2, 2, 1, True),
        *(
            (submitted_on, 1, 0, 1, False)
            for submitted_on in (day(1), day(2), day(3), outlier.date())
        ),
    ]
    assert collect_sorted_rows(job.closed.read()) == [(day(0), "AAA", 2, 1, 0)]
    assert sorted(collect_sorted_column(job.late.read(), "itinerary_id")) == [1, 5, 8]


def test_alerts_match_batch_join_after_restart(world, tmp_path, scuffed, scuffed_sql):
    feed = Feed(WithdrawalAlerts, world, tmp_path)
    for source, num_files in [("itineraries", 2), ("flight_schedule", 3)]:
        for chunk in split_into_chunks(
            pq.read_table(f"{scuffed}/{source}.parquet"), num_files
        ):
            feed.deliver(source, chunk)
    stop_after_next_batch(feed.job())
    assert_tables_equal(
        feed.job().catch_up(files_per_batch=1),
        scuffed_sql.table("stream_withdrawal_alerts"),
    )


def test_alert_is_emitted_once_in_either_arrival_order_with_inclusive_bounds(
    world, tmp_path
):
    feed = Feed(WithdrawalAlerts, world, tmp_path)

    def withdraw(
        flight_number: int, loaded_at: datetime, departure_day: int, **overrides
    ) -> None:
        row = {
            "op_flight": flight_number,
            "publish_code": "X",
            "loaded_at": loaded_at,
            "dep_date": day(departure_day),
        }
        world.flight(" AAA", "BBB", **(row | overrides))

    withdraw(1, at(5 - 168), 0)
    withdraw(2, at(5 - 168) - TICK, 0)
    withdraw(3, at(5), -1)
    submit(world, 9, at(9000), "CCC-DDD")
    assert feed.flush().catch_up().count() == 0
    submit(world, 1, at(5), "CCC-AAA-BBB")
    stop_after_next_batch(feed.flush())

    submit(world, 1, at(5), "CCC-AAA-BBB")
    withdraw(1, at(5 - 168), 0, equipment="777")
    withdraw(4, at(5 + 168), 14)
    withdraw(5, at(5 + 168) + TICK, 14)
    withdraw(6, at(5), 15)
    withdraw(7, at(5), 3, mkt_carrier="QQ")
    withdraw(8, at(5), 3)
    alerts_df = feed.flush().catch_up().select("op_flight", "leg_no", "already_known")
    assert collect_sorted_rows(alerts_df) == [(1, 2, True), (4, 2, False), (8, 2, True)]


def test_inactivity_monitor_matches_batch_result_after_restart(
    world, tmp_path, in_load_order, scuffed_sql
):
    feed = Feed(FeedSilence, world, tmp_path)
    for chunk in split_into_chunks(in_load_order, 5):
        feed.deliver("flight_schedule", chunk)
    stop_after_next_batch(feed.job())
    assert_tables_equal(
        feed.job().catch_up(files_per_batch=1), scuffed_sql.table("stream_feed_silence")
    )


def test_inactivity_alarm_fires_once_when_watermark_passes_timeout(world, tmp_path):
    feed = Feed(FeedSilence, world, tmp_path)

    def deliver(loaded_at: datetime | None, *carriers: str | None) -> FeedSilence:
        for carrier in carriers:
            world.flight("AAA", "BBB", op_carrier=carrier, loaded_at=loaded_at)
        return feed.flush()

    deliver(None, "NO")
    deliver(START, "AA", "BB")
    assert deliver(at(36), None).catch_up().count() == 0
    deliver(at(36), "BB")
    job = deliver(at(36) + 1000 * TICK, None)
    assert collect_sorted_rows(job.catch_up()) == [("AA", START, at(36), None, 2160)]
    raised_in = collect_sorted_column(job.alarms.read(), "raised_in")

    stop_after_next_batch(deliver(at(60), "AA"))
    assert collect_sorted_rows(job.catch_up()) == [("AA", START, at(36), at(60), 3600)]
    assert collect_sorted_column(job.alarms.read(), "raised_in") == raised_in


def test_late_request_merges_two_sessions(world, tmp_path):
    feed = Feed(MarketSessions, world, tmp_path)
    submit(world, 1, at(0), "AAA-BBB")
    submit(world, 2, at(6), "AAA-HUB-BBB")
    submit(world, 3, at(18), " AAA-BBB")
    submit(world, 4, at(24) + TICK, "AAA-BBB")
    submit(world, 5, at(9), "BBB-AAA")
    submit(world, 6, None, "AAA-BBB")
    submit(world, 7, at(12), "AAA")
    other_sessions = [
        ("AAA", "BBB", at(24) + TICK, at(24) + TICK, 1, 1),
        ("BBB", "AAA", at(9), at(9), 1, 1),
    ]
    sessions_to_merge = [
        ("AAA", "BBB", at(0), at(6), 2, 2),
        ("AAA", "BBB", at(18), at(18), 1, 1),
    ]
    assert collect_sorted_rows(feed.flush().catch_up()) == [
        *sessions_to_merge,
        *other_sessions,
    ]

    submit(world, 8, at(12), "AAA-HUB-BBB")
    submit(world, 1, at(0), "AAA-BBB")
    assert collect_sorted_rows(feed.flush().catch_up()) == [
        ("AAA", "BBB", at(0), at(18), 4, 3),
        *other_sessions,
    ]


def test_extending_long_session_does_not_rewrite_earlier_weekly_partitions(
    world, tmp_path
):
    feed = Feed(MarketSessions, world, tmp_path)
    for itinerary_id in range(120):
        submit(world, itinerary_id, at(6 * itinerary_id), "AAA-BBB")
    job = feed.flush()
    job.start().awaitTermination()
    initial_partitions = job.tallies.current().folders

    submit(world, 120, at(720), "AAA-BBB")
    submit(world, 121, at(726), "AAA-HUB-BBB")
    assert collect_sorted_rows(feed.flush().catch_up()) == [
        ("AAA", "BBB", at(0), at(726), 122, 2)
    ]
    assert (
        initial_partitions
        and initial_partitions.items() < job.tallies.current().folders.items()
    )


@pytest.mark.parametrize(
    "job_type",
    [PublicationClose, ItineraryClose, WithdrawalAlerts, FeedSilence, MarketSessions],
)
def test_empty_files_produce_empty_result(world, tmp_path, job_type):
    feed = Feed(job_type, world, tmp_path)
    feed.deliver(
        job_type.source, pq.read_table(f"{world.write()}/{job_type.source}.parquet")
    )
    assert feed.job().catch_up().collect() == []
