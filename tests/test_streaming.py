"""Tests for streaming jobs across multiple micro-batches, including recovery from a mid-batch interruption."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from freightpaths import Inputs, Run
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
from tests.support.sql import assert_tables_equal, collect_sorted_rows
from tests.support.streams import stop_after_next_batch
from tests.support.world import CONFIG, NARROW, WIDE, collect_sorted_column


def run_three_batches_with_restart(
    job_type: type[StreamJob], spark, input_dir: str, work_dir: Path
) -> StreamJob:
    """Process the input as three files, using a new job instance for each and interrupting the second batch."""
    source_table = pq.read_table(f"{input_dir}/{job_type.source}.parquet")
    landing_dir = work_dir / "arrivals"
    inputs = Inputs.parquet(spark, input_dir).with_locations(
        **{job_type.source: str(landing_dir)}
    )
    landing_dir.mkdir()
    batch_size = source_table.num_rows // 3 + 1
    for batch_index, run_batch in enumerate(
        [StreamJob.catch_up, stop_after_next_batch, StreamJob.catch_up]
    ):
        pq.write_table(
            source_table.slice(batch_index * batch_size, batch_size),
            landing_dir / f"{batch_index}.parquet",
        )
        job = job_type(inputs, CONFIG, str(work_dir / "job"))
        run_batch(job)
    return job


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (ScheduleUpsert, "stream_schedule_upsert"),
        (LaneStatisticsRefresh, "stream_lane_statistics"),
        (PublicationMonitor, "stream_publication_monitor"),
        (OriginDemand, "stream_origin_demand"),
        (MarketSessions, "stream_market_sessions"),
    ],
)
def test_result_is_independent_of_batching_restarts_and_arrival_order(
    spark, scuffed, scuffed_sql, tmp_path, job_type, statement
):
    assert_tables_equal(
        run_three_batches_with_restart(job_type, spark, scuffed, tmp_path).result(),
        scuffed_sql.table(statement),
    )


def test_each_itinerary_is_accepted_or_quarantined_exactly_once(
    spark, scuffed, scuffed_sql, tmp_path
):
    job = run_three_batches_with_restart(ItineraryScoring, spark, scuffed, tmp_path)
    assert_tables_equal(job.result(), scuffed_sql.table("stream_itinerary_scores"))
    expected_quarantined = scuffed_sql.query(
        "SELECT itinerary_id, verdict FROM itinerary_scores WHERE verdict <> 'ok'",
        "itinerary_scores",
    )
    assert_tables_equal(
        job.quarantined().select("itinerary_id", "verdict"), expected_quarantined
    )


def test_resuming_with_different_config_raises(world, tmp_path):
    inputs = world.inputs()
    job_dir = str(tmp_path / "job")
    assert ScheduleUpsert(inputs, CONFIG, job_dir).catch_up().count() == 0
    with pytest.raises(ValueError, match="another configuration"):
        ScheduleUpsert(
            inputs, replace(CONFIG, as_of=date(2024, 2, 1)), job_dir
        ).catch_up()


def test_guide_refreshes_incrementally_after_each_batch(world, tmp_path):
    for code, lat, lon_west in [
        ("AAA", 0, 0),
        ("FAR", 6, 5),
        ("CCC", 0, 10),
        ("XXX", 40, 0),
        ("YYY", 40, 9),
    ]:
        world.station(code, lat, lon_west)
    world.band(0, 9000, 1.05)
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    inputs = world.inputs().with_locations(flight_schedule=str(landing_dir))

    def prepare_refresh(offset: int) -> GuideRefresh:
        batch = pq.read_table(f"{world.write()}/flight_schedule.parquet").slice(offset)
        pq.write_table(batch, landing_dir / f"{offset}.parquet")
        return GuideRefresh(inputs, CONFIG, str(tmp_path / "job"))

    world.flight("AAA", "???")
    assert prepare_refresh(0).catch_up().count() == 0

    world.flight("AAA", "FAR", WIDE, op_flight=50)
    world.flights("FAR-CCC", "XXX-YYY", equipment=WIDE)
    job = prepare_refresh(1)
    assert collect_sorted_column(job.catch_up(), "route") == [
        "AAA-FAR",
        "AAA-FAR-CCC",
        "FAR-CCC",
        "XXX-YYY",
    ]
    before = job.guide.current()

    world.flight("AAA", "FAR", NARROW, op_flight=50, published=date(2023, 12, 9))
    stop_after_next_batch(prepare_refresh(4))
    assert collect_sorted_rows(job.catch_up()) == collect_sorted_rows(world.run().guide)
    assert "AAA-FAR-CCC" not in collect_sorted_column(job.result(), "route")
    after = job.guide.current()
    assert after.number == before.number + 1
    assert (
        len(after.folders.items() - before.folders.items()) == 1
    ), "other parts are not rewritten"


@pytest.fixture
def deliver(world, tmp_path):
    """Return a helper that runs a job on newly added schedule rows. The first batch has 12 lanes from one hub."""
    world.on_equator(HUB=0, **{f"S{spoke:02}": spoke for spoke in range(1, 13)})
    world.flights(*(f"HUB-S{spoke:02}" for spoke in range(1, 13)))
    landing_dir, offsets = tmp_path / "arrivals", [0]
    landing_dir.mkdir()

    def run_next_batch(job_type: type[StreamJob]) -> StreamJob:
        source_table = pq.read_table(f"{world.write()}/flight_schedule.parquet")
        pq.write_table(
            source_table.slice(offsets[-1]),
            landing_dir / f"{len(source_table)}.parquet",
        )
        offsets.append(len(source_table))
        job = job_type(
            world.inputs().with_locations(flight_schedule=str(landing_dir)),
            CONFIG,
            str(tmp_path / "job"),
        )
        job.catch_up()
        return job

    return run_next_batch


@pytest.mark.parametrize(
    ("job_type", "tables"),
    [(ScheduleUpsert, "flights"), (LaneStatisticsRefresh, "flights lanes")],
)
def test_single_lane_batch_rewrites_one_partition(world, deliver, job_type, tables):
    deliver(job_type)
    for day in (1, 40, 80, 119):
        world.flight("HUB", "S01", day=day)
    job = deliver(job_type)
    for table in (getattr(job, name) for name in tables.split()):
        assert len(table.current().folders) > 3
        assert len(table.current().parts_changed_since(table.version(1))) == 1


def test_batch_without_lane_changes_skips_search(world, deliver, monkeypatch):
    before = collect_sorted_rows(deliver(GuideRefresh).result())
    monkeypatch.delattr(Run, "search")
    world.flight("HUB", "S01", op_flight=1, published=date(2023, 12, 9))
    world.flight("HUB", "S02", day=5)
    assert collect_sorted_rows(deliver(GuideRefresh).result()) == before
    assert len(before) == 12
