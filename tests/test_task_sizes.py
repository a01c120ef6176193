"""Tests that adaptive query execution does not coalesce partitions in stages with high memory use per input byte."""

from __future__ import annotations

from datetime import date

import pytest

from freightpaths import Inputs, Run
from freightpaths.operators import schedule, trucks
from freightpaths.planning import outages
from freightpaths.plans import stages
from freightpaths.runtime import joins
from tests.support.sql import collect_sorted_rows
from tests.support.world import CONFIG, WIDE, InputBuilder

NUM_TASKS = 6


@pytest.fixture
def run(spark, sample, configure, monkeypatch) -> Run:
    configure("spark.sql.shuffle.partitions", str(NUM_TASKS))
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    return Run(Inputs.parquet(spark, sample), CONFIG)


def test_stored_paths_partition_count_follows_row_count(run):
    assert run.stored_paths.frame.rdd.getNumPartitions() == NUM_TASKS


def test_ledger_ranking_and_counting_use_all_partitions(run, monkeypatch):
    monkeypatch.setattr(stages, "subset_ledger", list)
    assert [
        df.rdd.getNumPartitions() for df, _ in stages.build_run_ledger(run)[2:]
    ] == [NUM_TASKS, NUM_TASKS]


def test_flight_version_merge_uses_all_partitions(run):
    versions_df = schedule.version_counts(run.operated_flights)
    assert (
        schedule.add_versions(
            schedule.latest_version_counts(versions_df), versions_df
        ).rdd.getNumPartitions()
        == NUM_TASKS
    )


def test_comparison_export_ranking_uses_all_partitions(run):
    assert stages.build_run_stages(run)["export"].rdd.getNumPartitions() == NUM_TASKS


def test_guide_ranking_for_outage_analysis_uses_all_partitions(run):
    assert run.guide.rdd.getNumPartitions() == NUM_TASKS


def build_network_with_depots(builder: InputBuilder, airports: int, depots: int) -> Run:
    """Build a run with flights from every eastern to every western airport and `depots` truck depots per airport."""
    for n in range(airports):
        builder.station(f"A{n:02}", n / 10, 10)
        builder.station(f"B{n:02}", n / 10, 50)
        builder.flights(
            *(f"A{n:02}-B{dest_index:02}" for dest_index in range(airports))
        )
        for pickup, delivery in ("PD", "QE", "RF")[:depots]:
            builder.station(f"{pickup}{n:02}", n / 10, 9)
            builder.station(f"{delivery}{n:02}", n / 10, 51)
            builder.trucks(f"{pickup}{n:02}-A{n:02}", f"B{n:02}-{delivery}{n:02}")
    return builder.run()


def count_rows_per_partition(df) -> list[int]:
    return [
        size
        for _, size in collect_sorted_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]


@pytest.mark.parametrize("airports", [10, 20])
def test_partition_size_stays_bounded_as_network_grows(
    world, configure, monkeypatch, airports
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(joins, "_MOST_ROWS_HELD", 100)
    run = build_network_with_depots(world, airports, depots=1)
    for df in (run.guide, run.truck_candidates, stages.build_run_stages(run)["export"]):
        assert max(count_rows_per_partition(df)) < 150
    expected = [
        (f"{side}{n:02}", *[2 * airports] * 4) for side in "AB" for n in range(airports)
    ]
    assert collect_sorted_rows(outages.station_outage_impact(run.guide)) == expected


@pytest.mark.parametrize(
    ("threshold", "depots", "extensions"),
    [("10m", 0, 0), ("10m", 3, 60), ("-1", 3, 60)],
)
def test_precomputed_truck_extension_count_matches_generated_rows(
    world, configure, threshold, depots, extensions
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    run = build_network_with_depots(world, 2, depots)
    extensions_df = trucks.generate_truck_extensions(
        run.truck_base, run.flight_edges, run.truck_legs, CONFIG
    )
    assert run.truck_extensions == extensions_df.count() == extensions


def test_count_flights_uses_at_most_one_hash_aggregate_per_stage(world, capsys):
    world.flight("AAA", "BBB", op_flight=1)
    for _ in range(2):
        world.flight("AAA", "BBB", WIDE, op_flight=1, published=date(2023, 12, 8))
    counts_df = schedule.count_flights(world.run().operated_flights)
    counts_df.explain()
    assert all(
        stage.count("HashAggregate") <= 1
        for stage in capsys.readouterr().out.split("- Exchange ")
    )
    assert [
        tuple(row)
        for row in counts_df.select("published", "flights", "widebodies").collect()
    ] == [(date(2023, 12, 8), 2, 2)]
