"""Tests for checkpointing, size estimation, skew handling and the main job's physical plans."""

from __future__ import annotations

import random
import re
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock, call

import pytest

from freightpaths.operators import trucks
from freightpaths.runtime import joins, order_statistics
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.scratch import checkpoint_folder
from freightpaths.runtime.session import setting
from freightpaths.runtime.stage import materialize
from freightpaths.runtime.workspace import workspace
from tests.support.sql import collect_sorted_rows
from tests.support.world import CONFIG, frame


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def mock_cluster_session(
    configured_dir: str | None, active_dir: str | None = None
) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = active_dir
    session.conf.get.return_value = configured_dir
    return session


def test_materialize_collects_metrics_and_writes_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    stage = materialize(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS text"),
        odd="count_if(id % 2 = 1)",
    )
    assert (stage.rows, stage.metrics) == (10, {"odd": 5})
    assert 10_000 < stage.size_bytes < 11_000
    assert set(checkpoint_dir.glob("*/rdd-*")) - before


def test_materialize_collects_metrics_for_empty_dataframe(spark):
    empty_df = (
        spark.range(10)
        .groupBy("id")
        .count()
        .where("count > 1")
        .join(spark.range(5), "id")
    )
    for df in (empty_df, spark.range(10).limit(0)):
        stage = materialize(df, seen="count_if(id > 0)")
        assert (stage.rows, stage.size_bytes, stage.metrics) == (0, 0, {"seen": 0})


@pytest.mark.parametrize(
    ("threshold", "hinted"),
    [("1m", True), ("20KB", True), ("9000b", False), ("-1", False)],
)
def test_broadcast_hint_respects_session_threshold(
    spark, configure, plan_of, threshold, hinted
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    stage = materialize(spark.range(10).selectExpr("id", "repeat('x', 1000) AS text"))
    assert (
        "strategy=broadcast"
        in plan_of(spark.range(5).join(stage.lookup(), "id"), "extended")
    ) == hinted


def test_setting_restores_config_including_unset_keys(spark):
    before = spark.conf.getAll
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "5"), setting(
        spark, "spark.sql.shuffle.partitions", "5"
    ):
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.getAll == before


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(mock_cluster_session(None))


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [(None, 1), ("file:/elsewhere/1f2e", 1), ("file:/shared/1f2e", 0)],
)
def test_checkpoint_dir_follows_session_config(in_use, changes):
    session = mock_cluster_session("/shared/", in_use)
    checkpoint_folder(session)
    assert (
        session.sparkContext.setCheckpointDir.call_args_list
        == [call("/shared/")] * changes
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
def test_fan_out_join_distributes_skewed_key_across_partitions(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure("spark.sql.shuffle.partitions", "8")
    left = materialize(
        spark.range(0, 30_000, 1, 1).selectExpr(
            "IF(id % 3 = 0, 0, id) AS hub", "id AS inbound"
        )
    )
    right = materialize(
        spark.range(0, 300, 1, 1).selectExpr(
            "IF(id % 3 = 0, 0, id) AS hub", "id AS outbound"
        )
    )
    counts_df = (
        joins.fan_out_join(left, right, ["hub"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in collect_sorted_rows(counts_df)]
    assert sum(sizes) == 10_000 * 100 + 200
    assert len(sizes) == 8
    assert max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
def test_single_gateway_truck_extensions_are_distributed_across_partitions(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure("spark.sql.shuffle.partitions", "8")

    def build_hub_edges(num_spokes: int, prefix: str):
        endpoints = f"stack(2, 'HUB', '{prefix}' || id, '{prefix}' || id, 'HUB') AS (origin, dest)"
        attributes = (
            "1D AS distance",
            "1D AS freq",
            "0D AS wb",
            "true AS origin_open",
            "true AS dest_open",
        )
        return materialize(
            spark.range(num_spokes, numPartitions=1).selectExpr(endpoints, *attributes)
        )

    flights = build_hub_edges(600, "F")
    base = flights.select(
        "*",
        "origin || '-' || dest AS route",
        "CAST(array() AS array<string>) AS via",
        "0 AS stops",
    )
    extensions_df = trucks.generate_truck_extensions(
        base, flights, trucks.TruckLegs.of(build_hub_edges(100, "T")), CONFIG
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            extensions_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert sum(sizes) == 2 * 600 * 100
    assert max(sizes) < sum(sizes) / 4


def test_with_positions_numbers_skewed_group_across_range_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "5")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id < 90, 0, id) AS team", "least(id, 30) AS score"
    )
    expected = [(0, min(i, 30), i + 1, 90) for i in range(90)] + [
        (i, 30, 1, 1) for i in range(90, 100)
    ]
    assert (
        collect_sorted_rows(order_statistics.with_positions(df, ["team"], ["score"]))
        == expected
    )


def test_workspace_deletes_intermediate_data_and_keeps_result(spark):
    with workspace(spark) as ws:
        result = ws.keep(ws.step(spark.range(5)).frame.where("id > 2"))
    assert not Path(ws.folder.removeprefix("file:")).exists()
    assert collect_sorted_rows(result.frame) == [(3,), (4,)]


@pytest.mark.parametrize("sorted_values", [100_000, 6], ids=["sorted", "narrowed"])
def test_weighted_order_statistics_are_exact(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(order_statistics, "MAX_SORTED_VALUES", sorted_values)
    rng = random.Random(3)
    groups = {
        "spread": [rng.random() for _ in range(300)],
        "clumped": [1.0] * 90 + [1 + n / 1e4 for n in range(40)] + [3.0],
        "one": [7.0],
    }
    rows = [
        (name, value, rng.randint(1, 3))
        for name, values in groups.items()
        for value in sorted(values)
    ]
    expected = []
    for name in sorted(groups):
        values, weights = zip(*(row[1:] for row in rows if row[0] == name), strict=True)
        expected.append(
            (
                name,
                next(
                    v
                    for v, total in zip(values, accumulate(weights), strict=True)
                    if 10 * total >= 9 * sum(weights)
                ),
            )
        )
    actual_df = order_statistics.value_at_cumulative_weight(
        frame(spark, "g string, v double, w int", *rows),
        "g",
        "v",
        "w",
        "ceil(0.9 * total)",
    )
    assert collect_sorted_rows(actual_df) == expected


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_schedule_scan_uses_predicate_pushdown_and_column_pruning(sample_run, plan_of):
    plan = plan_of(sample_run.counted_flights, "formatted")
    for predicate in (
        "EqualTo(op_carrier,ZZ)",
        "LessThanOrEqual(dep_date,2024-04-30)",
        "Not(EqualTo(publish_code,X))",
    ):
        assert predicate in plan
    assert not re.search(r"ReadSchema: .*(seats|loaded_at|arr_gmt)", plan)


def test_trucks_and_all_rankings_share_one_shuffle(sample_run, plan_of):
    assert (
        len(re.findall(r"- Exchange ", plan_of(sample_run.export_pool.select("*"))))
        == 1
    )


def test_search_plan_avoids_cartesian_joins_and_python_udfs(sample_run, plan_of):
    for df in (sample_run.flight_only_paths, sample_run.guide, sample_run.markets):
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_of(df))
