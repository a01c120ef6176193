"""Tests for batch job outputs, failure recovery and reruns."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from freightpaths import GuideOutputs, NoPathsError, cli, publish_guide
from freightpaths.operators.ranking import GUIDE_SCHEMA
from freightpaths.plans import backfill, reconcile, stages
from freightpaths.plans.history import GuideHistory
from freightpaths.plans.quarantine import quarantine_schedule
from freightpaths.sources.filesystem import FileSystem
from freightpaths.streaming.schedule import LaneStatisticsRefresh
from tests.support.sql import collect_sorted_rows
from tests.support.world import (
    CONFIG,
    WIDE,
    collect_sorted_column,
    frame,
    format_station_line,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
MONDAYS = [date(2023, 12, 18), date(2023, 12, 25), date(2024, 1, 1)]


@pytest.fixture
def triangle(world):
    for code, lat, lon_west in [("AAA", 0, 0), ("BBB", 1, 5), ("CCC", 0, 10)]:
        world.station(code, lat, lon_west)
    return world


@pytest.fixture
def command(spark, monkeypatch, tmp_path):
    """Provide a function that runs the CLI in the test Spark session and returns its output directory."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args: str) -> Path:
        output_dir = tmp_path / "output"
        run_args = (
            ["--carrier", "ZZ", "--as-of", "2024-01-01"] if "--inputs" in args else []
        )
        cli.main([*args, *run_args, "--output", str(output_dir)])
        return output_dir

    return run_cli


def create_guide_df(spark, **priorities: int):
    return frame(
        spark,
        GUIDE_SCHEMA,
        *(("O", "D", route, priority, 1) for route, priority in priorities.items()),
    )


def read_csv_routes(path: Path) -> list[str]:
    with path.open() as csv_file:
        return [row["route"] for row in csv.DictReader(csv_file)]


def test_publish_from_delivered_files_writes_table_and_sorted_csvs(
    spark, triangle, command, tmp_path
):
    triangle.flights("AAA-BBB", "BBB-CCC", "AAA-CCC")
    input_dir = Path(triangle.write())
    # Synthetic inputs. The station file includes a header and a truncated line, and the manual file is missing.
    station_lines = [
        "STATIONS",
        *(row["line"] for row in triangle.rows["station_lines"]),
        "CCC cut",
        format_station_line("DDD", 0, 11),
    ]
    input_files = {
        "station_lines.txt": "\n".join(station_lines),
        "station_products.csv": "direction,code,product_type\nB,AAA,GENERAL\nB,BBB,GENERAL\nI,CCC,GENERAL",
        "station_facilities.csv": "code,facility_type,customs_port",
        "circuity_bands.csv": "0,9000,1.5",
        "truck_schedule.csv": "haulier,lane\nH1,CCCDDD",
        "current_routes.csv": "BBB,CCC,1,AAA,1,1700,BBB-AAA-CCC",
    }
    for name, content in input_files.items():
        (input_dir / name).write_text(content)

    publish_args = ("publish", "--layout", "delivered", "--inputs", str(input_dir))
    output_dir = command(*publish_args, "--set", "overlay_current_routes=true")
    assert "BBB-AAA-CCC" in read_csv_routes(output_dir / "guide.csv")

    (output_dir / "guide" / "part-left-by-a-stopped-run.parquet").write_text(
        "not a table"
    )
    command(*publish_args, "--history", str(tmp_path / "history"))
    routes_by_priority = [
        "AAA-BBB",
        "AAA-CCC",
        "AAA-BBB-CCC",
        "AAA-CCC-DDD",
        "AAA-BBB-CCC-DDD",
        "BBB-CCC",
        "BBB-CCC-DDD",
    ]
    assert read_csv_routes(output_dir / "guide.csv") == routes_by_priority
    assert read_csv_routes(output_dir / "guide_report.csv") == sorted(
        routes_by_priority, key=lambda route: (route[:3], route[-3:], route)
    )
    assert collect_sorted_column(
        spark.read.parquet(str(output_dir / "guide")), "route"
    ) == sorted(routes_by_priority)
    assert collect_sorted_column(
        GuideHistory(spark, str(tmp_path / "history")).as_of(JANUARY), "route"
    ) == sorted(routes_by_priority)


def test_publish_without_paths_raises_and_writes_nothing(triangle, tmp_path):
    with pytest.raises(NoPathsError, match="carrier ZZ"):
        publish_guide(
            triangle.inputs(), CONFIG, GuideOutputs.in_folder(str(tmp_path / "out"))
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("arguments", "table", "rows"),
    [
        (["query", "lane_statistics"], "lane_statistics", 2),
        (["quarantine"], "clean", 2),
        (["backfill", "--weeks", "2"], "", 4),
        (["paths", "--weeks", "2"], "changes", 3),
    ],
)
def test_commands_write_results(spark, triangle, command, arguments, table, rows):
    triangle.flights("AAA-BBB", "BBB-CCC")
    output_dir = command(*arguments, "--inputs", triangle.write())
    assert spark.read.parquet(str(output_dir / table)).count() == rows


def test_reconcile_command_writes_missing_and_extra_markets(spark, triangle, command):
    triangle.flights("AAA-BBB")
    create_guide_df(spark, gone=1).createOrReplaceTempView("last_export")
    output_dir = command(
        "reconcile", "--earlier-export", "last_export", "--inputs", triangle.write()
    )
    markets_df = spark.read.parquet(str(output_dir / "markets"))
    assert collect_sorted_rows(markets_df) == [
        ("AAA", "BBB", "extra", 1),
        ("O", "D", "missing", 1),
    ]


def test_lookup_command_requires_only_published_guide_and_markets(
    spark, command, tmp_path, capsys
):
    create_guide_df(spark, second=10, first=2).write.parquet(str(tmp_path / "guide"))
    (tmp_path / "guide.csv").write_text(
        "route,origin,dest,priority,distance_km\nsecond,O,D,10,1\nfirst,O ,D,2,1\n"
    )
    (tmp_path / "markets.csv").write_text("dest,origin\nD,O\nO,D\nD, O\n")
    expected = [
        ("D", "O", 0, 0, None, None, None),
        ("O", "D", 1, 2, "first", 2, 1),
        ("O", "D", 2, 2, "second", 10, 1),
    ]
    cases = [
        ("guide", "--markets", "O-D", "D-O"),
        ("guide.csv", "--markets-from", f"{tmp_path}/markets.csv"),
    ]
    for guide_name, *market_args in cases:
        output_dir = command(
            "lookup", "--guide", str(tmp_path / guide_name), *market_args
        )
        assert (
            collect_sorted_rows(spark.read.parquet(str(output_dir / "guide_lookup")))
            == expected
        )
        stdout = capsys.readouterr().out
        assert stdout.index("first") < stdout.index("second")


def test_ledger_and_parity_commands_accept_per_stage_table_names(
    spark, triangle, command, tmp_path, caplog
):
    triangle.flights("AAA-BBB")
    frame(
        spark, "origin string, dest string", ("AAA", "BBB"), ("BBB", "AAA")
    ).createOrReplaceTempView("old_lanes")
    create_guide_df(spark, one=1, two=2).createOrReplaceTempView("old_long_list")
    guide_path = tmp_path / "old.csv"
    guide_path.write_text(
        "origin,dest,route,priority,distance_km\nAAA,BBB,AAA-BBB,1,567\n"
    )
    stage_args = (
        "--stage",
        "lanes=old_lanes",
        "--stage",
        "export=old_long_list",
        "--stage",
        "small=dropped_long_ago",
    )

    output_dir = command("ledger", "--guide", str(guide_path), *stage_args)
    ledger_df = spark.read.parquet(str(output_dir / "earlier_stage_ledger"))
    assert collect_sorted_rows(ledger_df) == [
        ("export", 2, 1, 2),
        ("final", 1, 1, 1),
        ("lanes", 2, 2, None),
    ]

    command(
        "parity",
        "--inputs",
        triangle.write(),
        "--input",
        f"earlier_guide={guide_path}",
        *stage_args,
    )
    report_df = spark.read.parquet(str(output_dir / "stage_parity_report"))
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        spark.table("stage_parity_report")
    )
    assert collect_sorted_rows(report_df) == [
        ("export", 2, 1, 1, 1, 0, 2, 1, 0),
        ("final", 1, 1, 1, 1, 1, 1, 1, 1),
        ("lanes", 2, 1, 2, 1, 1, None, None, None),
    ]
    assert caplog.text.count("Leaving out the earlier stage small") == 2


def test_stream_command_processes_available_data_and_exits(triangle, command):
    triangle.flights("AAA-BBB", "BBB-CCC")
    output_dir = command("stream", "lanes", "--inputs", triangle.write())
    assert (
        LaneStatisticsRefresh(triangle.inputs(), CONFIG, str(output_dir))
        .result()
        .count()
        == 2
    )


def test_cli_lists_queries_and_rejects_unknown_routing_parameters(command, capsys):
    cli.main(["list"])
    assert "guide_publish: " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        command("publish", "--inputs", "anywhere", "--set", "top=3")
    assert "no routing parameter top" in capsys.readouterr().err


def test_all_stages_are_queryable_as_views(spark, sample_run, sample_sql):
    stages_by_name = stages.build_run_stages(sample_run)
    stages.register_views(stages_by_name)
    counts_df = spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS stage, count(*) FROM `{name}`"
            for name in stages_by_name
        )
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        sample_sql.table("run_stage_ledger").select(["stage", "row_count"])
    )


def test_history_merge_versions_only_changed_rows(spark, tmp_path):
    history = GuideHistory(spark, str(tmp_path))
    history.merge(create_guide_df(spark, kept=1, moved=2, gone=3), JANUARY)
    history.merge(create_guide_df(spark, kept=1, mistake=2), FEBRUARY)
    history.merge(create_guide_df(spark, kept=1, new=2, moved=3), FEBRUARY)
    assert collect_sorted_rows(history.read().drop("origin", "dest")) == [
        ("gone", 3, JANUARY, FEBRUARY),
        ("kept", 1, JANUARY, None),
        ("moved", 2, JANUARY, FEBRUARY),
        ("moved", 3, FEBRUARY, None),
        ("new", 2, FEBRUARY, None),
    ]
    assert collect_sorted_column(history.as_of(date(2024, 1, 31)), "route") == [
        "gone",
        "kept",
        "moved",
    ]

    version = history.table.current()
    history.merge(create_guide_df(spark, kept=1, new=2, moved=3), MARCH)
    with pytest.raises(ValueError, match="already has changes"):
        history.merge(create_guide_df(spark, kept=2), date(2024, 1, 15))
    assert history.table.current() == version


def test_failed_merge_leaves_history_unchanged(spark, tmp_path, monkeypatch):
    history = GuideHistory(spark, str(tmp_path))
    history.merge(create_guide_df(spark, old=1), JANUARY)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "rename", Mock(side_effect=OSError("stopped")))
        history.merge(create_guide_df(spark, new=1), FEBRUARY)
    assert collect_sorted_rows(history.read().select("route", "valid_to")) == [
        ("old", None)
    ]
    history.merge(create_guide_df(spark, new=1), FEBRUARY)
    assert collect_sorted_rows(history.read().select("route", "valid_to")) == [
        ("new", None),
        ("old", FEBRUARY),
    ]


def test_backfill_resumes_after_failure_and_reprocesses_individual_dates(
    triangle, tmp_path, monkeypatch
):
    triangle.flight("AAA", "BBB", op_flight=1)
    triangle.flight(
        "AAA",
        "BBB",
        WIDE,
        op_flight=1,
        published=date(2023, 12, 2),
        loaded_at=datetime(2023, 12, 25),
    )
    inputs = triangle.inputs()
    path = str(tmp_path / "lanes")
    mock_lanes_as_of = Mock(
        wraps=backfill.lanes_as_of,
        side_effect=[
            backfill.lanes_as_of(inputs, CONFIG, MONDAYS[:1]),
            OSError("stopped"),
        ],
    )
    monkeypatch.setattr(backfill, "lanes_as_of", mock_lanes_as_of)
    with pytest.raises(OSError, match="stopped"):
        backfill.backfill_lanes(inputs, CONFIG, MONDAYS, path, dates_per_pass=1)

    mock_lanes_as_of.side_effect = None
    lanes_df = backfill.backfill_lanes(inputs, CONFIG, MONDAYS, path)
    mock_lanes_as_of.assert_called_with(inputs, CONFIG, MONDAYS[1:])
    assert collect_sorted_rows(lanes_df.select("as_of", "wb_available")) == list(
        zip(MONDAYS, [0, 0, 1], strict=True)
    )

    triangle.rows["flight_schedule"].clear()
    reprocessed_df = backfill.backfill_lanes(
        triangle.inputs(), CONFIG, MONDAYS[1:2], path, redo=True
    )
    assert collect_sorted_column(reprocessed_df, "as_of") == [MONDAYS[0], MONDAYS[2]]


def test_invalid_schedule_rows_are_quarantined_unchanged_with_first_failed_rule(
    spark, triangle, tmp_path
):
    triangle.flight(" AAA", "BBB", arr_gmt=datetime(2024, 1, 2, 12))
    triangle.flight("   ", "BBB", dep_minute=-1)
    triangle.flight("XXX", "XXX ")
    triangle.flight("aaa", "BBB")
    triangle.flight("BBB", "AAA", arr_gmt=datetime(2024, 1, 2, 12, 1))
    triangle.flight("CCC", "AAA", dep_gmt=None)
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "faulty")
    for _ in range(2):
        quarantine_schedule(triangle.inputs(), clean_path, quarantine_path)
    assert collect_sorted_column(spark.read.parquet(clean_path), "origin") == [" AAA"]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path).select("origin", "verdict")
    ) == [
        ("   ", "missing_field"),
        ("BBB", "bad_time"),
        ("CCC", "bad_time"),
        ("XXX", "same_station"),
        ("aaa", "unknown_station"),
    ]


def test_legacy_ledger_skips_missing_and_corrupt_stages(spark, world, tmp_path, caplog):
    routes_df = frame(
        spark,
        "origin string, dest string, route string",
        ("A", "B", "A-B"),
        ("A", "B", None),
        (None, "B", None),
    )
    for name in ("sound_export", "damaged_lanes"):
        routes_df.write.saveAsTable(name, path=str(tmp_path / name))
    # A deliberately corrupted file.
    (tmp_path / "damaged_lanes" / "part-9.parquet").write_text("not a table")
    stage_tables = {
        "export": "sound_export",
        "lanes": "damaged_lanes",
        "small": "no_such_table",
        "large": "sound_export",
    }
    ledger_df = reconcile.build_legacy_ledger(world.inputs(), stage_tables)
    assert (
        collect_sorted_rows(ledger_df)
        == collect_sorted_rows(spark.table("earlier_stage_ledger"))
        == [("export", 3, 2, 2), ("final", 0, 0, 0)]
    )
    assert spark.table("earlier_export").count() == 3
    for stage in ("lanes", "small", "large"):
        assert f"Leaving out the earlier stage {stage}" in caplog.text


def test_legacy_ledger_propagates_non_read_errors(spark, world):
    failing_df = spark.range(3).selectExpr(
        "string(id) AS origin", "IF(id = 2, raise_error('executor lost'), 'B') AS dest"
    )
    failing_df.createOrReplaceTempView("failing_lanes")
    with pytest.raises(PySparkException, match="executor lost"):
        reconcile.build_legacy_ledger(world.inputs(), {"lanes": "failing_lanes"})


def test_reconcile_counts_and_lists_unmatched_markets(spark, tmp_path):
    old_rows = [
        (" A", "B", "A-B"),
        ("C", "D", "C-D"),
        ("C", "D", "C-D "),
        ("C", "D", None),
        (None, "B", "X"),
        ("E", "F", "E-F"),
    ]
    frame(
        spark, "origin string, dest string, route string", *old_rows
    ).createOrReplaceTempView("old_export")
    new_df = frame(
        spark, GUIDE_SCHEMA, ("A", "B", "A-X-B", 1, 1), ("B", "A", "B-A", 1, 1)
    )
    result = reconcile.reconcile(new_df, "old_export", str(tmp_path))
    assert result.counts == {"missing": 3, "extra": 1}
    assert collect_sorted_rows(result.first_markets("missing", 2)) == [
        (None, "B", "missing", 1),
        ("C", "D", "missing", 2),
    ]
    assert spark.read.parquet(str(tmp_path / "old_export")).count() == 5
