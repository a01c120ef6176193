"""Tests for readers, writers and the versioned table."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from freightpaths import Inputs
from freightpaths.sources import files, sinks
from freightpaths.sources.filesystem import FileSystem
from freightpaths.sources.journal import Journal
from freightpaths.sources.quoting import UnclosedQuoteError
from freightpaths.sources.versioned import VersionedTable
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

SCHEMA = "code string, size int"


@pytest.fixture
def read(spark, tmp_path):
    """Return a helper that writes a test file and reads it as the input named by its stem."""

    def write_and_read(filename: str, content: str):
        (tmp_path / filename).write_bytes(content.encode())
        return Inputs.delivered(spark, str(tmp_path)).read(Path(filename).stem)

    return write_and_read


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, "coalesce(length(code), 0)"
    )
    versioned_table.upsert(
        frame(spark, SCHEMA, (None, 0), ("a", 1), ("bb", 2)), ["code"], batch_id=0
    )
    return versioned_table


def test_line_numbers_are_consecutive_across_splits_and_files(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "400")
    lines = [f"líne {number}" * (number % 4) for number in range(240)]
    (tmp_path / "b.txt").write_bytes("\r\n".join(lines[100:]).encode())
    (tmp_path / "a.txt").write_bytes("\n".join(lines[:100]).encode())
    assert collect_sorted_rows(files.read_lines(spark, str(tmp_path))) == list(
        enumerate(lines, 1)
    )


def test_selects_columns_by_header_name_and_preserves_values(read):
    content = 'direction,note,code,product_type\nB,"a, ""b""", AAA ,""\nI,x,BBB\n'
    assert collect_sorted_rows(read("station_products.csv", content)) == [
        (" AAA ", "", "B"),
        ("BBB", None, "I"),
    ]


def test_truck_schedule_requires_only_lane_column(read):
    assert collect_sorted_rows(
        read("truck_schedule.csv", "haulier,lane\nx,AAABBB\n").select("lane")
    ) == [("AAABBB",)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_newline_does_not_split_record(read, ending):
    lines = [
        "lane,run_date,remarks",
        'AAABBB,2024-01-01,"replaces',
        'CCCDDD from May"',
        "EEEFFF,,",
    ]
    assert collect_sorted_rows(read("truck_schedule.csv", ending.join(lines))) == [
        ("AAABBB",),
        ("EEEFFF",),
    ]
    routes_df = read(
        "current_routes.csv",
        ending.join(['AAA,BBB,1,"see', 'CCC,DDD",0,9,AAA-BBB', "E,F,1,,0,9,E-F", ""]),
    )
    assert collect_sorted_rows(routes_df.select("origin", "route")) == [
        ("AAA", "AAA-BBB"),
        ("E", "E-F"),
    ]


def test_line_ending_detection_ignores_quoted_carriage_return(read):
    routes_df = read("current_routes.csv", '"AAA\r",BBB\nCCC,"D\r\nD"\n')
    assert collect_sorted_rows(routes_df.select("origin", "dest")) == [
        ("AAA\r", "BBB"),
        ("CCC", "D\r\nD"),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize(
    "via",
    ["X", "X" * 120_000, '"' + "X\n" * 300 + '"'],
    ids=["short", "long", "many lines"],
)
def test_detects_line_ending_regardless_of_first_record(read, ending, via):
    routes_df = read(
        "current_routes.csv",
        ending.join([f"A,B,1,{via},0,9,A-B", 'C,D,1,,0,9,"C-D"', "E,F,1,,0,9,E-F", ""]),
    )
    assert collect_sorted_rows(routes_df.select("route")) == [
        ("A-B",),
        ("C-D",),
        ("E-F",),
    ]


@pytest.mark.parametrize("remark", ['"call first', '"call" first', '"say ""hello""'])
@pytest.mark.parametrize("later", ["", '"fine"', '""'])
def test_unclosed_quote_error_identifies_malformed_record(read, remark, later):
    content = (
        f'lane,remarks\nXXXYYY,"two\nlines"\nAAABBB,{remark}\nCCCDDD,\nEEEFFF,{later}\n'
    )
    with pytest.raises(
        UnclosedQuoteError, match=r"truck_schedule\.csv.*begins 'AAABBB,"
    ):
        read("truck_schedule.csv", content)


@pytest.mark.parametrize("name", ["current_routes", "earlier_guide"])
def test_detects_unclosed_quote_across_files_and_splits(
    spark, configure, tmp_path, name
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    valid_csv = "origin,dest,route,priority,distance_km\n" + 'A,B,"\n",1,"""\n,"\n' * 40
    inputs = Inputs(spark, {name: str(tmp_path)})
    (tmp_path / "sound.csv").write_text(valid_csv)
    assert inputs.read(name).where("origin = 'A'").count() == 40
    (tmp_path / "cut.csv").write_text(valid_csv + 'C,D,"C-')
    with pytest.raises(UnclosedQuoteError, match=r"cut\.csv.*begins 'C,D,"):
        inputs.read(name)


def test_randomly_quoted_csv_is_rejected_or_keeps_all_records(read):
    rng = random.Random(3)
    values = ["", "x", '6"', '"a,b"', '""', '"\n"', '",\n""\n"'] * 4 + [
        '"',
        '"x',
        '"x" y',
    ]
    for _ in range(12):
        content = "".join(
            f"{row},{','.join(rng.choices(values, k=2))}\n" for row in range(5)
        )
        try:
            expected = sorted(
                (record[0],) for record in csv.reader(io.StringIO(content), strict=True)
            )
        except csv.Error:
            with pytest.raises(UnclosedQuoteError):
                read("current_routes.csv", content)
        else:
            assert (
                collect_sorted_rows(
                    read("current_routes.csv", content).select("origin")
                )
                == expected
            )


def test_missing_required_header_column_raises(read):
    with pytest.raises(AnalysisException, match="direction"):
        read("station_products.csv", "code,product_type\nAAA,MAIL\n")


def test_bands_preserve_file_order_and_parse_invalid_numbers_as_null(read):
    bands_df = read("circuity_bands.csv", "500,900,1.5\n\n0, 500,two\n900\n")
    assert collect_sorted_rows(bands_df) == [
        (1, 500, 900, 1.5),
        (3, 0, 500, None),
        (4, 900, None, None),
    ]


def test_current_routes_are_read_by_position(read):
    routes_df = read(
        "current_routes.csv", "AAA,BBB,1,,0,100,AAA-BBB  ,surplus\nCCC,DDD\n"
    )
    assert collect_sorted_rows(routes_df.select("origin", "priority", "route")) == [
        ("AAA", "1", "AAA-BBB  "),
        ("CCC", None, None),
    ]


def test_only_manual_routes_input_is_optional(spark, tmp_path):
    for inputs in (
        Inputs.delivered(spark, str(tmp_path)),
        Inputs.parquet(spark, str(tmp_path)),
        Inputs(spark, {}),
    ):
        lines_df = inputs.read("manual_route_lines")
        assert (lines_df.columns, lines_df.count()) == (["line_no", "line"], 0)
        with pytest.raises((AnalysisException, ValueError), match="station_lines"):
            inputs.read("station_lines")


def test_catalog_table_is_read_with_declared_schema(spark):
    master_df = frame(
        spark,
        "gateway string, code string, opened int, country string",
        ("Y", "AAA", 1950, "US"),
    )
    master_df.createOrReplaceTempView("master")
    assert collect_sorted_rows(
        Inputs(spark, {"station_master": "table:master"}).read("station_master")
    ) == [("AAA", "US", "Y")]
    with pytest.raises(ValueError, match="unknown inputs"):
        Inputs(spark, {"stations": "table:master"})


def test_overwrite_table_replaces_schema(spark, tmp_path):
    sinks.overwrite_table(spark.range(3), str(tmp_path), "orc")
    assert collect_sorted_rows(
        sinks.overwrite_table(frame(spark, SCHEMA, ("a", 1)), str(tmp_path), "orc")
    ) == [("a", 1)]


def test_overwrite_table_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        sinks.overwrite_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "file_system", ["LocalFileSystem", "RawLocalFileSystem"], ids=["copied", "relinked"]
)
def test_csv_write_merges_part_files_into_one_sorted_file(
    spark, configure, tmp_path, file_system
):
    configure("fs.file.impl", f"org.apache.hadoop.fs.{file_system}")
    configure("fs.file.impl.disable.cache", "true")
    configure("spark.sql.shuffle.partitions", "5")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    csv_path = tmp_path / "out" / "numbers.csv"
    sinks.write_csv_file(
        spark.range(0).selectExpr("id AS stale"), str(csv_path), ["stale"]
    )
    assert csv_path.read_text() == "stale\n"
    sinks.write_csv_file(
        spark.range(500).selectExpr("499 - id AS n", "'a,b' AS text"),
        str(csv_path),
        ["n"],
    )
    assert csv_path.read_text().splitlines() == [
        "n,text",
        *(f'{n},"a,b"' for n in range(500)),
    ]
    assert [
        path.name for path in csv_path.parent.iterdir() if not path.name.startswith(".")
    ] == ["numbers.csv"]


def test_csv_write_without_part_files_fails_and_preserves_existing_file(
    spark, monkeypatch, tmp_path
):
    csv_path = tmp_path / "numbers.csv"
    csv_path.write_text("old")
    monkeypatch.setattr(FileSystem, "names_in", lambda *_: [])
    with pytest.raises(RuntimeError, match="no CSV part"):
        sinks.write_csv_file(spark.range(3), str(csv_path), ["id"])
    assert csv_path.read_text() == "old"


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before = table.current()
    snapshot_df = table.read()
    table.upsert(frame(spark, SCHEMA, (None, 7), ("c", 3)), ["code"], batch_id=1)
    assert collect_sorted_rows(table.read()) == [
        (None, 7),
        ("a", 1),
        ("bb", 2),
        ("c", 3),
    ]
    assert table.current().folders["2"] == before.folders["2"]
    assert table.superseded() == [
        f"{table.path}/{before.folders[partition]}" for partition in "01"
    ]
    assert collect_sorted_rows(snapshot_df) == [
        (None, 0),
        ("a", 1),
        ("bb", 2),
    ], "a reader keeps the version it opened"


def test_merge_skips_replayed_batch(spark, table):
    table.merge(
        frame(spark, SCHEMA, ("a", 1)),
        lambda target_df, source_df: target_df.union(source_df),
        batch_id=0,
    )
    assert (table.current().number, table.read().count()) == (1, 3)


def test_conflicting_commit_from_stale_version_fails(spark, table):
    base_version = table.current()
    table.replace(frame(spark, SCHEMA), [2], base_version)
    with pytest.raises(Py4JJavaError, match="already exists"):
        table.replace(frame(spark, SCHEMA, ("z", 9)), [1], base_version)
    assert collect_sorted_rows(table.read()) == [(None, 0), ("a", 1)]


def test_commit_metadata_persists_after_dropping_partitions(table):
    table.replace(None, [], table.current(), marks={"clock": 5})
    table.replace(None, [1, 2], table.current())
    assert (collect_sorted_rows(table.read()), table.current().marks) == (
        [(None, 0)],
        {"clock": 5},
    )


def test_journal_entries_are_atomic_and_immutable(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"), "id bigint")
    with pytest.raises(PySparkException, match="disk full"):
        journal.append(
            0,
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id"),
        )
    assert (journal.has(0), collect_sorted_rows(journal.read())) == (False, [])
    for entry_id, df in [
        (0, spark.range(2)),
        (0, spark.range(5)),
        (1, spark.range(0)),
        (2, spark.range(7, 8)),
    ]:
        journal.append(entry_id, df)
    assert collect_sorted_rows(journal.read()) == [(0,), (1,), (7,)]
