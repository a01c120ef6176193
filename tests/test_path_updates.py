"""Tests comparing incremental path updates (delta joins) with the diff of two full recomputations."""

from __future__ import annotations

import random
from datetime import date, datetime

import pyarrow as pa
import pytest

from freightpaths import Inputs, Run
from freightpaths.operators import path_deltas
from freightpaths.plans.backfill import weekly_run_dates
from freightpaths.plans.path_updates import PathStore
from freightpaths.queries.paths import strict_path_updates
from freightpaths.sources.versioned import VersionedTable
from tests.support.sql import SqlResults, collect_sorted_rows
from tests.support.world import CONFIG, NARROW, WIDE, collect_sorted_column

MONDAYS = weekly_run_dates(CONFIG.as_of)


def recompute_all_paths(input_dir: str, lanes: pa.Table) -> dict[tuple, tuple]:
    columns = "origin, dest, route, stops, round(distance, 6), wb_available"
    sql_results = SqlResults(input_dir).assume("lane_statistics", lanes)
    paths = sql_results.query(
        f"SELECT {columns} FROM strict_flight_paths", "strict_flight_paths"
    )
    return {row[:3]: row[3:] for row in collect_sorted_rows(paths)}


def diff_paths(
    as_of: date, old: dict[tuple, tuple], new: dict[tuple, tuple]
) -> list[tuple]:
    changed = [key for key in old.keys() & new.keys() if old[key] != new[key]]
    return [
        *((as_of, *key, "gained", *new[key]) for key in new.keys() - old.keys()),
        *((as_of, *key, "lost", *old[key]) for key in old.keys() - new.keys()),
        *(
            (
                as_of,
                *key,
                "widebody_gained" if new[key][2] else "widebody_lost",
                *new[key],
            )
            for key in changed
        ),
    ]


def collect_rounded_rows(df) -> list[tuple]:
    return collect_sorted_rows(
        df.selectExpr(
            *(
                "round(distance, 6)" if name == "distance" else name
                for name in df.columns
            )
        )
    )


def test_incremental_updates_match_full_recompute_diff(
    spark, scuffed, scuffed_sql, tmp_path, configure
):
    inputs = Inputs.parquet(spark, scuffed)
    rng = random.Random(3)
    lane_stats = scuffed_sql.table("lane_statistics")
    path_store, previous, expected = PathStore(inputs, CONFIG, str(tmp_path)), {}, []
    for as_of, threshold in zip(MONDAYS, ["10m", "10m", "-1"]):
        rows = [
            lane | {"wb_available": int(rng.random() < 0.7)}
            for lane in lane_stats.to_pylist()
        ]
        lanes = pa.Table.from_pylist(
            rng.sample(rows, len(rows) * 4 // 5), lane_stats.schema
        )
        edges = Run(
            inputs, CONFIG, lanes=spark.createDataFrame(lanes)
        ).flight_edges.frame
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        path_store.apply(as_of, edges)
        current = recompute_all_paths(scuffed, lanes)
        expected, previous = expected + diff_paths(as_of, previous, current), current
    assert len({row[4:6] for row in expected}) == 4 * 3
    assert collect_rounded_rows(path_store.changes()) == sorted(expected)
    assert collect_rounded_rows(path_store.paths()) == sorted(
        key + values for key, values in previous.items()
    )


def test_weekly_runs_use_point_in_time_data(spark, world):
    world.on_equator(AAA=0, BBB=10, CCC=20)
    world.flight("AAA", "BBB", WIDE, day=-10, loaded_at=datetime(2023, 12, 3, 23))
    world.flight("BBB", "CCC", NARROW, op_flight=7, loaded_at=datetime(2023, 12, 2))
    world.flight(
        "BBB",
        "CCC",
        WIDE,
        op_flight=7,
        published=date(2023, 12, 3),
        loaded_at=datetime(2023, 12, 4),
    )
    changes = strict_path_updates(spark, world.inputs()).select(
        "as_of", "route", "change", "wb_available"
    )
    assert [(as_of.day, *rest) for as_of, *rest in collect_sorted_rows(changes)] == [
        (4, "AAA-BBB", "gained", 1),
        (4, "AAA-BBB-CCC", "gained", 0),
        (4, "BBB-CCC", "gained", 0),
        (11, "AAA-BBB-CCC", "widebody_gained", 1),
        (11, "BBB-CCC", "widebody_gained", 1),
        (25, "AAA-BBB", "lost", 1),
        (25, "AAA-BBB-CCC", "lost", 1),
    ]


def test_catch_up_builds_only_paths_using_new_lane_and_is_idempotent(
    world, tmp_path, monkeypatch
):
    # AAA and TWN are co-located, so the subpath between them has no direct distance and is not a valid path itself.
    world.on_equator(AAA=0, BBB=1, TWN=0, CCC=20, DDD=30)
    world.flights("AAA-BBB", "BBB-TWN", "BBB-CCC", "CCC-DDD")
    store_dir = str(tmp_path / "paths")
    original_overlaps = path_deltas._overlaps
    built_routes = []
    PathStore(world.inputs(), CONFIG, store_dir).catch_up(MONDAYS[-2:-1])

    def overlaps_spy(*args):
        built_routes.extend(collect_sorted_column(original_overlaps(*args), "route"))
        return original_overlaps(*args)

    world.flight("TWN", "CCC", loaded_at=datetime(2023, 12, 30))
    path_store = PathStore(world.inputs(), CONFIG, store_dir)
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="replace"):
        patch.setattr(path_deltas, "_overlaps", overlaps_spy)
        patch.delattr(VersionedTable, "replace")
        path_store.catch_up(MONDAYS[-2:])
    assert sorted(built_routes) == [
        "AAA-BBB-TWN-CCC",
        "BBB-TWN-CCC",
        "BBB-TWN-CCC-DDD",
        "TWN-CCC-DDD",
    ]

    path_store.catch_up(MONDAYS[-2:])
    committed_version = path_store.chains.current()
    path_store.catch_up(MONDAYS)
    assert path_store.chains.current() == committed_version
    assert collect_sorted_column(
        path_store.changes().where("as_of = '2024-01-01'"), "route"
    ) == sorted([*built_routes, "TWN-CCC"])
    assert collect_sorted_column(path_store.paths(), "route") == collect_sorted_column(
        world.run().flight_only_paths, "route"
    )

    world.band(0, 100, 1.1)
    with pytest.raises(ValueError, match="use a new folder"):
        PathStore(world.inputs(), CONFIG, store_dir).catch_up([date(2024, 1, 8)])
