"""Tests for the as-of join against a nested-loop reference implementation, using synthetic rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from freightpaths.queries.itineraries import itinerary_publications_as_of
from freightpaths.runtime import as_of
from freightpaths.runtime.as_of import as_of_join
from freightpaths.runtime.stage import materialize
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

ASKED = "id int, lane string, asked timestamp_ntz"
LOADED = "lane string, loaded timestamp_ntz, period int"
# Daylight saving time begins two days after START in the test time zone.
START = datetime(2024, 3, 8)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def nested_loop_as_of_join(
    left_rows: list[tuple], right_rows: list[tuple], direction: str
) -> list[tuple]:
    joined = []
    for row in left_rows:
        _, lane, as_of_ts = row
        candidates = [
            right_row[1:]
            for right_row in right_rows
            if lane and as_of_ts and right_row[0] == lane and right_row[1]
        ]
        if direction == "backward":
            joined.append(
                row
                + max(
                    (candidate for candidate in candidates if candidate[0] <= as_of_ts),
                    default=(None, None),
                )
            )
        else:
            joined.append(
                row
                + min(
                    (candidate for candidate in candidates if candidate[0] >= as_of_ts),
                    default=(None, None),
                )
            )
    return joined


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize(("span", "rows_per_sweep"), [(HOUR, 1000), (24 * HOUR, 3)])
def test_matches_nearest_row_with_same_join_key(
    spark, monkeypatch, direction, span, rows_per_sweep
):
    monkeypatch.setattr(as_of, "ROWS_PER_SWEEP", rows_per_sweep)
    rng = random.Random(4)
    timestamps = [
        START + hours * HOUR + ticks * TICK
        for hours in range(0, 150, 2)
        for ticks in (-1, 0, 1)
    ]
    timestamps += [None, datetime(1700, 1, 1), datetime(9999, 12, 31)] * 4
    left_rows = [
        (i, rng.choice(["A", "A", "B", "C", None]), rng.choice(timestamps))
        for i in range(500)
    ]
    right_keys = dict.fromkeys(
        (rng.choice(["A"] * 9 + ["B", "D", None]), rng.choice(timestamps))
        for _ in range(70)
    )
    right_rows = [(*key, rng.choice([None, i])) for i, key in enumerate(right_keys)]
    right_df = materialize(frame(spark, LOADED, *right_rows))
    joined_df = as_of_join(
        frame(spark, ASKED, *left_rows),
        right_df,
        ["lane"],
        "asked",
        "loaded",
        direction,
        span,
    )
    assert collect_sorted_rows(joined_df) == nested_loop_as_of_join(
        left_rows, right_rows, direction
    )


@pytest.mark.parametrize(
    "seconds", [1000, 1, 0], ids=["over many days", "within one day", "at one instant"]
)
def test_skewed_key_is_spread_across_partitions(
    spark, configure, no_broadcast, monkeypatch, seconds
):
    configure("spark.sql.shuffle.partitions", "6")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(as_of, "ROWS_PER_SWEEP", 100)
    timestamps = [START + timedelta(seconds=seconds * i) for i in range(6000)]
    left_df = frame(spark, ASKED, *((i, "HOT", ts) for i, ts in enumerate(timestamps)))
    right_df = materialize(
        frame(spark, LOADED, *{("HOT", ts - TICK, 7) for ts in timestamps})
    )
    joined_df = as_of_join(left_df, right_df, ["lane"], "asked", "loaded").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = joined_df.collect()
    assert [row.asked - row.loaded for row in rows] == [TICK] * 6000
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_leg_matches_only_own_carrier_listings_loaded_by_submission_time(spark, world):
    world.flight("AAA", "BBB", loaded_at=START - 2000 * HOUR)
    world.flight(
        " AAA", "BBB ", loaded_at=START, published=date(2024, 3, 1), publish_code="X"
    )
    world.flight(
        "AAA",
        "BBB",
        loaded_at=START,
        published=date(2024, 3, 7),
        publish_code=None,
        passenger="N",
    )
    for ignored_overrides in (
        {"mkt_carrier": "QQ"},
        {"mkt_flight": None},
        {"published": None},
        {"op_carrier": "QQ"},
    ):
        world.flight("AAA", "BBB", loaded_at=START + HOUR, **ignored_overrides)
    for itinerary_id, submitted_at in [
        (1, START - TICK),
        (2, START),
        (2, START),
        (3, START + 2 * HOUR - TICK),
        (4, None),
    ]:
        stations = ["CCC", "AAA", "BBB"]
        world.add(
            "itineraries",
            itinerary_id=itinerary_id,
            submitted_at=submitted_at,
            stations=stations,
            modes=["T", "F"],
        )
    result_df = itinerary_publications_as_of(spark, world.inputs())
    assert collect_sorted_rows(
        result_df.select(
            "itinerary_id", "leg_no", "published", "has_withdrawal", "age_minutes"
        )
    ) == [
        (1, 2, date(2023, 12, 1), False, 119_999),
        (2, 2, date(2024, 3, 7), True, 0),
        (3, 2, date(2024, 3, 7), True, 119),
        (4, 2, None, None, None),
    ]
