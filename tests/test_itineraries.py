"""Tests for validating and scoring submitted itineraries and other station sequences of any length."""

from __future__ import annotations

import pytest

from freightpaths.audit import current
from freightpaths.operators import itineraries
from freightpaths.operators.ranking import GUIDE_SCHEMA
from tests.support.sql import collect_sorted_rows
from tests.support.world import WIDE, frame


def create_itineraries_df(spark, *routings: tuple):
    rows = [
        (itinerary_id, stations, modes)
        for itinerary_id, (stations, modes) in enumerate(routings)
    ]
    return frame(
        spark,
        "itinerary_id bigint, stations array<string>, modes array<string>",
        *rows,
        *rows,
    )


@pytest.fixture
def run(world):
    for index, code in enumerate(["AAA", "BBB", "CCC"]):
        world.station(code, 0, 5 * index)
    world.station("DEP", 0, 11, direction="N")
    world.flights("AAA-BBB", "BBB-AAA", equipment=WIDE)
    world.flights("BBB-CCC", "CCC-BBB")
    world.trucks("CCC-DEP")
    return world.run()


def test_trucks_are_allowed_only_on_first_and_last_legs(spark):
    patterns = {
        "F": "none",
        "TF": "front",
        "FT": "end",
        "TFFT": "both",
        "T": None,
        "TT": None,
        "TTF": None,
        "FTF": None,
    }
    result_df = itineraries.check_modes(
        create_itineraries_df(
            spark, *((["X"] * (len(modes) + 1), list(modes)) for modes in patterns)
        )
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        ("ok" if truck_position else "bad_pattern", truck_position)
        for truck_position in patterns.values()
    ]


def test_invalid_station_and_mode_arrays_are_flagged_malformed(spark):
    stations = ["A", "B"]
    invalid_routings = [
        (None, ["F"]),
        (stations, None),
        ([], []),
        (["A"], []),
        (["A", None], ["F"]),
        (stations, [None]),
        (stations, ["f"]),
        (stations, ["F", "F"]),
    ]
    result_df = itineraries.check_modes(create_itineraries_df(spark, *invalid_routings))
    assert [row[1] for row in collect_sorted_rows(result_df)] == ["malformed"] * len(
        invalid_routings
    )


def test_verdict_reports_first_failed_rule(spark, run):
    cases = [
        ("AAA BBB CCC", "FF", ("ok", "F", 0)),
        ("AAA BBB CCC DEP", "FFT", ("ok", "T", 1)),
        ("CCC DEP ???", "TF", ("station_rule", None, None)),
        ("AAA CCC AAA", "FF", ("no_band", None, None)),
        ("AAA BBB CCC", "TF", ("missing_leg", None, None)),
        ("AAA BBB CCC BBB", "FFF", ("too_circuitous", None, None)),
    ]
    itineraries_df = create_itineraries_df(
        spark, *((stations.split(), list(modes)) for stations, modes, _ in cases)
    )
    scores_df = itineraries.score_itineraries(
        itineraries_df, run.edges, run.stored_truck_only, run.limits, run.config
    )
    actual = collect_sorted_rows(
        scores_df.select("itinerary_id", "verdict", "mode", "wb_available")
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]


def test_audit_covers_all_legs_of_very_long_route(spark, run):
    route = "AAA-BBB-" * 20_000 + "DEP"
    result = current.audit_routes(
        frame(spark, GUIDE_SCHEMA, ("AAA", "DEP", route, 1, 9)), run.edges, run.limits
    ).first()
    assert (
        result.legs,
        result.unserved_legs,
        result.km_wrong,
        result.within_limit,
    ) == (40_000, 1, True, False)
    assert result.circuity == pytest.approx((39_999 * 5 + 6) / 11)
