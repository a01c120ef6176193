"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from freightpaths.models.roles import cluster_station_roles
from freightpaths.queries import models
from tests.support.sql import SqlResults, collect_sorted_rows
from tests.support.world import NARROW, WIDE, frame


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_block_time_model_outperforms_median_baseline(spark, tables):
    services = models.block_time_model(spark, tables).toArrow().to_pandas()
    assert len(services) > 100 and (services.op_flight % 5 == 0).all()
    assert (services.groupby(["origin", "dest"]).predicted_minutes.nunique() == 1).all()
    mae = (services.predicted_minutes - services.actual_minutes).abs().mean()
    assert (
        mae
        <= 0.15
        * (services.actual_minutes - services.actual_minutes.median()).abs().mean()
    )


def test_widebody_imputation_meets_auc_threshold(spark, tables):
    predictions = models.widebody_imputation(spark, tables).toArrow().to_pandas()
    labeled = predictions[predictions.body != "unknown"]
    assert predictions.probability.between(0, 1).all()
    assert len(predictions) > len(labeled) > 200 and (labeled.op_flight % 5 == 0).all()
    assert area_under_curve(labeled.body == "wide", labeled.probability) >= 0.93


def test_withdrawal_risk_meets_auc_threshold_and_is_calibrated(spark, tables):
    flights = models.withdrawal_risk_model(spark, tables).toArrow()
    expected = SqlResults(tables).query(
        "FROM stream_schedule_upsert WHERE op_flight % 5 = 0", "stream_schedule_upsert"
    )
    assert collect_sorted_rows(
        flights.drop_columns("probability")
    ) == collect_sorted_rows(expected.drop_columns(["published", "equipment"]))
    flights = flights.to_pandas()
    assert area_under_curve(flights.withdrawn, flights.probability) >= 0.62
    assert flights.probability.mean() == pytest.approx(
        flights.withdrawn.mean(), abs=0.04
    )


def test_later_publications_do_not_leak_into_withdrawal_risk(spark, world):
    for number in range(1, 41):
        world.flight(
            "AAA", "BBB", op_flight=number, day=number, seats=60 if number % 3 else 200
        )
        if number % 3 and number % 5:
            world.flight(
                "AAA",
                "BBB",
                op_flight=number,
                day=number,
                published=date(2023, 12, 5),
                publish_code="X",
            )
    before = collect_sorted_rows(models.withdrawal_risk_model(spark, world.write()))
    world.flight(
        "AAA",
        "BBB",
        WIDE,
        op_flight=5,
        day=5,
        published=date(2023, 12, 9),
        publish_code="X",
        seats=1,
    )
    after = collect_sorted_rows(models.withdrawal_risk_model(spark, world.write()))
    assert (before[0][-2], after[0][-2]) == (False, True)
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


def test_route_preference_model_meets_pairwise_accuracy_threshold(spark, tables):
    routes = models.route_preference_model(spark, tables).toArrow().to_pandas()
    pairs = routes.merge(routes, on=["origin", "dest"]).query("priority_x < priority_y")
    assert len(pairs) > 1000 and (routes.origin > routes.dest).all()
    assert ((np.sign(pairs.score_x - pairs.score_y) + 1) / 2).mean() >= 0.72


def test_station_clusters_are_compact_and_match_nearest_centroids(spark, tables):
    metrics = SqlResults(tables).query(
        """SELECT code, count(*) FILTER (origin = code), count(*) FILTER (dest = code),
                  sum(freq) FILTER (origin = code), sum(wb) FILTER (origin = code),
                  max(distance) FILTER (origin = code)
           FROM flight_nodes JOIN flight_edges ON code IN (origin, dest) GROUP BY code ORDER BY code""",
        "flight_nodes",
    )
    features = np.log1p(metrics.to_pandas().set_index("code").fillna(0))
    features = (features - features.mean()) / features.std(ddof=0)
    roles = (
        models.station_role_clusters(spark, tables)
        .toArrow()
        .to_pandas()
        .set_index("code")
        .loc[features.index]
    )
    centroids = features.groupby(roles.cluster).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert roles.centre_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(roles)), roles.cluster]
    )
    assert (distances.argmin(axis=1) == roles.cluster).mean() >= 0.95
    assert (roles.centre_distance**2).sum() <= 0.3 * (features.to_numpy() ** 2).sum()


def test_block_time_model_fits_synthetic_data_with_invalid_rows(spark, world):
    longitudes = {f"S{index:02}": index * index for index in range(9)}
    for code, west in (longitudes | {"TWN": 0}).items():
        world.station(code, 0, west)
    for number, (origin, dest) in enumerate(permutations(longitudes, 2)):
        degrees_west = longitudes[dest] - longitudes[origin]
        for day, day_offset in enumerate([0, 0, 1, -1]):
            block_time = timedelta(
                days=day_offset, minutes=30 + 8 * abs(degrees_west) + degrees_west
            )
            world.flight(
                origin,
                dest,
                day=day,
                op_flight=number,
                arr_gmt=datetime(2024, 1, 1 + day, 12) + block_time,
            )
    for origin, dest in [("S00", "TWN"), ("S01", "S01"), ("S01", "???"), (None, "S01")]:
        world.flight(origin, dest, op_flight=500)

    services = models.block_time_model(spark, world.write()).toArrow().to_pandas()
    assert list(services[services.op_flight == 500].dest) == ["TWN"]
    regular = services[services.op_flight != 500]
    assert len(regular) == 15
    assert list(regular.predicted_minutes) == pytest.approx(
        list(regular.actual_minutes), abs=0.1
    )


def test_imputes_body_type_from_seats_even_at_unknown_stations(spark, world):
    for number in range(1, 60):
        world.flight(
            "AAA",
            "BBB",
            WIDE if number > 30 else NARROW,
            op_flight=number,
            seats=60 + 5 * number,
        )
    for equipment, seats in [(None, 340), ("  ", 80), (None, None)]:
        world.flight("AAA ", "???", equipment, op_flight=101, seats=seats)
    imputed_df = models.widebody_imputation(spark, world.write()).where(
        "body = 'unknown'"
    )
    assert collect_sorted_rows(
        imputed_df.selectExpr("origin", "seats", "rint(probability)")
    ) == [("AAA", 80, 0), ("AAA", 340, 1)]


def test_route_preference_model_learns_to_rank_by_stops_then_distance(spark, world):
    ranked_routes = [("", 1100), ("-X", 1000), ("-Y", 1200), ("-X-Y", 1050)]
    for origin, dest in permutations("ABCD", 2):
        for priority, (via, km) in enumerate(ranked_routes, 1):
            route_fields = {
                "origin": origin,
                "dest": dest,
                "route": f"{origin}{via}-{dest} ",
            }
            world.add(
                "current_routes",
                **route_fields,
                priority=str(priority),
                distance_km=str(km),
            )
            world.add("current_routes", **route_fields, priority="9", distance_km="tbd")
    scores = models.route_preference_model(spark, world.write()).toArrow().to_pandas()
    assert (
        list(scores.sort_values(["origin", "dest", "score"]).priority)
        == [4, 3, 2, 1] * 6
    )


def test_hubs_spokes_and_sinks_form_separate_clusters(spark):
    edges = [
        ("HUB", "END", 1, 0, 300),
        ("HUB", "FAR", 1, 0, 5000),
        ("FAR", "HUB", 1, 0, 5000),
    ]
    edges += [
        (*lane, 2, 0, 400)
        for spoke in "ABCDEF"
        for lane in [("HUB", spoke), (spoke, "HUB")]
    ]
    edges_df = frame(
        spark,
        "origin string, dest string, freq double, wb double, distance double",
        *edges,
    )
    members = (
        cluster_station_roles(edges_df)
        .toArrow()
        .to_pandas()
        .groupby("cluster")
        .code.apply(sorted)
    )
    assert sorted(members) == [list("ABCDEF"), ["END"], ["FAR"], ["HUB"]]


def test_models_return_defaults_without_usable_training_data(spark, world):
    world.station("AAA", 0, 0)
    world.station("BBB", 0, 5)
    for day, hours in enumerate([1, 2, 4, 9, -1]):
        arrival_time = datetime(2024, 1, 1 + day, 12) + timedelta(hours=hours)
        world.flight(
            "AAA", "BBB", NARROW, day, op_flight=5, seats=100, arr_gmt=arrival_time
        )
    world.rows["flight_schedule"] += world.rows["flight_schedule"][:1] * 5
    world.add(
        "current_routes",
        origin="BBB",
        dest="AAA",
        route="BBB-AAA",
        priority="1",
        distance_km="0",
    )
    tables = world.write()
    assert [
        row[-2:] for row in collect_sorted_rows(models.block_time_model(spark, tables))
    ] == [(180.0, 1.0)]
    assert [
        row[-2:]
        for row in collect_sorted_rows(models.widebody_imputation(spark, tables))
    ] == [("narrow", 0.0)]
    assert [
        row[-1]
        for row in collect_sorted_rows(models.withdrawal_risk_model(spark, tables))
    ] == [0.0] * 5
    assert [
        row[-1]
        for row in collect_sorted_rows(models.route_preference_model(spark, tables))
    ] == [0.0]
    assert [
        row[-1]
        for row in collect_sorted_rows(models.station_role_clusters(spark, tables))
    ] == [0.0, 0.0]
