"""Data quality checks for the completeness and validity of a run's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.operators.geography import Geography
from freightpaths.operators.network import distinct_endpoints, trim_lane_endpoints
from freightpaths.operators.schedule import VERSION_KEY
from freightpaths.operators.stations import FLAGS
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import Stage

_REQUIRED_FIELDS = [
    *VERSION_KEY,
    "mkt_carrier",
    "mkt_flight",
    "publish_code",
    "passenger",
]


def summarize_network(
    geography: Geography, truck_only: DataFrame, lanes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return a single row of station, lane and edge counts."""
    count_specs = [
        (
            geography.stations.frame,
            {
                "located_stations": "lat IS NOT NULL",
                "inbound_stations": "inbound",
                "outbound_stations": "outbound",
                "freight_stations": "inbound OR outbound",
                "customs_stations": "customs",
            },
        ),
        (truck_only, {"truck_only_stations": "true"}),
        (
            geography.with_distance(lanes),
            {"lanes": "true", "lanes_without_distance": "gcd IS NULL"},
        ),
        (distinct_endpoints(edges.where("mode = 'F'")), {"flight_nodes": "true"}),
        (edges, {"flight_edges": "mode = 'F'", "truck_edges": "mode = 'T'"}),
    ]
    flags = union_by_name(
        df.selectExpr(
            *(f"{condition} AS {name}" for name, condition in conditions.items())
        )
        for df, conditions in count_specs
    )
    return flags.selectExpr(*(f"count_if({name}) AS {name}" for name in flags.columns))


def find_station_data_gaps(
    operated_flights: DataFrame, truck_lanes: DataFrame, geography: Geography
) -> DataFrame:
    """Return the station codes used by flights or trucks that have incomplete reference data, with usage counts."""
    endpoints_expr = "explode(array_distinct(array(origin, dest))) AS code"
    endpoints = union_by_name(
        [
            operated_flights.selectExpr(endpoints_expr, "true AS flown"),
            trim_lane_endpoints(truck_lanes).selectExpr(
                endpoints_expr, "false AS flown"
            ),
        ]
    )
    usage_counts = (
        endpoints.where("code <> ''")
        .groupBy("code")
        .agg(
            *exprs(
                "count_if(flown) AS flight_rows", "count_if(NOT flown) AS truck_lanes"
            )
        )
    )
    gap_checks = {
        "no_coordinates": "code_lat IS NULL",
        "no_country": "code_country = ''",
        "no_freight": "NOT (code_inbound OR code_outbound)",
        "gateway_without_customs": "code_gateway AND NOT code_customs",
    }
    return (
        geography.locate(usage_counts, ["code"], ["lat", "country", *FLAGS])
        .selectExpr(
            "code",
            *(f"{condition} AS {name}" for name, condition in gap_checks.items()),
            "flight_rows",
            "truck_lanes",
        )
        .where(" OR ".join(gap_checks))
    )


def with_schedule_verdict(schedule: DataFrame, located_stations: Stage) -> DataFrame:
    """Add a ``verdict`` column with each schedule row's first failed check, or ``ok``. Other columns are unchanged."""
    df = schedule.selectExpr(
        "*", "trim(origin) AS origin_code", "trim(dest) AS dest_code"
    )
    for endpoint in ("origin", "dest"):
        df = df.join(
            located_stations.lookup(
                f"code AS {endpoint}_code", f"true AS {endpoint}_known"
            ),
            f"{endpoint}_code",
            "left",
        )
    has_missing_field = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS)
    return df.selectExpr(
        *schedule.columns,
        f"""CASE WHEN {has_missing_field} OR origin_code = '' OR dest_code = '' THEN 'missing_field'
                 WHEN origin_code = dest_code THEN 'same_station'
                 WHEN origin_known IS NULL OR dest_known IS NULL THEN 'unknown_station'
                 WHEN dep_minute BETWEEN 0 AND 1439
                      AND arr_gmt > dep_gmt AND arr_gmt - dep_gmt <= INTERVAL 24 HOURS THEN 'ok'
                 ELSE 'bad_time' END AS verdict""",
    )


def count_verdicts(validated_schedule: DataFrame) -> DataFrame:
    """Count total and distinct rows by carrier and verdict in the output of :func:`with_schedule_verdict`."""
    return (
        validated_schedule.groupBy(*exprs(*validated_schedule.columns))
        .agg(*exprs("count(*) AS copies"))
        .groupBy("op_carrier", "verdict")
        .agg(*exprs("sum(copies) AS row_count", "count(*) AS distinct_rows"))
    )
