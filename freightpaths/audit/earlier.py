"""Reports on the legacy routing system's stage tables, which flatten paths into columns ``cp_1`` to ``cp_4``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs, literal, is_in
from freightpaths.functions.routes import (
    MARKET_KEY,
    ROUTE_KEY,
    build_route,
    miles_to_rounded_km,
    round_miles,
)
from freightpaths.functions.text import strip
from freightpaths.operators import ranking
from freightpaths.operators.paths import MAX_CONNECTIONS

_CONNECTION_COLUMNS = [f"cp_{number}" for number in range(1, MAX_CONNECTIONS + 1)]
_CONNECTIONS_EXPR = ", ".join(
    f"nullif({strip(column)}, '')" for column in _CONNECTION_COLUMNS
)
_PATH_EXPR = f"array_compact(array(origin, {_CONNECTIONS_EXPR}, dest)) AS path"

_MAX_MILES = 999_999


def extract_legacy_routes(stage: str, table: DataFrame) -> DataFrame:
    """Extract a stage table's markets and, except for ``lanes``, its routes, preserving legacy semantics.

    A flattened path uses its first ``stops`` connections. The route is null if any of them is null.
    """
    if stage == "lanes":
        return table.selectExpr(*MARKET_KEY)
    if stage == "export":
        return table.selectExpr(*ROUTE_KEY)
    stop_count = f"IF(stops BETWEEN 0 AND {MAX_CONNECTIONS}, stops, {MAX_CONNECTIONS})"
    connections = (
        f"IF({stop_count} >= {number}, '-' || {column}, '')"
        for number, column in enumerate(_CONNECTION_COLUMNS, 1)
    )
    return table.selectExpr(
        *MARKET_KEY, f"concat(origin, {', '.join(connections)}, '-', dest) AS route"
    )


def build_path_labels(legacy_paths: DataFrame) -> DataFrame:
    """Convert each flattened path to a station array, skipping blank connections, and add the labels other systems use."""
    return (
        legacy_paths.where(
            "stage NOT IN ('lanes', 'export') AND origin IS NOT NULL AND dest IS NOT NULL"
        )
        .selectExpr("stage", *MARKET_KEY, _PATH_EXPR)
        .selectExpr(
            "stage",
            "path",
            "size(path) - 2 AS stops",
            f"{build_route('path')} AS route",
            """concat('"', array_join(path, ','), '"') AS list_label""",
            "array_join(transform(path, station -> trim(station)), '') AS compact_label",
            "concat(origin, dest) AS market_key",
        )
    )


def summarize_legacy_paths(
    legacy_paths: DataFrame,
    stages: Sequence[str] = ("truck_new", "truck_served", "all", "small"),
) -> DataFrame:
    """Count rows and markets in the given stages by their raw mode, source priority and stops values."""
    return (
        legacy_paths.where(is_in("stage", stages))
        .groupBy("stage", "mode", "source_priority", "stops")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT concat(origin, '-', dest)) AS markets",
            )
        )
    )


def diff_consecutive_stages(
    legacy_paths: DataFrame,
    stages: Sequence[str] = ("flight", "all", "combined", "export"),
) -> DataFrame:
    """Return the routes added and removed between consecutive stages.

    A single aggregation flags the stages that contain each route, avoiding two anti-joins per stage pair.
    """
    route_expr = build_route(
        "trim(origin)",
        *(f"nullif(trim({column}), '')" for column in _CONNECTION_COLUMNS),
        "trim(dest)",
    )
    stage_flags = {stage: f"in_stage_{index}" for index, stage in enumerate(stages)}
    transitions = ", ".join(
        f"struct({literal(a)}, {literal(b)}, {stage_flags[a]} AS was, {stage_flags[b]} AS is)"
        for a, b in pairwise(stages)
    )
    return (
        legacy_paths.where(is_in("stage", stages))
        .selectExpr(
            "stage",
            "trim(origin) AS origin",
            "trim(dest) AS dest",
            f"IF(stage = 'export', trim(route), {route_expr}) AS route",
        )
        .dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            *exprs(
                *(
                    f"bool_or(stage = {literal(stage)}) AS {flag}"
                    for stage, flag in stage_flags.items()
                )
            )
        )
        .selectExpr(
            *ROUTE_KEY,
            f"inline(array({transitions})) AS (from_stage, to_stage, before, after)",
        )
        .where("before <> after")
        .selectExpr(
            "from_stage",
            "to_stage",
            *ROUTE_KEY,
            "IF(after, 'added', 'removed') AS change",
        )
    )


def rerank_legacy_paths(legacy_paths: DataFrame, config: RoutingConfig) -> DataFrame:
    """Build a guide by applying the current ranking to the legacy system's full path table."""
    return ranking.rank_guide(
        ranking.select_slot_candidates(_get_rankable_paths(legacy_paths), config),
        config,
    )


def _get_rankable_paths(legacy_paths: DataFrame) -> DataFrame:
    """Return the routes in stage ``all`` that have valid measures, excluding routes with conflicting rows."""
    all_finite = " AND ".join(
        f"abs({name}) < double('inf')" for name in ("tot_freq", "tot_wb", "circuity")
    )
    measures = [
        "stops",
        "by_truck",
        "tot_freq",
        "tot_wb",
        "wb_available",
        "circuity",
        "distance",
    ]
    return (
        legacy_paths.where(
            f"stage = 'all' AND mode IN ('F', 'T') AND {all_finite} AND distance BETWEEN 0 AND {_MAX_MILES}"
        )
        .dropna(subset=[*MARKET_KEY, "wb_available"])
        .selectExpr("* EXCEPT (route, stops)", _PATH_EXPR)
        .selectExpr(
            "*",
            f"{build_route('path')} AS route",
            "size(path) - 2 AS stops",
            "mode = 'T' AS by_truck",
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            *exprs(
                *(f"min({name}) AS {name}" for name in measures),
                f"{' AND '.join(f'min({name}) = max({name})' for name in measures)} AS consistent",
            )
        )
        .where("consistent")
        .selectExpr(
            "* EXCEPT (by_truck, consistent, distance)",
            "IF(by_truck, 'T', 'F') AS mode",
            f"{round_miles('distance')} AS miles",
            f"{miles_to_rounded_km('distance')} AS distance_km",
        )
    )
