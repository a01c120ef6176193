"""Per-stage counts that show where a run adds and drops paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from freightpaths.functions.counting import distinct_sketch
from freightpaths.functions.expressions import array_literal, exprs, literal, is_in
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.runtime.joins import union_by_name
from freightpaths.sources.files import create_literal_df

_PATH_TYPE_COLUMNS = ["mode", "source_priority", "stops"]
_COUNT_COLUMNS = ["row_count", "markets", "routes"]


def stage_ledger(
    stages: Mapping[str, DataFrame], approximate: bool = False
) -> DataFrame:
    """Count the rows, distinct markets and distinct routes of each stage in a single job.

    Null counts as a distinct value, and ``routes`` is null for a stage with no ``route`` column.
    Approximate counts use fixed memory and shuffle only one sketch per stage and task.
    """
    stages_with_routes = [
        name for name, stage in stages.items() if "route" in stage.columns
    ]
    keys_df = union_by_name(
        _select_keys(stage, f"{literal(name)} AS stage")
        for name, stage in stages.items()
    )
    return _fill_missing_stages(
        (
            _compute_approx_counts(keys_df)
            if approximate
            else _compute_exact_counts(keys_df)
        ),
        list(stages),
        stages_with_routes,
    )


def subset_ledger(tables: Sequence[tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """Compute the exact :func:`stage_ledger` for up to 63 stages, each defined by a filter condition on a table.

    Each table is scanned once, regardless of its number of stages. Rows are tagged with a bitmask of
    the stages they belong to, so each market and route is aggregated once across all stages.
    """
    stage_names = [name for _, conditions in tables for name in conditions]
    stages_with_routes = [
        name
        for table, conditions in tables
        if "route" in table.columns
        for name in conditions
    ]

    def with_stage_bitmask(
        table: DataFrame, conditions: Mapping[str, str]
    ) -> DataFrame:
        bitmask = " + ".join(
            f"IF({condition}, {1 << stage_names.index(name)}L, 0)"
            for name, condition in conditions.items()
        )
        return _select_keys(table, f"{bitmask} AS bits")

    counts = (
        union_by_name(with_stage_bitmask(*table) for table in tables)
        .selectExpr("*", "bits AS stages")
        .groupingSets([MARKET_KEY, ["route"], ["bits"]], *MARKET_KEY, "route", "bits")
        .agg(
            *exprs(
                "bit_or(stages) AS stages",
                "(1 - grouping(bits)) * count(*) AS row_count",
                "1 - grouping(origin) AS markets",
                "1 - grouping(route) AS routes",
            )
        )
        .groupBy("stages")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)))
        .selectExpr("*", f"posexplode({array_literal(stage_names)}) AS (bit, stage)")
        .groupBy("stage")
        .agg(
            *exprs(
                *(
                    f"sum(getbit(stages, bit) * {name}) AS {name}"
                    for name in _COUNT_COLUMNS
                )
            )
        )
    )
    return _fill_missing_stages(counts, stage_names, stages_with_routes)


def stage_parity(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare old and new counts for each stage in ``old``, including the number of shared markets and routes.

    Null counts as a distinct value within each side but never matches. Routes match on the route string only.
    """
    stages_with_routes = [
        name for name, stage in old.items() if "route" in stage.columns
    ]
    keys_df = union_by_name(
        _select_keys(side[name], f"{literal(name)} AS stage", f"{is_old} AS is_old")
        for name in old
        for side, is_old in ((old, True), (new, False))
    )
    row_count_exprs = "count_if(is_old) AS old_rows", "count_if(NOT is_old) AS new_rows"
    key_not_null = (
        "IF(is_route, route IS NOT NULL, origin IS NOT NULL AND dest IS NOT NULL)"
    )
    side_conditions = {
        "old": "old_rows > 0",
        "new": "new_rows > 0",
        "shared": f"old_rows > 0 AND new_rows > 0 AND {key_not_null}",
    }
    counts = (
        keys_df.groupingSets(
            [["stage", *MARKET_KEY], ["stage", "route"]], "stage", *MARKET_KEY, "route"
        )
        .agg(*exprs(*row_count_exprs, "grouping(route) = 0 AS is_route"))
        .groupBy("stage")
        .agg(
            *exprs(
                *(
                    f"sum(IF(is_route, {side}_rows, 0)) AS {side}_rows"
                    for side in ("old", "new")
                ),
                *(
                    f"count_if(NOT is_route AND {condition}) AS {side}_markets"
                    for side, condition in side_conditions.items()
                ),
                *(
                    f"count_if(is_route AND {condition}) AS {side}_routes"
                    for side, condition in side_conditions.items()
                ),
            )
        )
    )
    return _fill_missing_stages(counts, list(old), stages_with_routes)


def summarize_path_types(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the paths, wide-body paths and markets of each stage by mode, source priority and stops."""
    paths = union_by_name(
        stage.selectExpr(
            f"{literal(name)} AS stage",
            *MARKET_KEY,
            *_PATH_TYPE_COLUMNS,
            "wb_available",
        )
        for name, stage in stages.items()
    )
    return paths.groupBy("stage", *_PATH_TYPE_COLUMNS).agg(
        *exprs(
            "count(*) AS row_count",
            "count_if(wb_available = 1) AS widebody_rows",
            "count(DISTINCT origin, dest) AS markets",
        )
    )


def summarize_slots(interleaved: DataFrame) -> DataFrame:
    """Count rows by slot, pool, mode and number of stops."""
    return interleaved.groupBy("slot", "pool", "mode", "stops").agg(
        *exprs("count(*) AS row_count")
    )


def compute_circuity_quantiles(paths: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate p50, p90 and p99 circuity per path type, with a rank error of 1 / ``accuracy``."""
    return (
        paths.groupBy(*_PATH_TYPE_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS paths",
                f"percentile_approx(circuity, array(0.5, 0.9, 0.99), {accuracy}) AS q",
            )
        )
        .selectExpr(
            *_PATH_TYPE_COLUMNS, "paths", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def _select_keys(stage: DataFrame, *extra_exprs: str) -> DataFrame:
    return stage.selectExpr(
        *MARKET_KEY,
        "route" if "route" in stage.columns else "'' AS route",
        *extra_exprs,
    )


def _fill_missing_stages(
    counts: DataFrame, stages: Sequence[str], stages_with_routes: Sequence[str]
) -> DataFrame:
    """Fill in zero counts for empty stages, and set route counts to null for stages with no ``route`` column."""
    stages_df = create_literal_df(
        counts.sparkSession, [[name] for name in stages], "stage string"
    )
    column_conditions = {
        name: is_in("stage", stages_with_routes) if name.endswith("routes") else "true"
        for name in counts.columns[1:]
    }
    return stages_df.join(counts, "stage", "left").selectExpr(
        "stage",
        *(
            f"IF({condition}, coalesce({name}, 0), NULL) AS {name}"
            for name, condition in column_conditions.items()
        ),
    )


def _compute_exact_counts(keys_df: DataFrame) -> DataFrame:
    return (
        keys_df.groupingSets(
            [["stage", *MARKET_KEY], ["stage", "route"]], "stage", *MARKET_KEY, "route"
        )
        .agg(*exprs("count(*) AS copies", "grouping(route) = 0 AS is_route"))
        .groupBy("stage")
        .agg(
            *exprs(
                "sum(IF(is_route, copies, 0)) AS row_count",
                "count_if(NOT is_route) AS markets",
                "count_if(is_route) AS routes",
            )
        )
    )


def _compute_approx_counts(keys_df: DataFrame) -> DataFrame:
    return keys_df.groupBy("stage").agg(
        *exprs(
            "count(*) AS row_count",
            f"hll_sketch_estimate({distinct_sketch(*MARKET_KEY)}) AS markets",
            f"hll_sketch_estimate({distinct_sketch('route')}) AS routes",
        )
    )
