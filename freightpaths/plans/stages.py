"""Named intermediate results of a run, for SQL queries and audits that trace paths across stages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightpaths.audit.guides import explode_route_legs
from freightpaths.audit.ledger import subset_ledger
from freightpaths.functions.expressions import is_in
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY
from freightpaths.operators import ranking, selection
from freightpaths.operators.paths import PATH_COLUMNS, to_wide
from freightpaths.plans.run import Run
from freightpaths.runtime.joins import repartition_for_sort
from freightpaths.runtime.stage import materialize, store

# Path kinds included in each search stage. Kinds are mutually exclusive, so filtering by kind gives
# exactly the paths that a step added.
_STAGE_KINDS = {
    "strict": ["strict"],
    "after_relaxed": ["strict", "relaxed"],
    "relaxed_only": ["relaxed"],
    "after_manual": ["strict", "relaxed", "manual"],
    "manual_only": ["manual"],
    "after_truck": ["strict", "relaxed", "manual", "truck"],
    "truck_only": ["truck"],
}


def build_run_stages(run: Run) -> dict[str, DataFrame]:
    """Return every stage from lanes to export, keyed by name. The path search runs only once."""
    paths = run.stored_paths.frame
    partitioned_paths = _repartition_by_market(run)
    combined = ranking.interleaved_pool(partitioned_paths, run.config)
    return {
        "lanes": run.lanes,
        "truck_lanes": run.truck_lanes,
        **{
            name: paths.where(is_in("kind", kinds)).select(*PATH_COLUMNS)
            for name, kinds in _STAGE_KINDS.items()
        },
        "all": to_wide(paths),
        "small": ranking.small_shipment_pool(partitioned_paths, run.config),
        "large": ranking.large_shipment_pool(paths),
        "combined": combined,
        "export": ranking.export_pool(combined, run.config),
    }


def build_run_ledger(run: Run) -> DataFrame:
    """Count rows, markets and routes for all stages of :func:`build_run_stages` in one combined query."""
    paths = _repartition_by_market(run)
    kind_filters = {name: is_in("kind", kinds) for name, kinds in _STAGE_KINDS.items()}
    pool_filters = {"all": "true", "small": "in_small", "large": "in_large"}
    rank_filters = {
        "combined": "true",
        "export": f"position <= {run.config.export_size}",
    }
    return subset_ledger(
        [
            (run.lanes, {"lanes": "true"}),
            (run.truck_lanes, {"truck_lanes": "true"}),
            (ranking.with_pool_flags(paths, run.config), kind_filters | pool_filters),
            (ranking.interleaved_pool(paths, run.config), rank_filters),
        ]
    )


def path_sets(run: Run) -> dict[str, DataFrame]:
    """Return all paths, both shipment pools, and the truck paths split into new and already served markets."""
    paths = run.stored_paths.frame
    return {
        "all": paths,
        "small": ranking.small_shipment_pool(paths, run.config),
        "large": ranking.large_shipment_pool(paths),
        "truck_new": paths.where("kind = 'truck' AND NOT served"),
        "truck_served": paths.where("kind = 'truck' AND served"),
    }


def route_progress(run: Run) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the computed guide and, for each exclusion reason, the routes that reached that stage."""
    paths = run.stored_paths.frame
    export = materialize(
        ranking.export_pool(
            ranking.interleaved_pool(_repartition_by_market(run), run.config),
            run.config,
        )
    ).frame
    pooled_paths = ranking.small_shipment_pool(paths, run.config).unionByName(
        ranking.large_shipment_pool(paths)
    )
    # Unlike a checkpoint, a table supports predicate pushdown, so each of the two consumers can skip the other's rows.
    candidates = store(
        selection.candidate_paths(run.search).selectExpr(
            *ROUTE_KEY, f"{selection.STATION_RULES} AS stations_ok"
        )
    ).frame
    return ranking.select_published_routes(export, run.config), {
        "below_top_seven": export,
        "no_slot": pooled_paths,
        "not_pooled": paths,
        "truck_cap": run.truck_candidates,
        "station_rule": candidates.where("NOT stations_ok"),
        "sub_leg": candidates.where("stations_ok"),
    }


def published_legs(run: Run) -> DataFrame:
    """Explode the computed guide's routes into one row per leg."""
    paths = run.stored_paths.frame
    return explode_route_legs(ranking.rank_guide(paths, run.config), paths, run.edges)


def register_views(stages: Mapping[str, DataFrame], prefix: str = "") -> None:
    """Register each stage as a temporary view named ``<prefix><name>``."""
    for name, stage in stages.items():
        stage.createOrReplaceTempView(f"`{prefix}{name}`")


def _repartition_by_market(run: Run) -> DataFrame:
    """Repartition the checkpointed paths by market for ranking.

    Partitions are sized by row count because sizing by bytes would give each task too many rows to sort.
    """
    return repartition_for_sort(
        run.stored_paths.frame, run.stored_paths.rows, *MARKET_KEY
    )
