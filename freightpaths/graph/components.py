"""Strongly and weakly connected components of the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import array_literal, exprs
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.graph.fixpoint import propagate_min_values
from freightpaths.operators.network import distinct_endpoints
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import Stage, materialize, store

# The directions in which each label type propagates along an edge, as (source, target) columns.
_PROPAGATION_DIRECTIONS = {
    "upstream": [("origin", "dest")],
    "downstream": [("dest", "origin")],
    "weak_id": [("origin", "dest"), ("dest", "origin")],
}
_DIRECTED_LABELS = ["upstream", "downstream"]


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ID (minimum station code) and size of each station's strongly and weakly connected components.

    Each station is labelled with its minimum upstream and downstream codes. If the two match, that
    code is its strong component ID. Stations that differ in either label cannot share a strong
    component, so the edges between them are removed and propagation repeats on the remaining
    subgraph. A station left without edges is a singleton component.
    """
    labels = _propagate_min_labels(edges_df, list(_PROPAGATION_DIRECTIONS))
    stations_df = labels.frame.selectExpr("code", "weak_id")
    resolved_dfs = []
    while True:
        resolved_dfs.append(
            labels.frame.where("upstream = downstream").selectExpr(
                "code", "upstream AS strong_id"
            )
        )
        unresolved = labels.where("upstream <> downstream")
        origin_df, dest_df = (
            unresolved.lookup(f"code AS {endpoint}", *_DIRECTED_LABELS)
            for endpoint in MARKET_KEY
        )
        remaining = store(
            edges_df.join(origin_df, "origin")
            .join(dest_df, ["dest", *_DIRECTED_LABELS])
            .selectExpr(*MARKET_KEY)
        )
        if not remaining.rows:
            break
        edges_df = remaining.frame
        labels = _propagate_min_labels(edges_df, _DIRECTED_LABELS)

    labelled_df = stations_df.join(union_by_name(resolved_dfs), "code", "left")
    components_df = materialize(
        labelled_df.selectExpr(
            "code", "coalesce(strong_id, code) AS strong_id", "weak_id"
        )
    ).frame
    result_df = components_df
    for kind in ("strong", "weak"):
        result_df = result_df.join(
            components_df.groupBy(f"{kind}_id").agg(*exprs(f"count(*) AS {kind}_size")),
            f"{kind}_id",
        )
    return result_df.selectExpr(
        "code", "strong_id", "strong_size", "weak_id", "weak_size"
    )


def _propagate_min_labels(edges_df: DataFrame, label_kinds: list[str]) -> Stage:
    """Propagate all label types in the same loop and return one row per station with a column per type."""
    link_structs = ", ".join(
        f"struct('{kind}' AS kind, {source} AS code, {target} AS neighbour)"
        for kind in label_kinds
        for source, target in _PROPAGATION_DIRECTIONS[kind]
    )
    links_df = edges_df.selectExpr(f"inline(array({link_structs}))")

    def propagate_to_neighbours(frontier: Stage) -> DataFrame:
        return links_df.join(frontier.lookup(), ["kind", "code"]).selectExpr(
            "kind", "neighbour AS code", "label"
        )

    seeds_df = distinct_endpoints(edges_df).selectExpr(
        "code", "code AS label", f"explode({array_literal(label_kinds)}) AS kind"
    )
    return materialize(
        propagate_min_values(
            seeds_df, ["kind", "code"], "label", propagate_to_neighbours
        )
        .groupBy("code")
        .agg(
            *exprs(
                *(
                    f"min(IF(kind = '{kind}', label, NULL)) AS {kind}"
                    for kind in label_kinds
                )
            )
        )
    )
