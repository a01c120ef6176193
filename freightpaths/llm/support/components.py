"""Connected components by repeated graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.runtime.stage import Stage
from freightpaths.runtime.workspace import Workspace


def connected_components(work: Workspace, edges: DataFrame, depth: int = 0) -> Stage:
    """Label each ``node`` with its ``component``, given materialized undirected edges between ``node`` and ``root``.

    Each node is labelled with the minimum of itself and its neighbours. Edges between different
    labels form a smaller graph, which is labelled recursively. After the first pass, nodes are
    ordered by hash, so even a path graph shrinks by a constant factor per pass. The edges of a
    high-degree node are pre-aggregated or joined to a single row, never collected.
    """
    label_expr = (
        f"min_by(neighbour, xxhash64(neighbour, {depth}))"
        if depth
        else "min(neighbour)"
    )
    labels = work.step(
        edges.selectExpr(
            "stack(4, node, node, node, root, root, node, root, root) AS (node, neighbour)"
        )
        .groupBy("node")
        .agg(*exprs(f"{label_expr} AS component"))
    )
    contracted = work.step(
        edges.join(labels.lookup("node", "component AS one"), "node")
        .join(labels.lookup("node AS root", "component AS other"), "root")
        .where("one <> other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
        .distinct()
    )
    if not contracted.rows:
        return labels
    parent_labels = connected_components(work, contracted.frame, depth + 1).lookup(
        "node AS component", "component AS above"
    )
    return work.step(
        labels.frame.join(parent_labels, "component", "left").selectExpr(
            "node", "coalesce(above, component) AS component"
        )
    )
