"""PageRank centrality of stations in the flight network."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs, literal
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import materialize, store

_CHECKPOINT_INTERVAL = 6


def pagerank(
    flight_edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each station's PageRank, weighted by daily frequency, with an L1 error of at most ``tolerance``.

    A dangling node (no outgoing edges) distributes its score uniformly, as teleportation does.
    Uniform contributions only scale the solution, so each iteration can add any constant to every
    station without a global aggregation. The constant is updated at each checkpoint to speed up
    convergence, and the final scores are normalized to sum to 1.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    outflow_df = (
        flight_edges_df.selectExpr("stack(2, origin, freq, dest, 0D) AS (code, freq)")
        .groupBy("code")
        .agg(*exprs("sum(freq) AS outflow"))
    )
    # Add a zero-weight self-loop per station to keep it in the result and carry its previous score.
    links = materialize(
        union_by_name(
            [
                flight_edges_df.selectExpr("origin AS code", "dest", "freq")
                .join(outflow_df, "code")
                .selectExpr(
                    "code", "dest", f"{literal(damping)} * freq / outflow AS share"
                ),
                outflow_df.selectExpr(
                    "code", "code AS dest", "0D AS share", "outflow = 0 AS is_dead_end"
                ),
            ]
        ),
        stations="count(is_dead_end)",
        dead_ends="count_if(is_dead_end)",
    )
    num_stations = max(links.metrics["stations"], 1)
    scores_df = links.frame.where("is_dead_end IS NOT NULL").selectExpr(
        "code", f"{literal(1 / num_stations)} AS score"
    )
    total_mass = 1.0
    dangling_mass = links.metrics["dead_ends"] / num_stations

    while links.rows:
        base_score = literal(
            ((1 - damping) * total_mass + damping * dangling_mass) / num_stations
        )
        for _ in range(_CHECKPOINT_INTERVAL):
            scores_df = (
                scores_df.selectExpr("code", "score")
                .join(links.lookup(), "code")
                .groupBy(*exprs("dest AS code"))
                .agg(
                    *exprs(
                        f"{base_score} + sum(score * share) AS score",
                        "sum(IF(is_dead_end IS NULL, 0, score)) AS previous",
                        "bool_or(is_dead_end) AS is_dead_end",
                    )
                )
            )
        checkpoint = store(
            scores_df,
            total="sum(score)",
            stranded="sum(IF(is_dead_end, score, 0))",
            moved="sum(abs(score - previous))",
        )
        scores_df = checkpoint.frame
        total_mass = checkpoint.metrics["total"]
        dangling_mass = checkpoint.metrics["stranded"]
        if (
            2 * checkpoint.metrics["moved"] / total_mass * damping / (1 - damping)
            <= tolerance
        ):
            break
    return scores_df.selectExpr("code", f"score / {literal(total_mass)} AS score")
