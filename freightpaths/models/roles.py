"""Cluster stations into roles such as hubs, long-haul endpoints and low-traffic spokes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.functions.expressions import exprs, literal
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.stage import materialize

_MEASURES = {
    "departures": "count_if(outgoing)",
    "arrivals": "count_if(NOT outgoing)",
    "frequency": "sum(IF(outgoing, freq, 0))",
    "widebodies": "sum(IF(outgoing, wb, 0))",
    "reach": "max(IF(outgoing, distance, 0))",
}

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def cluster_station_roles(
    flight_edges: DataFrame, num_clusters: int = 5, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each served station's ``cluster`` and its distance from the cluster centroid.

    The features are five service metrics, log-transformed and standardised. K-means runs concurrently
    from several initialisations, and the model with the lowest training cost is used.
    """
    stations = materialize(
        flight_edges.selectExpr(
            "stack(2, origin, true, dest, false) AS (code, outgoing)",
            "freq",
            "wb",
            "distance",
        )
        .groupBy("code")
        .agg(
            *exprs(*(f"ln(1 + {expr}) AS {name}" for name, expr in _MEASURES.items()))
        ),
        **{f"mean_{name}": f"avg({name})" for name in _MEASURES},
        **{f"spread_{name}": f"stddev_pop({name})" for name in _MEASURES},
    )
    if not stations.rows:
        return stations.frame.selectExpr(
            "code", "0 AS cluster", "0D AS centre_distance"
        )

    def standardise(name: str) -> str:
        mean = stations.metrics[f"mean_{name}"]
        stddev = stations.metrics[f"spread_{name}"]
        return (
            f"({name} - {literal(mean)}) / {literal(stddev)}"
            if stddev > _MIN_STDDEV
            else "0D"
        )

    features = stations.frame.selectExpr(
        "code", *(f"{standardise(name)} AS {name}" for name in _MEASURES)
    )
    features = features.withColumn("features", array_to_vector(F.array(*_MEASURES)))
    # Unlike the block solver, the row solver handles fewer distinct stations than clusters.
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed + i,
            maxIter=100,
            solver="row",
            predictionCol="cluster",
        )
        for i in range(restarts)
    )
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )

    centroids = assignments.groupBy("cluster").agg(
        *exprs(*(f"avg({name}) AS centre_{name}" for name in _MEASURES))
    )
    squared_distance = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in _MEASURES
    )
    return assignments.join(centroids, "cluster").selectExpr(
        "code", "cluster", f"sqrt({squared_distance}) AS centre_distance"
    )
