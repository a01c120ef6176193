"""Approximate nearest neighbour search by cosine similarity, using multiple shifted Hilbert curves.

For each curve, the unit vectors are projected onto a few random axes, shifted, and sorted by
Hilbert key. Spark range-partitions the keys to assign every vector a position on every curve.
A query's candidates are the vectors in windows around its own key and a few extra probe keys,
obtained by reflecting the query across the nearest cell boundaries. Candidates are scored page by
page with exact cosine similarity, and the top results are merged and re-ranked.

The required window width depends on the data: narrow for clustered vectors, wide for vectors spread
uniformly in many dimensions. It is therefore estimated from a bounded sample of the queries, using
the distance along the curves to their exact nearest neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import (
    Batches,
    column_to_numpy,
    concat_ranges,
    find_run_bounds,
)
from freightpaths.llm.support.tables import with_running_total, get_shuffle_partitions
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import Stage
from freightpaths.runtime.workspace import Workspace, workspace
from freightpaths.sources.files import create_empty_df

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_NEIGHBOUR_COLUMNS = ["query_id", "vec_id", "score"]
_SCORE_BATCH_SIZE = 1 << 19
# Matrix multiplication may round equal cosines differently, so scores this close to the k-th best are also recomputed.
_ROUNDING_TOLERANCE = 1e-12
# A curve's coarsest splits are on its first axes, so probes only reflect those.
_PROBED_AXES = 7


@dataclass(frozen=True)
class HilbertSearchConfig:
    """Index parameters and target recall for the search."""

    curves: int = 16
    axes: int = 12
    bits: int = 5
    #: Number of windows searched per query on each curve.
    probes: int = 8
    #: Fraction of the sampled queries' exact neighbours that the windows must cover.
    recall: float = 0.97
    #: Maximum number of queries searched by brute force to estimate the window width.
    sample_queries: int = 256
    #: Maximum number of vectors, and approximate maximum number of queries, per group in a task.
    page_rows: int = 4096
    #: Each curve shuffles a copy of the vectors. A pass processes as many curves as fit in this budget, at least one.
    pass_bytes: int = 8 << 30
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.curves, self.axes, self.bits, self.sample_queries, self.page_rows)
            < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the recall above 0 and at most 1"
            )
        if self.axes * self.bits > 63:
            raise ValueError("a key has at most 63 bits")
        if not 1 <= self.probes <= 2 ** min(self.axes, _PROBED_AXES):
            raise ValueError("there are not that many neighbouring keys")


class _Points(NamedTuple):
    """Point ids with their unit vectors and their positions on one or all curves."""

    ids: np.ndarray
    units: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, positions: np.ndarray) -> _Points:
        return cls(column_to_numpy(rows, "vec_id"), _normalize_vectors(rows), positions)

    def take(self, selection: np.ndarray | slice) -> _Points:
        return _Points(*(values[selection] for values in self))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: HilbertSearchConfig = HilbertSearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity ``score``. A query never
    matches the vector with its own id, and ties are broken by the smaller id. A query gets fewer
    than ``k`` rows only if there are too few vectors.

    Rows are skipped if the id is null, or the embedding is null, zero, or has a null or non-finite
    component. Cosine similarity requires equal dimensions, so each embedding length is searched
    separately. Rows with the same id and length are deduplicated, keeping the greatest embedding.
    Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    points = union_by_name(
        _filter_valid_vectors(df).selectExpr("*", f"{flag}L AS indexed")
        for flag, df in enumerate([queries, vectors])
    )
    lengths = points.groupBy(*exprs("size(embedding) AS length")).agg(
        *exprs("min(indexed) < max(indexed) AS in_both")
    )
    with workspace(vectors.sparkSession) as work:
        results = [create_empty_df(vectors.sparkSession, _NEIGHBOUR_SCHEMA)]
        for length, _ in lengths.where("in_both").collect():
            index = _index_points(work, points, length, search)
            reach = _window_reach(index.frame, k, search)
            curves_per_pass = min(
                max(search.pass_bytes // (index.size_bytes + 1), 1), search.curves
            )
            for curves in batched(range(search.curves), curves_per_pass):
                candidates = _search_windows(
                    work, index, curves, reach, k, search.page_rows
                )
                results.append(work.step(_best(candidates, k).drop("rank")).frame)
        return work.keep(_best(union_by_name(results), k)).frame


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each grid cell, given coordinates shaped [axis, point].

    Based on Skilling, "Programming the Hilbert curve" (2004): undo each level's reflection or
    axis swap, interleave the bits, and decode the result as a Gray code.
    """
    cells = cells.astype(np.min_scalar_type((1 << bits) - 1))
    keys = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in cells:
            bit = axis >> level & 1
            keys = keys << 1 | (keys & 1) ^ bit.astype(np.int64)
            swap_mask = (cells[0] ^ axis) & low_mask * (1 - bit)
            cells[0] ^= swap_mask | low_mask * bit
            axis ^= swap_mask
    return keys


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _index_points(
    work: Workspace, rows: DataFrame, dimensions: int, search: HilbertSearchConfig
) -> Stage:
    """Index embeddings of one length: a row per ``indexed`` vector or query ``probe``, with its curve ``positions``."""
    metrics = {"vectors": "count_if(indexed = 1)"}
    with workspace(rows.sparkSession) as temp_work:
        points = temp_work.step(
            rows.where(f"size(embedding) = {dimensions}")
            .groupBy("indexed", "vec_id")
            .agg(*exprs("max(embedding) AS embedding")),
            **metrics,
        )
        positions = _compute_curve_positions(temp_work, points, dimensions, search)
        return work.step(points.frame.join(positions, ["indexed", "vec_id"]), **metrics)


def _normalize_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    values = pa.chunked_array(rows["embedding"]).combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(rows), -1)
    # Scaling by a power of two is exact and avoids overflow or underflow in the sum of squares.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _compute_curve_positions(
    work: Workspace, points: Stage, dimensions: int, search: HilbertSearchConfig
) -> DataFrame:
    """Count the vectors preceding each point and ``probe`` on each curve. Queries sort first among equal keys."""

    def compute_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(search.seed)
        n_axes = search.curves * search.axes
        matrices = [
            rng.normal(size=(dimensions, min(dimensions, n_axes)))
            for _ in range(0, n_axes, dimensions)
        ]
        axes = (
            np.hstack([np.linalg.qr(matrix)[0] for matrix in matrices])[:, :n_axes].T
            * dimensions**0.5
        )
        shifts = rng.uniform(-0.25, 0.25, (n_axes, 1))
        for batch in filter(len, batches):
            ids = batch.drop_columns("embedding")
            projected = axes @ _normalize_vectors(batch).T + shifts
            for curve, coords in enumerate(np.split(projected, search.curves)):
                # Projections are roughly standard normal; tanh maps them almost uniformly onto the grid.
                unit_cube = (
                    1
                    + np.tanh(
                        0.85 * _reflect_points(coords, column_to_numpy(batch, "probe"))
                    )
                ) / 2
                keys = compute_hilbert_keys(
                    np.minimum(unit_cube * 2**search.bits, 2**search.bits - 1),
                    search.bits,
                )
                yield ids.append_column(
                    "curve", pa.repeat(curve, len(ids))
                ).append_column("key", pa.array(keys))

    probes = points.frame.selectExpr(
        "*", f"explode(sequence(0, IF(indexed = 1, 0, {search.probes - 1}))) AS probe"
    )
    keys = work.step(
        probes.mapInArrow(
            compute_keys, "indexed long, vec_id long, probe int, curve long, key long"
        )
    )
    to_curve_position = (
        f"(before, curve) -> before - curve * {points.metrics['vectors']}L"
    )
    return (
        with_running_total(
            work, keys.frame, ["curve", "key", "indexed", "vec_id"], "indexed"
        )
        .groupBy("indexed", "vec_id", "probe")
        .agg(
            *exprs(
                f"transform(sort_array(collect_list(before)), {to_curve_position}) AS positions"
            )
        )
    )


def _reflect_points(projected: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Reflect points, shaped [axis, point], each on the axis subset with its ``probe``-th smallest crossing distance."""
    probe_idx = np.flatnonzero(probe)
    axis_masks = (
        np.arange(2 ** min(len(projected), _PROBED_AXES))[:, None]
        >> np.arange(len(projected))
        & 1
    )
    mask_order = np.argsort(np.abs(projected[:, probe_idx]).T @ axis_masks.T, axis=1)
    reflected = projected.copy()
    reflected[:, probe_idx] *= (
        1 - 2 * axis_masks[mask_order[np.arange(len(probe_idx)), probe[probe_idx]]].T
    )
    return reflected


def _window_reach(placed: DataFrame, k: int, search: HilbertSearchConfig) -> int:
    """Estimate the window radius, in vectors on each side of a key, needed for the target recall."""
    queries, vectors = (placed.where(f"indexed = {flag}") for flag in (0, 1))
    hash_ordered = queries.orderBy(*exprs("xxhash64(vec_id)", "vec_id"))
    sample = hash_ordered.limit(search.sample_queries * search.probes).toArrow()
    sample_bc = vectors.sparkSession.sparkContext.broadcast(sample)

    def find_exact_neighbours(batches: Batches) -> Iterator[pa.RecordBatch]:
        probes = np.stack(column_to_numpy(sample_bc.value, "positions")).reshape(
            -1, search.probes, search.curves
        )
        query_points = _Points.of(sample_bc.value[:: search.probes], probes)
        for batch in filter(len, batches):
            candidates = _Points.of(
                batch, np.stack(column_to_numpy(batch, "positions"))[:, None]
            )
            query_idx, vector_idx, scores = _find_top_k(query_points, candidates, k)
            offsets = (
                candidates.positions[vector_idx] - query_points.positions[query_idx]
            )
            reach = np.maximum(offsets + 1, -offsets).min(axis=(1, 2))
            yield pa.record_batch(
                [
                    query_points.ids[query_idx],
                    candidates.ids[vector_idx],
                    scores,
                    reach,
                ],
                [*_NEIGHBOUR_COLUMNS, "reach"],
            )

    radii = []
    if len(sample):
        radii = (
            _best(
                vectors.mapInArrow(
                    find_exact_neighbours, f"{_NEIGHBOUR_SCHEMA}, reach long"
                ),
                k,
            )
            .toArrow()["reach"]
            .to_pylist()
        )
    sample_bc.unpersist()
    # Even at the end of a curve, a window must contain k vectors excluding the query itself.
    return max(int(np.quantile(radii or [0], search.recall, method="higher")), k + 1)


def _search_windows(
    work: Workspace,
    placed: Stage,
    curves: tuple[int, ...],
    reach: int,
    k: int,
    page_rows: int,
) -> DataFrame:
    """Return the top ``k`` candidates per window and page. Pages with many queries are salted to limit skew."""
    exploded = placed.frame.selectExpr(
        "indexed", "vec_id", "embedding", "posexplode(positions) AS (curve, position)"
    )
    curve_points = exploded.where(exploded["curve"].isin(*curves))
    n_vectors = placed.metrics["vectors"]
    first = f"greatest(position - {reach}L, 0)"
    last = f"least(position + {reach}L, {n_vectors}L) - 1"
    queries = curve_points.where("indexed = 0").selectExpr(
        "*",
        f"explode(sequence({first} DIV {page_rows}, ({last}) DIV {page_rows})) AS page",
    )
    vectors = curve_points.where("indexed = 1").selectExpr(
        "*", f"position DIV {page_rows} AS page"
    )
    pages = work.step(
        queries.groupBy("curve", "page").agg(
            *exprs(f"ceil(count(*) / {page_rows}) AS copies")
        )
    )

    def score_page(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        points = _Points.of(rows, column_to_numpy(rows, "position"))
        windows, page = (
            points.take(column_to_numpy(rows, "indexed") == flag) for flag in (0, 1)
        )
        results = []
        # Batch nearby windows and score them against only the vectors they cover.
        for start, stop in pairwise(
            find_run_bounds(windows.positions // max(reach // 2, 32))
        ):
            query_points = windows.take(slice(start, stop))
            candidates = page.take(
                slice(
                    *np.searchsorted(
                        page.positions,
                        query_points.positions[[0, -1]] + [-reach, reach],
                    )
                )
            )
            query_idx, vector_idx, scores = _find_top_k(
                query_points, candidates, k, reach
            )
            results.append(
                (query_points.ids[query_idx], candidates.ids[vector_idx], scores)
            )
        return pa.table(_concat_results(results), _NEIGHBOUR_COLUMNS)

    group_keys = ["curve", "page", "copy"]
    return (
        queries.join(pages.lookup(), group_keys[:2])
        .selectExpr("*", "pmod(xxhash64(vec_id), copies) AS copy")
        .unionByName(
            vectors.join(pages.lookup(), group_keys[:2]).selectExpr(
                "*", "explode(sequence(0L, copies - 1)) AS copy"
            )
        )
        .repartition(get_shuffle_partitions(curve_points.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(score_page, _NEIGHBOUR_SCHEMA)
    )


def _find_top_k(
    queries: _Points, candidates: _Points, k: int, reach: int | None = None
) -> list[np.ndarray]:
    """Return row indices and cosine scores of each query's top ``k`` candidates, within ``reach`` positions if given."""
    results = []
    batch_size = _SCORE_BATCH_SIZE // len(candidates.ids) + 1
    kth = -min(k, len(candidates.ids))
    for start in range(0, len(queries.ids), batch_size):
        batch = queries.take(slice(start, start + batch_size))
        eligible = batch.ids[:, None] != candidates.ids
        if reach is not None:
            offsets = candidates.positions - batch.positions[:, None]
            eligible &= (offsets >= -reach) & (offsets < reach)
        approx_scores = np.where(eligible, batch.units @ candidates.units.T, -np.inf)
        query_idx, vector_idx = np.nonzero(
            eligible
            & (
                approx_scores
                >= np.partition(approx_scores, kth, axis=1)[:, [kth]]
                - _ROUNDING_TOLERANCE
            )
        )
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * candidates.units.shape[1] // _SCORE_BATCH_SIZE + 1,
        )
        scores = np.concatenate(
            [
                (
                    batch.units[query_idx[chunk]] * candidates.units[vector_idx[chunk]]
                ).sum(axis=1)
                for chunk in chunks
            ]
        )
        top_k = np.lexsort((candidates.ids[vector_idx], -scores, query_idx))[
            concat_ranges(0, np.diff(find_run_bounds(query_idx))) < k
        ]
        results.append((start + query_idx[top_k], vector_idx[top_k], scores[top_k]))
    return _concat_results(results)


def _concat_results(
    results: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> list[np.ndarray]:
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return [np.concatenate(parts) for parts in zip(empty, *results)]


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per query. Spark also applies the rank limit before the shuffle."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        candidates.selectExpr("query_id", rank_expr, "* EXCEPT (query_id)")
        .where(f"rank <= {k}")
        .distinct()
    )
