"""Fixpoint iteration shared by shortest paths, earliest arrivals and connected components."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.scratch import scratch_folder
from freightpaths.runtime.stage import Stage, store


class SearchState:
    """Append-only search results. Each iteration writes only its own rows as a layer, the new ``frontier``."""

    def __init__(self, first: DataFrame) -> None:
        self._reader = first.sparkSession.read.schema(first.schema)
        self._folders = []
        self.rows = 0
        self.add(first)

    def add(self, rows: DataFrame, **metrics: str) -> None:
        """Write ``rows`` as a new layer and make it the frontier."""
        self._folders.append(scratch_folder(rows.sparkSession, "layer"))
        self.frontier = store(rows, self._folders[-1], **metrics)
        self.rows += self.frontier.rows

    def read(self, searches: Sequence[str] = ()) -> DataFrame:
        """Read all layers. If the frontier is small, semi-join on the ``searches`` columns to drop finished searches."""
        df = self._reader.parquet(*self._folders)
        if searches and self.frontier.is_small:
            return df.join(self.frontier.lookup(*searches), list(searches), "left_semi")
        return df


def propagate_min_values(
    seeds_df: DataFrame,
    keys: list[str],
    value: str,
    expand: Callable[[Stage], DataFrame],
    searches: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum ``value`` for each key reachable from the seeds by repeatedly applying ``expand``.

    Seed keys must be unique, and ``searches`` lists the key columns that ``expand`` never changes.
    Each iteration expands and writes only the rows that improved, so losing an executor recomputes
    just one iteration. There is no iteration limit: the count is the length of the longest optimal path.
    """
    min_expr = f"min({value}) AS {value}"
    state = SearchState(seeds_df.select(*keys, value))
    frontier, num_keys = state.frontier, state.rows
    while frontier.rows:
        visited_df = state.read(searches).selectExpr("*", f"{value} AS known")
        state.add(
            union_by_name([visited_df, expand(frontier)])
            .groupBy(*keys)
            .agg(*exprs(min_expr, "min(known) AS known"))
            .where(f"{value} IS DISTINCT FROM known"),
            new_keys="count_if(known IS NULL)",
        )
        frontier = state.frontier.select(*keys, value)
        num_keys += frontier.metrics["new_keys"]
        if state.rows > 3 * num_keys:
            # Compact the state: most stored values are superseded, and every later iteration would reread them.
            state = SearchState(state.read().groupBy(*keys).agg(*exprs(min_expr)))
    return state.read().groupBy(*keys).agg(*exprs(min_expr))
