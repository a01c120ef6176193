"""As-of join that matches each row to the other table's nearest row in time without a per-key cross product.

Each key's rows are bucketed into time ranges. Within a range, left rows (the ``question`` column)
are sorted together with right rows (``answer``), which are forward-filled in a single window pass.
Each range is seeded with the value carried over from preceding ranges, computed from per-range summaries.

This avoids sorting an entire key in one task. A range with too many right rows is split recursively.
A range with too many left rows is salted instead, because they may all share one timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.functions.times import MICROSECOND, period_of
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import Stage, materialize

#: Approximate maximum number of rows from either side in one window partition.
ROWS_PER_SWEEP = 200_000

_DIRECTIONS = {
    "backward": ("ASC NULLS FIRST", "max_by"),
    "forward": ("DESC NULLS FIRST", "min_by"),
}
_FINER_RANGES = 1000


def as_of_join(
    left: DataFrame,
    right: Stage,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward"] = "backward",
    span: timedelta = timedelta(days=1),
) -> DataFrame:
    """Left join each row to the nearest right row in time with the same join keys, ``on``.

    ``backward`` matches the last right row at or before the left timestamp, and ``forward`` the first
    at or after it, with no tolerance limit. Each left row is returned once, with null right columns
    if unmatched. Null keys and timestamps never match.

    ``right`` must be unique per key and timestamp. ``left`` is read twice, so it should be materialized
    or cheap to compute. ``span`` is the length of each time range and affects only the query plan.
    """

    def pack_side(rows: DataFrame, time_col: str, alias: str) -> DataFrame:
        return rows.selectExpr(
            *on,
            f"{time_col} AS moment",
            f"struct(* EXCEPT ({', '.join(on)})) AS {alias}",
        )

    right_rows = pack_side(
        right.frame.dropna(subset=[*on, right_time]), right_time, "answer"
    )
    matched = _match_nearest(
        union_by_name([right_rows, pack_side(left, left_time, "question")]),
        on,
        direction,
        span,
    )
    return matched.select(*on, "question.*", "answer.*").select(
        *left.columns, *right.frame.drop(*on).columns
    )


def _match_nearest(
    rows: DataFrame, keys: Sequence[str], direction: str, span: timedelta
) -> DataFrame:
    """Return each left row (``question``) with the nearest right row (``answer``) for its keys."""
    period_col = f"period_{len(keys)}"
    # Put the hash first in every sort, because Spark sorts fastest on a high-cardinality leading column.
    range_keys = ["range", *keys, period_col]
    rows = rows.selectExpr(
        "*",
        f"{period_of('moment', span)} AS {period_col}",
        f"xxhash64({', '.join(keys)}, {period_col}) AS range",
    )
    seeds = _summarize_ranges(rows, range_keys, direction)
    rows = union_by_name([seeds.frame.select(*range_keys, "answer"), rows])
    subrange_matches = []

    if seeds.metrics["dense"] and span > MICROSECOND:
        dense_ranges = materialize(seeds.frame.where("dense").select("range")).lookup()
        dense_rows = rows.join(dense_ranges, "range", "left_semi").drop("range")
        subrange_matches = [
            _match_nearest(
                dense_rows,
                [*keys, period_col],
                direction,
                max(span // _FINER_RANGES, MICROSECOND),
            )
        ]
        rows = rows.join(dense_ranges, "range", "left_anti")
    if seeds.metrics["crowded"]:
        rows = _salt_dense_ranges(rows, seeds.frame)
    window = _cumulative_window(
        range_keys, f"moment {_DIRECTIONS[direction][0]}, question IS NOT NULL"
    )
    filled = rows.selectExpr(
        *keys, "question", f"last(answer, true) {window} AS answer"
    )
    return union_by_name([filled.where("question IS NOT NULL"), *subrange_matches])


def _summarize_ranges(
    rows: DataFrame, range_keys: Sequence[str], direction: str
) -> Stage:
    """Compute the carried-over ``answer``, salt count (``sweeps``) and ``dense`` flag of each range with left rows."""
    (_, *keys, period_col), (order, nearest_agg) = range_keys, _DIRECTIONS[direction]
    left, right = (
        rows.where(f"{side} IS NOT NULL").groupBy(*range_keys)
        for side in ("question", "answer")
    )
    # When a range is split, its seed row has a null ``moment`` and ends up alone in the first subrange.
    last_right_expr = (
        f"coalesce({nearest_agg}(answer, moment), any_value(answer)) AS answer"
    )
    summaries = union_by_name(
        [
            left.agg(
                *exprs(f"ceil(count(*) / {ROWS_PER_SWEEP}) AS sweeps", "0 AS side")
            ),
            right.agg(
                *exprs(
                    last_right_expr,
                    f"IF(count(*) > {ROWS_PER_SWEEP}, range, NULL) AS dense",
                    "1 AS side",
                )
            ),
        ]
    )
    order_by = f"{period_col} {order}, side"
    seeds = summaries.selectExpr(
        *range_keys,
        "sweeps",
        f"last(answer, true) {_cumulative_window(keys, order_by)} AS answer",
        f"lead(dense) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) <=> range AS dense",
    )
    return materialize(
        seeds.where("sweeps > 0"),
        dense="count_if(dense)",
        crowded="count_if(sweeps > 1 AND NOT dense)",
    )


def _cumulative_window(partition_cols: Sequence[str], order: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"


def _salt_dense_ranges(rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """Salt ranges with too many left rows, assigning each left row one salt and replicating right rows to all."""
    skewed_ranges = materialize(
        summaries.where("sweeps > 1")
        .groupBy("range")
        .agg(*exprs("max(sweeps) AS sweeps"))
    )
    salts = "IF(question IS NULL AND sweeps > 1, sequence(0L, sweeps - 1), array(pmod(xxhash64(question), sweeps)))"
    return (
        rows.join(skewed_ranges.lookup(), "range", "left")
        .selectExpr("*", f"explode({salts}) AS sweep")
        .selectExpr(
            "* EXCEPT (range, sweeps, sweep)", "xxhash64(range, sweep) AS range"
        )
    )
