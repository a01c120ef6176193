"""Fixed-memory distinct counts that, unlike ``count(DISTINCT ...)``, do not shuffle the values."""

from __future__ import annotations

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(*columns: str) -> str:
    """Return an aggregate that builds an HLL sketch of distinct column combinations, treating null as a value.

    Use ``hll_sketch_estimate`` to get the count and ``hll_union_agg`` to merge sketches.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"hll_sketch_agg(xxhash64({hash_args}), {_HLL_LG_CONFIG_K})"


def count_distinct_days(date_col: str, span_days: int) -> str:
    """Return an aggregate for the exact distinct date count of a group spanning at most ``span_days`` days.

    Uses a bitmap with one bit per day, which allows map-side partial aggregation.
    """
    bit = f"pmod(unix_date({date_col}), {span_days})"
    words = (
        f"bit_or(IF({bit} DIV 64 = {i}, shiftleft(1L, {bit} % 64), 0L))"
        for i in range((span_days + 63) // 64)
    )
    return f"({' + '.join(f'bit_count({word})' for word in words)})"
