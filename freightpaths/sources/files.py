"""Readers for raw text and CSV files. A path can be a single file or a directory of part files.

Quoted CSV values may contain line breaks, so a CSV file is not splittable across tasks. Deliver
large feeds as a directory of part files with the same line separator. Files with an unclosed quote
are rejected, since the rows after it would be lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from freightpaths.functions.expressions import LiteralValue, exprs, literal
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.sources.quoting import detect_line_separator, require_closed_quotes

#: RFC 4180 quoting. Whitespace is preserved so that downstream operators can decide what to trim.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Use a null marker that never occurs in text, so only unquoted empty fields are null; a quoted "" stays ''.
_CSV_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\0", "multiLine": "true"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``line`` and ``line_no``, numbered from 1 across all files in name order.

    Lines are numbered within each file split, then offset using cumulative per-split counts.
    This avoids a global sort of the lines.
    """
    split_keys = ["file", "split_start"]
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "value AS line",
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(*exprs("count(*) AS lines", "max(row_id) AS last_id"))
        .selectExpr(
            *split_keys,
            "sum(lines) OVER (ORDER BY file, split_start) - last_id AS shift",
        )
    )
    return lines_df.join(offsets_df, split_keys, "left").selectExpr(
        "row_id + shift AS line_no", "line"
    )


def read_csv_with_header(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the given CSV columns by header name. Fails if any is missing from the header."""
    reader = spark.read.options(header="true", **_CSV_READ_OPTIONS)
    _, raw_df = run_concurrently(
        spark, lambda: require_closed_quotes(spark, path), lambda: reader.csv(path)
    )
    return cast_to_schema(raw_df, columns)


def read_csv_by_position(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a headerless CSV, mapping fields to columns by position. Missing fields are null.

    If requested, ``line_no`` is generated from the line order rather than read from a field.
    """
    raw_schema = ", ".join(f"{name} string" for name in columns if name != "line_no")
    if "line_no" not in columns:
        _, line_sep = run_concurrently(
            spark,
            lambda: require_closed_quotes(spark, path),
            lambda: detect_line_separator(spark, path),
        )
        return cast_to_schema(
            spark.read.schema(raw_schema)
            .options(**_CSV_READ_OPTIONS, lineSep=line_sep)
            .csv(path),
            columns,
        )
    lines_df = read_lines(spark, path).where("trim(line) <> ''")
    return cast_to_schema(
        lines_df.selectExpr(
            "line_no", f"inline(array(from_csv(line, {literal(raw_schema)})))"
        ),
        columns,
    )


def cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the given columns and cast them to their declared types. Invalid values become null."""
    return df.selectExpr(
        *(
            f"try_cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[LiteralValue]], schema: str
) -> DataFrame:
    """Create a small DataFrame from SQL literals, avoiding the Python workers that ``createDataFrame`` starts."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )
