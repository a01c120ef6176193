"""CSV quote validation and line separator detection.

Quoted values may contain line breaks, so an unclosed quote makes the parser silently treat the
following rows as part of that value. This can only be detected by inspecting the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.functions.expressions import literal

# RFC 4180 values, relaxed to allow whitespace after a quoted value and quotes within an unquoted one.
_VALUE = r'(?:(?:"[^"]*+")++[ \t]*+|(?!")[^,\r]*+)'
_COMPLETE_RECORD = rf"\A{_VALUE}(?:,{_VALUE})*+"
_UNCLOSED_RECORD = rf'\A(?:{_VALUE},)*+(?:"[^"]*+")*+"[^"]*+\z'

# Prepend an opening quote so the same patterns apply to a line that starts inside a quoted value.
_CONTINUATION_LINE_EXPR = "concat('\"', value)"


class UnclosedQuoteError(ValueError):
    """Raised when a quoted CSV value is not properly closed, making later record boundaries ambiguous."""


def require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise :class:`UnclosedQuoteError` unless every quoted value in the files ends before a comma or a line break.

    In the common case where every line is a complete record, this takes one scan and no shuffle.
    """
    lines_df = (
        spark.read.text(path)
        .where("contains(value, '\"')")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "left(value, 80) AS beginning",
            f"{_quote_state_expr('value')} AS from_outside",
            f"{_quote_state_expr(_CONTINUATION_LINE_EXPR)} AS from_inside",
        )
    )
    # Sorting makes first() run one job over all splits instead of a series of progressively larger jobs.
    incomplete_line = (
        lines_df.where("from_outside IS DISTINCT FROM 0")
        .select("file")
        .orderBy("file")
        .first()
    )
    if incomplete_line and (malformed := _find_malformed_records(lines_df).first()):
        raise UnclosedQuoteError(
            f"{malformed.file}: a quote is not closed in the record that begins {malformed.record!r}"
        )


def detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the separator ending the first record, however long. Spark would use the first line break, even if quoted."""
    raw_df = spark.read.text(path, lineSep="\n")
    lines_df = raw_df.selectExpr(
        f"IF(monotonically_increasing_id() = 0, value, {_CONTINUATION_LINE_EXPR}) AS line"
    )
    separators = {r"\z": "\n", r"\r\z": "\r\n", r"\r": "\r"}
    cases = (
        f"WHEN line RLIKE {literal(_COMPLETE_RECORD + suffix)} THEN {literal(sep)}"
        for suffix, sep in separators.items()
    )
    first_match = (
        lines_df.selectExpr(f"CASE {' '.join(cases)} END AS ending").dropna().first()
    )
    return first_match.ending if first_match else "\n"


def _quote_state_expr(line_expr: str) -> str:
    """Build SQL for the quote state after a record's first line: 1 if open, 0 if complete, null if malformed."""
    complete_pattern = literal(_COMPLETE_RECORD + r"\z")
    return f"CASE WHEN {line_expr} RLIKE {complete_pattern} THEN 0 WHEN {line_expr} RLIKE {literal(_UNCLOSED_RECORD)} THEN 1 END"


def _find_malformed_records(lines_df: DataFrame) -> DataFrame:
    """Return the start of each ``record`` that is malformed or unterminated at end of file, in file order.

    Each line preserves, toggles or resets the quote state (inside or outside a quoted value). The
    state after a line is therefore the value at the last reset, with any later toggles applied.
    """
    file_window = "OVER (PARTITION BY file ORDER BY split_start, place)"
    reset_state_expr = (
        "IF(from_outside <> from_inside, NULL, coalesce(from_outside, from_inside, 0))"
    )
    return (
        lines_df.selectExpr("*", "monotonically_increasing_id() AS place")
        .selectExpr("*", f"count_if(from_outside > from_inside) {file_window} AS flips")
        .selectExpr(
            "*",
            f"(coalesce(last({reset_state_expr} - flips, true) {file_window}, 0) + flips) % 2 = 1 AS inside",
        )
        .selectExpr(
            "*",
            f"lag(inside, 1, false) {file_window} AS continues",
            f"lead(place) {file_window} IS NULL AS is_last",
        )
        .selectExpr(
            "*", f"last(IF(continues, NULL, beginning), true) {file_window} AS record"
        )
        .where(
            "IF(continues, from_inside, from_outside) IS NULL OR (is_last AND inside)"
        )
        .orderBy("file", "split_start", "place")
    )
