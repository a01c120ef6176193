"""Helpers for column expressions written as Spark SQL strings.

The library uses SQL strings because a whole projection then reaches the JVM in one Py4J call,
whereas the Column API makes several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | date | datetime | timedelta | None


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


def literal(value: LiteralValue) -> str:
    """Format a Python value as an escaped SQL literal. Floats become DOUBLE and datetimes TIMESTAMP_NTZ."""
    match value:
        case None:
            return "NULL"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case int():
            return str(value)
        case float():
            return f"double('{value}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array_literal(values: Iterable[LiteralValue]) -> str:
    """Format the values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(column: str, values: Iterable[LiteralValue]) -> str:
    """Return the predicate ``column IN (values)``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IN ({in_list}))" if in_list else "false"
