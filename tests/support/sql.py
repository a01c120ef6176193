"""Helpers to run the queries' SQL statements in DuckDB and compare Spark results against them."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.queries.sql import resolve_statement_parts
from freightpaths.sources.schemas import INPUTS


class SqlResults:
    """A DuckDB database over a directory of input tables that materializes each named statement once."""

    def __init__(self, input_dir: str | Path) -> None:
        self._db = duckdb.connect()
        for name in INPUTS:
            path = Path(input_dir, f"{name}.parquet")
            self._db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def assume(self, name: str, table: pa.Table) -> SqlResults:
        """Override a named statement's result with ``table`` for all subsequent evaluations."""
        self._db.from_arrow(table).create(name)
        return self

    def table(self, name: str) -> pa.Table:
        """Return the result of a named statement."""
        return self.query(f"FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        """Run arbitrary SQL against the input tables and the statements named in ``dependencies``."""
        for name in dependencies:
            for part, definition in resolve_statement_parts(name).items():
                self._db.execute(f"CREATE TABLE IF NOT EXISTS {part} AS\n{definition}")
        return self._db.sql(sql).to_arrow_table()


def collect_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first and floating-point columns as the last sort keys."""
    table = _to_arrow_table(table)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, comparing floats with a relative tolerance."""
    result = _to_arrow_table(actual)
    assert _describe_schema(result) == _describe_schema(
        expected
    ), f"{_describe_schema(result)} instead of {_describe_schema(expected)}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(result), collect_sorted_rows(expected), strict=False
    ):
        value_matches = (
            (
                math.isclose(a, b, rel_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            value_matches
        ), f"{actual_row} instead of {expected_row}"
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} rows instead of {expected.num_rows}"


def _to_arrow_table(data: pa.Table | DataFrame) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _describe_schema(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {f'list of {field.type.value_type}' if pa.types.is_list(field.type) else field.type}"
        for field in table.schema
    ]
