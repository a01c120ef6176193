"""Reference SQL implementations of the queries, in the DuckDB dialect.

They are written for clarity, not speed, and the tests compare every Spark query with its reference
statement. Each file selects from the input tables and from the dependencies declared in its
``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in files(__name__).iterdir()
        if f.name.endswith(".sql")
    )


def resolve_statement_parts(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name in topological order."""
    parts: dict[str, str] = {}

    def visit(part: str) -> None:
        if part not in parts:
            sql = files(__name__).joinpath(f"{part}.sql").read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    visit(dependency)
            parts[part] = sql

    visit(name)
    return parts


def build_statement(name: str) -> str:
    """Build a standalone query over the input tables, inlining the statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{part} AS MATERIALIZED (\n{sql})"
        for part, sql in resolve_statement_parts(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
