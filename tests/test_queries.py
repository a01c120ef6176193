"""Tests comparing queries with their SQL equivalents on sample tables with injected data quality issues."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from freightpaths import Inputs, RoutingConfig, Run
from freightpaths.queries import common
from freightpaths.queries.catalog import QUERIES
from freightpaths.queries.sql import build_statement, list_statement_names
from tests.support.sql import SqlResults, collect_sorted_rows

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]


@pytest.fixture(scope="module")
def results(request, spark, scuffed) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected queries, which run concurrently and share stages to save time."""
    run_cache = {}

    def get_or_create_run(inputs: Inputs, config: RoutingConfig) -> Run:
        return run_cache.setdefault(config, Run(inputs, config))

    def execute_query(name: str) -> pa.Table:
        return QUERIES[name](spark, scuffed).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(common, "Run", get_or_create_run)
        yield {name: pool.submit(execute_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_sql_statement_runs_standalone(sample, sample_sql):
    standalone_result = SqlResults(sample).query(build_statement("guide_publish"))
    assert collect_sorted_rows(standalone_result) == collect_sorted_rows(
        sample_sql.table("guide_publish")
    )
