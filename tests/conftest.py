"""Shared fixtures: a small Spark session, the sample tables, and a corrupted copy of them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from freightpaths import Inputs, Run
from freightpaths.runtime.session import build_session
from tests.support.scuff import write_corrupted_copy
from tests.support.sql import SqlResults
from tests.support.world import CONFIG, InputBuilder

# Disable the optimising JIT compiler, which slows down a workload of many short jobs.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.local.dir": str(temp_dir / "local"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "2",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Avoid recompiling generated code for every stream and formatting a long plan on every replan.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone; this one has a DST transition within the horizon.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable broadcast joins to simulate production stages that are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_sql(sample: str) -> SqlResults:
    return SqlResults(sample)


@pytest.fixture(scope="session")
def sample_run(spark: SparkSession, sample: str) -> Run:
    return Run(Inputs.parquet(spark, sample), CONFIG)


@pytest.fixture(scope="session")
def scuffed(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("scuffed")
    write_corrupted_copy(Path(sample), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def scuffed_sql(scuffed: str) -> SqlResults:
    return SqlResults(scuffed)


@pytest.fixture
def world(spark: SparkSession, tmp_path: Path) -> InputBuilder:
    return InputBuilder(spark, tmp_path / "inputs")
