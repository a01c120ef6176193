"""Shared defaults and helpers for the named queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from freightpaths.config import RoutingConfig
from freightpaths.plans.run import Run
from freightpaths.sources.inputs import Inputs

#: A directory containing each input as ``NAME.parquet``, or an ``Inputs`` for other locations and formats.
Source = str | Inputs

#: The default run configuration for queries.
DEFAULT_CONFIG = RoutingConfig(carrier="ZZ", as_of=date(2024, 1, 1))


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Resolve ``source`` to an :class:`Inputs` instance."""
    return source if isinstance(source, Inputs) else Inputs.parquet(spark, source)


def open_run(spark: SparkSession, source: Source, config: RoutingConfig) -> Run:
    """Create a new run from ``source``. Runs do not share state."""
    return Run(open_inputs(spark, source), config)
