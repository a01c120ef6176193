"""Backfill point-in-time lane statistics, using only the data that was in the warehouse on each run date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import array_literal, literal
from freightpaths.operators import schedule
from freightpaths.runtime.stage import materialize
from freightpaths.sources.filesystem import FileSystem
from freightpaths.sources.inputs import Inputs

#: Number of weekly run dates in a quarter, including both endpoints.
DEFAULT_WEEKS = 14

_SCHEMA = "origin string, dest string, service_days int, avg_freq double, wb double, wb_available int, as_of date"
_COMPLETE = "_COMPLETE"


def weekly_run_dates(end_date: date, weeks: int = DEFAULT_WEEKS) -> list[date]:
    """Return ``weeks`` dates at weekly intervals, ending on ``end_date``."""
    return [end_date - timedelta(weeks=offset) for offset in reversed(range(weeks))]


def lanes_as_of(
    inputs: Inputs, config: RoutingConfig, run_dates: Sequence[date]
) -> DataFrame:
    """Compute lane statistics for each run date (``as_of``) over its own horizon, from the rows loaded before it.

    The schedule is scanned once for all dates. A row is valid from the day after its load date through the
    day a newer publication of its flight is loaded, which avoids a latest-version lookup for each date.
    """
    start_date = min(run_dates)
    end_date = max(run_dates)
    scan_config = replace(
        config,
        as_of=start_date,
        horizon_days=config.horizon_days + (end_date - start_date).days,
    )
    flights = schedule.operated_flights(inputs.read("flight_schedule"), scan_config)
    loaded_flights = flights.selectExpr("*", "date(loaded_at) AS load_date").where(
        f"load_date < {literal(end_date)}"
    )
    eligible_flights = schedule.between_freight_stations(
        loaded_flights, inputs.read("station_products")
    )
    newer_versions_frame = "ORDER BY unix_date(published) DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    valid_versions = (
        schedule.version_counts(eligible_flights, ["load_date"])
        .selectExpr(
            "*",
            f"min(load_date) OVER (PARTITION BY {schedule.FLIGHT_KEY_SQL} {newer_versions_frame}) AS superseded_on",
        )
        .selectExpr("*", f"explode({array_literal(sorted(set(run_dates)))}) AS as_of")
        .where(
            "load_date < as_of AND (superseded_on IS NULL OR superseded_on >= as_of)"
        )
        .where(f"datediff(dep_date, as_of) BETWEEN 0 AND {config.horizon_days}")
    )
    return schedule.lane_statistics(valid_versions, config, ["as_of"])


def backfill_lanes(
    inputs: Inputs,
    config: RoutingConfig,
    run_dates: Sequence[date],
    path: str,
    redo: bool = False,
    dates_per_pass: int = 16,
) -> DataFrame:
    """Backfill the ``as_of`` partitions for ``run_dates`` in the table at ``path``, and return the whole table.

    A completion marker is added once a partition is written, and marked dates are skipped unless ``redo``
    is set. An interrupted run therefore loses at most one pass, and other partitions are never modified.
    """
    fs = FileSystem(inputs.spark, path)
    pending_dates = [
        day
        for day in sorted(set(run_dates))
        if redo or not fs.is_file(f"{path}/as_of={day}/{_COMPLETE}")
    ]
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        lanes = materialize(
            lanes_as_of(inputs, config, batch_dates),
            filled="collect_set(string(as_of))",
        )
        for day in batch_dates:
            # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
            if str(day) not in lanes.metrics["filled"]:
                lanes.frame.drop("as_of").limit(0).write.mode("overwrite").parquet(
                    f"{path}/as_of={day}"
                )
        writer = lanes.frame.hint("rebalance", "as_of").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy("as_of").parquet(path)
        for day in batch_dates:
            fs.touch(f"{path}/as_of={day}/{_COMPLETE}")
    return (
        inputs.spark.read.schema(_SCHEMA)
        .parquet(path)
        .selectExpr("as_of", "* EXCEPT (as_of)")
    )
