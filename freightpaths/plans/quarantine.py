"""Split the raw schedule feed into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.audit.input_quality import count_verdicts, with_schedule_verdict
from freightpaths.operators.stations import station_coordinates
from freightpaths.runtime.concurrency import run_concurrently
from freightpaths.runtime.stage import materialize
from freightpaths.sources.inputs import Inputs
from freightpaths.sources.sinks import overwrite_table


def quarantine_schedule(
    inputs: Inputs, clean_table: str, quarantine_table: str
) -> DataFrame:
    """Overwrite the clean and quarantine tables, and return their row counts by carrier and verdict.

    Rows are written unchanged, except that quarantined rows also include a ``verdict`` column.
    """
    geocoded_stations = materialize(
        station_coordinates(inputs.read("station_lines")).selectExpr("code")
    )
    validated = with_schedule_verdict(inputs.read("flight_schedule"), geocoded_stations)
    clean, quarantined = run_concurrently(
        inputs.spark,
        lambda: overwrite_table(
            validated.where("verdict = 'ok'").drop("verdict"), clean_table
        ),
        lambda: overwrite_table(validated.where("verdict <> 'ok'"), quarantine_table),
    )
    return count_verdicts(
        clean.selectExpr("*", "'ok' AS verdict").unionByName(quarantined)
    )
