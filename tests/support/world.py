"""Helpers to build small test networks. All stations, flights and routes are synthetic."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightpaths import Inputs, Run
from freightpaths.queries.common import DEFAULT_CONFIG
from freightpaths.sources.schemas import INPUTS

CONFIG = DEFAULT_CONFIG
WIDE, NARROW = "777", "738"
#: Miles per degree of longitude at the equator.
MILES_PER_DEGREE = 69.1707247


def frame(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the given rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column as a sorted list."""
    return sorted(row[column] for row in df.select(column).collect())


def format_station_line(code: str, lat: float, lon_west: float) -> str:
    """Format a line of the fixed-width station file."""

    def format_dms(degrees: float, width: int, hemispheres: str) -> str:
        minutes, seconds = divmod(round(abs(degrees) * 3600), 60)
        return f"{minutes // 60:0{width}}{minutes % 60:02}{seconds:02}{hemispheres[degrees < 0]}"

    return f"{code:<33}{format_dms(lat, 2, 'NS')}{format_dms(lon_west, 3, 'WE')}"


class InputBuilder:
    """Collects input rows and writes them as Parquet tables each time inputs are requested.

    If no circuity bands are added, a default band allows a maximum circuity of 2 for every market.
    """

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self._root = base_dir
        self._copies = 0
        self.rows: dict[str, list[dict[str, Any]]] = defaultdict(list)

    def add(self, table: str, **row: Any) -> None:
        """Add a row. Omitted columns default to null, except ``line_no``, which auto-increments."""
        if "line_no" in INPUTS[table].columns:
            row.setdefault("line_no", len(self.rows[table]) + 1)
        self.rows[table].append(row)

    def station(
        self,
        code: str,
        lat: float,
        lon_west: float,
        country: str = "US",
        *,
        gateway: bool = True,
        customs: bool = True,
        direction: str = "B",
    ) -> None:
        """Add a station to all four station input tables."""
        self.add("station_lines", line=format_station_line(code, lat, lon_west))
        self.add(
            "station_products", code=code, product_type="GENERAL", direction=direction
        )
        self.add(
            "station_facilities",
            code=code,
            facility_type="CUSTOMS",
            customs_port="NY"[customs],
        )
        self.add(
            "station_master",
            code=code,
            country=country,
            gateway="NY"[gateway and country == "US"],
        )

    def on_equator(self, **degrees_west: float) -> None:
        """Add gateways on the equator, so distances are proportional to differences in longitude."""
        for code, lon_west in degrees_west.items():
            self.station(code, 0, lon_west)

    def flight(
        self,
        origin: str | None,
        dest: str | None,
        equipment: str | None = NARROW,
        day: int = 0,
        **overrides: Any,
    ) -> None:
        """Add a valid schedule row with a unique flight number. Use ``overrides`` to set any column."""
        flight_no = overrides.get("op_flight", len(self.rows["flight_schedule"]) + 1)
        carrier = overrides.get("op_carrier", "ZZ")
        departure = datetime(2024, 1, 1, 12) + timedelta(days=day)
        row = {
            "op_carrier": carrier,
            "op_flight": flight_no,
            "mkt_carrier": carrier,
            "mkt_flight": flight_no,
            "origin": origin,
            "dest": dest,
            "dep_date": departure.date(),
            "dep_minute": 720,
            "published": date(2023, 12, 1),
            "publish_code": "P",
            "passenger": "Y",
            "equipment": equipment,
            "dep_gmt": departure,
            "arr_gmt": departure + timedelta(hours=2),
            "loaded_at": datetime(2023, 12, 2),
        }
        self.add("flight_schedule", **(row | overrides))

    def flights(self, *lanes: str, equipment: str = NARROW) -> None:
        """Add one flight on each lane, given as ``AAA-BBB``."""
        for lane in lanes:
            self.flight(*lane.split("-"), equipment)

    def trucks(self, *lanes: str) -> None:
        """Add truck lanes, given as ``AAA-BBB``."""
        for lane in lanes:
            self.add("truck_schedule", lane=lane.replace("-", ""))

    def band(
        self,
        start_mile: float | None,
        end_mile: float | None,
        max_circuity: float | None,
    ) -> None:
        """Add a circuity band."""
        self.add(
            "circuity_bands",
            start_mile=start_mile,
            end_mile=end_mile,
            max_circuity=max_circuity,
        )

    def write(self) -> str:
        """Write the current rows to a new directory and return its path."""
        self._copies += 1
        output_dir = self._root / str(self._copies)
        output_dir.mkdir(parents=True)
        if not self.rows["circuity_bands"]:
            self.band(0, 20_000, 2)
        for name, spec in INPUTS.items():
            schema = to_arrow_schema(StructType.fromDDL(spec.schema))
            pq.write_table(
                pa.Table.from_pylist(self.rows[name], schema),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    def inputs(self) -> Inputs:
        """Write the current rows and return them as :class:`Inputs`."""
        return Inputs.parquet(self.spark, self.write())

    def run(self, **rules: Any) -> Run:
        """Create a :class:`Run` over the current rows, overriding routing parameters with ``rules``."""
        return Run(self.inputs(), replace(CONFIG, **rules))
