"""Input locations for a run, with batch and streaming readers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from freightpaths.sources import files
from freightpaths.sources.filesystem import FileSystem
from freightpaths.sources.schemas import INPUTS, Delivery, InputSpec

log = logging.getLogger(__name__)

TABLE_PREFIX = "table:"

_SUFFIXES = {
    Delivery.FIXED_WIDTH: ".txt",
    Delivery.CSV_WITH_HEADER: ".csv",
    Delivery.CSV_BY_POSITION: ".csv",
    Delivery.TABLE: ".parquet",
}


@dataclass(frozen=True)
class Inputs:
    """Input locations, keyed by the names in :data:`freightpaths.sources.schemas.INPUTS`.

    A location is one of:

    * ``table:NAME``, a table or view in any of the session's catalogs, including JDBC catalogs;
    * a path ending in ``.parquet``;
    * any other path, which is read in the input's delivery format.

    Inputs are opened lazily, so those that a job does not use need not exist.
    """

    spark: SparkSession
    locations: Mapping[str, str]

    def __post_init__(self) -> None:
        if unknown_inputs := sorted(set(self.locations) - set(INPUTS)):
            raise ValueError(
                f"unknown inputs {unknown_inputs}; the inputs are {sorted(INPUTS)}"
            )

    @classmethod
    def parquet(cls, spark: SparkSession, input_dir: str) -> Inputs:
        """Configure inputs from a directory that contains each one as ``NAME.parquet``."""
        return cls(spark, {name: f"{input_dir}/{name}.parquet" for name in INPUTS})

    @classmethod
    def delivered(cls, spark: SparkSession, input_dir: str) -> Inputs:
        """Configure inputs from a directory of raw files: ``NAME.txt``, ``NAME.csv`` or ``NAME.parquet``."""
        return cls(
            spark,
            {
                name: f"{input_dir}/{name}{_SUFFIXES[spec.delivery]}"
                for name, spec in INPUTS.items()
            },
        )

    def with_locations(self, **locations: str) -> Inputs:
        """Return a copy with the given input locations overridden."""
        return Inputs(self.spark, {**self.locations, **locations})

    def read(self, name: str) -> DataFrame:
        """Read an input with exactly its declared columns and types."""
        spec = INPUTS[name]
        location = self.locations.get(name)
        if location is None and not spec.optional:
            raise ValueError(f"no location is given for the input {name}")
        try:
            if location is not None:
                return self._open(spec, location)
        except AnalysisException as error:
            if not (spec.optional and error.getCondition() == "PATH_NOT_FOUND"):
                raise
        log.warning("The optional input %s is absent and counts as empty", name)
        return files.create_empty_df(self.spark, spec.schema)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet input or a table as a stream of its existing and newly arriving files."""
        spec = INPUTS[name]
        location = self.locations[name]
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if location.startswith(TABLE_PREFIX):
            return files.cast_to_schema(
                reader.table(location.removeprefix(TABLE_PREFIX)), spec.columns
            )
        if FileSystem(self.spark, location).is_file(location):
            # The file stream source requires a directory or glob, so convert a single file's path to a glob.
            parent_dir, separator, filename = location.rpartition("/")
            location = f"{parent_dir}{separator}{{{filename}}}"
        return reader.schema(spec.schema).parquet(location)

    def _open(self, spec: InputSpec, location: str) -> DataFrame:
        if location.startswith(TABLE_PREFIX):
            return files.cast_to_schema(
                self.spark.table(location.removeprefix(TABLE_PREFIX)), spec.columns
            )
        if spec.delivery is Delivery.TABLE or location.rstrip("/").endswith(".parquet"):
            return self.spark.read.schema(spec.schema).parquet(location)
        if spec.delivery is Delivery.FIXED_WIDTH:
            return files.read_lines(self.spark, location)
        if spec.delivery is Delivery.CSV_WITH_HEADER:
            return files.read_csv_with_header(self.spark, location, spec.columns)
        return files.read_csv_by_position(self.spark, location, spec.columns)


def read_named_columns(
    spark: SparkSession, location: str, columns: Sequence[str], table_format: str
) -> DataFrame:
    """Read the given columns as strings from ``table:NAME``, a ``.csv`` path with a header, or a table path."""
    string_columns = dict.fromkeys(columns, "string")
    if location.startswith(TABLE_PREFIX):
        return files.cast_to_schema(
            spark.table(location.removeprefix(TABLE_PREFIX)), string_columns
        )
    if location.rstrip("/").endswith(".csv"):
        return files.read_csv_with_header(spark, location, string_columns)
    return files.cast_to_schema(
        spark.read.format(table_format).load(location), string_columns
    )
