"""An append-only table of numbered, immutable entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightpaths.sources.files import create_empty_df
from freightpaths.sources.filesystem import FileSystem


class Journal:
    """A single-writer Parquet table at ``path``, partitioned by entry.

    Each entry is written to a hidden staging directory and then renamed, so it appears atomically.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)

    def has(self, entry_id: int) -> bool:
        """Return whether the entry has been committed."""
        return bool(self._files.names_in(self._folder(entry_id)))

    def append(self, entry_id: int, df: DataFrame) -> None:
        """Idempotently commit the rows as the given entry, leaving an existing entry unchanged.

        The DataFrame is always evaluated, since streaming state only advances when the batch is consumed.
        """
        with self._files.staging_folder(beside=self._folder(entry_id)) as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            if not self.has(entry_id):
                self._files.rename(f"{staging_dir}/rows", self._folder(entry_id))

    def read(self) -> DataFrame:
        """Read the rows of all committed entries."""
        if not self._files.names_in(self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("entry")

    def _folder(self, entry_id: int) -> str:
        return f"{self.path}/entry={entry_id}"
