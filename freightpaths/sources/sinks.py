"""Writers for final outputs. Each overwrites the output of a previous or interrupted run and never appends."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightpaths.sources.files import CSV_DIALECT
from freightpaths.sources.filesystem import FileSystem

# Expected entries in a table directory: data files, partition directories, and hidden markers and logs.
_TABLE_FILE = re.compile(r"part-|deletion_vector_|\w+=|[._]")


def overwrite_table(
    df: DataFrame, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table at ``path``, including its schema, and return a DataFrame that reads from it.

    Spark clears the directory first, so a path containing anything other than table files is rejected.
    """
    if unexpected_files := [
        name
        for name in FileSystem(df.sparkSession, path).names_in(path)
        if not _TABLE_FILE.match(name)
    ]:
        raise FileExistsError(
            f"{path} is not a table and will not be overwritten: it holds {unexpected_files[0]}"
        )
    df.write.format(table_format).mode("overwrite").option(
        "overwriteSchema", "true"
    ).save(path)
    reader = df.sparkSession.read.format(table_format)
    # Formats with a transaction log reject an explicit schema; for plain Parquet it avoids a schema inference job.
    return (reader.schema(df.schema) if table_format == "parquet" else reader).load(
        path
    )


def write_csv_file(df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write a single sorted CSV file with a header to exactly the given path.

    Executors sort the rows and write range-partitioned part files. These are concatenated and the
    result is renamed into place, so readers see either the old file or the complete new one.
    """
    fs = FileSystem(df.sparkSession, path)
    with fs.staging_folder(beside=path) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        df.orderBy(*sort_columns).write.options(compression="none", **CSV_DIALECT).csv(
            parts_dir
        )
        part_files = [
            name for name in fs.names_in(parts_dir) if name.startswith("part-")
        ]
        if not part_files:
            raise RuntimeError(f"no CSV part was written for {path}")
        part_files.sort(key=lambda name: int(name.split("-")[1]))
        fs.publish_text(f"{parts_dir}/header", ",".join(df.columns) + "\n")
        fs.concatenate(
            f"{parts_dir}/whole",
            [f"{parts_dir}/{name}" for name in ["header", *part_files]],
        )
        fs.rename(f"{parts_dir}/whole", path, replace=True)
