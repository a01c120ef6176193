"""A versioned table with atomic commits, built on plain Parquet files.

Plain Parquet cannot be updated safely: an interrupted overwrite leaves neither the old data nor the
new. This table uses copy-on-write: each commit writes new files for the affected partitions only,
then publishes a small manifest mapping every partition to its current directory. Readers use the
latest manifest, so they always see a consistent snapshot.

Files from previous versions are retained so that in-progress reads can finish.
:meth:`VersionedTable.superseded` lists them for a retention job.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightpaths.runtime.stage import materialize
from freightpaths.sources.files import create_empty_df
from freightpaths.sources.filesystem import FileSystem

#: Default partition count for hash-partitioned tables. A batch rewrites only the affected
#: partitions, so a large table with small batches should use more, up to a few thousand.
DEFAULT_NUM_PARTITIONS = 8

#: Key-value metadata committed atomically with a table's rows, such as a stream's watermark.
VersionMetadata = dict[str, int | str | None]

_PARTITION_PREFIX = "part="


@dataclass(frozen=True)
class Version:
    """A table snapshot: version number, last committed micro-batch ID, partition directories and metadata."""

    number: int = 0
    batch_id: int = -1
    folders: dict[str, str] = field(default_factory=dict)
    marks: VersionMetadata = field(default_factory=dict)

    def parts_changed_since(self, earlier_version: Version) -> set[int]:
        """Return the partitions written or dropped since the earlier version."""
        return {
            int(partition)
            for partition, _ in self.folders.items() ^ earlier_version.folders.items()
        }


class VersionedTable:
    """A single-writer versioned table at ``path``.

    ``part_of`` is a SQL expression that returns a row's partition as a non-null integer. It should
    depend only on the row's key and have at most a few thousand distinct values.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part_of: str = "0"
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part_of = part_of
        self._files = FileSystem(spark, path)

    def current(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        number, step = 0, 1
        while step:
            exists = self._files.is_file(self._manifest(number + step))
            number, step = (number + step, step * 2) if exists else (number, step // 2)
        return self.version(number)

    def version(self, number: int) -> Version:
        """Load the version with the given number."""
        return (
            Version(**json.loads(self._files.read_text(self._manifest(number))))
            if number
            else Version()
        )

    def read(
        self, parts: Collection[int] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at the given version (default: latest)."""
        partition_dirs = (version or self.current()).folders
        paths = [
            f"{self.path}/{subdir}"
            for partition, subdir in partition_dirs.items()
            if parts is None or int(partition) in parts
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def replace(
        self,
        rows: DataFrame | None,
        parts: Collection[int],
        base_version: Version,
        batch_id: int | None = None,
        marks: VersionMetadata | None = None,
    ) -> None:
        """Commit the version after ``base_version``, overwriting ``parts`` and any partitions present in ``rows``.

        If ``rows`` is None, the given partitions are dropped. Fails without changing the table if
        that version has already been committed.
        """
        data_dir = f"data/{uuid4().hex}"
        if rows is not None:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            partitioned_df = rows.selectExpr("*", f"{self.part_of} AS part").hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{data_dir}")

        retained_dirs = {
            partition: subdir
            for partition, subdir in base_version.folders.items()
            if int(partition) not in parts
        }
        new_dirs = {
            name.removeprefix(_PARTITION_PREFIX): f"{data_dir}/{name}"
            for name in self._parts_in(data_dir)
        }
        batch_id = base_version.batch_id if batch_id is None else batch_id
        version = Version(
            base_version.number + 1,
            batch_id,
            retained_dirs | new_dirs,
            base_version.marks | (marks or {}),
        )
        self._files.publish_text(
            self._manifest(version.number), json.dumps(asdict(version))
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        marks: VersionMetadata | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        Micro-batches that are already committed are skipped, so replays are idempotent.
        """
        base_version = self.current()
        if batch_id is not None and batch_id <= base_version.batch_id:
            return
        changes_stage = materialize(changes_df, parts=f"collect_set({self.part_of})")
        if parts := set(changes_stage.metrics["parts"]):
            self.replace(
                merge_fn(self.read(parts, base_version), changes_stage.frame),
                parts,
                base_version,
                batch_id,
                marks,
            )

    def upsert(
        self, changes_df: DataFrame, keys: list[str], batch_id: int | None = None
    ) -> None:
        """Upsert the changes via :meth:`merge`, matching on ``keys`` with null-safe equality."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            key_expr = f"struct({', '.join(keys)}) AS merge_key"
            unchanged_df = existing_df.selectExpr("*", key_expr).join(
                updates_df.selectExpr(key_expr), "merge_key", "left_anti"
            )
            return unchanged_df.drop("merge_key").unionByName(updates_df)

        self.merge(changes_df, apply_updates, batch_id)

    def superseded(self) -> list[str]:
        """List data directories not referenced by the latest version, including those of an in-progress write."""
        referenced_dirs = set(self.current().folders.values())
        data_dirs = [
            f"data/{name}" for name in self._files.names_in(f"{self.path}/data")
        ]
        partition_dirs = [
            f"{data_dir}/{partition}"
            for data_dir in data_dirs
            for partition in self._parts_in(data_dir)
        ]
        return [
            f"{self.path}/{subdir}"
            for subdir in partition_dirs
            if subdir not in referenced_dirs
        ]

    def _manifest(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _parts_in(self, data_dir: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(f"{self.path}/{data_dir}")
            if name.startswith(_PARTITION_PREFIX)
        ]
