"""Temporary storage shared by the steps of a job and cleaned up when the job finishes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightpaths.runtime.scratch import scratch_folder
from freightpaths.runtime.session import setting
from freightpaths.runtime.stage import Stage, store
from freightpaths.sources.filesystem import FileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Workspace:
    """Materializes intermediate results as tables while limiting disk and memory usage.

    Shuffle files are no longer needed once a result is written, so they are deleted immediately.
    Arrow batches are kept small because Spark and Python each hold several copies of a batch.
    """

    folder: str

    def step(self, frame: DataFrame, **metrics: str) -> Stage:
        """Materialize a result that is readable until the workspace closes."""
        return _store_with_low_footprint(frame, f"{self.folder}/{uuid4().hex}", metrics)

    def keep(self, frame: DataFrame) -> Stage:
        """Materialize a result that remains readable after the workspace closes."""
        return _store_with_low_footprint(frame, None, {})


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """A new folder under ``spark.checkpoint.dir``, removed again when the block ends."""
    scratch_path = scratch_folder(spark, "work")
    with FileSystem(spark, scratch_path).staging_folder(
        beside=scratch_path
    ) as workspace_dir:
        yield Workspace(workspace_dir)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark remove the shuffle files of each action in the block as soon as that action ends."""
    return setting(spark, _SHUFFLE_CLEANUP, "true")


def _store_with_low_footprint(
    frame: DataFrame, location: str | None, metrics: Mapping[str, str]
) -> Stage:
    with shuffle_cleanup(frame.sparkSession), setting(
        frame.sparkSession, _ARROW_BATCH_BYTES, "4m"
    ):
        return store(frame, location, **metrics)
