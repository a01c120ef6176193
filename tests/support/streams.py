"""Helpers to feed streaming jobs one file at a time and inject mid-batch failures."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from freightpaths import Inputs
from freightpaths.streaming.job import StreamJob
from tests.support.world import CONFIG, InputBuilder


class Feed:
    """Manages the source directories of the two streaming inputs and creates the job that reads them."""

    def __init__(
        self, job_type: type[StreamJob], builder: InputBuilder, base_dir: Path
    ) -> None:
        self._job_type = job_type
        self._world = builder
        self._folder = base_dir
        self._files = 0
        self._arrivals = {
            name: base_dir / name for name in ("flight_schedule", "itineraries")
        }
        for source_dir in self._arrivals.values():
            source_dir.mkdir()

    def job(self) -> StreamJob:
        """Create a new job instance that shares only persisted state with earlier instances."""
        inputs = Inputs(
            self._world.spark,
            {name: str(source_dir) for name, source_dir in self._arrivals.items()},
        )
        return self._job_type(inputs, CONFIG, str(self._folder / "job"))

    def deliver(self, name: str, table: pa.Table) -> None:
        """Write a source file with a later modification time than all previous files."""
        self._files += 1
        path = self._arrivals[name] / f"{self._files}.parquet"
        pq.write_table(table, path)
        os.utime(path, (self._files, self._files))

    def flush(self) -> StreamJob:
        """Deliver the rows added to the input builder since the last flush, and return a new job instance."""
        input_dir = self._world.write()
        for name in self._arrivals:
            if self._world.rows.pop(name):
                self.deliver(name, pq.read_table(f"{input_dir}/{name}.parquet"))
        return self.job()


def stop_after_next_batch(job: StreamJob) -> None:
    """Make the job fail after it writes its next micro-batch, but before Spark commits that batch."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("stopped")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(files_per_batch=1)
