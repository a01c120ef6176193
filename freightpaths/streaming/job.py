"""Base class for streaming jobs: startup, checkpoint recovery and micro-batch dispatch."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from dataclasses import asdict
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightpaths.config import RoutingConfig
from freightpaths.sources.filesystem import FileSystem
from freightpaths.sources.inputs import Inputs
from freightpaths.sources.journal import Journal
from freightpaths.sources.versioned import DEFAULT_NUM_PARTITIONS, VersionedTable


class StreamJob(ABC):
    """A job that reads ``source`` as a stream and stores its tables and checkpoint in ``folder``.

    On restart, Spark replays the uncommitted micro-batch, so :meth:`apply` must be idempotent.
    Publications and itineraries can arrive weeks late and are still processed unless a job documents otherwise.
    """

    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        inputs: Inputs,
        config: RoutingConfig,
        folder: str,
        parts: int = DEFAULT_NUM_PARTITIONS,
    ) -> None:
        self.inputs = inputs
        self.config = config
        self.folder = folder
        self.parts = parts

    def open(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the stream whose micro-batches are passed to :meth:`apply`. Override to read multiple sources."""
        return self.prepare(self.inputs.stream(self.source, files_per_batch))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query and can use Spark's state store."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint with a trigger interval such as '5 minutes', or with ``availableNow`` if omitted."""
        self._pin_config()
        writer = (
            self.open(files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _pin_config(self) -> None:
        """Save the config and reject later changes, since stored data is specific to one carrier, date and rule set."""
        fs = FileSystem(self.inputs.spark, self.folder)
        path = f"{self.folder}/config.json"
        config_json = json.dumps(
            asdict(self.config) | {"parts": self.parts}, default=str
        )
        if not fs.is_file(path):
            fs.publish_text(path, config_json)
        elif json.loads(fs.read_text(path)) != json.loads(config_json):
            raise ValueError(
                f"{self.folder} was started with another configuration; use a new folder"
            )

    def _table(
        self, name: str, schema: str, partition_expr: str = "0"
    ) -> VersionedTable:
        return VersionedTable(
            self.inputs.spark, f"{self.folder}/{name}", schema, partition_expr
        )

    def _journal(self, name: str, schema: str) -> Journal:
        return Journal(self.inputs.spark, f"{self.folder}/{name}", schema)

    def _hash_of(self, *columns: str) -> str:
        return f"pmod(hash({', '.join(columns)}), {self.parts})"


def year_month_expr(time_expr: str) -> str:
    """Build a partition expression that converts a date or timestamp to a yyyyMM integer, such as 202401."""
    return f"year({time_expr}) * 100 + month({time_expr})"
