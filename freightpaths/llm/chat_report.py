"""Format chat records for training and compute digests to verify the stored text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from freightpaths.llm.chat_layouts import explode_turns, convert_records
from freightpaths.llm.chat_template import format_conversations, parse_conversations
from freightpaths.runtime.stage import store
from freightpaths.runtime.workspace import shuffle_cleanup

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_and_verify(records: DataFrame, location: str | None = None) -> DataFrame:
    """Convert and format chat records, write a new table, and return :func:`compute_digests` of the stored text.

    ``location`` defaults to the shared folder. Empty input returns no rows.
    """
    turns = explode_turns(convert_records(records))
    with shuffle_cleanup(records.sparkSession):
        stored_df = store(format_conversations(turns), location).frame
    return compute_digests(parse_conversations(stored_df))


def compute_digests(parsed: DataFrame) -> DataFrame:
    """Compute the sizes and SHA-256 digests of each parsed conversation's turns and loss text.

    Each turn is hashed as its role and its text, each followed by a line feed. Single-part
    conversations are hashed without a shuffle.
    """
    parts_df = parsed.selectExpr(
        "conv_id",
        "part",
        "n_parts",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS said",
        "loss_text",
        "bigint(length(formatted)) AS chars",
    )
    single_part_df = parts_df.where("n_parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256)",
        "bigint(length(loss_text))",
        "sha2(loss_text, 256)",
        "chars",
    )
    return single_part_df.toDF(*_DIGEST_SCHEMA.names).union(
        _compute_multipart_digests(parts_df.where("n_parts > 1"))
    )


def _compute_multipart_digests(parts_df: DataFrame) -> DataFrame:
    """Hash multipart conversations, streaming their parts in order because SHA-256 is sequential."""

    def hash_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["said"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_DIGEST_SCHEMA.names, values))

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[offset : offset + 256]
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        parts = (row for rows in slices for row in rows.to_pylist())
        for rows in batched(
            (
                hash_conversation(*group)
                for group in groupby(parts, itemgetter("conv_id"))
            ),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(hash_partition, from_arrow_schema(_DIGEST_SCHEMA))
