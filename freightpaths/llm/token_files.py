"""Store a corpus as a single stream of token ids in compressed bit or byte planes.

The stream is split into fixed-size blocks. Each block is transposed to group bits or bytes of equal
significance, and each resulting plane is compressed with zstandard. The output directory contains:

- ``chunks``: one row per block with its ``planes``, its checksum, and the documents that overlap
  it. Parquet is only a container, used so that Spark commits the files safely on any file system.
- ``index``: one row per chunk with its ``start`` offset in the stream, its ``file`` and its plane sizes.
  It is written last, so a directory without it is incomplete.

A shard is a range of document ids encoded by one task. Only its last block may be partial.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from freightpaths.functions.expressions import exprs
from freightpaths.llm.encoding import Encoder
from freightpaths.llm.support.arrays import (
    Batches,
    column_to_numpy,
    pack_ragged,
    rebatch_by_text_size,
)
from freightpaths.llm.support.tables import with_running_total, text_bytes
from freightpaths.runtime.session import setting
from freightpaths.runtime.workspace import shuffle_cleanup, workspace

#: Maximum number of shards. Larger inputs get larger shards.
MAX_SHARDS = 1 << 20

# A document's ``start`` and a block's ``shard_start`` are token offsets within the shard.
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]
)
_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "shard_start": pa.int64(),
        "n_ids": pa.int64(),
        "crc32": pa.int64(),
        "planes": pa.list_(pa.binary()),
        "plane_bytes": pa.list_(pa.int32()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_CHUNK_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}
# Spark holds several copies of each Arrow batch, so keep Arrow batches within the encoding batch size.
_TEXT_AT_ONCE, _ARROW_BATCH = 8 << 20, "7m"


@dataclass(frozen=True)
class TokenFileFormat:
    """Chunking and compression options for writing. Readers infer the format from the chunks."""

    block_ids: int = 1 << 16
    planes: Literal["byte", "bit"] = "byte"
    level: int = 3
    #: Target bytes of text per shard.
    shard_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if (
            self.planes not in ("byte", "bit")
            or min(self.block_ids, self.shard_bytes) < 1
        ):
            raise ValueError("planes are 'byte' or 'bit', and sizes are positive")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_id: int = 0,
    layout: TokenFileFormat = TokenFileFormat(),
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to a new directory in ``doc_id`` order.

    Null text is treated as empty and produces only the EOS token. Every row is written: null ids
    sort first, and duplicate ids are ordered by text hash. Long texts span multiple blocks.
    Other columns are ignored, and empty input produces a directory with no chunks. Texts are
    shuffled once; token ids are never shuffled.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    dtype = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    total_bytes = text_bytes(docs)
    # Each shard rebuilds its word cache, so only use more shards than cores to limit shard size.
    num_cores = min(spark.sparkContext.defaultParallelism, total_bytes // (1 << 20) + 1)
    num_shards = min(
        num_cores * ceil(max(total_bytes, 1) / layout.shard_bytes / num_cores),
        MAX_SHARDS,
    )

    def encode_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = writer = None
        for batch in rebatch_by_text_size(batches, _TEXT_AT_ONCE):
            if not encoder:
                encoder = Encoder(tokenizer_broadcast.value, dtype)
                writer = _BlockWriter(batch["shard"][0].as_py(), dtype, layout)
            ids, bounds = encoder.encode(batch["text"])
            yield writer.add(
                batch["doc_id"],
                np.insert(ids, bounds[1:], eos_id),
                bounds + np.arange(len(bounds)),
            )
        if writer:
            yield writer.close()

    # The input partition id is only included to prevent skew when many rows are identical.
    sort_keys = ["doc_id", "text_hash", "place"]
    chunks = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        .selectExpr("*", "xxhash64(text) AS text_hash", "spark_partition_id() AS place")
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("spark_partition_id() AS shard", "doc_id", "text")
        .mapInArrow(encode_shard, from_arrow_schema(_CHUNK_SCHEMA))
    )
    with shuffle_cleanup(spark), setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH
    ):
        chunks.write.options(**_CHUNK_WRITE_OPTIONS).parquet(f"{path}/chunks")
    with workspace(spark) as work:
        chunk_metadata = _read_chunks(spark, path).selectExpr(
            "shard",
            "shard_start",
            "n_ids",
            "plane_bytes",
            "_metadata.file_name AS file",
        )
        index = with_running_total(
            work, chunk_metadata, ["shard", "shard_start"], "n_ids"
        ).withColumnRenamed("before", "start")
        index.write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens``, and ``ids`` (little-endian 32-bit integers).

    Only documents that span multiple blocks are shuffled, to reassemble their fragments.
    """
    shard_offsets = (
        spark.read.parquet(f"{path}/index")
        .where("shard_start = 0")
        .selectExpr("shard", "start AS base")
    )
    # Safe to broadcast: there are at most MAX_SHARDS offsets.
    chunks = _read_chunks(spark, path).join(F.broadcast(shard_offsets), "shard")
    reassembled = (
        _extract_fragments(chunks, whole=False)
        .groupBy(*_DOCUMENT_TYPE.names)
        .agg(*exprs("array_sort(collect_list(struct(at, ids))).ids AS parts"))
        .selectExpr(
            *_DOCUMENT_TYPE.names,
            "aggregate(parts, X'', (so_far, part) -> concat(so_far, part)) AS ids",
        )
    )
    return _extract_fragments(chunks, whole=True).drop("at").unionByName(reassembled)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping chunk.

    The first and last overlapping chunks are looked up in the index, so the scan skips chunks outside the range.
    """
    overlapping = spark.read.parquet(f"{path}/index").where(
        f"greatest(start, {start}) < least(start + n_ids, {stop})"
    )
    key_range = overlapping.selectExpr(
        "min(struct(shard, shard_start))", "max(struct(shard, shard_start))"
    ).first()
    (first_shard, first_offset), (last_shard, last_offset) = (
        key or (-1, 0) for key in key_range
    )

    def decode_range(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk, ids in _decode_chunks(batches):
            offset = chunk["start"][0].as_py()
            yield pa.record_batch(
                {
                    "start": [max(offset, start)],
                    "ids": [ids[max(start - offset, 0) : stop - offset].tobytes()],
                }
            )

    return (
        _read_chunks(spark, path)
        .where(
            f"shard > {first_shard} OR shard = {first_shard} AND shard_start >= {first_offset}"
        )
        .where(
            f"shard < {last_shard} OR shard = {last_shard} AND shard_start <= {last_offset}"
        )
        .join(
            overlapping.select("shard", "shard_start", "start"),
            ["shard", "shard_start"],
        )
        .select("start", "n_ids", "crc32", "planes")
        .mapInArrow(decode_range, "start long, ids binary")
    )


def to_planes(ids: np.ndarray, plane_type: str) -> np.ndarray:
    """Transpose a block of little-endian ids into one row per byte or bit position, least significant first."""
    byte_planes = ids.view(np.uint8).reshape(len(ids), ids.itemsize).T
    if plane_type == "byte":
        return np.ascontiguousarray(byte_planes)
    return np.ascontiguousarray(
        np.packbits(np.unpackbits(byte_planes, axis=0, bitorder="little"), axis=1)
    )


def from_planes(planes: np.ndarray, num_ids: int) -> np.ndarray:
    """Reconstruct a block's ids as 32-bit integers. Input with more than four planes is treated as bit planes."""
    if len(planes) > 4:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=num_ids), axis=0, bitorder="little"
        )
    ids = np.zeros(num_ids, "<u4")
    for byte_index, plane in enumerate(planes):
        ids.view(np.uint8)[byte_index::4] = plane
    return ids


class _BlockWriter:
    """Split one shard's ids into blocks incrementally, buffering only the incomplete block."""

    def __init__(self, shard: int, dtype: str, layout: TokenFileFormat) -> None:
        self._shard, self._layout = shard, layout
        self._compressor = zstandard.ZstdCompressor(level=layout.level)
        self._written = 0
        self._ids = np.zeros(0, dtype)
        self._documents = pa.array([], _DOCUMENT_TYPE)

    def add(
        self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        """Append documents to the buffer and return any completed chunks."""
        fields = [
            doc_ids,
            self._written + len(self._ids) + bounds[:-1],
            np.diff(bounds),
        ]
        self._documents = pa.concat_arrays(
            [self._documents, pa.StructArray.from_arrays(fields, type=_DOCUMENT_TYPE)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return self._flush(len(self._ids) // self._layout.block_ids)

    def close(self) -> pa.RecordBatch:
        """Flush and return the final partial chunk, if any."""
        return self._flush(min(len(self._ids), 1))

    def _flush(self, num_blocks: int) -> pa.RecordBatch:
        chunks = []
        for _ in range(num_blocks):
            ids, self._ids = np.split(self._ids, [self._layout.block_ids])
            planes = [
                self._compressor.compress(plane)
                for plane in to_planes(ids, self._layout.planes)
            ]
            starts = self._documents.field("start").to_numpy()
            stop = self._written + len(ids)
            num_completed = np.searchsorted(
                starts + self._documents.field("n_tokens").to_numpy(),
                stop,
                side="right",
            )
            documents = self._documents[: np.searchsorted(starts, stop)].to_pylist()
            checksum = zlib.crc32(ids.astype("<u4"))
            values = (
                self._shard,
                self._written,
                len(ids),
                checksum,
                planes,
                list(map(len, planes)),
                documents,
            )
            chunks.append(dict(zip(_CHUNK_SCHEMA.names, values)))
            self._written, self._documents = stop, self._documents[num_completed:]
        return pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(f"{path}/chunks")


def _decode_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each chunk's row and decoded ids. Raise ``ValueError`` on a checksum mismatch."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for chunk in (batch[i : i + 1] for i in range(len(batch))):
            planes = [
                np.frombuffer(decompressor.decompress(plane), np.uint8)
                for plane in chunk["planes"][0].as_py()
            ]
            ids = from_planes(np.stack(planes), chunk["n_ids"][0].as_py())
            if zlib.crc32(ids) != chunk["crc32"][0].as_py():
                raise ValueError("a chunk of token ids is damaged")
            yield chunk, ids


def _extract_fragments(chunks: DataFrame, whole: bool) -> DataFrame:
    """Split chunks by document, keeping complete documents if ``whole`` is true and partial ones otherwise."""

    def split_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk, ids in _decode_chunks(batches):
            documents = pa.RecordBatch.from_struct_array(chunk["documents"].flatten())
            start = column_to_numpy(documents, "start")
            n_tokens = column_to_numpy(documents, "n_tokens")
            shard_offset = chunk["base"][0].as_py()
            chunk_offset = chunk["shard_start"][0].as_py()
            bounds = np.append(np.maximum(start - chunk_offset, 0), len(ids))
            fields = [
                documents["doc_id"],
                shard_offset + start,
                n_tokens,
                chunk_offset + bounds[:-1],
                pack_ragged(ids, bounds),
            ]
            is_whole = np.diff(bounds) == n_tokens
            yield pa.record_batch(fields, [*_DOCUMENT_TYPE.names, "at", "ids"]).filter(
                is_whole == whole
            )

    return chunks.mapInArrow(
        split_by_document, "doc_id long, start long, n_tokens long, at long, ids binary"
    )
