"""Build training sequences by tokenizing documents and packing them by exact token count."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.encoding import Encoder
from freightpaths.llm.packing import pack_sequences
from freightpaths.llm.support.arrays import Batches, pack_ragged, rebatch_by_text_size
from freightpaths.runtime.workspace import workspace

_ID_TYPE = np.dtype("<u4")
_TEXT_BATCH_BYTES = 4 << 20


def plan_sequences(
    docs: DataFrame,
    tokenizer_file: str | Path,
    costs: Mapping[int, float] | None = None,
) -> DataFrame:
    """Return the packing plan :func:`pack_documents` would use, without storing or shuffling token ids."""
    with workspace(docs.sparkSession) as work:
        lengths = work.step(
            _tokenize_documents(docs, tokenizer_file, end_id=None)
        ).frame
        return pack_sequences(lengths, costs, carry=["text_hash"]).drop("text_hash")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    costs: Mapping[int, float] | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return the pieces from :func:`pack_sequences` with their ``ids``.

    Token ids are little-endian 32-bit integers, so the result can be used directly for training. Null
    text is treated as empty and produces only the end id; oversized text is split into several pieces.
    All rows are packed, including those with a null or duplicate id. Other columns are ignored, and
    empty input returns no rows. The raw text is never shuffled.
    """
    join_key_expr = "struct(doc_id, text_hash) AS row_key"
    with workspace(docs.sparkSession) as work:
        tokenized = work.keep(_tokenize_documents(docs, tokenizer_file, end_id)).frame
        plan = work.keep(pack_sequences(tokenized, costs, carry=["text_hash"]))
    token_ids = tokenized.selectExpr(join_key_expr, "ids")
    if (
        not tokenized.groupBy("doc_id", "text_hash")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        token_ids = token_ids.dropDuplicates(["row_key"])
    piece_ids_expr = f"substr(ids, int({_ID_TYPE.itemsize} * start) + 1, int({_ID_TYPE.itemsize} * length)) AS ids"
    return token_ids.join(plan.lookup("*", join_key_expr), "row_key").selectExpr(
        *plan.frame.drop("text_hash").columns, piece_ids_expr
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence, with ``capacity``, ``ids`` and piece ``offsets``."""
    return (
        pieces.groupBy("sequence_id", "capacity")
        .agg(*exprs("array_sort(collect_list(struct(offset, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "capacity",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int | None
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``n_tokens`` (including the end token), plus ``ids`` if ``end_id`` is given."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = Encoder(
                    tokenizer_bc.value["definition"], _ID_TYPE.str
                )
            ids, bounds = tokenizer_bc.value["encoder"].encode(batch["text"])
            result = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(bounds) + 1)
            )
            if end_id is not None:
                terminated_ids = pack_ragged(
                    np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                )
                result = result.append_column("ids", terminated_ids)
            yield result

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(string(text)) AS text_hash",
        "string(text) AS text",
    )
    schema = "doc_id long, text_hash long, n_tokens long"
    return texts.mapInArrow(
        encode, schema if end_id is None else f"{schema}, ids binary"
    )
