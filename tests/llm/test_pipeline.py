"""Test the pipeline on a synthetic corpus with one case per stage, and its classifiers on the sample data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from freightpaths.llm import queries
from freightpaths.llm.sequences import assemble_sequences
from freightpaths.runtime.stage import store
from tests.llm.support import apply_random_edits, generate_random_words
from tests.support.sql import collect_sorted_rows
from tests.support.world import collect_sorted_column, frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(14)
    clean_docs = [generate_random_words(rng, 200) for _ in range(8)]
    dirty_docs = [
        apply_random_edits(rng, clean_docs[0], 2),
        [
            *generate_random_words(rng, 100),
            *clean_docs[1][50:110],
            *generate_random_words(rng, 100),
        ],
        [*generate_random_words(rng, 100), *"q u o t e d i t e m".split()],
        clean_docs[2][:100] + clean_docs[3][:100],
    ]
    return [*map(" ".join, clean_docs + dirty_docs), "123 456", "", None]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    frame(spark, DOCUMENTS_SCHEMA, *rows, rows[4]).write.parquet(
        str(path / "documents.parquet")
    )
    benchmark = frame(spark, "item_id long, text string", (0, "Q u o t e d i t e m ?"))
    benchmark.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_removes_only_its_target_case(spark, texts, folder):
    docs = queries.read_table(spark, folder, "documents")
    docs = docs.selectExpr("*", "0 AS rest", "0 AS score", "0 AS removed_words")
    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder)).frame
        assert docs.columns == columns
        ids_by_stage.append(collect_sorted_column(docs, "doc_id"))
    clean_ids = list(range(8))
    assert ids_by_stage == [
        sorted([*range(12), 4]),
        [*clean_ids, 9, 10, 11],
        [*clean_ids, 9, 10],
        [*clean_ids, 9],
    ]

    words = texts[9].split()
    expected = [*texts[:8], " ".join(words[:100] + words[160:])]
    assert [
        row[1:] for row in collect_sorted_rows(docs.select("doc_id", "text", "n_chars"))
    ] == [(t, len(t)) for t in expected]


def decode_packed_documents(pieces) -> list[tuple]:
    """Return the id and text of each document, decoded from the assembled sequences."""
    sequences = {}
    for row in assemble_sequences(pieces).collect():
        sequences[row.sequence_id] = np.frombuffer(row.ids, "<u4").tolist()
        assert len(sequences[row.sequence_id]) <= row.capacity
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_path()))
    docs = []
    ids = []
    for piece in pieces.orderBy("doc_id", "start", "ids").collect():
        ids += sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        if ids[-1] == tokenizer.token_to_id("<|endoftext|>"):
            docs = [*docs, (piece.doc_id, tokenizer.decode(ids))]
            ids = []
    return docs


def test_end_to_end_run_produces_sequences_that_decode_to_cleaned_texts(
    spark, configure, folder, tmp_path
):
    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure(batch_size_key, "1m")
    spark.conf.unset(batch_size_key)
    original_conf = spark.conf.getAll
    pieces = corpus_pipeline.run(spark, folder, str(tmp_path / "cleaned"))
    assert collect_sorted_column(pieces, "doc_id") == [*range(8), 9]
    assert decode_packed_documents(pieces) == collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "cleaned")).select("doc_id", "text")
    )
    assert spark.conf.getAll == original_conf


def test_rows_with_duplicate_ids_keep_their_own_tokens(spark, folder):
    rows = [(None, "no id"), (1, "a"), (1, "a"), (1, "b")]
    docs = frame(spark, "doc_id long, text string", *rows).selectExpr(
        "*", "0 AS ids", "0 AS n_tokens"
    )
    assert (
        decode_packed_documents(corpus_pipeline.pack_for_training(spark, docs, folder))
        == rows
    )


def test_very_long_text_passes_through_all_stages_unchanged(spark, folder):
    text = " ".join(generate_random_words(random.Random(2), 100_000))
    docs = frame(spark, DOCUMENTS_SCHEMA, (1, text, "xx", None, None))
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, folder)).frame
    assert decode_packed_documents(docs) == [(1, text)]


def test_language_filter_does_not_drop_an_unlabelled_corpus(spark, folder, caplog):
    docs = queries.read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "string(NULL) AS lang"
    )
    assert collect_sorted_column(
        corpus_pipeline.filter_by_language(spark, docs, folder), "doc_id"
    ) == sorted([*range(12), 4])
    assert "No text is labelled" in caplog.text
    with pytest.raises(ValueError, match="the model knows"):
        corpus_pipeline.filter_by_language(spark, docs, folder, languages=["en"])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, frame(spark, DOCUMENTS_SCHEMA), folder
        ).collect()
        == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_all_null_rows(spark, folder, name, stage):
    result = stage(spark, frame(spark, DOCUMENTS_SCHEMA, *[(None,) * 5] * 2), folder)
    assert len(result.collect()) == (0 if name == "language_id" else 2)


def test_held_out_accuracy_on_the_sample_corpus(spark, data_dir):
    folder = data_dir / "sf0.01"
    docs, labels = (
        pq.read_table(folder / f"{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    language_preds = (
        queries.predicted_languages(spark, str(folder))
        .toArrow()
        .to_pandas()
        .merge(docs)
        .query("held_out")
    )
    assert (language_preds.lang_pred == language_preds.lang).mean() >= 0.98
    toxicity_preds = (
        queries.toxicity_scores(spark, str(folder))
        .toArrow()
        .to_pandas()
        .merge(labels)
        .query("held_out")
    )
    assert (toxicity_preds.predicted == toxicity_preds.toxic).mean() >= 0.95
    true_positives = toxicity_preds.predicted[toxicity_preds.toxic == 1].sum()
    assert (
        true_positives >= 0.75 * toxicity_preds.toxic.sum()
        and true_positives >= 0.9 * toxicity_preds.predicted.sum()
    )
