"""Predefined queries that run the text operators on a folder of tables stored as ``NAME.parquet``.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from freightpaths.llm.decontamination import build_contamination_report
from freightpaths.llm.importance import ResamplingConfig, compute_importance_scores
from freightpaths.llm.jaccard_join import find_jaccard_components
from freightpaths.llm.language import fit_language_model, identify_languages
from freightpaths.llm.mixing import plan_mix, assign_cyclic_weights
from freightpaths.llm.neighbours import find_nearest_neighbours
from freightpaths.llm.sequences import plan_sequences
from freightpaths.llm.substring_dedup import deduplicate_substrings
from freightpaths.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    read_vocabulary,
)
from freightpaths.llm.token_files import read_documents, write_token_files
from freightpaths.llm.toxicity import fit_toxicity_model, score_toxicity
from freightpaths.runtime.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: End-of-text token id in this vocabulary.
END_OF_TEXT = 50256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE
) -> Path:
    """Return the path to a tokenizer or vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def plan_training_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document, or each piece of an oversized one, a position in a training sequence."""
    return plan_sequences(
        read_table(spark, folder, "documents"), tokenizer_path(tokenizer_dir)
    )


def deduplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long paragraphs and passages that also appear in an earlier document."""
    return deduplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def export_token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files in the shared scratch folder and return each document's position and checksum."""
    output_dir = scratch_folder(spark, "token-ids")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_path(tokenizer_dir),
    )
    return read_documents(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def count_word_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = read_vocabulary(tokenizer_path(tokenizer_dir, VOCABULARY_FILE))
    return count_tokens(docs, WordPieceAutomaton.of(vocabulary)).drop("text")


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "lang", _held_out_expr(fold=2, folds=4)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier, holding out a third of the documents from training."""
    held_out = _held_out_expr(fold=1, folds=3)
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "lang", held_out
    )
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", "toxic", held_out)
    # Threshold selection can use a much smaller language ID model than language filtering requires.
    language_model = fit_language_model(
        docs.where("NOT held_out"),
        max_documents=2000,
        widths=(1, 3),
        filters=8,
        steps=400,
    )
    model = fit_toxicity_model(docs, labels.where("NOT held_out"), language_model)
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def cluster_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def measure_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's verbatim overlap with the benchmark, in spans of at least ten words."""
    return build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def plan_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate words per document for a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def score_benchmark_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's unigram similarity to the benchmark and rank the 10% selected by importance resampling."""
    config = ResamplingConfig(
        max_ngram=1, buckets=10_000, min_words=20, share=0.1, seed=2024
    )
    return compute_importance_scores(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        config,
    )


def _held_out_expr(fold: int, folds: int) -> str:
    return f"coalesce(crc32(string(doc_id)) % {folds} = {fold}, false) AS held_out"
