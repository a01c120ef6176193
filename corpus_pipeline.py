"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the input tables. All but the last return documents with their input columns. The
first stage drops texts that are null, empty or have no letters, and the second deduplicates rows by
id. Every stage still accepts such rows; see its operator for details. Very long texts are not
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightpaths.llm.decontamination import decontaminate
from freightpaths.llm.jaccard_join import drop_near_duplicates
from freightpaths.llm.language import (
    LanguageModel,
    fit_language_model,
    has_letter,
    filter_by_predicted_language,
)
from freightpaths.llm.queries import END_OF_TEXT, read_table, tokenizer_path
from freightpaths.llm.sequences import pack_documents
from freightpaths.llm.substring_dedup import deduplicate_substrings
from freightpaths.runtime.workspace import workspace

log = logging.getLogger(__name__)


def filter_by_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages``, using a score threshold of 0.5.

    ``languages`` defaults to all of the model's languages. If no fitted ``model`` is given, one is
    trained on the corpus's ``lang`` column. If that column is entirely null, a warning is logged and
    every text containing a letter is kept. Requesting a language the model does not support is an error.
    """
    model = model or fit_language_model(docs)
    if not model.languages and languages is None:
        log.warning(
            "No text is labelled with a language, so only those without a letter are dropped"
        )
        return docs.where(has_letter(F.col("text")))
    # Materialize here so texts are sent to Python in small batches regardless of the caller's session config.
    with workspace(spark) as work:
        return work.keep(
            filter_by_predicted_language(
                docs, model, min_score=0.5, languages=languages
            )
        ).frame


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings from all but their first document, and drop documents that become empty."""
    deduplicated = deduplicate_substrings(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.expr("IF(removed_words > 0, length(text), rest.n_chars)"),
    }
    retained_docs = deduplicated.where("removed_words = 0 OR text <> ''")
    return retained_docs.select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split very long ones into chunks, and assign each a position in a training sequence."""
    return pack_documents(docs, tokenizer_path(), END_OF_TEXT)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, cleaned_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    Returns the token ids of every chunk, which ``assemble_sequences`` concatenates. If ``cleaned_path``
    is given, the cleaned documents are also written there as Parquet. The path must not already exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with workspace(spark) as work:
        for stage in cleaning_stages:
            docs = work.step(stage(spark, docs, sf_dir)).frame
        if cleaned_path:
            docs.write.parquet(cleaned_path)
        return work.keep(packing_stage(spark, docs, sf_dir)).frame
