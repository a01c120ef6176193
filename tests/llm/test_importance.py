"""Test importance resampling against a reference that hashes each n-gram separately. Generated texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightpaths.llm.importance import (
    ResamplingConfig,
    fit_importance_model,
    compute_importance_scores,
    compute_ngram_crcs,
    resample,
    score_documents,
)
from freightpaths.llm.prefix_crc import RunningCrc, CrcShiftTables
from freightpaths.llm.queries import score_benchmark_similarity, read_table
from freightpaths.llm.support.words import ALPHANUMERIC, Words
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    tokenize_words,
)
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHIFTS = CrcShiftTables()


def hash_ngram_features(text: str | None, max_ngram: int) -> list[int]:
    words = tokenize_words(text, WORD_PATTERN)
    spans = (
        (pos, pos + size)
        for pos in range(len(words))
        for size in range(1, max_ngram + 1)
    )
    return [
        crc32(" ".join(words[start:stop]).encode())
        for start, stop in spans
        if stop <= len(words)
    ]


def compute_reference_scores(
    docs: dict[int, str | None], target: list[str | None], config: ResamplingConfig
) -> list[tuple]:
    def hash_to_buckets(text: str | None) -> list[int]:
        return [
            crc % config.buckets for crc in hash_ngram_features(text, config.max_ngram)
        ]

    corpus_counts, target_counts = (
        Counter(b for text in texts for b in hash_to_buckets(text))
        for texts in (docs.values(), target)
    )
    totals = (
        corpus_counts.total() + config.buckets,
        target_counts.total() + config.buckets,
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((corpus_counts[b] + 1) * totals[1])
            )
        )
        for b in corpus_counts
    }
    rows = {}
    word_counts = {
        doc_id: len(tokenize_words(text, WORD_PATTERN)) for doc_id, text in docs.items()
    }
    for doc_id, text in docs.items():
        uniform = (
            int(sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        log_weight = sum(log_ratios[b] for b in hash_to_buckets(text))
        rows[doc_id] = (
            len(hash_to_buckets(text)),
            log_weight,
            log_weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )
    ranked_ids = sorted(
        (doc_id for doc_id in docs if word_counts[doc_id] >= config.min_words),
        key=lambda doc_id: (-rows[doc_id][2], doc_id),
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(
            ranked_ids[: len(ranked_ids) * round(config.share * 100) // 100], 1
        )
    }
    return [
        (doc_id, *rows[doc_id], ranks.get(doc_id), word_counts[doc_id])
        for doc_id in sorted(docs)
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 4096, 300_001])
def test_computes_substring_crc_from_prefix_crcs(size):
    rng = np.random.default_rng(size)
    data = rng.integers(256, size=size, dtype=np.uint8)
    starts, ends = np.sort(
        np.hstack([rng.integers(size + 1, size=(2, 200)), [[0], [size]]]), axis=0
    )
    running_crc = RunningCrc(data, SHIFTS)
    actual = running_crc.between(
        running_crc.prefixes(starts), running_crc.prefixes(ends), ends - starts
    )
    assert actual.tolist() == [
        crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aZ9é日 \n.\x00", max_size=90), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
def test_ngrams_are_normalised_and_never_span_two_texts(texts, max_ngram):
    crcs, bounds = compute_ngram_crcs(
        Words.of(pa.array(texts, pa.string()), ALPHANUMERIC), max_ngram, SHIFTS
    )
    assert [text_crcs.tolist() for text_crcs in np.split(crcs, bounds[1:-1])] == [
        hash_ngram_features(text, max_ngram) for text in texts
    ]


@pytest.mark.parametrize(
    "how",
    [
        ResamplingConfig(share=0.29, seed=3),
        ResamplingConfig(3, 70_000, min_words=0, share=1),
    ],
)
def test_scores_and_ranks_match_reference_implementation(spark, no_broadcast, how):
    rng = random.Random(1)
    vocabulary = generate_random_words(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ", ".join(rng.choices(vocabulary, k=rng.randint(15, 40)))
            for _ in range(130)
        ),
    ]
    texts.append(" ".join(rng.choices(vocabulary, k=90_000)))
    target = [None, "", *[" ".join(vocabulary[:20]).upper()] * 2]
    actual_df = compute_importance_scores(
        create_documents_df(spark, texts), create_documents_df(spark, target), how
    )
    assert collect_sorted_rows(actual_df) == compute_reference_scores(
        dict(enumerate(texts)), target, how
    )


def test_query_selects_ten_percent_of_sample_corpus(spark, sample):
    docs = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    target = [row.text for row in read_table(spark, sample, "benchmark").collect()]
    expected = compute_reference_scores(
        docs, target, ResamplingConfig(1, 10_000, 20, 0.1, 2024)
    )
    assert collect_sorted_rows(score_benchmark_similarity(spark, sample)) == expected


def test_ties_resolve_to_lowest_doc_id(spark):
    texts = ["same"] * 400
    config = ResamplingConfig(min_words=1, share=0.9)
    expected = compute_reference_scores(dict(enumerate(texts)), [], config)
    assert len({row[3] for row in expected}) < 400
    assert (
        collect_sorted_rows(
            compute_importance_scores(
                create_documents_df(spark, texts),
                frame(spark, DOCUMENTS_SCHEMA),
                config,
            )
        )
        == expected
    )


def test_resample_selects_documents_similar_to_target_and_preserves_columns(spark):
    rows = [
        (i, "ship port cargo " * 9 if i % 5 == 0 else "cake oven flour " * 9, "old", i)
        for i in range(50)
    ]
    edge_rows = [
        rows[0],
        (5, "a lesser text", None, None),
        (None, rows[0][1], None, None),
    ]
    docs_df = frame(
        spark, f"{DOCUMENTS_SCHEMA}, rank string, score int", *rows, *edge_rows
    )
    target_df = create_documents_df(spark, ["Ship, port; cargo!"] * 50)
    sampled_df = resample(docs_df, target_df, ResamplingConfig(share=0.2))
    assert sampled_df.columns == ["doc_id", "text", "score", "rank"]
    assert [row[:3] for row in collect_sorted_rows(sampled_df)] == [
        (i, rows[i][1], i) for i in range(0, 50, 5)
    ]
    null_id_row = (
        compute_importance_scores(docs_df, target_df).where("doc_id IS NULL").first()
    )
    assert (null_id_row.n_features, null_id_row.score, null_id_row.rank) == (
        53,
        None,
        None,
    )


def test_fitted_model_streaming_scores_match_batch_reference(spark, tmp_path):
    rng = random.Random(2)
    config = ResamplingConfig(seed=5)
    vocabulary = generate_random_words(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=25)) for _ in range(40)),
    ]
    target = vocabulary[:9]
    model = fit_importance_model(
        create_documents_df(spark, texts), create_documents_df(spark, target), config
    )

    create_documents_df(spark, texts[:-20]).write.parquet(f"{tmp_path}/delivery")
    scored_df = score_documents(
        spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(f"{tmp_path}/delivery"), model
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/weighed").awaitTermination()
    actual_df = spark.read.parquet(f"{tmp_path}/weighed").drop("n_words")
    assert collect_sorted_rows(actual_df) == [
        row[:4]
        for row in compute_reference_scores(dict(enumerate(texts)), target, config)[
            :-20
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(
            frame(spark, DOCUMENTS_SCHEMA), create_documents_df(spark, ["some words"])
        ).collect()
        == []
    )
