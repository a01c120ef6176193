"""Test each built-in query against a plain Python reference, on the sample tables plus synthetic edge-case rows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from freightpaths.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    get_tokenizer_path,
    tokenize_words,
)
from tests.llm.test_decontamination import WORD_PATTERN
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_substring_dedup import brute_force_removed_positions
from tests.llm.test_tokens import count_greedy_tokens
from tests.support.sql import collect_sorted_rows


def copy_transformed_table(
    source: str | Path, target: Path, name: str, transform
) -> None:
    table = pq.read_table(f"{source}/{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
        target / f"{name}.parquet",
    )


@pytest.fixture(scope="module")
def folder(sample, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd")
    words = generate_random_words(random.Random(1), 300)
    # With three-word shingles, the first pair has a Jaccard similarity of exactly 0.9 and the second is just below.
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(words[start:stop])
            for start, stop in [(0, 102), (0, 92), (150, 252), (150, 241)]
        ),
    ]
    extra_rows = [{"doc_id": 1000 + i, "text": text} for i, text in enumerate(texts)]
    copy_transformed_table(sample, path, "documents", lambda rows: extra_rows + rows)
    copy_transformed_table(
        sample,
        path,
        "benchmark",
        lambda rows: [*rows, {"item_id": rows[0]["item_id"], "text": "Two, words"}],
    )
    copy_transformed_table(
        sample,
        path,
        "embeddings",
        lambda rows: [*rows, {"vec_id": 10**6}, {"vec_id": 10**7, "embedding": [0.0]}],
    )
    return str(path)


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str | None]:
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILE)))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def test_packed_lengths_match_tokenizer_counts(spark, folder, token_ids):
    packed_lengths, free_space = Counter(), {}
    for piece in queries.plan_training_sequences(spark, folder).collect():
        packed_lengths[piece.doc_id] += piece.length
        free_space[piece.sequence_id] = (
            free_space.get(piece.sequence_id, piece.capacity) - piece.length
        )
    assert packed_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert min(free_space.values()) >= 0


def test_exported_token_ids_round_trip_in_document_order(spark, folder, token_ids):
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert collect_sorted_rows(queries.export_token_ids(spark, folder)) == expected


def test_word_piece_counts_match_greedy_tokenization(spark, folder, texts):
    vocab = set(queries.read_vocabulary(get_tokenizer_path(queries.VOCABULARY_FILE)))
    words_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(words),
            sum(count_greedy_tokens(word, vocab, 128) for word in words),
            0,
        )
        for doc_id, words in words_by_doc.items()
    ]
    assert collect_sorted_rows(queries.count_word_pieces(spark, folder)) == expected


def test_duplicate_spans_are_removed_from_later_documents(spark, folder, texts):
    expected = [
        (doc_id, len(removed))
        for doc_id, removed in zip(
            texts, brute_force_removed_positions(list(texts.values()))
        )
    ]
    assert (
        collect_sorted_rows(
            queries.deduplicate_texts(spark, folder).select("doc_id", "removed_words")
        )
        == expected
    )


def test_near_duplicates_cluster_at_90_percent_jaccard_similarity(spark, folder, texts):
    ids = list(texts)
    expected = [
        (ids[i], size, ids[min_index])
        for i, size, min_index, _ in brute_force_clusters(
            list(texts.values()), 3, "0.9"
        )
    ]
    assert (
        collect_sorted_rows(queries.cluster_near_duplicates(spark, folder)) == expected
    )
    assert [min_id for *_, min_id in expected[-4:]] == [
        ids[-4],
        ids[-4],
        ids[-2],
        ids[-1],
    ]


def test_benchmark_overlap_counts_words_in_matching_10_grams(spark, folder, texts):
    ngram_index: dict[tuple, set[str]] = {}
    for item_id, text in collect_sorted_rows(
        pq.read_table(f"{folder}/benchmark.parquet")
    ):
        words = tokenize_words(text, WORD_PATTERN)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + 10]), set()).add(str(item_id))
    expected = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in (
        (doc_id, tuple(tokenize_words(text, WORD_PATTERN)))
        for doc_id, text in texts.items()
    ):
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        items = sorted(
            {item for start, stop in spans for item in ngram_index[words[start:stop]]}
        )
        matched_positions = {i for span in spans for i in range(*span)}
        digest = sha256(",".join(items).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(items),
                digest,
                bool(matched_positions),
            )
        )
    assert (
        collect_sorted_rows(
            queries.measure_benchmark_overlap(spark, folder).drop(
                "longest_match", "hits", "matches"
            )
        )
        == expected
    )


def test_nearest_neighbour_recall_for_every_fiftieth_embedding(spark, folder):
    valid_rows = [
        row
        for row in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
        if any(row["embedding"] or [])
    ]
    ids, vectors = (
        np.array([row[name] for row in valid_rows]) for name in ("vec_id", "embedding")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(ids))
    ground_truth = {
        (ids[i], neighbour)
        for i in np.flatnonzero(ids % 50 == 0)
        for neighbour in ids[np.argsort(-cosines[i])[:5]]
    }
    actual = collect_sorted_rows(
        queries.find_nearest_embeddings(spark, folder).select("query_id", "vec_id")
    )
    assert [query for query, _ in actual] == sorted(query for query, _ in ground_truth)
    assert len(ground_truth.intersection(actual)) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [(queries.predicted_languages, 2, 4), (queries.toxicity_scores, 1, 3)],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample, tmp_path, query, fold, folds
):
    def is_held_out(row) -> bool:
        return crc32(str(row["doc_id"]).encode()) % folds == fold

    def corrupt_held_out_labels(rows: list[dict]) -> list[dict]:
        return [
            (
                row | {"lang": "xx", "toxic": 1 - row.get("toxic", 0)}
                if is_held_out(row)
                else row
            )
            for row in rows
        ]

    for name in ("documents", "labels"):
        copy_transformed_table(sample, tmp_path, name, corrupt_held_out_labels)
    baseline = query(spark, sample).toArrow()
    assert all(row["held_out"] == is_held_out(row) for row in baseline.to_pylist())
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        baseline
    )
