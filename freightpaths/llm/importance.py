"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

The corpus and the target are both modelled as bags of hashed word n-grams. A document's weight is
the target-to-corpus log-likelihood ratio of its n-grams. Adding Gumbel noise and taking the top k
samples without replacement in proportion to the likelihood ratio.

N-grams are never materialized as strings. Words are joined by single spaces and scanned once to
compute prefix CRCs, and each n-gram's CRC is derived from two prefixes. Texts are read once and
never shuffled; only their bucket indices are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.prefix_crc import RunningCrc, CrcShiftTables
from freightpaths.llm.support.arrays import (
    Batches,
    lengths_to_bounds,
    column_to_numpy,
    pack_ragged,
    row_sums,
    rebatch_by_text_size,
    unpack_ragged,
)
from freightpaths.llm.support.tables import join_with_prefilter, deduplicate_by_id
from freightpaths.llm.support.words import ALPHANUMERIC, Words
from freightpaths.runtime.order_statistics import with_positions
from freightpaths.runtime.stage import store
from freightpaths.runtime.workspace import workspace

#: Maximum number of hash buckets. For each bucket, a count is collected and a log ratio is broadcast.
MAX_BUCKETS = 1 << 20

_SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature hashing and sampling settings."""

    #: Maximum n-gram length. Features are all word n-grams of length 1 up to this value.
    max_ngram: int = 2
    buckets: int = 10_000
    #: Shorter documents are scored and included in corpus statistics, but are never sampled.
    min_words: int = 20
    #: Fraction of eligible documents to sample. The sample size is rounded down.
    share: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_ngram < 1:
            raise ValueError("a feature has at least one word")
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"there must be 1 to {MAX_BUCKETS} buckets")
        if not 0 <= self.share <= 1:
            raise ValueError("the share must lie between 0 and 1")

    @property
    def bucket_type(self) -> str:
        """The smallest supported dtype that can hold the bucket indices."""
        return "<u2" if self.buckets <= 1 << 16 else "<u4"


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket target-to-corpus log ratios, scaled by 1000, and the settings used to hash features."""

    gains: np.ndarray
    settings: ResamplingConfig


def resample(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the documents sampled by :func:`compute_importance_scores`, with all columns and their sample ``rank``."""
    docs = deduplicate_by_id(docs.drop("rank"))
    sampled = store(
        compute_importance_scores(docs, target, settings)
        .where("rank IS NOT NULL")
        .select("doc_id", "rank")
    )
    return join_with_prefilter(
        docs.selectExpr("doc_id", "struct(*) AS row"), sampled, "doc_id"
    ).select("row.*", "rank")


def compute_importance_scores(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each document.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``weight`` sums the log ratio of each feature's frequency in the ``text`` of ``target`` to its
    frequency in ``docs``. Both use add-one smoothing per bucket, and each log ratio is scaled by
    1000 and rounded down. ``score`` adds Gumbel noise that depends only on the seed and the id.
    ``rank`` orders sampled documents by descending score, then ascending id, and is null otherwise.

    Null texts and texts without words have weight 0, and long texts are not truncated. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id get a weight but no score and
    are never sampled. Target rows are not deduplicated, and an empty target gives a uniform
    distribution. Other columns are ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession) as work:
        hashed_df = work.step(
            hash_ngrams(deduplicate_by_id(docs.select("doc_id", "text")), settings)
        ).frame
        return _sample_gumbel_top_k(
            work.step(
                _compute_weights(hashed_df, _fit(hashed_df, target, settings))
            ).frame,
            settings,
        )


def fit_importance_model(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> ImportanceModel:
    """Fit the same model as :func:`compute_importance_scores`, for scoring new documents later."""
    return _fit(
        hash_ngrams(deduplicate_by_id(docs.select("doc_id", "text")), settings),
        target,
        settings,
    )


def score_documents(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` per row, using a fitted model.

    Scores are comparable with those of the fitted corpus. To extend its sample to a new batch, keep
    the rows that meet ``min_words`` and score at least the lowest sampled score. Rows are handled as
    in :func:`compute_importance_scores`, but without deduplication. Nothing is shuffled or
    persisted, and ``docs`` may be a streaming DataFrame.
    """
    return _compute_weights(hash_ngrams(docs, model.settings), model).selectExpr(
        "*", _gumbel_score_expr(model.settings)
    )


def hash_ngrams(docs: DataFrame, settings: ResamplingConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and packed feature ``buckets`` (CRC-32 modulo the bucket count)."""

    def hash_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        shift_tables = CrcShiftTables()
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            crcs, bounds = compute_ngram_crcs(words, settings.max_ngram, shift_tables)
            buckets = pack_ragged(
                (crcs % np.uint32(settings.buckets)).astype(settings.bucket_type),
                bounds,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, "buckets": buckets}
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts_df.mapInArrow(hash_texts, "doc_id long, n_words long, buckets binary")


def compute_ngram_crcs(
    words: Words, max_ngram: int, shift_tables: CrcShiftTables
) -> tuple[np.ndarray, np.ndarray]:
    """Return the CRC-32 of each text's space-joined n-grams of up to ``max_ngram`` words, as a ragged array."""
    word_lengths = words.ends - words.starts
    ends = np.cumsum(word_lengths + 1) - 1
    starts = ends - word_lengths
    word_bytes = (
        words.data.tobytes().translate(_SEPARATOR_TO_SPACE_TABLE).replace(b" ", b"")
    )
    running_crc = RunningCrc(
        np.insert(
            np.frombuffer(word_bytes, np.uint8), np.cumsum(word_lengths), ord(" ")
        ),
        shift_tables,
    )
    start_crcs = running_crc.prefixes(starts)
    end_crcs = running_crc.prefixes(ends)

    # Count the n-grams that start at each word; they are stored contiguously.
    ngram_counts = np.minimum(
        words.bounds[1:].repeat(words.counts) - np.arange(len(word_lengths)), max_ngram
    )
    offsets = lengths_to_bounds(ngram_counts)
    crcs = np.empty(offsets[-1], np.uint32)
    for word_offset in range(max_ngram):
        first = np.flatnonzero(ngram_counts > word_offset)
        last = first + word_offset
        crcs[offsets[first] + word_offset] = running_crc.between(
            start_crcs[first], end_crcs[last], ends[last] - starts[first]
        )
    return crcs, offsets[words.bounds]


def _fit(
    hashed_df: DataFrame, target: DataFrame, settings: ResamplingConfig
) -> ImportanceModel:
    hashed_target_df = hash_ngrams(
        target.selectExpr("NULL AS doc_id", "text"), settings
    )
    return ImportanceModel(
        _compute_log_ratios(
            _count_bucket_features(hashed_df, settings),
            _count_bucket_features(hashed_target_df, settings),
        ),
        settings,
    )


def _compute_weights(hashed_df: DataFrame, model: ImportanceModel) -> DataFrame:
    log_ratios = hashed_df.sparkSession.sparkContext.broadcast(model.gains)
    bucket_type = model.settings.bucket_type

    def sum_log_ratios(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bounds = unpack_ragged(batch["buckets"], bucket_type)
            columns = (
                batch["doc_id"],
                batch["n_words"],
                np.diff(bounds),
                row_sums(log_ratios.value[buckets], bounds),
            )
            yield pa.record_batch(
                list(columns), ["doc_id", "n_words", "n_features", "weight"]
            )

    return hashed_df.mapInArrow(
        sum_log_ratios, "doc_id long, n_words long, n_features long, weight long"
    )


def _gumbel_score_expr(settings: ResamplingConfig) -> str:
    hash_expr = (
        f"bigint(conv(left(sha2(concat('{settings.seed}:', doc_id), 256), 8), 16, 10))"
    )
    return f"weight + floor(-1000 * ln(-ln(({hash_expr} + 0.5D) / {1 << 32}))) AS score"


def _count_bucket_features(
    hashed_df: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Count features per bucket, pre-aggregating in each task so frequent words do not become hot keys."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                unpack_ragged(batch["buckets"], settings.bucket_type)[0],
                minlength=settings.buckets,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    partial_counts_df = hashed_df.select("buckets").mapInArrow(
        count_partition, "bucket long, features long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(*exprs("sum(features) AS features"))
        .toArrow()
    )
    counts = np.zeros(settings.buckets, np.int64)
    counts[column_to_numpy(totals, "bucket")] = column_to_numpy(totals, "features")
    return counts


def _compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return per-bucket log ratios, scaled by 1000 and rounded down so weights sum exactly in any order."""
    ratios = (
        (target_counts + 1.0)
        * (corpus_counts.sum() + len(corpus_counts))
        / ((corpus_counts + 1.0) * (target_counts.sum() + len(target_counts)))
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int32)


def _sample_gumbel_top_k(
    weighted_df: DataFrame, settings: ResamplingConfig
) -> DataFrame:
    """Add Gumbel noise and rank. The sample grows with the corpus, so ranking is range-partitioned across tasks."""
    scored_df = weighted_df.selectExpr(
        "*",
        _gumbel_score_expr(settings),
        "-score AS shortfall",
        f"n_words >= {settings.min_words} AND doc_id IS NOT NULL AS eligible",
    )
    fraction = Fraction(settings.share).limit_denominator(1_000_000)
    is_sampled = f"eligible AND position <= group_size * {fraction.numerator} DIV {fraction.denominator}"
    return with_positions(scored_df, ["eligible"], ["shortfall", "doc_id"]).selectExpr(
        "doc_id",
        "n_features",
        "weight",
        "score",
        f"IF({is_sampled}, position, NULL) AS rank",
        "n_words",
    )
