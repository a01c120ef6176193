"""Toxicity scoring with a convolutional text classifier over hashed word embeddings.

Each word is hashed to four rows of an embedding table: two for the whole word, and one each for a
short and a long stem, so unseen forms of a known insult still match. Filters of several widths are
convolved over the full text. K-max pooling keeps each filter's top activations, which distinguishes
an isolated word from sustained abuse, and a linear layer maps them to a logit.

The embeddings have a static channel alongside the trainable one: each row's log-odds of occurring
in toxic text. This lets max pooling select the few offending words in a long document from the first
step. During training, a document's own words are excluded from its log-odds to prevent target leakage.

The logit threshold is calibrated per language, and the language is detected from the text.

Fitting uses every labelled text. Spark computes the log-odds over all of them, trains a replica of
the network on each shard, and averages the replicas' parameters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightpaths.llm.language import LanguageModel
from freightpaths.llm.support.arrays import (
    Batches,
    lengths_to_bounds,
    column_to_numpy,
    concat_ranges,
    rebatch_by_text_size,
)
from freightpaths.llm.support.sums import (
    TERMS_SCHEMA,
    accumulate_terms,
    broadcast_compressed,
    to_sparse_terms,
)
from freightpaths.llm.support.tables import join_with_prefilter
from freightpaths.llm.support.training import Adam, sigmoid
from freightpaths.llm.support.words import ALPHANUMERIC, Words
from freightpaths.runtime.stage import Stage
from freightpaths.runtime.workspace import Workspace, workspace

#: Scores are scaled so that each language's calibrated threshold maps to this value.
DECISION_SCORE = 0.7
FILTER_WIDTHS = (1, 2, 3)
#: Target bytes of training text per network replica.
SHARD_BYTES = 8 << 20

_FILTERS_PER_WIDTH = 8
_PEAKS = 3
_STEM_BYTES = (4, 7)
_VIEWS, _ROW_BITS = 2 + len(_STEM_BYTES), 19
_TRAINED_DIMENSIONS = 3
# A word vector holds each view's log-odds, the minimum over the two whole-word views, and the trainable embedding.
_DIMENSIONS = _VIEWS + 1 + _TRAINED_DIMENSIONS
_MARGIN = max(FILTER_WIDTHS) - 1
# Pseudocount that shrinks each row's log-odds towards zero.
_PRIOR_SMOOTHING = 4.0
# Embeddings of less frequent rows are frozen, since they would only overfit to their documents.
_MIN_OCCURRENCES = 10
_BATCH, _EMBEDDING_RATE = 32, 0.3
# Per-text overhead used when sizing shards, so that shards of short texts are also bounded.
_TEXT_BYTES = 256
# Bin width of the logit histogram used for calibration.
_LOGIT_STEP = 1 / 256


@dataclass(frozen=True)
class TextCNN:
    """Text classifier. ``table`` holds log-odds and trainable embeddings; narrow ``filters`` are zero-padded."""

    table: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def convolve(
        self, embeddings: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convolve embeddings of shape [view, word, dimension] and return the windows, activations and text bounds.

        Texts are zero-padded on both sides, so even an empty text has windows.
        """
        bounds = lengths_to_bounds(counts + 2 * _MARGIN)
        log_odds = embeddings[:, :, 0]
        vectors = np.zeros((bounds[-1] + _MARGIN, _DIMENSIONS), np.float32)
        vectors[concat_ranges(bounds[:-1] + _MARGIN, counts)] = np.column_stack(
            [log_odds.T, log_odds[:2].min(axis=0), embeddings.sum(axis=0)[:, 1:]]
        )
        windows = np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), self.filters.shape[1])[::_DIMENSIONS]
        )
        activations = self.filters @ windows.T
        # Mask windows that start in the trailing padding, since they would overlap the next text.
        activations[:, bounds[1:, None] - np.arange(1, _MARGIN + 1)] = -np.inf
        return windows, activations, bounds

    def features(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled activations after bias and ReLU, still shaped [text, rank, filter], and each text's logit."""
        features = np.maximum(pooled + self.bias, 0)
        return features, (features * self.weights).sum(axis=(1, 2)) + self.intercept

    def logits(self, embeddings: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Run the forward pass and return each text's logit."""
        return self.features(_k_max_pool(*self.convolve(embeddings, counts)[1:]))[1]


@dataclass(frozen=True)
class ToxicityModel:
    """A network with per-language logit thresholds, above which a text is more likely toxic than not."""

    network: TextCNN
    languages: LanguageModel
    thresholds: np.ndarray
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    languages: LanguageModel,
    steps: int = 300,
    calibration_fraction: float = 0.2,
) -> ToxicityModel:
    """Train on the full text of every document in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels and texts are ignored, and texts are deduplicated. Unless both classes are present,
    the model returns a constant score.

    The network is first warmed up on one shard for at least ``steps`` steps. Each shard then trains on
    all of its texts from that shared initialisation, which keeps the replicas close enough to average.

    Thresholds are calibrated on about ``calibration_fraction`` of the texts, held out from training
    the network. If either class would be missing from a split, all texts are used for both.
    """
    network = _init_network(np.random.default_rng(0))
    num_languages = max(len(languages.languages), 1)
    with workspace(docs.sparkSession) as work:
        examples = _prepare_examples(work, docs, labels, calibration_fraction)
        class_counts = np.array(
            [examples.metrics[f"texts_{label}"] for label in (0, 1)]
        )
        holdout_counts = np.array(
            [examples.metrics[f"spared_{label}"] for label in (0, 1)]
        )
        if not class_counts.all():
            network.weights[:], network.intercept[:] = 0, 4 if class_counts[1] else -4
            return ToxicityModel(network, languages, np.zeros(num_languages), 1.0)

        counts = _count_words(work, examples.frame)
        network.table[:, 0] = _log_odds(counts, _prior(counts))
        train_set = holdout_set = examples.frame
        if holdout_counts.all() and (class_counts - holdout_counts).all():
            train_set, holdout_set, class_counts = (
                train_set.where("NOT spare"),
                holdout_set.where("spare"),
                class_counts - holdout_counts,
            )
        num_shards = ceil(
            (examples.metrics["text_bytes"] + _TEXT_BYTES * examples.rows) / SHARD_BYTES
        )
        sharded = _assign_shards(train_set, class_counts, num_shards)
        first_shard, num_nonempty_shards = sharded.selectExpr(
            "min(shard)", "count(DISTINCT shard)"
        ).first()
        _train_and_average(
            work, network, counts, sharded.where(f"shard = {first_shard}"), 1, steps
        )
        if num_nonempty_shards > 1:
            _train_and_average(work, network, counts, sharded, num_nonempty_shards, 1)

        histogram = _count_logits(work, network, counts, holdout_set, languages)
    logit, toxic, language, weight = (
        column_to_numpy(histogram, name) for name in histogram.column_names
    )
    return ToxicityModel(
        network, languages, *calibrate(logit, toxic, language, num_languages, weight)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when ``score >= DECISION_SCORE``.

    Scoring uses only the text, without truncation; null is treated as empty. Existing columns with
    these two names are replaced and all others are preserved. Each row, including duplicates, is
    scored independently without a shuffle. Empty input returns no rows.
    """
    params_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model.network))
    languages = model.languages
    thresholds = model.thresholds
    slope = model.slope

    def score_batch(texts: pa.Array) -> pa.Array:
        network = TextCNN(**params_broadcast.value)
        margins = [np.zeros(0)]
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
            words = Words.of(batch["text"], ALPHANUMERIC)
            logits = network.logits(
                network.table.take(_embedding_indices(words), axis=0), words.counts
            )
            margins.append(
                logits - thresholds[_predict_language_ids(languages, batch["text"])]
            )
        return pa.array(
            sigmoid(
                slope * np.concatenate(margins)
                + np.log(DECISION_SCORE / (1 - DECISION_SCORE))
            )
        )

    scored = docs.withColumn(
        "score",
        F.arrow_udf(score_batch, "double").asNondeterministic()(
            F.col("text").cast("string")
        ),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_SCORE).cast("int")
    )


def calibrate(
    logits: np.ndarray,
    toxic: np.ndarray,
    language: np.ndarray,
    languages: int,
    weight: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit per-language thresholds and a shared slope using Platt scaling with an offset per language.

    A ridge penalty keeps languages with few examples close to the global threshold.
    """
    design = np.column_stack(
        [logits, np.ones(len(logits)), np.eye(languages)[language]]
    )
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probability = sigmoid(design @ coefs)
        hessian = design.T * (
            weight * probability * (1 - probability)
        ) @ design + np.eye(len(coefs))
        coefs -= 0.5 * np.linalg.solve(
            hessian, design.T @ (weight * (probability - toxic)) + coefs
        )
    slope = max(float(coefs[0]), 1e-3)
    return -(coefs[1] + coefs[2:]) / slope, slope


def _prepare_examples(
    work: Workspace, docs: DataFrame, labels: DataFrame, share: float
) -> Stage:
    """Return distinct (``text``, ``toxic``) pairs with a ``text_hash`` and a calibration holdout flag, ``spare``.

    Deduplication uses hashes, so the texts themselves are shuffled only once.
    """
    labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where("toxic IN (0, 1)")
    docs = docs.where("text IS NOT NULL").selectExpr("doc_id", "string(text) AS text")
    keyed_docs = docs.selectExpr(
        "*", "struct(doc_id, xxhash64(text) AS text_hash) AS row_key"
    )
    deduplicated_keys = work.step(
        keyed_docs.join(labels, "doc_id")
        .groupBy("row_key.text_hash")
        .agg(F.min("row_key").alias("row_key"), F.collect_set("toxic").alias("labels"))
    )
    return work.step(
        join_with_prefilter(keyed_docs.drop("doc_id"), deduplicated_keys, "row_key")
        .dropDuplicates(["row_key"])
        .selectExpr("text", "text_hash", "explode(labels) AS toxic")
        .withColumn(
            "spare", F.pmod(F.xxhash64("text_hash"), F.lit(1 << 20)) < share * (1 << 20)
        ),
        text_bytes="sum(octet_length(text))",
        **{f"texts_{label}": f"count_if(toxic = {label})" for label in (0, 1)},
        **{
            f"spared_{label}": f"count_if(toxic = {label} AND spare)"
            for label in (0, 1)
        },
    )


def _count_words(work: Workspace, examples: DataFrame) -> np.ndarray:
    """Count occurrences of each embedding row over the distinct words of each text, with shape [label, row]."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        labelled_indices = (
            pair
            for batch in rebatch_by_text_size(batches)
            for pair in zip(
                _embedding_indices_by_text(batch["text"]),
                column_to_numpy(batch, "toxic"),
            )
        )
        yield from to_sparse_terms([_count_occurrences(labelled_indices)]).to_batches()

    counts = _count_occurrences([])
    accumulate_terms(work, examples.mapInArrow(count_partition, TERMS_SCHEMA), [counts])
    return counts


def _assign_shards(
    examples: DataFrame, class_counts: np.ndarray, num_shards: int
) -> DataFrame:
    """Assign each example a ``shard``, replicating examples of any class too small to cover all shards."""
    clean_copies, toxic_copies = (
        min(ceil(num_shards * _BATCH / count), num_shards) for count in class_counts
    )
    copy_expr = (
        f"explode(sequence(1, IF(toxic = 1, {toxic_copies}, {clean_copies}))) AS copy"
    )
    shard_expr = f"(pmod(text_hash, {num_shards}) + copy) % {num_shards} AS shard"
    return examples.selectExpr("*", copy_expr).selectExpr(
        "text", "text_hash", "toxic", shard_expr
    )


def _train_and_average(
    work: Workspace,
    network: TextCNN,
    counts: np.ndarray,
    sharded: DataFrame,
    num_shards: int,
    steps: int,
) -> None:
    """Train one replica per shard and update ``network`` in place to the mean of their parameters."""
    load_replica = broadcast_compressed(sharded.sparkSession, (network, counts))

    def train_shard(shard: pa.Table) -> pa.Table:
        (replica, occurrences), shard = load_replica(), shard.sort_by(
            [("text_hash", "ascending"), ("toxic", "ascending")]
        )
        initial_params = [param.copy() for param in vars(replica).values()]
        text_batches = [
            batch["text"] for batch in rebatch_by_text_size(shard.to_batches())
        ]
        corpus = _TrainingTexts(
            text_batches, column_to_numpy(shard, "toxic"), replica.table, occurrences
        )
        _train(
            replica,
            corpus,
            np.arange(len(shard)),
            steps,
            np.random.default_rng(shard["shard"][0].as_py()),
        )
        return to_sparse_terms(
            np.subtract(updated, initial, out=initial)
            for updated, initial in zip(vars(replica).values(), initial_params)
        )

    accumulate_terms(
        work,
        sharded.groupBy("shard").applyInArrow(train_shard, TERMS_SCHEMA),
        list(vars(network).values()),
        1 / num_shards,
    )


def _count_logits(
    work: Workspace,
    network: TextCNN,
    counts: np.ndarray,
    examples: DataFrame,
    languages: LanguageModel,
) -> pa.Table:
    """Return the ``count`` of examples grouped by binned ``logit``, ``toxic`` and ``language``."""
    load_replica = broadcast_compressed(examples.sparkSession, (network, counts))

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        replica, occurrences = load_replica()
        for batch in filter(len, batches):
            slices = list(rebatch_by_text_size([batch]))
            corpus = _TrainingTexts(
                [rows["text"] for rows in slices],
                column_to_numpy(batch, "toxic"),
                replica.table,
                occurrences,
            )
            for rows, bounds in zip(
                slices,
                pairwise(lengths_to_bounds(np.array([len(rows) for rows in slices]))),
            ):
                logits = (
                    np.rint(
                        replica.logits(*corpus.embed(np.arange(*bounds))[1:])
                        / _LOGIT_STEP
                    )
                    * _LOGIT_STEP
                )
                language = _predict_language_ids(languages, rows["text"])
                yield pa.record_batch(
                    {"logit": logits, "toxic": rows["toxic"], "language": language}
                )

    scored = examples.mapInArrow(
        score_partition, "logit double, toxic int, language long"
    )
    histogram = work.step(scored.groupBy(*scored.columns).count()).frame.toArrow()
    return histogram.sort_by([(name, "ascending") for name in scored.columns])


def _predict_language_ids(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    return (
        model.probabilities(texts).argmax(axis=1)
        if len(model.languages) > 1
        else np.zeros(len(texts), int)
    )


def _embedding_indices(words: Words) -> np.ndarray:
    """Return embedding row indices with shape [view, word]. Each view uses a separate range of the table."""
    word_hashes = words.hashes()
    lengths = words.ends - words.starts
    views = (
        word_hashes,
        word_hashes >> 32,
        *(
            words.hash_bytes(words.starts, np.minimum(lengths, stem_bytes))
            for stem_bytes in _STEM_BYTES
        ),
    )
    rows = (np.stack(views) & (1 << _ROW_BITS) - 1).astype(np.int32)
    return rows + (np.arange(_VIEWS, dtype=np.int32)[:, None] << _ROW_BITS)


def _k_max_pool(activations: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each filter's top-k activations in ascending order, with shape [text, rank, filter]."""
    top_k = [
        np.partition(segment, -_PEAKS, axis=1)[:, -_PEAKS:].T.copy()
        for segment in np.hsplit(activations, bounds[1:-1])
    ]
    return np.sort(top_k, axis=1)


def _filter_mask() -> np.ndarray:
    """Return a mask of the weights that lie within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return np.arange(max(FILTER_WIDTHS) * _DIMENSIONS) < widths[:, None] * _DIMENSIONS


def _init_network(rng: np.random.Generator) -> TextCNN:
    """Initialise a network with random filters, except for one identity filter per log-odds feature."""
    mask = _filter_mask()
    filters = rng.normal(0, 0.1, mask.shape) * mask
    weights = rng.normal(0, 0.05, (_PEAKS, len(mask)))
    odds_indices = np.arange(_VIEWS + 1)
    filters[odds_indices], weights[:, odds_indices] = (
        np.eye(mask.shape[1])[odds_indices],
        0.2,
    )
    table = np.zeros((_VIEWS << _ROW_BITS, 1 + _TRAINED_DIMENSIONS), np.float32)
    return TextCNN(
        table,
        filters.astype(np.float32),
        np.zeros(len(mask)),
        weights,
        np.full(1, -4.0),
    )


def _embedding_indices_by_text(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts, ALPHANUMERIC)
    rows = _embedding_indices(words)
    return [rows[:, start:stop] for start, stop in pairwise(words.bounds)]


def _distinct_word_indices(rows: np.ndarray) -> np.ndarray:
    return rows[
        :, np.unique(rows[0].astype(np.int64) << 32 | rows[1], return_index=True)[1]
    ].ravel()


def _count_occurrences(
    labelled_indices: Iterable[tuple[np.ndarray, int]],
) -> np.ndarray:
    counts = np.zeros((2, _VIEWS << _ROW_BITS), np.float32)
    for rows, label in labelled_indices:
        np.add.at(counts[label], _distinct_word_indices(rows), np.float32(1))
    return counts


def _prior(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=1, keepdims=True) + 1
    return _PRIOR_SMOOTHING * totals / totals.sum()


def _log_odds(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return np.log((1 + counts[1] / prior[1]) / (1 + counts[0] / prior[0]))


class _TrainingTexts:
    """Texts stored as embedding indices with leave-one-out log-odds. Writes the corpus log-odds into ``table``.

    ``counts`` holds occurrence counts for the full corpus; by default it is computed from these texts alone.
    """

    def __init__(
        self,
        text_batches: Sequence[pa.Array],
        toxic: np.ndarray,
        table: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> None:
        self.toxic = toxic
        self._table = table
        self._odds = []
        self._rows = [
            rows for texts in text_batches for rows in _embedding_indices_by_text(texts)
        ]
        counts = (
            _count_occurrences(zip(self._rows, toxic)) if counts is None else counts
        )
        prior = _prior(counts)
        table[:, 0], self.trainable = (
            _log_odds(counts, prior),
            counts.sum(axis=0) >= _MIN_OCCURRENCES,
        )
        for rows, label in zip(self._rows, toxic):
            word_indices = _distinct_word_indices(rows)
            original_counts = counts[label, word_indices]
            np.subtract.at(counts[label], word_indices, np.float32(1))
            self._odds.append(
                _log_odds(counts.take(rows, axis=1), prior).astype(np.float16)
            )
            counts[label, word_indices] = original_counts

    def embed(
        self, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding indices, embeddings and word counts for the given texts."""
        rows = np.hstack([self._rows[i] for i in text_indices])
        embeddings = self._table.take(rows, axis=0)
        embeddings[:, :, 0] = np.hstack([self._odds[i] for i in text_indices])
        return (
            rows,
            embeddings,
            np.array([self._rows[i].shape[1] for i in text_indices]),
        )


def _train(
    network: TextCNN,
    corpus: _TrainingTexts,
    train_indices: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy for ``steps`` steps, or more if needed to cover every text in ``train_indices``.

    Because of max pooling, gradients only reach the words in each filter's top-k windows.
    """
    indices_by_label = [
        indices
        for label in (0, 1)
        if len(indices := train_indices[corpus.toxic[train_indices] == label])
    ]
    steps, mask = (
        max(steps, ceil(max(map(len, indices_by_label)) / (_BATCH // 2))),
        _filter_mask(),
    )
    optimiser = Adam(
        [network.filters, network.bias, network.weights, network.intercept],
        rate=0.03,
        steps=steps,
    )

    def sample_batches(indices: np.ndarray) -> np.ndarray:
        epochs = [
            rng.permutation(indices)
            for _ in range(ceil(steps * (_BATCH // 2) / len(indices)))
        ]
        return np.resize(epochs, (steps, _BATCH // 2))

    for batch_indices in np.hstack(
        [sample_batches(indices) for indices in indices_by_label]
    ):
        rows, embeddings, counts = corpus.embed(batch_indices)
        windows, activations, bounds = network.convolve(embeddings, counts)
        pooled = _k_max_pool(activations, bounds)
        features, logits = network.features(pooled)
        logit_grad = (sigmoid(logits) - corpus.toxic[batch_indices]) / len(
            batch_indices
        )
        feature_grad = logit_grad[:, None, None] * network.weights * (features > 0)
        activations_by_text = np.hsplit(activations, bounds[1:-1])
        pool_indices = np.stack(
            [
                (segment == top_k[:, :, None]).argmax(axis=2)
                for segment, top_k in zip(activations_by_text, pooled)
            ]
        )

        word_positions = (
            pool_indices[..., None] - _MARGIN + np.arange(max(FILTER_WIDTHS))
        )
        in_bounds = (word_positions >= 0) & (
            word_positions < counts.reshape(-1, 1, 1, 1)
        )
        embedding_filters = network.filters.reshape(len(mask), -1, _DIMENSIONS)[
            :, :, -_TRAINED_DIMENSIONS:
        ]
        embedding_grad = (feature_grad[..., None, None] * embedding_filters)[in_bounds]
        for active_rows in rows[
            :,
            (word_positions + lengths_to_bounds(counts)[:-1].reshape(-1, 1, 1, 1))[
                in_bounds
            ],
        ]:
            update = (
                _EMBEDDING_RATE * embedding_grad * corpus.trainable[active_rows, None]
            )
            np.subtract.at(network.table[:, 1:], active_rows, update.astype(np.float32))

        filter_grad = (
            np.einsum(
                "trf,trfd->fd",
                feature_grad,
                windows[bounds[:-1, None, None] + pool_indices],
            )
            * mask
        )
        weight_grad = np.tensordot(logit_grad, features, 1)
        optimiser.step(
            [
                filter_grad,
                feature_grad.sum(axis=(0, 1)),
                weight_grad,
                logit_grad.sum(keepdims=True),
            ]
        )
