"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window of UTF-8 bytes. Max pooling gives
one feature per filter, and a softmax layer maps the features to language probabilities. Each text
is split into windows that cover all of its bytes, and their log-probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightpaths.llm.support.arrays import (
    lengths_to_bounds,
    row_indices,
    concat_ranges,
    rebatch_by_text_size,
    unpack_ragged,
)
from freightpaths.llm.support.training import Adam, sample_balanced, log_softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128

_SPACE = ord(" ")
# Normalize model input: lowercase A-Z and replace non-letter ASCII bytes with spaces.
_NORMALIZATION_TABLE = np.array(
    [b if b >= 0x80 else b | 0x20 if chr(b).isalpha() else _SPACE for b in range(256)],
    np.uint8,
)
_INFERENCE_BATCH_SIZE = 64
_TRAIN_BATCH_SIZE = 48


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. ``filters[i][offset, byte]`` holds the weights of all filters of the ``i``-th width."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Convolve windows of shape [position, window], yielding a [position, window, filter] feature map per width."""
        for filter_bank in self.filters:
            n_positions = len(windows) - len(filter_bank) + 1
            feature_map = filter_bank[0].take(windows[:n_positions], axis=0)
            for offset in range(1, len(filter_bank)):
                feature_map += filter_bank[offset].take(
                    windows[offset : offset + n_positions], axis=0
                )
            yield feature_map

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ReLU features and log-probabilities from its max-pooled activations."""
        features = np.maximum(pooled + self.bias, 0)
        return features, log_softmax(
            np.einsum("wf,fl->wl", features, self.weights) + self.intercept
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities for each text, weighting windows by their non-space bytes after normalization."""
        data, offsets = unpack_ragged(texts)
        normalized = _normalize_bytes(data)
        stride = WINDOW_BYTES - max(map(len, self.filters)) + 1
        window_counts = np.maximum(-(-np.diff(offsets) // stride), 1)
        text_indices = row_indices(window_counts)
        starts = offsets[text_indices] + stride * concat_ranges(0, window_counts)
        ends = offsets[text_indices + 1]

        log_probs = np.empty((len(text_indices), len(self.languages)))
        letter_counts = np.empty((len(text_indices), 1))
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(
                normalized, starts[batch_slice], ends[batch_slice]
            )
            log_probs[batch_slice] = self.classify(
                np.hstack(
                    [feature_map.max(axis=0) for feature_map in self.responses(windows)]
                )
            )[1]
            letter_counts[batch_slice, 0] = (windows != _SPACE).sum(axis=0)
        weighted_sum, total_weight = (
            np.add.reduceat(values, lengths_to_bounds(window_counts)[:-1])
            for values in (log_probs * letter_counts, letter_counts)
        )
        return np.exp(log_softmax(weighted_sum / np.maximum(total_weight, 1)))


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8000,
    windows_per_text: int = 12,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 16,
    steps: int = 900,
) -> LanguageModel:
    """Train on at most ``max_documents`` rows of ``doc_id``, ``text`` and ``lang``.

    The executors sample ``windows_per_text`` random windows from across each text, so these two
    parameters bound the collected sample regardless of text length. Rows with no language label or
    no letters are ignored. If no rows remain, the model has no languages.
    """
    start_expr = f"1 + int(pmod(xxhash64(text_hash, draw), greatest(length(bytes) - {WINDOW_BYTES} + 1, 1)))"
    windows_expr = f"transform(sequence(1, {windows_per_text}), draw -> substr(bytes, {start_expr}, {WINDOW_BYTES})) AS windows"
    examples_df = (
        labelled_docs.where(has_letter(F.col("text")))
        .selectExpr(
            "doc_id",
            "string(lang) AS lang",
            "binary(string(text)) AS bytes",
            "xxhash64(text) AS text_hash",
        )
        .selectExpr("* EXCEPT (bytes)", windows_expr)
    )
    sample = sample_balanced(examples_df, "lang", max_documents).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in ("draw", "text_hash", "lang")]
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(0)
    n_features = len(widths) * filters
    model = LanguageModel(
        tuple(languages),
        tuple(
            rng.normal(0, 0.05, (width, 256, filters)).astype(np.float32)
            for width in widths
        ),
        np.zeros(n_features),
        rng.normal(0, n_features**-0.5, (n_features, len(languages))),
        np.zeros(len(languages)),
    )
    if len(languages) > 1:
        _train(
            model,
            sample["windows"].combine_chunks().flatten(),
            labels.repeat(windows_per_text),
            steps,
            rng,
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, replacing those columns if present.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties are broken by language name. Each row is classified independently
    on its full text, with no deduplication or shuffle. Empty input returns no rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(texts.is_valid())
        if model.languages and len(valid_indices):
            batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
            probabilities = np.vstack(
                [model.probabilities(batch["text"]) for batch in batches]
            )[valid_indices]
            label_indices[valid_indices], scores[valid_indices] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predicted_languages = pa.array(
            np.array([*model.languages, UNDETERMINED], object)[label_indices],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, scores], ["lang_pred", "score"]
        )

    # Mark the UDF nondeterministic so a filter on its result does not make Spark run inference twice.
    predict_udf = F.arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    input_df = docs.drop("lang_pred", "score")
    prediction = predict_udf(
        F.when(has_letter(F.col("text")), F.col("text").cast("string"))
    )
    return input_df.select(
        F.struct("*").alias("row"), prediction.alias("found")
    ).select("row.*", "found.*")


def filter_by_predicted_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return unmodified rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

    Raises ``ValueError`` if the model does not support a requested language, since texts in that
    language would otherwise be silently dropped.
    """
    allowed_languages = model.languages if languages is None else languages
    if unsupported := sorted(set(allowed_languages) - set(model.languages)):
        raise ValueError(
            f"the model knows {list(model.languages)}, but not {unsupported}"
        )
    predictions_df = identify_languages(
        docs.selectExpr("struct(*) AS doc", "text"), model
    )
    return predictions_df.where(
        F.col("lang_pred").isin(list(allowed_languages)) & (F.col("score") >= min_score)
    ).select("doc.*")


def has_letter(text: Column) -> Column:
    """Check whether the text contains a Unicode letter, which language identification requires."""
    return text.rlike(r"\p{L}")


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Normalize bytes for model input and append a space to use for padding."""
    return np.frombuffer(
        data.tobytes().translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    )


def _extract_windows(
    normalized: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the windows at ``starts`` with shape [position, window], padded with spaces from ``ends`` onward."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return normalized[np.where(positions < ends, positions, -1)].astype(np.intp)


def _train(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy on random windows. About half are truncated to simulate short texts."""
    data, offsets = unpack_ragged(texts)
    normalized = _normalize_bytes(data)
    optimizer = Adam(
        [*model.filters, model.bias, model.weights, model.intercept],
        rate=0.03,
        steps=steps,
    )
    for _ in range(steps):
        text_indices = rng.integers(len(labels), size=_TRAIN_BATCH_SIZE)
        lengths = np.minimum(
            rng.integers(16, 2 * WINDOW_BYTES, _TRAIN_BATCH_SIZE), WINDOW_BYTES
        )
        starts = rng.integers(
            offsets[text_indices],
            np.maximum(offsets[text_indices + 1] - lengths, offsets[text_indices]),
            endpoint=True,
        )
        windows = _extract_windows(
            normalized, starts, np.minimum(starts + lengths, offsets[text_indices + 1])
        )
        optimizer.step(_compute_gradients(model, windows, labels[text_indices]))


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Backpropagate the loss. With max pooling, only the bytes at each filter's argmax position get a gradient."""
    feature_maps = list(model.responses(windows))
    features, log_probs = model.classify(
        np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
    )
    logit_grad = np.exp(log_probs)
    logit_grad[np.arange(len(labels)), labels] -= 1
    logit_grad /= len(labels)
    pooled_grad = logit_grad @ model.weights.T * (features > 0)

    filter_grads = [np.zeros_like(filter_bank) for filter_bank in model.filters]
    for filter_grad, feature_map, upstream_grad in zip(
        filter_grads, feature_maps, np.hsplit(pooled_grad, len(feature_maps))
    ):
        max_positions = feature_map.argmax(axis=0)
        window_indices, filter_indices = np.indices(max_positions.shape)
        for offset, offset_grad in enumerate(filter_grad):
            np.add.at(
                offset_grad,
                (windows[max_positions + offset, window_indices], filter_indices),
                upstream_grad.astype(np.float32),
            )
    return [
        *filter_grads,
        pooled_grad.sum(axis=0),
        features.T @ logit_grad,
        logit_grad.sum(axis=0),
    ]
