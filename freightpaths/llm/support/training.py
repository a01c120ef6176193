"""Training utilities for the small neural classifiers: class-balanced sampling, activations, and the optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Maximum number of distinct labels a classifier supports.
MAX_LABELS = 1000


def sample_balanced(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` labelled rows, roughly balanced across labels where class sizes allow.

    Sampling uses a scaled hash of ``doc_id``, added as the ``draw`` column, so the result does not
    depend on row order or partitioning.
    """
    labelled_df = df.where(F.col(label_col).isNotNull())
    label_counts = (
        labelled_df.groupBy(label_col)
        .count()
        .orderBy("count", label_col)
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} distinct values")
    fraction = F.when(F.lit(False), 0.0)
    remaining = limit
    for i, (label, count) in enumerate(label_counts):
        quota = min(count, remaining / (len(label_counts) - i))
        fraction = fraction.when(F.col(label_col) == label, quota / count)
        remaining = remaining - quota
    hashed_df = labelled_df.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) / fraction
    )
    return hashed_df.where("draw < 1").orderBy("draw").limit(limit)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log-probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimiser (Kingma and Ba) whose learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
