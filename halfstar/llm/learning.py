"""Shared training utilities for the quality models: a size-bounded sample and an optimiser."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.staging import stage

# Default size limits for the training sample.
MAX_DOCS = 4000
MAX_BYTES = 12 * 2**20

_N_FOLDS = 5
# Adam's epsilon. Weights with smaller gradients update slowly, to avoid overfitting rare features.
_REGULARIZATION = 3e-4


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% held-out test split. False for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % _N_FOLDS).eqNullSafe(0)


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts with labels in [0, 1], in a deterministic pseudorandom order."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = MAX_DOCS,
        max_bytes: int = MAX_BYTES,
        max_text_share: float = 1 / 16,
    ) -> TrainingSample:
        """Sample the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, quality).

        Selects at most ``max_docs`` documents and ``max_bytes`` of text, ordered by id hash. Texts
        larger than ``max_text_share`` of the byte budget are excluded so they do not dominate the
        sample. Multiple labels for an id are averaged, and multiple texts resolve to ``max(text)``.
        Null texts are treated as empty. Null ids and other label values are dropped.
        """
        valid_labels = labels.where("quality IN (0, 1)")
        mean_labels = valid_labels.groupBy("doc_id").agg(
            F.avg("quality").alias("label")
        )
        matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sort_keys = [F.xxhash64("doc_id"), "doc_id"]
        sampled = docs.select(
            "doc_id", F.coalesce("text", F.lit("")).alias("text")
        ).join(
            F.broadcast(matched_labels.orderBy(*sort_keys).limit(max_docs)), "doc_id"
        )
        eligible = sampled.where(F.octet_length("text") <= max_bytes * max_text_share)
        staged = stage(
            eligible.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
        sizes = staged.select(*sort_keys, F.octet_length("text")).collect()
        n_docs = int(
            (np.cumsum([size for *_, size in sorted(sizes)]) <= max_bytes).sum()
        )
        cutoff_hash = sorted(sizes)[n_docs - 1][0] if n_docs else None
        selected = staged.withColumn("draw", sort_keys[0]).where(
            F.col("draw") <= cutoff_hash
        )
        table = selected.toArrow().sort_by("draw")
        return cls(table["text"].combine_chunks(), table["label"].to_numpy())


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, ICLR 2019), updating in place."""

    def __init__(self, weights: Mapping[str, np.ndarray], decay: float = 0.0) -> None:
        self.weights = weights
        self.decay = decay
        self.n_steps = 0
        self.moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step to the weights."""
        self.n_steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**self.n_steps)) + _REGULARIZATION
            update = first_moment / (1 - 0.9**self.n_steps) / scale
            self.weights[name][...] -= learning_rate * (
                update + self.decay * self.weights[name]
            )


def iter_minibatches(
    n_rows: int, n_steps: int, size: int
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield (fraction of steps remaining, row indices) per minibatch, using a fixed seed."""
    rng = np.random.default_rng(0)
    for step in range(n_steps if n_rows else 0):
        yield 1 - step / n_steps, rng.integers(n_rows, size=size)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing so that empty input gives 0."""
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
