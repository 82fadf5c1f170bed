"""Shared model training utilities: bounded sampling, folds, activation functions and an optimiser."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tasks import broadcast_if_small, sanitized_text
from marketlake.session import checkpoint

_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of rows and bytes of text in a training sample."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def select_sample_candidates(
    labels: DataFrame, max_rows: int, *, balanced: bool = False
) -> DataFrame:
    """Add a sampling key, `lot`, and keep only the labels likely to be among the `max_rows` lowest keys.

    The key is a hash of `doc_id` scaled to the total label count, or to the per-class count if `balanced`.
    It therefore approximates the row's rank, and the result does not grow with the corpus. Without this
    prefilter, a top-k sort would send `max_rows` rows from every partition to a single task.
    """
    if balanced:
        with_counts = labels.join(
            broadcast_if_small(checkpoint(labels.groupBy("label").count())), "label"
        )
    else:
        with_counts = labels.withColumn("count", F.lit(labels.count()))
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        * F.col("count")
    )
    return with_counts.select("doc_id", "label", sample_key.alias("lot")).filter(
        F.col("lot") < 2 * max_rows + 50
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, *, balanced: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return full texts and their labels, sampled and ordered deterministically by a hash of `doc_id`.

    `labels` has `doc_id` and `label`. Rows where either is null, or with no matching document, are dropped,
    as is any text that exceeds the byte limit on its own. A document with two labels yields one example for
    each. A `balanced` sample takes roughly the same number of rows per label, where enough are available.
    """
    valid_labels = checkpoint(
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    candidates = select_sample_candidates(valid_labels, limits.rows, balanced=balanced)
    sampled_labels = candidates.orderBy("lot", "label").limit(limits.rows).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = checkpoint(texts.select("lot", "label", sanitized_text().alias("text")))

    bytes_by_key = (
        examples.groupBy("lot")
        .agg(F.sum(F.octet_length("text") + 1))
        .toArrow()
        .sort_by("lot")
    )
    sample_keys, lengths = (column.to_numpy() for column in bytes_by_key.columns)
    too_long = lengths > limits.text_bytes
    max_key = sample_keys[np.cumsum(lengths * ~too_long) <= limits.text_bytes].max(
        initial=-1
    )
    sample = examples.filter(
        (F.col("lot") <= float(max_key))
        & ~F.col("lot").isin(sample_keys[too_long].tolist())
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with a learning rate that decays linearly to zero over `steps` steps."""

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
        """Update each parameter array in place from its gradient."""
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-9)
