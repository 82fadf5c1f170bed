"""Text quality scoring with logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule is from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.arrays import (
    SparseRows,
    add,
    build_count_matrix,
    offsets_to_segment_ids,
    vstack_sparse,
    hash_to_slot,
)
from marketlake.llm.learning import SampleLimits, sample_labelled_texts, sigmoid
from marketlake.llm.tasks import apply_to_text, split_into_chunks
from marketlake.llm.texts import hash_ngrams, prose_words, split_long_text

HASH_BITS = 20

# Features after the hashed n-grams: one for consecutive repeated words, then one per power-of-two word count bucket.
_REPETITION_FEATURE_INDEX = 1 << HASH_BITS
_LENGTH_FEATURE_OFFSET = _REPETITION_FEATURE_INDEX + 1
_NUM_FEATURES = _LENGTH_FEATURE_OFFSET + 32


class FtrlSettings(NamedTuple):
    """FTRL-Proximal hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss; the L1 penalty keeps most at zero.

        As in the paper, `z` accumulates the adjusted gradients and `n` the squared gradients.
        """
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, features: SparseRows, labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Train for `epochs` passes with one update per row, and return the weights."""
        z = np.zeros(num_features)
        n = np.zeros(num_features)
        rows = list(zip(features.bounds[:-1], features.bounds[1:], labels, strict=True))
        for start, end, label in rows * self.epochs:
            columns = features.columns[start:end].astype(np.intp)
            values = features.values[start:end]
            z_prev, n_prev = z[columns], n[columns]
            weights = self.weights(z_prev, n_prev)
            gradient = (sigmoid(weights @ values) - label) * values
            n[columns] = n_new = n_prev + gradient * gradient
            z[columns] = (
                z_prev
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_prev)) / self.alpha * weights
            )
        return self.weights(z, n)


def _count_ngrams(column: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return the hashed unigram and bigram counts and the word count of each text."""
    total_counts = None
    word_counts = 0
    prev_hash = np.empty(0, np.uint64)
    for chunk in split_long_text(column):
        words = prose_words(chunk, with_marks=True)
        hashes, offsets = words.hashes_after(prev_hash)
        text_indices = offsets_to_segment_ids(offsets)
        bigram_starts, bigram_hashes = hash_ngrams(hashes, text_indices, 2)
        bigram_columns = np.where(
            hashes[bigram_starts] == hashes[bigram_starts + 1],
            _REPETITION_FEATURE_INDEX,
            hash_to_slot(bigram_hashes, HASH_BITS),
        )
        rows = np.concatenate(
            [text_indices[len(prev_hash) :], text_indices[bigram_starts]]
        )
        counts = build_count_matrix(
            rows,
            np.concatenate(
                [hash_to_slot(hashes[len(prev_hash) :], HASH_BITS), bigram_columns]
            ),
            len(column),
        )
        total_counts = counts if total_counts is None else add(total_counts, counts)
        word_counts = word_counts + np.diff(words.bounds)
        prev_hash = hashes[-1:]
    return total_counts, word_counts


def ngram_features(column: pa.Array) -> SparseRows:
    """Return each text's features: square roots of unigram and bigram frequencies, and a one-hot length bucket.

    Runs of punctuation count as words. All bigrams that repeat the same word share one feature, so that
    the learned repetition weight generalises to unseen words.
    """
    (offsets, columns, counts), word_counts = _count_ngrams(column)
    values = np.sqrt(
        counts / np.repeat(word_counts.astype(np.float32), np.diff(offsets))
    )
    columns = np.insert(
        columns, offsets[1:], _LENGTH_FEATURE_OFFSET + np.frexp(word_counts)[1]
    )
    return SparseRows(
        offsets + np.arange(len(offsets)), columns, np.insert(values, offsets[1:], 1)
    )


class QualityModel(NamedTuple):
    """Logistic regression model with one weight per feature."""

    weights: np.ndarray

    def __call__(self, column: pa.Array) -> pa.Array:
        return pa.array(sigmoid(ngram_features(column).dot(self.weights)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train a quality model on a sample of the labelled documents, capped by `sample_limits`.

    `labels` has the columns `doc_id` and `label` (0 or 1). Null labels are ignored. If there are no labelled
    documents, the model scores every text 0.5.
    """
    texts, sample_labels = sample_labelled_texts(docs, labels, sample_limits)
    features = vstack_sparse(
        [ngram_features(chunk) for chunk in split_into_chunks(texts)]
    )
    return QualityModel(
        settings.fit(features, (sample_labels > 0).astype(float), _NUM_FEATURES).astype(
            np.float32
        )
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1, computed with one sparse dot product.

    Null or empty text gets the score learned from training texts with no words, or 0.5 if there were none. Long
    texts are not truncated. Duplicate rows and rows with a null id are all scored; empty input returns no rows.
    """
    return docs.select(
        "doc_id", apply_to_text(docs.sparkSession, model, "double").alias("score")
    )
