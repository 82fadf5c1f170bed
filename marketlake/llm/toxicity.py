"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector scores overlapping windows of a text, and ascending thresholds convert the maximum
score into `P(grade > k) = sigmoid(score - threshold[k])`. Weights are non-negative, so benign text
around an insult cannot lower the score. A cue term that also occurs in clean texts counts only in excess
of the maximum expected by chance over that many windows, so length alone does not make a text toxic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketlake.llm.arrays import (
    SparseRows,
    Vocabulary,
    lengths_to_offsets,
    build_count_matrix,
    offsets_to_segment_ids,
    mix_hashes,
    vstack_sparse,
)
from marketlake.llm.learning import Adam, SampleLimits, sample_labelled_texts, sigmoid
from marketlake.llm.tasks import (
    apply_to_text,
    split_into_chunks,
    select_document_results,
    record,
)
from marketlake.llm.texts import Words, prose_words, split_long_text

STEM_BYTES = (4, 5, 6, 7)
# Minimum lift (frequency in toxic texts relative to clean texts) and minimum log-likelihood ratio
# for a term to be selected as a cue.
CUE_LIFT, CUE_EVIDENCE = 4.0, 7.0
L1_PENALTY = 0.5
TRAINING_STEPS = 400
# Stride between windows, in words. The window size is twice the stride.
WINDOW_STRIDE = 256
# Within its own language or topic, a cue may be this many times as frequent as in clean text overall.
CUE_CONCENTRATION = 10
# A count is not significant if any window of a clean text would reach it with at least this probability.
SIGNIFICANCE_LEVEL = 0.1
# Each example is also fitted as if embedded in this many clean words. This shifts weight to cues that stay
# discriminative in long documents, rather than only to stems they share with benign words.
SURROUNDING_WORDS = 100_000


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and hashes of all words and of their stems, which generalise to unseen inflections."""
    prefixes = words.eight_bytes()
    yield np.arange(len(words)), words.hashes()
    for length in STEM_BYTES:
        positions = np.flatnonzero(words.lengths >= length)
        yield positions, mix_hashes(prefixes[positions] << np.uint64(64 - 8 * length))


def _find_term_occurrences(
    column: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 3 x n array of (text index, word position, term id) occurrences, and each text's word count."""
    occurrences = []
    word_counts = np.zeros(len(column), np.int64)
    for words in map(prose_words, split_long_text(column)):
        text_ids = words.owners()
        position_offsets = word_counts - words.bounds[:-1]
        for positions, hashes in _extract_terms(words):
            in_vocab, term_ids = vocabulary.find(hashes)
            rows = text_ids[positions[in_vocab]]
            occurrences.append(
                np.stack(
                    [rows, positions[in_vocab] + position_offsets[rows], term_ids],
                    dtype=np.int32,
                )
            )
        word_counts += np.diff(words.bounds)
    return np.concatenate(occurrences, axis=1), word_counts


def build_term_features(column: pa.Array, vocabulary: Vocabulary) -> SparseRows:
    """Build a sparse matrix of vocabulary term counts with one row per text."""
    (rows, _, columns), _ = _find_term_occurrences(column, vocabulary)
    return build_count_matrix(rows.astype(np.int64), columns, len(column))


def _poisson_max_threshold(means: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return the largest value that the maximum of `window_counts` Poisson draws reaches with probability >= SIGNIFICANCE_LEVEL."""
    threshold = np.zeros(len(means))
    cdf = np.zeros(len(means))
    pmf = np.exp(-means)
    for count in range(1, 2 * WINDOW_STRIDE + 1):
        cdf += pmf
        reached = 1 - cdf**window_counts >= SIGNIFICANCE_LEVEL
        if not reached.any():
            break
        threshold += reached
        pmf *= means / count
    return threshold


def build_window_features(
    column: pa.Array,
    cues: Vocabulary,
    clean_rates: np.ndarray,
    surrounding_words: int = 0,
) -> tuple[SparseRows, np.ndarray]:
    """Return the square root of each window's excess cue counts, and each text's window count (at least one).

    The baseline is the maximum per-window count expected by chance in a text with `clean_rates` cues per
    word, whose length is that of this text plus `surrounding_words`.
    """
    (rows, positions, columns), word_counts = _find_term_occurrences(column, cues)
    window_counts = np.maximum((word_counts - 1) // WINDOW_STRIDE, 1)
    offsets = lengths_to_offsets(window_counts)
    # A word belongs to the last window starting at or before it and to the previous window, where these exist.
    window_ids = positions // WINDOW_STRIDE - np.arange(2)[:, None]
    lag_idx, occurrence_idx = np.nonzero(
        (window_ids >= 0) & (window_ids < window_counts[rows])
    )
    counts = build_count_matrix(
        offsets[rows[occurrence_idx]] + window_ids[lag_idx, occurrence_idx],
        columns[occurrence_idx],
        offsets[-1],
    )
    text_ids = offsets_to_segment_ids(offsets)[offsets_to_segment_ids(counts.bounds)]
    means = clean_rates[counts.columns] * np.minimum(
        word_counts[text_ids] + surrounding_words, 2 * WINDOW_STRIDE
    )
    excess = np.maximum(
        counts.values
        - _poisson_max_threshold(
            means, window_counts[text_ids] + surrounding_words // WINDOW_STRIDE
        ),
        0,
    )
    return counts._replace(values=np.sqrt(excess)), window_counts


def _select_top_scoring_windows(
    features: SparseRows, window_counts: np.ndarray, weights: np.ndarray
) -> SparseRows:
    """Return the features of each text's highest-scoring window."""
    offsets = lengths_to_offsets(window_counts)
    return features.pick(
        np.lexsort((-features.dot(weights), offsets_to_segment_ids(offsets)))[
            offsets[:-1]
        ]
    )


def _estimate_clean_rates(clean_texts: pa.Array, cues: Vocabulary) -> np.ndarray:
    """Estimate each cue's per-word rate in clean text, scaled by CUE_CONCENTRATION and capped at 1."""
    counts, total_words = np.zeros(len(cues)), 0
    for chunk in split_into_chunks(clean_texts):
        (_, _, columns), word_counts = _find_term_occurrences(chunk, cues)
        counts += np.bincount(columns, None, len(cues))
        total_words += word_counts.sum()
    return np.minimum(CUE_CONCENTRATION * counts / max(total_words, 1), 1)


def _document_frequencies(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Count the texts that contain each term."""
    return sum(
        np.bincount(
            build_term_features(chunk, vocabulary).columns, None, len(vocabulary)
        )
        for chunk in split_into_chunks(texts)
    )


def _binomial_log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
    """Return the binomial log-likelihood at the maximum-likelihood rate."""
    return sum(
        count * np.log(np.maximum(count, 1) / max(trials, 1))
        for count in (successes, trials - successes)
    )


def _select_cue_terms(texts: pa.Array, flagged: np.ndarray) -> Vocabulary:
    """Select terms that are significantly more frequent in flagged texts. Duplicate texts count once."""
    toxic = texts.filter(flagged).unique()
    clean = texts.filter(~flagged).unique()
    word_batches = (
        prose_words(segment)
        for chunk in split_into_chunks(toxic)
        for segment in split_long_text(chunk)
    )
    candidates = Vocabulary(
        np.concatenate(
            [
                np.unique(hashes)
                for words in word_batches
                for _, hashes in _extract_terms(words)
            ]
        )
    )
    toxic_freq = _document_frequencies(toxic, candidates)
    clean_freq = _document_frequencies(clean, candidates)
    unpooled_log_likelihood = _binomial_log_likelihood(
        toxic_freq, len(toxic)
    ) + _binomial_log_likelihood(clean_freq, len(clean))
    log_likelihood_ratio = unpooled_log_likelihood - _binomial_log_likelihood(
        toxic_freq + clean_freq, len(toxic) + len(clean)
    )
    has_min_lift = toxic_freq * len(clean) >= CUE_LIFT * clean_freq * len(toxic)
    return Vocabulary(
        candidates.hashes[has_min_lift & (log_likelihood_ratio >= CUE_EVIDENCE)]
    )


def fit_cumulative_link(
    features: SparseRows, ranks: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ascending thresholds by L1-penalised maximum likelihood. Ranks are zero-based."""
    num_thresholds = int(ranks.max(initial=0))
    weights = np.zeros(num_features)
    gaps = np.ones(num_thresholds)
    optimiser = Adam([weights, gaps], rate=0.5, steps=TRAINING_STEPS)
    for _ in range(TRAINING_STEPS if num_thresholds else 0):
        cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.dot(weights)
        lower = cutpoints[ranks]
        upper = cutpoints[ranks + 1]
        prob_below = sigmoid(lower - scores)
        prob_above = sigmoid(scores - upper)
        interval_grad = np.exp(lower - upper) / -np.expm1(lower - upper)
        cutpoint_grads = np.bincount(
            ranks, prob_below + interval_grad, num_thresholds + 2
        ) - np.bincount(ranks + 1, prob_above + interval_grad)
        gap_grads = np.cumsum(cutpoint_grads[num_thresholds:0:-1])[::-1]
        optimiser.step(
            [
                features.column_sums(prob_above - prob_below, num_features)
                + L1_PENALTY,
                gap_grads,
            ]
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], 0.01, out=gaps[1:])
    return weights, np.cumsum(gaps)


class ToxicityModel(NamedTuple):
    """A fitted model: cue terms, their clean-text rates and weights, and the thresholds between the ascending `grades`.

    A text is assigned the highest grade it reaches with probability at least `confidence`. The default is
    below 0.5 because leaving a toxic text in a corpus costs more than dropping a clean one.
    """

    cues: Vocabulary
    clean_rates: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray
    confidence: float = 0.3

    def __call__(self, column: pa.Array) -> pa.Array:
        scores = _select_top_scoring_windows(
            *build_window_features(column, self.cues, self.clean_rates), self.weights
        ).dot(self.weights)
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        grade = self.grades[(exceedance_probs >= self.confidence).sum(axis=1)]
        severity = self.grades[0] + (exceedance_probs * np.diff(self.grades)).sum(
            axis=1
        )
        return record(expected_severity=severity, grade=grade, toxic=grade > 0)


def _fit_top_scoring_windows(
    texts: pa.Array, ranks: np.ndarray, cues: Vocabulary, clean_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit on each text's top-scoring window, as selected by an initial fit. Return weights, thresholds and scores."""
    augmented_chunks = [
        (chunk, surrounding_words)
        for surrounding_words in (0, SURROUNDING_WORDS)
        for chunk in split_into_chunks(texts)
    ]
    chunk_features, chunk_window_counts = zip(
        *(
            build_window_features(chunk, cues, clean_rates, num_words)
            for chunk, num_words in augmented_chunks
        ),
        strict=True,
    )
    features = vstack_sparse(chunk_features)
    window_counts = np.concatenate(chunk_window_counts)
    weights = np.ones(len(cues))
    for _ in range(2):
        top_windows = _select_top_scoring_windows(features, window_counts, weights)
        weights, thresholds = fit_cumulative_link(
            top_windows, np.tile(ranks, 2), len(cues)
        )
    return (
        weights,
        thresholds,
        _select_top_scoring_windows(features, window_counts, weights).dot(weights)[
            : len(texts)
        ],
    )


def _bin_flagged_scores(
    scores: np.ndarray, flagged: np.ndarray, num_grades: int
) -> np.ndarray:
    """Bin flagged texts into grades by score quantile. Unflagged texts get grade 0."""
    bin_edges = np.quantile(scores[flagged], np.arange(1, num_grades) / num_grades)
    return np.where(flagged, 1 + np.searchsorted(bin_edges, scores), 0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    *,
    split_flags_into: int | None = None,
) -> ToxicityModel:
    """Train on a sample of the documents in `labels` (`doc_id`, integer `label`, 0 for clean), capped by `sample_limits`.

    For binary labels, `split_flags_into` derives that many severity grades from the score of each
    flagged text's top-scoring window. Null labels are ignored. If the labels contain a single grade,
    the model always predicts that grade; if they contain none, it predicts every text as clean.
    """
    texts, targets = sample_labelled_texts(docs, labels, sample_limits)
    flagged = targets > 0
    cues = _select_cue_terms(texts, flagged)
    clean_rates = _estimate_clean_rates(texts.filter(~flagged).unique(), cues)
    if split_flags_into and flagged.any():
        weights, _, scores = _fit_top_scoring_windows(
            texts, flagged.astype(np.int64), cues, clean_rates
        )
        targets = _bin_flagged_scores(scores, flagged, split_flags_into)
        cues = Vocabulary(cues.hashes[weights > 0])
        clean_rates = clean_rates[weights > 0]
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds, _ = _fit_top_scoring_windows(texts, ranks, cues, clean_rates)
    return ToxicityModel(
        cues,
        clean_rates,
        weights,
        thresholds,
        np.array(grades if len(grades) else [0], np.int32),
    )


def _toxicity_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_to_text(
        docs.sparkSession,
        model,
        "struct<expected_severity: double, grade: int, toxic: boolean>",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `expected_severity`, `grade` and `toxic` (grade above 0) for each row.

    Null and empty texts are scored like any text without cues, and long texts are not truncated. A text
    on the boundary between two grades gets the higher one. Duplicate rows and rows with a null id are
    each scored. Empty input produces empty output.
    """
    return select_document_results(docs, _toxicity_score_column(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, without a shuffle. Other rows are unchanged."""
    return docs.filter(~_toxicity_score_column(docs, model)["toxic"])
