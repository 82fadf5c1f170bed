"""Language identification with a small byte-level convolutional network.

Each window of bytes is embedded, convolved with filters of several widths, max-pooled, and classified by
a softmax layer. A text is split into windows, and their probabilities are averaged, weighted by the
number of bytes in each.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marketlake.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from marketlake.llm.learning import Adam, SampleLimits, sample_labelled_texts, softmax
from marketlake.llm.tasks import apply_to_text, select_document_results, record
from marketlake.llm.texts import TextBuffer

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 64


class ByteCNN:
    """A byte-level CNN classifier. All filters are columns of one matrix, with narrower filters zero-padded."""

    def __init__(
        self,
        num_classes: int,
        rng: np.random.Generator,
        widths: Sequence[int] = (2, 3, 4),
        num_filters: int = 16,
        embedding_dim: int = 8,
    ) -> None:
        """Randomly initialize `num_filters` filters of each width and byte embeddings of size `embedding_dim`."""

        def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (rows, columns)).astype(np.float32)

        self.reach = max(widths)
        self._taps = (
            np.arange(self.reach * embedding_dim)[:, None]
            < np.repeat(widths, num_filters) * embedding_dim
        )
        self.embedding = init_weights(256, embedding_dim, 0.5)
        self.kernels = init_weights(*self._taps.shape, 0.2) * self._taps
        self.kernel_bias = np.zeros(len(widths) * num_filters, np.float32)
        self.output = init_weights(len(widths) * num_filters, num_classes, 0.1)
        self.output_bias = np.zeros(num_classes, np.float32)

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.embedding,
            self.kernels,
            self.kernel_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and the filter activations, both indexed by position and window."""
        patches = sliding_window_view(windows.T, self.reach, axis=0)
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.kernels))
        return patches, (embedded @ self.kernels).reshape(*patches.shape[:2], -1)

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.kernel_bias, 0)
        return pooled, softmax(pooled @ self.output + self.output_bias)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window of bytes."""
        return self._classify(self._convolve(windows)[1])[1]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy. They flow only through the patches selected by max pooling."""
        patches, activations = self._convolve(windows)
        pooled, grad_logits = self._classify(activations)
        rows = np.arange(len(windows))
        grad_logits[rows, targets] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        max_patches = patches[activations.argmax(axis=0), rows[:, None]]
        embedded = self.embedding[max_patches].reshape(*grad_pooled.shape, -1)
        grad_kernels = np.einsum("wfk,wf->kf", embedded, grad_pooled) * self._taps
        grad_embedded = (grad_pooled[:, :, None] * self.kernels.T).reshape(
            max_patches.size, -1
        )
        grad_embedding = np.stack(
            [np.bincount(max_patches.ravel(), grad, 256) for grad in grad_embedded.T],
            axis=1,
        )
        return [
            grad_embedding,
            grad_kernels,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def _has_letter(column: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)


def _sliding_byte_windows(texts: TextBuffer) -> np.ndarray:
    """Return a view with one window starting at each byte. ASCII letters are lower-cased."""
    return sliding_window_view(
        np.frombuffer(texts.raw.lower() + bytes(WINDOW_BYTES), np.uint8), WINDOW_BYTES
    )


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Replace the bytes beyond each window's length with spaces."""
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], windows, np.uint8(ord(" "))
    )


class LanguageIdModel:
    """A language classifier: a network and the language label of each of its classes."""

    def __init__(self, network: ByteCNN, languages: Sequence[str]) -> None:
        self.network = network
        self.languages = list(languages)

    def _probabilities(self, texts: TextBuffer) -> np.ndarray:
        stride = WINDOW_BYTES - self.network.reach + 1
        sizes = np.diff(texts.offsets)
        window_offsets = lengths_to_offsets(-(-sizes // stride))
        text_indices = offsets_to_segment_ids(window_offsets)
        byte_offsets = (
            np.arange(len(text_indices)) - window_offsets[text_indices]
        ) * stride
        starts = texts.offsets[text_indices] + byte_offsets
        remaining = sizes[text_indices] - byte_offsets
        view = _sliding_byte_windows(texts)
        batches = (
            slice(start, start + WINDOWS_PER_BATCH)
            for start in range(0, len(starts), WINDOWS_PER_BATCH)
        )
        window_probs = np.concatenate(
            [
                self.network.predict(
                    _pad_windows(view[starts[batch]], remaining[batch])
                )
                for batch in batches
            ]
        )
        totals = np.add.reduceat(
            window_probs * np.minimum(remaining, stride)[:, None], window_offsets[:-1]
        )
        return totals / totals.sum(axis=1, keepdims=True)

    def __call__(self, column: pa.Array) -> pa.Array:
        probabilities = self._probabilities(TextBuffer(column))
        is_classifiable = _has_letter(column) & bool(self.languages)
        class_ids = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return record(
            lang_pred=predictions, score=probabilities.max(axis=1) * is_classifiable
        )


def train_language_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=8_000, text_bytes=16 << 20),
    steps: int = 600,
    seed: int = 0,
) -> LanguageIdModel:
    """Train on random windows from a document sample that is balanced by language and capped by `limits`.

    `labels` has `doc_id` and the language as `label`. Null labels and texts without a letter are
    ignored; if no examples remain, the model predicts `und` for every text.
    """
    column, sample_labels = sample_labelled_texts(docs, labels, limits, balanced=True)
    has_letter = _has_letter(column)
    languages, targets = np.unique(sample_labels[has_letter], return_inverse=True)
    texts = TextBuffer(column.filter(has_letter))
    rng = np.random.default_rng(seed)
    view = _sliding_byte_windows(texts)
    sizes = np.diff(texts.offsets)
    network = ByteCNN(max(len(languages), 1), rng)
    optimiser = Adam(network.parameters(), rate=0.02, steps=steps)
    for _ in range(steps if len(languages) > 1 else 0):
        rows = rng.integers(len(targets), size=WINDOWS_PER_BATCH)
        byte_offsets = rng.integers(np.maximum(sizes[rows] - WINDOW_BYTES // 8, 1))
        windows = _pad_windows(
            view[texts.offsets[rows] + byte_offsets], sizes[rows] - byte_offsets
        )
        optimiser.step(network.gradients(windows, targets[rows]))
    return LanguageIdModel(network, languages)


def identify_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language (`lang_pred`) and its probability (`score`).

    A text that is null or has no letter gets `und` with score 0. Long texts are scored in full. Ties go to
    the language that sorts first. Duplicate rows and rows with a null id each get a result; empty input
    gives empty output.
    """
    return select_document_results(
        docs,
        apply_to_text(
            docs.sparkSession, model, "struct<lang_pred: string, score: double>"
        ),
    )
