"""Vectorized text splitting and hashing that avoids creating a Python object per word."""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from marketlake.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, mix_hashes

BLANK, LETTER, MARK = range(3)
STRETCH_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# UTF-8 prefixes of the Latin-1, general and CJK punctuation blocks, mapped to their character length in bytes.
_PUNCTUATION_PREFIXES = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}


def build_byte_class_table(default: int, char_classes: dict[str, int]) -> bytes:
    """Build a `TextBuffer.classify` lookup table from ASCII character classes, using `default` for other bytes."""
    class_by_byte = {
        ord(char): byte_class
        for chars, byte_class in char_classes.items()
        for char in chars
    }
    return bytes(class_by_byte.get(byte, default) for byte in range(256))


_PROSE_BYTE_CLASSES = build_byte_class_table(
    LETTER, {string.whitespace: BLANK, string.punctuation: MARK}
)


def split_long_text(column: pa.Array, overlap: int = 0) -> Iterator[pa.Array]:
    """Split a chunk holding one long text into one-row segments of about STRETCH_BYTES; yield other chunks as is.

    This bounds the size of per-word arrays, which use many times more memory than the text. Splits occur at
    ASCII whitespace. Each segment has more than `overlap` words and shares `overlap` words with the next.
    """
    if len(column) != 1 or pc.binary_length(column)[0].as_py() <= STRETCH_BYTES:
        yield column
        return
    text, start = memoryview(column[0].as_buffer()), 0
    overlap_pattern = re.compile(rb"(?<=\S)(?:\s++\S++){%d}(?=\s++\S)" % overlap)
    while match := overlap_pattern.search(text, start + STRETCH_BYTES):
        yield pa.array([bytes(text[start : match.end()])], column.type)
        start = match.start()
    yield pa.array([bytes(text[start:])], column.type)


class TextBuffer:
    """The concatenated UTF-8 bytes of a column without nulls, with a newline after each text."""

    def __init__(self, column: pa.Array) -> None:
        encoded = column.cast(pa.large_binary()).to_pylist()
        self.raw = b"\n".join([*encoded, b""])
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )

    def classify(self, class_table: bytes) -> np.ndarray:
        """Return the class of each byte according to `class_table`."""
        return np.frombuffer(bytearray(self.raw).translate(class_table), np.uint8)


class Words:
    """Word spans `raw[start:end]` in a batch of texts. Text `i` has the words `bounds[i]:bounds[i + 1]`."""

    def __init__(
        self, raw: bytes, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        self.raw = raw
        self.offsets = offsets
        self.starts = starts
        self.ends = ends
        self.lengths = ends - starts
        self.bounds = np.searchsorted(starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def pick(self, indices: np.ndarray) -> "Words":
        """Return the words at `indices`, which must be in ascending order."""
        return Words(self.raw, self.offsets, self.starts[indices], self.ends[indices])

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    def eight_bytes(self, skip: int = 0) -> np.ndarray:
        """Return eight bytes of each word, starting at `skip`, as a zero-padded little-endian integer."""
        padded = self.raw + bytes(skip + 8)
        sliding_windows = np.ndarray(
            len(self.raw), "<u8", padded, offset=skip, strides=(1,)
        )
        return sliding_windows[self.starts] & _LOW_BYTE_MASKS.take(
            self.lengths - skip, mode="clip"
        )

    def spell(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at `indices`."""
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.raw[start:end] for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all its bytes."""
        hashes = mix_hashes(mix_hashes(self.eight_bytes()) + self.eight_bytes(8))
        long_indices = np.flatnonzero(self.lengths > 16)
        hashes[long_indices] = np.fromiter(
            map(xxh64_intdigest, self.spell(long_indices)), np.uint64, len(long_indices)
        )
        return hashes

    def hashes_after(self, carryover: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes and bounds, prepending an earlier segment's `carryover` hashes to the first text."""
        return np.concatenate([carryover, self.hashes()]), np.append(
            0, self.bounds[1:] + len(carryover)
        )


def split_by_byte_class(texts: TextBuffer, byte_classes: np.ndarray) -> Words:
    """Split texts into words, where a word is a run of bytes of the same non-BLANK class."""
    run_starts = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(BLANK)) != 0)
    word_runs = np.flatnonzero(byte_classes[run_starts] != BLANK)
    return Words(
        texts.raw, texts.offsets, run_starts[word_runs], run_starts[word_runs + 1]
    )


def prose_words(column: pa.Array, *, with_marks: bool = False) -> Words:
    """Split texts into lowercased alphanumeric runs, also returning punctuation runs if `with_marks` is set."""
    texts = TextBuffer(pc.utf8_lower(column))
    data = np.frombuffer(texts.raw, np.uint8)
    byte_classes = texts.classify(_PROSE_BYTE_CLASSES)
    for prefix, length in _PUNCTUATION_PREFIXES.items():
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        byte_classes[positions[:, None] + np.arange(length)] = MARK
    return split_by_byte_class(
        texts, byte_classes if with_marks else (byte_classes == LETTER).view(np.uint8)
    )


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `length` hashes."""
    window_count = max(len(hashes) - length + 1, 0)
    window_hashes = hashes[:window_count]
    for shift in range(1, length):
        window_hashes = mix_hashes(window_hashes) + hashes[shift : shift + window_count]
    return window_hashes


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of `length` words that lies within a single text."""
    ngram_hashes = rolling_hashes(hashes, length)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[length - 1 :]
    )
    return starts, ngram_hashes[starts]
