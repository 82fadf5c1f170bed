"""Fixed-size hash tables keyed by pre-token, with vectorized batch lookups.

The tables are backed by a few flat arrays, so memory use is known up front and a cache hit allocates no Python objects.
"""

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh128_digest

from marketlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    hash_to_slot,
)
from marketlake.llm.texts import Words

MAX_INLINE_KEY_BYTES = 15
MAX_IDS_PER_SLOT = 8


def words_to_bytes(words: Words) -> pa.Array:
    """Return the bytes of each word as an Arrow binary array."""
    offsets = np.append(np.stack([words.starts, words.ends], axis=1), len(words.raw))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.raw)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def factorize_words(words: Words) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode the words, returning the distinct values and each word's index into them."""
    encoded = words_to_bytes(words).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def compute_cache_keys(words: Words) -> np.ndarray:
    """Return a nonzero 128-bit key for each word, as a uint64 array of shape (2, number of words).

    Words of up to MAX_INLINE_KEY_BYTES bytes are stored inline with their length. Longer words use 120 bits of a digest.
    """
    length_tags = (words.lengths + 1).view(np.uint64) << np.uint64(56)
    keys = np.stack([words.eight_bytes(), words.eight_bytes(8) | length_tags])
    long_indices = np.flatnonzero(words.lengths > MAX_INLINE_KEY_BYTES)
    keys[:, long_indices] = (
        np.frombuffer(b"".join(map(xxh128_digest, words.spell(long_indices))), "<u8")
        .reshape(-1, 2)
        .T
    )
    keys[1, long_indices] |= np.uint64(0xFF << 56)
    return keys


class DirectMappedTable:
    """Hash table with `2 ** bits` 16-byte slots. Each key maps to one slot, and inserting it evicts the previous key."""

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._keys = np.zeros((1 << bits, 2), np.uint64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_slot(mix_hashes(mix_hashes(keys[0]) + keys[1]), self._bits)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of each key and the indices of the keys that are not in the table."""
        slots = self._slots(keys)
        stored_low, stored_high = self._keys.take(slots, axis=0).T
        return slots, np.flatnonzero((stored_low != keys[0]) | (stored_high != keys[1]))

    def claim(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert the first key that maps to each slot, and return the slots written and the indices of those keys."""
        slots, inserted_indices = np.unique(self._slots(keys), return_index=True)
        self._keys[slots] = keys[:, inserted_indices].T
        return slots, inserted_indices


class TokenIdCache:
    """Token id cache for recently seen pre-tokens. Those with more than MAX_IDS_PER_SLOT ids are re-encoded in each batch."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[list[int]]],
        max_token_id: int,
        bits: int,
    ) -> None:
        self._encode = encode
        self._slots = DirectMappedTable(bits)
        self._ids = np.zeros(MAX_IDS_PER_SLOT << bits, np.min_scalar_type(max_token_id))
        self._lengths = np.zeros(1 << bits, np.uint8)

    def __len__(self) -> int:
        return np.count_nonzero(self._lengths)

    def _encode_once(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        unique_words, codes = factorize_words(words)
        encoded = list(self._encode(unique_words))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        lengths = np.fromiter(map(len, encoded), np.int64)
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])],
            lengths[codes],
        )

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the id count per pre-token. Each distinct cache miss is encoded once."""
        keys = compute_cache_keys(words)
        slots, misses = self._slots.find(keys)
        lengths = self._lengths[slots].astype(np.int64)
        new_ids, lengths[misses] = self._encode_once(words.pick(misses))
        offsets = lengths_to_offsets(lengths)
        ids = self._ids.take(
            concat_ranges(slots * MAX_IDS_PER_SLOT, lengths), mode="clip"
        ).astype(np.int32)
        ids[concat_ranges(offsets[misses], lengths[misses])] = new_ids

        cacheable = misses[lengths[misses] <= MAX_IDS_PER_SLOT]
        claimed_slots, inserted_indices = self._slots.claim(keys[:, cacheable])
        cached = cacheable[inserted_indices]
        self._lengths[claimed_slots] = lengths[cached]
        self._ids[concat_ranges(claimed_slots * MAX_IDS_PER_SLOT, lengths[cached])] = (
            ids[concat_ranges(offsets[cached], lengths[cached])]
        )
        return ids, lengths
