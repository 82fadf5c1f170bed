"""Exact tokenization that caches pre-tokens to avoid encoding them repeatedly.

A tokenizer first splits a text into pre-tokens, roughly words, and then encodes each independently. Most
pre-tokens in a corpus are duplicates, so this module pre-tokenizes whole batches itself and calls the
`tokenizers` library only on a miss in the worker's cache.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.pre_tokens import TokenIdCache
from marketlake.llm.texts import (
    TextBuffer,
    Words,
    build_byte_class_table,
    split_long_text,
)

# Each worker's cache has `2 ** CACHE_BITS` slots: 33 MB if ids fit in two bytes, otherwise 49 MB.
CACHE_BITS = 20

# Config of the word-level tokenizers (lowercasing, whitespace removed) whose splitting rules this module implements.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _OTHER = range(6)
_BYTE_CLASSES = build_byte_class_table(
    _OTHER,
    {
        string.whitespace: _SPACE,
        string.ascii_letters: _LETTER,
        string.digits: _DIGIT,
        string.punctuation: _MARK,
        "'": _APOSTROPHE,
    },
)
_FIRST_COMBINING_BYTE = 0xCC

# UTF-8 lead byte of U+00C0 to U+00FF, and the trailing bytes of the only two non-letters in that range.
_LATIN_LEAD = 0xC3
_TIMES = 0x97
_DIVIDED_BY = 0xB7

# A run of these letters is a single pre-token and is unchanged by normalization.
_LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)


def _is_token_boundary(left: int, right: int) -> bool:
    """Return whether a word-level tokenizer always splits between these byte classes, regardless of context."""
    if _SPACE in (left, right):
        return left != right
    if _OTHER in (left, right):
        return False
    return _DIGIT in (left, right) or (left, right) in (
        (_LETTER, _MARK),
        (_LETTER, _APOSTROPHE),
        (_MARK, _LETTER),
    )


_TOKEN_BOUNDARY_TABLE = bytes(
    _is_token_boundary(*divmod(pair, 16)) for pair in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class CachingTokenizer:
    """Encodes texts using a `tokenizers` JSON file, without adding special tokens, truncating or padding.

    Special token strings inside a text map to their token id, matching the library's default. Texts are split
    only for tokenizers with known splitting rules; any other tokenizer receives each text as one pre-token.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        all_literal = not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        no_whitespace = all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
        self._word_level = (
            all_literal
            and no_whitespace
            and all(
                config[key] == expected for key, expected in _WORD_LEVEL_CONFIG.items()
            )
        )
        longest_first = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def highest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._library.get_vocab().values())

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache(self._ask_library, self.highest_id, CACHE_BITS)

    @cached_property
    def _byte_spelling(self) -> dict[int, str]:
        """Translation table from each lowercase letter to its byte-level representation in the tokenizer's model."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LOWERCASE_LETTERS
        }

    def pre_tokens(self, column: pa.Array) -> Words:
        """Split texts at guaranteed token boundaries, leaving those next to non-Latin-1 characters to the library."""
        texts = TextBuffer(column)
        if not self._word_level:
            return Words(
                texts.raw, texts.offsets, texts.offsets[:-1], texts.offsets[1:] - 1
            )
        data = np.frombuffer(texts.raw, np.uint8)
        byte_classes = texts.classify(_BYTE_CLASSES)
        latin_starts = np.flatnonzero(data == _LATIN_LEAD)
        latin_starts = latin_starts[
            (data[latin_starts + 1] != _TIMES) & (data[latin_starts + 1] != _DIVIDED_BY)
        ]
        byte_classes[latin_starts] = byte_classes[latin_starts + 1] = _LETTER
        is_boundary = np.frombuffer(
            bytearray(np.roll(byte_classes, 1) * 16 + byte_classes).translate(
                _TOKEN_BOUNDARY_TABLE
            ),
            bool,
        )
        lowercased = np.frombuffer(bytearray(texts.raw.lower()), np.uint8)
        # Preserve case before a possible combining mark, since upper and lower case may compose differently.
        maybe_accented = np.flatnonzero(data[1:] >= _FIRST_COMBINING_BYTE)
        lowercased[maybe_accented] = data[maybe_accented]
        for match in self._special.finditer(texts.raw):
            start, end = match.span()
            lowercased[start:end], is_boundary[start:end] = data[start:end], False
            is_boundary[[start, end]] = True
        boundaries = np.flatnonzero(is_boundary)
        non_space = np.flatnonzero(byte_classes[boundaries] != _SPACE)
        return Words(
            lowercased.tobytes(),
            texts.offsets,
            boundaries[non_space],
            boundaries[non_space + 1],
        )

    def pre_token_stretches(self, column: pa.Array) -> Iterator[Words]:
        """Iterate over the `pre_tokens` of a chunk, processing a single long text in several segments."""
        return map(
            self.pre_tokens, split_long_text(column) if self._word_level else [column]
        )

    def _ask_library(self, pre_tokens: list[bytes]) -> Iterator[list[int]]:
        """Yield each pre-token's ids. Lowercase words skip normalization and pre-tokenization, the costliest steps."""
        tokenizer = self._library
        model = self._library.model
        for pre_token in map(bytes.decode, pre_tokens):
            if self._word_level and not pre_token.strip(_LOWERCASE_LETTERS):
                yield [
                    token.id
                    for token in model.tokenize(
                        pre_token.translate(self._byte_spelling)
                    )
                ]
            else:
                yield tokenizer.encode(pre_token, add_special_tokens=False).ids

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pre-tokens and the number of ids per pre-token."""
        return self._cache.look_up(words)

    def _ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self.look_up(words)
        return ids, lengths_to_offsets(lengths)[words.bounds]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        ids, offsets = zip(
            *map(self._ids_of, self.pre_token_stretches(column)), strict=True
        )
        return np.concatenate(ids), sum(offsets)
