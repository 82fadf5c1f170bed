"""Tests that processing long texts in chunks bounds memory without changing results. All texts are synthetic."""

import tracemalloc
from collections.abc import Callable
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from marketlake.llm import texts
from marketlake.llm.arrays import Vocabulary
from marketlake.llm.decontamination import LeakThresholds, LeakMatcher
from marketlake.llm.quality import ngram_features
from marketlake.llm.simhash import fingerprints_of
from marketlake.llm.token_counts import TokenCountTable, TokenCounter
from marketlake.llm.tokenizing import CachingTokenizer
from marketlake.llm.toxicity import build_term_features, build_window_features
from tests.llm.corpus import generate_text

QUESTION = generate_text("question", 6)
ANSWER = generate_text("answer", 3)
TEXT_FRAGMENTS = [
    QUESTION,
    ANSWER,
    generate_text("filler", 7),
    "ba",
    "Ba",
    "'ll",
    "<|endoftext|>",
    "\u0301",
    *"é漢1.—   \n\v",
]
OPERATIONS = [
    "quality",
    "toxicity",
    "fingerprints",
    "leaks",
    "token_ids",
    "token_counts",
]


@pytest.fixture(scope="module")
def work(tokenizer_file) -> dict[str, Callable[[pa.Array], object]]:
    tokenizer = CachingTokenizer(tokenizer_file)
    sample = pa.array([f"{ANSWER} ba"])
    matcher = LeakMatcher(
        pa.table({"item_id": [1], "question": [QUESTION], "answer": [ANSWER]}),
        LeakThresholds(stride=4),
    )
    counter = TokenCounter(TokenCountTable(sample, tokenizer, bits=6), tokenizer)
    return {
        "quality": ngram_features,
        "toxicity": lambda column: build_term_features(
            column, Vocabulary(texts.prose_words(sample).hashes())
        ),
        "fingerprints": lambda column: fingerprints_of(column, 3).to_pylist(),
        "leaks": lambda column: matcher(column).to_pylist(),
        "token_ids": tokenizer.encode,
        "token_counts": lambda column: counter(column).to_pylist(),
    }


@pytest.mark.parametrize("name", OPERATIONS)
@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    size=st.integers(1, 60),
)
@example(
    text=f"{generate_text('before', 40)} {QUESTION} {ANSWER} {generate_text('after', 40)}",
    size=1,
)
@example(text="   two      words   ", size=1)
def test_chunking_does_not_change_results(work, name, text, size):
    column = pa.array(["another text", text])[1:]
    expected = work[name](column)
    with patch.object(texts, "STRETCH_BYTES", size):
        np.testing.assert_equal(work[name](column), expected)


def test_chunking_does_not_shift_toxicity_windows(monkeypatch):
    column = pa.array([generate_text("windows", 3_000)])
    vocabulary = Vocabulary(texts.prose_words(pa.array(["ba de"])).hashes())
    expected = build_window_features(column, vocabulary, np.array([0, 0.01]))
    monkeypatch.setattr(texts, "STRETCH_BYTES", 700)
    np.testing.assert_equal(
        build_window_features(column, vocabulary, np.array([0, 0.01])), expected
    )


@pytest.mark.parametrize("name", OPERATIONS)
def test_working_memory_scales_with_chunk_size_not_text_length(work, name, monkeypatch):
    monkeypatch.setattr(texts, "STRETCH_BYTES", 1 << 13)
    column = pa.array([f"{generate_text('page', 500)}\n" * 500])
    tracemalloc.start()
    try:
        result = work[name](column)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result) and peak_bytes < 2 * retained_bytes + column.nbytes
