"""Tests for secret scanning. All credentials used here are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import jobs
from marketlake.llm.texts import TextBuffer
from marketlake.llm.trigrams import (
    MATCH_ALL,
    TrigramIndex,
    all_of,
    any_of,
    build_trigram_query,
    trigrams_of,
)
from tests.landing import values
from tests.llm.corpus import make_documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", all_of(["aki", "kia"])),
        ("abc.*(def|ghi)", all_of(["abc", any_of(["def", "ghi"])])),
        ("ab[cd]", any_of(["abc", "abd"])),
        ("ab_?c", any_of(["abc", all_of(["ab_", "b_c"])])),
        ("(ab){2,}", all_of(["aba", "bab"])),
        ("[0-9a-f]{16,}", MATCH_ALL),
        ("(abc)*d", MATCH_ALL),
        ("abc|d", MATCH_ALL),
        ("(?!abc)d", MATCH_ALL),
        ("(?i)key", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(re.compile(pattern)) == query


PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "ab",
            "abc",
            "Bca",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            "é",
            r"\b",
            "(?=a)",
        ]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "({}){{2}}{}", "({})+{}"]),
        inner,
        inner,
    ),
    max_leaves=5,
)


@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    PATTERNS,
    st.sampled_from([0, re.I | re.A]),
    st.lists(st.text("abcABé ", max_size=10), min_size=1, max_size=20),
)
def test_trigram_index_has_no_false_negatives(pattern, flags, texts):
    compiled = re.compile(pattern, flags)
    query = build_trigram_query(compiled)
    candidates = TrigramIndex(
        TextBuffer(pa.array(texts)), trigrams_of(query)
    ).candidates(query)
    assert {row for row, text in enumerate(texts) if compiled.search(text)} <= set(
        candidates
    )


def test_candidates_contain_all_required_trigrams():
    query = build_trigram_query(re.compile("AKIA[A-Z]+"))
    index = TrigramIndex(
        TextBuffer(pa.array(["aki", "AKIAX", "", "kia aki", "ak", "ia"])),
        trigrams_of(query),
    )
    assert index.candidates(query).tolist() == [1, 3]


def test_job_matches_reference_scan(spark, small_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_scan(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())

    expected = [
        build_expected_row(*row)
        for row in values(
            jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    ]
    assert any(row[1] for row in expected)
    assert values(jobs.scan_secrets(spark, small_dir).drop("spans")) == expected
