"""Tests for retrieving and verifying leaked benchmark items. All questions and answers are synthetic."""

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import jobs
from marketlake.llm.arrays import mix_hashes
from marketlake.llm.bm25 import Bm25Index
from marketlake.llm.decontamination import (
    LeakThresholds,
    LeakMatcher,
    build_completion_items,
    drop_contaminated,
    find_leaks,
)
from tests.landing import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def collect_leaks(docs, items, **options: object) -> list[tuple]:
    return values(find_leaks(docs, items, **options), "doc_id", "leaks.item_id")


def brute_force_scores(
    items: list[list[int]], queries: list[list[int]]
) -> dict[tuple[int, int], float]:
    doc_freq = Counter(term for item in items for term in set(item))
    avg_length = sum(map(len, items)) / len(items)
    scores = {}
    for item_id, item in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        weights = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * 2.2
            * term_freq
            / (term_freq + length_norm)
            for term, term_freq in Counter(item).items()
        }
        for query_id, terms in enumerate(queries):
            scores[query_id, item_id] = sum(
                weights.get(term, 0) for term in set(terms)
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize("block_size", [1, 3, 64])
@pytest.mark.parametrize("threshold", [0.07, 0.31, 0.83])
def test_block_max_wand_matches_brute_force(block_size, threshold):
    rng = np.random.default_rng(1)

    def generate_term_lists(
        count: int, max_length: int
    ) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
        term_lists = [
            (rng.zipf(1.3, rng.integers(1, max_length)) % 150).tolist()
            for _ in range(count)
        ]
        row_ids = np.repeat(np.arange(count), list(map(len, term_lists)))
        return (
            term_lists,
            row_ids,
            mix_hashes(np.concatenate(term_lists).astype(np.uint64)),
        )

    (items, *occurrences), (queries, query_ids, hashes) = generate_term_lists(
        200, 20
    ), generate_term_lists(60, 70)
    index = Bm25Index(*occurrences, block_size)
    in_vocabulary, terms = index.terms.find(hashes)
    hits = index.search(query_ids[in_vocabulary], terms, threshold)
    expected = {
        pair: score
        for pair, score in brute_force_scores(items, queries).items()
        if score >= threshold
    }
    assert len(hits) == len(expected) > 0
    assert {(query, item): score for query, item, score in hits} == pytest.approx(
        expected
    )


def test_flags_and_drops_only_contaminated_documents(spark):
    question = generate_text("question", 30)
    answer = generate_text("answer", 12)
    filler = generate_text("filler", 200)
    words = f"{question} {answer}".split()
    contaminated = [
        f"{filler} {question} {answer} {filler}",
        "“" + "” —\n".join(words).upper() + "!",
        " ".join(
            "changed" if position % 9 == 4 else word
            for position, word in enumerate(words)
        ),
        f"{question} {filler}",
        f"{generate_text('long', 400_000)} {question} {answer}",
    ]
    clean = [
        filler,
        f"{filler} {answer}",
        " ".join(words[:9]),
        " ".join(reversed(words)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, list(enumerate(contaminated + clean)))
    )
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [(77, question, answer), (78, generate_text("other", 20), "yes")],
    )
    assert [item_ids for _, item_ids in collect_leaks(docs, items)] == [[77]] * len(
        contaminated
    ) + [[]] * len(clean)
    assert values(drop_contaminated(docs, items)) == values(
        docs.filter(f"doc_id >= {len(contaminated)}")
    )


def test_detects_prefix_suffix_question_only_and_long_ngram_leaks(spark):
    words = generate_text("item", 59).split()
    essay = generate_text("essay", 1_000).split()
    question = generate_text("question", 20).split()
    rows = [
        (1, " ".join(words[:42]), " ".join(words[42:])),
        (2, " ".join(question), generate_text("answer", 100)),
    ]
    rows += [(3, generate_text("brief", 8), " ".join(essay))]
    edited = [*question[:10], "changed", *question[11:]]
    cases = [
        (words[:33], [1]),
        (words[-37:], [1]),
        (question, [2]),
        (edited, [2]),
        ([generate_text("brief", 8)], [3]),
    ]
    cases += [
        (essay[500:512], []),
        *((["pad"] * offset + essay[500:513], [3]) for offset in range(985, 2_030, 7)),
    ]
    docs = make_documents(
        spark,
        [
            (doc_id, " ".join(["pad", *excerpt, "pad"]))
            for doc_id, (excerpt, _) in enumerate(cases)
        ],
    )
    assert collect_leaks(docs, make_df(spark, ITEM_SCHEMA, rows)) == [
        (doc_id, item_ids) for doc_id, (_, item_ids) in enumerate(cases)
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_long_ngram_alone_is_a_leak_only_if_distinctive(spark, index_bytes):
    prefix = generate_text("instruction", 15)
    bodies = [generate_text(seed, 90) for seed in range(3)]
    rows = [
        (item_id, f"{prefix} {text}", "yes")
        for item_id, text in enumerate([*bodies, bodies[2].upper()])
    ]
    cases = [
        (prefix, []),
        (" ".join(bodies[0].split()[40:53]), [0]),
        (" ".join(bodies[2].split()[:13]), [2, 3]),
    ]
    docs = make_documents(
        spark,
        [(doc_id, f"pad {excerpt} pad") for doc_id, (excerpt, _) in enumerate(cases)],
    )
    expected = [(doc_id, item_ids) for doc_id, (_, item_ids) in enumerate(cases)]
    assert (
        collect_leaks(docs, make_df(spark, ITEM_SCHEMA, rows), index_bytes=index_bytes)
        == expected
    )


def test_prefix_shared_by_many_items_does_not_trigger_verification():
    prefix = generate_text("instruction", 15)
    item_ids = range(8_000)
    questions = [f"{prefix} {generate_text(item_id, 12)}" for item_id in item_ids]
    matcher = LeakMatcher(
        pa.table(
            {"item_id": item_ids, "question": questions, "answer": ["yes"] * 8_000}
        ),
        LeakThresholds(),
    )
    with patch.object(matcher, "_overlaps", wraps=matcher._overlaps) as overlaps_spy:
        prefix_leaks, question_leaks = matcher(
            pa.array([f"{prefix} {'pad ' * 200}", questions[77]])
        ).to_pylist()
    assert (
        prefix_leaks == []
        and [leak["item_id"] for leak in question_leaks] == [77]
        and overlaps_spy.call_count == 1
    )


def test_overlaps_match_brute_force_ngram_coverage():
    rng = random.Random(5)
    thresholds = LeakThresholds(min_score=1e-6, min_run=99)
    words = [f"w{i}" for i in range(20)]
    item = pa.table(
        {
            "item_id": [1],
            "question": [" ".join(words[:10])],
            "answer": [" ".join(words[10:])],
        }
    )
    matcher = LeakMatcher(item, thresholds)
    texts = [[word for word in words if rng.random() < 0.75] for _ in range(300)]
    expected = []
    for text in texts:
        match_starts = [
            start
            for start in range(18)
            if all(word in text for word in words[start : start + 3])
        ]
        covered = {start + offset for start in match_starts for offset in range(3)}
        question_overlap, answer_overlap = (
            len(covered & set(span)) / 10 for span in (range(10), range(10, 20))
        )
        expected.append(
            [(question_overlap, answer_overlap)]
            * (question_overlap >= 0.8 or min(question_overlap, answer_overlap) >= 0.5)
        )
    actual = matcher(pa.array(map(" ".join, texts))).to_pylist()
    assert [
        [(leak["question_overlap"], leak["answer_overlap"]) for leak in leaks]
        for leaks in actual
    ] == expected
    assert [] in expected and [(0.5, 0.7)] in expected


def test_matches_scripts_without_spaces_and_logs_too_short_items(spark, caplog):
    rows = [
        (1, "地球上最长的河流是哪一条？", "尼罗河最长"),
        (2, "แม่น้ำสายใดยาวที่สุดในโลก", None),
        (3, "two", "words"),
    ]
    texts = [
        "他问道：地球上最长的河流是哪一条? 尼罗河最长。",
        "เขาถามว่าแม่น้ำสายใดยาวที่สุดในโลกนะ",
        "今天的河流很长。two words",
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    assert collect_leaks(docs, make_df(spark, ITEM_SCHEMA, rows)) == [
        (0, [1]),
        (1, [2]),
        (2, []),
    ]
    assert "cannot be found in any text: [3]" in caplog.text


def test_scattered_phrases_do_not_match_short_item_when_long_item_is_indexed(spark):
    phrases = [generate_text(seed, 3) for seed in range(10)]
    scattered = f" {generate_text('filler', 150)} ".join(phrases)
    docs = make_documents(
        spark,
        [
            (0, scattered),
            (1, f"{scattered} {' '.join(phrases)}"),
            (2, generate_text("essay", 3_000)),
        ],
    )
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (1, " ".join(phrases[:7]), " ".join(phrases[7:])),
            (2, generate_text("essay", 3_000), None),
        ],
    )
    assert collect_leaks(docs, items) == [(0, []), (1, [1]), (2, [2])]


@pytest.mark.parametrize("index_bytes", [1 << 20, 700])
def test_exact_copy_fully_matches_at_any_offset_and_index_size(spark, index_bytes):
    lengths = {1: 4, 2: 64, 3: 150, 4: 30}
    texts = [
        (item_id, generate_text(item_id, length)) for item_id, length in lengths.items()
    ]
    rows = [
        (
            offset,
            f"{generate_text('before', offset)} {texts[offset % 4][1]} {generate_text('after', 9)}",
        )
        for offset in range(320)
    ]
    items = build_completion_items(make_df(spark, "item_id long, text string", texts))
    actual = (
        find_leaks(make_documents(spark, rows), items, index_bytes=index_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(leak) for leak in row.leaks] for row in actual] == [
        [(offset % 4 + 1, 1, 1, 1)] for offset in range(320)
    ]


def test_scores_of_edited_and_partial_copies_are_independent_of_index_size(spark):
    texts = [
        (
            item_id,
            f"{generate_text('opening', 8)} {generate_text(item_id, 20 + 30 * item_id)}",
        )
        for item_id in range(6)
    ]
    rows = []
    for item_id, text in texts:
        words = text.split()
        rows.append(
            (
                item_id,
                " ".join(
                    "changed" if position % 9 == 4 else word
                    for position, word in enumerate(words)
                ),
            )
        )
        rows.append(
            (
                10 + item_id,
                " ".join([*words[:20], generate_text("aside", 170), *words[20:]]),
            )
        )
    docs = make_documents(spark, rows)
    items = build_completion_items(make_df(spark, "item_id long, text string", texts))
    expected = find_leaks(docs, items).orderBy("doc_id").collect()
    assert all(0 < row.leaks[0].score < 1 for row in expected[:6])
    for index_bytes in (3_000, 1_000):
        assert (
            find_leaks(docs, items, index_bytes=index_bytes).orderBy("doc_id").collect()
            == expected
        )


@pytest.mark.parametrize("index_bytes", [1 << 20, 300])
def test_handles_edge_case_documents_and_items(spark, odd_docs, no_docs, index_bytes):
    duplicate_item = (1, generate_text("repeated", 30), None)
    rows = [
        duplicate_item,
        duplicate_item,
        (2, *duplicate_item[1:]),
        (None, generate_text("no id", 30), ""),
    ]
    rows += [(3, None, None), (4, "two", "words"), (5, "!", "?")]
    items = with_conflicting_columns(make_df(spark, ITEM_SCHEMA, rows))
    item_ids_by_text = {
        generate_text("repeated", 30): [1, 2],
        generate_text("no id", 30): [None],
    }
    expected = sort_rows(
        [(doc_id, item_ids_by_text.get(text, [])) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert collect_leaks(odd_docs, items, index_bytes=index_bytes) == expected
    clean_docs = drop_contaminated(odd_docs, items, index_bytes=index_bytes)
    assert values(clean_docs) == [
        row for row in values(odd_docs) if row[1] not in item_ids_by_text
    ]
    assert values(
        drop_contaminated(odd_docs, make_df(spark, ITEM_SCHEMA, []))
    ) == values(odd_docs)
    assert collect_leaks(no_docs, items) == []


def test_job_flags_documents_containing_benchmark_items(spark, small_dir):
    def read_normalized_texts(table: str, id_column: str) -> list[tuple[int, str]]:
        rows = values(jobs.read_table(spark, small_dir, table), id_column, "text")
        return [
            (row_id, " ".join(["", *re.findall(r"\w+", text.lower()), ""]))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected_leaks = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    ]
    assert any(item_ids for _, item_ids in expected_leaks)
    actual = values(
        jobs.find_benchmark_leaks(spark, small_dir),
        "doc_id",
        "leaks.item_id",
        "contaminated",
    )
    assert actual == [
        (doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected_leaks
    ]
