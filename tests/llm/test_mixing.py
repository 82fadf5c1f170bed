"""Tests for mixing sources according to target weights."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs, mixing
from marketlake.llm.mixing import MixSettings
from tests.landing import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    with_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"
SMALL = MixSettings(volume=1.5, max_epochs=2, block_words=7, shard_blocks=10)
SOURCE_WEIGHTS = {"big": 1.0, "capped": 9.0, None: 2.0, "unwanted": 0.0}


def count_words(text: str | None) -> int:
    return len(re.findall(mixing.WORD_PATTERN, text or ""))


def reference_targets(
    sizes: dict, weights: dict, volume: float = 1.5, max_epochs: float = 2
) -> dict:
    """Compute per-source targets by redistributing the excess of capped sources until none exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if weight and source not in capped
        }
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | shares | capped
        capped |= newly_capped


def assert_mix_matches_weights(report, weights: dict) -> None:
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for size, word_count, source, target in values(
        report, "size", "taken", "source", "target"
    ):
        assert 0 <= word_count <= 2 * size
        sizes[source] += size
        sampled_words[source] += word_count
        targets[source] = target
    assert targets == pytest.approx(reference_targets(sizes, weights))
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert dict(values(report, "source", "source_size")) == sizes


@pytest.fixture(scope="module")
def numbered(spark):
    """Return documents in which each word encodes its document ID and position."""
    sources = ["big"] * 60 + ["capped"] * 10 + [None] * 30 + ["unwanted"] * 5
    rows = [
        (n, "".join(f"{n}:{position}\n " for position in range(n * 7 % 23)), source)
        for n, source in enumerate(sources)
    ]
    return with_conflicting_columns(make_documents(spark, rows))


@pytest.fixture(scope="module")
def mix(spark, numbered):
    return mixing.plan_mix(
        numbered, make_df(spark, WEIGHT_SCHEMA, list(SOURCE_WEIGHTS.items())), SMALL
    )


def test_sampled_word_counts_match_source_targets(mix):
    assert_mix_matches_weights(mixing.count_sampled_words(mix).cache(), SOURCE_WEIGHTS)


def test_blocks_documents_and_word_counts_are_consistent(numbered, mix):
    blocks = mixing.build_mixed_blocks(numbered, mix).collect()
    sequences = [
        " ".join(piece.text for piece in block.pieces).split() for block in blocks
    ]
    assert max(map(len, sequences)) == 7 and sum(
        len(words) < 7 for words in sequences
    ) <= 2 * len(SOURCE_WEIGHTS)
    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
    assert len(slots_by_shard) > 20 and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    mixed_docs = mixing.build_mixed_documents(numbered, mix)
    assert mixed_docs.dtypes == numbered.dtypes
    word_counts = Counter(
        word for (text,) in values(mixed_docs, "text") for word in text.split()
    )
    assert word_counts == Counter(word for sequence in sequences for word in sequence)
    assert set(word_counts.values()) == {1, 2}
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert counts_by_doc == Counter(
        dict(values(mixing.count_sampled_words(mix), "doc_id", "taken"))
    )


def test_mixed_documents_are_contiguous_word_spans(spark):
    docs = make_documents(
        spark, [(doc_id, " ".join(map(str, range(200)))) for doc_id in range(5)]
    )
    plan = mixing.plan_mix(docs, make_df(spark, WEIGHT_SCHEMA, [(None, 1.0)]), SMALL)
    rows = [
        list(map(int, text.split()))
        for (text,) in values(mixing.build_mixed_documents(docs, plan), "text")
    ]
    assert all(words == list(range(words[0], words[-1] + 1)) for words in rows)
    assert (
        sum(map(len, rows)) == 1_500 and sum(len(words) == 200 for words in rows) == 5
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, numbered, mix, many_tasks):
    weights = make_df(spark, WEIGHT_SCHEMA, list(SOURCE_WEIGHTS.items()))

    def collect_spans(plan: mixing.MixPlan) -> list[tuple]:
        return values(
            plan.spans, "shard", "slot", "document.doc_id", "first_word", "n_words"
        )

    expected = collect_spans(mix)
    assert (
        collect_spans(mixing.plan_mix(numbered.repartition(11), weights, SMALL))
        == expected
    )
    assert (
        collect_spans(
            mixing.plan_mix(numbered, weights, MixSettings(1.5, 2, 7, 10, seed=1))
        )
        != expected
    )


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    targets = make_df(
        spark,
        "pool string, first_ticket long, quota long",
        [("a", 0, 75_000), ("b", 75_000, 25_000)],
    )
    slot_counts_df = mixing.draw_slot_counts(
        targets, MixSettings(shard_blocks=100)
    ).where("pool = 'b' AND shard < 1000")
    counts = np.array(values(slot_counts_df, "count"))
    assert (counts.mean(), counts.var()) == pytest.approx(
        (25, 100 * 0.25 * 0.75), rel=0.1
    )


def test_permute_yields_uncorrelated_permutations_for_any_size(spark):
    indexes = make_df(
        spark,
        "size long, index long",
        [(size, index) for size in (1, 2, 7, 1_000) for index in range(size)],
    )
    permuted_columns = [
        mixing.permute(F.col("index"), F.col("size"), F.lit(key)).alias(key)
        for key in "ab"
    ]
    permuted_df = indexes.select("*", *permuted_columns).cache()
    assert (
        values(permuted_df, "size", "a")
        == values(permuted_df, "size", "b")
        == values(indexes)
    )
    correlations = np.corrcoef(
        np.array(values(permuted_df.where("size = 1000"), "index", "a", "b")).T
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.1


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    weights = make_df(
        spark, WEIGHT_SCHEMA, [(None, 1.0), (None, 1.0), (None, None), ("absent", 3.0)]
    )
    plan = mixing.plan_mix(odd_docs, weights, MixSettings(volume=5, max_epochs=2))
    expected_counts = [
        (doc_id, count_words(text), 2 * count_words(text))
        for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert values(
        mixing.count_sampled_words(plan), "doc_id", "size", "taken"
    ) == sort_rows(expected_counts)
    expected_docs = [row for row in set(EDGE_CASE_ROWS) if count_words(row[1])] * 2
    assert values(
        mixing.build_mixed_documents(odd_docs, plan), "doc_id", "text"
    ) == sort_rows(expected_docs)
    assert mixing.count_sampled_words(jobs.plan_weighted_mix(no_docs)).collect() == []
    assert values(
        mixing.count_sampled_words(jobs.plan_weighted_mix(odd_docs.where("doc_id = 1")))
    ) == [(1, 0, 0, 0.0, 0, None)]


def test_weights_thousands_of_sources_across_tasks(spark, many_tasks):
    sources = [*(f"host{i:04d}" for i in range(2_000)), None]
    docs = make_documents(
        spark, [(n, "word " * (n * n % 97), source) for n, source in enumerate(sources)]
    )
    weights = {source: jobs.SOURCE_WEIGHTS[i % 3] for i, source in enumerate(sources)}
    assert_mix_matches_weights(
        mixing.count_sampled_words(jobs.plan_weighted_mix(docs)).cache(), weights
    )


def test_job_assigns_weights_round_robin_without_python_udfs(spark, small_dir, capsys):
    docs = values(
        jobs.read_table(spark, small_dir, "documents"), "doc_id", "text", "source"
    )
    report = jobs.mix_sources(spark, small_dir)
    report.explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert values(report.cache(), "doc_id", "size") == [
        (doc_id, count_words(text)) for doc_id, text, _ in docs
    ]
    assert_mix_matches_weights(
        report,
        {
            source: (5, 2, 1)[i % 3]
            for i, source in enumerate(sorted({row[2] for row in docs}))
        },
    )
