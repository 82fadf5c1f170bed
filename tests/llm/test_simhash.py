"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm import jobs, simhash
from tests.landing import make_df, values
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text


def reference_fingerprint(text: str | None, length: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [
            words[start : start + length]
            for start in range(max(len(words) - length + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(component) for node, component in components.items()}


def brute_force_close_pairs(
    nodes: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in nodes
        for b in nodes
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list[tuple], length: int = 3) -> list[tuple]:
    fingerprints = [reference_fingerprint(text, length) for _, text in rows]
    components = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, 2)
    )
    members = {}
    for (doc_id, _), fp in zip(rows, fingerprints, strict=True):
        members.setdefault(components[fp], []).append((doc_id,))
    return sort_rows(
        [
            (i, fp, *sort_rows(members[components[fp]])[0])
            for (i, _), fp in zip(rows, fingerprints, strict=True)
        ]
    )


def actual_groups(docs, *args: int) -> list[tuple]:
    return sort_rows(
        [
            (i, fp % 2**64, component_id)
            for i, fp, component_id in values(
                simhash.group_near_duplicates(docs, *args)
            )
        ]
    )


def generate_fingerprints() -> list[int]:
    """Generate random walks that flip 1-4 bits per step, plus a dense cluster that varies in only two bytes."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fp)
    fingerprints |= {0xAB << 56 | rng.getrandbits(16) << 8 for _ in range(400)}
    return [fp - 2**63 for fp in fingerprints]


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(0, 512), (1, 4), (2, 512), (2, 4), (3, 50)]
)
def test_connected_components_match_brute_force(spark, configure, distance, shard_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    nodes = generate_fingerprints()
    edges = simhash.link_fingerprints(
        make_df(spark, "fingerprint long", [(node,) for node in nodes]),
        distance,
        shard_rows,
    )
    assert reference_components(nodes, values(edges)) == reference_components(
        nodes, brute_force_close_pairs(nodes, distance)
    )


def test_skewed_shard_is_split_and_edge_count_is_bounded_by_node_count(spark):
    skewed = (
        spark.range(20_000)
        .select(F.xxhash64("id").bitwiseAND(0xFFFFFFFF).alias("fingerprint"))
        .distinct()
    )
    assert (
        simhash._shard_fingerprints(skewed, 2, 512)
        .groupBy("mask", "key")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 512
    )
    dense = spark.range(256).select(F.col("id").alias("fingerprint"))
    assert simhash.link_fingerprints(dense, 2).distinct().count() == 255


def test_rejects_unsupported_max_distance(no_docs):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.group_near_duplicates(no_docs, max_distance=7)


@pytest.mark.parametrize("length", [1, 3])
def test_groups_near_duplicates(spark, length):
    base = generate_text("base", 1_500)
    rows = [
        (doc_id, f"{base} {generate_text(doc_id, doc_id % 12)}") for doc_id in range(40)
    ]
    rows += [
        (40, base.upper().replace(" ", " \r\n")),
        *((doc_id, generate_text(doc_id, 50)) for doc_id in range(41, 60)),
    ]
    expected = expected_groups(rows, length)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert actual_groups(make_documents(spark, rows), length) == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert actual_groups(odd_docs) == expected_groups(EDGE_CASE_ROWS)
    deduped = simhash.drop_near_duplicates(odd_docs)
    assert deduped.dtypes == odd_docs.dtypes
    assert values(deduped) == values(
        odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    )
    assert (
        actual_groups(no_docs) == simhash.drop_near_duplicates(no_docs).collect() == []
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = values(jobs.read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_groups(rows)
    ]
    assert values(jobs.group_near_duplicates(spark, small_dir)) == expected
