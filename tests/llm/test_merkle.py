"""Tests for the Merkle manifest and bitmap ranking against pure-Python references. All tampering is simulated."""

import hashlib
import random
from collections import defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F

from marketlake.llm import bitmap_rank, merkle
from tests.landing import make_df, values
from tests.llm.corpus import make_documents, sort_rows


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(fields: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_root_from_proof(leaf: str, proof: list[tuple[str, str]]) -> str:
    return reduce(lambda node, step: sha256_hex(step[0], node, step[1]), proof, leaf)


def reference_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
    ]
    root, parent_proofs = reference_tree(
        [sha256_hex(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [("".join(siblings[:i]), "".join(siblings[i + 1 :])), *path]
        for siblings, path in zip(sibling_groups, parent_proofs, strict=True)
        for i in range(len(siblings))
    ]


def reference_manifest(rows: list[tuple], fanout: int = 3) -> list[tuple]:
    """Return the expected Merkle proofs for rows whose first two fields are document ID and source."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] is not None, (row[1] or "").encode()].append(
            (row[0] is not None, row[0], reference_leaf_hash(row))
        )
    sorted_groups = [sorted(groups[key]) for key in sorted(groups)]
    subtrees = [
        reference_tree([leaf for *_, leaf in group], fanout) for group in sorted_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return sort_rows(
        (doc_id, position, leaf, subroot, root, proofs[position] + path)
        for group, (subroot, proofs), path in zip(
            sorted_groups, subtrees, subroot_proofs, strict=True
        )
        for position, (_, doc_id, leaf) in enumerate(group)
    )


def assert_matches_reference(docs, fanout: int = 3, **options) -> merkle.Manifest:
    manifest = merkle.build_manifest(docs, fanout=fanout, **options)
    expected = reference_manifest(values(docs, *merkle.FIELDS), fanout)
    assert (
        sort_rows(
            (*row[:-1], list(map(tuple, row.proof)))
            for row in manifest.proofs().collect()
        )
        == expected
    )
    return manifest


@pytest.mark.parametrize(("fanout", "tile_slots"), [(3, 9), (2, 20)])
def test_manifest_matches_reference_across_group_sizes(
    spark, many_tasks, fanout, tile_slots
):
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 4,
        "c": 9,
        "d": 10,
        "é": 27,
        "～": 28,
        "🙂": 82,
        "hot": 300,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    doc_ids = random.Random(1).sample(range(-5_000, 5_000), len(sources))
    docs = make_documents(
        spark,
        [
            (doc_id, f"text {doc_id}", source)
            for doc_id, source in zip(doc_ids, sources)
        ],
    )
    assert_matches_reference(docs, fanout, tile_slots=tile_slots)


def test_edge_case_rows_are_included_and_verified(odd_docs):
    assert (
        values(assert_matches_reference(odd_docs).verify(odd_docs), "verified")
        == [(True,)] * odd_docs.count()
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, no_docs):
    assert assert_matches_reference(
        make_documents(spark, [(1, "x")])
    ).root() == sha256_hex("1:1", "-", "-", "1:1", "1:x")
    empty_manifest = merkle.build_manifest(no_docs)
    assert (
        empty_manifest.root() is None and empty_manifest.verify(no_docs).collect() == []
    )


def test_detects_changed_missing_and_added_documents(spark):
    manifest = merkle.build_manifest(
        make_documents(
            spark, [(1, "a", "x"), (2, "b", "x"), (3, "", "y"), (4, "d"), (5, "e")]
        )
    )
    tampered_docs = make_documents(
        spark,
        [(1, "a", "x"), (2, "b", "y"), (3, None, "y"), (5, "e"), (5, "f"), (6, "g")],
    )
    verification_df = manifest.verify(tampered_docs).withColumn(
        "present", F.col("folded_root").isNotNull()
    )
    assert values(verification_df, "doc_id", "present", "verified") == [
        (1, True, True),
        (2, True, False),
        (3, True, False),
        (4, False, False),
        (5, True, True),
    ]
    assert values(manifest.unlisted(tampered_docs)) == [(2,), (3,), (5,), (6,)]


def test_stored_manifest_round_trips_and_is_rejected_when_corrupted(
    spark, odd_docs, tmp_path
):
    manifest = merkle.build_manifest(odd_docs, fanout=2, tile_slots=4)
    path = str(tmp_path / "manifest")
    manifest.write(path)
    stored = merkle.read_manifest(spark, path, manifest.root())
    assert set(map(repr, stored.verify(odd_docs).collect())) == set(
        map(repr, manifest.verify(odd_docs).collect())
    )
    with pytest.raises(FileExistsError):
        manifest.write(path)
    with pytest.raises(ValueError, match="has the root"):
        merkle.read_manifest(spark, path, sha256_hex("another"))
    max(
        tmp_path.glob("manifest/leaves/*.parquet"), key=lambda file: file.stat().st_size
    ).unlink()
    manifest.leaves.limit(0).write.mode("append").parquet(f"{path}/leaves")
    with pytest.raises(OSError, match="no longer holds"):
        merkle.read_manifest(spark, path)


def test_manifest_diff_reports_added_changed_and_removed_documents(
    spark, no_docs, tmp_path
):
    unchanged_rows = [(1, "a", "same"), (None, None, "same"), (2, "b", "x"), (3, "c")]
    old = merkle.build_manifest(
        make_documents(
            spark, [*unchanged_rows, (4, "", "x"), (5, "e", "gone"), (6, "moved", "x")]
        )
    )
    new = merkle.build_manifest(
        make_documents(
            spark,
            [*unchanged_rows, (4, None, "x"), (3, "c"), (6, "moved", "y"), (None, "f")],
        )
    )
    assert values(new.changes_since(old)) == [
        (3, "added"),
        (4, "changed"),
        (5, "removed"),
        (6, "changed"),
        (None, "added"),
    ]
    assert new.changes_since(new).isEmpty()
    merkle.build_manifest(no_docs).write(str(tmp_path / "empty"))
    empty_manifest = merkle.read_manifest(spark, str(tmp_path / "empty"))
    assert values(empty_manifest.changes_since(old), "change") == [("removed",)] * 7


def test_ranks_dense_sparse_and_extreme_ids_without_global_sort(spark, capsys):
    rng = random.Random(3)
    boundary_ids = {
        sign * (1 << bits) + offset
        for sign in (1, -1)
        for bits in (6, 12, 30, 48)
        for offset in (-1, 0)
    }
    groups = {
        "dense": range(-100, 9_000),
        "sparse": {rng.getrandbits(64) - 2**63 for _ in range(300)},
        "edges": {-(2**63), 2**63 - 1, 0, *boundary_ids},
    }
    expected = [
        (name, doc_id, len(ids), rank)
        for name, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids))
    ]
    df = make_df(
        spark,
        "group string, doc_id long",
        rng.sample([row[:2] for row in expected], len(expected)),
    )
    bitmaps = bitmap_rank.build_bitmaps(df)
    assert bitmaps.filter("group = 'dense'").count() == 4
    assert bitmaps.filter("group = 'sparse' AND size(words) > 1").isEmpty()
    ranked_df = bitmap_rank.with_positions(df, bitmaps, [])
    assert values(ranked_df) == sorted(expected)
    ranked_df.explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" not in plan and "Window" not in plan
