"""Tests for sequence packing: local search is checked against brute force, and token IDs by a round trip."""

import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, permutations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import bins, jobs, packing
from tests.landing import values
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.llm.test_lost_executors import simulate_executor_loss


def pack_best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    return bins.merge_bins_best_fit(
        [[item] for item in range(len(lengths))], lengths, capacity
    )


def to_bin_lengths(packed: list[list[int]], lengths: list[int]) -> list[list[int]]:
    return sorted(sorted(lengths[item] for item in items) for items in packed)


def make_sized_documents(spark, sizes: list[int]):
    """Create documents with the given token counts, including the EOS token."""
    return make_documents(
        spark, [(doc_id, "a " * (size - 1)) for doc_id, size in enumerate(sizes)]
    )


def expected_pieces(
    rows: list[tuple], tokenizer_file: str, eos_id: int, capacity: int
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces[
                doc_id, piece_index, start, tuple(ids[start : start + capacity])
            ] += 1
    return pieces


def unpack_sequences(sequences: list, capacity: int, id_type: str = "<u2") -> Counter:
    """Decode the pieces from each sequence's bytes, asserting that they cover the sequence without gaps."""
    pieces = Counter()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.ids, id_type).tolist()
        assert [0, *accumulate(span.length for span in row.pieces)] == [
            *(span.offset for span in row.pieces),
            len(ids),
        ]
        assert len(ids) == row.n_tokens <= capacity
        pieces.update(
            (
                span.doc_id,
                span.piece,
                span.start,
                tuple(ids[span.offset :][: span.length]),
            )
            for span in row.pieces
        )
    return pieces


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 60), max_size=25), st.booleans())
def test_search_converges_to_local_optimum_of_squared_fill(lengths, from_best_fit):
    initial_bins = (
        pack_best_fit(lengths, 60)
        if from_best_fit
        else [[item] for item in range(len(lengths))]
    )
    packed = bins.search(initial_bins, lengths, 60)
    assert sorted(item for items in packed for item in items) == list(
        range(len(lengths))
    )
    assert len(packed) <= len(initial_bins) and all(
        0 < sum(items) <= 60 for items in to_bin_lengths(packed, lengths)
    )
    for target_bin, source_bin in permutations(to_bin_lengths(packed, lengths), 2):
        for n_from_source, n_from_target in bins.SWAP_SIZES:
            deltas = {
                sum(a) - sum(b)
                for a in combinations(source_bin, n_from_source)
                for b in combinations(target_bin, n_from_target)
            }
            fills = [
                (sum(target_bin) + delta, sum(source_bin) - delta) for delta in deltas
            ]
            assert all(
                a * a + b * b <= sum(target_bin) ** 2 + sum(source_bin) ** 2
                for a, b in fills
                if max(a, b) <= 60
            )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([[12], [8]], [[8, 12]]),
        ([[12, 7], [8]], [[7], [8, 12]]),
        ([[11, 4, 4], [9]], [[4, 4], [9, 11]]),
        ([[12, 7], [4, 4]], [[4, 4, 12], [7]]),
    ],
    ids=["move", "one for one", "one for two", "two for one"],
)
def test_each_swap_type_fills_a_bin(before, after):
    lengths = [length for bin_lengths in before for length in bin_lengths]
    item_ids = iter(range(9))
    assert (
        to_bin_lengths(
            bins.search(
                [[next(item_ids) for _ in bin_lengths] for bin_lengths in before],
                lengths,
                20,
            ),
            lengths,
        )
        == after
    )


def test_local_search_uses_fewer_bins_than_best_fit(spark, tokenizer_file):
    rng, sizes = random.Random(1), []
    for _ in range(100):
        first = rng.randint(76, 98)
        second = rng.randint(50, 52)
        sizes += [first, second, 200 - first - second]
    assert len(pack_best_fit(sizes, 200)) > 110
    assert packing.pack_documents(
        make_sized_documents(spark, sizes), tokenizer_file, 1, 200
    ).count() < len(pack_best_fit(sizes, 200))


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, small_dir, tokenizer_file
):
    rows = values(jobs.read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = [
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in expected_pieces(rows, tokenizer_file, 1, 4_096)
    ]
    actual = values(jobs.list_packed_pieces(spark, small_dir))
    assert [row[:5] for row in actual] == sorted(expected) and max(
        row[1] for row in actual
    ) > 0
    assert len({row[5] for row in actual}) == ceil(
        sum(row[3] for row in actual) / 4_096
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_through_packing(
    odd_docs, tokenizer_file, end_id, id_type
):
    sequences = packing.pack_documents(odd_docs, tokenizer_file, end_id, 512).collect()
    assert unpack_sequences(sequences, 512, id_type) == expected_pieces(
        EDGE_CASE_ROWS, tokenizer_file, end_id, 512
    )


def test_splits_only_documents_exceeding_capacity(spark, tokenizer_file, no_docs):
    pieces = packing.explode_pieces(
        packing.pack_documents(
            make_sized_documents(spark, [7, 8, 9, 16]), tokenizer_file, 1, 8
        )
    )
    assert values(pieces, "doc_id", "start", "length") == [
        (0, 0, 7),
        (1, 0, 8),
        (2, 0, 8),
        (2, 8, 1),
        (3, 0, 8),
        (3, 8, 8),
    ]
    assert packing.pack_documents(no_docs, tokenizer_file, 1, 8).collect() == []


def test_merges_underfilled_bins_across_pools_despite_executor_loss(
    spark, tokenizer_file, many_tasks, monkeypatch
):
    rng = random.Random(2)
    sizes = sorted(rng.randint(1, 400) for _ in range(1_500))
    docs = make_sized_documents(spark, sizes)
    original_search_pools = packing._search_pools
    pass_results = []
    baseline = packing.pack_documents(
        docs, tokenizer_file, 1, 1_000, pool_sequences=32
    ).collect()
    assert unpack_sequences(baseline, 1_000) == expected_pieces(
        values(docs, "doc_id", "text"), tokenizer_file, 1, 1_000
    )
    assert len(baseline) <= ceil(sum(sizes) / 1_000) + 1

    def search_with_executor_loss(*args):
        pass_results.append(original_search_pools(*args))
        simulate_executor_loss(spark)
        return pass_results[-1]

    monkeypatch.setattr(packing, "_search_pools", search_with_executor_loss)
    actual = packing.pack_documents(
        docs, tokenizer_file, 1, 1_000, pool_sequences=32
    ).collect()
    assert sorted(actual) == sorted(baseline) and pass_results[0].count() > len(actual)
