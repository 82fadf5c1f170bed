"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index on (position, byte).

Fingerprints within Hamming distance `d` have the same byte in at least `8 - d` of their eight
positions. Fingerprints are therefore indexed by position and byte, the posting lists shared by each
pair are counted, and the Hamming distance is computed only for pairs that share at least `8 - d`.

In a single corpus-wide index, each posting list would hold 1/256 of the corpus. The index is therefore
sharded on the bytes at selected positions, chosen so that every near-duplicate pair shares a shard. An
oversized shard is split on an additional position, so nothing is truncated and no edge is lost.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm.arrays import (
    batch_by_cost,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    count_unique,
)
from marketlake.llm.tasks import (
    apply_to_text,
    broadcast_if_small,
    document_identity,
    filter_by_identity,
    pick_representative_row,
)
from marketlake.llm.texts import (
    BLANK,
    LETTER,
    TextBuffer,
    build_byte_class_table,
    split_by_byte_class,
    split_long_text,
)
from marketlake.operators.components import connected_components
from marketlake.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_ROWS = 512
HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_BATCH_SIZE = 1 << 16
_WHITESPACE = " \t\n\v\f\r"
_BYTE_CLASSES = build_byte_class_table(LETTER, {_WHITESPACE: BLANK})
_WHITESPACE_TO_SPACE = bytes.maketrans(_WHITESPACE.encode(), b" " * len(_WHITESPACE))
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _hash_shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the number of shingles per text."""
    texts = TextBuffer(pc.ascii_lower(column))
    byte_classes = texts.classify(_BYTE_CLASSES)
    words = split_by_byte_class(texts, byte_classes)
    # Keep exactly one space after each word so that every shingle is a contiguous slice.
    byte_classes[words.ends] = LETTER
    normalized = np.frombuffer(texts.raw.translate(_WHITESPACE_TO_SPACE), np.uint8)[
        byte_classes != BLANK
    ].tobytes()
    word_offsets = lengths_to_offsets(words.lengths + 1)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - length + 1, np.minimum(word_counts, 1))
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = (
        word_offsets[
            first_words + np.repeat(np.minimum(word_counts, length), shingle_counts)
        ]
        - 1
    )
    hashes = np.empty(len(first_words), "<u8")
    for batch_start in range(0, len(first_words), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        shingles = [
            normalized[start:end]
            for start, end in zip(
                starts[batch].tolist(), ends[batch].tolist(), strict=True
            )
        ]
        hashes[batch] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)
        )
    return hashes, shingle_counts


def _compute_bit_votes(column: pa.Array, length: int) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus the number without."""
    hashes, shingle_counts = _hash_shingles(column, length)
    bin_offsets = offsets_to_segment_ids(lengths_to_offsets(shingle_counts)) * 256
    bytes_by_position = hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    histograms = (
        np.bincount(bin_offsets + values, minlength=256 * len(column))
        for values in bytes_by_position
    )
    set_bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return 2 * set_bit_counts - shingle_counts[:, None]


def fingerprints_of(column: pa.Array, length: int) -> pa.Array:
    """Return each text's SimHash as a signed integer: the bits set in more than half of its shingle hashes."""
    votes = sum(
        _compute_bit_votes(segment, length)
        for segment in split_long_text(column, overlap=length - 1)
    )
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_initial_masks(max_distance: int) -> list[int]:
    """Build one mask per pair of byte blocks. Fingerprints within `max_distance` match in at least two blocks."""
    blocks = np.array_split(range(_FINGERPRINT_BYTES), max_distance + 2)
    masks = (
        sum(0xFF << 8 * int(position) for position in np.concatenate(pair))
        for pair in combinations(blocks, 2)
    )
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return one row per fingerprint and shard. A shard is a `mask` of byte positions plus the masked value, `key`.

    A shard can exceed `shard_rows` only if all its members pass the count filter, in which case it has at
    most `256 ** max_distance` members.
    """

    def assign_shards(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    byte_masks = F.array(
        *(
            F.shiftleft(F.lit(0xFF).cast("long"), 8 * position)
            for position in range(_FINGERPRINT_BYTES)
        )
    )
    unused_byte_masks = F.filter(
        byte_masks, lambda byte: byte.bitwiseAND(F.col("mask")) == 0
    )
    # A near-duplicate pair matches in at least one of any `max_distance + 1` additional positions.
    refined_masks = F.transform(
        F.slice(unused_byte_masks, 1, max_distance + 1),
        lambda byte: byte.bitwiseOR(F.col("mask")),
    )
    is_splittable = F.bit_count("mask") < 8 * (_FINGERPRINT_BYTES - max_distance)

    finalized = []
    pending = assign_shards(
        fingerprints,
        F.array(
            *(F.lit(mask).cast("long") for mask in _build_initial_masks(max_distance))
        ),
    )
    while True:
        shard_sizes = pending.filter(is_splittable).groupBy("mask", "key").count()
        oversized = checkpoint(
            shard_sizes.filter(F.col("count") > shard_rows).drop("count")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, pending)
        oversized = broadcast_if_small(oversized)
        finalized.append(pending.join(oversized, ["mask", "key"], "left_anti"))
        pending = checkpoint(
            assign_shards(
                pending.join(oversized, ["mask", "key"], "left_semi"), refined_masks
            ).distinct()
        )


def find_close_pairs(
    shard_ids: np.ndarray,
    masks: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a shard and are within Hamming distance `max_distance`."""
    is_masked = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) != 0
    min_matches = _FINGERPRINT_BYTES - max_distance - is_masked.sum(axis=1)
    # If the shard key already guarantees enough matches, index one masked position to enumerate all pairs.
    is_indexed = np.where(
        min_matches[:, None] > 0,
        ~is_masked,
        is_masked & (is_masked.cumsum(axis=1) == 1),
    )
    rows, positions = np.nonzero(is_indexed)
    index_keys = (
        shard_ids[rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + fingerprints.view(np.uint8)[rows * _FINGERPRINT_BYTES + positions]
    order = np.argsort(index_keys, kind="stable")
    postings = rows[order]
    candidate_starts = np.argsort(order) + 1
    candidate_counts = (
        np.searchsorted(index_keys[order], index_keys, "right") - candidate_starts
    )
    row_offsets = lengths_to_offsets(is_indexed.sum(axis=1))
    for probe_rows in batch_by_cost(
        np.diff(lengths_to_offsets(candidate_counts)[row_offsets]), 16 * _BATCH_SIZE
    ):
        batch = slice(row_offsets[probe_rows.start], row_offsets[probe_rows.stop])
        candidates = postings[
            concat_ranges(candidate_starts[batch], candidate_counts[batch])
        ]
        pairs, match_counts = count_unique(
            np.repeat(rows[batch], candidate_counts[batch]) << 32 | candidates
        )
        left, right = np.divmod(
            pairs[match_counts >= min_matches[pairs >> 32]], 1 << 32
        )
        is_close = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place, so that every row points to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _rebatch_by_shard(
    sorted_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield shard ids, masks and fingerprints in batches aligned to shard boundaries."""
    masks = fingerprints = np.empty(0, np.int64)
    for batch in sorted_batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        shard_ids = np.cumsum(
            run_start_mask(masks) | run_start_mask(fingerprints & masks)
        )
        last_shard_start = np.searchsorted(shard_ids, shard_ids.max(initial=0))
        yield shard_ids[:last_shard_start], masks[:last_shard_start], fingerprints[
            :last_shard_start
        ]
        masks = masks[last_shard_start:]
        fingerprints = fingerprints[last_shard_start:]
    yield np.zeros(len(masks), np.int64), masks, fingerprints


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (`left`, `right`) between distinct fingerprints, preserving the near-duplicate graph's components.

    Each shard emits at most one edge per member, to the smallest member of its component within the shard.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 2}")

    def build_edges(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_ids, masks, values in _rebatch_by_shard(sorted_batches):
            has_candidates = np.bincount(shard_ids)[shard_ids] > 1
            shard_ids = shard_ids[has_candidates]
            masks = masks[has_candidates]
            values = values[has_candidates]
            roots = np.arange(len(values))
            for left, right in find_close_pairs(shard_ids, masks, values, max_distance):
                _union_sets(roots, left, right)
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                [values[has_parent], values[roots[has_parent]]], ["left", "right"]
            )

    shards = _shard_fingerprints(
        fingerprints.select("fingerprint"), max_distance, shard_rows
    ).repartition("mask", "key")
    sorted_shards = shards.sortWithinPartitions("key", "mask", "fingerprint").select(
        "mask", "fingerprint"
    )
    return sorted_shards.mapInArrow(build_edges, "left long, right long")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity` and `fingerprint`, with the smallest identity in its group as `leader`."""
    fingerprint = apply_to_text(
        docs.sparkSession, partial(fingerprints_of, length=shingle_words), "long"
    )
    doc_fingerprints = checkpoint(
        docs.select(document_identity(docs), fingerprint.alias("fingerprint"))
    )
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders = checkpoint(components.groupBy("root").agg(F.min("first").alias("leader")))
    return doc_fingerprints.join(
        components.join(leaders, "root").select("fingerprint", "leader"), "fingerprint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it
    is set in more than half of the shingles' XXH64 hashes, so a tie gives 0. Documents are connected if their
    fingerprints are within Hamming distance `max_distance`. Fingerprints are deduplicated before the search,
    and only ids and hashes are shuffled.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null, empty and
    blank texts have fingerprint 0 and are matched like any other. Duplicate rows each get a result, and rows
    that share only an id are separate documents. `component_id` is null only if every id in the group is
    null. Empty input gives empty output.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group found by `group_near_duplicates`.

    If several rows have that id and text, exactly one is kept.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    leader_counts = grouped.groupBy("identity").agg(
        F.count_if(F.col("identity") == F.col("leader")).alias("leading")
    )
    duplicates = checkpoint(leader_counts.filter(F.col("leading") != 1))
    unique_docs = filter_by_identity(docs, duplicates, "left_anti")
    duplicate_leaders = duplicates.filter(F.col("leading") > 1)
    if duplicate_leaders.isEmpty():
        return unique_docs
    representatives = (
        filter_by_identity(docs, duplicate_leaders, "left_semi")
        .groupBy(document_identity(docs))
        .agg(pick_representative_row())
    )
    return unique_docs.union(representatives.select("row.*"))
