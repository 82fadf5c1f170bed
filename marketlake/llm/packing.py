"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Token ids are shuffled once into pools, each a random sample of the corpus regardless of input order.
Each pool is bin-packed with the local search in `bins`. The least-filled sequences from all pools are then
repacked together in further, much smaller passes, until their total free space is less than one sequence.

A sequence's `ids` are little-endian unsigned integers, the format that trainers memory-map: two bytes
each, or four if the vocabulary or the end-of-document id requires it.
"""

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from marketlake.llm.bins import merge_bins_best_fit, search
from marketlake.llm.tasks import (
    split_into_chunks,
    limit_arrow_batches,
    sanitized_text,
    record,
    broadcast_with_code,
)
from marketlake.llm.tokenizing import CachingTokenizer
from marketlake.session import new_temp_path

POOL_SEQUENCES = 1_024

# A pool carries at most one open sequence into the next pass per this many sequences of pool capacity.
_SEQUENCES_PER_OPEN_BIN = 16

# Per-piece overhead, in tokens, counted towards the pool size in addition to the piece's ids.
_PIECE_WEIGHT = 64

# Each pass at least halves the number of pools.
_MAX_PASSES = 64

_PIECE_TYPE = (
    "struct<doc_id: long, piece: int, start: long, length: long, offset: long>"
)
_SEQUENCE_SCHEMA = f"n_tokens long, pieces array<{_PIECE_TYPE}>, ids binary"


def _build_sequence_batch(
    pieces: dict[str, pa.Array], ids: np.ndarray, piece_counts: list[int]
) -> pa.RecordBatch:
    """Build one sequence row per group of `piece_counts` consecutive pieces, given their concatenated `ids`."""
    list_offsets = lengths_to_offsets(piece_counts)
    piece_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    sequence_offsets = piece_offsets[list_offsets]
    piece_structs = record(
        **pieces
        | {
            "offset": pa.array(
                piece_offsets[:-1] - np.repeat(sequence_offsets[:-1], piece_counts)
            )
        }
    )
    buffers = [
        None,
        pa.py_buffer((sequence_offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "n_tokens": np.diff(sequence_offsets),
            "pieces": pa.ListArray.from_arrays(
                list_offsets.astype(np.int32), piece_structs
            ),
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_counts), buffers),
        }
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize the documents, split them into pieces of at most `capacity` tokens, and return one sequence per piece."""
    broadcast_tokenizer = broadcast_with_code(
        docs.sparkSession, CachingTokenizer(tokenizer_file)
    )

    def tokenize_chunk(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, doc_offsets = broadcast_tokenizer.value.encode(texts)
        id_dtype = (
            "<u2"
            if max(broadcast_tokenizer.value.highest_id, end_id) < 1 << 16
            else "<u4"
        )
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
        piece_numbers = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        pieces = {
            "doc_id": doc_ids.take(doc_indices),
            "piece": pa.array(piece_numbers, pa.int32()),
            "start": pa.array(piece_numbers * capacity),
            "length": pa.array(
                np.minimum(
                    doc_lengths[doc_indices] - piece_numbers * capacity, capacity
                )
            ),
        }
        return _build_sequence_batch(
            pieces,
            np.insert(ids.astype(id_dtype), doc_offsets[1:], end_id),
            [1] * len(doc_indices),
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"]
            for chunk in split_into_chunks(batch["text"]):
                yield tokenize_chunk(doc_ids, chunk)
                doc_ids = doc_ids[len(chunk) :]

    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(tokenize_partition, _SEQUENCE_SCHEMA)


def _iter_pools(
    batches: Iterator[pa.RecordBatch], weight_budget: int
) -> Iterator[pa.Table]:
    """Group a task's sequences into pools, yielding each as soon as its total `weight` reaches `weight_budget`."""
    pending_batches = []
    remaining_budget = weight_budget
    for batch in batches:
        while len(batch):
            cumulative_weights = np.cumsum(batch["weight"].to_numpy())
            row_count = min(
                int(np.searchsorted(cumulative_weights, remaining_budget)) + 1,
                len(batch),
            )
            pending_batches.append(batch[:row_count])
            batch = batch[row_count:]
            remaining_budget = remaining_budget - cumulative_weights[row_count - 1]
            if remaining_budget <= 0:
                yield pa.Table.from_batches(pending_batches)
                pending_batches = []
                remaining_budget = weight_budget
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _repack_pool(pool: pa.Table, capacity: int, max_open_bins: int) -> pa.RecordBatch:
    """Repack a pool's pieces into fewer sequences, flagging up to `max_open_bins` of the emptiest non-full ones as `is_open`."""
    piece_lists = pool["pieces"].combine_chunks()
    pieces = piece_lists.flatten()
    lengths = pieces.field("length").to_pylist()
    initial_bins = [
        list(range(*bounds))
        for bounds in pairwise(
            lengths_to_offsets(piece_lists.value_lengths().to_numpy()).tolist()
        )
    ]
    bins = search(
        merge_bins_best_fit(initial_bins, lengths, capacity), lengths, capacity
    )

    id_bytes = b"".join(pool["ids"].to_pylist())
    order = [item for items in bins for item in items]
    ids = np.split(
        np.frombuffer(id_bytes, f"<u{len(id_bytes) // sum(lengths)}"),
        np.cumsum(lengths),
    )
    reordered_pieces = dict(
        zip(pieces.type.names, pieces.take(order).flatten(), strict=True)
    )
    packed_batch = _build_sequence_batch(
        reordered_pieces,
        np.concatenate([ids[item] for item in order]),
        list(map(len, bins)),
    )
    is_open = (packed_batch["n_tokens"].to_numpy() < capacity) & (
        np.arange(len(bins)) < max_open_bins
    )
    return packed_batch.append_column("is_open", pa.array(is_open))


def _sequence_weight() -> Column:
    return F.col("n_tokens") + _PIECE_WEIGHT * F.size("pieces")


def _search_pools(
    sequences: DataFrame, pools: int | None, capacity: int, pool_sequences: int
) -> DataFrame:
    """Run one packing pass and write it to shared storage. If `pools` is None, the session's shuffle settings size the tasks."""

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_pools(batches, capacity * pool_sequences):
            yield _repack_pool(
                pool, capacity, ceil(pool_sequences / _SEQUENCES_PER_OPEN_BIN)
            )

    # Partition and sort by a content hash so that a retried task produces the same packing as the failed attempt.
    hashed_df = sequences.withColumns(
        {"lot": F.xxhash64("pieces", "ids"), "weight": _sequence_weight()}
    )
    if pools:
        partitioned_df = (
            hashed_df.repartition(pools, "lot") if pools > 1 else hashed_df.coalesce(1)
        )
    else:
        # Salt with the input partition id to spread out rows that are exact duplicates, including their id.
        partitioned_df = hashed_df.withColumn(
            "reader", F.spark_partition_id()
        ).repartition("lot", "reader")
    packed_df = partitioned_df.sortWithinPartitions("lot").mapInArrow(
        repack_partition, f"{_SEQUENCE_SCHEMA}, is_open boolean"
    )
    numbered_df = packed_df.withColumn("number", F.monotonically_increasing_id())
    path = new_temp_path(sequences.sparkSession, "packed")
    numbered_df.write.partitionBy("is_open").parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(numbered_df.schema).parquet(path)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    pool_sequences: int = POOL_SEQUENCES,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens: `sequence_id`, `n_tokens`, `pieces` and `ids`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `capacity` are
    split, into full-length pieces and a remainder. Each entry in `pieces` has the `doc_id`, the `piece` index and
    `start` position within the document, its `length`, and its `offset` within the sequence. A task holds about
    `pool_sequences` sequences in memory at a time.

    Null or empty text is encoded as just `end_id`, and long text is not truncated. Every row is packed, including
    duplicates and rows with a null id. Ties between pieces of equal length are broken by a content hash.
    Empty input produces no sequences.
    """
    if min(capacity, pool_sequences) < 1:
        raise ValueError("capacity and pool_sequences must be positive")
    limit_arrow_batches(docs.sparkSession)
    sequences = _tokenize_and_split(docs, tokenizer_file, end_id, capacity)
    pools = None
    closed_dfs = []
    columns = sequences.columns
    for pass_index in range(_MAX_PASSES):
        packed_df = _search_pools(
            sequences.select(*columns), pools, capacity, pool_sequences
        )
        packed_df = packed_df.withColumn(
            "sequence_id", F.col("number") * _MAX_PASSES + pass_index
        )
        closed_dfs.append(packed_df.filter("NOT is_open"))
        sequences = packed_df.filter("is_open")
        free_space, total_weight = sequences.agg(
            F.sum(capacity - F.col("n_tokens")), F.sum(_sequence_weight())
        ).first()
        if pools == 1 or (free_space or 0) < capacity:
            break
        required_pools = ceil(total_weight / (capacity * pool_sequences))
        pools = min(required_pools, pools // 2) if pools else required_pools
    return reduce(DataFrame.union, closed_dfs, sequences).select(
        "sequence_id", *columns
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_documents` into one row per piece, with its `sequence_id` and its slice of the packed `ids`."""
    bytes_per_id = (
        (F.octet_length("ids") / F.col("n_tokens")).cast("int").alias("width")
    )
    exploded_df = sequences.select(
        F.inline("pieces"), "sequence_id", "ids", bytes_per_id
    )
    byte_offset, byte_length = (
        (F.col(name) * F.col("width")).cast("int") for name in ("offset", "length")
    )
    return exploded_df.withColumn(
        "ids", F.substring("ids", byte_offset + 1, byte_length)
    ).drop("width")


def packed_crc32(ids: Column, length: Column) -> Column:
    """Compute the CRC-32 of `length` packed ids, widened to little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(packed_ids: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(packed_ids.to_pylist(), lengths.to_pylist(), strict=True)
        widened_ids = (
            np.frombuffer(id_bytes, f"<u{len(id_bytes) // id_count}").astype("<u4")
            for id_bytes, id_count in rows
        )
        return pa.array(map(zlib.crc32, widened_ids), pa.int64())

    return checksum(ids, length)
