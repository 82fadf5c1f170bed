"""Read and write token ids as ORC files sorted by ascending `doc_id`.

ORC stores the ids with integer run-length encoding, in stripes that tasks can read independently.
Because the rows are sorted, file, stripe and row group statistics enable data skipping for range
queries, and Bloom filters on `doc_id` do the same for point lookups.

Each row holds `doc_id`, `ids`, `n_tokens` (the length of `ids`), `part` (the file's partition index)
and `offset` (the number of token ids before the row in that file).
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.tasks import (
    broadcast_if_small,
    split_into_chunks,
    limit_arrow_batches,
    sanitized_text,
    broadcast_with_code,
)
from marketlake.llm.tokenizing import CachingTokenizer
from marketlake.session import checkpoint

STRIPE_BYTES = 16 << 20
ROW_GROUP_ROWS = 1_000

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"


def _encode(sorted_docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    limit_arrow_batches(sorted_docs.sparkSession)
    tokenizer = broadcast_with_code(
        sorted_docs.sparkSession, CachingTokenizer(tokenizer_file)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for chunk in split_into_chunks(batch["text"]):
                ids, offsets = tokenizer.value.encode(chunk)
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                columns = [
                    doc_ids[: len(chunk)],
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                    id_lists,
                ]
                yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
                doc_ids = doc_ids[len(chunk) :]
                tokens_written = tokens_written + len(ids)

    return sorted_docs.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize every text, append `eos_id`, and write one ORC file per `doc_id` range to the new directory `path`.

    Texts are shuffled once, before tokenization; the session's shuffle settings determine the file sizes.

    A null or empty text is encoded as just `eos_id`, and long texts are not truncated. Every row is written,
    including duplicates. Rows that share an id are ordered by a hash of their text, and null ids sort first.
    Empty input produces a directory that reads as an empty DataFrame.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    encoded = _encode(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        tokenizer_file,
        eos_id,
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_GROUP_ROWS,
        "orc.row.index.stride": ROW_GROUP_ROWS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as `doc_id`, `start` (the row's global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC reader, which uses its metadata to skip data.
    """
    limit_arrow_batches(spark)
    encoded = spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(path)
    partition_sizes = encoded.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    preceding_tokens = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    partition_offsets = broadcast_if_small(
        checkpoint(partition_sizes.select("part", preceding_tokens.alias("before")))
    )
    start = F.col("before") + F.col("offset")
    return encoded.join(partition_offsets, "part").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of each list of ids, serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return checksum(ids)
