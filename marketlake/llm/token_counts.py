"""Exact token counts from a two-tier lookup of pre-token lengths, without shuffling texts or pre-tokens.

The first tier is a small hash table of the corpus's most frequent pre-tokens, built once from mergeable
Misra-Gries summaries (Agarwal et al., 2012) and broadcast. The second is a per-worker cache in front
of the tokenizer. Both tiers affect only performance, never results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.pre_tokens import (
    MAX_INLINE_KEY_BYTES,
    DirectMappedTable,
    factorize_words,
    compute_cache_keys,
    words_to_bytes,
)
from marketlake.llm.tasks import (
    apply_to_text,
    split_into_chunks,
    limit_arrow_batches,
    sanitized_text,
    broadcast_with_code,
)
from marketlake.llm.texts import Words
from marketlake.llm.tokenizing import CachingTokenizer

_SUMMARY_SCHEMA = pa.schema([("piece", pa.string()), ("count", pa.int64())])

# Approximate summary budget across all tasks, as a multiple of the table size, and the minimum budget per task.
_REPORTED_TABLES, _LEAST_REPORTED = 4, 256


def _merge_summaries(*summaries: pa.Table, size: int) -> pa.Table:
    """Merge summaries into one of at most `size` pre-tokens, subtracting the largest evicted count from all counts."""
    totals = (
        pa.concat_tables(summaries)
        .group_by("piece", use_threads=False)
        .aggregate([("count", "sum")])
    )
    counts = totals["count_sum"].to_numpy()
    if len(counts) > size:
        counts = counts - np.partition(counts, -size - 1)[-size - 1]
    return pa.table([totals["piece"], counts], schema=_SUMMARY_SCHEMA).filter(
        counts > 0
    )


def _count_pre_tokens(words: Words) -> pa.Table:
    """Return exact counts of the pre-tokens that are short enough for the lookup table."""
    value_counts = pc.value_counts(
        words_to_bytes(
            words.pick(np.flatnonzero(words.lengths <= MAX_INLINE_KEY_BYTES))
        )
    )
    return pa.table(value_counts.flatten(), schema=_SUMMARY_SCHEMA)


class _SummaryAccumulator(AccumulatorParam):
    """Collects summaries as tasks finish, merging them whenever they exceed `2 * size` entries or 64 tables."""

    def __init__(self, size: int) -> None:
        self._size = size

    def zero(self, value: list[pa.Table]) -> list[pa.Table]:
        return []

    def addInPlace(
        self, value1: list[pa.Table], value2: list[pa.Table]
    ) -> list[pa.Table]:
        pending = value1 + value2
        is_full = sum(map(len, pending)) > 2 * self._size or len(pending) > 64
        return [_merge_summaries(*pending, size=self._size)] if is_full else pending


def find_frequent_pre_tokens(
    docs: DataFrame, tokenizer: CachingTokenizer, size: int
) -> pa.Table:
    """Return up to `size` frequent short pre-tokens in the corpus, each as `piece` with a lower bound on its `count`.

    Each task adds one summary to an accumulator, so nothing is shuffled. The more tasks there are, the
    fewer entries each reports. With k entries and n pre-tokens, counts are underestimated by at most n / (k + 1).
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(sanitized_text().alias("text"))
    entries_per_task = min(
        size,
        max(
            _REPORTED_TABLES * size // (texts.rdd.getNumPartitions() or 1),
            _LEAST_REPORTED,
        ),
    )
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)
    accumulator_param = _SummaryAccumulator(size)
    summaries = docs.sparkSession.sparkContext.accumulator(
        [_SUMMARY_SCHEMA.empty_table()], accumulator_param
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = [_SUMMARY_SCHEMA.empty_table()]
        for chunk in (
            chunk for batch in batches for chunk in split_into_chunks(batch["text"])
        ):
            for words in broadcast_tokenizer.value.pre_token_stretches(chunk):
                pending = accumulator_param.addInPlace(
                    pending, [_count_pre_tokens(words)]
                )
        summaries.add([_merge_summaries(*pending, size=entries_per_task)])
        yield from ()

    texts.mapInArrow(summarize_partition, "nothing int").collect()
    return _merge_summaries(*summaries.value, size=size)


class TokenCountTable:
    """A hash table of token counts with `2 ** bits` 17-byte slots. Collisions keep the most frequent pre-token."""

    def __init__(
        self,
        texts: pa.Array,
        tokenizer: CachingTokenizer,
        bits: int,
        weights: np.ndarray | int = 1,
    ) -> None:
        """Build the table from the pre-tokens of `texts`, weighting each text's occurrences by `weights`."""
        words = tokenizer.pre_tokens(texts)
        short_words = words.pick(np.flatnonzero(words.lengths <= MAX_INLINE_KEY_BYTES))
        _, codes = factorize_words(short_words)
        _, first_indices = np.unique(codes, return_index=True)
        counts = np.bincount(
            codes, np.broadcast_to(weights, len(texts))[short_words.owners()]
        )
        distinct_words = short_words.pick(first_indices)
        frequency_order = np.argsort(-counts, kind="stable")
        self._slots = DirectMappedTable(bits)
        self._lengths = np.zeros(1 << bits, np.uint8)
        slots, inserted = self._slots.claim(
            compute_cache_keys(distinct_words)[:, frequency_order]
        )
        self._lengths[slots] = tokenizer.look_up(distinct_words)[1][
            frequency_order[inserted]
        ]

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a token count per pre-token and the indices of the misses, whose counts are undefined."""
        slots, misses = self._slots.find(compute_cache_keys(words))
        return self._lengths[slots].astype(np.int64), misses


class TokenCounter:
    """Counts tokens per text in a chunk using the lookup table, falling back to the caching tokenizer on a miss."""

    def __init__(self, table: TokenCountTable, tokenizer: CachingTokenizer) -> None:
        self._table, self._tokenizer = table, tokenizer

    def _count(self, words: Words) -> np.ndarray:
        lengths, misses = self._table.look_up(words)
        _, lengths[misses] = self._tokenizer.look_up(words.pick(misses))
        return np.diff(lengths_to_offsets(lengths)[words.bounds])

    def __call__(self, column: pa.Array) -> pa.Array:
        return pa.array(
            sum(map(self._count, self._tokenizer.pre_token_stretches(column)))
        )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table_bits: int = 18
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes` and token count `n_tokens`, without adding special tokens.

    A first pass finds the frequent pre-tokens across all documents; the broadcast table takes
    `17 * 2 ** table_bits` bytes regardless of corpus size.

    Null and empty texts have 0 bytes and 0 tokens, and long texts are not truncated. Duplicate rows and
    rows with a null id are each counted. Empty input gives empty output.
    """
    frequent_pre_tokens = find_frequent_pre_tokens(
        docs, CachingTokenizer(tokenizer_file), 1 << table_bits
    )
    pre_tokens = frequent_pre_tokens["piece"].combine_chunks()
    counts = frequent_pre_tokens["count"].to_numpy()
    table = TokenCountTable(
        pre_tokens, CachingTokenizer(tokenizer_file), table_bits, counts
    )
    n_tokens = apply_to_text(
        docs.sparkSession, TokenCounter(table, CachingTokenizer(tokenizer_file)), "long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
