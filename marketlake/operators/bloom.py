"""Prefilter a large table by the keys of an incremental batch before a join, without shuffling the table.

Uses a split-block Bloom filter, as in Parquet: each key sets one bit in every word of a single block.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import bitmap_bit_mask
from marketlake.operators.joins import BROADCAST_KEYS

# 16 bits per key gives a false positive rate of about 0.1%.
BLOCK_WORDS, KEYS_PER_BLOCK = 8, 32

# Caps the broadcast at about 50 MB. Beyond 16 million keys, the false positive rate increases.
MOST_BLOCKS = 1 << 19


def _build_bloom_filter(
    wanted: DataFrame, keys: Sequence[str], count: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's blocks and the join condition that tests a row for membership."""
    key_hash = F.xxhash64(*keys)
    block_id = F.pmod(
        F.xxhash64(key_hash), F.lit(min(count // KEYS_PER_BLOCK + 1, MOST_BLOCKS))
    )
    bit_masks = {
        f"_word_{i}": bitmap_bit_mask(F.shiftright(key_hash, 6 * i))
        for i in range(BLOCK_WORDS)
    }
    blocks = wanted.groupBy(block_id.alias("_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    )
    return F.broadcast(blocks), (block_id == F.col("_block")) & all_bits_set


def probably_among(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Semi-join `rows` to the at most `count` keys in `wanted`, allowing a few false positives. Key types must match."""
    return rows.join(*_build_bloom_filter(wanted, keys, count), "left_semi")


def bloom_anti_join(
    rows: DataFrame,
    unwanted: DataFrame,
    keys: Sequence[str],
    count: int | None,
    condition: Column | bool = True,
) -> DataFrame:
    """Drop exactly those rows whose key is in `unwanted` and that satisfy `condition`. Key types must match.

    Passing the key `count` avoids a full shuffle: a small key set is broadcast, and for a large one only the
    rows that pass its Bloom filter are shuffled. Without `count`, Spark chooses the join strategy.
    """
    unwanted_keys = unwanted.select(
        *(F.col(key).alias(f"_unwanted_{key}") for key in keys)
    )
    join_condition = reduce(
        and_, (F.col(key) == F.col(f"_unwanted_{key}") for key in keys)
    ) & F.lit(condition)
    if count is None:
        return rows.join(unwanted_keys, join_condition, "left_anti")
    if count <= BROADCAST_KEYS:
        return rows.join(F.broadcast(unwanted_keys), join_condition, "left_anti")
    blocks, might_contain = _build_bloom_filter(unwanted, keys, count)
    retained_candidates = rows.join(blocks, might_contain, "left_semi").join(
        unwanted_keys, join_condition, "left_anti"
    )
    return rows.join(blocks, might_contain, "left_anti").unionByName(
        retained_candidates
    )
