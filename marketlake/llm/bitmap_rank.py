"""Rank the rows of each group by `doc_id` using compressed bitmaps instead of a sort.

A group's ids are stored as bits in 64-bit words, and 64 consecutive words form a container. Only non-empty
words and containers are stored, so sparse ids cost no more than dense ones. Prefix sums count the ids
before each word and each container, and an id's rank is the sum of those two counts and one popcount.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import bitmap_bit_mask, bitmap_word_index
from marketlake.operators.ordered import rank_within_group
from marketlake.session import checkpoint

# Container prefix sums are computed in pages of at most `2 ** _PAGE_BITS` entries. After two levels of
# paging, a whole group has fewer entries than that.
_PAGE_BITS = 18
_PAGE_LEVELS = 2

# Sentinel word index for rows with a null id; sorts before the word index of any real id.
_NULL_ID_WORD_INDEX = -(1 << 62)


def _doc_word_index() -> Column:
    return F.coalesce(bitmap_word_index("doc_id"), F.lit(_NULL_ID_WORD_INDEX))


def _popcount_below(bits: Column, value: Column) -> Column:
    """Count the set bits of a word below the bit that represents `value`."""
    high_mask = F.call_function(
        "shiftleft", F.lit(-1).cast("long"), F.pmod(value, F.lit(64)).cast("int")
    )
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(high_mask)))


def _with_prefix_sums(df: DataFrame, levels: int) -> DataFrame:
    """Add each group's exclusive prefix sum of `size`, ordered by `key`, as `before`, and its total as `group_size`."""
    if not levels:
        group_window = Window.partitionBy("group")
        prefix_sum = F.sum("size").over(group_window.orderBy("key")) - F.col("size")
        return df.withColumns(
            {"before": prefix_sum, "group_size": F.sum("size").over(group_window)}
        )
    paged = df.withColumn("page", F.shiftright("key", _PAGE_BITS))
    page_sizes = paged.groupBy("group", F.col("page").alias("key")).agg(
        F.sum("size").alias("size")
    )
    page_offsets = (
        _with_prefix_sums(page_sizes, levels - 1)
        .withColumnRenamed("key", "page")
        .drop("size")
    )
    offset_in_page = F.sum("size").over(
        Window.partitionBy("group", "page").orderBy("key")
    ) - F.col("size")
    return (
        paged.join(page_offsets, ["group", "page"])
        .withColumn("before", F.col("before") + offset_in_page)
        .drop("page")
    )


def build_bitmaps(df: DataFrame) -> DataFrame:
    """Build the bitmap containers of each `group`, which must not be null. Bits are pre-aggregated map-side.

    Each container has a `key`, a mask of its non-empty words (`filled`), those `words`, the prefix sums of
    their row counts ending in the container's total (`directory`), the number of the group's rows in earlier
    containers (`before`), and the group's row count (`group_size`).
    """
    words = df.groupBy("group", _doc_word_index().alias("word")).agg(
        F.coalesce(F.bit_or(bitmap_bit_mask("doc_id")), F.lit(0)).alias("bits"),
        F.count("*").alias("size"),
    )
    containers = words.groupBy("group", bitmap_word_index("word").alias("key")).agg(
        F.bit_or(bitmap_bit_mask("word")).alias("filled"),
        F.sort_array(F.collect_list(F.struct("word", "bits", "size"))).alias("words"),
        F.sum("size").alias("size"),
    )
    initial = F.array(F.lit(0).cast("long"))
    directory = F.aggregate(
        "words.size",
        initial,
        lambda acc, size: F.array_append(acc, F.element_at(acc, -1) + size),
    )
    indexed = checkpoint(
        containers.withColumns({"directory": directory, "words": F.col("words.bits")})
    )
    return checkpoint(_with_prefix_sums(indexed, _PAGE_LEVELS).drop("size"))


def with_positions(
    df: DataFrame, bitmaps: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group (null ids first) and the `group_size`.

    A bitmap cannot represent duplicates, so rows in a word that contains a duplicate id, and rows with a
    null id, fall back to a distributed sort by id and `tie_break`.
    """

    def needs_sort(bits: Column, slot: Column) -> Column:
        return F.col("directory")[slot + 1] - F.col("directory")[slot] > F.bit_count(
            bits
        )

    slot = _popcount_below(F.col("filled"), _doc_word_index())
    bits = F.col("words")[slot]
    word_start = F.col("before") + F.col("directory")[slot]
    joined = df.withColumn("key", bitmap_word_index(_doc_word_index())).join(
        bitmaps, ["group", "key"]
    )
    ranked = joined.filter(~needs_sort(bits, slot)).select(
        *df.columns,
        "group_size",
        (word_start + _popcount_below(bits, F.col("doc_id"))).alias("position")
    )
    if bitmaps.filter(
        F.exists(F.transform("words", needs_sort), lambda flag: flag)
    ).isEmpty():
        return ranked
    extra_columns = F.col("group_size").alias("total"), word_start.alias("word_start")
    fallback_df = joined.filter(needs_sort(bits, slot)).select(
        *df.columns, *extra_columns
    )
    ranked_in_word = rank_within_group(
        fallback_df, ["group", "word_start"], ["doc_id", *tie_break]
    )
    return ranked.union(
        ranked_in_word.select(
            *df.columns, "total", F.col("word_start") + F.col("position") - 1
        )
    )
