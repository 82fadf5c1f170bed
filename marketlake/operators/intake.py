"""Track which feed rows have landed, which files contain them, and which symbols have pending rows.

A *part* is a bitmap of the rows of a fetch in one file: each row sets the bit for its `seq` in a 64-bit word.
Duplicate rows set the same bit, so a fetch has new rows if and only if its parts set a new bit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true
from marketlake.functions.numbers import bitmap_bit_mask, bitmap_word_index
from marketlake.operators.feeds import FEED_FETCH_KEY
from marketlake.operators.joins import skew_join, restrict_to_worklist
from marketlake.operators.merge import union_by_name
from marketlake.operators.scheduling import STATE_KEY

_DATASET_FETCH_KEY = ["dataset", *FEED_FETCH_KEY]
_BITMAP_WORD_KEY = [*_DATASET_FETCH_KEY, "word"]


def list_parts(feed: DataFrame) -> DataFrame:
    """Aggregate feed rows, which must have `dataset` and `file` columns, into parts. A single document is row 0."""
    position = F.coalesce("seq", F.lit(0)) if "seq" in feed.columns else F.lit(0)
    grouped = feed.groupBy(
        *_DATASET_FETCH_KEY, bitmap_word_index(position).alias("word"), "file"
    )
    return grouped.agg(
        F.bit_or(bitmap_bit_mask(position)).alias("bits"),
        F.max("fetched_at").alias("fetched_at"),
    )


def select_parts_to_record(parts: DataFrame, existing_parts: DataFrame) -> DataFrame:
    """Return the new parts plus the `existing_parts` of each fetch that gained rows, since a fetch is merged in full.

    Parts containing only duplicates are also recorded, as a fallback if the original file is moved or compacted away.
    """
    known_bits = existing_parts.groupBy(*_BITMAP_WORD_KEY).agg(
        F.bit_or("bits").alias("known")
    )
    has_only_duplicates = is_true(
        F.col("bits").bitwiseOR(F.col("known")) == F.col("known")
    )
    parts_with_new_rows = parts.join(known_bits, _BITMAP_WORD_KEY, "left").filter(
        ~has_only_duplicates
    )
    return parts.union(
        restrict_to_worklist(
            existing_parts.select(*parts.columns),
            parts_with_new_rows,
            _DATASET_FETCH_KEY,
        ).distinct()
    )


def advance_progress(
    progress: DataFrame, parts: DataFrame, existing_parts: DataFrame, intake_id: int
) -> DataFrame:
    """Update each symbol's progress. Symbols with new rows get `intake_id` as `waiting_since` unless already pending."""
    all_parts = union_by_name(parts, existing_parts.withColumn("known", F.col("bits")))
    fetched_at = F.max("fetched_at").alias("fetched_at")
    bitmap_words = all_parts.groupBy(*_BITMAP_WORD_KEY).agg(
        *(F.bit_or(name).alias(name) for name in ("bits", "known")), fetched_at
    )
    row_count = F.sum(F.bit_count("bits"))
    fetches = bitmap_words.groupBy(*_DATASET_FETCH_KEY).agg(
        (row_count - F.zeroifnull(F.sum(F.bit_count("known")))).alias("rows_landed"),
        F.max("fetched_at").alias("last_update"),
        F.struct("batch_id", row_count.alias("row_count")).alias("latest"),
    )
    updated_fetches = (
        fetches.filter(F.col("rows_landed") > 0)
        .withColumn("waiting_since", F.lit(intake_id))
        .drop("batch_id")
    )
    aggregations = {
        "rows_landed": F.sum,
        "last_update": F.max,
        "latest": F.max,
        "waiting_since": F.min,
    }
    grouped = progress.unionByName(updated_fetches).groupBy(*STATE_KEY)
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def find_pending_parts(parts: DataFrame, pending_symbols: DataFrame) -> DataFrame:
    """Return the parts recorded at or after their symbol's `waiting_since` intake."""
    recent_parts = parts.filter(
        F.col("intake") >= pending_symbols.agg(F.min("waiting_since")).scalar()
    )
    joined = skew_join(
        recent_parts, pending_symbols.select(*STATE_KEY, "waiting_since"), STATE_KEY
    )
    return joined.filter(F.col("intake") >= F.col("waiting_since")).select(
        *_BITMAP_WORD_KEY, "file", "bits"
    )


def find_lost_parts(parts: DataFrame) -> DataFrame:
    """Return the parts whose file is missing (`is_gone`) and held a row that no remaining file contains."""
    remaining_bits = parts.groupBy(*_BITMAP_WORD_KEY).agg(
        F.bit_or(F.when(F.col("is_gone"), 0).otherwise(F.col("bits"))).alias("left")
    )
    return (
        parts.filter("is_gone")
        .join(remaining_bits, _BITMAP_WORD_KEY)
        .filter(F.col("bits").bitwiseOR(F.col("left")) != F.col("left"))
    )
