"""Track the attempts and rows seen for each fetch using bitmaps.

A receipt is a bitmap covering a block of 64 attempt or row numbers. Setting a bit is idempotent, so
counts stay exact when rows are redelivered, without storing the rows themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import bitmap_bit_mask, bitmap_word_index

FETCH_KEY = ("batch_id", "symbol")


def to_receipts(fetch_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Convert each logged attempt and each landed row to a receipt with a single bit set."""

    def build_receipts(
        df: DataFrame, is_request: bool, time_column: str, index_column: str
    ) -> DataFrame:
        return df.select(
            *FETCH_KEY,
            F.lit(is_request).alias("is_request"),
            F.col(time_column).alias("seen_at"),
            bitmap_word_index(index_column).alias("block"),
            bitmap_bit_mask(index_column).alias("bits"),
        )

    attempt_receipts = build_receipts(fetch_log, True, "requested_at", "attempt")
    return attempt_receipts.union(build_receipts(feed, False, "fetched_at", "seq"))


def merge_receipts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge receipts that cover the same block with a bitwise OR."""
    by_block = stored.unionByName(incoming).groupBy(
        *FETCH_KEY, "is_request", "seen_at", "block"
    )
    return by_block.agg(F.bit_or("bits").alias("bits"))


def fetch_outcomes(receipts: DataFrame) -> DataFrame:
    """Aggregate merged receipts into the attempt count, landed row count and delivery status of each fetch."""
    is_request = F.col("is_request")
    bit_count = F.bit_count("bits")
    seen_at = F.col("seen_at")
    status = (
        F.when(F.col("rows_landed") == 0, "empty")
        .when(F.col("attempts") == 0, "unrequested")
        .otherwise("delivered")
    )
    totals = receipts.groupBy(*FETCH_KEY).agg(
        F.sum(F.when(is_request, bit_count).otherwise(0)).alias("attempts"),
        F.sum(F.when(~is_request, bit_count).otherwise(0)).alias("rows_landed"),
        F.min(F.when(is_request, seen_at)).alias("first_requested_at"),
        F.max(F.when(~is_request, seen_at)).alias("landed_at"),
    )
    return totals.withColumn("status", status)
