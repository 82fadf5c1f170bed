"""Data quality checks for stored minute bars and landed fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true, with_column_evaluated_once
from marketlake.functions.numbers import (
    bitmap_bit_mask,
    coerce_numeric,
    nan_to_null,
    bitmap_word_index,
)
from marketlake.functions.times import parse_instant
from marketlake.operators.gaps import aggregate_minutes_by_day

# Vendor columns expected in the source data of every bar.
REQUIRED_COLUMNS = ("Open", "High", "Low", "Close", "Adj Close", "Volume")

_DATASET_FETCH_KEY = ("batch_id", "symbol", "dataset")


def _is_column_missing(column: str) -> Column:
    return ~is_true(F.array_contains("source_columns", column))


def build_audit_checks() -> dict[str, Column]:
    """Map each audit status to its condition on a series' statistics. The first match takes precedence."""
    return {
        "DAMAGED": F.col("in_damaged_file") | (F.col("row_count") == 0),
        "WRONG FORMAT": F.col("timed_rows") < F.col("row_count"),
        "MISSING": F.col("missing_count") > 0,
        "DUPLICATE": F.col("distinct_times") < F.col("timed_rows"),
        "MISSING COL": F.col("lacks_column"),
        "INVALID PRICE": F.col("lowest_adj_close") < 0,
        "INVALID VOLUME": F.col("lowest_volume") < 0,
        "GOOD": F.lit(True),
    }


def compute_daily_audit_stats(
    minute_bars: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Extend `aggregate_minutes_by_day` with the audit statistics, so that the bars are scanned only once."""
    has_missing_column = F.array_contains(
        F.array(F.lit(False), *map(_is_column_missing, required_columns)), True
    )
    return aggregate_minutes_by_day(
        minute_bars,
        F.count("*").alias("row_count"),
        F.bool_or(has_missing_column).alias("lacks_column"),
        F.min("adj_close").alias("lowest_adj_close"),
        F.min("volume").alias("lowest_volume"),
    )


def compute_audit_status(
    expected_symbols: DataFrame, daily_stats: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Return the `status`, row count and first missing timestamps of each expected symbol's minute series.

    `expected_symbols` provides the `in_damaged_file` flag, `daily_stats` is the output of
    `compute_daily_audit_stats`, and `gaps` provides each symbol's `missing_count` and `first_missing`.
    """
    symbol_stats = daily_stats.groupBy("symbol").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.when(F.col("day").isNull(), 0).otherwise(F.col("row_count"))).alias(
            "timed_rows"
        ),
        F.sum(F.size("minutes")).alias("distinct_times"),
        F.bool_or("lacks_column").alias("lacks_column"),
        *(F.min(name).alias(name) for name in ("lowest_adj_close", "lowest_volume")),
    )
    status = F.coalesce(
        *(F.when(condition, name) for name, condition in build_audit_checks().items())
    )
    return (
        expected_symbols.select("symbol", "in_damaged_file")
        .join(symbol_stats, "symbol", "left")
        .join(gaps, "symbol", "left")
        .fillna({"row_count": 0})
        .select(
            "symbol",
            status.alias("status"),
            "row_count",
            "missing_count",
            "first_missing",
        )
    )


def _count_time_defects(feed: DataFrame) -> DataFrame:
    """Count the distinct timestamps and the distinct rows without a valid timestamp in each fetch."""
    parsed = with_column_evaluated_once(feed, "ts", parse_instant("bar_time"))
    deduplicated = parsed.select(
        *_DATASET_FETCH_KEY,
        "ts",
        F.when(F.col("ts").isNull(), F.col("seq")).alias("bad_row"),
    ).distinct()
    return deduplicated.groupBy(*_DATASET_FETCH_KEY).agg(
        F.count("ts").alias("instants"), F.count("bad_row").alias("bad_times")
    )


def _count_value_defects(feed: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count each fetch's distinct rows, in total and by type of invalid value, and list its missing columns.

    Each row sets the bitmap bit for its `seq`, so duplicates count once and up to 64 rows are
    shuffled as a single record.
    """
    conditions = {
        "row_count": F.lit(True),
        "negative_prices": coerce_numeric("adj_close") < 0,
        "negative_volumes": F.col("volume") < 0,
        "empty_closes": nan_to_null("close").isNull(),
    }
    flag_to_column = {
        f"lacks_{index}": name for index, name in enumerate(sorted(required_columns))
    }
    bitmaps = feed.groupBy(*_DATASET_FETCH_KEY, bitmap_word_index("seq")).agg(
        F.count("*").alias("landed"),
        *(
            F.bit_or(F.when(condition, bitmap_bit_mask("seq")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        *(
            F.bool_or(_is_column_missing(name)).alias(flag)
            for flag, name in flag_to_column.items()
        ),
    )
    missing_columns = F.array(
        *(F.when(F.bool_or(flag), name) for flag, name in flag_to_column.items())
    )
    return bitmaps.groupBy(*_DATASET_FETCH_KEY).agg(
        F.sum("landed").alias("landed"),
        *(F.sum(F.bit_count(name)).alias(name) for name in conditions),
        F.array_compact(missing_columns).alias("missing_columns"),
    )


def count_defects(
    feed: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count the distinct rows with each type of defect in each landed fetch."""
    defects = _count_value_defects(feed, required_columns).join(
        _count_time_defects(feed), list(_DATASET_FETCH_KEY)
    )
    return defects.select(
        *_DATASET_FETCH_KEY,
        "row_count",
        (F.col("landed") - F.col("row_count")).alias("redelivered_rows"),
        "bad_times",
        (F.col("row_count") - F.col("bad_times") - F.col("instants")).alias(
            "duplicate_times"
        ),
        "negative_prices",
        "negative_volumes",
        "empty_closes",
        "missing_columns",
    )
