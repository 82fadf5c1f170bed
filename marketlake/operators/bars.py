"""Clean, merge and repair daily and minute price bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import with_column_evaluated_once
from marketlake.functions.numbers import clean_dividends, coerce_numeric, without_nans
from marketlake.functions.prices import BAR_VALUES, encode_adj_close
from marketlake.functions.times import parse_date, parse_instant, written_date
from marketlake.operators.bloom import bloom_anti_join
from marketlake.operators.feeds import (
    FEED_FETCH_KEY,
    ValidationResult,
    split_valid_rows,
)
from marketlake.operators.joins import restrict_to_worklist
from marketlake.operators.merge import (
    ARRIVAL_ORDER,
    MATCHED_COLUMN,
    keep_latest,
    update_from,
)
from marketlake.session import checkpoint

DAILY_KEY = ("symbol", "bar_date")
MINUTE_KEY = ("symbol", "ts")

_INVALID_TIME_REASON = "unreadable bar_time"


def _drop_unfinished_last_rows(
    feed: DataFrame, is_unfinished: Column, eager: bool
) -> DataFrame:
    """Drop the last row of each fetch if it is unfinished.

    The join key identifies individual rows, so a very large fetch does not cause skew. If `eager`, the last
    rows are materialised and counted immediately, which avoids shuffling the remaining rows.
    """
    last_row_keys = (
        feed.groupBy(*FEED_FETCH_KEY)
        .agg(F.max("seq").alias("seq"))
        .select(*ARRIVAL_ORDER)
    )
    if eager:
        last_row_keys = checkpoint(last_row_keys)
    return bloom_anti_join(
        feed,
        last_row_keys,
        ARRIVAL_ORDER,
        last_row_keys.count() if eager else None,
        is_unfinished,
    )


def drop_last_bar(feed: DataFrame, *, eager: bool = False) -> DataFrame:
    """Drop each fetch's last row and its duplicates, since that daily bar was still trading."""
    return _drop_unfinished_last_rows(feed, F.lit(True), eager)


def drop_incomplete_minute_bar(feed: DataFrame, *, eager: bool = False) -> DataFrame:
    """Drop each fetch's last minute bar, unless it is dated before the day of the fetch."""
    bar_date = parse_date(F.substring("bar_time", 1, 10))
    return _drop_unfinished_last_rows(feed, bar_date >= F.to_date("fetched_at"), eager)


def validate_bar_dates(feed: DataFrame) -> ValidationResult:
    """Add `bar_date`, the date as written by the vendor, and reject rows where it cannot be parsed."""
    parsed = with_column_evaluated_once(feed, "bar_date", written_date("bar_time"))
    return split_valid_rows(
        parsed, feed, F.col("bar_date").isNotNull(), _INVALID_TIME_REASON
    )


def validate_bar_timestamps(feed: DataFrame) -> ValidationResult:
    """Add the timestamp `ts`, and reject rows where it cannot be parsed."""
    parsed = with_column_evaluated_once(feed, "ts", parse_instant("bar_time"))
    return split_valid_rows(parsed, feed, F.col("ts").isNotNull(), _INVALID_TIME_REASON)


def _normalize_numeric_columns(df: DataFrame) -> DataFrame:
    numeric_columns = {
        "adj_close": coerce_numeric("adj_close"),
        "dividends": clean_dividends("dividends"),
    }
    return without_nans(df).withColumns(numeric_columns)


def to_daily_bars(dated_feed: DataFrame) -> DataFrame:
    """Convert feed rows that have a `bar_date` to the stored daily bar schema."""
    bars = _normalize_numeric_columns(dated_feed).withColumn(
        "adj_close", encode_adj_close("adj_close")
    )
    return bars.select(*DAILY_KEY, *BAR_VALUES, *ARRIVAL_ORDER)


def clean_daily_feed(feed: DataFrame, *, eager: bool = False) -> ValidationResult:
    """Prepare a daily feed's complete, valid bars for merging. If `eager`, find each fetch's last row immediately."""
    complete_bars = validate_bar_dates(drop_last_bar(feed, eager=eager)).accepted
    return ValidationResult(
        to_daily_bars(complete_bars), validate_bar_dates(feed).rejected
    )


def clean_minute_feed(feed: DataFrame, *, eager: bool = False) -> ValidationResult:
    """Prepare a minute feed's complete, valid bars for merging. If `eager`, find each fetch's last row immediately."""
    complete_bars = validate_bar_timestamps(
        drop_incomplete_minute_bar(feed, eager=eager)
    ).accepted
    bars = _normalize_numeric_columns(complete_bars).select(
        *MINUTE_KEY, *BAR_VALUES, "source_columns", *ARRIVAL_ORDER
    )
    return ValidationResult(bars, validate_bar_timestamps(feed).rejected)


def normalize_stored_bars(stored: DataFrame, time_key: str) -> DataFrame:
    """Normalise stored bars for a merge: replace NaN with null and drop rows with a null `time_key`."""
    return without_nans(stored).filter(F.col(time_key).isNotNull())


def get_latest_minute_bars(
    minute_bars: DataFrame, value_columns: tuple[str, ...]
) -> DataFrame:
    """Return `value_columns` from the last written version of each stored minute bar, replacing NaN with null."""
    valid_bars = minute_bars.filter(F.col("ts").isNotNull())
    # `seq` is unique within a series, so the per-column `max_by` results all come from the same row.
    latest_values = [F.max_by(name, "seq").alias(name) for name in value_columns]
    return without_nans(valid_bars.groupBy(*MINUTE_KEY).agg(*latest_values))


def dedupe_by_value(daily_bars: DataFrame) -> DataFrame:
    """Deduplicate each symbol's bars on all value columns, keeping the latest date and the count as `copies`."""
    grouped = without_nans(daily_bars).groupBy("symbol", *BAR_VALUES)
    deduped = grouped.agg(
        F.max("bar_date").alias("bar_date"), F.count("*").alias("copies")
    )
    return deduped.select(*DAILY_KEY, *BAR_VALUES, "copies")


def find_zero_closes(daily_bars: DataFrame) -> DataFrame:
    """Return the bars with a close of exactly zero, which indicates a vendor error."""
    return daily_bars.filter(F.col("close") == 0)


def replace_zero_closes(daily_bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the zero-close bars, each replaced by its latest refetch if one exists (flagged in `replaced`).

    A refetch requests a single past day, so its last row is a complete bar and is not dropped.
    """
    zero_closes = without_nans(find_zero_closes(daily_bars))
    refetches = restrict_to_worklist(
        validate_bar_dates(feed).accepted, zero_closes, DAILY_KEY
    )
    latest_refetches = keep_latest(to_daily_bars(refetches), DAILY_KEY)
    return update_from(zero_closes, latest_refetches, DAILY_KEY).withColumnRenamed(
        MATCHED_COLUMN, "replaced"
    )


def find_revised_values(
    stored: DataFrame, incoming: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    """Return one row for each field that differs between a stored daily bar and its latest incoming version."""
    latest_incoming = keep_latest(
        incoming.select(*DAILY_KEY, *fields, *ARRIVAL_ORDER), DAILY_KEY
    )
    old_values = without_nans(stored).select(*DAILY_KEY, F.struct(*fields).alias("old"))
    changes = [
        F.when(
            ~F.col(name).eqNullSafe(F.col("old")[name]),
            F.struct(
                F.lit(name).alias("field"),
                F.col("old")[name].cast("double").alias("old_value"),
                F.col(name).cast("double").alias("new_value"),
            ),
        )
        for name in fields
    ]
    joined = latest_incoming.join(old_values, list(DAILY_KEY))
    exploded = joined.select(*DAILY_KEY, F.inline(F.array(*changes)), "batch_id")
    return exploded.filter(F.col("field").isNotNull())
