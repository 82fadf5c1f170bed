"""Resample bars to longer intervals."""

from collections.abc import Collection, Sequence
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import nan_to_null, without_nans
from marketlake.functions.prices import OHLCV
from marketlake.functions.times import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    to_local_date,
    local_time,
)
from marketlake.functions.windows import date_ordered_window, cumulative_window
from marketlake.session import estimate_task_count

# Intraday interval lengths in minutes. Each divides a day evenly, so bucket boundaries are the same every day.
MINUTE_INTERVALS = {
    "1m": 1,
    "2m": 2,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "60m": 60,
    "90m": 90,
}

DAILY_INTERVALS = ("1d", "5d", "1wk", "1mo", "3mo")


def _validate_intervals(intervals: Sequence[str], supported: Collection[str]) -> None:
    if not intervals or not set(intervals) <= set(supported):
        raise ValueError(
            f"cannot resample to {list(intervals)}; choose from {', '.join(supported)}"
        )


def ohlcv_aggregates(time_column: str) -> list[Column]:
    """Return the aggregate expressions that combine several bars into one, ignoring nulls.

    A volume sum that overflows returns null, so corrupt volumes cannot permanently fail a stream.
    """

    def time_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col(time_column))

    return [
        F.min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time_if_not_null("close")).alias("close"),
        F.try_sum("volume").alias("volume"),
    ]


def bucket_start(timestamp: Column, minutes: int, origin: time = time(0)) -> Column:
    """Floor a timestamp to the start of its `minutes`-long bucket, with buckets aligned to `origin`."""
    micros = F.unix_micros(timestamp.cast("timestamp"))
    micros_since_origin = (
        micros - (origin.hour * 60 + origin.minute) * MICROS_PER_MINUTE
    )
    return F.timestamp_micros(
        micros - F.pmod(micros_since_origin, F.lit(minutes * MICROS_PER_MINUTE))
    )


def _explode_intervals(
    bars: DataFrame, bucket_starts: dict[str, Column], start_column: str
) -> DataFrame:
    buckets = [
        F.struct(F.lit(interval).alias("bar_interval"), start.alias(start_column))
        for interval, start in bucket_starts.items()
    ]
    return bars.select("*", F.inline(F.array(*buckets)))


def resample_minutes(
    minute_bars: DataFrame,
    intervals: Sequence[str],
    session_open: time,
    max_bars: int | None = None,
) -> DataFrame:
    """Resample deduplicated minute bars with a `zone` column to each interval, in local wall-clock time.

    Each task holds all its buckets in memory, so the task count scales with the number of bars. The bars are
    counted unless `max_bars` provides an upper bound.
    """
    _validate_intervals(intervals, MINUTE_INTERVALS)
    num_tasks = estimate_task_count(
        minute_bars.sparkSession, minute_bars.count() if max_bars is None else max_bars
    )
    wall_time = F.col("wall_time")
    bucket_starts = {
        name: bucket_start(wall_time, MINUTE_INTERVALS[name], session_open).cast(
            "timestamp_ntz"
        )
        for name in intervals
    }
    # No bucket crosses the session open, so a single shuffle before the explode is enough.
    partitioned_bars = (
        minute_bars.withColumn("wall_time", local_time("ts"))
        .withColumn("session", bucket_start(wall_time, MINUTES_PER_DAY, session_open))
        .repartition(num_tasks, "symbol", "session")
    )
    return (
        _explode_intervals(partitioned_bars, bucket_starts, "bucket_start")
        .groupBy("symbol", "session", "bar_interval", "bucket_start")
        .agg(*ohlcv_aggregates("ts"), F.count("*").alias("bar_count"))
        .drop("session")
    )


def resample_days(daily_bars: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Resample daily bars to each interval. `5d` means five stored bars; weeks start on Monday."""
    _validate_intervals(intervals, DAILY_INTERVALS)
    five_bar_start = F.when(
        F.row_number().over(date_ordered_window()) % 5 == 1, F.col("bar_date")
    )
    bars = (
        without_nans(daily_bars)
        .withColumn("first_of_five", five_bar_start)
        .withColumn("first_of_five", F.max("first_of_five").over(cumulative_window()))
    )
    period_starts = {
        "1d": F.col("bar_date"),
        "5d": F.col("first_of_five"),
        "1wk": F.trunc("bar_date", "week"),
        "1mo": F.trunc("bar_date", "month"),
        "3mo": F.trunc("bar_date", "quarter"),
    }
    return (
        _explode_intervals(
            bars, {name: period_starts[name] for name in intervals}, "period_start"
        )
        .groupBy("symbol", "bar_interval", "period_start")
        .agg(
            *ohlcv_aggregates("bar_date"),
            F.sum("dividends").alias("dividends"),
            F.count("*").alias("bar_count"),
        )
    )


def compare_with_daily(minute_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Aggregate deduplicated minute bars by local date in their `zone` and compare with the stored daily close."""
    resampled = minute_bars.groupBy(
        "symbol", to_local_date("ts").alias("bar_date")
    ).agg(*ohlcv_aggregates("ts"))
    stored_closes = daily_bars.select(
        "symbol",
        "bar_date",
        nan_to_null("close").alias("daily_close"),
        F.lit(True).alias("stored"),
    )
    closes_match = F.col("close") == F.col("daily_close")
    status = (
        F.when(F.col("stored").isNull(), "NO DAILY BAR")
        .when(closes_match, "MATCH")
        .when(~closes_match, "DIFFERENT")
        .otherwise("NO CLOSE")
    )
    joined = resampled.join(stored_closes, ["symbol", "bar_date"], "left")
    return joined.select(
        "symbol", "bar_date", *OHLCV, "daily_close", status.alias("status")
    )
