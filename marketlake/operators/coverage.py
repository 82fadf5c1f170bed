"""Compute history coverage per symbol and reconcile it with the state table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import HISTORY
from marketlake.functions.columns import all_not_null, any_not_null, is_true
from marketlake.functions.numbers import without_nans
from marketlake.functions.prices import BAR_VALUES, OHLC, decode_adj_close
from marketlake.functions.times import from_local_time, to_local_date
from marketlake.operators.symbols import with_time_zone


def time_range_aggregates(
    time_column: str, value_columns: tuple[str, ...]
) -> list[Column]:
    """Return `first_day` and `last_day` aggregates: the min and max time of rows with any non-null value."""
    populated_time = F.when(any_not_null(value_columns), F.col(time_column))
    return [
        F.min(populated_time).alias("first_day"),
        F.max(populated_time).alias("last_day"),
    ]


def _join_time_ranges(
    wanted: DataFrame, time_ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return wanted.join(time_ranges, list(keys), "left").select(
        *wanted.columns,
        F.col("rows").isNotNull().alias("record"),
        F.col("first_day").cast("timestamp"),
        F.col("last_day").cast("timestamp"),
        F.coalesce("rows", F.lit(0)).alias("row_count"),
    )


def compute_coverage(
    wanted: DataFrame,
    series: DataFrame,
    time_column: str,
    value_columns: tuple[str, ...],
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Add `record`, `first_day`, `last_day` and `row_count` to each key in `wanted`, even if it has no stored rows.

    Dates are returned as timestamps at midnight UTC.
    """
    time_ranges = (
        without_nans(series)
        .groupBy(*keys)
        .agg(
            *time_range_aggregates(time_column, value_columns),
            F.count("*").alias("rows"),
        )
    )
    return _join_time_ranges(wanted, time_ranges, keys)


def compute_coverage_from_stats(
    wanted: DataFrame, partial_stats: DataFrame
) -> DataFrame:
    """Compute coverage per requested symbol and dataset from partial `time_range_aggregates` and `row_count` values."""
    keys = ("symbol", "dataset")
    total_rows = F.sum("row_count").alias("rows")
    time_ranges = partial_stats.groupBy(*keys).agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        total_rows,
    )
    return _join_time_ranges(wanted, time_ranges, keys)


def localize_coverage_bounds(coverage: DataFrame, symbols: DataFrame) -> DataFrame:
    """Shift `first_day` and `last_day` to midnight in the time zone of the symbol's exchange."""
    localized_bounds = {
        name: from_local_time(name) for name in ("first_day", "last_day")
    }
    return with_time_zone(coverage, symbols).withColumns(localized_bounds).drop("zone")


def compute_daily_coverage(
    wanted: DataFrame, daily_bars: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Compute the coverage of daily bars, each of which starts at midnight in its exchange's time zone."""
    return localize_coverage_bounds(
        compute_coverage(wanted, daily_bars, "bar_date", BAR_VALUES), symbols
    )


def compute_minute_coverage(wanted: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Compute the coverage of minute bars."""
    return compute_coverage(wanted, minute_bars, "ts", BAR_VALUES)


def profile_daily_history(daily_bars: DataFrame) -> DataFrame:
    """Profile each symbol: date range, completeness, average volume, standard deviations and a negative price flag."""
    decoded = without_nans(daily_bars).withColumn("adj_close", decode_adj_close())
    return decoded.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.count_if(all_not_null(BAR_VALUES)).alias("complete_rows"),
        *time_range_aggregates("bar_date", BAR_VALUES),
        F.avg("volume").alias("average_volume"),
        F.stddev_samp("close").alias("close_std"),
        F.stddev_samp("volume").alias("volume_std"),
        F.bool_or(is_true(F.least(*OHLC) < 0)).alias("contains_negative"),
    )


def find_state_drift(
    state: DataFrame, daily_bars: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return symbols whose last day in the state table differs from their stored bars, with the type of mismatch."""
    history_state = with_time_zone(
        state.filter(F.col("dataset") == HISTORY), symbols
    ).select(
        "symbol", "dataset", "record", to_local_date("last_day").alias("state_last")
    )
    _, last_day = time_range_aggregates("bar_date", BAR_VALUES)
    stored = (
        without_nans(daily_bars).groupBy("symbol").agg(last_day.alias("stored_last"))
    )
    state_last = F.col("state_last")
    stored_last = F.col("stored_last")
    problem = (
        F.when(stored_last.isNull(), F.when(F.col("record"), "NO BARS"))
        .when(F.col("dataset").isNull(), "NO STATE")
        .when(~is_true("record") | state_last.isNull(), "NOT RECORDED")
        .when(state_last < stored_last, "STATE BEHIND")
        .when(state_last > stored_last, "STATE AHEAD")
    )
    compared = history_state.join(stored, "symbol", "full").withColumn(
        "problem", problem
    )
    return compared.dropna(subset="problem").select(
        "symbol", "problem", state_last, stored_last
    )
