"""Infer trading calendars from daily bars and find the sessions missing from each symbol's history.

Sessions require a quorum of an exchange's symbols, so a spurious holiday bar does not create a gap for all the others.
Symbols are never cross joined with the calendar: a gap's missing sessions are the difference between the cumulative
session counts at its two ends. Every array and window is bounded by the size of the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import any_not_null
from marketlake.functions.numbers import without_nans
from marketlake.functions.prices import BAR_VALUES
from marketlake.operators.gaps import find_slot_gaps
from marketlake.operators.joins import skew_join


def collect_trading_dates(daily_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """For each symbol with an `exchange`, collect the sorted epoch `days` that have a bar with any non-null value."""
    populated_bars = without_nans(daily_bars).filter(any_not_null(BAR_VALUES))
    trading_dates = populated_bars.groupBy("symbol").agg(
        F.sort_array(F.collect_set(F.unix_date("bar_date"))).alias("days")
    )
    return trading_dates.join(symbols.select("symbol", "exchange").dropna(), "symbol")


def infer_sessions_by_quorum(trading_dates: DataFrame, quorum: float) -> DataFrame:
    """Return each exchange's dates that have a bar, with the number of symbols that `traded` and were `expected` to.

    A symbol is expected from its first day to its last. `is_session` is true if the fraction that traded exceeds `quorum`.
    """
    if not 0 <= quorum < 1:
        raise ValueError("the quorum must be at least 0 and below 1")
    day = F.col("day")
    bounds = (F.array_min("days").alias("first"), F.array_max("days").alias("last"))
    exploded = trading_dates.select("exchange", "days", *bounds).withColumn(
        "day", F.explode("days")
    )
    daily_counts = exploded.groupBy("exchange", "day").agg(
        F.count("*").alias("traded"),
        F.count_if(day == F.col("first")).alias("starting"),
        F.count_if(day == F.col("last")).alias("ending"),
    )
    active_after_day = F.sum(F.col("starting") - F.col("ending")).over(
        Window.partitionBy("exchange").orderBy("day")
    )
    calendar = daily_counts.select(
        "exchange",
        F.date_from_unix_date("day").alias("bar_date"),
        "traded",
        (active_after_day + F.col("ending")).alias("expected"),
    )
    return calendar.withColumn(
        "is_session", F.col("traded") > F.col("expected") * quorum
    )


def find_missing_session_ranges(
    trading_dates: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return `first_lost`, `last_lost` and `lost_days` for each range of missing sessions between a symbol's bars."""
    session_date = F.when(F.col("is_session"), F.col("bar_date"))
    day = F.unix_date("bar_date")
    base_window = Window.partitionBy("exchange").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = base_window.orderBy("bar_date")
    following_window = base_window.orderBy(F.desc("bar_date"))
    gap_start_lookup = calendar.select(
        "exchange",
        (day + 1).alias("gap_first"),
        F.min(session_date).over(following_window).alias("first_lost"),
        (
            F.count(session_date).over(preceding_window)
            + F.col("is_session").cast("long")
        ).alias("sessions_before"),
    )
    gap_end_lookup = calendar.select(
        "exchange",
        (day - 1).alias("gap_last"),
        F.max(session_date).over(preceding_window).alias("last_lost"),
        F.count(session_date).over(preceding_window).alias("sessions_through"),
    )
    gaps = trading_dates.select(
        "symbol", "exchange", F.inline(find_slot_gaps(F.col("days")))
    )
    gaps_with_start = skew_join(gaps, gap_start_lookup, ["exchange", "gap_first"])
    missing_ranges = skew_join(
        gaps_with_start.filter(F.unix_date("first_lost") <= F.col("gap_last")),
        gap_end_lookup,
        ["exchange", "gap_last"],
    )
    missing_count = (F.col("sessions_through") - F.col("sessions_before")).alias(
        "lost_days"
    )
    return missing_ranges.select(
        "symbol", "exchange", "first_lost", "last_lost", missing_count
    )
