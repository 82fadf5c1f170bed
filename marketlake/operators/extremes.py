"""Running all-time highs and lows for daily series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true
from marketlake.functions.numbers import is_positive
from marketlake.functions.prices import OHLC
from marketlake.functions.windows import date_ordered_window, cumulative_window

KNOWN_EXTREME_COLUMNS = ("known_high", "known_low")


def bar_price_bounds(bars: DataFrame) -> tuple[Column, Column]:
    """Return each bar's highest and lowest price. Optional `known_high` and `known_low` account for removed bars."""
    high_columns, low_columns = (
        [*OHLC, *{name} & set(bars.columns)] for name in KNOWN_EXTREME_COLUMNS
    )
    return F.greatest(*high_columns), F.least(*low_columns)


def add_running_extremes(bars: DataFrame, key: str) -> DataFrame:
    """Add the cumulative `running_high` and `running_low` of each series, ignoring nulls.

    The bars must contain no NaNs and be unique by `key` and `bar_date`.
    """
    window, (highest, lowest) = cumulative_window(key), bar_price_bounds(bars)
    running_extremes = {
        "running_high": F.max(highest).over(window),
        "running_low": F.min(lowest).over(window),
    }
    return bars.withColumns(running_extremes).drop(*KNOWN_EXTREME_COLUMNS)


def extend_extremes(last_stored: DataFrame, bars: DataFrame, key: str) -> DataFrame:
    """Incrementally compute running extremes for the bars after each series' last stored row."""
    baseline = last_stored.select(
        key, F.struct("bar_date", "running_high", "running_low").alias("base")
    )
    new_bars = bars.join(baseline, key).filter(
        F.col("bar_date") > F.col("base.bar_date")
    )
    merged_extremes = {
        "running_high": F.greatest("running_high", "base.running_high"),
        "running_low": F.least("running_low", "base.running_low"),
    }
    return add_running_extremes(new_bars, key).withColumns(merged_extremes).drop("base")


def compute_drawdowns(daily_bars: DataFrame) -> DataFrame:
    """Return each stock bar's running extremes, new-high flag and drawdown from the running high.

    Only finite, positive prices are used, so a zero close does not become the all-time low.
    """
    valid_prices = {name: F.when(is_positive(name), F.col(name)) for name in OHLC}
    return add_running_extremes(daily_bars.withColumns(valid_prices), "symbol").select(
        "symbol",
        "bar_date",
        "running_high",
        "running_low",
        is_true(
            F.col("running_high") > F.lag("running_high").over(date_ordered_window())
        ).alias("new_high"),
        (F.col("close") / F.col("running_high") - 1).alias("drawdown"),
    )
