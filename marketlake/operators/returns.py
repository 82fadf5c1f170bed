"""Compute prices and returns from daily bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.functions.prices import decode_adj_close
from marketlake.functions.windows import date_ordered_window
from marketlake.operators.ordered import is_median_row, rank_within_group

# A stored adjusted close is stale if its error relative to the recomputed value exceeds this tolerance.
STALE_TOLERANCE = 0.001


def filter_valid_prices(daily_bars: DataFrame) -> DataFrame:
    """Keep bars whose close and adjusted close are finite and positive, adding the latter as `price`."""
    priced_bars = daily_bars.withColumn("price", decode_adj_close())
    return priced_bars.filter(is_positive("price") & is_positive("close"))


def compute_daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Apply `filter_valid_prices` and add the `daily_return` since the previous valid bar, regardless of gaps."""
    daily_return = F.col("price") / F.lag("price").over(date_ordered_window()) - 1
    return filter_valid_prices(daily_bars).withColumn("daily_return", daily_return)


def compute_rolling_stats(returns: DataFrame, window_size: int) -> DataFrame:
    """Compute mean price, mean volume and volatility over `window_size` bars; null until the window is full."""
    rolling_window = date_ordered_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    row_num = F.row_number().over(date_ordered_window())
    return returns.select(
        "symbol",
        "bar_date",
        "price",
        "daily_return",
        F.when(row_num >= window_size, F.avg("price").over(rolling_window)).alias(
            f"mean_price_{window_size}"
        ),
        F.when(row_num >= window_size, F.avg("volume").over(rolling_window)).alias(
            f"mean_volume_{window_size}"
        ),
        F.when(
            row_num > window_size, F.stddev_samp("daily_return").over(rolling_window)
        ).alias(f"volatility_{window_size}"),
    )


def adjust_for_dividends(daily_bars: DataFrame) -> DataFrame:
    """Recompute each adjusted close from all later dividends, and flag stale stored values."""
    previous_close = F.lag("close").over(date_ordered_window())
    dividend = F.col("dividends")
    is_valid_dividend = (dividend > 0) & (dividend < previous_close)
    factor = F.when(is_valid_dividend, 1 - dividend / previous_close).otherwise(1.0)
    # Sort descending so the product accumulates incrementally instead of being recomputed for each bar.
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("bar_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_factor = F.coalesce(
        F.product("factor").over(later_bars_window), F.lit(1.0)
    )
    adjusted = (
        daily_bars.filter(is_positive("close"))
        .withColumn("factor", factor)
        .select(
            "symbol",
            "bar_date",
            decode_adj_close().alias("stored_adj_close"),
            (F.col("close") * cumulative_factor).alias("rebuilt_adj_close"),
        )
    )
    abs_error = F.abs(F.col("stored_adj_close") - F.col("rebuilt_adj_close"))
    return adjusted.withColumn(
        "stale", abs_error > STALE_TOLERANCE * F.col("rebuilt_adj_close")
    )


def align_to_trading_days(daily_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Align each symbol's prices to its exchange's trading days, forward-filling gaps.

    Each bar is exploded into the dates up to the symbol's next bar, which avoids joining every symbol
    to its exchange's full calendar.
    """
    exchanges = symbols.select("symbol", "exchange").dropna()
    trading_days = (
        daily_bars.join(exchanges, "symbol").select("exchange", "bar_date").distinct()
    )
    last_day = F.coalesce(
        F.date_sub(F.lead("bar_date").over(date_ordered_window()), 1), "bar_date"
    )
    price_ranges = filter_valid_prices(daily_bars).select(
        "symbol",
        "price",
        F.col("bar_date").alias("price_date"),
        last_day.alias("last_day"),
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.datediff("last_day", "price_date")))
    return (
        price_ranges.join(exchanges, "symbol")
        .withColumn("days_carried", day_offset)
        .withColumn("bar_date", F.date_add("price_date", "days_carried"))
        .join(trading_days, ["exchange", "bar_date"], "left_semi")
        .withColumn("filled", F.col("days_carried") > 0)
        .select("symbol", "bar_date", "exchange", "price", "price_date", "filled")
    )


def compute_monthly_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's return between the last valid prices of consecutive calendar months."""
    month_end_prices = (
        filter_valid_prices(daily_bars)
        .groupBy("symbol", F.trunc("bar_date", "month").alias("month"))
        .agg(F.max_by("price", "bar_date").alias("price"))
    )
    previous_month = F.lag(F.struct("month", "price")).over(
        Window.partitionBy("symbol").orderBy("month")
    )
    return (
        month_end_prices.withColumn("before", previous_month)
        .filter(F.add_months("before.month", 1) == F.col("month"))
        .select(
            "symbol",
            "month",
            (F.col("price") / F.col("before.price") - 1).alias("monthly_return"),
        )
    )


def rank_sector_leaders(sector_returns: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` returns per sector and month, with the sector's symbol count and exact median."""
    group_keys = ["sector", "month"]
    ranked = rank_within_group(
        sector_returns, group_keys, [F.desc("monthly_return"), "symbol"]
    )
    is_top_n = F.col("position") <= top_n
    # The window runs after the filter, over only the top N and the (at most two) median rows of each group.
    median = F.avg(F.when(is_median_row(), F.col("monthly_return"))).over(
        Window.partitionBy(*group_keys)
    )
    return (
        ranked.filter(is_top_n | is_median_row())
        .withColumn("sector_median", median)
        .filter(is_top_n)
        .select(
            *group_keys,
            F.col("position").cast("int"),
            "symbol",
            "monthly_return",
            F.col("group_size").alias("sector_symbols"),
            "sector_median",
        )
    )
