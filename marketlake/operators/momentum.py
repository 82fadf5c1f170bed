"""Momentum portfolios (Jegadeesh and Titman, 1993), formed monthly by ranking symbols on trailing return."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import floor_div, month_index
from marketlake.operators.ordered import rank_within_group
from marketlake.operators.returns import filter_valid_prices
from marketlake.session import checkpoint


def _value_at_month_offset(column: str, month_offset: int) -> Column:
    """Return the symbol's `column` value at a calendar month offset, or null if that month has no row."""
    window = Window.partitionBy("symbol").orderBy(month_index("month"))
    return F.max(column).over(window.rangeBetween(month_offset, month_offset))


def assign_momentum_portfolios(
    daily_bars: DataFrame, lookback_months: int, num_portfolios: int
) -> DataFrame:
    """Assign each symbol a monthly `portfolio` (1 is lowest momentum), with that month's return as `gain`.

    Assignment uses only month-end prices from before the holding month. To avoid survivorship bias,
    a symbol that stops trading remains a member for one more month with a zero return.
    """
    by_month = filter_valid_prices(daily_bars).groupBy(
        "symbol", F.trunc("bar_date", "month").alias("month")
    )
    month_end_prices = checkpoint(
        by_month.agg(F.max_by("price", "bar_date").alias("price"))
    )
    signals = month_end_prices.select(
        "symbol",
        F.add_months("month", 1).alias("held"),
        (F.col("price") / _value_at_month_offset("price", -lookback_months)).alias(
            "momentum"
        ),
        F.coalesce(
            _value_at_month_offset("price", 1) / F.col("price") - 1, F.lit(0.0)
        ).alias("gain"),
    ).withColumnRenamed("held", "month")
    eligible = signals.dropna(subset="momentum").filter(
        F.col("month") <= month_end_prices.agg(F.max("month")).scalar()
    )
    ranked = rank_within_group(eligible, ["month"], ["momentum", "symbol"])
    portfolio = (
        floor_div(num_portfolios * (F.col("position") - 1), F.col("group_size")) + 1
    )
    return ranked.select(
        "symbol", "month", portfolio.cast("int").alias("portfolio"), "gain"
    )


def compute_portfolio_performance(members: DataFrame) -> DataFrame:
    """Compute member and entrant counts, equal-weighted return and cumulative growth per month and portfolio."""
    flagged = members.withColumn(
        "stayed", _value_at_month_offset("portfolio", -1).eqNullSafe(F.col("portfolio"))
    )
    monthly_stats = flagged.groupBy("month", "portfolio").agg(
        F.count("*").alias("members"),
        F.count_if(~F.col("stayed")).alias("entrants"),
        F.avg("gain").alias("portfolio_return"),
    )
    cumulative_window = Window.partitionBy("portfolio").orderBy("month")
    return monthly_stats.withColumn(
        "growth", F.product(1 + F.col("portfolio_return")).over(cumulative_window)
    )
