"""Research tables built from several datasets: point-in-time daily factors and sector indices."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.functions.windows import date_ordered_window, cumulative_window
from marketlake.operators.merge import ARRIVAL_ORDER, union_by_name
from marketlake.operators.ratings import RATINGS

INDEX_BASE = 100


def _first_available_date(fetched_at: str) -> Column:
    return F.date_add(F.to_date(fetched_at), 1).alias("bar_date")


def _select_daily_version(
    df: DataFrame, name: str, value: Column, *order_by: str
) -> DataFrame:
    """Select the latest version of a value, according to `order_by`, per symbol and first available date."""
    version = F.struct(*order_by, value.alias("value"))
    return df.groupBy("symbol", _first_available_date("fetched_at")).agg(
        F.max(version).alias(name)
    )


def compute_daily_factors(
    prices: DataFrame,
    reports: DataFrame,
    profiles: DataFrame,
    ratings: DataFrame,
    links: DataFrame,
    *,
    momentum_bars: int,
    forward_bars: int,
    news_days: int,
) -> DataFrame:
    """Return each price with its forward return and the factors known at the start of its day (no look-ahead).

    `reports` holds net income values, `profiles` has a `market_cap`, and `links` comes from `extract_article_links`.
    Each is aggregated to one row per symbol and day, then unioned with the prices into a single timeline. The prices
    are therefore shuffled only once, and frequently refetched symbols do not skew the window partitions.
    """
    rating_counts = [F.col(name).cast("bigint") for name in RATINGS]
    buy_share = F.when(
        reduce(add, rating_counts) > 0,
        (rating_counts[0] + rating_counts[1]) / reduce(add, rating_counts),
    )
    factor_dfs = (
        _select_daily_version(
            reports.dropna(subset="value"),
            "net_income",
            F.col("value"),
            "period_end",
            *ARRIVAL_ORDER,
        ),
        _select_daily_version(profiles, "market_cap", F.col("market_cap"), "batch_id"),
        _select_daily_version(ratings, "buy_share", buy_share, "month", *ARRIVAL_ORDER),
    )
    article_counts = links.groupBy(
        "symbol", _first_available_date("first_fetched_at")
    ).agg(F.count("*").alias("new_articles"))
    timeline = union_by_name(
        prices.select("symbol", "bar_date", "price"), *factor_dfs, article_counts
    )
    timeline = timeline.withColumn("day", F.unix_date("bar_date").cast("bigint"))

    window = Window.partitionBy("symbol").orderBy("day")
    as_of_window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    factors = {
        df.columns[-1]: F.max(df.columns[-1]).over(as_of_window)["value"]
        for df in factor_dfs
    }
    factors["new_articles"] = F.zeroifnull(
        F.sum("new_articles").over(window.rangeBetween(1 - news_days, 0))
    )
    price = F.col("price")
    return (
        timeline.withColumns(factors)
        .filter(price.isNotNull())
        .select(
            "symbol",
            "bar_date",
            price,
            (price / F.lag(price, momentum_bars).over(window) - 1).alias("momentum"),
            *factors,
            (F.lead(price, forward_bars).over(window) / price - 1).alias(
                "forward_return"
            ),
        )
    )


def compute_value_weighted_index(closes: DataFrame, group_column: str) -> DataFrame:
    """Compute a chain-linked index per group from daily rows with `close_usd` and `shares`.

    Each day's factor is the constituents' market value divided by their value at their previous bars. A symbol
    is included from its second bar onward, so additions and removals do not move the index level.
    """
    market_values = closes.filter(is_positive("close_usd")).withColumn(
        "value", F.col("close_usd") * F.col("shares")
    )
    constituents = market_values.withColumn(
        "previous", F.lag("value").over(date_ordered_window())
    ).dropna(subset="previous")
    daily_totals = constituents.groupBy(group_column, "bar_date").agg(
        F.count("*").alias("members"),
        F.sum("value").alias("market_value"),
        F.try_divide(F.sum("value"), F.sum("previous")).alias("daily_factor"),
    )
    return daily_totals.withColumn(
        "index_level",
        INDEX_BASE * F.product("daily_factor").over(cumulative_window(group_column)),
    )
