"""Research tables that join prices with the other datasets."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.documents import get_number
from marketlake.operators.factors import (
    compute_daily_factors,
    compute_value_weighted_index,
)
from marketlake.operators.info import (
    filter_non_empty_profiles,
    extract_from_latest_profile,
)
from marketlake.operators.news import extract_article_links
from marketlake.operators.ratings import resolve_rating_months
from marketlake.operators.returns import filter_valid_prices
from marketlake.operators.symbols import select_classified_symbols
from marketlake.plans.currencies.series import read_closes_in_usd
from marketlake.plans.fundamentals.statements import read_net_income_reports
from marketlake.plans.news.articles import read_landed_articles
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def daily_factor_table(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    momentum_bars: int = 20,
    forward_bars: int = 5,
    news_days: int = 7,
) -> DataFrame:
    """Join prices, statements, ratings, profiles and news by symbol and day, and add the forward return.

    Joins are point-in-time: each day only uses rows fetched before it began, so `forward_return` is the
    only look-ahead column. The factors are momentum, latest net income, market cap, the share of buy
    ratings, and the number of articles first seen in the last `news_days` days.
    """
    lake = Lake(spark, data_dir, lake_dir)
    return compute_daily_factors(
        filter_valid_prices(lake.read(tables.DAILY_BARS)),
        read_net_income_reports(lake),
        filter_non_empty_profiles(lake.read(tables.INFO_FEED), "marketCap").withColumn(
            "market_cap", get_number("marketCap")
        ),
        resolve_rating_months(lake.read(tables.RATING_FEED)).accepted,
        extract_article_links(read_landed_articles(lake)),
        momentum_bars=momentum_bars,
        forward_bars=forward_bars,
        news_days=news_days,
    )


def sector_indices(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a daily market-cap-weighted USD price index for each sector.

    Shares outstanding come from each symbol's latest profile. Delisted symbols are included while they have bars.
    """
    lake = Lake(spark, data_dir, lake_dir)
    shares_key = "sharesOutstanding"
    shares = extract_from_latest_profile(
        lake.read(tables.INFO_FEED), shares_key, get_number(shares_key).alias("shares")
    ).filter("shares > 0")
    constituents = select_classified_symbols(lake.read(tables.SYMBOLS), "sector").join(
        shares, "symbol"
    )
    return compute_value_weighted_index(
        read_closes_in_usd(lake).join(constituents, "symbol"), "sector"
    )
