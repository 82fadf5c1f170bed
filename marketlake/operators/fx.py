"""FX rate series, quoted in units per US dollar. Unlike stock bars, deduplication keeps the first version."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import all_not_null
from marketlake.functions.numbers import is_positive, nan_to_null, without_nans
from marketlake.functions.prices import OHLC
from marketlake.functions.text import currency_code
from marketlake.functions.times import timestamp_literal
from marketlake.operators.asof import asof_join
from marketlake.operators.bars import drop_last_bar, validate_bar_dates
from marketlake.operators.coverage import time_range_aggregates
from marketlake.operators.extremes import bar_price_bounds
from marketlake.operators.feeds import ValidationResult, get_last_fetch_times
from marketlake.operators.joins import restrict_to_worklist
from marketlake.operators.merge import ARRIVAL_ORDER, keep_first, union_by_name

FX_KEY = ("currency", "bar_date")
BASE_CURRENCY = "USD"

# A series is retained only if it has more than this many bars.
MIN_SERIES_BARS = 100

# A recorded currency is stale when its last update is more than this many days old.
STALE_AFTER_DAYS = 5


def clean_fx_feed(feed: DataFrame) -> ValidationResult:
    """Validate a feed and keep the first completed, valid bar per currency and date."""
    completed_bars = validate_bar_dates(drop_last_bar(feed)).accepted
    bars = completed_bars.select(
        currency_code("symbol").alias("currency"), "bar_date", *OHLC, *ARRIVAL_ORDER
    )
    return ValidationResult(
        keep_first(without_nans(bars), FX_KEY), validate_bar_dates(feed).rejected
    )


def append_fx(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the dates that are new. For a date on both sides, the bar without an origin or fetched first stays."""
    return keep_first(union_by_name(stored, incoming), FX_KEY)


def get_distinct_currencies(feed: DataFrame) -> DataFrame:
    """Return each currency in a feed, with its latest fetch time as `last_update`."""
    return get_last_fetch_times(feed, currency_code("symbol").alias("currency"))


def profile_currencies(currencies: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each series' row count, completeness, date range and standard deviation.

    `record` indicates whether the series is long enough to retain.
    """
    stats = bars.groupBy("currency").agg(
        F.count("*").alias("row_count"),
        F.count_if(all_not_null(OHLC)).alias("complete_rows"),
        *time_range_aggregates("bar_date", OHLC),
        F.stddev_samp("close").alias("close_std"),
    )
    profiles = currencies.join(stats, "currency", "left").fillna(
        0, ["row_count", "complete_rows"]
    )
    has_enough_bars = F.col("row_count") > MIN_SERIES_BARS
    return profiles.select(
        *currencies.columns, has_enough_bars.alias("record"), *stats.columns[1:]
    )


def filter_by_min_length(bars: DataFrame) -> DataFrame:
    """Keep only the bars of currencies with more than `MIN_SERIES_BARS` bars."""
    eligible_currencies = (
        bars.groupBy("currency").count().filter(F.col("count") > MIN_SERIES_BARS)
    )
    return restrict_to_worklist(bars, eligible_currencies, ["currency"])


def compute_all_time_extremes(bars: DataFrame) -> DataFrame:
    """Return the bar count, last date, and all-time high and low per currency."""
    highest, lowest = bar_price_bounds(bars)
    return bars.groupBy("currency").agg(
        F.count("*").alias("bars"),
        F.max("bar_date").alias("last_date"),
        F.max(highest).alias("running_high"),
        F.min(lowest).alias("running_low"),
    )


def find_stale_currencies(registry: DataFrame, as_of: datetime) -> DataFrame:
    """Return stale recorded currencies, with the latest `last_update` and `last_day` among their stale entries."""
    is_stale = F.datediff(timestamp_literal(as_of), "last_update") > STALE_AFTER_DAYS
    return (
        registry.filter(F.col("record") & is_stale)
        .groupBy("currency")
        .agg(
            F.max("last_update").alias("last_update"),
            F.max("last_day").alias("last_day"),
        )
    )


def convert_to_usd(priced_bars: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Convert each close to USD using the latest valid rate for its `currency` on or before its date."""

    def build_quote(rate: Column) -> Column:
        return F.struct(F.col("bar_date").alias("rate_date"), rate.alias("rate"))

    rates = fx_bars.filter(is_positive("close")).withColumn(
        "quote", build_quote(F.col("close"))
    )
    quote = F.when(
        F.col("currency") == BASE_CURRENCY, build_quote(F.lit(1.0))
    ).otherwise(F.col("quote"))
    bars_with_rates = asof_join(priced_bars, rates, *FX_KEY, "quote").withColumn(
        "quote", quote
    )
    close_usd = nan_to_null("close") / F.col("quote.rate")
    return bars_with_rates.select(
        "symbol", "bar_date", "currency", "quote.*", close_usd.alias("close_usd")
    )
