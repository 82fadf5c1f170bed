"""Data quality checks on landed bars before they are merged."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.datasets import HISTORY
from marketlake.functions.prices import OHLCV
from marketlake.operators.bars import clean_daily_feed, find_revised_values
from marketlake.operators.quality import count_defects
from marketlake.operators.sketches import estimate_feed_redundancy, find_heavy_hitters
from marketlake.plans.steps import bar_feed
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def validate_bar_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count defects by type in each landed bar fetch."""
    return count_defects(Lake(spark, data_dir, lake_dir).read(tables.BAR_FEED))


def vendor_revisions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the stored daily prices and volumes that merging the landed bars would change."""
    lake = Lake(spark, data_dir, lake_dir)
    landed_bars = clean_daily_feed(bar_feed(lake, HISTORY)).accepted
    return find_revised_values(lake.read(tables.DAILY_BARS), landed_bars, OHLCV)


def approx_feed_redundancy(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct bars in the landed rows to measure redundant fetching."""
    return estimate_feed_redundancy(
        Lake(spark, data_dir, lake_dir).read(tables.BAR_FEED)
    )


def approx_heavy_symbols(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    share: float = 0.002
) -> DataFrame:
    """Find the symbols that account for at least `share` of a dataset's landed bars, and thus of its API quota."""
    return find_heavy_hitters(
        Lake(spark, data_dir, lake_dir).read(tables.BAR_FEED), share
    )
