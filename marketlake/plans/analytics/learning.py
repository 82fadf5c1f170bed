"""Forecasting, classification and clustering jobs trained on market-wide data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import models
from marketlake.operators.info import get_latest_summaries
from marketlake.sources import tables
from marketlake.sources.lake import Lake

# Models are trained on bars before this date and score bars on or after it.
DEFAULT_CUTOFF = "2024-01-01"


def forecast_daily_range(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each day's high-low range, a measure of volatility, from the preceding days."""
    history = Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS)
    return models.forecast_ranges(history, date.fromisoformat(cutoff))


def predict_next_move(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the probability that each daily price is higher than the previous one."""
    history = Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS)
    return models.predict_moves(history, date.fromisoformat(cutoff))


def classify_sectors(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a classifier on business descriptions and predict a sector for unlabelled symbols."""
    lake = Lake(spark, data_dir, lake_dir)
    summaries = get_latest_summaries(lake.read(tables.INFO_FEED))
    return models.predict_sectors(lake.read(tables.SYMBOLS).join(summaries, "symbol"))


def cluster_symbols(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    clusters: int = 8
) -> DataFrame:
    """Cluster symbols into trading profiles by typical daily move, price level and volume."""
    history = Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS)
    return models.cluster_profiles(models.compute_trading_profiles(history), clusters)
