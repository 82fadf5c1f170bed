"""Data quality checks on the stored daily history."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.coverage import find_state_drift, profile_daily_history
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def daily_history_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Profile each symbol's daily history: date range, completeness, volume, spread and negative prices."""
    return profile_daily_history(
        Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS)
    )


def coverage_drift(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find symbols whose recorded coverage does not match their bars, before it affects delisting decisions."""
    lake = Lake(spark, data_dir, lake_dir)
    return find_state_drift(
        lake.read(tables.SYNC_STATE),
        lake.read(tables.DAILY_BARS),
        lake.read(tables.SYMBOLS),
    )
