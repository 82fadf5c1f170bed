"""Jobs that resample bars to longer intervals. The results are derived on demand, not stored."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.prices import OHLCV
from marketlake.operators.bars import get_latest_minute_bars
from marketlake.operators.resample import resample_days, resample_minutes
from marketlake.operators.symbols import with_time_zone
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def resample_minute_bars(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    intervals: Sequence[str] = ("2m", "5m", "15m", "30m", "60m", "90m"),
    session_open: str = "09:30",
) -> DataFrame:
    """Resample minute bars to intraday intervals, with buckets aligned to the local session open."""
    lake = Lake(spark, data_dir, lake_dir)
    stored = lake.read(tables.MINUTE_BARS)
    bars_with_zone = with_time_zone(
        get_latest_minute_bars(stored, OHLCV), lake.read(tables.SYMBOLS)
    )
    return resample_minutes(
        bars_with_zone, intervals, time.fromisoformat(session_open), stored.count()
    )


def resample_daily_bars(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    intervals: Sequence[str] = ("5d", "1wk", "1mo", "3mo"),
) -> DataFrame:
    """Resample daily bars to five-trading-day, weekly, monthly and quarterly intervals."""
    return resample_days(
        Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS), intervals
    )
