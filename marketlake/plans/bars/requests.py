"""Jobs that plan bar fetch requests and match requests against landed data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import BAR_DATASETS, HISTORY, MINUTE_HISTORY
from marketlake.functions.numbers import without_nans
from marketlake.functions.prices import OHLCV
from marketlake.functions.times import from_local_time, timestamp_literal
from marketlake.operators.bars import MINUTE_KEY, validate_bar_timestamps
from marketlake.operators.merge import ARRIVAL_ORDER, keep_latest
from marketlake.operators.requests import (
    build_requests,
    clamp_lookback,
    count_bars_in_ranges,
    find_daily_resume_points,
    filter_from_resume_point,
    find_minute_resume_points,
    select_requested_bars,
)
from marketlake.operators.symbols import with_time_zone
from marketlake.plans.steps import bar_feed
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def plan_daily_fetches(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    full_reload: bool = False
) -> DataFrame:
    """Write a daily bar request for every symbol, and report how many stored bars it will refetch."""
    lake = Lake(spark, data_dir, lake_dir)
    symbols = lake.read(tables.SYMBOLS)
    stored = lake.read(tables.DAILY_BARS)
    resume_points = checkpoint(find_daily_resume_points(symbols, stored, full_reload))
    requests = build_requests(
        with_time_zone(resume_points, symbols), HISTORY, from_local_time("resume_date")
    )
    lake.replace(tables.DAILY_REQUESTS, requests)
    refetch_counts = (
        filter_from_resume_point(stored, resume_points).groupBy("symbol").count()
    )
    return resume_points.join(refetch_counts, "symbol", "left").select(
        "symbol",
        F.col("resume_date").alias("start_date"),
        F.col("resume_date").isNull().alias("full_reload"),
        "stored_bars",
        F.coalesce("count", F.lit(0)).alias("bars_refetched"),
    )


def _build_minute_plan(lake: Lake, as_of: datetime) -> DataFrame:
    symbols = lake.read(tables.SYMBOLS)
    resume_points = find_minute_resume_points(
        symbols.select("symbol"), lake.read(tables.MINUTE_BARS)
    )
    return clamp_lookback(with_time_zone(resume_points, symbols), as_of)


def _build_minute_requests(plan: DataFrame, as_of: datetime) -> DataFrame:
    return build_requests(
        plan, MINUTE_HISTORY, F.col("start_ts"), timestamp_literal(as_of)
    )


def plan_minute_fetches(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None
) -> DataFrame:
    """Write a minute bar request for every symbol, clamped to the vendor's lookback limit."""
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    plan = checkpoint(_build_minute_plan(lake, as_of))
    lake.replace(tables.MINUTE_REQUESTS, _build_minute_requests(plan, as_of))
    return plan


def answer_minute_requests(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None
) -> DataFrame:
    """Simulate the vendor's response to each symbol's next minute bar request using landed data.

    Returns the latest version of every bar in the requested range. Nothing is merged.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    landed_bars = validate_bar_timestamps(bar_feed(lake, MINUTE_HISTORY)).accepted
    requested_bars = select_requested_bars(
        _build_minute_requests(_build_minute_plan(lake, as_of), as_of), landed_bars
    )
    return keep_latest(
        without_nans(requested_bars.select(*MINUTE_KEY, *OHLCV, *ARRIVAL_ORDER)),
        MINUTE_KEY,
    ).drop("seq")


def match_requests_to_bars(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the landed bars within each logged bar request's time range, across all fetches."""
    lake = Lake(spark, data_dir, lake_dir)
    attempts = lake.read(tables.FETCH_LOG).select(
        "batch_id", "attempt", "symbol", "dataset", "range_start", "range_end"
    )
    requests = keep_latest(attempts, ["batch_id"], ["attempt"]).filter(
        F.col("dataset").isin(*BAR_DATASETS)
    )
    return count_bars_in_ranges(
        requests, validate_bar_timestamps(bar_feed(lake, *BAR_DATASETS)).accepted
    )
