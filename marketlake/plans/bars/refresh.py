"""Jobs that merge landed daily and minute bars into the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import HISTORY, MINUTE_HISTORY
from marketlake.functions.prices import BAR_VALUES
from marketlake.functions.times import timestamp_literal
from marketlake.operators.bars import (
    DAILY_KEY,
    MINUTE_KEY,
    clean_daily_feed,
    clean_minute_feed,
)
from marketlake.operators.coverage import (
    localize_coverage_bounds,
    compute_coverage_from_stats,
)
from marketlake.operators.feeds import ValidationResult
from marketlake.operators.joins import restrict_to_worklist
from marketlake.operators.requests import (
    find_daily_resume_points,
    filter_from_resume_point,
)
from marketlake.plans.bars.upserts import DAILY_STORE, MINUTE_STORE
from marketlake.plans.fetches import RefreshSpec, refresh_incrementally
from marketlake.plans.steps import bar_feed, prune_scan, record_state, stage_quarantine
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.store_files import WATCH_LIST_PATTERN, scan_symbol_list
from marketlake.sources.tallies import get_file_stats, update_file_stats


def _store_daily_bars(lake: Lake, bars: ValidationResult) -> None:
    lake.publish_together(
        lambda: DAILY_STORE.stage(lake, bars.accepted),
        lambda: stage_quarantine(lake, tables.REJECTED_DAILY_BARS, bars.rejected),
    )


def merge_daily_feed(lake: Lake, feed: DataFrame) -> None:
    """Clean and upsert complete fetches of daily bars, and quarantine invalid rows."""
    _store_daily_bars(lake, clean_daily_feed(feed, eager=True))


def merge_minute_feed(lake: Lake, feed: DataFrame) -> None:
    """Clean and upsert complete fetches of minute bars, and quarantine invalid rows."""
    bars, rejected = clean_minute_feed(feed, eager=True)
    lake.publish_together(
        lambda: MINUTE_STORE.stage(lake, bars),
        lambda: stage_quarantine(lake, tables.REJECTED_MINUTE_BARS, rejected),
    )


def daily_state(lake: Lake, fetched: DataFrame) -> DataFrame:
    """Add the coverage of the stored daily bars to the fetched symbols' state keys."""
    coverage = compute_coverage_from_stats(
        fetched, get_file_stats(lake, tables.DAILY_BARS)
    )
    return localize_coverage_bounds(coverage, lake.read(tables.SYMBOLS)).drop(
        "row_count"
    )


def minute_state(lake: Lake, fetched: DataFrame) -> DataFrame:
    """Add the coverage and row count of the stored minute bars to the fetched symbols' state keys."""
    return compute_coverage_from_stats(
        fetched, get_file_stats(lake, tables.MINUTE_BARS)
    ).withColumnRenamed("row_count", "minute_rows")


DAILY_REFRESH = RefreshSpec(DAILY_STORE.confirmations, merge_daily_feed, daily_state)
MINUTE_REFRESH = RefreshSpec(
    MINUTE_STORE.confirmations, merge_minute_feed, minute_state
)


def refresh_daily_bars(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge landed daily bars into the stored history, and record each symbol's coverage.

    The last bar of each fetch is dropped as incomplete. For each date, the latest version replaces
    the entire stored row. Returns the merged table.
    """
    lake = Lake(spark, data_dir, lake_dir)
    refresh_incrementally(lake, [HISTORY], DAILY_REFRESH)
    return lake.read(tables.DAILY_BARS).select(*DAILY_KEY, *BAR_VALUES)


def refresh_minute_bars(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge landed minute bars into the stored series, and record coverage and row counts.

    The last bar of each fetch is dropped if its trading day was still in progress. For each timestamp,
    the latest version replaces the entire stored row. Returns the merged table.
    """
    lake = Lake(spark, data_dir, lake_dir)
    refresh_incrementally(lake, [MINUTE_HISTORY], MINUTE_REFRESH)
    return lake.read(tables.MINUTE_BARS).select(*MINUTE_KEY, *BAR_VALUES)


def backfill_watched_symbols(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None
) -> DataFrame:
    """Backfill the daily history of watch list symbols, whether or not they are due for a refresh.

    Only bars at or after each symbol's resume point are merged. Returns the number of bars
    replaced and added per symbol.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    watched_symbols = checkpoint(
        scan_symbol_list(lake.read(tables.STORE_FILES), WATCH_LIST_PATTERN)
    )
    stored = prune_scan(lake.scan(tables.DAILY_BARS), watched_symbols)
    resume_points = checkpoint(find_daily_resume_points(watched_symbols, stored))
    cleaned, rejected = clean_daily_feed(
        restrict_to_worklist(bar_feed(lake, HISTORY), resume_points)
    )
    bars = filter_from_resume_point(cleaned, resume_points)
    _store_daily_bars(lake, ValidationResult(bars, rejected))
    update_file_stats(lake, [HISTORY])
    fetched = resume_points.select(
        "symbol",
        F.lit(HISTORY).alias("dataset"),
        timestamp_literal(as_of).alias("last_update"),
    )
    record_state(lake, daily_state(lake, fetched))

    upsert_counts = (
        bars.select(*DAILY_KEY)
        .distinct()
        .join(
            stored.select(*DAILY_KEY, F.lit(True).alias("known")),
            list(DAILY_KEY),
            "left",
        )
        .groupBy("symbol")
        .agg(
            F.count("known").alias("bars_replaced"),
            F.count_if(F.col("known").isNull()).alias("bars_added"),
        )
    )
    return (
        resume_points.join(upsert_counts, "symbol", "left")
        .fillna(0)
        .withColumn("bars_total", F.col("stored_bars") + F.col("bars_added"))
        .drop("stored_bars")
    )
