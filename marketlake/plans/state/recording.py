"""Jobs that reconcile the state table with stored data and fetch results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import HISTORY, INFO, MINUTE_HISTORY, NEWS
from marketlake.operators.coverage import (
    compute_daily_coverage,
    compute_minute_coverage,
)
from marketlake.operators.info import filter_non_empty_profiles
from marketlake.operators.merge import union_by_name
from marketlake.operators.requests import update_fetch_status
from marketlake.operators.scheduling import STATE_KEY
from marketlake.operators.symbols import build_missing_state_rows
from marketlake.plans.steps import record_state, read_dataset_state
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake


def record_bar_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recompute every symbol's daily and minute coverage from the stored bars and update the state table."""
    lake = Lake(spark, data_dir, lake_dir)
    daily_coverage = compute_daily_coverage(
        read_dataset_state(lake, HISTORY).select(*STATE_KEY),
        lake.read(tables.DAILY_BARS),
        lake.read(tables.SYMBOLS),
    )
    minute_coverage = compute_minute_coverage(
        read_dataset_state(lake, MINUTE_HISTORY).select(*STATE_KEY),
        lake.read(tables.MINUTE_BARS),
    )
    coverage = checkpoint(daily_coverage.unionByName(minute_coverage))
    minute_row_counts = coverage.filter(F.col("dataset") == MINUTE_HISTORY).select(
        *STATE_KEY, F.col("row_count").alias("minute_rows")
    )
    record_state(lake, coverage.drop("row_count"), minute_row_counts)
    return coverage


def record_fetch_status(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Record whether each symbol's latest logged profile or news fetch returned data."""
    lake = Lake(spark, data_dir, lake_dir)
    profile_batches = filter_non_empty_profiles(lake.read(tables.INFO_FEED)).select(
        F.lit(INFO).alias("dataset"), "batch_id"
    )
    news_batches = lake.read(tables.NEWS_FEED).select(
        F.lit(NEWS).alias("dataset"), "batch_id"
    )
    attempts = lake.read(tables.FETCH_LOG).filter(F.col("dataset").isin(INFO, NEWS))
    status = checkpoint(
        update_fetch_status(
            read_dataset_state(lake, INFO, NEWS),
            attempts,
            profile_batches.union(news_batches),
        )
    )
    record_state(lake, status.filter("fetched").drop("fetched"))
    return status


def complete_symbol_state(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None
) -> DataFrame:
    """Insert missing state rows so that new symbols become due for all eight datasets.

    Run after registering symbols. Existing rows are not changed. Returns all rows, with new ones flagged as `added`.
    """
    lake = Lake(spark, data_dir, lake_dir)
    state = lake.read(tables.SYNC_STATE)
    missing_rows = checkpoint(
        build_missing_state_rows(state, lake.read(tables.SYMBOLS), as_of or now())
    )
    if not missing_rows.isEmpty():
        lake.publish(lake.stage_append(tables.SYNC_STATE, missing_rows))
    flagged_state = union_by_name(
        state.withColumn("added", F.lit(False)),
        missing_rows.withColumn("added", F.lit(True)),
    )
    return flagged_state.select(
        *STATE_KEY, "added", "delisted", "record", "last_update", "next_update"
    )
