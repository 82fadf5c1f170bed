"""Data quality checks on the stored minute bars."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import MINUTE_HISTORY
from marketlake.functions.prices import OHLCV
from marketlake.functions.text import shard_folder
from marketlake.functions.times import timestamp_literal
from marketlake.operators.bars import get_latest_minute_bars
from marketlake.operators.gaps import (
    summarize_gaps,
    summarize_session_gaps,
    find_session_gaps,
    aggregate_minutes_by_day,
    find_missing_timestamps,
)
from marketlake.operators.quality import (
    REQUIRED_COLUMNS,
    compute_audit_status,
    compute_daily_audit_stats,
)
from marketlake.operators.resample import compare_with_daily
from marketlake.operators.scheduling import STATE_KEY, update_state
from marketlake.operators.sessions import (
    resolve_exchange_zones,
    build_minute_bitmaps,
    find_missing_minute_ranges,
    summarize_trading_days,
)
from marketlake.operators.sketches import estimate_volume_quantiles
from marketlake.operators.symbols import with_time_zone
from marketlake.plans.run_log import run_logged
from marketlake.plans.steps import (
    prune_scan,
    stage_findings,
    stage_state,
    select_state_by_rule,
)
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.damage import CorruptionReport, run_with_corruption_handling
from marketlake.sources.lake import Lake


def audit_minute_bars(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    rule: str = "*",
    sessions_only: bool = False,
    by_calendar: bool = False,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Assign each minute series the status of its first failing check and record it in the sync state.

    A `rule` such as `ready for check` limits the audit to the matching symbols' shards. Nights and weekends count
    as missing unless `sessions_only` is set, which checks only between each day's first and last bar, or
    `by_calendar` is set, which checks against the sessions published by `audit_trading_sessions`.

    The `minute_audit` table also stores each series' first missing timestamps, and the run is logged. Missing or
    unreadable files are listed in `damaged_files`, and their symbols get the status `DAMAGED`.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    if by_calendar and not lake.is_published(tables.EXCHANGE_SESSIONS):
        raise LookupError("the lake has no calendar; run audit_trading_sessions first")

    def run_audit() -> None:
        selected_state = select_state_by_rule(lake, rule, as_of).filter(
            F.col("dataset") == MINUTE_HISTORY
        )
        expected_keys = checkpoint(selected_state.select(*STATE_KEY))
        shards = expected_keys.agg(F.collect_set(shard_folder("symbol"))).first()[0]
        folders = lake.folders_where(tables.MINUTE_BARS, "shard", shards)

        def build_audit_report(corruption: CorruptionReport) -> DataFrame:
            is_published = lake.is_published(tables.MINUTE_BARS)
            stored_bars = prune_scan(
                (
                    corruption.scan_sound(folders)
                    if is_published
                    else lake.scan(tables.MINUTE_BARS)
                ),
                expected_keys,
            )
            daily_stats = checkpoint(
                compute_daily_audit_stats(stored_bars, required_columns)
            )
            if by_calendar:
                trading_days = summarize_trading_days(
                    build_minute_bitmaps(stored_bars),
                    resolve_exchange_zones(lake.read(tables.SYMBOLS)),
                )
                gaps = summarize_session_gaps(
                    daily_stats,
                    find_missing_minute_ranges(
                        trading_days, lake.read(tables.EXCHANGE_SESSIONS)
                    ),
                )
            elif sessions_only:
                gaps = summarize_session_gaps(
                    daily_stats,
                    find_session_gaps(
                        with_time_zone(stored_bars, lake.read(tables.SYMBOLS))
                    ),
                )
            else:
                gaps = summarize_gaps(daily_stats)
            flagged_keys = expected_keys.withColumn("in_damaged_file", F.lit(False))
            if corruption.files:
                lake.publish(
                    stage_findings(lake, tables.DAMAGED_FILES, corruption.report())
                )
                flagged_keys = update_state(
                    flagged_keys,
                    corruption.affected(expected_keys).withColumn(
                        "in_damaged_file", F.lit(True)
                    ),
                )
            return checkpoint(compute_audit_status(flagged_keys, daily_stats, gaps))

        report = run_with_corruption_handling(
            lake, tables.MINUTE_BARS, folders, build_audit_report
        )
        state_changes = report.select(
            "symbol",
            F.lit(MINUTE_HISTORY).alias("dataset"),
            F.col("status").alias("check_status"),
            timestamp_literal(as_of).alias("last_check"),
        )
        lake.publish_together(
            lambda: lake.stage(tables.MINUTE_AUDIT, report),
            lambda: stage_state(lake, state_changes),
        )

    run_logged(lake, as_of, {"checker_minute_history": run_audit})
    return lake.read(tables.MINUTE_AUDIT).drop("first_missing")


def missing_minutes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the timestamps missing from each symbol's 24-hour minute grid and list the first five."""
    return summarize_gaps(
        aggregate_minutes_by_day(
            Lake(spark, data_dir, lake_dir).read(tables.MINUTE_BARS)
        )
    )


def minute_grid_gaps(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List every gap in each symbol's minute grid. Intended for markets that trade 24/7."""
    return find_missing_timestamps(
        aggregate_minutes_by_day(
            Lake(spark, data_dir, lake_dir).read(tables.MINUTE_BARS)
        )
    )


def session_gaps(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the ranges of missing minutes within trading days, excluding nights and weekends."""
    lake = Lake(spark, data_dir, lake_dir)
    return find_session_gaps(
        with_time_zone(lake.read(tables.MINUTE_BARS), lake.read(tables.SYMBOLS))
    )


def reconcile_minute_to_daily(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Roll minute bars up to local trading days and compare each close with the stored daily bar."""
    lake = Lake(spark, data_dir, lake_dir)
    minute_bars = get_latest_minute_bars(lake.read(tables.MINUTE_BARS), OHLCV)
    return compare_with_daily(
        with_time_zone(minute_bars, lake.read(tables.SYMBOLS)),
        lake.read(tables.DAILY_BARS),
    )


def approx_volume_quantiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate minute-volume quantiles by exchange and hour, for use as outlier and liquidity thresholds."""
    lake = Lake(spark, data_dir, lake_dir)
    minute_bars = get_latest_minute_bars(lake.read(tables.MINUTE_BARS), ("volume",))
    exchanges = lake.read(tables.SYMBOLS).select("symbol", "exchange")
    return estimate_volume_quantiles(minute_bars.join(exchanges, "symbol", "left"))
