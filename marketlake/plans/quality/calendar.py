"""Validate daily and minute bars against exchange calendars and request backfills for the gaps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import HISTORY, MINUTE_HISTORY
from marketlake.functions.times import from_local_time
from marketlake.operators import holidays, sessions
from marketlake.operators.bars import MINUTE_KEY, clean_minute_feed
from marketlake.operators.merge import filter_new_keys
from marketlake.operators.requests import MINUTE_LOOKBACK_DAYS, build_requests
from marketlake.operators.symbols import with_time_zone
from marketlake.plans.bars.upserts import MINUTE_STORE
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.feeds import Backlog, Feeds
from marketlake.sources.lake import Lake


def _preview_merged_timestamps(lake: Lake) -> DataFrame:
    """Return the timestamps the minute bars will have after the next refresh, without writing any bars."""
    feeds = Feeds(lake, [MINUTE_HISTORY])
    stored_keys = lake.read(tables.MINUTE_BARS).select(*MINUTE_KEY)
    if MINUTE_STORE.is_merged(lake):
        feeds.take_in()
        pending_df = Backlog(feeds).rows([MINUTE_HISTORY])
    else:
        pending_df = feeds.rows([MINUTE_HISTORY])
    return (
        stored_keys
        if pending_df is None
        else stored_keys.union(
            clean_minute_feed(pending_df).accepted.select(*MINUTE_KEY)
        )
    )


def _build_days_and_calendar(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Publish the inferred calendar and the symbols without an exchange, reading the bars only once."""
    bitmaps = checkpoint(
        sessions.build_minute_bitmaps(_preview_merged_timestamps(lake))
    )
    exchange_zones = sessions.resolve_exchange_zones(lake.read(tables.SYMBOLS))
    trading_days = sessions.summarize_trading_days(bitmaps, exchange_zones)
    minute_counts = bitmaps.groupBy("symbol").agg(
        F.sum(F.bit_count("bits")).alias("minutes")
    )
    lake.publish_together(
        lambda: lake.stage(
            tables.EXCHANGE_SESSIONS, sessions.infer_calendar(trading_days)
        ),
        lambda: lake.stage(
            tables.SYMBOLS_WITHOUT_EXCHANGE,
            filter_new_keys(minute_counts, exchange_zones, ["symbol"]),
        ),
    )
    return trading_days, lake.read(tables.EXCHANGE_SESSIONS)


def audit_trading_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Infer exchange sessions from the minute bars and find each symbol's missing days, late opens and early closes.

    Both stored and landed bars are included. A date with no bars for any symbol on an exchange is a holiday, and
    a symbol is only checked between its first and last day. Writes the calendar to `exchange_sessions`, and
    symbols with bars but no exchange to `symbols_without_exchange`. Returns one row per symbol and session.
    """
    return sessions.audit_sessions(
        *_build_days_and_calendar(Lake(spark, data_dir, lake_dir))
    )


def missing_session_stretches(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List each symbol's missing minute ranges within its exchange's sessions, for targeted backfills.

    The calendar is inferred and published as in `audit_trading_sessions`.
    """
    return sessions.find_missing_minute_ranges(
        *_build_days_and_calendar(Lake(spark, data_dir, lake_dir))
    )


def plan_gap_refetches(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    most_requests: int = 3,
) -> DataFrame:
    """Request all missing minutes in the vendor's lookback window, using at most `most_requests` calls per symbol.

    A sparse series can have hundreds of gaps, and one call per gap would exhaust the API quota. Gaps are therefore
    merged into ranges that refetch as few stored minutes as possible. The requests are written to `gap_requests`.
    Returns each range with its `missing_minutes` and `refetched_minutes` counts.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    trading_days, calendar = _build_days_and_calendar(lake)
    lookback_sessions = sessions.clip_sessions(
        calendar, as_of - timedelta(days=MINUTE_LOOKBACK_DAYS), as_of
    )
    ranges = checkpoint(
        sessions.compute_covering_ranges(trading_days, lookback_sessions, most_requests)
    )
    lake.replace(
        tables.GAP_REQUESTS,
        build_requests(
            ranges, MINUTE_HISTORY, F.col("range_start"), F.col("range_end")
        ),
    )
    return ranges


def _read_trading_dates(lake: Lake) -> DataFrame:
    return holidays.collect_trading_dates(
        lake.read(tables.DAILY_BARS), lake.read(tables.SYMBOLS)
    )


def infer_trading_days(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    quorum: float = 0.5,
) -> DataFrame:
    """Classify each exchange's dates as trading days or holidays by the fraction of symbols with a daily bar.

    A date is a session if, among the symbols whose history spans it, the fraction with a non-empty bar exceeds
    `quorum`. Publishes and returns `exchange_days`, which contains every date with at least one such bar.
    """
    lake = Lake(spark, data_dir, lake_dir)
    return lake.replace(
        tables.EXCHANGE_DAYS,
        holidays.infer_sessions_by_quorum(_read_trading_dates(lake), quorum),
    )


def lost_trading_days(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    quorum: float = 0.5,
) -> DataFrame:
    """Find ranges of missing trading days within each daily history, excluding holidays, and request backfills.

    A refresh only fetches from a symbol's resume point onward, so it never fills older gaps. The calendar from
    `infer_trading_days` is published together with one request per range in `lost_day_requests`. A bar
    with no values counts as missing, and symbols without an exchange are not checked.
    """
    lake = Lake(spark, data_dir, lake_dir)
    trading_dates = checkpoint(_read_trading_dates(lake))
    staged_calendar = lake.stage(
        tables.EXCHANGE_DAYS, holidays.infer_sessions_by_quorum(trading_dates, quorum)
    )
    missing_ranges = checkpoint(
        holidays.find_missing_session_ranges(
            trading_dates, lake.read_staged(staged_calendar)
        )
    )
    bounds = from_local_time("first_lost"), from_local_time(F.date_add("last_lost", 1))
    requests = build_requests(
        with_time_zone(missing_ranges, lake.read(tables.SYMBOLS)), HISTORY, *bounds
    )
    lake.publish(staged_calendar, lake.stage(tables.LOST_DAY_REQUESTS, requests))
    return missing_ranges
