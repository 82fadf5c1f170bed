"""Maintain FX rate series and convert prices to US dollars."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import CURRENCY
from marketlake.functions.text import CURRENCY_SUFFIX
from marketlake.operators import fx
from marketlake.operators.extremes import extend_extremes, add_running_extremes
from marketlake.operators.joins import restrict_to_worklist
from marketlake.operators.merge import keep_latest, replace_rows, upsert
from marketlake.plans.fetches import merge_pending_fetches
from marketlake.plans.steps import bar_feed, stage_quarantine
from marketlake.session import run_concurrently
from marketlake.sources import tables
from marketlake.sources.currency_files import (
    scan_currency_lines,
    scan_currency_registry,
)
from marketlake.sources.feeds import stage_caught_up
from marketlake.sources.lake import Lake, StagedWrite


def merge_fx_feed(lake: Lake, feed: DataFrame) -> None:
    """Append bars with new dates from complete currency fetches, and quarantine invalid rows."""
    bars, rejected = fx.clean_fx_feed(feed)
    lake.publish_together(
        lambda: lake.stage_merge(tables.FX_BARS, bars, fx.append_fx),
        lambda: stage_quarantine(lake, tables.REJECTED_FX_BARS, rejected),
    )


def _read_valid_fx_bars(lake: Lake) -> DataFrame:
    """Read the valid landed bars whose ticker has the currency suffix."""
    feed = bar_feed(lake, CURRENCY).filter(F.col("symbol").endswith(CURRENCY_SUFFIX))
    return fx.clean_fx_feed(feed).accepted


def stage_fx_series(lake: Lake, changed: DataFrame) -> list[StagedWrite]:
    """Recompute and stage the series and registry for the `currency` and `last_update` rows in `changed`."""
    bars = lake.read(tables.FX_BARS).drop("batch_id", "seq")
    series = add_running_extremes(
        fx.filter_by_min_length(restrict_to_worklist(bars, changed, ["currency"])),
        "currency",
    )
    registry = lake.read(tables.FX_REGISTRY).select("currency", "last_update")
    currencies = upsert(registry, changed, ["currency"], ["last_update"])
    replace_series = partial(replace_rows, replacements=series, keys=["currency"])
    return run_concurrently(
        lake.spark,
        lambda: lake.stage_partitions(tables.FX_SERIES, changed, replace_series),
        lambda: lake.stage(tables.FX_REGISTRY, fx.profile_currencies(currencies, bars)),
    )


def refresh_fx(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append landed FX bars, and publish series that meet the minimum length with their all-time highs and lows.

    Bars of shorter series are also stored, so they can reach the minimum later. Highs and lows are recomputed
    for every fetched currency, since a fetch may backfill earlier dates. Returns the published series.
    """
    lake = Lake(spark, data_dir, lake_dir)
    pending = merge_pending_fetches(lake, [CURRENCY], tables.FX_SERIES, merge_fx_feed)
    if pending is not None:
        fetched = fx.get_distinct_currencies(
            pending.withColumnRenamed("last_update", "fetched_at")
        )
        lake.publish_together(
            lambda: stage_fx_series(lake, fetched),
            lambda: stage_caught_up(lake, [CURRENCY]),
        )
    return lake.read(tables.FX_SERIES)


def fx_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Profile each landed currency series and flag whether it meets the minimum length."""
    feed = bar_feed(Lake(spark, data_dir, lake_dir), CURRENCY)
    currencies = fx.get_distinct_currencies(feed).select("currency")
    return fx.profile_currencies(currencies, fx.clean_fx_feed(feed).accepted)


def extend_fx_extremes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Extend each currency file's running high and low over the landed bars after its last date.

    The stored values come from older bars that are no longer available, so they cannot be recomputed.
    """
    lake = Lake(spark, data_dir, lake_dir)
    valid_lines = scan_currency_lines(lake.read(tables.STORE_FILES)).filter(
        F.col("reason").isNull()
    )
    columns = (*fx.FX_KEY, "running_high", "running_low")
    order_columns = ("path", "line_number")
    last_stored = keep_latest(
        valid_lines.select(*columns, *order_columns), ["currency"], order_columns
    )
    return extend_extremes(last_stored, _read_valid_fx_bars(lake), "currency").select(
        *columns
    )


def stale_currencies(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None
) -> DataFrame:
    """List the currencies in the registry files that have not been updated for over five days."""
    as_of = as_of or now()
    files = Lake(spark, data_dir, lake_dir).read(tables.STORE_FILES)
    return fx.find_stale_currencies(scan_currency_registry(files), as_of)


def read_closes_in_usd(lake: Lake) -> DataFrame:
    """Return every stored daily close with its exchange rate and its value in US dollars."""
    currencies = lake.read(tables.SYMBOLS).select("symbol", "currency")
    bars_with_currency = lake.read(tables.DAILY_BARS).join(currencies, "symbol", "left")
    return fx.convert_to_usd(bars_with_currency, _read_valid_fx_bars(lake))


def prices_in_usd(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Convert every daily close to US dollars at the latest rate on or before its date."""
    return read_closes_in_usd(Lake(spark, data_dir, lake_dir))
