"""Jobs that detect and repair data quality issues in the stored daily history."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.datasets import HISTORY
from marketlake.functions.numbers import without_nans
from marketlake.functions.prices import BAR_VALUES
from marketlake.operators.bars import DAILY_KEY, dedupe_by_value, replace_zero_closes
from marketlake.operators.merge import replace_rows
from marketlake.operators.requests import zero_close_requests
from marketlake.operators.returns import adjust_for_dividends
from marketlake.plans.steps import bar_feed
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tallies import update_file_stats


def repair_zero_close(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replace daily bars that have a zero close with their refetched version, and write refetch requests.

    No bars are inserted or deleted. Returns the affected bars after the repair.
    """
    lake = Lake(spark, data_dir, lake_dir)
    stored = lake.read(tables.DAILY_BARS)
    repaired = checkpoint(replace_zero_closes(stored, bar_feed(lake, HISTORY)))
    replacements = repaired.filter("replaced").drop("replaced")
    requests = zero_close_requests(stored, lake.read(tables.SYMBOLS))

    def apply_replacements(bars: DataFrame) -> DataFrame:
        return replace_rows(without_nans(bars), replacements, DAILY_KEY)

    lake.publish_together(
        lambda: lake.stage_partitions(
            tables.DAILY_BARS, replacements, apply_replacements
        ),
        lambda: lake.stage(tables.ZERO_CLOSE_REQUESTS, requests),
    )
    update_file_stats(lake, [HISTORY])
    return repaired.select(*DAILY_KEY, "replaced", *BAR_VALUES)


def dedupe_bars_by_value(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the daily history deduplicated by bar values, keeping the latest date.

    The stored table is not modified, because a thinly traded symbol can legitimately repeat a bar.
    """
    return dedupe_by_value(Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS))


def rebuild_adjusted_close(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recompute dividend-adjusted closes and flag stale stored values.

    A dividend changes every earlier adjusted close, but a refresh only refetches recent bars.
    """
    return adjust_for_dividends(Lake(spark, data_dir, lake_dir).read(tables.DAILY_BARS))
