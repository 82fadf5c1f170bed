"""Store and score analyst recommendations."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.datasets import RECOMMENDATIONS
from marketlake.operators.coverage import compute_coverage_from_stats
from marketlake.operators.merge import keep_latest
from marketlake.operators.ratings import (
    RATING_KEY,
    clean_rating_feed,
    compute_consensus,
    upsert_recommendations,
)
from marketlake.plans.fetches import RefreshSpec, refresh_incrementally
from marketlake.plans.steps import stage_quarantine
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tallies import get_file_stats


def merge_rating_feed(lake: Lake, feed: DataFrame) -> None:
    """Upsert analyst counts into the monthly series, and quarantine rows with unparseable periods."""
    monthly_ratings, rejected = clean_rating_feed(feed)
    lake.publish_together(
        lambda: lake.stage_merge(
            tables.RECOMMENDATIONS, monthly_ratings, upsert_recommendations
        ),
        lambda: stage_quarantine(lake, tables.REJECTED_RATINGS, rejected),
    )


def rating_state(lake: Lake, fetched: DataFrame) -> DataFrame:
    """Add the coverage of stored months to the fetched symbols' state keys."""
    return compute_coverage_from_stats(
        fetched, get_file_stats(lake, tables.RECOMMENDATIONS)
    ).drop("row_count")


RATING_REFRESH = RefreshSpec(tables.RECOMMENDATIONS, merge_rating_feed, rating_state)


def refresh_recommendations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Convert analyst counts for relative periods into a persistent monthly series per symbol.

    The vendor only reports the last few months, so this table is the only source of older history.
    """
    lake = Lake(spark, data_dir, lake_dir)
    refresh_incrementally(lake, [RECOMMENDATIONS], RATING_REFRESH)
    return lake.read(tables.RECOMMENDATIONS).drop("seq")


def rating_consensus(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score each symbol's monthly analyst consensus, and flag upgrades and downgrades."""
    monthly_ratings = clean_rating_feed(
        Lake(spark, data_dir, lake_dir).read(tables.RATING_FEED)
    ).accepted
    return compute_consensus(keep_latest(monthly_ratings, RATING_KEY))
