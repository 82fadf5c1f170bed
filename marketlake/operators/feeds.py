"""Shared helpers for vendor feeds. A *fetch* is the set of rows with the same `symbol` and `batch_id`."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true
from marketlake.operators.merge import ARRIVAL_ORDER

FEED_FETCH_KEY = ("symbol", "batch_id")


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows keep their original columns and gain a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def split_valid_rows(
    parsed: DataFrame, raw: DataFrame, is_valid: Column, reason: str
) -> ValidationResult:
    """Split `parsed`, which is `raw` plus derived columns, into accepted and rejected rows by `is_valid`."""
    rejected = parsed.filter(~is_true(is_valid)).select(*raw.columns)
    return ValidationResult(
        parsed.filter(is_valid), rejected.withColumn("reason", F.lit(reason))
    )


def get_row_key_columns(feed: DataFrame) -> list[str]:
    """Return the key columns used to identify duplicate rows. Single-document feeds have no `seq`."""
    return [name for name in ARRIVAL_ORDER if name in feed.columns]


def get_last_fetch_times(feed: DataFrame, *keys: str | Column) -> DataFrame:
    """Return one row per key in the feed, with its latest fetch time as `last_update`."""
    return feed.groupBy(*keys).agg(F.max("fetched_at").alias("last_update"))


def latest_fetch_aggregate() -> Column:
    """Return an aggregate that selects the latest fetch's `batch_id` and `row_count` as the struct `latest`."""
    return F.max(F.struct("batch_id", "row_count")).alias("latest")
