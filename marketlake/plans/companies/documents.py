"""Jobs that archive company profile documents and extract fields from them."""

from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import INFO
from marketlake.functions.columns import is_true
from marketlake.functions.documents import is_object, get_string
from marketlake.operators import info
from marketlake.plans.fetches import RefreshSpec, refresh_incrementally
from marketlake.plans.steps import stage_quarantine
from marketlake.session import cached
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.store_files import scan_info_files
from marketlake.sources.tallies import get_file_stats

DEFAULT_REQUESTS = MappingProxyType({"exact": (2023, 6), "latest": (2022, None)})


def merge_info_feed(lake: Lake, feed: DataFrame) -> None:
    """Upsert profiles into the archive by fetch month, and quarantine payloads that are not JSON objects."""
    with cached(info.add_profile_flags(feed)) as flagged_feed:
        profiles, rejected = info.validate_profiles(flagged_feed)
        lake.publish_together(
            lambda: lake.stage_merge(tables.COMPANY_INFO, profiles, info.upsert_info),
            lambda: stage_quarantine(lake, tables.REJECTED_INFO, rejected),
        )


def info_state(lake: Lake, fetched: DataFrame) -> DataFrame:
    """Add a `record` flag to the fetched symbols' state keys, true if the latest fetch's profile was archived."""
    last_archived_batches = (
        get_file_stats(lake, tables.COMPANY_INFO)
        .groupBy("symbol")
        .agg(F.max("last_batch").alias("archived"))
    )
    is_archived = is_true(F.col("archived") >= F.col("latest.batch_id"))
    return (
        fetched.join(last_archived_batches, "symbol", "left")
        .withColumn("record", is_archived)
        .drop("archived")
    )


INFO_REFRESH = RefreshSpec(tables.COMPANY_INFO, merge_info_feed, info_state)


def refresh_company_info(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive one company profile per symbol and month, preserving the raw payload.

    A later non-empty fetch replaces that month's profile. Returns the archive table.
    """
    lake = Lake(spark, data_dir, lake_dir)
    refresh_incrementally(lake, [INFO], INFO_REFRESH)
    return lake.read(tables.COMPANY_INFO)


def load_info_month(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    requests: Mapping[str, tuple[int | None, int | None]] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Load company documents from the per-symbol files for each named (year, month) request.

    If the year or month is missing, each symbol's latest file is used. A corrupt file is returned
    with `readable` set to false; there is no fallback to an older file.
    """
    archive = scan_info_files(Lake(spark, data_dir, lake_dir).read(tables.STORE_FILES))
    request_results = [
        info.select_info_month(archive, year, month).withColumn("request", F.lit(name))
        for name, (year, month) in requests.items()
    ]
    return info.parse_profiles(
        reduce(DataFrame.unionByName, request_results), "longName"
    ).select(
        "request",
        *info.ARCHIVE_KEY,
        is_object().alias("readable"),
        get_string("longName").alias("long_name"),
        F.when(is_object(), F.col("payload")).alias("payload"),
    )


def company_descriptions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each symbol's business description from its latest profile, or report what is missing."""
    lake = Lake(spark, data_dir, lake_dir)
    return info.describe_companies(
        lake.read(tables.SYMBOLS), lake.read(tables.INFO_FEED)
    )


def info_change_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of name, sector and industry from profile snapshots."""
    return info.build_profile_history(
        Lake(spark, data_dir, lake_dir).read(tables.INFO_FEED)
    )
