"""Streaming jobs for the vendor request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import BAR_DATASETS
from marketlake.operators.bursts import update_bursts
from marketlake.operators.joins import restrict_to_worklist, filter_to_range_of
from marketlake.operators.merge import filter_new_keys
from marketlake.operators.receipts import (
    FETCH_KEY,
    fetch_outcomes,
    merge_receipts,
    to_receipts,
)
from marketlake.plans.steps import stage_replacements
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.streaming.increments import consume_stream


def stream_fetch_outcomes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    max_files: int | None = None
) -> DataFrame:
    """Match the stream of bar requests to the stream of landed bars to determine which requests returned data.

    Either side may arrive first, with unbounded delay, and rows may be duplicated.
    """
    lake = Lake(spark, data_dir, lake_dir)

    def process_batch(receipts: DataFrame) -> None:
        lake.publish(lake.stage_merge(tables.FETCH_RECEIPTS, receipts, merge_receipts))
        fetch_keys = receipts.select(*FETCH_KEY).distinct()
        # Both tables are sorted by batch id, so the scans skip the row groups of other fetches.
        stored_receipts = filter_to_range_of(
            lake.read(tables.FETCH_RECEIPTS), receipts, "batch_id"
        )
        stored_outcomes = filter_to_range_of(
            lake.read(tables.FETCH_OUTCOMES), receipts, "batch_id"
        )
        outcomes = fetch_outcomes(
            restrict_to_worklist(stored_receipts, fetch_keys, FETCH_KEY)
        )
        lake.publish(
            stage_replacements(
                lake, tables.FETCH_OUTCOMES, outcomes, FETCH_KEY, stored_outcomes
            )
        )

    is_bar_dataset = F.col("dataset").isin(*BAR_DATASETS)
    requests = lake.stream(tables.FETCH_LOG, max_files).filter(is_bar_dataset)
    bars = lake.stream(tables.BAR_FEED, max_files).filter(is_bar_dataset)
    consume_stream(lake, "fetch_outcomes", to_receipts(requests, bars), process_batch)
    return lake.read(tables.FETCH_OUTCOMES)


def stream_rate_limit_bursts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    max_files: int | None = None
) -> DataFrame:
    """Sessionize each dataset's rate-limited attempts into bursts, with a maximum gap of one minute.

    A late-arriving attempt may merge two stored bursts.
    """
    lake = Lake(spark, data_dir, lake_dir)

    def process_batch(attempts: DataFrame) -> None:
        stored_attempts = lake.read(tables.RATE_LIMITED_ATTEMPTS)
        staged_attempts = lake.stage_append(
            tables.RATE_LIMITED_ATTEMPTS,
            filter_new_keys(
                attempts.distinct(), stored_attempts, ["batch_id", "attempt"]
            ),
        )
        bursts = update_bursts(
            lake.read(tables.RATE_LIMIT_BURSTS),
            stored_attempts,
            lake.read_staged(staged_attempts),
        )
        lake.publish(staged_attempts, lake.stage(tables.RATE_LIMIT_BURSTS, bursts))

    rate_limited = lake.stream(tables.FETCH_LOG, max_files).filter(
        F.col("outcome") == "rate_limited"
    )
    stream = rate_limited.select(
        "batch_id", "attempt", "symbol", "dataset", "requested_at"
    )
    consume_stream(lake, "rate_limit_bursts", stream, process_batch)
    return lake.read(tables.RATE_LIMIT_BURSTS)
