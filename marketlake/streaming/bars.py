"""Streaming jobs for the bar feed."""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import CURRENCY, HISTORY, MINUTE_HISTORY
from marketlake.functions.numbers import without_nans
from marketlake.functions.prices import OHLCV
from marketlake.operators.bars import MINUTE_KEY, validate_bar_timestamps
from marketlake.operators.feeds import FEED_FETCH_KEY
from marketlake.operators.fx import get_distinct_currencies, compute_all_time_extremes
from marketlake.operators.joins import restrict_to_worklist, filter_to_range_of
from marketlake.operators.merge import ARRIVAL_ORDER, keep_latest, replace_rows, upsert
from marketlake.operators.resample import bucket_start, ohlcv_aggregates
from marketlake.plans.bars.refresh import merge_daily_feed, merge_minute_feed
from marketlake.plans.bars.upserts import BAR_STORES, BarStore
from marketlake.plans.currencies.series import merge_fx_feed
from marketlake.plans.steps import stage_replacements
from marketlake.session import run_concurrently
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tallies import update_file_stats
from marketlake.streaming.increments import consume_stream


def _filter_datasets(rows: DataFrame, *datasets: str) -> DataFrame:
    return rows.filter(F.col("dataset").isin(*datasets))


def _merge_fetch_parts(
    lake: Lake, merges: Mapping[str, Callable[[Lake, DataFrame], None]], part: DataFrame
) -> None:
    """Merge each dataset in a micro-batch that may contain partial fetches.

    A merge drops the last row of each fetch as incomplete. Those rows are saved in `fetch_ends` and
    unioned with any later part of the same fetch, so only the fetch's actual last row is excluded.
    """
    fetch_key = ["dataset", *FEED_FETCH_KEY]
    previous_last_rows = restrict_to_worklist(
        filter_to_range_of(lake.read(tables.FETCH_ENDS), part, "batch_id"),
        part,
        fetch_key,
    )
    feed = part.unionByName(previous_last_rows)
    last_rows = keep_latest(part, fetch_key)
    run_concurrently(
        lake.spark,
        *(
            partial(merge_fn, lake, _filter_datasets(feed, dataset))
            for dataset, merge_fn in merges.items()
        ),
        lambda: lake.publish(
            lake.stage_merge(
                tables.FETCH_ENDS, last_rows, partial(upsert, keys=[*fetch_key, "seq"])
            )
        ),
    )
    update_file_stats(lake, merges)


def stream_upsert_bars(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    max_files: int | None = None
) -> DataFrame:
    """Upsert a stream of fetches into the daily and minute bar tables.

    A correction of any age replaces the stored bar, and a late-arriving older fetch never overwrites
    a newer one. A new lake is seeded from the data directory, as in the batch refreshes. Returns the
    union of both tables, with the `batch_id` of the latest fetch that delivered each bar.
    """
    lake = Lake(spark, data_dir, lake_dir)
    merges = {HISTORY: merge_daily_feed, MINUTE_HISTORY: merge_minute_feed}
    stream = _filter_datasets(lake.stream(tables.BAR_FEED, max_files), *merges)
    consume_stream(
        lake, "upsert_bars", stream, partial(_merge_fetch_parts, lake, merges)
    )

    def read_bars(dataset: str, store: BarStore) -> DataFrame:
        bars = store.with_origins(lake, lake.read(store.bars))
        timestamp = F.col(store.bars.order[1]).cast("timestamp")
        return bars.select(
            "symbol",
            F.lit(dataset).alias("dataset"),
            timestamp.alias("ts"),
            "batch_id",
            *OHLCV,
        )

    return DataFrame.union(*starmap(read_bars, BAR_STORES.items()))


def stream_five_minute_bars(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    max_files: int | None = None
) -> DataFrame:
    """Maintain five-minute bars from overlapping minute fetches, including the in-progress minute.

    A corrected minute cannot be retracted from a high or low, so the latest version of each minute
    is also stored, and the windows affected by a micro-batch are re-aggregated.
    """
    lake = Lake(spark, data_dir, lake_dir)
    window_start = bucket_start(F.col("ts"), 5).alias("window_start")

    def process_batch(minute_bars: DataFrame) -> None:
        staged_minutes = lake.stage_upsert(
            tables.LIVE_MINUTES, minute_bars, without_nans
        )
        affected_windows = minute_bars.select("symbol", window_start).distinct()
        window_minutes = restrict_to_worklist(
            lake.read_staged(staged_minutes).select("*", window_start),
            affected_windows,
            affected_windows.columns,
        )
        window_bars = window_minutes.groupBy(*affected_windows.columns).agg(
            *ohlcv_aggregates("ts"), F.count("*").alias("bar_count")
        )
        replace_windows = partial(
            replace_rows, replacements=window_bars, keys=affected_windows.columns
        )
        lake.publish(
            staged_minutes,
            lake.stage_partitions(
                tables.FIVE_MINUTE_BARS, affected_windows, replace_windows
            ),
        )

    valid_bars = validate_bar_timestamps(
        _filter_datasets(lake.stream(tables.BAR_FEED, max_files), MINUTE_HISTORY)
    ).accepted
    consume_stream(
        lake,
        "five_minute_bars",
        without_nans(valid_bars.select(*MINUTE_KEY, *OHLCV, *ARRIVAL_ORDER)),
        process_batch,
    )
    return lake.read(tables.FIVE_MINUTE_BARS)


def stream_fx_extremes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    max_files: int | None = None
) -> DataFrame:
    """Maintain each currency's all-time high and low from a stream of fetches.

    They are recomputed from the stored bars, since a late-arriving older fetch can replace the bar that set one.
    """
    lake = Lake(spark, data_dir, lake_dir)

    def process_batch(feed: DataFrame) -> None:
        _merge_fetch_parts(lake, {CURRENCY: merge_fx_feed}, feed)
        currency_bars = restrict_to_worklist(
            lake.read(tables.FX_BARS), get_distinct_currencies(feed), ["currency"]
        )
        lake.publish(
            stage_replacements(
                lake,
                tables.FX_EXTREMES,
                compute_all_time_extremes(currency_bars),
                ["currency"],
            )
        )

    consume_stream(
        lake,
        "fx_extremes",
        _filter_datasets(lake.stream(tables.BAR_FEED, max_files), CURRENCY),
        process_batch,
    )
    return lake.read(tables.FX_EXTREMES)
