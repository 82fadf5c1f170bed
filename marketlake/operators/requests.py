"""Plan vendor requests and reconcile past requests with the landed data."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import HISTORY
from marketlake.functions.columns import is_true
from marketlake.functions.numbers import nan_to_null
from marketlake.functions.times import from_local_time, timestamp_literal, to_local_date
from marketlake.operators.bars import find_zero_closes
from marketlake.operators.joins import skew_join
from marketlake.operators.merge import (
    MATCHED_COLUMN,
    keep_latest,
    union_by_name,
    filter_new_keys,
    update_from,
)
from marketlake.operators.ordered import slice_ordered_groups, with_neighbours
from marketlake.operators.scheduling import STATE_KEY
from marketlake.operators.symbols import with_time_zone

# The vendor serves minute bars this many calendar days back.
MINUTE_LOOKBACK_DAYS = 8

MAX_ATTEMPTS = 3

# Sentinel for an unbounded range: larger in magnitude than any timestamp in epoch microseconds.
_MAX_LONG = 2**63 - 1


def build_requests(
    df: DataFrame,
    dataset: str | Column,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Build one request per row for the range [`start`, `end`). Omit both bounds for a full reload."""
    return df.select(
        "symbol",
        F.lit(dataset).alias("dataset"),
        F.lit(start).cast("timestamp").alias("range_start"),
        F.lit(end).cast("timestamp").alias("range_end"),
    )


def build_full_reload_requests(keys: DataFrame) -> DataFrame:
    """Build an unbounded request for each symbol and dataset."""
    return build_requests(keys, F.col("dataset"))


def zero_close_requests(daily_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Build a one-day refetch request for each bar with a zero close."""
    zero_closes = with_time_zone(find_zero_closes(daily_bars), symbols)
    return build_requests(
        zero_closes,
        HISTORY,
        from_local_time("bar_date"),
        from_local_time(F.date_add("bar_date", 1)),
    )


def find_daily_resume_points(
    wanted: DataFrame, daily_bars: DataFrame, full_reload: bool = False
) -> DataFrame:
    """Return `stored_bars` and `resume_date` (null for a full reload) for each symbol in `wanted`.

    A fetch resumes at the earliest bar without an adjusted close: that bar has no dividend adjustment
    yet, and the next dividend will change it. Only a `full_reload` corrects the adjustments of older bars.
    """
    unadjusted_date = F.when(
        nan_to_null("adj_close").isNull() & F.lit(not full_reload), F.col("bar_date")
    )
    resume_points = daily_bars.groupBy("symbol").agg(
        F.min(unadjusted_date).alias("resume_date"), F.count("*").alias("stored_bars")
    )
    return (
        wanted.select("symbol")
        .join(resume_points, "symbol", "left")
        .fillna({"stored_bars": 0})
    )


def filter_from_resume_point(bars: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Keep the daily bars covered by a fetch starting at each symbol's `resume_date`."""
    joined = skew_join(bars, resume_points.select("symbol", "resume_date"), ["symbol"])
    return joined.filter(~is_true(F.col("bar_date") < F.col("resume_date"))).drop(
        "resume_date"
    )


def find_minute_resume_points(wanted: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Add `resume_ts` to `wanted`: each symbol's latest minute with a missing close, or null if there is none."""
    missing_closes = minute_bars.filter(nan_to_null("close").isNull())
    return wanted.join(
        missing_closes.groupBy("symbol").agg(F.max("ts").alias("resume_ts")),
        "symbol",
        "left",
    )


def clamp_lookback(zoned_resume_points: DataFrame, as_of: datetime) -> DataFrame:
    """Set `start_ts` to `resume_ts` if it is within the vendor's lookback window, otherwise to the window start."""
    in_lookback = is_true(
        F.datediff(timestamp_literal(as_of), to_local_date("resume_ts"))
        < MINUTE_LOOKBACK_DAYS
    )
    lookback_start = timestamp_literal(as_of - timedelta(days=MINUTE_LOOKBACK_DAYS))
    return zoned_resume_points.select(
        "symbol",
        "resume_ts",
        F.when(in_lookback, F.col("resume_ts"))
        .otherwise(lookback_start)
        .alias("start_ts"),
        (~in_lookback).alias("clamped"),
    )


def select_requested_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the landed bars within the requested ranges. Expects one request per symbol and dataset."""
    is_out_of_range = (F.col("ts") < F.col("range_start")) | (
        F.col("ts") >= F.col("range_end")
    )
    return (
        skew_join(bars, requests, STATE_KEY)
        .filter(~is_true(is_out_of_range))
        .select(*bars.columns)
    )


def _get_latest_attempts(fetch_log: DataFrame, *extra_columns: str) -> DataFrame:
    attempts = fetch_log.select(*STATE_KEY, "batch_id", "attempt", *extra_columns)
    return keep_latest(attempts, STATE_KEY, ["batch_id", "attempt"])


def find_retries(
    fetch_log: DataFrame, feeds: Sequence[DataFrame], state: DataFrame
) -> DataFrame:
    """Return the latest fetches that landed no rows and have attempts remaining.

    Empty responses are expected for delisted symbols, so only their daily history, which remains
    available, is retried.
    """
    landed_batches = reduce(
        DataFrame.union, (feed.select("batch_id") for feed in feeds)
    ).distinct()
    delisted = state.filter(F.col("delisted") & (F.col("dataset") != HISTORY))
    retryable = _get_latest_attempts(fetch_log, "outcome").filter(
        F.col("attempt") < MAX_ATTEMPTS
    )
    return filter_new_keys(
        filter_new_keys(retryable, delisted, STATE_KEY), landed_batches, ["batch_id"]
    ).select(
        *STATE_KEY,
        "batch_id",
        (F.col("attempt") + 1).alias("next_attempt"),
        F.col("outcome").alias("last_outcome"),
    )


def update_fetch_status(
    state: DataFrame, fetch_log: DataFrame, delivered_batches: DataFrame
) -> DataFrame:
    """Set `record` and `last_update` from each state row's latest logged fetch, if any.

    `delivered_batches` lists the `dataset` and `batch_id` of the fetches that returned data.
    """
    deliveries = delivered_batches.distinct().withColumn("record", F.lit(True))
    latest_fetches = (
        _get_latest_attempts(fetch_log, "requested_at")
        .join(deliveries, ["dataset", "batch_id"], "left")
        .select(
            *STATE_KEY,
            is_true("record").alias("record"),
            F.col("requested_at").alias("last_update"),
        )
    )
    return update_from(state, latest_fetches, STATE_KEY).select(
        *STATE_KEY, F.col(MATCHED_COLUMN).alias("fetched"), "record", "last_update"
    )


def count_bars_in_ranges(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Count the distinct bar timestamps in each request's range, and return the first and last of them.

    A range join would pair every request of a high-volume symbol with every bar. Instead, both bounds
    are sorted together with the bar timestamps, and the count for a range is the running count at its
    end minus the running count at its start.
    """

    def build_bound(name: str, default_micros: int) -> Column:
        micros = F.coalesce(F.unix_micros(name), F.lit(default_micros))
        return F.struct(micros.alias("at"), F.lit(name).alias("bound"))

    bound_array = F.array(
        build_bound("range_start", -_MAX_LONG), build_bound("range_end", _MAX_LONG)
    )
    bounds = requests.select(*STATE_KEY, "batch_id", F.inline(bound_array))
    bar_times = bars.select(*STATE_KEY, F.unix_micros("ts").alias("at")).distinct()
    # A bar exactly on a bound sorts after it, making the start inclusive and the end exclusive.
    order_by = ["at", F.asc_nulls_last("batch_id"), "bound"]
    is_bar = F.col("bound").isNull()
    bar_time = F.when(is_bar, F.col("at"))
    timeline = with_neighbours(
        slice_ordered_groups(union_by_name(bounds, bar_times), STATE_KEY, order_by),
        count_before={"bars_before": is_bar},
        previous={"bar_before": bar_time},
        following={"bar_after": bar_time},
    )

    def value_at(bound_name: str, column: str) -> Column:
        return F.max(F.when(F.col("bound") == bound_name, F.col(column)))

    bar_count = F.greatest(
        value_at("range_end", "bars_before") - value_at("range_start", "bars_before"),
        F.lit(0),
    )
    return (
        timeline.filter(~is_bar)
        .groupBy("batch_id", *STATE_KEY)
        .agg(
            bar_count.alias("bars_available"),
            F.timestamp_micros(
                F.when(bar_count > 0, value_at("range_start", "bar_after"))
            ).alias("first_ts"),
            F.timestamp_micros(
                F.when(bar_count > 0, value_at("range_end", "bar_before"))
            ).alias("last_ts"),
        )
    )
