"""The task count scales with the row count so that partition sizes stay bounded."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import session, streaming
from marketlake.operators.ordered import slice_ordered_groups, with_neighbours
from marketlake.plans import bars
from marketlake.sources import tables
from marketlake.streaming.increments import consume_stream
from tests.landing import make_fetch, utc, values

ROWS, ROWS_PER_TASK = 2_000, 50


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in values(df.groupBy(F.spark_partition_id()).count()))


def make_large_fetch(symbol: str, dataset: str) -> list[dict]:
    days = (utc("2015-01-01") + timedelta(days=i) for i in range(ROWS))
    rows = [
        {"bar_time": f"{day:%F} 00:00:00+00:00", "close": float(i)}
        for i, day in enumerate(days)
    ]
    return make_fetch(1, symbol, rows, dataset=dataset)


def test_single_file_micro_batch_is_split_into_bounded_partitions(landing):
    landing.add(tables.BAR_FEED, make_large_fetch("A", "history"))
    lake, batch_stats = landing.lake(), []
    consume_stream(
        lake,
        "sizes",
        lake.stream(tables.BAR_FEED),
        lambda df: batch_stats.append((df.count(), max_partition_size(df))),
    )
    ((row_count, max_partition_rows),) = batch_stats
    assert row_count == ROWS and max_partition_rows < 3 * ROWS_PER_TASK


def test_minute_bars_are_resampled_in_bounded_partitions(landing):
    stored_rows = [
        {"symbol": f"S{i}", "seq": 0, "ts": utc("2024-03-12 15:00"), "volume": 1}
        for i in range(ROWS)
    ]
    landing.add(tables.MINUTE_BARS, stored_rows)
    resampled_df = landing.run(bars.resample_minute_bars, intervals=["5m"])
    assert values(resampled_df, "volume") == [(1,)] * ROWS
    assert max_partition_size(session.checkpoint(resampled_df)) < 3 * ROWS_PER_TASK


def test_fx_bars_from_single_file_are_merged_in_bounded_partitions(
    landing, monkeypatch
):
    original_merge = streaming.bars.merge_fx_feed
    partition_sizes = []

    def record_size_and_merge(lake, feed_df):
        partition_sizes.append(max_partition_size(feed_df))
        original_merge(lake, feed_df)

    monkeypatch.setattr(streaming.bars, "merge_fx_feed", record_size_and_merge)
    landing.add(tables.BAR_FEED, make_large_fetch("MYR=X", "currency"))
    extremes_df = landing.run(streaming.stream_fx_extremes)
    assert values(extremes_df, "bars", "running_high", "running_low") == [
        (ROWS - 1, ROWS - 2.0, 0.0)
    ]
    assert max(partition_sizes) < 3 * ROWS_PER_TASK


def test_with_neighbours_uses_bounded_partitions(spark):
    df = spark.range(ROWS).withColumn("key", F.shiftright("id", 1))
    lagged_df = with_neighbours(
        slice_ordered_groups(df, ["key"], ["id"]), previous={"before": F.col("id")}
    )
    assert values(lagged_df, "id", "before") == [
        (i, i - 1 if i % 2 else None) for i in range(ROWS)
    ]
    assert max_partition_size(session.checkpoint(lagged_df)) < 3 * ROWS_PER_TASK


def test_large_range_partition_is_split_into_slices(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100_000)
    isolated_spark = session.configure_session(spark.newSession())
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "1")
    sliced_df = slice_ordered_groups(
        isolated_spark.range(140_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    assert max(size for _, size in values(sliced_df.groupBy("_slice").count())) < 70_000
    result_df = with_neighbours(
        sliced_df, count_before={"seen": F.lit(True)}, following={"after": F.col("id")}
    )
    assert (
        result_df.filter("seen = id AND coalesce(after, 140000) = id + 1").count()
        == 140_000
    )
