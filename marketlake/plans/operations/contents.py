"""Summarize a lake's contents and the changes made by a nightly run."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import (
    CURRENCY,
    HISTORY,
    INFO,
    MINUTE_HISTORY,
    NEWS,
    RECOMMENDATIONS,
)
from marketlake.functions.numbers import finite_or_null, without_nans
from marketlake.functions.prices import OHLCV
from marketlake.operators.bloom import KEYS_PER_BLOCK, MOST_BLOCKS, probably_among
from marketlake.operators.changes import row_digest
from marketlake.operators.scheduling import STATE_KEY
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Table

_BAR_TABLES = {HISTORY: tables.DAILY_BARS, MINUTE_HISTORY: tables.MINUTE_BARS}

# Series are compared by time buckets of this size before individual bars are compared.
_TIME_BUCKET_UNITS = {HISTORY: "quarter", MINUTE_HISTORY: "day"}
_TIME_BUCKET_KEY = ["symbol", "stretch"]


def summarize_stored_contents(lake: Lake) -> DataFrame:
    """Return the row count and the sum of one representative column for each dataset and symbol."""

    def read_amounts(
        table: Table,
        dataset: str | Column,
        value_column: str | None = None,
        symbol_column: str = "symbol",
    ) -> DataFrame:
        amount = finite_or_null(
            (F.col(value_column) if value_column else F.lit(None)).cast("double")
        )
        return (
            lake.read(table)
            .select(F.lit(dataset), symbol_column, amount)
            .toDF("dataset", "symbol", "amount")
        )

    amount_dfs = (
        *(
            read_amounts(table, dataset, "close")
            for dataset, table in _BAR_TABLES.items()
        ),
        read_amounts(tables.FX_SERIES, CURRENCY, "close", "currency"),
        read_amounts(tables.STATEMENTS, F.col("statement"), "value"),
        read_amounts(tables.RECOMMENDATIONS, RECOMMENDATIONS, "buy"),
        read_amounts(tables.COMPANY_INFO, INFO),
        read_amounts(tables.NEWS_LINKS, NEWS),
    )
    grouped = reduce(DataFrame.union, amount_dfs).groupBy("dataset", "symbol")
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("value_sum")
    )


def _count_changed_bars(before: Lake, after: Lake, dataset: str) -> DataFrame:
    """Count the bars per symbol whose prices or volume differ between two versions of the lake.

    Folders shared by both versions are skipped. Most bars in a rewritten folder are unchanged, so each time
    bucket is first reduced to a single digest, and bars are shuffled only for buckets whose digests differ.
    """
    table = _BAR_TABLES[dataset]
    time_bucket = F.date_trunc(_TIME_BUCKET_UNITS[dataset], table.order[1]).alias(
        "stretch"
    )

    def read_unshared_folders(lake: Lake, other: Lake, name: str) -> DataFrame:
        bars = lake.read_folders(
            table, sorted(set(lake.folders(table)) - set(other.folders(table)))
        )
        bars = without_nans(bars.select(*table.order, *OHLCV))
        return bars.select(
            *table.order,
            time_bucket,
            row_digest(bars, []).alias("digest"),
            F.struct(*OHLCV).alias(name),
        )

    versions = {
        "old": read_unshared_folders(before, after, "old"),
        "new": read_unshared_folders(after, before, "new"),
    }
    old_digests, new_digests = (
        bars.groupBy(_TIME_BUCKET_KEY).agg(F.bit_xor("digest").alias(name))
        for name, bars in versions.items()
    )
    changed_buckets = (
        old_digests.join(new_digests, _TIME_BUCKET_KEY)
        .filter("old <> new")
        .select(_TIME_BUCKET_KEY)
    )
    # The Bloom filter stores only non-empty blocks, so use the maximum capacity and avoid a scan to size it.
    capacity = MOST_BLOCKS * KEYS_PER_BLOCK
    old_bars, new_bars = (
        probably_among(bars, changed_buckets, _TIME_BUCKET_KEY, capacity).drop(
            "stretch", "digest"
        )
        for bars in versions.values()
    )
    changed_bars = old_bars.join(new_bars, list(table.order)).filter("old <> new")
    return changed_bars.groupBy("symbol").agg(
        F.lit(dataset).alias("dataset"), F.count("*").alias("bars_changed")
    )


def build_nightly_report(before: Lake, after: Lake) -> DataFrame:
    """Report a nightly run's changes by comparing the lake as opened after the previous run with the current lake.

    Each state row includes its `refreshed` flag, its new update times, `row_count` and `value_sum` from
    `summarize_stored_contents`, `rows_added`, and, for bar datasets, `bars_changed`.
    """
    join_keys = list(STATE_KEY)
    previous_counts = summarize_stored_contents(before).select(
        *join_keys, F.col("row_count").alias("rows_before")
    )
    changed_counts = reduce(
        DataFrame.union,
        (_count_changed_bars(before, after, dataset) for dataset in _BAR_TABLES),
    )
    report = after.read(tables.SYNC_STATE).join(
        after.read(tables.NIGHTLY_PLAN).select(*join_keys, "refreshed"), join_keys
    )
    for metrics in (summarize_stored_contents(after), previous_counts, changed_counts):
        report = report.join(metrics, join_keys, "left")
    return report.fillna(0, ["row_count", "rows_before", "bars_changed"]).select(
        *join_keys,
        "refreshed",
        "last_update",
        "next_update",
        "row_count",
        (F.col("row_count") - F.col("rows_before")).alias("rows_added"),
        F.when(F.col("dataset").isin(*_BAR_TABLES), F.col("bars_changed")).alias(
            "bars_changed"
        ),
        "value_sum",
    )
