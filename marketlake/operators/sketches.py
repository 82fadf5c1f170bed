"""Summarize very large tables cheaply using sketches and other mergeable aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import skew_join

# HyperLogLog with 2**15 registers has a typical relative error of 0.6 percent.
SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

VOLUME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_feed_redundancy(feed: DataFrame) -> DataFrame:
    """Compare landed row counts with estimated distinct bars and symbols, per fetch date and overall.

    The feed is scanned once and only sketches are shuffled; each dataset's overall row merges its nightly sketches.
    """
    nightly_sketches = (
        feed.filter(F.col("bar_time").isNotNull())
        .groupBy("dataset", F.to_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("symbol", "bar_time"), SKETCH_BITS).alias(
                "bars"
            ),
            F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
        )
    )
    return nightly_sketches.groupingSets(
        [["dataset", "fetch_date"], ["dataset"]], "dataset", "fetch_date"
    ).agg(
        F.sum("rows").alias("rows_landed"),
        F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("distinct_bars"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("distinct_symbols"),
    )


def find_heavy_hitters(feed: DataFrame, min_share: float) -> DataFrame:
    """Return the symbols that account for at least `min_share` of their dataset's rows.

    Counts are exact: partial aggregation shuffles one row per symbol and task, no more than a sketch would.
    """
    counts = feed.groupBy("dataset", "symbol").agg(F.count("*").alias("estimated_rows"))
    totals = counts.groupBy("dataset").agg(
        F.sum("estimated_rows").alias("dataset_rows")
    )
    return (
        skew_join(counts, totals, ["dataset"])
        .filter(F.col("estimated_rows") / F.col("dataset_rows") >= min_share)
        .select("dataset", "symbol", "dataset_rows", "estimated_rows")
    )


def estimate_volume_quantiles(minute_bars: DataFrame) -> DataFrame:
    """Estimate the volume quantiles of minute bars by `exchange` and UTC hour of day."""
    quantiles = F.percentile_approx(
        "volume", list(VOLUME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        minute_bars.filter(F.col("volume") >= 0)
        .groupBy("exchange", F.hour("ts").alias("utc_hour"))
        .agg(
            F.count("*").alias("bars"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(VOLUME_QUANTILES)
            ),
        )
    )
