"""Sessionise rate-limited attempts into bursts.

Spark's `session_window` would sort all of a dataset's attempts in a single task, so bursts are detected as
runs over evenly sized slices instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true
from marketlake.operators.joins import skew_join
from marketlake.operators.ordered import number_runs, slice_ordered_groups

# Maximum gap (inclusive) between consecutive attempts in the same burst.
BURST_GAP = timedelta(seconds=60)


def find_bursts(attempts: DataFrame) -> DataFrame:
    """Aggregate already deduplicated attempts into one row per burst."""
    sliced = slice_ordered_groups(
        attempts, ["dataset"], ["requested_at", "batch_id", "attempt"]
    )
    numbered = number_runs(
        sliced,
        F.col("requested_at"),
        lambda previous, current: current > previous + BURST_GAP,
    )
    bursts = numbered.groupBy("dataset", "run").agg(
        F.min("requested_at").alias("burst_start"),
        F.max("requested_at").alias("burst_end"),
        F.count("*").alias("attempts"),
        F.count_distinct("symbol").alias("symbol_count"),
    )
    return bursts.drop("run")


def update_bursts(
    bursts: DataFrame, existing_attempts: DataFrame, new_attempts: DataFrame
) -> DataFrame:
    """Incrementally update `bursts`, which were computed from `existing_attempts`, with `new_attempts`.

    Only bursts within BURST_GAP of the new attempts' time range are recomputed.
    """

    def get_time_range(periods: DataFrame) -> DataFrame:
        return periods.groupBy("dataset").agg(
            F.min("burst_start").alias("since"), F.max("burst_end").alias("until")
        )

    requested_at = F.col("requested_at")
    since = F.col("since")
    until = F.col("until")
    new_periods = new_attempts.select(
        "dataset", requested_at.alias("burst_start"), requested_at.alias("burst_end")
    )
    is_affected = (F.col("burst_end") >= since - BURST_GAP) & (
        F.col("burst_start") <= until + BURST_GAP
    )
    flagged_bursts = skew_join(
        bursts, get_time_range(new_periods), ["dataset"], "left"
    ).withColumn("reached", is_true(is_affected))
    affected_ranges = get_time_range(flagged_bursts.filter("reached"))
    affected_attempts = (
        skew_join(existing_attempts, affected_ranges, ["dataset"])
        .filter(requested_at.between(since, until))
        .drop("since", "until")
    )
    unaffected_bursts = flagged_bursts.filter(~F.col("reached")).select(*bursts.columns)
    return unaffected_bursts.unionByName(
        find_bursts(affected_attempts.unionByName(new_attempts))
    )
