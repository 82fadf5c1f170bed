"""Detect missing minutes without materializing the full time grid.

Minutes are aggregated by day, so no array holds more than one day of data and a long series is
distributed across one group per day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    floor_div,
    to_local_date,
    micros_between,
)
from marketlake.operators.joins import skew_join


def find_slot_gaps(slots: Column) -> Column:
    """Return the inclusive bounds of each gap in a sorted array of integers."""

    def build_gap(current_slot: Column, next_slot: Column) -> Column:
        return F.struct(
            (current_slot + 1).alias("gap_first"), (next_slot - 1).alias("gap_last")
        )

    candidate_gaps = F.zip_with(slots, F.slice(slots, 2, F.size(slots)), build_gap)
    return F.filter(candidate_gaps, lambda gap: gap["gap_first"] <= gap["gap_last"])


def _slot_to_timestamp(slot: Column) -> Column:
    return F.timestamp_micros(F.unix_micros("first_ts") + slot * MICROS_PER_MINUTE)


def aggregate_minutes_by_day(
    minute_bars: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Collect the distinct epoch `minutes`, plus any extra aggregates, per symbol, day and `phase`.

    `phase` is a timestamp's offset within its minute, in microseconds. Null timestamps form a separate group.
    """
    micros = F.unix_micros("ts")
    minute = floor_div(micros, MICROS_PER_MINUTE)
    phase = F.pmod(micros, F.lit(MICROS_PER_MINUTE))
    grouped = minute_bars.groupBy(
        "symbol", floor_div(minute, MINUTES_PER_DAY).alias("day"), phase.alias("phase")
    )
    return grouped.agg(
        F.sort_array(F.collect_set(minute)).alias("minutes"), *extra_aggregates
    )


def _build_daily_grid(minutes_by_day: DataFrame) -> DataFrame:
    """Return the populated grid `slots` per symbol and day, with the next populated slot appended.

    A symbol's grid runs from `first_ts` to `last_ts` in one-minute steps. Timestamps that are not
    aligned to the grid do not populate a slot.
    """

    def timestamp_at(index: int) -> Column:
        return F.timestamp_micros(
            F.element_at("minutes", index) * MICROS_PER_MINUTE + F.col("phase")
        )

    minutes_by_day = minutes_by_day.filter(F.col("day").isNotNull())
    start_micros = F.unix_micros("first_ts")
    time_ranges = minutes_by_day.groupBy("symbol").agg(
        F.min(timestamp_at(1)).alias("first_ts"),
        F.max(timestamp_at(-1)).alias("last_ts"),
    )
    minutes_by_day = (
        skew_join(
            minutes_by_day,
            time_ranges.withColumn(
                "first_minute", floor_div(start_micros, MICROS_PER_MINUTE)
            ),
            ["symbol"],
        )
        .filter((start_micros - F.col("phase")) % MICROS_PER_MINUTE == 0)
        .withColumn(
            "slots",
            F.transform("minutes", lambda minute: minute - F.col("first_minute")),
        )
    )
    next_populated_slot = F.lead(F.col("slots")[0]).over(
        Window.partitionBy("symbol").orderBy("day")
    )
    end_sentinel = (
        floor_div(micros_between("first_ts", "last_ts"), MICROS_PER_MINUTE) + 1
    )
    with_next_slot = minutes_by_day.withColumn(
        "next_slot", F.coalesce(next_populated_slot, end_sentinel)
    )
    return with_next_slot.select(
        *time_ranges.columns,
        "day",
        F.concat("slots", F.array("next_slot")).alias("slots")
    )


def find_missing_timestamps(minutes_by_day: DataFrame) -> DataFrame:
    """Return every range of grid timestamps missing from `aggregate_minutes_by_day` output, including nights and weekends."""
    gap_first = F.col("gap_first")
    gap_last = F.col("gap_last")
    return (
        _build_daily_grid(minutes_by_day)
        .select("symbol", "first_ts", F.inline(find_slot_gaps(F.col("slots"))))
        .select(
            "symbol",
            _slot_to_timestamp(gap_first).alias("gap_start"),
            _slot_to_timestamp(gap_last).alias("gap_end"),
            (gap_last - gap_first + 1).alias("missing_minutes"),
        )
    )


def summarize_gaps(minutes_by_day: DataFrame, max_samples: int = 5) -> DataFrame:
    """Return each symbol's time range, number of missing grid timestamps and the earliest `max_samples` of them.

    `minutes_by_day` is the output of `aggregate_minutes_by_day`.
    """

    def earliest_slots(gap: Column) -> Column:
        return F.sequence(
            gap["gap_first"],
            F.least(gap["gap_last"], gap["gap_first"] + max_samples - 1),
        )

    # Missing minutes are counted by subtraction. Only the first few days with gaps are scanned for samples.
    slots = F.col("slots")
    missing_count = F.element_at(slots, -1) - slots[0] + 1 - F.size(slots)
    days_with_gaps = F.count_if(missing_count > 0).over(
        Window.partitionBy("symbol").orderBy("day")
    )
    is_sample_day = (missing_count > 0) & (F.col("days_with_gaps") <= max_samples)
    candidates = F.when(
        is_sample_day,
        F.flatten(
            F.transform(F.slice(find_slot_gaps(slots), 1, max_samples), earliest_slots)
        ),
    )
    sample_slots = F.slice(
        F.sort_array(F.flatten(F.collect_list(candidates))), 1, max_samples
    )
    return (
        _build_daily_grid(minutes_by_day)
        .withColumn("days_with_gaps", days_with_gaps)
        .groupBy("symbol", "first_ts", "last_ts")
        .agg(
            F.sum(missing_count).alias("missing_count"),
            F.transform(sample_slots, _slot_to_timestamp).alias("first_missing"),
        )
    )


def find_session_gaps(zoned_bars: DataFrame) -> DataFrame:
    """Return the ranges of missing minutes between the first and last bar of each local day."""
    minute = floor_div(F.unix_micros("ts"), MICROS_PER_MINUTE)
    gap_first = F.col("gap_first")
    gap_last = F.col("gap_last")
    return (
        zoned_bars.filter(F.col("ts").isNotNull())
        .groupBy("symbol", to_local_date("ts").alias("session_date"))
        .agg(F.sort_array(F.collect_set(minute)).alias("minutes"))
        .select("symbol", "session_date", F.inline(find_slot_gaps(F.col("minutes"))))
        .select(
            "symbol",
            "session_date",
            F.timestamp_micros(gap_first * MICROS_PER_MINUTE).alias("gap_start"),
            F.timestamp_micros(gap_last * MICROS_PER_MINUTE).alias("gap_end"),
            (gap_last - gap_first + 1).alias("missing_minutes"),
        )
    )


def summarize_session_gaps(
    minutes_by_day: DataFrame, gaps: DataFrame, max_samples: int = 5
) -> DataFrame:
    """Like `summarize_gaps`, but count only the minutes in `gaps`, such as the output of `find_session_gaps`."""
    totals = gaps.groupBy("symbol").agg(F.sum("missing_minutes").alias("missing_count"))
    # Spark also applies the rank limit before the shuffle, so each symbol's window partition stays small.
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy("gap_start"))
    minutes = F.sequence("gap_start", "gap_end", F.lit(timedelta(minutes=1)))
    samples = (
        gaps.withColumn("place", rank)
        .filter(F.col("place") <= max_samples)
        .groupBy("symbol")
        .agg(
            F.slice(
                F.sort_array(F.flatten(F.collect_list(minutes))), 1, max_samples
            ).alias("first_missing")
        )
    )
    symbols_with_timestamps = (
        minutes_by_day.filter(F.col("day").isNotNull()).select("symbol").distinct()
    )
    return symbols_with_timestamps.join(
        totals.join(samples, "symbol"), "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("missing_count", F.lit(0)).alias("missing_count"),
        F.coalesce("first_missing", F.array()).alias("first_missing"),
    )
