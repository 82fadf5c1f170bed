"""Infer trading sessions from minute bars and find each symbol's missing minutes.

A symbol's own bars cannot distinguish a missing day from a holiday, or a late open from a short session, so
sessions are inferred per exchange. Times are epoch minutes, so daylight saving changes need no special handling.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, as_column
from marketlake.functions.numbers import bitmap_bit_mask, bitmap_word_index
from marketlake.functions.times import (
    MICROS_PER_MINUTE,
    floor_div,
    timestamp_literal,
    to_local_date,
    valid_zone,
)
from marketlake.operators.gaps import find_slot_gaps
from marketlake.operators.joins import skew_join

SESSION_KEY = ("exchange", "session_date")
LOST_DAY = "LOST DAY"
LATE_OPEN = "LATE OPEN"
EARLY_END = "EARLY END"
GAPS = "GAPS"
COMPLETE = "COMPLETE"


def _to_epoch_minute(timestamp: ColumnOrName) -> Column:
    return floor_div(F.unix_micros(timestamp), MICROS_PER_MINUTE)


def _from_epoch_minute(minute: ColumnOrName) -> Column:
    return F.timestamp_micros(as_column(minute) * MICROS_PER_MINUTE)


def resolve_exchange_zones(symbols: DataFrame) -> DataFrame:
    """Return each symbol that has an `exchange`, with that exchange's most common valid time zone as `zone`.

    Ties are broken alphabetically. Exchanges without a valid time zone default to UTC.
    """
    listed_symbols = symbols.filter(F.col("exchange").isNotNull())
    zone_counts = (
        listed_symbols.groupBy("exchange", "exchange_tz")
        .count()
        .filter(valid_zone("exchange_tz").isNotNull())
    )
    most_common_zone = F.min_by(
        valid_zone("exchange_tz"), F.struct(-F.col("count"), "exchange_tz")
    )
    zones = zone_counts.groupBy("exchange").agg(most_common_zone.alias("zone"))
    return skew_join(
        listed_symbols.select("symbol", "exchange"), zones, ["exchange"], "left"
    ).fillna({"zone": "UTC"})


def build_minute_bitmaps(bars: DataFrame) -> DataFrame:
    """Encode the minutes in which each symbol has a bar as a bitmap of 64-bit words. Duplicates count once."""
    minute = _to_epoch_minute("ts")
    grouped = bars.filter(F.col("ts").isNotNull()).groupBy(
        "symbol", bitmap_word_index(minute).alias("word")
    )
    return grouped.agg(F.bit_or(bitmap_bit_mask(minute)).alias("bits"))


def summarize_trading_days(bitmaps: DataFrame, exchange_zones: DataFrame) -> DataFrame:
    """Decode minute bitmaps into one row per listed symbol and local date.

    Each row has the `first` and `last` minute, the number `present` and the sorted `minutes` array.
    """
    bit_positions = skew_join(bitmaps, exchange_zones, ["symbol"]).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    minute = F.col("word") * 64 + F.col("place")
    minutes = bit_positions.filter(F.getbit("bits", "place") == 1).withColumn(
        "minute", minute
    )
    return minutes.groupBy(
        "symbol",
        "exchange",
        to_local_date(_from_epoch_minute("minute")).alias("session_date"),
    ).agg(
        F.min("minute").alias("first"),
        F.max("minute").alias("last"),
        F.count("*").alias("present"),
        F.sort_array(F.collect_list("minute")).alias("minutes"),
    )


def infer_calendar(trading_days: DataFrame) -> DataFrame:
    """Infer one session per exchange and date with bars, from the earliest to the latest minute inclusive."""
    bounds = _from_epoch_minute(F.min("first")).alias(
        "session_open"
    ), _from_epoch_minute(F.max("last")).alias("session_close")
    return trading_days.groupBy(*SESSION_KEY).agg(*bounds)


def _build_expected_sessions(trading_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each symbol's expected sessions from its first trading day to its last.

    The `summarize_trading_days` columns are only valid where `traded` is true. Each trading day is exploded into
    the dates up to the next one, which avoids joining every symbol to its exchange's full calendar.
    """
    next_date = F.lead("session_date").over(
        Window.partitionBy("symbol").orderBy("session_date")
    )
    date_ranges = trading_days.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), "session_date")
    )
    dates = date_ranges.withColumn(
        "date", F.explode(F.sequence("session_date", "until"))
    )
    flagged = dates.withColumns(
        {
            "traded": F.col("date") == F.col("session_date"),
            "session_date": F.col("date"),
        }
    )
    return flagged.join(calendar, list(SESSION_KEY))


def audit_sessions(trading_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report present, missing, late-open and early-end minutes per symbol and session, with the most severe status."""
    open_minute = _to_epoch_minute("session_open")
    close_minute = _to_epoch_minute("session_close")
    traded = F.col("traded")
    present = F.when(traded, F.col("present")).otherwise(0)
    missing = close_minute - open_minute + 1 - present
    late = F.when(traded, F.col("first") - open_minute)
    early = F.when(traded, close_minute - F.col("last"))
    status = (
        F.when(~traded, LOST_DAY)
        .when(late > 0, LATE_OPEN)
        .when(early > 0, EARLY_END)
        .when(missing > 0, GAPS)
    )
    return _build_expected_sessions(trading_days, calendar).select(
        "symbol",
        "session_date",
        "exchange",
        "session_open",
        "session_close",
        present.alias("present_minutes"),
        missing.alias("missing_minutes"),
        late.alias("late_minutes"),
        early.alias("early_minutes"),
        status.otherwise(COMPLETE).alias("status"),
    )


def find_missing_minute_ranges(
    trading_days: DataFrame, calendar: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each symbol's missing minutes per session as inclusive ranges.

    The calendar's `extra_columns` are passed through to the result.
    """
    open_minute = _to_epoch_minute("session_open")
    close_minute = _to_epoch_minute("session_close")
    traded = F.col("traded")
    present_minutes = F.when(
        traded,
        F.filter("minutes", lambda minute: minute.between(open_minute, close_minute)),
    ).otherwise(F.array())
    padded_minutes = F.concat(
        F.array(open_minute - 1), present_minutes, F.array(close_minute + 1)
    )
    gap_first = F.col("gap_first")
    gap_last = F.col("gap_last")
    is_late = gap_first == open_minute
    is_early = gap_last == close_minute
    kind = (
        F.when(is_late & is_early, LOST_DAY)
        .when(is_late, LATE_OPEN)
        .when(is_early, EARLY_END)
        .otherwise(GAPS)
    )
    return (
        _build_expected_sessions(trading_days, calendar)
        .select("*", F.inline(find_slot_gaps(padded_minutes)))
        .select(
            "symbol",
            "session_date",
            _from_epoch_minute(gap_first).alias("gap_start"),
            _from_epoch_minute(gap_last).alias("gap_end"),
            (gap_last - gap_first + 1).alias("missing_minutes"),
            kind.alias("kind"),
            *extra_columns,
        )
    )


def clip_sessions(calendar: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Clip the calendar's sessions to the minutes that lie entirely between `start` and `end`."""
    first_minute = -floor_div(
        -F.unix_micros(timestamp_literal(start)), MICROS_PER_MINUTE
    )
    last_minute = _to_epoch_minute(timestamp_literal(end)) - 1
    clipped_open = F.greatest("session_open", _from_epoch_minute(first_minute))
    clipped_close = F.least("session_close", _from_epoch_minute(last_minute))
    return calendar.filter(clipped_open <= clipped_close).withColumns(
        {"session_open": clipped_open, "session_close": clipped_close}
    )


def compute_covering_ranges(
    trading_days: DataFrame, calendar: DataFrame, max_ranges: int
) -> DataFrame:
    """Cover each symbol's missing minutes with at most `max_ranges` ranges, refetching as few stored ones as possible.

    Time is measured in session minutes, since non-trading hours add no refetch cost. Ranges are split at the
    longest runs of stored minutes, with ties going to the earliest. `range_end` is exclusive. The calendar bounds
    each symbol's window.
    """
    if max_ranges < 1:
        raise ValueError("a symbol needs at least one request")
    open_minute = _to_epoch_minute("session_open")
    gap_length = F.col("missing_minutes")
    session_length = _to_epoch_minute("session_close") - open_minute + 1
    prior_session_minutes = (
        F.sum(session_length).over(
            Window.partitionBy("exchange").orderBy("session_date")
        )
        - session_length
    )
    gaps = find_missing_minute_ranges(
        trading_days,
        calendar.withColumn("closed", open_minute - prior_session_minutes),
        "closed",
    )
    gap_offset = _to_epoch_minute("gap_start") - F.col("closed")
    gap_window = Window.partitionBy("symbol").orderBy("gap_start")
    with_stored_runs = gaps.withColumn(
        "stored",
        F.coalesce(
            gap_offset - F.lag(gap_offset + gap_length).over(gap_window), F.lit(0)
        ),
    )
    run_length_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("stored"), "gap_start")
    )
    with_split_points = with_stored_runs.withColumn(
        "opens", (F.col("stored") > 0) & (run_length_rank < max_ranges)
    )
    return (
        with_split_points.withColumn(
            "request_no", F.count_if("opens").over(gap_window) + 1
        )
        .groupBy("symbol", "request_no")
        .agg(
            F.min("gap_start").alias("range_start"),
            _from_epoch_minute(_to_epoch_minute(F.max("gap_end")) + 1).alias(
                "range_end"
            ),
            F.sum(gap_length).alias("missing_minutes"),
            F.sum(F.when(F.col("opens"), 0).otherwise(F.col("stored"))).alias(
                "refetched_minutes"
            ),
        )
    )
