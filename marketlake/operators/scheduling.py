"""Determine which symbols are due for a refresh and schedule their next due dates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import CADENCES, MINUTE_HISTORY, NEWS
from marketlake.functions.columns import is_true
from marketlake.functions.rules import UPDATE, Activity, is_due, needs_due_date
from marketlake.functions.times import (
    MICROS_PER_DAY,
    add_cadence,
    days_until,
    floor_div,
    timestamp_literal,
    micros_between,
)
from marketlake.operators.merge import (
    MATCHED_COLUMN,
    union_by_name,
    update_from,
    update_where,
)
from marketlake.operators.ordered import rank_within_group, with_middle_value

STATE_KEY = ("symbol", "dataset")

# Maximum number of symbols per dataset processed in a single run.
RUN_LIMIT = 999_999

# A symbol with more stored minute bars than this trades heavily enough to be fetched every night.
ACTIVE_MINUTE_ROW_THRESHOLD = 10_000
PROMOTABLE_DATASETS = (NEWS, MINUTE_HISTORY)

SCOPES = {
    "all": tuple(CADENCES),
    "all_but_news": tuple(name for name in CADENCES if name != NEWS),
    **{name: (name,) for name in CADENCES},
}


def resolve_scope(scope: str) -> tuple[str, ...]:
    """Return the datasets for a scope: `all`, `all_but_news` or a single dataset name."""
    if scope not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}; choose from {', '.join(SCOPES)}")
    return SCOPES[scope]


def update_state(state: DataFrame, *updates: DataFrame) -> DataFrame:
    """Apply each update's columns to the state rows matching on symbol and dataset. No rows are inserted."""
    for update in updates:
        state = update_from(state, update, STATE_KEY).drop(MATCHED_COLUMN)
    return state


def limit_worklist(worklist: DataFrame, limit: int) -> DataFrame:
    """Rank each dataset's rows by symbol as `position`, and keep the first `limit`."""
    ranked = rank_within_group(worklist, ["dataset"], ["symbol"])
    return ranked.filter(F.col("position") <= limit).drop("group_size")


def compute_refresh_horizon(
    pending: DataFrame, activity: Activity, as_of: datetime
) -> DataFrame:
    """Compute the whole days remaining until each dataset's stalest row is one full cadence old."""
    oldest = pending.groupBy("dataset").agg(F.min(activity.last).alias("oldest"))
    return oldest.select(
        "dataset", days_until(add_cadence("oldest"), as_of).alias("horizon_days")
    )


def spread_due_dates(
    state: DataFrame,
    datasets: Sequence[str],
    as_of: datetime,
    activity: Activity = UPDATE,
) -> DataFrame:
    """Assign a new due date to each row that needs one, balancing the load across nights.

    Rows are distributed evenly over their dataset's horizon, stalest first. New rows are due immediately.
    """
    pending = state.filter(
        F.col("dataset").isin(*datasets) & needs_due_date(activity)
    ).select(*STATE_KEY, activity.last, F.col(activity.last).isNull().alias("is_new"))
    ranked = rank_within_group(
        pending, ["dataset", "is_new"], [activity.last, "symbol"]
    )
    # Add 0.01 days so that floating-point error cannot schedule the last row a day early.
    step_days = (F.col("horizon_days") + 0.01) / F.greatest(
        F.col("group_size") - 1, F.lit(1)
    )
    delay_days = (
        F.when(F.col("is_new"), 0)
        .otherwise(F.floor((F.col("position") - 1) * step_days))
        .cast("int")
    )
    # Safe to broadcast: one row per dataset.
    horizons = F.broadcast(compute_refresh_horizon(pending, activity, as_of))
    return ranked.join(horizons, "dataset").select(
        *STATE_KEY,
        "horizon_days",
        delay_days.alias("delay_days"),
        (timestamp_literal(as_of) + F.make_dt_interval(delay_days)).alias(
            activity.next
        ),
    )


def promote_active(
    state: DataFrame, datasets: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return the state rows for `datasets`, making heavily traded or unscheduled ones due at `as_of`."""
    if not datasets or not set(datasets) <= set(PROMOTABLE_DATASETS):
        raise ValueError(
            f"cannot promote {list(datasets)}; choose from {', '.join(PROMOTABLE_DATASETS)}"
        )
    minute_counts = state.filter(F.col("dataset") == MINUTE_HISTORY).select(
        "symbol", "minute_rows"
    )
    candidates = state.filter(F.col("dataset").isin(*datasets)).drop("minute_rows")
    is_active = ~F.col("delisted") & (
        F.col("minute_rows") > ACTIVE_MINUTE_ROW_THRESHOLD
    )
    is_promoted = is_true(is_active) | F.col("next_update").isNull()
    flagged = candidates.join(minute_counts, "symbol", "left").select(
        *STATE_KEY, "minute_rows", is_promoted.alias("promoted"), "next_update"
    )
    return update_where(
        flagged, F.col("promoted"), {"next_update": timestamp_literal(as_of)}
    )


def plan_nightly_refresh(state: DataFrame, as_of: datetime) -> DataFrame:
    """Return every state row's update times after a nightly run.

    Due rows are flagged as `refreshed`, then rescheduled evenly over their cadence. News is scheduled by
    `promote_active` instead, which needs trading activity that the nightly run has not merged yet.
    """
    is_refreshed = is_true(F.col("dataset").isin(*CADENCES) & is_due(as_of))
    flagged = state.withColumn("refreshed", is_refreshed)
    updated_state = update_where(
        flagged, F.col("refreshed"), {"last_update": timestamp_literal(as_of)}
    )
    due_dates = spread_due_dates(updated_state, SCOPES["all_but_news"], as_of).select(
        *STATE_KEY, "next_update"
    )
    return update_state(updated_state, due_dates).select(
        *STATE_KEY, "refreshed", "last_update", "next_update"
    )


def compute_delay_histogram(schedule: DataFrame) -> DataFrame:
    """Count the scheduled symbols by dataset and `delay_days`."""
    return schedule.groupBy("dataset", "delay_days").agg(
        F.count("*").alias("symbol_count")
    )


def summarize_due_dates(schedule: DataFrame, activity: Activity = UPDATE) -> DataFrame:
    """Summarize each dataset's due date range, mean delay and number of rows due in under two days."""
    total_delay = F.sum("delay_days")
    row_count = F.count("*")
    # Round half up with integer arithmetic, since a double cannot represent a mean such as 0.15 exactly.
    mean_tenths = floor_div(20 * total_delay + row_count, 2 * row_count)
    return schedule.groupBy("dataset").agg(
        F.to_date(F.min(activity.next)).alias("earliest_due"),
        F.to_date(F.max(activity.next)).alias("latest_due"),
        (mean_tenths / 10).alias("mean_delay"),
        F.count_if(F.col("delay_days") < 2).alias("urgent_count"),
    )


def summarize_freshness(
    state: DataFrame, symbols: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize coverage, backlog and median age of non-delisted rows by exchange, by dataset and overall."""
    exploded = (
        state.filter(~is_true("delisted"))
        .join(symbols.select("symbol", "exchange"), "symbol", "left")
        .select(
            *STATE_KEY,
            "exchange",
            "record",
            is_due(as_of).alias("due"),
            (
                micros_between("last_update", timestamp_literal(as_of)) / MICROS_PER_DAY
            ).alias("age"),
            F.explode(F.lit(["exchange", "dataset", "all"])).alias("level"),
        )
    )
    level = F.col("level")
    group_keys = ["level", "dataset", "exchange"]
    rollup_columns = {
        "dataset": F.when(level != "all", F.col("dataset")),
        "exchange": F.when(level == "exchange", F.col("exchange")),
    }
    ranked = with_middle_value(
        exploded.withColumns(rollup_columns), group_keys, "age", ["symbol"]
    )
    metrics = (
        F.count("*").alias("state_rows"),
        F.count_if("record").alias("recorded"),
        F.count_if(F.col("age").isNull()).alias("never_fetched"),
        F.count_if("due").alias("due"),
        F.avg("middle_value").alias("median_age_days"),
    )
    # Use a global aggregate so the total row exists even for empty input.
    total = ranked.filter(level == "all").agg(F.lit("all").alias("level"), *metrics)
    return union_by_name(
        ranked.filter(level != "all").groupBy(*group_keys).agg(*metrics), total
    )
