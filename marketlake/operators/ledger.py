"""Derive run status and metrics from the start and end events in the run ledger."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true
from marketlake.functions.rules import is_due
from marketlake.functions.times import MICROS_PER_SECOND, micros_between
from marketlake.operators.joins import skew_join, restrict_to_worklist
from marketlake.operators.merge import keep_first, keep_latest
from marketlake.operators.ordered import with_middle_value

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

# The task name of a dataset refresh is this prefix followed by the dataset name.
REFRESH_TASK_PREFIX = "spider_"


def _get_start_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == "start").select(
        "task_id", "task_name", "log_id", F.col("event_time").alias("started_at")
    )


def _get_latest_end_events(events: DataFrame) -> DataFrame:
    end_events = events.filter(F.col("event_type") == "end").select(
        "task_id", "status", F.col("event_time").alias("end_time"), "message"
    )
    return keep_latest(end_events, ["task_id"], ["end_time"])


def pair_run_events(events: DataFrame) -> DataFrame:
    """Return one row per started run with the status of its latest end event, or `running` if it has none."""
    runs = keep_first(_get_start_events(events), ["task_id"], ["started_at"])
    status = F.when(F.col("end_time").isNull(), RUNNING).otherwise(F.col("status"))
    return runs.join(_get_latest_end_events(events), "task_id", "left").select(
        "task_id",
        "task_name",
        "log_id",
        status.alias("status"),
        "started_at",
        "end_time",
        "message",
    )


def get_successful_starts(events: DataFrame, task_name: str) -> DataFrame:
    """Return the start events of a task's successful runs."""
    succeeded = _get_latest_end_events(events).filter(F.col("status") == SUCCESS)
    return (
        _get_start_events(events)
        .filter(F.col("task_name") == task_name)
        .join(succeeded, "task_id", "left_semi")
    )


def find_unfinished_work(
    events: DataFrame, fetch_log: DataFrame, state: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the due symbols not fetched by each dataset's latest refresh, if it failed or never finished."""
    refreshes = _get_start_events(events).filter(
        F.col("task_name").startswith(REFRESH_TASK_PREFIX)
    )
    dataset = F.substr("task_name", F.lit(len(REFRESH_TASK_PREFIX) + 1))
    interrupted_runs = (
        keep_latest(refreshes, ["task_name"], ["started_at", "task_id"])
        .join(_get_latest_end_events(events), "task_id", "left")
        .select(
            dataset.alias("dataset"),
            "task_id",
            F.coalesce("status", F.lit(RUNNING)).alias("run_status"),
        )
        .filter(F.col("run_status") != SUCCESS)
    )
    join_keys = ["dataset", "symbol", "task_id"]
    progress = (
        restrict_to_worklist(fetch_log, interrupted_runs, ["dataset", "task_id"])
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("batch_id", "attempt").alias("attempts"),
            F.bool_or(F.col("outcome") == "ok").alias("done"),
        )
    )
    return (
        skew_join(state.filter(is_due(as_of)), interrupted_runs, ["dataset"])
        .join(progress, join_keys, "left")
        .filter(~is_true("done"))
        .select(
            *join_keys, "run_status", F.coalesce("attempts", F.lit(0)).alias("attempts")
        )
    )


def summarize_monthly_health(runs: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Summarize run outcomes, median duration and vendor request counts per task and month."""
    # Wrap the join key in a struct so that null task names still match.
    period = F.struct("task_name", F.trunc("started_at", "month").alias("month"))
    duration_seconds = micros_between("started_at", "end_time") / MICROS_PER_SECOND
    durations = runs.select(
        "task_id", period.alias("period"), "status", duration_seconds.alias("seconds")
    )
    ranked = with_middle_value(durations, ["period"], "seconds", ["task_id"])
    run_stats = ranked.groupBy("period").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("seconds").isNull()).alias("unfinished"),
        F.avg("middle_value").alias("median_seconds"),
    )
    outcome = F.col("outcome")
    attempts = fetch_log.select(
        "batch_id", "attempt", "task_id", "symbol", "outcome"
    ).distinct()
    request_stats = (
        skew_join(attempts, durations.select("task_id", "period"), ["task_id"])
        .groupBy("period")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(outcome == "rate_limited").alias("rate_limited"),
            F.count_distinct(F.when(outcome == "ok", F.col("symbol"))).alias(
                "symbols_fetched"
            ),
        )
    )
    report = run_stats.join(request_stats, "period", "left").fillna(
        0, request_stats.columns[1:]
    )
    return report.select("period.*", *report.columns[1:])
