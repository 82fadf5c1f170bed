"""Jobs that schedule and report due dates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.functions.rules import CHECK, UPDATE, Activity
from marketlake.functions.times import days_until
from marketlake.operators import scheduling
from marketlake.operators.scheduling import PROMOTABLE_DATASETS, STATE_KEY
from marketlake.plans.steps import record_state, stage_state
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Table


def _reschedule(
    lake: Lake, scope: str, as_of: datetime, activity: Activity, report_table: Table
) -> DataFrame:
    datasets = scheduling.resolve_scope(scope)
    schedule = scheduling.spread_due_dates(
        lake.read(tables.SYNC_STATE), datasets, as_of, activity
    )
    lake.publish_together(
        lambda: stage_state(lake, schedule.select(*STATE_KEY, activity.next)),
        lambda: lake.stage(
            report_table, scheduling.summarize_due_dates(schedule, activity)
        ),
    )
    return schedule


def reschedule_updates(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    scope: str = "all",
) -> DataFrame:
    """Schedule the next update for fetched and new symbols, spread evenly over each dataset's cadence.

    `scope` is a dataset name, `all` or `all_but_news`. Writes a summary to `update_schedule_report`.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    return _reschedule(lake, scope, as_of, UPDATE, tables.UPDATE_SCHEDULE_REPORT)


def reschedule_checks(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    scope: str = "all",
) -> DataFrame:
    """Schedule the next quality check for checked and new symbols, spread over each dataset's cadence.

    `scope` is a dataset name, `all` or `all_but_news`. Writes a summary to `check_schedule_report`.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    return _reschedule(lake, scope, as_of, CHECK, tables.CHECK_SCHEDULE_REPORT)


def promote_active_symbols(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    datasets: Sequence[str] = PROMOTABLE_DATASETS,
) -> DataFrame:
    """Mark news, minute bars or both as due now for heavily traded symbols and those with no due date."""
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    flagged_state = scheduling.promote_active(
        lake.read(tables.SYNC_STATE), datasets, as_of
    )
    record_state(
        lake, flagged_state.filter("promoted").select(*STATE_KEY, "next_update")
    )
    return flagged_state


def due_date_summary(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report the upcoming fetch load: listed symbols counted by days until due, with each dataset's summary."""
    as_of = as_of or now()
    state = Lake(spark, data_dir, lake_dir).read(tables.SYNC_STATE)
    scheduled = state.filter(~F.col("delisted") & F.col("next_update").isNotNull())
    delays = scheduled.withColumn("delay_days", days_until("next_update", as_of))
    return scheduling.compute_delay_histogram(delays).join(
        scheduling.summarize_due_dates(delays), "dataset"
    )


def freshness_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report coverage, backlog and data age by dataset and exchange, with subtotals."""
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    return scheduling.summarize_freshness(
        lake.read(tables.SYNC_STATE), lake.read(tables.SYMBOLS), as_of
    )
