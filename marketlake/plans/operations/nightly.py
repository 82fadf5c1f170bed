"""Orchestration of the nightly run: refreshes, rescheduling and backups."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import CADENCES, NEWS
from marketlake.functions.times import timestamp_literal
from marketlake.operators.ledger import REFRESH_TASK_PREFIX, SUCCESS, pair_run_events
from marketlake.operators.scheduling import (
    STATE_KEY,
    plan_nightly_refresh,
    promote_active,
    update_state,
)
from marketlake.plans.bars.upserts import BAR_STORES
from marketlake.plans.fetches import open_backlog, take_stock
from marketlake.plans.operations import backup, lake_backup
from marketlake.plans.operations.refreshes import compute_state_changes, merge_dataset
from marketlake.plans.run_log import run_logged
from marketlake.plans.steps import record_state
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.backups import Backups
from marketlake.sources.feeds import Backlog, Feeds, read_feed_progress, stage_caught_up
from marketlake.sources.lake import Lake
from marketlake.sources.tallies import update_file_stats

PLAN_TASK = "processor_plan"
INTAKE_TASK = "processor_intake"
STATE_TASK = "processor_reschedule"

# `log_id` prefix that distinguishes nightly tasks from manual runs with the same task names.
NIGHTLY_TAG = "nightly-"

# Compact a partition's small folders once appends push its folder count above this threshold.
MOST_FOLDERS = 24

NIGHTLY_SNAPSHOTS = (
    tables.SYMBOLS,
    tables.SYNC_STATE,
    tables.NEWS_ARTICLES,
    tables.TASK_EVENTS,
)


def _store_plan(lake: Lake, as_of: datetime) -> None:
    """Persist the nightly plan so that a restart does not replan from state that has since changed."""
    plan = plan_nightly_refresh(lake.read(tables.SYNC_STATE), as_of)
    lake.replace(
        tables.NIGHTLY_PLAN, plan.withColumn("as_of", timestamp_literal(as_of))
    )


def _get_completed_tasks(lake: Lake, as_of: datetime) -> set[str]:
    """Return the names of the tasks completed by earlier attempts with the same `as_of`."""
    if (
        lake.read(tables.NIGHTLY_PLAN)
        .filter(F.col("as_of") == timestamp_literal(as_of))
        .isEmpty()
    ):
        return set()
    runs = pair_run_events(lake.read(tables.TASK_EVENTS))
    is_current_run = (F.col("started_at") == timestamp_literal(as_of)) & F.col(
        "log_id"
    ).startswith(NIGHTLY_TAG)
    successful_runs = runs.filter(is_current_run & (F.col("status") == SUCCESS))
    return {
        PLAN_TASK,
        *(
            run.task_name
            for run in successful_runs.select("task_name").distinct().collect()
        ),
    }


def _snapshot_tables(lake: Lake, backups: Backups, as_of: datetime) -> None:
    snapshots = backup.copy_tables(lake, backups, NIGHTLY_SNAPSHOTS, as_of)
    failed_tables = [name for name, snapshot in snapshots.items() if snapshot is None]
    if failed_tables:
        raise OSError(f"could not snapshot {', '.join(failed_tables)}")


def _refresh_dataset(backlog: Backlog, dataset: str) -> None:
    """Merge a dataset and mark it caught up immediately, as the stored plan, not the backlog, drives state updates."""
    if merge_dataset(backlog, dataset):
        backlog.feeds.lake.publish(
            stage_caught_up(backlog.feeds.lake, [dataset], backlog.worklist)
        )


def _record_nightly_state(
    lake: Lake, plan: DataFrame, due: DataFrame, as_of: datetime
) -> None:
    """Record coverage and the planned update times, and promote news refreshes based on the updated minute bars."""
    update_times = plan.select(*STATE_KEY, "last_update", "next_update")
    state_changes = compute_state_changes(lake, CADENCES, due)
    state = checkpoint(
        update_state(lake.read(tables.SYNC_STATE), *state_changes, update_times)
    )
    record_state(
        lake,
        state,
        promote_active(state, [NEWS], as_of).select(*STATE_KEY, "next_update"),
    )


def _compact(lake: Lake) -> None:
    stores_by_table = {store.bars: store for store in BAR_STORES.values()}
    latest_only_tables = [store.confirmations for store in stores_by_table.values()]
    for table in tables.TABLES_BY_NAME.values():
        if table in stores_by_table:
            lake.publish(*stores_by_table[table].stage_compaction(lake, MOST_FOLDERS))
        elif compacted := lake.stage_compaction(
            table, MOST_FOLDERS, newest_only=table in latest_only_tables
        ):
            lake.publish(compacted)
    update_file_stats(lake, CADENCES)


def _build_report(lake: Lake, plan: DataFrame) -> DataFrame:
    progress = plan.select(*STATE_KEY, "refreshed").join(
        read_feed_progress(lake, CADENCES), list(STATE_KEY), "left"
    )
    rows_landed = F.when(F.col("refreshed"), F.col("rows_landed")).alias("rows_landed")
    row_counts = progress.select(*STATE_KEY, "refreshed", rows_landed).fillna(0)
    update_times = lake.read(tables.SYNC_STATE).select(
        *STATE_KEY, "last_update", "next_update"
    )
    return row_counts.join(update_times, list(STATE_KEY))


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Refresh eight datasets for the symbols that are due, reschedule them, and run backups.

    Only unmerged data is read, and rows for symbols that are not due are deferred to a later run.
    Missing or corrupt stored files are reported, and their series are fully reloaded when next due.

    Every task is logged in the run ledger. Unreadable rows are quarantined. A failed dataset does
    not stop the other refreshes, but the state update and backups run only once all of them succeed.
    Rerunning with the same `as_of` is idempotent and resumes the unfinished tasks. If `backup_dir`
    is set, the lake's tables are also backed up incrementally.

    Returns each state row's new update times and its number of landed feed rows.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    completed_tasks = _get_completed_tasks(lake, as_of)

    def run_pending(tasks: dict[str, Callable[[], object]]) -> None:
        pending_tasks = {
            name: task for name, task in tasks.items() if name not in completed_tasks
        }
        if pending_tasks:
            run_logged(lake, as_of, pending_tasks, NIGHTLY_TAG)

    feeds = Feeds(lake, CADENCES)
    run_pending(
        {
            PLAN_TASK: partial(_store_plan, lake, as_of),
            INTAKE_TASK: partial(take_stock, feeds),
        }
    )
    plan = lake.read(tables.NIGHTLY_PLAN)
    due = plan.filter("refreshed").select(*STATE_KEY)
    backlog = open_backlog(feeds, due)
    run_pending(
        {
            REFRESH_TASK_PREFIX + dataset: partial(_refresh_dataset, backlog, dataset)
            for dataset in CADENCES
        }
    )
    run_pending({STATE_TASK: partial(_record_nightly_state, lake, plan, due, as_of)})
    _compact(lake)

    backups = backup.open_backups(lake, backup_dir)
    copy_files = partial(backup.copy_changed_files, lake, backups, as_of)
    run_pending(
        {
            backup.FILE_BACKUP_TASK: copy_files,
            backup.TABLE_BACKUP_TASK: partial(_snapshot_tables, lake, backups, as_of),
        }
    )
    if backup_dir:
        run_pending(
            {
                lake_backup.LAKE_BACKUP_TASK: partial(
                    lake_backup.copy_changes, lake, backup_dir, as_of
                )
            }
        )
    return _build_report(lake, plan)
