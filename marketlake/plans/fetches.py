"""Shared incremental refresh flow: ingest new files, quarantine corrupt ones, merge the backlog, update state."""

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import restrict_to_worklist
from marketlake.operators.requests import build_full_reload_requests
from marketlake.operators.scheduling import STATE_KEY
from marketlake.plans.mending import inspect_datasets, quarantine_corrupt_files
from marketlake.plans.steps import stage_findings, stage_state
from marketlake.session import run_concurrently
from marketlake.sources import tables
from marketlake.sources.damage import is_read_failure
from marketlake.sources.feeds import (
    Backlog,
    Feeds,
    stage_caught_up,
    find_pending_symbols,
)
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Table
from marketlake.sources.tallies import update_file_stats

MergeFunction = Callable[[Lake, DataFrame], None]


class RefreshSpec(NamedTuple):
    """Defines how a refresh merges landed rows and computes the resulting sync state.

    `witness` is a marker table that the initial load always publishes, even with no input rows. `describe`
    adds state columns to a DataFrame of state keys and their `latest` fetch.
    """

    witness: Table
    merge: MergeFunction
    describe: Callable[[Lake, DataFrame], DataFrame]


def take_stock(feeds: Feeds) -> bool:
    """Ingest new feed files and quarantine missing or truncated stored files. Return True if any were quarantined."""
    inspect = partial(inspect_datasets, feeds.lake, feeds.datasets, thorough=False)
    corruption_reports, _ = run_concurrently(feeds.lake.spark, inspect, feeds.take_in)
    for report in corruption_reports:
        quarantine_corrupt_files(report, feeds.datasets)
    return bool(corruption_reports)


def open_backlog(feeds: Feeds, worklist: DataFrame | None = None) -> Backlog:
    """Return the backlog. Report any feed files deleted before they were merged, and request full reloads."""
    lake = feeds.lake
    backlog = Backlog(feeds, worklist)
    if (missing_files := backlog.lost()) is not None:
        report = missing_files.withColumn("reason", F.lit("gone before its merge"))
        lake.publish_together(
            lambda: stage_findings(lake, tables.DAMAGED_FILES, report),
            lambda: stage_findings(
                lake, tables.RELOAD_REQUESTS, build_full_reload_requests(missing_files)
            ),
        )
    return backlog


def merge_backlog(
    backlog: Backlog,
    datasets: Collection[str],
    marker_table: Table,
    merge: MergeFunction,
) -> bool:
    """Merge the pending fetches of datasets that share a table. Return True if a merge ran.

    If the merge fails on a corrupt stored file, quarantine the file and retry, merging its series in full.
    """
    lake = backlog.feeds.lake

    def attempt_merge(pending: Backlog) -> bool:
        rows = pending.rows(datasets)
        if rows is None and lake.is_published(marker_table):
            return False
        merge(lake, pending.feeds.rows(datasets).limit(0) if rows is None else rows)
        return True

    try:
        return attempt_merge(backlog)
    except Exception as error:
        corruption_reports = (
            inspect_datasets(lake, datasets, thorough=True)
            if is_read_failure(error)
            else []
        )
        if not corruption_reports:
            raise
    for report in corruption_reports:
        quarantine_corrupt_files(report, datasets)
    return attempt_merge(Backlog(backlog.feeds, backlog.worklist))


def merge_pending_fetches(
    lake: Lake,
    datasets: Collection[str],
    marker_table: Table,
    merge: MergeFunction,
    worklist: DataFrame | None = None,
) -> DataFrame | None:
    """Merge pending fetches for all symbols or a worklist. Return their progress, or None if there was no work."""
    feeds = Feeds(lake, datasets)

    def run_initial_load() -> None:
        merge(
            lake,
            (
                feeds.rows(datasets)
                if worklist is None
                else restrict_to_worklist(feeds.rows(datasets), worklist)
            ),
        )
        update_file_stats(lake, datasets)

    if lake.is_published(marker_table):
        had_corrupt_files = take_stock(feeds)
        if not (
            merge_backlog(open_backlog(feeds, worklist), datasets, marker_table, merge)
            or had_corrupt_files
        ):
            return None
        update_file_stats(lake, datasets)
    else:
        # Every file is new on the initial load, so the merge can run concurrently with ingestion.
        run_concurrently(lake.spark, run_initial_load, feeds.take_in)
    return find_pending_symbols(lake, datasets, worklist)


def refresh_incrementally(
    lake: Lake,
    datasets: Collection[str],
    refresh: RefreshSpec,
    worklist: DataFrame | None = None,
) -> None:
    """Run `merge_pending_fetches`, then atomically update the pending symbols' state and mark them caught up."""
    pending = merge_pending_fetches(
        lake, datasets, refresh.witness, refresh.merge, worklist
    )
    if pending is not None:
        fetched = pending.select(*STATE_KEY, "last_update", "latest")
        lake.publish_together(
            lambda: stage_state(lake, refresh.describe(lake, fetched).drop("latest")),
            lambda: stage_caught_up(lake, datasets, worklist),
        )
