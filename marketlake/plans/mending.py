"""Quarantine missing and corrupt files in the live tables so that their series are reloaded."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from marketlake.operators.bars import normalize_stored_bars
from marketlake.operators.joins import restrict_to_worklist
from marketlake.operators.merge import keep_latest, union_by_name, filter_new_keys
from marketlake.operators.requests import build_full_reload_requests
from marketlake.operators.scheduling import STATE_KEY
from marketlake.plans.steps import prune_scan, stage_findings
from marketlake.session import checkpoint, run_concurrently
from marketlake.sources import tables
from marketlake.sources.damage import CorruptionReport, find_damage
from marketlake.sources.feeds import read_feed_progress, stage_progress_reset
from marketlake.sources.folders import Folder
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Table
from marketlake.sources.tallies import STATS_SPECS, get_tables_for_datasets


def _list_dataset_folders(
    lake: Lake, table: Table, datasets: Collection[str]
) -> list[str]:
    return (
        lake.folders_where(table, "kind", datasets)
        if "kind" in table.partitions
        else lake.folders(table)
    )


def inspect_datasets(
    lake: Lake, datasets: Collection[str], *, thorough: bool
) -> list[CorruptionReport]:
    """Return a report for each table with missing or corrupt files in the given datasets' folders."""
    checks = (
        partial(
            find_damage,
            lake,
            table,
            _list_dataset_folders(lake, table, datasets),
            thorough=thorough,
        )
        for table in get_tables_for_datasets(datasets)
    )
    return [report for report in run_concurrently(lake.spark, *checks) if report.files]


def _recover_seed_bars(
    corruption: CorruptionReport, affected_keys: DataFrame
) -> DataFrame:
    """Return the affected symbols' seed bars from the data folder, excluding bars already in an intact file."""
    lake, table, _ = corruption
    seed_bars = normalize_stored_bars(
        restrict_to_worklist(lake.read_landed(table), affected_keys),
        STATS_SPECS[table].time_key,
    )
    intact_bars = prune_scan(corruption.scan_sound(lake.folders(table)), affected_keys)
    return filter_new_keys(
        keep_latest(seed_bars, table.order), intact_bars, table.order
    )


def quarantine_corrupt_files(
    corruption: CorruptionReport, datasets: Collection[str]
) -> DataFrame:
    """Remove corrupt files from the live table and return the affected state keys.

    A single atomic commit rewrites the affected folders with their intact rows, restores seed bars from the
    data folder, reports the files, requests full reloads, and resets feed progress so that the next refresh
    reprocesses all fetches for those keys.
    """
    lake, table, _ = corruption
    table_datasets = [
        dataset for dataset in STATS_SPECS[table].datasets if dataset in datasets
    ]
    known_keys = (
        lake.read(tables.SYNC_STATE)
        .select(*STATE_KEY)
        .union(read_feed_progress(lake, table_datasets).select(*STATE_KEY))
    )
    affected_keys = checkpoint(corruption.affected(known_keys))
    recovered_rows = corruption.scan_sound(corruption.folders()).drop(*table.partitions)
    if table.landed and Folder(lake.spark, lake.data_dir).glob(f"{table.name}.parquet"):
        recovered_rows = union_by_name(
            recovered_rows, _recover_seed_bars(corruption, affected_keys)
        )
    lake.publish_together(
        lambda: lake.stage_instead_of(table, corruption.folders(), recovered_rows),
        lambda: stage_progress_reset(lake, table_datasets, affected_keys),
        lambda: stage_findings(lake, tables.DAMAGED_FILES, corruption.report()),
        lambda: stage_findings(
            lake, tables.RELOAD_REQUESTS, build_full_reload_requests(affected_keys)
        ),
    )
    return affected_keys
