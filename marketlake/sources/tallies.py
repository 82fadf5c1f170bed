"""File-level statistics: the row count and time range of each symbol in each stored file.

Published files are immutable, so their stats are computed once. Coverage is aggregated from the stats of the
live files without scanning historical data. Stats also persist if a file is lost, recording what it contained.
Each write to a table has its own `series_tallies` partition, which is dropped with the write's last folder.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import (
    HISTORY,
    INFO,
    MINUTE_HISTORY,
    NEWS,
    RECOMMENDATIONS,
    STATEMENT_DATASETS,
)
from marketlake.functions.columns import is_in_strings
from marketlake.functions.numbers import without_nans
from marketlake.functions.prices import BAR_VALUES
from marketlake.operators.coverage import time_range_aggregates
from marketlake.operators.merge import union_by_name
from marketlake.operators.ratings import RATINGS
from marketlake.operators.scheduling import STATE_KEY
from marketlake.sources import tables
from marketlake.sources.lake import Lake, StagedWrite, write_of
from marketlake.sources.tables import SERIES_TALLIES, Table


class StatsSpec(NamedTuple):
    """The datasets stored in a table and, for time series tables, the time and value columns."""

    datasets: tuple[str, ...]
    time_key: str | None = None
    values: tuple[str, ...] = ()


STATS_SPECS = {
    tables.DAILY_BARS: StatsSpec((HISTORY,), "bar_date", BAR_VALUES),
    tables.MINUTE_BARS: StatsSpec((MINUTE_HISTORY,), "ts", BAR_VALUES),
    tables.STATEMENTS: StatsSpec(STATEMENT_DATASETS, "period_end", ("value",)),
    tables.RECOMMENDATIONS: StatsSpec((RECOMMENDATIONS,), "month", RATINGS),
    tables.COMPANY_INFO: StatsSpec((INFO,)),
    tables.NEWS_LINKS: StatsSpec((NEWS,)),
    tables.NEWS_ARTICLES: StatsSpec((NEWS,)),
}


def get_tables_for_datasets(datasets: Collection[str]) -> list[Table]:
    """Return the tables in `STATS_SPECS` that store any of the given datasets."""
    return [
        table
        for table, spec in STATS_SPECS.items()
        if set(spec.datasets) & set(datasets)
    ]


def relative_file_path(table: Table, path_column: str) -> Column:
    """Return the table-relative path, such as `write=<id>/shard=A/yyyy=2024/part-0.parquet`, aliased as `file`."""
    return F.substring_index(path_column, f"tables/{table.name}/", -1).alias("file")


def _compute_file_stats(lake: Lake, table: Table, folders: list[str]) -> DataFrame:
    (datasets, time_key, value_columns), df = STATS_SPECS[table], lake.scan_entries(
        table, folders
    )
    dataset = F.col("kind") if len(datasets) > 1 else F.lit(datasets[0])
    symbol = F.col("symbol") if "symbol" in df.columns else F.lit(None).cast("string")
    aggregates = [
        F.count("*").alias("row_count"),
        *(time_range_aggregates(time_key, value_columns) if time_key else ()),
    ]
    if "batch_id" in df.columns:
        aggregates.append(F.max("batch_id").alias("last_batch"))
    with_metadata = without_nans(
        df.select(
            "*", "_metadata.file_path", F.col("_metadata.file_size").alias("size")
        )
    )
    stats = with_metadata.groupBy(
        "file_path", "size", dataset.alias("dataset"), symbol.alias("symbol")
    ).agg(*aggregates)
    return stats.withColumns(
        {
            "table_name": F.lit(table.name),
            "file": relative_file_path(table, "file_path"),
        }
    ).drop("file_path")


def _get_stats_folders_by_write(lake: Lake, table: Table) -> dict[str, str]:
    """Map each of the table's writes that has stats to its stats folder."""
    split_paths = (
        folder.partition(f"/source={table.name}-")
        for folder in lake.folders(SERIES_TALLIES)
    )
    return {f"write={parts[2]}": "".join(parts) for parts in split_paths if parts[1]}


def find_folders_without_stats(
    lake: Lake, table: Table, folders: list[str]
) -> list[str]:
    """Return the subset of `folders` that has no stats yet."""
    stats_folders_by_write = _get_stats_folders_by_write(lake, table)
    return [
        folder for folder in folders if write_of(folder) not in stats_folders_by_write
    ]


def _find_stats_folders(lake: Lake, table: Table, paths: Collection[str]) -> list[str]:
    writes = set(map(write_of, paths))
    return [
        stats_folder
        for write, stats_folder in _get_stats_folders_by_write(lake, table).items()
        if write in writes
    ]


def read_stored_file_stats(
    lake: Lake, table: Table, folders: list[str], *, tolerant: bool = False
) -> DataFrame:
    """Read the stored stats for `folders`, adding a `folder` column. If `tolerant`, skip missing or corrupt stats."""
    stats_folders = _find_stats_folders(lake, table, folders)
    if tolerant:
        stats_folders = [
            stats_folder
            for stats_folder in stats_folders
            if lake.folder.exists(f"tables/{SERIES_TALLIES.name}/{stats_folder}")
        ]
    stats = lake.scan_entries(
        SERIES_TALLIES, stats_folders, ignoreCorruptFiles=str(tolerant)
    ).drop("write", "source")
    return stats.withColumn("folder", _parent_folder(table)).filter(
        is_in_strings("folder", folders)
    )


def invalidate_file_stats(lake: Lake, table: Table, files: Collection[str]) -> bool:
    """Drop the stats of the writes containing `files` to force a recompute. Return whether any were dropped."""
    if stats_folders := _find_stats_folders(lake, table, files):
        lake.publish(
            StagedWrite(SERIES_TALLIES, lake.schema(SERIES_TALLIES), [], stats_folders)
        )
    return bool(stats_folders)


def _parent_folder(table: Table) -> Column:
    return F.substring_index("file", "/", len(table.partitions) + 1)


def get_file_stats(lake: Lake, table: Table) -> DataFrame:
    """Return the file stats of a published table, scanning only the folders without stored stats."""
    folders = lake.folders(table)
    stored_stats = read_stored_file_stats(lake, table, folders)
    new_folders = find_folders_without_stats(lake, table, folders)
    if not new_folders:
        return stored_stats
    return union_by_name(
        stored_stats,
        _compute_file_stats(lake, table, new_folders).withColumn(
            "folder", _parent_folder(table)
        ),
    )


def find_folders_with_keys(lake: Lake, table: Table, keys: DataFrame) -> list[str]:
    """Return the folders of a published table that contain rows for any of the given state keys."""
    matching_stats = get_file_stats(lake, table).join(
        keys.select(*STATE_KEY), list(STATE_KEY), "left_semi"
    )
    return sorted(
        row.folder for row in matching_stats.select("folder").distinct().collect()
    )


def _stage_file_stats(lake: Lake, table: Table) -> StagedWrite:
    folders = lake.folders(table)
    live_writes = set(map(write_of, folders))
    new_folders = find_folders_without_stats(lake, table, folders)
    stale_stats_folders = [
        stats_folder
        for write, stats_folder in _get_stats_folders_by_write(lake, table).items()
        if write not in live_writes
    ]
    # Repartition by file so a data file's stats can only be lost all at once, which a file listing can detect.
    return lake.stage_instead_of(
        SERIES_TALLIES,
        stale_stats_folders,
        _compute_file_stats(lake, table, new_folders).repartition("file"),
    )


def update_file_stats(lake: Lake, datasets: Collection[str]) -> None:
    """Compute and publish stats for files written to the datasets' tables since the last update."""
    tables_to_update = [
        table
        for table in get_tables_for_datasets(datasets)
        if find_folders_without_stats(lake, table, lake.folders(table))
    ]
    lake.publish_together(
        *(partial(_stage_file_stats, lake, table) for table in tables_to_update)
    )
