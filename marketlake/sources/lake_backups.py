"""Incremental backups of a lake's managed tables.

Published folders are immutable, so a backup copies only the folders that the previous backup does
not list. Its manifest maps every folder of every table to the backup that contains its rows:

    <backup>/lake/2024/03/16/000002/manifest.json
    <backup>/lake/2024/03/16/000002/row_counts.json
    <backup>/lake/2024/03/16/000002/daily_bars/part-*.parquet

The latest manifest is the high-water mark. It is committed together with its data by a single folder rename. Row
counts are recorded at backup time and verified before a restore, as a missing Parquet file would otherwise go unnoticed.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import format_date_path
from marketlake.operators.merge import union_by_name
from marketlake.session import run_concurrently
from marketlake.sources import tables
from marketlake.sources.folders import Folder
from marketlake.sources.lake import FOLDER_COLUMN, Lake, StagedWrite, empty_frame
from marketlake.sources.tables import Table

_MANIFEST = "manifest.json"
_ROW_COUNTS = "row_counts.json"


class LandedSnapshot(NamedTuple):
    """A snapshot of a table that is still read from the data folder. `version` changes whenever `rows` do."""

    rows: DataFrame
    version: str


def _copy_folders(
    lake: Lake,
    table: Table,
    folders: list[str],
    landed: LandedSnapshot | None,
    target: str,
) -> None:
    if landed:
        df = landed.rows.withColumn(FOLDER_COLUMN, F.lit(landed.version))
    else:
        df = lake.read_folders(table, folders, located=True)
    df.write.parquet(f"{target}/{table.name}", compression="zstd")


def _count_backup_rows(
    spark: SparkSession, backup: str, names: Collection[str]
) -> dict[str, int]:
    """Count the readable rows of the named tables in a backup, keyed by `<table>/<folder>`."""
    if not names:
        return {}
    reader = spark.read.schema(f"{FOLDER_COLUMN} string").options(
        ignoreCorruptFiles=True, recursiveFileLookup=True
    )
    folder_key = F.concat_ws(
        "/", F.element_at(F.split("_metadata.file_path", "/"), -2), FOLDER_COLUMN
    )
    return dict(
        reader.parquet(*(f"{backup}/{name}" for name in names))
        .groupBy(folder_key)
        .count()
        .collect()
    )


class LakeBackups:
    """Creates and restores a lake's backups, which are stored in one folder and numbered from 1."""

    def __init__(self, spark: SparkSession, backup_dir: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, backup_dir)

    def _runs(self) -> dict[int, str]:
        return {
            int(run_dir.rpartition("/")[2]): run_dir
            for run_dir in self._folder.glob("lake/*/*/*/[0-9]*")
        }

    def _manifest(self, run_dir: str) -> dict[str, dict]:
        return json.loads(self._folder.read_text(f"{run_dir}/{_MANIFEST}"))

    def back_up(
        self, lake: Lake, as_of: datetime, landed: Mapping[Table, LandedSnapshot]
    ) -> int:
        """Copy the changes since the last backup, and return the number of the backup that covers the current state.

        A change to the task event log alone does not trigger a backup, since logging a backup is itself such a change.
        Series tallies are excluded, as they describe files that a restored lake does not have.
        """
        runs = self._runs()
        last_number = max(runs, default=0)
        prev_manifest = self._manifest(runs[last_number]) if last_number else {}
        run_dir = f"lake/{format_date_path(as_of)}/{last_number + 1:06d}"
        manifest, new_folders = {}, {}
        for table in {
            *filter(lake.is_published, tables.TABLES_BY_NAME.values()),
            *landed,
        } - {tables.SERIES_TALLIES}:
            backed_up = prev_manifest.get(table.name, {}).get("folders", {})
            folders = (
                [landed[table].version] if table in landed else lake.folders(table)
            )
            run_by_folder = {
                folder: backed_up.get(folder, run_dir) for folder in folders
            }
            manifest[table.name] = {
                "schema": lake.schema(table),
                "folders": run_by_folder,
            }
            new_folders[table] = [
                folder for folder in run_by_folder if folder not in backed_up
            ]
        changed_tables = {
            name for name, entry in manifest.items() if entry != prev_manifest.get(name)
        }
        if last_number and changed_tables <= {tables.TASK_EVENTS.name}:
            return last_number
        with self._folder.write_staged(run_dir) as staging:
            copy = partial(_copy_folders, lake)
            copy_tasks = (
                partial(copy, table, new, landed.get(table), staging)
                for table, new in new_folders.items()
                if new
            )
            write_manifest = partial(
                Folder(self._spark, staging).write_text, _MANIFEST, json.dumps(manifest)
            )
            run_concurrently(self._spark, *copy_tasks, write_manifest)
            counts = _count_backup_rows(
                self._spark,
                staging,
                [table.name for table, new in new_folders.items() if new],
            )
            Folder(self._spark, staging).write_text(_ROW_COUNTS, json.dumps(counts))
        return last_number + 1

    def restore(self, lake: Lake, number: int | None = None) -> None:
        """Restore all tables from a backup, by default the latest, into a lake with no published tables."""
        runs = self._runs()
        number = max(runs, default=1) if number is None else number
        if number not in runs:
            raise LookupError(f"no backup {number} in {self._folder.location}")
        if any(map(lake.is_published, tables.TABLES_BY_NAME.values())):
            raise FileExistsError(f"{lake.folder.location} already holds tables")

        def stage_table(name: str, entry: dict) -> StagedWrite:
            return lake.stage(
                tables.TABLES_BY_NAME[name],
                self._rows(name, entry["schema"], entry["folders"]),
            )

        manifest = self._manifest(runs[number])
        self._require_whole(manifest)
        lake.publish_together(
            *(
                partial(stage_table, name, manifest[name])
                for name in manifest
                if name in tables.TABLES_BY_NAME
            )
        )

    def _require_whole(self, manifest: dict[str, dict]) -> None:
        required_by_run = defaultdict(dict)
        for name, entry in manifest.items():
            for folder, run_dir in entry["folders"].items():
                required_by_run[run_dir][f"{name}/{folder}"] = name
        for run_dir, table_by_key in required_by_run.items():
            if self._folder.exists(f"{run_dir}/{_ROW_COUNTS}"):
                expected = json.loads(
                    self._folder.read_text(f"{run_dir}/{_ROW_COUNTS}")
                )
                actual = _count_backup_rows(
                    self._spark, self._folder.path(run_dir), set(table_by_key.values())
                )
                if corrupt_tables := {
                    name
                    for key, name in table_by_key.items()
                    if actual.get(key) != expected.get(key)
                }:
                    raise OSError(
                        f"{self._folder.path(run_dir)} no longer holds its rows of {', '.join(sorted(corrupt_tables))}"
                    )

    def _rows(self, name: str, schema: str, run_by_folder: dict[str, str]) -> DataFrame:
        folders_by_run = defaultdict(list)
        for folder, run_dir in run_by_folder.items():
            folders_by_run[run_dir].append(folder)
        reader = self._spark.read.schema(f"{schema}, {FOLDER_COLUMN} string")
        dfs = (
            reader.parquet(self._folder.path(f"{run_dir}/{name}"))
            .filter(F.col(FOLDER_COLUMN).isin(folders))
            .drop(FOLDER_COLUMN)
            for run_dir, folders in folders_by_run.items()
        )
        return union_by_name(empty_frame(self._spark, schema), *dfs)
