"""Incremental backup and point-in-time restore for a filesystem folder of per-symbol files."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import ALL_DATASETS
from marketlake.plans.run_log import run_logged
from marketlake.session import configure_session
from marketlake.sources.folder_backups import FolderBackups
from marketlake.sources.lake import Lake
from marketlake.sources.real_files import read_folder

FOLDER_BACKUP_TASK = "backup_folder"


def backup_folder(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    folder: str,
    backup_dir: str,
    as_of: datetime | None = None,
    datasets: Sequence[str] = ALL_DATASETS,
    thorough: bool = False,
) -> DataFrame:
    """Back up the files in `folder` that changed since their dataset's last backup, and log the run.

    `datasets` names the top-level folders to back up. Empty files are included, and unchanged files are not read.
    A `thorough` backup reads every file, so it also copies those that `verify_folder_backup` reports as `MISSED`.
    Returns each copied file's `path` and `modified_at`, with the backup number as `copied_in`.
    """
    if not datasets:
        raise ValueError("name at least one dataset")
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    backups = FolderBackups(spark, backup_dir)
    task = partial(backups.back_up, folder, datasets, as_of, thorough=thorough)
    results = run_logged(lake, as_of, {FOLDER_BACKUP_TASK: task})
    return backups.copies([results[FOLDER_BACKUP_TASK]]).drop("content")


def verify_folder_backup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    folder: str,
    backup_dir: str,
    datasets: Sequence[str] = ALL_DATASETS,
) -> DataFrame:
    """Compare `folder` with its backups by content to find files that a timestamp-based backup would miss.

    Each file is the `SAME` as its latest copy, `PENDING` for the next backup, `DELETED` since it was copied, or
    `MISSED`: new or changed but with a modification time before the watermark, e.g. after a move or silent
    corruption. The check is read-only and raises an error if a backup has missing files.
    """
    if not datasets:
        raise ValueError("name at least one dataset")
    return FolderBackups(configure_session(spark), backup_dir).compare(folder, datasets)


def restore_folder(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    folder: str,
    backup_dir: str,
    backup_no: int | None = None,
) -> DataFrame:
    """Restore `folder` as of a backup (the latest by default), preserving exact contents and modification times.

    Only the backups are read. `folder` must be new or empty, and stays that way if the restore fails or a backup
    has missing files. Files deleted after they were backed up are also restored. Returns the size and checksum
    of each file as read back from the folder, with its source backup number as `copied_in`.
    """
    source_backups = FolderBackups(configure_session(spark), backup_dir).restore(
        folder, backup_no
    )
    metric_columns = F.length("content").cast("bigint").alias("size_bytes"), F.sha2(
        "content", 256
    ).alias("sha256")
    restored_files = read_folder(spark, folder).select(
        "path", "dataset", *metric_columns
    )
    return restored_files.join(source_backups, "path", "left").select(
        "path", "dataset", "copied_in", "size_bytes", "sha256"
    )
