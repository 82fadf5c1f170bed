"""Incremental and full file backups, and table snapshots."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import starmap

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.functions.times import timestamp_literal
from marketlake.operators.ledger import FAILED, SUCCESS, get_successful_starts
from marketlake.plans.run_log import run_logged
from marketlake.plans.steps import read_distinct_store_files
from marketlake.session import run_concurrently
from marketlake.sources import tables
from marketlake.sources.backups import Backups, changed_files
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Table

logger = logging.getLogger(__name__)

FILE_BACKUP_TASK = "backup_stock"
FULL_BACKUP_TASK = "backup_full"
TABLE_BACKUP_TASK = "backup_database"

SNAPSHOT_TABLES = (
    tables.SYMBOLS,
    tables.SYNC_STATE,
    tables.NEWS_FEED,
    tables.TASK_EVENTS,
)


def open_backups(lake: Lake, backup_dir: str | None) -> Backups:
    """Open the backups in `backup_dir`, defaulting to the lake's `backup` folder."""
    return Backups(lake.spark, backup_dir or lake.folder.path("backup"))


def get_backup_watermark(lake: Lake) -> datetime | None:
    """Return the start time of the last successful file backup, so files modified while it ran are not missed."""
    successful_runs = get_successful_starts(
        lake.read(tables.TASK_EVENTS), FILE_BACKUP_TASK
    )
    micros = successful_runs.agg(F.unix_micros(F.max("started_at"))).first()[0]
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )


def copy_changed_files(lake: Lake, backups: Backups, as_of: datetime) -> DataFrame:
    """Back up the files modified since the watermark, which advances only when the run is logged as successful."""
    changed = changed_files(lake.read(tables.STORE_FILES), get_backup_watermark(lake))
    return backups.incremental_backup(changed, as_of)


def copy_tables(
    lake: Lake, backups: Backups, source_tables: Sequence[Table], as_of: datetime
) -> dict[str, DataFrame | None]:
    """Snapshot each table and map its name to the snapshot read back from the backup, or to None on failure."""

    def snapshot_table(table: Table) -> tuple[str, DataFrame | None]:
        try:
            return table.name, backups.snapshot(table.name, lake.read(table), as_of)
        except (PySparkException, Py4JJavaError, OSError):
            logger.exception("could not snapshot %s", table.name)
            return table.name, None

    return dict(
        run_concurrently(
            lake.spark, *(partial(snapshot_table, table) for table in source_tables)
        )
    )


def backup_changed_files(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Back up the store files that changed since the last successful backup.

    Returns the size and checksum of each file as read back from the backup.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    task = partial(copy_changed_files, lake, open_backups(lake, backup_dir), as_of)
    return run_logged(lake, as_of, {FILE_BACKUP_TASK: task})[FILE_BACKUP_TASK].select(
        "path",
        "dataset",
        F.to_date("backed_up_at").alias("backup_date"),
        "modified_at",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def full_backup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Back up all nine datasets regardless of the watermark, e.g. to seed a new backup folder, and test a restore.

    The watermark is not advanced, so a test run against another folder leaves no gap in the regular backups.
    Returns, per dataset, the file count and the number of files that restore with a matching checksum.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    backups = open_backups(lake, backup_dir)
    files = changed_files(read_distinct_store_files(lake), None)
    run_logged(
        lake,
        as_of,
        {FULL_BACKUP_TASK: partial(backups.incremental_backup, files, as_of)},
    )
    checksum = F.sha2("content", 256)
    restored = backups.restore_files(as_of).select("path", checksum.alias("restored"))
    return (
        files.select(
            "path",
            "dataset",
            F.length("content").alias("size"),
            checksum.alias("original"),
        )
        .join(restored, "path", "left")
        .groupBy("dataset")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("size_bytes"),
            F.count_if(F.col("restored") == F.col("original")).alias(
                "restorable_files"
            ),
        )
    )


def snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Write a dated full snapshot of the symbol, state, news and ledger tables, and return their row counts.

    A failed snapshot is reported in the result and does not stop the others.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    snapshots = copy_tables(
        lake, open_backups(lake, backup_dir), SNAPSHOT_TABLES, as_of
    )

    def summarize_snapshot(table_name: str, snapshot: DataFrame | None) -> DataFrame:
        failed = snapshot is None
        return (spark.range(0) if failed else snapshot).agg(
            F.lit(table_name).alias("table_name"),
            F.to_date(timestamp_literal(as_of)).alias("snapshot_date"),
            F.when(F.lit(not failed), F.count("*")).alias("row_count"),
            F.lit(FAILED if failed else SUCCESS).alias("status"),
        )

    return reduce(DataFrame.union, starmap(summarize_snapshot, snapshots.items()))
