"""Incremental backup and point-in-time restore of the lake's tables."""

import uuid
from datetime import datetime
from functools import partial, reduce
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.plans import bars, companies, currencies, fundamentals, news
from marketlake.plans.bars.upserts import DAILY_STORE, MINUTE_STORE, BarStore
from marketlake.plans.operations.contents import summarize_stored_contents
from marketlake.plans.run_log import run_logged
from marketlake.session import run_concurrently
from marketlake.sources import tables
from marketlake.sources.lake import Lake, empty_frame
from marketlake.sources.lake_backups import LakeBackups, LandedSnapshot
from marketlake.sources.tables import Table

LAKE_BACKUP_TASK = "backup_lake"

_FEED_REFRESHES = (
    bars.refresh_daily_bars,
    bars.refresh_minute_bars,
    fundamentals.refresh_statements,
    fundamentals.refresh_recommendations,
    companies.refresh_company_info,
    news.refresh_news,
    currencies.refresh_fx,
)


def _materialize_bar_tables(lake: Lake, *stores: BarStore) -> None:
    """Materialize unpublished bar tables by merging an empty DataFrame, so that later backups are incremental."""
    unpublished = [store for store in stores if not lake.is_published(store.bars)]
    lake.publish_together(
        *(
            partial(store.stage, lake, empty_frame(lake.spark, store.bars.schema))
            for store in unpublished
        )
    )


def _get_landed_tables(lake: Lake) -> dict[Table, LandedSnapshot]:
    """Return snapshots of the tables still read from the data folder. Minute bars are cleaned in the snapshot only."""
    snapshots = {}
    for table in filterfalse(
        lake.is_published, (tables.MINUTE_BARS, tables.SYMBOLS, tables.SYNC_STATE)
    ):
        files = lake.spark.read.load(lake.landed_paths(table), "binaryFile")
        version = f"landed={files.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0]}"
        dfs_by_table = (
            MINUTE_STORE.cleaned(lake.read(table))
            if table is MINUTE_STORE.bars
            else {table: lake.read(table)}
        )
        snapshots |= {
            target: LandedSnapshot(df, version) for target, df in dfs_by_table.items()
        }
    return snapshots


def copy_changes(lake: Lake, backup_dir: str, as_of: datetime) -> int:
    """Incrementally back up every live table and return the backup number. No source rows are removed."""
    _materialize_bar_tables(lake, DAILY_STORE)
    return LakeBackups(lake.spark, backup_dir).back_up(
        lake, as_of, _get_landed_tables(lake)
    )


def _run_logged_backup(lake: Lake, backup_dir: str, as_of: datetime) -> int:
    return run_logged(
        lake, as_of, {LAKE_BACKUP_TASK: partial(copy_changes, lake, backup_dir, as_of)}
    )[LAKE_BACKUP_TASK]


def backup_lake(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    backup_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Incrementally back up the lake's tables to `backup_dir` and log the run.

    Returns the new backup's number, or the previous backup's number if nothing changed.
    """
    backup_no = _run_logged_backup(
        Lake(spark, data_dir, lake_dir), backup_dir, as_of or now()
    )
    return spark.range(1).select(F.lit(backup_no).alias("backup_no"))


def restore_lake(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    backup_dir: str,
    backup_no: int | None = None,
) -> DataFrame:
    """Restore all tables from a backup (the latest by default) into a new lake that jobs can resume from.

    Nothing is restored if required rows are missing from a backup. Returns counts and totals of the
    restored rows per dataset and symbol.
    """
    lake = Lake(spark, data_dir, lake_dir)
    LakeBackups(spark, backup_dir).restore(lake, backup_no)
    return summarize_stored_contents(lake)


def backup_and_restore_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Run a restore test: back up, merge all feeds, back up incrementally, and restore both backups.

    Returns the `restore_lake` summary for each of the two backups. The restored lakes are kept under `restores`.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    lake_dir, backup_dir = lake.folder.location, backup_dir or lake.folder.path(
        "backup"
    )
    _materialize_bar_tables(lake, DAILY_STORE, MINUTE_STORE)
    before_no = _run_logged_backup(lake, backup_dir, as_of)
    for refresh in _FEED_REFRESHES:
        refresh(spark, data_dir, lake_dir)
    after_no = _run_logged_backup(Lake(spark, data_dir, lake_dir), backup_dir, as_of)

    def restore_backup(backup_no: int) -> DataFrame:
        target_dir = lake.folder.path(f"restores/{uuid.uuid4().hex}")
        summary = restore_lake(
            spark, data_dir, target_dir, backup_dir=backup_dir, backup_no=backup_no
        )
        return summary.select(F.lit(backup_no).alias("backup_no"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(
                partial(restore_backup, backup_no)
                for backup_no in {before_no, after_no}
            ),
        ),
    )
