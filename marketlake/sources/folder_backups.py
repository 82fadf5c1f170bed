"""Incremental backup and restore of a file system folder of per-symbol files.

    <backup>/folder/2024/03/16/000002/dataset=history/part-*.parquet
    <backup>/folder/2024/03/16/000002/_marks.json
    <backup>/folder/2024/03/16/000002/_file_count

A backup contains the files modified after their dataset's watermark, a file count, and the watermarks for the next
backup. All are committed by a single folder rename, so a watermark only advances when the backup is complete.
"""

import json
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import format_date_path, to_utc, timestamp_literal
from marketlake.operators.joins import broadcast_if_few
from marketlake.session import checkpoint
from marketlake.sources.folders import Folder
from marketlake.sources.lake import empty_frame
from marketlake.sources.real_files import read_folder, write_folder
from marketlake.sources.tables import STORE_FILES

SAME = "SAME"
PENDING = "PENDING"
MISSED = "MISSED"
DELETED = "DELETED"

_MARKS, _FILE_COUNT = "_marks.json", "_file_count"
_FILE_COPY_SCHEMA = f"{STORE_FILES.schema}, copied_in int"


class FolderBackups:
    """The backups of one folder, with sequential ids starting at 1."""

    def __init__(self, spark: SparkSession, backup_dir: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, backup_dir)

    def _runs(self) -> dict[int, str]:
        return {
            int(run_dir.rpartition("/")[2]): run_dir
            for run_dir in self._folder.glob("folder/*/*/*/[0-9]*")
        }

    def marks(self) -> dict[str, datetime]:
        """Return each dataset's watermark: its last backup's start time, so files modified mid-backup are picked up next."""
        run_dirs = self._runs()
        stored_watermarks = (
            json.loads(self._folder.read_text(f"{run_dirs[max(run_dirs)]}/{_MARKS}"))
            if run_dirs
            else {}
        )
        return {
            dataset: datetime.fromisoformat(watermark)
            for dataset, watermark in stored_watermarks.items()
        }

    def back_up(
        self,
        folder: str,
        datasets: Sequence[str],
        started_at: datetime,
        *,
        thorough: bool = False,
    ) -> int:
        """Back up the files modified strictly after their dataset's watermark, and return the backup id.

        A `thorough` backup ignores watermarks and copies every file that differs from its latest backup.
        """
        watermarks = self.marks()
        backup_id = max(self._runs(), default=0) + 1

        def read_modified_files(watermark: datetime | None) -> DataFrame:
            files = self._files(
                folder,
                [
                    dataset
                    for dataset in datasets
                    if watermarks.get(dataset) == watermark
                ],
            )
            return (
                files
                if watermark is None
                else files.filter(F.col("modified_at") > timestamp_literal(watermark))
            )

        if thorough:
            paths = checkpoint(
                self.compare(folder, datasets)
                .filter(F.col("status") != SAME)
                .select("path")
            )
            changed_df = self._files(folder, datasets).join(
                broadcast_if_few(paths, paths.count()), "path", "left_semi"
            )
        else:
            changed_df = reduce(
                DataFrame.union,
                map(read_modified_files, set(map(watermarks.get, datasets))),
            )
        watermarks_json = json.dumps(
            watermarks | dict.fromkeys(datasets, to_utc(started_at)),
            default=datetime.isoformat,
        )
        with self._folder.write_staged(
            f"folder/{format_date_path(started_at)}/{backup_id:06d}"
        ) as staging:
            backup_df = changed_df.withColumn("copied_in", F.lit(backup_id))
            backup_df.write.partitionBy("dataset").parquet(staging, compression="zstd")
            staging_folder = Folder(self._spark, staging)
            staging_folder.write_text(
                _FILE_COUNT,
                str(
                    self._read(
                        list(map(staging_folder.path, staging_folder.glob("dataset=*")))
                    ).count()
                ),
            )
            staging_folder.write_text(_MARKS, watermarks_json)
        return backup_id

    def _files(self, folder: str, datasets: Sequence[str]) -> DataFrame:
        return read_folder(self._spark, folder).filter(F.col("dataset").isin(*datasets))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_frame(self._spark, _FILE_COPY_SCHEMA)
        return self._spark.read.schema(_FILE_COPY_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def copies(self, backup_ids: Sequence[int]) -> DataFrame:
        """Read the files in the given backups, with each file's backup id in `copied_in`.

        File counts are validated first, since a backup missing a Parquet file would silently return fewer rows.
        """
        run_dirs = self._runs()
        if missing_ids := set(backup_ids) - run_dirs.keys():
            raise LookupError(
                f"no backup {max(missing_ids)} in {self._folder.location}"
            )
        backup_df = self._read(
            [self._folder.path(run_dirs[backup_id]) for backup_id in backup_ids]
        )
        counts_by_backup = dict(backup_df.groupBy("copied_in").count().collect())
        for backup_id in backup_ids:
            count_file = f"{run_dirs[backup_id]}/{_FILE_COUNT}"
            actual_count = counts_by_backup.get(backup_id, 0)
            if self._folder.exists(count_file) and actual_count != (
                expected_count := int(self._folder.read_text(count_file))
            ):
                raise OSError(
                    f"{self._folder.path(run_dirs[backup_id])} holds {actual_count} of its {expected_count} files"
                )
        return backup_df

    def compare(self, folder: str, datasets: Sequence[str]) -> DataFrame:
        """Compare the datasets' files with their backups, returning the `status` and latest `copied_in` of each `path`.

        Both sides are read in full, but only modification times and checksums are shuffled.
        """
        version = F.struct("modified_at", F.sha2("content", 256).alias("sha256"))
        watermarks = self.marks()
        dataset = F.substring_index("path", "/", 1)
        backup_df = self.copies(range(1, max(self._runs(), default=0) + 1)).filter(
            dataset.isin(*datasets)
        )
        backup_versions = backup_df.select(
            "path", F.struct("copied_in", version.alias("version")).alias("held")
        )
        source_versions = self._files(folder, datasets).select(
            "path", version.alias("found")
        )
        is_before_watermark = F.lit(False)
        for name, watermark in watermarks.items():
            is_before_watermark |= (dataset == name) & (
                F.col("found.modified_at") <= timestamp_literal(watermark)
            )
        status = F.when(F.isnull("found"), DELETED).when(
            F.col("found") == F.col("held.version"), SAME
        )
        return source_versions.join(
            backup_versions.groupBy("path").agg(F.max("held").alias("held")),
            "path",
            "full",
        ).select(
            "path",
            dataset.alias("dataset"),
            status.when(is_before_watermark, MISSED).otherwise(PENDING).alias("status"),
            "held.copied_in",
        )

    def restore(self, folder: str, backup_id: int | None = None) -> DataFrame:
        """Restore into a new or empty folder as of a backup (default: latest). Return each `path` and its `copied_in`.

        If a path is in several backups, its latest version is used. Deduplication uses paths only, not file contents.
        """
        backup_id = max(self._runs(), default=1) if backup_id is None else backup_id
        backup_df = self.copies([*range(1, backup_id), backup_id])
        duplicate_paths = backup_df.groupBy("path").agg(
            F.max("copied_in").alias("last"), F.count("*").alias("copies")
        )
        duplicate_paths = checkpoint(duplicate_paths.filter("copies > 1"))
        joined_df = backup_df.join(
            broadcast_if_few(duplicate_paths, duplicate_paths.count()), "path", "left"
        )
        latest_files = joined_df.filter(
            F.col("copied_in") == F.coalesce("last", "copied_in")
        )
        write_folder(latest_files, folder)
        return latest_files.select("path", "copied_in")
