"""File and table backups, stored as plain Parquet that can be read without the lake.

<backup>/files/2024/03/16/<run>/dataset=history/part-*.parquet
<backup>/tables/2024/03/16/symbols/part-*.parquet
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import ALL_DATASETS
from marketlake.functions.times import format_date_path, timestamp_literal
from marketlake.operators.merge import keep_latest
from marketlake.sources.folders import Folder
from marketlake.sources.lake import empty_frame
from marketlake.sources.tables import STORE_FILES

_FILE_BACKUP_SCHEMA = f"{STORE_FILES.schema}, backed_up_at timestamp"


def changed_files(files: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the files of known datasets modified strictly after `watermark`, or all of them if it is None."""
    dataset_files = files.withColumn(
        "dataset", F.regexp_extract("path", "^([^/]*)/", 1)
    )
    dataset_files = dataset_files.filter(F.col("dataset").isin(*ALL_DATASETS))
    return (
        dataset_files
        if watermark is None
        else dataset_files.filter(F.col("modified_at") > timestamp_literal(watermark))
    )


class Backups:
    """Dated backups of files and tables. Each is written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, backup_dir: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, backup_dir)

    def incremental_backup(
        self, changed_df: DataFrame, started_at: datetime
    ) -> DataFrame:
        """Write the output of `changed_files` to a new run folder and return the rows read back from it."""
        schema = f"{_FILE_BACKUP_SCHEMA}, dataset string"
        if changed_df.isEmpty():
            return empty_frame(self._spark, schema)
        run_dir = f"files/{format_date_path(started_at)}/{uuid.uuid4().hex}"
        with self._folder.write_staged(run_dir) as staging:
            backup_df = changed_df.withColumn(
                "backed_up_at", timestamp_literal(started_at)
            )
            backup_df.write.partitionBy("dataset").parquet(staging, compression="zstd")
        return self._spark.read.schema(schema).parquet(self._folder.path(run_dir))

    def restore_files(self, as_of: datetime | None = None) -> DataFrame:
        """Return the latest version of each file from the backups started at or before `as_of`."""
        if not self._folder.exists("files"):
            return empty_frame(self._spark, STORE_FILES.schema)
        reader = self._spark.read.schema(_FILE_BACKUP_SCHEMA)
        versions = reader.parquet(self._folder.path("files"), recursiveFileLookup=True)
        if as_of is not None:
            versions = versions.filter(
                F.col("backed_up_at") <= timestamp_literal(as_of)
            )
        return keep_latest(versions, ["path"], ["backed_up_at", "modified_at"]).drop(
            "backed_up_at"
        )

    def _copies(self, name: str, as_of: datetime) -> list[str]:
        date_dir = f"tables/{format_date_path(as_of)}"
        return self._folder.glob(f"{date_dir}/{name}") + self._folder.glob(
            f"{date_dir}/{name}.*"
        )

    def snapshot(self, name: str, df: DataFrame, as_of: datetime) -> DataFrame:
        """Write a table snapshot and return it. Later snapshots on the same day get a numeric suffix."""
        existing_count = len(self._copies(name, as_of))
        target = f"tables/{format_date_path(as_of)}/{name}" + (
            f".{existing_count + 1:04d}" if existing_count else ""
        )
        with self._folder.write_staged(target) as staging:
            df.write.parquet(staging, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(self._folder.path(target))

    def restore_table(self, name: str, as_of: datetime) -> DataFrame:
        """Return the table's latest snapshot from the date of `as_of`."""
        snapshots = self._copies(name, as_of)
        if not snapshots:
            raise LookupError(f"no copy of {name} from {format_date_path(as_of)}")
        return self._spark.read.parquet(self._folder.path(snapshots[-1]))
