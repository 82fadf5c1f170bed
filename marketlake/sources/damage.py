"""Detect missing and corrupt files in a published table, and identify the affected symbols."""

import posixpath
from collections.abc import Callable
from typing import NamedTuple, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_in_strings, is_true
from marketlake.functions.text import shard_folder
from marketlake.operators.merge import union_by_name
from marketlake.operators.scheduling import STATE_KEY
from marketlake.sources.lake import Lake, empty_frame, parse_partition_values, write_of
from marketlake.sources.tables import Table
from marketlake.sources.tallies import (
    STATS_SPECS,
    invalidate_file_stats,
    relative_file_path,
    read_stored_file_stats,
    find_folders_without_stats,
)

T = TypeVar("T")

LOST = "lost or empty"
RESIZED = "cut off or overwritten"
UNREADABLE = "unreadable data"

_LOST_STATS_REASON = "tally lost"


def _filter_existing_folders(lake: Lake, table: Table, folders: list[str]) -> list[str]:
    if not folders:
        return []
    table_dir = f"tables/{table.name}/"
    write_ids = ",".join(set(map(write_of, folders)))
    existing = set(
        lake.folder.glob(f"{table_dir}{{{write_ids}}}" + "/*" * len(table.partitions))
    )
    return [folder for folder in folders if table_dir + folder in existing]


class CorruptionReport(NamedTuple):
    """A table's missing or corrupt files. `files` maps each table-relative path to its failure reason."""

    lake: Lake
    table: Table
    files: dict[str, str]

    def folders(self) -> list[str]:
        """Return the parent folders of the corrupt files."""
        return sorted(set(map(posixpath.dirname, self.files)))

    def scan_sound(self, folders: list[str]) -> DataFrame:
        """Read the given folders, including partition columns and skipping the corrupt files."""
        existing_folders = _filter_existing_folders(self.lake, self.table, folders)
        df = self.lake.scan_entries(self.table, existing_folders)
        if self.files and existing_folders:
            df = df.select(
                "*", relative_file_path(self.table, "_metadata.file_path")
            ).filter(~is_in_strings("file", self.files))
        return df.drop("write", "file")

    def report(self) -> DataFrame:
        """Return one row per corrupt file: `file` (relative path), `path`, `dataset`, `shard` (if any) and `reason`."""
        columns = {
            "file": list(self.files),
            "path": [
                self.lake.folder.path(f"tables/{self.table.name}/{name}")
                for name in self.files
            ],
            "dataset": [
                parse_partition_values(name).get(
                    "kind", STATS_SPECS[self.table].datasets[0]
                )
                for name in self.files
            ],
            "shard": [parse_partition_values(name).get("shard") for name in self.files],
            "reason": list(self.files.values()),
        }
        df = self.lake.spark.createDataFrame(
            pa.table(columns, pa.schema((name, pa.string()) for name in columns))
        )
        return df.withColumn("symbol", F.lit(None).cast("string"))

    def affected(self, known_keys: DataFrame) -> DataFrame:
        """Return the state keys in the corrupt files. Without file stats, use all `known_keys` in the file's partition."""
        file_stats = read_stored_file_stats(
            self.lake, self.table, self.folders()
        ).select("file", "symbol")
        file_keys = self.report().drop("symbol").join(file_stats, "file", "left")
        partitions_without_stats = (
            file_keys.filter(F.col("symbol").isNull())
            .select("dataset", "shard")
            .distinct()
        )
        join_keys = (
            ["dataset", "shard"] if "shard" in self.table.partitions else ["dataset"]
        )
        fallback_keys = known_keys.select(
            *STATE_KEY, shard_folder("symbol").alias("shard")
        ).join(partitions_without_stats, join_keys, "left_semi")
        return (
            file_keys.select(*STATE_KEY)
            .dropna()
            .union(fallback_keys.select(*STATE_KEY))
            .distinct()
        )


def _count_rows_per_file(table: Table, df: DataFrame, condition: Column) -> DataFrame:
    counts = df.groupBy("_metadata.file_path").agg(
        F.count_if(condition).alias("row_count")
    )
    return counts.select(relative_file_path(table, "file_path"), "row_count")


def _read_footer_row_counts(table: Table, df: DataFrame) -> DataFrame:
    """Return every input file, including empty ones, with the `row_count` from its Parquet footer if readable."""
    paths = df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(df.inputFiles(), pa.string())})
    )
    return paths.select(relative_file_path(table, "path")).join(
        _count_rows_per_file(table, df, F.lit(True)), "file", "left"
    )


def _force_column_decoding(df: DataFrame) -> Column:
    """Return an always-true predicate that forces Spark to decode every column."""
    columns = (
        F.map_entries(name) if data_type.startswith("map") else name
        for name, data_type in df.dtypes
    )
    return F.xxhash64(*columns) >= -(2**63)


def _count_decodable_rows(table: Table, df: DataFrame) -> DataFrame:
    """Count the fully decodable rows in each file, as the `decoded` column."""
    return _count_rows_per_file(
        table, df, _force_column_decoding(df)
    ).withColumnRenamed("row_count", "decoded")


def find_damage(
    lake: Lake, table: Table, folders: list[str], *, thorough: bool
) -> CorruptionReport:
    """Check the given folders for missing or corrupt files. The table must track file stats.

    Files with stats must exist and match their recorded size, which is checked from a listing without opening
    them. A `thorough` check also decodes them. Files without stats are always decoded. Corrupt stats are
    invalidated, since they can be recomputed from the data files.
    """
    if not folders:
        return CorruptionReport(lake, table, {})
    existing_folders = _filter_existing_folders(lake, table, folders)
    table_path = lake.folder.path(f"tables/{table.name}")
    new_folders = find_folders_without_stats(lake, table, existing_folders)
    aggregations = F.max("size").alias("size"), F.sum("row_count").alias("row_count")
    file_stats = read_stored_file_stats(lake, table, folders, tolerant=True)
    files = (
        (
            file_stats.filter(_force_column_decoding(file_stats))
            if thorough
            else file_stats
        )
        .groupBy("file")
        .agg(*aggregations)
    )
    actual_sizes, reason = empty_frame(
        lake.spark, "file string, length bigint"
    ), F.when(F.col("length").isNull(), LOST)
    if existing_folders:
        listing = lake.spark.read.load(
            [f"{table_path}/{folder}" for folder in existing_folders], "binaryFile"
        )
        actual_sizes = listing.select(relative_file_path(table, "path"), "length")
    if new_folders:
        files = union_by_name(
            files,
            _read_footer_row_counts(
                table, lake.scan_entries(table, new_folders, ignoreCorruptFiles="true")
            ),
        )
    files = files.withColumn("is_known", F.lit(True)).join(actual_sizes, "file", "full")
    reason = reason.when(F.isnull("is_known"), _LOST_STATS_REASON).when(
        F.col("length") != F.col("size"), RESIZED
    )
    if folders_to_decode := existing_folders if thorough else new_folders:
        files = files.join(
            _count_decodable_rows(
                table,
                lake.scan_entries(table, folders_to_decode, ignoreCorruptFiles="true"),
            ),
            "file",
            "left",
        )
        was_scanned = F.lit(thorough) | F.col("size").isNull()
        reason = reason.when(F.col("decoded") > F.col("row_count"), _LOST_STATS_REASON)
        reason = reason.when(
            was_scanned & ~is_true(F.col("decoded") == F.col("row_count")), UNREADABLE
        )
    missing_folders = {
        f"{folder}/": LOST
        for folder in set(find_folders_without_stats(lake, table, folders))
        - set(new_folders)
    }
    reason_by_file = dict(files.select("file", reason).dropna().collect())
    corrupt_files = {
        name: reason
        for name, reason in reason_by_file.items()
        if reason != _LOST_STATS_REASON
    } | missing_folders
    if invalidate_file_stats(lake, table, reason_by_file.keys() - corrupt_files.keys()):
        corrupt_files |= find_damage(lake, table, folders, thorough=thorough).files
    return CorruptionReport(lake, table, corrupt_files)


def is_read_failure(error: Exception) -> bool:
    """Return whether a Spark job failed because of an unreadable file or a missing path."""
    conditions = ("FAILED_READ_FILE", "PATH_NOT_FOUND")
    return isinstance(error, PySparkException | Py4JJavaError) and any(
        name in str(error) for name in conditions
    )


def run_with_corruption_handling(
    lake: Lake,
    table: Table,
    folders: list[str],
    action: Callable[[CorruptionReport], T],
) -> T:
    """Call `action` with the corruption report for the given folders.

    The thorough check of file contents runs only if the first attempt hits a read failure. `action` is then retried once.
    """
    try:
        return action(find_damage(lake, table, folders, thorough=False))
    except Exception as error:
        if not is_read_failure(error):
            raise
    return action(find_damage(lake, table, folders, thorough=True))
