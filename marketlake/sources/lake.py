"""Table reads and atomic writes, so that readers never see partial data.

Plain Parquet has no transactions. A job therefore *stages* rows in a new folder, then *publishes*
them by adding one small manifest file that lists each table's current folders:

    <lake>/tables/daily_bars/write=<id>/shard=A/yyyy=2024/part-*.parquet
    <lake>/current/00000007.json

One manifest commits several tables atomically, an interrupted job leaves the previous manifest in
effect, and no published file is ever overwritten or deleted. A lake supports one writing job at a time.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import is_true
from marketlake.operators.merge import ARRIVAL_ORDER, keep_latest, union_by_name
from marketlake.session import (
    checkpoint,
    run_concurrently,
    new_temp_path,
    configure_session,
)
from marketlake.sources.folders import Folder
from marketlake.sources.tables import FEEDS, Table

# Approximate maximum number of bytes that a stream reads per micro-batch.
INCREMENT_BYTES = 4 << 30

# The column that holds a stored row's source folder.
FOLDER_COLUMN = "lake_folder"

# Temporary partition column that splits one Spark write into two table writes.
_ISOLATED = "kept_apart"

# Matches one level of partition folders.
_PARTITION_GLOB = "/*=*"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Lossless CSV round trip: whitespace and line breaks are preserved, and "" is an empty string, not null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": _CSV_OPTIONS}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"},
}


class StagedWrite(NamedTuple):
    """A write that is not yet published: the folders it adds and the folders it replaces."""

    table: Table
    schema: str
    added: list[str]
    replaced: list[str]


class Lake:
    """Read and write access to a job's tables.

    Args:
        data_dir: read-only folder of landed input, with one `<table>.parquet` file or folder per table.
        lake_dir: folder of published tables. Defaults to a new temporary folder inside
            the session's shared folder, which makes the job a dry run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, lake_dir: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.data_dir = data_dir
        self.folder = Folder(spark, lake_dir or new_temp_path(spark, "lake"))
        self._lock = threading.RLock()
        self._scans: dict[Table, DataFrame] = {}
        latest_path = max(self.folder.glob("current/*.json"), default=None)
        manifest = json.loads(self.folder.read_text(latest_path)) if latest_path else {}
        self._version = manifest.get("version", 0)
        self._tables = manifest.get("tables", {})

    def is_published(self, table: Table) -> bool:
        """Return whether a job has published this table."""
        return table.name in self._tables

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, without partition columns."""
        return self.scan(table).drop(*table.partitions)

    def scan(self, table: Table) -> DataFrame:
        """Read the table's current rows with their partition columns, which allows partition pruning.

        The file listing is cached, so every step of a job sees the same snapshot of landed rows.
        """
        with self._lock:
            if table not in self._scans:
                self._scans[table] = self._open(table)
            return self._scans[table]

    def inbox(self, feed: Table) -> str:
        """Return a feed's secondary landing folder, for clients that cannot write to the data folder."""
        return self.folder.path(f"inbox/{feed.name}")

    def landed_paths(self, table: Table) -> list[str]:
        """Return the paths of a table's landed files."""
        has_inbox = table in FEEDS and self.folder.exists(f"inbox/{table.name}")
        return [
            f"{self.data_dir}/{table.name}.parquet",
            *[self.inbox(table)] * has_inbox,
        ]

    def read_landed(self, table: Table) -> DataFrame:
        """Read a table's landed rows, ignoring any published version."""
        reader = self.spark.read.schema(table.schema)
        return union_by_name(*map(reader.parquet, self.landed_paths(table)))

    def read_folders(
        self, table: Table, folders: list[str], *, located: bool = False
    ) -> DataFrame:
        """Read the given folders of a table. If `located` is set, add each row's source folder as FOLDER_COLUMN."""
        df = self.scan_entries(table, folders)
        partition_cols = ["write", *table.partitions]
        if located:
            segments = (
                F.concat(F.lit(f"{name}="), F.coalesce(name, F.lit(_NULL_PARTITION)))
                for name in partition_cols
            )
            df = df.withColumn(FOLDER_COLUMN, F.concat_ws("/", *segments))
        return df.drop(*partition_cols)

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Stream a table from the data folder, limiting each micro-batch to `max_files`, or else INCREMENT_BYTES."""
        rate_limit = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": INCREMENT_BYTES}
        )
        reader = self.spark.readStream.schema(table.schema).options(**rate_limit)
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.data_dir}/{{{table.name}.parquet}}")

    def stage(self, table: Table, rows: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table with `rows`."""
        return self._write(table, rows, self.folders(table))

    def stage_append(self, table: Table, rows: DataFrame) -> StagedWrite:
        """Stage an append of `rows` to the table."""
        if table.landed and not self.is_published(table):
            rows = self.read(table).unionByName(rows, allowMissingColumns=True)
        return self._write(table, rows, [])

    def stage_partitions(
        self,
        table: Table,
        updates_df: DataFrame,
        rebuild: Callable[[DataFrame], DataFrame],
    ) -> StagedWrite:
        """Stage an overwrite of only the partitions affected by `updates_df`.

        `rebuild` receives the existing rows of those partitions and returns their new content.
        """
        existing_df, folders = self._touched_by(table, updates_df)
        return self._write(table, rebuild(existing_df), folders)

    def stage_upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        clean: Callable[[DataFrame], DataFrame],
    ) -> StagedWrite:
        """Stage an upsert of `updates_df` into `clean(existing_df)`, keeping the latest arrival per `table.order` key.

        Only the affected partitions are rewritten.
        """
        latest_df = keep_latest(
            union_by_name(empty_frame(self.spark, table.schema), updates_df),
            table.order,
        )
        if self.is_published(table):
            # Checkpoint to avoid parsing twice: once to find the affected partitions and once to write them.
            latest_df = checkpoint(latest_df)
        existing_df, folders = self._touched_by(table, latest_df)
        return self._write(
            table,
            union_by_name(clean(existing_df), latest_df),
            folders,
            newest_only=True,
        )

    def stage_compaction(
        self, table: Table, most: int, *, newest_only: bool = False
    ) -> StagedWrite | None:
        """Stage a compaction of the folders selected by `fragments`, or return None if there are none."""
        folders = self.fragments(table, most)
        if not folders:
            return None
        return self.stage_instead_of(
            table, folders, self.read_folders(table, folders), newest_only=newest_only
        )

    def stage_instead_of(
        self,
        table: Table,
        folders: list[str],
        rows: DataFrame,
        *,
        newest_only: bool = False,
        apart: Column | None = None,
    ) -> StagedWrite:
        """Stage `rows` as a replacement for the given folders. Keys that match `apart` go to separate folders.

        With `newest_only`, only the latest arrival per `table.order` key is kept. Deduplication reuses
        the shuffle that lays out the files, so rows are shuffled and sorted only once.
        """
        return self._write(table, rows, folders, newest_only=newest_only, apart=apart)

    def stage_merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> StagedWrite:
        """Stage `merge(existing_df, updates_df)` for the partitions affected by `updates_df`."""
        return self.stage_partitions(
            table, updates_df, lambda existing_df: merge(existing_df, updates_df)
        )

    def read_staged(self, staged_write: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, to derive another table that is published in the same commit."""
        return self.read_folders(staged_write.table, staged_write.added)

    def publish(self, *staged_writes: StagedWrite) -> None:
        """Commit the staged writes atomically."""
        with self._lock:
            tables = dict(self._tables)
            for table, schema, added, replaced in staged_writes:
                current = set(tables.get(table.name, {}).get("folders", []))
                if not current.issuperset(replaced):
                    raise RuntimeError(
                        f"{table.name} changed after a rewrite of it was staged"
                    )
                tables[table.name] = {
                    "schema": schema,
                    "folders": sorted([*current.difference(replaced), *added]),
                }
                self._scans.pop(table, None)
            if tables != self._tables:
                version = self._version + 1
                manifest = json.dumps({"version": version, "tables": tables})
                self.folder.write_text(f"current/{version:08d}.json", manifest)
                self._version, self._tables = version, tables

    def publish_together(
        self, *stage_fns: Callable[[], StagedWrite | list[StagedWrite]]
    ) -> None:
        """Stage several writes concurrently, then publish them atomically."""
        results = run_concurrently(self.spark, *stage_fns)
        self.publish(
            *(
                write
                for result in results
                for write in ([result] if isinstance(result, StagedWrite) else result)
            )
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, publish it, and return the published rows."""
        self.publish(self.stage(table, rows))
        return self.read(table)

    def unused_folders(self) -> list[str]:
        """List the folders that no current table references: replaced data and the output of interrupted jobs.

        They can be deleted once no job or reader that started earlier is still running.
        """
        referenced = {
            f"tables/{name}/{folder}"
            for name, entry in self._tables.items()
            for folder in entry["folders"]
        }
        # A write that is still partly referenced is listed per partition.
        depths = {
            "/".join(folder.split("/")[:3]): folder.count("/") - 2
            for folder in referenced
        }
        written = (
            folder
            for write_dir in self.folder.glob("tables/*/write=*")
            for folder in self.folder.glob(
                write_dir + _PARTITION_GLOB * depths.get(write_dir, 0)
            )
        )
        return [
            self.folder.path(folder) for folder in written if folder not in referenced
        ]

    def schema(self, table: Table) -> str:
        """Return the table's current schema, which may have more columns than the declared one."""
        return self._tables.get(table.name, {}).get("schema", table.schema)

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List a table's current folders, such as `write=<id>/shard=A`, optionally only those in `partitions`."""
        folders = self._tables.get(table.name, {}).get("folders", [])
        if partitions is None:
            return folders
        return [folder for folder in folders if folder.partition("/")[2] in partitions]

    def folders_where(
        self, table: Table, partition_col: str, values: Collection[str]
    ) -> list[str]:
        """List a table's current folders whose value for `partition_col` is in `values`."""
        return [
            folder
            for folder in self.folders(table)
            if parse_partition_values(folder)[partition_col] in values
        ]

    def fragments(self, table: Table, most: int) -> list[str]:
        """Select the folders to compact from partitions that have more than `most` folders.

        A folder larger than all smaller ones combined is skipped, to avoid rewriting history for
        a few nightly appends. Fewer than `most` / 2 folders are skipped per partition.
        """
        counts = Counter(folder.partition("/")[2] for folder in self.folders(table))
        selected = []
        for partition in (
            partition for partition, count in counts.items() if count > most
        ):
            sizes = {
                name: self.folder.size(f"tables/{table.name}/{name}")
                for name in self.folders(table, {partition})
            }
            candidates = sorted(sizes, key=sizes.get)
            while len(sizes) - len(candidates) < (most - 1) // 2 and sizes[
                candidates[-1]
            ] > sum(map(sizes.get, candidates[:-1])):
                candidates.pop()
            selected += candidates
        return selected

    @staticmethod
    def rows_per_partition(table: Table, rows: DataFrame) -> dict[str, int]:
        """Count the rows in each partition. The collected result is small, bounded by shards times months."""
        counts = rows.groupBy(*table.partition_values().values()).count().collect()
        return {
            "/".join(map("{}={}".format, table.partitions, values)): count
            for *values, count in counts
        }

    def scan_entries(self, table: Table, paths: list[str], **options: str) -> DataFrame:
        """Read the given folders or files of a table, including the partition columns and `write` id."""
        schema = ", ".join(
            [
                self.schema(table),
                *(f"{name} string" for name in (*table.partitions, "write")),
            ]
        )
        if not paths:
            return empty_frame(self.spark, schema)
        base_path = self.folder.path(f"tables/{table.name}")
        reader = self.spark.read.options(
            basePath=base_path, **_READ_OPTIONS[table.file_format], **options
        )
        return reader.load(
            [f"{base_path}/{path}" for path in paths], table.file_format, schema
        )

    def _touched_by(self, table: Table, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the existing rows that a merge of `rows` must rewrite, and exactly the folders that contain them."""
        with self._lock:
            if not (table.partitions and self.is_published(table)):
                return self.read(table), self.folders(table)
        folders = self.folders(table, self.rows_per_partition(table, rows))
        return self.read_folders(table, folders), folders

    def _open(self, table: Table) -> DataFrame:
        if self.is_published(table) or not table.landed:
            return self.scan_entries(table, self.folders(table)).drop("write")
        return self.read_landed(table).withColumns(table.partition_values())

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        replaced: list[str],
        *,
        newest_only: bool = False,
        apart: Column | None = None,
    ) -> StagedWrite:
        # Schema evolution: keep added columns as long as any remaining folder may contain them.
        base_schema = (
            table.schema
            if set(replaced) >= set(self.folders(table))
            else self.schema(table)
        )
        rows = empty_frame(self.spark, base_schema).unionByName(
            rows, allowMissingColumns=True
        )
        schema = rows.schema.toNullable().toDDL()
        partition_cols = (
            {} if apart is None else {_ISOLATED: is_true(apart)}
        ) | table.partition_values()
        rows = rows.withColumns(partition_cols)
        if table.order:
            # Range partitioning keeps file sizes even when a shard or symbol is skewed.
            sort_cols = [*partition_cols, *table.order]
            rows = rows.repartitionByRange(*sort_cols)
            if newest_only:
                row_num = F.row_number().over(
                    Window.partitionBy(*sort_cols).orderBy(*map(F.desc, ARRIVAL_ORDER))
                )
                rows = (
                    rows.withColumn("_age", row_num)
                    .filter(F.col("_age") == 1)
                    .drop("_age")
                )
            rows = rows.sortWithinPartitions(*sort_cols)
        table_dir = f"tables/{table.name}/"
        targets = [
            f"{table_dir}write={uuid.uuid4().hex}"
            for _ in range(1 if apart is None else 2)
        ]
        writer = rows.write.options(**_WRITE_OPTIONS[table.file_format]).partitionBy(
            *partition_cols
        )
        if apart is None:
            writer.save(self.folder.path(targets[0]), table.file_format)
        else:
            with self.folder.write_split(
                table_dir,
                {f"{_ISOLATED}=false": targets[0], f"{_ISOLATED}=true": targets[1]},
            ) as path:
                writer.save(path, table.file_format)
        partition_glob = _PARTITION_GLOB * len(table.partitions)
        written = [
            folder
            for target in targets
            for folder in self.folder.glob(target + partition_glob)
        ]
        return StagedWrite(
            table,
            schema,
            [folder.removeprefix(table_dir) for folder in written],
            replaced,
        )


def write_of(folder: str) -> str:
    """Return the `write=<id>` prefix of a table folder."""
    return folder.partition("/")[0]


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the `column=value` segments of a table's folder or file path."""
    return dict(segment.split("=", 1) for segment in path.split("/") if "=" in segment)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.sql(
        f"SELECT empty.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS empty) LIMIT 0"
    )
