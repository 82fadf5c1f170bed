"""A Python data source that reads and writes a folder as rows of `path`, `dataset`, `modified_at` and `content`.

Spark's `binaryFile` lists every path on the driver, and skips empty files and names that start
with `_` or `.`. Here, planning lists only the folders down to the second level, such as `history/A`. Tasks
list their contents and never open files excluded by a pushed-down filter on `dataset` or `modified_at`.

Reads support any PyArrow file system. Writes require a folder that is mounted on all executors,
as other file systems offer no way to set a modification time.
"""

import os
import shutil
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source

from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum number of hash stripes per folder. Limits task skew, as one folder may hold a large share of the files.
NUM_STRIPES = 4

_BATCH_BYTES, _BATCH_FILES = 16 << 20, 10_000
_REGISTERED_CONF_KEY = "marketlake.realFiles.registered"
_EPOCH = datetime.fromtimestamp(0, UTC)
_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "dataset": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


def _resolve_local_path(location: str) -> str | None:
    """Return the absolute path of a local location, or None if it is on another file system."""
    path = location.removeprefix("file://").removeprefix("file:")
    return None if "://" in path else os.path.abspath(path)


def _open_filesystem(location: str) -> fs.FileSystem:
    path = _resolve_local_path(location)
    filesystem, root = (
        fs.FileSystem.from_uri(location)
        if path is None
        else (fs.LocalFileSystem(), path)
    )
    return fs.SubTreeFileSystem(root, filesystem)


@dataclass
class _ListingPartition(source.InputPartition):
    """One task's `(folder, recursive, stripe)` splits. Each folder's files are hashed into `stripes` buckets."""

    folders: list[tuple[str, bool, int]]
    stripes: int


class _RealFilesReader(source.DataSourceReader):
    def __init__(self, location: str, num_tasks: int) -> None:
        self._location, self._tasks = location, num_tasks
        self._dataset_lists, self._marks = [], []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Record the filters that can prune files. All filters are returned, so Spark still applies them."""
        for predicate in filters:
            match predicate:
                case source.EqualTo(("dataset",), name):
                    self._dataset_lists.append({name})
                case source.In(("dataset",), names):
                    self._dataset_lists.append(set(names))
                case source.GreaterThan(("modified_at",), datetime() as watermark):
                    self._marks.append(
                        (watermark - _EPOCH) // timedelta(microseconds=1)
                    )
        return filters

    def partitions(self) -> list[_ListingPartition]:
        filesystem = _open_filesystem(self._location)

        def list_subfolders(folder: str) -> list[str]:
            return sorted(
                entry.path
                for entry in filesystem.get_file_info(fs.FileSelector(folder))
                if _is_folder(entry)
            )

        datasets = [
            name
            for name in list_subfolders("")
            if all(name in allowed for allowed in self._dataset_lists)
        ]
        folders = [(name, False) for name in ["", *datasets]]
        folders += [
            (name, True) for dataset in datasets for name in list_subfolders(dataset)
        ]
        num_stripes = max(NUM_STRIPES, self._tasks // len(folders))
        splits = [
            (*folder, stripe) for folder in folders for stripe in range(num_stripes)
        ]
        return [
            _ListingPartition(splits[task :: self._tasks], num_stripes)
            for task in range(min(self._tasks, len(splits)))
        ]

    def _files(self, partition: _ListingPartition) -> Iterator[dict[str, object]]:
        filesystem = _open_filesystem(self._location)
        for folder, recursive, stripe in partition.folders:
            for entry in filesystem.get_file_info(
                fs.FileSelector(folder, recursive=recursive)
            ):
                if (
                    not entry.is_file
                    or zlib.crc32(entry.path.encode()) % partition.stripes != stripe
                ):
                    continue
                modified_at, (dataset, separator, _) = (
                    entry.mtime_ns // 1_000,
                    entry.path.partition("/"),
                )
                dataset = dataset if separator else None
                matches_dataset = all(
                    dataset in allowed for allowed in self._dataset_lists
                )
                if matches_dataset and all(
                    modified_at > watermark for watermark in self._marks
                ):
                    with filesystem.open_input_file(entry.path) as file:
                        yield dict(
                            zip(
                                _FILE_SCHEMA.names,
                                (entry.path, dataset, modified_at, file.read()),
                                strict=True,
                            )
                        )

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for file in self._files(partition):
            buffer.append(file)
            buffer_bytes += len(file["content"])
            if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_FILES:
                yield pa.RecordBatch.from_pylist(buffer, _FILE_SCHEMA)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _FILE_SCHEMA)


def _is_folder(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory


def write_file_atomically(
    root: Path, temp_dir: Path, path: str, modified_micros: int, content: bytes
) -> None:
    """Create a file under `root` atomically by writing it in `temp_dir` and then renaming it."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path")
    temp_file = temp_dir / uuid.uuid4().hex
    target = root / path
    temp_file.write_bytes(content)
    os.utime(temp_file, ns=(modified_micros * 1_000,) * 2)
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_file.replace(target)


class _RealFilesWriter(source.DataSourceArrowWriter):
    """Writes the directory tree to `staging`, where task retries are idempotent, and moves it to the target on commit.

    Both commit and abort remove `staging`, so a task that is still running afterwards fails on its next file.
    """

    def __init__(self, target: Path, staging: Path) -> None:
        self._target, self._staging = target, staging

    def write(self, iterator: Iterator[pa.RecordBatch]) -> source.WriterCommitMessage:
        for batch in iterator:
            for file in zip(
                batch["path"],
                batch["modified_at"].cast(pa.int64()),
                batch["content"],
                strict=True,
            ):
                write_file_atomically(
                    self._staging / "tree",
                    self._staging,
                    *(value.as_py() for value in file),
                )
        return source.WriterCommitMessage()

    def commit(self, messages: list[source.WriterCommitMessage]) -> None:
        tree = self._staging / "tree"
        tree.mkdir(parents=True, exist_ok=True)
        _require_empty(self._target)
        if self._target.exists():
            for entry in list(tree.iterdir()):
                entry.rename(self._target / entry.name)
        else:
            tree.rename(self._target)
        shutil.rmtree(self._staging)

    def abort(self, messages: list[source.WriterCommitMessage | None]) -> None:
        shutil.rmtree(self._staging, ignore_errors=True)


def _require_empty(target: Path) -> None:
    if target.exists() and any(target.iterdir()):
        raise FileExistsError(f"{target} is not empty")


class RealFilesDataSource(source.DataSource):
    """Data source for the `real_files` format."""

    @classmethod
    def name(cls) -> str:
        return "real_files"

    def schema(self) -> str:
        return "path string, dataset string, modified_at timestamp, content binary"

    def reader(self, schema: object) -> _RealFilesReader:
        return _RealFilesReader(self.options["path"], int(self.options["tasks"]))

    def writer(self, schema: object, overwrite: bool) -> _RealFilesWriter:
        return _RealFilesWriter(
            Path(self.options["path"]), Path(self.options["staging"])
        )


def _register_data_source(spark: SparkSession) -> str:
    # Spark resolves Python data sources through the calling thread's active session, and a new thread has none.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    if not spark.conf.get(_REGISTERED_CONF_KEY, None):
        spark.dataSource.register(RealFilesDataSource)
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.conf.set(_REGISTERED_CONF_KEY, "true")
    return RealFilesDataSource.name()


def read_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read every file under a folder, including empty ones. `path` is relative, and `dataset` is its top-level folder.

    Spark retains pushed-down filters with the DataFrame, so call this again for each differently filtered query.
    """
    reader = spark.read.format(_register_data_source(spark)).option(
        "tasks", spark.sparkContext.defaultParallelism
    )
    return reader.load(_resolve_local_path(location) or location)


def write_folder(files_df: DataFrame, location: str) -> None:
    """Write files with unique paths to a new or empty folder. A failed write leaves no partial output."""
    target = _resolve_local_path(location)
    if target is None:
        raise ValueError(f"{location} is not a mounted folder")
    _require_empty(Path(target))
    writer = files_df.select("path", "modified_at", "content").write.format(
        _register_data_source(files_df.sparkSession)
    )
    staging = Path(target).with_name(f"_staging-{uuid.uuid4().hex}")
    staging.mkdir(parents=True)
    try:
        writer.mode("append").save(target, staging=str(staging))
    finally:
        # Spark does not call abort if the job fails before its tasks start.
        shutil.rmtree(staging, ignore_errors=True)
