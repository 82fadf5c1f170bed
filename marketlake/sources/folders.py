"""Folder operations and staged writes on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        root = self._hadoop_path(str(location))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._system.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of `name`."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._entry(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._entry(pattern))
        if not statuses:
            return []
        # Fetch the paths as one string to avoid a Py4J call per path; a table may have thousands of folders.
        hadoop_paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths = (
            self._jvm.scala.Predef.genericWrapArray(hadoop_paths)
            .mkString("\0")
            .split("\0")
        )
        return sorted(path.removeprefix(self.path("")) for path in paths)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        with self.write_staged(name) as staging:
            stream = self._system.create(self._hadoop_path(staging), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

    @contextmanager
    def write_staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to `name` if the block succeeds.

        Existing paths are never overwritten. On failure, only the staging path is deleted.
        """
        self._require_absent(name)
        staging = posixpath.join(
            posixpath.dirname(name), f"_staging-{uuid.uuid4().hex}"
        )
        try:
            yield self.path(staging)
            self._rename(staging, name)
        except Exception:
            self._system.delete(self._entry(staging), True)
            raise

    @contextmanager
    def write_split(
        self, parent: str, destinations: Mapping[str, str]
    ) -> Iterator[str]:
        """Yield a hidden staging path in `parent`, then move each entry written there to its path in `destinations`.

        Existing paths are never overwritten, and only the staging path is deleted.
        """
        staging = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
        try:
            yield self.path(staging)
            for source, destination in destinations.items():
                if self.exists(f"{staging}/{source}"):
                    self._rename(f"{staging}/{source}", destination)
        finally:
            self._system.delete(self._entry(staging), True)

    def _rename(self, source: str, destination: str) -> None:
        self._require_absent(destination)
        if not self._system.rename(self._entry(source), self._entry(destination)):
            raise OSError(f"could not publish {self.path(destination)}")

    def _require_absent(self, name: str) -> None:
        if self.exists(name):
            raise FileExistsError(self.path(name))

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
