"""Tests for backing up and restoring a filesystem folder. File contents and failures are synthetic."""

import os
import time
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from marketlake.datasets import ALL_DATASETS
from marketlake.plans import operations
from marketlake.session import build_session
from marketlake.sources import tables
from marketlake.sources.folder_backups import FolderBackups
from marketlake.sources.real_files import RealFilesDataSource, read_folder, write_folder
from tests.landing import make_df, make_stored_file, utc, values

MORNING, NOON, EVENING = (utc(f"2024-03-16 {hour}:00") for hour in ("06", "12", "18"))


def write_file(root: Path, path: str, content: bytes, modified_at: str) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)
    os.utime(root / path, ns=(0, round(utc(modified_at).timestamp() * 1e6) * 1_000))


def snapshot_tree(root: Path) -> dict[Path, tuple[bytes, int]]:
    files = filter(Path.is_file, root.rglob("*"))
    return {
        path.relative_to(root): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def test_restore_matches_folder_state_at_backup_time(landing, tmp_path):
    store_dir = tmp_path / "old store"
    backup_dir = tmp_path / "copies"

    def run_backup(as_of, **options) -> list[str]:
        options |= {
            "folder": str(store_dir),
            "backup_dir": str(backup_dir),
            "as_of": as_of,
        }
        return [
            path
            for (path,) in values(
                landing.run(operations.backup_folder, **options), "path"
            )
        ]

    edge_case_paths = [
        "history/^/^É 1%[x]*.parquet",
        "history/a/a.parquet",
        "info/2023/06/A/A.gz",
        "news/_/.hidden",
        "news/loose",
    ]
    paths = sorted(
        [*edge_case_paths, *(f"{dataset}/A/A.parquet" for dataset in ALL_DATASETS)]
    )
    for size, path in enumerate(paths):
        write_file(store_dir, path, b"\0\xff" * size, "2024-03-01 10:00:00.123456")
    assert run_backup(MORNING) == paths
    snapshots = [snapshot_tree(store_dir)]

    write_file(store_dir, "history/A/A.parquet", b"", "2024-03-16 06:00:00.000001")
    write_file(store_dir, "news/B/B.csv", b"new", "2024-03-16 07:00")
    assert run_backup(NOON, datasets=["history"]) == ["history/A/A.parquet"]
    assert run_backup(EVENING) == ["news/B/B.csv"]
    assert [
        path.name for path in backup_dir.glob("folder/2024/03/16/000003/dataset=*")
    ] == ["dataset=news"]
    snapshots.append(snapshot_tree(store_dir))

    (tmp_path / "restored 3").mkdir()
    for backup_no, expected in zip((1, 3), snapshots, strict=True):
        target_dir = tmp_path / f"restored {backup_no}"
        restored_df = landing.run(
            operations.restore_folder,
            folder=str(target_dir),
            backup_dir=str(backup_dir),
            backup_no=backup_no,
        )
        assert snapshot_tree(target_dir) == expected and restored_df.count() == len(
            expected
        )
    assert values(restored_df.filter("copied_in > 1"), "copied_in", "size_bytes") == [
        (2, 0),
        (3, 3),
    ]
    assert (
        values(landing.run(operations.run_ledger), "task_name", "status")
        == [("backup_folder", "success")] * 3
    )
    with pytest.raises(FileExistsError):
        landing.run(
            operations.restore_folder, folder=str(store_dir), backup_dir=str(backup_dir)
        )
    with pytest.raises(LookupError):
        landing.run(
            operations.restore_folder,
            folder=str(tmp_path / "next"),
            backup_dir=str(backup_dir),
            backup_no=4,
        )


def test_changes_behind_watermark_are_detected_and_copied_by_thorough_backup(
    landing, tmp_path
):
    store_dir = tmp_path / "store"
    old_mtime = "2024-03-01 10:00"
    path_options = {"folder": str(store_dir), "backup_dir": str(tmp_path / "copies")}
    for name in ("kept", "edited", "garbled", "dropped"):
        write_file(store_dir, f"news/A/{name}", b"first", old_mtime)
    assert (
        values(landing.run(operations.verify_folder_backup, **path_options), "status")
        == [("PENDING",)] * 4
    )
    landing.run(operations.backup_folder, **path_options, as_of=MORNING)
    write_file(store_dir, "news/A/edited", b"other", "2024-03-16 07:00")
    write_file(store_dir, "news/A/garbled", b"f?rst", old_mtime)
    write_file(store_dir, "news/A/moved in", b"", "2024-03-16 06:00")
    (store_dir / "news/A/dropped").unlink()
    assert values(
        landing.run(operations.verify_folder_backup, **path_options).drop("dataset")
    ) == [
        ("news/A/dropped", "DELETED", 1),
        ("news/A/edited", "PENDING", 1),
        ("news/A/garbled", "MISSED", 1),
        ("news/A/kept", "SAME", 1),
        ("news/A/moved in", "MISSED", None),
    ]
    assert (
        landing.run(
            operations.backup_folder, **path_options, as_of=NOON, thorough=True
        ).count()
        == 3
    )
    assert values(
        landing.run(operations.verify_folder_backup, **path_options),
        "status",
        "copied_in",
    ) == [("DELETED", 1), ("SAME", 1), *[("SAME", 2)] * 3]


def test_restore_writes_nothing_when_backup_part_file_is_missing(landing, tmp_path):
    store_dir = tmp_path / "store"
    backup_dir = tmp_path / "copies"
    target_dir = tmp_path / "restored"
    for path in ("history/A/A.parquet", "news/A/A.csv"):
        write_file(store_dir, path, b"x", "2024-03-01 10:00")
    landing.run(
        operations.backup_folder, folder=str(store_dir), backup_dir=str(backup_dir)
    )
    (part_file,) = backup_dir.glob("folder/*/*/*/*/dataset=news/*.parquet")
    part_file.unlink()
    with pytest.raises(OSError, match="holds 1 of its 2 files"):
        landing.run(
            operations.restore_folder,
            folder=str(target_dir),
            backup_dir=str(backup_dir),
        )
    assert not target_dir.exists()


def test_filters_are_pushed_down_to_file_listing(spark, tmp_path):
    for path, modified_at in {
        "history/A/old": "06:00",
        "history/A/new": "06:01",
        "watch/A/new": "06:01",
    }.items():
        write_file(tmp_path, path, b"x", f"2024-03-16 {modified_at}")
    changed_df = read_folder(spark, str(tmp_path)).filter(
        f"dataset IN ('history', 'news') AND modified_at > '{MORNING}'"
    )
    assert [row.path for row in changed_df.collect()] == ["history/A/new"]
    scan = changed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_failed_backup_leaves_no_files_and_does_not_advance_watermark(
    landing, tmp_path
):
    backup_dir = tmp_path / "copies"
    with pytest.raises(ExceptionGroup):
        landing.run(
            operations.backup_folder,
            folder=str(tmp_path / "not mounted"),
            backup_dir=str(backup_dir),
        )
    assert (
        snapshot_tree(backup_dir)
        == {}
        == FolderBackups(landing.spark, str(backup_dir)).marks()
    )
    assert values(landing.run(operations.run_ledger), "status") == [("failed",)]


def test_restore_rejects_path_traversal_and_leaves_no_files(spark, tmp_path):
    files_df = make_df(
        spark,
        tables.STORE_FILES.schema,
        [("news/a", NOON, b"x"), ("news/../../../b", NOON, b"x")],
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="plain relative path"):
        write_folder(files_df.coalesce(1), str(tmp_path / "target"))
    assert list(tmp_path.iterdir()) == []


def test_retried_task_leaves_no_partial_or_extra_files(tmp_path, monkeypatch):
    def interrupt_second_write(path: Path, content: bytes) -> None:
        original_write_bytes(path, content if content == b"first" else content[:3])
        if content != b"first":
            raise InterruptedError

    batch = pa.record_batch(
        {
            "path": ["news/a", "news/b"],
            "modified_at": [NOON] * 2,
            "content": [b"first", b"second"],
        }
    )
    (tmp_path / "staging").mkdir()
    options = {"path": f"{tmp_path}/target", "staging": f"{tmp_path}/staging"}
    original_write_bytes = Path.write_bytes
    writer = RealFilesDataSource(options).writer(None, False)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Path, "write_bytes", interrupt_second_write)
        writer.write(iter([batch]))
    assert not (tmp_path / "target").exists()
    writer.commit([writer.write(iter([batch]))])
    contents = {
        str(path): content for path, (content, _) in snapshot_tree(tmp_path).items()
    }
    assert contents == {"target/news/a": b"first", "target/news/b": b"second"}


def write_with_a_failing_first_attempt(root: Path, count: int) -> None:
    def fail_midway(batches):
        for index, batch in enumerate(batches):
            if index > count // 2 and TaskContext.get().attemptNumber() == 0:
                if any(root.glob("_staging-*/tree/news/*")):
                    (root / "failed").touch()
                    raise InterruptedError
                time.sleep(0.5)
            yield batch

    spark_conf = {
        "spark.master": "local[1,2]",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with build_session({**spark_conf, "spark.log.level": "OFF"}) as spark:
        column_exprs = (
            "concat('news/', id)",
            "timestamp_seconds(id)",
            "binary(repeat(string(id), 100000))",
        )
        files_df = (
            spark.range(0, count, 1, 1)
            .selectExpr(*column_exprs)
            .toDF("path", "modified_at", "content")
        )
        write_folder(
            files_df.mapInArrow(fail_midway, files_df.schema), str(root / "target")
        )


def test_spark_retries_task_after_partial_write(tmp_path):
    # Task retries are disabled in the shared session, so run this in a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(write_with_a_failing_first_attempt, tmp_path, 100).result()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["failed", "target"]
    assert snapshot_tree(tmp_path / "target") == {
        Path(f"news/{n}"): (b"%d" % n * 100_000, n * 10**9) for n in range(100)
    }


def test_full_backup_includes_store_files_and_series_files(landing):
    landing.add(tables.STORE_FILES, [make_stored_file("history/A/A.parquet", "x")])
    landing.add(
        tables.SERIES_FILES,
        [make_stored_file(f"{dataset}/A/A.parquet", "yy") for dataset in ALL_DATASETS],
    )
    assert values(landing.run(operations.full_backup)) == [
        (dataset, 1, 1 if dataset == "history" else 2, 1)
        for dataset in sorted(ALL_DATASETS)
    ]
