"""Tests for lake backup, restore and recovery from corrupt files. All corruption is simulated."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlake.definitions import build_definition_sql
from marketlake.plans import bars, news, operations, quality
from marketlake.sources import lake_backups, tables
from marketlake.sources.lake import Lake
from tests.comparing import connect_duckdb
from tests.landing import (
    ALL_COLUMNS,
    daily_fetch,
    make_fetch,
    land_every_dataset,
    to_parquet_bytes,
    scramble,
    make_stored_file,
    utc,
    values,
)

AS_OF = utc("2024-03-16")


def snapshot_tables(lake: Lake) -> dict[str, list[str]]:
    backed_up_tables = set(
        filter(lake.is_published, tables.TABLES_BY_NAME.values())
    ) - {tables.TASK_EVENTS, tables.SERIES_TALLIES}
    return {
        table.name: rows
        for table in backed_up_tables
        if (rows := sorted(map(repr, lake.read(table).collect())))
    }


def test_incremental_backups_restore_point_in_time_state(spark, landing, tmp_path):
    backup_dir = tmp_path / "copies"

    def run_backup() -> int:
        return (
            landing.run(operations.backup_lake, backup_dir=str(backup_dir), as_of=AS_OF)
            .first()
            .backup_no
        )

    landing.add(
        tables.DAILY_BARS,
        [
            {"symbol": symbol, "bar_date": date(2024, 1, 10), "close": 9.0}
            for symbol in "AB"
        ],
    )
    assert run_backup() == 1
    snapshots = [snapshot_tables(landing.lake())]
    land_every_dataset(landing, month=1)
    landing.run(operations.backup_and_restore_tables)
    assert run_backup() == run_backup() == 2
    snapshots.append(snapshot_tables(landing.lake()))
    assert sorted(path.name for path in backup_dir.glob("lake/2024/03/16/*")) == [
        "000001",
        "000002",
    ]
    assert values(
        spark.read.parquet(f"{backup_dir}/lake/2024/03/16/000002/daily_bars"),
        "symbol",
        "close",
    ) == [("A", 1.0)]

    for backup_no, expected in enumerate(snapshots, start=1):
        restore_dir = str(tmp_path / f"restored{backup_no}")
        missing_data_dir = str(tmp_path / "no data")
        operations.restore_lake(
            spark,
            missing_data_dir,
            restore_dir,
            backup_dir=str(backup_dir),
            backup_no=backup_no,
        )
        assert snapshot_tables(Lake(spark, missing_data_dir, restore_dir)) == expected
        assert values(
            bars.refresh_daily_bars(spark, landing.data_dir, restore_dir), "close"
        ) == [(1.0,), (9.0,)]
    with pytest.raises(FileExistsError):
        landing.run(operations.restore_lake, backup_dir=str(backup_dir))


def test_failed_backup_is_cleaned_up_and_retry_is_complete(
    landing, tmp_path, monkeypatch
):
    def fail_after_copying(*args):
        original_copy_folders(*args)
        raise OSError("made-up failure")

    original_copy_folders = lake_backups._copy_folders
    backup_dir = str(tmp_path / "copies")
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": "A", "bar_date": date(2024, 1, 10), "close": 9.0}],
    )
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(lake_backups, "_copy_folders", fail_after_copying)
        landing.run(operations.backup_lake, backup_dir=backup_dir)
    assert list(Path(backup_dir).glob("lake/*/*/*/*")) == []
    landing.run(operations.backup_lake, backup_dir=backup_dir)
    assert values(
        operations.restore_lake(landing.spark, landing.data_dir, backup_dir=backup_dir)
    ) == [("history", "A", 1, 9.0)]
    assert values(landing.run(operations.run_ledger), "task_name", "status") == [
        ("backup_lake", "failed"),
        ("backup_lake", "success"),
    ]


def test_backup_with_missing_file_restores_nothing(spark, landing, tmp_path):
    backup_dir = tmp_path / "copies"
    restore_dir = str(tmp_path / "restored")
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": "A", "bar_date": date(2024, 1, 10), "close": 9.0}],
    )
    landing.run(operations.backup_lake, backup_dir=str(backup_dir))
    (file,) = backup_dir.glob("lake/*/*/*/*/daily_bars/*.parquet")
    file.unlink()
    with pytest.raises(OSError, match="no longer holds its rows of daily_bars"):
        operations.restore_lake(
            spark, landing.data_dir, restore_dir, backup_dir=str(backup_dir)
        )
    assert snapshot_tables(Lake(spark, landing.data_dir, restore_dir)) == {}


def test_recovery_reports_and_rebuilds_corrupt_series_requests_reloads_and_updates_state(
    landing,
):
    valid_parquet = to_parquet_bytes(Date=pa.array([None, AS_OF]))
    land_every_dataset(landing, month=1)
    landing.add(tables.BAR_FEED, daily_fetch(99, "OK", {"2024-03-01": 5.0}))
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "history"} for symbol in ("A", "LOST", "OK")],
    )
    history_files = {"A/A": valid_parquet[:-9], "L/LOST": b"", "O/OK": valid_parquet}
    landing.add(
        tables.STORE_FILES,
        [
            make_stored_file(f"history/{name}.parquet", data)
            for name, data in history_files.items()
        ],
    )
    other_datasets = ["cash_flow", "minute_history", "recommendations"]
    landing.add(
        tables.SERIES_FILES,
        [
            make_stored_file(f"{dataset}/A/A.parquet", valid_parquet)
            for dataset in other_datasets
        ],
    )
    for _ in range(2):
        assert values(
            landing.run(
                operations.recover_damaged_series, datasets=["history", *other_datasets]
            ).drop("path")
        ) == [
            ("cash_flow", "A", "rebuilt", 1, None),
            ("history", "A", "rebuilt", 1, 1.0),
            ("history", "LOST", "lost", 0, None),
            ("history", "OK", "intact", 2, None),
            ("minute_history", "A", "rebuilt", 1, 1.0),
            ("recommendations", "A", "rebuilt", 1, None),
        ]
    assert landing.stored(tables.DAMAGED_FILES, "reason") == [
        ("empty",),
        *[("no time column",)] * 3,
        ("not readable Parquet",),
    ]
    assert landing.stored(
        tables.RELOAD_REQUESTS, "symbol", "dataset"
    ) == landing.stored(tables.DAMAGED_FILES, "symbol", "dataset")
    assert landing.stored(tables.DAILY_BARS, "symbol") == [("A",)]
    assert landing.stored(tables.SYNC_STATE, "symbol", "record") == [
        ("A", True),
        ("LOST", False),
        ("OK", None),
    ]


def test_recovery_matches_per_file_reference_implementation(spark, large_dir):
    fetched_sql = f"""SELECT dataset, symbol, count(*), last(close ORDER BY ts)
                  FROM ({build_definition_sql("stream_upsert_bars")}) WHERE batch_id IS NOT NULL GROUP BY ALL"""
    connection = connect_duckdb(large_dir)
    rebuilt = {
        row[:2]: ("rebuilt", *row[2:]) for row in connection.sql(fetched_sql).fetchall()
    }
    expected = []
    for path, _, content in connection.sql(
        "FROM store_files UNION ALL FROM series_files"
    ).fetchall():
        key = path.partition("/")[0], Path(path).stem
        if time_column := {"history": "Date", "minute_history": "Datetime"}.get(key[0]):
            try:
                outcome = (
                    "intact",
                    len(pq.ParquetFile(pa.py_buffer(content)).read()[time_column]),
                    None,
                )
            except (pa.ArrowException, OSError, KeyError):
                outcome = rebuilt.get(key, ("lost", 0, None))
            expected.append((path, *key, *outcome))
    assert {row[3] for row in expected} == {"intact", "rebuilt", "lost"}
    assert values(operations.recover_damaged_series(spark, large_dir)) == sorted(
        expected
    )


def overwrite_a_column(path: Path) -> bytes:
    content = bytearray(path.read_bytes())
    parquet_file = pq.ParquetFile(path)
    offset = (
        parquet_file.metadata.row_group(0)
        .column(parquet_file.schema.names.index("ts"))
        .data_page_offset
    )
    content[offset : offset + 20] = b"\xff" * 20
    return content


@pytest.mark.parametrize(
    "damage",
    [lambda path: b"", lambda path: path.read_bytes()[:-30], overwrite_a_column],
)
def test_audit_flags_and_recovery_rebuilds_symbols_in_corrupt_live_file(
    landing, configure, damage
):
    symbols = ["AA", "AB", "AC", "AD", "AE", "B"]
    minute_bars = [
        {"bar_time": f"{AS_OF - timedelta(days=2, minutes=n):%F %T}+00:00"}
        for n in range(2)
    ]
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "minute_history"} for symbol in symbols],
    )
    common_fields = {"dataset": "minute_history", "source_columns": ALL_COLUMNS}
    landing.add(
        tables.BAR_FEED,
        *(
            make_fetch(batch_id, symbol, minute_bars, **common_fields)
            for batch_id, symbol in enumerate(symbols)
        ),
    )
    configure("spark.sql.files.maxRecordsPerFile", "2")
    rows_before = values(landing.run(bars.refresh_minute_bars))
    corrupt_file = landing.files(tables.MINUTE_BARS)[2]
    corrupt_file.write_bytes(damage(corrupt_file))
    corrupt_file.with_name(f".{corrupt_file.name}.crc").unlink()

    affected_symbols = ["AC"]
    audit_statuses = values(landing.run(quality.audit_minute_bars), "symbol", "status")
    assert audit_statuses == [
        (symbol, "DAMAGED" if symbol in affected_symbols else "GOOD")
        for symbol in symbols
    ]
    assert [
        Path(path).name for (path,) in landing.stored(tables.DAMAGED_FILES, "path")
    ] == [corrupt_file.name]

    affected_series = [(symbol, "minute_history") for symbol in affected_symbols]
    assert values(landing.run(operations.recover_live_tables)) == affected_series
    assert (
        landing.stored(tables.RELOAD_REQUESTS, "symbol", "dataset") == affected_series
    )
    assert values(landing.run(bars.refresh_minute_bars)) == rows_before
    assert landing.run(operations.recover_live_tables).isEmpty()


def test_audit_handles_many_corrupt_files_and_one_missing_file(landing, configure):
    symbols = [f"A{i:04d}" for i in range(1_502)]
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "minute_history"} for symbol in symbols],
    )
    bar = {"seq": 0, "ts": AS_OF, "source_columns": ALL_COLUMNS}
    landing.add(tables.MINUTE_BARS, [bar | {"symbol": symbol} for symbol in symbols])
    configure("spark.sql.files.maxRecordsPerFile", "1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    landing.run(bars.refresh_minute_bars)
    _, missing_file, *corrupt_files = landing.files(tables.MINUTE_BARS)
    missing_file.unlink()
    for path in corrupt_files:
        path.write_bytes(b"cut off")
    audit_statuses = values(landing.run(quality.audit_minute_bars), "symbol", "status")
    assert audit_statuses == [
        (symbols[0], "GOOD"),
        *((symbol, "DAMAGED") for symbol in symbols[1:]),
    ]


def test_audit_prunes_shards_and_flags_whole_shard_for_corrupt_file_without_tallies(
    landing,
):
    symbols = ["A", "B", "BB", "C"]
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "minute_history"} for symbol in symbols],
    )
    bar = {"seq": 0, "ts": AS_OF, "source_columns": ALL_COLUMNS}
    landing.add(tables.MINUTE_BARS, [bar | {"symbol": symbol} for symbol in symbols])
    lake = landing.lake()
    lake.replace(tables.MINUTE_BARS, lake.read(tables.MINUTE_BARS))
    _, corrupt_file, empty_file = landing.files(tables.MINUTE_BARS)
    scramble(corrupt_file)
    empty_file.write_bytes(b"")
    assert values(
        landing.run(quality.audit_minute_bars, rule="symbol = 'A'"), "status"
    ) == [("GOOD",)]
    assert landing.stored(tables.DAMAGED_FILES) == []
    assert values(
        landing.run(quality.audit_minute_bars).filter("status = 'DAMAGED'"), "symbol"
    ) == [*zip(symbols[1:])]
    assert landing.stored(tables.DAMAGED_FILES, "reason") == [
        ("lost or empty",),
        ("unreadable data",),
    ]


def test_truncated_articles_file_and_missing_links_directory_are_reported_and_rebuilt(
    landing,
):
    land_every_dataset(landing, month=1)
    rows_before = values(landing.run(news.refresh_news))
    (articles_file,), (links_file,) = map(
        landing.files, (tables.NEWS_ARTICLES, tables.NEWS_LINKS)
    )
    articles_file.write_bytes(articles_file.read_bytes()[:-30])
    shutil.rmtree(links_file.parent)
    assert values(landing.run(operations.recover_live_tables)) == [("A", "news")]
    assert landing.stored(tables.DAMAGED_FILES, "path") == [
        (f"file:{articles_file}",),
        (f"file:{links_file}",),
    ]
    assert (
        landing.stored(tables.NEWS_LINKS, "id") == [("n1",)]
        and values(landing.run(news.refresh_news)) == rows_before
    )
