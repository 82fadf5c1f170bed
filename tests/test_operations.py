"""Tests for nightly runs, manual runs and backups, including interruptions and failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlake.plans import operations
from marketlake.plans.operations import backup, nightly, refreshes
from marketlake.plans.steps import record_state
from marketlake.sources import tables
from marketlake.sources.backups import Backups, changed_files
from tests.landing import (
    make_article,
    daily_fetch,
    make_fetch,
    make_stored_file,
    utc,
    values,
)

AS_OF = utc("2024-03-16")
STATE_COLUMNS = (
    "symbol",
    "dataset",
    "record",
    "last_day",
    "last_update",
    "next_update",
)


def get_task_statuses(landing) -> list[tuple]:
    return values(landing.run(operations.run_ledger), "task_name", "status")


def list_backup_folders(landing, pattern: str) -> list[str]:
    return sorted(path.name for path in Path(landing.lake_dir, "backup").glob(pattern))


def collect_restored_files(landing, as_of=None) -> list[tuple]:
    return values(
        Backups(landing.spark, f"{landing.lake_dir}/backup").restore_files(as_of),
        "path",
        "content",
    )


@pytest.fixture
def night(landing):
    fetched_state = {"delisted": False, "last_update": utc("2024-03-01")}
    state_by_symbol = {
        "DUE": fetched_state | {"next_update": AS_OF},
        "LATER": fetched_state | {"next_update": utc("2024-04-01")},
        "NEW": {"delisted": False},
    }
    for batch_id, symbol in enumerate(state_by_symbol):
        row = state_by_symbol[symbol] | {"symbol": symbol}
        landing.add(
            tables.SYNC_STATE, [row | {"dataset": "history"}, row | {"dataset": "news"}]
        )
        landing.add(
            tables.BAR_FEED,
            daily_fetch(batch_id, symbol, {"2024-03-14": 1.0, "never": 2.0}),
        )
        landing.add(
            tables.NEWS_FEED,
            make_fetch(10 + batch_id, symbol, [make_article(f"about {symbol}")]),
        )
    landing.add(tables.STORE_FILES, [make_stored_file("news/D/DUE.csv", ",id\n")])
    return landing


def test_nightly_run_resumes_after_partial_failure(night, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    state_before = night.stored(tables.SYNC_STATE)
    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="spider_news"
    ):
        patch.setitem(
            refreshes.REFRESHES,
            "news",
            refreshes.REFRESHES["news"]._replace(merge=fail),
        )
        night.run(operations.nightly_run, as_of=AS_OF)
    assert {("spider_history", "success"), ("spider_news", "failed")} <= set(
        get_task_statuses(night)
    )
    assert night.stored(tables.SYNC_STATE) == state_before

    def fail_after_writing(*args):
        record_state(*args)
        fail()

    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="processor_reschedule"
    ):
        patch.setattr(nightly, "record_state", fail_after_writing)
        night.run(operations.nightly_run, as_of=AS_OF)
    assert night.stored(tables.SYNC_STATE) != state_before

    for _ in range(2):
        night.run(operations.nightly_run, as_of=AS_OF)
        assert night.stored(tables.DAILY_BARS, "symbol") == [("DUE",)]
        assert night.stored(tables.REJECTED_DAILY_BARS, "symbol") == [("DUE",)]
        assert night.stored(tables.NEWS_ARTICLES, "id") == [("about DUE",)]
        assert night.stored(tables.SYNC_STATE, *STATE_COLUMNS) == [
            ("DUE", "history", True, utc("2024-03-14"), AS_OF, AS_OF),
            ("DUE", "news", True, None, AS_OF, AS_OF),
            ("LATER", "history", None, None, utc("2024-03-01"), utc("2024-04-01")),
            ("LATER", "news", None, None, utc("2024-03-01"), utc("2024-04-01")),
            ("NEW", "history", None, None, None, AS_OF),
            ("NEW", "news", None, None, None, AS_OF),
        ]
        assert list_backup_folders(night, "files/2024/03/16/*/dataset=*") == [
            "dataset=news"
        ]
        assert list_backup_folders(night, "tables/2024/03/16/*") == [
            "news_articles",
            "symbols",
            "sync_state",
            "task_events",
        ]
    task_statuses = get_task_statuses(night)
    assert [task for task, status in task_statuses if status != "success"] == [
        "processor_reschedule",
        "spider_news",
    ]
    assert len(task_statuses) == len(set(task_statuses)) == 15


def test_manual_run_refreshes_symbols_matching_rule(night):
    night.run(
        operations.refresh_selected_symbols,
        as_of=AS_OF,
        dataset="news",
        rule="symbol <> 'DUE'",
        limit=1,
    )
    assert night.stored(tables.NEWS_LINKS, "symbol") == [("LATER",)]
    assert ("LATER", "news", AS_OF) in night.stored(
        tables.SYNC_STATE, "symbol", "dataset", "last_update"
    )
    assert get_task_statuses(night) == [("spider_news", "success")]


def test_same_day_backup_adds_only_files_changed_after_watermark(landing):
    morning = utc("2024-03-16 06:00")
    evening = utc("2024-03-16 18:00")
    landing.add(
        tables.STORE_FILES, [make_stored_file("history/A/A.parquet", b"\0\xff")]
    )
    landing.add(tables.STORE_FILES, [make_stored_file("watch/list_1.txt", "A")])
    landing.run(operations.backup_changed_files, as_of=morning)
    landing.add(
        tables.STORE_FILES,
        [make_stored_file("info/at_the_mark", "x", "2024-03-16 06:00")],
    )
    landing.add(
        tables.STORE_FILES, [make_stored_file("news/empty", "", "2024-03-16 06:00:01")]
    )
    assert values(
        landing.run(operations.backup_changed_files, as_of=evening), "path"
    ) == [("news/empty",)]
    assert landing.run(operations.backup_changed_files, as_of=evening).isEmpty()
    assert list_backup_folders(landing, "files/2024/03/16/*/dataset=*") == [
        "dataset=history",
        "dataset=news",
    ]
    assert collect_restored_files(landing) == [
        ("history/A/A.parquet", b"\0\xff"),
        ("news/empty", b""),
    ]
    assert collect_restored_files(landing, morning) == [
        ("history/A/A.parquet", b"\0\xff")
    ]


def test_failed_backup_leaves_no_files_and_does_not_advance_watermark(
    landing, monkeypatch
):
    def failing_changed_files(files_df, watermark):
        return changed_files(files_df, watermark).withColumn(
            "content", F.raise_error("made-up failure").cast("binary")
        )

    landing.add(tables.STORE_FILES, [make_stored_file("history/A/A.parquet", "x")])
    monkeypatch.setattr(backup, "changed_files", failing_changed_files)
    with pytest.raises(ExceptionGroup):
        landing.run(operations.backup_changed_files)
    assert list_backup_folders(landing, "files/*/*/*/*") == []
    assert get_task_statuses(landing) == [("backup_stock", "failed")]
    assert backup.get_backup_watermark(landing.lake()) is None


def test_snapshots_match_source_tables(spark, awkward_dir, tmp_path):
    operations.snapshot_tables(
        spark, awkward_dir, as_of=AS_OF, backup_dir=str(tmp_path)
    )
    for table in backup.SNAPSHOT_TABLES:
        source_df = spark.read.parquet(f"{awkward_dir}/{table.name}.parquet")
        restored_df = Backups(spark, str(tmp_path)).restore_table(table.name, AS_OF)
        assert (restored_df.schema, values(restored_df)) == (
            source_df.schema,
            values(source_df),
        )


def test_corrupt_table_does_not_affect_other_or_earlier_snapshots(landing):
    landing.add(tables.SYMBOLS, [{"symbol": "A"}])
    landing.run(operations.snapshot_tables, as_of=utc("2024-03-09"))
    # Simulate a corrupt Parquet file.
    Path(landing.data_dir, "news_feed.parquet", "part-99999.parquet").write_bytes(
        b"not a table"
    )
    assert values(
        landing.run(operations.snapshot_tables, as_of=AS_OF),
        "table_name",
        "row_count",
        "status",
    ) == [
        ("news_feed", None, "failed"),
        ("symbols", 1, "success"),
        ("sync_state", 0, "success"),
        ("task_events", 0, "success"),
    ]
    assert list_backup_folders(landing, "tables/2024/03/16/*") == [
        "symbols",
        "sync_state",
        "task_events",
    ]
    assert len(list_backup_folders(landing, "tables/2024/03/09/*")) == 4
