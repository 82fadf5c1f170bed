"""Consecutive jobs on a shared lake preserve existing data and process only new input."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from marketlake import clock, streaming
from marketlake.datasets import CADENCES, STATEMENT_DATASETS
from marketlake.plans import (
    bars,
    companies,
    currencies,
    fundamentals,
    news,
    operations,
    state,
    transfer,
)
from marketlake.plans.operations import refreshes
from marketlake.sources import lake as lake_module
from marketlake.sources import tables
from marketlake.sources.backups import Backups
from tests.landing import (
    NAN,
    make_article,
    daily_fetch,
    make_fetch,
    make_df,
    land_every_dataset,
    make_stored_file,
    utc,
    values,
)

AS_OF = utc("2024-03-16")
FEED_REFRESHES = [
    bars.refresh_daily_bars,
    bars.refresh_minute_bars,
    fundamentals.refresh_statements,
    fundamentals.refresh_annual_balance_sheets,
    fundamentals.refresh_recommendations,
    companies.refresh_company_info,
    news.refresh_news,
    currencies.refresh_fx,
]


@pytest.mark.parametrize("job", FEED_REFRESHES)
def test_refresh_writes_only_metadata_for_duplicate_files_and_nothing_without_new_files(
    landing, job
):
    def list_data_folders() -> list[list[str]]:
        metadata_tables = (tables.FEED_FILES, tables.FETCH_PARTS, tables.FEED_PROGRESS)
        lake = landing.lake()
        return [
            lake.folders(table)
            for table in tables.TABLES_BY_NAME.values()
            if table not in metadata_tables
        ]

    landing.add(
        tables.SYNC_STATE,
        [{"symbol": "A", "dataset": dataset, "record": True} for dataset in CADENCES],
    )
    land_every_dataset(landing, month=1)
    landing.run(job)
    folders_before = list_data_folders()
    land_every_dataset(landing, month=1)
    landing.run(job)
    assert list_data_folders() == folders_before
    paths_before = set(Path(landing.lake_dir).rglob("*"))
    landing.run(job)
    assert set(Path(landing.lake_dir).rglob("*")) == paths_before


def test_new_bar_rewrites_only_its_partition_and_late_fetch_is_merged(landing):
    stored_rows = [
        {"symbol": symbol, "bar_date": date(year, 1, 3)}
        for symbol in "AB"
        for year in (2023, 2024)
    ]
    landing.add(tables.DAILY_BARS, stored_rows)
    landing.run(bars.refresh_daily_bars)
    files_before = set(landing.files(tables.DAILY_BARS))
    landing.add(tables.BAR_FEED, daily_fetch(900, "A", {"2024-01-04": 2.0}))
    landing.run(bars.refresh_daily_bars)
    assert {
        path.parts[-3:-1]
        for path in files_before ^ set(landing.files(tables.DAILY_BARS))
    } == {("shard=A", "yyyy=2024")}

    old_fetch_time = {"fetched_at": AS_OF - timedelta(weeks=10)}
    late_rows = [
        row | old_fetch_time
        for row in daily_fetch(1, "A", {"2024-01-04": 1.0, "2024-01-05": 1.0})
    ]
    for chunk, expected in (
        (late_rows[:2], [(2.0,)]),
        (late_rows[2:], [(1.0,), (2.0,)]),
    ):
        landing.add(tables.BAR_FEED, chunk)
        assert (
            values(landing.run(bars.refresh_daily_bars).dropna(subset="close"), "close")
            == expected
        )


def test_consecutive_nightly_runs_persist_all_datasets(landing, tmp_path):
    landing.add(tables.SYMBOLS, [{"symbol": "A", "delisted": False}])
    landing.run(state.complete_symbol_state, as_of=utc("2024-02-01"))
    for month in (1, 2):
        land_every_dataset(landing, month)
        nightly_df = landing.run(
            operations.nightly_run,
            as_of=utc(f"2024-0{month + 1}-01"),
            backup_dir=str(tmp_path / "copies"),
        )
        assert values(nightly_df, "refreshed") == [(True,)] * 8
        lake = landing.lake()
        lake.replace(
            tables.SYNC_STATE, lake.read(tables.SYNC_STATE).drop("last_update")
        )
    expected = [(1.0,), (2.0,)]
    assert (
        landing.stored(tables.DAILY_BARS, "close")
        == landing.stored(tables.MINUTE_BARS, "close")
        == expected
    )
    assert landing.stored(tables.STATEMENTS, "statement", "value") == [
        (k, v) for k in STATEMENT_DATASETS for v in (1, 2)
    ]
    assert (
        landing.stored(tables.RECOMMENDATIONS, "buy")
        == landing.stored(tables.COMPANY_INFO, "month")
        == expected
    )
    assert (
        landing.stored(tables.NEWS_LINKS, "id")
        == landing.stored(tables.NEWS_ARTICLES, "id")
        == [("n1",), ("n2",)]
    )
    assert landing.stored(tables.SYNC_STATE, "record") == [(True,)] * 8
    restored_df = operations.restore_lake(
        landing.spark, landing.data_dir, backup_dir=str(tmp_path / "copies")
    )
    assert values(restored_df, "dataset", "row_count") == [
        (dataset, 2) for dataset in sorted(CADENCES)
    ]


def test_failed_nightly_task_is_retried_after_manual_refresh(landing, monkeypatch):
    def fail_merge(*_):
        raise OSError("made-up failure")

    landing.add(
        tables.SYNC_STATE,
        [
            {"symbol": symbol, "dataset": "news", "next_update": AS_OF}
            for symbol in "AB"
        ],
    )
    landing.add(
        tables.NEWS_FEED,
        make_fetch(1, "A", [make_article("a")]),
        make_fetch(2, "B", [make_article("b")]),
    )
    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setitem(
            refreshes.REFRESHES,
            "news",
            refreshes.REFRESHES["news"]._replace(merge=fail_merge),
        )
        landing.run(operations.nightly_run, as_of=AS_OF)
    landing.run(
        operations.refresh_selected_symbols,
        as_of=AS_OF,
        dataset="news",
        rule="symbol = 'A'",
    )
    landing.run(operations.nightly_run, as_of=AS_OF)
    assert landing.stored(tables.NEWS_ARTICLES, "id") == [("a",), ("b",)]


def test_nightly_run_promotes_news_updates_using_merged_minute_bar_counts(landing):
    future_due_at = AS_OF + timedelta(days=9)
    base_row = {"delisted": False, "last_update": utc("2024-03-01")}
    for symbol, recorded_count in {"BUSY": 5, "QUIET": 20_000}.items():
        minute_state = {
            "dataset": "minute_history",
            "minute_rows": recorded_count,
            "next_update": AS_OF,
        }
        news_state = {"dataset": "news", "next_update": future_due_at}
        landing.add(
            tables.SYNC_STATE,
            [base_row | {"symbol": symbol} | row for row in (minute_state, news_state)],
        )
    landing.add(
        tables.MINUTE_BARS,
        [
            {"symbol": "BUSY", "seq": n, "ts": AS_OF - timedelta(minutes=n)}
            for n in range(10_001)
        ],
    )
    nightly_df = landing.run(operations.nightly_run, as_of=AS_OF)
    assert values(nightly_df.filter("dataset = 'news'"), "symbol", "next_update") == [
        ("BUSY", AS_OF),
        ("QUIET", future_due_at),
    ]


def test_initial_merge_preserves_concurrent_writes(spark, landing):
    lake, table = landing.lake(), tables.NEWS_LISTS

    def make_links_df(symbol: str) -> DataFrame:
        return make_df(spark, table.schema, [(symbol, "n1")])

    def merge_with_concurrent_write(
        stored_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        lake.publish(lake.stage_merge(table, make_links_df("A"), DataFrame.union))
        return stored_df.union(incoming_df)

    lake.publish(
        lake.stage_merge(table, make_links_df("B"), merge_with_concurrent_write)
    )
    assert landing.stored(table, "symbol") == [("A",), ("B",)]
    with pytest.raises(RuntimeError, match="changed after"):
        lake.publish(
            lake.stage_merge(table, make_links_df("AA"), merge_with_concurrent_write)
        )


def test_compacts_only_partitions_over_folder_limit(spark, landing):
    lake, table = landing.lake(), tables.NEWS_LISTS
    for symbol in ("A1", "A2", "A3", "B1", "B2"):
        lake.publish(
            lake.stage_append(table, make_df(spark, table.schema, [(symbol, "n1")]))
        )
    rows_before = landing.stored(table)
    lake.publish(lake.stage_compaction(table, most=2))
    assert sorted(folder[-1] for folder in lake.folders(table)) == ["A", "B", "B"]
    assert (
        landing.stored(table) == rows_before
        and lake.stage_compaction(table, most=2) is None
    )


def test_streaming_upsert_preserves_existing_history_for_later_jobs(landing):
    landing.add(tables.DAILY_BARS, [{"symbol": "B", "bar_date": date(2023, 1, 3)}])
    landing.add(tables.BAR_FEED, daily_fetch(1, "A", {"2024-03-01": 1.0}))
    landing.run(streaming.stream_upsert_bars)
    assert values(landing.run(bars.refresh_daily_bars), "symbol") == [("A",), ("B",)]


def test_backlog_is_processed_in_bounded_micro_batches_even_if_a_fetch_is_split(
    landing, monkeypatch
):
    landing.add(tables.BAR_FEED, daily_fetch(1, "B", {"2024-03-01": 9.0}))
    landing.run(streaming.stream_upsert_bars)
    files_before = landing.files(tables.DAILY_BARS)
    first_bar, second_bar, incomplete_bar = daily_fetch(
        2, "A", {"2024-03-01": 1.0, "2024-03-04": 2.0}
    )
    for row in (first_bar, incomplete_bar, second_bar):
        landing.add(tables.BAR_FEED, [row])
    monkeypatch.setattr(lake_module, "INCREMENT_BYTES", 1)
    assert values(landing.run(streaming.stream_upsert_bars), "close") == [
        (1.0,),
        (2.0,),
        (9.0,),
    ]
    assert (
        len(list(Path(landing.lake_dir, "streams/upsert_bars/commits").glob("[0-9]*")))
        == 4
    )
    assert set(files_before) <= set(landing.files(tables.DAILY_BARS))


def test_corrected_minute_bar_rewrites_five_minute_bars_only_for_its_day(landing):
    def make_minute_fetch(batch_id: int, times: list[str], close: float) -> list[dict]:
        rows = [{"bar_time": f"2024-03-{time}:00+00:00"} for time in times]
        return make_fetch(batch_id, "A", rows, dataset="minute_history", close=close)

    landing.add(
        tables.BAR_FEED, make_minute_fetch(1, ["12 10:00", "13 10:00", "13 10:05"], 1.0)
    )
    landing.run(streaming.stream_five_minute_bars)
    files_before = set(landing.files(tables.FIVE_MINUTE_BARS))
    landing.add(tables.BAR_FEED, make_minute_fetch(2, ["13 10:00"], 2.0))
    resampled_df = landing.run(streaming.stream_five_minute_bars)
    assert [close for _, close in values(resampled_df, "window_start", "close")] == [
        1.0,
        2.0,
        1.0,
    ]
    assert {
        path.parent.name
        for path in files_before & set(landing.files(tables.FIVE_MINUTE_BARS))
    } == {"day=2024-03-12"}


@pytest.mark.parametrize(
    "first_job", [bars.refresh_minute_bars, transfer.migrate_file_store]
)
def test_stored_minute_bars_are_cleaned_regardless_of_which_job_publishes_first(
    landing, first_job
):
    stored_bars = [(None, 1.0), (AS_OF, 2.0), (AS_OF, NAN)]
    landing.add(
        tables.MINUTE_BARS,
        [
            {"symbol": "A", "seq": n, "ts": ts, "close": c}
            for n, (ts, c) in enumerate(stored_bars)
        ],
    )
    landing.run(first_job)
    assert values(landing.run(bars.refresh_minute_bars), "ts", "close") == [
        (AS_OF, None)
    ]
    assert landing.stored(tables.REJECTED_STORED_MINUTES, "close", "reason") == [
        (1.0, "no time")
    ]


def test_state_migration_imports_due_dates_and_preserves_other_rows_and_values(landing):
    base_row = {"symbol": "A", "next_update": AS_OF, "check_status": "GOOD"}
    landing.add(
        tables.SYNC_STATE,
        [base_row | {"dataset": dataset} for dataset in ("history", "info", "news")],
    )
    export_tsv = (
        "symbol\thistory_record\tinfo_record\tinfo_next_update\tinfo_next_check\n"
    )
    export_tsv += "A\tTrue\tFalse\t2024-04-01 08:00:00\t2024-05-01 08:00:00\n"
    landing.add(
        tables.STORE_FILES, [make_stored_file("registry/symbol_1.tsv", export_tsv)]
    )
    landing.run(transfer.migrate_wide_state)
    assert landing.stored(
        tables.SYNC_STATE,
        "dataset",
        "record",
        "next_update",
        "next_check",
        "check_status",
    ) == [
        ("history", True, AS_OF, None, "GOOD"),
        ("info", False, utc("2024-04-01"), utc("2024-05-01"), "GOOD"),
        ("news", None, AS_OF, None, "GOOD"),
    ]


def test_registered_symbol_becomes_due_for_all_datasets(landing):
    landing.add(tables.STORE_FILES, [make_stored_file("register/list_1.txt", "new")])
    landing.run(companies.register_symbols)
    assert (
        values(landing.run(state.complete_symbol_state), "added")
        == [(False,)] + [(True,)] * 7
    )
    assert values(landing.run(state.complete_symbol_state), "added") == [(False,)] * 8
    assert values(landing.run(state.due_symbols), "dataset") == [
        (dataset,) for dataset in sorted(CADENCES)
    ]


def test_full_backup_to_another_directory_does_not_affect_incremental_backups(
    landing, tmp_path
):
    landing.add(tables.STORE_FILES, [make_stored_file("history/A/A.parquet", "x")])
    landing.run(operations.full_backup, backup_dir=str(tmp_path / "drill"))
    assert values(landing.run(operations.backup_changed_files), "path") == [
        ("history/A/A.parquet",)
    ]


def test_second_snapshot_on_same_day_creates_new_copy(landing):
    for expected_count, symbol in enumerate("AB", start=1):
        landing.add(tables.SYMBOLS, [{"symbol": symbol}])
        assert ("symbols", expected_count) in values(
            landing.run(operations.snapshot_tables, as_of=AS_OF),
            "table_name",
            "row_count",
        )
    assert (
        Backups(landing.spark, f"{landing.lake_dir}/backup")
        .restore_table("symbols", AS_OF)
        .count()
        == 2
    )
    assert (
        landing.spark.read.parquet(
            f"{landing.lake_dir}/backup/tables/2024/03/16/symbols"
        ).count()
        == 1
    )


def test_job_defaults_to_current_time_without_as_of_or_pinned_clock(
    landing, monkeypatch
):
    monkeypatch.setattr(clock, "_pinned", None)
    landing.add(tables.SYNC_STATE, [{"symbol": "A", "dataset": "news"}])
    started_at = clock.now()
    ((due_at,),) = values(landing.run(state.promote_active_symbols), "next_update")
    assert AS_OF < started_at <= due_at <= clock.now()
