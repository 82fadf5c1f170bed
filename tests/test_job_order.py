"""Tests that recovery, migration, backup and refresh jobs produce the same tables in any order."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial

import pandas as pd

from marketlake.plans import bars, currencies, news, operations, quality, transfer
from marketlake.sources import tables
from tests.landing import (
    ALL_COLUMNS,
    FETCHED_AT,
    Landing,
    make_article,
    daily_fetch,
    make_fetch,
    to_parquet_bytes,
    make_stored_file,
    utc,
    values,
)

COMPARED_TABLES = (
    tables.DAILY_BARS,
    tables.SYNC_STATE,
    tables.FX_SERIES,
    tables.FX_REGISTRY,
    tables.NEWS_LINKS,
)


def land(landing: Landing) -> None:
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(130)]
    csv_lines = [f"{day} 00:00:00+08:00,4.0,9.0,0.5" for day in days[:70]]
    files = {
        "currency/M/MYR.csv": "\n".join(
            ["Date,Close,historical_max_ohlc,historical_min_ohlc", *csv_lines]
        ),
        "history/A/A.parquet": to_parquet_bytes(
            Date=[pd.Timestamp("2020-01-02", tz="UTC")], Close=[1.0]
        ),
        "history/B/B.parquet": b"made-up damage",
        "history/C/C.parquet": to_parquet_bytes(
            Date=[pd.Timestamp("2021-01-04", tz="UTC")], Close=[1.0]
        ),
        "news/A/A.csv": ",id\n0,n1\n",
    }
    landing.add(
        tables.STORE_FILES,
        [make_stored_file(path, content) for path, content in files.items()],
    )
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "history"} for symbol in "ABC"],
    )
    landing.add(tables.NEWS_FEED, make_fetch(4, "A", [make_article("n1")]))
    landing.add(
        tables.BAR_FEED,
        *(
            daily_fetch(batch_id, symbol, {"2024-03-01": 2.0})
            for batch_id, symbol in enumerate("AB")
        ),
        daily_fetch(3, "MYR=X", dict.fromkeys(map(str, days[60:]), 5.0), "currency"),
    )


def test_tables_are_independent_of_job_order_and_preserve_historical_min_max(
    spark, tmp_path
):
    def run_jobs_and_collect(dir_name: str, job_order: str) -> list[list[tuple]]:
        landing = Landing(spark, tmp_path / dir_name)
        land(landing)
        jobs_by_step = {
            "recover": [operations.recover_damaged_series],
            "migrate": [transfer.migrate_file_store],
            "copy": [
                partial(
                    operations.backup_lake,
                    backup_dir=str(tmp_path / dir_name / "copies"),
                )
            ],
            "refresh": [
                bars.refresh_daily_bars,
                currencies.refresh_fx,
                news.refresh_news,
            ],
        }
        for job in (job for step in job_order.split() for job in jobs_by_step[step]):
            landing.run(job)
        return [
            values(landing.lake().read(table).drop("close_std"))
            for table in COMPARED_TABLES
        ]

    job_orders = [
        "refresh migrate recover copy",
        "recover copy migrate refresh",
        "migrate refresh copy recover",
    ]
    with ThreadPoolExecutor() as pool:
        baseline, *other_results = pool.map(run_jobs_and_collect, "abc", job_orders)
    assert other_results == [baseline, baseline]
    _, sync_state, fx_series, *_ = baseline
    assert [(row[4], row[6]) for row in sync_state] == [
        (utc("2020-01-02"), FETCHED_AT),
        (utc("2024-03-01"), FETCHED_AT),
        (utc("2021-01-04"), None),
    ]
    assert [row[-3:] for row in fx_series] == [(4.0, 9.0, 0.5)] * 70 + [
        (5.0, 9.0, 0.5)
    ] * 60


def test_backup_preserves_invalid_minute_bars_for_audit(landing, tmp_path):
    timestamps = {"TWICE": [FETCHED_AT, FETCHED_AT], "UNTIMED": [FETCHED_AT, None]}
    rows = [
        {"symbol": symbol, "seq": seq, "ts": ts}
        for symbol in timestamps
        for seq, ts in enumerate(timestamps[symbol])
    ]
    landing.add(
        tables.MINUTE_BARS, [row | {"source_columns": ALL_COLUMNS} for row in rows]
    )
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "minute_history"} for symbol in timestamps],
    )
    for _ in range(2):
        assert values(
            landing.run(operations.backup_lake, backup_dir=str(tmp_path / "copies"))
        ) == [(1,)]
    assert values(landing.run(quality.audit_minute_bars), "status") == [
        ("DUPLICATE",),
        ("WRONG FORMAT",),
    ]
