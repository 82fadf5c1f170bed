"""Tests for the lake tables written by the bar refresh, repair and audit jobs."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from marketlake.plans import bars, currencies, fetches, quality
from marketlake.sources import tables
from tests.landing import (
    ALL_COLUMNS,
    FETCHED_AT,
    daily_fetch,
    make_fetch,
    make_stored_file,
    utc,
    values,
)

AS_OF = utc("2024-03-16")
COVERAGE_COLUMNS = ("symbol", "record", "first_day", "last_day", "last_update")


def march(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture
def market(landing):
    landing.add(
        tables.SYMBOLS,
        [{"symbol": "A", "exchange_tz": "America/New_York"}, {"symbol": "B"}],
    )
    landing.add(
        tables.SYNC_STATE, [{"symbol": symbol, "dataset": "history"} for symbol in "AB"]
    )
    stored = [("A", 1, 10.0, 9.0), ("A", 4, 11.0, None), ("B", 1, 0.0, None)]
    landing.add(
        tables.DAILY_BARS,
        [
            {"symbol": s, "bar_date": march(day), "close": close, "adj_close": adj}
            for s, day, close, adj in stored
        ],
    )
    return landing


def read_closes(landing) -> list[tuple]:
    return [
        (s, day.day, close)
        for s, day, close in landing.stored(
            tables.DAILY_BARS, "symbol", "bar_date", "close"
        )
    ]


def test_refresh_upserts_bars_quarantines_invalid_rows_and_records_coverage(market):
    invalid_fetch = make_fetch(
        2,
        "A",
        [{"bar_time": "NaT"}, {"bar_time": "2024-03-15 00:00:00-04:00"}],
        dataset="history",
    )
    market.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2024-03-04": None, "2024-03-11": 13.0}),
        invalid_fetch,
        invalid_fetch,
    )
    for _ in range(2):
        market.run(bars.refresh_daily_bars)
        assert read_closes(market) == [
            ("A", 1, 10.0),
            ("A", 4, None),
            ("A", 11, 13.0),
            ("B", 1, 0.0),
        ]
        assert market.stored(tables.REJECTED_DAILY_BARS, "bar_time", "reason") == [
            ("NaT", "unreadable bar_time")
        ]
        assert market.stored(tables.SYNC_STATE, *COVERAGE_COLUMNS) == [
            ("A", True, utc("2024-03-01 05:00"), utc("2024-03-11 04:00"), FETCHED_AT),
            ("B", None, None, None, None),
        ]
    files = market.files(tables.DAILY_BARS)
    assert {path.parts[-3:-1] for path in files} == {
        ("shard=A", "yyyy=2024"),
        ("shard=B", "yyyy=2024"),
    }
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_empty_feed_does_not_rewrite_files(market):
    market.run(bars.refresh_daily_bars)
    files = market.files(tables.DAILY_BARS)
    market.run(bars.refresh_daily_bars)
    assert market.files(tables.DAILY_BARS) == files
    assert read_closes(market) == [("A", 1, 10.0), ("A", 4, 11.0), ("B", 1, 0.0)]


def test_rerun_recovers_from_failure_between_data_and_state_writes(market, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    market.add(tables.BAR_FEED, daily_fetch(1, "A", {"2024-03-05": 12.0}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fetches, "stage_state", raise_interrupted)
        market.run(bars.refresh_daily_bars)
    merged = read_closes(market)
    assert ("A", 5, 12.0) in merged
    assert market.stored(tables.SYNC_STATE, "record") == [(None,), (None,)]
    market.run(bars.refresh_daily_bars)
    assert read_closes(market) == merged
    assert market.stored(tables.SYNC_STATE, "record") == [(True,), (None,)]


def test_minute_refresh_drops_only_incomplete_bar(landing):
    def make_minute_bars(day: int) -> list[dict]:
        bar = {"close": 1.0, "source_columns": ["Close"]}
        return [
            bar | {"bar_time": f"2024-03-{day} 09:{minute}:00-04:00"}
            for minute in (30, 31, 32)
        ]

    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "minute_history"} for symbol in "AB"],
    )
    landing.add(
        tables.BAR_FEED,
        make_fetch(1, "A", make_minute_bars(15), dataset="minute_history"),
        make_fetch(2, "B", make_minute_bars(14), dataset="minute_history"),
    )
    landing.run(bars.refresh_minute_bars)
    assert landing.stored(tables.MINUTE_BARS, "source_columns") == [(["Close"],)] * 5
    assert landing.stored(tables.SYNC_STATE, "symbol", "minute_rows", "last_day") == [
        ("A", 2, utc("2024-03-15 13:31")),
        ("B", 3, utc("2024-03-14 13:32")),
    ]


def test_backfill_updates_only_watched_symbols_from_resume_point(market):
    market.add(tables.STORE_FILES, [make_stored_file("watch/list_1.txt", " a \n\nA\n")])
    market.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2024-03-01": 1.0, "2024-03-04": 2.0, "2024-03-05": 3.0}),
        daily_fetch(2, "B", {"2024-03-01": 4.0}),
    )
    assert values(market.run(bars.backfill_watched_symbols)) == [
        ("A", march(4), 1, 1, 3)
    ]
    assert read_closes(market) == [
        ("A", 1, 10.0),
        ("A", 4, 2.0),
        ("A", 5, 3.0),
        ("B", 1, 0.0),
    ]
    assert market.stored(tables.SYNC_STATE, "symbol", "last_day") == [
        ("A", utc("2024-03-05 05:00")),
        ("B", None),
    ]


def test_repair_replaces_only_zero_close_bars(market):
    market.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2024-03-01": 1.0}),
        daily_fetch(2, "B", {"2024-03-01": 4.0, "2024-03-04": 5.0}),
    )
    market.run(bars.repair_zero_close)
    assert read_closes(market) == [("A", 1, 10.0), ("A", 4, 11.0), ("B", 1, 4.0)]
    assert market.stored(tables.ZERO_CLOSE_REQUESTS) == [
        ("B", "history", utc("2024-03-01"), utc("2024-03-02"))
    ]


def test_fetch_planning_writes_requests(market):
    market.add(
        tables.MINUTE_BARS, [{"symbol": "A", "seq": 0, "ts": utc("2024-03-12 15:00")}]
    )
    market.run(bars.plan_daily_fetches)
    market.run(bars.plan_minute_fetches, as_of=AS_OF)
    assert market.stored(tables.DAILY_REQUESTS) == [
        ("A", "history", utc("2024-03-04 05:00"), None),
        ("B", "history", utc("2024-03-01"), None),
    ]
    assert market.stored(tables.MINUTE_REQUESTS) == [
        ("A", "minute_history", utc("2024-03-12 15:00"), AS_OF),
        ("B", "minute_history", utc("2024-03-08"), AS_OF),
    ]
    market.run(bars.plan_daily_fetches, full_reload=True)
    assert market.stored(tables.DAILY_REQUESTS, "range_start") == [(None,), (None,)]


@pytest.mark.parametrize("job", [bars.resample_daily_bars, bars.resample_minute_bars])
def test_resample_rejects_unknown_interval(landing, job):
    with pytest.raises(ValueError, match="cannot resample"):
        landing.run(job, intervals=["7m"])


def test_resample_returns_null_on_volume_overflow(landing):
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": "A", "bar_date": march(day), "volume": -(2**63)} for day in (4, 5)],
    )
    assert values(
        landing.run(bars.resample_daily_bars, intervals=["1wk"]), "volume", "bar_count"
    ) == [(None, 2)]


def test_audit_records_first_failing_check(landing):
    def make_series(
        symbol: str, offsets: list[int | None], **overrides: object
    ) -> list[dict]:
        timestamps = [
            None if offset is None else AS_OF + timedelta(minutes=offset)
            for offset in offsets
        ]
        bar = {
            "symbol": symbol,
            "source_columns": ALL_COLUMNS,
            "close": -1.0,
            **overrides,
        }
        return [bar | {"seq": seq, "ts": ts} for seq, ts in enumerate(timestamps)]

    # Each symbol is named after its expected audit status.
    stored = [
        *make_series("WRONG FORMAT", [0, None, 9]),
        *make_series("MISSING", [0, 2, 2, 9], volume=-1),
        *make_series("DUPLICATE", [0, 1, 1], source_columns=None),
        *make_series("MISSING COL", [0], source_columns=["Close"], adj_close=-1.0),
        *make_series("INVALID PRICE", [0], adj_close=-1.0, volume=-1),
        *make_series("INVALID VOLUME", [0], volume=-1),
        *make_series("GOOD", [0, 1]),
    ]
    statuses = sorted({"DAMAGED", *(bar["symbol"] for bar in stored)})
    landing.add(tables.MINUTE_BARS, stored)
    state = {"dataset": "minute_history", "minute_rows": 7}
    landing.add(tables.SYNC_STATE, [state | {"symbol": name} for name in statuses])
    landing.run(quality.audit_minute_bars, as_of=AS_OF)
    assert landing.stored(
        tables.SYNC_STATE, "symbol", "check_status", "last_check", "minute_rows"
    ) == [(name, name, AS_OF, 7) for name in statuses]
    first_missing = dict(
        landing.stored(tables.MINUTE_AUDIT, "symbol", "first_missing")
    )["MISSING"]
    assert [ts.minute for ts in first_missing] == [1, 3, 4, 5, 6]
    assert landing.stored(tables.TASK_EVENTS, "event_type", "status") == [
        ("end", "success"),
        ("start", "running"),
    ]


def test_session_audit_ignores_overnight_gaps_and_unselected_symbols(landing):
    offsets_by_symbol = {
        "WHOLE": [0, 1, 1440, 1441],
        "HOLED": [0, 3, 1440, 1450],
        "SKIPPED": [0, 9],
    }
    for symbol, offsets in offsets_by_symbol.items():
        landing.add(
            tables.SYNC_STATE, [{"symbol": symbol, "dataset": "minute_history"}]
        )
        bar = {"symbol": symbol, "source_columns": ALL_COLUMNS}
        landing.add(
            tables.MINUTE_BARS,
            [bar | {"seq": n, "ts": AS_OF + timedelta(minutes=n)} for n in offsets],
        )
    landing.run(
        quality.audit_minute_bars, sessions_only=True, rule="symbol <> 'SKIPPED'"
    )
    assert landing.stored(tables.MINUTE_AUDIT) == [
        (
            "HOLED",
            "MISSING",
            4,
            11,
            [AS_OF + timedelta(minutes=offset) for offset in (1, 2, 1441, 1442, 1443)],
        ),
        ("WHOLE", "GOOD", 4, 0, []),
    ]


def test_fx_series_is_written_once_backfill_reaches_minimum_length(landing):
    closes = {
        str(date(2023, 6, 1) + timedelta(days=offset)): 4.0 for offset in range(100)
    }
    landing.add(tables.BAR_FEED, daily_fetch(1, "MYR=X", closes, "currency"))
    assert landing.run(currencies.refresh_fx).isEmpty()
    assert landing.stored(tables.FX_REGISTRY, "currency", "record", "row_count") == [
        ("MYR", False, 100)
    ]

    landing.add(
        tables.BAR_FEED,
        daily_fetch(2, "MYR=X", {"2023-05-31": 5.0, "2023-06-01": 9.0}, "currency"),
    )
    series = landing.run(currencies.refresh_fx)
    assert values(series, "close", "running_high") == [(4.0, 5.0)] * 100 + [(5.0, 5.0)]
    assert landing.stored(tables.FX_REGISTRY, "record", "row_count", "last_update") == [
        (True, 101, FETCHED_AT)
    ]
    (output_file,) = landing.files(tables.FX_SERIES)
    assert output_file.parent.name == "shard=M"
    assert output_file.read_text().startswith(
        "currency,bar_date,open,high,low,close,running_high,running_low\n"
    )
