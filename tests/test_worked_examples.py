"""Small test cases with hand-calculated expected results, covering ties, nulls and boundary values."""

import json
from datetime import date, timedelta

from marketlake.plans import (
    analytics,
    bars,
    companies,
    currencies,
    fundamentals,
    news,
    operations,
    quality,
    state,
)
from marketlake.sources import tables
from tests.landing import (
    ALL_COLUMNS,
    FETCHED_AT,
    INFINITY,
    NAN,
    make_article,
    daily_fetch,
    make_fetch,
    make_stored_file,
    utc,
    values,
)

AS_OF = utc("2024-03-16")
NEW_YORK_SYMBOL = {"symbol": "A", "exchange_tz": "America/New_York"}


def march(day: int) -> date:
    return date(2024, 3, day)


def make_daily_bars(
    symbol: str, closes: dict[int, float | None], **common_fields: object
) -> list[dict]:
    return [
        {"symbol": symbol, "bar_date": march(day), "close": close, **common_fields}
        for day, close in closes.items()
    ]


def rows(columns: str, *records: tuple, **common_fields: object) -> list[dict]:
    return [
        common_fields | dict(zip(columns.split(), row, strict=True)) for row in records
    ]


def make_statement_cells(
    batch_id: int, statement_type: str, *cells: tuple, **common_fields: object
) -> list[dict]:
    return make_fetch(
        batch_id,
        "A",
        rows("row_label col_label value", *cells),
        statement=statement_type,
        frequency="quarterly",
        **common_fields,
    )


def test_price_panel_forward_fills_on_exchange_trading_days(landing):
    landing.add(
        tables.SYMBOLS, rows("symbol exchange", ("A", "X"), ("B", "X"), ("C", None))
    )
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("A", {4: 2.0, 6: 0.0, 8: 3.0}),
        make_daily_bars("B", {1: NAN, 5: None, 11: -1.0}),
    )
    landing.add(tables.DAILY_BARS, make_daily_bars("C", {7: 1.0}))
    assert values(landing.run(analytics.aligned_price_panel)) == [
        ("A", march(4), "X", 2.0, march(4), False),
        ("A", march(5), "X", 2.0, march(4), True),
        ("A", march(6), "X", 2.0, march(4), True),
        ("A", march(8), "X", 3.0, march(8), False),
    ]


def test_tying_all_time_high_is_not_flagged_as_new_high(landing):
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("A", {1: 0.0, 4: 4.0, 5: 4.0, 6: 1.0, 7: INFINITY}),
        make_daily_bars("A", {8: 4.0}, high=8.0),
    )
    assert values(landing.run(analytics.all_time_extremes).drop("symbol")) == [
        (march(1), None, None, False, None),
        (march(4), 4.0, 4.0, False, 0.0),
        (march(5), 4.0, 4.0, False, 0.0),
        (march(6), 4.0, 1.0, False, -0.75),
        (march(7), 4.0, 1.0, False, None),
        (march(8), 8.0, 1.0, True, -0.5),
    ]


def test_rolling_stats_require_twenty_valid_bars_or_returns(landing):
    doubling_closes = {day: 2.0 ** (day - 2) for day in range(2, 23)}
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("A", {1: 0.0}, volume=999),
        make_daily_bars("A", doubling_closes, volume=10),
    )
    result = values(landing.run(analytics.rolling_return_stats).drop("symbol", "price"))
    assert [result[0], *result[18:]] == [
        (march(2), None, None, None, None),
        (march(20), 1.0, None, None, None),
        (march(21), 1.0, (2**20 - 1) / 20, 10.0, None),
        (march(22), 1.0, (2**21 - 2) / 20, 10.0, 0.0),
    ]


def test_sector_leaders_break_ties_by_symbol_and_require_previous_month(landing):
    closes = {"b": 3.0, "B": 3.0, "C": 2.0, "D": 1.0, "NO SECTOR": 9.0}
    landing.add(
        tables.SYMBOLS,
        [
            {"symbol": s, "sector": "" if " " in s else "Energy"}
            for s in [*closes, "GAP"]
        ],
    )
    landing.add(
        tables.DAILY_BARS,
        *(
            make_daily_bars(s, {1: 7.0, 15: close})
            for s, close in {**closes, "GAP": 9.0}.items()
        ),
    )
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": s, "bar_date": date(2024, 2, 29), "close": 1.0} for s in closes],
    )
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": "GAP", "bar_date": date(2024, 1, 31), "close": 1.0}],
    )
    assert values(landing.run(analytics.sector_leaders)) == [
        ("Energy", march(1), rank, symbol, monthly_return, 4, 1.5)
        for rank, symbol, monthly_return in [
            (1, "B", 2.0),
            (2, "b", 2.0),
            (3, "C", 1.0),
            (4, "D", 0.0),
        ]
    ]


def test_momentum_keeps_a_symbol_that_stops_trading_and_breaks_ties_by_symbol(landing):
    prices = {"A": [1, 1, 1, 2, 4, 2], "B": [1, 1, 1, 2], "C": [1, 4, 1, 1, 2, 6]}
    for symbol, series in prices.items():
        monthly_closes = (
            (date(2023, month, 28), float(close))
            for month, close in enumerate(series, start=1)
        )
        landing.add(
            tables.DAILY_BARS, rows("bar_date close", *monthly_closes, symbol=symbol)
        )
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    assert values(landing.run(analytics.backtest_momentum)) == [
        (may, 1, 1, 1, 1.0, 2.0),
        (may, 2, 1, 1, 1.0, 2.0),
        (may, 4, 1, 1, 0.0, 1.0),
        (june, 1, 1, 0, 2.0, 6.0),
        (june, 3, 1, 1, -0.5, 0.5),
    ]


def test_minute_request_range_includes_start_and_excludes_end(landing):
    times = [
        "2024-03-12 09:59:00",
        "2024-03-12 10:00:00",
        "2024-03-15 23:59:00",
        "2024-03-16 00:00:00",
    ]
    minute_bars = [{"bar_time": f"{time}+00:00"} for time in times]
    landing.add(tables.SYMBOLS, [{"symbol": "A"}])
    landing.add(tables.MINUTE_BARS, [{"symbol": "A", "seq": 0, "ts": utc(times[1])}])
    landing.add(
        tables.BAR_FEED,
        make_fetch(1, "A", minute_bars, dataset="minute_history", close=1.0),
    )
    landing.add(
        tables.BAR_FEED,
        make_fetch(2, "A", minute_bars[:2], dataset="minute_history", close=NAN),
    )
    result_df = landing.run(bars.answer_minute_requests, as_of=AS_OF)
    assert values(result_df, "ts", "close", "batch_id") == [
        (utc(times[1]), None, 2),
        (utc(times[2]), 1.0, 1),
    ]


def test_request_counts_distinct_timestamps_in_latest_attempt_range(landing):
    ten_am = utc("2024-03-12 10:00")
    eleven_am = utc("2024-03-12 11:00")
    times = [
        ("2024-03-12 10:00:00+00:00",),
        ("2024-03-12 18:00:00+08:00",),
        ("NaT",),
        ("2024-03-12 11:00:00+00:00",),
    ]
    attempts = [
        (1, 1, None, ten_am),
        (1, 2, ten_am, eleven_am),
        (2, 1, None, None),
        (3, 1, None, ten_am),
    ]
    landing.add(
        tables.BAR_FEED, make_fetch(9, "A", rows("bar_time", *times), dataset="history")
    )
    landing.add(
        tables.FETCH_LOG,
        rows(
            "batch_id attempt range_start range_end",
            *attempts,
            symbol="A",
            dataset="history",
        ),
    )
    assert values(
        landing.run(bars.match_requests_to_bars).drop("symbol", "dataset")
    ) == [
        (1, 1, ten_am, ten_am),
        (2, 2, ten_am, eleven_am),
        (3, 0, None, None),
    ]


def test_adjusted_close_applies_only_dividends_below_previous_close(landing):
    history = [
        (1, 8.0, 6.0, 1.0),
        (4, 8.0, None, NAN),
        (5, 0.0, None, 1.0),
        (6, 4.0, NAN, 2.0),
        (7, 5.0, 5.004, 4.0),
    ]
    daily_bars = ((march(day), *bar) for day, *bar in history)
    landing.add(
        tables.DAILY_BARS,
        rows("bar_date close adj_close dividends", *daily_bars, symbol="A"),
    )
    assert values(landing.run(bars.rebuild_adjusted_close).drop("symbol")) == [
        (march(1), 6.0, 6.0, False),
        (march(4), 8.0, 6.0, True),
        (march(6), 4.0, 4.0, False),
        (march(7), 5.004, 5.0, False),
    ]


def test_heavy_hitter_threshold_is_inclusive(landing):
    row_counts = {"BIG": 1_496, "EDGE": 3, "SMALL": 1}
    landing.add(
        tables.BAR_FEED,
        *(
            make_fetch(count, symbol, [{}], dataset="history") * count
            for symbol, count in row_counts.items()
        ),
    )
    assert values(landing.run(quality.approx_heavy_symbols)) == [
        ("history", "BIG", 1_500, 1_496),
        ("history", "EDGE", 1_500, 3),
    ]


def test_coverage_drift_detects_each_drift_type(landing):
    midnight = utc("2024-03-05")
    sync_states = [
        ("A", True, midnight),
        ("AHEAD", True, AS_OF),
        ("EMPTY", True, None),
        ("OK", True, midnight),
    ]
    landing.add(tables.SYMBOLS, [NEW_YORK_SYMBOL])
    landing.add(
        tables.SYNC_STATE,
        rows(
            "symbol record last_day",
            *sync_states,
            ("UNSURE", None, midnight),
            dataset="history",
        ),
    )
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("EMPTY", {5: NAN}),
        *(make_daily_bars(s, {5: 0.0}) for s in ("A", "AHEAD", "NEW", "OK", "UNSURE")),
    )
    assert values(landing.run(quality.coverage_drift)) == [
        ("A", "STATE BEHIND", march(4), march(5)),
        ("AHEAD", "STATE AHEAD", march(16), march(5)),
        ("EMPTY", "NO BARS", None, None),
        ("NEW", "NO STATE", None, march(5)),
        ("UNSURE", "NOT RECORDED", march(5), march(5)),
    ]


def test_history_profile_skips_empty_bars_and_counts_negative_bars(landing):
    bar_fields = {"open": 1.0, "high": 1.0, "low": 1.0, "dividends": 0.0}
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("A", {1: NAN, 6: 3.0}),
        make_daily_bars("A", {4: -1.0}, volume=2, **bar_fields),
    )
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("A", {5: 1.0}, volume=2),
        make_daily_bars("B", {1: None}),
    )
    assert values(landing.run(quality.daily_history_profile)) == [
        ("A", 4, 1, march(4), march(6), 2.0, 2.0, 0.0, True),
        ("B", 1, 0, None, None, None, None, None, False),
    ]


def test_minute_gaps_span_midnight_and_are_not_filled_by_off_grid_timestamps(landing):
    def get_timestamp(offset_minutes: float):
        return utc("2024-03-11 23:57:30") + timedelta(minutes=offset_minutes)

    landing.add(
        tables.MINUTE_BARS,
        rows(
            "seq ts",
            *enumerate([*map(get_timestamp, (0, 1, 1, 2.5, 4, 6.5)), None]),
            symbol="A",
        ),
    )
    assert values(landing.run(quality.minute_grid_gaps)) == [
        ("A", get_timestamp(2), get_timestamp(3), 2),
        ("A", get_timestamp(5), get_timestamp(6), 2),
    ]


def test_reconciliation_aggregates_latest_minute_bar_versions_by_local_date(landing):
    minute_closes = [
        ("04 15:00", 9.0),
        ("04 15:00", 1.0),
        ("05 04:58", 2.0),
        ("05 04:59", NAN),
        ("05 05:00", 3.0),
    ]
    minute_closes += [("06 15:00", 4.0), ("07 15:00", 5.0)]
    minute_bars = (
        (seq, utc(f"2024-03-{time}"), close, close)
        for seq, (time, close) in enumerate(minute_closes)
    )
    landing.add(tables.SYMBOLS, [NEW_YORK_SYMBOL])
    landing.add(
        tables.MINUTE_BARS,
        rows("seq ts high close", *minute_bars, symbol="A", volume=1),
    )
    landing.add(tables.DAILY_BARS, make_daily_bars("A", {4: 2.0, 5: 3.5, 6: NAN}))
    assert values(
        landing.run(quality.reconcile_minute_to_daily).drop("symbol", "open", "low")
    ) == [
        (march(4), 2.0, 2.0, 3, 2.0, "MATCH"),
        (march(5), 3.0, 3.0, 1, 3.5, "DIFFERENT"),
        (march(6), 4.0, 4.0, 1, None, "NO CLOSE"),
        (march(7), 5.0, 5.0, 1, None, "NO DAILY BAR"),
    ]


def test_duplicate_rows_count_as_one_defect(landing):
    raw_bars = rows(
        "bar_time adj_close volume close source_columns",
        ("NaT", " -1 ", -1, NAN, ALL_COLUMNS[1:5]),
        ("2024-03-12 10:00:00+00:00", "-inf", 0, None, ALL_COLUMNS),
        ("2024-03-12 18:00:00+08:00", "n/a", None, -1.0, ALL_COLUMNS),
    )
    batch = make_fetch(1, "A", raw_bars, dataset="history")
    landing.add(tables.BAR_FEED, batch, batch[:1], batch[:1])
    assert values(landing.run(quality.validate_bar_feed)) == [
        (1, "A", "history", 3, 2, 1, 1, 1, 1, 2, ["Open", "Volume"])
    ]


def test_vendor_revisions_use_only_latest_finalized_version(landing):
    landing.add(
        tables.DAILY_BARS, make_daily_bars("A", {1: 1.0, 4: NAN, 5: 2.0, 15: 3.0})
    )
    landing.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2024-03-01": 9.0, "2024-03-05": NAN, "2024-03-06": 9.0}),
    )
    landing.add(
        tables.BAR_FEED, daily_fetch(2, "A", {"2024-03-01": 1.0, "2024-03-04": None})
    )
    assert values(landing.run(quality.vendor_revisions)) == [
        ("A", march(5), "close", 2.0, None, 1)
    ]


def test_due_date_summary_floors_delays_and_rounds_mean_half_up(landing):
    scheduled_states = [
        (str(hours), False, AS_OF + timedelta(hours=hours))
        for hours in (-50, 47, 48, 71)
    ]
    excluded_states = [
        ("GONE", True, AS_OF),
        ("UNSURE", None, AS_OF),
        ("UNDATED", False, None),
    ]
    landing.add(
        tables.SYNC_STATE,
        rows(
            "symbol delisted next_update",
            *scheduled_states,
            *excluded_states,
            dataset="news",
        ),
    )
    assert values(landing.run(state.due_date_summary, as_of=AS_OF)) == [
        ("news", delay, count, march(13), march(18), 1.3, 2)
        for delay, count in [(0, 1), (1, 1), (2, 2)]
    ]


def test_freshness_has_subtotals_and_one_group_for_unknown_exchanges(landing):
    listed_states = [
        ("A", None, True, utc("2024-03-15 12:00")),
        ("B", False, False, utc("2024-03-14")),
        ("C", False, None, None),
    ]
    columns = "symbol delisted record last_update"
    landing.add(tables.SYMBOLS, rows("symbol exchange", ("A", "X"), ("B", None)))
    landing.add(
        tables.SYNC_STATE,
        rows(
            columns,
            *listed_states,
            ("D", True, True, None),
            dataset="news",
            next_update=AS_OF,
        ),
    )
    landing.add(
        tables.SYNC_STATE,
        rows(columns, ("A", False, True, AS_OF), dataset="info", next_update=AS_OF),
    )
    assert values(landing.run(state.freshness_report, as_of=AS_OF)) == [
        ("all", None, None, 4, 2, 1, 3, 0.5),
        ("dataset", "info", None, 1, 1, 0, 0, 0.0),
        ("dataset", "news", None, 3, 1, 1, 3, 1.25),
        ("exchange", "info", "X", 1, 1, 0, 0, 0.0),
        ("exchange", "news", "X", 1, 1, 0, 1, 0.5),
        ("exchange", "news", None, 2, 0, 1, 2, 2.0),
    ]


def test_resume_selects_due_symbols_not_fetched_by_latest_run(landing):
    start_events = [(1, "spider_news"), (2, "spider_news"), (3, "spider_info")]
    attempts = [
        (1, 1, 1, "A", "ok"),
        (2, 1, 2, "B", "ok"),
        (3, 1, 2, "C", "error"),
        *[(3, 2, 2, "C", None)] * 2,
    ]
    landing.add(
        tables.TASK_EVENTS,
        rows(
            "task_id task_name",
            *start_events,
            event_type="start",
            event_time=FETCHED_AT,
        ),
    )
    landing.add(
        tables.TASK_EVENTS,
        rows(
            "task_id", (1,), (3,), event_type="end", event_time=AS_OF, status="success"
        ),
    )
    landing.add(
        tables.FETCH_LOG,
        rows("batch_id attempt task_id symbol outcome", *attempts, dataset="news"),
    )
    landing.add(
        tables.SYNC_STATE,
        rows(
            "symbol dataset",
            *((s, "news") for s in "ABC"),
            ("A", "info"),
            next_update=AS_OF,
        ),
    )
    landing.add(tables.SYNC_STATE, [{"symbol": "NOT DUE", "dataset": "news"}])
    assert values(landing.run(state.resume_interrupted_runs, as_of=AS_OF)) == [
        ("news", "A", 2, "running", 0),
        ("news", "C", 2, "running", 2),
    ]


def test_only_empty_fetches_with_attempts_left_are_retried(landing):
    attempts = [
        (1, 1, "LANDED", "news", "error"),
        (2, 2, "EMPTY", "news", "ok"),
        (3, 3, "SPENT", "news", "error"),
    ]
    attempts += [
        (0, 1, "SPENT", "news", "error"),
        (4, 1, "GONE", "news", None),
        (5, 1, "GONE", "history", None),
    ]
    landing.add(
        tables.FETCH_LOG, rows("batch_id attempt symbol dataset outcome", *attempts)
    )
    landing.add(tables.NEWS_FEED, make_fetch(1, "LANDED", [make_article("n1")]))
    landing.add(
        tables.SYNC_STATE,
        rows("dataset", ("news",), ("history",), symbol="GONE", delisted=True),
    )
    assert values(landing.run(state.retry_candidates)) == [
        ("EMPTY", "news", 2, 3, "ok"),
        ("GONE", "history", 5, 2, None),
    ]


def test_run_health_groups_by_start_month_and_uses_latest_end_event(landing):
    start_time = utc("2024-02-29 23:59:59")
    outcomes = [(1, "failed", 1), (1, "success", 4), (2, "failed", 7)]
    end_events = [
        (task_id, status, start_time + timedelta(seconds=duration))
        for task_id, status, duration in outcomes
    ]
    attempts = [
        (1, 1, 1, "rate_limited"),
        (1, 1, 1, "rate_limited"),
        (1, 2, 1, "ok"),
        (2, 1, 2, "ok"),
        (3, 1, 9, "ok"),
    ]
    landing.add(
        tables.TASK_EVENTS,
        rows("task_id", (1,), (2,), (3,), event_type="start", event_time=start_time),
    )
    landing.add(
        tables.TASK_EVENTS,
        rows("task_id status event_time", *end_events, event_type="end"),
    )
    landing.add(
        tables.FETCH_LOG,
        rows("batch_id attempt task_id outcome", *attempts, symbol="A"),
    )
    assert values(landing.run(operations.run_health)) == [
        (None, date(2024, 2, 1), 3, 1, 1, 5.5, 3, 1, 1)
    ]


def test_full_backup_includes_empty_files_and_excludes_non_dataset_files(landing):
    contents = {
        "history/A/A.parquet": "abc",
        "history/B/B.parquet": "",
        "news/A/A.csv": "é",
        "watch/list.txt": "A",
    }
    landing.add(
        tables.STORE_FILES, [make_stored_file(*file) for file in contents.items()]
    )
    assert values(landing.run(operations.full_backup)) == [
        ("history", 2, 3, 2),
        ("news", 1, 2, 1),
    ]


def test_fx_profile_uses_earliest_versions_and_includes_empty_series(landing):
    closes = {"2024-03-01": NAN, "2024-03-04": 1.0, "2024-03-05": 3.0}
    landing.add(
        tables.BAR_FEED,
        daily_fetch(1, "MYR=X", closes, "currency"),
        daily_fetch(3, "A=X=X", {}, "currency"),
    )
    landing.add(
        tables.BAR_FEED,
        daily_fetch(2, "MYR=X", {"2024-03-01": 9.0, "2024-03-06": 5.0}, "currency"),
    )
    assert values(landing.run(currencies.fx_profile)) == [
        ("A=X", False, 0, 0, None, None, None),
        ("MYR", False, 4, 0, march(4), march(6), 2.0),
    ]


def test_usd_conversion_uses_latest_valid_rate_as_of_bar_date(landing):
    landing.add(tables.SYMBOLS, rows("symbol currency", ("A", "MYR"), ("B", "USD")))
    landing.add(
        tables.BAR_FEED,
        daily_fetch(
            1,
            "MYR=X",
            {"2024-03-04": 4.0, "2024-03-05": 0.0, "2024-03-06": 2.0},
            "currency",
        ),
    )
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("A", {1: 8.0, 5: 8.0, 6: NAN}),
        make_daily_bars("B", {1: 8.0}),
        make_daily_bars("C", {5: 8.0}),
    )
    assert values(landing.run(currencies.prices_in_usd)) == [
        ("A", march(1), "MYR", None, None, None),
        ("A", march(5), "MYR", march(4), 4.0, 2.0),
        ("A", march(6), "MYR", march(6), 2.0, None),
        ("B", march(1), "USD", march(1), 1.0, 8.0),
        ("C", march(5), None, None, None, None),
    ]


def test_currency_staleness_uses_utc_date_of_last_update(landing):
    lines = [
        "symbol,record,last_day,last_update",
        "EDGE,True,,2024-03-11",
        "OLD,TRUE,2024-03-08,2024-03-01",
        "OLD,true,10/03/2024,2024-03-11T07:59:59+08:00",
        "OFF,false,,2020-01-01",
        "SHORT,true,2020-01-01",
    ]
    landing.add(
        tables.STORE_FILES,
        [make_stored_file("registry/currencies_1.csv", "\n".join(lines))],
    )
    stale_df = landing.run(currencies.stale_currencies, as_of=AS_OF)
    assert values(stale_df) == [("OLD", utc("2024-03-10 23:59:59"), utc("2024-03-08"))]


def test_reverting_to_earlier_values_creates_new_profile_version(landing):
    sectors = enumerate(["Energy", 7, "Energy", "energy", "Energy"], start=1)
    snapshots = rows(
        "batch_id fetched_at payload",
        *((n, utc(f"2024-03-0{n}"), json.dumps({"sector": s})) for n, s in sectors),
    )
    landing.add(
        tables.INFO_FEED, [row | {"symbol": "A"} for row in snapshots + snapshots[:1]]
    )
    assert values(
        landing.run(companies.info_change_history).drop(
            "symbol", "long_name", "industry"
        )
    ) == [
        (1, "Energy", utc("2024-03-01"), utc("2024-03-04"), 2),
        (2, "energy", utc("2024-03-04"), utc("2024-03-05"), 1),
        (3, "Energy", utc("2024-03-05"), None, 1),
    ]


def test_malformed_json_does_not_fall_back_to_older_document(landing):
    valid_json = '{"longName": "Caf\\u00e9"}'
    contents = {
        "2023/06/A/A": valid_json,
        "2023/07/A/A": valid_json[:-1],
        "2023/05/B/B": "{}",
        "2023/06/X/B": valid_json,
    }
    landing.add(
        tables.STORE_FILES,
        [
            make_stored_file(f"info/{path}.json", text)
            for path, text in contents.items()
        ],
    )
    assert values(landing.run(companies.load_info_month)) == [
        ("exact", "A", 2023, 6, True, "Café", valid_json),
        ("latest", "A", 2023, 7, False, None, None),
        ("latest", "B", 2023, 5, True, None, "{}"),
    ]


def test_watchlist_lookup_matches_delisted_but_not_lowercase_symbols(landing):
    landing.add(
        tables.SYMBOLS,
        rows("symbol name delisted", ("NA", "", True), ("b", "Lower", False)),
    )
    landing.add(
        tables.STORE_FILES, [make_stored_file("watch/list_1.txt", " na\r\n\nNA\nb")]
    )
    profiles_df = landing.run(companies.lookup_symbol_profiles)
    assert values(profiles_df, "symbol", "found", "name", "delisted") == [
        ("B", False, None, None),
        ("NA", True, "", True),
    ]


def test_news_field_census_counts_pruned_and_colliding_fields_across_versions(landing):
    landing.add(
        tables.NEWS_FEED,
        make_fetch(
            1, "A", [make_article("n1", isHosted=False, a={"0": "x"}, b="", a_0=0)]
        ),
    )
    landing.add(
        tables.NEWS_FEED,
        make_fetch(
            2,
            "B",
            [make_article("n1", a=[1, "x"]), make_article("n2"), make_article("")],
            fetched_at=AS_OF,
        ),
    )
    assert values(landing.run(news.news_field_census)) == [
        ("a_0", "number", 1, FETCHED_AT, AS_OF),
        ("a_0", "string", 1, FETCHED_AT, FETCHED_AT),
        ("id", "string", 2, FETCHED_AT, AS_OF),
        ("isHosted", "boolean", 1, FETCHED_AT, FETCHED_AT),
    ]


def test_price_reaction_skips_local_publication_date_of_first_article_version(landing):
    original_articles = [
        make_article("n1", pubDate="2024-03-06T04:59:59Z"),
        make_article("n2", pubDate="yesterday"),
    ]
    landing.add(tables.SYMBOLS, [NEW_YORK_SYMBOL])
    landing.add(
        tables.NEWS_FEED,
        make_fetch(1, "A", original_articles),
        make_fetch(2, "B", [make_article("n1", pubDate="2020-01-01T00:00:00Z")]),
    )
    landing.add(
        tables.DAILY_BARS,
        make_daily_bars("A", {1: 2.0, 4: 0.0, 5: 9.0, 6: 3.0}),
        make_daily_bars("B", {5: 1.0, 6: 1.0}),
    )
    assert values(landing.run(news.news_price_reaction)) == [
        ("A", "n1", utc("2024-03-06 04:59:59"), march(1), march(6), 0.5),
        ("B", "n1", utc("2024-03-06 04:59:59"), march(5), None, None),
    ]


def test_report_fetched_at_midnight_is_available_from_next_day(landing):
    first_fetched_at = utc("2024-03-01 12:00")
    midnight = utc("2024-03-05")
    quarter_end = date(2023, 12, 31)
    restated_cells = [
        ("2023-12-31", "Net Income", 2.0),
        ("2023-09-30", "Net Income", 9.0),
        ("2024-03-31", "Net Income", NAN),
    ]
    landing.add(
        tables.STATEMENT_FEED,
        make_statement_cells(
            1,
            "income_stmt",
            ("Net Income", "2023-12-31", 1.0),
            fetched_at=first_fetched_at,
        ),
    )
    landing.add(
        tables.STATEMENT_FEED,
        make_statement_cells(2, "income_stmt", *restated_cells, fetched_at=midnight),
    )
    landing.add(tables.DAILY_BARS, make_daily_bars("A", dict.fromkeys([1, 5, 6])))
    assert values(
        landing.run(fundamentals.point_in_time_fundamentals).drop("symbol")
    ) == [
        (march(1), None, None, None),
        (march(5), quarter_end, 1.0, first_fetched_at),
        (march(6), quarter_end, 2.0, midnight),
    ]


def test_rating_consensus_compares_only_consecutive_months(landing):
    rating_counts = [
        ("-5m", 1, 0),
        ("-3m", 1, 2),
        ("-2m", 2, 4),
        (" -1m", 1, -3),
        ("0m", None, 0),
        ("x", 5, 5),
    ]
    landing.add(
        tables.RATING_FEED,
        make_fetch(1, "A", rows("period strong_buy sell", *rating_counts)),
    )
    assert values(landing.run(fundamentals.rating_consensus).drop("symbol")) == [
        (date(2023, 10, 1), 1, 1.0, None, None),
        (date(2023, 12, 1), 3, 3.0, None, None),
        (date(2024, 1, 1), 6, 3.0, 3.0, "unchanged"),
        (date(2024, 2, 1), 1, 1.0, 3.0, "upgrade"),
        (march(1), 0, None, 1.0, None),
    ]


def test_restatements_skip_versions_with_missing_values(landing):
    for batch_id, amounts in enumerate(
        [[1.0], [5.0, 1.0], [7.0, NAN], [2.0], [1.0]], start=1
    ):
        landing.add(
            tables.STATEMENT_FEED,
            make_statement_cells(
                batch_id,
                "cash_flow",
                *(("Cash", "2023-12-31", value) for value in amounts),
            ),
        )
    restatements_df = landing.run(fundamentals.statement_restatements)
    assert values(
        restatements_df, "batch_id", "previous_batch_id", "old_value", "new_value"
    ) == [(4, 2, 1.0, 2.0), (5, 4, 2.0, 1.0)]


def test_trailing_ratios_require_exactly_four_quarters_from_latest_fetches(landing):
    quarters = [
        "2023-03-31",
        "2023-06-30",
        "2023-09-30",
        "2023-12-30",
        "2023-12-31",
        "2024-03-31",
    ]
    income_cells = [
        (item, quarter, value)
        for quarter in quarters
        for item, value in [("Total Revenue", 10.0), ("Net Income", 1.0)]
    ]
    balance_cells = [
        ("Stockholders Equity", quarters[3], 8.0),
        ("Total Debt", quarters[3], 2.0),
    ]
    balance_cells += [
        ("Stockholders Equity", quarters[5], 0.0),
        ("Total Debt", quarters[5], 2.0),
    ]
    landing.add(
        tables.STATEMENT_FEED,
        make_statement_cells(1, "income_stmt", *income_cells),
        make_statement_cells(2, "balance_sheet", *balance_cells),
    )
    landing.add(
        tables.STATEMENT_FEED,
        make_statement_cells(3, "income_stmt", ("Net Income", quarters[4], 1.0)),
    )
    assert [
        row[2:] for row in values(landing.run(fundamentals.trailing_financial_ratios))
    ] == [
        *[(None,) * 6] * 3,
        (40.0, 4.0, None, 0.1, 0.5, 0.25),
        (40.0, None, None, None, None, None),
        (40.0, None, None, None, None, None),
    ]
