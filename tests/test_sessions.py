"""Tests for trading sessions inferred from a small dataset spanning a holiday and the start of daylight saving time."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from marketlake.plans import bars, quality
from marketlake.sources import tables
from tests.landing import ALL_COLUMNS, make_fetch, utc, values

# Sessions open at 09:30 New York time. March 11 is a simulated holiday, and DST started on March 10.
SESSION_OPENS = {
    7: utc("2024-03-07 14:30"),
    8: utc("2024-03-08 14:30"),
    12: utc("2024-03-12 13:30"),
}
WHOLE = range(5)
TRADED_MINUTES = {
    "FULL": {7: WHOLE, 8: WHOLE, 12: WHOLE},
    "LOST": {7: WHOLE, 12: WHOLE},
    "NEW": {12: WHOLE},
    "SHORT": {7: [2, 3, 4], 8: [0, 0.5, 4], 12: [0]},
    "UNLISTED": {7: [-60, 0]},
}


@pytest.fixture
def market(landing):
    timezones = {
        "FULL": "America/New_York",
        "LOST": "Pacific/Auckland",
        "NEW": "Mars/Olympus",
        "SHORT": "Mars/Olympus",
    }
    landing.add(
        tables.SYMBOLS,
        [
            {"symbol": name, "exchange": "X", "exchange_tz": timezones[name]}
            for name in timezones
        ],
    )
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": name, "dataset": "minute_history"} for name in timezones],
    )
    for symbol, minutes_by_day in TRADED_MINUTES.items():
        timestamps = [
            SESSION_OPENS[day] + timedelta(minutes=minute)
            for day in minutes_by_day
            for minute in minutes_by_day[day]
        ]
        bar = {"symbol": symbol, "source_columns": ALL_COLUMNS}
        landing.add(
            tables.MINUTE_BARS,
            [bar | {"seq": seq, "ts": ts} for seq, ts in enumerate(timestamps)],
        )
    return landing


def test_audit_detects_missing_days_late_opens_and_early_ends_but_ignores_holidays(
    market,
):
    audit_df = market.run(quality.audit_trading_sessions)
    assert audit_df.count() == 10
    assert [
        (row[0], row[1].day, *row[5:])
        for row in values(audit_df.filter("status <> 'COMPLETE'"))
    ] == [
        ("LOST", 8, 0, 5, None, None, "LOST DAY"),
        ("SHORT", 7, 3, 2, 2, 0, "LATE OPEN"),
        ("SHORT", 8, 2, 3, 0, 0, "GAPS"),
        ("SHORT", 12, 1, 4, 0, 4, "EARLY END"),
    ]
    assert market.stored(tables.EXCHANGE_SESSIONS) == [
        ("X", date(2024, 3, day), open_ts, open_ts + timedelta(minutes=4))
        for day, open_ts in SESSION_OPENS.items()
    ]
    assert market.stored(tables.SYMBOLS_WITHOUT_EXCHANGE) == [("UNLISTED", 2)]


def test_minute_audit_can_validate_against_published_calendar(market):
    with pytest.raises(LookupError):
        market.run(quality.audit_minute_bars, by_calendar=True)
    market.run(quality.audit_trading_sessions)
    assert values(
        market.run(quality.audit_minute_bars, by_calendar=True),
        "symbol",
        "status",
        "missing_count",
    ) == [
        ("FULL", "GOOD", 0),
        ("LOST", "MISSING", 5),
        ("NEW", "GOOD", 0),
        ("SHORT", "MISSING", 9),
    ]


def test_unmerged_feed_bars_fill_session_gaps(market):
    market.run(bars.refresh_minute_bars)
    refetched_bars = [
        {"bar_time": f"2024-03-08 09:3{minute}:00-05:00"} for minute in (1, 2)
    ]
    market.add(
        tables.BAR_FEED, make_fetch(1, "LOST", refetched_bars, dataset="minute_history")
    )
    gaps_df = market.run(quality.missing_session_stretches).filter("symbol = 'LOST'")
    assert values(gaps_df, "gap_start", "missing_minutes", "kind") == [
        (SESSION_OPENS[8], 1, "LATE OPEN"),
        (SESSION_OPENS[8] + timedelta(minutes=3), 2, "EARLY END"),
    ]


def test_refetches_cover_only_minutes_available_from_vendor(market):
    def session_ts(day: int, minute: int):
        return SESSION_OPENS[day] + timedelta(minutes=minute)

    assert values(market.run(quality.plan_gap_refetches)) == [
        ("LOST", 1, session_ts(8, 0), session_ts(8, 5), 5, 0),
        ("SHORT", 1, session_ts(8, 1), session_ts(8, 4), 3, 0),
        ("SHORT", 2, session_ts(12, 1), session_ts(12, 5), 4, 0),
    ]
    late_requests_df = market.run(
        quality.plan_gap_refetches, as_of=utc("2024-03-16 14:31:30"), most_requests=1
    )
    assert values(late_requests_df) == [
        ("LOST", 1, session_ts(8, 2), session_ts(8, 5), 3, 0),
        ("SHORT", 1, session_ts(8, 2), session_ts(12, 5), 6, 2),
    ]
    market.run(quality.plan_gap_refetches, as_of=utc("2024-03-07 14:31:30"))
    assert market.stored(tables.GAP_REQUESTS) == [
        ("SHORT", "minute_history", session_ts(7, 0), session_ts(7, 1))
    ]
    with pytest.raises(ValueError):
        market.run(quality.plan_gap_refetches, most_requests=0)


def test_planned_requests_minimize_refetching_of_stored_minutes(landing):
    rng = random.Random(3)
    timestamps = [
        SESSION_OPENS[day] + timedelta(minutes=minute)
        for day in SESSION_OPENS
        for minute in range(6)
    ]
    missing_by_symbol = {
        f"S{i}": sorted(rng.sample(range(1, 17), i % 14)) for i in range(40)
    }
    landing.add(
        tables.SYMBOLS,
        [{"symbol": symbol, "exchange": "X"} for symbol in missing_by_symbol],
    )
    stored_keys = (
        (symbol, seq)
        for symbol in missing_by_symbol
        for seq in range(len(timestamps))
        if seq not in missing_by_symbol[symbol]
    )
    landing.add(
        tables.MINUTE_BARS,
        [
            {"symbol": symbol, "seq": seq, "ts": timestamps[seq]}
            for symbol, seq in stored_keys
        ],
    )
    planned_requests = values(
        landing.run(quality.plan_gap_refetches, as_of=utc("2024-03-13"))
    )
    for symbol, missing_seqs in missing_by_symbol.items():
        symbol_requests = [row[2:] for row in planned_requests if row[0] == symbol]
        requested_seqs = {
            seq
            for seq, ts in enumerate(timestamps)
            if any(start <= ts < end for start, end, *_ in symbol_requests)
        }
        candidate_splits = (
            split
            for count in range(3)
            for split in combinations(range(1, len(missing_seqs)), count)
            if missing_seqs
        )
        fetch_sizes = (
            sum(
                missing_seqs[b - 1] - missing_seqs[a] + 1
                for a, b in pairwise([0, *split, len(missing_seqs)])
            )
            for split in candidate_splits
        )
        assert (
            len(symbol_requests) <= 3
            and requested_seqs >= set(missing_seqs)
            and len(requested_seqs) == min(fetch_sizes, default=0)
        )
        assert sum(refetched for *_, refetched in symbol_requests) == len(
            requested_seqs
        ) - len(missing_seqs)
