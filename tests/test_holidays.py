"""Tests for inferring trading days from daily bars by quorum and detecting each symbol's missing days."""

from datetime import date

import pytest

from marketlake.plans import bars, quality
from marketlake.sources import tables
from tests.landing import NAN, daily_fetch, utc, values

# Days of March 2024. The 6th is a synthetic holiday, and daylight saving time started on Sunday the 10th.
SESSIONS = [4, 5, 7, 8, 11, 12]
TRADED_DAYS = {
    **dict.fromkeys(["FULL1", "FULL2", "FULL3"], SESSIONS),
    "LOST": [4, 12],
    "STRAY": [4, 6, 8, 11, 12],
    "NEW": [11, 12],
    "GONE": [4, 5],
    "HOLLOW": [4, 5, 7, 11, 12],
}


def closes_on(symbol: str, days: list[int], close: float = 1.0) -> list[dict]:
    return [
        {"symbol": symbol, "bar_date": date(2024, 3, day), "close": close}
        for day in days
    ]


def lost(landing, **options: object) -> list[tuple]:
    gaps = values(landing.run(quality.lost_trading_days, **options))
    return [
        (symbol, first.day, last.day, count) for symbol, _, first, last, count in gaps
    ]


@pytest.fixture
def market(landing):
    symbol_rows = [
        {"symbol": symbol, "exchange": "X", "exchange_tz": "America/New_York"}
        for symbol in TRADED_DAYS
    ]
    landing.add(
        tables.SYMBOLS,
        symbol_rows,
        [{"symbol": "ALONE", "exchange": "Y"}, {"symbol": "UNLISTED"}],
    )
    landing.add(
        tables.DAILY_BARS,
        *map(closes_on, TRADED_DAYS, TRADED_DAYS.values()),
        closes_on("HOLLOW", [8], NAN),
    )
    landing.add(
        tables.DAILY_BARS, closes_on("ALONE", [4, 9]), closes_on("UNLISTED", [4, 12])
    )
    return landing


def test_quorum_counts_only_symbols_whose_history_spans_the_date(market):
    days = values(market.run(quality.infer_trading_days).filter("exchange = 'X'"))
    assert [(day.day, traded, expected) for _, day, traded, expected, _ in days] == [
        (4, 7, 7),
        (5, 5, 7),
        (6, 1, 6),
        (7, 4, 6),
        (8, 4, 6),
        (11, 6, 7),
        (12, 7, 7),
    ]
    assert [day.day for _, day, *_, is_session in days if is_session] == SESSIONS
    with pytest.raises(ValueError):
        market.run(quality.infer_trading_days, quorum=1)


def test_gaps_span_weekends_and_isolated_bar_does_not_create_session(
    market, many_tasks
):
    assert lost(market) == [
        ("HOLLOW", 8, 8, 1),
        ("LOST", 5, 11, 4),
        ("STRAY", 5, 5, 1),
        ("STRAY", 7, 7, 1),
    ]
    request = ("LOST", "history", utc("2024-03-05 05:00"), utc("2024-03-12 04:00"))
    assert request in market.stored(tables.LOST_DAY_REQUESTS)
    assert ("FULL1", 6, 6, 1) in lost(market, quorum=0)


def test_backfilled_gap_is_not_requested_again(market):
    market.run(quality.lost_trading_days)
    market.add(
        tables.BAR_FEED,
        daily_fetch(1, "LOST", {f"2024-03-{day:02d}": 1.0 for day in (5, 7, 8, 11)}),
    )
    market.run(bars.refresh_daily_bars)
    market.run(quality.lost_trading_days)
    assert market.stored(tables.LOST_DAY_REQUESTS, "symbol") == [
        ("HOLLOW",),
        ("STRAY",),
        ("STRAY",),
    ]
