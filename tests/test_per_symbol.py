"""Tests for applying a user-defined calculation to each symbol."""

from datetime import date

from marketlake.plans import analytics
from marketlake.sources import tables
from tests.landing import values


def test_applies_custom_calculation_and_isolates_symbol_failures(landing):
    def share_of_last_volume(bars):
        *earlier_volumes, last_volume = bars["volume"].tolist()
        return [volume / last_volume for volume in earlier_volumes]

    volumes = {"GOOD": [4, 1, 2], "ZERO": [0, 1], "NONE": [], "LEFT OUT": [1]}
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "history"} for symbol in volumes],
    )
    landing.add(
        tables.DAILY_BARS,
        [
            {
                "symbol": symbol,
                "bar_date": date(2024, 1, 9 - days_ago),
                "volume": volume,
            }
            for symbol, volumes_newest_first in volumes.items()
            for days_ago, volume in enumerate(volumes_newest_first)
        ],
    )
    result_df = landing.run(
        analytics.apply_per_symbol,
        calculation=share_of_last_volume,
        result_name="shares",
        result_type="array<double>",
        rule="length(symbol) = 4",
    )
    assert values(result_df) == [
        ("GOOD", "ok", 3, [0.5, 0.25], None),
        ("NONE", "empty", 0, None, None),
        ("ZERO", "failed", 2, None, "ZeroDivisionError: division by zero"),
    ]
    assert landing.stored(tables.TASK_EVENTS, "event_type", "status") == [
        ("end", "success"),
        ("start", "running"),
    ]
