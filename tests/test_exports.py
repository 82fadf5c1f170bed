"""Tests for reading and exporting ranges of bars and statements."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from marketlake import reader
from marketlake.plans import transfer
from marketlake.sources import tables
from tests.landing import NAN, make_fetch, utc, values


@pytest.fixture
def market(landing):
    zones = {"BRK.B": "America/New_York", "NA": "Asia/Kuala_Lumpur"}
    landing.add(
        tables.SYMBOLS,
        [
            {"symbol": symbol, "name": symbol, "exchange_tz": zones[symbol]}
            for symbol in zones
        ],
    )
    for symbol in zones:
        daily_bars = [
            {
                "symbol": symbol,
                "bar_date": date(2024, 1, day),
                "close": NAN,
                "volume": day,
            }
            for day in (1, 2, 3)
        ]
        minute_bars = [
            {"symbol": symbol, "seq": hour, "ts": utc(f"2024-01-02 {hour:02d}:30")}
            for hour in (1, 14)
        ]
        landing.add(tables.DAILY_BARS, daily_bars)
        landing.add(tables.MINUTE_BARS, minute_bars)
    return landing


def test_non_parquet_format_falls_back_to_json_with_explicit_nulls(market, tmp_path):
    target = tmp_path / "export"
    options = {
        "symbols": "brk.b",
        "start": "2024-01-02",
        "end": "2024-01-02",
        "columns": " volume,, close ",
    }
    market.run(transfer.export_bars, **options, file_format="xml", target=str(target))
    content = "".join(path.read_text() for path in target.glob("*.json"))
    assert (
        content
        == '{"symbol":"BRK.B","bar_time":"2024-01-02 00:00:00","volume":2,"close":null}\n'
    )
    with pytest.raises(FileExistsError):
        market.run(transfer.export_daily_json, target=str(target))


@pytest.mark.parametrize(
    ("dataset", "times"),
    [("history", ["bar_date"]), ("minute_history", ["ts", "local_time"])],
)
def test_parquet_export_is_compressed_and_keeps_time_columns(
    market, tmp_path, dataset, times
):
    target = tmp_path / "export"
    options = {"dataset": dataset, "columns": "close,volume"}
    market.run(
        transfer.export_bars, **options, file_format="Parquet", target=str(target)
    )
    metadata = max(
        (pq.read_metadata(path) for path in target.glob("*.parquet")),
        key=lambda meta: meta.num_rows,
    )
    assert metadata.schema.names == ["symbol", *times, "close", "volume"]
    assert metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("dataset", ["history", "minute_history"])
@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({"start": "soon"}, ValueError),
        ({"end": "2024-02-30"}, ValueError),
        ({"columns": "Close"}, ValueError),
        ({"symbols": ["na", "ghost"]}, LookupError),
    ],
)
def test_export_rejects_invalid_options(market, dataset, options, error):
    with pytest.raises(error):
        market.run(transfer.export_bars, dataset=dataset, **options)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2024-01-02 09:30", "2024-01-02 09:30", [("BRK.B", 14), ("NA", 1)]),
        ("2024-01-02 09:30-05:00", None, [("BRK.B", 14), ("NA", 14)]),
        (None, "2024-01-02", [("BRK.B", 1)]),
    ],
)
def test_range_bounds_use_exchange_timezone_unless_offset_is_given(
    market, start, end, expected
):
    rows = values(
        reader.scan_minute(market.lake(), start=start, end=end), "symbol", "ts"
    )
    assert [(symbol, ts.hour) for symbol, ts in rows] == expected


def test_fills_missing_adj_close_when_requested(landing):
    landing.add(
        tables.DAILY_BARS, [{"symbol": "A", "bar_date": date(2024, 1, 2), "close": 5.0}]
    )
    assert values(reader.scan_daily(landing.lake()), "adj_close") == [(None,)]
    assert values(
        reader.scan_daily(landing.lake(), fill_adj_close=True), "adj_close"
    ) == [(5.0,)]


def test_symbol_lookup_is_case_insensitive(market):
    assert reader.lookup_symbol(market.lake(), "na")["name"] == "NA"
    assert reader.lookup_symbol(market.lake(), "ghost") is None


def test_wide_statement_has_one_column_per_line_item(landing, tmp_path):
    items = {"Cash": 1.0, "cash": 2.0, "Net P.P.E.": None}
    cells = [
        {"row_label": item, "col_label": "2023-12-31", "value": value}
        for item, value in items.items()
    ]
    landing.add(
        tables.STATEMENT_FEED,
        make_fetch(1, "A", cells, statement="cash_flow", frequency="quarterly"),
    )
    target = tmp_path / "export"
    options = {
        "kind": "Cash_Flow",
        "headlines": {"small": "cash"},
        "file_format": "json",
    }
    result = landing.run(transfer.export_financials_wide, **options, target=str(target))
    assert values(result, "small") == [(2.0,)]
    assert "".join(path.read_text() for path in target.glob("*.json")) == (
        '{"symbol":"A","period_end":"2023-12-31","Cash":1.0,"Net P.P.E.":null,"cash_2":2.0,"item_count":2}\n'
    )
    with pytest.raises(ValueError, match="unknown statement"):
        landing.run(transfer.export_financials_wide, kind="earnings")
    with pytest.raises(LookupError, match="GHOST"):
        landing.run(
            transfer.export_financials_wide, kind="cash_flow", symbols=["a", "ghost"]
        )


def test_minute_export_preserves_microseconds_and_supports_short_timezone_ids(landing):
    ts = utc("2024-07-01 12:00:00.000001")
    local_hours = {"EST": "07", "GMT-0": "12", "HST": "02", "MST": "05", "ROC": "20"}
    landing.add(
        tables.SYMBOLS, [{"symbol": zone, "exchange_tz": zone} for zone in local_hours]
    )
    landing.add(
        tables.MINUTE_BARS,
        [{"symbol": zone, "seq": 0, "ts": ts} for zone in local_hours],
    )
    exported = landing.run(transfer.export_bars, dataset="minute_history")
    assert values(exported, "symbol", "ts", "local_time") == [
        (zone, ts, f"2024-07-01 {local_hours[zone]}:00:00") for zone in local_hours
    ]
