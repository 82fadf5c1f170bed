"""Tests for the command-line interface."""

import pytest

from marketlake.cli import main
from marketlake.jobs import JOBS
from marketlake.sources import tables
from tests.landing import utc, values


def test_passes_options_to_job_and_writes_output(spark, landing, tmp_path):
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": "A", "dataset": name} for name in ("news", "minute_history")],
    )
    output = str(tmp_path / "result")
    options = [
        "--as-of",
        "2025-01-02T08:00+08:00",
        "--datasets",
        '["news"]',
        "--output",
        output,
    ]
    main(["promote_active_symbols", landing.data_dir, landing.lake_dir, *options])
    assert values(spark.read.parquet(output), "dataset", "promoted") == [("news", True)]
    assert landing.stored(tables.SYNC_STATE, "dataset", "next_update") == [
        ("minute_history", None),
        ("news", utc("2025-01-02")),
    ]


def test_dry_run_prints_result(landing, capsys):
    landing.add(
        tables.SYMBOLS, [{"symbol": "LISTED"}, {"symbol": "GONE", "delisted": True}]
    )
    main(["symbol_catalog", landing.data_dir, "--active-only", "true"])
    stdout = capsys.readouterr().out
    assert "LISTED" in stdout and "GONE" not in stdout


def test_invalid_request_exits_with_one_line_error(landing, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["resample_daily_bars", landing.data_dir, "--intervals", "1wk,2wk"])
    assert capsys.readouterr().err.startswith(
        "marketlake: ValueError: cannot resample to ['1wk', '2wk']"
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
