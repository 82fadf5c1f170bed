"""Tests for scripts that rewrite stored series. All failures are simulated."""

from datetime import timedelta

import pyarrow as pa
import pytest

from marketlake.definitions import build_definition_sql
from marketlake.operators.scripts import make_pandas_script
from marketlake.plans import bars, fundamentals, operations
from marketlake.sources import tables
from tests.comparing import assert_matches_sql
from tests.landing import FETCHED_AT, daily_fetch, land_every_dataset, values


def test_rewrite_is_independent_of_batch_boundaries_and_refresh_cleans_retained_rows(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    result_df = operations.rewrite_series(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, build_definition_sql("rewrite_series"), awkward_dir)
    timestamps_sql = (
        f"SELECT symbol, ts FROM ({build_definition_sql('refresh_minute_bars')})"
    )
    operations.rewrite_series(
        spark, awkward_dir, str(tmp_path / "same"), script=lambda batches: batches
    )
    merged_df = bars.refresh_minute_bars(spark, awkward_dir, str(tmp_path / "same"))
    assert_matches_sql(merged_df.select("symbol", "ts"), timestamps_sql, awkward_dir)


def test_forward_fills_prices_and_drops_duplicates_across_batches(landing, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    minute_closes = [
        (None, 7.0),
        (0, None),
        (1, 5.0),
        (1, 6.0),
        (1, 1.0),
        (2, None),
        (3, float("nan")),
        (4, 2.0),
    ]
    rows = [
        {
            "symbol": "A",
            "seq": 10 + seq,
            "ts": None if minute is None else FETCHED_AT + timedelta(minutes=minute),
        }
        | {"close": close}
        for seq, (minute, close) in enumerate(minute_closes)
    ]
    landing.add(tables.MINUTE_BARS, rows)
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": "A", "dataset": "minute_history", "record": True}],
    )
    assert values(landing.run(operations.rewrite_series), "seq", "open") == [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
        (3, 2.0),
    ]
    assert landing.stored(tables.SYNC_STATE, "minute_rows") == [(4,)]


def test_long_series_is_never_fully_loaded_into_memory(landing, configure):
    def record_memory_usage(batches):
        for batch in batches:
            volume_index = batch.schema.get_field_index("volume")
            yield batch.set_column(
                volume_index,
                "volume",
                pa.repeat(pa.total_allocated_bytes() + batch.nbytes, len(batch)),
            )

    rows = [
        {"symbol": "A", "seq": seq, "ts": FETCHED_AT + timedelta(seconds=seq)}
        for seq in range(200_000)
    ]
    landing.add(tables.MINUTE_BARS, rows)
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": "A", "dataset": "minute_history", "record": True}],
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    rewritten = landing.run(
        operations.rewrite_series, script=record_memory_usage
    ).toArrow()
    assert (
        len(rewritten) == len(rows)
        and max(rewritten["volume"].to_pylist()) < rewritten.nbytes / 4
    )


def test_failed_symbol_keeps_original_rows_and_run_succeeds(landing):
    def script(batches):
        (batch,) = batches
        doubled = batch.set_column(
            batch.schema.get_field_index("close"), "close", pa.array([2.0, 2.0])
        )
        yield from {
            "DOUBLED": [doubled],
            "EMPTIED": [],
            "FOREIGN": [batch.set_column(0, "symbol", pa.array(["DOUBLED"] * 2))],
            "MIDWAY": (doubled[: 1 // divisor] for divisor in (1, 0)),
            "NARROW": [doubled.drop_columns(["volume"])],
            "TWICE": [doubled, doubled],
        }[batch["symbol"][0].as_py()]

    symbols = [
        "DOUBLED",
        "EMPTIED",
        "FOREIGN",
        "MIDWAY",
        "NARROW",
        "TWICE",
        "UNSELECTED",
    ]
    closes = {"2024-03-01": 1.0, "2024-03-04": 1.0}
    landing.add(
        tables.SYNC_STATE,
        [{"symbol": symbol, "dataset": "history"} for symbol in symbols],
    )
    landing.add(
        tables.BAR_FEED,
        *(
            daily_fetch(batch_id, symbol, closes)
            for batch_id, symbol in enumerate(symbols)
        ),
    )
    landing.run(bars.refresh_daily_bars)
    untouched_file = landing.files(tables.DAILY_BARS)[-1]
    options = {
        "dataset": "history",
        "rule": "exist AND symbol < :last",
        "params": {"last": "U"},
        "script": script,
    }
    assert values(
        landing.run(operations.rewrite_series, **options)
        .groupBy("symbol", "status")
        .sum("close")
    ) == [
        ("DOUBLED", "rewritten", 4.0),
        *((symbol, "failed", 2.0) for symbol in symbols[2:-1]),
        ("UNSELECTED", "skipped", 2.0),
    ]
    errors = [
        error and error.split(":")[0]
        for _, error in landing.stored(tables.SCRIPT_RESULTS, "symbol", "error")
    ]
    assert errors == [
        None,
        None,
        "ValueError",
        "ZeroDivisionError",
        "KeyError",
        "null or repeated bar_date",
    ]
    assert untouched_file in landing.files(tables.DAILY_BARS)
    assert ("EMPTIED", False) in landing.stored(tables.SYNC_STATE, "symbol", "record")
    assert values(landing.run(operations.run_ledger), "task_name", "status") == [
        ("script_history", "success")
    ]


def test_pandas_scripts_rewrite_single_statement_type_and_recommendations(landing):
    landing.add(
        tables.SYNC_STATE,
        [
            {"symbol": "A", "dataset": dataset}
            for dataset in ("cash_flow", "recommendations")
        ],
    )
    land_every_dataset(landing, month=2)
    landing.run(fundamentals.refresh_statements)
    landing.run(fundamentals.refresh_recommendations)
    convert_to_cents = make_pandas_script(
        lambda pdf: pdf.assign(value=pdf["value"] * 100)
    )
    landing.run(operations.rewrite_series, dataset="cash_flow", script=convert_to_cents)
    assert landing.stored(tables.STATEMENTS, "statement", "value") == [
        ("balance_sheet", 2.0),
        ("cash_flow", 200.0),
        ("income_stmt", 2.0),
    ]
    fill_nulls = make_pandas_script(lambda pdf: pdf.fillna({"sell": 0}))
    assert values(
        landing.run(
            operations.rewrite_series, dataset="recommendations", script=fill_nulls
        ),
        "sell",
    ) == [(0,)]
    with pytest.raises(ValueError, match="cannot rewrite"):
        landing.run(operations.rewrite_series, dataset="news")
