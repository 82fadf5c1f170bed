"""Tests for selecting state rows and for jobs that update the symbol and sync state tables."""

from datetime import timedelta

import pytest

from marketlake.plans import companies, operations, state
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from tests.landing import make_stored_file, utc, values

AS_OF = utc("2024-03-16")


def index_by_state_key(df) -> dict[tuple, dict]:
    return {
        (row["symbol"], row.get("dataset")): row for row in df.toArrow().to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (state.reschedule_updates, tables.SYNC_STATE, ["next_update"]),
        (state.reschedule_checks, tables.SYNC_STATE, ["next_check"]),
        (state.promote_active_symbols, tables.SYNC_STATE, ["next_update"]),
        (state.record_fetch_status, tables.SYNC_STATE, ["record", "last_update"]),
        (companies.update_sectors_from_info, tables.SYMBOLS, ["sector"]),
    ],
)
def test_job_persists_exactly_the_reported_changes(
    spark, awkward_dir, tmp_path, job, table, columns
):
    before = index_by_state_key(Lake(spark, awkward_dir).read(table))
    reported = index_by_state_key(job(spark, awkward_dir, str(tmp_path)))
    updated = {
        key: before[key] | {name: row[name] for name in columns}
        for key, row in reported.items()
    }
    after = index_by_state_key(Lake(spark, awkward_dir, str(tmp_path)).read(table))
    assert after == before | updated
    assert after != before


def test_bar_coverage_records_row_counts_only_for_minute_bars(
    spark, awkward_dir, tmp_path
):
    expected = index_by_state_key(Lake(spark, awkward_dir).read(tables.SYNC_STATE))
    for key, row in index_by_state_key(
        state.record_bar_coverage(spark, awkward_dir, str(tmp_path))
    ).items():
        row_count = row.pop("row_count")
        expected[key] |= row | (
            {"minute_rows": row_count} if row["dataset"] == "minute_history" else {}
        )
    assert (
        index_by_state_key(
            Lake(spark, awkward_dir, str(tmp_path)).read(tables.SYNC_STATE)
        )
        == expected
    )


def make_fetched_rows(count: int, days_left: int) -> list[dict]:
    base_row = {
        "dataset": "minute_history",
        "delisted": False,
        "last_update": AS_OF - timedelta(days=6 - days_left),
    }
    return [base_row | {"symbol": f"S{i:03d}"} for i in range(count)]


@pytest.mark.parametrize(
    ("count", "days_left", "delays"),
    [
        (7, 4, [0, 0, 1, 2, 2, 3, 4]),
        (1, 4, [0]),
        (3, -2, [0, 0, 0]),
        (202, 2, [0] * 101 + [1] * 100 + [2]),
    ],
)
def test_due_dates_are_distributed_over_remaining_days(
    landing, many_tasks, count, days_left, delays
):
    landing.add(tables.SYNC_STATE, make_fetched_rows(count, days_left))
    schedule_df = landing.run(state.reschedule_updates, as_of=AS_OF)
    assert [delay for _, delay in values(schedule_df, "symbol", "delay_days")] == delays
    assert landing.stored(
        tables.UPDATE_SCHEDULE_REPORT, "latest_due", "urgent_count"
    ) == [
        (AS_OF.date() + timedelta(days=delays[-1]), sum(delay < 2 for delay in delays))
    ]


def test_scope_limits_rescheduled_datasets(landing):
    landing.add(
        tables.SYNC_STATE,
        [
            {"symbol": "A", "dataset": name, "delisted": False}
            for name in ("news", "info")
        ],
    )
    assert values(
        landing.run(state.reschedule_updates, scope="all_but_news"), "dataset"
    ) == [("info",)]
    assert values(landing.run(state.reschedule_updates, scope="news"), "dataset") == [
        ("news",)
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (state.reschedule_updates, {"scope": "currency"}),
        (state.promote_active_symbols, {"datasets": ["history"]}),
        (operations.refresh_selected_symbols, {"dataset": "options"}),
    ],
)
def test_rejects_unsupported_datasets(landing, job, options):
    with pytest.raises(ValueError, match="choose from"):
        landing.run(job, **options)


def test_select_by_rule_supports_params_columns_and_limit(landing):
    names = {"A": "ready for update", "B": "O'Neil {x}", "C": None}
    landing.add(
        tables.SYMBOLS,
        [{"symbol": symbol, "name": name} for symbol, name in names.items()],
    )
    landing.add(
        tables.SYNC_STATE,
        [
            {"symbol": symbol, "dataset": "news", "next_update": AS_OF}
            for symbol in names
        ],
    )

    def select_symbols(rule: str, **options: object) -> str:
        selected_df = landing.run(state.select_by_rule, rules=rule, **options)
        return "".join(symbol for (symbol,) in values(selected_df, "symbol"))

    assert select_symbols("*") == "ABC"
    assert select_symbols("*", limit=2) == "AB"
    assert (
        select_symbols("today AND ready for update AND name = 'ready for update'")
        == "A"
    )
    assert select_symbols("name = :name OR exist", params={"name": names["B"]}) == "B"
    assert select_symbols("name LIKE '%{x}'") == "B"
    assert landing.run(state.select_by_rule, columns="record, name").columns == [
        "rule",
        "symbol",
        "record",
        "name",
    ]
    assert values(landing.run(state.due_symbols, limit=2), "symbol", "position") == [
        ("A", 1),
        ("B", 2),
    ]


def test_register_symbols_relists_all_state_rows_and_is_idempotent(landing):
    landing.add(
        tables.STORE_FILES, [make_stored_file("register/list_1.txt", "old\n new \n")]
    )
    landing.add(
        tables.SYMBOLS,
        [
            {"symbol": name, "delisted": True, "currency": "USD"}
            for name in ("OLD", "OTHER")
        ],
    )
    landing.add(
        tables.SYNC_STATE,
        [
            {"symbol": name, "dataset": "news", "delisted": True}
            for name in ("OLD", "OTHER")
        ],
    )
    for _ in range(2):
        landing.run(companies.register_symbols)
        assert landing.stored(
            tables.SYMBOLS, "symbol", "delisted", "asset_type", "currency"
        ) == [
            ("NEW", False, "etf", None),
            ("OLD", False, "etf", "USD"),
            ("OTHER", True, None, "USD"),
        ]
        assert landing.stored(
            tables.SYNC_STATE, "symbol", "dataset", "delisted", "record"
        ) == [
            ("NEW", "history", False, True),
            ("OLD", "history", False, True),
            ("OLD", "news", False, None),
            ("OTHER", "news", True, None),
        ]


def test_mark_delisted_updates_both_tables_and_is_idempotent(landing):
    cutoff = AS_OF - timedelta(days=30)
    last_days = {"A": cutoff - timedelta(seconds=1), "B": cutoff, "C": None}
    listed_rows = [{"symbol": symbol, "delisted": False} for symbol in last_days]
    landing.add(tables.SYMBOLS, listed_rows)
    history_rows = [
        row | {"dataset": "history", "last_day": last_days[row["symbol"]]}
        for row in listed_rows
    ]
    landing.add(
        tables.SYNC_STATE,
        history_rows,
        [row | {"dataset": "news"} for row in listed_rows],
    )
    landing.run(companies.mark_delisted, as_of=AS_OF)
    expected_flags = [("A", True), ("B", False), ("C", False)]
    assert landing.stored(tables.SYMBOLS, "symbol", "delisted") == expected_flags
    assert landing.stored(tables.SYNC_STATE, "symbol", "delisted") == sorted(
        expected_flags * 2
    )
    assert (
        landing.run(companies.mark_delisted, as_of=AS_OF)
        .filter("newly_delisted")
        .isEmpty()
    )
