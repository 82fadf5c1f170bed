"""Tests for the physical plan properties needed to scale to large tables."""

import re
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameWriter

from marketlake import reader
from marketlake.jobs import JOBS
from marketlake.operators import info, news
from marketlake.plans import bars
from marketlake.plans.bars.refresh import daily_state
from marketlake.plans.quality import minutes
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from tests.landing import daily_fetch, make_df, land_every_dataset, utc, values


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_daily_range_uses_pruned_scan_without_shuffle(landing, plan_of):
    landing.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2024-03-01": 1.0}),
        daily_fetch(2, "B", {"2024-03-01": 1.0}),
    )
    landing.run(bars.refresh_daily_bars)
    plan = plan_of(
        reader.scan_daily(landing.lake(), "a", start="2024-03-01", columns="close")
    )
    assert re.search(r"PartitionFilters: .*shard#\d+ = A.*yyyy#\d+ >= 2024", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(symbol,A\).*GreaterThanOrEqual\(bar_date,2024-03-01\)",
        plan,
    )
    assert "ReadSchema: struct<symbol:string,bar_date:date,close:double>" in plan
    assert "Exchange" not in plan


def test_local_time_range_prunes_month_partitions_and_row_groups(landing, plan_of):
    landing.add(
        tables.MINUTE_BARS, [{"symbol": "A", "seq": 0, "ts": utc("2024-03-12 15:00")}]
    )
    landing.run(bars.refresh_minute_bars)
    plan = plan_of(reader.scan_minute(landing.lake(), start="2024-03-01 09:30"))
    assert re.search(r"PartitionFilters: .*year_month#\d+ >= 2024-02", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,", plan)


@pytest.mark.parametrize(
    "job",
    [
        "approx_heavy_symbols",
        "fx_profile",
        "resample_minute_bars",
        "retry_candidates",
        "session_gaps",
        "validate_bar_feed",
        "vendor_revisions",
    ],
)
def test_feed_jobs_use_partial_aggregation_without_windows_or_python_udfs(
    spark, small_dir, many_tasks, plan_of, job
):
    plan = plan_of(JOBS[job](spark, small_dir))
    assert "partial_" in plan
    assert not re.search("Window|Python|Arrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "job",
    [
        "all_time_extremes",
        "rebuild_adjusted_close",
        "resample_daily_bars",
        "rolling_return_stats",
    ],
)
def test_daily_series_jobs_shuffle_once(spark, small_dir, plan_of, job):
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(JOBS[job](spark, small_dir)))) == 1
    )


def test_profiles_use_partial_aggregation_and_python_udf_only_for_parse_failures(
    spark, small_dir, many_tasks, plan_of
):
    plan = plan_of(JOBS["company_descriptions"](spark, small_dir))
    assert "partial_" in plan and not re.search(
        "Window|BatchEvalPython|Cartesian|Broadcast", plan
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert re.search(r"read_refused\(.*CASE WHEN isnull\(_parsed", plan)


def test_payload_is_parsed_once_for_multiple_fields(spark, small_dir, plan_of):
    assert plan_of(JOBS["news_field_census"](spark, small_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    ("job", "module"), [("refresh_news", news), ("refresh_company_info", info)]
)
def test_refresh_calls_payload_parser_once(landing, monkeypatch, job, module):
    land_every_dataset(landing, month=1)
    monkeypatch.setattr(
        module, "with_document", parse_spy := Mock(wraps=module.with_document)
    )
    landing.run(JOBS[job])
    assert parse_spy.call_count == 1


@pytest.mark.parametrize("is_published", [False, True])
def test_audit_scans_minute_bars_once(landing, plan_of, monkeypatch, is_published):
    landing.add(tables.SYNC_STATE, [{"symbol": "A", "dataset": "minute_history"}])
    landing.add(
        tables.MINUTE_BARS, [{"symbol": "A", "seq": 0, "ts": utc("2024-03-12 15:00")}]
    )
    if is_published:
        landing.run(bars.refresh_minute_bars)
    monkeypatch.setattr(minutes, "checkpoint", checkpoint_spy := Mock(wraps=checkpoint))
    with patch.object(
        Lake, "scan_entries", autospec=True, side_effect=Lake.scan_entries
    ) as scan_spy:
        landing.run(minutes.audit_minute_bars)
    plans = "".join(
        plan_of(call.args[0].select("*")) for call in checkpoint_spy.call_args_list
    )
    assert len(re.findall(r"ReadSchema: .*\bts:", plans)) == 1
    assert (
        sum(call.args[1] is tables.MINUTE_BARS for call in scan_spy.call_args_list)
        == is_published
    )


def test_coverage_uses_series_tallies_without_scanning_bar_files(spark, landing):
    land_every_dataset(landing, month=1)
    landing.run(bars.refresh_daily_bars)
    coverage_df = daily_state(
        landing.lake(),
        make_df(spark, "symbol string, dataset string", [("A", "history")]),
    )
    assert coverage_df.first().record and not any(
        "tables/daily_bars/" in path for path in coverage_df.inputFiles()
    )


def test_merge_shuffles_and_sorts_stored_bars_once(
    spark, small_dir, plan_of, monkeypatch
):
    original_save = DataFrameWriter.save
    written_dfs = {}

    def capture_write(writer, path, *args):
        written_dfs[path.split("/")[-2]] = writer._df
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", capture_write)
    bars.refresh_minute_bars(spark, small_dir)
    post_union_plan = plan_of(written_dfs["minute_bars"]).partition("Union")[0]
    assert (post_union_plan.count("Exchange"), post_union_plan.count("Sort")) == (1, 1)


@pytest.fixture
def writes(monkeypatch) -> list[tuple]:
    """Capture the table name and DataFrame of each DataFrameWriter.save call."""
    original_save = DataFrameWriter.save
    captured_writes = []

    def capture_write(writer, path, *args):
        captured_writes.append((path.split("/")[-2], writer._df))
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", capture_write)
    return captured_writes


def test_single_write_puts_recent_and_historical_bars_in_separate_directories(
    landing, writes
):
    days = [date(2024, 1, 2), date(2024, 3, 4)]
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": "A", "bar_date": day, "close": 1.0} for day in days],
    )
    assert values(landing.run(bars.refresh_daily_bars), "bar_date") == [
        (day,) for day in days
    ]
    assert [table for table, _ in writes].count("daily_bars") == 1
    historical_dir, recent_dir = (
        file.parents[2] for file in landing.files(tables.DAILY_BARS)
    )
    assert historical_dir != recent_dir and set(historical_dir.parent.iterdir()) == {
        historical_dir,
        recent_dir,
    }


def test_initial_merge_shuffles_fetched_bars_only_for_file_layout(
    landing, many_tasks, writes, plan_of
):
    landing.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2024-03-01": 1.0}),
        daily_fetch(2, "A", {"2024-03-01": 2.0}),
    )
    assert values(landing.run(bars.refresh_daily_bars), "close") == [(2.0,)]
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(dict(writes)["daily_bars"]))) == 1
    )
