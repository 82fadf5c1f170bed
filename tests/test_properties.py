"""Tests for operator invariants that hold for any input."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlake.functions.numbers import without_nans
from marketlake.operators.bars import dedupe_by_value
from marketlake.operators.extremes import extend_extremes, add_running_extremes
from marketlake.operators.merge import keep_latest
from marketlake.operators.resample import DAILY_INTERVALS, MINUTE_INTERVALS
from marketlake.operators.statements import repair_orientation
from marketlake.plans import bars
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from tests.landing import values


@pytest.fixture
def lake(spark, awkward_dir) -> Lake:
    return Lake(spark, awkward_dir)


@pytest.mark.parametrize("split", [date(2023, 1, 2), date(2024, 1, 20)])
def test_incremental_extremes_match_full_recompute(lake, split):
    history_df = without_nans(lake.read(tables.DAILY_BARS))
    full_df = add_running_extremes(history_df, "symbol")
    last_stored_df = keep_latest(
        full_df.filter(F.col("bar_date") <= split), ["symbol"], ["bar_date"]
    )
    expected = values(
        full_df.filter(F.col("bar_date") > split).join(
            last_stored_df, "symbol", "left_semi"
        )
    )
    assert (
        expected
        and values(extend_extremes(last_stored_df, history_df, "symbol")) == expected
    )


def test_repair_orientation_is_idempotent(lake):
    first_pass_df = repair_orientation(lake.read(tables.STATEMENT_FEED)).accepted
    cells_df = first_pass_df.withColumns(
        {"row_label": F.col("period_end").cast("string"), "col_label": F.col("item")}
    )
    second_pass_df = repair_orientation(cells_df.drop("transposed")).accepted
    assert not first_pass_df.filter("transposed").isEmpty()
    assert values(second_pass_df) == values(
        first_pass_df.withColumn("transposed", F.lit(False))
    )


def test_dedupe_by_value_counts_every_bar_and_is_idempotent(lake):
    history_df = lake.read(tables.DAILY_BARS)
    deduped_df = dedupe_by_value(history_df)
    assert (
        deduped_df.count()
        < deduped_df.agg(F.sum("copies")).first()[0]
        == history_df.count()
    )
    assert values(dedupe_by_value(deduped_df)) == values(
        deduped_df.withColumn("copies", F.lit(1))
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (bars.resample_daily_bars, {"intervals": DAILY_INTERVALS}),
        (
            bars.resample_minute_bars,
            {"intervals": list(MINUTE_INTERVALS), "session_open": "10:07"},
        ),
    ],
)
def test_bar_count_and_volume_totals_match_across_intervals(
    spark, awkward_dir, job, options
):
    resampled_df = job(spark, awkward_dir, **options)
    assert (
        resampled_df.select(resampled_df.columns[:3]).distinct().count()
        == resampled_df.count()
    )
    totals_df = (
        resampled_df.groupBy("symbol", "bar_interval")
        .sum("volume", "bar_count")
        .drop("bar_interval")
    )
    assert set(values(totals_df.groupBy(totals_df.columns).count(), "count")) == {
        (len(options["intervals"]),)
    }
