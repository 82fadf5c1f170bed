"""Store financial statements and query them point-in-time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import (
    ANNUAL_BALANCE_SHEETS,
    BALANCE_SHEET,
    INCOME_STATEMENT,
    STATEMENT_DATASETS,
)
from marketlake.operators.coverage import compute_coverage_from_stats
from marketlake.operators.ratios import compute_trailing_ratios
from marketlake.operators.statements import (
    QUARTER_KEY,
    attach_point_in_time_reports,
    repair_orientation,
    reshape_statement,
    find_restatements,
    upsert_statements,
)
from marketlake.plans.fetches import RefreshSpec, refresh_incrementally
from marketlake.plans.steps import stage_quarantine, read_dataset_state
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tallies import get_file_stats


def statement_feed(
    lake: Lake, *statement_types: str, frequency: str = "quarterly"
) -> DataFrame:
    """Read the landed cells for the given statement types and frequency."""
    feed = lake.read(tables.STATEMENT_FEED)
    return feed.filter(
        F.col("statement").isin(*statement_types) & (F.col("frequency") == frequency)
    )


def merge_statement_feed(lake: Lake, feed: DataFrame) -> None:
    """Upsert quarterly cells into the stored statements, and quarantine invalid cells."""
    cells, rejected = reshape_statement(feed)
    lake.publish_together(
        lambda: lake.stage_merge(
            tables.STATEMENTS, cells, partial(upsert_statements, unit=QUARTER_KEY)
        ),
        lambda: stage_quarantine(lake, tables.REJECTED_CELLS, rejected),
    )


def statement_state(lake: Lake, fetched: DataFrame) -> DataFrame:
    """Add the coverage of stored quarters to the fetched symbols' state keys."""
    return compute_coverage_from_stats(
        fetched, get_file_stats(lake, tables.STATEMENTS)
    ).drop("row_count")


def _merge_annual_feed(lake: Lake, feed: DataFrame) -> None:
    cells, rejected = reshape_statement(feed)
    lake.publish_together(
        lambda: lake.stage_merge(
            tables.ANNUAL_BALANCE_SHEETS,
            cells,
            partial(upsert_statements, unit=["symbol"]),
        ),
        lambda: stage_quarantine(lake, tables.REJECTED_CELLS, rejected),
    )


def _annual_state(_: Lake, fetched: DataFrame) -> DataFrame:
    return fetched.withColumns({"dataset": F.lit(BALANCE_SHEET), "record": F.lit(True)})


STATEMENT_REFRESH = RefreshSpec(
    tables.STATEMENTS, merge_statement_feed, statement_state
)
_ANNUAL_REFRESH = RefreshSpec(
    tables.ANNUAL_BALANCE_SHEETS, _merge_annual_feed, _annual_state
)


def refresh_statements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge landed quarterly balance sheets, cash flows and income statements into the store.

    A refetched quarter replaces the entire stored quarter; quarters that a fetch no longer covers
    are retained. Each statement type has its own partition. Returns the merged cells.
    """
    lake = Lake(spark, data_dir, lake_dir)
    refresh_incrementally(lake, STATEMENT_DATASETS, STATEMENT_REFRESH)
    return lake.read(tables.STATEMENTS).drop("seq")


def refresh_annual_balance_sheets(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the annual balance sheet of each fetched symbol that has a balance sheet on record.

    The latest fetch replaces the symbol's entire sheet. Returns all stored sheets.
    """
    lake = Lake(spark, data_dir, lake_dir)
    worklist = (
        read_dataset_state(lake, BALANCE_SHEET)
        .filter("record")
        .withColumn("dataset", F.lit(ANNUAL_BALANCE_SHEETS))
    )
    refresh_incrementally(lake, [ANNUAL_BALANCE_SHEETS], _ANNUAL_REFRESH, worklist)
    return lake.read(tables.ANNUAL_BALANCE_SHEETS).drop("seq")


def repair_statement_orientation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Transpose balance sheets that have line items as rows, so that each row is a period.

    Sheets where neither axis consists solely of dates are listed in `unrepairable_sheets` and left unchanged.
    """
    lake = Lake(spark, data_dir, lake_dir)
    sheets = lake.read(tables.STATEMENT_FEED).filter(
        F.col("statement") == BALANCE_SHEET
    )
    repaired, unrepairable = repair_orientation(sheets)
    lake.publish_together(
        lambda: lake.stage(tables.REPAIRED_SHEETS, repaired),
        lambda: lake.stage(tables.UNREPAIRABLE_SHEETS, unrepairable),
    )
    return lake.read(tables.REPAIRED_SHEETS)


def statement_restatements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the statement values that changed between fetches, which a merge silently overwrites."""
    feed = Lake(spark, data_dir, lake_dir).read(tables.STATEMENT_FEED)
    return find_restatements(reshape_statement(feed).accepted)


def read_net_income_reports(lake: Lake) -> DataFrame:
    """Read all valid landed quarterly net income cells."""
    line_item = F.lit("Net Income")
    feed = statement_feed(lake, INCOME_STATEMENT)
    return reshape_statement(
        feed.filter(
            (F.col("row_label") == line_item) | (F.col("col_label") == line_item)
        )
    ).accepted


def point_in_time_fundamentals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each daily bar to the latest quarterly net income known before that day.

    A restatement applies only from the day after it was fetched, which avoids look-ahead bias in backtests.
    """
    lake = Lake(spark, data_dir, lake_dir)
    trading_days = lake.read(tables.DAILY_BARS).select("symbol", "bar_date")
    return attach_point_in_time_reports(
        trading_days, read_net_income_reports(lake)
    ).select(
        *trading_days.columns,
        "report.period_end",
        F.col("report.value").alias("net_income"),
        F.col("report.fetched_at").alias("known_at"),
    )


def trailing_financial_ratios(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute trailing twelve-month figures, margin, return on equity and leverage from the three statements.

    Trailing figures require exactly four reported quarters, and ratios require a positive denominator.
    """
    feed = statement_feed(Lake(spark, data_dir, lake_dir), *STATEMENT_DATASETS)
    return compute_trailing_ratios(reshape_statement(feed).accepted)
