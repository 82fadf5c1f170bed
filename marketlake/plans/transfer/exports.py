"""Jobs that export stored data to files. Bar exports read back and return the data they wrote.

A `file_format` of `parquet` (case-insensitive) writes Parquet; anything else writes JSON records. `target`
is a folder that must not exist yet, and defaults to a new one under the lake's `exports` folder.
"""

import uuid
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import HISTORY, INCOME_STATEMENT, MINUTE_HISTORY
from marketlake.operators.statements import (
    QUARTER_KEY,
    build_line_item_columns,
    reshape_statement,
    normalize_statement_kind,
    upsert_statements,
    pivot_statement,
)
from marketlake.plans.fundamentals.statements import statement_feed
from marketlake.reader import (
    TimeBound,
    Columns,
    Symbols,
    filter_symbols,
    scan_daily,
    scan_minute,
)
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.exports import export, is_parquet
from marketlake.sources.lake import Lake

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

INCOME_SUMMARY_ITEMS = MappingProxyType(
    {
        "total_revenue": "Total Revenue",
        "gross_profit": "Gross Profit",
        "operating_income": "Operating Income",
        "net_income": "Net Income",
        "selling_admin_expense": "Selling & Admin. Expense",
    }
)


def _format_time_column(df: DataFrame, column_name: str) -> DataFrame:
    return df.withColumn(column_name, F.date_format(column_name, TIME_FORMAT))


def _write_export(
    lake: Lake, df: DataFrame, target: str | None, file_format: str
) -> DataFrame:
    return export(
        df, target or lake.folder.path(f"exports/{uuid.uuid4().hex}"), file_format
    )


def export_bars(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    dataset: str = HISTORY,
    symbols: Symbols = None,
    start: TimeBound = None,
    end: TimeBound = None,
    columns: Columns = None,
    file_format: str = "json",
    target: str | None = None,
) -> DataFrame:
    """Export daily or minute bars, optionally restricted to given symbols, times and columns.

    Both bounds are inclusive, and a bound without a UTC offset is interpreted in each exchange's local time.
    An unparseable bound, an unknown column or a symbol without bars raises an error.
    """
    lake = Lake(spark, data_dir, lake_dir)
    if dataset == HISTORY:
        bars = scan_daily(lake, symbols, start, end, columns)
        if not is_parquet(file_format):
            bars = _format_time_column(
                bars.withColumnRenamed("bar_date", "bar_time"), "bar_time"
            )
    elif dataset == MINUTE_HISTORY:
        bars = _format_time_column(
            scan_minute(lake, symbols, start, end, columns), "local_time"
        )
    else:
        raise ValueError(
            f"cannot export {dataset!r}; choose from {HISTORY}, {MINUTE_HISTORY}"
        )
    return _write_export(lake, bars, target, file_format)


def export_daily_json(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Export daily closes and volumes from 2023-01-03 to 2024-01-02 as JSON (an `export_bars` preset)."""
    options = {
        "start": "2023-01-03",
        "end": "2024-01-02",
        "columns": "close,volume,adj_close",
    }
    return export_bars(spark, data_dir, lake_dir, **options, target=target)


def export_minute_parquet(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Export minute closes and volumes from 2024-03-07 09:45 to 2024-03-12 as Parquet (an `export_bars` preset)."""
    options = {
        "dataset": MINUTE_HISTORY,
        "start": "2024-03-07 09:45",
        "end": "2024-03-12",
        "columns": "close,volume",
    }
    return export_bars(
        spark, data_dir, lake_dir, **options, file_format="parquet", target=target
    )


def export_financials_wide(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    kind: str = INCOME_STATEMENT,
    symbols: Symbols = None,
    headlines: Mapping[str, str] = INCOME_SUMMARY_ITEMS,
    file_format: str = "parquet",
    target: str | None = None,
) -> DataFrame:
    """Export stored and newly landed quarterly statements of one kind, pivoted to one column per line item.

    The files contain every line item. The returned DataFrame includes only the `headlines` items, so its
    schema stays stable when the vendor adds an item.
    """
    kind = normalize_statement_kind(kind)
    lake = Lake(spark, data_dir, lake_dir)
    existing = (
        lake.scan(tables.STATEMENTS)
        .filter(F.col("kind") == kind)
        .drop(*tables.STATEMENTS.partitions)
    )
    incoming = reshape_statement(statement_feed(lake, kind)).accepted
    line_items = checkpoint(
        filter_symbols(
            upsert_statements(existing, incoming, QUARTER_KEY), symbols, kind
        )
    )
    _write_export(
        lake,
        pivot_statement(line_items, build_line_item_columns(line_items)),
        target,
        file_format,
    )
    return pivot_statement(line_items, headlines)
