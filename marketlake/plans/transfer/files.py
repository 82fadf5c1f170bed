"""Jobs that import the legacy one-file-per-symbol store into tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import CURRENCY, HISTORY
from marketlake.functions.prices import BAR_VALUES
from marketlake.functions.text import currency_ticker
from marketlake.functions.times import to_local_date
from marketlake.operators.bars import DAILY_KEY
from marketlake.operators.fx import FX_KEY
from marketlake.operators.merge import (
    keep_first,
    keep_latest,
    upsert_non_null,
    filter_new_keys,
)
from marketlake.operators.requests import build_requests
from marketlake.operators.scheduling import STATE_KEY
from marketlake.operators.symbols import PROFILE_COLUMNS, with_time_zone
from marketlake.plans.steps import stage_rejected_lines
from marketlake.session import cached
from marketlake.sources import tables
from marketlake.sources.currency_files import scan_currency_lines
from marketlake.sources.lake import Lake, empty_frame
from marketlake.sources.parquet_files import scan_series_files
from marketlake.sources.store_files import (
    CURRENCY_FILE_PATTERN,
    filter_files,
    extract_path_group,
    scan_store_folder,
)
from marketlake.sources.symbol_exports import (
    list_exported_columns,
    unpivot_state,
    scan_state_lines,
    scan_symbol_lines,
)

# Columns that an imported symbol table always has, even if they are missing from the exports.
CORE_SYMBOL_COLUMNS = (
    "symbol",
    *PROFILE_COLUMNS,
    "history_record",
    "history_last_update",
    "history_first_day",
    "history_last_day",
)


def _drop_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("reason").isNull()).drop("line", "reason")


def deduplicate_file_rows(
    rows: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate Parquet file rows by key, keeping the last by path and position. Rows with a null key are dropped."""
    order_columns = ("path", "position")
    valid_rows = rows.dropna(subset=list(keys)).select(
        *keys, *value_columns, *order_columns
    )
    return keep_latest(valid_rows, keys, order_columns).drop(*order_columns)


def build_history_bars(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Convert history file rows to one bar per symbol and local date."""
    bars = with_time_zone(rows, symbols).withColumn("bar_date", to_local_date("moment"))
    return deduplicate_file_rows(bars, DAILY_KEY, [*BAR_VALUES, "capital_gains"])


def build_currency_bars(lines: DataFrame) -> DataFrame:
    """Convert valid currency file lines to one bar per currency and date, keeping the first occurrence."""
    order_columns = ("path", "line_number")
    return keep_first(_drop_rejected_lines(lines), FX_KEY, order_columns).drop(
        *order_columns
    )


def find_corrupt_currency_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `path` and `symbol` of each currency file that has no valid lines."""
    corrupt_files = filter_new_keys(
        filter_files(files, CURRENCY_FILE_PATTERN),
        _drop_rejected_lines(lines).select("path").distinct(),
        ["path"],
    )
    return corrupt_files.select(
        "path",
        currency_ticker(extract_path_group(CURRENCY_FILE_PATTERN)).alias("symbol"),
    )


def import_history_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the per-symbol daily history files into one table, matching their columns by name.

    Duplicate dates keep the last row. A corrupt file produces a full-reload request instead.
    """
    lake = Lake(spark, data_dir, lake_dir)
    with cached(
        scan_series_files(lake.read(tables.STORE_FILES), HISTORY).drop("source_columns")
    ) as rows:
        bars = build_history_bars(rows, lake.read(tables.SYMBOLS))
        reload_requests = build_requests(
            rows.filter(F.col("damage").isNotNull()), HISTORY
        ).distinct()
        lake.publish_together(
            lambda: lake.stage(tables.IMPORTED_HISTORY, bars),
            lambda: lake.stage(tables.HISTORY_RELOAD_REQUESTS, reload_requests),
        )
    return lake.read(tables.IMPORTED_HISTORY)


def import_fx_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the per-currency CSV files into one typed table, matching their columns by name.

    Duplicate dates keep the first line. Invalid lines are quarantined, and a file with no
    valid lines produces a full-reload request.
    """
    lake = Lake(spark, data_dir, lake_dir)
    files = lake.read(tables.STORE_FILES)
    with cached(scan_currency_lines(files)) as lines:
        reload_tickers = (
            find_corrupt_currency_files(files, lines).select("symbol").distinct()
        )
        lake.publish_together(
            lambda: lake.stage(tables.IMPORTED_FX, build_currency_bars(lines)),
            lambda: lake.stage(
                tables.FX_RELOAD_REQUESTS, build_requests(reload_tickers, CURRENCY)
            ),
            lambda: stage_rejected_lines(lake, tables.REJECTED_FX_LINES, lines),
        )
    return lake.read(tables.IMPORTED_FX)


def import_symbols_tsv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the symbol table from TSV exports, inferring each column's type from its name.

    Malformed lines and all lines of a duplicated symbol are quarantined. Columns missing from the exports,
    such as `exchange_tz`, become null. An import with no valid lines leaves the table unchanged.
    """
    lake = Lake(spark, data_dir, lake_dir)
    files = lake.read(tables.STORE_FILES)
    lines = scan_symbol_lines(
        files,
        list(dict.fromkeys([*CORE_SYMBOL_COLUMNS, *list_exported_columns(files)])),
    )
    symbols = _drop_rejected_lines(lines).select("typed.*")
    stage_rejects = partial(
        stage_rejected_lines, lake, tables.REJECTED_SYMBOL_LINES, lines
    )
    if symbols.isEmpty():
        lake.publish(stage_rejects())
        return symbols.select(*CORE_SYMBOL_COLUMNS)
    lake.publish_together(partial(lake.stage, tables.SYMBOLS, symbols), stage_rejects)
    return lake.read(tables.SYMBOLS).select(*CORE_SYMBOL_COLUMNS)


def migrate_wide_state(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    host_zone: str = "Asia/Kuala_Lumpur"
) -> DataFrame:
    """Unpivot wide state exports (one column per dataset and field) and upsert them into the state table.

    Non-null exported values overwrite stored ones; all other rows and values are preserved. `host_zone` is
    the time zone of the host that wrote the exported timestamps. Returns the exported rows.
    """
    lake = Lake(spark, data_dir, lake_dir)
    lines = scan_state_lines(lake.read(tables.STORE_FILES))
    state = unpivot_state(_drop_rejected_lines(lines), host_zone)
    lake.publish_together(
        lambda: lake.stage(
            tables.SYNC_STATE,
            upsert_non_null(lake.read(tables.SYNC_STATE), state, STATE_KEY),
        ),
        lambda: stage_rejected_lines(lake, tables.REJECTED_STATE_LINES, lines),
    )
    return state.select(
        *STATE_KEY, "record", "last_update", "first_day", "last_day", "minute_rows"
    )


def import_store_folder(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, folder: str
) -> DataFrame:
    """Load a filesystem folder of per-symbol files as the legacy store read by imports, recovery and file backups.

    Returns the file count and total size of each top-level folder.
    """
    lake = Lake(spark, data_dir, lake_dir)
    lake.publish_together(
        lambda: lake.stage(tables.STORE_FILES, scan_store_folder(spark, folder)),
        lambda: lake.stage(
            tables.SERIES_FILES, empty_frame(spark, tables.SERIES_FILES.schema)
        ),
    )
    files_by_folder = lake.read(tables.STORE_FILES).groupBy(
        F.substring_index("path", "/", 1).alias("folder")
    )
    return files_by_folder.agg(
        F.count("*").alias("files"), F.sum(F.length("content")).alias("size_bytes")
    )
