"""Readers for the legacy store's Parquet files: one small file per dataset and symbol, with schema drift.

The file contents are in a binary column, which Spark's Parquet reader cannot open, so tasks decode them with Arrow.
"""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.datasets import (
    HISTORY,
    MINUTE_HISTORY,
    RECOMMENDATIONS,
    STATEMENT_DATASETS,
)
from marketlake.functions.numbers import without_nans
from marketlake.session import register_pickle_by_value
from marketlake.sources.store_files import (
    filter_files,
    parquet_file_pattern,
    extract_path_group,
)

register_pickle_by_value(__name__)

# Maps each value column to its source column name and type.
_BAR_COLUMNS = {
    "open": ("Open", pa.float64()),
    "high": ("High", pa.float64()),
    "low": ("Low", pa.float64()),
    "close": ("Close", pa.float64()),
    "adj_close": ("Adj Close", pa.float64()),
    "volume": ("Volume", pa.int64()),
    "dividends": ("Dividends", pa.float64()),
    "capital_gains": ("Capital Gains", pa.float64()),
}
_RATING_COLUMNS = {
    "strong_buy": ("strongBuy", pa.int32()),
    "buy": ("buy", pa.int32()),
    "hold": ("hold", pa.int32()),
    "sell": ("sell", pa.int32()),
    "strong_sell": ("strongSell", pa.int32()),
}

# The time column and the value columns in each dataset's files.
SERIES_LAYOUTS = {
    HISTORY: ("Date", _BAR_COLUMNS),
    MINUTE_HISTORY: ("Datetime", _BAR_COLUMNS),
    RECOMMENDATIONS: ("date", _RATING_COLUMNS),
}
# The default column for a statement's row labels.
_SHEET_INDEX_COLUMN = "index"

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_METADATA_TYPES = {"path": pa.string(), "damage": pa.string(), "position": pa.int64()}


def _numbers(
    table: pa.Table, name: str, data_type: pa.DataType
) -> pa.Array | pa.ChunkedArray:
    if name not in table.column_names:
        return pa.nulls(len(table), data_type)
    if table[name].type == data_type:
        return table[name]
    coerced = pd.to_numeric(table[name].to_pandas(), errors="coerce")
    return pa.array(coerced, from_pandas=True).cast(data_type, safe=False)


def scan_files_permissive(
    files_df: DataFrame,
    pattern: str,
    column_types: dict[str, pa.DataType],
    transform: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Apply `transform` to each matching file and return the rows with their `dataset`, `symbol` and `position`.

    An unreadable file does not fail the scan. It yields one row with null values and the reason in `damage`.
    """
    schema = pa.schema(_METADATA_TYPES | column_types)

    def decode_file(path: str, content: pa.Buffer) -> pa.Table:
        try:
            table = transform(pq.ParquetFile(content).read(use_threads=False))
        except (pa.ArrowException, OSError, KeyError, TypeError, ValueError) as error:
            reason = (
                "no time column"
                if isinstance(error, KeyError)
                else "not readable Parquet"
            )
            return pa.Table.from_pylist(
                [{"path": path, "damage": reason if content.size else "empty"}], schema
            )
        metadata = [
            pa.repeat(path, len(table)),
            pa.nulls(len(table), pa.string()),
            pa.array(range(len(table)), pa.int64()),
        ]
        return pa.Table.from_arrays([*metadata, *table.columns], schema=schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                yield from decode_file(path, content.as_buffer()).to_batches()

    df = (
        filter_files(files_df, pattern)
        .select("path", "content")
        .mapInArrow(decode_batches, from_arrow_schema(schema))
    )
    return without_nans(df).withColumns(
        {
            "dataset": extract_path_group(pattern, 1),
            "symbol": extract_path_group(pattern, 2),
        }
    )


def scan_series_files(files_df: DataFrame, dataset: str) -> DataFrame:
    """Read a dataset's bars or ratings, with the timestamp in `moment`. Missing value columns are null."""
    time_column, value_columns = SERIES_LAYOUTS[dataset]

    def normalize_schema(table: pa.Table) -> pa.Table:
        values = {name: _numbers(table, *spec) for name, spec in value_columns.items()}
        source_columns = pa.repeat(table.column_names, len(table))
        return pa.table(
            {
                "moment": table[time_column].cast(_UTC_TIMESTAMP, safe=False),
                "source_columns": source_columns,
                **values,
            }
        )

    column_types = {"moment": _UTC_TIMESTAMP, "source_columns": pa.list_(pa.string())}
    column_types |= {name: data_type for name, (_, data_type) in value_columns.items()}
    return scan_files_permissive(
        files_df, parquet_file_pattern(dataset), column_types, normalize_schema
    )


def _get_index_column(sheet: pa.Table) -> str:
    """Return the name of the row label column, which pandas generates if the DataFrame's index was unnamed."""
    index_columns = [
        name
        for name in (sheet.schema.pandas_metadata or {}).get("index_columns", [])
        if isinstance(name, str)
    ]
    return index_columns[0] if index_columns else _SHEET_INDEX_COLUMN


def _unpivot_sheet(sheet: pa.Table) -> pa.Table:
    def format_label(value: object) -> str:
        return str(value).removesuffix(" 00:00:00")

    index_column = _get_index_column(sheet)
    row_labels = [
        None if value is None else format_label(value)
        for value in sheet[index_column].to_pylist()
    ]
    value_columns = [name for name in sheet.column_names if name != index_column]
    values = [_numbers(sheet, name, pa.float64()).to_pylist() for name in value_columns]
    return pa.table(
        {
            "row_label": pa.array(row_labels * len(value_columns), pa.string()),
            "col_label": pa.array(
                [format_label(name) for name in value_columns for _ in row_labels],
                pa.string(),
            ),
            "value": pa.array(
                [value for column in values for value in column], pa.float64()
            ),
        }
    )


def scan_statement_files(files_df: DataFrame) -> DataFrame:
    """Unpivot the statement files, pandas DataFrames saved in either orientation, into one row per cell."""
    column_types = {
        "row_label": pa.string(),
        "col_label": pa.string(),
        "value": pa.float64(),
    }
    cells_df = scan_files_permissive(
        files_df,
        parquet_file_pattern(*STATEMENT_DATASETS),
        column_types,
        _unpivot_sheet,
    )
    return cells_df.withColumnRenamed("dataset", "statement")


def inspect_series_files(files_df: DataFrame, dataset: str) -> DataFrame:
    """Return one row per Parquet file of a dataset, with its `row_count` or, if unreadable, the reason in `damage`."""

    def count_rows(table: pa.Table) -> pa.Table:
        time_column = (
            SERIES_LAYOUTS[dataset][0]
            if dataset in SERIES_LAYOUTS
            else _get_index_column(table)
        )
        return pa.table({"row_count": [len(table[time_column])]})

    return scan_files_permissive(
        files_df, parquet_file_pattern(dataset), {"row_count": pa.int64()}, count_rows
    ).drop("position")
