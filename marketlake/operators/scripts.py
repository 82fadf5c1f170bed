"""Run a user script that transforms each symbol's series into replacement rows.

A script is a function that takes an iterator of Arrow batches: one symbol's rows in time order, a few
thousand per batch. It returns batches or tables with the same columns. A streaming script never holds a full
series in memory, regardless of its length; use `make_pandas_script` when the whole series is needed at once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from marketlake.operators.per_symbol import group_batches_by_symbol
from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

Script = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch | pa.Table]]

ERROR_COLUMN = "script_error"

_BATCH_ROWS = 10_000


def make_pandas_script(transform: Callable[[pd.DataFrame], pd.DataFrame]) -> Script:
    """Wrap a pandas DataFrame transform as a script, for series that fit in memory, such as daily bars."""

    def script(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pdf = pa.Table.from_batches(batches).to_pandas(
            types_mapper=pd.ArrowDtype, use_threads=False
        )
        yield pa.Table.from_pandas(transform(pdf), preserve_index=False, nthreads=1)

    return script


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted bars by `ts`, keeping the last occurrence.

    Each batch's last bar is buffered so it can be compared with the first bar of the next batch.
    """
    buffer = []
    for batch in filter(len, batches):
        bars = pa.concat_batches([*buffer, batch])
        yield bars[:-1].filter(pc.not_equal(bars["ts"][:-1], bars["ts"][1:]))
        buffer = [bars[-1:]]
    yield from buffer


def fill_minute_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Example script: deduplicate bars by timestamp, fill missing prices and renumber `seq`.

    A missing close is forward-filled, and a missing open, high or low defaults to the close. Bars with a null
    timestamp, and those before the first close, are dropped. A negative volume raises ValueError.
    """

    def validate_and_filter(bars: pa.RecordBatch) -> pa.RecordBatch:
        if (min_volume := pc.min(bars["volume"]).as_py() or 0) < 0:
            raise ValueError(f"negative volume {min_volume}")
        return bars.filter(bars["ts"].is_valid())

    last_close = pa.scalar(None, pa.float64())
    rows_written = 0
    for bars in filter(
        len, _deduplicate_sorted_batches(map(validate_and_filter, batches))
    ):
        closes = pc.fill_null_forward(bars["close"]).fill_null(last_close)
        bars, last_close = bars.filter(closes.is_valid()), closes[-1]
        columns = dict(zip(bars.column_names, bars.columns, strict=True))
        columns |= {
            name: pc.coalesce(bars[name], closes.drop_null())
            for name in ("open", "high", "low", "close")
        }
        yield pa.record_batch(columns | {"seq": rows_written + np.arange(len(bars))})
        rows_written += len(bars)


def _coalesce_batches(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables into larger batches, since per-batch overhead dominates for short series."""
    buffer, buffered_rows = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_rows += len(table)
        if buffered_rows >= _BATCH_ROWS:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches(_BATCH_ROWS)
            buffer, buffered_rows = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def run_script(series: DataFrame, script: Script, order_by: Sequence[str]) -> DataFrame:
    """Return the script's output for each symbol, followed by a row with `ERROR_COLUMN` set if it failed.

    A script fails if it raises, omits a column, returns an incompatible type or emits rows for another symbol.
    Output is streamed, so rows emitted before the failure remain in the result.
    """
    schema = series.schema.toNullable().add(ERROR_COLUMN, "string")
    arrow_schema = to_arrow_schema(schema)
    columns = series.columns

    def process_symbol(
        symbol: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        try:
            for output in filter(len, script(batches)):
                if pc.unique(output["symbol"]).to_pylist() != [symbol]:
                    raise ValueError("rows of another symbol")
                yield pa.table(output).select(columns).append_column(
                    ERROR_COLUMN, pa.nulls(len(output))
                ).cast(arrow_schema)
        except Exception as error:
            yield pa.Table.from_pylist(
                [{"symbol": symbol, ERROR_COLUMN: f"{type(error).__name__}: {error}"}],
                arrow_schema,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            table
            for symbol, group in group_batches_by_symbol(batches)
            for table in process_symbol(symbol, group)
        )

    return (
        series.repartition("symbol")
        .sortWithinPartitions("symbol", *order_by)
        .mapInArrow(process_partition, schema)
    )
