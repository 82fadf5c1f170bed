"""Apply a user-defined calculation to each symbol's daily time series."""

from collections.abc import Callable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.functions.prices import BAR_VALUES
from marketlake.operators.bars import DAILY_KEY
from marketlake.operators.joins import restrict_to_worklist
from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

Calculation = Callable[[pd.DataFrame], object]

_RESULTS_PER_BATCH = 1_000


def smoothed_close(bars: pd.DataFrame) -> float | None:
    """Return the exponential moving average of the close, raising on negative prices. An example calculation."""
    closes = bars["close"].dropna().tolist()
    if not closes:
        return None
    if min(closes) < 0:
        raise ValueError(f"negative close {min(closes)}")
    ema, *remaining_closes = closes
    for close in remaining_closes:
        ema = 0.9 * ema + 0.1 * close
    return ema


def group_batches_by_symbol(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield each symbol with a lazy iterator over its record batches. The input must be sorted by symbol."""

    def split_batches() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["symbol"])
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for symbol, (start, end) in zip(
                runs.values.to_pylist(), bounds, strict=True
            ):
                yield symbol, batch[start:end]

    for symbol, group in groupby(split_batches(), key=itemgetter(0)):
        yield symbol, (chunk for _, chunk in group)


def calculate_per_symbol(
    selected_symbols: DataFrame,
    daily_bars: DataFrame,
    calculation: Calculation,
    output_column: str,
    data_type: str,
) -> DataFrame:
    """Call `calculation` with each selected symbol's bars as a pandas DataFrame sorted by ascending date.

    The calculation returns a scalar of `data_type`, stored in `output_column`. `status` is `ok` on
    success, `failed` if it raised or returned the wrong type, or `empty` if it returned None or the
    symbol has no bars.

    A series has one bar per date, so even a century of history is only a few megabytes. Multiple
    series share each Arrow batch, because the per-group overhead of `applyInPandas` would exceed the
    cost of the calculation on short series.
    """
    schema = StructType.fromDDL(
        f"symbol string, bars bigint, status string, value {data_type}, error string"
    )
    arrow_schema = to_arrow_schema(schema)
    value_type = arrow_schema.field("value").type

    def apply_calculation(symbol: str, bars: pa.Table) -> dict[str, object]:
        try:
            value = pa.scalar(
                calculation(bars.to_pandas(use_threads=False)), value_type
            ).as_py()
            result = {"status": "empty" if value is None else "ok", "value": value}
        except Exception as error:
            result = {"status": "failed", "error": f"{type(error).__name__}: {error}"}
        return {"symbol": symbol, "bars": len(bars), **result}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            apply_calculation(symbol, pa.Table.from_batches(group))
            for symbol, group in group_batches_by_symbol(batches)
        )
        while chunk := list(islice(records, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    selected_bars = restrict_to_worklist(daily_bars, selected_symbols).select(
        *DAILY_KEY, *BAR_VALUES
    )
    results = (
        selected_bars.repartition("symbol")
        .sortWithinPartitions(*DAILY_KEY)
        .mapInArrow(process_partition, schema)
    )
    return (
        selected_symbols.select("symbol")
        .join(results, "symbol", "left")
        .fillna({"status": "empty", "bars": 0})
        .select(
            "symbol", "status", "bars", F.col("value").alias(output_column), "error"
        )
    )
