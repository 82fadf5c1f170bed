"""Numeric parsing, NaN handling and bitmap helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    ColumnOrName,
    as_column,
    cast_if_matches,
    quoted_col,
)

INFINITY = float("inf")

_DECIMAL_PATTERN = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < INFINITY, as_column(value))


def without_nans(rows: DataFrame) -> DataFrame:
    """Apply `nan_to_null` to every double column."""
    double_cols = [name for name, data_type in rows.dtypes if data_type == "double"]
    return rows.withColumns(
        {name: nan_to_null(quoted_col(name)) for name in double_cols}
    )


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and positive. False for NaN, which Spark sorts above infinity."""
    return (as_column(value) > 0) & (as_column(value) < INFINITY)


def coerce_numeric(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace. Returns null if invalid."""
    return finite_or_null(cast_if_matches(text, _DECIMAL_PATTERN, "double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string as an integer. Returns null if invalid."""
    return cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def clean_dividends(text: ColumnOrName) -> Column:
    """Extract the amount from a string such as `0.25 USD` by removing everything but digits and dots."""
    return F.regexp_replace(text, r"[^0-9.]", "").try_cast("double")


def bitmap_word_index(bit_index: ColumnOrName) -> Column:
    """Return the index of the 64-bit bitmap word that contains the given bit."""
    return F.shiftright(as_column(bit_index).cast("bigint"), 6)


def bitmap_bit_mask(bit_index: ColumnOrName) -> Column:
    """Return the mask that selects the given bit within its 64-bit word."""
    bit_offset = F.pmod(bit_index, F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
