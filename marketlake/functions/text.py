"""String helpers and ticker symbol normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, cast_if_matches

# The vendor's ticker for a currency is its code plus this suffix.
CURRENCY_SUFFIX = "=X"


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def normalize_symbol(symbol: ColumnOrName) -> Column:
    """Normalize a manually entered symbol to its stored form: stripped and upper-cased."""
    return F.upper(strip(symbol))


def symbol_initial(symbol: ColumnOrName) -> Column:
    """Return the symbol's first character, upper-cased."""
    return F.upper(F.substring(symbol, 1, 1))


def shard_folder(symbol: ColumnOrName) -> Column:
    """Return the symbol's shard directory: its initial if in A-Z or 0-9, else `_`. This caps tables at 37 shards."""
    return F.when(
        symbol_initial(symbol).rlike(r"^[A-Z0-9]\z"), symbol_initial(symbol)
    ).otherwise("_")


def currency_code(ticker: ColumnOrName) -> Column:
    """Convert a vendor ticker to a currency code, e.g. `MYR=X` to `MYR`."""
    return F.regexp_replace(ticker, rf"{CURRENCY_SUFFIX}\z", "")


def currency_ticker(code: ColumnOrName) -> Column:
    """Convert a currency code to a vendor ticker, e.g. `MYR` to `MYR=X`."""
    return F.concat(code, F.lit(CURRENCY_SUFFIX))


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse `true` or `false` case-insensitively. Returns null for anything else."""
    return cast_if_matches(text, "(?i)true|false", "boolean")
