"""Price bar value columns and the storage encoding for adjusted closes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName
from marketlake.functions.numbers import nan_to_null

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
BAR_VALUES = (*OHLC, "adj_close", "volume", "dividends")


def encode_adj_close(adj_close: ColumnOrName, close: ColumnOrName = "close") -> Column:
    """Encode the adjusted close for storage, using null where it equals the close."""
    return F.nullif(adj_close, close)


def decode_adj_close() -> Column:
    """Return a stored bar's adjusted close, falling back to the close if it is null or NaN."""
    return F.coalesce(nan_to_null("adj_close"), "close")
