"""Readers for the legacy store's currency files: one CSV history per currency, and the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import with_column_evaluated_once
from marketlake.functions.numbers import coerce_numeric, parse_integer
from marketlake.functions.text import parse_boolean
from marketlake.functions.times import parse_mixed_time, written_date
from marketlake.sources.store_files import (
    CURRENCY_FILE_PATTERN,
    CURRENCY_REGISTRY_PATTERN,
    field,
    matches_header_length,
    extract_path_group,
    scan_csv,
)

# Maps each price column to its CSV header.
PRICE_HEADERS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "running_high": "historical_max_ohlc",
    "running_low": "historical_min_ohlc",
}


def scan_currency_lines(files: DataFrame) -> DataFrame:
    """Parse each line of the currency histories into a typed bar. Invalid lines have a non-null `reason`."""
    lines = with_column_evaluated_once(
        scan_csv(files, CURRENCY_FILE_PATTERN), "bar_date", written_date(field("Date"))
    )
    reason = F.when(~matches_header_length(), "wrong field count").when(
        F.col("bar_date").isNull(), "unreadable Date"
    )
    return lines.select(
        "path",
        "line_number",
        "line",
        reason.alias("reason"),
        extract_path_group(CURRENCY_FILE_PATTERN).alias("currency"),
        "bar_date",
        parse_integer(field("Volume")).alias("volume"),
        *(
            coerce_numeric(field(header)).alias(name)
            for name, header in PRICE_HEADERS.items()
        ),
    )


def scan_currency_registry(files: DataFrame) -> DataFrame:
    """Parse the currency registry, whose timestamps use several historical formats."""
    return (
        scan_csv(files, CURRENCY_REGISTRY_PATTERN)
        .filter(matches_header_length() & (field("symbol") != ""))
        .select(
            field("symbol").alias("currency"),
            parse_boolean(field("record")).alias("record"),
            parse_mixed_time(field("last_update")).alias("last_update"),
            parse_mixed_time(field("last_day")).alias("last_day"),
        )
    )
