"""Read API for querying stored market data by symbol, for example from an analyst's notebook.

Symbols are case-insensitive and may be passed as a string or a list; None selects all. Requesting a symbol
with no matching data raises `LookupError`. Bar reads scan only the requested symbols' shards.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import without_nans
from marketlake.functions.prices import BAR_VALUES, decode_adj_close
from marketlake.functions.text import shard_folder
from marketlake.functions.times import to_utc, local_time
from marketlake.operators.bars import DAILY_KEY, MINUTE_KEY
from marketlake.operators.info import describe_companies, select_info_month
from marketlake.operators.merge import ARRIVAL_ORDER
from marketlake.operators.selection import (
    WIDEST_OFFSET,
    filter_time_range,
    parse_bound,
    project_columns,
)
from marketlake.operators.statements import (
    build_line_item_columns,
    normalize_statement_kind,
    pivot_statement,
)
from marketlake.operators.symbols import PROFILE_COLUMNS, with_time_zone
from marketlake.sources import tables
from marketlake.sources.lake import Lake

Symbols = str | Sequence[str] | None
TimeBound = str | datetime | None
Columns = str | Sequence[str] | None


def _normalize_symbols(symbols: str | Sequence[str]) -> list[str]:
    return sorted(
        {
            symbol.strip().upper()
            for symbol in ([symbols] if isinstance(symbols, str) else symbols)
        }
    )


def filter_symbols(df: DataFrame, symbols: Symbols, data_label: str) -> DataFrame:
    """Filter to the requested symbols. `data_label` names the data in the error raised if a symbol has no rows."""
    if symbols is None:
        return df
    requested_symbols = _normalize_symbols(symbols)
    if "shard" in df.columns:
        shards = [
            shard_folder(F.lit(prefix))
            for prefix in sorted({symbol[:1] for symbol in requested_symbols})
        ]
        df = df.filter(F.col("shard").isin(shards))
    df = df.filter(F.col("symbol").isin(requested_symbols))
    missing_symbols = set(requested_symbols) - {
        row.symbol for row in df.select("symbol").distinct().collect()
    }
    if missing_symbols:
        raise LookupError(f"no {data_label} for {', '.join(sorted(missing_symbols))}")
    return df


def scan_daily(
    lake: Lake,
    symbols: Symbols = None,
    start: TimeBound = None,
    end: TimeBound = None,
    columns: Columns = None,
    *,
    fill_adj_close: bool = False,
) -> DataFrame:
    """Read daily bars from `start` to `end`, inclusive.

    An `adj_close` that equals the close is stored as null; set `fill_adj_close` to restore it.
    """
    start, end = parse_bound(start), parse_bound(end)
    bars = filter_symbols(lake.scan(tables.DAILY_BARS), symbols, "daily bars")
    if start:
        bars = bars.filter(F.col("yyyy") >= f"{to_utc(start).year:04d}")
    if end:
        bars = bars.filter(F.col("yyyy") <= f"{to_utc(end).year:04d}")
    if fill_adj_close:
        bars = bars.withColumn("adj_close", decode_adj_close())
    bars_in_range = filter_time_range(bars, "bar_date", start, end).select(
        *DAILY_KEY, *BAR_VALUES
    )
    return project_columns(without_nans(bars_in_range), columns, DAILY_KEY)


def scan_minute(
    lake: Lake,
    symbols: Symbols = None,
    start: TimeBound = None,
    end: TimeBound = None,
    columns: Columns = None,
) -> DataFrame:
    """Read minute bars from `start` to `end`, inclusive, with their exchange's `local_time`.

    A bound with a UTC offset is the same instant for all symbols. A naive bound uses each exchange's local time.
    """
    start, end = parse_bound(start), parse_bound(end)
    bars = filter_symbols(lake.scan(tables.MINUTE_BARS), symbols, "minute bars")
    if start:
        bars = bars.filter(
            F.col("year_month") >= f"{to_utc(start) - WIDEST_OFFSET:%Y-%m}"
        )
    if end:
        bars = bars.filter(
            F.col("year_month") <= f"{to_utc(end) + WIDEST_OFFSET:%Y-%m}"
        )
    bars_with_zone = with_time_zone(bars, lake.read(tables.SYMBOLS))
    bars_in_range = filter_time_range(
        bars_with_zone, "ts", start, end, F.col("zone")
    ).select(*MINUTE_KEY, local_time("ts").alias("local_time"), *BAR_VALUES)
    return project_columns(
        without_nans(bars_in_range), columns, [*MINUTE_KEY, "local_time"]
    )


def scan_statements(lake: Lake, kind: str, symbols: Symbols = None) -> DataFrame:
    """Read one kind of quarterly statement, pivoted to one row per symbol and quarter and one column per line item."""
    line_items = lake.scan(tables.STATEMENTS).filter(
        F.col("kind") == normalize_statement_kind(kind)
    )
    line_items = filter_symbols(line_items, symbols, kind)
    return pivot_statement(line_items, build_line_item_columns(line_items))


def scan_recommendations(lake: Lake, symbols: Symbols = None) -> DataFrame:
    """Read the monthly analyst recommendation counts."""
    return filter_symbols(
        lake.read(tables.RECOMMENDATIONS), symbols, "recommendations"
    ).drop(*ARRIVAL_ORDER)


def scan_monthly_info(
    lake: Lake,
    symbols: Symbols = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Read the company profiles for exactly the given month, or the latest ones if `year` or `month` is omitted."""
    archive = lake.scan(tables.COMPANY_INFO)
    if year is not None and month is not None:
        archive = archive.filter(
            (F.col("yyyy") == f"{int(year):04d}") & (F.col("mm") == f"{int(month):02d}")
        )
    profiles = filter_symbols(archive, symbols, "company document")
    return select_info_month(
        profiles.select("symbol", "year", "month", "payload"), year, month
    )


def scan_news(lake: Lake, symbols: Symbols = None) -> DataFrame:
    """Read the articles linked to each symbol, with their flattened `fields`."""
    links = filter_symbols(lake.scan(tables.NEWS_LINKS), symbols, "news")
    articles = lake.read(tables.NEWS_ARTICLES)
    return links.join(articles, "id").select(
        "symbol", "id", "first_fetched_at", "title", "fields"
    )


def get_company_description(lake: Lake, symbol: str) -> str | None:
    """Return the business summary from a symbol's latest archived profile, or a message saying what is missing."""
    (normalized_symbol,) = _normalize_symbols(symbol)
    archived_profiles = lake.read(tables.COMPANY_INFO).filter(
        F.col("symbol") == normalized_symbol
    )
    profiles = archived_profiles.withColumn(
        "fetched_at", F.make_date("year", "month", F.lit(1))
    )
    symbol_df = lake.spark.range(1).select(F.lit(normalized_symbol).alias("symbol"))
    return describe_companies(symbol_df, profiles).first().description


def lookup_symbol(lake: Lake, symbol: str) -> dict[str, object] | None:
    """Return a symbol's profile, or None if the symbol is unknown."""
    profile = (
        lake.read(tables.SYMBOLS)
        .filter(F.col("symbol").isin(_normalize_symbols(symbol)))
        .select(*PROFILE_COLUMNS)
        .first()
    )
    return None if profile is None else profile.asDict()
