"""Schema and file layout definitions for all tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import shard_folder

Partitioning = Mapping[str, Callable[[], Column]]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and file layout.

    Attributes:
        partitions: partition columns, each a short string derived from the row.
        order: columns used to distribute rows across files and sort them within each file.
        landed: whether the table is read from the data directory until a job publishes its own version.
    """

    name: str
    schema: str
    partitions: Partitioning = field(default_factory=dict)
    order: tuple[str, ...] = ()
    file_format: str = "parquet"
    landed: bool = False

    def partition_values(self) -> dict[str, Column]:
        """Return the expression for each partition column."""
        return {name: build_expr() for name, build_expr in self.partitions.items()}


def _by_shard(symbol: str = "symbol") -> Partitioning:
    return {"shard": lambda: shard_folder(symbol)}


def _by_month(*time_columns: str) -> Partitioning:
    return {"year_month": lambda: F.date_format(F.coalesce(*time_columns), "yyyy-MM")}


def _by_day(moment: str) -> Partitioning:
    return {"day": lambda: F.date_format(moment, "yyyy-MM-dd")}


def _by_year(moment: str) -> Partitioning:
    return {"yyyy": lambda: F.date_format(moment, "yyyy")}


def _by_dataset() -> Partitioning:
    return {"kind": lambda: F.col("dataset")}


def _quarantine_table(feed: Table, name: str) -> Table:
    return Table(name, f"{feed.schema}, reason string", _by_month("fetched_at"))


_OHLC_FIELDS = "open double, high double, low double, close double"
_BAR_VALUE_FIELDS = f"{_OHLC_FIELDS}, adj_close double, volume bigint, dividends double"
_EXTREME_FIELDS = "running_high double, running_low double"
_RATING_FIELDS = "strong_buy int, buy int, hold int, sell int, strong_sell int"
_FETCH_FIELDS = "batch_id bigint, seq bigint, symbol string, fetched_at timestamp"

# Merged rows keep a reference to their source feed row, so fetches can be merged in any order.
_LINEAGE_FIELDS = "batch_id bigint, seq bigint"

# Feeds and logs: written by the external vendor client and read-only here.

BAR_FEED = Table(
    "bar_feed",
    f"{_FETCH_FIELDS}, dataset string, bar_time string, {_OHLC_FIELDS}, adj_close string, volume bigint, "
    "dividends string, source_columns array<string>",
    landed=True,
)
STATEMENT_FEED = Table(
    "statement_feed",
    f"{_FETCH_FIELDS}, statement string, frequency string, row_label string, col_label string, "
    "value double",
    landed=True,
)
RATING_FEED = Table(
    "rating_feed", f"{_FETCH_FIELDS}, period string, {_RATING_FIELDS}", landed=True
)
INFO_FEED = Table(
    "info_feed",
    "batch_id bigint, symbol string, fetched_at timestamp, payload string",
    landed=True,
)
NEWS_FEED = Table("news_feed", f"{_FETCH_FIELDS}, payload string", landed=True)
FEEDS = (BAR_FEED, STATEMENT_FEED, RATING_FEED, INFO_FEED, NEWS_FEED)

FETCH_LOG = Table(
    "fetch_log",
    "batch_id bigint, attempt int, task_id bigint, symbol string, dataset string, "
    "requested_at timestamp, range_start timestamp, range_end timestamp, outcome string, "
    "message string",
    landed=True,
)
STORE_FILES = Table(
    "store_files", "path string, modified_at timestamp, content binary", landed=True
)
SERIES_FILES = Table("series_files", STORE_FILES.schema, landed=True)

# Tables seeded from landed data and then maintained by the jobs.

SYMBOLS = Table(
    "symbols",
    "symbol string, name string, sector string, industry string, country string, "
    "exchange string, asset_type string, delisted boolean, exchange_tz string, currency string",
    landed=True,
)
SYNC_STATE = Table(
    "sync_state",
    "symbol string, dataset string, delisted boolean, record boolean, first_day timestamp, "
    "last_day timestamp, last_update timestamp, next_update timestamp, last_check timestamp, "
    "next_check timestamp, check_status string, minute_rows bigint",
    landed=True,
)
TASK_EVENTS = Table(
    "task_events",
    "task_id bigint, event_type string, event_time timestamp, task_name string, log_id string, "
    "status string, message string",
    landed=True,
)
DAILY_BARS = Table(
    "daily_bars",
    f"symbol string, bar_date date, {_BAR_VALUE_FIELDS}, {_LINEAGE_FIELDS}",
    {**_by_shard(), **_by_year("bar_date")},
    ("symbol", "bar_date"),
    landed=True,
)
MINUTE_BARS = Table(
    "minute_bars",
    f"symbol string, ts timestamp, {_BAR_VALUE_FIELDS}, source_columns array<string>, {_LINEAGE_FIELDS}",
    {**_by_shard(), **_by_month("ts")},
    ("symbol", "ts"),
    landed=True,
)

# Tables built from scratch by the jobs.

STATEMENTS = Table(
    "statements",
    f"symbol string, statement string, period_end date, item string, value double, {_LINEAGE_FIELDS}",
    {"kind": lambda: F.col("statement"), **_by_year("period_end")},
    ("symbol", "period_end", "item"),
)
ANNUAL_BALANCE_SHEETS = Table(
    "annual_balance_sheets",
    f"symbol string, period_end date, item string, value double, {_LINEAGE_FIELDS}",
    _by_shard(),
    ("symbol", "period_end", "item"),
    "csv",
)
REPAIRED_SHEETS = Table(
    "repaired_sheets",
    "symbol string, batch_id bigint, seq bigint, period_end date, item string, value double, "
    "transposed boolean",
    order=("symbol", "batch_id", "period_end", "seq"),
)
RECOMMENDATIONS = Table(
    "recommendations",
    f"symbol string, month date, {_RATING_FIELDS}, {_LINEAGE_FIELDS}",
    _by_year("month"),
    ("symbol", "month"),
)
COMPANY_INFO = Table(
    "company_info",
    "symbol string, year int, month int, batch_id bigint, payload string",
    {
        "yyyy": lambda: F.format_string("%04d", "year"),
        "mm": lambda: F.format_string("%02d", "month"),
    },
    ("symbol",),
)
NEWS_ARTICLES = Table(
    "news_articles",
    f"id string, title string, fields map<string, string>, fetched_at timestamp, {_LINEAGE_FIELDS}",
    _by_month("fetched_at"),
)
NEWS_LINKS = Table(
    "news_links",
    "symbol string, id string, first_fetched_at timestamp",
    _by_month("first_fetched_at"),
    ("symbol", "id"),
)
NEWS_LISTS = Table(
    "news_lists", "symbol string, id string", _by_shard(), ("symbol", "id"), "csv"
)
FX_BARS = Table(
    "fx_bars",
    f"currency string, bar_date date, {_OHLC_FIELDS}, {_LINEAGE_FIELDS}, known_high double, known_low double",
    _by_year("bar_date"),
    ("currency", "bar_date"),
)
FX_SERIES = Table(
    "fx_series",
    f"currency string, bar_date date, {_OHLC_FIELDS}, {_EXTREME_FIELDS}",
    _by_shard("currency"),
    ("currency", "bar_date"),
    "csv",
)
FX_REGISTRY = Table(
    "fx_registry",
    "currency string, record boolean, row_count bigint, complete_rows bigint, first_day date, "
    "last_day date, close_std double, last_update timestamp",
    file_format="csv",
)
FX_EXTREMES = Table(
    "fx_extremes", f"currency string, bars bigint, last_date date, {_EXTREME_FIELDS}"
)
IMPORTED_FX = Table(
    "imported_fx",
    f"currency string, bar_date date, {_OHLC_FIELDS}, volume bigint, {_EXTREME_FIELDS}",
    order=("currency", "bar_date"),
)
IMPORTED_HISTORY = Table(
    "imported_history",
    f"symbol string, bar_date date, {_BAR_VALUE_FIELDS}, capital_gains double",
    _by_shard(),
    ("symbol", "bar_date"),
)
TASK_RUNS = Table(
    "task_runs",
    "task_id bigint, task_name string, log_id string, status string, started_at timestamp, "
    "end_time timestamp, message string",
)
NIGHTLY_PLAN = Table(
    "nightly_plan",
    "symbol string, dataset string, refreshed boolean, last_update timestamp, next_update timestamp, as_of timestamp",
)

# State tables for incremental refreshes.

FEED_FILES = Table(
    "feed_files",
    "feed string, file string, size bigint, modified_at timestamp, intake bigint",
)
FETCH_PARTS = Table(
    "fetch_parts",
    "dataset string, symbol string, batch_id bigint, word bigint, file string, bits bigint, "
    "fetched_at timestamp, intake bigint",
    _by_dataset(),
)
FEED_PROGRESS = Table(
    "feed_progress",
    "symbol string, dataset string, rows_landed bigint, last_update timestamp, "
    "latest struct<batch_id: bigint, row_count: bigint>, waiting_since bigint",
    _by_dataset(),
)
DAILY_CONFIRMATIONS = Table(
    "daily_confirmations",
    f"symbol string, bar_date date, digest bigint, {_LINEAGE_FIELDS}",
    _by_year("bar_date"),
    DAILY_BARS.order,
)
MINUTE_CONFIRMATIONS = Table(
    "minute_confirmations",
    f"symbol string, ts timestamp, digest bigint, {_LINEAGE_FIELDS}",
    _by_month("ts"),
    MINUTE_BARS.order,
)
SERIES_TALLIES = Table(
    "series_tallies",
    "table_name string, file string, size bigint, dataset string, symbol string, row_count bigint, "
    "first_day timestamp, last_day timestamp, last_batch bigint",
    {
        "source": lambda: F.concat_ws(
            "-", "table_name", F.regexp_extract("file", "^write=([^/]+)", 1)
        )
    },
)

# Tables maintained by the streaming jobs.

FETCH_ENDS = Table("fetch_ends", BAR_FEED.schema, _by_month("fetched_at"))
LIVE_MINUTES = Table(
    "live_minutes",
    f"symbol string, ts timestamp, {_OHLC_FIELDS}, volume bigint, {_LINEAGE_FIELDS}",
    _by_day("ts"),
    ("symbol", "ts"),
)
FIVE_MINUTE_BARS = Table(
    "five_minute_bars",
    f"symbol string, window_start timestamp, {_OHLC_FIELDS}, volume bigint, bar_count bigint",
    _by_day("window_start"),
    ("symbol", "window_start"),
)
FETCH_RECEIPTS = Table(
    "fetch_receipts",
    "batch_id bigint, symbol string, is_request boolean, seen_at timestamp, block bigint, "
    "bits bigint",
    _by_month("seen_at"),
    ("batch_id", "block"),
)
FETCH_OUTCOMES = Table(
    "fetch_outcomes",
    "batch_id bigint, symbol string, attempts bigint, rows_landed bigint, "
    "first_requested_at timestamp, landed_at timestamp, status string",
    _by_month("first_requested_at", "landed_at"),
    ("batch_id",),
)
RATE_LIMITED_ATTEMPTS = Table(
    "rate_limited_attempts",
    "batch_id bigint, attempt int, symbol string, dataset string, requested_at timestamp",
    _by_month("requested_at"),
)
RATE_LIMIT_BURSTS = Table(
    "rate_limit_bursts",
    "dataset string, burst_start timestamp, burst_end timestamp, attempts bigint, "
    "symbol_count bigint",
)

# Fetch requests for the vendor client. A null bound means unbounded, and `range_end` is exclusive.

_REQUEST_SCHEMA = (
    "symbol string, dataset string, range_start timestamp, range_end timestamp"
)
DAILY_REQUESTS = Table("daily_requests", _REQUEST_SCHEMA)
MINUTE_REQUESTS = Table("minute_requests", _REQUEST_SCHEMA)
ZERO_CLOSE_REQUESTS = Table("zero_close_requests", _REQUEST_SCHEMA)
GAP_REQUESTS = Table("gap_requests", _REQUEST_SCHEMA)
LOST_DAY_REQUESTS = Table("lost_day_requests", _REQUEST_SCHEMA)
HISTORY_RELOAD_REQUESTS = Table("history_reload_requests", _REQUEST_SCHEMA)
FX_RELOAD_REQUESTS = Table("fx_reload_requests", _REQUEST_SCHEMA)
RELOAD_REQUESTS = Table("reload_requests", _REQUEST_SCHEMA)
RESTART_WORKLIST = Table(
    "restart_worklist",
    "dataset string, symbol string, task_id bigint, run_status string, attempts bigint",
)

# Reports.

MINUTE_AUDIT = Table(
    "minute_audit",
    "symbol string, status string, row_count bigint, missing_count bigint, "
    "first_missing array<timestamp>",
)
DAMAGED_FILES = Table(
    "damaged_files", "path string, dataset string, symbol string, reason string"
)
UNREPAIRABLE_SHEETS = Table(
    "unrepairable_sheets", "symbol string, batch_id bigint, reason string"
)
SYMBOL_RESULTS = Table("symbol_results", "symbol string, status string, bars bigint")
SCRIPT_RESULTS = Table(
    "script_results", "symbol string, dataset string, status string, error string"
)
EXCHANGE_SESSIONS = Table(
    "exchange_sessions",
    "exchange string, session_date date, session_open timestamp, session_close timestamp",
)
EXCHANGE_DAYS = Table(
    "exchange_days",
    "exchange string, bar_date date, traded bigint, expected bigint, is_session boolean",
)
SYMBOLS_WITHOUT_EXCHANGE = Table(
    "symbols_without_exchange", "symbol string, minutes bigint"
)
_DUE_DATE_REPORT_SCHEMA = "dataset string, earliest_due date, latest_due date, mean_delay double, urgent_count bigint"
UPDATE_SCHEDULE_REPORT = Table("update_schedule_report", _DUE_DATE_REPORT_SCHEMA)
CHECK_SCHEDULE_REPORT = Table("check_schedule_report", _DUE_DATE_REPORT_SCHEMA)

# Quarantine tables: invalid input records, stored in full with the rejection reason.

REJECTED_DAILY_BARS = _quarantine_table(BAR_FEED, "rejected_daily_bars")
REJECTED_MINUTE_BARS = _quarantine_table(BAR_FEED, "rejected_minute_bars")
REJECTED_FX_BARS = _quarantine_table(BAR_FEED, "rejected_fx_bars")
REJECTED_CELLS = _quarantine_table(STATEMENT_FEED, "rejected_cells")
REJECTED_RATINGS = _quarantine_table(RATING_FEED, "rejected_ratings")
REJECTED_INFO = _quarantine_table(INFO_FEED, "rejected_info")
REJECTED_NEWS = _quarantine_table(NEWS_FEED, "rejected_news")
REJECTED_STORED_MINUTES = Table(
    "rejected_stored_minutes", f"{MINUTE_BARS.schema}, reason string"
)
REJECTED_FILE_ROWS = Table(
    "rejected_file_rows", "path string, position bigint, content string, reason string"
)

_REJECTED_LINE_SCHEMA = "path string, line_number int, line string, reason string"
REJECTED_SYMBOL_LINES = Table("rejected_symbol_lines", _REJECTED_LINE_SCHEMA)
REJECTED_STATE_LINES = Table("rejected_state_lines", _REJECTED_LINE_SCHEMA)
REJECTED_FX_LINES = Table("rejected_fx_lines", _REJECTED_LINE_SCHEMA)

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
