"""Company profiles: schemaless JSON documents, archived by month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import any_not_null, with_column_evaluated_once
from marketlake.functions.documents import (
    has_key,
    is_non_empty_object,
    is_object,
    get_string,
    with_document,
)
from marketlake.operators.feeds import ValidationResult, split_valid_rows
from marketlake.operators.merge import keep_latest, upsert
from marketlake.operators.ordered import (
    number_runs,
    slice_ordered_groups,
    with_neighbours,
)

ARCHIVE_KEY = ("symbol", "year", "month")
SUMMARY_KEY = "longBusinessSummary"

# User-facing fallback messages for a profile with no summary and a symbol (%s) with no profile.
NO_SUMMARY_TEXT = "暂无公司详情介绍。"
NO_DOCUMENT_TEXT = "未找到该股票 %s 的公司描述。"

# Maps each change-tracked column to its JSON key.
TRACKED_KEYS = {"long_name": "longName", "sector": "sector", "industry": "industry"}


def parse_profiles(feed: DataFrame, *keys: str) -> DataFrame:
    """Parse the given keys into a `document` column. Profile ratios may be an unquoted NaN or Infinity."""
    return with_document(feed, *keys, allow_non_finite=True)


def filter_non_empty_profiles(feed: DataFrame, *keys: str) -> DataFrame:
    """Apply `parse_profiles` and keep the rows whose payload is a JSON object with at least one key."""
    return parse_profiles(feed, *keys).filter(is_non_empty_object())


def add_profile_flags(feed: DataFrame) -> DataFrame:
    """Flag whether each payload is a JSON object (`is_object`) and whether it is a non-empty one (`is_filled`)."""
    flags = {"is_object": is_object(), "is_filled": is_non_empty_object()}
    return parse_profiles(feed).withColumns(flags).drop("document")


def validate_profiles(flagged_feed: DataFrame) -> ValidationResult:
    """Validate profiles for archiving by fetch month. Empty objects are skipped rather than rejected."""
    raw = flagged_feed.drop("is_object", "is_filled")
    accepted, rejected = split_valid_rows(
        flagged_feed, raw, F.col("is_object"), "not a JSON object"
    )
    with_month = accepted.withColumns(
        {"year": F.year("fetched_at"), "month": F.month("fetched_at")}
    )
    profiles = with_month.filter("is_filled").select(
        *ARCHIVE_KEY, "batch_id", "payload"
    )
    return ValidationResult(profiles, rejected)


def upsert_info(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert profiles, keeping the latest fetch per symbol and month."""
    return upsert(stored, incoming, ARCHIVE_KEY, ["batch_id"])


def get_latest_info(archive: DataFrame) -> DataFrame:
    """Return each symbol's row for its latest archived month."""
    return keep_latest(archive, ["symbol"], ["year", "month"])


def select_info_month(
    archive: DataFrame, year: int | None, month: int | None
) -> DataFrame:
    """Return the archive rows for the given month, or each symbol's latest row if `year` or `month` is None."""
    if year is None or month is None:
        return get_latest_info(archive)
    return archive.filter((F.col("year") == int(year)) & (F.col("month") == int(month)))


def extract_from_latest_profile(
    feed: DataFrame, key: str, *values: Column
) -> DataFrame:
    """Extract `values` from `key` in each symbol's latest profile. Only the values are shuffled, not the documents."""
    extracted = filter_non_empty_profiles(feed, key).select(
        "symbol", "batch_id", *values
    )
    return keep_latest(extracted, ["symbol"], ["batch_id"]).drop("batch_id")


def describe_companies(symbols: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the business summary from each symbol's latest profile, or a fallback message saying what is missing."""
    latest_profiles = extract_from_latest_profile(
        feed,
        SUMMARY_KEY,
        F.date_format("fetched_at", "yyyy-MM").alias("info_month"),
        has_key(SUMMARY_KEY).alias("has_summary"),
        get_string(SUMMARY_KEY).alias("summary"),
    )
    has_summary = F.col("has_summary")
    source = (
        F.when(has_summary, "document")
        .when(~has_summary, "no_key")
        .otherwise("no_document")
    )
    description = (
        F.when(has_summary, F.col("summary"))
        .when(~has_summary, NO_SUMMARY_TEXT)
        .otherwise(F.format_string(NO_DOCUMENT_TEXT, "symbol"))
    )
    joined = symbols.select("symbol").join(latest_profiles, "symbol", "left")
    return joined.select(
        "symbol", "info_month", source.alias("source"), description.alias("description")
    )


def get_latest_summaries(feed: DataFrame) -> DataFrame:
    """Return each symbol's latest non-empty business summary as `description`."""
    summaries = with_column_evaluated_once(
        parse_profiles(feed, SUMMARY_KEY), "description", get_string(SUMMARY_KEY)
    )
    non_empty_summaries = summaries.filter(F.col("description") != "").select(
        "symbol", "batch_id", "description"
    )
    return keep_latest(non_empty_summaries, ["symbol"], ["batch_id"]).drop("batch_id")


def build_profile_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's name, sector and industry."""
    tracked_fields = F.struct(
        *(get_string(key).alias(name) for name, key in TRACKED_KEYS.items())
    )
    documents = (
        with_column_evaluated_once(
            parse_profiles(feed, *TRACKED_KEYS.values()), "profile", tracked_fields
        )
        .filter(any_not_null(f"profile.{name}" for name in TRACKED_KEYS))
        .select("symbol", "batch_id", "fetched_at", "profile")
        .distinct()
    )
    sliced = slice_ordered_groups(documents, ["symbol"], ["batch_id"])
    numbered = number_runs(
        sliced, F.col("profile"), lambda old, new: ~old.eqNullSafe(new)
    )
    start_time = F.when(F.col("starts_run"), F.col("fetched_at"))
    return (
        with_neighbours(numbered, following={"valid_to": start_time}, is_dealt=True)
        .groupBy(
            "symbol", F.col("run").cast("int").alias("version"), "profile", "valid_to"
        )
        .agg(F.max(start_time).alias("valid_from"), F.count("*").alias("documents"))
        .select("symbol", "version", "profile.*", "valid_from", "valid_to", "documents")
    )
