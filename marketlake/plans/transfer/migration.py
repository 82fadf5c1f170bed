"""Full migration of the legacy one-file-per-symbol store, so that it can be decommissioned."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import (
    CURRENCY,
    HISTORY,
    INFO,
    MINUTE_HISTORY,
    NEWS,
    RECOMMENDATIONS,
    SERIES_DATASETS,
)
from marketlake.functions.prices import BAR_VALUES, OHLC, encode_adj_close
from marketlake.operators.bars import DAILY_KEY, MINUTE_KEY
from marketlake.operators.extremes import KNOWN_EXTREME_COLUMNS
from marketlake.operators.fx import FX_KEY, append_fx
from marketlake.operators.info import ARCHIVE_KEY, add_profile_flags
from marketlake.operators.merge import union_by_name, filter_new_keys
from marketlake.operators.news import LINK_KEY, extract_article_links
from marketlake.operators.ratings import RATING_KEY, RATINGS
from marketlake.operators.requests import build_full_reload_requests
from marketlake.operators.statements import QUARTER_KEY, reshape_statement
from marketlake.plans.bars.upserts import DAILY_STORE, MINUTE_STORE
from marketlake.plans.currencies.series import stage_fx_series
from marketlake.plans.news.articles import stage_links
from marketlake.plans.operations.refreshes import compute_state_changes
from marketlake.plans.steps import read_legacy_store, stage_findings, stage_state
from marketlake.plans.transfer.files import (
    build_currency_bars,
    find_corrupt_currency_files,
    build_history_bars,
    deduplicate_file_rows,
)
from marketlake.session import checkpoint, run_concurrently
from marketlake.sources import store_files, tables
from marketlake.sources.currency_files import scan_currency_lines
from marketlake.sources.lake import Lake, StagedWrite, empty_frame
from marketlake.sources.parquet_files import scan_series_files, scan_statement_files
from marketlake.sources.store_files import NEWS_LIST_PATTERN
from marketlake.sources.tables import Table
from marketlake.sources.tallies import update_file_stats


class ExtractResult(NamedTuple):
    """Data extracted for one table: valid `rows`, corrupt files (`damaged`) and `rejected` rows from readable files."""

    rows: DataFrame
    damaged: DataFrame
    rejected: DataFrame


def _report_corrupt_files(
    files: DataFrame, dataset: str | Column, reason: str | Column
) -> DataFrame:
    report = files.select(
        "path", F.lit(dataset).alias("dataset"), "symbol", F.lit(reason).alias("reason")
    )
    return report.filter(F.col("reason").isNotNull())


def _report_rejected_rows(
    rows: DataFrame, position_column: str, content: Column, reason: str | Column
) -> DataFrame:
    report = rows.select("path", position_column, content, F.lit(reason)).toDF(
        "path", "position", "content", "reason"
    )
    return report.dropna(subset=["position", "reason"])


def _extract_series(
    lake: Lake, dataset: str, transform: Callable[[DataFrame], DataFrame]
) -> ExtractResult:
    rows = checkpoint(scan_series_files(read_legacy_store(lake), dataset))
    null_timestamp_rows = _report_rejected_rows(
        rows.filter(F.col("moment").isNull()),
        "position",
        F.to_json(F.struct("*")),
        "no time",
    )
    return ExtractResult(
        transform(rows),
        _report_corrupt_files(rows, dataset, F.col("damage")),
        null_timestamp_rows,
    )


def _daily_bars(lake: Lake) -> ExtractResult:
    def build_bars(rows: DataFrame) -> DataFrame:
        return build_history_bars(rows, lake.read(tables.SYMBOLS)).withColumn(
            "adj_close", encode_adj_close("adj_close")
        )

    return _extract_series(lake, HISTORY, build_bars)


def _minute_bars(lake: Lake) -> ExtractResult:
    def build_bars(rows: DataFrame) -> DataFrame:
        return deduplicate_file_rows(
            rows.withColumnRenamed("moment", "ts"),
            MINUTE_KEY,
            [*BAR_VALUES, "source_columns"],
        )

    return _extract_series(lake, MINUTE_HISTORY, build_bars)


def _extract_ratings(lake: Lake) -> ExtractResult:
    def build_monthly_ratings(rows: DataFrame) -> DataFrame:
        return deduplicate_file_rows(
            rows.withColumn("month", F.trunc("moment", "month")), RATING_KEY, RATINGS
        )

    return _extract_series(lake, RECOMMENDATIONS, build_monthly_ratings)


def _extract_currency_bars(lake: Lake) -> ExtractResult:
    files = read_legacy_store(lake)
    lines = checkpoint(scan_currency_lines(files))
    bars = build_currency_bars(lines).select(
        *FX_KEY, *OHLC, "running_high", "running_low"
    )
    return ExtractResult(
        bars.toDF(*FX_KEY, *OHLC, *KNOWN_EXTREME_COLUMNS),
        _report_corrupt_files(
            find_corrupt_currency_files(files, lines), CURRENCY, "no usable line"
        ),
        _report_rejected_rows(lines, "line_number", F.col("line"), F.col("reason")),
    )


def _extract_statements(lake: Lake) -> ExtractResult:
    raw_rows = checkpoint(scan_statement_files(read_legacy_store(lake)))
    line_items, invalid_rows = reshape_statement(raw_rows)
    return ExtractResult(
        deduplicate_file_rows(line_items, [*QUARTER_KEY, "item"], ["value"]),
        _report_corrupt_files(raw_rows, F.col("statement"), F.col("damage")),
        _report_rejected_rows(
            invalid_rows,
            "position",
            F.to_json(F.struct("row_label", "col_label", "value")),
            F.col("reason"),
        ),
    )


def _extract_profiles(lake: Lake) -> ExtractResult:
    profiles = checkpoint(
        add_profile_flags(store_files.scan_info_files(read_legacy_store(lake)))
    )
    return ExtractResult(
        profiles.filter("is_filled").select(*ARCHIVE_KEY, "payload"),
        _report_corrupt_files(
            profiles.filter("NOT is_object"), INFO, "not a JSON object"
        ),
        empty_frame(lake.spark, tables.REJECTED_FILE_ROWS.schema),
    )


def _extract_news_links(lake: Lake) -> ExtractResult:
    files = read_legacy_store(lake)
    files_without_id = store_files.scan_headers(files, NEWS_LIST_PATTERN).filter(
        ~F.array_contains("header", "id")
    )
    malformed_lines = store_files.scan_csv(files, NEWS_LIST_PATTERN).filter(
        ~store_files.is_article_line()
    )
    return ExtractResult(
        extract_article_links(
            store_files.scan_news_lists(files).withColumnRenamed(
                "modified_at", "fetched_at"
            )
        ),
        _report_corrupt_files(
            files_without_id.withColumn(
                "symbol", store_files.extract_path_group(NEWS_LIST_PATTERN)
            ),
            NEWS,
            "no id column",
        ),
        _report_rejected_rows(
            malformed_lines, "line_number", F.col("line"), "no article id"
        ),
    )


class Migration(NamedTuple):
    """A target table, the extractor for its legacy files, and the key used to detect existing rows."""

    table: Table
    extract: Callable[[Lake], ExtractResult]
    key: Sequence[str]


MIGRATIONS = (
    Migration(tables.DAILY_BARS, _daily_bars, DAILY_KEY),
    Migration(tables.MINUTE_BARS, _minute_bars, MINUTE_KEY),
    Migration(tables.FX_BARS, _extract_currency_bars, FX_KEY),
    Migration(tables.STATEMENTS, _extract_statements, QUARTER_KEY),
    Migration(tables.RECOMMENDATIONS, _extract_ratings, RATING_KEY),
    Migration(tables.COMPANY_INFO, _extract_profiles, ARCHIVE_KEY),
    Migration(tables.NEWS_LINKS, _extract_news_links, LINK_KEY),
)


def _stage_migration(
    lake: Lake, migration: Migration, rows: DataFrame
) -> StagedWrite | list[StagedWrite]:
    """Stage a merge that treats `rows` as older than any fetch, so the result does not depend on job order."""
    table = migration.table
    if table is tables.FX_BARS:
        return lake.stage_merge(table, rows, append_fx)
    if table is tables.NEWS_LINKS:
        return stage_links(lake, rows)
    new_rows = filter_new_keys(rows, lake.read(table), migration.key)
    bar_stores = {DAILY_STORE.bars: DAILY_STORE, MINUTE_STORE.bars: MINUTE_STORE}
    return (
        bar_stores[table].stage(lake, new_rows)
        if table in bar_stores
        else lake.stage_append(table, new_rows)
    )


def _publish_derived_tables(lake: Lake, rows: dict[Table, DataFrame]) -> None:
    """Refresh the currency series, their registry and the migrated symbols' coverage from the live tables."""
    dataset_by_table = {
        tables.DAILY_BARS: F.lit(HISTORY),
        tables.MINUTE_BARS: F.lit(MINUTE_HISTORY),
        tables.STATEMENTS: F.col("statement"),
        tables.RECOMMENDATIONS: F.lit(RECOMMENDATIONS),
    }

    def stage_coverage() -> StagedWrite:
        state_keys = union_by_name(
            *(
                rows[table].select("symbol", dataset.alias("dataset"))
                for table, dataset in dataset_by_table.items()
            )
        )
        update_file_stats(lake, [*SERIES_DATASETS, INFO, NEWS])
        return stage_state(
            lake,
            *compute_state_changes(
                lake, SERIES_DATASETS, checkpoint(state_keys.distinct())
            ),
        )

    currencies = rows[tables.FX_BARS].select("currency").distinct()
    lake.publish_together(stage_coverage, partial(stage_fx_series, lake, currencies))


def migrate_file_store(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Migrate the per-symbol files of all nine datasets into the live tables in a single commit.

    Existing rows are preserved, except that a legacy currency bar counts as the first version and so takes
    precedence over fetched ones. It retains its all-time extremes, which come from older bars. Currency series
    and coverage are published afterwards. A corrupt file is listed in `damaged_files` and gets a full-reload
    request; invalid rows from other files go to `rejected_file_rows`. Returns each table's row count before and
    after, and the number of files and rows that could not be migrated.
    """
    lake = Lake(spark, data_dir, lake_dir)
    extracts = run_concurrently(
        spark, *(partial(migration.extract, lake) for migration in MIGRATIONS)
    )
    migration_extracts = list(zip(MIGRATIONS, extracts, strict=True))
    snapshots_before = {
        migration.table: lake.read(migration.table) for migration in MIGRATIONS
    }
    corrupt_files = checkpoint(
        union_by_name(*(extract.damaged for extract in extracts))
    )
    lake.publish_together(
        *(
            partial(_stage_migration, lake, migration, extract.rows)
            for migration, extract in migration_extracts
        ),
        lambda: stage_findings(lake, tables.DAMAGED_FILES, corrupt_files),
        lambda: stage_findings(
            lake, tables.RELOAD_REQUESTS, build_full_reload_requests(corrupt_files)
        ),
        lambda: lake.stage(
            tables.REJECTED_FILE_ROWS,
            union_by_name(*(extract.rejected for extract in extracts)),
        ),
    )
    _publish_derived_tables(
        lake,
        {migration.table: extract.rows for migration, extract in migration_extracts},
    )

    def summarize_migration(migration: Migration, extract: ExtractResult) -> DataFrame:
        rows_by_metric = {
            "rows_before": snapshots_before[migration.table],
            "rows_after": lake.read(migration.table),
            "damaged_files": extract.damaged,
            "rejected_rows": extract.rejected,
        }
        indicators = union_by_name(
            *(
                rows.select(F.lit(True).alias(metric))
                for metric, rows in rows_by_metric.items()
            )
        )
        counts = (F.count(metric).alias(metric) for metric in rows_by_metric)
        return indicators.agg(F.lit(migration.table.name).alias("table_name"), *counts)

    return reduce(
        DataFrame.union, (summarize_migration(*pair) for pair in migration_extracts)
    )
