"""Rebuild series with corrupt stored files from the landed vendor data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import (
    CADENCES,
    HISTORY,
    MINUTE_HISTORY,
    SERIES_DATASETS,
    STATEMENT_DATASETS,
)
from marketlake.operators.merge import union_by_name
from marketlake.operators.requests import build_full_reload_requests
from marketlake.operators.scheduling import STATE_KEY
from marketlake.plans.bars.upserts import BAR_STORES
from marketlake.plans.mending import inspect_datasets, quarantine_corrupt_files
from marketlake.plans.operations.refreshes import refresh_worklist
from marketlake.plans.steps import prune_scan, read_legacy_store, stage_findings
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake, empty_frame
from marketlake.sources.parquet_files import inspect_series_files
from marketlake.sources.tallies import STATS_SPECS, get_tables_for_datasets


def _summarize_rebuilt_series(
    lake: Lake, dataset: str, corrupt_keys: DataFrame
) -> DataFrame:
    """Return the count and latest close of the stored rows that came from the feed, per corrupt series."""
    (table,), dataset_keys = get_tables_for_datasets([dataset]), corrupt_keys.filter(
        F.col("dataset") == dataset
    )
    df = prune_scan(lake.scan(table), dataset_keys)
    if dataset in STATEMENT_DATASETS:
        df = df.filter(F.col("kind") == dataset)
    if dataset in BAR_STORES:
        df = BAR_STORES[dataset].with_origins(lake, df.drop(*table.partitions))
    last_close = (
        F.max_by("close", table.order[1])
        if "close" in df.columns
        else F.lit(None).cast("double")
    )
    return (
        df.dropna(subset="batch_id")
        .groupBy("symbol")
        .agg(
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("rebuilt_rows"),
            last_close.alias("last_close"),
        )
    )


def recover_damaged_series(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    datasets: Sequence[str] = (HISTORY, MINUTE_HISTORY),
) -> DataFrame:
    """Find corrupt files in the per-symbol store and rebuild their series in the live tables from the feeds.

    Each corrupt file is listed in `damaged_files` and gets a full-reload request, because the feeds may contain
    only part of the series. `datasets` may also include statements and recommendations. Returns one row per file
    with the status `intact`, `rebuilt` or `lost`.
    """
    if not datasets or not set(datasets) <= set(SERIES_DATASETS):
        raise ValueError(
            f"cannot recover {list(datasets)}; choose from {', '.join(SERIES_DATASETS)}"
        )
    lake, datasets = Lake(spark, data_dir, lake_dir), sorted(set(datasets))
    files = checkpoint(
        union_by_name(
            *(
                inspect_series_files(read_legacy_store(lake), dataset)
                for dataset in datasets
            )
        )
    )
    corrupt_files = files.filter(F.col("damage").isNotNull()).withColumnRenamed(
        "damage", "reason"
    )
    corrupt_keys = checkpoint(corrupt_files.select(*STATE_KEY).distinct())
    lake.publish_together(
        lambda: stage_findings(lake, tables.DAMAGED_FILES, corrupt_files),
        lambda: stage_findings(
            lake, tables.RELOAD_REQUESTS, build_full_reload_requests(corrupt_keys)
        ),
    )
    refresh_worklist(lake, datasets, corrupt_keys)

    rebuild_stats = union_by_name(
        *(
            _summarize_rebuilt_series(lake, dataset, corrupt_keys)
            for dataset in datasets
        )
    )
    is_intact = F.col("damage").isNull()
    status = (
        F.when(is_intact, "intact")
        .when(F.col("rebuilt_rows") > 0, "rebuilt")
        .otherwise("lost")
    )
    return files.join(rebuild_stats, list(STATE_KEY), "left").select(
        "path",
        "dataset",
        "symbol",
        status.alias("status"),
        F.coalesce("row_count", "rebuilt_rows", F.lit(0)).alias("row_count"),
        F.when(~is_intact, F.col("last_close")).alias("last_close"),
    )


def recover_live_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find missing and corrupt files in the lake's tables, keep the rows of intact files, and rebuild the rest.

    Every file is decoded, so corruption that no merge has encountered is also detected. Returns the affected
    symbols and datasets. Each gets a full-reload request and updated coverage, and the files are
    listed in `damaged_files`.
    """
    lake = Lake(spark, data_dir, lake_dir)
    corruption_reports = inspect_datasets(lake, CADENCES, thorough=True)
    empty_df = empty_frame(spark, "symbol string, dataset string")
    affected_keys = union_by_name(
        empty_df,
        *(quarantine_corrupt_files(report, CADENCES) for report in corruption_reports),
    ).distinct()
    if corruption_reports:
        refresh_worklist(
            lake,
            {
                dataset
                for report in corruption_reports
                for dataset in STATS_SPECS[report.table].datasets
            },
            affected_keys,
        )
    return affected_keys
