"""Overwrite stored series with the output of a user-defined script."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import MINUTE_HISTORY, SERIES_DATASETS, STATEMENT_DATASETS
from marketlake.functions.columns import all_not_null
from marketlake.functions.numbers import without_nans
from marketlake.operators.joins import broadcast_if_few, skew_join, restrict_to_worklist
from marketlake.operators.scheduling import STATE_KEY
from marketlake.operators.scripts import (
    ERROR_COLUMN,
    Script,
    fill_minute_bars,
    run_script,
)
from marketlake.plans.bars.upserts import BAR_STORES, MINUTE_STORE
from marketlake.plans.operations.refreshes import compute_state_changes
from marketlake.plans.run_log import run_logged
from marketlake.plans.steps import record_state, select_state_by_rule
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Table
from marketlake.sources.tallies import (
    STATS_SPECS,
    find_folders_with_keys,
    get_tables_for_datasets,
)

SCRIPT_TASK_PREFIX = "script_"
REWRITTEN = "rewritten"
FAILED = "failed"
SKIPPED = "skipped"


def _apply_script(
    lake: Lake, table: Table, dataset: str, series: DataFrame, script: Script
) -> DataFrame:
    if dataset in BAR_STORES:
        series = BAR_STORES[dataset].with_origins(lake, series)
    output = run_script(
        without_nans(series).drop("statement"), script, [*table.order[1:], "seq"]
    )
    return checkpoint(
        output.withColumn("statement", F.lit(dataset))
        if dataset in STATEMENT_DATASETS
        else output
    )


def _find_failures(lake: Lake, table: Table, output: DataFrame) -> DataFrame:
    """Return the `error` for each symbol whose script failed or produced null or duplicate keys."""
    errors = output.dropna(subset=ERROR_COLUMN).select(
        "symbol", F.lit(0).alias("rank"), ERROR_COLUMN
    )
    # Minute bars may have null or duplicate timestamps until their first merge.
    if table is not MINUTE_STORE.bars or MINUTE_STORE.is_merged(lake):
        key_counts = output.filter(F.isnull(ERROR_COLUMN)).groupBy(*table.order).count()
        invalid_keys = key_counts.filter(
            (F.col("count") > 1) | ~all_not_null(table.order)
        )
        error_message = F.lit(f"null or repeated {', '.join(table.order[1:])}")
        errors = errors.union(invalid_keys.select("symbol", F.lit(1), error_message))
    return errors.groupBy("symbol").agg(F.min_by(ERROR_COLUMN, "rank").alias("error"))


def _rewrite_dataset(
    lake: Lake, table: Table, dataset: str, selected: DataFrame, script: Script
) -> None:
    selected, folders, stored_df = checkpoint(selected), [], lake.read(table)
    if lake.is_published(table):
        folders = find_folders_with_keys(lake, table, selected)
        stored_df = lake.read_folders(table, folders)
    maybe_broadcast = partial(broadcast_if_few, count=selected.count())
    output = _apply_script(
        lake,
        table,
        dataset,
        restrict_to_worklist(stored_df, maybe_broadcast(selected)),
        script,
    )
    status = F.when(F.isnull("error"), REWRITTEN).otherwise(FAILED)
    results = checkpoint(
        selected.join(_find_failures(lake, table, output), "symbol", "left").withColumn(
            "status", status
        )
    )
    rewritten_keys = results.filter(F.isnull("error")).select(*STATE_KEY)
    unchanged_df = skew_join(
        stored_df,
        maybe_broadcast(rewritten_keys.select("symbol")),
        ["symbol"],
        "left_anti",
    )
    merged_df = unchanged_df.unionByName(
        restrict_to_worklist(output.drop(ERROR_COLUMN), maybe_broadcast(rewritten_keys))
    )
    lake.publish_together(
        lambda: lake.stage_instead_of(table, folders, merged_df),
        lambda: lake.stage(tables.SCRIPT_RESULTS, results),
    )
    record_state(lake, *compute_state_changes(lake, [dataset], rewritten_keys))


def rewrite_series(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    dataset: str = MINUTE_HISTORY,
    rule: str = "exist",
    params: Mapping[str, object] | None = None,
    script: Script = fill_minute_bars,
) -> DataFrame:
    """Overwrite the stored bars, statements or ratings of each symbol matching `rule` with the output of `script`.

    See `operators.scripts` for how to write a script; the default cleans minute bars. If the script fails for a
    symbol, even partway through, its rows are left unchanged and the error is recorded in `script_results`. The
    other series are published together, their coverage is recorded, and the run is logged as a success. Only
    folders containing a selected symbol are rewritten. Returns the resulting stored rows with the status
    `rewritten`, `failed` or `skipped`.
    """
    as_of = as_of or now()
    if dataset not in SERIES_DATASETS:
        raise ValueError(
            f"cannot rewrite {dataset!r}; choose from {', '.join(SERIES_DATASETS)}"
        )
    lake, (table,) = Lake(spark, data_dir, lake_dir), get_tables_for_datasets([dataset])
    selected = (
        select_state_by_rule(lake, rule, as_of, params)
        .filter(F.col("dataset") == dataset)
        .select(*STATE_KEY)
    )
    run_logged(
        lake,
        as_of,
        {
            SCRIPT_TASK_PREFIX
            + dataset: partial(_rewrite_dataset, lake, table, dataset, selected, script)
        },
    )

    stored_df = (
        lake.scan(table).filter(F.col("kind") == dataset)
        if dataset in STATEMENT_DATASETS
        else lake.read(table)
    )
    with_status = skew_join(
        stored_df,
        lake.read(tables.SCRIPT_RESULTS).select("symbol", "status"),
        ["symbol"],
        "left",
    )
    report = with_status.select(
        "symbol", "seq", *table.order[1:], *STATS_SPECS[table].values, "status"
    )
    return without_nans(report).fillna({"status": SKIPPED})
