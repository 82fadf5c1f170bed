"""Refresh any scheduled dataset for a worklist of state keys."""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import (
    HISTORY,
    INFO,
    MINUTE_HISTORY,
    NEWS,
    RECOMMENDATIONS,
    STATEMENT_DATASETS,
)
from marketlake.functions.times import timestamp_literal
from marketlake.operators.ledger import REFRESH_TASK_PREFIX
from marketlake.operators.scheduling import STATE_KEY, limit_worklist
from marketlake.plans.bars.refresh import DAILY_REFRESH, MINUTE_REFRESH
from marketlake.plans.companies.documents import INFO_REFRESH
from marketlake.plans.fetches import merge_backlog, open_backlog, take_stock
from marketlake.plans.fundamentals.ratings import RATING_REFRESH
from marketlake.plans.fundamentals.statements import STATEMENT_REFRESH
from marketlake.plans.news.articles import NEWS_REFRESH
from marketlake.plans.run_log import run_logged
from marketlake.plans.steps import stage_state, select_state_by_rule
from marketlake.session import checkpoint, run_concurrently
from marketlake.sources import tables
from marketlake.sources.feeds import Backlog, Feeds, read_feed_progress, stage_caught_up
from marketlake.sources.lake import Lake
from marketlake.sources.tallies import update_file_stats

REFRESHES = {
    HISTORY: DAILY_REFRESH,
    MINUTE_HISTORY: MINUTE_REFRESH,
    **dict.fromkeys(STATEMENT_DATASETS, STATEMENT_REFRESH),
    RECOMMENDATIONS: RATING_REFRESH,
    INFO: INFO_REFRESH,
    NEWS: NEWS_REFRESH,
}


def merge_dataset(backlog: Backlog, dataset: str) -> bool:
    """Merge a dataset's pending fetches and return whether there was any work to do."""
    return merge_backlog(
        backlog, [dataset], REFRESHES[dataset].witness, REFRESHES[dataset].merge
    )


def compute_state_changes(
    lake: Lake, datasets: Collection[str], worklist: DataFrame
) -> list[DataFrame]:
    """Update file statistics after a merge and return the worklist's state changes, one DataFrame per table."""
    update_file_stats(lake, datasets)
    latest_fetches = read_feed_progress(lake, datasets).select(*STATE_KEY, "latest")
    worklist_progress = worklist.join(latest_fetches, list(STATE_KEY), "left")
    datasets_by_fn = {}
    for dataset in datasets:
        datasets_by_fn.setdefault(REFRESHES[dataset].describe, []).append(dataset)

    def compute_table_changes(
        describe_fn: Callable[[Lake, DataFrame], DataFrame],
    ) -> DataFrame:
        return checkpoint(
            describe_fn(
                lake,
                worklist_progress.filter(
                    F.col("dataset").isin(datasets_by_fn[describe_fn])
                ),
            ).drop("latest")
        )

    return run_concurrently(
        lake.spark,
        *(
            partial(compute_table_changes, describe_fn)
            for describe_fn in datasets_by_fn
        ),
    )


def refresh_worklist(
    lake: Lake, datasets: Collection[str], worklist: DataFrame
) -> None:
    """Merge a worklist's pending fetches, then record its coverage and any additional state columns it carries.

    The keys are marked caught up only if the worklist has `last_update`. Otherwise they stay pending so that
    the next refresh records it.
    """
    feeds = Feeds(lake, datasets)
    take_stock(feeds)
    backlog = open_backlog(feeds, worklist)
    run_concurrently(
        lake.spark, *(partial(merge_dataset, backlog, dataset) for dataset in datasets)
    )
    stage_fns = [
        partial(stage_state, lake, *compute_state_changes(lake, datasets, worklist))
    ]
    if "last_update" in worklist.columns:
        stage_fns.append(partial(stage_caught_up, lake, datasets, worklist))
    lake.publish_together(*stage_fns)


def refresh_selected_symbols(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    dataset: str = HISTORY,
    rule: str = "NOT delisted",
    limit: int | None = None,
) -> DataFrame:
    """Manually refresh one dataset for the symbols matching `rule`, whether or not they are due, and log the run.

    Due dates are unchanged until the next rescheduling. Returns the selected symbols' updated coverage.
    """
    as_of = as_of or now()
    if dataset not in REFRESHES:
        raise ValueError(
            f"cannot refresh {dataset!r}; choose from {', '.join(REFRESHES)}"
        )
    lake = Lake(spark, data_dir, lake_dir)
    selected_keys = (
        select_state_by_rule(lake, rule, as_of)
        .filter(F.col("dataset") == dataset)
        .select(*STATE_KEY)
    )
    if limit is not None:
        selected_keys = limit_worklist(selected_keys, limit).drop("position")
    worklist = checkpoint(selected_keys).withColumn(
        "last_update", timestamp_literal(as_of)
    )
    run_logged(
        lake,
        as_of,
        {
            REFRESH_TASK_PREFIX
            + dataset: partial(refresh_worklist, lake, [dataset], worklist)
        },
    )
    refreshed_state = lake.read(tables.SYNC_STATE).join(
        selected_keys, list(STATE_KEY), "left_semi"
    )
    return refreshed_state.select(
        *STATE_KEY, "record", "first_day", "last_day", "last_update"
    )
