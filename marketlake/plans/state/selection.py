"""Jobs that select the symbols to process."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.functions.rules import is_due
from marketlake.operators.ledger import find_unfinished_work
from marketlake.operators.requests import find_retries
from marketlake.operators.scheduling import RUN_LIMIT, limit_worklist
from marketlake.operators.selection import select_where
from marketlake.plans.steps import select_state_by_rule
from marketlake.sources import tables
from marketlake.sources.lake import Lake

DEFAULT_RULES = (
    "malaysia AND exist AND NOT delisted",
    "ready for check AND NOT today",
    "delisted AND ready for update",
)


def due_symbols(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    limit: int = RUN_LIMIT,
) -> DataFrame:
    """List the symbols that are due for each dataset, numbered in fetch order."""
    as_of = as_of or now()
    state = Lake(spark, data_dir, lake_dir).read(tables.SYNC_STATE)
    due_rows = state.filter(is_due(as_of)).select(
        "dataset",
        "symbol",
        F.col("last_update").isNull().alias("never_fetched"),
        "next_update",
    )
    return limit_worklist(due_rows, limit).select(
        "dataset", "symbol", "position", "never_fetched", "next_update"
    )


def select_by_rule(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    rules: str | Sequence[str] = DEFAULT_RULES,
    params: Mapping[str, object] | None = None,
    columns: str | Sequence[str] = ("dataset", "name"),
    limit: int | None = None,
) -> DataFrame:
    """Select the state rows that match each rule, up to `limit` rows per rule.

    A rule is `*` or a SQL predicate over the state and profile columns, `:name` parameters, and the
    named conditions `exist`, `malaysia`, `today`, `ready for update` and `ready for check`.
    """
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)

    def apply_rule(rule: str) -> DataFrame:
        matches = select_where(
            select_state_by_rule(lake, rule, as_of, params),
            columns=columns,
            limit=limit,
        )
        return matches.select(F.lit(rule).alias("rule"), "*")

    return reduce(
        DataFrame.union, map(apply_rule, [rules] if isinstance(rules, str) else rules)
    )


def retry_candidates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the latest fetches that landed no data and are eligible for retry."""
    lake = Lake(spark, data_dir, lake_dir)
    feeds = [lake.read(feed) for feed in tables.FEEDS]
    return find_retries(
        lake.read(tables.FETCH_LOG), feeds, lake.read(tables.SYNC_STATE)
    )


def resume_interrupted_runs(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the restart worklist: due symbols that a stopped or failed run did not fetch."""
    as_of = as_of or now()
    lake = Lake(spark, data_dir, lake_dir)
    events = lake.read(tables.TASK_EVENTS)
    fetch_log = lake.read(tables.FETCH_LOG)
    worklist = find_unfinished_work(
        events, fetch_log, lake.read(tables.SYNC_STATE), as_of
    )
    return lake.replace(tables.RESTART_WORKLIST, worklist)
