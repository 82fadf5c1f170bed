"""Shared job steps: reading feeds, quarantining rows and recording state."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import shard_folder
from marketlake.operators.bloom import bloom_anti_join
from marketlake.operators.feeds import get_row_key_columns
from marketlake.operators.joins import BROADCAST_KEYS, restrict_to_worklist
from marketlake.operators.merge import replace_rows, union_by_name, filter_new_keys
from marketlake.operators.scheduling import update_state
from marketlake.operators.selection import filter_by_rule
from marketlake.session import cached
from marketlake.sources import tables
from marketlake.sources.lake import FOLDER_COLUMN, Lake, StagedWrite
from marketlake.sources.tables import Table


def bar_feed(lake: Lake, *datasets: str) -> DataFrame:
    """Read the landed bars for the given datasets."""
    return lake.read(tables.BAR_FEED).filter(F.col("dataset").isin(*datasets))


def read_legacy_store(lake: Lake) -> DataFrame:
    """Read all files in the legacy one-file-per-symbol store."""
    return lake.read(tables.STORE_FILES).unionByName(lake.read(tables.SERIES_FILES))


def read_distinct_store_files(lake: Lake) -> DataFrame:
    """Read the legacy store, preferring `store_files` when a path exists in both of its tables."""
    store_files = lake.read(tables.STORE_FILES)
    return store_files.unionByName(
        filter_new_keys(lake.read(tables.SERIES_FILES), store_files, ["path"])
    )


def read_dataset_state(lake: Lake, *datasets: str) -> DataFrame:
    """Read the state rows for the given datasets."""
    return lake.read(tables.SYNC_STATE).filter(F.col("dataset").isin(*datasets))


def select_state_by_rule(
    lake: Lake,
    rule: str | Column,
    as_of: datetime,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the state rows that match a rule, joined with their symbol's profile."""
    state = lake.read(tables.SYNC_STATE)
    symbols = lake.read(tables.SYMBOLS)
    return filter_by_rule(
        state.join(symbols.drop("delisted"), "symbol", "left"), rule, as_of, params
    )


def prune_scan(df: DataFrame, worklist: DataFrame) -> DataFrame:
    """Prune a `Lake.scan` result to a worklist's symbols, as far as possible without a shuffle.

    Only their shards are read. If the worklist is small enough to broadcast, rows are also filtered by symbol.
    """
    worklist_size, shards = worklist.agg(
        F.count("*"), F.collect_set(shard_folder("symbol"))
    ).first()
    if "shard" in df.columns:
        df = df.filter(F.col("shard").isin(shards))
    if worklist_size > BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(worklist.select("symbol")), "symbol", "left_semi")


def stage_replacements(
    lake: Lake,
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    candidates: DataFrame | None = None,
) -> StagedWrite:
    """Stage an upsert of `updates`, replacing stored rows with the same key even if they are in another partition.

    `candidates` is the subset of the table that can contain matching rows, if known.
    """
    with cached(updates):
        affected_rows = updates.unionByName(
            restrict_to_worklist(
                lake.read(table) if candidates is None else candidates, updates, keys
            )
        )
        return lake.stage_partitions(
            table, affected_rows, lambda existing: replace_rows(existing, updates, keys)
        )


def stage_revision(
    lake: Lake,
    table: Table,
    revised: DataFrame,
    keys: Sequence[str],
    apart: Column | None = None,
) -> list[StagedWrite]:
    """Stage a copy-on-write upsert: add rows in new folders and rewrite only the folders containing replaced rows.

    `revised` is read more than once. Its FOLDER_COLUMN holds the folder of each row's stored version, or null.
    """
    folder_counts = dict(revised.groupBy(FOLDER_COLUMN).count().collect())
    rows = revised.drop(FOLDER_COLUMN)
    if stale_folders := sorted(filter(None, folder_counts)):
        existing = lake.read_folders(table, stale_folders)
        updates = revised.dropna(subset=FOLDER_COLUMN)
        rows = union_by_name(
            bloom_anti_join(
                existing, updates, keys, sum(map(folder_counts.get, stale_folders))
            ),
            rows,
        )
    return (
        [lake.stage_instead_of(table, stale_folders, rows, apart=apart)]
        if folder_counts
        else []
    )


def stage_quarantine(lake: Lake, table: Table, rejected: DataFrame) -> StagedWrite:
    """Stage an append of rejected feed rows to a quarantine table, skipping duplicates and rows already quarantined."""
    return lake.stage_append(
        table,
        filter_new_keys(
            rejected.distinct(), lake.read(table), get_row_key_columns(rejected)
        ),
    )


def stage_findings(lake: Lake, table: Table, findings: DataFrame) -> StagedWrite:
    """Stage an append of the findings that are not already in the report table."""
    existing = lake.read(table)
    return lake.stage_append(
        table, findings.select(*existing.columns).subtract(existing)
    )


def stage_rejected_lines(lake: Lake, table: Table, lines: DataFrame) -> StagedWrite:
    """Stage the lines that have a rejection `reason`, overwriting those from the previous import."""
    rejected = lines.filter(F.col("reason").isNotNull())
    return lake.stage(table, rejected.select("path", "line_number", "line", "reason"))


def stage_state(lake: Lake, *changes: DataFrame) -> StagedWrite:
    """Stage updates to the state table, keyed by symbol and dataset. No rows are inserted."""
    return lake.stage(
        tables.SYNC_STATE, update_state(lake.read(tables.SYNC_STATE), *changes)
    )


def record_state(lake: Lake, *changes: DataFrame) -> None:
    """Stage and publish state updates. Jobs publish their data first, so the state is never ahead of the data."""
    lake.publish(stage_state(lake, *changes))
