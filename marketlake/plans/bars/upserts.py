"""Incremental bar upserts whose cost scales with the amount of changed data.

New bars are appended as new folders, and unchanged bars are only recorded as confirmations. An existing
folder is rewritten only if the values of one of its bars change. Most corrections affect recent bars, so
every write puts recent and older bars in separate folders.
"""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.clock import now
from marketlake.datasets import HISTORY, MINUTE_HISTORY
from marketlake.functions.times import timestamp_literal
from marketlake.operators.bars import normalize_stored_bars
from marketlake.operators.bloom import probably_among
from marketlake.operators.changes import compare_versions, with_confirmed_origins
from marketlake.operators.merge import ARRIVAL_ORDER, keep_latest, union_by_name
from marketlake.plans.steps import stage_revision
from marketlake.session import checkpoint, run_concurrently
from marketlake.sources import tables
from marketlake.sources.lake import FOLDER_COLUMN, Lake, StagedWrite, empty_frame
from marketlake.sources.tables import Table


class BarStore(NamedTuple):
    """Storage configuration and upsert logic for one bar dataset.

    Attributes:
        bars: the table that stores the bars.
        confirmations: the table that records refetches with unchanged values.
        unsettled: the lookback window in which most corrections occur. Affects only folder layout, never the rows.
        timeless: the quarantine table for stored bars with a null timestamp, if the dataset can have any.
    """

    bars: Table
    confirmations: Table
    unsettled: timedelta
    timeless: Table | None = None

    def is_merged(self, lake: Lake) -> bool:
        """Return whether the initial merge has run, which guarantees non-null timestamps and unique keys."""
        return lake.is_published(self.confirmations)

    def cleaned(self, stored: DataFrame) -> dict[Table, DataFrame]:
        """Apply the initial merge's cleanup to `stored` and return the results keyed by target table."""
        rows_by_table = {
            self.bars: keep_latest(
                normalize_stored_bars(stored, self.bars.order[1]), self.bars.order
            )
        }
        if self.timeless:
            rows_by_table[self.timeless] = stored.filter(
                F.isnull(self.bars.order[1])
            ).withColumn("reason", F.lit("no time"))
        return rows_by_table

    def with_origins(self, lake: Lake, stored: DataFrame) -> DataFrame:
        """Return `stored` with the `batch_id` and `seq` of the latest fetch that delivered each row's values."""
        if not lake.folders(self.confirmations):
            return stored
        return with_confirmed_origins(
            stored, lake.read(self.confirmations), self.bars.order
        )

    def stage(self, lake: Lake, incoming: DataFrame) -> list[StagedWrite]:
        """Stage an upsert that keeps the latest full row per bar. The initial merge also cleans the whole table."""
        incoming = union_by_name(empty_frame(lake.spark, self.bars.schema), incoming)
        if self.is_merged(lake):
            return self._stage_changes(
                lake, checkpoint(keep_latest(incoming, self.bars.order))
            )
        stored = lake.read(self.bars)
        folders = lake.folders(self.bars)
        versions = union_by_name(
            normalize_stored_bars(stored, self.bars.order[1]), incoming
        )
        stage_rewrite = partial(
            lake.stage_instead_of,
            self.bars,
            folders,
            versions,
            newest_only=True,
            apart=self._is_recent(),
        )
        staging_tasks = [stage_rewrite]
        if self.timeless:
            staging_tasks.append(
                partial(
                    lake.stage_append,
                    self.timeless,
                    self.cleaned(stored)[self.timeless],
                )
            )
        return [
            *run_concurrently(lake.spark, *staging_tasks),
            StagedWrite(self.confirmations, self.confirmations.schema, [], []),
        ]

    def stage_compaction(self, lake: Lake, most: int) -> list[StagedWrite]:
        """Stage a compaction of the table's `Lake.fragments`, writing recent and older bars to separate folders."""
        folders = lake.fragments(self.bars, most)
        if not folders:
            return []
        rows = lake.read_folders(self.bars, folders)
        return [
            lake.stage_instead_of(self.bars, folders, rows, apart=self._is_recent())
        ]

    def _is_recent(self) -> Column:
        return F.col(self.bars.order[1]) >= timestamp_literal(now() - self.unsettled)

    def _stage_changes(self, lake: Lake, latest_bars: DataFrame) -> list[StagedWrite]:
        keys = self.bars.order
        partition_counts = lake.rows_per_partition(self.bars, latest_bars)
        if not partition_counts:
            return []
        apply_bloom_filter = partial(
            probably_among,
            wanted=latest_bars,
            keys=keys,
            count=sum(partition_counts.values()),
        )
        stored = lake.read_folders(
            self.bars, lake.folders(self.bars, partition_counts), located=True
        )
        periods = {partition.partition("/")[2] for partition in partition_counts}
        confirmations = lake.read_folders(
            self.confirmations, lake.folders(self.confirmations, periods)
        )
        compared = checkpoint(
            compare_versions(
                latest_bars,
                apply_bloom_filter(stored),
                apply_bloom_filter(confirmations),
                keys,
                FOLDER_COLUMN,
            )
        )

        def stage_confirmations() -> list[StagedWrite]:
            unchanged = compared.filter("is_equal").select(
                *keys, "digest", *ARRIVAL_ORDER
            )
            return (
                []
                if unchanged.isEmpty()
                else [lake.stage_append(self.confirmations, unchanged)]
            )

        changed = compared.filter("NOT is_equal").drop("is_equal", "digest")
        stage_changed_bars = partial(
            stage_revision, lake, self.bars, changed, keys, self._is_recent()
        )
        bar_writes, confirmation_writes = run_concurrently(
            lake.spark, stage_changed_bars, stage_confirmations
        )
        return bar_writes + confirmation_writes


DAILY_STORE = BarStore(
    tables.DAILY_BARS, tables.DAILY_CONFIRMATIONS, timedelta(days=21)
)
MINUTE_STORE = BarStore(
    tables.MINUTE_BARS,
    tables.MINUTE_CONFIRMATIONS,
    timedelta(days=9),
    tables.REJECTED_STORED_MINUTES,
)
BAR_STORES = {HISTORY: DAILY_STORE, MINUTE_HISTORY: MINUTE_STORE}
