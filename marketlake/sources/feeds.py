"""Incremental feed ingestion: find landed rows that are not yet merged, without reopening processed files.

Rows can arrive weeks late, so progress is tracked by arrival order rather than by timestamp or batch id. Each
ingestion run (`intake`) lists the feed files, reads the key columns of those not yet in `feed_files`, and records
in `fetch_parts` which rows of which fetch they contain. `feed_progress` stores the run since which a symbol has
had pending rows. A symbol that is not due for weeks costs nothing until then, and only its own files are read.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import (
    ANNUAL_BALANCE_SHEETS,
    BALANCE_SHEET,
    BAR_DATASETS,
    INFO,
    NEWS,
    RECOMMENDATIONS,
    STATEMENT_DATASETS,
)
from marketlake.functions.columns import is_in_strings
from marketlake.operators.bloom import probably_among
from marketlake.operators.feeds import FEED_FETCH_KEY, get_row_key_columns
from marketlake.operators.intake import (
    advance_progress,
    list_parts,
    find_lost_parts,
    select_parts_to_record,
    find_pending_parts,
)
from marketlake.operators.joins import broadcast_if_few, skew_join, restrict_to_worklist
from marketlake.operators.merge import union_by_name, filter_new_keys
from marketlake.operators.scheduling import STATE_KEY, update_state
from marketlake.session import checkpoint
from marketlake.sources import tables
from marketlake.sources.lake import Lake, StagedWrite, empty_frame
from marketlake.sources.tables import Table

FEED_BY_DATASET = {
    **dict.fromkeys(BAR_DATASETS, tables.BAR_FEED),
    **dict.fromkeys(
        (*STATEMENT_DATASETS, ANNUAL_BALANCE_SHEETS), tables.STATEMENT_FEED
    ),
    RECOMMENDATIONS: tables.RATING_FEED,
    INFO: tables.INFO_FEED,
    NEWS: tables.NEWS_FEED,
}

_FILE_KEY = ["feed", "file", "size", "modified_at"]


def _dataset_filter(dataset: str) -> Column:
    """Return a predicate that selects the dataset's rows from its feed."""
    if dataset in BAR_DATASETS:
        return F.col("dataset") == dataset
    if FEED_BY_DATASET[dataset] is tables.STATEMENT_FEED:
        statement_type, frequency = (
            (BALANCE_SHEET, "annual")
            if dataset == ANNUAL_BALANCE_SHEETS
            else (dataset, "quarterly")
        )
        return (F.col("statement") == statement_type) & (
            F.col("frequency") == frequency
        )
    return F.lit(True)


def _list_dataset_folders(
    lake: Lake, table: Table, datasets: Collection[str]
) -> list[str]:
    return lake.folders(table, {f"kind={dataset}" for dataset in datasets})


def read_feed_progress(lake: Lake, datasets: Collection[str]) -> DataFrame:
    """Read per-symbol progress for the datasets: distinct `rows_landed`, `last_update`, `latest` fetch and `waiting_since`."""
    return lake.read_folders(
        tables.FEED_PROGRESS,
        _list_dataset_folders(lake, tables.FEED_PROGRESS, datasets),
    )


def find_pending_symbols(
    lake: Lake, datasets: Collection[str], worklist: DataFrame | None = None
) -> DataFrame:
    """Return the feed progress of symbols with unmerged rows, optionally limited to the state keys in `worklist`."""
    pending = read_feed_progress(lake, datasets).filter(
        F.col("waiting_since").isNotNull()
    )
    return (
        pending
        if worklist is None
        else pending.join(worklist.select(*STATE_KEY), list(STATE_KEY), "left_semi")
    )


def stage_caught_up(
    lake: Lake, datasets: Collection[str], worklist: DataFrame | None = None
) -> StagedWrite:
    """Clear `waiting_since` for all symbols or a worklist. Published after the merged rows, so an interruption loses no data."""
    progress = read_feed_progress(lake, datasets)
    caught_up_columns = {"waiting_since": F.lit(None).cast("bigint")}
    if worklist is None:
        updated_progress = progress.withColumns(caught_up_columns)
    else:
        updated_progress = update_state(
            progress, worklist.select(*STATE_KEY).withColumns(caught_up_columns)
        )
    return lake.stage_instead_of(
        tables.FEED_PROGRESS,
        _list_dataset_folders(lake, tables.FEED_PROGRESS, datasets),
        updated_progress,
    )


def stage_progress_reset(
    lake: Lake, datasets: Collection[str], keys: DataFrame
) -> StagedWrite:
    """Reset progress for the state keys, so their next refresh reprocesses all landed rows and records their coverage."""
    progress = read_feed_progress(lake, datasets)
    keys = keys.select(*STATE_KEY)
    last_updates = lake.read(tables.SYNC_STATE).select(*STATE_KEY, "last_update")
    all_progress = union_by_name(
        progress,
        filter_new_keys(keys, progress, STATE_KEY).join(last_updates, list(STATE_KEY)),
    )
    updated_progress = update_state(
        all_progress, keys.withColumn("waiting_since", F.lit(0))
    )
    return lake.stage_instead_of(
        tables.FEED_PROGRESS,
        _list_dataset_folders(lake, tables.FEED_PROGRESS, datasets),
        updated_progress,
    )


class Feeds:
    """One job's snapshot of the feed files for the given datasets."""

    def __init__(self, lake: Lake, datasets: Collection[str]) -> None:
        self.lake = lake
        self.datasets = list(datasets)
        self._scans = {}
        file_dfs = []
        metadata_columns = [
            f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
        ]
        for feed in dict.fromkeys(map(FEED_BY_DATASET.get, datasets)):
            paths, empty_df = lake.landed_paths(feed), empty_frame(
                lake.spark, feed.schema
            )
            # Listing opens no files. It runs before the scan is created, so the scan includes every listed file.
            listings = [lake.spark.read.load(path, "binaryFile") for path in paths]
            file_dfs += [
                listing.select(F.lit(feed.name), *metadata_columns).toDF(*_FILE_KEY)
                for listing in listings
            ]
            scans = (
                lake.spark.read.schema(feed.schema).parquet(path) for path in paths
            )
            columns = *empty_df.columns, F.col("_metadata.file_path").alias("file")
            self._scans[feed] = union_by_name(
                *(scan.select(*columns) for scan in scans)
            )
        self.files = union_by_name(*file_dfs)

    def _in_files(self, feed: Table, files: Collection[str] | None) -> DataFrame:
        """Restrict the feed's scan to `files`, if given. Spark prunes other files at planning time without opening them."""
        return (
            self._scans[feed]
            if files is None
            else self._scans[feed].filter(is_in_strings("file", files))
        )

    def rows(
        self, datasets: Collection[str], files: Collection[str] | None = None
    ) -> DataFrame:
        """Read the rows of datasets that share a feed, optionally limited to `files`."""
        (feed,) = set(map(FEED_BY_DATASET.get, datasets))
        return (
            self._in_files(feed, files)
            .filter(reduce(or_, map(_dataset_filter, datasets)))
            .drop("file")
        )

    def _keys(self, feed: Table, files: Collection[str] | None) -> DataFrame:
        dataset = F.coalesce(
            *(
                F.when(_dataset_filter(name), name)
                for name in FEED_BY_DATASET
                if FEED_BY_DATASET[name] is feed
            )
        )
        df = self._in_files(feed, files)
        return df.select(
            dataset.alias("dataset"),
            "symbol",
            *get_row_key_columns(df),
            "fetched_at",
            "file",
        ).dropna()

    def _earlier_parts(self, parts: DataFrame) -> DataFrame:
        """Return previously recorded parts of the same fetches, plus a few Bloom filter false positives."""
        recorded_parts = self.lake.read(tables.FETCH_PARTS)
        if not self.lake.folders(tables.FETCH_PARTS):
            return recorded_parts
        part_count, min_batch_id = parts.agg(F.count("*"), F.min("batch_id")).first()
        return checkpoint(
            probably_among(
                recorded_parts.filter(F.col("batch_id") >= min_batch_id),
                parts,
                FEED_FETCH_KEY,
                part_count,
            )
        )

    def take_in(self) -> None:
        """Index new or modified feed files and update feed progress. Nothing is written if there are none."""
        lake = self.lake
        ingested_files = self.lake.read(tables.FEED_FILES)
        next_intake_id = F.zeroifnull(ingested_files.agg(F.max("intake")).scalar()) + 1
        # Safe to collect: Spark lists a scan's files on the driver anyway, and these are only the new ones.
        new_files = (
            filter_new_keys(self.files, ingested_files, _FILE_KEY)
            .withColumn("intake", next_intake_id)
            .toArrow()
        )
        if not len(new_files):
            return
        intake_id = new_files["intake"][0].as_py()
        is_initial_load = not lake.is_published(tables.FEED_FILES)
        key_dfs = []
        for feed_group in (
            new_files.group_by("feed").aggregate([("file", "list")]).to_pylist()
        ):
            key_dfs.append(
                self._keys(
                    tables.TABLES_BY_NAME[feed_group["feed"]],
                    None if is_initial_load else feed_group["file_list"],
                )
            )
        parts = checkpoint(list_parts(union_by_name(*key_dfs)))
        existing_parts = self._earlier_parts(parts)
        parts_to_record = select_parts_to_record(parts, existing_parts).withColumn(
            "intake", F.lit(intake_id)
        )
        progress = advance_progress(
            lake.read(tables.FEED_PROGRESS), parts, existing_parts, intake_id
        )
        lake.publish_together(
            lambda: lake.stage_append(
                tables.FEED_FILES, lake.spark.createDataFrame(new_files).coalesce(1)
            ),
            lambda: lake.stage_append(tables.FETCH_PARTS, parts_to_record),
            lambda: lake.stage(tables.FEED_PROGRESS, progress),
        )


class Backlog:
    """Pending fetches as of the last ingestion run, for all symbols or for a worklist of state keys."""

    def __init__(self, feeds: Feeds, worklist: DataFrame | None = None) -> None:
        lake = feeds.lake
        self.feeds = feeds
        self.worklist = worklist
        parts = lake.read_folders(
            tables.FETCH_PARTS,
            _list_dataset_folders(lake, tables.FETCH_PARTS, feeds.datasets),
        )
        pending_parts = find_pending_parts(
            parts, find_pending_symbols(lake, feeds.datasets, worklist)
        )
        existing_files = feeds.files.select("file", F.lit(False).alias("is_gone"))
        self._parts = checkpoint(
            skew_join(pending_parts, existing_files, ["file"], "left").fillna(
                {"is_gone": True}
            )
        )
        aggregations = F.count("*").alias("parts"), F.min("batch_id").alias("oldest")
        self._files = (
            self._parts.groupBy("dataset", "file", "is_gone")
            .agg(*aggregations)
            .collect()
        )

    def lost(self) -> DataFrame | None:
        """Return the `path` of each missing feed file with the state keys that lost rows, or None if no file is missing."""
        if not any(file.is_gone for file in self._files):
            return None
        return find_lost_parts(self._parts).select(
            F.col("file").alias("path"), *STATE_KEY
        )

    def rows(self, datasets: Collection[str]) -> DataFrame | None:
        """Read pending fetches in full for datasets that share a feed, scanning only their files. Return None if there are none."""
        pending_files = [file for file in self._files if file.dataset in datasets]
        if not pending_files:
            return None
        feed_df = self.feeds.rows(datasets, {file.file for file in pending_files})
        recent_df = feed_df.filter(
            F.col("batch_id") >= min(file.oldest for file in pending_files)
        )
        dataset_parts = self._parts.filter(F.col("dataset").isin(*datasets))
        return restrict_to_worklist(
            recent_df,
            broadcast_if_few(dataset_parts, sum(file.parts for file in pending_files)),
            FEED_FETCH_KEY,
        )
