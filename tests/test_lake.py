"""Tests for staging and publishing tables, and for the shared working directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import get_shared_folder
from marketlake.sources import tables
from marketlake.sources.folders import Folder
from tests.landing import INFINITY, make_article, make_fetch, make_df, values

LISTS_TABLE = tables.NEWS_LISTS


def make_links(spark, *symbols: str) -> DataFrame:
    return make_df(spark, LISTS_TABLE.schema, [(symbol, "a1") for symbol in symbols])


def test_staged_rows_are_not_visible_until_published(spark, landing):
    lake = landing.lake()
    staged = lake.stage(LISTS_TABLE, make_links(spark, "A"))
    assert landing.stored(LISTS_TABLE) == []
    lake.publish(staged)
    assert landing.stored(LISTS_TABLE) == [("A", "a1")]


def test_multi_table_publish_is_atomic(spark, landing):
    lake = landing.lake()
    lake.replace(LISTS_TABLE, make_links(spark, "A"))
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("string").alias("symbol")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        lake.publish_together(
            lambda: lake.stage(LISTS_TABLE, make_links(spark, "B")),
            lambda: lake.stage(tables.SYMBOLS, failing_df),
        )
    assert landing.stored(LISTS_TABLE) == [("A", "a1")]


def test_merge_rewrites_only_affected_partitions(spark, landing):
    lake = landing.lake()
    lake.replace(LISTS_TABLE, make_links(spark, "A1", "B1", "^C"))
    files_before = set(landing.files(LISTS_TABLE))
    lake.publish(
        lake.stage_merge(LISTS_TABLE, make_links(spark, "b2", "D1"), DataFrame.union)
    )
    assert {
        path.parent.name for path in files_before & set(landing.files(LISTS_TABLE))
    } == {"shard=A", "shard=_"}
    assert landing.stored(LISTS_TABLE, "symbol") == [
        ("A1",),
        ("B1",),
        ("D1",),
        ("^C",),
        ("b2",),
    ]
    assert [Path(folder).name for folder in lake.unused_folders()] == ["shard=B"]


def test_reader_keeps_snapshot_and_replaced_folders_are_listed_but_not_deleted(
    spark, landing
):
    lake = landing.lake()
    snapshot_df = lake.replace(LISTS_TABLE, make_links(spark, "A"))
    lake.replace(LISTS_TABLE, make_links(spark, "B"))
    assert values(snapshot_df) == [("A", "a1")]
    assert [Path(folder).name for folder in lake.unused_folders()] == [
        Path(snapshot_df.inputFiles()[0]).parts[-3]
    ]


def test_files_arriving_mid_job_are_deferred_to_next_job(landing):
    lake = landing.lake()
    assert lake.read(tables.NEWS_FEED).isEmpty()
    landing.add(tables.NEWS_FEED, make_fetch(1, "A", [make_article("n1")]))
    assert lake.read(tables.NEWS_FEED).isEmpty()
    assert landing.stored(tables.NEWS_FEED, "symbol") == [("A",)]


def test_concurrent_writer_is_rejected(spark, landing):
    first_writer = landing.lake()
    second_writer = landing.lake()
    first_writer.replace(LISTS_TABLE, make_links(spark, "A"))
    with pytest.raises(FileExistsError):
        second_writer.replace(LISTS_TABLE, make_links(spark, "B"))
    assert landing.stored(LISTS_TABLE) == [("A", "a1")]


def test_csv_tables_round_trip_losslessly(spark, landing):
    items = [
        "",
        " padded ",
        'say "x", twice',
        "two\nlines",
        "a\r\nb",
        "back\\slash\\",
        "#note",
        "控股",
        "null",
    ]
    amounts = [None, 0.1 + 0.2, -INFINITY, 1e-320, 1e300, 0.0, 1.0, 2.0, 3.0]
    rows = [
        ("#A", date(2023, 12, 31), item, amount, 1, 0)
        for item, amount in zip(items, amounts, strict=True)
    ]
    balance_sheets_df = make_df(spark, tables.ANNUAL_BALANCE_SHEETS.schema, rows)
    assert values(
        landing.lake().replace(tables.ANNUAL_BALANCE_SHEETS, balance_sheets_df)
    ) == values(balance_sheets_df)


def test_failed_staged_write_leaves_no_files(spark, tmp_path):
    with pytest.raises(RuntimeError), Folder(spark, tmp_path).write_staged(
        "copy"
    ) as staging_dir:
        spark.range(1).write.parquet(staging_dir)
        raise RuntimeError("made-up failure")
    assert list(tmp_path.iterdir()) == []


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    context = Mock(master="yarn", getCheckpointDir=Mock(return_value=None))
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir})


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))
