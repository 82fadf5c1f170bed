"""Streaming results match a batch run over all rows despite restarts, replays and out-of-order input."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlake import streaming
from marketlake.definitions import build_definition_sql
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from tests.comparing import assert_matches_sql
from tests.landing import make_article, make_fetch, utc, values

WHOLE_FETCHES = ("batch_id",)
SINGLE_ROWS = ("batch_id", "seq", "attempt")


def land_table_parts(
    landing, source_dir: str, table, unit: tuple[str, ...], buckets: set[int]
) -> None:
    """Hash a table's rows into three buckets by the `unit` columns and land the selected buckets."""
    rows = pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
    landing.add(
        table,
        [
            row
            for row in rows
            if zlib.crc32(repr([*map(row.get, unit)]).encode()) % 3 in buckets
        ],
    )


def crash_after_first_publish(landing, job, monkeypatch) -> None:
    """Fail a stream after it publishes a table change but before Spark commits the micro-batch."""
    original_publish = Lake.publish

    def publish_and_fail(lake, *changes):
        original_publish(lake, *changes)
        raise InterruptedError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(Lake, "publish", publish_and_fail)
        landing.run(job)


@pytest.mark.parametrize(
    ("job", "sources", "unit"),
    [
        (streaming.stream_upsert_bars, [tables.BAR_FEED], WHOLE_FETCHES),
        (streaming.stream_upsert_bars, [tables.BAR_FEED], SINGLE_ROWS),
        (streaming.stream_fx_extremes, [tables.BAR_FEED], WHOLE_FETCHES),
        (streaming.stream_five_minute_bars, [tables.BAR_FEED], SINGLE_ROWS),
        (
            streaming.stream_fetch_outcomes,
            [tables.BAR_FEED, tables.FETCH_LOG],
            SINGLE_ROWS,
        ),
        (streaming.stream_rate_limit_bursts, [tables.FETCH_LOG], SINGLE_ROWS),
    ],
)
def test_incremental_results_match_batch_query(
    landing, awkward_dir, monkeypatch, job, sources, unit
):
    for table in (tables.DAILY_BARS, tables.MINUTE_BARS):
        land_table_parts(landing, awkward_dir, table, unit, {0, 1, 2})
    for table in sources:
        land_table_parts(landing, awkward_dir, table, unit, {0})
    landing.run(job)
    for table in sources:
        land_table_parts(landing, awkward_dir, table, unit, {1})
    crash_after_first_publish(landing, job, monkeypatch)
    for table in sources:
        land_table_parts(landing, awkward_dir, table, unit, {0, 2})
    assert (
        assert_matches_sql(
            landing.run(job), build_definition_sql(job.__name__), awkward_dir
        )
        > 0
    )

    monkeypatch.setattr(
        Lake, "publish", lambda *_: pytest.fail("old input was taken again")
    )
    landing.run(job)


def test_news_deduplication_keeps_first_version_to_arrive(landing, monkeypatch):
    landing.add(
        tables.NEWS_FEED,
        make_fetch(
            5, "A", [make_article("n1", title="arrived first"), {"payload": None}]
        ),
    )
    crash_after_first_publish(landing, streaming.stream_news_dedupe, monkeypatch)
    old_fetch_time = utc("2020-01-01")
    landing.add(
        tables.NEWS_FEED,
        make_fetch(
            1,
            "A",
            [make_article("n1", title="fetched first")],
            fetched_at=old_fetch_time,
        ),
    )
    landing.add(tables.NEWS_FEED, make_fetch(6, "B", [make_article("n1")]))
    deduplicated_df = landing.run(streaming.stream_news_dedupe, max_files=1)
    assert values(deduplicated_df) == [("n1", 5, "arrived first", old_fetch_time, 2)]
    assert landing.stored(tables.NEWS_LINKS, "symbol", "id") == [
        ("A", "n1"),
        ("B", "n1"),
    ]
    assert landing.stored(tables.REJECTED_NEWS, "batch_id", "seq") == [(5, 1)]


def test_late_attempt_merges_adjacent_bursts_and_leaves_others_unchanged(landing):
    def make_rate_limited_attempt(minute: int) -> dict:
        request = {
            "batch_id": minute,
            "attempt": 1,
            "task_id": 1,
            "symbol": "A",
            "dataset": "news",
        }
        return request | {
            "requested_at": utc(f"2024-03-15 10:{minute:02d}"),
            "outcome": "rate_limited",
        }

    landing.add(
        tables.FETCH_LOG, [make_rate_limited_attempt(minute) for minute in (0, 1, 3, 5)]
    )
    assert values(landing.run(streaming.stream_rate_limit_bursts), "attempts") == [
        (1,),
        (1,),
        (2,),
    ]
    landing.add(tables.FETCH_LOG, [make_rate_limited_attempt(2)])
    assert values(
        landing.run(streaming.stream_rate_limit_bursts), "attempts", "symbol_count"
    ) == [(1, 1), (4, 1)]
