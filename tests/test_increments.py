"""A refresh costs what its input brings, and ends as one merge of everything would. All damage is made up."""

import random
import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake import streaming
from marketlake.definitions import build_definition_sql
from marketlake.operators import bloom
from marketlake.operators import news as news_operators
from marketlake.operators.changes import row_digest
from marketlake.plans import (
    bars,
    companies,
    currencies,
    fundamentals,
    news,
    operations,
    state,
)
from marketlake.plans.bars.upserts import DAILY_STORE
from marketlake.plans.operations import contents, nightly
from marketlake.plans.operations.contents import build_nightly_report
from marketlake.sources import tables
from tests.comparing import assert_matches_sql
from tests.landing import (
    Landing,
    make_article,
    daily_fetch,
    make_fetch,
    make_df,
    scramble,
    utc,
    values,
)
from tests.test_streams import SINGLE_ROWS, land_table_parts

AS_OF = utc("2024-03-16")
COVERAGE_COLUMNS = (
    "symbol",
    "dataset",
    "record",
    "first_day",
    "last_day",
    "minute_rows",
)


def read_closes(landing) -> list[float]:
    return [
        close
        for *_, close in landing.stored(
            tables.DAILY_BARS, "symbol", "bar_date", "close"
        )
    ]


def feed_files(landing) -> list[Path]:
    return sorted(Path(landing.data_dir, "bar_feed.parquet").iterdir())


def minute_fetch(
    batch_id: int, symbol: str, closes: dict[str, float | None]
) -> list[dict]:
    rows = [
        {"bar_time": f"{day} 10:00:00+00:00", "close": close}
        for day, close in closes.items()
    ]
    return make_fetch(
        batch_id, symbol, rows, dataset="minute_history", source_columns=["Close"]
    )


@pytest.mark.parametrize(
    ("job", "table", "fetched"),
    [
        (bars.refresh_daily_bars, tables.DAILY_BARS, daily_fetch),
        (bars.refresh_minute_bars, tables.MINUTE_BARS, minute_fetch),
        (streaming.stream_upsert_bars, tables.DAILY_BARS, daily_fetch),
    ],
)
def test_an_equal_refetch_rewrites_no_bar_and_still_beats_a_late_older_fetch(
    landing, job, table, fetched
):
    landing.add(tables.BAR_FEED, fetched(1, "A", {"2024-03-01": 1.0}))
    landing.run(job)
    files = landing.files(table)
    for batch_id, close in ((9, 1.0), (5, 2.0)):
        landing.add(tables.BAR_FEED, fetched(batch_id, "A", {"2024-03-01": close}))
        merged = landing.run(job)
        assert landing.files(table) == files and values(merged, "close") == [(1.0,)]
        assert "batch_id" not in merged.columns or values(merged, "batch_id") == [(9,)]
    landing.add(tables.BAR_FEED, fetched(10, "A", {"2024-03-01": None}))
    assert values(landing.run(job), "close") == [(None,)]


def test_new_bars_rewrite_nothing_and_recent_corrections_spare_the_settled_bars(
    landing,
):
    stored = [date(2024, 1, 2), date(2024, 1, 3), date(2024, 3, 4)]
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": "A", "bar_date": day, "close": 1.0} for day in stored],
    )
    landing.run(bars.refresh_daily_bars)
    files = set(landing.files(tables.DAILY_BARS))
    landing.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2024-01-03": 1.0, "2024-01-04": 2.0, "2024-03-05": 3.0}),
    )
    landing.run(bars.refresh_daily_bars)
    assert files < set(landing.files(tables.DAILY_BARS))
    landing.add(
        tables.BAR_FEED, daily_fetch(2, "A", {"2024-03-04": 4.0, "2024-03-05": 5.0})
    )
    landing.run(bars.refresh_daily_bars)
    (spared,) = files & set(landing.files(tables.DAILY_BARS))
    assert pq.ParquetFile(spared).read()["bar_date"].to_pylist() == stored[:2]
    assert read_closes(landing) == [1.0, 1.0, 2.0, 4.0, 5.0]


def test_compaction_leaves_the_history_alone_and_keeps_recent_bars_apart(
    spark, landing
):
    def append(day: date, count: int) -> None:
        close = F.rand(1).alias("close")
        rows = spark.range(count).select(
            F.format_string("A%d", "id").alias("symbol"), close
        )
        lake.publish(
            lake.stage_append(
                tables.DAILY_BARS, rows.withColumn("bar_date", F.lit(day))
            )
        )

    lake = landing.lake()
    late = [date(2024, 1, 3), date(2024, 1, 4)]
    recent = [date(2024, 3, 4), date(2024, 3, 5)]
    append(date(2024, 1, 2), 5_000)
    (history,) = landing.files(tables.DAILY_BARS)
    for day in late + recent:
        append(day, 1)
    before = landing.stored(tables.DAILY_BARS)
    lake.publish(*DAILY_STORE.stage_compaction(lake, most=4))
    merged = set(landing.files(tables.DAILY_BARS)) ^ {history}
    assert sorted(
        pq.ParquetFile(file).read()["bar_date"].to_pylist() for file in merged
    ) == [late, recent]
    assert (
        landing.stored(tables.DAILY_BARS) == before
        and DAILY_STORE.stage_compaction(lake, most=4) == []
    )


def test_a_digest_tells_apart_where_a_null_stands_and_ignores_new_empty_columns(spark):
    lists = [None, [], [None], ["a", None], [None, "a"], ["a"]]
    rows = [
        (high, low, names)
        for high, low in ((None, 1.0), (1.0, None), (None, None))
        for names in lists
    ]
    stored = make_df(spark, "high double, low double, names array<string>", rows)
    widened = stored.withColumns(
        {"gains": F.lit(None).cast("double"), "batch_id": F.lit(7)}
    )
    digests = values(stored.select(row_digest(stored, [])))
    assert (
        len(set(digests)) == len(rows)
        and values(widened.select(row_digest(widened, []))) == digests
    )


def test_only_new_files_and_those_of_grown_fetches_are_opened(spark, tmp_path):
    landing = Landing(spark, tmp_path / "it's an odd name é")
    long_ago = {"fetched_at": AS_OF - timedelta(weeks=10)}
    early, late = daily_fetch(1, "A", {"2024-01-04": 1.0})
    landing.add(tables.BAR_FEED, daily_fetch(500, "A", {"2024-03-01": 2.0}))
    landing.add(tables.BAR_FEED, [early | long_ago])
    landing.run(bars.refresh_daily_bars)
    assert read_closes(landing) == [2.0]

    for complete in feed_files(landing)[:-1]:
        scramble(complete)
    landing.add(
        tables.BAR_FEED, [late | long_ago], daily_fetch(500, "A", {"2024-03-01": 2.0})
    )
    landing.add(tables.BAR_FEED, daily_fetch(501, "B", {"2024-03-01": 3.0}))
    landing.run(bars.refresh_daily_bars)
    assert read_closes(landing) == [1.0, 2.0, 3.0]


def test_waiting_rows_follow_a_moved_file_and_a_removed_one_is_reported(landing):
    for batch_id, symbol in enumerate(["MOVED", "REMOVED"]):
        landing.add(tables.BAR_FEED, daily_fetch(batch_id, symbol, {"2024-03-01": 1.0}))
    landing.run(operations.refresh_selected_symbols)
    *_, moved, removed = feed_files(landing)
    inbox = Path(landing.lake().inbox(tables.BAR_FEED).removeprefix("file:"))
    inbox.mkdir(parents=True)
    moved.rename(inbox / moved.name)
    removed.unlink()
    assert values(landing.run(bars.refresh_daily_bars), "symbol") == [("MOVED",)]
    assert landing.stored(tables.DAMAGED_FILES) == [
        (f"file:{removed}", "history", "REMOVED", "gone before its merge")
    ]
    assert landing.stored(tables.RELOAD_REQUESTS, "symbol") == [("REMOVED",)]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (bars.refresh_daily_bars, tables.BAR_FEED),
        (bars.refresh_minute_bars, tables.BAR_FEED),
        (currencies.refresh_fx, tables.BAR_FEED),
        (fundamentals.refresh_statements, tables.STATEMENT_FEED),
        (companies.refresh_company_info, tables.INFO_FEED),
    ],
)
def test_rows_that_land_in_any_order_add_up_to_the_whole(
    landing, awkward_dir, job, feed
):
    for table in (tables.DAILY_BARS, tables.MINUTE_BARS):
        land_table_parts(landing, awkward_dir, table, SINGLE_ROWS, {0, 1, 2})
    for parts in ({0}, {1}, {0, 2}):
        land_table_parts(landing, awkward_dir, feed, SINGLE_ROWS, parts)
        merged = landing.run(job)
    assert (
        assert_matches_sql(merged, build_definition_sql(job.__name__), awkward_dir) > 0
    )


def test_versions_of_few_values_in_any_order_leave_the_newest_and_a_true_coverage(
    landing,
):
    chance, newest = random.Random(4), {}
    days = [f"2024-0{month}-0{day}" for month in (1, 2) for day in (1, 2, 3)]
    fetches = []
    for batch_id in range(48):
        symbol = chance.choice(["A", "AB", "C"])
        brought = {day: chance.choice([1.0, None]) for day in chance.sample(days, 2)}
        newest |= {(symbol, day): close for day, close in brought.items()}
        fetches.append(minute_fetch(batch_id, symbol, brought))
    chance.shuffle(fetches)
    landing.add(
        tables.SYNC_STATE,
        [
            {"symbol": symbol, "dataset": "minute_history"}
            for symbol in ("A", "AB", "C")
        ],
    )
    for night in range(4):
        landing.add(tables.BAR_FEED, *fetches[night::4])
        merged = landing.run(bars.refresh_minute_bars)
    assert {
        (symbol, f"{ts:%F}"): close
        for symbol, ts, close in values(merged, "symbol", "ts", "close")
    } == newest
    assert merged.count() == len(newest)
    recorded = landing.stored(tables.SYNC_STATE, *COVERAGE_COLUMNS)
    landing.run(state.record_bar_coverage)
    assert landing.stored(tables.SYNC_STATE, *COVERAGE_COLUMNS) == recorded


def test_the_coverage_after_one_new_bar_reads_no_other_partition(landing):
    landing.add(tables.SYNC_STATE, [{"symbol": "A", "dataset": "minute_history"}])
    landing.add(
        tables.BAR_FEED,
        minute_fetch(
            1, "A", {"2024-01-02": None, "2024-01-03": 1.0, "2024-02-01": 1.0}
        ),
    )
    landing.run(bars.refresh_minute_bars)
    for history in landing.files(tables.MINUTE_BARS):
        scramble(history)
    landing.add(tables.BAR_FEED, minute_fetch(2, "A", {"2024-03-01": 2.0}))
    landing.run(bars.refresh_minute_bars)
    assert landing.stored(tables.DAMAGED_FILES) == []
    assert landing.stored(tables.SYNC_STATE, *COVERAGE_COLUMNS[3:]) == [
        (utc("2024-01-03 10:00"), utc("2024-03-01 10:00"), 4)
    ]


@pytest.mark.parametrize(
    "damage", [Path.unlink, scramble, lambda file: shutil.rmtree(file.parent)]
)
def test_damaged_tallies_are_made_again_and_no_bar_file_is_blamed(landing, damage):
    landing.add(tables.SYNC_STATE, [{"symbol": "A", "dataset": "minute_history"}])
    landing.add(
        tables.BAR_FEED, minute_fetch(1, "A", {"2024-01-03": 1.0, "2024-02-01": 1.0})
    )
    landing.run(bars.refresh_minute_bars)
    damage(*landing.files(tables.SERIES_TALLIES))
    landing.add(tables.BAR_FEED, minute_fetch(2, "A", {"2024-03-01": 2.0}))
    landing.run(bars.refresh_minute_bars)
    assert landing.stored(tables.DAMAGED_FILES) == []
    assert landing.stored(tables.SYNC_STATE, *COVERAGE_COLUMNS[3:]) == [
        (utc("2024-01-03 10:00"), utc("2024-03-01 10:00"), 3)
    ]


@pytest.fixture
def nights(landing):
    """DUE is refreshed every night, and LATE from the third on."""
    listed = {"dataset": "history", "last_update": AS_OF - timedelta(days=9)}
    landing.add(
        tables.SYNC_STATE, [listed | {"symbol": "DUE"}, listed | {"symbol": "LATE"}]
    )

    def run(night: int):
        lake = landing.lake()
        as_of = AS_OF + timedelta(days=night)
        due = F.when((F.col("symbol") == "DUE") | F.lit(night >= 3), as_of)
        lake.replace(
            tables.SYNC_STATE,
            lake.read(tables.SYNC_STATE).withColumn("next_update", due),
        )
        landing.run(operations.nightly_run, as_of=as_of)
        return build_nightly_report(lake, landing.lake())

    return run


def test_rows_of_a_symbol_that_is_not_due_wait_for_its_night(
    landing, nights, monkeypatch
):
    def land(batch_id: int, days: dict[str, float]) -> None:
        landing.add(
            tables.BAR_FEED,
            daily_fetch(batch_id, "DUE", days),
            daily_fetch(batch_id + 1, "LATE", days),
        )

    monkeypatch.setattr(nightly, "MOST_FOLDERS", 1)
    figures = (
        "symbol",
        "refreshed",
        "row_count",
        "rows_added",
        "bars_changed",
        "value_sum",
    )
    land(10, {"2024-03-01": 1.0, "2024-03-04": 1.0})
    nights(1)
    land(20, {"2024-03-01": 1.0, "2024-03-04": 2.0, "2024-03-05": 4.0, "never": 0.0})
    assert values(nights(2), *figures) == [
        ("DUE", True, 3, 1, 1, 7.0),
        ("LATE", False, 0, 0, 0, None),
    ]
    land(15, {"2024-03-01": 9.0})
    assert values(nights(3), *figures) == [
        ("DUE", True, 3, 0, 0, 7.0),
        ("LATE", True, 3, 3, 0, 7.0),
    ]
    assert landing.stored(tables.REJECTED_DAILY_BARS, "symbol") == [("DUE",), ("LATE",)]
    assert len(landing.lake().folders(tables.DAILY_BARS)) == 2


@pytest.mark.parametrize(
    ("damage", "reason"),
    [(Path.unlink, "lost or empty"), (scramble, "unreadable data")],
)
def test_a_night_reports_a_damaged_file_and_reloads_its_series(
    landing, nights, damage, reason
):
    landing.add(
        tables.DAILY_BARS,
        [
            {"symbol": "DUE", "bar_date": date(2024, 1, day), "close": 1.0}
            for day in (2, 3)
        ],
    )
    landing.add(
        tables.BAR_FEED, daily_fetch(1, "DUE", {"2024-01-03": 2.0, "2024-02-01": 3.0})
    )
    nights(1)
    (file,) = landing.files(tables.DAILY_BARS)
    damage(file)
    landing.add(tables.BAR_FEED, daily_fetch(2, "DUE", {"2024-03-04": 4.0}))
    nights(2)
    assert read_closes(landing) == [1.0, 2.0, 3.0, 4.0]
    assert landing.stored(tables.DAMAGED_FILES, "path", "reason") == [
        (f"file:{file}", reason)
    ]
    assert landing.stored(tables.RELOAD_REQUESTS) == [("DUE", "history", None, None)]
    assert (utc("2024-01-02"), utc("2024-03-04")) in landing.stored(
        tables.SYNC_STATE, "first_day", "last_day"
    )


@pytest.mark.parametrize(
    ("most_blocks", "others"),
    [(bloom.MOST_BLOCKS, range(400)), (20, range(400, 100_000))],
)
def test_a_bloom_filter_loses_no_key_even_when_it_is_full(
    spark, many_tasks, monkeypatch, most_blocks, others
):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", most_blocks)
    rows = spark.range(100_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") % 50 == 0).alias("wanted")
    )
    passed = dict(
        bloom.probably_among(rows, rows.filter("wanted"), ["key"], 2_000)
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert passed[True] == 2_000 and passed.get(False, 0) in others


def test_a_news_increment_joins_only_its_own_share_of_the_store(
    landing, many_tasks, monkeypatch
):
    joined = []

    def measured(join):
        return lambda stored, incoming: joined.append(stored.count()) or join(
            stored, incoming
        )

    landing.add(
        tables.NEWS_FEED,
        make_fetch(
            1,
            "A",
            [make_article(f"n{number}", title="first") for number in range(3_000)],
        ),
    )
    landing.run(news.refresh_news)
    files = set(landing.files(tables.NEWS_LINKS))
    for join in (news_operators.insert_news, news_operators.changed_links):
        monkeypatch.setattr(news_operators, join.__name__, measured(join))
    landing.add(
        tables.NEWS_FEED,
        make_fetch(
            2,
            "A",
            [make_article("n7", title="edited"), make_article("new", title="first")],
        ),
    )
    landing.run(news.refresh_news)
    assert (
        len(joined) == 2
        and max(joined) < 10
        and files < set(landing.files(tables.NEWS_LINKS))
    )
    assert landing.stored(tables.NEWS_ARTICLES, "title") == [("first",)] * 3_001
    assert len(landing.stored(tables.NEWS_LINKS)) == 3_001


@pytest.mark.parametrize("count", [None, 0, 1_000])
def test_exactly_the_unwanted_keys_are_dropped_however_many_others_pass_their_filter(
    spark, monkeypatch, count
):
    monkeypatch.setattr(bloom, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 8)
    numbers = [*range(3_000), None]
    rows = make_df(spark, "id bigint", [(number,) for number in numbers])
    kept = bloom.bloom_anti_join(
        rows,
        rows.filter("id % 3 = 0 OR id IS NULL"),
        ["id"],
        count,
        F.col("id") % 2 == 0,
    )
    assert values(kept) == [
        (number,) for number in numbers if number is None or number % 6
    ]


def test_only_stretches_that_differ_are_compared_bar_by_bar(landing, monkeypatch):
    days = [date(2023, 1, 1) + timedelta(days=number) for number in range(365)]
    landing.add(
        tables.DAILY_BARS,
        [{"symbol": "A", "bar_date": day, "close": 1.0} for day in days],
    )
    landing.run(bars.refresh_daily_bars)
    before, compared = landing.lake(), []
    landing.add(
        tables.BAR_FEED,
        daily_fetch(1, "A", {"2023-02-01": 2.0, "2023-02-02": None, "2023-08-01": 1.0}),
    )
    landing.run(bars.refresh_daily_bars)

    def narrowed(*arguments):
        compared.append(bloom.probably_among(*arguments))
        return compared[-1]

    monkeypatch.setattr(contents, "probably_among", narrowed)
    assert values(contents._count_changed_bars(before, landing.lake(), "history")) == [
        ("A", "history", 2)
    ]
    assert [rows.count() for rows in compared] == [90, 90]
