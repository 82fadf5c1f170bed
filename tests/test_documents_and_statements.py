"""Tests for incremental refreshes of statements, ratings, profiles and news across multiple runs."""

import json
from datetime import date

import pyarrow.parquet as pq

from marketlake import reader
from marketlake.operators.flatten import flatten_news
from marketlake.plans import companies, fundamentals, news
from marketlake.sources import tables
from tests.landing import (
    FETCHED_AT,
    make_article,
    make_fetch,
    make_df,
    make_stored_file,
    utc,
    values,
)

Q3, Q4 = "2023-09-30", "2023-12-31"


def make_balance_sheet(
    batch_id: int, cells: list[tuple], symbol: str = "A", frequency: str = "quarterly"
) -> list[dict]:
    rows = [
        dict(zip(("row_label", "col_label", "value"), cell, strict=True))
        for cell in cells
    ]
    return make_fetch(
        batch_id, symbol, rows, statement="balance_sheet", frequency=frequency
    )


def test_refetched_quarter_overwrites_entire_stored_quarter(landing):
    landing.add(tables.SYNC_STATE, [{"symbol": "A", "dataset": "balance_sheet"}])
    for batch in (
        make_balance_sheet(
            2, [("a", Q4, 1.0), ("b", Q4, 2.0), ("a", Q3, 3.0), ("a", "TTM", 4.0)]
        ),
        make_balance_sheet(3, [(Q4, "a", 5.0), (Q4, "c.d", 7.0)]),
        make_balance_sheet(1, [("late and older", Q4, 0.0)]),
    ):
        landing.add(tables.STATEMENT_FEED, batch)
        landing.run(fundamentals.refresh_statements)
    wide = reader.scan_statements(landing.lake(), "Balance_Sheet", "a")
    assert wide.columns == ["symbol", "period_end", "a", "c.d", "item_count"]
    assert values(wide) == [
        ("A", date(2023, 9, 30), 3.0, None, 1),
        ("A", date(2023, 12, 31), 5.0, 7.0, 2),
    ]
    assert landing.stored(tables.REJECTED_CELLS, "col_label") == [("TTM",)]
    assert landing.stored(tables.SYNC_STATE, "record", "first_day", "last_day") == [
        (True, utc(Q3), utc(Q4))
    ]


def test_annual_refresh_overwrites_only_fetched_symbol(landing):
    record_flags = {"A": True, "AB": True, "C": False}
    landing.add(
        tables.SYNC_STATE,
        [
            {"symbol": s, "dataset": "balance_sheet", "record": r}
            for s, r in record_flags.items()
        ],
    )
    old_cells = [("a", "2022-12-31", 1.0)]
    landing.add(
        tables.STATEMENT_FEED,
        *(
            make_balance_sheet(batch_id, old_cells, symbol, "annual")
            for batch_id, symbol in enumerate(record_flags)
        )
    )
    landing.run(fundamentals.refresh_annual_balance_sheets)
    landing.add(
        tables.STATEMENT_FEED, make_balance_sheet(9, [("a", Q4, 2.0)], "A", "annual")
    )
    sheets = landing.run(fundamentals.refresh_annual_balance_sheets)
    assert values(sheets, "symbol", "value") == [("A", 2.0), ("AB", 1.0)]
    assert landing.stored(tables.SYNC_STATE, "last_update") == [
        (FETCHED_AT,),
        (FETCHED_AT,),
        (None,),
    ]
    assert {path.suffix for path in landing.files(tables.ANNUAL_BALANCE_SHEETS)} == {
        ".csv"
    }


def test_repair_sorts_output_and_reports_unrepairable_sheets(landing):
    landing.add(
        tables.STATEMENT_FEED,
        make_balance_sheet(1, [("a", Q4, 2.0), ("a", Q3, 1.0)]),
        make_balance_sheet(2, [("a", "TTM", 3.0)]),
    )
    landing.run(fundamentals.repair_statement_orientation)
    (output_file,) = landing.files(tables.REPAIRED_SHEETS)
    assert pq.ParquetFile(output_file).read()["value"].to_pylist() == [1.0, 2.0]
    assert landing.stored(tables.UNREPAIRABLE_SHEETS, "symbol", "batch_id") == [
        ("A", 2)
    ]


def test_recommendations_retain_months_missing_from_latest_fetch(landing):
    landing.add(tables.SYNC_STATE, [{"symbol": "A", "dataset": "recommendations"}])
    january_ratings = [
        {"period": "0m", "buy": 1},
        {"period": "-1m", "buy": 2},
        {"period": "x", "buy": 3},
    ]
    landing.add(
        tables.RATING_FEED,
        make_fetch(1, "A", january_ratings, fetched_at=utc("2024-01-31")),
    )
    landing.run(fundamentals.refresh_recommendations)
    landing.add(tables.RATING_FEED, make_fetch(2, "A", [{"period": "-2m", "buy": 4}]))
    landing.run(fundamentals.refresh_recommendations)
    assert values(reader.scan_recommendations(landing.lake(), "a"), "month", "buy") == [
        (date(2023, 12, 1), 2),
        (date(2024, 1, 1), 4),
    ]
    assert landing.stored(tables.REJECTED_RATINGS, "period") == [("x",)]
    assert landing.stored(tables.SYNC_STATE, "first_day", "last_day") == [
        (utc("2023-12-01"), utc("2024-01-01"))
    ]


def test_empty_fetch_keeps_archived_profile_but_clears_record_flag(landing):
    def make_profile(batch_id: int, payload: str, fetch_date: str) -> dict:
        return {
            "batch_id": batch_id,
            "symbol": "A",
            "fetched_at": utc(fetch_date),
            "payload": payload,
        }

    landing.add(tables.SYNC_STATE, [{"symbol": "A", "dataset": "info"}])
    landing.add(
        tables.INFO_FEED,
        [
            make_profile(1, '{"n": 1}', "2023-12-05"),
            make_profile(2, '{ "n": NaN }', "2024-01-05"),
        ],
    )
    landing.run(companies.refresh_company_info)
    assert landing.stored(tables.SYNC_STATE, "record") == [(True,)]

    # The first payload is intentionally truncated.
    landing.add(
        tables.INFO_FEED,
        [make_profile(3, '{"n": ', "2024-01-06"), make_profile(4, "{}", "2024-01-07")],
    )
    landing.run(companies.refresh_company_info)
    lake = landing.lake()
    assert values(reader.scan_monthly_info(lake, "a", 2023, 12), "payload") == [
        ('{"n": 1}',)
    ]
    assert values(reader.scan_monthly_info(lake, "a", year=2023), "payload") == [
        ('{ "n": NaN }',)
    ]
    assert reader.get_company_description(lake, "a") == "暂无公司详情介绍。"
    assert reader.get_company_description(lake, "b") == "未找到该股票 B 的公司描述。"
    assert {path.parts[-3:-1] for path in landing.files(tables.COMPANY_INFO)} == {
        ("yyyy=2023", "mm=12"),
        ("yyyy=2024", "mm=01"),
    }
    assert landing.stored(tables.REJECTED_INFO, "batch_id") == [(3,)]
    assert landing.stored(tables.SYNC_STATE, "record", "last_update") == [
        (False, utc("2024-01-07"))
    ]


def test_news_refresh_adds_links_without_updating_stored_articles(landing):
    landing.add(
        tables.SYNC_STATE, [{"symbol": symbol, "dataset": "news"} for symbol in "ABC"]
    )
    landing.add(
        tables.NEWS_FEED, make_fetch(1, "A", [make_article("n1", title="first")])
    )
    landing.run(news.refresh_news)
    files = landing.files(tables.NEWS_ARTICLES)
    landing.add(
        tables.NEWS_FEED,
        make_fetch(2, "B", [make_article("n1", title="edited")]),
        make_fetch(3, "C", [{"payload": "{}"}]),
    )
    landing.run(news.refresh_news)
    assert landing.files(tables.NEWS_ARTICLES) == files
    assert values(reader.scan_news(landing.lake()), "symbol", "title") == [
        ("A", "first"),
        ("B", "first"),
    ]
    assert landing.stored(tables.REJECTED_NEWS, "symbol") == [("C",)]
    assert landing.stored(tables.SYNC_STATE, "symbol", "record") == [
        ("A", True),
        ("B", True),
        ("C", False),
    ]


def test_merge_news_links_is_idempotent(landing):
    landing.add(
        tables.STORE_FILES, [make_stored_file("news/N/NA.csv", ",id\n0,n1\n1,n1\n")]
    )
    landing.add(
        tables.NEWS_FEED, make_fetch(1, "NA", [make_article("n1"), make_article("n2")])
    )
    assert values(landing.run(news.merge_news_links)) == [
        ("NA", "n1", False),
        ("NA", "n2", True),
    ]
    assert values(landing.run(news.merge_news_links), "is_new") == [(False,), (False,)]
    (output_file,) = landing.files(tables.NEWS_LISTS)
    assert (output_file.parent.name, output_file.read_text()) == (
        "shard=N",
        "symbol,id\nNA,n1\nNA,n2\n",
    )


def test_flattens_nested_news_payload(spark):
    nested = "bottom"
    for _ in range(300):
        nested = {"d": nested}
    content = {
        "id": "n1",
        "summary": "",
        "rank": 0,
        "paid": False,
        "tags": [],
        "isHosted": True,
        "storyline": {"x": 1},
        "provider_url": "earlier",
        "provider": {"isHosted": True, "url": "later", "name": "kept"},
        "provider_name": None,
        "thumbnail": {"resolutions": [{"url": "a", "width": 9}, {"url": "b"}]},
        "numbers": {"small": 1e-7, "whole": 100.0, "long": 10**30},
        "half": "\ud83d",
        "deep": nested,
    }
    payloads = make_df(spark, "payload string", [(json.dumps({"content": content}),)])
    assert payloads.select(flatten_news("payload")).first()[0] == {
        "id": "n1",
        "rank": "0",
        "paid": "false",
        "provider_url": "later",
        "provider_isHosted": "true",
        "provider_name": "kept",
        "thumbnail_resolutions_0_url": "a",
        "numbers_small": "0.0000001",
        "numbers_whole": "100",
        "numbers_long": "1" + "0" * 30,
        "half": "?",
        "deep" + "_d" * 300: "bottom",
    }
