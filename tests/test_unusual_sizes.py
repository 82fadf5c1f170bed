"""Valid input is ingested without truncation, regardless of nesting depth, value length or column count."""

from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.functions import plain_json
from marketlake.plans import companies, news, transfer
from marketlake.sources import tables
from tests.landing import FETCHED_AT, make_fetch, make_stored_file, values


def make_nested_json(levels: int, leaf: str) -> str:
    return '{"d": [' * (levels // 2) + leaf + "]}" * (levels // 2)


@pytest.mark.parametrize("levels", [5_000, 40_000])
def test_deeply_nested_article_is_stored_unless_malformed(landing, levels):
    leaves = {"n1": r'"x]\"}"', "n2": "{oops}", "n3": "NaN"}
    payloads = [
        f'{{"content": {{"deep": {make_nested_json(levels, leaf)}, "id": "{article_id}"}}}}'
        for article_id, leaf in leaves.items()
    ]
    landing.add(
        tables.NEWS_FEED,
        make_fetch(
            1, "A", [{"payload": text} for text in [*payloads, payloads[0] + "}"]]
        ),
    )
    field_path = "deep" + "_d_0" * (levels // 2)
    assert values(landing.run(news.refresh_news)) == [
        ("n1", field_path, 'x]"}'),
        ("n1", "id", "n1"),
    ]
    assert landing.stored(tables.REJECTED_NEWS, "seq") == [(1,), (2,), (3,)]
    assert values(landing.run(news.news_field_census), "field", "articles") == [
        (field_path, 1),
        ("id", 1),
    ]


def test_deeply_nested_company_profile_is_parsed(landing):
    payload = f'{{"deep": {make_nested_json(5_000, "NaN")}, "longBusinessSummary": "Digs [deep]."}}'
    landing.add(tables.SYMBOLS, [{"symbol": "A"}])
    landing.add(
        tables.INFO_FEED,
        [{"batch_id": 1, "symbol": "A", "fetched_at": FETCHED_AT, "payload": payload}],
    )
    assert values(landing.run(companies.refresh_company_info), "payload") == [
        (payload,)
    ]
    assert values(landing.run(companies.company_descriptions), "description") == [
        ("Digs [deep].",)
    ]


def test_long_keys_numbers_and_strings_are_stored_without_truncation(landing):
    key = "k" * 50_001
    digits = "9" * 5_000
    text = "s" * 21_000_000
    members = [f'"{key}": 1', f'"count": {digits}', f'"longBusinessSummary": "{text}"']
    articles = [
        f'{{"content": {{"id": "n{i}", {member}}}}}' for i, member in enumerate(members)
    ]
    landing.add(
        tables.NEWS_FEED,
        make_fetch(1, "A", [{"payload": payload} for payload in articles]),
    )
    fields = values(landing.run(news.refresh_news).filter("field <> 'id'"))
    assert fields == [
        ("n0", key, "1"),
        ("n1", "count", digits),
        ("n2", "longBusinessSummary", text),
    ]

    for i, member in enumerate(members):
        row = {"symbol": f"S{i}"}
        landing.add(tables.SYMBOLS, [row])
        row |= {"batch_id": i, "fetched_at": FETCHED_AT, "payload": f"{{{member}}}"}
        landing.add(tables.INFO_FEED, [row])
    descriptions = values(
        landing.run(companies.company_descriptions), "symbol", "source", "description"
    )
    assert [source for _, source, _ in descriptions] == [
        "no_key",
        "no_key",
        "document",
    ] and descriptions[2][2] == text


@settings(max_examples=2_000, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*'[]{},:" 1', "[]", "{}", '"a":', '"]"', "NaN"]), max_size=9
    )
)
def test_iterative_json_parser_matches_default_parser(tokens):
    def try_parse(parser) -> object:
        with suppress(ValueError):
            return parser(f"[{''.join(tokens)}]")

    assert try_parse(
        lambda text: plain_json._load_json_iteratively(text, plain_json.load)
    ) == try_parse(plain_json.load)


def test_exports_statement_with_over_ten_thousand_line_items(landing, tmp_path):
    line_items = ["Net Income", *(f"Item {i}" for i in range(10_000))]
    cells = [
        {"row_label": item, "col_label": "2023-12-31", "value": 1.0}
        for item in line_items
    ]
    landing.add(
        tables.STATEMENT_FEED,
        make_fetch(1, "A", cells, statement="income_stmt", frequency="quarterly"),
    )
    result_df = landing.run(
        transfer.export_financials_wide, target=str(tmp_path / "wide")
    )
    assert values(result_df, "net_income", "total_revenue", "item_count") == [
        (1.0, None, 10_001)
    ]
    assert set(pq.ParquetDataset(tmp_path / "wide").schema.names) >= set(line_items)


def test_imports_tsv_with_over_two_thousand_columns(landing):
    columns = ["symbol", *(f"note_{i}" for i in range(2_000))]
    landing.add(
        tables.STORE_FILES,
        [
            make_stored_file(
                "registry/symbol_1.tsv", "\n".join(["\t".join(columns)] * 2)
            )
        ],
    )
    landing.run(transfer.import_symbols_tsv)
    assert landing.stored(tables.SYMBOLS, "symbol", "note_1999") == [
        ("symbol", "note_1999")
    ]
