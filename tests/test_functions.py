"""Tests for column expressions on realistic vendor values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlake.functions import documents, numbers, text, times
from marketlake.functions.casts import cast_by_name
from marketlake.functions.columns import make_unique_column_names
from marketlake.functions.rules import is_due, needs_due_date
from tests.landing import FETCHED_AT, make_df, utc, values

CASES = {
    "clean_dividends": (
        numbers.clean_dividends,
        {
            "0.25 USD": 0.25,
            "1,234.5": 1234.5,
            "-1.5": 1.5,
            "Rs. 5": 0.5,
            "1e-3": 13.0,
            "n/a": None,
            "0.1.2": None,
        },
    ),
    "coerce_numeric": (
        numbers.coerce_numeric,
        {
            " 1.5\t": 1.5,
            "-.5": -0.5,
            "2e1": 20.0,
            "NaN": None,
            "Infinity": None,
            "1e999": None,
            "1d": None,
            "": None,
        },
    ),
    "parse_integer": (
        numbers.parse_integer,
        {"12": 12, "-3": -3, "1.0": None, "9" * 20: None},
    ),
    "parse_boolean": (
        text.parse_boolean,
        {"True": True, "FALSE": False, "t": None, "1": None, " true": None},
    ),
    "normalize_symbol": (
        text.normalize_symbol,
        {" brk.b\r": "BRK.B", " na\t": "NA", "a b": "A B"},
    ),
    "shard_folder": (
        text.shard_folder,
        {"aapl": "A", "0054.SX": "0", "^IDX": "_", "": "_", "/x": "_", "éco": "_"},
    ),
    "currency_code": (
        text.currency_code,
        {"MYR=X": "MYR", "MYR": "MYR", "A=X=X": "A=X"},
    ),
    "parse_date": (
        times.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-06-31": None,
            "2023-9-30": None,
            "2023-09-30\n": None,
            "TTM": None,
        },
    ),
    "written_date": (
        times.written_date,
        {
            "2024-03-14 00:00:00+11:00": date(2024, 3, 14),
            "2024-03-14 00:00:00": None,
            "2024-03-14 24:00:00+00:00": None,
        },
    ),
    "parse_mixed_time": (
        times.parse_mixed_time,
        {
            "2024-03-10": utc("2024-03-10"),
            "2024-03-10T23:59:59.25Z": utc("2024-03-10 23:59:59.250"),
            "2024-03-11 07:00:00+08:00": utc("2024-03-10 23:00"),
            "2024-03-10 07:00": None,
            "10/03/2024": None,
        },
    ),
    "valid_zone": (
        times.valid_zone,
        {
            "Asia/Tokyo": "Asia/Tokyo",
            "Etc/GMT+8": "Etc/GMT+8",
            "Mars/Olympus": None,
            "+08:00": None,
            "": None,
        },
    ),
    "period_to_month": (
        lambda period: times.period_to_month(
            period, times.timestamp_literal(FETCHED_AT)
        ),
        {
            "0m": date(2024, 3, 1),
            " -3m ": date(2023, 12, 1),
            "-1": date(2024, 2, 1),
            "-1M": None,
            "1.5m": None,
        },
    ),
    "add_cadence": (
        lambda dataset: times.add_cadence(
            times.timestamp_literal(datetime(2023, 12, 31, 10)), dataset
        ),
        {
            "history": utc("2024-02-29 10:00"),
            "minute_history": utc("2024-01-06 10:00"),
            "currency": None,
        },
    ),
}


@pytest.mark.parametrize(("function", "expected"), CASES.values(), ids=CASES)
def test_text_function(spark, function, expected):
    input_df = make_df(spark, "text string", [(value,) for value in expected])
    assert dict(values(input_df.withColumn("result", function("text")))) == expected


def test_cast_by_name_infers_type_from_column_name(spark):
    names = [
        "delisted",
        "was_delisted",
        "update_record",
        "news_first_day",
        "news_last_update",
        "name",
    ]
    typed_df = spark.range(1).select(*(cast_by_name(name, F.lit("")) for name in names))
    dtypes = [dtype for _, dtype in typed_df.dtypes]
    assert dtypes == [
        "boolean",
        "string",
        "boolean",
        "timestamp",
        "timestamp_ntz",
        "string",
    ]


def test_column_names_are_made_unique_case_insensitively():
    assert make_unique_column_names(
        ["Cash", "cash", "", "Symbol"], taken=["symbol"]
    ) == ["Cash", "cash_2", "_2", "Symbol_2"]


def test_with_document_parses_only_well_formed_json(spark):
    # Synthetic payloads, most deliberately malformed, mapped to (strictly valid, valid with NaN allowed).
    expected = {
        ' {"a": "x"}\n': (True, True),
        '{"a": 1, "a": "x"}': (True, True),
        '{"b": [NaN, -Infinity, -1], "a": "x"}': (False, True),
        '{"a": "x", "b": -NaN}': (False, False),
        '{"a": "x"} trailing': (False, False),
        '{"a": "x"}, 5': (False, False),
        '{"a": "x"}]': (False, False),
        '{"a": "x",}': (False, False),
        '{"a": "x"': (False, False),
    }
    payloads_df = make_df(spark, "payload string", [(payload,) for payload in expected])
    for index, allow_non_finite in enumerate([False, True]):
        parsed_df = documents.with_document(
            payloads_df, "a", allow_non_finite=allow_non_finite
        )
        actual = dict(
            values(
                parsed_df.select("payload", documents.get_string("a").eqNullSafe("x"))
            )
        )
        assert actual == {
            payload: valid_flags[index] for payload, valid_flags in expected.items()
        }


def test_nan_inside_json_string_is_preserved_in_long_document(spark):
    summary = 'Said \\"NaN\\", not Infinity. ' * 20_000
    payloads_df = make_df(
        spark, "payload string", [(f'{{"summary": "{summary}", "ratio": NaN}}',)]
    )
    parsed_df = documents.with_document(payloads_df, "summary", allow_non_finite=True)
    assert parsed_df.select(documents.get_string("summary")).first()[
        0
    ] == summary.replace("\\", "")


def test_due_rules(spark):
    # (delisted, last update day, next update day, is due on day 10, needs a due date)
    cases = [
        (False, None, None, False, True),
        (False, None, 5, True, True),
        (False, None, 15, True, True),
        (False, 3, None, False, True),
        (False, 3, 5, True, False),
        (False, 3, 10, True, False),
        (False, 3, 15, False, False),
        (False, 5, 5, False, True),
        (False, 7, 5, False, True),
        (True, 3, 5, True, False),
        (None, 7, 5, False, False),
    ]
    cases_df = make_df(
        spark, "delisted boolean, last int, next int, due boolean, needs boolean", cases
    )
    state_df = cases_df.withColumns(
        {
            f"{name}_update": F.make_date(F.lit(2024), F.lit(1), name).cast("timestamp")
            for name in ("last", "next")
        }
    )
    result_df = state_df.withColumns(
        {"due": is_due(utc("2024-01-10")), "needs": needs_due_date()}
    )
    assert values(
        result_df.fillna(False, ["due", "needs"]), *cases_df.columns
    ) == values(cases_df)
