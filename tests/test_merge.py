"""Tests for the upsert, update and union operators."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.operators.merge import bulk_update, union_by_name, update_where, upsert
from tests.landing import make_df, values

VERSIONED_SCHEMA = "key int, value double, batch_id bigint, seq bigint"


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.sampled_from([1.0, 2.0, None]), st.booleans()),
        max_size=12,
    )
)
def test_upsert_is_order_independent_and_idempotent(spark, versions):
    def make_increment(early: bool):
        rows = [
            (key, value, n // 2, n % 2)
            for n, (key, value, is_early) in enumerate(versions)
            if is_early == early
        ]
        return make_df(spark, VERSIONED_SCHEMA, rows)

    target_df = make_df(spark, VERSIONED_SCHEMA, [(0, 9.0, None, None)])
    for increment_df in (
        make_increment(True),
        make_increment(False),
        make_increment(True),
    ):
        target_df = upsert(target_df, increment_df, ["key"])
    assert values(target_df, "key", "value") == sorted(
        {0: 9.0, **{key: value for key, value, _ in versions}}.items()
    )


def test_bulk_update_writes_nulls_and_does_not_insert(spark):
    target_df = make_df(
        spark,
        "symbol string, sector string, name string",
        [("A", "Oil", "a"), ("B", "Gas", "b")],
    )
    source_df = make_df(
        spark, "symbol string, sector string", [("A", None), ("Z", "New")]
    )
    assert values(bulk_update(target_df, source_df, ["symbol"])) == [
        ("A", None, "a", True),
        ("B", "Gas", "b", False),
    ]


def test_bulk_update_rejects_duplicate_keys(spark):
    source_df = make_df(
        spark, "symbol string, sector string", [("A", "Oil"), ("A", "Gas")]
    )
    with pytest.raises(ValueError, match="more than once"):
        bulk_update(source_df.limit(1), source_df, ["symbol"])


def test_update_where_evaluates_condition_on_original_values(spark):
    target_df = make_df(
        spark, "flag boolean, note string", [(False, "old"), (None, "old")]
    )
    updated_df = update_where(target_df, ~F.col("flag"), {"flag": True, "note": "new"})
    assert values(updated_df) == [(True, "new"), (None, "old")]


def test_union_by_name_fills_missing_columns_with_null(spark):
    union_df = union_by_name(
        make_df(spark, "a int", [(1,)]), make_df(spark, "b int, a int", [(3, 2)])
    )
    assert values(union_df) == [(1, None), (2, 3)]
