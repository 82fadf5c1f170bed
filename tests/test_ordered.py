"""Tests that sliced-group operators match window functions when a skewed group spans many slices."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators.ordered import (
    number_runs,
    rank_within_group,
    slice_ordered_groups,
    with_middle_value,
    with_neighbours,
)
from tests.landing import make_df, values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    rng = random.Random(7)
    keys = ["hot"] * 12 + ["a", "z", None]
    sparse_rows = [
        (rng.choice(keys), number, rng.choice([None] * 150 + [1.0, 2.5, 7.0]))
        for number in range(600)
    ]
    dense_rows = [
        (rng.choice(keys), number, rng.choice([None, 1.0, 1.0, rng.random()]))
        for number in range(600, 900)
    ]
    return make_df(
        spark,
        "key string, number bigint, value double",
        [*sparse_rows, *dense_rows, ("lone", 0, None)],
    )


def group_window():
    return Window.partitionBy("key").orderBy("number")


def test_skewed_group_is_split_across_tasks(rows):
    slice_sizes_df = (
        slice_ordered_groups(rows, ["key"], ["number"]).groupBy("_slice").count()
    )
    assert max(size for _, size in values(slice_sizes_df)) < rows.count() / 4


def test_ranks_match_row_number(rows):
    expected_df = rows.withColumns(
        {
            "position": F.row_number().over(group_window()),
            "group_size": F.count("*").over(Window.partitionBy("key")),
        }
    )
    assert values(
        rank_within_group(rows, ["key"], ["number"]), *expected_df.columns
    ) == values(expected_df)


def test_neighbours_are_found_across_all_null_slices(rows):
    value = F.col("value")
    preceding_window = group_window().rowsBetween(Window.unboundedPreceding, -1)
    following_window = group_window().rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.withColumns(
        {
            "seen": F.count(value).over(preceding_window),
            "before": F.last(value, ignorenulls=True).over(preceding_window),
            "after": F.first(value, ignorenulls=True).over(following_window),
        }
    )
    actual_df = with_neighbours(
        slice_ordered_groups(rows, ["key"], ["number"]),
        count_before={"seen": value.isNotNull()},
        previous={"before": value},
        following={"after": value},
    )
    assert values(actual_df, *expected_df.columns) == values(expected_df)


def test_run_numbers_match_window_function(rows):
    starts_run = F.coalesce(
        F.col("number") - F.lag("number").over(group_window()) > 3, F.lit(True)
    )
    expected_df = rows.withColumn("starts_run", starts_run).withColumn(
        "run", F.count_if("starts_run").over(group_window())
    )
    actual_df = number_runs(
        slice_ordered_groups(rows, ["key"], ["number"]),
        F.col("number"),
        lambda prev, curr: curr - prev > 3,
    )
    assert values(actual_df, *expected_df.columns) == values(expected_df)


def test_medians_are_exact(rows):
    groups = {}
    for key, _, value in values(rows):
        groups.setdefault(key, []).extend([] if value is None else [value])
    middle_values_df = with_middle_value(rows, ["key"], "value", ["number"])
    medians = dict(values(middle_values_df.groupBy("key").avg("middle_value")))
    assert medians == {
        key: statistics.median(group_values) if group_values else None
        for key, group_values in groups.items()
    }
