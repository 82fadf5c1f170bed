"""Skew-resistant ranking, lag/lead lookups and exact medians for groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition
the rows into evenly sized, ordered slices, so a large group spans many slices. Each slice is
processed independently, and a summary with one row per group and slice propagates counts and
boundary values between slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, any_not_null
from marketlake.session import checkpoint, estimate_task_count

_HELPER_COLUMNS = ("_group", "_slice", "_row")

# A slice has at most 2 ** 16 rows, regardless of the size of its range partition.
_SLICE_BITS = 16


def slice_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort rows into slices for `with_neighbours` and `number_runs`.

    `order` should be unique within a group, because ties cannot be split across partitions. Keys may
    be null. Range boundaries are sampled, so the result is checkpointed to keep them stable across
    task retries.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    numbered = checkpoint(sorted_df.withColumn("_row", F.monotonically_increasing_id()))
    return numbered.withColumns(
        {"_slice": F.shiftright("_row", _SLICE_BITS), "_group": F.struct(*keys)}
    )


def _preceding_rows_window(
    partition_columns: Sequence[str], order: Column
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def rank_within_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`."""
    sliced = slice_ordered_groups(df, keys, order)
    slice_sizes = sliced.groupBy("_group", "_slice").agg(
        F.count("*").alias("size"), F.min("_row").alias("first_row")
    )
    preceding_count = F.coalesce(
        F.sum("size").over(_preceding_rows_window(["_group"], F.asc("_slice"))),
        F.lit(0),
    )
    offsets = slice_sizes.select(
        "_group",
        "_slice",
        (preceding_count + 1 - F.col("first_row")).alias("_offset"),
        F.sum("size").over(Window.partitionBy("_group")).alias("group_size"),
    )
    ranked = sliced.join(offsets, ["_group", "_slice"])
    position = F.col("_row") + F.col("_offset")
    return ranked.withColumn("position", position).drop("_offset", *_HELPER_COLUMNS)


def is_median_row() -> Column:
    """Return whether a ranked row is the middle row of its group, or one of the two middle rows."""
    return F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1


def with_middle_value(
    df: DataFrame, keys: Sequence[str], value_column: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add `middle_value`, whose average per group is the exact median of the non-null values.

    This avoids Spark's built-in `median`, which collects all values of a group in one task.
    """
    flagged = df.withColumn("_absent", F.col(value_column).isNull())
    ranked = rank_within_group(
        flagged, [*keys, "_absent"], [value_column, *tiebreakers]
    )
    return ranked.select(
        *df.columns, F.when(is_median_row(), F.col(value_column)).alias("middle_value")
    )


def with_neighbours(
    sliced: DataFrame,
    *,
    count_before: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    is_dealt: bool = False,
) -> DataFrame:
    """Add running counts and lag/lead values within each group, excluding the current row.

    Args:
        sliced: the output of `slice_ordered_groups`.
        count_before: conditions to count over the preceding rows, keyed by output column.
        previous: expressions to take the nearest preceding non-null value of, keyed by output column.
        following: expressions to take the nearest following non-null value of, keyed by output column.
        is_dealt: whether an earlier call has already repartitioned the rows into tasks of bounded size.
    """
    slice_aggs = []
    carry_columns = {}
    output_columns = {}
    for name, condition in (count_before or {}).items():
        slice_aggs.append(F.count_if(condition).alias(name))
        carry_columns[f"_carried_{name}"] = F.sum(name).over(
            _preceding_rows_window(["_group"], F.asc("_slice"))
        )
        within_slice = F.count_if(condition).over(
            _preceding_rows_window(["_group", "_slice"], F.asc("_row"))
        )
        output_columns[name] = within_slice + F.coalesce(f"_carried_{name}", F.lit(0))
    for expressions, boundary_agg, direction in (
        (previous, F.max_by, F.asc),
        (following, F.min_by, F.desc),
    ):
        for name, value in (expressions or {}).items():
            slice_aggs.append(
                boundary_agg(value, F.when(value.isNotNull(), F.col("_row"))).alias(
                    name
                )
            )
            cross_slice_window = _preceding_rows_window(["_group"], direction("_slice"))
            carry_columns[f"_carried_{name}"] = F.last(name, ignorenulls=True).over(
                cross_slice_window
            )
            within_slice_window = _preceding_rows_window(
                ["_group", "_slice"], direction("_row")
            )
            within_slice = F.last(value, ignorenulls=True).over(within_slice_window)
            output_columns[name] = F.coalesce(within_slice, f"_carried_{name}")

    # Only groups that cross a slice boundary have values to carry over, so at most two rows per slice are broadcast.
    carryover = (
        sliced.groupBy("_group", "_slice")
        .agg(*slice_aggs)
        .select(
            "_group",
            "_slice",
            *(value.alias(name) for name, value in carry_columns.items()),
        )
        .filter(any_not_null(carry_columns))
    )
    if not is_dealt:
        sliced = sliced.repartition(
            estimate_task_count(sliced.sparkSession, sliced.count()), "_group", "_slice"
        )
    joined = sliced.join(F.broadcast(carryover), ["_group", "_slice"], "left")
    return joined.withColumns(output_columns).drop(*carry_columns)


def number_runs(
    sliced: DataFrame, value: Column, is_boundary: Callable[[Column, Column], Column]
) -> DataFrame:
    """Split each group from `slice_ordered_groups` into runs of consecutive rows (gaps and islands).

    A run starts at a group's first row and wherever `is_boundary(previous_value, value)` is true.
    `value` must not be null. Adds the `starts_run` flag and the 1-based `run` number.
    """
    previous_value = F.col("_previous")
    flagged = with_neighbours(sliced, previous={"_previous": value}).withColumn(
        "starts_run", previous_value.isNull() | is_boundary(previous_value, value)
    )
    counted = with_neighbours(
        flagged, count_before={"_started": F.col("starts_run")}, is_dealt=True
    )
    run_number = F.col("_started") + F.col("starts_run").cast("int")
    return counted.withColumn("run", run_number).drop("_previous", "_started")
