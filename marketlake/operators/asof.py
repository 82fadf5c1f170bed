"""As-of joins that match rows to the nearest dated value without a per-key cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.merge import union_by_name


def _union_timeline(
    days: DataFrame, values: DataFrame, key: str, date: str, value: str
) -> DataFrame:
    """Union both inputs. Each has at most one row per key and date, so the date range bounds the rows per key."""
    lookup_rows = days.withColumn("_asks", F.lit(True))
    return union_by_name(
        lookup_rows, values.select(key, date, value, F.lit(False).alias("_asks"))
    )


def _last_non_null(value: str, key: str, *order_by: Column) -> Column:
    running_window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.last(value, ignorenulls=True).over(running_window)


def attach_asof_value(
    days: DataFrame, values: DataFrame, key: str, date: str, value: str
) -> DataFrame:
    """Add the latest `value` on or before each row's date. `days` must be unique by key and date."""
    latest = _last_non_null(value, key, F.asc(date), F.asc("_asks"))
    return (
        _union_timeline(days, values, key, date, value)
        .withColumn(value, latest)
        .filter("_asks")
        .drop("_asks")
    )


def attach_adjacent_values(
    days: DataFrame, values: DataFrame, key: str, date: str, value: str
) -> DataFrame:
    """Add the nearest `value` strictly `before` and `after` each row's date. `days` must be unique by key and date."""
    adjacent_columns = {
        "before": _last_non_null(value, key, F.asc(date), F.desc("_asks")),
        "after": _last_non_null(value, key, F.desc(date), F.desc("_asks")),
    }
    return (
        _union_timeline(days, values, key, date, value)
        .withColumns(adjacent_columns)
        .filter("_asks")
        .drop("_asks", value)
    )


def asof_join(
    df: DataFrame, values: DataFrame, key: str, date: str, value: str
) -> DataFrame:
    """Add the latest `value` on or before each row's date, where many rows may share a key and date.

    Each distinct key and date is looked up once and joined back, which distributes the rows of a
    skewed key across its dates.
    """
    asof_values = attach_asof_value(
        df.select(key, date).distinct(), values, key, date, value
    )
    return df.join(asof_values, [key, date], "left")
