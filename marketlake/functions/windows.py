"""Window specs for daily time series. Each series has one row per date, which bounds the partition size."""

from pyspark.sql import Window, WindowSpec


def date_ordered_window(partition_key: str = "symbol") -> WindowSpec:
    """Return a window over each series, ordered by ascending `bar_date`."""
    return Window.partitionBy(partition_key).orderBy("bar_date")


def cumulative_window(partition_key: str = "symbol") -> WindowSpec:
    """Return a window from the start of each series through the current row."""
    return date_ordered_window(partition_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
