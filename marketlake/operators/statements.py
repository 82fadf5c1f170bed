"""Financial statement operators. Statements are stored in long format, so new line items need no schema change."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.datasets import STATEMENT_DATASETS
from marketlake.functions.columns import (
    make_unique_column_names,
    with_column_evaluated_once,
)
from marketlake.functions.numbers import nan_to_null
from marketlake.functions.times import parse_date
from marketlake.functions.windows import cumulative_window
from marketlake.operators.asof import attach_asof_value
from marketlake.operators.feeds import (
    FEED_FETCH_KEY,
    ValidationResult,
    split_valid_rows,
)
from marketlake.operators.joins import skew_join, restrict_to_worklist
from marketlake.operators.merge import ARRIVAL_ORDER, keep_latest, keep_latest_fetch
from marketlake.operators.ordered import slice_ordered_groups, with_neighbours

QUARTER_KEY = ("symbol", "statement", "period_end")
LINE_ITEM_KEY = ("symbol", "statement", "frequency", "period_end", "item")


def normalize_statement_kind(kind: str) -> str:
    """Validate a case-insensitive statement kind and return its lowercase dataset name."""
    if kind.lower() not in STATEMENT_DATASETS:
        raise ValueError(
            f"unknown statement {kind!r}; choose from {', '.join(STATEMENT_DATASETS)}"
        )
    return kind.lower()


def reshape_statement(feed: DataFrame) -> ValidationResult:
    """Derive `period_end` and `item` from each cell's labels, regardless of sheet orientation.

    A cell is valid if exactly one label is a date and the other is not null.
    """
    dates = F.struct(
        parse_date("row_label").alias("row"), parse_date("col_label").alias("column")
    )
    row_date = F.col("_dates.row")
    column_date = F.col("_dates.column")
    item = F.when(column_date.isNull(), F.col("col_label")).when(
        row_date.isNull(), F.col("row_label")
    )
    label_columns = {"period_end": F.coalesce(row_date, column_date), "item": item}
    labelled = (
        with_column_evaluated_once(feed, "_dates", dates)
        .withColumns(label_columns)
        .drop("_dates")
    )
    is_valid = F.col("period_end").isNotNull() & F.col("item").isNotNull()
    cells, rejected = split_valid_rows(
        labelled, feed, is_valid, "labels are not one period and one item"
    )
    cells = cells.withColumn("value", nan_to_null("value")).drop(
        "row_label", "col_label"
    )
    return ValidationResult(cells, rejected)


def upsert_statements(
    stored: DataFrame, incoming: DataFrame, unit: Sequence[str]
) -> DataFrame:
    """Upsert cells, keeping only the latest fetch for each `unit` key, such as a quarter.

    Items missing from the latest fetch are dropped, so stale and restated values are never mixed.
    """
    latest_fetch = keep_latest_fetch(
        stored.unionByName(incoming.select(*stored.columns)), unit
    )
    return keep_latest(latest_fetch, list(dict.fromkeys([*unit, "period_end", "item"])))


def build_line_item_columns(cells: DataFrame) -> dict[str, str]:
    """Return a mapping from unique column name to line item for each distinct item in `cells`."""
    items = sorted(row.item for row in cells.select("item").distinct().collect())
    column_names = make_unique_column_names(
        items, taken=("symbol", "period_end", "item_count")
    )
    return dict(zip(column_names, items, strict=True))


def pivot_statement(cells: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot cells to one row per symbol and period, with a column for each given line item.

    `item_count` counts all of the period's non-null items, including those not in `columns`.
    """
    items_by_period = cells.groupBy("symbol", "period_end").agg(
        F.map_from_entries(F.collect_list(F.struct("item", "value"))).alias("values"),
        F.count("value").alias("item_count"),
    )
    item_columns = [
        F.try_element_at("values", F.lit(item)).alias(name)
        for name, item in columns.items()
    ]
    return items_by_period.select("symbol", "period_end", *item_columns, "item_count")


def detect_sheet_orientations(cells: DataFrame) -> DataFrame:
    """Return a `transposed` flag for each fetched sheet, or null if neither axis contains only dates."""

    def all_dates(label_column: str) -> Column:
        return F.bool_and(parse_date(label_column).isNotNull())

    transposed = F.when(all_dates("row_label"), False).when(
        all_dates("col_label"), True
    )
    return cells.groupBy(*FEED_FETCH_KEY).agg(transposed.alias("transposed"))


def repair_orientation(cells: DataFrame) -> ValidationResult:
    """Transpose sheets as needed so that periods are rows. Reject sheets with no all-date axis."""
    orientations = detect_sheet_orientations(cells)
    transposed = F.col("transposed")
    period = F.when(transposed, F.col("col_label")).otherwise(F.col("row_label"))
    item = F.when(transposed, F.col("row_label")).otherwise(F.col("col_label"))
    repaired = skew_join(
        cells, orientations.filter(transposed.isNotNull()), FEED_FETCH_KEY
    ).select(
        "symbol",
        *ARRIVAL_ORDER,
        period.try_cast("date").alias("period_end"),
        item.alias("item"),
        nan_to_null("value").alias("value"),
        transposed,
    )
    reason = F.lit("neither axis holds only dates").alias("reason")
    return ValidationResult(
        repaired.distinct(),
        orientations.filter(transposed.isNull()).select(*FEED_FETCH_KEY, reason),
    )


def find_restatements(cells: DataFrame) -> DataFrame:
    """Return each line item version whose value differs from the previously fetched version."""
    # Few line items ever change, so prefilter with an aggregation that needs no sort.
    changed_keys = (
        cells.groupBy(*LINE_ITEM_KEY)
        .agg((F.min("value") != F.max("value")).alias("varies"))
        .filter("varies")
    )
    candidates = restrict_to_worklist(
        cells.select(*LINE_ITEM_KEY, *ARRIVAL_ORDER, "fetched_at", "value"),
        changed_keys,
        LINE_ITEM_KEY,
    )
    latest_per_fetch = keep_latest(candidates, [*LINE_ITEM_KEY, "batch_id"])
    versions = slice_ordered_groups(
        latest_per_fetch.dropna(subset="value").drop("seq"), LINE_ITEM_KEY, ["batch_id"]
    )
    with_previous = with_neighbours(
        versions, previous={"old": F.struct("batch_id", "value")}
    )
    return with_previous.filter(F.col("value") != F.col("old.value")).select(
        *LINE_ITEM_KEY,
        "batch_id",
        "fetched_at",
        F.col("old.batch_id").alias("previous_batch_id"),
        F.col("old.value").alias("old_value"),
        F.col("value").alias("new_value"),
    )


def attach_point_in_time_reports(days: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join each symbol and day to the latest-period `report` fetched before that day began.

    `reports` holds the cells of a single line item. They are pre-aggregated to one row per symbol
    and day, so frequently refetched symbols do not skew the join.
    """
    report = F.struct("period_end", *ARRIVAL_ORDER, "value", "fetched_at")
    available_from = F.date_add(F.to_date("fetched_at"), 1).alias("bar_date")
    daily_reports = (
        reports.dropna(subset="value")
        .groupBy("symbol", available_from)
        .agg(F.max(report).alias("report"))
    )
    latest_reports = daily_reports.withColumn(
        "report", F.max("report").over(cumulative_window())
    )
    return attach_asof_value(days, latest_reports, "symbol", "bar_date", "report")
