"""Trailing twelve-month (TTM) metrics and ratios from the three quarterly financial statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.datasets import BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT
from marketlake.functions.numbers import finite_or_null
from marketlake.functions.times import month_index

# Maps each metric to its source statement and line item.
LINE_ITEMS = {
    "revenue": (INCOME_STATEMENT, "Total Revenue"),
    "net_income": (INCOME_STATEMENT, "Net Income"),
    "free_cash_flow": (CASH_FLOW, "Free Cash Flow"),
    "equity": (BALANCE_SHEET, "Stockholders Equity"),
    "debt": (BALANCE_SHEET, "Total Debt"),
}
_FLOW_ITEMS = ("revenue", "net_income", "free_cash_flow")
_TRAILING_QUARTERS = 4


def _pivot_line_items(cells: DataFrame) -> DataFrame:
    """Pivot to one row per symbol and period in a single aggregation, using each statement's latest fetch."""

    def get_latest_value(statement: str, item: str) -> Column:
        is_item = F.col("item") == item
        cell = F.struct(
            "batch_id",
            is_item,
            "seq",
            F.when(is_item, finite_or_null("value")).alias("value"),
        )
        return F.max(F.when(F.col("statement") == statement, cell))["value"]

    has_income = F.bool_or(F.col("statement") == INCOME_STATEMENT).alias("has_income")
    metrics = (
        get_latest_value(*line_item).alias(name)
        for name, line_item in LINE_ITEMS.items()
    )
    return cells.groupBy("symbol", "period_end").agg(has_income, *metrics)


def _trailing_sum(metric: str) -> Column:
    """Sum a flow metric over the `year` array up to this period; null unless exactly four periods report it."""
    reported_periods = F.filter(
        "year",
        lambda period: (period["period_end"] <= F.col("period_end"))
        & period[metric].isNotNull(),
    )
    total = F.aggregate(
        reported_periods[metric], F.lit(0.0), lambda acc, value: acc + value
    )
    return F.when(F.size(reported_periods) == _TRAILING_QUARTERS, total)


def _ratio(numerator: str, denominator: str) -> Column:
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))


def compute_trailing_ratios(cells: DataFrame) -> DataFrame:
    """Compute TTM totals, net margin, return on equity and debt-to-equity per symbol and period.

    Only periods with an income statement are returned.
    """
    ttm_window = (
        Window.partitionBy("symbol")
        .orderBy(month_index("period_end"))
        .rangeBetween(-11, 0)
    )
    ttm_periods = F.sort_array(
        F.collect_list(F.struct("period_end", *_FLOW_ITEMS)).over(ttm_window)
    )
    ttm_columns = {f"{metric}_ttm": _trailing_sum(metric) for metric in _FLOW_ITEMS}
    ttm_df = (
        _pivot_line_items(cells)
        .withColumn("year", ttm_periods)
        .filter("has_income")
        .withColumns(ttm_columns)
    )
    return ttm_df.select(
        "symbol",
        "period_end",
        *ttm_columns,
        _ratio("net_income_ttm", "revenue_ttm").alias("net_margin"),
        _ratio("net_income_ttm", "equity").alias("return_on_equity"),
        _ratio("debt", "equity").alias("debt_to_equity"),
    )
