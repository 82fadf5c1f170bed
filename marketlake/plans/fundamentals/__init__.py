"""Financial statements and analyst recommendations."""

from marketlake.plans.fundamentals.ratings import (
    rating_consensus,
    refresh_recommendations,
)
from marketlake.plans.fundamentals.statements import (
    point_in_time_fundamentals,
    refresh_annual_balance_sheets,
    refresh_statements,
    repair_statement_orientation,
    statement_restatements,
    trailing_financial_ratios,
)

__all__ = [
    "point_in_time_fundamentals",
    "rating_consensus",
    "refresh_annual_balance_sheets",
    "refresh_recommendations",
    "refresh_statements",
    "repair_statement_orientation",
    "statement_restatements",
    "trailing_financial_ratios",
]
