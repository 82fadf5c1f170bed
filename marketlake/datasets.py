"""Market dataset names and their refresh cadences."""

from typing import NamedTuple

HISTORY = "history"
MINUTE_HISTORY = "minute_history"
CURRENCY = "currency"
BALANCE_SHEET = "balance_sheet"
CASH_FLOW = "cash_flow"
INCOME_STATEMENT = "income_stmt"
INFO = "info"
RECOMMENDATIONS = "recommendations"
NEWS = "news"

# Annual balance sheets land in the statement feed, and have no state rows of their own.
ANNUAL_BALANCE_SHEETS = "annual_balance_sheets"

BAR_DATASETS = (HISTORY, MINUTE_HISTORY, CURRENCY)
STATEMENT_DATASETS = (BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT)
SERIES_DATASETS = (HISTORY, MINUTE_HISTORY, *STATEMENT_DATASETS, RECOMMENDATIONS)
ALL_DATASETS = (*BAR_DATASETS, *STATEMENT_DATASETS, INFO, RECOMMENDATIONS, NEWS)


class Cadence(NamedTuple):
    """A calendar interval."""

    months: int = 0
    days: int = 0


# Maximum interval between refreshes for each dataset. Currencies have no cadence.
CADENCES = {
    NEWS: Cadence(days=1),
    MINUTE_HISTORY: Cadence(days=6),
    INFO: Cadence(months=1),
    HISTORY: Cadence(months=2),
    RECOMMENDATIONS: Cadence(months=2),
    BALANCE_SHEET: Cadence(months=2),
    CASH_FLOW: Cadence(months=2),
    INCOME_STATEMENT: Cadence(months=2),
}
