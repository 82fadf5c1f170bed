"""Refresh state management: coverage tracking, symbol selection and scheduling."""

from marketlake.plans.state.due_dates import (
    due_date_summary,
    freshness_report,
    promote_active_symbols,
    reschedule_checks,
    reschedule_updates,
)
from marketlake.plans.state.recording import (
    complete_symbol_state,
    record_bar_coverage,
    record_fetch_status,
)
from marketlake.plans.state.selection import (
    due_symbols,
    resume_interrupted_runs,
    retry_candidates,
    select_by_rule,
)

__all__ = [
    "complete_symbol_state",
    "due_date_summary",
    "due_symbols",
    "freshness_report",
    "promote_active_symbols",
    "record_bar_coverage",
    "record_fetch_status",
    "reschedule_checks",
    "reschedule_updates",
    "resume_interrupted_runs",
    "retry_candidates",
    "select_by_rule",
]
