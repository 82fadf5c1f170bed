"""Predicates on refresh-state rows. They follow SQL's three-valued logic."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.times import timestamp_literal


class Activity(NamedTuple):
    """Names of the state columns that hold a recurring activity's last and next run times."""

    last: str
    next: str


UPDATE = Activity("last_update", "next_update")
CHECK = Activity("last_check", "next_check")


def is_pending(activity: Activity) -> Column:
    """Check whether the activity has a scheduled run that has not happened yet."""
    last_run = F.col(activity.last)
    next_run = F.col(activity.next)
    return (last_run < next_run) | (next_run.isNotNull() & last_run.isNull())


def is_update_pending() -> Column:
    """Check whether a fetch is scheduled and has not run yet."""
    return is_pending(UPDATE)


def is_check_pending() -> Column:
    """Check whether a quality check is scheduled and has not run yet."""
    return is_pending(CHECK)


def is_due(as_of: datetime) -> Column:
    """Check whether a pending fetch is due at `as_of`. For a never-fetched symbol it is due immediately."""
    due_date_reached = F.col("next_update") <= timestamp_literal(as_of)
    return is_update_pending() & (due_date_reached | F.col("last_update").isNull())


def needs_due_date(activity: Activity = UPDATE) -> Column:
    """Check whether a listed symbol is new, is unscheduled, or has already completed its scheduled run."""
    last_run = F.col(activity.last)
    next_run = F.col(activity.next)
    return ~F.col("delisted") & (
        (last_run >= next_run) | last_run.isNull() | next_run.isNull()
    )


def build_named_conditions(as_of: datetime) -> dict[str, Column]:
    """Build the named predicates that selection rules can use alongside plain columns such as `delisted`."""
    return {
        "exist": F.col("record"),
        "malaysia": F.col("country") == "Malaysia",
        "today": F.col("next_update") <= timestamp_literal(as_of),
        "ready for update": is_update_pending(),
        "ready for check": is_check_pending(),
    }
