"""The current time as seen by jobs, with support for freezing it."""

from datetime import UTC, datetime

_pinned: datetime | None = None


def freeze_time(moment: datetime | None) -> None:
    """Freeze the clock for all jobs without an `as_of`, e.g. to replay historical data. Pass None to unfreeze."""
    global _pinned
    _pinned = moment


def now() -> datetime:
    """Return the frozen time if set, otherwise the current UTC time."""
    return _pinned or datetime.now(UTC)
