"""Parse vendor timestamp formats and convert between UTC and exchange-local time."""

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlake.datasets import CADENCES
from marketlake.functions.columns import ColumnOrName, as_column, cast_if_matches

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-]\d\d:\d\d"

# IANA time zones missing from Java's zone list, mapped to supported equivalents.
_TIMEZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "ROC": "Asia/Taipei",
}


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return F.lit(to_utc(dt).isoformat()).cast("timestamp")


def format_date_path(dt: datetime) -> str:
    """Format a datetime as a zero-padded `year/month/day` path in UTC."""
    return f"{to_utc(dt):%Y/%m/%d}"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return cast_if_matches(text, _DATE_PATTERN, "date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a timestamp with a UTC offset, such as `2024-03-14 11:21:00-04:00`."""
    return cast_if_matches(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}{_OFFSET_PATTERN}", "timestamp"
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 UTC timestamp, such as `2024-01-31T07:47:00Z`."""
    return cast_if_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z", "timestamp")


def written_date(text: ColumnOrName) -> Column:
    """Extract the local date from a string that `parse_instant` accepts, without converting to UTC."""
    return F.when(
        parse_instant(text).isNotNull(), F.substring(text, 1, 10).try_cast("date")
    )


def parse_wall_time(text: ColumnOrName) -> Column:
    """Parse a timestamp without a time zone, with up to microsecond precision."""
    return cast_if_matches(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}{_FRACTION_PATTERN}", "timestamp_ntz"
    )


def parse_mixed_time(text: ColumnOrName) -> Column:
    """Parse a date with an optional time and offset, which default to midnight and UTC."""
    return cast_if_matches(
        text,
        f"{_DATE_PATTERN}([ T]{_TIME_PATTERN}{_FRACTION_PATTERN}(Z|{_OFFSET_PATTERN})?)?",
        "timestamp",
    )


@cache
def _get_jvm_timezones() -> str:
    """Return the time zone ids available in Spark's JVM as a comma-separated string."""
    java = SparkSession.active()._jvm.java
    return java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())


def valid_zone(zone: ColumnOrName) -> Column:
    """Return a supported time zone id, or null for unknown ones, which would make Spark's functions raise."""
    alias_cases = (
        F.when(as_column(zone) == alias, zone_id)
        for alias, zone_id in _TIMEZONE_ALIASES.items()
    )
    return F.coalesce(
        F.when(F.find_in_set(zone, F.lit(_get_jvm_timezones())) > 0, as_column(zone)),
        *alias_cases,
    )


def local_time(timestamp: ColumnOrName, zone: ColumnOrName = "zone") -> Column:
    """Convert a UTC timestamp to wall-clock time in `zone`."""
    return F.from_utc_timestamp(timestamp, as_column(zone)).cast("timestamp_ntz")


def to_local_date(timestamp: ColumnOrName, zone: ColumnOrName = "zone") -> Column:
    """Convert a UTC timestamp to the local date in `zone`."""
    return F.from_utc_timestamp(timestamp, as_column(zone)).cast("date")


def from_local_time(local_time: ColumnOrName, zone: ColumnOrName = "zone") -> Column:
    """Convert wall-clock time in `zone` to a UTC timestamp. Dates are treated as local midnight."""
    return F.to_utc_timestamp(as_column(local_time).cast("timestamp"), as_column(zone))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer division, rounding down for negative values too."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index, so that subtracting two gives their distance in calendar months."""
    return F.year(date) * 12 + F.month(date)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def days_until(deadline: ColumnOrName, as_of: datetime) -> Column:
    """Return the number of full days until a deadline: 0 if it has passed, null if it is null."""
    days = floor_div(micros_between(timestamp_literal(as_of), deadline), MICROS_PER_DAY)
    return F.when(days < 0, 0).otherwise(days).cast("int")


def add_cadence(timestamp: ColumnOrName, dataset: ColumnOrName = "dataset") -> Column:
    """Add the dataset's cadence to a timestamp, clamping to month end. Returns null if it has no cadence."""
    intervals = [
        F.when(
            as_column(dataset) == name,
            F.make_interval(months=F.lit(months), days=F.lit(days)),
        )
        for name, (months, days) in CADENCES.items()
    ]
    return as_column(timestamp) + F.coalesce(*intervals)


def period_to_month(period: ColumnOrName, fetched_at: ColumnOrName) -> Column:
    """Resolve a relative period such as `-1m` against `fetched_at`, returning the first day of that month."""
    month_offset = cast_if_matches(
        F.trim(F.replace(period, F.lit("m"))), r"[+-]?\d{1,4}", "int"
    )
    return F.add_months(F.trunc(fetched_at, "month"), month_offset)
