"""Date and time helpers. Event timestamps are Unix epoch microseconds, and dates are in UTC.

Nothing here depends on the time zone of the Spark session.
"""

from __future__ import annotations

from datetime import date, timedelta

from shoptrail.settings import DateRange

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_day(text: str) -> str:
    """Parse a yyyyMMdd string, returning null unless it is eight digits that form a valid date."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    # The cast rejects non-digits, except for a leading sign and trailing whitespace or T.
    is_well_formed = f"length({text}) = 8 AND {text} >= '0001' AND contains('0123456789', substr({text}, 8))"
    return f"IF({is_well_formed}, try_cast({iso_date} AS DATE), NULL)"


def time_bucket(micros: str, width: int) -> str:
    """Return the index of the ``width``-microsecond bucket that contains a timestamp."""
    return f"({micros} div {width} - int({micros} % {width} < 0))"


def saturating_subtract(micros: str, duration: int) -> str:
    """Subtract ``duration`` from a timestamp, clamping at the BIGINT minimum to avoid overflow."""
    return f"(greatest({micros}, {duration - 2**63}L) - {duration}L)"


def utc_day(micros: str) -> str:
    return f"date_from_unix_date(int({time_bucket(micros, DAY)}))"


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({day}, 'week')"


def month_start(day: str) -> str:
    return f"trunc({day}, 'month')"


def within(day: str, date_range: DateRange) -> str:
    return f"{day} BETWEEN DATE'{date_range.first}' AND DATE'{date_range.last}'"


def date_to_micros(day: date) -> int:
    """Convert a date to epoch microseconds at midnight UTC."""
    return (day - date(1970, 1, 1)).days * DAY


def micros_to_date(micros: int) -> date:
    """Convert epoch microseconds to a UTC date."""
    return date(1970, 1, 1) + timedelta(days=micros // DAY)
