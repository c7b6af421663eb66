"""Wall-clock time arithmetic.

Taxi meters record local time without a time zone. Spark's ``date_format``, ``date_trunc`` and
``timestampdiff`` convert such values through the session time zone, which shifts those that fall in
a daylight-saving gap. These helpers avoid that, so results don't depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# yyyy-MM-dd H:mm:ss, with an hour of one or two digits and up to six fractional digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal, for comparison with a timestamp difference."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def parse_timestamp_ntz(text: Column) -> Column:
    """Read text such as ``2015-01-20 7:05:31.0``; other forms and impossible dates give null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_hour(hour: Column | str) -> Column:
    """Format an hour of the day as two digits, ``00`` to ``23``."""
    return F.lpad(hour, 2, "0")


def hour_start(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "week")


def days_between_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the calendar days between two dates, including both endpoints."""
    return F.datediff(end_date, start_date) + 1


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function(
        "div", end - start, interval_literal(timedelta(microseconds=1))
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return microseconds_between(start, end) / 60e6
