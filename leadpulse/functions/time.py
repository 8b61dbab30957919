"""Wall-time parsing and Sunday-to-Saturday week arithmetic.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row. Weeks run Sunday to Saturday and
are named by their Saturday ("week ending"); weekdays are numbered Sunday = 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadpulse import settings

# Accepted wall-time text: 'YYYY-MM-DD HH:MM:SS' or ISO 'YYYY-MM-DDTHH:MM:SS.fff'.
WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}\.\d{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_time(text: Column | str) -> Column:
    """Parse export text into a zone-less timestamp; null for anything invalid.

    Only the two export shapes are accepted. Impossible calendar values (month
    13, 30 February, hour 25, second 60, year 0000) come back null through
    ``try_cast``, so dirty rows never fail the job.
    """
    text = _col(text)
    return F.when(
        text.rlike(WALL_TIME_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000")),
        text.try_cast("timestamp_ntz"),
    )


def day_of_week(ts: Column | str) -> Column:
    """Weekday of a date or wall time, Sunday = 0 to Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def week_ending(ts: Column | str) -> Column:
    """The Saturday on or after the date of ``ts`` (a Saturday maps to itself)."""
    d = F.to_date(_col(ts))
    return F.date_add(d, 7 - F.dayofweek(d))


def add_days(ts: Column | str) -> Column:
    """Shift a wall time to the Saturday of its week, keeping the time of day.

    Built from the Saturday's date and the time-of-day fields, so no session
    zone (and none of its daylight-saving gaps) takes part.
    """
    ts = _col(ts)
    saturday = F.date_add(F.to_date(ts), 6 - day_of_week(ts))
    return F.make_timestamp_ntz(F.year(saturday), F.month(saturday), F.dayofmonth(saturday),
                                F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall time, counted on the wall clock.

    Strictly increasing in the wall time and independent of any zone, so it can
    serve as a fixed-width sort key inside aggregations.
    """
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000
            + F.hour(ts).cast("long") * 3_600_000_000
            + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def to_utc(ts: Column | str, zone: str = settings.SOURCE_ZONE) -> Column:
    """Read a wall time in ``zone`` and express it as UTC wall time.

    A time in the skipped spring hour is read as standard time and one in the
    repeated autumn hour as daylight time.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def is_midnight(ts: Column | str) -> Column:
    """True when a wall time is exactly 00:00:00 with no fraction."""
    ts = _col(ts)
    return F.to_date(ts).cast("timestamp_ntz") == ts


def campaign_matches(name: Column | str,
                     patterns: Iterable[str] = settings.CAMPAIGN_PATTERNS) -> Column:
    """True when the campaign name contains any pattern (case-sensitive).

    A null name yields null, which a filter drops. ``contains`` with a literal reaches
    the Parquet reader as a pushed-down ``StringContains`` filter.
    """
    name = _col(name)
    cond = F.lit(False)
    for number, pattern in enumerate(patterns):
        cond = cond | name.contains(pattern) if number else name.contains(pattern)
    return cond


# Driver-side calendar helpers: turn a report date into literal bounds that
# Catalyst can fold and push down to the scan.

def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or 'YYYY-MM-DD' text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def week_start_of(day: dt.date | str) -> dt.date:
    """The Sunday on or before ``day``."""
    day = as_date(day)
    return day - dt.timedelta(days=day.isoweekday() % 7)


def week_ending_of(day: dt.date | str) -> dt.date:
    """The Saturday on or after ``day``."""
    return week_start_of(day) + dt.timedelta(days=6)


def lookback_start(as_of: dt.date | str, days: int = settings.LOOKBACK_DAYS) -> dt.datetime:
    """00:00 UTC of ``as_of`` minus ``days``: the lookback bound, in UTC."""
    return dt.datetime.combine(as_date(as_of) - dt.timedelta(days=days), dt.time())


def midnight(day: dt.date | str) -> dt.datetime:
    return dt.datetime.combine(as_date(day), dt.time())


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, independent of the session zone."""
    if not isinstance(value, dt.datetime):
        value = midnight(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
