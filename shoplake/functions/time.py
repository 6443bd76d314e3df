"""Event-time parsing and UTC calendar columns.

Sessions built by :mod:`shoplake.session` run in UTC, so ``to_date`` and
``hour`` below give UTC calendar values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: 'YYYY-MM-DD HH:MM:SS', optionally followed by
# ' UTC' or a numeric offset such as '+01:00'.  No suffix means UTC.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})( UTC|[+-]\d{2}:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text into an instant; anything else becomes NULL.

    The text must match :data:`EVENT_TIME_PATTERN` and name a real calendar
    instant (no month 13, no 30 February, no hour 24).  Malformed text never
    fails the job: ``try_to_timestamp`` returns NULL under ANSI mode.
    """
    c = _col(text)
    # One regular-expression match per row: the date-time part comes back
    # empty when the text does not match, and the suffix of a matching text
    # is whatever follows its first 19 characters.
    base = F.regexp_extract(c, EVENT_TIME_PATTERN, 1)
    suffix = F.substring(c, 20, 6)
    offset = F.when(suffix.isin("", " UTC"), F.lit("+00:00")).otherwise(suffix)
    parsed = F.try_to_timestamp(F.concat(base, offset), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(base != F.lit(""), parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant (UTC session)."""
    return F.to_date(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of an instant, as an integer."""
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(ts), "EEEE")


def week_start(ts: Column | str) -> Column:
    """Monday that starts the week of an instant or date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the month of an instant or date."""
    return F.trunc(F.to_date(_col(ts)), "month")
