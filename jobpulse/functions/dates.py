"""Calendar expressions for report periods."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    """Accept a date or an ISO string and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def week_start(day: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def next_monday(day: Column) -> Column:
    """The first Monday strictly after the day (a week later for a Monday)."""
    return F.next_day(day, "Mon")


def month_start(day: Column) -> Column:
    """The first day of the day's calendar month."""
    return F.trunc(day, "month")


def trailing_days(day: Column, as_of, days: int = 7) -> Column:
    """True when the day lies in the `days` days before as_of (as_of excluded)."""
    end = as_date(as_of)
    start = end - _dt.timedelta(days=days)
    return day.between(F.lit(start), F.lit(end - _dt.timedelta(days=1)))


def day_start(day: Column) -> Column:
    """Midnight at the start of a date column, as a timestamp without time zone."""
    return day.cast("timestamp_ntz")


def midnight(day) -> Column:
    """Midnight at the start of a date, as a timestamp without time zone.

    Built from a date literal so that neither the session nor the Python process
    time zone shifts it.
    """
    return F.lit(as_date(day)).cast("timestamp_ntz")


def mondays(first, last):
    """All Mondays from first to last inclusive, as a list of dates."""
    a, b = as_date(first), as_date(last)
    if a.weekday() != 0:
        a = a + _dt.timedelta(days=7 - a.weekday())
    out = []
    while a <= b:
        out.append(a)
        a += _dt.timedelta(days=7)
    return out
