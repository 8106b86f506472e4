"""Calendar helpers that stay inside whole-stage codegen and ignore time zones."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def date_key(value: Column | str) -> Column:
    """The date as the integer ``yyyyMMdd``; NULL for a NULL date."""
    d = _col(value)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(value: Column | str) -> Column:
    """First day of the month, as a DATE (never a time-zone dependent timestamp)."""
    return F.trunc(_col(value), "month")


def add_months_to_instant(instant: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic with the day clamped to the month's length."""
    index = instant.year * 12 + (instant.month - 1) + months
    year, month = divmod(index, 12)
    day = min(instant.day, calendar.monthrange(year, month + 1)[1])
    return instant.replace(year=year, month=month + 1, day=day)


def first_date_not_before(instant: dt.datetime) -> dt.date:
    """Smallest calendar date whose midnight is at or after ``instant``."""
    midnight = dt.datetime.combine(instant.date(), dt.time(0), tzinfo=instant.tzinfo)
    return instant.date() if instant == midnight else instant.date() + dt.timedelta(days=1)


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ``as_of`` argument; naive values are taken as UTC."""
    if isinstance(value, dt.datetime):
        result = value
    elif isinstance(value, dt.date):
        result = dt.datetime.combine(value, dt.time(0))
    else:
        text = value.strip()
        if text.endswith(" UTC"):
            text = text[:-4]
        if text.endswith("Z"):
            text = text[:-1]
        result = dt.datetime.fromisoformat(text)
    if result.tzinfo is None:
        result = result.replace(tzinfo=dt.timezone.utc)
    return result.astimezone(dt.timezone.utc)


def month_end(instant: Column | str) -> Column:
    """The first day of the month after a timestamp's month in UTC."""
    day = F.to_date(F.to_utc_timestamp(_col(instant), F.current_timezone()))
    return F.add_months(F.trunc(day, "month"), 1)
