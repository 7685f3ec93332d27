"""Time buckets.

A bucket is the DATE of its first day: day, week from Monday, month,
quarter or year.  ``datetime`` has no zone, so bucketing never depends on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; known: {', '.join(GRAINS)}")
    return grain


def period(col: str | Column, grain: str) -> Column:
    """First day of the ``grain`` bucket holding ``col``; NULL stays NULL."""
    check_grain(grain)
    c = F.col(col) if isinstance(col, str) else col
    day = F.to_date(c)
    if grain == "day":
        return day
    return F.trunc(day, grain)


def month(col: str | Column = "datetime") -> Column:
    return period(col, "month")


def bucket_start(value: dt.date, grain: str) -> dt.date:
    """The same bucketing for one Python date (used for parameters)."""
    check_grain(grain)
    if grain == "day":
        return value
    if grain == "week":
        return value - dt.timedelta(days=value.weekday())
    if grain == "month":
        return value.replace(day=1)
    if grain == "quarter":
        return value.replace(month=(value.month - 1) // 3 * 3 + 1, day=1)
    return value.replace(month=1, day=1)


def next_bucket(value: dt.date, grain: str) -> dt.date:
    """Start of the bucket after the one starting at ``value``."""
    if grain == "day":
        return value + dt.timedelta(days=1)
    if grain == "week":
        return value + dt.timedelta(days=7)
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    total = value.year * 12 + value.month - 1 + months
    return dt.date(total // 12, total % 12 + 1, 1)


def add_months(value: dt.date, months: int) -> dt.date:
    total = value.year * 12 + value.month - 1 + months
    return dt.date(total // 12, total % 12 + 1, 1)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
