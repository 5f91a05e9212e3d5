"""Calendar parts of UTC timestamps and dates (the session runs in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def month_start(d: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(d, "month")


def weekday_name(d: Column) -> Column:
    """English weekday name, 'Monday' ... 'Sunday'."""
    return F.date_format(d, "EEEE")


def weekday_number(d: Column) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(d).cast("long")


def month_index(d: Column) -> Column:
    """Months since year 0, for month arithmetic."""
    return F.year(d) * 12 + F.month(d)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)
