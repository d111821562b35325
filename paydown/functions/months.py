"""Calendar arithmetic on whole months."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def month_number(date: Column) -> Column:
    """Return months since January of year 0, so that subtraction gives calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`."""
    return month_number(end) - month_number(start)


def month_key(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date.cast("string").substr(1, 7)


def quarter_key(date: Column) -> Column:
    """Format a date as its calendar quarter, such as 2022Q1."""
    return F.format_string("%dQ%d", F.year(date), F.quarter(date))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
