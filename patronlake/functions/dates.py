"""Date expressions. These avoid timestamp conversion, so they are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, lit, trunc, unix_date


def days_before(as_of: date, day: Column | str) -> Column:
    """Return the number of days from `day` to `as_of`, negative if `day` is later."""
    return datediff(lit(as_of), day)


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def date_desc_sort_key(day: Column | str) -> Column:
    """Return a numeric key that sorts the latest date first where only ascending order is supported."""
    return -unix_date(day)


def date_text(day: Column, missing: str = "N/A") -> Column:
    """Format a date as yyyy-MM-dd, using `missing` for null."""
    return coalesce(day.cast("string"), lit(missing))
