"""The reporting date for the built-in queries, and related date arithmetic."""

from datetime import date, timedelta

REPORT_DATE = date(2026, 6, 30)


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the month `months_back` months before the month containing `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def previous_month_end(day: date) -> date:
    """Return the last day of the month before the month containing `day`."""
    return month_start(day) - timedelta(days=1)


def month_ends(end_date: date, count: int) -> list[date]:
    """Return the last `count` month-end dates on or before `end_date`, oldest first."""
    next_day = end_date + timedelta(days=1)
    return [
        previous_month_end(month_start(next_day, months_back))
        for months_back in reversed(range(count))
    ]
