"""Business calendar helpers. Jobs run every day except Sunday."""

import calendar
import re
from datetime import date, datetime, timedelta

from cardgauge.errors import ConfigError


def parse_run_day(value: date | str | None) -> date:
    """Parse a date or yyyy-MM-dd string, raising ``ConfigError`` unless it is a valid run day."""
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        try:
            value = date.fromisoformat(value)
        except ValueError as error:
            raise ConfigError(f"run day {value} does not exist") from error
    if not isinstance(value, date) or isinstance(value, datetime):
        raise ConfigError(f"the run day must be given as yyyy-MM-dd, not {value!r}")
    if not is_run_day(value):
        raise ConfigError(f"{value} is a Sunday, which is no run day")
    return value


def is_run_day(day: date) -> bool:
    return day.weekday() != calendar.SUNDAY


def days_before(day: date, num_days: int) -> date:
    return day - timedelta(days=num_days)


def previous_run_day(day: date) -> date:
    """Return the day before ``day``, or the preceding Saturday if ``day`` is a Monday."""
    previous_day = days_before(day, 1)
    return previous_day if is_run_day(previous_day) else days_before(day, 2)


def calendar_days(start_date: date, end_date: date) -> list[date]:
    """Return all days from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def run_days_between(start_date: date, end_date: date) -> list[date]:
    """Return all run days from ``start_date`` to ``end_date``, inclusive."""
    return [day for day in calendar_days(start_date, end_date) if is_run_day(day)]


def recent_months(day: date, num_months: int) -> list[str]:
    """Return the last ``num_months`` months as yyyy-MM, newest first, starting with the month of ``day``."""
    latest_month = day.year * 12 + day.month - 1
    return [
        f"{month // 12:04d}-{month % 12 + 1:02d}"
        for month in range(latest_month, latest_month - num_months, -1)
    ]
