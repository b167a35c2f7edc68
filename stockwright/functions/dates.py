"""Date windows and planning months. Bounds are rendered as literals to enable predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime


def day(value: date) -> str:
    """Build a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def timestamp_literal(value: datetime) -> str:
    """Build a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def in_trailing_days(column: str, end_date: date, days: int) -> str:
    """Build a predicate for the ``days`` days ending on ``end_date``, with both bounds inclusive."""
    return f"({column} >= date_sub({day(end_date)}, {days - 1}) AND {column} <= {day(end_date)})"


def in_trailing_months(column: str, as_of: date, months: int) -> str:
    """Build a predicate for the ``months`` full calendar months before the month of ``as_of``."""
    return f"({column} >= {day(month_start(as_of, -months))} AND {column} < {day(month_start(as_of))})"


def month_start(value: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months from ``value``."""
    year, month = divmod(value.year * 12 + value.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def months_after(value: date, count: int) -> list[date]:
    """Return the start dates of the ``count`` calendar months after the month of ``value``."""
    return [month_start(value, offset) for offset in range(1, count + 1)]


def date_array(dates: Sequence[date]) -> str:
    """Build a SQL array literal of dates."""
    return f"array({', '.join(map(day, dates))})"


def days_in_month(column: str) -> str:
    """Return the number of days in a date's month."""
    return f"dayofmonth(last_day({column}))"


def truncate_to_seconds(column: str) -> str:
    """Truncate a ``TIMESTAMP_NTZ`` to seconds. ``date_trunc`` would convert through the session time zone."""
    return f"({column} - make_dt_interval(0, 0, 0, extract(SECOND FROM {column}) % 1))"


def format_compact_timestamp(column: str) -> str:
    """Format a ``TIMESTAMP_NTZ`` that has no fractional seconds as yyyyMMdd_HHmmss."""
    return f"translate(string({column}), ' -:', '_')"
