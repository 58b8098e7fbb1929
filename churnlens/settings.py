"""Defaults shared by the operators and the jobs."""

from __future__ import annotations

import datetime as dt

# Snapshot date used when a caller gives none: the last day of the warehouse calendar.
DEFAULT_AS_OF = dt.date(2025, 12, 31)

# Load stamp used when a caller gives none, so that reruns write identical tables.
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 0, 0, 0)

# The warehouse calendar: first and last day, both included.
DEFAULT_CALENDAR = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))

# Open-ended periods (an end date of NULL) run to this day where a bound is needed.
OPEN_END = dt.date(2099, 12, 31)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or an ISO text and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
