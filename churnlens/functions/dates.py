"""Calendar arithmetic with the semantics the churn metrics are defined in.

``month_diff`` counts calendar-month boundaries (31 January to 1 February is
one month), which is what every lifespan, stage and cohort figure uses.
Spark's ``months_between`` and ``timestampdiff`` give fractions or whole
elapsed months instead, and would move accounts between bands silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (dt.date, dt.datetime)):
        return F.lit(c)
    return F.col(c)


def month_diff(a, b) -> Column:
    """Calendar-month boundaries from ``a`` to ``b``: (year(b)-year(a))*12 + month(b)-month(a)."""
    a, b = _col(a), _col(b)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def month_start(c) -> Column:
    """First day of the month of ``c``."""
    return F.trunc(_col(c), "month")


def date_key(c) -> Column:
    """A date as the integer yyyyMMdd."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def sunday_week(c) -> Column:
    """Week of the year with weeks starting on Sunday and 1 January in week 1."""
    c = _col(c)
    return ((F.dayofyear(c) + F.dayofweek(F.trunc(c, "year")) - 2) / 7).cast("int") + 1


def hour_boundaries(a, b) -> Column:
    """Hour boundaries crossed from ``a`` to ``b`` (both truncated to the hour)."""
    a, b = _col(a).cast("timestamp_ntz"), _col(b).cast("timestamp_ntz")
    # Read off the text, so that no session time zone moves an hour.
    hour = lambda c: F.substring(c.cast("string"), 12, 2).cast("long")
    return F.datediff(b.cast("date"), a.cast("date")).cast("long") * 24 + hour(b) - hour(a)


def monday_of_week(c) -> Column:
    """The Monday starting the Monday-to-Sunday week of ``c``."""
    c = _col(c)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)
