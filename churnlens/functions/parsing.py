"""Typed parsing of staged text, as native Spark column expressions.

Staged feeds arrive as text exactly as exported.  These expressions turn that
text into typed values under one set of rules, so that every load agrees:

* text is trimmed of leading and trailing spaces only (tabs stay);
* a date is ``YYYY-MM-DD``, optionally followed by one space and ``hh:mm:ss``,
  naming a real day; anything else is NULL;
* an integer is an optional minus sign and digits within the target range;
* a flag is ``1``/``true`` or ``0``/``false``, case-insensitive;
* money is an optional minus sign, digits and optionally a point and digits,
  rounded half away from zero to cents, NULL when it needs more than eight
  digits before the point.

A value that does not follow its rule becomes NULL and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
INTEGER_TEXT = r"^-?\d+\z"
MONEY_TEXT = r"^-?\d+(\.\d+)?\z"
# Digits that decide rounding to cents: the integer part and at most three decimals.
MONEY_ROUNDING_DIGITS = r"^(-?\d+(\.\d{1,3})?)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces (not tabs); NULL stays NULL."""
    return F.trim(_col(c))


def normalise(c) -> Column:
    """Lower-case trimmed text, the clean layer's form of categorical values."""
    return F.lower(F.trim(_col(c)))


def parse_date(c) -> Column:
    """Date text, optionally with a time of day, to the day it names.

    The strict pattern check comes first; the first ten characters are then
    exactly ``YYYY-MM-DD`` and Spark's native cast validates the day (it is
    several times cheaper than pattern-based parsing).
    """
    t = trim_spaces(c)
    return F.when(t.rlike(DATE_TEXT), F.substring(t, 1, 10).try_cast("date"))


def parse_datetime(c) -> Column:
    """Date-time text to a ``timestamp_ntz``; a valid date alone gives its midnight."""
    t = trim_spaces(c)
    day = parse_date(c)
    instant = F.when(t.rlike(DATETIME_TEXT) & day.isNotNull(), t.try_cast("timestamp_ntz"))
    return F.when(F.length(t) == 10, day.cast("timestamp_ntz")).otherwise(instant)


def parse_int(c) -> Column:
    """Integer text within int range; anything else (``3.0``, ``1,200``) is NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_bounded_int(c, low: int = 0, high: int = 255) -> Column:
    """Integer text between ``low`` and ``high`` inclusive, as a smallint."""
    v = parse_int(c)
    return F.when(v.between(low, high), v.cast("smallint"))


def parse_flag(c) -> Column:
    """``1``/``true`` is true, ``0``/``false`` is false, anything else NULL."""
    t = F.lower(trim_spaces(c))
    return F.when(t.isin("1", "true"), F.lit(True)).when(t.isin("0", "false"), F.lit(False))


def parse_money(c, precision: int = 10, scale: int = 2) -> Column:
    """Money text to ``decimal(precision, scale)``, rounding half away from zero.

    Only the first three decimals can change the rounded cents, so the text is
    cut there before the exact decimal cast; this avoids rounding twice.
    """
    t = trim_spaces(c)
    digits = F.regexp_extract(t, MONEY_ROUNDING_DIGITS, 1)
    exact = digits.try_cast("decimal(38,3)")
    return F.when(t.rlike(MONEY_TEXT), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))
