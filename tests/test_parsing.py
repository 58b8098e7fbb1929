"""Typed parsing of staged text, including malformed values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.functions.parsing import (
    parse_bounded_int,
    parse_date,
    parse_datetime,
    parse_flag,
    parse_int,
    parse_money,
    trim_spaces,
)


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_dates(spark):
    got = _one(spark, parse_date, ["2023-02-28", " 2023-02-28 ", "2023-02-28 10:11:12", "2023-02-30", "31/12/2024",
                                   "n/a", "", None, "2023-1-5", "2023-01-05T10:00:00", "\t2023-01-05"])
    d = dt.date(2023, 2, 28)
    assert got == [d, d, d, None, None, None, None, None, None, None, None]


def test_datetimes(spark):
    got = _one(spark, parse_datetime, ["2023-07-02 00:30:00", "2023-07-02", "2023-07-02 25:00:00", "2023-02-30 01:00:00",
                                       "bad", None])
    assert got == [dt.datetime(2023, 7, 2, 0, 30), dt.datetime(2023, 7, 2), None, None, None, None]


def test_integers(spark):
    got = _one(spark, parse_int, ["42", " -7 ", "3.0", "1,200", "n/a", "-", "", "99999999999", "007", None])
    assert got == [42, -7, None, None, None, None, None, None, 7, None]


def test_bounded_integers(spark):
    got = _one(spark, lambda c: parse_bounded_int(c, 0, 255), ["200", "256", "300", "-1", "2.5", "0", ""])
    assert got == [200, None, None, None, None, 0, None]


def test_flags(spark):
    got = _one(spark, parse_flag, ["1", "0", "True", "false", " TRUE ", "yes", "", None])
    assert got == [True, False, True, False, True, None, None, None]


def test_money(spark):
    got = _one(spark, parse_money, ["116.00", "1.005", "-1.005", "1.004999", "$40.00", "12,50", "N/A", "",
                                    "99999999999.99", "99999999.994", "99999999.995", "7"])
    assert got == [Decimal("116.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), None, None, None, None,
                   None, Decimal("99999999.99"), None, Decimal("7.00")]


def test_trim_keeps_tabs(spark):
    got = _one(spark, trim_spaces, ["  a  ", "\ta\t", None])
    assert got == ["a", "\ta\t", None]


def test_a_line_break_ends_no_value(spark):
    from churnlens.functions import parsing

    row = spark.createDataFrame([("12\n", "2023-01-01\n", "1.50\n")], "n string, d string, m string").select(
        parsing.parse_int("n"), parsing.parse_date("d"), parsing.parse_money("m")
    ).first()
    assert tuple(row) == (None, None, None)


def test_hours_do_not_depend_on_the_session_zone(spark):
    from churnlens.functions.dates import hour_boundaries

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.sql("select date'2023-03-12' a, timestamp_ntz'2023-03-12 02:30:00' b").select(hour_boundaries("a", "b")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == 2
