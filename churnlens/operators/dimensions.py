"""Dimensions of the star schema.

Account and subscription dimensions are projections of the clean layer.  The
feature and reason dimensions number a small set of distinct values with dense
surrogate keys in a fixed sort order, so keys are stable across reruns on the
same input.  Numbering needs a global order, so it runs over the distinct
values only, never over usage or events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import date_key, sunday_week
from churnlens.operators.clean import CLEAN_STEPS_SQL
from churnlens.settings import DEFAULT_CALENDAR, as_date
from churnlens.sqltext import with_steps


def dim_account(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "industry", "country", "signup_date", "referral_source", "account_plan_tier")


def dim_subscription(subs: DataFrame) -> DataFrame:
    """Subscriptions without money columns."""
    return subs.select(
        "subscription_id", "account_id", "plan_tier", "billing_frequency", "seats",
        "start_date", "end_date", "is_active_subscription",
    )


def dim_feature(usage: DataFrame) -> DataFrame:
    """Distinct (feature_name, is_beta_feature) pairs, keyed 1.. by name then flag, NULLs first."""
    pairs = usage.select("feature_name", "is_beta_feature").distinct()
    order = Window.orderBy(F.col("feature_name").asc_nulls_first(), F.col("is_beta_feature").asc_nulls_first())
    return pairs.select(F.row_number().over(order).cast("int").alias("feature_key"), "feature_name", "is_beta_feature")


def dim_reason(churn: DataFrame) -> DataFrame:
    """Distinct non-NULL reason codes, keyed 1.. in string order."""
    reasons = churn.filter(F.col("reason_code").isNotNull()).select("reason_code").distinct()
    order = Window.orderBy("reason_code")
    return reasons.select(F.row_number().over(order).cast("int").alias("reason_key"), "reason_code")


def dim_date(spark: SparkSession, calendar=DEFAULT_CALENDAR) -> DataFrame:
    """One row per calendar day, both bounds included, with the usual date attributes.

    ``week`` starts weeks on Sunday with 1 January in week 1; ``iso_week`` is
    the ISO-8601 week; ``day_of_week`` is 1 for Sunday through 7 for Saturday.
    """
    start, end = (as_date(d) for d in calendar)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat_ws(" ", F.date_format(d, "MMMM"), F.year(d).cast("string")).alias("month_year"),
        (F.year(d) * 100 + F.month(d)).alias("month_year_sort"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.quarter(d).alias("quarter"),
        sunday_week(d).alias("week"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofweek(d).alias("day_of_week"),
    )


def calendar_months(calendar=DEFAULT_CALENDAR, last_day: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """First and last month start of the calendar, optionally stopping at ``last_day``'s month."""
    start, end = (as_date(d) for d in calendar)
    first = start.replace(day=1) if start.day == 1 else _next_month(start)
    last = end.replace(day=1)
    if last_day is not None:
        last = min(last, as_date(last_day).replace(day=1))
    return first, last


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


# ---- The same dimensions in plain SQL (see churnlens.sqltext). ----

DIM_ACCOUNT_SQL = with_steps(
    CLEAN_STEPS_SQL,
    "SELECT account_id, industry, country, signup_date, referral_source, account_plan_tier FROM clean_accounts",
)
DIM_SUBSCRIPTION_SQL = with_steps(
    CLEAN_STEPS_SQL,
    "SELECT subscription_id, account_id, plan_tier, billing_frequency, seats, start_date, end_date, "
    "is_active_subscription FROM clean_subscriptions",
)
DIM_FEATURE_BODY = """
SELECT CAST(row_number() OVER (ORDER BY feature_name ASC NULLS FIRST, is_beta_feature ASC NULLS FIRST) AS INTEGER)
         AS feature_key, feature_name, is_beta_feature
FROM (SELECT DISTINCT feature_name, is_beta_feature FROM clean_feature_usage)
"""
DIM_REASON_BODY = """
SELECT CAST(row_number() OVER (ORDER BY reason_code) AS INTEGER) AS reason_key, reason_code
FROM (SELECT DISTINCT reason_code FROM clean_churn_events WHERE reason_code IS NOT NULL)
"""
DIM_STEPS_SQL = CLEAN_STEPS_SQL + [("dim_feature", DIM_FEATURE_BODY), ("dim_reason", DIM_REASON_BODY)]
DIM_FEATURE_SQL = with_steps(DIM_STEPS_SQL, "SELECT * FROM dim_feature")
DIM_REASON_SQL = with_steps(DIM_STEPS_SQL, "SELECT * FROM dim_reason")
