"""Churn analyses of a handful of made-up accounts, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators import analyses

COLUMNS = (
    "account_id string, account_plan_tier string, country string, is_churned int, total_arr_amount decimal(20,2), "
    "estimated_arr_churned decimal(31,2), risk_level string, cohort_bucket string, churn_category string, "
    "total_tickets long, high_priority_tickets long, avg_resolution_days int"
)
ACCOUNTS = [
    ("a", "basic", "us", 1, 100, 300, "Low Risk", "0-6", "Early", 4, 1, 2),
    ("b", "basic", "de", 1, 200, 200, "High-Risk", "0-6", "Early", 2, 2, 6),
    ("c", "basic", "us", None, 300, 0, "Low Risk", "12+", "Not Churned", 0, 0, 0),
    ("d", "pro", "us", None, 400, 0, "Low Risk", "12+", "Not Churned", 1, 0, 5),
]


@pytest.fixture()
def view(spark):
    return spark.createDataFrame([tuple(Decimal(v) if i in (4, 5) else v for i, v in enumerate(r)) for r in ACCOUNTS], COLUMNS)


def by_first(df):
    return {r[0]: r.asDict() for r in df.collect()}


def test_summaries(view):
    total = analyses.churn_summary(view).first()
    assert (total.accounts, total.churned_accounts, total.churn_rate, total.retention_rate) == (4, 2, 0.5, 0.5)
    assert (total.churned_arr, total.estimated_arr_churned) == (300, 500)
    tiers = by_first(analyses.churn_by_segment(view, "account_plan_tier"))
    assert (tiers["basic"]["accounts"], tiers["basic"]["churned_arr"]) == (3, 300)
    assert (tiers["pro"]["churn_rate"], tiers["pro"]["churned_arr"]) == (0.0, 0)


def test_risk_cohorts_and_recovery(view):
    risk = by_first(analyses.risk_vs_churn(view))
    assert (risk["Low Risk"]["accounts"], risk["Low Risk"]["churned_accounts"], risk["Low Risk"]["churn_share"]) == (3, 1, 0.5)
    assert risk["High-Risk"]["churn_rate"] == 1.0
    cohorts = by_first(analyses.cohort_revenue_concentration(view))
    assert (cohorts["12+"]["arr_share"], cohorts["12+"]["churned_arr_share"]) == (0.7, 0.0)
    recovery = by_first(analyses.recoverable_arr(view))
    assert list(recovery) == ["basic"] and recovery["basic"]["recoverable_arr"] == 15


def test_support_by_stage(view):
    stages = by_first(analyses.support_by_churn_stage(view))
    assert (stages["Early"]["total_tickets"], stages["Early"]["high_priority_tickets"], stages["Early"]["mean_resolution_days"]) == (6, 3, 4.0)
    assert (stages["Not Churned"]["accounts_with_tickets"], stages["Not Churned"]["mean_resolution_days"]) == (1, 5.0)


def test_retention_ignores_churn_after_a_date_inside_a_month(spark):
    day = dt.date
    accounts = spark.createDataFrame([("a", day(2024, 1, 5)), ("b", day(2024, 1, 9)), ("c", day(2024, 1, 9))], "account_id string, signup_date date")
    churn = spark.createDataFrame([("a", day(2024, 2, 10)), ("b", day(2024, 2, 20))], "account_id string, churn_date date")
    rows = sorted(analyses.cohort_retention(accounts, churn, as_of=day(2024, 2, 15)).collect())
    assert [(r.age_months, r.cohort_size, r.retained) for r in rows] == [(0, 3, 3), (1, 3, 2)]
