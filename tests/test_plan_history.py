"""Plan periods and revenue movements of a few made-up subscriptions, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators import plan_history as plans
from tests.conftest import staged_frame

D = dt.date
AS_OF = D(2024, 6, 20)
SUBS = "subscription_id string, account_id string, start_date date, end_date date, plan_tier string, seats int, mrr_amount decimal(10,2)"


def change(id_, sub, day, old, new, exported=dt.datetime(2024, 7, 1)):
    """A made-up staged plan change; ``old`` and ``new`` are (tier, seats, mrr)."""
    return (id_, sub, day, old[0], new[0], old[1], new[1], old[2], new[2], exported)


@pytest.fixture()
def history(spark):
    subs = spark.createDataFrame([
        ("s1", "a", D(2024, 1, 10), None, "pro", 9, Decimal(90)),
        ("s2", "a", D(2024, 2, 1), D(2024, 3, 31), "basic", 1, Decimal(10)),
        ("s3", "b", D(2024, 1, 1), D(2024, 2, 15), "basic", 2, Decimal(20)),
        ("s4", "b", D(2024, 5, 5), None, "basic", 3, Decimal(30)),
        ("s5", None, D(2024, 3, 1), None, "basic", None, None),
    ], SUBS)
    changes = staged_frame(spark, "stg_plan_changes", [
        change("c1", "s1", "2024-03-15", (" Basic ", "5", "50"), ("PRO", "6", "60.00")),
        change("c1", "s1", "2024-03-15", ("Basic", "5", "50"), ("Pro", "6", "70"), dt.datetime(2024, 7, 2)),
        change("c2", "s1", "2024-04-02 10:00:00", ("Pro", "6", "70"), ("Pro", "7", "80")),
        change("c3", "s1", "2024-04-02", ("Pro", "7", "80"), ("Pro", None, "40")),
        change("c4", "s1", "2024-01-10", ("x", "1", "1"), ("y", "1", "1")),
        change("c5", "s3", "2024-02-16", ("x", "1", "1"), ("y", "1", "1")),
        change("c6", "s1", "2024-13-01", ("x", "1", "1"), ("y", "1", "1")),
        change(" ", "s1", "2024-05-01", ("x", "1", "1"), ("y", "1", "1")),
        change("c7", "unknown", "2024-05-01", ("x", "1", "1"), ("y", "1", "1")),
        change("c8", "s4", "2024-06-30", ("basic", "3", "30"), ("pro", "3", "99")),
    ])
    return plans.subscription_plan_history(subs, plans.clean_plan_changes(changes))


def test_periods_cover_each_subscription_without_gap_or_overlap(history):
    rows = sorted(history.collect(), key=lambda r: (r.subscription_id, r.valid_from))
    assert [(r.subscription_id, r.valid_from, r.valid_to, r.plan_tier, r.seats, r.mrr_amount) for r in rows] == [
        ("s1", D(2024, 1, 10), D(2024, 3, 14), "basic", 5, 50),
        ("s1", D(2024, 3, 15), D(2024, 4, 1), "pro", 6, 70),
        ("s1", D(2024, 4, 2), None, "pro", None, 40),
        ("s2", D(2024, 2, 1), D(2024, 3, 31), "basic", 1, 10),
        ("s3", D(2024, 1, 1), D(2024, 2, 15), "basic", 2, 20),
        ("s4", D(2024, 5, 5), D(2024, 6, 29), "basic", 3, 30),
        ("s4", D(2024, 6, 30), None, "pro", 3, 99),
        ("s5", D(2024, 3, 1), None, "basic", None, None),
    ]


def test_movements_add_up_and_returning_customers_are_not_new(history):
    rows = sorted(plans.mrr_expansion_contraction(history, AS_OF).collect())
    # Account a pays 50, 60, 80, 40, 40, 40; account b pays 20, 20, nothing twice, then 30 and 99 (its price of 30 June).
    assert [tuple(int(v) for v in r[1:]) for r in rows] == [
        # opening, new, reactivated, expansion, contraction, churned, closing
        (0, 70, 0, 0, 0, 0, 70),
        (70, 0, 0, 10, 0, 0, 80),
        (80, 0, 0, 20, 0, 20, 80),
        (80, 0, 0, 0, 40, 0, 40),
        (40, 0, 30, 0, 0, 0, 70),
        (70, 0, 0, 69, 0, 0, 139),
    ]
    assert [r.month_start for r in rows] == [D(2024, m, 1) for m in range(1, 7)]


def test_cohort_revenue_counts_early_payers_at_age_zero_and_non_payers_in_the_size(spark, history):
    accounts = spark.createDataFrame(
        [("a", D(2024, 2, 28)), ("b", D(2024, 1, 1)), ("c", D(2024, 2, 1)), ("d", D(2024, 6, 21)), ("e", None)], "account_id string, signup_date date")
    rows = sorted(plans.cohort_lifetime_revenue(accounts, history, AS_OF).collect())
    assert [(r.cohort_month.month, r.age_months, r.cohort_size, int(r.revenue), int(r.cumulative_revenue), r.revenue_per_account) for r in rows] == [
        (1, 0, 1, 20, 20, 20.0), (1, 1, 1, 20, 40, 40.0), (1, 2, 1, 0, 40, 40.0), (1, 3, 1, 0, 40, 40.0), (1, 4, 1, 30, 70, 70.0), (1, 5, 1, 99, 169, 169.0),
        (2, 0, 2, 110, 110, 55.0), (2, 1, 2, 80, 190, 95.0), (2, 2, 2, 40, 230, 115.0), (2, 3, 2, 40, 270, 135.0), (2, 4, 2, 40, 310, 155.0),
    ]


def test_nothing_to_report_without_subscriptions(spark, history):
    nothing = history.limit(0)
    assert plans.mrr_expansion_contraction(nothing, AS_OF).collect() == []
    accounts = spark.createDataFrame([("a", D(2024, 6, 1))], "account_id string, signup_date date")
    assert [(r.cohort_size, r.revenue) for r in plans.cohort_lifetime_revenue(accounts, nothing, AS_OF).collect()] == [(1, 0)]
