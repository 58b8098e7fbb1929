"""Where each made-up staged row ends up, worked out by hand."""

import datetime as dt

import pytest

from churnlens.operators.reconciliation import checked_outcomes, feed_reconciliation
from tests.conftest import staged_frame


def test_every_row_has_the_first_outcome_that_applies(spark):
    later = dt.datetime(2025, 6, 1)
    account = lambda id_, *more: (id_, "n", "i", "us", None, None, "pro", "1", "0", "0", *more)
    sub = lambda id_, acc, start, end, mrr, *more: (id_, acc, start, end, "pro", "1", mrr, "1", "0", "0", "0", "0", "monthly", "0", *more)
    used = lambda id_, of, day, n: (id_, of, day, "x", n, "1", "0", "0")
    feeds = {
        "stg_accounts": staged_frame(spark, "stg_accounts", [account("a1"), account("a1"), account(" a1 ", later), account(None), account(" ")]),
        "stg_subscriptions": staged_frame(spark, "stg_subscriptions", [
            sub("s1", "a1", "2020-01-01", None, "10"), sub("s1", "a1", "2020-01-01", None, "15.50", later),
            sub("s2", "a1", "n/a", None, "7"), sub("s3", "zz", "2024-02-01", "2024-01-31", "8"), sub("s4", "zz", "2024-02-01", None, "n/a"),
            sub("", "a1", "2024-02-01", None, "99"),
        ]),
        "stg_churn_events": staged_frame(spark, "stg_churn_events", []),
        "stg_support_tickets": staged_frame(spark, "stg_support_tickets", [
            ("t1", None, "2022-01-01", None, None, "low", None, None, None), ("t2", "a1", "2022-12-31", None, None, "low", None, None, None)]),
        "stg_feature_usage": staged_frame(spark, "stg_feature_usage", [
            used("u", "s1", "2025-12-31", "5"), used("u", "s1", "2025-12-31", "5"), used("u", "s1", "2026-01-01", "3"),
            used("u", "s3", "2024-01-01", "2"), used("u", "s1", None, None)]),
    }
    got = {(r.table_name[4:], r.outcome): (r.row_count, float(r.amount)) for r in feed_reconciliation(feeds).collect()}
    assert got == {
        ("accounts", "missing_id"): (2, 0), ("accounts", "superseded"): (2, 0), ("accounts", "usable"): (1, 0),
        ("subscriptions", "missing_id"): (1, 99), ("subscriptions", "superseded"): (1, 10), ("subscriptions", "missing_date"): (1, 7),
        ("subscriptions", "end_before_start"): (1, 8), ("subscriptions", "unknown_parent"): (1, 0), ("subscriptions", "usable"): (1, 15.5),
        ("support_tickets", "unknown_parent"): (1, 0), ("support_tickets", "outside_calendar"): (1, 0),
        ("feature_usage", "usable"): (2, 10), ("feature_usage", "outside_calendar"): (1, 3), ("feature_usage", "unknown_parent"): (1, 2),
        ("feature_usage", "missing_date"): (1, 0),
    }


@pytest.mark.parametrize("outcomes", [[("t", "usable", 2, 0)], []])
def test_rows_that_went_missing_fail_the_job(spark, outcomes):
    sums = spark.createDataFrame(outcomes, "table_name string, outcome string, row_count long, amount long")
    staged = spark.createDataFrame([("t", 3)], "table_name string, staged long")
    with pytest.raises(Exception, match="t has 3 staged rows"):
        checked_outcomes(sums, staged).collect()
