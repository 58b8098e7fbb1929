"""A small hand-worked case; the expected values were derived by hand from the rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import dimensions, facts
from churnlens.plans.layers import clean_layer_from_raw, raw_layer
from tests.conftest import staged_frame

AS_OF = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def layer(spark):
    feeds = {
        "stg_accounts": staged_frame(spark, "stg_accounts", [
            ("acc1", "Acme", "Retail", "US", "2023-01-31", "organic", "Basic", "10", "0", "0"),
            ("acc2", "Bolt", "Media", "DE", "2024-10-15", "ads", "Pro", "5", "0", "0"),
            ("acc3", "Cora", "Legal", "FR", "2023-06-10", "event", "Enterprise", "50", "0", "0"),
        ]),
        "stg_subscriptions": staged_frame(spark, "stg_subscriptions", [
            ("sub1", "acc1", "2023-01-31", "2023-03-15", "Basic", "10", "100.00", "1200.00", "0", "0", "0", "0",
             "monthly", "1"),
            ("sub2", "acc1", "2023-02-10", None, "Basic", "10", "50.00", "600.00", "0", "0", "0", "0", "monthly", "1"),
            ("sub3", "acc3", "2023-06-10", None, "Enterprise", "50", "200.00", "2400.00", "0", "0", "0", "0",
             "annual", "1"),
            ("sub4", "acc3", "2023-08-01", "2023-07-01", "Enterprise", "50", "75.00", "900.00", "0", "0", "0", "0",
             "annual", "1"),
        ]),
        "stg_feature_usage": staged_frame(spark, "stg_feature_usage", [
            ("u1", "sub1", "2023-01-20", "a", "1", "10", "0", "0"),
            ("u2", "sub1", "2023-02-14", "b", "1", "10", "0", "0"),
            ("u3", "sub2", "2023-03-02", "c", "1", "10", "0", "0"),
            ("u4", "sub2", "2023-03-03", "d", "1", "10", "0", "0"),
            ("u5", "sub3", "2023-09-01", "a", "1", "10", "0", "1"),
        ]),
        "stg_support_tickets": staged_frame(spark, "stg_support_tickets", [
            ("tkt1", "acc3", "2023-07-01", "2023-07-02 00:30:00", "24", "high", "5", "5", "0"),
            ("tkt2", "acc3", "2023-07-03", "2023-07-05 10:00:00", "58", "urgent", "5", None, "0"),
            ("tkt3", "acc3", "2023-07-04", "2023-07-06 01:00:00", "49", "high", "5", "4", "0"),
        ]),
        "stg_churn_events": staged_frame(spark, "stg_churn_events", [
            ("evt1", "acc1", "2023-03-01", "support", "10.00", "0", "0", "0", "too slow"),
            ("evt2", "acc1", "2024-02-01", "pricing", "5.50", "0", "0", "0", "too expensive"),
        ]),
    }
    return clean_layer_from_raw(raw_layer(feeds))


def _args(layer):
    return (layer.accounts, layer.subscriptions, layer.churn_events, layer.feature_usage, layer.support_tickets)


def test_as_written_options(layer):
    assert facts.fact_subscription_revenue(layer.subscriptions, AS_OF, months="first").count() == 3
    reasons = dimensions.dim_reason(layer.churn_events)
    every = facts.fact_churn_events(layer.churn_events, layer.accounts, layer.subscriptions, reasons,
                                    attribution="all")
    assert every.count() == 3


def test_daily_grain_options(layer):
    daily_health = facts.fact_customer_health(layer.accounts, layer.subscriptions, layer.support_tickets,
                                              layer.feature_usage, grain="day")
    assert daily_health.count() == 3 * 1096
    july_2 = daily_health.filter((F.col("account_id") == "acc3") & (F.col("date_key") == 20230702)).first()
    assert july_2.health_score == 60
    daily_monthly = facts.fact_account_monthly(layer.accounts, layer.subscriptions, layer.churn_events, AS_OF,
                                               grain="day")
    assert daily_monthly.count() == 3 * 731
    new_days = daily_monthly.filter((F.col("account_id") == "acc1") & (F.col("is_new_account_month") == 1))
    assert [r.date_key for r in new_days.collect()] == [20230101]
    adoption = facts.fact_feature_adoption(layer.feature_usage, layer.subscriptions, layer.accounts, grain="day")
    assert adoption.count() == 5 and adoption.agg(F.max("days_used")).first()[0] == 1
