"""Risk levels and warning signs of made-up accounts at past dates, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators import backtest

D = dt.date
CALENDAR = (D(2024, 1, 1), D(2024, 12, 31))
AS_OF = D(2024, 6, 29)  # the last date with 90 known days after it is 1 April


@pytest.fixture()
def layer(spark):
    frame = spark.createDataFrame
    return dict(
        accounts=frame([("a", D(2024, 1, 1)), ("b", D(2023, 12, 5)), ("c", D(2023, 12, 5)), ("d", None)], "account_id string, signup_date date"),
        subs=frame([("sa", "a"), ("sb", "b"), ("sc", "c"), ("sx", None)], "subscription_id string, account_id string"),
        churn=frame([("a", D(2024, 6, 29)), ("a", D(2024, 9, 1)), ("b", D(2024, 2, 1))], "account_id string, churn_date date"),
        usage=frame([
            ("sa", D(2024, 1, 31), "x", 10), ("sa", D(2024, 2, 20), "x", 4), ("sb", D(2024, 1, 4), None, None),
            ("sc", D(2024, 1, 5), "y", 5), ("sx", D(2024, 1, 5), "y", 5),
        ], "subscription_id string, usage_date date, feature_name string, usage_count int"),
        tickets=frame([("c", D(2024, 2, 1), p, f, s) for p, f, s in [("high", True, None), ("urgent", False, 2), ("high", None, 3)]]
                      + [("c", D(2024, 2, 29), "low", False, 5)] * 8 + [(None, D(2024, 1, 1), "high", True, 1)],
                      "account_id string, submitted_at date, priority string, escalation_flag boolean, satisfaction_score int"),
    )


def test_levels_are_those_known_at_each_date(layer):
    rows = backtest.risk_score_backtest(**layer, as_of=AS_OF, calendar=CALENDAR)
    got = {(r.month_start.month, r.risk_level): (r.accounts, r.churned_accounts, r.churn_rate, r.lift) for r in rows.collect()}
    assert got == {
        # January: b and c, both still without use. Only b churns within 90 days.
        (1, "High-Risk"): (2, 1, 0.5, 1.0),
        # February: a was used 30 days after signup, c only after 31, b without naming a feature. The three
        # urgent tickets of c are of the day itself, so they are not known yet. b churns on the day.
        (2, "Low Risk"): (1, 0, 0.0, 0.0),
        (2, "High-Risk"): (2, 1, 0.5, 1.5),
        # March: c has three urgent tickets and 11 in all.
        (3, "Low Risk"): (1, 0, 0.0, None),
        (3, "Elevated Risk"): (1, 0, 0.0, None),
        # April: a churns on the 90th day, which is the last that counts.
        (4, "Low Risk"): (1, 1, 1.0, 2.0),
        (4, "Elevated Risk"): (1, 0, 0.0, 0.0),
    }


def test_later_events_never_change_an_earlier_level(spark, layer):
    before = {r for r in backtest.risk_score_backtest(**layer, as_of=AS_OF, calendar=CALENDAR).collect() if r.month_start <= D(2024, 3, 1)}
    layer["tickets"] = layer["tickets"].union(spark.createDataFrame([("a", D(2024, 3, 1), "urgent", True, 1)] * 30, layer["tickets"].schema))
    layer["usage"] = layer["usage"].union(spark.createDataFrame([("sb", D(2024, 3, 1), "x", 1)], layer["usage"].schema))
    after = backtest.risk_score_backtest(**layer, as_of=AS_OF, calendar=CALENDAR).collect()
    assert {r for r in after if r.month_start <= D(2024, 3, 1)} == before
    assert {r.risk_level: r.accounts for r in after if r.month_start == D(2024, 4, 1)} == {"High-Risk": 1, "Elevated Risk": 1}


def test_signs_are_looked_for_in_their_windows(spark, layer):
    history = spark.createDataFrame(
        [("sa", "a", D(2024, 1, 1), Decimal(9)), ("sa", "a", D(2024, 3, 31), Decimal(5)), ("sa", "a", D(2024, 4, 1), Decimal(3)), ("sb", "b", D(2023, 12, 5), Decimal(5))],
        "subscription_id string, account_id string, valid_from date, mrr_amount decimal(10,2)")
    got = {r.sign: tuple(r)[1:] for r in backtest.risk_flag_screening(**layer, history=history, as_of=AS_OF, calendar=CALENDAR).collect()}
    # Nine cases: b, c in January; a, b, c in February; a, c in March and in April. Three churned: b twice, a in April.
    assert {s: v[:2] for s, v in got.items()} == {
        "no_usage": (5, 2),         # b, c in January; c in March; a, c in April
        "usage_halved": (2, 1),     # a in April (4 before, none since), c in March (5 before)
        "escalation": (2, 0),       # c in March and April
        "low_satisfaction": (2, 0),
        "downgrade": (1, 1),        # a in April, one day after its downgrade
    }


def test_signs_without_any_case(layer):
    history = layer["usage"].selectExpr("subscription_id", "subscription_id AS account_id", "usage_date AS valid_from", "CAST(0 AS decimal(10,2)) AS mrr_amount")
    rows = backtest.risk_flag_screening(**layer | {"accounts": layer["accounts"].limit(0)}, history=history, as_of=AS_OF, calendar=CALENDAR).collect()
    assert sorted(r.sign for r in rows) == sorted(backtest.SIGNS)
    assert {tuple(r)[1:] for r in rows} == {(0, 0, None, None, None)}
