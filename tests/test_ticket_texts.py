"""Phrases of a few made-up tickets, worked out by hand."""

import datetime as dt

from churnlens.operators.ticket_texts import clean_ticket_texts, ticket_pain_points
from tests.conftest import staged_frame


def test_phrases_count_once_a_ticket_and_never_span_fields(spark):
    texts = staged_frame(spark, "stg_ticket_texts", [
        ("t1", "Login FAILS", "login fails, login fails!"), ("t1", "Login FAILS", "login fails, login fails!"),
        ("t2", "slow", "page"), ("t3", "old words", None), ("t3", "Login fails", "  ", dt.datetime(2026, 1, 1)),
        ("t4", None, "very slow page\nvery slow"), ("t5", "login fails", "x"), ("t6", "login fails", "x"), (None, "login fails", None),
    ])
    tickets = spark.createDataFrame(
        [("t1", "a", "high"), ("t2", "a", "high"), ("t3", "b", "urgent"), ("t4", "a", "high"), ("t5", "a", "low"), ("t6", "unknown", "high")],
        "ticket_id string, account_id string, priority string")
    stages = spark.createDataFrame([("a", "Active"), ("b", "Early")], "account_id string, churn_category string")
    got = {(r.churn_category, r.phrase): (r.tickets, r.share, r.lift) for r in ticket_pain_points(stages, tickets, clean_ticket_texts(texts)).collect()}
    # Three tickets have phrases: t1 and t4 of active accounts, t3 of an early one. t2 has a single term in each field.
    assert got == {
        ("Active", "login fails"): (1, 0.5, 0.75), ("Active", "fails login"): (1, 0.5, 1.5), ("Early", "login fails"): (1, 1.0, 1.5),
        ("Active", "very slow"): (1, 0.5, 1.5), ("Active", "slow page"): (1, 0.5, 1.5), ("Active", "page very"): (1, 0.5, 1.5),
    }
