"""Support figures of a few made-up tickets and accounts, with results worked out by hand."""

from pyspark.sql import functions as F

from churnlens.operators.support import first_response_sla_breaches, repeat_contacts_by_churn_stage, usage_before_churn


def tickets(spark, rows):
    frame = spark.createDataFrame(rows, (
        "account_id string, submitted_at string, closed_at string, priority string, first_response_time_minutes int, "
        "resolution_time_hours int, satisfaction_score int"
    ))
    return frame.selectExpr(
        "account_id", "date(submitted_at) submitted_at", "cast(closed_at as timestamp_ntz) closed_at", "priority",
        "first_response_time_minutes", "resolution_time_hours", "satisfaction_score",
    )


def test_late_first_responses(spark):
    def ticket(day, priority, minutes):
        return ("a", day, None, priority, minutes, None, None)

    found = first_response_sla_breaches(tickets(spark, [
        ticket("2024-03-01", "urgent", 30), ticket("2024-03-31", "urgent", 31), ticket("2024-03-05", "urgent", None),
        ticket("2024-04-01", "low", None), ticket("2024-04-01", None, 900), ticket("2024-04-01", "unheard of", 900),
    ]))
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == [
        ("2024-03-01", "urgent", 3, 2, 1, 0.5), ("2024-04-01", "low", 1, 0, 0, None),
    ]


def test_tickets_that_come_back(spark):
    rows = []
    for account, following in [("same day", "2024-03-01"), ("next day", "2024-03-02"), ("last day", "2024-03-15"), ("too late", "2024-03-16")]:
        rows += [(account, "2024-02-28", "2024-03-01 23:50:00", "low", 1, 10, 4), (account, following, None, "low", 1, None, None)]
    rows.append(("backwards", "2024-03-05", "2024-03-01 10:00:00", "low", 1, 20, None))
    rows.append(("unknown", "2024-03-05", "2024-03-06 10:00:00", "low", 1, 20, None))
    stages = spark.createDataFrame(
        [("same day", "x"), ("next day", "x"), ("last day", "x"), ("too late", "y"), ("backwards", "y")], "account_id string, churn_category string"
    )
    found = repeat_contacts_by_churn_stage(stages, tickets(spark, rows))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("x", 3, 2, 2 / 3, 10.0, 10.0, 4.0, 4.0), ("y", 2, 0, 0.0, None, 15.0, None, 4.0),
    ]


def test_weeks_before_churn(spark):
    churned = spark.createDataFrame(
        [("a", "2024-01-01", "2024-03-15", "x"), ("b", "2024-03-08", "2024-03-15", "x"), ("c", None, "2024-03-15", "x")],
        "account_id string, signup_date string, churn_date string, churn_category string",
    ).selectExpr("account_id", "date(signup_date) signup_date", "date(churn_date) churn_date", "churn_category")
    subs = spark.createDataFrame([("s", "a"), ("t", "b")], "subscription_id string, account_id string")
    usage = spark.createDataFrame([
        ("s", "2024-03-15", 100, 0), ("s", "2024-03-14", 1, None), ("s", "2024-03-08", 2, 1), ("s", "2024-03-08", None, 1),
        ("s", "2024-03-07", 4, 0), ("s", "2024-02-29", 100, 0), ("t", "2024-03-07", 100, 0),
    ], "subscription_id string, usage_date string, usage_count int, error_count int").withColumn("usage_date", F.to_date("usage_date"))
    opened = tickets(spark, [("b", "2024-03-10", None, "low", 1, None, None), ("b", "2024-03-10", None, "low", 1, None, None)])
    found = usage_before_churn(churned, subs, usage, opened, weeks=2)
    assert sorted(tuple(r) for r in found.collect()) == [("x", 1, 2, 1, 3, 2, 2, 1.5), ("x", 2, 1, 1, 4, 0, 0, 4.0)]
