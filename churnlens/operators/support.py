"""Support service levels, and how support load and usage develop before churn."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import month_start

#: Minutes allowed until the first response, by priority.
RESPONSE_TARGETS = {"urgent": 30, "high": 60, "medium": 120, "low": 240}
_WEEKLY = ("active", "usage_count", "error_count", "tickets")


def first_response_sla_breaches(tickets: DataFrame, targets: Mapping[str, int] = RESPONSE_TARGETS) -> DataFrame:
    """Tickets answered later than their priority's target, per month and priority.

    Tickets whose priority has no target are left out.  The rate is taken over
    answered tickets and NULL where there are none.
    """
    allowed = F.create_map(*(F.lit(v) for v in chain.from_iterable(targets.items())))
    minutes = F.col("first_response_time_minutes")
    counts = tickets.filter(F.col("priority").isin(*targets)).groupBy(month_start("submitted_at").alias("month_start"), "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(minutes).alias("answered_tickets"),
        F.count_if(minutes > F.try_element_at(allowed, F.col("priority"))).alias("breaches"),
    )
    return counts.withColumn("breach_rate", F.when(F.col("answered_tickets") > 0, F.col("breaches") / F.col("answered_tickets")))


def repeat_contacts_by_churn_stage(stages: DataFrame, tickets: DataFrame, days: int = 14) -> DataFrame:
    """How many closed tickets were followed by another of the same account within ``days`` days, per churn stage.

    ``stages`` has ``account_id`` and ``churn_category``.  Tickets are counted per
    account and day before each day is matched with the closing days that it
    follows, so an account with very many tickets never meets itself row by row.
    """
    per_day = tickets.groupBy("account_id", "submitted_at").agg(F.count(F.lit(1)).alias("n"))
    later = per_day.select("account_id", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(days)), lambda k: F.date_sub("submitted_at", k)
    )).alias("closed_on")).groupBy("account_id", "closed_on").agg(F.sum("n").alias("later"))
    closed = tickets.filter(F.col("closed_at").isNotNull()).withColumn("closed_on", F.to_date("closed_at"))
    # A ticket recorded as submitted after its own end is no repeat of itself.
    itself = F.coalesce(F.datediff("submitted_at", "closed_on").between(1, days), F.lit(False)).cast("int")
    judged = (
        closed.join(later, ["account_id", "closed_on"], "left")
        .join(stages.select("account_id", "churn_category"), "account_id")
        .withColumn("returned", F.coalesce("later", F.lit(0)) > itself)
    )

    def mean(of: str, returned: bool) -> Column:
        return F.avg(F.when(F.col("returned") == returned, F.col(of)))

    return judged.groupBy("churn_category").agg(
        F.count(F.lit(1)).alias("closed_tickets"),
        F.count_if("returned").alias("returned_tickets"),
        (F.count_if("returned") / F.count(F.lit(1))).alias("return_rate"),
        mean("resolution_time_hours", True).alias("returned_mean_hours"),
        mean("resolution_time_hours", False).alias("other_mean_hours"),
        mean("satisfaction_score", True).alias("returned_mean_satisfaction"),
        mean("satisfaction_score", False).alias("other_mean_satisfaction"),
    )


def usage_before_churn(
    churned: DataFrame, subs: DataFrame, usage: DataFrame, tickets: DataFrame, weeks: int = 12
) -> DataFrame:
    """Product usage and tickets in each of the last ``weeks`` weeks before churn, per churn stage.

    ``churned`` has ``account_id``, ``signup_date``, ``churn_date`` and
    ``churn_category``; week 1 is the seven days before ``churn_date``.  An account
    counts in the weeks that began on its signup date or later.  Usage is summed per
    subscription and day before it meets the accounts.
    """
    dated = churned.filter(F.col("signup_date").isNotNull() & F.col("churn_date").isNotNull())
    daily = usage.groupBy("subscription_id", F.col("usage_date").alias("day")).agg(
        F.sum("usage_count").alias("usage_count"), F.sum("error_count").alias("error_count")
    ).join(subs.select("subscription_id", "account_id"), "subscription_id")
    opened = tickets.groupBy("account_id", F.col("submitted_at").alias("day")).agg(F.count(F.lit(1)).alias("tickets"))

    def figures(df: DataFrame, *names: str) -> DataFrame:
        given = [F.coalesce(n, F.lit(0)).cast("long").alias(n) if n in names else F.lit(0).cast("long").alias(n) for n in _WEEKLY]
        return df.select("account_id", "churn_category", "signup_date", "churn_date", "week_before_churn", *given)

    def in_weeks(events: DataFrame) -> DataFrame:
        week = F.ceil(F.datediff("churn_date", "day") / 7).cast("int")
        return events.join(dated, "account_id").withColumn("week_before_churn", week).filter(F.col("week_before_churn").between(1, weeks))

    every = dated.withColumn("week_before_churn", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    rows = (
        figures(every)
        .union(figures(in_weeks(daily.withColumn("active", F.lit(1))), "active", "usage_count", "error_count"))
        .union(figures(in_weeks(opened), "tickets"))
        .filter(F.col("signup_date") <= F.date_sub("churn_date", F.col("week_before_churn") * 7))
    )
    per_account = rows.groupBy("churn_category", "week_before_churn", "account_id").agg(
        F.max("active").alias("active"), *(F.sum(n).alias(n) for n in _WEEKLY[1:])
    )
    return per_account.groupBy("churn_category", "week_before_churn").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("active").alias("active_accounts"), *(F.sum(n).alias(n) for n in _WEEKLY[1:])
    ).withColumn("usage_per_account", F.col("usage_count") / F.col("accounts"))
