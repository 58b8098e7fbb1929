"""Churn analyses over the Customer 360 table, the facts and the clean layer.

These answer the retention questions: how much churn there is and where
(tier, country, cohort, risk level, stage), why (reasons by stage, feedback
terms, feature adoption), and how revenue moves month to month.

Each analysis is a grouped aggregate over per-account or per-month rows.
Windows appear only over already-aggregated results whose size is bounded by
the number of groups (stages x reasons, calendar months, cohort ages) or over
one account's months, never over all accounts, events or usage.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import date_key, month_diff, month_start
from churnlens.operators.clean import CLEAN_ACCOUNTS_SQL, CLEAN_CHURN_EVENTS_SQL, CLEAN_STEPS_SQL
from churnlens.operators.customer360 import (
    CHURN_STAGE_BANDS,
    CHURN_STAGE_NONE,
    CHURN_STAGE_OVER,
    _case_bands_sql,
    churn_category,
)
from churnlens.operators.facts import FACT_STEPS_SQL
from churnlens.settings import DEFAULT_AS_OF, as_date
from churnlens.sqltext import mdiff_sql, month_start_sql, with_steps

# Default share of churned ARR assumed recoverable by a retention programme.
DEFAULT_RECOVERY_RATE = 0.05


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _zero(precision: int) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def _churn_figures() -> list[Column]:
    churned = F.col("is_churned") == 1
    return [
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(churned).alias("churned_accounts"),
        F.coalesce(F.sum(F.when(churned, F.col("total_arr_amount"))), _zero(30)).alias("churned_arr"),
        F.coalesce(F.sum("estimated_arr_churned"), _zero(38)).alias("estimated_arr_churned"),
    ]


def _with_rates(df: DataFrame) -> DataFrame:
    rate = _ratio(F.col("churned_accounts"), F.col("accounts"))
    return df.withColumn("churn_rate", rate).withColumn("retention_rate", 1 - F.col("churn_rate"))


_SUMMARY_COLUMNS = ["accounts", "churned_accounts", "churn_rate", "retention_rate", "churned_arr",
                    "estimated_arr_churned"]


def churn_summary(c360: DataFrame) -> DataFrame:
    """Accounts, churned accounts, churn and retention rates, churned ARR and the estimate."""
    return _with_rates(c360.agg(*_churn_figures())).select(*_SUMMARY_COLUMNS)


def churn_by_segment(c360: DataFrame, by: str) -> DataFrame:
    """The churn summary for each value of ``by`` (NULL is its own group)."""
    return _with_rates(c360.groupBy(by).agg(*_churn_figures())).select(by, *_SUMMARY_COLUMNS)


def churn_drivers_by_stage(accounts: DataFrame, churn: DataFrame) -> DataFrame:
    """Reason counts, shares and ranks within each churn stage, from each account's latest event."""
    latest = churn.groupBy("account_id").agg(
        F.max(F.struct("churn_date", "churn_event_id", "reason_code")).alias("_l")
    )
    staged = accounts.select("account_id", "signup_date").join(latest.hint("merge"), "account_id").select(
        churn_category(month_diff(F.col("signup_date"), F.col("_l.churn_date"))).alias("churn_category"),
        F.col("_l.reason_code").alias("reason_code"),
    )
    counts = staged.filter(F.col("churn_category") != "Active").groupBy("churn_category", "reason_code").agg(
        F.count(F.lit(1)).alias("accounts")
    )
    stage = Window.partitionBy("churn_category")
    return counts.select(
        "churn_category",
        "reason_code",
        "accounts",
        (F.col("accounts") / F.sum("accounts").over(stage)).alias("share"),
        F.dense_rank().over(stage.orderBy(F.col("accounts").desc())).alias("reason_rank"),
    )


def cohort_retention(accounts: DataFrame, churn: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each monthly signup cohort not yet churned at each month of age up to ``as_of``.

    Churn age is months from cohort month to the latest churn date, floored at
    0; a churn after ``as_of`` never counts.  Cohort sizes and churn counts are
    aggregated first; the age grid has one row per cohort and age.
    """
    as_of = as_date(as_of)
    last_churn = churn.groupBy("account_id").agg(F.max("churn_date").alias("churn_date")).filter(F.col("churn_date") <= F.lit(as_of))
    members = (
        accounts.filter(F.col("signup_date").isNotNull())
        .select("account_id", month_start("signup_date").alias("cohort_month"))
        .join(last_churn.hint("merge"), "account_id", "left")
        .withColumn("churn_age", F.greatest(month_diff(F.col("cohort_month"), F.col("churn_date")), F.lit(0)))
    )
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    churned = (
        members.filter(F.col("churn_date").isNotNull())
        .groupBy("cohort_month", F.col("churn_age").alias("age_months"))
        .agg(F.count(F.lit(1)).alias("_churned"))
    )
    max_age = month_diff(F.col("cohort_month"), F.lit(as_of))
    grid = sizes.filter(max_age >= 0).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), max_age)).alias("age_months")
    )
    running = Window.partitionBy("cohort_month").orderBy("age_months").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = grid.join(churned, ["cohort_month", "age_months"], "left").withColumn(
        "retained", F.col("cohort_size") - F.sum(F.coalesce("_churned", F.lit(0))).over(running)
    )
    return out.select(
        "cohort_month",
        F.col("age_months").cast("int").alias("age_months"),
        "cohort_size",
        F.col("retained").cast("bigint").alias("retained"),
        (F.col("retained") / F.col("cohort_size")).alias("retention_rate"),
    )


def cohort_revenue_concentration(c360: DataFrame) -> DataFrame:
    """ARR and churned ARR (plain, not estimated) per cohort bucket and shares of the totals."""
    churned = F.col("is_churned") == 1
    agg = c360.groupBy("cohort_bucket").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("total_arr_amount"), _zero(30)).alias("total_arr"),
        F.coalesce(F.sum(F.when(churned, F.col("total_arr_amount"))), _zero(30)).alias("churned_arr"),
    )
    everything = Window.partitionBy()
    return agg.select(
        "cohort_bucket",
        "accounts",
        "total_arr",
        "churned_arr",
        _ratio(F.col("total_arr"), F.sum("total_arr").over(everything)).alias("arr_share"),
        _ratio(F.col("churned_arr"), F.sum("churned_arr").over(everything)).alias("churned_arr_share"),
    )


def risk_vs_churn(c360: DataFrame) -> DataFrame:
    """Accounts, churned accounts, churn rate and share of all churn per risk level."""
    agg = c360.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("is_churned") == 1).alias("churned_accounts"),
    )
    return agg.select(
        "risk_level",
        "accounts",
        "churned_accounts",
        _ratio(F.col("churned_accounts"), F.col("accounts")).alias("churn_rate"),
        _ratio(F.col("churned_accounts"), F.sum("churned_accounts").over(Window.partitionBy())).alias("churn_share"),
    )


def support_by_churn_stage(c360: DataFrame) -> DataFrame:
    """Ticket volume and mean resolution days (accounts with tickets) per churn stage."""
    with_tickets = F.col("total_tickets") > 0
    return c360.groupBy("churn_category").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(with_tickets).alias("accounts_with_tickets"),
        F.sum("total_tickets").cast("bigint").alias("total_tickets"),
        F.sum("high_priority_tickets").cast("bigint").alias("high_priority_tickets"),
        F.avg(F.when(with_tickets, F.col("avg_resolution_days"))).alias("mean_resolution_days"),
    )


def recoverable_arr(c360: DataFrame, rate: float = DEFAULT_RECOVERY_RATE, by: str = "account_plan_tier"):
    """Churned ARR per segment times a recovery rate, rounded to cents.

    Segments of different calls can overlap, so results of different
    segmentations must not be added together.
    """
    r = F.lit(decimal.Decimal(str(rate)))
    agg = c360.filter(F.col("is_churned") == 1).groupBy(by).agg(
        F.count(F.lit(1)).alias("churned_accounts"),
        F.coalesce(F.sum("total_arr_amount"), _zero(30)).alias("churned_arr"),
    )
    return agg.select(
        by, "churned_accounts", "churned_arr", F.round(F.col("churned_arr") * r, 2).cast("decimal(30,2)").alias(
            "recoverable_arr"
        )
    )


def recurring_revenue_trend(revenue: DataFrame) -> DataFrame:
    """Active accounts, subscriptions and MRR per month with change from the previous month.

    Reads the monthly revenue fact; the result has one row per month, so the
    month-over-month comparison runs over at most the calendar's months.
    """
    monthly = revenue.groupBy("date_key").agg(
        F.count_distinct("account_id").alias("active_accounts"),
        F.count(F.lit(1)).alias("active_subscriptions"),
        F.coalesce(F.sum("mrr_amount"), _zero(20)).alias("total_mrr"),
    )
    period = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    order = Window.orderBy("date_key")
    prev_key = F.lag("date_key").over(order)
    adjacent = prev_key == date_key(F.add_months(period, -1))
    prev_mrr = F.when(adjacent, F.lag("total_mrr").over(order))
    prev_accounts = F.when(adjacent, F.lag("active_accounts").over(order))
    return monthly.select(
        "date_key",
        "active_accounts",
        "active_subscriptions",
        "total_mrr",
        prev_mrr.alias("prev_total_mrr"),
        (F.col("total_mrr") - prev_mrr).cast("decimal(21,2)").alias("mrr_change"),
        (F.col("active_accounts") - prev_accounts).alias("account_change"),
    )


def mrr_movement_bridge(revenue: DataFrame) -> DataFrame:
    """Opening, new, ended and closing MRR per month of the revenue fact.

    A subscription's rows are consecutive months, so it is new in its first
    month and ends in the month after its last; the bridge needs only each
    subscription's first and last month, never a month-by-month self join.
    """
    rows = revenue.select(
        "subscription_id",
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("period"),
        F.coalesce(F.col("mrr_amount"), _zero(10)).alias("mrr"),
    )
    spans = rows.groupBy("subscription_id").agg(
        F.min("period").alias("first"), F.max("period").alias("last"), F.max("mrr").alias("mrr")
    )
    closing = rows.groupBy("period").agg(F.sum("mrr").alias("closing_mrr"))
    new = spans.groupBy(F.col("first").alias("period")).agg(F.sum("mrr").alias("new_mrr"))
    ended = spans.groupBy(F.add_months("last", 1).alias("period")).agg(F.sum("mrr").alias("ended_mrr"))
    order = Window.orderBy("period")
    prev_adjacent = F.lag("period").over(order) == F.add_months(F.col("period"), -1)
    joined = closing.join(new, "period", "left").join(ended, "period", "left")
    return joined.select(
        date_key("period").alias("date_key"),
        F.coalesce(F.when(prev_adjacent, F.lag("closing_mrr").over(order)), _zero(20)).cast("decimal(20,2)").alias(
            "opening_mrr"
        ),
        F.coalesce("new_mrr", _zero(20)).cast("decimal(20,2)").alias("new_mrr"),
        F.coalesce("ended_mrr", _zero(20)).cast("decimal(20,2)").alias("ended_mrr"),
        F.col("closing_mrr").cast("decimal(20,2)").alias("closing_mrr"),
    )


def monthly_churn_rate(monthly: DataFrame) -> DataFrame:
    """Accounts churning in a month over accounts with an active subscription that month."""
    agg = monthly.groupBy("date_key").agg(
        F.count_if(F.col("has_active_subscription") == 1).alias("active_accounts"),
        F.count_if(F.col("churned_this_month") == 1).alias("churned_accounts"),
    )
    return agg.select(
        "date_key", "active_accounts", "churned_accounts",
        _ratio(F.col("churned_accounts"), F.col("active_accounts")).alias("churn_rate"),
    )


def health_score_distribution(health: DataFrame) -> DataFrame:
    """Accounts at each health score per month and their share of that month."""
    agg = health.groupBy("date_key", "health_score").agg(F.count(F.lit(1)).alias("accounts"))
    return agg.select(
        "date_key", "health_score", "accounts",
        (F.col("accounts") / F.sum("accounts").over(Window.partitionBy("date_key"))).alias("share"),
    )


def health_deterioration_alerts(health: DataFrame, drop: int = 40) -> DataFrame:
    """Account months whose health score fell by at least ``drop`` from the previous month.

    A window per account holds at most one row per calendar month, so the health
    fact is computed once and not joined with itself.
    """
    month = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    before = Window.partitionBy("account_id").orderBy("date_key")
    known = health.select(
        "account_id", "date_key", "health_score",
        F.lag("health_score").over(before).alias("previous_score"), F.lag("date_key").over(before).alias("_previous_key"),
    ).filter(F.col("_previous_key") == date_key(F.add_months(month, -1)))
    fall = F.col("previous_score") - F.col("health_score")
    return known.filter(fall >= drop).select("account_id", "date_key", "previous_score", "health_score", fall.alias("score_drop"))


def feature_adoption_vs_churn(accounts, subs, churn, usage) -> DataFrame:
    """Per feature: churn rate of accounts that used it against accounts that never did.

    Adoption is reduced to distinct (account, feature) pairs before counting,
    and the non-adopter figures are the account totals minus the adopters, so
    no account-by-feature grid is ever built.
    """
    owners = subs.filter(F.col("account_id").isNotNull()).select("subscription_id", "account_id")
    pairs = (
        usage.filter(F.col("feature_name").isNotNull())
        .select("subscription_id", "feature_name")
        .distinct()
        .join(owners, "subscription_id")
        .select("account_id", "feature_name")
        .distinct()
    )
    churned_ids = churn.select("account_id").distinct().withColumn("_churned", F.lit(1))
    flagged = accounts.select("account_id").join(churned_ids, "account_id", "left").withColumn(
        "_churned", F.coalesce("_churned", F.lit(0))
    )
    # Two account totals, fetched as one aggregate row and used as constants.
    totals = flagged.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_churned"), F.lit(0)).alias("c")).first()
    all_accounts, all_churned = F.lit(totals["n"]).cast("bigint"), F.lit(totals["c"]).cast("bigint")
    per_feature = pairs.join(flagged, "account_id").groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("adopters"), F.sum("_churned").cast("bigint").alias("churned_adopters")
    )
    return per_feature.select(
        "feature_name",
        "adopters",
        "churned_adopters",
        (all_accounts - F.col("adopters")).alias("non_adopters"),
        (all_churned - F.col("churned_adopters")).cast("bigint").alias("churned_non_adopters"),
        _ratio(F.col("churned_adopters"), F.col("adopters")).alias("adopter_churn_rate"),
        _ratio(all_churned - F.col("churned_adopters"), all_accounts - F.col("adopters")).alias(
            "non_adopter_churn_rate"
        ),
    )


def tenure_survival_curve(accounts: DataFrame, churn: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier survival by months since signup until first churn up to ``as_of``.

    Accounts are reduced to counts of events and censorings per month of
    tenure; the curve is then a running product over at most the largest
    tenure in months, whatever the number of accounts.
    """
    as_of = F.lit(as_date(as_of))
    first_churn = (
        churn.filter(F.col("churn_date") <= as_of).groupBy("account_id").agg(F.min("churn_date").alias("first"))
    )
    lives = (
        accounts.filter(F.col("signup_date").isNotNull() & (F.col("signup_date") <= as_of))
        .select("account_id", "signup_date")
        .join(first_churn, "account_id", "left")
        .select(
            F.when(F.col("first").isNotNull(), F.greatest(month_diff("signup_date", "first"), F.lit(0)))
            .otherwise(month_diff(F.col("signup_date"), as_of))
            .alias("t"),
            F.col("first").isNotNull().alias("event"),
        )
    )
    per_t = lives.groupBy("t").agg(
        F.count_if("event").alias("_d"), F.count_if(~F.col("event")).alias("_c"), F.count(F.lit(1)).alias("_n")
    )
    grid = per_t.agg(F.max("t").alias("_max")).select(F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("t"))
    curve = grid.join(per_t, "t", "left").select(
        F.col("t").cast("int").alias("tenure_month"),
        F.coalesce("_d", F.lit(0)).alias("churned"),
        F.coalesce("_c", F.lit(0)).alias("censored"),
        F.coalesce("_n", F.lit(0)).alias("_n"),
    )
    later = Window.orderBy("tenure_month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = Window.orderBy("tenure_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = curve.withColumn("at_risk", F.sum("_n").over(later).cast("bigint"))
    factor = F.when(F.col("at_risk") > 0, 1 - F.col("churned") / F.col("at_risk")).otherwise(F.lit(1.0))
    return curve.withColumn("_f", factor).select(
        "tenure_month", "at_risk", "churned", "censored", F.product("_f").over(upto).alias("survival")
    )


def trial_conversion_by_cohort(accounts: DataFrame, subs: DataFrame) -> DataFrame:
    """Share of trial accounts that took a paid subscription starting on or after their first trial."""
    per_account = subs.groupBy("account_id").agg(
        F.min(F.when(F.col("is_trial") == F.lit(True), F.col("start_date"))).alias("_trial_start"),
        F.max(F.when(F.col("is_trial") == F.lit(False), F.col("start_date"))).alias("_last_paid"),
        F.max(F.col("is_trial") == F.lit(True)).alias("_has_trial"),
    )
    trials = accounts.select("account_id", "signup_date").join(
        per_account.filter(F.col("_has_trial")), "account_id"
    )
    converted = F.col("_last_paid").isNotNull() & (F.col("_last_paid") >= F.col("_trial_start"))
    agg = trials.groupBy(month_start("signup_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("trial_accounts"), F.count_if(converted).alias("converted_accounts")
    )
    return agg.select(
        "cohort_month", "trial_accounts", "converted_accounts",
        _ratio(F.col("converted_accounts"), F.col("trial_accounts")).alias("conversion_rate"),
    )


def support_resolution_by_priority(tickets: DataFrame) -> DataFrame:
    """Monthly service levels per priority: volume, closure, median hours, response and satisfaction.

    The exact median keeps a value-to-count map per group, so its memory grows
    with the distinct hour values, not with the number of tickets.
    """
    return tickets.groupBy("priority", month_start("submitted_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("closed_at").isNotNull()).alias("closed_tickets"),
        F.count_if(F.col("escalation_flag") == F.lit(True)).alias("escalated"),
        F.median("resolution_time_hours").cast("double").alias("median_resolution_hours"),
        F.avg("first_response_time_minutes").alias("mean_first_response_minutes"),
        F.avg("satisfaction_score").alias("mean_satisfaction"),
    )


def top_features_by_tier(subs: DataFrame, usage: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used features per subscription plan tier (ties by name)."""
    per_sub = (
        usage.filter(F.col("feature_name").isNotNull())
        .groupBy("subscription_id", "feature_name")
        .agg(F.sum("usage_count").alias("_u"))
    )
    per_tier = (
        per_sub.join(subs.select("subscription_id", "plan_tier"), "subscription_id")
        .groupBy("plan_tier", "feature_name")
        .agg(F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint").alias("total_usage_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("plan_tier").orderBy(F.col("total_usage_count").desc(), F.col("feature_name"))
    )
    return per_tier.withColumn("feature_rank", rank).filter(F.col("feature_rank") <= k).select(
        "plan_tier", F.col("feature_rank").cast("int").alias("feature_rank"), "feature_name", "total_usage_count"
    )


def reactivated_accounts(churn: DataFrame) -> DataFrame:
    """Accounts with more than one churn event or any reactivation, with their churn span."""
    agg = churn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.count_if(F.col("is_reactivation") == F.lit(True)).alias("reactivation_events"),
        F.min("churn_date").alias("first_churn_date"),
        F.max("churn_date").alias("last_churn_date"),
    )
    return agg.filter((F.col("churn_events") > 1) | (F.col("reactivation_events") > 0))


def refund_by_reason(churn: DataFrame) -> DataFrame:
    """Events and refunds per churn reason and year."""
    return churn.groupBy("reason_code", F.year("churn_date").alias("churn_year")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("refund_amount_usd") > 0).alias("refunded_events"),
        F.coalesce(F.sum("refund_amount_usd"), _zero(20)).cast("decimal(20,2)").alias("total_refund"),
        F.avg(F.col("refund_amount_usd").cast("double")).alias("mean_refund"),
    )


# Splits feedback into terms: any run of characters that are not letters or digits.
TERM_SEPARATOR = r"[^\p{L}\p{N}]+"
MISSING_FEEDBACK = "None"


def feedback_terms(churn: DataFrame) -> DataFrame:
    """One row per churn event and term occurrence of its lower-cased feedback."""
    return (
        churn.filter(F.col("feedback_text") != MISSING_FEEDBACK)
        .select("churn_event_id", "reason_code",
                F.explode(F.split(F.lower("feedback_text"), TERM_SEPARATOR)).alias("term"))
        .filter(F.col("term") != "")
    )


def feedback_term_counts(churn: DataFrame) -> DataFrame:
    """Events mentioning each term and its occurrences, per churn reason."""
    per_event = feedback_terms(churn).groupBy("reason_code", "term", "churn_event_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_event.groupBy("reason_code", "term").agg(
        F.count(F.lit(1)).alias("events"), F.sum("_n").cast("bigint").alias("occurrences")
    )


# ---------------------------------------------------------------------------
# The same analyses in plain SQL (see churnlens.sqltext)
# ---------------------------------------------------------------------------

_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"


CHURN_DRIVERS_BY_STAGE_SQL = with_steps(CLEAN_STEPS_SQL, f"""
SELECT churn_category, reason_code, accounts, accounts / sum(accounts) OVER (PARTITION BY churn_category) AS share,
       CAST(dense_rank() OVER (PARTITION BY churn_category ORDER BY accounts DESC) AS INTEGER) AS reason_rank
FROM (
  SELECT churn_category, reason_code, CAST(count(*) AS BIGINT) AS accounts FROM (
    SELECT {_case_bands_sql(mdiff_sql('a.signup_date', 'l.churn_date'), CHURN_STAGE_BANDS, CHURN_STAGE_OVER,
                            CHURN_STAGE_NONE)} AS churn_category, l.reason_code
    FROM clean_accounts a JOIN (
      SELECT * FROM clean_churn_events
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id DESC) = 1
    ) l ON l.account_id = a.account_id
  ) WHERE churn_category <> 'Active' GROUP BY 1, 2
)
""")

COHORT_RETENTION_SQL = with_steps(CLEAN_STEPS_SQL, f"""
SELECT c.cohort_month, CAST(k.age AS INTEGER) AS age_months, c.size AS cohort_size,
       CAST(c.size - (SELECT count(*) FROM members m WHERE m.cohort_month = c.cohort_month
                      AND m.churn_date IS NOT NULL AND greatest({mdiff_sql('m.cohort_month', 'm.churn_date')}, 0) <= k.age)
            AS BIGINT) AS retained,
       (c.size - (SELECT count(*) FROM members m WHERE m.cohort_month = c.cohort_month
                  AND m.churn_date IS NOT NULL AND greatest({mdiff_sql('m.cohort_month', 'm.churn_date')}, 0) <= k.age))
         / c.size AS retention_rate
FROM (SELECT cohort_month, CAST(count(*) AS BIGINT) AS size FROM members GROUP BY 1) c,
     LATERAL (SELECT unnest(range(0, {mdiff_sql('c.cohort_month', _AS_OF)} + 1)) AS age) k
""").replace("WITH ", f"""WITH members AS (
  SELECT CAST(date_trunc('month', a.signup_date) AS DATE) AS cohort_month, cs.churn_date
  FROM ({CLEAN_ACCOUNTS_SQL}) a LEFT JOIN (SELECT account_id, max(churn_date) AS churn_date FROM ({CLEAN_CHURN_EVENTS_SQL})
  GROUP BY 1) cs ON cs.account_id = a.account_id AND cs.churn_date <= {_AS_OF} WHERE a.signup_date IS NOT NULL
), """, 1)

RECURRING_REVENUE_TREND_SQL = with_steps(FACT_STEPS_SQL, """
SELECT m.date_key, m.active_accounts, m.active_subscriptions, m.total_mrr, p.total_mrr AS prev_total_mrr,
       CAST(m.total_mrr - p.total_mrr AS DECIMAL(21,2)) AS mrr_change,
       m.active_accounts - p.active_accounts AS account_change
FROM monthly m LEFT JOIN monthly p
  ON p.date_key = CAST(strftime(CAST(strptime(CAST(m.date_key AS VARCHAR), '%Y%m%d') - INTERVAL 1 MONTH AS DATE), '%Y%m%d') AS INTEGER)
""").replace("\nSELECT m.date_key", """,
monthly AS (SELECT date_key, CAST(count(DISTINCT account_id) AS BIGINT) AS active_accounts,
                   CAST(count(*) AS BIGINT) AS active_subscriptions,
                   CAST(coalesce(sum(mrr_amount), 0) AS DECIMAL(20,2)) AS total_mrr
            FROM fact_subscription_revenue GROUP BY 1)
SELECT m.date_key""", 1)

MRR_MOVEMENT_BRIDGE_SQL = with_steps(FACT_STEPS_SQL, """
SELECT k.date_key,
       CAST(coalesce((SELECT sum(coalesce(mrr_amount, 0)) FROM fact_subscription_revenue r WHERE r.date_key = k.prev_key), 0)
            AS DECIMAL(20,2)) AS opening_mrr,
       CAST(coalesce((SELECT sum(coalesce(r.mrr_amount, 0)) FROM fact_subscription_revenue r WHERE r.date_key = k.date_key
              AND NOT EXISTS (SELECT 1 FROM fact_subscription_revenue q WHERE q.subscription_id = r.subscription_id
                              AND q.date_key = k.prev_key)), 0) AS DECIMAL(20,2)) AS new_mrr,
       CAST(coalesce((SELECT sum(coalesce(r.mrr_amount, 0)) FROM fact_subscription_revenue r WHERE r.date_key = k.prev_key
              AND NOT EXISTS (SELECT 1 FROM fact_subscription_revenue q WHERE q.subscription_id = r.subscription_id
                              AND q.date_key = k.date_key)), 0) AS DECIMAL(20,2)) AS ended_mrr,
       CAST(coalesce((SELECT sum(coalesce(mrr_amount, 0)) FROM fact_subscription_revenue r WHERE r.date_key = k.date_key), 0)
            AS DECIMAL(20,2)) AS closing_mrr
FROM (SELECT DISTINCT date_key,
             CAST(strftime(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') - INTERVAL 1 MONTH AS DATE), '%Y%m%d')
                  AS INTEGER) AS prev_key
      FROM fact_subscription_revenue) k
""")

MONTHLY_CHURN_RATE_SQL = with_steps(FACT_STEPS_SQL, """
SELECT date_key, active_accounts, churned_accounts,
       CASE WHEN active_accounts > 0 THEN churned_accounts / active_accounts END AS churn_rate
FROM (SELECT date_key, CAST(count(*) FILTER (WHERE has_active_subscription = 1) AS BIGINT) AS active_accounts,
             CAST(count(*) FILTER (WHERE churned_this_month = 1) AS BIGINT) AS churned_accounts
      FROM fact_account_monthly GROUP BY 1)
""")

HEALTH_SCORE_DISTRIBUTION_SQL = with_steps(FACT_STEPS_SQL, """
SELECT date_key, health_score, accounts, accounts / sum(accounts) OVER (PARTITION BY date_key) AS share
FROM (SELECT date_key, health_score, CAST(count(*) AS BIGINT) AS accounts FROM fact_customer_health GROUP BY 1, 2)
""")

HEALTH_DETERIORATION_ALERTS_SQL = with_steps(FACT_STEPS_SQL, """
SELECT account_id, date_key, previous_score, health_score, previous_score - health_score AS score_drop
FROM (SELECT account_id, date_key, health_score,
             lag(health_score) OVER (PARTITION BY account_id ORDER BY date_key) AS previous_score
      FROM fact_customer_health)
WHERE previous_score - health_score >= 40
""")

FEATURE_ADOPTION_VS_CHURN_SQL = with_steps(CLEAN_STEPS_SQL, """
SELECT feature_name, adopters, churned_adopters, non_adopters, churned_non_adopters,
       CASE WHEN adopters > 0 THEN churned_adopters / adopters END AS adopter_churn_rate,
       CASE WHEN non_adopters > 0 THEN churned_non_adopters / non_adopters END AS non_adopter_churn_rate
FROM (
  SELECT f.feature_name,
         CAST(count(*) FILTER (WHERE ad.account_id IS NOT NULL) AS BIGINT) AS adopters,
         CAST(count(*) FILTER (WHERE ad.account_id IS NOT NULL AND ch.account_id IS NOT NULL) AS BIGINT) AS churned_adopters,
         CAST(count(*) FILTER (WHERE ad.account_id IS NULL) AS BIGINT) AS non_adopters,
         CAST(count(*) FILTER (WHERE ad.account_id IS NULL AND ch.account_id IS NOT NULL) AS BIGINT) AS churned_non_adopters
  FROM (SELECT DISTINCT u.feature_name FROM clean_feature_usage u
        JOIN clean_subscriptions s ON s.subscription_id = u.subscription_id
        JOIN clean_accounts a ON a.account_id = s.account_id WHERE u.feature_name IS NOT NULL) f
  CROSS JOIN clean_accounts a
  LEFT JOIN (SELECT DISTINCT s.account_id, u.feature_name FROM clean_feature_usage u
             JOIN clean_subscriptions s ON s.subscription_id = u.subscription_id) ad
    ON ad.account_id = a.account_id AND ad.feature_name = f.feature_name
  LEFT JOIN (SELECT DISTINCT account_id FROM clean_churn_events) ch ON ch.account_id = a.account_id
  GROUP BY f.feature_name
)
""")

TENURE_SURVIVAL_CURVE_SQL = with_steps(CLEAN_STEPS_SQL, f"""
SELECT tenure_month, at_risk, churned, censored,
       exp(sum(ln(CASE WHEN at_risk > 0 AND churned < at_risk THEN 1 - churned / at_risk
                       WHEN at_risk > 0 THEN 1e-300 ELSE 1 END)) OVER (ORDER BY tenure_month)) AS survival
FROM (
  SELECT CAST(t.k AS INTEGER) AS tenure_month,
         CAST((SELECT count(*) FROM lives WHERE tm >= t.k) AS BIGINT) AS at_risk,
         CAST((SELECT count(*) FROM lives WHERE tm = t.k AND ev) AS BIGINT) AS churned,
         CAST((SELECT count(*) FROM lives WHERE tm = t.k AND NOT ev) AS BIGINT) AS censored
  FROM (SELECT unnest(range(0, (SELECT max(tm) FROM lives) + 1)) AS k) t
)
""").replace("WITH ", f"""WITH lives AS (
  SELECT CASE WHEN f.first IS NOT NULL THEN greatest({mdiff_sql('a.signup_date', 'f.first')}, 0)
              ELSE {mdiff_sql('a.signup_date', _AS_OF)} END AS tm, f.first IS NOT NULL AS ev
  FROM ({CLEAN_ACCOUNTS_SQL}) a
  LEFT JOIN (SELECT account_id, min(churn_date) AS first FROM ({CLEAN_CHURN_EVENTS_SQL})
             WHERE churn_date <= {_AS_OF} GROUP BY 1) f ON f.account_id = a.account_id
  WHERE a.signup_date IS NOT NULL AND a.signup_date <= {_AS_OF}
), """, 1)

TRIAL_CONVERSION_BY_COHORT_SQL = with_steps(CLEAN_STEPS_SQL, f"""
SELECT cohort_month, CAST(count(*) AS BIGINT) AS trial_accounts,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted_accounts,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM (
  SELECT {month_start_sql('a.signup_date')} AS cohort_month,
         EXISTS (SELECT 1 FROM clean_subscriptions p WHERE p.account_id = a.account_id AND p.is_trial = FALSE
                 AND p.start_date >= t.first_trial) AS converted
  FROM clean_accounts a JOIN (SELECT account_id, min(start_date) AS first_trial FROM clean_subscriptions
                              WHERE is_trial GROUP BY 1) t ON t.account_id = a.account_id
) GROUP BY 1
""")

SUPPORT_RESOLUTION_BY_PRIORITY_SQL = with_steps(CLEAN_STEPS_SQL, f"""
SELECT priority, {month_start_sql('submitted_at')} AS month_start, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(closed_at) AS BIGINT) AS closed_tickets,
       CAST(count(*) FILTER (WHERE escalation_flag) AS BIGINT) AS escalated,
       CAST(quantile_cont(resolution_time_hours, 0.5) AS DOUBLE) AS median_resolution_hours,
       CAST(avg(first_response_time_minutes) AS DOUBLE) AS mean_first_response_minutes,
       CAST(avg(satisfaction_score) AS DOUBLE) AS mean_satisfaction
FROM clean_support_tickets GROUP BY 1, 2
""")

TOP_FEATURES_BY_TIER_SQL = with_steps(CLEAN_STEPS_SQL, """
SELECT plan_tier, CAST(feature_rank AS INTEGER) AS feature_rank, feature_name, total_usage_count FROM (
  SELECT plan_tier, feature_name, total_usage_count,
         row_number() OVER (PARTITION BY plan_tier ORDER BY total_usage_count DESC, feature_name) AS feature_rank
  FROM (SELECT s.plan_tier, u.feature_name, CAST(coalesce(sum(u.usage_count), 0) AS BIGINT) AS total_usage_count
        FROM clean_feature_usage u JOIN clean_subscriptions s ON s.subscription_id = u.subscription_id
        WHERE u.feature_name IS NOT NULL GROUP BY 1, 2)
) WHERE feature_rank <= 5
""")

REACTIVATED_ACCOUNTS_SQL = with_steps(CLEAN_STEPS_SQL, """
SELECT * FROM (
  SELECT account_id, CAST(count(*) AS BIGINT) AS churn_events,
         CAST(count(*) FILTER (WHERE is_reactivation) AS BIGINT) AS reactivation_events,
         min(churn_date) AS first_churn_date, max(churn_date) AS last_churn_date
  FROM clean_churn_events GROUP BY 1
) WHERE churn_events > 1 OR reactivation_events > 0
""")

REFUND_BY_REASON_SQL = with_steps(CLEAN_STEPS_SQL, """
SELECT reason_code, CAST(year(churn_date) AS INTEGER) AS churn_year, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE refund_amount_usd > 0) AS BIGINT) AS refunded_events,
       CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(20,2)) AS total_refund,
       CAST(avg(refund_amount_usd) AS DOUBLE) AS mean_refund
FROM clean_churn_events GROUP BY 1, 2
""")

FEEDBACK_TERM_COUNTS_SQL = with_steps(CLEAN_STEPS_SQL, """
SELECT reason_code, term, CAST(count(DISTINCT churn_event_id) AS BIGINT) AS events,
       CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT churn_event_id, reason_code,
             unnest(regexp_split_to_array(lower(feedback_text), '[^\\p{L}\\p{N}]+')) AS term
      FROM clean_churn_events WHERE feedback_text <> 'None')
WHERE term <> '' GROUP BY 1, 2
""")


def net_revenue_retention(revenue: DataFrame, months: int = 12) -> DataFrame:
    """Net and gross revenue retention of accounts paying ``months`` months earlier.

    For each month, the base is the accounts with MRR above 0 ``months``
    months before; NRR is their MRR now over their MRR then, GRR caps each
    account's current MRR at its earlier MRR.  Account MRR per month comes from
    the monthly revenue fact; the comparison is an equi-join on (account,
    month), not a window over an account's history.
    """
    per_month = revenue.filter(F.col("account_id").isNotNull()).groupBy(
        "account_id", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("period")
    ).agg(F.coalesce(F.sum("mrr_amount"), _zero(20)).alias("mrr"))
    base = per_month.filter(F.col("mrr") > 0).select(
        "account_id", F.add_months("period", months).alias("period"), F.col("mrr").alias("base_mrr")
    )
    periods = per_month.select("period").distinct()
    joined = base.join(periods, "period").join(per_month.hint("merge"), ["account_id", "period"], "left").withColumn(
        "mrr", F.coalesce("mrr", _zero(20))
    )
    agg = joined.groupBy("period").agg(
        F.count(F.lit(1)).alias("base_accounts"),
        F.sum("base_mrr").cast("decimal(30,2)").alias("base_mrr"),
        F.sum("mrr").cast("decimal(30,2)").alias("retained_mrr"),
        F.sum(F.least("mrr", "base_mrr")).cast("decimal(30,2)").alias("_capped"),
    )
    return agg.select(
        date_key("period").alias("date_key"),
        "base_accounts",
        "base_mrr",
        "retained_mrr",
        _ratio(F.col("retained_mrr"), F.col("base_mrr")).alias("net_revenue_retention"),
        _ratio(F.col("_capped"), F.col("base_mrr")).alias("gross_revenue_retention"),
    )


def churn_reason_mix_by_tier(accounts: DataFrame, churn: DataFrame) -> DataFrame:
    """Churn reasons of each account plan tier and churn stage, from each account's latest event."""
    latest = churn.groupBy("account_id").agg(
        F.max(F.struct("churn_date", "churn_event_id", "reason_code")).alias("_l")
    )
    rows = accounts.select("account_id", "signup_date", "account_plan_tier").join(latest, "account_id").select(
        "account_plan_tier",
        churn_category(month_diff(F.col("signup_date"), F.col("_l.churn_date"))).alias("churn_category"),
        F.col("_l.reason_code").alias("reason_code"),
    )
    counts = rows.filter(F.col("churn_category") != "Active").groupBy(
        "account_plan_tier", "churn_category", "reason_code"
    ).agg(F.count(F.lit(1)).alias("accounts"))
    group = Window.partitionBy("account_plan_tier", "churn_category")
    return counts.select(
        "account_plan_tier", "churn_category", "reason_code", "accounts",
        (F.col("accounts") / F.sum("accounts").over(group)).alias("share"),
    )


NET_REVENUE_RETENTION_SQL = with_steps(FACT_STEPS_SQL, """
SELECT CAST(strftime(b.m, '%Y%m%d') AS INTEGER) AS date_key, CAST(count(*) AS BIGINT) AS base_accounts,
       CAST(sum(b.mrr) AS DECIMAL(30,2)) AS base_mrr,
       CAST(sum(coalesce(c.mrr, 0)) AS DECIMAL(30,2)) AS retained_mrr,
       sum(coalesce(c.mrr, 0)) / sum(b.mrr) AS net_revenue_retention,
       sum(least(coalesce(c.mrr, 0), b.mrr)) / sum(b.mrr) AS gross_revenue_retention
FROM (SELECT account_id, CAST(p + INTERVAL 12 MONTH AS DATE) AS m, mrr FROM am WHERE mrr > 0) b
JOIN (SELECT DISTINCT p FROM am) k ON k.p = b.m
LEFT JOIN am c ON c.account_id = b.account_id AND c.p = b.m
GROUP BY b.m
""").replace("\nSELECT CAST(strftime(b.m", """,
am AS (SELECT account_id, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS p,
              coalesce(sum(mrr_amount), 0) AS mrr
       FROM fact_subscription_revenue WHERE account_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(strftime(b.m""", 1)

CHURN_REASON_MIX_BY_TIER_SQL = with_steps(CLEAN_STEPS_SQL, f"""
SELECT account_plan_tier, churn_category, reason_code, accounts,
       accounts / sum(accounts) OVER (PARTITION BY account_plan_tier, churn_category) AS share
FROM (
  SELECT account_plan_tier, churn_category, reason_code, CAST(count(*) AS BIGINT) AS accounts FROM (
    SELECT a.account_plan_tier,
           {_case_bands_sql(mdiff_sql('a.signup_date', 'l.churn_date'), CHURN_STAGE_BANDS, CHURN_STAGE_OVER,
                            CHURN_STAGE_NONE)} AS churn_category, l.reason_code
    FROM clean_accounts a JOIN (
      SELECT * FROM clean_churn_events
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id DESC) = 1
    ) l ON l.account_id = a.account_id
  ) WHERE churn_category <> 'Active' GROUP BY 1, 2, 3
)
""")
