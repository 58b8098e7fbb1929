"""Risk signs as they stood at many past dates, set against the churn that followed.

Every evaluation date is the first day of a month.  A *case* is an account that
had signed up and not churned before such a date.  What was known at each date is
found in one pass over the data: a risk signal is reduced to the day on which it
turned, and a day of usage is dealt only to the few dates whose windows hold it.
Nothing is scanned again per date, and nothing dated later can change a case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_start
from churnlens.operators.customer360 import (
    HIGH_PRIORITIES,
    RISK_BAND_DEFAULT,
    RISK_BANDS,
    RISK_HIGH_PRIORITY_MIN_TICKETS,
    RISK_HIGH_PRIORITY_POINTS,
    RISK_NO_EARLY_USAGE_POINTS,
    RISK_TICKET_VOLUME_ABOVE,
    RISK_TICKET_VOLUME_POINTS,
    first_feature_use,
    risk_level,
    risk_score,
)
from churnlens.operators.plan_history import PLAN_HISTORY_STEPS_SQL
from churnlens.settings import DEFAULT_AS_OF, DEFAULT_CALENDAR, as_date
from churnlens.sqltext import with_steps

#: Days after an evaluation date in which churn is looked for.
DEFAULT_HORIZON = 90

SIGNS = ("no_usage", "usage_halved", "escalation", "low_satisfaction", "downgrade")


def _firsts_of_months(low: Column, high: Column) -> Column:
    """The first days of months from ``low`` to ``high``; an empty array if there is none or a bound is NULL."""
    first = F.when(low == month_start(low), low).otherwise(F.add_months(month_start(low), 1))
    return F.when(first <= high, F.sequence(first, month_start(high), F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))


def evaluation_cases(accounts: DataFrame, churn: DataFrame, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``(account_id, signup_date, month_start, churned)``: each account at each date at which it was at risk.

    It had signed up before the date and not churned before it; ``churned`` tells
    whether it did within ``horizon`` days from the date on.  Dates whose horizon
    ends after ``as_of`` have no known outcome and are left out.
    """
    start, end = (F.lit(as_date(d)) for d in calendar)
    last = F.least(end, F.date_sub(F.lit(as_date(as_of)), horizon - 1))
    first_churn = churn.groupBy("account_id").agg(F.min("churn_date").alias("churn_date"))
    dates = _firsts_of_months(F.greatest(F.date_add("signup_date", 1), start), F.least(last, "churn_date"))
    return (
        accounts.filter(F.col("signup_date").isNotNull()).select("account_id", "signup_date").join(first_churn, "account_id", "left")
        .select("account_id", "signup_date", "churn_date", F.explode(dates).alias("month_start"))
        .select("account_id", "signup_date", "month_start",
                F.coalesce(F.col("churn_date") < F.date_add("month_start", horizon), F.lit(False)).alias("churned"))
    )


def _turning_days(accounts: DataFrame, subs: DataFrame, usage: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per account, the days from whose morrow on it counts as an early user, as urgent and as noisy."""
    early = (
        first_feature_use(subs, usage).groupBy("account_id").agg(F.min("first_use").alias("used"))
        .join(accounts.select("account_id", "signup_date"), "account_id")
        .select("account_id", F.when(F.col("used") <= F.date_add("signup_date", 30), F.col("used")).alias("used_on"))
    )
    # Counted per day first, so the running sums of one account span days, not tickets.
    daily = tickets.filter(F.col("account_id").isNotNull()).groupBy("account_id", "submitted_at").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias("high"))
    so_far = Window.partitionBy("account_id").orderBy("submitted_at")
    load = daily.select("account_id", "submitted_at", F.sum("n").over(so_far).alias("n"), F.sum("high").over(so_far).alias("high"))
    turned = load.groupBy("account_id").agg(
        F.min(F.when(F.col("high") >= RISK_HIGH_PRIORITY_MIN_TICKETS, F.col("submitted_at"))).alias("urgent_on"),
        F.min(F.when(F.col("n") > RISK_TICKET_VOLUME_ABOVE, F.col("submitted_at"))).alias("noisy_on"),
    )
    return early.join(turned, "account_id", "full")


def risk_score_backtest(
    accounts: DataFrame, subs: DataFrame, churn: DataFrame, usage: DataFrame, tickets: DataFrame,
    as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR, horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Churn within ``horizon`` days per risk level as it stood at the start of each month.

    ``lift`` is a level's churn rate over that of all accounts at risk then, NULL
    when none of them churned.
    """
    cases = evaluation_cases(accounts, churn, as_of, calendar, horizon).join(_turning_days(accounts, subs, usage, tickets), "account_id", "left")
    before = lambda day: F.coalesce(F.col(day) < F.col("month_start"), F.lit(False))
    score = risk_score(
        ~before("used_on"),
        F.when(before("urgent_on"), RISK_HIGH_PRIORITY_MIN_TICKETS).otherwise(0),
        F.when(before("noisy_on"), RISK_TICKET_VOLUME_ABOVE + 1).otherwise(0),
    )
    levels = cases.groupBy("month_start", risk_level(score).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("churned").alias("churned_accounts"))
    # One row per month and level is left: the window is tiny.
    month = Window.partitionBy("month_start")
    rate = F.col("churned_accounts") / F.col("accounts")
    overall = F.sum("churned_accounts").over(month) / F.sum("accounts").over(month)
    return levels.select(
        "month_start", "risk_level", "accounts", "churned_accounts", rate.alias("churn_rate"),
        F.when(overall > 0, rate / overall).alias("lift"),
    )


def _in_window(df: DataFrame, day: str, days: int) -> DataFrame:
    """Each row of ``df`` once for every evaluation date that is 1 to ``days`` days after ``day``."""
    return df.withColumn("month_start", F.explode(_firsts_of_months(F.date_add(day, 1), F.date_add(day, days))))


def warning_signs(subs: DataFrame, usage: DataFrame, tickets: DataFrame, history: DataFrame) -> DataFrame:
    """What is known of accounts at the start of each month: recent usage, tickets and downgrades.

    Columns ``used`` and ``used_before`` sum the use of the last 30 days and of the
    30 before them, ``records`` counts usage records of the last 30; the other signs are
    counts over the last 90 days.  Account months with none of this have no row.
    """
    owners = subs.filter(F.col("account_id").isNotNull()).select("subscription_id", "account_id")
    daily = usage.groupBy("subscription_id", "usage_date").agg(F.count(F.lit(1)).alias("n"), F.sum("usage_count").alias("use"))
    recent = F.datediff("month_start", "usage_date") <= 30
    used = _in_window(daily.join(owners, "subscription_id"), "usage_date", 60).select(
        "account_id", "month_start",
        F.when(recent, F.col("n")).otherwise(0).alias("records"),
        F.when(recent, F.coalesce("use", F.lit(0))).otherwise(0).alias("used"),
        F.when(recent, 0).otherwise(F.coalesce("use", F.lit(0))).alias("used_before"),
    )
    marked = tickets.select("account_id", "submitted_at", F.coalesce("escalation_flag", F.lit(False)).cast("int").alias("escalation"),
                            F.coalesce(F.col("satisfaction_score") <= 2, F.lit(False)).cast("int").alias("low_satisfaction"))
    marked = marked.filter("account_id IS NOT NULL AND escalation + low_satisfaction > 0").groupBy("account_id", "submitted_at").agg(
        F.max("escalation").alias("escalation"), F.max("low_satisfaction").alias("low_satisfaction"))
    before = F.lag("mrr_amount").over(Window.partitionBy("subscription_id").orderBy("valid_from"))
    cheaper = history.withColumn("before", before).filter("mrr_amount < before AND account_id IS NOT NULL").select(
        "account_id", "valid_from", F.lit(1).alias("downgrade")).distinct()
    parts = used.unionByName(_in_window(marked, "submitted_at", 90).drop("submitted_at"), allowMissingColumns=True)
    parts = parts.unionByName(_in_window(cheaper, "valid_from", 90).drop("valid_from"), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts.columns if c not in ("account_id", "month_start")]
    return parts.groupBy("account_id", "month_start").agg(*sums)


def risk_flag_screening(
    accounts: DataFrame, subs: DataFrame, churn: DataFrame, usage: DataFrame, tickets: DataFrame, history: DataFrame,
    as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR, horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """How often accounts that showed a warning sign at the start of a month churned within ``horizon`` days.

    Always one row per sign.  ``recall`` is the share of all churned cases that
    showed it, ``lift`` its churn rate over that of all cases; both, and the
    rate, are NULL where they would divide by zero.
    """
    cases = evaluation_cases(accounts, churn, as_of, calendar, horizon)
    known = cases.join(warning_signs(subs, usage, tickets, history), ["account_id", "month_start"], "left")
    value = lambda c: F.coalesce(c, F.lit(0))
    shown = {
        "no_usage": value("records") == 0,
        "usage_halved": 2 * value("used") < value("used_before"),
        **{sign: value(sign) > 0 for sign in ("escalation", "low_satisfaction", "downgrade")},
    }
    # Everything is counted in one aggregation to a single row, which then becomes one row per sign.
    counts = [c for s in SIGNS for c in (F.count_if(shown[s]).alias(f"{s}_n"), F.count_if(shown[s] & F.col("churned")).alias(f"{s}_churned"))]
    total = known.agg(F.count(F.lit(1)).alias("all_n"), F.count_if("churned").alias("all_churned"), *counts)
    rows = total.select("all_n", "all_churned", F.inline(F.array(*[
        F.struct(F.lit(s).alias("sign"), F.col(f"{s}_n").alias("cases"), F.col(f"{s}_churned").alias("churned_cases")) for s in SIGNS])))
    share = lambda part, whole: F.when(F.col(whole) != 0, F.col(part) / F.col(whole))
    rate = share("churned_cases", "cases")
    return rows.select(
        "sign", "cases", "churned_cases", rate.alias("churn_rate"), share("churned_cases", "all_churned").alias("recall"),
        F.when(F.col("all_churned") != 0, rate / share("all_churned", "all_n")).alias("lift"),
    )


# ---- The same rules in plain SQL (see churnlens.sqltext), each date looked at on its own. ----

_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

CASES_STEPS_SQL = PLAN_HISTORY_STEPS_SQL + [
    ("dates", f"""
SELECT CAST(unnest(generate_series(DATE '{DEFAULT_CALENDAR[0]}', DATE '{DEFAULT_CALENDAR[1]}', INTERVAL 1 MONTH)) AS DATE) AS d"""),
    ("cases", f"""
SELECT a.account_id, a.signup_date, d.d,
       EXISTS (SELECT 1 FROM clean_churn_events c WHERE c.account_id = a.account_id
               AND c.churn_date BETWEEN d.d AND CAST(d.d + {DEFAULT_HORIZON - 1} AS DATE)) AS churned
FROM clean_accounts a JOIN dates d ON a.signup_date < d.d
WHERE CAST(d.d + {DEFAULT_HORIZON - 1} AS DATE) <= {_AS_OF}
  AND NOT EXISTS (SELECT 1 FROM clean_churn_events c WHERE c.account_id = a.account_id AND c.churn_date < d.d)"""),
    ("account_usage", """
SELECT s.account_id, u.usage_date, u.feature_name, u.usage_count
FROM clean_feature_usage u JOIN clean_subscriptions s ON s.subscription_id = u.subscription_id"""),
]

_LEVEL_SQL = " ".join(f"WHEN score >= {low} THEN '{label}'" for low, label in RISK_BANDS)

RISK_SCORE_BACKTEST_SQL = with_steps(CASES_STEPS_SQL + [
    ("scored", f"""
SELECT k.*,
       CASE WHEN EXISTS (SELECT 1 FROM account_usage u WHERE u.account_id = k.account_id AND u.feature_name IS NOT NULL
                         AND u.usage_date < k.d AND u.usage_date <= k.signup_date + 30) THEN 0 ELSE {RISK_NO_EARLY_USAGE_POINTS} END
     + CASE WHEN (SELECT count(*) FROM clean_support_tickets t WHERE t.account_id = k.account_id AND t.submitted_at < k.d
                  AND t.priority IN ('high', 'urgent')) >= {RISK_HIGH_PRIORITY_MIN_TICKETS} THEN {RISK_HIGH_PRIORITY_POINTS} ELSE 0 END
     + CASE WHEN (SELECT count(*) FROM clean_support_tickets t WHERE t.account_id = k.account_id AND t.submitted_at < k.d)
                 > {RISK_TICKET_VOLUME_ABOVE} THEN {RISK_TICKET_VOLUME_POINTS} ELSE 0 END AS score
FROM cases k"""),
    ("levels", f"""
SELECT d, CASE {_LEVEL_SQL} ELSE '{RISK_BAND_DEFAULT}' END AS risk_level, count(*) AS n, count(*) FILTER (WHERE churned) AS c FROM scored GROUP BY ALL"""),
], """
SELECT d AS month_start, risk_level, CAST(n AS BIGINT) AS accounts, CAST(c AS BIGINT) AS churned_accounts, c / n AS churn_rate,
       CASE WHEN sum(c) OVER w > 0 THEN (c / n) / (sum(c) OVER w / sum(n) OVER w) END AS lift
FROM levels WINDOW w AS (PARTITION BY d)
""")

RISK_FLAG_SCREENING_SQL = with_steps(CASES_STEPS_SQL + [
    ("cheaper", """
SELECT * FROM (SELECT account_id, valid_from, mrr_amount, lag(mrr_amount) OVER (PARTITION BY subscription_id ORDER BY valid_from) AS before
               FROM plan_history) WHERE mrr_amount < before"""),
    ("flags", """
SELECT k.churned,
       NOT EXISTS (SELECT 1 FROM account_usage u WHERE u.account_id = k.account_id AND u.usage_date BETWEEN k.d - 30 AND k.d - 1) AS no_usage,
       (SELECT coalesce(sum(u.usage_count), 0) FROM account_usage u WHERE u.account_id = k.account_id AND u.usage_date BETWEEN k.d - 30 AND k.d - 1)
         < 0.5 * (SELECT coalesce(sum(u.usage_count), 0) FROM account_usage u
                  WHERE u.account_id = k.account_id AND u.usage_date BETWEEN k.d - 60 AND k.d - 31) AS usage_halved,
       EXISTS (SELECT 1 FROM clean_support_tickets t WHERE t.account_id = k.account_id AND t.escalation_flag
               AND t.submitted_at BETWEEN k.d - 90 AND k.d - 1) AS escalation,
       EXISTS (SELECT 1 FROM clean_support_tickets t WHERE t.account_id = k.account_id AND t.satisfaction_score <= 2
               AND t.submitted_at BETWEEN k.d - 90 AND k.d - 1) AS low_satisfaction,
       EXISTS (SELECT 1 FROM cheaper p WHERE p.account_id = k.account_id AND p.valid_from BETWEEN k.d - 90 AND k.d - 1) AS downgrade
FROM cases k"""),
    ("counted", "\nUNION ALL ".join(
        f"SELECT '{s}' AS sign, count(*) FILTER (WHERE {s}) AS n, count(*) FILTER (WHERE {s} AND churned) AS c, "
        "count(*) AS all_n, count(*) FILTER (WHERE churned) AS all_c FROM flags" for s in SIGNS)),
], """
SELECT sign, CAST(n AS BIGINT) AS cases, CAST(c AS BIGINT) AS churned_cases, c / nullif(n, 0) AS churn_rate,
       c / nullif(all_c, 0) AS recall, (c / nullif(n, 0)) / nullif(all_c / nullif(all_n, 0), 0) AS lift
FROM counted
""")
