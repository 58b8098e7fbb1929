"""What subscriptions cost over time: plan history and the revenue movements it explains.

Plan changes turn each subscription into periods of one plan, seat count and
price.  Revenue over time is kept as *steps*: one row per account and month in
which its monthly recurring revenue changes, holding the difference.  A year in
which nothing happens to an account costs no row, so the work follows the number
of changes, not accounts x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_diff, month_start
from churnlens.functions.parsing import normalise, parse_date, parse_int, parse_money, trim_spaces
from churnlens.operators.clean import CLEAN_STEPS_SQL, latest_version
from churnlens.settings import DEFAULT_AS_OF, as_date
from churnlens.sqltext import date_sql, int_sql, mdiff_sql, money_sql, month_start_sql, norm_sql, trim_sql, with_steps

_MONEY = "decimal(20,2)"


def clean_plan_changes(stg: DataFrame) -> DataFrame:
    """Typed plan changes, one row per change id: its latest version."""
    typed = stg.select(
        trim_spaces("change_id").alias("change_id"),
        trim_spaces("subscription_id").alias("subscription_id"),
        parse_date("changed_on").alias("changed_on"),
        trim_spaces("old_plan_tier").alias("old_plan_tier"),
        trim_spaces("new_plan_tier").alias("new_plan_tier"),
        parse_int("old_seats").alias("old_seats"),
        parse_int("new_seats").alias("new_seats"),
        parse_money("old_mrr_amount").alias("old_mrr_amount"),
        parse_money("new_mrr_amount").alias("new_mrr_amount"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
    ).filter(F.col("change_id") != "")
    latest = latest_version(typed, "change_id").drop("extracted_at")
    return latest.withColumns({c: normalise(c) for c in ("old_plan_tier", "new_plan_tier")})


def subscription_plan_history(subs: DataFrame, changes: DataFrame) -> DataFrame:
    """Plan, seats and price of each clean subscription, one row per period between changes.

    The periods of a subscription run from its start to its end without gap or
    overlap.  A change counts from the day it is dated, if that is after the start
    and not after the end; of several on one day the one with the greatest id
    counts.  Before the first change, its old values hold; without any change, the
    subscription's own.
    """
    # One change a day is chosen before anything is sorted, so a subscription never has more rows than days.
    daily = changes.filter(F.col("changed_on").isNotNull()).groupBy("subscription_id", "changed_on").agg(
        F.max(F.struct("change_id", *[f"{age}_{c}" for age in ("old", "new") for c in ("plan_tier", "seats", "mrr_amount")])).alias("c")
    )
    lives = subs.select("subscription_id", "account_id", "start_date", "end_date")
    values = lambda age: F.struct(*[F.col(f"c.{age}_{c}").alias(c) for c in ("plan_tier", "seats", "mrr_amount")])
    within = (F.col("changed_on") > F.col("start_date")) & (F.col("end_date").isNull() | (F.col("changed_on") <= F.col("end_date")))
    changed = daily.join(lives, "subscription_id").filter(within).select(
        "subscription_id", "account_id", "end_date", F.col("changed_on").alias("valid_from"), values("old").alias("before"), values("new").alias("plan")
    )
    own = F.struct("plan_tier", "seats", "mrr_amount")
    started = subs.select("subscription_id", "account_id", "end_date", F.col("start_date").alias("valid_from"), F.lit(None).cast(
        "struct<plan_tier:string,seats:int,mrr_amount:decimal(10,2)>").alias("before"), own.alias("plan"))
    order = Window.partitionBy("subscription_id").orderBy("valid_from")
    following = F.lead(F.struct("valid_from", "before")).over(order)
    periods = started.unionByName(changed).withColumn("next", following).withColumn("first", F.row_number().over(order) == 1)
    plan = F.when(F.col("first") & F.col("next").isNotNull(), F.col("next.before")).otherwise(F.col("plan"))
    return periods.select(
        "subscription_id",
        "valid_from",
        F.coalesce(F.date_sub("next.valid_from", 1), "end_date").alias("valid_to"),
        "account_id",
        plan.alias("held"),
    ).select("subscription_id", "valid_from", "valid_to", "account_id", "held.*")


def mrr_steps(history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``(account_id, month_start, step)``: by how much an account's MRR changes in a month, up to ``as_of``.

    A subscription counts from the month it starts through the month it ends.  In
    each month it costs what its last period beginning in or before that month
    says (NULL as 0).  Subscriptions without an account form one account.
    Every month in which a subscription starts has a row, even if the step is 0.
    """
    as_of = F.lit(as_date(as_of).replace(day=1))
    monthly = history.groupBy("subscription_id", month_start("valid_from").alias("month_start")).agg(
        F.max_by(F.struct("account_id", "valid_to", F.coalesce("mrr_amount", F.lit(0)).alias("mrr")), "valid_from").alias("p")
    )
    order = Window.partitionBy("subscription_id").orderBy("month_start")
    steps = monthly.select(
        F.col("p.account_id").alias("account_id"),
        "month_start",
        (F.col("p.mrr") - F.coalesce(F.lag("p.mrr").over(order), F.lit(0))).alias("step"),
        F.when(F.lead("month_start").over(order).isNull(), F.add_months(month_start("p.valid_to"), 1)).alias("gone"),
        F.col("p.mrr").alias("mrr"),
    )
    both = steps.select("account_id", F.inline(F.array(
        F.struct("month_start", F.col("step").cast(_MONEY).alias("step")),
        F.struct(F.col("gone").alias("month_start"), (-F.col("mrr")).cast(_MONEY).alias("step")),
    )))
    return both.filter(F.col("month_start") <= as_of).groupBy("account_id", "month_start").agg(F.sum("step").cast(_MONEY).alias("step"))


MOVEMENTS = ("new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")


def mrr_expansion_contraction(history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly recurring revenue from opening to closing, by what moved it.

    Every month: opening + new + reactivated + expansion - contraction - churned = closing.
    An account that pays again after a month without revenue is reactivated, not new.
    """
    steps = mrr_steps(history, as_of)
    order = Window.partitionBy("account_id").orderBy("month_start")
    after = F.sum("step").over(order)
    known = steps.withColumn("after", after).withColumn("before", F.col("after") - F.col("step"))
    known = known.withColumn("paid_earlier", F.coalesce(F.max(F.col("after") != 0).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)))
    before, after, step = F.col("before"), F.col("after"), F.col("step")
    kind = (
        F.when((before == 0) & ~F.col("paid_earlier"), "new_mrr").when(before == 0, "reactivated_mrr")
        .when(after == 0, "churned_mrr").when(step > 0, "expansion_mrr").otherwise("contraction_mrr")
    )
    moved = known.withColumn("kind", kind)
    zero = F.lit(0).cast(_MONEY)
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, -step if k in ("contraction_mrr", "churned_mrr") else step)), zero).alias(k) for k in MOVEMENTS]
    # From here on there is one row a month.
    months = moved.groupBy("month_start").agg(*sums, F.sum("step").alias("step"))
    last = F.lit(as_date(as_of).replace(day=1))
    grid = months.agg(F.min("month_start").alias("first")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month_start"))
    filled = grid.join(months, "month_start", "left").withColumn("one", F.lit(1))
    closing = F.sum(F.coalesce("step", zero)).over(Window.partitionBy("one").orderBy("month_start"))
    return filled.withColumn("closing", closing).select(
        "month_start",
        (F.col("closing") - F.coalesce("step", zero)).cast(_MONEY).alias("opening_mrr"),
        *[F.coalesce(k, zero).cast(_MONEY).alias(k) for k in MOVEMENTS],
        F.col("closing").cast(_MONEY).alias("closing_mrr"),
    )


def cohort_lifetime_revenue(accounts: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue of each signup cohort by months of age, summed up and per acquired account.

    An account's revenue in a month is its MRR then; what it paid before its
    signup month counts at age 0.  Accounts that never paid count in the size.
    """
    as_of = as_date(as_of)
    members = accounts.filter(F.col("signup_date") <= F.lit(as_of)).select("account_id", month_start("signup_date").alias("cohort_month"))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    steps = mrr_steps(history, as_of).join(members, "account_id").groupBy("cohort_month", "month_start").agg(F.sum("step").alias("step"))
    # From here on there is at most one row per cohort and month.
    first = steps.groupBy("cohort_month").agg(F.min("month_start").alias("first"))
    grid = sizes.join(first, "cohort_month", "left").select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.least("first", "cohort_month"), F.lit(as_of.replace(day=1)), F.expr("interval 1 month"))).alias("month_start"))
    by_month = Window.partitionBy("cohort_month").orderBy("month_start")
    monthly = grid.join(steps, ["cohort_month", "month_start"], "left").withColumn(
        "mrr", F.sum(F.coalesce("step", F.lit(0).cast(_MONEY))).over(by_month))
    age = F.greatest(month_diff("cohort_month", "month_start"), F.lit(0)).alias("age_months")
    revenue = monthly.groupBy("cohort_month", age, "cohort_size").agg(F.sum("mrr").cast(_MONEY).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("age_months")).cast(_MONEY)
    return revenue.withColumn("cumulative_revenue", total).select(
        "cohort_month", "age_months", "cohort_size", "revenue", "cumulative_revenue",
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).alias("revenue_per_account"),
    )


# ---- The same rules in plain SQL (see churnlens.sqltext), month by month instead of by steps. ----

_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

CLEAN_PLAN_CHANGES_BODY = f"""
SELECT change_id, subscription_id, changed_on, lower(old_plan_tier) AS old_plan_tier, lower(new_plan_tier) AS new_plan_tier,
       old_seats, new_seats, old_mrr_amount, new_mrr_amount
FROM (SELECT {trim_sql('change_id')} AS change_id, {trim_sql('subscription_id')} AS subscription_id, {date_sql('changed_on')} AS changed_on,
             {trim_sql('old_plan_tier')} AS old_plan_tier, {trim_sql('new_plan_tier')} AS new_plan_tier,
             {int_sql('old_seats')} AS old_seats, {int_sql('new_seats')} AS new_seats,
             {money_sql('old_mrr_amount')} AS old_mrr_amount, {money_sql('new_mrr_amount')} AS new_mrr_amount, extracted_at
      FROM stg_plan_changes)
WHERE change_id <> ''
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY extracted_at DESC, {', '.join(f'{c} DESC NULLS LAST' for c in (
    'subscription_id', 'changed_on', 'old_plan_tier', 'new_plan_tier', 'old_seats', 'new_seats', 'old_mrr_amount', 'new_mrr_amount'))}) = 1
"""

PLAN_HISTORY_BODY = """
SELECT s.subscription_id, s.start_date AS valid_from,
       coalesce(CAST((SELECT min(changed_on) FROM counting c WHERE c.subscription_id = s.subscription_id) - 1 AS DATE), s.end_date) AS valid_to,
       s.account_id,
       CASE WHEN f.change_id IS NULL THEN s.plan_tier ELSE f.old_plan_tier END AS plan_tier,
       CASE WHEN f.change_id IS NULL THEN s.seats ELSE f.old_seats END AS seats,
       CASE WHEN f.change_id IS NULL THEN s.mrr_amount ELSE f.old_mrr_amount END AS mrr_amount
FROM clean_subscriptions s
LEFT JOIN (SELECT * FROM counting QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_on) = 1) f
  ON f.subscription_id = s.subscription_id
UNION ALL
SELECT c.subscription_id, c.changed_on,
       coalesce(CAST((SELECT min(n.changed_on) FROM counting n WHERE n.subscription_id = c.subscription_id AND n.changed_on > c.changed_on) - 1 AS DATE),
                c.end_date),
       c.account_id, c.new_plan_tier, c.new_seats, c.new_mrr_amount
FROM counting c
"""

PLAN_HISTORY_STEPS_SQL = CLEAN_STEPS_SQL + [
    ("clean_plan_changes", CLEAN_PLAN_CHANGES_BODY),
    ("counting", """
SELECT c.*, s.account_id, s.end_date FROM clean_plan_changes c JOIN clean_subscriptions s ON s.subscription_id = c.subscription_id
WHERE c.changed_on > s.start_date AND (s.end_date IS NULL OR c.changed_on <= s.end_date)
QUALIFY row_number() OVER (PARTITION BY c.subscription_id, c.changed_on ORDER BY c.change_id DESC) = 1"""),
    ("plan_history", PLAN_HISTORY_BODY),
]

ACCOUNT_MRR_STEPS_SQL = PLAN_HISTORY_STEPS_SQL + [
    ("account_mrr", f"""
SELECT s.account_id, m.month_start, CAST(sum(coalesce(h.mrr_amount, 0)) AS DECIMAL(20,2)) AS mrr
FROM clean_subscriptions s,
     LATERAL (SELECT CAST(unnest(generate_series({month_start_sql('s.start_date')},
                                                 least({month_start_sql('coalesce(s.end_date, ' + _AS_OF + ')')}, {month_start_sql(_AS_OF)}),
                                                 INTERVAL 1 MONTH)) AS DATE) AS month_start) m,
     LATERAL (SELECT p.mrr_amount FROM plan_history p
              WHERE p.subscription_id = s.subscription_id AND {month_start_sql('p.valid_from')} <= m.month_start
              ORDER BY p.valid_from DESC LIMIT 1) h
GROUP BY ALL"""),
]

SUBSCRIPTION_PLAN_HISTORY_SQL = with_steps(PLAN_HISTORY_STEPS_SQL, "SELECT * FROM plan_history")

MRR_EXPANSION_CONTRACTION_SQL = with_steps(ACCOUNT_MRR_STEPS_SQL + [
    ("months", f"SELECT CAST(unnest(generate_series((SELECT min(month_start) FROM account_mrr), {month_start_sql(_AS_OF)}, INTERVAL 1 MONTH)) AS DATE) AS month_start"),
    ("grid", """
SELECT a.account_id, m.month_start, coalesce(r.mrr, 0) AS mrr
FROM (SELECT DISTINCT account_id FROM account_mrr) a CROSS JOIN months m
LEFT JOIN account_mrr r ON r.account_id IS NOT DISTINCT FROM a.account_id AND r.month_start = m.month_start"""),
    ("moves", """
SELECT *, coalesce(lag(mrr) OVER w, 0) AS prev,
       coalesce(bool_or(mrr <> 0) OVER (PARTITION BY account_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS paid
FROM grid WINDOW w AS (PARTITION BY account_id ORDER BY month_start)"""),
], """
SELECT month_start, CAST(sum(prev) AS DECIMAL(20,2)) AS opening_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE prev = 0 AND NOT paid), 0) AS DECIMAL(20,2)) AS new_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE prev = 0 AND paid), 0) AS DECIMAL(20,2)) AS reactivated_mrr,
       CAST(coalesce(sum(mrr - prev) FILTER (WHERE prev <> 0 AND mrr <> 0 AND mrr > prev), 0) AS DECIMAL(20,2)) AS expansion_mrr,
       CAST(coalesce(sum(prev - mrr) FILTER (WHERE prev <> 0 AND mrr <> 0 AND mrr < prev), 0) AS DECIMAL(20,2)) AS contraction_mrr,
       CAST(coalesce(sum(prev) FILTER (WHERE prev <> 0 AND mrr = 0), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(sum(mrr) AS DECIMAL(20,2)) AS closing_mrr
FROM moves GROUP BY month_start
""")

COHORT_LIFETIME_REVENUE_SQL = with_steps(ACCOUNT_MRR_STEPS_SQL + [
    ("members", f"SELECT account_id, {month_start_sql('signup_date')} AS cohort_month FROM clean_accounts WHERE signup_date <= {_AS_OF}"),
    ("ages", f"""
SELECT cohort_month, unnest(range(0, {mdiff_sql('cohort_month', _AS_OF)} + 1)) AS age, n
FROM (SELECT cohort_month, count(*) AS n FROM members GROUP BY 1)"""),
    ("paid", f"""
SELECT m.cohort_month, greatest({mdiff_sql('m.cohort_month', 'r.month_start')}, 0) AS age, sum(r.mrr) AS revenue
FROM members m JOIN account_mrr r ON r.account_id = m.account_id GROUP BY ALL"""),
], """
SELECT a.cohort_month, CAST(a.age AS INTEGER) AS age_months, CAST(a.n AS BIGINT) AS cohort_size,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST((SELECT coalesce(sum(q.revenue), 0) FROM paid q WHERE q.cohort_month = a.cohort_month AND q.age <= a.age) AS DECIMAL(20,2)) AS cumulative_revenue,
       CAST((SELECT coalesce(sum(q.revenue), 0) FROM paid q WHERE q.cohort_month = a.cohort_month AND q.age <= a.age) AS DOUBLE) / a.n AS revenue_per_account
FROM ages a LEFT JOIN paid p ON p.cohort_month = a.cohort_month AND p.age = a.age
""")
