"""Facts of the star schema.

Plan choices that keep these facts cheap at scale:

* The calendar is a pair of bounds, so "dated inside the calendar" is a range
  filter that Parquet can push down, never a join with a date table.
  ``date_key`` is computed from the date (yyyyMMdd).
* Monthly grids (account x month) are generated per account with
  ``explode(sequence(...))``: no cross join, and the grid is born partitioned
  like the account table.
* "Which subscription covers this date or month" is an equi-join on
  (account_id, month) against subscriptions expanded to the months they cover
  inside the calendar, so candidates are only the subscriptions of that month,
  never all pairs of an account.
* Usage is aggregated to (subscription, feature, day) or (subscription, month)
  before any join, so a subscription owning a large share of usage is combined
  map-side.
* Sides with a row per account, subscription or month of one are merged, never
  broadcast: Spark estimates them by their compressed files and does not count
  the months that they are expanded to, so the driver would have to build tables
  many times larger than estimated, several at once in a refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import date_key, hour_boundaries, month_diff, month_start
from churnlens.operators.dimensions import DIM_STEPS_SQL, calendar_months
from churnlens.settings import DEFAULT_AS_OF, DEFAULT_CALENDAR, OPEN_END, as_date
from churnlens.sqltext import date_key_sql, mdiff_sql, month_start_sql, with_steps

# Health score: 100 without tickets, else by average satisfaction (minimum, score), highest first.
HEALTH_NO_TICKETS = 100
HEALTH_BANDS = [(4, 80), (3, 60), (2, 40)]
HEALTH_FLOOR = 20


def _month_step() -> Column:
    return F.expr("interval 1 month")


def _in_calendar(c: Column, calendar) -> Column:
    start, end = (as_date(d) for d in calendar)
    return c.between(F.lit(start), F.lit(end))


def _join_grid(grid: DataFrame, *sides: DataFrame) -> DataFrame:
    """``grid`` with the columns of ``sides``, each of which has at most a row per account and month."""
    for side in sides:
        grid = grid.join(side.hint("merge"), ["account_id", "period"], "left")
    return grid


def _year_month(df: DataFrame, month_col: str) -> DataFrame:
    return df.withColumn("year", F.year(month_col)).withColumn("month", F.month(month_col))


def covered_months(subs: DataFrame, first_month, last_month) -> DataFrame:
    """One row per subscription and month start it covers between two month starts.

    A subscription covers a month when its start month <= month <= its end
    month (an open end covers every month up to ``last_month``).
    """
    lo = F.greatest(month_start("start_date"), F.lit(first_month))
    hi = F.least(F.coalesce(month_start("end_date"), F.lit(last_month)), F.lit(last_month))
    return subs.withColumn(
        "period", F.explode(F.when(lo <= hi, F.sequence(lo, hi, _month_step())).otherwise(F.array().cast("array<date>")))
    )


# ---------------------------------------------------------------------------
# F1 revenue
# ---------------------------------------------------------------------------

def fact_subscription_revenue(
    subs: DataFrame, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR, months: str = "all"
) -> DataFrame:
    """One row per subscription per month it runs, inside the calendar.

    A subscription runs from its start month through the earlier of its end
    month and the ``as_of`` month.  MRR is constant per subscription, so the
    previous month's MRR is the subscription's own MRR whenever the previous
    month has a row; no window is needed.  ``months="first"`` keeps only the
    start month.
    """
    first, last = calendar_months(calendar)
    as_of_m = as_date(as_of).replace(day=1)
    start_m = month_start("start_date")
    end_m = F.least(F.coalesce(month_start("end_date"), F.lit(as_of_m)), F.lit(as_of_m))
    if months == "first":
        end_m = start_m
    elif months != "all":
        raise ValueError(f"unknown months option {months!r}")
    lo = F.greatest(start_m, F.lit(first))
    hi = F.least(end_m, F.lit(last))
    rows = subs.withColumn("_first_row", lo).withColumn(
        "period", F.explode(F.when(lo <= hi, F.sequence(lo, hi, _month_step())).otherwise(F.array().cast("array<date>")))
    )
    has_prev = F.col("period") > F.col("_first_row")
    prev = F.when(has_prev, F.col("mrr_amount"))
    return rows.select(
        "subscription_id",
        "account_id",
        date_key("period").alias("date_key"),
        "mrr_amount",
        "arr_amount",
        "billing_frequency",
        "is_active_subscription",
        "seats",
        "plan_tier",
        month_diff("start_date", "period").alias("months_since_start"),
        F.when(F.col("period") == month_start("start_date"), 1).otherwise(0).alias("is_first_month"),
        prev.alias("prev_month_mrr"),
        (F.col("mrr_amount") - prev).cast("decimal(11,2)").alias("mrr_change"),
    )


# ---------------------------------------------------------------------------
# F2 churn events
# ---------------------------------------------------------------------------

def fact_churn_events(
    churn: DataFrame,
    accounts: DataFrame,
    subs: DataFrame,
    reasons: DataFrame,
    calendar=DEFAULT_CALENDAR,
    attribution: str = "latest",
) -> DataFrame:
    """One row per in-calendar churn event with tenure and the covering subscription.

    A subscription of the same account covers the event when start_date <=
    churn_date <= end_date (open end: 2099-12-31).  Of several, the latest
    start, then the greatest id, is taken (``attribution="latest"``);
    ``attribution="all"`` returns one row per covering subscription.
    """
    events = churn.filter(_in_calendar(F.col("churn_date"), calendar)).withColumn(
        "period", month_start("churn_date")
    )
    first, last = calendar_months((calendar[0], calendar[1]))
    cal_first = as_date(calendar[0]).replace(day=1)
    sub_months = covered_months(
        subs.filter(F.col("account_id").isNotNull()).select(
            "account_id", "subscription_id", "start_date", "end_date", "plan_tier", "mrr_amount", "seats"
        ),
        cal_first,
        last,
    )
    candidates = events.select("churn_event_id", "account_id", "churn_date", "period").join(
        sub_months, ["account_id", "period"]
    ).filter(
        (F.col("start_date") <= F.col("churn_date"))
        & (F.col("churn_date") <= F.coalesce(F.col("end_date"), F.lit(OPEN_END)))
    )
    if attribution == "latest":
        chosen = candidates.groupBy("churn_event_id").agg(
            F.max(F.struct("start_date", "subscription_id", "plan_tier", "mrr_amount", "seats")).alias("_s")
        ).select(
            "churn_event_id",
            F.col("_s.subscription_id").alias("subscription_id"),
            F.col("_s.plan_tier").alias("plan_at_churn"),
            F.col("_s.mrr_amount").alias("mrr_at_churn"),
            F.col("_s.seats").alias("seats_at_churn"),
        )
    elif attribution == "all":
        chosen = candidates.select(
            "churn_event_id",
            "subscription_id",
            F.col("plan_tier").alias("plan_at_churn"),
            F.col("mrr_amount").alias("mrr_at_churn"),
            F.col("seats").alias("seats_at_churn"),
        )
    else:
        raise ValueError(f"unknown attribution {attribution!r}")
    signup = accounts.select("account_id", "signup_date")
    out = (
        events.join(signup.hint("merge"), "account_id", "left")
        .join(reasons, "reason_code", "left")
        .join(chosen.hint("merge"), "churn_event_id", "left")
    )
    return out.select(
        "churn_event_id",
        "account_id",
        "subscription_id",
        date_key("churn_date").alias("date_key"),
        "reason_key",
        "refund_amount_usd",
        "is_reactivation",
        F.datediff("churn_date", "signup_date").alias("days_to_churn"),
        month_diff("signup_date", "churn_date").alias("months_to_churn"),
        "plan_at_churn",
        "mrr_at_churn",
        "seats_at_churn",
    )


# ---------------------------------------------------------------------------
# F3 usage
# ---------------------------------------------------------------------------

def fact_feature_usage(usage: DataFrame, features: DataFrame, calendar=DEFAULT_CALENDAR, grain: str = "day"):
    """Usage summed per subscription, feature and day, inside the calendar.

    The sum runs first on (subscription, feature name, beta flag, day); the
    feature key is attached afterwards, one-to-one, with a NULL flag matching
    the NULL-flag pair.  ``grain="event"`` keeps one row per usage record.
    """
    kept = usage.filter(F.col("feature_name").isNotNull() & _in_calendar(F.col("usage_date"), calendar))
    keys = features.select(
        F.col("feature_key"), F.col("feature_name").alias("_fn"), F.col("is_beta_feature").alias("_fb")
    )
    on = (F.col("feature_name") == F.col("_fn")) & F.col("is_beta_feature").eqNullSafe(F.col("_fb"))
    if grain == "event":
        rows = kept.join(keys, on).select(
            "subscription_id", "feature_key", date_key("usage_date").alias("date_key"),
            F.col("usage_count").cast("bigint").alias("usage_count"),
            F.col("usage_duration_secs").cast("bigint").alias("usage_duration_secs"),
            F.col("error_count").cast("bigint").alias("error_count"),
        )
        return rows
    if grain != "day":
        raise ValueError(f"unknown grain {grain!r}")
    daily = kept.groupBy("subscription_id", "feature_name", "is_beta_feature", "usage_date").agg(
        F.sum("usage_count").alias("usage_count"),
        F.sum("usage_duration_secs").alias("usage_duration_secs"),
        F.sum("error_count").alias("error_count"),
    )
    return daily.join(keys, on).select(
        "subscription_id",
        "feature_key",
        date_key("usage_date").alias("date_key"),
        F.col("usage_count").cast("bigint").alias("usage_count"),
        F.col("usage_duration_secs").cast("bigint").alias("usage_duration_secs"),
        F.col("error_count").cast("bigint").alias("error_count"),
    )


# ---------------------------------------------------------------------------
# F4 tickets
# ---------------------------------------------------------------------------

def fact_support_interactions(tickets: DataFrame, calendar=DEFAULT_CALENDAR) -> DataFrame:
    """One row per ticket submitted inside the calendar.

    ``resolution_time_hours_actual`` counts whole hours from midnight of the
    submit day to the closing time truncated to the hour; ``resolved_within_24h``
    reads the hours reported by agents (NULL counts as not resolved).
    """
    kept = tickets.filter(_in_calendar(F.col("submitted_at"), calendar))
    return kept.select(
        "ticket_id",
        "account_id",
        date_key("submitted_at").alias("date_key"),
        "resolution_time_hours",
        "satisfaction_score",
        "priority",
        "escalation_flag",
        F.when(F.dayofweek("submitted_at").isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        hour_boundaries(F.col("submitted_at"), F.col("closed_at")).cast("bigint").alias("resolution_time_hours_actual"),
        F.when(F.col("resolution_time_hours") < 24, 1).otherwise(0).alias("resolved_within_24h"),
    )


# ---------------------------------------------------------------------------
# F5 account snapshot
# ---------------------------------------------------------------------------

def account_month_grid(accounts: DataFrame, first_month, last_month) -> DataFrame:
    """Every account in every month start from ``first_month`` to ``last_month``."""
    months = F.sequence(F.lit(first_month), F.lit(last_month), _month_step())
    if first_month > last_month:
        months = F.array().cast("array<date>")
    return accounts.select("account_id", "signup_date", F.explode(months).alias("period"))


def _expand_days(df: DataFrame, last_day: Column) -> DataFrame:
    """Repeat each monthly row on every day of its month up to ``last_day`` (legacy daily grain)."""
    end = F.least(F.last_day("period"), last_day)
    return df.withColumn("day", F.explode(F.sequence(F.col("period"), end, F.expr("interval 1 day"))))


def fact_account_monthly(
    accounts: DataFrame,
    subs: DataFrame,
    churn: DataFrame,
    as_of=DEFAULT_AS_OF,
    calendar=DEFAULT_CALENDAR,
    open_only: bool = False,
    grain: str = "month",
) -> DataFrame:
    """Every account in every calendar month up to ``as_of``, with its covering subscription.

    ``open_only=True`` considers only subscriptions without an end date.
    ``grain="day"`` repeats each month's values on every day up to ``as_of``
    (``date_key`` is the day and ``is_new_account_month`` is 1 only on the 1st).
    """
    first, last = calendar_months(calendar, last_day=as_of)
    grid = account_month_grid(accounts, first, last)
    eligible = subs.filter(F.col("account_id").isNotNull())
    if open_only:
        eligible = eligible.filter(F.col("end_date").isNull())
    covering = (
        covered_months(eligible.select("account_id", "subscription_id", "start_date", "end_date", "seats", "plan_tier"),
                       first, last)
        .groupBy("account_id", "period")
        .agg(F.max(F.struct("start_date", "subscription_id", "seats", "plan_tier")).alias("_s"))
    )
    churn_months = (
        churn.filter(F.col("account_id").isNotNull())
        .select("account_id", month_start("churn_date").alias("period"))
        .distinct()
        .withColumn("_churned", F.lit(1))
    )
    out = _join_grid(grid, covering, churn_months)
    day = F.col("period")
    if grain == "day":
        out = _expand_days(out, F.least(F.lit(as_date(as_of)), F.lit(as_date(calendar[1]))))
        day = F.col("day")
    elif grain != "month":
        raise ValueError(f"unknown grain {grain!r}")
    return out.select(
        "account_id",
        date_key(day).alias("date_key"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.when(F.col("_s").isNotNull(), 1).otherwise(0).alias("has_active_subscription"),
        F.col("_s.seats").alias("current_seats"),
        F.col("_s.plan_tier").alias("current_plan_tier"),
        month_diff("signup_date", "period").alias("account_tenure_months"),
        F.when(day == month_start("signup_date"), 1).otherwise(0).alias("is_new_account_month"),
        F.coalesce(F.col("_churned"), F.lit(0)).alias("churned_this_month"),
    )


# ---------------------------------------------------------------------------
# F6 adoption
# ---------------------------------------------------------------------------

def fact_feature_adoption(
    usage: DataFrame, subs: DataFrame, accounts: DataFrame, calendar=DEFAULT_CALENDAR, grain: str = "month"
):
    """Per account, feature and month: usage totals, distinct days used and a used flag.

    ``grain="day"`` is the legacy daily form: one row per account,
    subscription, feature and day, where ``days_used`` is always 1.
    """
    daily = (
        usage.filter(F.col("feature_name").isNotNull() & _in_calendar(F.col("usage_date"), calendar))
        .groupBy("subscription_id", "feature_name", "usage_date")
        .agg(
            F.sum("usage_count").alias("u"),
            F.sum("usage_duration_secs").alias("d"),
            F.sum("error_count").alias("e"),
        )
    )
    owners = subs.filter(F.col("account_id").isNotNull()).select("subscription_id", "account_id")
    known = accounts.select("account_id")
    joined = daily.join(owners.hint("merge"), "subscription_id").join(known.hint("merge"), "account_id")
    if grain == "day":
        return joined.select(
            "account_id", "subscription_id", "feature_name",
            date_key("usage_date").alias("date_key"),
            F.year("usage_date").alias("year"),
            F.month("usage_date").alias("month"),
            F.coalesce("u", F.lit(0)).cast("bigint").alias("total_usage_count"),
            F.coalesce("d", F.lit(0)).cast("bigint").alias("total_duration_secs"),
            F.coalesce("e", F.lit(0)).cast("bigint").alias("total_error_count"),
            F.lit(1).cast("bigint").alias("days_used"),
            F.when(F.coalesce("u", F.lit(0)) > 0, 1).otherwise(0).alias("used_feature_flag"),
        )
    if grain != "month":
        raise ValueError(f"unknown grain {grain!r}")
    agg = joined.groupBy("account_id", "feature_name", month_start("usage_date").alias("period")).agg(
        F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("total_usage_count"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("total_duration_secs"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("total_error_count"),
        F.count_distinct("usage_date").alias("days_used"),
    )
    return agg.select(
        "account_id",
        "feature_name",
        date_key("period").alias("date_key"),
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        "total_usage_count",
        "total_duration_secs",
        "total_error_count",
        "days_used",
        F.when(F.col("total_usage_count") > 0, 1).otherwise(0).alias("used_feature_flag"),
    )


# ---------------------------------------------------------------------------
# F7/F8 health
# ---------------------------------------------------------------------------

def health_score(ticket_count: Column, avg_satisfaction: Column) -> Column:
    """100 without tickets; else 80/60/40 for an average satisfaction of 4/3/2 or more; else 20."""
    expr = F.when(ticket_count == 0, F.lit(HEALTH_NO_TICKETS))
    for low, score in HEALTH_BANDS:
        expr = expr.when(avg_satisfaction >= low, F.lit(score))
    return expr.otherwise(F.lit(HEALTH_FLOOR))


def _int_mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, (total / count).cast("int")).otherwise(F.lit(0))


def fact_customer_health(
    accounts: DataFrame,
    subs: DataFrame,
    tickets: DataFrame,
    usage: DataFrame,
    calendar=DEFAULT_CALENDAR,
    grain: str = "month",
) -> DataFrame:
    """Every account in every calendar month with support and usage metrics and a health score.

    ``grain="day"`` repeats each month's metrics on every calendar day (legacy daily form).

    Ticket and usage sides are each aggregated to (account, month) before they
    meet the grid.  Integer means truncate toward zero, count NULL values as
    0, and are 0 for a month without rows.
    """
    first, last = calendar_months(calendar)
    grid = account_month_grid(accounts, first, last).drop("signup_date")
    ticket_side = (
        tickets.filter(_in_calendar(F.col("submitted_at"), calendar))
        .groupBy("account_id", month_start("submitted_at").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("support_ticket_count"),
            F.count_if(F.col("escalation_flag")).alias("escalation_count"),
            F.sum(F.coalesce(F.col("resolution_time_hours").cast("bigint"), F.lit(0))).alias("_hours"),
            F.sum(F.coalesce(F.col("satisfaction_score").cast("bigint"), F.lit(0))).alias("_sat"),
        )
    )
    per_sub = (
        usage.filter(_in_calendar(F.col("usage_date"), calendar))
        .groupBy("subscription_id", month_start("usage_date").alias("period"), "feature_name")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.coalesce(F.col("usage_count").cast("bigint"), F.lit(0))).alias("_usage"),
            F.sum(F.coalesce(F.col("error_count").cast("bigint"), F.lit(0))).alias("_errors"),
        )
    )
    owners = subs.filter(F.col("account_id").isNotNull()).select("subscription_id", "account_id")
    usage_side = (
        per_sub.join(owners.hint("merge"), "subscription_id")
        .groupBy("account_id", "period")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.sum("_usage").alias("_usage"),
            F.sum("_errors").alias("_errors"),
            F.count_distinct("feature_name").alias("unique_features_used"),
        )
    )
    out = _join_grid(grid, ticket_side, usage_side)
    tickets_n = F.coalesce(F.col("support_ticket_count"), F.lit(0).cast("bigint"))
    sat = _int_mean(F.col("_sat"), tickets_n)
    day = F.col("period")
    if grain == "day":
        out = _expand_days(out, F.lit(as_date(calendar[1])))
        day = F.col("day")
    elif grain != "month":
        raise ValueError(f"unknown grain {grain!r}")
    return out.select(
        "account_id",
        date_key(day).alias("date_key"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        _int_mean(F.col("_hours"), tickets_n).alias("avg_resolution_time_hours"),
        sat.alias("avg_satisfaction_score"),
        tickets_n.alias("support_ticket_count"),
        F.coalesce(F.col("escalation_count"), F.lit(0).cast("bigint")).alias("escalation_count"),
        _int_mean(F.col("_usage"), F.coalesce(F.col("_rows"), F.lit(0))).alias("avg_daily_usage"),
        _int_mean(F.col("_errors"), F.coalesce(F.col("_rows"), F.lit(0))).alias("avg_daily_errors"),
        F.coalesce(F.col("unique_features_used"), F.lit(0).cast("bigint")).alias("unique_features_used"),
        health_score(tickets_n, sat).alias("health_score"),
    )


# ---------------------------------------------------------------------------
# The same facts in plain SQL (see churnlens.sqltext)
# ---------------------------------------------------------------------------


_CAL_START = f"DATE '{DEFAULT_CALENDAR[0].isoformat()}'"
_CAL_END = f"DATE '{DEFAULT_CALENDAR[1].isoformat()}'"
_AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
_AS_OF_M = f"DATE '{DEFAULT_AS_OF.replace(day=1).isoformat()}'"


def _months_sql(lo: str, hi: str) -> str:
    return f"(SELECT CAST(unnest(generate_series({lo}, {hi}, INTERVAL 1 MONTH)) AS DATE) AS m)"


FACT_SUBSCRIPTION_REVENUE_BODY = f"""
SELECT subscription_id, account_id, {date_key_sql('m')} AS date_key, mrr_amount, arr_amount, billing_frequency,
       is_active_subscription, seats, plan_tier, {mdiff_sql('start_date', 'm')} AS months_since_start,
       CASE WHEN m = {month_start_sql('start_date')} THEN 1 ELSE 0 END AS is_first_month,
       CASE WHEN lag(m) OVER w IS NOT NULL THEN lag(mrr_amount) OVER w END AS prev_month_mrr,
       CAST(mrr_amount - CASE WHEN lag(m) OVER w IS NOT NULL THEN lag(mrr_amount) OVER w END AS DECIMAL(11,2))
         AS mrr_change
FROM clean_subscriptions s,
     LATERAL {_months_sql(month_start_sql('s.start_date'),
                          f"least(coalesce({month_start_sql('s.end_date')}, {_AS_OF_M}), {_AS_OF_M})")} g
WHERE m BETWEEN {_CAL_START} AND {_CAL_END}
WINDOW w AS (PARTITION BY subscription_id ORDER BY m)
"""

FACT_CHURN_EVENTS_BODY = f"""
SELECT e.churn_event_id, e.account_id, c.subscription_id, {date_key_sql('e.churn_date')} AS date_key, r.reason_key,
       e.refund_amount_usd, e.is_reactivation,
       CAST(date_diff('day', a.signup_date, e.churn_date) AS INTEGER) AS days_to_churn,
       {mdiff_sql('a.signup_date', 'e.churn_date')} AS months_to_churn,
       c.plan_tier AS plan_at_churn, c.mrr_amount AS mrr_at_churn, c.seats AS seats_at_churn
FROM (SELECT * FROM clean_churn_events WHERE churn_date BETWEEN {_CAL_START} AND {_CAL_END}) e
LEFT JOIN clean_accounts a ON a.account_id = e.account_id
LEFT JOIN dim_reason r ON r.reason_code = e.reason_code
LEFT JOIN (
  SELECT e2.churn_event_id, s.subscription_id, s.plan_tier, s.mrr_amount, s.seats
  FROM clean_churn_events e2 JOIN clean_subscriptions s
    ON s.account_id = e2.account_id AND e2.churn_date BETWEEN s.start_date AND coalesce(s.end_date, DATE '2099-12-31')
  QUALIFY row_number() OVER (PARTITION BY e2.churn_event_id ORDER BY s.start_date DESC, s.subscription_id DESC) = 1
) c ON c.churn_event_id = e.churn_event_id
"""

FACT_FEATURE_USAGE_BODY = f"""
SELECT u.subscription_id, f.feature_key, {date_key_sql('u.usage_date')} AS date_key,
       CAST(sum(u.usage_count) AS BIGINT) AS usage_count,
       CAST(sum(u.usage_duration_secs) AS BIGINT) AS usage_duration_secs,
       CAST(sum(u.error_count) AS BIGINT) AS error_count
FROM clean_feature_usage u
JOIN dim_feature f ON f.feature_name = u.feature_name AND f.is_beta_feature IS NOT DISTINCT FROM u.is_beta_feature
WHERE u.feature_name IS NOT NULL AND u.usage_date BETWEEN {_CAL_START} AND {_CAL_END}
GROUP BY 1, 2, 3
"""

FACT_SUPPORT_INTERACTIONS_BODY = f"""
SELECT ticket_id, account_id, {date_key_sql('submitted_at')} AS date_key, resolution_time_hours,
       satisfaction_score, priority, escalation_flag,
       CASE WHEN isodow(submitted_at) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CAST(date_diff('hour', CAST(submitted_at AS TIMESTAMP), date_trunc('hour', closed_at)) AS BIGINT)
         AS resolution_time_hours_actual,
       CASE WHEN resolution_time_hours < 24 THEN 1 ELSE 0 END AS resolved_within_24h
FROM clean_support_tickets WHERE submitted_at BETWEEN {_CAL_START} AND {_CAL_END}
"""

FACT_ACCOUNT_MONTHLY_BODY = f"""
SELECT g.account_id, {date_key_sql('g.m')} AS date_key, CAST(year(g.m) AS INTEGER) AS year,
       CAST(month(g.m) AS INTEGER) AS month,
       CASE WHEN c.subscription_id IS NOT NULL THEN 1 ELSE 0 END AS has_active_subscription,
       c.seats AS current_seats, c.plan_tier AS current_plan_tier,
       {mdiff_sql('g.signup_date', 'g.m')} AS account_tenure_months,
       CASE WHEN g.m = {month_start_sql('g.signup_date')} THEN 1 ELSE 0 END AS is_new_account_month,
       CASE WHEN EXISTS (SELECT 1 FROM clean_churn_events ce WHERE ce.account_id = g.account_id
                         AND {month_start_sql('ce.churn_date')} = g.m) THEN 1 ELSE 0 END AS churned_this_month
FROM (SELECT a.account_id, a.signup_date, gm.m FROM clean_accounts a,
      {_months_sql(_CAL_START, f"least({month_start_sql(_CAL_END)}, {_AS_OF_M})")} gm) g
LEFT JOIN (
  SELECT gm2.m, s.account_id, s.subscription_id, s.seats, s.plan_tier
  FROM clean_subscriptions s, {_months_sql(_CAL_START, month_start_sql(_CAL_END))} gm2
  WHERE {month_start_sql('s.start_date')} <= gm2.m AND (s.end_date IS NULL OR {month_start_sql('s.end_date')} >= gm2.m)
  QUALIFY row_number() OVER (PARTITION BY s.account_id, gm2.m ORDER BY s.start_date DESC, s.subscription_id DESC) = 1
) c ON c.account_id = g.account_id AND c.m = g.m
"""

FACT_FEATURE_ADOPTION_BODY = f"""
SELECT s.account_id, u.feature_name, {date_key_sql(month_start_sql('u.usage_date'))} AS date_key,
       CAST(year(u.usage_date) AS INTEGER) AS year, CAST(month(u.usage_date) AS INTEGER) AS month,
       CAST(coalesce(sum(u.usage_count), 0) AS BIGINT) AS total_usage_count,
       CAST(coalesce(sum(u.usage_duration_secs), 0) AS BIGINT) AS total_duration_secs,
       CAST(coalesce(sum(u.error_count), 0) AS BIGINT) AS total_error_count,
       CAST(count(DISTINCT u.usage_date) AS BIGINT) AS days_used,
       CASE WHEN coalesce(sum(u.usage_count), 0) > 0 THEN 1 ELSE 0 END AS used_feature_flag
FROM clean_feature_usage u
JOIN clean_subscriptions s ON s.subscription_id = u.subscription_id
JOIN clean_accounts a ON a.account_id = s.account_id
WHERE u.feature_name IS NOT NULL AND u.usage_date BETWEEN {_CAL_START} AND {_CAL_END}
GROUP BY s.account_id, u.feature_name, {month_start_sql('u.usage_date')}, year(u.usage_date), month(u.usage_date)
"""

FACT_CUSTOMER_HEALTH_BODY = f"""
SELECT account_id, {date_key_sql('m')} AS date_key, CAST(year(m) AS INTEGER) AS year,
       CAST(month(m) AS INTEGER) AS month, avg_resolution_time_hours, avg_satisfaction_score,
       support_ticket_count, escalation_count, avg_daily_usage, avg_daily_errors, unique_features_used,
       CASE WHEN support_ticket_count = 0 THEN 100 WHEN avg_satisfaction_score >= 4 THEN 80
            WHEN avg_satisfaction_score >= 3 THEN 60 WHEN avg_satisfaction_score >= 2 THEN 40 ELSE 20 END
         AS health_score
FROM (
  SELECT g.account_id, g.m,
         CAST(coalesce(t.h, 0) AS INTEGER) AS avg_resolution_time_hours,
         CAST(coalesce(t.s, 0) AS INTEGER) AS avg_satisfaction_score,
         CAST(coalesce(t.n, 0) AS BIGINT) AS support_ticket_count,
         CAST(coalesce(t.esc, 0) AS BIGINT) AS escalation_count,
         CAST(coalesce(us.u, 0) AS INTEGER) AS avg_daily_usage,
         CAST(coalesce(us.e, 0) AS INTEGER) AS avg_daily_errors,
         CAST(coalesce(us.f, 0) AS BIGINT) AS unique_features_used
  FROM (SELECT a.account_id, gm.m FROM clean_accounts a, {_months_sql(_CAL_START, month_start_sql(_CAL_END))} gm) g
  LEFT JOIN (
    SELECT account_id, {month_start_sql('submitted_at')} AS m, count(*) AS n,
           count(*) FILTER (WHERE escalation_flag) AS esc,
           trunc(sum(coalesce(resolution_time_hours, 0)) / count(*)) AS h,
           trunc(sum(coalesce(satisfaction_score, 0)) / count(*)) AS s
    FROM clean_support_tickets WHERE submitted_at BETWEEN {_CAL_START} AND {_CAL_END} GROUP BY 1, 2
  ) t ON t.account_id = g.account_id AND t.m = g.m
  LEFT JOIN (
    SELECT s.account_id, {month_start_sql('u.usage_date')} AS m,
           trunc(sum(coalesce(u.usage_count, 0)) / count(*)) AS u,
           trunc(sum(coalesce(u.error_count, 0)) / count(*)) AS e,
           count(DISTINCT u.feature_name) AS f
    FROM clean_feature_usage u JOIN clean_subscriptions s ON s.subscription_id = u.subscription_id
    WHERE u.usage_date BETWEEN {_CAL_START} AND {_CAL_END} GROUP BY 1, 2
  ) us ON us.account_id = g.account_id AND us.m = g.m
)
"""

FACT_STEPS_SQL = DIM_STEPS_SQL + [
    ("fact_subscription_revenue", FACT_SUBSCRIPTION_REVENUE_BODY),
    ("fact_account_monthly", FACT_ACCOUNT_MONTHLY_BODY),
    ("fact_customer_health", FACT_CUSTOMER_HEALTH_BODY),
]

FACT_SUBSCRIPTION_REVENUE_SQL = with_steps(FACT_STEPS_SQL, "SELECT * FROM fact_subscription_revenue")
FACT_CHURN_EVENTS_SQL = with_steps(DIM_STEPS_SQL, FACT_CHURN_EVENTS_BODY)
FACT_FEATURE_USAGE_SQL = with_steps(DIM_STEPS_SQL, FACT_FEATURE_USAGE_BODY)
FACT_SUPPORT_INTERACTIONS_SQL = with_steps(DIM_STEPS_SQL, FACT_SUPPORT_INTERACTIONS_BODY)
FACT_ACCOUNT_MONTHLY_SQL = with_steps(FACT_STEPS_SQL, "SELECT * FROM fact_account_monthly")
FACT_FEATURE_ADOPTION_SQL = with_steps(DIM_STEPS_SQL, FACT_FEATURE_ADOPTION_BODY)
FACT_CUSTOMER_HEALTH_SQL = with_steps(FACT_STEPS_SQL, "SELECT * FROM fact_customer_health")
