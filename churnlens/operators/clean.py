"""Standardisation: raw tables to the clean layer.

Keyed tables keep one row per id, the *latest version*: the row with the
latest ``extracted_at``, ties broken by comparing the remaining columns in load
order with NULL lowest.  That choice is an aggregate (``max`` of a struct), so
Spark combines it map-side before the shuffle and a hot id with millions of
repeats costs one partial row per task, not one giant sort.

Categorical text (industry, tiers, billing frequency, reasons, feature names,
priorities) is lower-cased and trimmed.  Validity filters follow the latest
version choice, so an id whose newest row is invalid disappears rather than
falling back to an older row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.parsing import normalise
from churnlens.operators.load import LOAD_STEPS_SQL
from churnlens.sqltext import norm_sql, with_steps

_STAMPS = ("extracted_at", "created_at")


def latest_version(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the latest ``extracted_at``, ties to the greatest row.

    Rows with a NULL key form one group, as in a SQL ``GROUP BY``.
    """
    order = ["extracted_at"] + [c for c in df.columns if c not in (key, "extracted_at")]
    best = df.groupBy(key).agg(F.max(F.struct(*order)).alias("_latest"))
    return best.select(key, *[F.col(f"_latest.{c}").alias(c) for c in order]).select(*df.columns)


def clean_accounts(raw: DataFrame) -> DataFrame:
    """One row per account; ``plan_tier`` becomes ``account_plan_tier``; no other filter."""
    latest = latest_version(raw, "account_id")
    return latest.select(
        "account_id",
        "account_name",
        normalise("industry").alias("industry"),
        "country",
        "signup_date",
        "referral_source",
        normalise("plan_tier").alias("account_plan_tier"),
        "seats",
        "is_trial",
        F.col("churn_flag").alias("raw_churn_flag"),
    )


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Latest subscriptions with a start date and an end on or after it (or none).

    ``is_active_subscription`` is 1 only when ``end_date`` is NULL, so a future
    end date counts as inactive.
    """
    latest = latest_version(raw, "subscription_id")
    valid = latest.filter(
        F.col("start_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    return valid.select(
        "subscription_id",
        "account_id",
        normalise("plan_tier").alias("plan_tier"),
        "start_date",
        "end_date",
        "seats",
        "mrr_amount",
        "arr_amount",
        "is_trial",
        "upgrade_flag",
        "downgrade_flag",
        "churn_flag",
        normalise("billing_frequency").alias("billing_frequency"),
        "auto_renew_flag",
        F.when(F.col("end_date").isNull(), 1).otherwise(0).alias("is_active_subscription"),
    )


def clean_churn_events(raw: DataFrame) -> DataFrame:
    """Latest churn events that have a valid ``churn_date``; reasons normalised."""
    latest = latest_version(raw, "churn_event_id")
    return latest.filter(F.col("churn_date").isNotNull()).select(
        "churn_event_id",
        "account_id",
        "churn_date",
        normalise("reason_code").alias("reason_code"),
        "refund_amount_usd",
        "preceding_upgrade_flag",
        "preceding_downgrade_flag",
        "is_reactivation",
        "feedback_text",
    )


def clean_feature_usage(raw: DataFrame, keep_extracted_at: bool = False) -> DataFrame:
    """Usage rows with a valid ``usage_date``; feature names normalised; no dedup.

    ``keep_extracted_at=True`` keeps the extract time, for incremental merges.
    """
    extra = ["extracted_at"] if keep_extracted_at else []
    return raw.filter(F.col("usage_date").isNotNull()).select(
        "usage_id",
        "subscription_id",
        "usage_date",
        normalise("feature_name").alias("feature_name"),
        "usage_count",
        "usage_duration_secs",
        "error_count",
        "is_beta_feature",
        *extra,
    )


def clean_support_tickets(raw: DataFrame) -> DataFrame:
    """Latest tickets with a ``submitted_at``; open and unrated tickets stay."""
    latest = latest_version(raw, "ticket_id")
    return latest.filter(F.col("submitted_at").isNotNull()).select(
        "ticket_id",
        "account_id",
        "submitted_at",
        "closed_at",
        "resolution_time_hours",
        normalise("priority").alias("priority"),
        "first_response_time_minutes",
        "satisfaction_score",
        "escalation_flag",
    )


CLEANERS = {
    "raw_accounts": ("clean_accounts", clean_accounts),
    "raw_subscriptions": ("clean_subscriptions", clean_subscriptions),
    "raw_churn_events": ("clean_churn_events", clean_churn_events),
    "raw_feature_usage": ("clean_feature_usage", clean_feature_usage),
    "raw_support_tickets": ("clean_support_tickets", clean_support_tickets),
}


# ---- The same rules in plain SQL (see churnlens.sqltext). ----

_LOAD_COLUMNS = {
    "load_accounts": ["account_name", "industry", "country", "signup_date", "referral_source",
                      "plan_tier", "seats", "is_trial", "churn_flag", "created_at"],
    "load_subscriptions": ["account_id", "start_date", "end_date", "plan_tier", "seats", "mrr_amount",
                           "arr_amount", "is_trial", "upgrade_flag", "downgrade_flag", "churn_flag",
                           "billing_frequency", "auto_renew_flag", "created_at"],
    "load_churn_events": ["account_id", "churn_date", "reason_code", "refund_amount_usd",
                          "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation",
                          "feedback_text", "created_at"],
    "load_support_tickets": ["account_id", "submitted_at", "closed_at", "resolution_time_hours",
                             "priority", "first_response_time_minutes", "satisfaction_score",
                             "escalation_flag", "created_at"],
}


def _latest_sql(source: str, key: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in _LOAD_COLUMNS[source])
    return (
        f"SELECT * FROM {source} QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY extracted_at DESC, {order}) = 1"
    )


CLEAN_ACCOUNTS_BODY = f"""
SELECT account_id, account_name, {norm_sql('industry')} AS industry, country, signup_date,
       referral_source, {norm_sql('plan_tier')} AS account_plan_tier, seats, is_trial,
       churn_flag AS raw_churn_flag
FROM ({_latest_sql('load_accounts', 'account_id')})
"""

CLEAN_SUBSCRIPTIONS_BODY = f"""
SELECT subscription_id, account_id, {norm_sql('plan_tier')} AS plan_tier, start_date, end_date, seats,
       mrr_amount, arr_amount, is_trial, upgrade_flag, downgrade_flag, churn_flag,
       {norm_sql('billing_frequency')} AS billing_frequency, auto_renew_flag,
       CASE WHEN end_date IS NULL THEN 1 ELSE 0 END AS is_active_subscription
FROM ({_latest_sql('load_subscriptions', 'subscription_id')})
WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
"""

CLEAN_CHURN_EVENTS_BODY = f"""
SELECT churn_event_id, account_id, churn_date, {norm_sql('reason_code')} AS reason_code,
       refund_amount_usd, preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation,
       feedback_text
FROM ({_latest_sql('load_churn_events', 'churn_event_id')})
WHERE churn_date IS NOT NULL
"""

CLEAN_FEATURE_USAGE_BODY = f"""
SELECT usage_id, subscription_id, usage_date, {norm_sql('feature_name')} AS feature_name,
       usage_count, usage_duration_secs, error_count, is_beta_feature
FROM load_feature_usage WHERE usage_date IS NOT NULL
"""

CLEAN_SUPPORT_TICKETS_BODY = f"""
SELECT ticket_id, account_id, submitted_at, closed_at, resolution_time_hours,
       {norm_sql('priority')} AS priority, first_response_time_minutes, satisfaction_score,
       escalation_flag
FROM ({_latest_sql('load_support_tickets', 'ticket_id')})
WHERE submitted_at IS NOT NULL
"""

# Load and clean steps, in dependency order, for composing larger SQL statements.
CLEAN_STEPS_SQL = LOAD_STEPS_SQL + [
    ("clean_accounts", CLEAN_ACCOUNTS_BODY),
    ("clean_subscriptions", CLEAN_SUBSCRIPTIONS_BODY),
    ("clean_churn_events", CLEAN_CHURN_EVENTS_BODY),
    ("clean_feature_usage", CLEAN_FEATURE_USAGE_BODY),
    ("clean_support_tickets", CLEAN_SUPPORT_TICKETS_BODY),
]

CLEAN_ACCOUNTS_SQL = with_steps(CLEAN_STEPS_SQL, "SELECT * FROM clean_accounts")
CLEAN_SUBSCRIPTIONS_SQL = with_steps(CLEAN_STEPS_SQL, "SELECT * FROM clean_subscriptions")
CLEAN_CHURN_EVENTS_SQL = with_steps(CLEAN_STEPS_SQL, "SELECT * FROM clean_churn_events")
CLEAN_FEATURE_USAGE_SQL = with_steps(CLEAN_STEPS_SQL, "SELECT * FROM clean_feature_usage")
CLEAN_SUPPORT_TICKETS_SQL = with_steps(CLEAN_STEPS_SQL, "SELECT * FROM clean_support_tickets")
