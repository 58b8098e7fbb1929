"""Typed loads: staged text feeds to the raw tables.

Each load trims every text column, drops only rows whose own id is NULL or
empty after trimming, converts dates, integers, flags and money under the
rules of :mod:`churnlens.functions.parsing`, copies ``extracted_at`` and stamps
``created_at`` with the load time.  Nothing is deduplicated: repeated rows and
repeated ids survive into the raw layer, where the clean step resolves them.
A value that fails conversion becomes NULL and keeps its row.

All work is row-local (no shuffle), so a load scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.parsing import (
    parse_bounded_int,
    parse_date,
    parse_datetime,
    parse_flag,
    parse_int,
    parse_money,
    trim_spaces,
)
from churnlens.settings import DEFAULT_LOADED_AT, as_datetime
from churnlens.sqltext import (
    bounded_int_sql,
    date_sql,
    datetime_sql,
    flag_sql,
    int_sql,
    money_sql,
    trim_sql,
)


def _stamp(loaded_at) -> Column:
    """The load time; ``None`` stamps each row with the time its batch is written."""
    if loaded_at is None:
        return F.current_timestamp().cast("timestamp_ntz").alias("created_at")
    # Built from text so that no session or machine time zone shifts it.
    return F.lit(as_datetime(loaded_at).isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at")


def _keep_own_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.filter(F.col(id_col).isNotNull() & (F.col(id_col) != ""))


def _text(c: str) -> Column:
    return trim_spaces(c).alias(c)


def load_accounts(stg: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Staged accounts to raw accounts; ``country`` is cut to two characters."""
    out = stg.select(
        _text("account_id"),
        _text("account_name"),
        _text("industry"),
        F.substring(trim_spaces("country"), 1, 2).alias("country"),
        parse_date("signup_date").alias("signup_date"),
        _text("referral_source"),
        _text("plan_tier"),
        parse_int("seats").alias("seats"),
        parse_flag("is_trial").alias("is_trial"),
        parse_flag("churn_flag").alias("churn_flag"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        _stamp(loaded_at),
    )
    return _keep_own_id(out, "account_id")


def load_subscriptions(stg: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Staged subscriptions to raw; an empty or unparseable ``end_date`` means still active."""
    out = stg.select(
        _text("subscription_id"),
        _text("account_id"),
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        _text("plan_tier"),
        parse_int("seats").alias("seats"),
        parse_money("mrr_amount").alias("mrr_amount"),
        parse_money("arr_amount").alias("arr_amount"),
        parse_flag("is_trial").alias("is_trial"),
        parse_flag("upgrade_flag").alias("upgrade_flag"),
        parse_flag("downgrade_flag").alias("downgrade_flag"),
        parse_flag("churn_flag").alias("churn_flag"),
        _text("billing_frequency"),
        parse_flag("auto_renew_flag").alias("auto_renew_flag"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        _stamp(loaded_at),
    )
    return _keep_own_id(out, "subscription_id")


def load_churn_events(stg: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Staged churn events to raw; missing feedback becomes the text ``'None'``."""
    out = stg.select(
        _text("churn_event_id"),
        _text("account_id"),
        parse_date("churn_date").alias("churn_date"),
        _text("reason_code"),
        parse_money("refund_amount_usd").alias("refund_amount_usd"),
        parse_flag("preceding_upgrade_flag").alias("preceding_upgrade_flag"),
        parse_flag("preceding_downgrade_flag").alias("preceding_downgrade_flag"),
        parse_flag("is_reactivation").alias("is_reactivation"),
        F.coalesce(trim_spaces("feedback_text"), F.lit("None")).alias("feedback_text"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        _stamp(loaded_at),
    )
    return _keep_own_id(out, "churn_event_id")


def load_feature_usage(stg: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Staged usage to raw; ``error_count`` is kept only within 0-255. Repeated ids stay."""
    out = stg.select(
        _text("usage_id"),
        _text("subscription_id"),
        parse_date("usage_date").alias("usage_date"),
        _text("feature_name"),
        parse_int("usage_count").alias("usage_count"),
        parse_int("usage_duration_secs").alias("usage_duration_secs"),
        parse_bounded_int("error_count", 0, 255).alias("error_count"),
        parse_flag("is_beta_feature").alias("is_beta_feature"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        _stamp(loaded_at),
    )
    return _keep_own_id(out, "usage_id")


def load_support_tickets(stg: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Staged tickets to raw; ``submitted_at`` keeps only the day, open tickets stay."""
    out = stg.select(
        _text("ticket_id"),
        _text("account_id"),
        parse_date("submitted_at").alias("submitted_at"),
        parse_datetime("closed_at").alias("closed_at"),
        parse_int("resolution_time_hours").alias("resolution_time_hours"),
        _text("priority"),
        parse_int("first_response_time_minutes").alias("first_response_time_minutes"),
        parse_bounded_int("satisfaction_score", 0, 255).alias("satisfaction_score"),
        parse_flag("escalation_flag").alias("escalation_flag"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        _stamp(loaded_at),
    )
    return _keep_own_id(out, "ticket_id")


LOADERS = {
    "stg_accounts": ("raw_accounts", load_accounts, "account_id"),
    "stg_subscriptions": ("raw_subscriptions", load_subscriptions, "subscription_id"),
    "stg_churn_events": ("raw_churn_events", load_churn_events, "churn_event_id"),
    "stg_feature_usage": ("raw_feature_usage", load_feature_usage, "usage_id"),
    "stg_support_tickets": ("raw_support_tickets", load_support_tickets, "ticket_id"),
}


# ---- The same rules in plain SQL over the staged tables (see churnlens.sqltext). ----

LOADED_AT_SQL = f"TIMESTAMP '{DEFAULT_LOADED_AT.isoformat(sep=' ')}'"


def _own_id_sql(c: str) -> str:
    return f"{trim_sql(c)} IS NOT NULL AND {trim_sql(c)} <> ''"


LOAD_ACCOUNTS_SQL = f"""
SELECT {trim_sql('account_id')} AS account_id, {trim_sql('account_name')} AS account_name,
       {trim_sql('industry')} AS industry, substr({trim_sql('country')}, 1, 2) AS country,
       {date_sql('signup_date')} AS signup_date, {trim_sql('referral_source')} AS referral_source,
       {trim_sql('plan_tier')} AS plan_tier, {int_sql('seats')} AS seats,
       {flag_sql('is_trial')} AS is_trial, {flag_sql('churn_flag')} AS churn_flag,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, {LOADED_AT_SQL} AS created_at
FROM stg_accounts WHERE {_own_id_sql('account_id')}
"""

LOAD_SUBSCRIPTIONS_SQL = f"""
SELECT {trim_sql('subscription_id')} AS subscription_id, {trim_sql('account_id')} AS account_id,
       {date_sql('start_date')} AS start_date, {date_sql('end_date')} AS end_date,
       {trim_sql('plan_tier')} AS plan_tier, {int_sql('seats')} AS seats,
       {money_sql('mrr_amount')} AS mrr_amount, {money_sql('arr_amount')} AS arr_amount,
       {flag_sql('is_trial')} AS is_trial, {flag_sql('upgrade_flag')} AS upgrade_flag,
       {flag_sql('downgrade_flag')} AS downgrade_flag, {flag_sql('churn_flag')} AS churn_flag,
       {trim_sql('billing_frequency')} AS billing_frequency, {flag_sql('auto_renew_flag')} AS auto_renew_flag,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, {LOADED_AT_SQL} AS created_at
FROM stg_subscriptions WHERE {_own_id_sql('subscription_id')}
"""

LOAD_CHURN_EVENTS_SQL = f"""
SELECT {trim_sql('churn_event_id')} AS churn_event_id, {trim_sql('account_id')} AS account_id,
       {date_sql('churn_date')} AS churn_date, {trim_sql('reason_code')} AS reason_code,
       {money_sql('refund_amount_usd')} AS refund_amount_usd,
       {flag_sql('preceding_upgrade_flag')} AS preceding_upgrade_flag,
       {flag_sql('preceding_downgrade_flag')} AS preceding_downgrade_flag,
       {flag_sql('is_reactivation')} AS is_reactivation,
       coalesce({trim_sql('feedback_text')}, 'None') AS feedback_text,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, {LOADED_AT_SQL} AS created_at
FROM stg_churn_events WHERE {_own_id_sql('churn_event_id')}
"""

LOAD_FEATURE_USAGE_SQL = f"""
SELECT {trim_sql('usage_id')} AS usage_id, {trim_sql('subscription_id')} AS subscription_id,
       {date_sql('usage_date')} AS usage_date, {trim_sql('feature_name')} AS feature_name,
       {int_sql('usage_count')} AS usage_count, {int_sql('usage_duration_secs')} AS usage_duration_secs,
       {bounded_int_sql('error_count')} AS error_count, {flag_sql('is_beta_feature')} AS is_beta_feature,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, {LOADED_AT_SQL} AS created_at
FROM stg_feature_usage WHERE {_own_id_sql('usage_id')}
"""

LOAD_SUPPORT_TICKETS_SQL = f"""
SELECT {trim_sql('ticket_id')} AS ticket_id, {trim_sql('account_id')} AS account_id,
       {date_sql('submitted_at')} AS submitted_at, {datetime_sql('closed_at')} AS closed_at,
       {int_sql('resolution_time_hours')} AS resolution_time_hours, {trim_sql('priority')} AS priority,
       {int_sql('first_response_time_minutes')} AS first_response_time_minutes,
       {bounded_int_sql('satisfaction_score')} AS satisfaction_score,
       {flag_sql('escalation_flag')} AS escalation_flag,
       CAST(extracted_at AS TIMESTAMP) AS extracted_at, {LOADED_AT_SQL} AS created_at
FROM stg_support_tickets WHERE {_own_id_sql('ticket_id')}
"""

RAW_ROW_COUNTS_SQL = f"""
SELECT 'raw_accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({LOAD_ACCOUNTS_SQL})
UNION ALL SELECT 'raw_subscriptions', CAST(count(*) AS BIGINT) FROM ({LOAD_SUBSCRIPTIONS_SQL})
UNION ALL SELECT 'raw_churn_events', CAST(count(*) AS BIGINT) FROM ({LOAD_CHURN_EVENTS_SQL})
UNION ALL SELECT 'raw_feature_usage', CAST(count(*) AS BIGINT) FROM ({LOAD_FEATURE_USAGE_SQL})
UNION ALL SELECT 'raw_support_tickets', CAST(count(*) AS BIGINT) FROM ({LOAD_SUPPORT_TICKETS_SQL})
"""

LOAD_STEPS_SQL = [
    ("load_accounts", LOAD_ACCOUNTS_SQL),
    ("load_subscriptions", LOAD_SUBSCRIPTIONS_SQL),
    ("load_churn_events", LOAD_CHURN_EVENTS_SQL),
    ("load_feature_usage", LOAD_FEATURE_USAGE_SQL),
    ("load_support_tickets", LOAD_SUPPORT_TICKETS_SQL),
]
