"""Named jobs: each reads the staged feeds under ``data_dir`` and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults
(``as_of``, ``loaded_at``, calendar bounds, rates).  Jobs that own a table
write it under the session's warehouse root (see
:func:`churnlens.sources.tables.warehouse_root`), replacing it in full, and
return the stored table read back.  Jobs without a table of their own return
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import (
    analyses,
    backtest,
    customer360,
    dimensions,
    facts,
    plan_history,
    quality,
    reconciliation,
    support,
    ticket_texts,
    usage,
)
from churnlens.operators.clean import CLEANERS
from churnlens.operators.load import LOADERS
from churnlens.plans import report, warehouse
from churnlens.plans.layers import CleanLayer, clean_layer, raw_layer, staged
from churnlens.settings import DEFAULT_AS_OF, DEFAULT_CALENDAR, DEFAULT_LOADED_AT
from churnlens.sources.staging import read_staged
from churnlens.sources.tables import publish_views, row_counts, warehouse_root, write_table


def source_root(spark: SparkSession, data_dir: str) -> str:
    """Warehouse folder for tables that accumulate state from one source folder.

    Upserted snapshots and additive facts merge each run into what earlier
    runs stored, so each source keeps its own copy; two sources never merge
    into one another's tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{warehouse_root(spark)}/by_source/{tag}"


def _c360(layer: CleanLayer, as_of) -> DataFrame:
    return customer360.customer_360_account(
        layer.accounts, layer.subscriptions, layer.churn_events, layer.feature_usage, layer.support_tickets, as_of
    )


# ---------------------------------------------------------------------------
# Typed loads and the clean layer
# ---------------------------------------------------------------------------

def _load_job(feed: str):
    raw_name, loader, _ = LOADERS[feed]

    def job(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
        return write_table(loader(read_staged(spark, data_dir, feed), loaded_at), warehouse_root(spark), raw_name)

    job.__name__ = f"{raw_name}_load_job"
    job.__doc__ = f"Type ``{feed}`` into ``{raw_name}``, replacing the table, and return it."
    return job


load_accounts_job = _load_job("stg_accounts")
load_subscriptions_job = _load_job("stg_subscriptions")
load_churn_events_job = _load_job("stg_churn_events")
load_feature_usage_job = _load_job("stg_feature_usage")
load_support_tickets_job = _load_job("stg_support_tickets")


def _clean_job(feed: str):
    raw_name, loader, _ = LOADERS[feed]
    clean_name, cleaner = CLEANERS[raw_name]

    def job(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
        raw = loader(read_staged(spark, data_dir, feed), loaded_at)
        return write_table(cleaner(raw), warehouse_root(spark), clean_name)

    job.__name__ = f"{clean_name}_job"
    job.__doc__ = f"Standardise ``{feed}`` into ``{clean_name}``, replacing the table, and return it."
    return job


clean_accounts_job = _clean_job("stg_accounts")
clean_subscriptions_job = _clean_job("stg_subscriptions")
clean_churn_events_job = _clean_job("stg_churn_events")
clean_feature_usage_job = _clean_job("stg_feature_usage")
clean_support_tickets_job = _clean_job("stg_support_tickets")


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------

def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of the five staged feeds."""
    return quality.null_profile(staged(spark, data_dir))


def raw_row_counts_job(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Row counts of the five raw loads."""
    return quality.raw_row_counts(raw_layer(staged(spark, data_dir), loaded_at))


def constraint_violations_job(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Key, parent and length violations of the raw loads."""
    return quality.constraint_violations(raw_layer(staged(spark, data_dir), loaded_at))


def orphan_report_job(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Child rows whose parent id is unknown, per relation."""
    return quality.orphan_report(raw_layer(staged(spark, data_dir), loaded_at))


def duplicate_rows_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and ids with changing content, per staged feed."""
    return quality.duplicate_rows_report(staged(spark, data_dir))


def rejected_rows_job(spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Staged rows dropped before the clean layer, written to the quarantine table."""
    rejected = quality.rejected_rows(staged(spark, data_dir), loaded_at)
    return write_table(rejected, warehouse_root(spark), "rejected_rows")


# ---------------------------------------------------------------------------
# Dimensions and facts
# ---------------------------------------------------------------------------

def dim_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(dimensions.dim_account(clean_layer(spark, data_dir).accounts), warehouse_root(spark),
                       "dim_account")


def dim_subscription_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(dimensions.dim_subscription(clean_layer(spark, data_dir).subscriptions),
                       warehouse_root(spark), "dim_subscription")


def dim_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(dimensions.dim_feature(clean_layer(spark, data_dir).feature_usage), warehouse_root(spark),
                       "dim_feature")


def dim_reason_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(dimensions.dim_reason(clean_layer(spark, data_dir).churn_events), warehouse_root(spark),
                       "dim_reason")


def dim_date_job(spark: SparkSession, data_dir: str, calendar=DEFAULT_CALENDAR) -> DataFrame:
    return write_table(dimensions.dim_date(spark, calendar), warehouse_root(spark), "dim_date")


def fact_subscription_revenue_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    df = facts.fact_subscription_revenue(layer.subscriptions, as_of, calendar)
    return warehouse.write_fact(df, warehouse_root(spark), "fact_subscription_revenue")


def fact_churn_events_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    reasons = dimensions.dim_reason(layer.churn_events)
    df = facts.fact_churn_events(layer.churn_events, layer.accounts, layer.subscriptions, reasons, calendar)
    return warehouse.write_fact(df, warehouse_root(spark), "fact_churn_events")


def fact_feature_usage_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    df = facts.fact_feature_usage(layer.feature_usage, dimensions.dim_feature(layer.feature_usage), calendar)
    return warehouse.write_fact(df, warehouse_root(spark), "fact_feature_usage")


def fact_support_interactions_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    df = facts.fact_support_interactions(clean_layer(spark, data_dir).support_tickets, calendar)
    return warehouse.write_fact(df, warehouse_root(spark), "fact_support_interactions")


def fact_account_monthly_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    df = facts.fact_account_monthly(layer.accounts, layer.subscriptions, layer.churn_events, as_of, calendar)
    return warehouse.write_fact(df, warehouse_root(spark), "fact_account_monthly")


def fact_feature_adoption_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    df = facts.fact_feature_adoption(layer.feature_usage, layer.subscriptions, layer.accounts, calendar)
    return warehouse.write_fact(df, warehouse_root(spark), "fact_feature_adoption")


def fact_customer_health_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    df = facts.fact_customer_health(
        layer.accounts, layer.subscriptions, layer.support_tickets, layer.feature_usage, calendar
    )
    return warehouse.write_fact(df, warehouse_root(spark), "fact_customer_health")


# ---------------------------------------------------------------------------
# Customer 360
# ---------------------------------------------------------------------------

def account_revenue_rollup_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return customer360.account_revenue_rollup(layer.accounts, layer.subscriptions)


def early_feature_activation_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return customer360.early_feature_activation(layer.accounts, layer.subscriptions, layer.feature_usage)


def support_metrics_job(spark, data_dir):
    return customer360.support_metrics(clean_layer(spark, data_dir).support_tickets)


def churn_status_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    return customer360.churn_status(clean_layer(spark, data_dir).churn_events, as_of)


def account_risk_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return customer360.account_risk(layer.accounts, layer.subscriptions, layer.feature_usage, layer.support_tickets)


def account_lifespan_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    layer = clean_layer(spark, data_dir)
    return customer360.account_lifespan(layer.accounts, layer.churn_events, as_of)


def churn_stage_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    layer = clean_layer(spark, data_dir)
    return customer360.churn_stage(layer.accounts, layer.churn_events, as_of)


def churned_revenue_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    layer = clean_layer(spark, data_dir)
    return customer360.churned_revenue(layer.accounts, layer.subscriptions, layer.churn_events, as_of)


def signup_cohort_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    layer = clean_layer(spark, data_dir)
    return customer360.signup_cohort(layer.accounts, layer.churn_events, as_of)


def customer_360_account_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The account view, published under the name ``customer_360_account``."""
    views = warehouse.customer_360_views(clean_layer(spark, data_dir), as_of)
    publish_views({"customer_360_account": views["customer_360_account"]})
    return views["customer_360_account"]


def customer_360_subscription_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The subscription view, published under the name ``customer_360_subscription``."""
    views = warehouse.customer_360_views(clean_layer(spark, data_dir), as_of)
    publish_views({"customer_360_subscription": views["customer_360_subscription"]})
    return views["customer_360_subscription"]


def customer_360_publish_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Publish both views by name; one row count per view."""
    views = warehouse.publish_customer_360(clean_layer(spark, data_dir), as_of)
    counts = row_counts(spark, [(name, spark.table(name)) for name in views])
    return counts.withColumnRenamed("table_name", "view_name")


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------

def churn_summary_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    return analyses.churn_summary(_c360(clean_layer(spark, data_dir), as_of))


def churn_by_plan_tier_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    return analyses.churn_by_segment(_c360(clean_layer(spark, data_dir), as_of), "account_plan_tier")


def churn_by_country_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    return analyses.churn_by_segment(_c360(clean_layer(spark, data_dir), as_of), "country")


def churn_drivers_by_stage_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return analyses.churn_drivers_by_stage(layer.accounts, layer.churn_events)


def cohort_retention_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    layer = clean_layer(spark, data_dir)
    return analyses.cohort_retention(layer.accounts, layer.churn_events, as_of)


def cohort_revenue_concentration_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    return analyses.cohort_revenue_concentration(_c360(clean_layer(spark, data_dir), as_of))


def risk_vs_churn_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Churn per risk level: does the rule-based risk score predict churn?"""
    return analyses.risk_vs_churn(_c360(clean_layer(spark, data_dir), as_of))


def support_by_churn_stage_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    return analyses.support_by_churn_stage(_c360(clean_layer(spark, data_dir), as_of))


def recoverable_arr_job(spark, data_dir, as_of=DEFAULT_AS_OF, rate=analyses.DEFAULT_RECOVERY_RATE):
    return analyses.recoverable_arr(_c360(clean_layer(spark, data_dir), as_of), rate)


def recurring_revenue_trend_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR):
    revenue = facts.fact_subscription_revenue(clean_layer(spark, data_dir).subscriptions, as_of, calendar)
    return analyses.recurring_revenue_trend(revenue)


def mrr_movement_bridge_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR):
    revenue = facts.fact_subscription_revenue(clean_layer(spark, data_dir).subscriptions, as_of, calendar)
    return analyses.mrr_movement_bridge(revenue)


def monthly_churn_rate_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    monthly = facts.fact_account_monthly(layer.accounts, layer.subscriptions, layer.churn_events, as_of, calendar)
    return analyses.monthly_churn_rate(monthly)


def _health(spark, data_dir, calendar):
    layer = clean_layer(spark, data_dir)
    return facts.fact_customer_health(
        layer.accounts, layer.subscriptions, layer.support_tickets, layer.feature_usage, calendar
    )


def health_score_distribution_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    return analyses.health_score_distribution(_health(spark, data_dir, calendar))


def health_deterioration_alerts_job(spark, data_dir, calendar=DEFAULT_CALENDAR, drop=40):
    return analyses.health_deterioration_alerts(_health(spark, data_dir, calendar), drop)


def feature_adoption_vs_churn_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return analyses.feature_adoption_vs_churn(
        layer.accounts, layer.subscriptions, layer.churn_events, layer.feature_usage
    )


def tenure_survival_curve_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    layer = clean_layer(spark, data_dir)
    return analyses.tenure_survival_curve(layer.accounts, layer.churn_events, as_of)


def trial_conversion_by_cohort_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return analyses.trial_conversion_by_cohort(layer.accounts, layer.subscriptions)


def support_resolution_by_priority_job(spark, data_dir):
    return analyses.support_resolution_by_priority(clean_layer(spark, data_dir).support_tickets)


def first_response_sla_breaches_job(spark, data_dir, targets=support.RESPONSE_TARGETS):
    """Tickets answered later than their priority allows, per month and priority."""
    return support.first_response_sla_breaches(clean_layer(spark, data_dir).support_tickets, targets)


def repeat_contacts_by_churn_stage_job(spark, data_dir, days=14):
    """Whether closed tickets come back within ``days`` days, per churn stage."""
    layer = clean_layer(spark, data_dir)
    stages = customer360.churn_stage(layer.accounts, layer.churn_events)
    return support.repeat_contacts_by_churn_stage(stages, layer.support_tickets, days)


def usage_before_churn_job(spark, data_dir, weeks=12):
    """Product usage and tickets in the last weeks before churn, per churn stage."""
    layer = clean_layer(spark, data_dir)
    churned = layer.accounts.select("account_id", "signup_date").join(
        customer360.churn_status(layer.churn_events).select("account_id", "churn_date"), "account_id"
    ).join(customer360.churn_stage(layer.accounts, layer.churn_events), "account_id")
    return support.usage_before_churn(churned, layer.subscriptions, layer.feature_usage, layer.support_tickets, weeks)


def top_features_by_tier_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return analyses.top_features_by_tier(layer.subscriptions, layer.feature_usage)


def reactivated_accounts_job(spark, data_dir):
    return analyses.reactivated_accounts(clean_layer(spark, data_dir).churn_events)


def refund_by_reason_job(spark, data_dir):
    return analyses.refund_by_reason(clean_layer(spark, data_dir).churn_events)


def feedback_term_counts_job(spark, data_dir):
    return analyses.feedback_term_counts(clean_layer(spark, data_dir).churn_events)


# ---------------------------------------------------------------------------
# Usage analytics
# ---------------------------------------------------------------------------

def inactive_account_alerts_job(spark, data_dir, as_of=DEFAULT_AS_OF, days=30):
    layer = clean_layer(spark, data_dir)
    return usage.inactive_account_alerts(layer.accounts, layer.subscriptions, layer.feature_usage, as_of, days)


def usage_decline_accounts_job(spark, data_dir, as_of=DEFAULT_AS_OF, ratio=0.5):
    layer = clean_layer(spark, data_dir)
    return usage.usage_decline_accounts(layer.accounts, layer.subscriptions, layer.feature_usage, as_of, ratio)


def rolling_usage_30d_job(spark, data_dir):
    return usage.rolling_usage_30d(clean_layer(spark, data_dir).feature_usage)


def usage_activity_streaks_job(spark, data_dir):
    return usage.usage_activity_streaks(clean_layer(spark, data_dir).feature_usage)


def daily_active_subscriptions_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    return usage.daily_active_subscriptions(layer.feature_usage, layer.subscriptions, calendar)


def approx_daily_active_subscriptions_job(spark, data_dir, calendar=DEFAULT_CALENDAR):
    layer = clean_layer(spark, data_dir)
    return usage.approx_daily_active_subscriptions(layer.feature_usage, layer.subscriptions, calendar)


def approx_distinct_accounts_by_feature_month_job(spark, data_dir):
    layer = clean_layer(spark, data_dir)
    return usage.approx_distinct_accounts_by_feature_month(layer.feature_usage, layer.subscriptions)


def approx_usage_duration_quantiles_job(spark, data_dir):
    return usage.approx_usage_duration_quantiles(clean_layer(spark, data_dir).feature_usage)


def approx_heavy_subscriptions_job(spark, data_dir):
    return usage.approx_heavy_subscriptions(clean_layer(spark, data_dir).feature_usage)


def overlapping_subscriptions_job(spark, data_dir):
    return usage.overlapping_subscriptions(clean_layer(spark, data_dir).subscriptions)


# ---------------------------------------------------------------------------
# Whole-layer jobs
# ---------------------------------------------------------------------------

def staging_to_raw_load_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT):
    """Profile NULLs, reload the five raw tables and the constraint report; five row counts."""
    root = warehouse_root(spark)
    feeds = staged(spark, data_dir)
    write_table(quality.null_profile(feeds), root, "null_profile")
    raw = warehouse.load_raw(feeds, root, loaded_at)
    return row_counts(spark, list(raw.items()))


def raw_to_clean_load_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT):
    """Recreate the five clean tables from freshly loaded raw tables; five row counts."""
    root = warehouse_root(spark)
    raw = warehouse.load_raw(staged(spark, data_dir), root, loaded_at)
    clean = warehouse.load_clean(raw, root)
    return row_counts(spark, list(clean.as_dict().items()))


def star_schema_build_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR):
    """Write the five dimensions and seven facts from the clean layer; twelve row counts."""
    root = warehouse_root(spark)
    star = warehouse.build_star_schema(spark, clean_layer(spark, data_dir), root, as_of, calendar)
    return row_counts(spark, [(n, star[n]) for n in warehouse.DIMENSION_TABLES + warehouse.FACT_TABLES])


def warehouse_refresh_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT, as_of=DEFAULT_AS_OF,
                          calendar=DEFAULT_CALENDAR):
    """The whole nightly refresh into a new run of the warehouse; one row count per table."""
    return warehouse.refresh_warehouse(spark, data_dir, f"{warehouse_root(spark)}/warehouse", loaded_at, as_of,
                                       calendar)


def churn_report_refresh_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR):
    """Rebuild the churn report from the warehouse that the latest refresh of these feeds stored.

    The staged feeds are read only if no refresh of them has finished yet.
    """
    root = f"{warehouse_root(spark)}/warehouse"
    if warehouse.latest_run(spark, root, data_dir) is None:
        warehouse_refresh_job(spark, data_dir, as_of=as_of, calendar=calendar)
    clean = warehouse.stored_clean_layer(spark, root, warehouse.latest_run(spark, root, data_dir))
    return report.refresh_report(spark, clean, f"{source_root(spark, data_dir)}/churn_report", as_of, calendar)


# ---------------------------------------------------------------------------
# Incremental maintenance
# ---------------------------------------------------------------------------

def _upsert_job(spark, data_dir, feed, table, key, loaded_at):
    from churnlens.operators.snapshots import upsert_latest
    from churnlens.sources.tables import read_latest

    root = source_root(spark, data_dir)
    loader = LOADERS[feed][1]
    batch = loader(read_staged(spark, data_dir, feed), loaded_at)
    merged = upsert_latest(read_latest(spark, root, table), batch, key)
    return write_table(merged, root, table)


def account_snapshot_upsert_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT):
    """Merge the account extracts into the current accounts table (newest extract wins)."""
    return _upsert_job(spark, data_dir, "stg_accounts", "account_snapshot", "account_id", loaded_at)


def subscription_snapshot_upsert_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT):
    """Merge the subscription extracts into the current subscriptions table (newest extract wins)."""
    return _upsert_job(spark, data_dir, "stg_subscriptions", "subscription_snapshot", "subscription_id", loaded_at)


def account_history_scd2_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT):
    """Dated history of account attributes across extracts, written as a table."""
    from churnlens.operators.snapshots import account_history_scd2

    loaded = LOADERS["stg_accounts"][1](read_staged(spark, data_dir, "stg_accounts"), loaded_at)
    return write_table(account_history_scd2(loaded), warehouse_root(spark), "account_history")


def fact_feature_usage_incremental_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT, calendar=DEFAULT_CALENDAR):
    """Merge the usage extracts that arrived since the last run into the additive daily usage fact."""
    from churnlens.operators.clean import clean_feature_usage
    from churnlens.operators.snapshots import merge_new_extracts, usage_fact_from_store

    store = f"{source_root(spark, data_dir)}/fact_feature_usage_incremental"
    raw = LOADERS["stg_feature_usage"][1](read_staged(spark, data_dir, "stg_feature_usage"), loaded_at)
    usage = clean_feature_usage(raw, keep_extracted_at=True)
    merge_new_extracts(spark, store, usage)
    return usage_fact_from_store(spark, store, calendar)


# ---------------------------------------------------------------------------
# Learned models
# ---------------------------------------------------------------------------

def risk_weight_calibration_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Refit the three risk-signal weights against observed churn."""
    from churnlens.operators.models import risk_weight_calibration

    return risk_weight_calibration(_c360(clean_layer(spark, data_dir), as_of))


def _account_features(layer: CleanLayer, as_of):
    from churnlens.operators.models import account_features

    return account_features(layer.accounts, layer.subscriptions, layer.feature_usage, layer.support_tickets, as_of)


def churn_propensity_model_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Learned churn probability per account; the fitted model is saved under the warehouse."""
    from churnlens.operators.models import churn_propensity

    layer = clean_layer(spark, data_dir)
    labels = customer360.churn_status(layer.churn_events, as_of).select("account_id", "is_churned")
    features = _account_features(layer, as_of)
    return churn_propensity(features, labels, f"{warehouse_root(spark)}/models/churn_propensity")


def churn_reason_from_feedback_job(spark, data_dir):
    """Predicted churn reason for every event with usable feedback; the model is saved."""
    from churnlens.operators.models import churn_reason_from_feedback

    churn = clean_layer(spark, data_dir).churn_events
    return churn_reason_from_feedback(churn, f"{warehouse_root(spark)}/models/churn_reason")


def account_behaviour_clusters_job(spark, data_dir, as_of=DEFAULT_AS_OF, k=6):
    """Behavioural segments of accounts from usage, support and revenue profiles."""
    from churnlens.operators.models import account_behaviour_clusters

    return account_behaviour_clusters(_account_features(clean_layer(spark, data_dir), as_of), k)


def churn_feedback_topics_job(spark, data_dir, k=5):
    """Recurring themes of churn feedback and the ticket load behind them."""
    from churnlens.operators.models import churn_feedback_topics

    layer = clean_layer(spark, data_dir)
    return churn_feedback_topics(layer.churn_events, layer.support_tickets, k)


# ---------------------------------------------------------------------------
# Further retention analyses
# ---------------------------------------------------------------------------

def net_revenue_retention_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR, months=12):
    """Monthly net and gross revenue retention of accounts paying a year earlier."""
    revenue = facts.fact_subscription_revenue(clean_layer(spark, data_dir).subscriptions, as_of, calendar)
    return analyses.net_revenue_retention(revenue, months)


def churn_reason_mix_by_tier_job(spark, data_dir):
    """Churn reasons per account plan tier and churn stage."""
    layer = clean_layer(spark, data_dir)
    return analyses.churn_reason_mix_by_tier(layer.accounts, layer.churn_events)


# ---------------------------------------------------------------------------
# Plan changes over time
# ---------------------------------------------------------------------------

def _plan_history(spark, data_dir, layer: CleanLayer) -> DataFrame:
    changes = plan_history.clean_plan_changes(read_staged(spark, data_dir, "stg_plan_changes"))
    return plan_history.subscription_plan_history(layer.subscriptions, changes)


def subscription_plan_history_job(spark, data_dir):
    """Plan, seats and price of each subscription at any time, from its plan changes."""
    return _plan_history(spark, data_dir, clean_layer(spark, data_dir))


def mrr_expansion_contraction_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Monthly MRR from opening to closing: new, reactivated, expansion, contraction and churned revenue."""
    return plan_history.mrr_expansion_contraction(_plan_history(spark, data_dir, clean_layer(spark, data_dir)), as_of)


def cohort_lifetime_revenue_job(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Cumulative revenue per acquired account by signup cohort and age, to set against acquisition cost."""
    layer = clean_layer(spark, data_dir)
    return plan_history.cohort_lifetime_revenue(layer.accounts, _plan_history(spark, data_dir, layer), as_of)


# ---------------------------------------------------------------------------
# Risk signs against the churn that followed
# ---------------------------------------------------------------------------

def risk_score_backtest_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR, horizon=backtest.DEFAULT_HORIZON):
    """Churn per risk level as it stood at the start of each month, free of hindsight."""
    c = clean_layer(spark, data_dir)
    return backtest.risk_score_backtest(
        c.accounts, c.subscriptions, c.churn_events, c.feature_usage, c.support_tickets, as_of, calendar, horizon)


def risk_flag_screening_job(spark, data_dir, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR, horizon=backtest.DEFAULT_HORIZON):
    """How well five behavioural warning signs foretell churn."""
    c = clean_layer(spark, data_dir)
    return backtest.risk_flag_screening(c.accounts, c.subscriptions, c.churn_events, c.feature_usage, c.support_tickets,
                                        _plan_history(spark, data_dir, c), as_of, calendar, horizon)


# ---------------------------------------------------------------------------
# Where rows are lost, and what customers write
# ---------------------------------------------------------------------------

def feed_reconciliation_job(spark, data_dir, loaded_at=DEFAULT_LOADED_AT, calendar=DEFAULT_CALENDAR):
    """What becomes of every staged row and its money or usage; fails if the outcomes don't add up."""
    return reconciliation.feed_reconciliation(staged(spark, data_dir), calendar, loaded_at)


def ticket_pain_points_job(spark, data_dir):
    """Phrases of high-priority tickets that are typical of accounts at each churn stage."""
    layer = clean_layer(spark, data_dir)
    texts = ticket_texts.clean_ticket_texts(read_staged(spark, data_dir, "stg_ticket_texts"))
    return ticket_texts.ticket_pain_points(customer360.churn_stage(layer.accounts, layer.churn_events), layer.support_tickets, texts)
