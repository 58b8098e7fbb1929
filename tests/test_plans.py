"""Plan shape and warehouse refresh behaviour."""

import os

import pytest

from churnlens.operators import analyses, dimensions, facts
from churnlens.plans import jobs, warehouse
from churnlens.plans.layers import clean_layer
from tests.compare import normalise_rows

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

LAZY_JOBS = [
    "customer_360_account", "customer_360_subscription", "churn_drivers_by_stage", "cohort_retention",
    "feature_adoption_vs_churn", "tenure_survival_curve", "overlapping_subscriptions", "rolling_usage_30d",
    "usage_activity_streaks", "daily_active_subscriptions", "approx_heavy_subscriptions", "monthly_churn_rate",
    "health_deterioration_alerts", "mrr_movement_bridge", "recurring_revenue_trend", "inactive_account_alerts",
]


def _data(name="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_or_python_nodes(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, _data()))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_usage_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.daily_active_subscriptions_job(spark, _data()))
    schemas = [line for line in plan.split("\n") if "stg_feature_usage" in line and "ReadSchema" in line]
    assert schemas and all("error_count" not in s and "usage_duration_secs" not in s for s in schemas)


def _snapshot(spark, root, name):
    return normalise_rows([tuple(r) for r in warehouse.current_table(spark, root, name).collect()])


def test_refresh_is_repeatable_and_failures_keep_previous_tables(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, _data(), root).collect()}
    assert len(counts) == 24
    first_run = warehouse.latest_run(spark, root)
    first = {n: _snapshot(spark, root, n) for n in ("clean_accounts", "fact_customer_health", "customer_360_account")}
    warehouse.refresh_warehouse(spark, _data(), root)
    assert warehouse.latest_run(spark, root) != first_run
    assert {n: _snapshot(spark, root, n) for n in first} == first
    before = warehouse.latest_run(spark, root)
    with pytest.raises(Exception):
        warehouse.refresh_warehouse(spark, os.path.join(scratch_dir, "missing"), root)
    assert warehouse.latest_run(spark, root) == before
    assert spark.table("customer_360_account").count() == counts["customer_360_account"]


def test_monthly_facts_are_partitioned(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    warehouse.refresh_warehouse(spark, _data(), root)
    run = warehouse.latest_run(spark, root)
    versions = f"{root}/runs/{run}/fact_customer_health/versions"
    [version] = os.listdir(versions)
    assert os.path.isdir(f"{versions}/{version}/year=2024/month=3")
    assert warehouse.current_table(spark, root, "fact_customer_health").filter("date_key between 20240301 and 20240331").count() > 0


def test_grains_are_unique(spark):
    data = _data("sf0.01")
    for name, key in [
        ("fact_customer_health", ["account_id", "date_key"]),
        ("fact_account_monthly", ["account_id", "date_key"]),
        ("fact_feature_usage", ["subscription_id", "feature_key", "date_key"]),
        ("fact_subscription_revenue", ["subscription_id", "date_key"]),
        ("fact_feature_adoption", ["account_id", "feature_name", "date_key"]),
        ("customer_360_account", ["account_id"]),
        ("cohort_retention", ["cohort_month", "age_months"]),
    ]:
        df = getattr(jobs, f"{name}_job")(spark, data)
        assert df.count() == df.select(*key).distinct().count(), name


def test_monotone_curves(spark):
    data = _data("sf0.01")
    retention = jobs.cohort_retention_job(spark, data).collect()
    by_cohort = {}
    for r in sorted(retention, key=lambda r: (r.cohort_month, r.age_months)):
        prev = by_cohort.get(r.cohort_month)
        assert prev is None or r.retained <= prev
        by_cohort[r.cohort_month] = r.retained
    survival = [r.survival for r in sorted(jobs.tenure_survival_curve_job(spark, data).collect(),
                                           key=lambda r: r.tenure_month)]
    assert all(b <= a + 1e-12 for a, b in zip(survival, survival[1:]))


def test_publish_registers_both_views(spark):
    published = jobs.customer_360_publish_job(spark, _data())
    assert published.columns == ["view_name", "row_count"]
    counts = {r.view_name: r.row_count for r in published.collect()}
    assert set(counts) == {"customer_360_account", "customer_360_subscription"}
    assert spark.table("customer_360_account").count() == counts["customer_360_account"]
    assert spark.sql("SELECT count(*) FROM customer_360_subscription").first()[0] == counts["customer_360_subscription"]


def test_runner_lists_every_job():
    from churnlens.__main__ import job_names

    names = job_names()
    assert "risk_vs_churn" in names and "warehouse_refresh" in names and len(names) >= 87
    assert not any(n.startswith("_") for n in names)


@pytest.mark.parametrize("name", ["fact_account_monthly", "fact_customer_health"])
def test_sides_with_a_row_per_account_and_month_are_not_broadcast(spark, name):
    layer = clean_layer(spark, _data())
    sides = {
        "fact_account_monthly": (layer.accounts, layer.subscriptions, layer.churn_events),
        "fact_customer_health": (layer.accounts, layer.subscriptions, layer.support_tickets, layer.feature_usage),
    }
    joins = [line for line in _plan(getattr(facts, name)(*sides[name])).split("\n") if "Join" in line and "period" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in join for join in joins)


def _broadcast_keys(df):
    return {line.split("[", 1)[1].split("#")[0] for line in _plan(df).split("\n") if "BroadcastHashJoin [" in line}


def test_no_fact_builds_a_side_per_account_or_subscription_in_the_driver(spark):
    layer = clean_layer(spark, _data())
    reasons = dimensions.dim_reason(layer.churn_events)
    for df in (
        facts.fact_churn_events(layer.churn_events, layer.accounts, layer.subscriptions, reasons),
        facts.fact_feature_adoption(layer.feature_usage, layer.subscriptions, layer.accounts),
        facts.fact_customer_health(layer.accounts, layer.subscriptions, layer.support_tickets, layer.feature_usage),
    ):
        assert not _broadcast_keys(df) & {"subscription_id", "churn_event_id"}


def test_customer_360_views_build_no_side_in_the_driver(spark):
    for view in warehouse.customer_360_views(clean_layer(spark, _data())).values():
        assert not _broadcast_keys(view)


def test_report_analyses_merge_accounts_with_their_churn(spark):
    layer = clean_layer(spark, _data())
    assert "account_id" not in _broadcast_keys(analyses.churn_drivers_by_stage(layer.accounts, layer.churn_events))
    assert "account_id" not in _broadcast_keys(analyses.cohort_retention(layer.accounts, layer.churn_events))


def test_monthly_churn_rate_builds_no_account_months_in_the_driver(spark):
    assert "account_id" not in _broadcast_keys(jobs.monthly_churn_rate_job(spark, _data()))


def test_orphan_report_counts_rows_by_parent_before_it_shuffles_them(spark):
    # Spark would move an anti join before the counting, so there must be none.
    assert "Join" not in _plan(jobs.orphan_report_job(spark, _data()))
