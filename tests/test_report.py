"""The churn report is built from the stored warehouse and outlives the session that built it."""

import os
import shutil
import tempfile

import pytest

from churnlens.plans import jobs, report, warehouse
from churnlens.sources.staging import STAGED_FEEDS, staged_schema
from churnlens.sources.tables import warehouse_root
from tests.compare import normalise_rows

TABLES = ["churn_summary", "churn_by_plan_tier", "churn_by_country", "churn_drivers_by_stage", "cohort_retention",
          "cohort_revenue_concentration", "risk_vs_churn", "support_by_churn_stage", "recurring_revenue_trend", "recoverable_arr"]


def _rows(df):
    return normalise_rows([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def feeds():
    """A copy of the smallest feeds that the tests can change."""
    scratch_dir = tempfile.mkdtemp(prefix="churnlens-feeds-")
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in os.listdir(data):
        if name.startswith("stg_"):
            shutil.copy(os.path.join(data, name), os.path.join(scratch_dir, name))
    return scratch_dir


def test_report_is_readable_by_name_in_another_session_and_ignores_later_feeds(spark, feeds):
    counts = {r.table_name: r.row_count for r in jobs.churn_report_refresh_job(spark, feeds).collect()}
    assert sorted(counts) == sorted(TABLES)
    later = spark.newSession()
    first = {name: _rows(later.table(name)) for name in TABLES}
    assert {name: len(rows) for name, rows in first.items()} == counts
    for name in ("churn_by_country", "cohort_retention", "recurring_revenue_trend"):
        assert first[name] == _rows(getattr(jobs, f"{name}_job")(spark, feeds)), name
    assert later.table("customer_360_account").count() > 0 and later.table("customer_360_subscription").count() > 0

    # The feeds lose all their accounts, and a refresh begins but does not finish.
    os.remove(os.path.join(feeds, "stg_accounts.parquet"))
    runs = f"{warehouse_root(spark)}/warehouse"
    finished = warehouse.latest_run(spark, runs, feeds)
    with pytest.raises(Exception):
        jobs.warehouse_refresh_job(spark, feeds)
    assert warehouse.latest_run(spark, runs, feeds) == finished
    jobs.churn_report_refresh_job(spark, feeds)
    assert {name: _rows(later.table(name)) for name in TABLES} == first


def test_a_report_that_fails_leaves_the_earlier_one(spark, feeds, monkeypatch):
    jobs.churn_report_refresh_job(spark, feeds)
    before = _rows(spark.newSession().table("churn_by_country"))
    monkeypatch.setattr(report.analyses, "recoverable_arr", lambda c360: c360.selectExpr("raise_error('made up to fail')"))
    with pytest.raises(Exception, match="made up to fail"):
        jobs.churn_report_refresh_job(spark, feeds)
    assert _rows(spark.newSession().table("churn_by_country")) == before


def test_empty_feeds_refresh_and_read_back(spark, scratch_dir):
    for feed in STAGED_FEEDS:
        spark.createDataFrame([], staged_schema(feed)).write.parquet(f"{scratch_dir}/{feed}.parquet")
    counts = {r.table_name: r.row_count for r in jobs.churn_report_refresh_job(spark, scratch_dir).collect()}
    assert (counts["churn_by_country"], counts["cohort_retention"]) == (0, 0)
    monthly = warehouse.current_table(spark, f"{warehouse_root(spark)}/warehouse", "fact_customer_health")
    assert monthly.count() == 0 and "health_score" in monthly.columns
