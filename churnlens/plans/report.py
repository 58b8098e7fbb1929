"""The churn report: all its analyses, computed from the stored warehouse and left readable by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import analyses, facts
from churnlens.plans.layers import CleanLayer
from churnlens.plans.warehouse import VIEWS, customer_360_views, write_concurrently
from churnlens.settings import DEFAULT_AS_OF, DEFAULT_CALENDAR
from churnlens.sources.tables import publish_stored, row_counts, write_table


def report_tables(clean: CleanLayer, c360: DataFrame, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR) -> dict[str, DataFrame]:
    """The ten tables of the report, by name, from the clean layer and the account view over it."""
    return {
        "churn_summary": analyses.churn_summary(c360),
        "churn_by_plan_tier": analyses.churn_by_segment(c360, "account_plan_tier"),
        "churn_by_country": analyses.churn_by_segment(c360, "country"),
        "churn_drivers_by_stage": analyses.churn_drivers_by_stage(clean.accounts, clean.churn_events),
        "cohort_retention": analyses.cohort_retention(clean.accounts, clean.churn_events, as_of),
        "cohort_revenue_concentration": analyses.cohort_revenue_concentration(c360),
        "risk_vs_churn": analyses.risk_vs_churn(c360),
        "support_by_churn_stage": analyses.support_by_churn_stage(c360),
        "recurring_revenue_trend": analyses.recurring_revenue_trend(
            facts.fact_subscription_revenue(clean.subscriptions, as_of, calendar)
        ),
        "recoverable_arr": analyses.recoverable_arr(c360),
    }


def refresh_report(spark: SparkSession, clean: CleanLayer, root: str, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR) -> DataFrame:
    """Write the report's tables and both Customer 360 views under ``root`` and publish them; one row count per table.

    The account view is stored first, so the analyses share one computation of it.
    Names are switched to the new tables only after all of them are written: a
    run that fails leaves the earlier report in place.
    """
    store = lambda tables: write_concurrently({n: (lambda n=n, df=df: write_table(df, root, n)) for n, df in tables.items()})
    views = store(customer_360_views(clean, as_of))
    tables = store(report_tables(clean, views["customer_360_account"], as_of, calendar))
    publish_stored(spark, root, [*VIEWS, *tables])
    return row_counts(spark, tables.items())
