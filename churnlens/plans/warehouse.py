"""The nightly warehouse refresh and its stages.

Stages: staged feeds -> raw (typed) -> clean -> star schema (dimensions, then
facts) -> Customer 360 views.  Each stage writes its tables and reads them
back, so the next stage starts from stored files: lineage stays short and a
lost executor is recovered from storage, not by recomputing the whole chain.

A full refresh writes a complete new copy of every table under
``<root>/runs/<run_id>/`` and, only after every table is written, appends the
run to ``<root>/manifest``.  Readers resolve tables through the latest
finished run, so a refresh that fails part-way leaves the previous tables in
place and readable.  Older runs are kept; removing them is a retention
decision for the operator, not for this job.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import customer360 as c360
from churnlens.operators import dimensions as dims
from churnlens.operators import facts
from churnlens.operators.clean import CLEANERS
from churnlens.operators.quality import constraint_violations, null_profile
from churnlens.plans.layers import CleanLayer, raw_layer, staged
from churnlens.settings import DEFAULT_AS_OF, DEFAULT_CALENDAR, DEFAULT_LOADED_AT
from churnlens.sources.tables import new_version, publish_views, read_if_present, read_table, row_counts, write_table

RAW_TABLES = ["raw_accounts", "raw_subscriptions", "raw_churn_events", "raw_feature_usage", "raw_support_tickets"]
CLEAN_TABLES = ["clean_accounts", "clean_subscriptions", "clean_churn_events", "clean_feature_usage",
                "clean_support_tickets"]
DIMENSION_TABLES = ["dim_account", "dim_subscription", "dim_feature", "dim_date", "dim_reason"]
FACT_TABLES = ["fact_subscription_revenue", "fact_churn_events", "fact_feature_usage", "fact_support_interactions",
               "fact_account_monthly", "fact_feature_adoption", "fact_customer_health"]
VIEWS = ["customer_360_account", "customer_360_subscription"]

# Facts stored partitioned by year and month (the churn fact is small and kept whole).
MONTHLY_FACTS = {"fact_subscription_revenue", "fact_feature_usage", "fact_support_interactions",
                 "fact_account_monthly", "fact_feature_adoption", "fact_customer_health"}


def write_fact(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a fact, partitioned by year and month of ``date_key`` when it is a monthly fact."""
    if name not in MONTHLY_FACTS:
        return write_table(df, root, name)
    columns = df.columns
    with_parts = df
    if "year" not in columns:
        with_parts = df.withColumn("year", (F.col("date_key") / 10000).cast("int")).withColumn(
            "month", ((F.col("date_key") / 100).cast("int") % 100).cast("int")
        )
    stored = write_table(with_parts, root, name, partition_by=("year", "month"))
    return stored.select(*columns)


# Independent tables of one layer are written by concurrent Spark jobs.
MAX_CONCURRENT_WRITES = 8


def write_concurrently(writes: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent table writes as concurrent Spark jobs; results keyed like ``writes``.

    Any failure is raised after all submitted writes finish, so the caller
    never records a partially written layer as complete.
    """
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, max(1, len(writes)))) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        return {name: future.result() for name, future in futures.items()}


def load_raw(feeds: dict[str, DataFrame], root: str, loaded_at=DEFAULT_LOADED_AT) -> dict[str, DataFrame]:
    """Write the five raw tables (replacing them) and the constraint report; return them read back."""
    loaded = raw_layer(feeds, loaded_at)
    stored = write_concurrently(
        {name: (lambda df=df, name=name: write_table(df, root, name)) for name, df in loaded.items()}
    )
    write_table(constraint_violations(stored), root, "constraint_violations")
    return stored


def load_clean(raw: dict[str, DataFrame], root: str) -> CleanLayer:
    """Write the five clean tables from the raw ones; return them read back."""
    stored = write_concurrently({
        clean_name: (lambda cleaner=cleaner, raw_name=raw_name, clean_name=clean_name:
                     write_table(cleaner(raw[raw_name]), root, clean_name))
        for raw_name, (clean_name, cleaner) in CLEANERS.items()
    })
    return CleanLayer(
        accounts=stored["clean_accounts"],
        subscriptions=stored["clean_subscriptions"],
        churn_events=stored["clean_churn_events"],
        feature_usage=stored["clean_feature_usage"],
        support_tickets=stored["clean_support_tickets"],
    )


def build_star_schema(
    spark: SparkSession, clean: CleanLayer, root: str, as_of=DEFAULT_AS_OF, calendar=DEFAULT_CALENDAR
) -> dict[str, DataFrame]:
    """Write the five dimensions, then the seven facts that use them."""
    dim_frames = {
        "dim_account": dims.dim_account(clean.accounts),
        "dim_subscription": dims.dim_subscription(clean.subscriptions),
        "dim_feature": dims.dim_feature(clean.feature_usage),
        "dim_date": dims.dim_date(spark, calendar),
        "dim_reason": dims.dim_reason(clean.churn_events),
    }
    out: dict[str, DataFrame] = write_concurrently(
        {name: (lambda df=df, name=name: write_table(df, root, name)) for name, df in dim_frames.items()}
    )
    built = {
        "fact_subscription_revenue": facts.fact_subscription_revenue(clean.subscriptions, as_of, calendar),
        "fact_churn_events": facts.fact_churn_events(
            clean.churn_events, clean.accounts, clean.subscriptions, out["dim_reason"], calendar
        ),
        "fact_feature_usage": facts.fact_feature_usage(clean.feature_usage, out["dim_feature"], calendar),
        "fact_support_interactions": facts.fact_support_interactions(clean.support_tickets, calendar),
        "fact_account_monthly": facts.fact_account_monthly(
            clean.accounts, clean.subscriptions, clean.churn_events, as_of, calendar
        ),
        "fact_feature_adoption": facts.fact_feature_adoption(
            clean.feature_usage, clean.subscriptions, clean.accounts, calendar
        ),
        "fact_customer_health": facts.fact_customer_health(
            clean.accounts, clean.subscriptions, clean.support_tickets, clean.feature_usage, calendar
        ),
    }
    out.update(write_concurrently(
        {name: (lambda df=df, name=name: write_fact(df, root, name)) for name, df in built.items()}
    ))
    return out


def customer_360_views(clean: CleanLayer, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    args = (clean.accounts, clean.subscriptions, clean.churn_events, clean.feature_usage, clean.support_tickets)
    return {
        "customer_360_account": c360.customer_360_account(*args, as_of=as_of),
        "customer_360_subscription": c360.customer_360_subscription(*args, as_of=as_of),
    }


def publish_customer_360(clean: CleanLayer, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Register both Customer 360 views by name, replacing earlier definitions."""
    views = customer_360_views(clean, as_of)
    publish_views(views)
    return views


#: The manifest has one row per finished run and table; ``source`` is the folder of the staged feeds.
MANIFEST_SCHEMA = "table_name string, row_count long, source string, run_id string"


def latest_run(spark: SparkSession, root: str, source: str | None = None) -> str | None:
    """The newest finished run, of the feeds in folder ``source`` if given; None before the first refresh."""
    manifest = read_if_present(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    if manifest is None:
        return None
    if source is not None:
        manifest = manifest.filter(F.col("source") == source.rstrip("/"))
    return manifest.agg(F.max("run_id")).first()[0]


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of the latest finished refresh."""
    run = latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no finished warehouse refresh under {root}")
    return read_table(spark, f"{root}/runs/{run}", name)


def stored_clean_layer(spark: SparkSession, root: str, run_id: str) -> CleanLayer:
    """The clean layer that a finished refresh stored."""
    tables = [read_table(spark, f"{root}/runs/{run_id}", name) for name in CLEAN_TABLES]
    return CleanLayer(*tables)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str,
    loaded_at=DEFAULT_LOADED_AT,
    as_of=DEFAULT_AS_OF,
    calendar=DEFAULT_CALENDAR,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild every layer from the staged feeds under ``data_dir``; one row count per table.

    The NULL profile of each feed and the constraint report are written beside
    the tables.  The two Customer 360 views are stored as tables of the run and
    published under their names.
    """
    run_id = run_id or new_version()
    run_root = f"{root.rstrip('/')}/runs/{run_id}"
    feeds = staged(spark, data_dir)
    write_table(null_profile(feeds), run_root, "null_profile")
    raw = load_raw(feeds, run_root, loaded_at)
    clean = load_clean(raw, run_root)
    star = build_star_schema(spark, clean, run_root, as_of, calendar)
    views = write_concurrently({
        name: (lambda df=df, name=name: write_table(df, run_root, name))
        for name, df in customer_360_views(clean, as_of).items()
    })
    publish_views(views)
    tables = [*raw.items(), *clean.as_dict().items()]
    tables += [(n, star[n]) for n in DIMENSION_TABLES + FACT_TABLES] + list(views.items())
    counts = write_table(row_counts(spark, tables), run_root, "row_counts")
    manifest = counts.select("table_name", "row_count", F.lit(data_dir.rstrip("/")).alias("source"), F.lit(run_id).alias("run_id"))
    manifest.write.mode("append").partitionBy("run_id").parquet(f"{root.rstrip('/')}/manifest")
    return counts
