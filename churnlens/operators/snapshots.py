"""Incremental maintenance: keyed upserts, dated history (SCD2) and an additive fact.

Spark's built-in Parquet tables have no MERGE, so each merge is expressed as
DataFrame algebra whose result does not depend on the order or batching of
its inputs:

* **Upsert** keeps, per key, the greatest row under the latest-version rule
  (latest ``extracted_at``, ties by the remaining columns).  A maximum is
  commutative and idempotent, so any batching and any replay give the same
  table.
* **SCD2 history** sorts each key's distinct rows by extract time and opens a
  new version whenever an attribute changes, closing the previous one.
* **Additive fact** sums usage per natural key (subscription, feature, beta
  flag, day) and batch.  Each batch's sums lie in a folder of their own, which a
  replay overwrites; the fact adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.clean import latest_version
from churnlens.operators.dimensions import dim_feature
from churnlens.operators.facts import FACT_FEATURE_USAGE_SQL
from churnlens.operators.load import LOAD_STEPS_SQL
from churnlens.settings import DEFAULT_CALENDAR, as_date
from churnlens.sources.tables import read_if_present
from churnlens.sqltext import with_steps


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into ``current``: per key, the newest extract wins.

    ``created_at`` is not part of a snapshot, so it is dropped from the batch.
    """
    incoming = batch.drop("created_at")
    merged = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_version(merged, key)


def account_history_scd2(loaded_accounts: DataFrame) -> DataFrame:
    """One row per account version with its validity interval.

    Exact repeats are removed first (combined map-side), so the per-account
    window only sees distinct extracts of that account.
    """
    attrs = ["account_name", "industry", "country", "signup_date", "referral_source", "plan_tier", "seats",
             "is_trial", "churn_flag"]
    rows = loaded_accounts.select("account_id", "extracted_at", *attrs).distinct()
    order = Window.partitionBy("account_id").orderBy(
        F.col("extracted_at").asc(), *[F.col(c).asc_nulls_first() for c in attrs]
    )
    prev = F.lag(F.struct(*attrs)).over(order)
    changed = prev.isNull() | ~prev.eqNullSafe(F.struct(*attrs))
    versions = rows.withColumn("_changed", changed).filter("_changed")
    by_start = Window.partitionBy("account_id").orderBy(
        F.col("extracted_at").asc(), *[F.col(c).asc_nulls_first() for c in attrs]
    )
    nxt = F.lead("extracted_at").over(by_start)
    return versions.select(
        "account_id",
        F.col("extracted_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *attrs,
    )


# ---------------------------------------------------------------------------
# Additive daily usage fact
# ---------------------------------------------------------------------------

NATURAL_KEY = ["subscription_id", "feature_name", "is_beta_feature", "usage_date"]


def usage_daily_sums(usage: DataFrame, *more: str) -> DataFrame:
    """Usage summed per natural key and the columns in ``more``."""
    return usage.groupBy(*NATURAL_KEY, *more).agg(
        F.sum("usage_count").cast("bigint").alias("usage_count"),
        F.sum("usage_duration_secs").cast("bigint").alias("usage_duration_secs"),
        F.sum("error_count").cast("bigint").alias("error_count"),
    )


def merge_usage_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str) -> None:
    """Merge clean usage rows into the additive store at ``store`` as batch ``batch_id``.

    The caller names batches; merging an id again replaces what it held.
    """
    merge_usage_batches(spark, store, batch.withColumn("batch_id", F.lit(batch_id)))


def merge_usage_batches(spark: SparkSession, store: str, usage: DataFrame) -> None:
    """Merge clean usage rows that carry the ``batch_id`` they belong to.

    The sums of each batch are stored in a folder of its own, which is also the only
    record that the batch was merged.  A replay overwrites that folder, so it never
    counts twice, and a run that stops half-way is mended by running it again.
    """
    sums = usage_daily_sums(usage, "batch_id")
    (
        sums.hint("rebalance", "batch_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{store}/batches")
    )


def merge_new_extracts(spark: SparkSession, store: str, usage: DataFrame) -> None:
    """Merge the clean usage rows exported after everything that the store already holds.

    The batch is named by its last ``extracted_at``, so the store itself records how
    far the extracts were merged.  ``usage`` may hold the whole history or only what
    is new: rows up to the recorded time are skipped, before they are summed.
    """
    batches = read_if_present(spark, f"{store}/batches")
    done = None if batches is None else batches.agg(F.max("batch_id")).first()[0]
    exported = F.date_format("extracted_at", "yyyyMMdd'T'HHmmssSSSSSS")
    fresh = usage if done is None else usage.filter(exported > done)
    last = fresh.agg(F.max(exported)).first()[0]
    if last is not None:
        merge_usage_batch(spark, store, fresh.filter(exported <= last), last)


def usage_fact_from_store(spark: SparkSession, store: str, calendar=DEFAULT_CALENDAR) -> DataFrame:
    """The daily usage fact (subscription, feature key, day) from the additive store.

    Surrogate feature keys are attached at read time from all merged pairs,
    so a feature first seen in a late batch never renumbers stored rows.
    """
    sums = usage_daily_sums(spark.read.parquet(f"{store}/batches"))
    features = dim_feature(sums.select("feature_name", "is_beta_feature"))
    start, end = (as_date(d) for d in calendar)
    kept = sums.filter(F.col("feature_name").isNotNull() & F.col("usage_date").between(F.lit(start), F.lit(end)))
    keys = features.select("feature_key", F.col("feature_name").alias("_fn"), F.col("is_beta_feature").alias("_fb"))
    on = (F.col("feature_name") == F.col("_fn")) & F.col("is_beta_feature").eqNullSafe(F.col("_fb"))
    return kept.join(keys, on).select(
        "subscription_id",
        "feature_key",
        (F.year("usage_date") * 10000 + F.month("usage_date") * 100 + F.dayofmonth("usage_date"))
        .cast("int").alias("date_key"),
        "usage_count",
        "usage_duration_secs",
        "error_count",
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL (see churnlens.sqltext)
# ---------------------------------------------------------------------------

def _latest_load_sql(step: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in (key, "extracted_at"))
    cols = ", ".join(c for c in columns)
    return with_steps(LOAD_STEPS_SQL, f"""
SELECT {cols} FROM {step}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extracted_at DESC, {order}, created_at DESC) = 1
""")


_ACCOUNT_COLUMNS = ["account_id", "account_name", "industry", "country", "signup_date", "referral_source",
                    "plan_tier", "seats", "is_trial", "churn_flag", "extracted_at"]
_SUBSCRIPTION_COLUMNS = ["subscription_id", "account_id", "start_date", "end_date", "plan_tier", "seats",
                         "mrr_amount", "arr_amount", "is_trial", "upgrade_flag", "downgrade_flag", "churn_flag",
                         "billing_frequency", "auto_renew_flag", "extracted_at"]

ACCOUNT_SNAPSHOT_UPSERT_SQL = _latest_load_sql("load_accounts", "account_id", _ACCOUNT_COLUMNS)
SUBSCRIPTION_SNAPSHOT_UPSERT_SQL = _latest_load_sql("load_subscriptions", "subscription_id", _SUBSCRIPTION_COLUMNS)

_ATTRS = "account_name, industry, country, signup_date, referral_source, plan_tier, seats, is_trial, churn_flag"
_ATTR_ORDER = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in _ATTRS.split(","))

ACCOUNT_HISTORY_SCD2_SQL = with_steps(LOAD_STEPS_SQL, f"""
SELECT account_id, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current, {_ATTRS}
FROM (
  SELECT *, lag(row({_ATTRS})) OVER (PARTITION BY account_id ORDER BY extracted_at, {_ATTR_ORDER}) AS prev
  FROM (SELECT DISTINCT account_id, extracted_at, {_ATTRS} FROM load_accounts)
) WHERE prev IS NULL OR prev IS DISTINCT FROM row({_ATTRS})
WINDOW w AS (PARTITION BY account_id ORDER BY extracted_at, {_ATTR_ORDER})
""")

FACT_FEATURE_USAGE_INCREMENTAL_SQL = FACT_FEATURE_USAGE_SQL
