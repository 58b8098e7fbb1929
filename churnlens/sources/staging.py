"""Staged feeds: declared all-text schemas and a reader.

Every source column of a staged feed is text exactly as exported, plus
``extracted_at``, the time the source exported the row.  Declaring that schema
on read (instead of inferring it) keeps a malformed extract from changing the
types that the load rules expect, and lets Parquet prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Source columns of each staged feed, in export order (all text).
STAGED_COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_accounts": (
        "account_id", "account_name", "industry", "country", "signup_date",
        "referral_source", "plan_tier", "seats", "is_trial", "churn_flag",
    ),
    "stg_subscriptions": (
        "subscription_id", "account_id", "start_date", "end_date", "plan_tier",
        "seats", "mrr_amount", "arr_amount", "is_trial", "upgrade_flag",
        "downgrade_flag", "churn_flag", "billing_frequency", "auto_renew_flag",
    ),
    "stg_churn_events": (
        "churn_event_id", "account_id", "churn_date", "reason_code",
        "refund_amount_usd", "preceding_upgrade_flag", "preceding_downgrade_flag",
        "is_reactivation", "feedback_text",
    ),
    "stg_support_tickets": (
        "ticket_id", "account_id", "submitted_at", "closed_at",
        "resolution_time_hours", "priority", "first_response_time_minutes",
        "satisfaction_score", "escalation_flag",
    ),
    "stg_feature_usage": (
        "usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
        "usage_duration_secs", "error_count", "is_beta_feature",
    ),
    "stg_plan_changes": (
        "change_id", "subscription_id", "changed_on", "old_plan_tier", "new_plan_tier",
        "old_seats", "new_seats", "old_mrr_amount", "new_mrr_amount",
    ),
    "stg_ticket_texts": ("ticket_id", "subject", "description"),
}

#: The feeds that every warehouse refresh loads; the others are read by the jobs that need them.
STAGED_FEEDS = ("stg_accounts", "stg_subscriptions", "stg_churn_events", "stg_support_tickets", "stg_feature_usage")


def staged_schema(feed: str) -> StructType:
    """All-text schema of a staged feed, ending with ``extracted_at``."""
    fields = [StructField(c, StringType(), True) for c in STAGED_COLUMNS[feed]]
    fields.append(StructField("extracted_at", TimestampNTZType(), True))
    return StructType(fields)


def read_staged(spark: SparkSession, root: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one staged feed stored as ``<root>/<feed>.<fmt>`` with its declared schema.

    ``fmt`` is any Spark file source (``parquet``, ``csv``, ``json``, ``orc``).  CSV
    extracts are read with a header row, keeping a quoted empty field (blank
    text) distinct from an unquoted empty one (NULL) and keeping padding.
    """
    reader = spark.read.schema(staged_schema(feed))
    path = f"{root.rstrip('/')}/{feed}.{fmt}"
    if fmt == "csv":
        # Unquoted empty fields become this marker and then NULL; quoted empty fields stay "".
        null_marker = "\u0001"
        return (
            reader.option("header", True)
            .option("nullValue", null_marker)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return reader.format(fmt).load(path)


def read_all_staged(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five feeds of the warehouse by name."""
    return {feed: read_staged(spark, root, feed, fmt) for feed in STAGED_FEEDS}
