"""Data-quality reports over the staged feeds and the raw loads.

Every report is a handful of global or grouped aggregates, so each feed is
scanned once per report and partial aggregation absorbs hot keys.  Reports
that need per-id facts (duplicate keys, orphans, repeated ids) first reduce
the feed to one row per id, then join or count, so no single id ever sends all
of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.load import LOADERS
from churnlens.settings import DEFAULT_LOADED_AT
from churnlens.sources.staging import STAGED_COLUMNS, STAGED_FEEDS

# Declared maximum lengths (characters) of the raw tables' text columns.
ID_LENGTH = 30
COLUMN_LENGTHS = {
    "raw_accounts": {"account_id": 30, "account_name": 100, "industry": 100, "country": 2,
                     "referral_source": 100, "plan_tier": 50},
    "raw_subscriptions": {"subscription_id": 30, "account_id": 30, "plan_tier": 50, "billing_frequency": 25},
    "raw_churn_events": {"churn_event_id": 30, "account_id": 30, "reason_code": 50, "feedback_text": 1000},
    "raw_feature_usage": {"usage_id": 30, "subscription_id": 30, "feature_name": 100},
    "raw_support_tickets": {"ticket_id": 30, "account_id": 30, "priority": 20},
}

# Primary keys of the raw tables (usage ids are not unique by design).
PRIMARY_KEYS = {
    "raw_accounts": "account_id",
    "raw_subscriptions": "subscription_id",
    "raw_churn_events": "churn_event_id",
    "raw_support_tickets": "ticket_id",
}

# Required parent ids: child table -> (parent id column, parent table).
PARENTS = {
    "raw_subscriptions": ("account_id", "raw_accounts"),
    "raw_churn_events": ("account_id", "raw_accounts"),
    "raw_support_tickets": ("account_id", "raw_accounts"),
    "raw_feature_usage": ("subscription_id", "raw_subscriptions"),
}


def _unpivot_counts(wide: DataFrame, names: list[str], prefix_cols: dict[str, str], name_col: str, value_col: str):
    """Turn a one-row frame of counts into one row per count."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    fixed = [F.lit(v).alias(k) for k, v in prefix_cols.items()]
    return wide.select(*fixed, F.expr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})"))


def null_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every staged feed (blank text is not NULL)."""
    parts = []
    for table, df in feeds.items():
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        parts.append(_unpivot_counts(wide, df.columns, {"table_name": table}, "column_name", "null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_count").cast("bigint").alias("null_count"))


def raw_row_counts(loaded: dict[str, DataFrame]) -> DataFrame:
    """Row count of each raw table, keyed by raw table name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in loaded.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(loaded: dict[str, DataFrame]) -> DataFrame:
    """Rows that would break declared keys, required parents or column lengths.

    ``loaded`` maps raw table names to load outputs.  One row per table, rule
    and column with at least one offending row.
    """
    parts = []
    for table, df in loaded.items():
        rules = []
        for col, limit in COLUMN_LENGTHS[table].items():
            rules.append((f"too_long|{col}", F.count_if(F.length(col) > limit)))
        if table in PARENTS:
            parent = PARENTS[table][0]
            rules.append((f"null_parent|{parent}", F.count_if(F.col(parent).isNull() | (F.col(parent) == ""))))
        names = [n for n, _ in rules]
        wide = df.agg(*[expr.alias(n) for n, expr in rules])
        parts.append(_unpivot_counts(wide, names, {"table_name": table}, "rule_column", "n_rows"))
        if table in PRIMARY_KEYS:
            key = PRIMARY_KEYS[table]
            dup = (
                df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
                .select(F.lit(table).alias("table_name"), F.lit(f"duplicate_key|{key}").alias("rule_column"), "n_rows")
            )
            parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_rows") > 0).select(
        "table_name",
        F.split_part("rule_column", F.lit("|"), F.lit(1)).alias("rule"),
        F.split_part("rule_column", F.lit("|"), F.lit(2)).alias("column_name"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def orphan_report(loaded: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-empty parent id matches no parent row, per relation.

    Children and parents are counted together by parent id, which combines
    map-side.  An anti join would not: Spark moves it before the counting, and so
    shuffles and sorts every child row.
    """
    parts = []
    for child, (col, parent) in PARENTS.items():
        children = loaded[child].filter(F.col(col).isNotNull() & (F.col(col) != ""))
        ids = children.select(F.col(col).alias("id"), F.lit(1).alias("n"), F.lit(0).alias("known")).union(
            loaded[parent].select(F.col(PRIMARY_KEYS[parent]), F.lit(0), F.lit(1))
        )
        orphans = ids.groupBy("id").agg(F.sum("n").alias("n"), F.max("known").alias("known")).filter(F.col("known") == 0)
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_ids"),
            ).select(
                F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_ids"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats and ids carrying different content, per staged feed.

    Rows are first grouped on all columns (exact repeats combine map-side),
    then per trimmed id, then globally: two shuffles, no join.
    """
    parts = []
    for table, df in feeds.items():
        id_col = df.columns[0]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = rows.groupBy(F.trim(F.col(id_col)).alias("_id")).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows")
        )
        parts.append(
            per_id.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("_id").isNotNull() & (F.col("_id") != "") & (F.col("_versions") >= 2)).alias(
                    "repeated_ids"
                ),
            ).select(
                F.lit(table).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "repeated_ids",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Required dates checked by the clean step, per staged feed.
_REQUIRED_DATE = {
    "stg_subscriptions": "start_date",
    "stg_churn_events": "churn_date",
    "stg_feature_usage": "usage_date",
    "stg_support_tickets": "submitted_at",
}


def _latest_with_copies(loaded: DataFrame, key: str) -> DataFrame:
    """The latest version of each id together with how many staged rows equal it."""
    grouped = loaded.groupBy(*loaded.columns).agg(F.count(F.lit(1)).alias("_copies"))
    order = ["extracted_at"] + [c for c in loaded.columns if c not in (key, "extracted_at")] + ["_copies"]
    best = grouped.groupBy(key).agg(F.max(F.struct(*order)).alias("_v"))
    return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in order])


def rejected_rows(feeds: dict[str, DataFrame], loaded_at=None) -> DataFrame:
    """Every staged row dropped on the way to the clean layer, with the reason.

    Reasons: ``missing_id`` (own id NULL or empty), ``missing_date`` (required
    date NULL after parsing) and ``end_before_start`` (subscriptions).  Rows
    replaced by a later version of their id are not rejections; when the
    latest version itself is dropped, each staged copy of it is reported.
    """
    loaded_at = loaded_at or DEFAULT_LOADED_AT
    parts = []
    for feed, df in feeds.items():
        id_col = STAGED_COLUMNS[feed][0]
        trimmed = F.trim(F.col(id_col))
        parts.append(
            df.filter(trimmed.isNull() | (trimmed == "")).select(
                F.lit(feed).alias("table_name"),
                F.lit("missing_id").alias("reason"),
                F.lit(None).cast("string").alias("source_id"),
                F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
            )
        )
        if feed not in _REQUIRED_DATE:
            continue
        loader = LOADERS[feed][1]
        loaded = loader(df, loaded_at)
        date_col = _REQUIRED_DATE[feed]
        reason = F.when(F.col(date_col).isNull(), F.lit("missing_date"))
        if feed == "stg_subscriptions":
            reason = reason.when(
                F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date")), F.lit("end_before_start")
            )
        if feed == "stg_feature_usage":
            dropped = loaded.withColumn("reason", reason).filter(F.col("reason").isNotNull())
        else:
            latest = _latest_with_copies(loaded, id_col)
            dropped = (
                latest.withColumn("reason", reason)
                .filter(F.col("reason").isNotNull())
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            )
        parts.append(
            dropped.select(
                F.lit(feed).alias("table_name"),
                "reason",
                F.col(id_col).alias("source_id"),
                "extracted_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the staged tables (see churnlens.sqltext)
# ---------------------------------------------------------------------------

def _null_profile_sql() -> str:
    selects = []
    for feed in STAGED_FEEDS:
        cols = STAGED_COLUMNS[feed]
        for c in (*cols, "extracted_at"):
            selects.append(
                f"SELECT '{feed}' AS table_name, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {feed}"
            )
    return "\nUNION ALL ".join(selects)


NULL_PROFILE_SQL = _null_profile_sql()


def _constraint_sql() -> str:
    from churnlens.operators.load import LOAD_STEPS_SQL
    from churnlens.sqltext import with_steps

    raw_to_step = {
        "raw_accounts": "load_accounts", "raw_subscriptions": "load_subscriptions",
        "raw_churn_events": "load_churn_events", "raw_feature_usage": "load_feature_usage",
        "raw_support_tickets": "load_support_tickets",
    }
    parts = []
    for table, step in raw_to_step.items():
        for col, limit in COLUMN_LENGTHS[table].items():
            parts.append(
                f"SELECT '{table}' AS table_name, 'too_long' AS rule, '{col}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE length({col}) > {limit}) AS BIGINT) AS n_rows FROM {step}"
            )
        if table in PARENTS:
            col = PARENTS[table][0]
            parts.append(
                f"SELECT '{table}', 'null_parent', '{col}', "
                f"CAST(count(*) FILTER (WHERE {col} IS NULL OR {col} = '') AS BIGINT) FROM {step}"
            )
        if table in PRIMARY_KEYS:
            key = PRIMARY_KEYS[table]
            parts.append(
                f"SELECT '{table}', 'duplicate_key', '{key}', CAST(coalesce(sum(n), 0) AS BIGINT) "
                f"FROM (SELECT count(*) AS n FROM {step} GROUP BY {key} HAVING count(*) > 1)"
            )
    body = "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE n_rows > 0"
    return with_steps(LOAD_STEPS_SQL, body)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()


def _orphan_sql() -> str:
    from churnlens.operators.load import LOAD_STEPS_SQL
    from churnlens.sqltext import with_steps

    step = {
        "raw_accounts": "load_accounts", "raw_subscriptions": "load_subscriptions",
        "raw_churn_events": "load_churn_events", "raw_feature_usage": "load_feature_usage",
        "raw_support_tickets": "load_support_tickets",
    }
    parts = []
    for child, (col, parent) in PARENTS.items():
        key = PRIMARY_KEYS[parent]
        parts.append(
            f"SELECT '{child}' AS child_table, '{parent}' AS parent_table, "
            f"CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.{col}) AS BIGINT) AS orphan_ids "
            f"FROM {step[child]} c WHERE c.{col} IS NOT NULL AND c.{col} <> '' "
            f"AND NOT EXISTS (SELECT 1 FROM {step[parent]} p WHERE p.{key} = c.{col})"
        )
    return with_steps(LOAD_STEPS_SQL, "\nUNION ALL ".join(parts))


ORPHAN_REPORT_SQL = _orphan_sql()


def _duplicate_sql() -> str:
    parts = []
    for feed in STAGED_FEEDS:
        cols = STAGED_COLUMNS[feed]
        all_cols = ", ".join((*cols, "extracted_at"))
        id_col = cols[0]
        parts.append(
            f"SELECT '{feed}' AS table_name, CAST((SELECT count(*) FROM {feed}) AS BIGINT) AS row_count, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT {all_cols} FROM {feed})) AS BIGINT) AS distinct_rows, "
            f"CAST((SELECT count(*) FROM {feed}) - (SELECT count(*) FROM (SELECT DISTINCT {all_cols} FROM {feed}))"
            f" AS BIGINT) AS repeated_rows, "
            f"CAST((SELECT count(*) FROM (SELECT trim({id_col}, ' ') AS i FROM (SELECT DISTINCT {all_cols} FROM {feed}) "
            f"WHERE trim({id_col}, ' ') <> '' GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids"
        )
    return "\nUNION ALL ".join(parts)


DUPLICATE_ROWS_REPORT_SQL = _duplicate_sql()


def _rejected_sql() -> str:
    from churnlens.operators.clean import _LOAD_COLUMNS
    from churnlens.operators.load import LOAD_STEPS_SQL
    from churnlens.sqltext import with_steps

    parts = []
    for feed in STAGED_FEEDS:
        cols = STAGED_COLUMNS[feed]
        id_col = cols[0]
        parts.append(
            f"SELECT '{feed}' AS table_name, 'missing_id' AS reason, CAST(NULL AS VARCHAR) AS source_id, "
            f"CAST(extracted_at AS TIMESTAMP) AS extracted_at FROM {feed} "
            f"WHERE trim({id_col}, ' ') IS NULL OR trim({id_col}, ' ') = ''"
        )
    parts.append(
        "SELECT 'stg_feature_usage', 'missing_date', usage_id, extracted_at FROM load_feature_usage "
        "WHERE usage_date IS NULL"
    )
    keyed = {
        "stg_subscriptions": ("load_subscriptions", "subscription_id",
                              "CASE WHEN start_date IS NULL THEN 'missing_date' "
                              "WHEN end_date IS NOT NULL AND end_date < start_date THEN 'end_before_start' END"),
        "stg_churn_events": ("load_churn_events", "churn_event_id",
                             "CASE WHEN churn_date IS NULL THEN 'missing_date' END"),
        "stg_support_tickets": ("load_support_tickets", "ticket_id",
                                "CASE WHEN submitted_at IS NULL THEN 'missing_date' END"),
    }
    for feed, (step, key, reason) in keyed.items():
        order = ", ".join(f"{c} DESC NULLS LAST" for c in _LOAD_COLUMNS[step])
        all_cols = [key, "extracted_at", *_LOAD_COLUMNS[step]]
        same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM w.{c}" for c in all_cols)
        parts.append(
            f"SELECT '{feed}', w.reason, l.{key}, l.extracted_at FROM {step} l JOIN ("
            f"SELECT *, {reason} AS reason FROM (SELECT * FROM {step} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY extracted_at DESC, {order}) = 1)) w ON {same} "
            f"WHERE w.reason IS NOT NULL"
        )
    return with_steps(LOAD_STEPS_SQL, "\nUNION ALL ".join(parts))


REJECTED_ROWS_SQL = _rejected_sql()
