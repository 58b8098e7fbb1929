"""What becomes of every staged row: how much reaches the analyses, and what is lost where."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.parsing import parse_int, parse_money
from churnlens.operators.clean import _LOAD_COLUMNS, CLEAN_STEPS_SQL, clean_accounts, clean_subscriptions
from churnlens.operators.load import LOADERS
from churnlens.settings import DEFAULT_CALENDAR, DEFAULT_LOADED_AT, as_date
from churnlens.sources.staging import STAGED_COLUMNS, STAGED_FEEDS
from churnlens.sqltext import int_sql, money_sql, trim_sql, with_steps

#: Per feed: the date it needs, the amount that is followed, the parent id, and whether the calendar applies to the date.
FEED_RULES = {
    "stg_accounts": (None, None, None, False),
    "stg_subscriptions": ("start_date", "mrr_amount", "account_id", False),
    "stg_churn_events": ("churn_date", "refund_amount_usd", "account_id", True),
    "stg_support_tickets": ("submitted_at", None, "account_id", True),
    "stg_feature_usage": ("usage_date", "usage_count", "subscription_id", True),
}

_MONEY = "decimal(20,2)"


def _kept_and_superseded(loaded: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The latest version of each id, and the count and amount of the rows it replaced, from one grouping."""
    order = ["extracted_at"] + [c for c in loaded.columns if c not in (key, "extracted_at", "amount")] + ["amount"]
    ids = loaded.groupBy(key).agg(F.max(F.struct(*order)).alias("kept"), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    replaced = ids.where("n > 1").select((F.col("n") - 1).alias("row_count"), (F.col("total") - F.col("kept.amount")).alias("amount"))
    return ids.select(key, "kept.*"), replaced


def _feed_outcomes(feed: str, staged: DataFrame, parents: DataFrame | None, calendar, loaded_at) -> DataFrame:
    """``(outcome, row_count, amount)`` of one feed, in parts that are still to be added up."""
    key = STAGED_COLUMNS[feed][0]
    date, money, parent, dated = FEED_RULES[feed]
    value = lambda c: F.coalesce(c, F.lit(0)).cast(_MONEY).alias("amount")
    typed = F.lit(0) if money is None else parse_int(money) if money == "usage_count" else parse_money(money)
    no_id = F.coalesce(F.trim(key) == "", F.lit(True))
    missing = staged.where(no_id).select(F.lit("missing_id").alias("outcome"), F.lit(1).alias("row_count"), value(typed))
    rows = LOADERS[feed][1](staged, loaded_at)
    rows = rows.withColumn("amount", value(F.lit(0) if money is None else F.col(money)))
    parts = [missing]
    if feed != "stg_feature_usage":
        rows, replaced = _kept_and_superseded(rows, key)
        parts.append(replaced.select(F.lit("superseded").alias("outcome"), "row_count", "amount"))
    flaw = F.lit(None).cast("string") if date is None else F.when(F.col(date).isNull(), "missing_date")
    if feed == "stg_subscriptions":
        flaw = flaw.when(F.col("end_date") < F.col("start_date"), "end_before_start")
    start, end = (F.lit(as_date(d)) for d in calendar)
    outside = ~F.col(date).between(start, end) if dated else F.lit(False)
    owner = F.lit(None).cast("string") if parent is None else F.col(parent)
    # Added up per parent first, so a parent that owns a large share of the rows is one row a task in the join.
    sums = rows.groupBy(owner.alias("parent"), flaw.alias("flaw"), outside.alias("outside")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount"))
    if parent is None:
        known = sums.withColumn("known", F.lit(True))
    else:
        known = sums.join(parents.select(F.col(parents.columns[0]).alias("parent"), F.lit(True).alias("known")), "parent", "left")
    outcome = F.coalesce("flaw", F.when(F.col("known").isNull(), "unknown_parent"), F.when(F.col("outside"), "outside_calendar"), F.lit("usable"))
    return reduce(DataFrame.unionByName, [*parts, known.select(outcome.alias("outcome"), "row_count", "amount")])


def feed_reconciliation(feeds: dict[str, DataFrame], calendar=DEFAULT_CALENDAR, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Rows and money (or usage) of each staged feed by the first thing that keeps them from the analyses.

    In this order: ``missing_id``, ``superseded`` by a later version, ``missing_date``,
    ``end_before_start``, ``unknown_parent``, ``outside_calendar``; all others are ``usable``.
    The outcomes of a feed must add up to its staged rows, which are counted apart;
    if they don't, reading the result fails.
    """
    raw = {feed: LOADERS[feed][1](feeds[feed], loaded_at) for feed in ("stg_accounts", "stg_subscriptions")}
    accounts = clean_accounts(raw["stg_accounts"]).select("account_id")
    subscriptions = clean_subscriptions(raw["stg_subscriptions"]).select("subscription_id")
    outcomes, staged = [], []
    for feed, df in feeds.items():
        parents = subscriptions if feed == "stg_feature_usage" else accounts
        outcomes.append(_feed_outcomes(feed, df, parents, calendar, loaded_at).select(F.lit(feed).alias("table_name"), "*"))
        staged.append(df.agg(F.count(F.lit(1)).alias("staged")).select(F.lit(feed).alias("table_name"), "staged"))
    sums = reduce(DataFrame.unionByName, outcomes).groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count"), F.sum("amount").cast(_MONEY).alias("amount"))
    return checked_outcomes(sums, reduce(DataFrame.unionByName, staged))


def checked_outcomes(sums: DataFrame, staged: DataFrame) -> DataFrame:
    """``sums`` (table_name, outcome, row_count, amount), whose reading fails unless they add up to ``staged``."""
    found = F.coalesce(F.sum("row_count").over(Window.partitionBy("table_name")), F.lit(0))
    text = F.format_string("%s has %d staged rows, but its outcomes add up to %d", "table_name", "staged", "found")
    joined = staged.join(sums, "table_name", "left").withColumn("found", found)
    sound = F.when(F.col("found") == F.col("staged"), F.col("row_count")).otherwise(F.raise_error(text).cast("bigint"))
    return joined.withColumn("row_count", sound).where("staged <> found OR row_count > 0").select("table_name", "outcome", "row_count", "amount")


# ---- The same rules in plain SQL (see churnlens.sqltext), row by row. ----

def _reconciliation_sql() -> str:
    start, end = (f"DATE '{as_date(d)}'" for d in DEFAULT_CALENDAR)
    parts = []
    for feed in STAGED_FEEDS:
        key, step = STAGED_COLUMNS[feed][0], feed.replace("stg_", "load_")
        date, money, parent, dated = FEED_RULES[feed]
        typed = "0" if money is None else int_sql(money) if money == "usage_count" else money_sql(money)
        parts.append(f"SELECT '{feed}' AS table_name, 'missing_id' AS outcome, coalesce({typed}, 0) AS amount "
                     f"FROM {feed} WHERE coalesce({trim_sql(key)}, '') = ''")
        cases = []
        if feed == "stg_feature_usage":
            source = f"(SELECT *, 1 AS version FROM {step})"
        else:
            order = ", ".join(f"{c} DESC NULLS LAST" for c in _LOAD_COLUMNS[step])
            source = f"(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY extracted_at DESC, {order}) AS version FROM {step})"
            cases.append("WHEN version > 1 THEN 'superseded'")
        if date:
            cases.append(f"WHEN {date} IS NULL THEN 'missing_date'")
        if feed == "stg_subscriptions":
            cases.append("WHEN end_date < start_date THEN 'end_before_start'")
        if parent:
            table = "clean_subscriptions" if feed == "stg_feature_usage" else "clean_accounts"
            cases.append(f"WHEN NOT EXISTS (SELECT 1 FROM {table} p WHERE p.{parent} = r.{parent}) THEN 'unknown_parent'")
        if dated:
            cases.append(f"WHEN {date} NOT BETWEEN {start} AND {end} THEN 'outside_calendar'")
        outcome = f"CASE {' '.join(cases)} ELSE 'usable' END" if cases else "'usable'"
        parts.append(f"SELECT '{feed}', {outcome}, coalesce({money or 0}, 0) FROM {source} r")
    body = "\nUNION ALL ".join(parts)
    return with_steps(CLEAN_STEPS_SQL, (
        f"SELECT table_name, outcome, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount FROM (\n{body}\n) GROUP BY 1, 2"))


FEED_RECONCILIATION_SQL = _reconciliation_sql()
