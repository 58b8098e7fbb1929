"""What customers write in urgent tickets: the phrases typical of each churn stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.parsing import trim_spaces
from churnlens.operators.analyses import TERM_SEPARATOR
from churnlens.operators.clean import CLEAN_STEPS_SQL, latest_version
from churnlens.operators.customer360 import CHURN_STAGE_BANDS, CHURN_STAGE_NONE, CHURN_STAGE_OVER, HIGH_PRIORITIES, _case_bands_sql
from churnlens.sqltext import mdiff_sql, trim_sql, with_steps


def clean_ticket_texts(stg: DataFrame) -> DataFrame:
    """Subject and description of each ticket id, trimmed, in their latest version."""
    typed = stg.select(*[trim_spaces(c).alias(c) for c in ("ticket_id", "subject", "description")], "extracted_at")
    return latest_version(typed.where("ticket_id <> ''"), "ticket_id").drop("extracted_at")


def phrases(text: str) -> Column:
    """Each two neighbouring terms of a text, lower-cased and joined by a space; an empty array for NULL."""
    terms = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), TERM_SEPARATOR), lambda t: t != "")
    following = F.slice(terms, 2, F.greatest(F.size(terms), F.lit(1)))
    pairs = F.zip_with(terms, following, lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    return F.filter(pairs, lambda p: p.isNotNull())


def ticket_pain_points(stages: DataFrame, tickets: DataFrame, texts: DataFrame) -> DataFrame:
    """How many high or urgent tickets of each churn stage hold a phrase, and how typical it is of the stage.

    ``stages`` has ``account_id`` and ``churn_category``.  ``share`` is of the stage's tickets,
    ``lift`` that share over the phrase's share of all tickets.  Tickets without any
    phrase are left out; a phrase counts once a ticket and never spans two fields.
    """
    found = F.array_distinct(F.concat(phrases("subject"), phrases("description"))).alias("phrases")
    urgent = tickets.where(F.col("priority").isin(*HIGH_PRIORITIES)).select("ticket_id", "account_id")
    worded = urgent.join(texts.select("ticket_id", found).where(F.size("phrases") > 0), "ticket_id").join(
        stages.select("account_id", "churn_category"), "account_id").select("churn_category", "phrases")
    counts = worded.select("churn_category", F.explode("phrases").alias("phrase")).groupBy("churn_category", "phrase").agg(
        F.count(F.lit(1)).alias("tickets"))
    # One row per stage; the window over it and the one over a phrase's stages hold a handful of rows each.
    sizes = worded.groupBy("churn_category").agg(F.count(F.lit(1)).alias("in_stage"))
    sizes = sizes.withColumn("in_all", F.sum("in_stage").over(Window.partitionBy(F.lit(1))))
    share = F.col("tickets") / F.col("in_stage")
    anywhere = F.sum("tickets").over(Window.partitionBy("phrase")) / F.col("in_all")
    return counts.join(sizes, "churn_category").select("churn_category", "phrase", "tickets", share.alias("share"), (share / anywhere).alias("lift"))


# ---- The same rules in plain SQL (see churnlens.sqltext). ----

def _phrases_sql(field: str) -> str:
    terms = f"list_filter(regexp_split_to_array(lower(coalesce({field}, '')), '[^\\p{{L}}\\p{{N}}]+'), lambda t: t <> '')"
    return f"SELECT ticket_id, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS phrase FROM (SELECT ticket_id, {terms} AS w FROM texts)"


TICKET_PAIN_POINTS_SQL = with_steps(CLEAN_STEPS_SQL + [
    ("texts", f"""
SELECT * FROM (SELECT {trim_sql('ticket_id')} AS ticket_id, {trim_sql('subject')} AS subject, {trim_sql('description')} AS description, extracted_at
               FROM stg_ticket_texts) WHERE ticket_id <> ''
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC, subject DESC NULLS LAST, description DESC NULLS LAST) = 1"""),
    ("stages", f"""
SELECT a.account_id, {_case_bands_sql('m', CHURN_STAGE_BANDS, CHURN_STAGE_OVER, CHURN_STAGE_NONE)} AS churn_category
FROM (SELECT account_id, {mdiff_sql('signup_date', 'churned')} AS m FROM clean_accounts
      LEFT JOIN (SELECT account_id, max(churn_date) AS churned FROM clean_churn_events GROUP BY 1) USING (account_id)) a"""),
    ("found", f"""
SELECT DISTINCT s.churn_category, t.ticket_id, p.phrase
FROM clean_support_tickets t JOIN stages s USING (account_id)
JOIN ({_phrases_sql('subject')} UNION ALL {_phrases_sql('description')}) p USING (ticket_id)
WHERE t.priority IN ('high', 'urgent')"""),
], """
SELECT churn_category, phrase, CAST(n AS BIGINT) AS tickets, n / in_stage AS share, (n / in_stage) / (in_phrase / in_all) AS lift
FROM (SELECT churn_category, phrase, count(*) AS n FROM found GROUP BY ALL)
JOIN (SELECT churn_category, count(DISTINCT ticket_id) AS in_stage FROM found GROUP BY 1) USING (churn_category)
JOIN (SELECT phrase, count(*) AS in_phrase FROM found GROUP BY 1) USING (phrase), (SELECT count(DISTINCT ticket_id) AS in_all FROM found)
""")
