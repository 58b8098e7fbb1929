"""Streaming ingestion and monitoring of arriving usage and ticket extracts.

Extracts land as files in a landing folder.  Each stream reads that folder
with the staged feed's declared schema, applies the same typing rules as the
batch loads, and records its progress in a checkpoint folder, so a stopped
job resumes where it stopped.

What a stream stores per micro-batch goes to a :class:`~churnlens.streaming.store.BatchStore`,
so a replayed batch never counts twice and the stores can be compacted at any time.

* :func:`ingest_usage` appends typed rows to the raw usage table.
* :func:`track_daily_feature_counts` keeps small partial aggregates; the current
  answer is a regrouping of them.  There is no lateness limit: a late row updates
  the day it belongs to, however late it arrives.
* :func:`track_escalations` keeps the tickets that count and raises an alert in the
  batch that brings an account's week to the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.dates import monday_of_week
from churnlens.functions.parsing import normalise
from churnlens.operators.customer360 import HIGH_PRIORITIES
from churnlens.operators.load import load_feature_usage, load_support_tickets
from churnlens.sources.staging import staged_schema
from churnlens.streaming.store import BatchStore


def read_landing(spark: SparkSession, landing: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the extract files of ``feed`` arriving under ``landing``."""
    reader = spark.readStream.schema(staged_schema(feed)).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(f"stream {query.name} failed: {exc}")
    return query


def _start(rows: DataFrame, name: str, checkpoint: str, until_done: bool, write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), until_done)


def ingest_usage(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Append every typed usage row of arriving extracts to the raw usage table at ``state``.

    ``created_at`` records the micro-batch time.  With ``until_done`` the
    stream processes everything available and stops (a scheduled run);
    otherwise it keeps running.
    """
    typed = load_feature_usage(read_landing(spark, landing, "stg_feature_usage", files_per_batch), None)
    return _start(typed, "usage_ingest", checkpoint, until_done, BatchStore(spark, state).write)


def ingested_usage(spark: SparkSession, state: str) -> DataFrame:
    """The raw usage table as far as the stream has come."""
    return _stored(spark, state)


def compact_ingested_usage(spark: SparkSession, state: str) -> bool:
    """Put the rows of finished batches together in fewer, larger files; False if there were none."""
    return BatchStore(spark, state).compact()


def _stored(spark: SparkSession, state: str) -> DataFrame:
    rows = BatchStore(spark, state).read()
    if rows is None:
        raise FileNotFoundError(f"no stream has stored anything under {state}")
    return rows


def _daily_feature_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy("usage_date", "feature_name", "subscription_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("usage_count").alias("usage"),
    )


def clean_usage_stream(stream: DataFrame) -> DataFrame:
    """Typed usage rows with an own id and a valid date, feature names normalised."""
    typed = load_feature_usage(stream, None)
    return typed.filter(F.col("usage_date").isNotNull()).withColumn("feature_name", normalise("feature_name"))


def track_daily_feature_counts(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep per-(day, feature, subscription) partial counts of arriving usage under ``state``."""
    usage = clean_usage_stream(read_landing(spark, landing, "stg_feature_usage", files_per_batch))
    store = BatchStore(spark, state)
    rows = usage.select("usage_date", "feature_name", "subscription_id", "usage_count")
    return _start(rows, "usage_daily_feature_counts", checkpoint, until_done, lambda batch, i: store.write(_daily_feature_partial(batch), i))


def _merged_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("usage_date", "feature_name", "subscription_id").agg(
        F.sum("records").alias("records"), F.sum("usage").alias("usage")
    )


def compact_daily_feature_counts(spark: SparkSession, state: str) -> bool:
    """Add up the partial counts of finished batches; False if there were none."""
    return BatchStore(spark, state).compact(_merged_partials)


def daily_feature_counts(spark: SparkSession, state: str) -> DataFrame:
    """Current records, usage and distinct subscriptions per day and feature."""
    return _merged_partials(_stored(spark, state)).groupBy("usage_date", "feature_name").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.coalesce(F.sum("usage"), F.lit(0)).cast("bigint").alias("total_usage_count"),
        F.count("subscription_id").alias("subscriptions"),
    )


def track_escalations(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
    min_tickets: int = 3,
) -> StreamingQuery:
    """Raise an alert as soon as an account has ``min_tickets`` high or urgent tickets in one week.

    Each batch stores its tickets and the alerts that it raises: accounts and weeks
    that reach the threshold with it and had not reached it before.  That depends on
    the batches alone, so a replay raises the same alerts and no restart repeats one.
    """
    typed = load_support_tickets(read_landing(spark, landing, "stg_support_tickets", files_per_batch), None)
    urgent = typed.filter(
        F.col("submitted_at").isNotNull() & normalise("priority").isin(*HIGH_PRIORITIES)
    ).select("account_id", monday_of_week(F.col("submitted_at")).alias("week_start"), "ticket_id")
    tickets, alerts = BatchStore(spark, f"{state}/tickets"), BatchStore(spark, f"{state}/alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().persist()
        tickets.write(new, batch_id)
        known = tickets.read(before=batch_id)
        # Only weeks that this batch touches can reach the threshold with it.
        week = new.select(F.struct("account_id", "week_start").alias("of")).distinct()
        known = known.join(week, F.struct("account_id", "week_start").eqNullSafe(F.col("of")), "left_semi")
        counts = known.withColumn("known", F.lit(1)).unionByName(new.withColumn("known", F.lit(0)))
        counts = counts.groupBy("account_id", "week_start", "ticket_id").agg(F.max("known").alias("known"))
        counts = counts.groupBy("account_id", "week_start").agg(F.count(F.lit(1)).alias("n"), F.sum("known").alias("before"))
        raised = counts.filter((F.col("n") >= min_tickets) & (F.col("before") < min_tickets))
        alerts.write(raised.select("account_id", "week_start", F.current_timestamp().cast("timestamp_ntz").alias("raised_at")), batch_id)
        new.unpersist()

    return _start(urgent, "ticket_escalations", checkpoint, until_done, write)


def raised_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Every alert raised so far, with the time of the batch that raised it."""
    return _stored(spark, f"{state}/alerts")


def escalation_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Every alert raised so far with the number of tickets that count by now, later ones included."""
    counts = _stored(spark, f"{state}/tickets").distinct().groupBy("account_id", "week_start").agg(F.count(F.lit(1)).alias("urgent_tickets"))
    alerts = raised_alerts(spark, state).select(F.struct("account_id", "week_start").alias("of"))
    return counts.join(alerts, F.struct("account_id", "week_start").eqNullSafe(F.col("of")), "left_semi")


def compact_escalations(spark: SparkSession, state: str) -> bool:
    """Put the tickets and alerts of finished batches together; False if there were none."""
    tickets = BatchStore(spark, f"{state}/tickets").compact(DataFrame.distinct)
    return BatchStore(spark, f"{state}/alerts").compact() or tickets
