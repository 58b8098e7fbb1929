"""Streams resume after a stop without losing or repeating rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from churnlens.operators.load import load_feature_usage
from churnlens.sources.staging import read_staged
from churnlens.streaming import store as store_module
from churnlens.streaming import usage as streams
from churnlens.streaming.store import BatchStore
from tests.compare import normalise_rows
from tests.conftest import staged_frame


def _rows(df):
    return normalise_rows([tuple(r) for r in df.collect()])


def _land(spark, root, name, df, files):
    path = os.path.join(root, name)
    df.repartitionByRange(files, "extracted_at").write.parquet(path)
    return path


def test_ingest_resumes_after_restart(spark, scratch_dir):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged = read_staged(spark, data, "stg_feature_usage")
    cut = F.col("extracted_at") < "2024-06-01"
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, "first", staged.filter(cut), 3)
    sink, checkpoint = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "checkpoint")
    streams.ingest_usage(spark, landing + "/*", sink, checkpoint, files_per_batch=1)
    _land(spark, landing, "second", staged.filter(~cut), 3)
    streams.ingest_usage(spark, landing + "/*", sink, checkpoint, files_per_batch=1)
    streams.ingest_usage(spark, landing + "/*", sink, checkpoint, files_per_batch=1)
    got = streams.ingested_usage(spark, sink).drop("created_at")
    expected = load_feature_usage(staged).drop("created_at")
    assert _rows(got) == _rows(expected)


def test_daily_counts_equal_batch_aggregate(spark, scratch_dir):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged = read_staged(spark, data, "stg_feature_usage")
    landing = _land(spark, scratch_dir, "landing", staged, 4)
    state, checkpoint = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "checkpoint")
    streams.track_daily_feature_counts(spark, landing, state, checkpoint, files_per_batch=1)
    streams.track_daily_feature_counts(spark, landing, state, checkpoint, files_per_batch=1)
    got = streams.daily_feature_counts(spark, state)
    usage = streams.clean_usage_stream(staged)
    expected = usage.groupBy("usage_date", "feature_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage_count"),
        F.countDistinct("subscription_id").alias("subscriptions"),
    )
    assert _rows(got) == _rows(expected)


def _tickets(spark, *rows):
    """Made-up urgent tickets: (ticket, account, day of April 2024), exported a day later."""
    return staged_frame(spark, "stg_support_tickets", [
        (ticket, account, f"2024-04-{day:02}", None, None, " Urgent ", None, None, "0", dt.datetime(2024, 4, day + 1)) for ticket, account, day in rows])


def test_alerts_are_raised_once_while_the_stream_runs(spark, scratch_dir):
    landing, state, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "state", "checkpoint"))
    alerts = lambda: sorted((r.account_id or "", r.week_start.day, r.urgent_tickets) for r in streams.escalation_alerts(spark, state).collect())
    raised = lambda: streams.raised_alerts(spark, state).count()

    def arrive(*rows):
        _tickets(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        streams.track_escalations(spark, landing, state, checkpoint, files_per_batch=1)

    arrive(("t1", "a", 1), ("t2", "a", 7), ("t2", "a", 7), ("t3", "a", 8), ("n1", None, 2))
    assert alerts() == []
    arrive(("t1", "a", 1), ("t4", "a", 3), ("n2", None, 2), ("n3", None, 2))
    assert alerts() == [("", 1, 3), ("a", 1, 3)]
    first = streams.raised_alerts(spark, state).collect()
    arrive(("t5", "a", 2), ("n1", None, 3))
    arrive(("t5", "a", 2), ("n4", "c", 3))
    assert streams.compact_escalations(spark, state) and not streams.compact_escalations(spark, state)
    assert alerts() == [("", 1, 3), ("a", 1, 4)] and raised() == 2
    arrive(("t6", "a", 2), ("t7", "a", 9), ("t8", "a", 10))
    assert alerts() == [("", 1, 3), ("a", 1, 5), ("a", 8, 3)]
    assert set(first) < set(streams.raised_alerts(spark, state).collect()) and raised() == 3


def test_compaction_changes_no_result_and_survives_interruption(spark, scratch_dir, monkeypatch):
    # Three made-up batches of numbers; the newest may still be in writing, so it stays apart.
    read = lambda: sorted(r.n for r in store.read().collect())
    store = BatchStore(spark, scratch_dir)
    assert store.read() is None and not store.compact()
    monkeypatch.setattr("churnlens.streaming.store.BUNDLE", 2)
    for batch in range(3):
        store.write(spark.createDataFrame([(batch,), (10 + batch,)], "n int"), batch)
    with pytest.raises(Exception, match="made up to fail"):
        store.compact(lambda rows: rows.selectExpr("n + raise_error('made up to fail') AS n"))
    assert read() == [0, 1, 2, 10, 11, 12]
    assert store.compact() and not store.compact()
    assert read() == [0, 1, 2, 10, 11, 12]
    # A replay of the newest batch takes the place of its first try; finished batches are not opened again.
    store.write(spark.createDataFrame([(7,)], "n int"), 2)
    shutil.rmtree(os.path.join(scratch_dir, "batches", "0", "batch=0"))
    store.write(spark.createDataFrame([(8,)], "n int"), 3)
    store.write(spark.createDataFrame([(9,)], "n int"), 4)
    assert read() == [0, 1, 7, 8, 9, 10, 11]
    assert store.compact() and read() == [0, 1, 7, 8, 9, 10, 11]


def test_compaction_puts_rows_in_few_files_without_shuffling_them(spark, scratch_dir, monkeypatch, capsys):
    # Twelve made-up batches of numbers in three files each.
    store, write = BatchStore(spark, scratch_dir), store_module.write_table
    for batch in range(12):
        store.write(spark.range(batch * 30, batch * 30 + 30, 1, 3), batch)
    monkeypatch.setattr(store_module, "MERGED_ROWS", 200)
    monkeypatch.setattr(store_module, "write_table", lambda df, *args: df.explain() or write(df, *args))
    assert store.compact()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan
    merged = store_module.read_latest(spark, scratch_dir, "merged")
    assert len(merged.inputFiles()) <= 2 and merged.count() == 330
    assert sorted(r.id for r in store.read().collect()) == list(range(360))
