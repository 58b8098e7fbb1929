"""Laws of the incremental operators: order, batching and replays do not change results."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from churnlens.operators import dimensions, facts, snapshots
from churnlens.operators.clean import clean_accounts, clean_feature_usage, latest_version
from churnlens.operators.load import load_accounts, load_feature_usage
from churnlens.sources.staging import read_staged
from churnlens.sources.tables import read_latest, write_table
from tests.compare import normalise_rows
from tests.conftest import staged_frame


def _rows(df):
    return normalise_rows([tuple(r) for r in df.collect()])


def _data(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_upsert_order_batching_and_replay(spark):
    loaded = load_accounts(read_staged(spark, _data(), "stg_accounts"))
    expected = _rows(latest_version(loaded.drop("created_at"), "account_id"))
    early = loaded.filter(F.col("extracted_at") < "2025-12-01")
    late = loaded.filter(F.col("extracted_at") >= "2025-12-01")
    forward = snapshots.upsert_latest(snapshots.upsert_latest(None, early, "account_id"), late, "account_id")
    backward = snapshots.upsert_latest(snapshots.upsert_latest(None, late, "account_id"), early, "account_id")
    replayed = snapshots.upsert_latest(forward, late, "account_id")
    assert _rows(forward) == expected
    assert _rows(backward) == expected
    assert _rows(replayed) == expected


def test_history_versions(spark):
    # Made-up extracts of one account: a tier change, an unchanged re-extract and a change back.
    stg = staged_frame(spark, "stg_accounts", [
        ("a1", "Acme", "Retail", "US", "2023-01-01", "ads", "Basic", "5", "0", "0", dt.datetime(2024, 1, 1)),
        ("a1", "Acme", "Retail", "US", "2023-01-01", "ads", "Basic", "5", "0", "0", dt.datetime(2024, 1, 1)),
        ("a1", "Acme", "Retail", "US", "2023-01-01", "ads", "Pro", "5", "0", "0", dt.datetime(2024, 2, 1)),
        ("a1", "Acme", "Retail", "US", "2023-01-01", "ads", "Pro", "5", "0", "0", dt.datetime(2024, 3, 1)),
        ("a1", "Acme", "Retail", "US", "2023-01-01", "ads", "Basic", "5", "0", "0", dt.datetime(2024, 4, 1)),
        ("b2", "Bolt", "Media", "DE", None, "ads", "Pro", "7", "1", "0", dt.datetime(2024, 1, 5)),
    ])
    history = snapshots.account_history_scd2(load_accounts(stg)).orderBy("account_id", "valid_from").collect()
    got = [(r.account_id, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current, r.plan_tier)
           for r in history]
    assert got == [("a1", 1, 2, False, "Basic"), ("a1", 2, 4, False, "Pro"), ("a1", 4, None, True, "Basic"),
                   ("b2", 1, None, True, "Pro")]


def test_additive_fact_any_batching(spark, scratch_dir):
    raw = load_feature_usage(read_staged(spark, _data(), "stg_feature_usage"))
    usage = clean_feature_usage(raw, keep_extracted_at=True)
    expected = _rows(facts.fact_feature_usage(clean_feature_usage(raw), dimensions.dim_feature(clean_feature_usage(raw))))
    # The second cut parts the rows of every single export day.
    for cut in (F.col("extracted_at") < "2024-06-01", F.xxhash64("subscription_id", "usage_count") % 2 == 0):
        store = os.path.join(scratch_dir, uuid.uuid4().hex)
        snapshots.merge_usage_batch(spark, store, usage.filter(~cut), "late")
        snapshots.merge_usage_batch(spark, store, usage.filter(cut), "early")
        snapshots.merge_usage_batch(spark, store, usage.filter(~cut), "late")
        assert _rows(snapshots.usage_fact_from_store(spark, store)) == expected


def test_new_extracts_add_to_the_fact_and_replays_change_nothing(spark, scratch_dir):
    # Made-up usage of one day, exported twice in one month: 10 uses, then 5 more.
    used = lambda id_, n, day: (id_, "s1", "2024-05-01", "dashboard", n, "1", "0", "0", dt.datetime(2024, 5, day))
    raw = lambda *rows: clean_feature_usage(load_feature_usage(staged_frame(spark, "stg_feature_usage", rows)), keep_extracted_at=True)
    total = lambda: [r.usage_count for r in snapshots.usage_fact_from_store(spark, scratch_dir).collect()]
    snapshots.merge_new_extracts(spark, scratch_dir, raw(used("u1", "10", 2)))
    assert total() == [10]
    for feed in (raw(used("u2", "5", 3)), raw(used("u2", "5", 3)), raw(used("u1", "10", 2), used("u2", "5", 3)), raw()):
        snapshots.merge_new_extracts(spark, scratch_dir, feed)
        assert total() == [15]


def test_empty_partitioned_table_keeps_its_schema(spark, scratch_dir):
    nothing = spark.createDataFrame([], "account_id string, year int, month int")
    assert write_table(nothing, scratch_dir, "t", partition_by=("year", "month")).collect() == []
    assert dict(read_latest(spark, scratch_dir, "t").dtypes) == dict(nothing.dtypes)


def test_unreadable_tables_are_no_missing_tables(spark, scratch_dir):
    assert read_latest(spark, scratch_dir, "t") is None
    write_table(spark.range(3), scratch_dir, "t")
    first = read_latest(spark, scratch_dir, "t")
    write_table(spark.range(5), scratch_dir, "t")
    assert (first.count(), read_latest(spark, scratch_dir, "t").count()) == (3, 5)
    os.makedirs(f"{scratch_dir}/broken/pointer")
    with open(f"{scratch_dir}/broken/pointer/part-0.parquet", "w") as file:
        file.write("made up to be unreadable")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        read_latest(spark, scratch_dir, "broken")


def test_clean_accounts_one_row_per_id(spark):
    cleaned = clean_accounts(load_accounts(read_staged(spark, _data("odd"), "stg_accounts")))
    assert cleaned.count() == cleaned.select("account_id").distinct().count()
