"""Held-out accuracy of the quality classifier on made-up texts, and odd rows."""

import random

from churnlens.llm.quality_classifier import fit_quality, quality


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.choice([10, 60, 200]))]
        if i % 6 == 0:
            words = [w + "!!!" for w in words]
        rows.append((i, " ".join(words), int(i % 6 > 0)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, quality int"
    train = spark.createDataFrame(corpus(600, 1) + [(900, None, 0), (901, "x", None)], schema)
    model = fit_quality(train.drop("quality"), train.select("doc_id", "quality"))
    rows = corpus(200, 2) + [(1000, None, 1), (1001, "", 1), (1001, "", 1), (None, "word1 " * 50_000, 1)]
    frame = spark.createDataFrame(rows, schema).selectExpr("*", "'x' score")
    scores = quality(frame, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    truth = {r[0]: r[2] for r in rows[:200]}
    right = sum((r.score >= 0.5) == bool(truth[r.doc_id]) for r in scores if r.doc_id in truth)
    assert right >= 195


def test_no_examples(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    model = fit_quality(empty.drop("quality"), empty.select("doc_id", "quality"))
    assert quality(empty, model).count() == 0
    assert 0 <= model.score("some text") <= 1
