"""Toxicity on made-up texts: exact neighbours, held-out accuracy, odd rows."""

import random

import numpy as np

from churnlens.llm.toxicity import fit_examples, toxicity


def corpus(n, seed):
    """Made-up rows (doc_id, text, toxic); insults are planted in every fourth."""
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=40)
        if i % 4 == 0:
            words[5:5] = rng.choices(["zonk", "blarg", "fnord", "grump"], k=3)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def fitted(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_examples(docs.drop("toxic"), docs.select("doc_id", "toxic"), **options)


def test_held_out_accuracy_and_odd_rows(spark):
    index = fitted(spark, corpus(400, 1) + [(900, None, 0), (901, "", 0), (902, "zonk", None)])
    odd = [(1000, None, 0), (1001, "", 0), (1002, "zonk " * 50_000, 1), (1003, "new words only", 0), (1003, "new words only", 0)]
    rows = corpus(200, 2) + odd
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "'x' score", "1 evidence")
    scores = toxicity(docs, index).collect()
    assert len(scores) == len(rows)
    truth = {r[0]: r[2] for r in rows}
    assert all((r.score >= 0.7) == bool(truth[r.doc_id]) for r in scores)
    assert all(0 <= r.score <= 1 for r in scores)


def test_rare_languages_and_repeated_words(spark):
    """Made-up rows: 12 of 812 toxic ones are in another language and repeat a stem that harmless rows have once."""
    rng = random.Random(7)
    def text(i, toxic):
        words = rng.choices([f"mot{j}" for j in range(200)], k=40)
        words[3:3] = [f"ÉTÜDE{rng.choice('abcdefgh')}" for _ in range(4 if toxic else 1)]
        return " ".join(words)
    rare = [(5000 + i, text(i, i < 12), int(i < 12)) for i in range(150)]
    index = fitted(spark, corpus(3200, 5) + rare)
    new = [text(i, i < 20) for i in range(60)]
    assert [index.score(t, 15)[0] >= 0.7 for t in new] == [True] * 20 + [False] * 40


def test_words_of_any_script_are_chosen_and_found(spark):
    """Made-up insults with capital accents, combining marks and punctuation beyond ASCII."""
    insults = ["«ÉZONK»", "हिन्दी…", "e\u0301blarg"]
    rows = [(i, f"word{i % 7} {insults[i % 3] if i % 2 else 'fine'}", i % 2) for i in range(300)]
    index = fitted(spark, rows)
    assert {"ézonk", "हिन्दी", "e\u0301blarg"} <= set(index.terms)
    assert all(index.score(f"other {word}!", 15)[0] >= 0.7 for word in insults)


def test_neighbours_are_exact(spark):
    index = fitted(spark, corpus(400, 3), examples=150, block=8)
    for _, text, _ in corpus(60, 4):
        columns, values = index.vector(text)
        cosines = index.weights[:, columns] @ values
        rows, found = index.nearest(columns, values, 7)
        best = [i for i in np.lexsort((np.arange(len(cosines)), -cosines.round(12))) if cosines[i] > 0][:7]
        assert rows.tolist() == best
        assert np.allclose(found, cosines[best])


def test_no_examples(spark):
    index = fitted(spark, [])
    docs = spark.createDataFrame([(1, "anything")], "doc_id long, text string")
    assert 0 <= toxicity(docs, index).first().score <= 1
    assert toxicity(docs.limit(0), index).count() == 0
