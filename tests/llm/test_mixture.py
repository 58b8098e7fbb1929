"""Mixtures of made-up documents: targets by plain sharing, and the laws of the rounding."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from churnlens.llm import mixture

COLUMNS = "doc_id long, source string, text string, size string"


def shared(sizes, weights, most):
    """Targets by sharing again and again what full sources can't give."""
    given, left, total = {}, dict(weights), float(sum(sizes.values()))
    while True:
        level = (total - sum(given.values())) / sum(left.values())
        full = {s: float(most * sizes[s]) for s in left if most * sizes[s] < level * left[s]}
        if not full:
            return given | {s: level * w for s, w in left.items()}
        given |= full
        left = {s: w for s, w in left.items() if s not in full}


def made_up(spark):
    rng = random.Random(5)
    rows = []
    for source, n in (("a", 300), ("b", 40), ("c", 9), ("Z", 1), ("é", 150), (None, 30)):
        rows += [(source, " ".join("w" * rng.choice((1, 3, 30, 400)))) for _ in range(n)]
    rows += [("a", None), ("a", ""), ("a", " \n"), ("none", ""), ("b", "x y"), ("b", "x y")]
    return [(i if i % 50 else None, s, t, "clash") for i, (s, t) in enumerate(rows)]


def test_sources_give_what_their_targets_ask_for(spark):
    rows = made_up(spark)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(7)
    got = mixture.mix(docs).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared(sizes, {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}, 3)
    assert sorted({(r.source_size, round(r.target, 6)) for r in got}) == sorted({(sizes[s], round(targets[s], 6)) for s in names})
    taken, partly = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.taken == r.copies * r.size + r.rest and 0 <= r.rest < max(r.size, 1)
        # Copies differ from the exact share by less than one.
        assert r.size == 0 and r.taken == 0 or abs(r.taken / r.size - r.target / r.source_size) < 1 and r.taken <= 3 * r.size
        taken[r.target] += r.taken
        partly[r.target] += r.rest > 0
    assert all(abs(words - target) <= 0.5 + 1e-6 for target, words in taken.items())
    assert max(partly.values()) == 1
    assert sorted(map(str, mixture.mix(docs.repartition(3)).collect())) == sorted(map(str, got))


def test_no_document_is_favoured(spark):
    # 400 sources hold the same five documents; half of them give two thirds of their words, the others four thirds.
    sizes = [1, 2, 50, 3, 7]
    docs = spark.createDataFrame([(i, f"{s:03}", "w " * n, "") for s in range(400) for i, n in enumerate(sizes)], COLUMNS)
    shares = defaultdict(list)
    for r in mixture.mix(docs, weights=(1, 2)).collect():
        shares[r.doc_id, round(r.target / r.source_size, 3)].append(r.taken / r.size)
    assert sorted(shares) == [(i, share) for i in range(5) for share in (0.667, 1.333)]
    # Five times the standard error of a coin that is tossed 200 times.
    assert all(abs(sum(taken) / len(taken) - share) < 5 * (2 / 9 / 200) ** 0.5 for (_, share), taken in shares.items())


def test_without_documents_or_words(spark):
    docs = spark.createDataFrame([(1, "a", None, ""), (2, None, "", "")], COLUMNS)
    assert sorted((r.doc_id, r.size, r.taken, r.target) for r in mixture.mix(docs).collect()) == [(1, 0, 0, 0.0), (2, 0, 0, 0.0)]
    assert mixture.mix(docs.limit(0)).collect() == []
