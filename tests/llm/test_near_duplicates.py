"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np

from churnlens.llm.graph import components
from churnlens.llm.hashing import mix
from churnlens.llm.near_duplicates import SIGNATURE, _gathered, descend, near_duplicates, regrown, trees_for
from churnlens.llm.scratch import Scratch


def expected(docs, width, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def made_up(n, seed):
    """Texts in groups that differ from each other by a few replaced words."""
    rng = random.Random(seed)
    docs = []
    while len(docs) < n:
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([20, 60, 150]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    return list(enumerate(docs))


def result(spark, docs, **options):
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 id", "2 node", "'x' tokens")
    return [tuple(r) for r in near_duplicates(frame, **options).collect()]


def test_groups_match_a_comparison_of_all_pairs(spark):
    docs = made_up(120, 3) + [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one\ttwo"), (905, "two one"), (906, "One two")]
    want = expected(docs, 3, 85)
    assert {r[0]: r[1:] for r in result(spark, docs, width=3, percent=85)} == want
    # Nodes of over three documents branch on and end up in blocks.
    assert {r[0]: r[1:] for r in result(spark, docs, width=3, percent=85, largest=3, rounds=2)} == want


def test_large_groups_of_copies_are_compared_in_blocks(spark):
    """Made-up texts that drift away from one base, so that the first and last are linked only through others."""
    rng = random.Random(5)
    base, docs = [f"w{i}" for i in range(90)], []
    for i in range(150):
        if i % 3 == 0:
            base[rng.randrange(90)] = f"new{i}"
        own = list(base)
        for _ in range(rng.choice([0, 1, 3, 6])):
            own[rng.randrange(90)] = f"own{i}"
        docs.append((i, " ".join(own)))
    want = expected(docs, 3, 85)
    assert 1 < len({label for _, label, _ in want.values()}) < 100
    assert {r[0]: r[1:] for r in result(spark, docs, width=3, percent=85, largest=8, rounds=2)} == want


def test_documents_that_meet_in_many_trees_are_compared_in_full_once(spark, monkeypatch):
    """Made-up texts that are all a little less similar to each other than asked for."""
    rng, base, docs = random.Random(4), [f"w{i}" for i in range(90)], []
    for i in range(40):
        own = list(base)
        own[rng.randrange(45)] = own[45 + rng.randrange(45)] = f"own{i}"
        docs.append((i, " ".join(own)))
    rows, store = [], Scratch.store

    def counted(self, name, df):
        stored = store(self, name, df)
        if name.endswith("-likely"):
            rows.append(stored.count())
        return stored

    monkeypatch.setattr(Scratch, "store", counted)
    assert {r[0]: r[1:] for r in result(spark, docs, width=3, percent=85)} == expected(docs, 3, 85)
    assert rows and max(rows) <= len(docs)


def test_pairs_compared_in_full_are_not_looked_at_again(spark, monkeypatch):
    """Made-up texts that are all a little less similar to each other than asked for."""
    rng, base, docs = random.Random(4), [f"w{i}" for i in range(90)], []
    for i in range(40):
        own = list(base)
        own[rng.randrange(45)] = own[45 + rng.randrange(45)] = f"own{i}"
        docs.append((i, " ".join(own)))
    rows, store = [], Scratch.store

    def counted(self, name, df):
        stored = store(self, name, df)
        if name.endswith("-met"):
            rows.append(stored.count())
        return stored

    monkeypatch.setattr(Scratch, "store", counted)
    for largest in (512, 16):  # nodes are compared whole, and in pairs of blocks
        rows.clear()
        assert {r[0]: r[1:] for r in result(spark, docs, width=3, percent=85, largest=largest)} == expected(docs, 3, 85)
        assert len(rows) > 1 and rows[0] >= len(docs) > sum(rows[1:])


def test_gathered_places_keep_who_has_to_meet(spark):
    """Made-up places of 60 documents, half of which are connected already."""
    rng, met = random.Random(6), []
    for place in range(40):
        group = rng.sample(range(60), rng.choice([2, 5, 20]))
        met += [(i, 0 if i < 30 else i, place, min(group)) for i in group]
    frame = spark.createDataFrame(met, "id long, component long, place long, first long")

    def pairs(rows):
        by_place = {}
        for i, place in rows:
            by_place.setdefault(place, set()).add(i)
        return {(i, j) for own in by_place.values() for i in own for j in own if i < j and j >= 30}

    for block in (4, 20, 100):  # the places stay, pairs of blocks, and one place
        found = [tuple(r) for r in _gathered(frame, block).collect()]
        assert len(found) <= len(met) and pairs(found) >= pairs((i, place) for i, _, place, _ in met)


def test_pairs_at_the_threshold_meet_in_nodes_that_branch_on():
    """Made-up signatures of 1000 pairs that agree in 80 % of their tokens, all of whose nodes are crowded."""
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**32, (1000, SIGNATURE), dtype=np.uint32)
    other = np.where(rng.random(one.shape) < 0.8, one, one + np.uint32(1))
    apart = np.arange(1000)
    for root in mix(np.arange(1, 1 + trees_for(0.8, 0.999999, 3), dtype=np.uint64)):
        pairs, nodes = apart, np.full(len(apart), root)
        for turn in range(3):
            met = set()
            for start in regrown(nodes) if turn else [nodes]:
                left, right = ({(int(pairs[r]), int(n)) for n, r in zip(*descend(start, t[pairs], 0.8), strict=True)} for t in (one, other))
                met |= left & right
            pairs, nodes = np.array([p for p, _ in met], int), np.array([n for _, n in met], np.uint64)
        apart = np.setdiff1d(apart, pairs)
    assert not len(apart)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, "x " * 40_000)]
    assert sorted((r[0] or 0, r[2], r[3]) for r in result(spark, rows)) == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert result(spark, []) == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    for at_once in (0, 100):  # by joins, and by one task
        found = dict(tuple(r) for r in components(edges, Scratch(spark, "chain"), at_once).collect())
        assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_components_of_random_graphs_in_one_task(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    label = {i: i for pair in pairs if pair[0] != pair[1] for i in pair}
    for _ in label:
        for a, b in pairs:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = components(spark.createDataFrame(pairs, "a long, b long"), Scratch(spark, "random")).collect()
    assert sorted(map(tuple, found)) == sorted(label.items())
