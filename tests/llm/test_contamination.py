"""Benchmark contamination against a direct search, on made-up texts."""

import hashlib
import random
import re

from churnlens.llm.contamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, passage in items:
            item = words_of(passage)
            size = min(window, len(item))
            if not size:
                continue
            wanted = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found |= {str(item_id)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return out


def result(spark, docs, items, **options):
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' word", "1 pos", "2 item")
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'y' doc_id", "3 n")
    return {r.doc_id: r for r in contamination(frame, bench, **options).collect()}


def test_matches_a_direct_search(spark):
    rng = random.Random(5)
    vocabulary = ["a", "the", "Été", "x1", "B", "ß", "straße", "q"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".\n", "--"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([12, 25, 10, 11, 3, 1, 14])] + [(9, ""), (10, None), (None, "a b a b"), (0, "the q the")]
    docs = [(i, text(rng.choice([0, 2, 30, 200]))) for i in range(30)]
    docs += [(100, items[0][1].upper()), (101, f"x {items[1][1]} {items[1][1]}"), (102, None), (103, ""), (104, "!?"), (105, " ".join(items[2][1].split()[:9]))]
    got = {k: tuple(r)[1:6] for k, r in result(spark, docs, items).items()}
    assert got == expected(docs, items)


def test_near_matches_without_the_rarest_words(spark):
    """The three changed words are the only ones that are rare in the documents."""
    words = ["the"] * 15
    words[2], words[7], words[12] = "rare", "rarer", "rarest"
    common = [f"c{i}" if w == "the" else w for i, w in enumerate(words)]
    item = " ".join(common)
    edited = " ".join("changed" if w.startswith("rare") else w for w in common)
    others = [(10 + i, " ".join(w for w in reversed(common) if not w.startswith("rare"))) for i in range(5)]
    docs = [(1, edited), (2, edited.replace("c0 ", "changed ")), (3, "rare"), (4, "rarer"), (5, "rarest"), *others]
    got = result(spark, docs, [(7, item)])
    assert {i: r.n_near_items for i, r in got.items() if r.n_near_items} == {1: 1}
    assert not any(r.contaminated for r in got.values())


def test_near_matches_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(20))
    edited = item.replace("w9 ", "changed ").replace("w10 ", "changed ")
    got = result(spark, [(1, edited), (2, "w1 w2 w3")], [(7, item)])
    assert (got[1].n_hit, got[1].n_near_items, got[2].n_near_items) == (0, 1, 0)
    assert result(spark, [], [(7, item)]) == {}
    assert result(spark, [(1, item)], [])[1].n_hit == 0
