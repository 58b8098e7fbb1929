"""Spelling variants of made-up words, compared with a search through all pairs."""

import random
from collections import Counter

import pytest

from churnlens.llm import spelling


def near(a, b):
    """Edit distance 1, by trying every edit of the longer word."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 5 and c >= 3}
    out = {}
    for word, count in n.items():
        found = sorted((-n[o], o) for o in n if near(word, o))
        lead = found and -found[0][0] >= 2 * count
        out[word] = [found[0][1] if lead else None, None, count, len(found), -found[0][0] if lead else None]
    for word, row in out.items():
        row[1] = word
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return out


def made_up(rng):
    """Words from few letters, so that many are near or share their letters, with some far more frequent than others."""
    words = ["".join(rng.choice("abeé") for _ in range(rng.choice((4, 5, 6, 7)))) for _ in range(700)]
    words += ["receive", "recieve", "receve", "reeceive", "qqqqq" * 60, "qqqqq" * 60 + "q", "straße", "strasse", "strase"]
    return [w for w in words for _ in range(rng.choice((1, 3, 3, 4, 7, 20, 50)))] + [None, ""]


@pytest.mark.parametrize("subtree_words", [20_000, 30])
def test_equals_all_pairs(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    words = made_up(random.Random(3))
    got = spelling.spelling_variants(spark.createDataFrame([(w, "clash") for w in words], "word string, near string").repartition(4)).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in got} == expected(words)
    assert len(got) == len({r.word for r in got}) and any(r.root not in (r.word, r.form) for r in got)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't-STOP Ärger ÄB×c 9x\n"), (2, None), (3, ""), (4, "12 34")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, w) for w in ("don", "t", "stop", "Ärger", "Äb×c", "x")]


def test_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
