"""Ledger measurements against plain Python, on made-up texts."""

import random
import re

from churnlens.llm.quality_rules import ablations, ledger, mask, passes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def made_up(rng):
    words = ["a", "b", "Été", "#x", "<p>", "🙂", "C"]
    return "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "\n\n"]) for _ in range(rng.choice([0, 1, 2, 3, 8, 60])))


def test_measurements(spark):
    rng = random.Random(1)
    texts = [made_up(rng) for _ in range(80)] + [None, "", " \n", "x y z x y z", "a a a a a", "z\r\nz\r\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 n_words", "'x' failures")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger(docs).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_policies_and_ablations(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [clean, clean + " ### *** $$$ %%% &&& ||| <<< >>> " * 4, "few words", "few $$$ words $$$", None]
    stored = ledger(spark.createDataFrame(list(enumerate(texts)) + [(0, clean)], "doc_id long, text string"))
    assert [r.doc_id for r in stored.where(passes("v1")).collect()] == [0, 0]
    assert mask("base") == 3
    table = {r.rule: (r.failed, r.failed_alone) for r in ablations(stored, "v1").collect()}
    assert table["few_words"] == (3, 2)
    assert table["symbols"] == (2, 1)
    assert ledger(stored.selectExpr("doc_id", "'' text").limit(0)).count() == 0
