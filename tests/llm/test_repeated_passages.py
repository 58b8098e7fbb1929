"""Removed passages against a direct count of all strings, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import repeated_passages
from churnlens.llm.repeated_passages import cut_repeats, parted, suffix_order, without_repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(c for c, g in zip(d, gone, strict=False) if not g)
        out.append((kept, len(d), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())))
    return out


def made_up(seed, n=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randrange(1, 9)))
    passages = ["".join(word() for _ in range(rng.choice([10, 25, 40, 80]))) for _ in range(8)]
    texts = ["".join(rng.choice([word(), word(), word(), rng.choice(passages)]) for _ in range(rng.choice([0, 3, 20, 60]))) for _ in range(n)]
    texts += [texts[2], texts[2] + "x", "y" + texts[5], "ab" * 300, "c" * 99, "c" * 100, "c" * 101, None, ""]
    return texts


def check(spark, texts, length):
    rows = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' data", "1 mark", "2 id")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut_repeats(frame, length).collect()}
    assert got == dict(enumerate(expected(texts, length)))


def test_matches_a_direct_count(spark):
    check(spark, made_up(1), 100)


def test_crowded_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", 2)
    check(spark, made_up(2, 30), 100)


def test_odd_rows(spark):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(90))
    rows = [(1, passage), (1, passage), (None, "q" + passage), (2, "short"), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut_repeats(frame).collect()) == [(0, len(passage)), (1, len(passage)), (1, len(passage)), (2, 0), (2, 0)]
    assert cut_repeats(frame.limit(0)).count() == 0
    wide = frame.selectExpr("1 kept", "*", "'x' starts")
    assert sorted((r.doc_id or 0, r.text, r.kept, r.starts) for r in without_repeats(wide).collect())[-2:] == [(2, "", 1, "x"), (2, "short", 1, "x")]


@pytest.mark.parametrize("seed", range(6))
def test_common_prefixes_of_neighbouring_suffixes(seed):
    rng = np.random.default_rng(seed)
    codes = np.concatenate([np.tile(rng.integers(1, 3 + seed, 30), 4), [0], rng.integers(1, 3 + seed, 200), [0]])
    for length in (5, 20):
        order = suffix_order(codes, length)
        text = [tuple(codes[i : i + length]) for i in order]
        whole = np.array([0 not in t and len(t) == length for t in text])
        gaps = parted(codes, order, length)[1:-1]
        both = whole[1:] & whole[:-1]
        assert (gaps[both] == np.array([a != b for a, b in zip(text, text[1:], strict=False)])[both]).all()


def test_finds_repeats_in_a_shard_of_the_largest_size():
    rng = np.random.default_rng(4)
    data = rng.integers(0, 256, repeated_passages.SHARD - 1, np.uint8)
    places = np.arange(50) * 20_000 + 10
    for place in places:
        data[place + 1_000_000 : place + 1_000_300] = data[place : place + 300]
        # What stands beside the two copies differs.
        data[[place - 1, place + 300]], data[[place + 999_999, place + 1_000_300]] = 1, 2
    found = repeated_passages._repeats(np.array([0]), [data.tobytes()], 200)
    assert sorted(zip(found["first"], found["last"])) == sorted((p, p + 100) for p in [*places, *(places + 1_000_000)])
