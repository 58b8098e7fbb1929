"""Manifests of small made-up collections, compared with trees built by plain recursion."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnlens.llm.merkle import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root over ``nodes`` and the siblings of each of them, lowest first."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, p in enumerate(places):
            run = range(p - p % 3, min(p - p % 3 + 3, len(nodes)))
            ways[n].append(("".join(nodes[i] for i in run if i < p), "".join(nodes[i] for i in run if i > p)))
            places[n] = p // 3
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows, receive):
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    grouped = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in names]
    built = [tree([leaf(r) for r in group]) for group in grouped]
    root, tops = tree([b[0] for b in built])
    out = []
    for group, (subroot, ways), top in zip(grouped, built, tops):
        for row, way in zip(group, ways):
            folded = leaf((*row[:4], receive(row[4])))
            for left, right in way + top:
                folded = sha(left + folded + right)
            out.append((row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in way + top)), folded, folded == root))
    return out


@pytest.mark.parametrize("depth", [1, 2, 8])
def test_equals_plain_recursion(spark, depth):
    # Made-up documents: one large source, single ones, null values, repeated rows and ids, text beyond ASCII.
    rows = [(i, "big", "en", i, f"line {i}\nend", "x") for i in range(70)]
    rows += [(100, None, None, None, None, "x"), (101, "b", "de", 3, "äö\n", "x"), (102, "", "en", 0, "", "x"), (103, "Ä", "en", 1, "\n", "x")]
    rows += [(7, "twice", "en", 1, "a", "x"), (7, "twice", "en", 1, "a", "x"), (7, "twice", "en", 1, "b\n", "x"), (None, "twice", "en", 1, "c", "x")]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = manifest(docs, F.translate("text", "\n", ""), depth).collect()
    want = expected(rows, lambda t: t and t.replace("\n", ""))
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))
    assert {r.verified for r in got} == {True, False}


def test_a_single_document_and_none_at_all(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "y")], COLUMNS)
    [row] = manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha("")
    assert manifest(docs.limit(0)).collect() == []
