"""A Merkle manifest of a document collection: one digest for all, and a proof for each document.

Every document is a leaf.  The leaves of a source, in order of their ids, form a
tree in which three neighbours make a node; the trees of all sources, in order
of their names, form another such tree on top.  Whoever holds the root can check
any single document with the siblings on its way up.

A tree is worked off in superblocks of ``3 ** depth`` neighbouring leaves.  On the
way up each superblock is reduced to one node, again and again until one is left.
On the way down, the leaves of a superblock meet the siblings above it in one
group, which is all that their proofs need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.numbering import numbered
from churnlens.llm.scratch import Scratch

#: How many neighbouring nodes are hashed into one.
FANOUT = 3

_NODE = "tree long, position long, size long, digest string"
_ABOVE = "tree long, position long, digest string, left array<string>, right array<string>, subroot string, root string"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of values, each told apart from its neighbours by its length in bytes; null is a dash."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def _levels(digests: list[str], whole: bool, depth: int) -> list[list[str]]:
    """The nodes of a superblock level by level: up to its root, which for a part of a larger tree is ``depth`` levels up."""
    levels = [digests]
    while len(levels[-1]) > 1 if whole else len(levels) <= depth:
        last = levels[-1]
        levels.append([_hash("".join(last[i : i + FANOUT])) for i in range(0, len(last), FANOUT)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of a node and of each node above it within the superblock."""
    for level in levels[:-1]:
        first = place - place % FANOUT
        yield "".join(level[first:place]), "".join(level[place + 1 : first + FANOUT])
        place //= FANOUT


def _build(nodes: DataFrame, depth: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """``nodes`` and the roots of their superblocks, of those again, and so on; the last has one node per tree."""
    width = FANOUT**depth

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        first = block.sort_values("position")
        size = int(first["size"].iloc[0])
        root = _levels(first["digest"].tolist(), size <= width, depth)[-1][0]
        return pd.DataFrame({"tree": first["tree"].iloc[:1], "position": first["position"].iloc[:1] // width, "size": -(-size // width), "digest": root})

    steps, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = steps[-1].select("tree", "position", "size", "digest").groupBy("tree", F.expr(f"position div {width}"))
        steps.append(scratch.store(f"{name}{len(steps)}", blocks.applyInPandas(reduce, _NODE)))
        largest = -(-largest // width)
    return steps


def _descend(steps: list[DataFrame], above: DataFrame, depth: int) -> DataFrame:
    """The siblings of each node of the lowest of ``steps``, from those above the trees' roots."""
    width = FANOUT**depth

    def join(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, top = nodes.sort_values("position"), outer.iloc[0]
        levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]) <= width, depth)
        ways = [list(_siblings(levels, i)) for i in range(len(nodes))]
        return pd.DataFrame({
            "tree": nodes["tree"], "position": nodes["position"], "digest": nodes["digest"],
            "left": [[*(s[0] for s in way), *top["left"]] for way in ways], "right": [[*(s[1] for s in way), *top["right"]] for way in ways],
            "subroot": top["subroot"], "root": top["root"],
        })

    for nodes in reversed(steps[:-1]):
        blocks = nodes.groupBy("tree", F.expr(f"position div {width}"))
        above = blocks.cogroup(above.groupBy("tree", "position")).applyInPandas(join, _ABOVE)
    return above


def manifest(docs: DataFrame, received: Column | None = None, depth: int = 8) -> DataFrame:
    """Leaf, roots and proof of each document, and what root a received copy of it leads to.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.  ``received`` is the
    text as it arrived somewhere else, by default ``text`` itself; ``verified`` tells whether
    it is unchanged.  ``proof_sha256`` is the digest of all siblings from the leaf to the root.
    Null and repeated ids are leaves like others, in order of their digests; null is a source of
    its own, before all others.  Without documents nothing is returned.
    """
    scratch, width = Scratch(docs.sparkSession, "merkle"), FANOUT**depth
    leaf = lambda text: record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(F.col("text") if received is None else received).alias("received"))
    leaves = numbered(scratch.store("rows", rows), ["source"], ["doc_id", "leaf", "received"], scratch, "ordered")
    sizes = leaves.groupBy(F.col("source").alias("tree_source")).agg(F.count(F.lit(1)).alias("size"))
    sources = scratch.store("sources", numbered(sizes, [], ["tree_source"], scratch, "sizes").withColumnRenamed("position", "tree"))
    nodes = scratch.store("leaves", leaves.join(sources, F.col("source").eqNullSafe(F.col("tree_source"))).select(
        "tree", "position", "size", F.col("leaf").alias("digest"), "doc_id", "received"))

    steps = _build(nodes, depth, scratch, "nodes")
    n_sources = sources.count()
    roots = steps[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(n_sources).cast("long").alias("size"), "digest")
    tops = _build(scratch.store("roots", roots), depth, scratch, "tops")
    nothing = F.array().cast("array<string>")
    top = tops[-1].select("tree", "position", "digest", nothing.alias("left"), nothing.alias("right"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(tops, top, depth).select(
        F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "digest", "left", "right", F.col("digest").alias("subroot"), "root")
    above = _descend(steps[1:], above, depth) if len(steps) > 1 else above

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, over = block.sort_values("position"), outer.iloc[0]
        levels = _levels(block["digest"].tolist(), int(block["size"].iloc[0]) <= width, depth)
        upper = list(zip(over["left"], over["right"]))
        proofs, folded = [], []
        for place, digest in enumerate(block["received"]):
            way = [*_siblings(levels, place), *upper]
            proofs.append(_hash("".join(left + right for left, right in way)))
            for left, right in way:
                digest = _hash(left + digest + right)
            folded.append(digest)
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": over["subroot"], "root": over["root"],
                             "proof_sha256": proofs, "folded_root": folded})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    blocks = nodes.groupBy("tree", F.expr(f"position div {width}")) if len(steps) > 1 else nodes.groupBy("tree", "position")
    proven = blocks.cogroup(above.groupBy("tree", "position")).applyInPandas(prove, schema)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
