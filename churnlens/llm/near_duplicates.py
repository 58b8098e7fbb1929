"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, summed up by ``SIGNATURE`` minwise
tokens.  In each of several independent trees documents descend from the root:
a node chooses one or, at random, two token positions, and documents with equal
tokens there go on to the same child.  Documents as similar as asked for meet in
a leaf of some tree with the recall asked for; nodes that stay large and mixed
branch further, several times over, so that the recall holds there too.  Within a
leaf all documents are compared, first on their minwise tokens and, if these make
a link likely, on their full shingle sets.  A few trees go first: leaves of the
others are left out if all their documents are connected by then.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.graph import components
from churnlens.llm.hashing import mix, span_hashes
from churnlens.llm.scratch import Scratch, small_side

#: Minwise tokens per document.
SIGNATURE = 96
#: Levels that documents descend before nodes are looked at, and again in nodes that stay large.
LEVELS = 4
#: Trees that grow from each node that branches further.
REGROWN = 4
#: Trees that go first, to connect large groups of near copies.
EARLY = 6
#: Documents of a large node that are compared with all others in it before pairs of blocks are.
GUIDES = 16

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_FACTORS = np.random.default_rng(7).integers(1, 2**63, (2, SIGNATURE), dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words; of all its words if there are fewer."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(inside))
    words = span_hashes(data, edges[::2], edges[1::2])
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = mix(runs + words[i : len(words) - width + 1 + i])
    return np.unique(runs)


def minwise(values: np.ndarray) -> np.ndarray:
    """The ``SIGNATURE`` minwise tokens of a non-empty set."""
    low = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for i in range(0, len(values), 2048):
        low = np.minimum(low, (values[i : i + 2048, None] * _FACTORS[0] + _FACTORS[1]).min(axis=0))
    return (low >> np.uint64(48)).astype(np.uint16)


def descend(nodes: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Leaves reached from ``nodes``, one per row of ``tokens``, after ``LEVELS`` levels, and the rows that reach them."""
    rows = np.arange(len(nodes))
    for _ in range(LEVELS):
        draw = mix(nodes)
        twice = (draw >> np.uint64(40)).astype(float) < (1 / similarity - 1) * 2**24
        rows, nodes = np.concatenate([rows, rows[twice]]), np.concatenate([nodes, nodes[twice]])
        draw = np.concatenate([draw, mix(draw[twice])])
        place = (draw % np.uint64(SIGNATURE)).astype(int)
        nodes = mix(draw ^ (tokens[rows, place].astype(np.uint64) << np.uint64(8)) ^ place.astype(np.uint64))
    return nodes, rows


def regrown(nodes: np.ndarray) -> list[np.ndarray]:
    """Roots of the ``REGROWN`` trees that grow from each of ``nodes``."""
    return [mix(nodes ^ own) for own in mix(np.arange(1, REGROWN + 1, dtype=np.uint64))]


def agreement(similarity: float) -> np.ndarray:
    """The chance that two documents of that similarity agree in 0, 1, ... ``SIGNATURE`` minwise tokens."""
    return np.array([math.comb(SIGNATURE, n) * similarity**n * (1 - similarity) ** (SIGNATURE - n) for n in range(SIGNATURE + 1)])


def fewest_agreeing(similarity: float, recall: float) -> int:
    """Tokens that two documents of that similarity agree in, but for half of the links that ``recall`` lets go."""
    return int(np.searchsorted(np.cumsum(agreement(similarity)), (1 - recall) / 2))


def trees_for(similarity: float, recall: float, rounds: int) -> int:
    """Trees needed for two documents of that similarity to be found in a leaf with probability ``recall``.

    It holds even if all their nodes branch on for ``rounds`` rounds, and counts that
    by chance the two agree in more or fewer of their tokens than they are similar.
    """
    agreeing, chance = np.arange(SIGNATURE + 1), agreement(similarity)
    meet, again = np.ones(SIGNATURE + 1), 1 / similarity - 1
    for turn in range(rounds):
        if turn:
            meet = 1 - (1 - meet) ** REGROWN
        for _ in range(LEVELS):
            part = 1 - agreeing / SIGNATURE * meet
            meet = 1 - (1 - again) * part - again * part**2
    meet[: fewest_agreeing(similarity, recall)] = 0
    trees = 1
    while chance @ (1 - meet) ** trees > 1 - recall:
        trees += 1
    return trees


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, recall: float = 0.999999, largest: int = 512, rounds: int = 3
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if the shingles they share are at least ``percent`` % of
    those they have together; a component is everything reachable over links,
    named by its smallest ``doc_id``, whose document is kept.  Texts are compared
    with A to Z lower-cased and blanks ignored.  Documents without words are linked
    with nothing and kept, as are rows without an id; rows that share an id are one
    document.  Nodes of over ``largest`` documents are compared in blocks of that
    size, which meet in pairs, but for documents that are connected already.  Where
    more than a block of documents stands outside the node's largest group, the node
    branches on instead, for up to ``rounds`` rounds of ``LEVELS`` levels.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sets = scratch.store("sets", docs.select("doc_id", "text").mapInPandas(
        lambda batches: _signatures(batches, width), "doc_id long, n_shingles long, set_key binary, tokens binary"
    ))
    # One document stands for all that have the same set.
    classes = scratch.store("classes", sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")
    ))
    links = _links(docs, classes, scratch, width, percent, recall, largest, rounds)
    # Rows that share an id but not a text tie their classes together.
    same = sets.where("n_shingles > 0").select("doc_id", "set_key").join(classes.select("set_key", "id"), "set_key")
    links = links.union(same.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("a", "b"))
    groups = scratch.store("groups", components(links, scratch))
    named = scratch.store("named", classes.join(small_side(groups), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id")
    ))
    return (
        sets.where("n_shingles > 0").join(named, "set_key", "left").select("doc_id", "n_shingles", "component_id")
        .union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _signatures(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            values = shingles(text, width)
            if len(values):
                rows.append((len(values), hashlib.blake2b(values.tobytes(), digest_size=16).digest(), minwise(values).tobytes()))
            else:
                rows.append((0, None, None))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "tokens"]).assign(doc_id=batch["doc_id"].array)[
            ["doc_id", "n_shingles", "set_key", "tokens"]
        ]


def _links(docs, classes, scratch, width, percent, recall, largest, rounds) -> DataFrame:
    """Edges (a, b) that connect the documents of ``classes`` as the links between them do."""
    roots = mix(np.arange(1, 1 + trees_for(percent / 100, recall, rounds), dtype=np.uint64))
    fewest = fewest_agreeing(percent / 100, recall)

    def branch(batches: Iterator[pd.DataFrame], roots: np.ndarray) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch["tokens"]), np.uint16).reshape(-1, SIGNATURE)
            for rows, starts in _starts(batch, roots):
                leaves, reached = descend(starts, tokens[rows], percent / 100)
                own = batch[["id", "component"]].iloc[rows[reached]]
                yield own.assign(node=leaves.astype(np.int64)).drop_duplicates(["node", "id"])[["node", "id", "component"]]

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "place"]].assign(values=[shingles(t, width).tobytes() for t in batch["text"]])

    def grow(name: str, frontier: DataFrame, roots: np.ndarray) -> DataFrame:
        """Documents in the leaves of the trees that grow from ``roots`` or from the nodes in ``frontier``."""
        leaves = scratch.store(f"{name}-leaves", frontier.mapInPandas(lambda b: branch(b, roots), "node long, id long, component long"))
        nodes = scratch.store(f"{name}-nodes", _open_nodes(leaves))
        members = scratch.store(f"{name}-members", leaves.join(small_side(nodes), "node"))
        scratch.drop(f"{name}-leaves")
        return members

    # For each document the nodes in which it was compared in full with all others, itself where there was none.
    known = classes.select("id", "tokens", F.array().cast("array<long>").alias("compared"))

    def compare(name: str, places: DataFrame) -> DataFrame:
        """Edges between documents that share a place, but for pairs that were compared before."""
        nonlocal known
        met = scratch.store(f"{name}-met", (
            places.join(known, "id").repartition("place").sortWithinPartitions("place")
            .mapInPandas(lambda b: _by_place(b, lambda rows: _likely(rows, fewest)), "id long, component long, place long, first long")
            .distinct()
        ))
        likely = scratch.store(f"{name}-likely", _gathered(met, largest, "node").withColumnRenamed("id", "doc_id"))
        nodes = scratch.store(f"{name}-compared", likely.where("node is not null").select(F.col("doc_id").alias("id"), "node").distinct())
        known = known.join(small_side(nodes), "id", "left").select(
            "id", "tokens", F.concat("compared", F.array(F.coalesce("node", "id"))).alias("compared")
        )
        return scratch.store(name, (
            docs.select("doc_id", "text").join(small_side(likely.select("doc_id", "place")), "doc_id")
            .mapInPandas(full_sets, "doc_id long, place long, values binary").repartition("place").sortWithinPartitions("place")
            .mapInPandas(lambda b: _by_place(b, lambda rows: _edges(rows, percent)), "a long, b long").distinct()
        ))

    alone = classes.withColumn("component", F.col("id"))
    links = compare("early", _own_blocks(grow("early", alone, roots[:EARLY]), largest))
    onward = None
    for turn in range(rounds):
        groups = scratch.store(f"groups{turn}", components(links, Scratch(docs.sparkSession, "near-duplicate-trees")))
        frontier = classes.join(small_side(groups), "id", "left").select("id", "tokens", F.coalesce("component", "id").alias("component"))
        members = grow(f"trees{turn}", frontier if onward is None else frontier.join(onward, "id"), roots)
        large = members.where(F.col("size") > largest)
        apart = scratch.store(f"apart{turn}", _apart(large, largest))
        last = turn == rounds - 1
        whole = members.where(F.col("size") <= largest).select("id", "component", F.col("node").alias("place"))
        links = links.union(compare(f"links{turn}", whole.union(_open_blocks(large, apart if last else apart.where("others = 1")).drop("node"))))
        mixed = apart.where("others > 1").select("node")
        if last or not mixed.take(1):
            return links
        onward = large.join(small_side(mixed), "node").select("id", "node", "alike")


def _starts(batch: pd.DataFrame, roots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``batch`` and the nodes from which they descend, one tree after the other.

    A node that stands for several alike branches on as often as they would.
    """
    rows = np.arange(len(batch))
    if "node" not in batch:
        yield from ((rows, np.full(len(rows), root)) for root in roots)
        return
    nodes, alike = batch["node"].to_numpy().astype(np.uint64), batch["alike"].to_numpy()
    for turn in range(alike.max(initial=0)):
        own = rows[alike > turn]
        yield from ((own, starts) for starts in regrown(nodes[own] + np.uint64(turn)))


def _own_blocks(members: DataFrame, block: int) -> DataFrame:
    """``(id, place)``: each node in blocks of about ``block`` documents, with some of its documents in all of them.

    These guides connect the blocks of a node that is one large group of near copies.
    """
    blocks = F.ceil(F.col("size") / block)
    guide = F.pmod(F.xxhash64("id", "node"), "size") < GUIDES
    own = F.pmod(F.xxhash64("id"), blocks)
    places = F.when(guide, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own))
    return members.select("id", "component", "node", F.explode(places).alias("own")).select(
        "id", "component", F.xxhash64("node", "own").alias("place")
    )


def _apart(members: DataFrame, block: int) -> DataFrame:
    """For each node the largest group, ``top``, and the blocks that it and the other documents fill.

    ``visits`` counts the rows that ``_open_blocks`` makes of the node.
    """
    counts = members.groupBy("node", "size", "component").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("node", "size").agg(F.max(F.struct("n", "component")).alias("top")).select(
        "node", F.col("top.component").alias("top"),
        F.ceil((F.col("size") - F.col("top.n")) / block).alias("others"), F.ceil(F.col("top.n") / block).alias("connected"),
        (F.col("size") * F.col("others") + (F.col("size") - F.col("top.n")) * F.col("connected")).alias("visits"),
    )


def _gathered(met: DataFrame, block: int, *more: str) -> DataFrame:
    """``(id, place)`` and the columns in ``more``: fewer places in which all meet that share a place in ``met`` and are not connected yet.

    Documents with likely links meet in many trees, each time among slightly different
    others.  So everything reachable over likely links becomes one node, which is compared
    whole or in pairs of blocks.  Where pairs of blocks would be more work than the
    places in ``met``, these stay, and their ``node`` is null: not all in it are compared.
    """
    scratch = Scratch(met.sparkSession, "near-duplicate-places")
    reached = components(met.select(F.col("id").alias("a"), F.col("first").alias("b")), scratch)
    nodes = small_side(scratch.store("reached", reached.withColumnRenamed("component", "node")))
    own = met.groupBy("id", "component").agg(F.count(F.lit(1)).alias("before")).join(nodes, "id")
    sizes = scratch.store("sizes", own.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.sum("before").alias("before")))
    members = scratch.store("members", own.drop("before").join(small_side(sizes), "node"))
    whole = members.where(F.col("size") <= block).select("id", F.col("node").alias("place"), "node")
    large = members.where(F.col("size") > block)
    apart = scratch.store("apart", _apart(large, block).join(sizes.select("node", "before"), "node"))
    blocks = _open_blocks(large, apart.where("visits < before")).select("id", "place", "node")
    kept = large.join(small_side(apart.where("visits >= before").select("node")), "node").select("id")
    stay = met.select("id", "place").join(kept, "id").withColumn("node", F.lit(None).cast("long"))
    return whole.union(blocks).union(stay).select("id", "place", *more)


def _open_blocks(members: DataFrame, apart: DataFrame) -> DataFrame:
    """``(id, component, place, node)``: pairs of blocks that bring together what is not connected yet.

    Documents of a node's largest group are connected already, so they only meet
    the node's other documents; those meet all.
    """
    number = F.xxhash64("id")
    inside = F.col("component") == F.col("top")
    own = F.when(inside, F.col("others") + F.pmod(number, "connected")).otherwise(F.pmod(number, "others"))
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("connected")) - 1
    return (
        members.join(small_side(apart), "node")
        .select("id", "component", "node", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
        .select("id", "component", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("place"), "node")
    )


def _open_nodes(leaves: DataFrame) -> DataFrame:
    """Nodes with documents that are not all connected; one stands for all that are ``alike`` in their documents."""
    sizes = leaves.groupBy("node").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("mark"),
    )
    return sizes.where("low < high").groupBy("size", "low", "high", "mark").agg(
        F.min("node").alias("node"), F.count(F.lit(1)).alias("alike")
    ).select("node", "size", "alike")


def _by_place(batches: Iterator[pd.DataFrame], work: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What ``work`` makes of the rows of each place; rows come sorted by place."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        places = batch["place"].to_numpy()
        last = int(np.searchsorted(places, places[-1])) if len(places) else 0
        rest = batch.iloc[last:]
        yield work(batch.iloc[:last])
    if rest is not None:
        yield work(rest)


def _cuts(places: np.ndarray) -> Iterator[slice]:
    """The rows of each place."""
    bounds = np.flatnonzero(np.diff(places)) + 1
    return map(slice, [0, *bounds], [*bounds, len(places)]) if len(places) else iter(())


def _likely(batch: pd.DataFrame, fewest: int) -> pd.DataFrame:
    """Documents with a likely link to one that they are not connected or compared with, in places named by who meets there.

    ``first`` is the lowest id among those that meet.
    """
    ids, components = batch["id"].to_numpy(), batch["component"].to_numpy()
    tokens = np.frombuffer(b"".join(batch["tokens"]), np.uint16).reshape(-1, SIGNATURE)
    compared = [np.array(nodes) for nodes in zip(*batch["compared"], strict=True)]
    found = [np.zeros((0, 4), np.int64)]
    for rows in _cuts(batch["place"].to_numpy()):
        own = tokens[rows]
        linked = components[rows, None] != components[None, rows]
        for nodes in compared:
            linked &= nodes[rows, None] != nodes[None, rows]
        agreeing = np.zeros(linked.shape, np.int16)
        step = max(1, 2**20 // len(own) ** 2)
        for i in range(0, SIGNATURE, step):
            agreeing += (own[:, None, i : i + step] == own[None, :, i : i + step]).sum(axis=2, dtype=np.int16)
        linked &= agreeing >= fewest
        partnered = linked.any(axis=1)
        if partnered.any():
            labels = _labels(linked)
            for label in np.unique(labels[partnered]):
                group = ids[rows][labels == label]
                name = mix(group.astype(np.uint64)).sum(dtype=np.uint64).astype(np.int64)
                found.append(np.column_stack([group, components[rows][labels == label], np.full(len(group), name), np.full(len(group), group.min())]))
    return pd.DataFrame(np.concatenate(found), columns=["id", "component", "place", "first"])


def _edges(batch: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Edges that connect what is linked within each place."""
    ids, values = batch["doc_id"].to_numpy(), batch["values"].to_numpy()
    a, b = [], []
    for rows in _cuts(batch["place"].to_numpy()):
        labels = _connected([np.frombuffer(v, np.uint64) for v in values[rows]], percent)
        for label in np.unique(labels[labels != np.arange(len(labels))]):
            group = ids[rows][labels == label]
            a.extend(group)
            b.extend([group.min()] * len(group))
    edges = pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})
    return edges[edges["a"] != edges["b"]]


def _connected(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set that it is connected with over links."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = (column >= start) & (column < start + 4096)
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[part], column[part] - start] = 1
        common += present @ present.T
    return _labels(100 * common >= percent * (sizes[:, None] + sizes - common))


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it is connected with."""
    np.fill_diagonal(linked, True)
    labels = np.arange(len(linked))
    while True:
        lower = np.where(linked, labels, len(linked)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower
