"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch

#: Edges up to which one task labels the whole graph, in about 100 MB; more are labelled by joins.
AT_ONCE = 1_000_000


def components(edges: DataFrame, scratch: Scratch, at_once: int = AT_ONCE) -> DataFrame:
    """``(id, component)`` for each id in ``edges`` (a, b); the component is its smallest id.

    Alternates large-star and small-star steps until the edges form one star per
    component.  Each step only groups and joins by id, so no component needs to
    fit one task.  A graph of at most ``at_once`` edges is labelled by one task
    instead, with the same result.  Ids without an edge to another id don't appear.
    """
    state = scratch.store("edges0", edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now, seen, step = _digest(state), None, 0
    if now[0] <= at_once:
        return state.coalesce(1).mapInPandas(_labelled, "id long, component long")
    while now != seen:
        seen, step = now, step + 1
        both = state.union(state.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        large = scratch.store(f"large{step}", large)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        state = scratch.store(f"edges{step}", small)
        scratch.drop(f"large{step}", f"edges{step - 1}")
        now = _digest(state)
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).union(state.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids and components of all edges together."""
    edges = [batch[["a", "b"]].to_numpy() for batch in batches]
    ids, ends = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *edges]), return_inverse=True)
    ends = ends.reshape(-1, 2)
    labels = np.arange(len(ids))
    while (labels[ends[:, 0]] != labels[ends[:, 1]]).any():
        own = labels[ends]
        np.minimum.at(labels, own.max(axis=1), own.min(axis=1))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    yield pd.DataFrame({"id": ids, "component": ids[labels]})
