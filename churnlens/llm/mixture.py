"""Mixing sources to target weights: how often, and how much of, each document is taken.

A source's target asks for a number of copies of each of its documents that is
seldom whole.  Pivotal rounding makes it whole: two documents with a fractional
copy meet, words move from one to the other until one of the copies is all or
nothing, and a weighted coin decides which way they move, so that no document is
favoured.  Words are never made or lost.  The document that stays fractional meets
the next one; those left over in groups of neighbours meet in a second round, and so
on, until each source has one left, which is taken in part.  So a source gives the
words that its target asks for, whatever the lengths of its documents.

Everything is native Spark: a group is folded by a higher-order function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.numbering import numbered
from churnlens.llm.scratch import Scratch
from churnlens.llm.words import blank_words

#: How many documents are rounded against one another in one group of a round.
GROUP = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``sizes`` (source_no, source_size) with ``target``: the words that each source gives.

    Weights repeat along the numbers and share all words; none gives more than
    ``most`` times what it has, and what it can't give is shared out again by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    weighed = sizes.withColumn("weight", weight)
    total, level, full = weighed.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    # A source that is full at one level stays so as the level rises, so this ends.
    while True:
        at_limit = limit <= F.lit(level) * F.col("weight")
        given, open_weight, now_full = weighed.agg(
            F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)).first()
        if now_full == full or not open_weight:
            break
        level, full = (total - (given or 0.0)) / open_weight, now_full
    return weighed.select(*sizes.columns, F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def _toss(seed: int, *places: Column) -> Column:
    """A number from 0 to 1 that depends on the seed and the places alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *places), 11) / float(2**53)


def _meet(held: Column, new: Column, toss: Column) -> Column:
    """Two fractional copies after words moved between them: ``done`` is all or nothing, ``held`` the other."""
    with_words = lambda doc, words: F.struct(*[doc[c].alias(c) for c in ("position", "doc_id", "size")], words.alias("words"))
    pair = lambda done, held: F.struct(held.alias("held"), done.alias("done"))
    room, new_room, nothing = held["size"] - held["words"], new["size"] - new["words"], F.lit(0.0)
    to_held, to_new = F.least(room, new["words"]), F.least(held["words"], new_room)
    # The larger a move, the less likely it is: on average neither gains.
    held_gains = toss * (to_held + to_new) < to_new
    return (
        F.when(held_gains & (room <= new["words"]), pair(with_words(held, held["size"].cast("double")), with_words(new, new["words"] - room)))
        .when(held_gains, pair(with_words(new, nothing), with_words(held, held["words"] + new["words"])))
        .when(held["words"] <= new_room, pair(with_words(held, nothing), with_words(new, new["words"] + held["words"])))
        .otherwise(pair(with_words(new, new["size"].cast("double")), with_words(held, held["words"] - new_room)))
    )


def _round(docs: DataFrame, seed: int) -> DataFrame:
    """One round: groups of neighbours, each folded into ``done`` documents and one ``held``."""
    group = docs.groupBy("source_no", F.expr(f"position div {GROUP}").alias("next")).agg(
        F.sort_array(F.collect_list(F.struct("position", "doc_id", "size", "words"))).alias("docs"))

    def step(state: Column, new: Column) -> Column:
        met = _meet(state["held"], new, _toss(seed, F.col("source_no"), state["held"]["position"], new["position"]))
        # A single pair is made first, then taken apart.
        return F.element_at(F.transform(F.array(met), lambda m: F.struct(
            m["held"].alias("held"), F.concat(state["done"], F.array(m["done"])).alias("done"))), 1)

    start = F.struct(F.element_at("docs", 1).alias("held"), F.slice("docs", 1, 0).alias("done"))
    return group.select("source_no", "next", F.aggregate(F.slice("docs", 2, GROUP), start, step).alias("r"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """How many words of each document a mixture of all sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Sources in order of their names, null
    last, have the given weights in turn.  Returned are ``doc_id``, ``size`` (its words),
    ``source_size``, ``target`` (its source's), ``copies`` (whole ones), ``rest`` (the words
    of one more copy that is taken in part, of one document a source) and ``taken``.
    Null and empty texts have no words and are taken as they are, for nothing.  Rows with
    the same id are documents of their own.  The same rows and seed give the same mixture.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    sized = scratch.store("sized", docs.select("doc_id", "source", F.size(blank_words(F.col("text"))).cast("long").alias("size")))
    per_source = sized.groupBy(F.col("source").isNull().alias("unnamed"), F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    named = scratch.store("named", numbered(per_source, [], ["unnamed", "name"], scratch, "names").withColumnRenamed("position", "source_no"))
    sources = scratch.store("sources", source_targets(named, weights, most).withColumn("ratio", F.try_divide("target", "source_size")))

    placed = numbered(sized, ["source"], ["doc_id", "size"], scratch, "ordered").join(sources, F.col("source").eqNullSafe(F.col("name")))
    part = F.col("size") * (F.col("ratio") - F.floor("ratio"))
    rows = scratch.store("rows", placed.select("source_no", "position", "doc_id", "size", F.coalesce(part, F.lit(0.0)).alias("words")))
    columns = ["source_no", "doc_id", "size", "words"]
    decided, open_docs = [rows.where("words = 0").select(columns)], rows.where("words > 0")
    largest, turn = named.agg(F.max("n")).first()[0] or 0, 0
    while largest > 1:
        done = scratch.store(f"round{turn}", _round(open_docs, seed + turn))
        decided.append(done.select("source_no", F.inline("r.done")).select(columns))
        open_docs = done.select("source_no", F.col("next").alias("position"), *[F.col(f"r.held.{c}").alias(c) for c in columns[1:]])
        largest, turn = -(-largest // GROUP), turn + 1
    every = open_docs.select(columns)
    for table in decided:
        every = every.unionByName(table)

    extra = F.round("words").cast("long")
    whole = F.coalesce(F.floor("ratio"), F.lit(0)) + F.when((F.col("size") > 0) & (extra == F.col("size")), 1).otherwise(0)
    rest = F.when(extra < F.col("size"), extra).otherwise(0)
    counted = every.join(sources.drop("n", "name", "unnamed"), "source_no").withColumn("copies", whole.cast("long")).withColumn("rest", rest.cast("long"))
    return counted.select("doc_id", "size", "source_size", "target", "copies", "rest", (F.col("copies") * F.col("size") + F.col("rest")).alias("taken"))
