"""Benchmark passages in training documents, found through a positional inverted index.

The index holds one posting ``(doc_id, pos, term)`` per word occurrence.  Each
stretch of ``window`` benchmark words is looked up from its rarest words: their
posting lists, shifted by the words' offsets, meet where the stretch may stand,
and only there are the other words' postings compared.  An item of which some words
may differ is looked up from so many of its rarest words that some must be in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch, small_side
from churnlens.llm.words import letter_words

#: Term of the posting that stands behind a document's last word, so that its position is the word count.
END_OF_TEXT = -1


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, rarest: int = 2, near_share: float = 0.8
) -> DataFrame:
    """One row per ``doc_id`` with the words that stand in a benchmark window.

    A window is ``window`` consecutive words of an item, or the whole item if it
    is shorter.  Columns: ``n_words``; ``n_hit``, words inside any exact
    occurrence of a window; ``n_items`` and ``items_sha256``, the items with such
    occurrences; ``n_near_items``, items of which at least ``near_share`` of the
    words stand at their distances from each other (proximity matches);
    ``contaminated``, true if any word is hit.

    A null or empty text has no words.  Rows that repeat a ``doc_id`` count as one
    document, documents without an id are left out, items without words match
    nothing, and equal items all count.  Items without an id count in ``n_hit`` and
    ``contaminated``, but not among the items.  Further columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    items = scratch.store(
        "items",
        benchmark.select(
            F.monotonically_increasing_id().alias("item"),
            F.col("item_id").cast("string").alias("item_id"),
            letter_words(F.col("text")).alias("words"),
        )
        .select("item", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("ipos", "word")),
    )
    terms = scratch.store(
        "terms",
        items.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term"))
        .union(docs.sparkSession.createDataFrame([("", END_OF_TEXT)], "word string, term long")),
    )
    item_terms = scratch.store("item_terms", items.join(terms, "word").select("item", "item_id", "n", "ipos", "term"))
    index = scratch.store("index", postings(docs, terms))

    counts = scratch.store("counts", index.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences")))
    anchors = scratch.store("anchors", _rarest_places(item_terms, counts, window, rarest).withColumn("near", F.lit(False)).union(
        _near_places(item_terms, counts, near_share, rarest).withColumn("near", F.lit(True))
    ))
    places = scratch.store(
        "places",
        index.join(small_side(anchors), "term")
        .groupBy("doc_id", "item", (F.col("pos") - F.col("ipos")).alias("shift"), "near")
        .agg(F.count(F.lit(1)).alias("met"), F.first("needed").alias("needed"))
        .where("met >= needed")
        .select("doc_id", "item", "shift").distinct(),
    )
    wanted = places.join(small_side(item_terms), "item").withColumn("pos", F.col("shift") + F.col("ipos"))
    touched = small_side(scratch.store("touched", places.select("doc_id").distinct()))
    matched = scratch.store(
        "matched",
        wanted.join(index.join(touched, "doc_id", "left_semi"), ["doc_id", "pos", "term"])
        .select("doc_id", "item", "item_id", "n", "shift", "ipos")
        .distinct(),
    )

    alignment = ["doc_id", "item", "item_id", "n", "shift"]
    runs = (
        matched.withColumn("run", F.col("ipos") - F.row_number().over(Window.partitionBy(*alignment).orderBy("ipos")))
        .groupBy(*alignment, "run")
        .agg(F.min("ipos").alias("first"), F.count(F.lit(1)).alias("length"))
        .where(F.col("length") >= F.least(F.col("n"), F.lit(window)))
    )
    runs = scratch.store("runs", runs.select("doc_id", "item_id", (F.col("shift") + F.col("first")).alias("start"), "length"))
    hit = (
        runs.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos"))
        .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    names = runs.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
    near = (
        matched.groupBy(*alignment).agg(F.count(F.lit(1)).alias("met")).where(F.col("met") >= near_share * F.col("n"))
        .groupBy("doc_id").agg(F.count_distinct("item_id").alias("n_near_items"))
    )
    found = scratch.store("found", hit.join(names, "doc_id", "full").join(near, "doc_id", "full"))
    return (
        index.where(F.col("term") == END_OF_TEXT)
        .groupBy("doc_id").agg(F.max("pos").cast("long").alias("n_words"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
        )
    )


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc_id, pos, term)`` for each occurrence of a word of ``terms`` (word, term), in reading order.

    The empty word, if ``terms`` has it, stands behind each document's last word.
    """
    words = F.concat(letter_words(F.col("text")), F.array(F.lit("")))
    occurrences = docs.where("doc_id is not null").select("doc_id", F.posexplode(words).alias("pos", "word"))
    return occurrences.join(small_side(terms), "word").select("doc_id", "pos", "term")


def _near_places(item_terms: DataFrame, counts: DataFrame, near_share: float, rarest: int) -> DataFrame:
    """The ``rarest`` least frequent places of each item, and one more for each word that may differ.

    However the differing words are spread, ``needed`` of these places are met.
    """
    differing = F.col("n") - F.ceil(near_share * F.col("n"))
    return (
        item_terms.join(counts, "term", "left")
        .withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy(F.asc_nulls_first("occurrences"), "ipos")))
        .withColumn("anchors", F.least(F.col("n").cast("long"), differing + rarest))
        .where("place <= anchors")
        .select("item", "ipos", "term", (F.col("anchors") - differing).cast("int").alias("needed"))
    )


def _rarest_places(item_terms: DataFrame, counts: DataFrame, window: int, rarest: int) -> DataFrame:
    """The places in items from which every window can be found: the ``rarest`` least
    frequent of its words that the documents have at all."""
    length = F.least(F.col("n"), F.lit(window))
    one = Window.partitionBy("item", "start")
    return (
        item_terms.join(counts, "term", "left")
        .withColumn("length", length)
        .withColumn("start", F.explode(F.expr("sequence(greatest(0, ipos - length + 1), least(ipos, n - length))")))
        .withColumn("present", F.count("occurrences").over(one))
        .withColumn("place", F.row_number().over(one.orderBy(F.asc_nulls_last("occurrences"), "ipos")))
        .withColumn("needed", F.least(F.col("length"), F.lit(rarest)))
        .where((F.col("present") >= F.col("needed")) & (F.col("place") <= F.col("needed")))
        .select("item", "ipos", "term", "needed")
        .distinct()
    )
