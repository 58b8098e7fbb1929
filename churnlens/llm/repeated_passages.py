"""Removal of passages that repeat anywhere in a corpus, byte by byte.

Each string of ``length`` bytes is found at its *anchor*: the gram of ``GRAM``
bytes with the smallest hash in it.  Equal strings have equal anchors, so only
stretches around an anchor that occurs twice can repeat, and each anchor's
stretches are compared on their own.  For that, the suffixes of the stretches are
sorted into a Burrows-Wheeler transform, whose intervals are extended backwards
breadth first.  Level by level this gives the places where neighbouring suffixes
part after 0, 1, 2 ... common bytes; it stops at ``length``, and suffixes not parted
by then begin with a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import span_hashes
from churnlens.llm.scratch import Scratch, small_side

GRAM = 32
#: Most bytes whose suffixes are sorted together: two ranks and a position of 21 bits each then fit one signed 64-bit number.
SHARD = 2**21 - 2
#: Anchors with more different stretches than this are resolved by grouping the strings themselves.
MOST_STRETCHES = 2000

_KEY = ["id", "mark"]


def _key(doc_id: Column, text: Column) -> list[Column]:
    """``id``, ``mark`` and the text's bytes as ``data``.

    Rows without an id or with a repeated one stay apart by the mark, unless they are equal.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [F.coalesce(doc_id, F.lit(-(2**63))).alias("id"), F.hash(text).alias("mark"), text.cast("binary").alias("data")]


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` as ``doc_id``, what is ``kept`` of each text (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte is removed if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same text or another; overlaps count, and strings never
    reach over the end of a text.  All copies go, the first one too.  Null counts
    as an empty text, and every row of ``docs`` is returned, repeated ones included.
    """
    kept = _with_kept(docs, length, "binary")
    return kept.select(
        "row.doc_id", "kept",
        F.octet_length("data").cast("long").alias("n_bytes"),
        (F.octet_length("data") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_spans"),
    )


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and all other columns as they are.

    The rules are those of ``cut_repeats``; characters of which only some bytes would
    remain go too, and a null text becomes an empty one.
    """
    kept = _with_kept(docs, length, "string")
    return kept.select(*(F.col("kept").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def _with_kept(docs: DataFrame, length: int, kind: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its text as ``data``, its repeated runs and what is ``kept``."""
    spans = small_side(repeated_spans(docs, Scratch(docs.sparkSession, "repeated-passages"), length))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            kept = []
            for data, starts, ends in zip(*batch, strict=True):
                starts, ends = ([], []) if starts is None else (starts, ends)
                left = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
                kept.append(left.decode("utf-8", "ignore") if kind == "string" else left)
            yield pd.Series(kept, dtype=object)

    rows = docs.select(F.struct("*").alias("row"), *_key(F.col("doc_id"), F.col("text")))
    return rows.join(spans, _KEY, "left").withColumn("kept", F.pandas_udf(cut, kind)("data", "starts", "ends"))


def repeated_spans(docs: DataFrame, scratch: Scratch, length: int) -> DataFrame:
    """``id``, ``mark`` and the ``starts`` and ``ends`` of the maximal repeated runs of each text that has any."""
    keyed = docs.select(*_key(F.col("doc_id"), F.col("text")))
    stretches = scratch.store("stretches", keyed.mapInPandas(
        lambda batches: _stretches(batches, length), "gram long, stretch long, id long, mark int, start int, strings int, anchor int"
    ))
    grams = stretches.groupBy("gram").agg(
        F.count(F.lit(1)).alias("times"), (F.min("stretch") == F.max("stretch")).alias("same")
    ).where("times > 1")
    repeated = scratch.store("repeated", stretches.join(grams.select("gram", "same"), "gram"))
    scratch.drop("stretches")

    # Of equal stretches around an anchor, one is looked at for all.
    different = scratch.store("different", repeated.where("not same").groupBy("gram", "stretch").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "mark", "start", "strings", "anchor")).alias("one")
    ).select("gram", "stretch", "times", "one.*"))
    sizes = different.groupBy("gram").agg(F.count(F.lit(1)).alias("stretches")).where(F.col("stretches") > MOST_STRETCHES)
    crowded = small_side(scratch.store("crowded", sizes.select("gram")))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (p["gram"], p["stretch"], p["strings"], p["anchor"] - p["start"], data[p["start"] : p["start"] + p["strings"] + length - 1])
                for data, places in zip(batch["data"], batch["places"], strict=True)
                for p in places
            ]
            yield pd.DataFrame(rows, columns=["gram", "stretch", "strings", "anchor", "data"])

    places = different.groupBy(*_KEY).agg(F.collect_list(F.struct("gram", "stretch", "start", "strings", "anchor")).alias("places"))
    bytes_of = scratch.store("bytes", keyed.join(places, _KEY).select("data", "places").mapInPandas(
        texts, "gram long, stretch long, strings int, anchor int, data binary"
    ))
    found = (
        bytes_of.join(crowded, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
        .mapInPandas(lambda batches: _sorted_out(batches, length), "stretch long, first int, last int")
    )
    found = found.union(_counted(bytes_of.join(crowded, "gram", "left_semi"), length))
    whole = F.lit(0).alias("first"), (F.col("strings") - 1).alias("last")
    found = scratch.store("found", found.distinct())
    scratch.drop("bytes")

    single = repeated.where("not same").join(found, "stretch").select(*_KEY, "start", "first", "last")
    many = repeated.where("not same").join(different.where("times > 1").select("stretch"), "stretch", "left_semi").select(*_KEY, "start", *whole)
    runs = repeated.where("same").select(*_KEY, "start", *whole).union(single).union(many)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, ends = [], []
            for firsts, lasts in zip(batch["firsts"], batch["lasts"], strict=True):
                order = np.argsort(firsts, kind="stable")
                first, end = np.asarray(firsts)[order], np.maximum.accumulate(np.asarray(lasts)[order] + length)
                new = np.concatenate([[True], first[1:] > end[:-1]])
                starts.append(first[new])
                ends.append(end[np.concatenate([new[1:], [True]])])
            yield batch[_KEY].assign(starts=starts, ends=ends)

    spans = runs.groupBy(*_KEY).agg(
        F.collect_list(F.col("start") + F.col("first")).alias("firsts"), F.collect_list(F.col("start") + F.col("last")).alias("lasts")
    ).mapInPandas(merge, "id long, mark int, starts array<int>, ends array<int>")
    return scratch.store("spans", spans)


def _stretches(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The anchors of each text, with the strings that each is the anchor of."""
    for batch in batches:
        parts = []
        for key, mark, data in zip(batch["id"], batch["mark"], batch["data"], strict=True):
            if len(data) < length:
                continue
            data = np.frombuffer(data, np.uint8)
            at = np.arange(len(data) - GRAM + 1)
            grams = span_hashes(data, at, at + GRAM)
            anchors = _lowest(grams, length - GRAM + 1)
            starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
            strings = np.diff(np.concatenate([starts, [len(anchors)]]))
            own = span_hashes(data, starts, starts + strings + length - 1)
            parts.append(pd.DataFrame({
                "gram": grams[anchors[starts]].view(np.int64), "stretch": own.view(np.int64), "id": key, "mark": mark,
                "start": starts, "strings": strings, "anchor": anchors[starts],
            }))
        if parts:
            yield pd.concat(parts)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the position of the lowest, the first of equal ones."""
    bits = np.uint64(len(values).bit_length())
    best = values >> bits << bits | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    return (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _counted(bytes_of: DataFrame, length: int) -> DataFrame:
    """Repeated strings of stretches whose anchor has too many for one task, by grouping the strings' hashes."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stretch, data in zip(batch["stretch"], batch["data"], strict=True):
                at = np.arange(len(data) - length + 1)
                own = span_hashes(np.frombuffer(data, np.uint8), at, at + length)
                yield pd.DataFrame({"string": own.view(np.int64), "stretch": stretch, "first": at})

    each = bytes_of.mapInPandas(strings, "string long, stretch long, first int")
    twice = each.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("string")
    return each.join(twice, "string").select("stretch", "first", F.col("first").alias("last"))


def _sorted_out(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated strings within each anchor's stretches; rows come sorted by anchor."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        grams = batch["gram"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(grams)) + 1]) if len(grams) else np.zeros(1, int)
        rest = batch.iloc[cuts[-1] :]
        yield from _in_shards(batch, cuts, length)
    if rest is not None and len(rest):
        yield from _in_shards(rest, np.array([0, len(rest)]), length)


def _in_shards(batch: pd.DataFrame, cuts: np.ndarray, length: int) -> Iterator[pd.DataFrame]:
    sizes = np.concatenate([[0], np.cumsum([len(d) + 1 for d in batch["data"]])])
    start = 0
    while start < len(cuts) - 1:
        end = max(start + 1, int(np.searchsorted(sizes[cuts], sizes[cuts[start]] + SHARD, "right")) - 1)
        part = batch.iloc[cuts[start] : cuts[end]]
        yield _repeats(part["stretch"].to_numpy(), list(part["data"]), length)
        start = end


def _repeats(stretches: np.ndarray, texts: list[bytes], length: int) -> pd.DataFrame:
    """Runs of string starts (first, last) in ``texts`` whose strings occur more than once in them."""
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    codes = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    inside = np.ones(len(codes), bool)
    inside[begins + sizes] = False
    codes[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    order = suffix_order(codes, length)
    together = np.flatnonzero(~parted(codes, order, length)[1:-1])
    again = np.zeros(len(codes) + 1, bool)
    again[order[together]] = again[order[together + 1]] = True
    # Strings that would reach over the end of a text don't count.
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(codes)) - begins[owner]
    again[:-1] &= offset <= sizes[owner] - length
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again]).astype(np.int8)))
    first, last = edges[::2], edges[1::2] - 1
    return pd.DataFrame({"stretch": stretches[owner[first]], "first": offset[first], "last": offset[last]})


def suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``codes`` (0 to 256) in the order of what follows them, for more than ``length`` codes."""
    size = len(codes)
    bits = np.int64(max(1, int(size + 1).bit_length()))
    at, low = np.arange(size, dtype=np.int64), (np.int64(1) << bits) - 1
    padded = np.concatenate([codes, np.zeros(3, np.int64)])
    keys, reach = padded[:size] << 27 | padded[1 : size + 1] << 18 | padded[2 : size + 2] << 9 | padded[3:], 4
    while True:
        keys = np.sort(keys << bits | at)
        order = keys & low
        if reach > length:
            return order
        new = np.concatenate([[True], (keys[1:] >> bits) != (keys[:-1] >> bits)])
        ranks = np.zeros(size + reach, np.int64)
        ranks[order] = np.cumsum(new)
        keys = ranks[:size] << bits | ranks[reach : size + reach]
        reach *= 2


def parted(codes: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each gap before, between and after the sorted suffixes: whether less than ``length`` codes are common across it."""
    size = len(codes)
    before = codes[order - 1]
    by_code = np.argsort(before.astype(np.int16), kind="stable")
    extended = np.empty(size, np.int64)  # where a row goes when the code before it is put in front
    extended[by_code] = np.arange(size)
    same = before[by_code[1:]] == before[by_code[:-1]]
    following, preceding = np.full(size, size), np.full(size, -1)
    following[by_code[:-1][same]] = by_code[1:][same]
    preceding[by_code[1:][same]] = by_code[:-1][same]

    known = np.zeros(size + 1, bool)
    known[[0, size]] = True
    lows, highs = np.array([0]), np.array([size])
    for _ in range(length):
        counts = highs - lows
        rows = np.arange(counts.sum()) + np.repeat(lows - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        # The first and last row of an interval with some code before them bound the extended interval.
        firsts = np.sort(extended[rows[preceding[rows] < np.repeat(lows, counts)]])
        lasts = np.sort(extended[rows[following[rows] >= np.repeat(highs, counts)]]) + 1
        new = ~known[lasts]
        lows, highs = firsts[new], lasts[new]
        if not len(lows):
            break
        known[highs] = True
    return known

