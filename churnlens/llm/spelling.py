"""Grouping of spelling variants: words that differ by one letter, each led to its most frequent form.

Inserting or deleting a letter changes how often one letter stands in a word by one;
replacing a letter changes two of these counts.  So words are arranged in a trie by
how often letters of one group after the other occur in them.  A search goes down
the trie and may find one letter too many and one too few on its way, no more; the
words that it reaches are then compared letter by letter.

The top levels of the trie part the work: each subtree is a group of its own, and
each word visits the few subtrees that its budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch
from churnlens.llm.words import ascii_lower

#: Letters that are counted together, from those that part words best; all others form the last group.
LETTER_GROUPS = ("e", "a", "i", "n", "r", "t", "s", "o", "l", "u", "d", "c", "m", "p", "gh", "bf", "vw", "kyz")
_GROUP_OF = np.full(0x110000, len(LETTER_GROUPS), np.int8)
for _number, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _number

#: Counts of this many groups can part the work; each takes a byte of a subtree's key.
TOP_LEVELS = 7
#: Words of a subtree above which more levels part the work.
SUBTREE_WORDS = 20_000
#: Words of a node up to which all of them are compared with what reaches it.
LEAF_WORDS = 40


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters in ``text``, A to Z lower-cased; none for null."""
    runs = F.split(ascii_lower(F.col("text")), "[^a-zÀ-ÿ]+")
    return docs.select("doc_id", F.explode(runs).alias("word")).where("word <> ''")


def _counts(words: list[str]) -> np.ndarray:
    """How often letters of each group stand in each word, one row per word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    width = len(LETTER_GROUPS) + 1
    return np.bincount(owner * width + _GROUP_OF[letters], minlength=len(words) * width).reshape(-1, width).astype(np.int32)


def _keys(counts: np.ndarray, levels: int) -> np.ndarray:
    """The subtree of each row of ``counts``; rows that agree only modulo 256 share one, which costs time but no result."""
    return ((counts[:, :levels] & 255).astype(np.int64) << (8 * np.arange(levels))).sum(axis=1)


def _with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(key=_keys(_counts(batch["word"].tolist()), TOP_LEVELS))


def _levels_needed(keyed: DataFrame) -> int:
    """The fewest top levels whose largest subtree has at most SUBTREE_WORDS words, or all of them."""
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    masks = F.array(*[F.struct(F.lit(k).alias("levels"), F.lit((1 << 8 * k) - 1).cast("long").alias("mask")) for k in range(1, TOP_LEVELS + 1)])
    each = sizes.select("key", "n", F.inline(masks)).groupBy("levels", F.col("key").bitwiseAND(F.col("mask"))).agg(F.sum("n").alias("n"))
    largest = dict(each.groupBy("levels").agg(F.max("n")).collect())
    return next((k for k in sorted(largest) if largest[k] <= SUBTREE_WORDS), TOP_LEVELS)


def _visits(levels: int):
    """Deals each word to its own subtree and, as a visitor, to those with a smaller key that its budget allows."""
    one = np.eye(levels, dtype=np.int32)
    moves = [*one, *-one, *(one[i] - one[j] for i, j in permutations(range(levels), 2))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = _counts(batch["word"].tolist())[:, :levels]
            own = _keys(counts, levels)
            yield pd.DataFrame({"subtree": own, "visitor": False, "word": batch["word"], "n": batch["n"]})
            for move in moves:
                there = counts + move
                keys = _keys(there, levels)
                go = (there >= 0).all(axis=1) & (keys < own)
                yield pd.DataFrame({"subtree": keys[go], "visitor": True, "word": batch["word"][go], "n": batch["n"][go]})

    return deal


def _candidates(counts: np.ndarray, members: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within the budget, each once: a member, and a later member or a visitor."""
    rows = np.arange(len(counts))
    nothing = np.zeros(len(counts), np.int32)
    stack = [(0, rows[:members], rows, nothing, nothing)]
    while stack:
        level, inside, found, surplus, deficit = stack.pop()
        if len(inside) > LEAF_WORDS and level < counts.shape[1]:
            here, theirs = counts[inside, level], counts[found, level]
            for count in np.unique(here):
                more, fewer = surplus + np.maximum(theirs - count, 0), deficit + np.maximum(count - theirs, 0)
                keep = (more <= 1) & (fewer <= 1)
                stack.append((level + 1, inside[here == count], found[keep], more[keep], fewer[keep]))
            continue
        # All that is left is compared at once, a stretch of the visitors after the other.
        for start in range(0, len(found), 20_000):
            part = slice(start, start + 20_000)
            ours, theirs = np.repeat(inside, len(found[part])), np.tile(found[part], len(inside))
            more, fewer = np.tile(surplus[part], len(inside)), np.tile(deficit[part], len(inside))
            keep = ours < theirs
            for deeper in range(level, counts.shape[1] + 1):
                ours, theirs, more, fewer = ours[keep], theirs[keep], more[keep], fewer[keep]
                if deeper == counts.shape[1] or not len(ours):
                    break
                over = counts[theirs, deeper] - counts[ours, deeper]
                more, fewer = more + np.maximum(over, 0), fewer + np.maximum(-over, 0)
                keep = (more <= 1) & (fewer <= 1)
            yield ours, theirs


class _Ends:
    """The letters of words from both ends, a byte each, to see in bulk which pairs can differ by one letter."""

    WIDTH = 24

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), self.sizes)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.first, self.last = (np.zeros((len(words), self.WIDTH), np.uint8) for _ in range(2))
        for table, at in ((self.first, place), (self.last, self.sizes[owner] - 1 - place)):
            near = at < self.WIDTH
            table[owner[near], at[near]] = letters[near] & 255

    def may_be_near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether all letters but one lie in what two words begin and end with alike; true for very long words."""
        alike = 0
        for table in (self.first, self.last):
            differ = table[a] != table[b]
            alike = alike + np.where(differ.any(axis=1), differ.argmax(axis=1), self.WIDTH)
        longer = np.maximum(self.sizes[a], self.sizes[b])
        return (alike >= longer - 1) | (longer > self.WIDTH)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _near_words(subtree: pd.DataFrame) -> pd.DataFrame:
    """Both directions of each pair of near words that meet in a subtree."""
    subtree = subtree.sort_values("visitor", kind="stable")
    words, n = subtree["word"].tolist(), subtree["n"].to_numpy()
    ends, a, b = _Ends(words), [], []
    for ours, theirs in _candidates(_counts(words), int((~subtree["visitor"]).sum())):
        likely = ends.may_be_near(ours, theirs)
        for i, j in zip(ours[likely].tolist(), theirs[likely].tolist()):
            if one_edit(words[i], words[j]):
                a.append(i)
                b.append(j)
    first, second = np.array(a + b, np.int64), np.array(b + a, np.int64)
    text = np.array(words, object)
    return pd.DataFrame({"word": text[first], "near": text[second], "near_n": n[second]})


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)``: where following ``forms`` (word, form) ends.

    Each step doubles how far every word has come.  Forms are ever more frequent, so there are no circles.
    """
    ways, step = scratch.store("ways0", forms.select("word", F.col("form").alias("root"))), 0
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = scratch.store(f"ways{step + 1}", ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        moved = joined.where("next IS NOT NULL").limit(1).count()
        ways, step = joined.select("word", "root"), step + 1
        if not moved:
            return ways


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, lead: int = 2) -> DataFrame:
    """The frequent words among ``words`` (one row per occurrence), each with its form and root.

    A word's ``form`` is the most frequent word that differs from it by one letter, if that is
    at least ``lead`` times as frequent as the word itself; of equally frequent ones, the first
    in order.  ``root`` is where following the forms ends: the word itself if it has none.
    ``n`` counts a word, ``n_near`` its near words, ``form_n`` its form.  Words of fewer than
    ``min_length`` letters or ``min_count`` occurrences, null included, are left out everywhere.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    frequent = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    keyed = scratch.store("words", frequent.mapInPandas(_with_keys, "word string, n long, key long"))
    dealt = keyed.select("word", "n").mapInPandas(_visits(_levels_needed(keyed)), "subtree long, visitor boolean, word string, n long")
    pairs = dealt.groupBy("subtree").applyInPandas(_near_words, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    leads = F.coalesce(-F.col("best.rank") >= lead * F.col("n"), F.lit(False))
    formed = scratch.store("formed", keyed.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n")))
    roots = _roots(formed.where("form IS NOT NULL"), scratch)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
