"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms - words, their first letters, and first
letters that stand repeatedly - that tell toxic examples from others.
For each text the examples with the highest cosine are found exactly: an
inverted index keeps, per term and block of examples, the largest weight in the
block, and a block is opened only if these maxima allow a better example than
those already found.  The examples' votes, weighted by cosine, give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch, labelled_sample

# Combining marks and joiners stand inside the words of many scripts.
_MARKS = "\u200c\u200d" + "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c).startswith("M"))
_WORD = re.compile(rf"[\w{_MARKS}]+")
#: Words that begin with the same letters, so many, also share a term.
_STEM = 5
#: Such a term has further ones for standing so often: an insult is repeated where a harmless word with its letters is not.
_REPEATS = (2, 3, 4)


def _counts(text: str, known: Container[str] | None = None) -> dict[str, int]:
    """How often each term, or each of the ``known`` ones, stands in a text."""
    words = Counter(_WORD.findall(text.lower().replace("_", " ")))
    stems: dict[str, int] = {}
    for word, n in words.items():
        stem = word[:_STEM] + "~"
        stems[stem] = stems.get(stem, 0) + n
    repeated = {f"{stem}{least}": 1 for stem, n in stems.items() if n > 1 for least in _REPEATS if n >= least}
    return {t: n for own in (words, stems, repeated) for t, n in own.items() if known is None or t in known}


def _class_counts(known: DataFrame) -> DataFrame:
    """``term`` and in how many ``toxic`` and ``clean`` rows of ``known`` it stands.

    A long text has many words by chance, so it says less about each of them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list[float]] = {}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                terms = _counts(text)
                for term in terms:
                    found.setdefault(term, [0.0, 0.0])[label] += min(1.0, 300 / len(terms))
            yield pd.DataFrame([(t, toxic, clean) for t, (clean, toxic) in found.items()], columns=["term", "toxic", "clean"])

    rows = known.select("text", "label").mapInPandas(count, "term string, toxic double, clean double")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _frequencies(docs: DataFrame, terms: set[str]) -> DataFrame:
    """``term`` and ``n``, the documents it stands in; the empty term counts all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            found[""] += len(batch)
            for text in batch["text"]:
                found.update(_counts(text or "", terms).keys())
        if found:
            yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, in blocks of ``block`` rows."""

    idf: dict[str, float]
    terms: dict[str, int]
    weights: np.ndarray  # examples x terms
    toxic: np.ndarray
    ids: np.ndarray
    block: int
    prior: float
    calibration: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self):
        starts = np.arange(0, len(self.weights), self.block)
        self.maxima = np.maximum.reduceat(self.weights, starts, axis=0) if len(starts) else self.weights

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Columns and unit-length weights of the text's known terms."""
        counts = _counts(text, self.terms)
        if not counts:
            return np.empty(0, int), np.empty(0)
        values = np.array([(1 + np.log(n)) * self.idf[w] for w, n in counts.items()])
        return np.array([self.terms[w] for w in counts]), values / np.linalg.norm(values)

    def nearest(self, columns: np.ndarray, values: np.ndarray, k: int, leave_out: int = -1):
        """Row numbers and cosines of the ``k`` nearest examples; equal cosines go to the lower row."""
        bounds = self.maxima[:, columns] @ values
        rows, cosines = np.empty(0, int), np.empty(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(rows) == k and bounds[b] < cosines[-1] - 1e-12:
                break
            at = np.arange(b * self.block, min((b + 1) * self.block, len(self.weights)))
            found = self.weights[at][:, columns] @ values
            keep = (found > 0) & (at != leave_out)
            rows, cosines = np.concatenate([rows, at[keep]]), np.concatenate([cosines, found[keep]])
            best = np.lexsort((rows, -cosines.round(12)))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def vote(self, text: str, k: int, leave_out: int = -1) -> tuple[float, list[int]]:
        """Share of toxic votes among the nearest examples, and these examples' ids.

        One vote's worth of the overall share of toxic examples is mixed in, so
        that few or distant neighbours say little.
        """
        rows, cosines = self.nearest(*self.vector(text), k, leave_out)
        share = (cosines @ self.toxic[rows] + self.prior) / (cosines.sum() + 1)
        return float(share), self.ids[rows].tolist()

    def score(self, text: str, k: int) -> tuple[float, list[int]]:
        share, evidence = self.vote(text, k)
        slope, offset = self.calibration
        return float(1 / (1 + np.exp(-slope * _logit(share) - offset))), evidence


def _logit(share):
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def fit_examples(
    docs: DataFrame, labelled: DataFrame, sample: int = 20_000, examples: int = 2000, vocabulary: int = 1000, k: int = 15, block: int = 64
) -> ExampleIndex:
    """An index of at most ``examples`` labelled rows of ``docs``, half of them toxic where there are enough.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1); at most ``sample`` of its rows,
    chosen by a hash of their ids, are learnt from.  They choose the ``vocabulary``
    terms with the clearest difference between the classes, each in three times the
    share of toxic rows or more.  About ten toxic rows are enough to make a term clear,
    however few of all rows are in their language.  Document frequencies are counted
    over all of ``docs``.  The calibration is fitted on the examples, each judged by the
    others.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = scratch.store("known", labelled_sample(docs, labelled, "toxic", sample))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    seen = _class_counts(known)
    rates = [(F.col(name) + 0.5) / (total + 1.0) for name, total in (("toxic", toxic), ("clean", clean))]
    gap = (rates[0] - rates[1]) / F.sqrt(rates[0] / (toxic + 1) + rates[1] / (clean + 1))
    clear = (gap > 3) & (rates[0] > 3 * rates[1])
    chosen = [r.term for r in seen.where(clear).select("term", gap.alias("gap")).orderBy(F.desc("gap"), "term").limit(vocabulary).collect()]

    frequency = dict.fromkeys(chosen, 0) | {r.term: r.n for r in _frequencies(docs, set(chosen)).collect()}
    total = frequency.pop("", 0)
    idf = {w: float(np.log((total + 1) / (n + 1)) + 1) for w, n in frequency.items()}

    half = examples // 2
    rows = [
        r
        for label, size in ((1, half), (0, examples - half))
        for r in known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).collect()
    ]
    columns = {w: i for i, w in enumerate(chosen)}
    index = ExampleIndex(idf, columns, np.zeros((0, len(columns))), np.zeros(0), np.zeros(0, int), block, toxic / max(1, toxic + clean))
    weights = np.zeros((len(rows), len(columns)))
    for i, r in enumerate(rows):
        at, values = index.vector(r.text)
        weights[i, at] = values
    order = np.lexsort((np.arange(len(rows)), weights.argmax(axis=1) if len(columns) else np.zeros(len(rows))))
    index = ExampleIndex(
        idf, columns, weights[order], np.array([r.label for r in rows], float)[order], np.array([r.doc_id for r in rows], int)[order], block, index.prior
    )
    shares = np.array([index.vote(rows[i].text, k, leave_out=at)[0] for at, i in enumerate(order)])
    index.calibration = _platt(shares, index.toxic, toxic, clean)
    return index


def _platt(shares: np.ndarray, labels: np.ndarray, toxic: int, clean: int) -> tuple[float, float]:
    """Slope and offset of a logistic curve from vote to probability, examples weighted to the classes' true sizes."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    x = np.column_stack([_logit(shares), np.ones(len(shares))])
    w = np.where(labels == 1, toxic / labels.sum(), clean / (1 - labels).sum())
    w /= w.mean()
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (w * (labels - p)) - 0.01 * len(x) * (theta - [1.0, 0.0])
        theta = theta + np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 0.01 * len(x) * np.eye(2), gradient)
    return float(max(theta[0], 0.0)), float(theta[1])


def toxicity(docs: DataFrame, index: ExampleIndex, k: int = 15) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples, for each row of ``docs``.

    The score depends on the text alone; null counts as empty, and a text without
    known terms has no neighbours and gets the score that the examples' share of
    toxic rows calibrates to.  Rows with repeated or null ids are scored one by one.
    """
    judged = scorer(docs.sparkSession, index, k)(F.col("text")).alias("judged")
    return docs.select("doc_id", judged).select("doc_id", "judged.score", "judged.evidence")


def scorer(spark: SparkSession, index: ExampleIndex, k: int = 15) -> Callable[[Column], Column]:
    """A function from a column of texts to one of ``score`` and ``evidence``."""
    shared = spark.sparkContext.broadcast(index)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.score(t or "", k) for t in batch], columns=["score", "evidence"])

    return F.pandas_udf(score, "score double, evidence array<long>")
