"""Filtering URLs by rules and, where none fits, by how their characters run.

Two Markov models of variable order are trained on the URLs that rules accept and
reject.  An undecided URL is judged by the difference of its log-likelihoods under
the two, per character, against a threshold calibrated on URLs set aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import mix, span_hashes
from churnlens.llm.words import ascii_lower

#: Longest run of characters that is counted: five characters and the one they foretell.
ORDER = 6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z lower-cased, and path up to the query; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``example.org/es/``) that fits, else null.

    A rule holds for its host and all hosts below it, where the path starts with the
    rule's.  Every rule is part of the expression, so keep them to some hundreds.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        own = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(own & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


@dataclass
class UrlModel:
    """Counts of every different character run by verdict (0 reject, 1 accept); ``keys`` are the runs' sorted hashes."""

    keys: np.ndarray
    counts: np.ndarray
    threshold: float = 0.0
    smoothing: float = 2.0

    def __post_init__(self):
        # Each character ends one run of each length.
        self.totals = self.counts.sum(axis=1) / ORDER
        self.padded_keys = np.append(self.keys, np.uint64(0))
        self.padded_counts = np.column_stack([self.counts, np.zeros(2)])

    def seen(self, text: str) -> np.ndarray:
        """How often the runs of a text were counted, by verdict, length and last character."""
        own = runs(text)
        at = np.searchsorted(self.keys, own)
        return self.padded_counts[:, np.where(self.padded_keys[at] == own, at, len(self.keys))]

    def difference(self, text: str) -> float:
        """Log-likelihood of acceptance less that of rejection, per character."""
        counts = self.seen(text)
        chance = np.full((2, counts.shape[2]), 1 / 256)
        for length in range(ORDER):
            seen = counts[:, length]
            context = self.totals[:, None]
            if length:  # how often the run stood without its last character
                context = np.column_stack([np.zeros(2), counts[:, length - 1, :-1]])
            chance = (seen + self.smoothing * chance) / (np.maximum(context, seen) + self.smoothing)
        logs = np.log(chance[:, ORDER - 1 :]).sum(axis=1)
        return float((logs[1] - logs[0]) / (counts.shape[2] - ORDER + 1))


def runs(text: str) -> np.ndarray:
    """For each length up to ``ORDER`` and each character the hash of the run that ends there.

    ``ORDER`` - 1 marks stand before the text, and one behind it.
    """
    data = np.frombuffer(b"\x02" * (ORDER - 1) + text.encode("utf-8", "surrogatepass") + b"\x03", np.uint8)
    ends = np.arange(1, len(data) + 1)
    return np.array([mix(span_hashes(data, np.maximum(0, ends - n), ends) + np.uint64(n)) for n in range(1, ORDER + 1)])


def fit_urls(decided: DataFrame) -> UrlModel:
    """Models of the URLs in ``decided`` (``text``, ``accepted``).

    All rows count.  A fifth, chosen by a hash of the text, sets the threshold: the
    difference that parts the accepted from the rejected with the fewest errors,
    both weighing the same.  Without rows of both kinds everything is accepted.
    """
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for accepted, texts in batch.groupby("accepted")["text"]:
                own, n = np.unique(np.concatenate([runs(t).ravel() for t in texts]), return_counts=True)
                yield pd.DataFrame({"run": own.view(np.int64), "rejected": n * (not accepted), "accepted": n * bool(accepted)})

    rows = decided.where(~aside).select("text", "accepted").mapInPandas(count, "run long, rejected long, accepted long")
    table = rows.groupBy("run").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toPandas()
    keys = table["run"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = UrlModel(keys[order], table[["rejected", "accepted"]].to_numpy(float).T[:, order])

    step = 0.01  # differences are gathered in steps of this size
    differences = with_difference(decided.where(aside), model)
    held = differences.groupBy(F.round(F.col("difference") / step).cast("long").alias("step")).agg(
        F.avg(F.col("accepted").cast("double")).alias("share"), F.count(F.lit(1)).alias("n")
    ).orderBy("step").toPandas()
    accepted = (held["share"] * held["n"]).to_numpy(float)
    rejected = held["n"].to_numpy(float) - accepted
    if not accepted.sum() or not rejected.sum():
        model.threshold = -np.inf
        return model
    lost = np.concatenate([[0], np.cumsum(accepted)]) / accepted.sum()
    let_in = 1 - np.concatenate([[0], np.cumsum(rejected)]) / rejected.sum()
    steps = np.concatenate([held["step"].to_numpy(float), [held["step"].max() + 1]])
    best = int(np.argmin(lost + let_in))
    # In the middle of the gap, as undecided URLs resemble either kind less than these do.
    model.threshold = float((steps[best - 1] if best else steps[0] - 1) + steps[best]) / 2 * step
    return model


def with_difference(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` with the ``difference`` of log-likelihoods of their ``text``."""
    shared = urls.sparkSession.sparkContext.broadcast(model)

    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.difference(t) for t in batch], dtype=float)

    return urls.withColumn("difference", F.pandas_udf(difference, "double")("text"))


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``difference`` for each row of ``pages``.

    ``rules`` maps a host and path to ``allow`` or ``block``.  URLs without a fitting
    rule get the models' verdict.  A null URL, or one without ``://``, has an empty
    host and path and is judged as an empty text.  Repeated rows and ids are judged
    one by one.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    urls = urls.withColumn("text", F.concat("host", "path"))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    model = fit_urls(urls.where("rule is not null").select("text", allowed.alias("accepted")))
    return with_difference(urls, model).select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce(allowed, F.col("difference") >= model.threshold), "allow").otherwise("block").alias("verdict"),
        "difference",
    )
