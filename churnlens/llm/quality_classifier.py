"""A quality classifier of naive Bayes features and support vectors.

Indicators of a text's word n-grams are scaled by how much more often the n-gram
stands in good than in bad examples (the log-count ratio of naive Bayes), and a
linear hinge-loss model is fitted on them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from churnlens.llm.hashing import mix, span_hashes
from churnlens.llm.scratch import labelled_sample

#: N-grams are hashed to so many features, which bounds the model's size.
FEATURES = 2**18

_KIND = np.full(256, 2, np.int8)  # punctuation
_KIND[[c for c in range(256) if c > 127 or chr(c).isalnum()]] = 1
_KIND[list(b" \t\n\x0b\f\r")] = 0


def ngrams(text: str | None) -> np.ndarray:
    """Feature numbers of the words, runs of punctuation and pairs of them in a text.

    Pairs of equal words also count together: a feature says in which tenth their share lies.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.zeros(len(data) + 2, np.int8)
    kinds[1:-1] = _KIND[data]
    edges = np.flatnonzero(np.diff(kinds))
    starts, ends = edges[:-1], edges[1:]
    inside = kinds[starts + 1] > 0
    words = span_hashes(data, starts[inside], ends[inside])
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    echo = np.ceil(10 * (words[:-1] == words[1:]).mean()) if len(pairs) else 0
    return np.unique(np.concatenate([words, pairs, mix(np.array([echo], np.uint64))]) % np.uint64(FEATURES)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray  # the fitted weights times the log-count ratios
    bias: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))) + self.bias)

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30))))


def fit_quality(docs: DataFrame, labelled: DataFrame, examples: int = 6000, penalty: float = 1.0, passes: int = 12) -> QualityModel:
    """A model of at most ``examples`` labelled rows, chosen by a hash of their ids.

    ``labelled`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are left out).
    A fifth of the examples only turns margins into probabilities.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": [ngrams(t) for t in batch["text"]]})

    known = labelled_sample(docs, labelled, "quality", examples)
    rows = sorted(known.mapInPandas(count, "doc_id long, label int, features array<int>").collect(), key=lambda r: (r.doc_id, r.label))
    features = [np.array(r.features, np.int64) for r in rows]
    labels = np.array([r.label for r in rows], float)
    aside = np.arange(len(rows)) % 5 == 4
    fitted = [i for i in np.flatnonzero(~aside)]

    counts = np.ones((2, FEATURES))
    for i in fitted:
        counts[int(labels[i]), features[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _hinge([features[i] for i in fitted], labels[fitted], ratios, penalty, passes)
    model = QualityModel(weights * ratios, bias, 1.0, 0.0)
    margins = np.array([model.margin(features[i]) for i in np.flatnonzero(aside)])
    model.slope, model.offset = _logistic(margins, labels[aside])
    return model


def _hinge(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; both classes weigh the same."""
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.maximum(1, np.array([(signs < 0).sum(), (signs > 0).sum()]))
    upper = penalty * len(signs) / 2 / share[(signs > 0).astype(int)] if len(signs) else np.zeros(0)
    values = [ratios[f] / np.sqrt(max(1, len(f))) for f in features]
    norms = np.array([v @ v + 1 for v in values])
    weights, bias, alphas = np.zeros(FEATURES), 0.0, np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(signs)):
            gradient = signs[i] * (weights[features[i]] @ values[i] + bias) - 1
            alpha = min(max(alphas[i] - gradient / norms[i], 0.0), upper[i])
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * signs[i]
                weights[features[i]] += step * values[i]
                bias += step
                alphas[i] = alpha
    return weights, bias


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins and labels, drawn a little to slope 1."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta = theta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), x.T @ (labels - p) - 0.5 * (theta - [1.0, 0.0]))
    return float(theta[0]), float(theta[1])


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality (0 to 1), for each row of ``docs``.

    The score depends on the whole text alone; null counts as empty.  Rows with
    repeated or null ids are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [shared.value.score(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
