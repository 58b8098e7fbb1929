"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all notice phrases and the tag
``SPDX-License-Identifier`` in a single pass over a text's words.  The expression
behind a tag is parsed by the shunting-yard algorithm: ``or`` leaves the choice,
``and`` asks for both, ``with`` adds an exception.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Notice phrases and the label that each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Phrases that are looked for besides.
MORE_PHRASES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "under cc by": "cc-by",
    "under cc by nc": "cc-by-nc",
    "creative commons": "cc",
    "all rights reserved": "proprietary",
}
#: How freely a text under each licence can be used, from 0 (not at all) to 1; unknown ones count as 0.
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "apache": 0.9, "cc-by": 0.9, "cc": 0.5, "mpl": 0.7, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2,
    "cc0": 1.0, "isc": 1.0, "0bsd": 1.0, "unlicense": 1.0, "proprietary": 0.0,
}
#: An exception frees a copyleft licence by this much.
EXCEPTION = 0.2

_TAG = "spdx license identifier"
_EXPRESSION = re.compile(rb"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.I)
# Blanks and quotes may stand between tokens; identifiers begin and end with a letter, a digit or a plus sign.
_TOKEN = re.compile(r"""[\s"'`]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)""")
_WEIGHT = {"or": 1, "and": 2, "with": 3}

# Bytes of A to Z go to lower case and ASCII separators to blanks; all beyond ASCII are part of words.
_TO_WORDS = bytes(
    ord(chr(c).lower()) if chr(c) in string.ascii_uppercase else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256)
)


def label_of(identifier: str) -> str:
    """The label of a licence identifier such as ``GPL-3.0-only``: the longest known name it starts with."""
    name = identifier.lower().rstrip("+")
    return max((known for known in FREEDOM if name == known or name.startswith(known + "-")), key=len, default=name)


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels in a licence expression and the freedom that it leaves.

    Raises ValueError if the expression is malformed.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if operator == "(" or len(values) < 2:
            raise ValueError(expression)
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, a + EXCEPTION)))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    operand = True  # whether a licence or an opening bracket must come next
    for token in _TOKEN.findall(expression):
        weight = _WEIGHT.get(token.lower())
        if operand != (weight is None and token != ")"):
            raise ValueError(expression)
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                raise ValueError(expression)
            operators.pop()
        elif weight:
            while operators and _WEIGHT.get(operators[-1], 0) >= weight:
                apply()
            operators.append(token.lower())
            operand = True
        else:
            label = label_of(token)
            values.append(({label}, FREEDOM.get(label, 0.0)))
            operand = False
    while operators:
        apply()
    if len(values) != 1:
        raise ValueError(expression)
    return values[0]


def leading_expression(text: str) -> str:
    """The first licence expression in ``text``, up to where nothing more can belong to it.

    A tag often stands in a comment that is closed, or goes on, on the same line.
    """
    tokens, depth, operand = [], 0, True
    found = _TOKEN.search(text)
    while found:
        token = found[1]
        operator = token.lower() in _WEIGHT
        if operand != (not operator and token != ")") or token == ")" and not depth:
            break
        depth += (token == "(") - (token == ")")
        operand = operator or token == "("
        tokens.append(token)
        found = _TOKEN.match(text, found.end())
    return " ".join(tokens)


class LicenseScanner:
    def __init__(self, phrases: dict[str, str] | None = None, more: dict[str, str] | None = None):
        self.base = PHRASES if phrases is None else phrases
        self.labels = (MORE_PHRASES if more is None else more) | self.base
        self.automaton = ahocorasick.Automaton()
        for phrase in (*self.labels, _TAG):
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple:
        """Values of a text for the columns of ``license_notices``."""
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.translate(_TO_WORDS).split()
        joined = b" " + b" ".join(words) + b" "
        # One character per byte, so that ends found in the text are places in the bytes.
        found = [(end - len(phrase) - 1, phrase) for end, phrase in self.automaton.iter(joined.decode("latin-1"))]
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) if found else []
        places = [int(np.searchsorted(blanks, at)) for at, phrase in found if phrase in self.base]
        base = {self.base[phrase] for _, phrase in found if phrase in self.base}
        labels, freedom = set(base), []
        # "general public license" says nothing of its own where "lesser" stands before it.
        longest: dict[tuple[str, int], int] = {}
        for at, phrase in found:
            for edge in (("start", at), ("end", at + len(phrase))):
                longest[edge] = max(longest.get(edge, 0), len(phrase))
        for at, phrase in found:
            if phrase != _TAG:
                labels.add(self.labels[phrase])
                if longest["start", at] == longest["end", at + len(phrase)] == len(phrase):
                    freedom.append(FREEDOM.get(self.labels[phrase], 0.0))
        if any(phrase == _TAG for _, phrase in found):
            for match in _EXPRESSION.finditer(data):
                try:
                    own, value = evaluate(leading_expression(match[1].decode("utf-8", "replace")))
                except ValueError:
                    continue
                labels |= own
                freedom.append(value)
        places = sorted(places)
        first, last = (places[0], places[-1]) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0)


COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_notices(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """``doc_id`` and the licences named in each row of ``docs``.

    ``n_words``; ``n_base``, the places where words of a base phrase stand in a row,
    with the first and last word they start at; ``base_labels``; ``labels``, which add
    those of further phrases and of licence tags; ``score``, the freedom to use the
    text under all its notices together, 0 if there is none.  A null text is empty.
    Malformed tags are passed over.  Repeated rows and ids are scanned one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((scanner.base, scanner.labels) if scanner else (None, None))
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = LicenseScanner(*shared.value)
        for batch in batches:
            frame = pd.DataFrame([own.scan(t) for t in batch["text"]], columns=names)
            frame = frame.astype({"first_word": "Int64", "last_word": "Int64"})
            yield frame.assign(doc_id=batch["doc_id"].array)[["doc_id", *names]]

    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id long, {COLUMNS}")
