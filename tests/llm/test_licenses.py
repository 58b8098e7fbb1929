"""Licence phrases against a word-by-word search, and licence expressions."""

import random
import re

import pytest

from churnlens.llm.licenses import PHRASES, LicenseScanner, evaluate, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at}))


def test_phrases(spark):
    rng = random.Random(2)
    words = ["MIT", "license", "License", "apache", "general", "public", "é", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.choice([0, 2, 40]))) for _ in range(80)]
    texts += [None, "", "admit license", "MIT licensé", "mit license " * 20_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 score")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_notices(frame).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert license_notices(frame.limit(0)).count() == 0


def test_tags_add_labels(spark):
    text = "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\nMIT License\nSPDX-License-Identifier: MIT OR OR"
    row = license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_labels, row.labels, row.score) == ("mit", "bsd,gpl,mit", 1.0)


@pytest.mark.parametrize(("line", "labels", "score"), [
    ("<!-- SPDX-License-Identifier: MIT -->", "mit", 1.0),
    ("/* SPDX-License-Identifier: GPL-2.0-only OR MIT*/ int x;", "gpl,mit", 1.0),
    ("(SPDX-License-Identifier: Apache-2.0) and more words", "apache", 0.9),
    ("SPDX-License-Identifier: MIT Copyright 2020 the authors", "mit", 1.0),
    ('license = "SPDX-License-Identifier: (GPL-3.0)"', "gpl", 0.4),
    ("SPDX-License-Identifier: (MIT -->", "", 0.0),
])
def test_tags_end_where_the_expression_does(spark, line, labels, score):
    row = license_notices(spark.createDataFrame([(1, line)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == (labels, score)


def test_expressions():
    assert evaluate("MIT") == ({"mit"}, 1.0)
    assert evaluate("GPL-2.0+ with Classpath-exception-2.0") == ({"gpl"}, pytest.approx(0.6))
    assert evaluate("MIT or GPL-3.0 and AGPL-3.0") == ({"mit", "gpl", "agpl"}, 1.0)
    assert evaluate("(MIT or GPL-3.0) and AGPL-3.0")[1] == 0.3
    for wrong in ("", "(", "MIT)", "MIT GPL", "and MIT", "MIT or", "(MIT", "()"):
        with pytest.raises(ValueError):
            evaluate(wrong)


def test_longer_notices_count_instead_of_those_inside_them():
    scan = LicenseScanner().scan
    assert scan("GNU Lesser General Public License")[5:] == ("gpl,lgpl", 0.6)
    assert scan("Lesser General Public License or General Public License")[5:] == ("gpl,lgpl", 0.4)
    assert scan("SPDX-License-Identifier: CC0-1.0")[5:] == ("cc0", 1.0)
    assert scan("SPDX-License-Identifier: ISC OR 0BSD")[5:] == ("0bsd,isc", 1.0)
