"""Rule-based quality filtering with a ledger of failures.

Every rule is evaluated once per document.  The ledger keeps the measurements and
one bit per failed rule, so that policies - named, versioned sets of rules - can be
applied, compared and taken apart later without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import blank_words

#: Rules by the bit that marks a failure; a rule's bit never changes, new rules go last.
RULES: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("few_words", lambda: F.col("n_words") < 50),
    ("repeated_words", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    ("symbols", lambda: 100 * F.col("n_symbols") > 10 * F.col("word_chars")),
    ("separated_cells", lambda: 100 * F.col("n_symbols") > 25 * F.col("n_words")),
    ("duplicate_lines", lambda: 100 * F.col("n_dup_lines") > 60 * F.col("n_lines")),
    ("shouting", lambda: 100 * F.col("n_upper_words") > 50 * F.col("n_words")),
    ("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
)

#: Rules of each policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "duplicate_lines"),
    "v2": tuple(name for name, _ in RULES),
}

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _occurrences(text: Column, characters: str) -> Column:
    """How often the ASCII ``characters`` stand in ``text``."""
    return sum(
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), start=F.lit(0)
    )


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words of an array that lie in a window of ``width`` words found twice or more in it.

    Windows are compared by 64-bit hashes.
    """
    def window(words: Column) -> Column:
        starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("h"), i.alias("i")))

    def twice(sorted_windows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(sorted_windows, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(sorted_windows, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - i, F.lit(width))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return _once(F.sort_array(_once(F.sort_array(_once(words, window)), twice)), covered)


def ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measurements and ``failures``, a bit per failed rule.

    A null text has no words, like an empty one.  Rows are judged one by one, so
    repeated and null ids are kept as they are; further columns are ignored.
    """
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    measured = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
        .select(
            "doc_id",
            _once(blank_words(text), lambda words: F.struct(
                F.size(words).alias("n"),
                repeated_words(words).alias("repeated"),
                F.size(F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w)))).alias("upper"),
            )).alias("_words"),
            (F.char_length(text) - _occurrences(text, _BLANKS)).cast("long").alias("word_chars"),
            _occurrences(text, _SYMBOLS).cast("long").alias("n_symbols"),
            _once(lines, lambda own: F.struct(F.size(own).alias("n"), F.size(F.array_distinct(own)).alias("distinct"))).alias("_lines"),
        )
        .select(
            "doc_id",
            F.col("_words.n").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            (F.col("_lines.n") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
            F.col("_words.repeated").cast("long").alias("n_repeat_words"),
            F.col("_lines.n").cast("long").alias("n_lines"),
            F.col("_words.upper").cast("long").alias("n_upper_words"),
        )
    )
    bits = [F.when(fails(), F.lit(1 << bit)).otherwise(0).cast("long") for bit, (_, fails) in enumerate(RULES)]
    return measured.withColumn("failures", sum(bits[1:], start=bits[0]))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(stored: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those kept if only this rule were dropped.

    Counts are taken per combination of bits, of which there are few.
    """
    combinations = stored.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy]))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combinations.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("failed_alone"),
        )
    )
