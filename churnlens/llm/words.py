"""Column expressions that cut a text into words."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that are neither digits nor letters part words; everything beyond ASCII belongs to a word.
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_BLANKS = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character kept."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _split(text: Column, characters: str, pattern: str) -> Column:
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(characters))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, pattern))


def letter_words(text: Column) -> Column:
    """Lower-cased words of letters and digits; an empty array for null."""
    return _split(ascii_lower(text), _SEPARATORS, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def blank_words(text: Column) -> Column:
    """Words parted by blanks, tabs and line ends; an empty array for null."""
    return _split(text, _BLANKS, r"[\x20\x09-\x0D]+")
