"""Tokenization and word normalisation for search terms."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, regexp_extract_all, when

_TOKEN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def tokenize(text: Column) -> Column:
    """Extract tokens made of letters, numbers, underscores and inner or trailing apostrophes."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split `text` on whitespace, preserving punctuation."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def strip_possessive(word: Column) -> Column:
    """Remove one trailing `'s` or `'S` from `word`."""
    is_possessive = word.endswith("'s") | word.endswith("'S")
    return when(is_possessive, left(word, length(word) - 2)).otherwise(word)


def is_number(word: Column) -> Column:
    """Check whether `word` consists only of decimal digits, in any script."""
    # Most words start with an ASCII letter, so the range check short-circuits the regex.
    return ~word.between("A", "{") & word.rlike(r"\A\p{Nd}+\z")


def has_non_latin_letters(text: Column) -> Column:
    """Check whether `text` contains a non-Latin letter."""
    return text.rlike(r"[\p{L}&&\P{IsLatin}]")


def singularize(word: Column) -> Column:
    """Remove the trailing `s` from a lowercase `word`, unless it ends in `ss`."""
    is_plural = word.endswith("s") & ~word.endswith("ss")
    return when(is_plural, left(word, length(word) - 1)).otherwise(word)
