"""Region name normalisation. All expressions run in the JVM."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, java_method, lit, lower, regexp_replace

# Administrative unit types. If several match at the same position, the first takes precedence.
ADMIN_WORDS = (
    "County",
    "Province",
    "State of",
    "State",
    "Governorate",
    "Region",
    "Special Region",
    "District",
    "City",
    "Prefecture",
    "Oblast",
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]+"
# A literal backslash followed by one or more "s", left in names by incorrectly escaped spaces.
_ESCAPED_SPACE = r"\\s+"


def remove_admin_words(name: Column, words: Sequence[str] = ADMIN_WORDS) -> Column:
    """Remove whole administrative words (ignoring case) and escaped spaces; keep normal spaces."""
    alternation = "|".join(map(re.escape, words))
    # Capture and restore every other word in full, so no match can start inside a word.
    pattern = f"(?iu:{alternation})(?!{_WORD_CHARACTER})|({_WORD_CHARACTER}+)"
    return regexp_replace(regexp_replace(name, pattern, "$1"), _ESCAPED_SPACE, "")


def remove_whitespace(name: Column) -> Column:
    """Remove all Unicode whitespace, including no-break spaces and separator control characters."""
    return regexp_replace(name, _WHITESPACE, "")


def match_key(name: Column) -> Column:
    """Build a non-null match key that ignores case, accents, spaces and punctuation.

    Letters without an ASCII decomposition are dropped, not transliterated: `\u0141\u00f3mar-2` gives
    `omar2`. Null or entirely non-Latin names give an empty string.
    """
    # Spark SQL has no NFKD function. Calling its bundled ICU library avoids a Python UDF.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        coalesce(name, lit("")),
        lit(True),
    )
    return lower(regexp_replace(decomposed, "[^A-Za-z0-9_]+", ""))
