"""Text tokenization and pattern matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[A-Za-z]+"


def words(text: Column) -> Column:
    """Extract maximal runs of ASCII letters, keeping order and case; null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def lower_words(text: Column) -> Column:
    """Return ``words`` in lowercase.

    Only ASCII letters are lowercased: full Unicode lowercasing would turn separators such as the
    Kelvin sign into ASCII letters.
    """
    return words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def matches_ignore_case(text: Column, pattern: str) -> Column:
    """Check whether the regular expression matches anywhere in the text, ignoring case."""
    return text.rlike(f"(?iu){pattern}")
