"""Text clean-up expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of any kind: Unicode white space plus the ASCII separators \x1c-\x1f,
# which Python's str.strip() also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# The seven professions of the marketplace workbook, upper-cased.
PROFESSIONS = ("ENGINEER", "TEACHER", "DOCTOR", "ARTIST", "DEVELOPER", "MANAGER", "SCIENTIST")


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_text(col: Column, default: str = "Unknown") -> Column:
    """Stripped text; NULL becomes ``default``; an empty string stays empty."""
    return F.coalesce(strip_edges(col), F.lit(default))


def normalize_label(col: Column, default: str | None = None) -> Column:
    """Upper-cased label; NULL becomes ``default`` (or stays NULL without one)."""
    upper = F.upper(col)
    return upper if default is None else F.coalesce(upper, F.lit(default))


def fix_one_letter_typos(col: Column, vocabulary: tuple[str, ...] = PROFESSIONS) -> Column:
    """Replace a value that is one substituted letter away from a vocabulary word.

    Values already in the vocabulary, and values that match no word, are kept. Equal
    length with Levenshtein distance 1 means exactly one substituted character.
    """
    known = col.isin(list(vocabulary))
    fixed = reduce(
        lambda acc, word: acc.when(
            (F.length(col) == len(word)) & (F.levenshtein(col, F.lit(word), 1) == 1), F.lit(word)),
        vocabulary[1:],
        F.when((F.length(col) == len(vocabulary[0]))
               & (F.levenshtein(col, F.lit(vocabulary[0]), 1) == 1), F.lit(vocabulary[0])),
    )
    return F.when(col.isNull() | known, col).otherwise(F.coalesce(fixed, col))
