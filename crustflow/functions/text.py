"""Text predicates and rewrites for placeholder-ridden exports.

Exports spell "no value" in many ways: a real NULL, an empty string, blanks
made of spaces, or the word ``null`` in any letter case. Only the space
character U+0020 counts as padding; tabs and other white space are data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: ColumnLike) -> Column:
    """Remove leading and trailing U+0020 spaces (Spark's ``trim`` removes only those)."""
    return F.trim(_col(c))


def is_blank(c: ColumnLike) -> Column:
    """True for a non-null value that is empty once outer spaces are removed."""
    return F.coalesce(space_trim(c) == F.lit(""), F.lit(False))


def is_null_text(c: ColumnLike) -> Column:
    """True for the word ``null`` in any case, once outer spaces are removed."""
    return F.coalesce(F.lower(space_trim(c)) == F.lit("null"), F.lit(False))


def is_missing(c: ColumnLike) -> Column:
    """True when a value is NULL, blank, or the text ``null`` in any case."""
    c = _col(c)
    return c.isNull() | is_blank(c) | is_null_text(c)


def null_text_to_null(c: ColumnLike) -> Column:
    """Replace the text ``null`` (any case, outer spaces ignored) with NULL."""
    c = _col(c)
    return F.when(is_null_text(c), F.lit(None).cast("string")).otherwise(c)


def missing_to_null(c: ColumnLike) -> Column:
    """Replace every missing-value spelling with NULL, keeping other text as stored."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(c)


def remove_words(c: ColumnLike, words: list[str] | tuple[str, ...]) -> Column:
    """Remove every literal occurrence of each word, in the given order."""
    out = _col(c)
    for w in words:
        out = F.replace(out, F.lit(w), F.lit(""))
    return out
