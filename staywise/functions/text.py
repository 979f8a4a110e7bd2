"""Text predicates and the tokeniser used for word-vector features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters and decimal digits, or any other single
# character that is not white space (punctuation, symbols, emoji).  (?U) makes
# \s cover Unicode white space, so a no-break space separates tokens.
TOKEN_PATTERN = r"(?U)[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\s]"


def tokens_of(text: Column) -> Column:
    """Ordered lower-case tokens of ``text`` (an empty array for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def has_text(text: Column) -> Column:
    """True when ``text`` is non-NULL and not empty after trimming U+0020.

    Only the ASCII space is trimmed, so a text made of tabs or no-break
    spaces counts as present.
    """
    return text.isNotNull() & (F.trim(text) != F.lit(""))
