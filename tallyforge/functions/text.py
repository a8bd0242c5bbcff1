"""Whitespace and case normalization for manually entered labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's ``trim`` removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LETTER_RUN = r"\p{L}++\P{L}*+|\P{L}++"
_ASCII_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"


def strip_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize a label by trimming it and title-casing each run of letters.

    ``" SET-TOP"`` becomes ``"Set-Top"``, unlike with ``initcap`` alone. Nulls are preserved.
    Most values are already normalized, so a fast path skips the more expensive rewrite for them.
    """
    text = as_column(text)
    runs = F.regexp_extract_all(strip_text(text), F.lit(_LETTER_RUN), 0)
    normalized = F.array_join(F.transform(runs, _capitalise), "")
    return F.when(text.rlike(_ASCII_TITLE_CASE_PATTERN), text).otherwise(normalized)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or whitespace-only. Never returns null."""
    return F.coalesce(strip_text(text) == "", F.lit(True))


def _capitalise(run: Column) -> Column:
    """Title-case a run, mapping letters only to letters so that normalization is idempotent.

    By default, ``İ`` lowercases to ``i`` plus a combining dot, and ``ǰ`` uppercases
    to ``J`` plus a combining caron. Either mark would split the run on a second pass.
    """
    first_char = F.substring(run, 1, 1)
    title_char = F.when(
        F.initcap(first_char).rlike(r"\A\p{LC}+\z"), F.initcap(first_char)
    ).otherwise(first_char)
    lowercased = F.lower(F.replace(run, F.lit("İ"), F.lit("I")))
    return F.concat(title_char, F.substr(lowercased, F.lit(2)))
