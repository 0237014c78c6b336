"""Text cleaning expressions for raw report values.

All helpers return Spark column expressions, so they run inside whole-stage
codegen on the executors; no Python function is called per row.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed at both ends of a value: blank, tab, line feed,
# carriage return, form feed, vertical tab (Spark's trim() removes only blanks).
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (no regex, codegen friendly)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def text_or_default(col: Column, default: str) -> Column:
    """Trimmed text; null, empty or blank text gives ``default``."""
    trimmed = strip_ws(col)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(default)).otherwise(trimmed)


def company_spelling_key(col: Column) -> Column:
    """Normalised company spelling used to look up the alias dictionary.

    Strip, upper-case, delete dots, replace each run of two spaces by one in a
    single left-to-right pass (three spaces become two), strip again.
    """
    s = F.upper(strip_ws(col))
    s = F.replace(s, F.lit("."), F.lit(""))
    s = F.replace(s, F.lit("  "), F.lit(" "))
    return strip_ws(s)


_WORD = re.compile("[a-z0-9\u0300-\u036f]+")  # letters with their accents set apart


def header_words(header: str) -> str:
    """Words of a column header in lower case without accents, joined by ``_``; empty if it has none."""
    words = _WORD.findall(unicodedata.normalize("NFD", header.lower()))
    return "_".join(filter(None, (w.encode("ascii", "ignore").decode() for w in words)))


def header_key(header: str) -> str:
    """Name by which a column header is looked up."""
    key = header_words(header)
    if not key:
        raise ValueError(f"column header {header!r} has no letter or digit")
    return key
