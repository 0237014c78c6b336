"""Parsing of numeric report text.

Report measures are written as plain decimal numbers with a dot.  Anything
else (decimal comma, junk, blanks) is treated as unparseable.  Parsing goes to
an exact decimal so that sums of many lines stay exact before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wellspark.functions.text import strip_ws
from wellspark.schema import DEPTH_TYPE, PARSE_TYPE

# A plain decimal number: optional sign, digits with an optional dot part, surrounding blanks allowed.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parse_exact(col: Column) -> Column:
    """Exact decimal value of plain decimal text, null when unparseable."""
    return F.when(col.rlike(PLAIN_NUMBER), strip_ws(col).try_cast(PARSE_TYPE))


def all_short(*cols: Column) -> Column:
    """Whether every text is null or a plain number of at most 9 digits and 4 decimals; one test for all."""
    joined = F.concat(*[part for c in cols for part in (F.coalesce(c, F.lit("0")), F.lit(";"))])
    # Written out for each text and without stepping back, which takes less time than a repeated group.
    return joined.rlike("^" + r"[+-]?[0-9]{1,9}+(?:\.[0-9]{0,4}+)?+;" * len(cols) + "$")


def too_large(col: Column, exact: Column) -> Column:
    """Whether text is a plain number with more digits than an exact value can hold; ``exact`` is its ``parse_exact``."""
    return exact.isNull() & F.coalesce(col.rlike(PLAIN_NUMBER), F.lit(False))


def fits(value: Column, kind: DecimalType) -> Column:
    """Whether an exact value, rounded to the scale of ``kind``, can be stored as one; null can."""
    return value.isNull() | F.round(value, kind.scale).try_cast(kind).isNotNull()


def as_depth(exact: Column) -> Column:
    """Depth in metres rounded half-up to 2 decimals, from its exact value."""
    return F.round(exact, 2).try_cast(DEPTH_TYPE)


def parse_double(col: Column) -> Column:
    """Double value of plain decimal text, null when unparseable."""
    return parse_exact(col).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is zero or null."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, num / den)
