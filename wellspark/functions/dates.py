"""Report month derivation from the date fields of a raw line.

Older files carry a date text (day first ``dd/mm/yyyy``, some ``yyyy-mm-dd``,
then ``yyyyMM`` numbers); newer files carry separate year and month columns.
Priority: year/month columns, then a ``yyyyMM`` number, then a date text.
Every step returns null instead of raising on impossible values.

The derivation is split in two projections: the first parses each raw field
once, the second combines the parsed values.  Catalyst keeps the first
projection separate because its expressions are used several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.text import strip_ws

_INTEGER = r"^\s*[0-9]+\s*$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _as_int(col: Column) -> Column:
    return F.when(col.rlike(_INTEGER), strip_ws(col).try_cast("int"))


def _first_of_month(year: Column, month: Column) -> Column:
    ok = year.between(1900, 2100) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def date_parts(anio: Column, mes: Column, fecha: Column) -> list[Column]:
    """First projection: each raw date field parsed once."""
    text = strip_ws(fecha)
    return [
        _as_int(anio).alias("_d_year"),
        _as_int(mes).alias("_d_month"),
        text.alias("_d_text"),
        F.when(text.rlike(_NUMBER), text.try_cast("double")).alias("_d_number"),
    ]


def date_from_parts() -> Column:
    """Second projection: the report date from the parsed fields of ``date_parts``."""
    from_columns = _first_of_month(F.col("_d_year"), F.col("_d_month"))
    number = F.col("_d_number")
    period = F.round(number).cast("int")
    from_period = _first_of_month(F.floor(period / 100).cast("int"), period % 100)
    text = F.col("_d_text")
    # The shape test picks the one pattern that can match, so no parse is attempted in vain.
    from_text = (F.when(text.rlike(_DAY_FIRST), F.try_to_date(text, "d/M/yyyy"))
                 .when(text.rlike(_ISO), F.try_to_date(text, "yyyy-M-d")))
    return (
        F.when(from_columns.isNotNull(), from_columns)
        .when(number.between(190001, 210012), from_period)
        .otherwise(from_text)
    )


DATE_PART_COLUMNS = ["_d_year", "_d_month", "_d_text", "_d_number"]


def with_report_date(df: DataFrame, anio: str = "anio", mes: str = "mes", fecha: str = "fecha",
                     out: str = "fecha_derivada") -> DataFrame:
    """Add the report date of every raw line as column ``out``."""
    staged = df.select("*", *date_parts(F.col(anio), F.col(mes), F.col(fecha)))
    return staged.withColumn(out, date_from_parts()).drop(*DATE_PART_COLUMNS)


def file_year(source_file: Column) -> Column:
    """Year of a yearly file: the first 20[1-2][0-9] in its name, null if none."""
    return F.regexp_extract(source_file, r"(20[1-2][0-9])", 1).try_cast("int")


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, days ignored."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
