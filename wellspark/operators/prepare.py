"""Raw report lines to typed rows.

One narrow stage over the raw lines: text defaults, company normalisation (a
lookup join against the small alias dictionary), number parsing and report
date derivation.  Lines without a date are dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import file_year, with_report_date
from wellspark.functions.numbers import all_short, as_depth, fits, parse_double, parse_exact, too_large
from wellspark.functions.text import company_spelling_key, text_or_default
from wellspark.operators import star
from wellspark.schema import DEPTH_TYPE, MEASURES, PARSE_TYPE, RAW_TEXT_SOURCE, TEXT_DEFAULTS

_NO_COMPANY = TEXT_DEFAULTS["nombre_empresa"]
NUMBERS = ["profundidad", *MEASURES]


def _with_company(df: DataFrame, aliases: DataFrame, raw_col: str = "empresa") -> DataFrame:
    key = company_spelling_key(F.col(raw_col))
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.withColumn("_company_key", key).join(
        lookup, F.col("_company_key") == F.col("_alias"), "left"
    )
    name = F.coalesce(F.col("_canonical"), F.col("_company_key"))
    name = F.when(name.isNull() | (name == ""), F.lit(_NO_COMPANY)).otherwise(name)
    return joined.withColumn("nombre_empresa", name).drop("_company_key", "_alias", "_canonical")


def _named_lines(raw: DataFrame, aliases: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Raw lines with what the columns need, and the columns of ``prepare_lines`` before the numbers."""
    df = with_report_date(_with_company(raw, aliases), out="_fecha")
    cols = [
        F.col("source_file"),
        file_year(F.col("source_file")).alias("file_year"),
        F.col("_fecha").alias("fecha"),
        F.col("nombre_empresa"),
    ]
    for target, source in RAW_TEXT_SOURCE.items():
        if target != "nombre_empresa":
            cols.append(text_or_default(F.col(source), TEXT_DEFAULTS[target]).alias(target))
    return df, cols


def _fit(text_of: dict[str, Column], exact: dict[str, Column]) -> Column:
    """Whether all numbers of a line can be stored."""
    unfit = reduce(or_, (too_large(text_of[c], value) for c, value in exact.items()))
    return ~unfit & fits(exact["profundidad"], DEPTH_TYPE)


def prepare_lines(raw: DataFrame, aliases: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed report lines with exact decimal measures (internal form of prepare_reports).

    Columns: source_file, file_year, fecha, the six text columns, profundidad
    decimal(12,2), the seven measures as exact decimals, and ``fits``: false where a
    number of the line is too large to be stored.  Undated lines are
    kept here: the fact drops them after its aggregation (``count(fecha) > 0``),
    which keeps the date expression from being evaluated a second time in a
    pushed-down filter.  ``carried`` columns of ``raw`` come along as they are.
    """
    df, cols = _named_lines(raw, aliases)
    # Each number is parsed once here; the columns below use its value several times.
    exact = {c: F.col(f"_exact_{c}") for c in NUMBERS}
    df = df.select("*", *[parse_exact(F.col(c)).alias(f"_exact_{c}") for c in exact])
    cols.append(as_depth(exact["profundidad"]).alias("profundidad"))
    # Null or unparseable text counts as zero.
    cols += [F.coalesce(exact[m], F.lit(0).cast(PARSE_TYPE)).alias(m) for m in MEASURES]
    cols.append(_fit({c: F.col(c) for c in exact}, exact).alias("fits"))
    return df.select(*cols, *carried)


def prepare_packed_lines(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """``star.packed`` lines straight from the raw text.

    Most lines hold short numbers only, which one test tells.  They are read as the fact stores them; the numbers of the
    others are parsed exactly and kept in ``long``.
    """
    df, cols = _named_lines(raw, aliases)
    short, exact = F.col("_short"), {c: F.col(f"_exact.{c}") for c in NUMBERS}
    df = df.withColumn("_short", all_short(*map(F.col, NUMBERS)))
    df = df.withColumn("_exact", F.when(~short, F.struct(*[parse_exact(F.col(c)).alias(c) for c in NUMBERS])))
    cols.append(F.when(short, F.col("profundidad").try_cast(DEPTH_TYPE)).otherwise(as_depth(exact["profundidad"]))
                .alias("profundidad"))
    cols.append((short | _fit({c: F.col(c) for c in exact}, exact)).alias("fits"))
    parts = {m: star.split_exact(f"_exact.{m}") for m in MEASURES}
    cols += [F.when(short, star.short_units(F.coalesce(F.col(m).try_cast("double"), F.lit(0.0)))).otherwise(units).alias(m)
             for m, (units, _) in parts.items()]
    cols.append(F.when(~short, F.struct(*[rest.alias(m) for m, (_, rest) in parts.items()])).alias("long"))
    return df.select(*cols)


def dated(lines: DataFrame) -> DataFrame:
    """Drop lines without a report date."""
    return lines.where(F.col("fecha").isNotNull())


def prepare_reports(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed report rows: defaults, normalised companies, derived dates; undated lines dropped."""
    return typed_report_rows(prepare_lines(raw, aliases))


def typed_report_rows(lines: DataFrame) -> DataFrame:
    """Dated prepared lines with the measures as double."""
    return dated(lines).select(
        "source_file", "file_year", "fecha", "nombre_empresa", "cuenca", "provincia", "yacimiento",
        "nombre_pozo", "tipo_reservorio", "profundidad",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )


def normalize_company_names(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct raw company spelling with its normalised name."""
    spellings = raw.select(F.col("empresa").alias("empresa_raw")).where(F.col("empresa_raw").isNotNull()).distinct()
    named = _with_company(spellings, aliases, raw_col="empresa_raw")
    return named.select("empresa_raw", "nombre_empresa")


def derive_report_dates(raw: DataFrame) -> DataFrame:
    """Every distinct (anio, mes, fecha) text triple with the report date it yields."""
    triples = raw.select("anio", "mes", "fecha").distinct()
    return with_report_date(triples)


def impute_coordinates(raw: DataFrame) -> DataFrame:
    """Fill missing coordinates with the mean of the same raw field value.

    The field means are computed by one partial aggregation and joined back on
    the field; lines without a field keep their nulls.
    """
    parsed = raw.select(
        "source_file", "yacimiento", "pozo",
        parse_double(F.col("latitud")).alias("latitud"),
        parse_double(F.col("longitud")).alias("longitud"),
    )
    means = (
        parsed.where(F.col("yacimiento").isNotNull())
        .groupBy("yacimiento")
        .agg(F.avg("latitud").alias("_lat_mean"), F.avg("longitud").alias("_lon_mean"))
    )
    joined = parsed.join(means, "yacimiento", "left")
    return joined.select(
        "source_file", "yacimiento", "pozo",
        F.coalesce("latitud", "_lat_mean").alias("latitud"),
        F.coalesce("longitud", "_lon_mean").alias("longitud"),
    )

