"""Star-schema operators: per-file batches, the resolved fact, dimensions and checks.

Load semantics: the yearly files are applied one at a time in descending file
year; within a file, lines of one grain are summed; a later-applied file
replaces (never adds to) the measures of a grain already loaded.  The result is
that, per grain, the file with the smallest (file_year, source_file) wins.

Instead of looping over files, every file's lines are summed per grain first, and
the winner of each grain is picked from the sums.  A file with a number that its
fact column can't hold adds nothing; the other files are not affected.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wellspark.schema import (
    DEPTH_TYPE,
    FACT_YEAR,
    GRAIN,
    MAX_FILE_YEAR,
    MEASURE_TYPE,
    MEASURES,
    MIN_FILE_YEAR,
    WELL_KEY,
)


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: list[str]):
    """Equality on every column, null equal to null."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def in_load_window(lines: DataFrame, min_year: int = MIN_FILE_YEAR, max_year: int = MAX_FILE_YEAR) -> DataFrame:
    """Lines of files whose year lies inside the load window."""
    return lines.where(F.col("file_year").between(min_year, max_year))


def short_units(number: Column) -> Column:
    """A number of at most 9 digits and 4 decimals, given as double, in whole ten-thousandths."""
    return F.rint(number * 10_000).cast("long")


def split_exact(name: str) -> tuple[Column, Column]:
    """An exact value as whole ten-thousandths below a billion, and its billions (``high``) and 10^-12ths (``low``) beside them."""
    value = F.coalesce(F.col(name), F.lit(0))
    units = (value % 1_000_000_000) * 10_000
    high = F.expr(f"coalesce({name}, 0) div 1000000000")
    return units.cast("long"), F.struct(high.alias("high"), ((units % 1) * 100_000_000).cast("long").alias("low"))


def packed(lines: DataFrame) -> DataFrame:
    """Lines with measures in whole ten-thousandths, which are quick to sum and take little room in a shuffle.

    What a line with longer measures has beside them is in ``long``, see ``split_exact``.
    Lines that are packed already stay as they are.
    """
    if "long" in lines.columns:
        return lines
    parts = {m: split_exact(m) for m in MEASURES}
    split = lines.select("source_file", "file_year", *GRAIN, "fits", *[units.alias(m) for m, (units, _) in parts.items()],
                         F.struct(*[rest.alias(m) for m, (_, rest) in parts.items()]).alias("long"))
    longer = reduce(or_, (F.col(f"long.{m}.{part}") != 0 for m in MEASURES for part in ("high", "low")))
    return split.withColumn("long", F.when(longer, F.col("long")))


def _stored_sum(measure: str) -> Column:
    """Sum of a measure over ``packed`` lines, rounded half-up only once summed; null where the fact can't hold it."""
    def scaled(total: Column, unit: str) -> Column:
        return total.cast(DecimalType(19, 0)) * F.lit(Decimal(unit))

    kind = DecimalType(37, 12)  # two of these add up without loss
    units = F.try_sum(measure)
    high, low = F.try_sum(f"long.{measure}.high"), F.try_sum(f"long.{measure}.low")
    exact = scaled(high, "1000000000").try_cast(kind) + (scaled(units, "0.0001") + scaled(low, "0.000000000001")).try_cast(kind)
    return (F.when(F.count("long") == 0, scaled(units, "0.0001").try_cast(MEASURE_TYPE))
            .otherwise(F.round(exact, 4).try_cast(MEASURE_TYPE)))


def batch_sums(lines: DataFrame) -> DataFrame:
    """Per-file sums at the fact grain as the fact stores them, with the number of lines and whether all numbers fit the fact.

    Lines without a date form groups with a null date, which are dropped here.
    """
    return _sums_of(packed(lines), GRAIN)


def _sums_of(lines: DataFrame, by: list[str]) -> DataFrame:
    sums = (
        lines.groupBy("source_file", "file_year", *by)
        .agg(*[_stored_sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_lines"),
             F.count("fecha").alias("_dated"), F.min("fits").alias("fits"))
        .where(F.col("_dated") > 0)
        .drop("_dated")
    )
    return sums.withColumn("fits", F.col("fits") & reduce(and_, (F.col(m).isNotNull() for m in MEASURES)))


def ranked_sums(lines: DataFrame, num_partitions: int, min_year: int = MIN_FILE_YEAR,
                max_year: int = MAX_FILE_YEAR) -> DataFrame:
    """``batch_sums`` with the year of ``fecha`` and ``wins``: whether the load keeps the row.

    ``wins`` takes for granted that every file fits.  The lines are shuffled once, a well's months of a year together:
    the sums and the choice of the file need no other order, and neighbours that differ in little compress well.
    """
    together = [FACT_YEAR, *WELL_KEY, *(c for c in GRAIN if c not in ("fecha", *WELL_KEY))]
    placed = packed(lines).withColumn(FACT_YEAR, F.year("fecha")).repartition(num_partitions, *together)
    sums = _sums_of(placed, [FACT_YEAR, *GRAIN])
    loaded = F.coalesce(F.col("file_year").between(min_year, max_year), F.lit(False))
    files = Window.partitionBy(*together, "fecha").orderBy(loaded.desc(), "file_year", "source_file")
    return sums.withColumn("wins", loaded & (F.row_number().over(files) == 1))


def winning_sums(ranked: DataFrame) -> DataFrame:
    """The fact from ``ranked_sums`` of files that all fit."""
    return ranked.where("wins").select(*GRAIN, *MEASURES, FACT_YEAR)


def unfit_files(sums: DataFrame) -> DataFrame:
    """Source files with a number that doesn't fit the fact."""
    return sums.where(~F.col("fits")).select("source_file").distinct()


def loadable(sums: DataFrame, min_year: int = MIN_FILE_YEAR, max_year: int = MAX_FILE_YEAR) -> DataFrame:
    """Sums of the files that the load accepts."""
    inside = in_load_window(sums, min_year, max_year)
    return inside.join(unfit_files(inside), "source_file", "left_anti")


def round_measures(df: DataFrame) -> DataFrame:
    """Round exact measure sums half-up to the stored decimal(18,4); null where one doesn't fit."""
    return df.select(
        *[F.round(F.col(c), 4).try_cast(MEASURE_TYPE).alias(c) if c in MEASURES else F.col(c) for c in df.columns]
    )


def file_batch_aggregate(sums: DataFrame) -> DataFrame:
    """Per source file, the lines summed to the fact grain (before merging into the fact)."""
    return round_measures(sums).select("source_file", *GRAIN, *MEASURES, "n_lines")


def resolve_fact(lines: DataFrame, min_year: int = MIN_FILE_YEAR, max_year: int = MAX_FILE_YEAR) -> DataFrame:
    """Natural-key fact: one row per grain with the values of the winning (oldest) file."""
    return resolve_sums(loadable(batch_sums(lines), min_year, max_year))


def resolve_sums(sums: DataFrame) -> DataFrame:
    """``resolve_fact`` from the sums of the files to load."""
    order = F.struct("file_year", "source_file")
    picked = sums.groupBy(*GRAIN).agg(
        F.min_by(F.struct(*MEASURES), order).alias("_v"),
        F.min_by(F.col("file_year"), order).alias("file_year"),
    )
    fact = picked.select(*GRAIN, *[F.col(f"_v.{m}").alias(m) for m in MEASURES], "file_year")
    return round_measures(fact)


def report_revisions(sums: DataFrame, min_year: int = MIN_FILE_YEAR, max_year: int = MAX_FILE_YEAR) -> DataFrame:
    """Grains reported in two or more files, the file the load keeps, and whether values differ."""
    sums = round_measures(loadable(sums, min_year, max_year))
    order = F.struct("file_year", "source_file")
    compared = ["prod_pet", "prod_gas", "prod_agua", "tef"]
    agg = sums.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min_by(F.col("source_file"), order).alias("winning_file"),
        *[F.min(m).alias(f"_min_{m}") for m in compared],
        *[F.max(m).alias(f"_max_{m}") for m in compared],
    )
    differ = None
    for m in compared:
        term = F.col(f"_min_{m}") != F.col(f"_max_{m}")
        differ = term if differ is None else differ | term
    return agg.where(F.col("n_files") >= 2).select(*GRAIN, "n_files", "winning_file", differ.alias("values_differ"))


# ---------------------------------------------------------------- dimensions

COMPANY_KEY = ["nombre_empresa"]
GEOGRAPHY_KEY = ["cuenca", "provincia", "yacimiento"]
DIMENSION_KEYS = {
    "dim_empresa": ("id_empresa", COMPANY_KEY),
    "dim_geografia": ("id_geo", GEOGRAPHY_KEY),
    "dim_pozo": ("id_pozo", WELL_KEY),
}


def dimension_keys(fact: DataFrame, key_cols: list[str]) -> DataFrame:
    """Distinct natural keys of one dimension (null depth is one value)."""
    return fact.select(*key_cols).distinct()


def time_dimension(fact: DataFrame) -> DataFrame:
    """One row per loaded date with year, month, quarter and half-year."""
    dates = fact.select("fecha").distinct()
    return dates.select(
        "fecha",
        F.year("fecha").cast("smallint").alias("anio"),
        F.month("fecha").cast("smallint").alias("mes"),
        F.quarter("fecha").cast("smallint").alias("trimestre"),
        F.when(F.month("fecha") <= 6, 1).otherwise(2).cast("smallint").alias("semestre"),
    )


def new_dimension_rows(keys: DataFrame, existing: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Keys absent from ``existing`` with fresh 64-bit ids above the current maximum.

    Ids are unique but arbitrary: an offset plus ``monotonically_increasing_id``,
    computed without a global sort.  The caller must write the rows before using
    the ids, so a recomputed task can never hand out different ids.
    """
    fresh = keys.join(existing, null_safe_join_condition(keys, existing, key_cols), "left_anti")
    base = existing.agg(F.max(id_col)).first()[0] or 0
    return fresh.select((F.lit(base + 1) + F.monotonically_increasing_id()).alias(id_col), *key_cols)


def attach_ids(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace the natural keys of the fact by the dimension ids (null-safe on depth)."""
    out = fact
    for name, (id_col, key_cols) in DIMENSION_KEYS.items():
        dim = dims[name]
        renamed = dim.select(F.col(id_col), *[F.col(c).alias(f"_d_{c}") for c in key_cols])
        cond = None
        for c in key_cols:
            term = out[c].eqNullSafe(renamed[f"_d_{c}"])
            cond = term if cond is None else cond & term
        out = out.join(renamed, cond, "left").drop(*[f"_d_{c}" for c in key_cols])
    return out


def natural_fact(fact_ids: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keyed by natural keys again, from the id-keyed fact and its dimensions."""
    out = fact_ids
    for name, (id_col, key_cols) in DIMENSION_KEYS.items():
        out = out.join(dims[name], id_col, "inner")
    cols = ["fecha", "nombre_empresa", "cuenca", "provincia", "yacimiento", "nombre_pozo", "tipo_reservorio",
            F.col("profundidad").cast(DEPTH_TYPE).alias("profundidad")]
    return out.select(*cols, *MEASURES)


# ---------------------------------------------------------------- checks

def fact_key_violations(fact_ids: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Number of fact rows without a matching row in each dimension (always four rows)."""
    checks = [
        ("empresa", dims["dim_empresa"], ["id_empresa"]),
        ("geografia", dims["dim_geografia"], ["id_geo"]),
        ("pozo", dims["dim_pozo"], ["id_pozo"]),
        ("tiempo", dims["dim_tiempo"], ["fecha"]),
    ]
    parts = []
    for label, dim, cols in checks:
        missing = fact_ids.select(*cols).join(dim.select(*cols), cols, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("filas_sin_dimension"))
                     .select(F.lit(label).alias("dimension"), "filas_sin_dimension"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_grain_violations(fact_ids: DataFrame) -> DataFrame:
    """Fact grains (fecha, company, geography, well ids) present more than once."""
    key = ["fecha", "id_empresa", "id_geo", "id_pozo"]
    return (fact_ids.groupBy(*key).agg(F.count(F.lit(1)).alias("n_filas"))
            .where(F.col("n_filas") > 1))
