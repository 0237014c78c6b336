"""Answers about single wells and basins, prepared for all of them at once and read by key.

The answers about wells are written in the order of their names, so the files cover ranges that don't overlap and their
statistics and Bloom filters lead a question to the few row groups that can hold the well.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators import forecast, series
from wellspark.plans import model, reports, store
from wellspark.schema import WELL_KEY
from wellspark.sources.tables import table_path

READY, TOO_SHORT = "ok", "sin historia minima"
_INDEX = {"parquet.bloom.filter.enabled#nombre_pozo": "true"}


def answer_wells(months: DataFrame, fitted: forecast.Model) -> DataFrame:
    """One row per well of ``months`` (``series.monthly_well_series``): its history, and the forecast of the next month.

    A well with fewer than three months has no forecast; ``estado`` says so.
    """
    history = months.groupBy(*WELL_KEY).agg(  # bounded by the months that a well can report
        F.sort_array(F.collect_list(F.struct("fecha", F.col("target").alias("prod_pet")))).alias("historia"),
        F.max("fecha").alias("fecha_ultima_observada"))
    # The model reads a missing depth as 0; the well keeps its own.
    rows = series.next_month_rows(months).drop("historia").withColumn("own_depth", F.col("profundidad"))
    rows = rows.withColumn("profundidad", F.coalesce("profundidad", F.lit(0.0)))
    scored = forecast.predict(fitted, forecast.with_category_flags(rows), out="_p").select(
        F.col("nombre_pozo").alias("_name"), F.col("tipo_reservorio").alias("_type"), F.col("own_depth").alias("_depth"),
        "fecha_prediccion", F.round(F.greatest(F.col("_p"), F.lit(0.0)), 4).alias("pred_prod_pet"))
    same = (F.col("nombre_pozo").eqNullSafe(F.col("_name")) & F.col("tipo_reservorio").eqNullSafe(F.col("_type"))
            & F.col("profundidad").eqNullSafe(F.col("_depth")))
    return history.join(scored, same, "left").select(
        *WELL_KEY, F.when(F.size("historia") >= 3, READY).otherwise(TOO_SHORT).alias("estado"),
        F.least(F.size("historia"), F.lit(6)).alias("historia_meses_utilizada"), "fecha_ultima_observada",
        "fecha_prediccion", "pred_prod_pet", "historia")


def of_well(answers: DataFrame, name: str, reservoir: str, depth: float | Decimal | None) -> DataFrame:
    """The rows of one well; no depth is a value of its own."""
    return answers.where((F.col("nombre_pozo") == name) & (F.col("tipo_reservorio") == reservoir)
                         & F.col("profundidad").eqNullSafe(F.lit(depth).cast("double")))


def well_answers(spark: SparkSession, source_dir: str, well: tuple[str, str, float | None] | None = None) -> DataFrame:
    """The answer about ``well`` (name, reservoir type, depth), no row if it is unknown; those about all wells without it."""
    def build() -> DataFrame:
        months = series.monthly_well_series(reports.fact(spark, source_dir), start=None, end=None)
        found = answer_wells(months, model.saved_model(spark, source_dir))
        return found.repartitionByRange(*WELL_KEY).sortWithinPartitions(*WELL_KEY)

    inputs = [table_path(source_dir, name) for name in ("well_reports", "company_aliases")]
    name = f"well_answers-{forecast.settings_tag(forecast.FINAL_TREES)}"
    answers = store.materialized(spark, name, inputs, build, options=_INDEX)
    return answers if well is None else of_well(answers, *well)


def basin_answer(spark: SparkSession, source_dir: str, basin: str) -> DataFrame:
    """The metrics of one basin, whatever the case of its name; no row if it is unknown."""
    fact = reports.fact(spark, source_dir).where(F.lower("cuenca") == basin.lower())
    return reports.basin_metrics_of(fact)
