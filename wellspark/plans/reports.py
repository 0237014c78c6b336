"""Jobs over one input folder: read the tables, build the fact, answer a report.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame.  The
fact is built from the raw report lines in one shuffle (``star.resolve_fact``);
to run the same reports over a written star, pass ``load.read_natural_fact`` to
the operators instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wellspark.operators import executive, prepare, quality, star, views
from wellspark.plans import store
from wellspark.schema import FACT_YEAR, RAW_SCHEMA
from wellspark.session import shared_dir
from wellspark.sources.tables import read_aliases, read_reports, read_table, table_path


def report_inputs(source_dir: str) -> list[str]:
    return [table_path(source_dir, "well_reports"), table_path(source_dir, "company_aliases")]


def prepared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed report lines (exact decimal measures), parsed once per input state and written.

    Parsing the raw text is the costliest step of every job; the typed lines are
    written to the shared folder for the loads and reports that need single lines.
    """
    return store.materialized(
        spark, "prepared_lines", report_inputs(source_dir),
        lambda: prepare.prepare_lines(read_reports(spark, source_dir), read_aliases(spark, source_dir)),
    )


# Report lines that one task sorts in memory.
LINES_PER_TASK = 250_000


def line_tasks(spark: SparkSession, source_dir: str) -> int:
    """Number of tasks for a shuffle of all report lines, so that none has to sort on disk."""
    n_lines = read_table(spark, source_dir, "well_reports").count()
    return max(spark.sparkContext.defaultParallelism, -(-n_lines // LINES_PER_TASK))


def file_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sums per source file and fact grain, written once per input state; each year (``schema.FACT_YEAR``) is a partition.

    They come straight from the raw lines, so that a report on the fact writes no typed lines.
    """
    def build() -> DataFrame:
        lines = prepare.prepare_packed_lines(read_reports(spark, source_dir), read_aliases(spark, source_dir))
        return star.ranked_sums(lines, line_tasks(spark, source_dir))

    return store.materialized(spark, "file_sums_by_year", report_inputs(source_dir), build, partition_by=[FACT_YEAR])


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural-key monthly production fact as the load leaves it, with its year (``schema.FACT_YEAR``) as partition.

    It is the winning rows of ``file_sums``.  Only where a file has a number that doesn't fit are the winners chosen
    again among the other files, and written once per input state.
    """
    sums = file_sums(spark, source_dir)
    if star.unfit_files(star.in_load_window(sums)).isEmpty():
        return star.winning_sums(sums)

    def build() -> DataFrame:
        rows = star.resolve_sums(star.loadable(sums)).drop("file_year")
        return rows.withColumn(FACT_YEAR, F.year("fecha")).hint("rebalance", FACT_YEAR)

    return store.materialized(spark, "fact_by_year", report_inputs(source_dir), build, partition_by=[FACT_YEAR])


def basin_yearly_oil_per_well(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.basin_yearly_oil_per_well(fact(spark, source_dir))


def company_field_monthly_uptime(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.company_field_monthly_uptime(fact(spark, source_dir))


def secondary_recovery_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.secondary_recovery_monthly(fact(spark, source_dir))


def well_monthly_water_cut(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.well_monthly_water_cut(fact(spark, source_dir))


def company_yearly_gor(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.company_yearly_gor(fact(spark, source_dir))


def basin_well_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.basin_well_pareto(fact(spark, source_dir))


def basin_pareto_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.basin_pareto_summary(views.basin_well_pareto(fact(spark, source_dir)))


def basin_monthly_water_cut(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.basin_monthly_water_cut(views.well_monthly_water_cut(fact(spark, source_dir)))


def basin_yearly_water_cut(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.basin_yearly_water_cut(views.well_monthly_water_cut(fact(spark, source_dir)))


def basin_metrics_of(f: DataFrame) -> DataFrame:
    """The nested metrics of every basin in a fact."""
    return views.basin_metrics_answer(
        views.basin_yearly_oil_per_well(f), views.well_monthly_water_cut(f), views.secondary_recovery_monthly(f), f
    )


def basin_metrics_answer(spark: SparkSession, source_dir: str) -> DataFrame:
    return basin_metrics_of(fact(spark, source_dir))


def well_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.well_activity_span(fact(spark, source_dir))


def well_monthly_boe(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.well_monthly_boe(fact(spark, source_dir))


def prepare_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.typed_report_rows(prepared_lines(spark, source_dir))


def normalize_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.normalize_company_names(read_reports(spark, source_dir), read_aliases(spark, source_dir))


def derive_report_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.derive_report_dates(read_reports(spark, source_dir))


def impute_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.impute_coordinates(read_reports(spark, source_dir))


def file_batch_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.file_batch_aggregate(file_sums(spark, source_dir))


def report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.report_revisions(file_sums(spark, source_dir))


def gor_class_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.gor_class_mix(views.company_yearly_gor(fact(spark, source_dir)))


def _yearly_water_cut(f: DataFrame) -> DataFrame:
    return views.basin_yearly_water_cut(views.well_monthly_water_cut(f))


def water_cut_yearly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.water_cut_yearly_change(_yearly_water_cut(fact(spark, source_dir)))


def latest_month_oil(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.latest_month_oil(fact(spark, source_dir))


def latest_month_uptime(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.latest_month_uptime(
        views.company_field_monthly_uptime(executive.latest_month(views.in_window(fact(spark, source_dir)))))


def company_uptime_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.company_uptime_heatmap(views.company_field_monthly_uptime(fact(spark, source_dir)))


def top_water_cut_basins(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.top_water_cut_basins(_yearly_water_cut(fact(spark, source_dir)))


def _report_frames(f: DataFrame) -> dict[str, DataFrame]:
    pareto = views.basin_well_pareto(f)
    return {
        "basin_yearly_oil_per_well": views.basin_yearly_oil_per_well(f),
        "company_field_monthly_uptime": views.company_field_monthly_uptime(f),
        "secondary_recovery_monthly": views.secondary_recovery_monthly(f),
        "basin_yearly_water_cut": _yearly_water_cut(f),
        "company_yearly_gor": views.company_yearly_gor(f),
        "basin_well_pareto": pareto,
        "basin_pareto_summary": views.basin_pareto_summary(pareto),
    }


def view_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.view_row_counts(_report_frames(fact(spark, source_dir)))


def executive_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = _report_frames(fact(spark, source_dir))
    return executive.executive_insights(
        frames["basin_yearly_oil_per_well"], frames["company_field_monthly_uptime"],
        executive.water_cut_yearly_change(frames["basin_yearly_water_cut"]),
        executive.gor_class_mix(frames["company_yearly_gor"]), frames["basin_pareto_summary"],
    )


def pareto_chart_basin(spark: SparkSession, source_dir: str) -> DataFrame:
    return executive.pareto_chart_basin(views.basin_well_pareto(fact(spark, source_dir)))


def dq_negative_oil(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.negative_oil(prepare_reports(spark, source_dir))


def dq_duplicate_well_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_well_months(prepare_reports(spark, source_dir))


def quarantine_bad_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write good and bad report lines to tables of their own, ``accepted`` and ``rejected``; return the bad ones.

    All lines are screened and written in one go, a folder for each set of reasons; the good lines' folder, which
    has no reasons in its rows, becomes the table ``accepted``.
    """
    folder = os.path.join(shared_dir(spark), "wellspark", "screened", uuid.uuid4().hex)
    screened = quality.screen(read_reports(spark, source_dir), read_aliases(spark, source_dir),
                              line_tasks(spark, source_dir))
    lines, accepted, rejected = (os.path.join(folder, name) for name in ("lines", "accepted", "rejected"))
    reasons = F.when(F.size("motivos") == 0, "ninguno").otherwise(F.array_join("motivos", "+"))
    screened.withColumn("motivos", reasons).write.partitionBy("motivos").parquet(lines)
    schema = StructType([*RAW_SCHEMA.fields, StructField("motivos", StringType())])
    bad = spark.read.schema(schema).parquet(lines).where(F.col("motivos") != "ninguno")
    bad.withColumn("motivos", F.split("motivos", "[+]")).write.parquet(rejected)
    if not store.exists(spark, os.path.join(lines, "motivos=ninguno")):
        spark.createDataFrame([], RAW_SCHEMA).write.parquet(accepted)
    elif not store.rename(spark, os.path.join(lines, "motivos=ninguno"), accepted):
        raise RuntimeError(f"could not publish {accepted}")
    store.delete(spark, lines)
    return spark.read.parquet(rejected)


def monthly_production_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly totals that dashboards read, written once per input state."""
    return store.materialized(spark, "monthly_rollup", report_inputs(source_dir),
                              lambda: views.monthly_production_rollup(fact(spark, source_dir)))
