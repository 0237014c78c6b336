"""Readers of the input tables (one Parquet dataset per table under a folder).

Only the columns a job needs are selected, so the Parquet scan reads just those
(``ReadSchema`` in the plan) and filters reach the scan as pushed predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wellspark.schema import RAW_COLUMNS


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than cores; rows with equal ``keys`` stay together.

    Parsing the raw text is the CPU-heavy step; a large input already has
    many more splits than cores and is left untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def read_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw report lines: every column text, as parsed from the yearly files."""
    return spread(read_table(spark, source_dir, "well_reports").select(*RAW_COLUMNS),
                  "source_file", "yacimiento", "pozo")


def read_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dictionary from a normalised company spelling to its canonical name."""
    return read_table(spark, source_dir, "company_aliases").select("alias", "canonical")


def read_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries of the open-data catalogue listing the yearly files."""
    return read_table(spark, source_dir, "catalog_resources")


def read_load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run log of earlier loads."""
    return read_table(spark, source_dir, "load_runs")
