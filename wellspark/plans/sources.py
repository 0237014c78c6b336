"""Jobs over the catalogue, the run log and the processed-report export."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.plans.reports import prepare_reports
from wellspark.session import shared_dir
from wellspark.sources import catalog, export
from wellspark.sources.tables import read_catalog, read_load_runs, read_table

# Address used when the catalogue lists no usable file (year substituted for {year}).
FALLBACK_TEMPLATE = "https://datos.example.org/dataset/produccion/download/produccion-pozos-{year}.csv"


def catalog_discover(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_discover(read_catalog(spark, source_dir))


def catalog_json_discover(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_json_discover(read_table(spark, source_dir, "catalog_responses"))


def catalog_fallback_urls(spark: SparkSession, source_dir: str, template: str = FALLBACK_TEMPLATE) -> DataFrame:
    """Catalogue addresses per year, or the fixed list when the catalogue yields none."""
    return catalog.urls_with_fallback(catalog_discover(spark, source_dir), catalog.fallback_urls(spark, template))


def recent_load_runs(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    runs = read_load_runs(spark, source_dir).select("id", "records_loaded", "status", "created_at")
    return runs.orderBy(F.col("id").desc()).limit(n)


def export_processed_reports(spark: SparkSession, source_dir: str, stamp: datetime | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Write prepared rows with a processing stamp as a CSV folder; return the rows read back."""
    instant = stamp or datetime.now(timezone.utc)
    rows = export.with_processing_stamp(prepare_reports(spark, source_dir), instant)
    path = out_dir or os.path.join(shared_dir(spark), "wellspark", "exports", f"processed-{uuid.uuid4().hex}")
    export.write_csv(rows, path)
    return export.read_csv(spark, path, rows.schema)
