"""CSV sink of processed report rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAMP_FORMAT = "%Y-%m-%dT%H:%M:%S.%f+00:00"


def stamp_text(instant: datetime) -> str:
    """ISO-8601 UTC text of an instant, microseconds and offset included."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc).strftime(STAMP_FORMAT)


def with_processing_stamp(df: DataFrame, instant: datetime) -> DataFrame:
    """Add ``processed_at``: the same stamp text on every row."""
    return df.withColumn("processed_at", F.lit(stamp_text(instant)))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header line; quotes in a text are doubled."""
    df.write.mode("overwrite").options(header=True, escape='"').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with the given column types.  Texts may hold line breaks."""
    return spark.read.options(header=True, escape='"', multiLine=True).schema(schema).csv(path)
