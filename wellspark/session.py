"""Session settings and the shared storage folder used by writing jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Java never compiles longer methods; Spark then makes several short ones of a step.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC dates, AQE, dynamic partition overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); the
    session must name one, since a machine-local folder does not survive the
    loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
    return value


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """Star-schema folder for one input folder, inside the shared folder."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "wellspark", f"star-v2-{tag}")
