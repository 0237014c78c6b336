"""Written intermediate tables in the cluster's shared folder.

A frame that several reports read (the resolved fact) is written once as
Parquet under the shared folder and read back.  This cuts the lineage (a lost
executor re-reads files instead of re-parsing the raw text) and stops filters
of later reports from being pushed into the raw-text parsing.  The folder name
carries a fingerprint of the inputs (paths, sizes, modification times), so a
changed input gives a new table and an unchanged one is reused.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.session import shared_dir

# Bumped whenever the layout or meaning of a written intermediate changes.
FORMAT_VERSION = "3"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of every file under ``paths`` with its size and modification time; Spark lists them and reads no content."""
    h = hashlib.sha1(FORMAT_VERSION.encode())
    for path in sorted(paths):
        h.update(path.encode())
        if not exists(spark, path):
            h.update(b"<missing>")
            continue
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        # The order of the files doesn't matter.
        found = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
            F.count("file"), F.bit_xor("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
        h.update(repr(tuple(map(str, found))).encode())
    return h.hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _hadoop_fs(spark, src)
    jvm = spark.sparkContext._jvm
    return fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst))


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                 partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` for these inputs, writing it first if it is not there yet.

    The table is written to a unique temporary folder and renamed into place, so
    a reader never sees a half-written table and a rerun after a stop simply
    writes it again.
    """
    path = os.path.join(shared_dir(spark), "wellspark", "tables", f"{name}-{input_fingerprint(spark, inputs)}")
    if not exists(spark, path):
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        writer = build().write.mode("overwrite").options(**options or {})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(tmp)
        if not rename(spark, tmp, path):
            if not exists(spark, path):
                raise RuntimeError(f"could not publish {path}")
            fs, p = _hadoop_fs(spark, tmp)
            fs.delete(p, True)  # another run published the same table first
    return spark.read.parquet(path)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote in the same run (staging output)."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
