"""From raw documents to training sequences: each stage works on what the one before it kept.

The stages drop toxic documents, exact copies and near copies, mix the sources to their target weights, and pack the
result.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.llm import exact_dedup, jaccard_join, mixing, packing, queries, toxicity
from wellspark.llm.storage import scratch


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def without_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return jaccard_join.drop_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixing.mixed(docs, queries.MIXTURE)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``source_dir``; each result is written before the next begins."""
    docs = queries.documents(spark, source_dir)
    for name, stage in STAGES:
        path = scratch(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
