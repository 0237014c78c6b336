"""Exact deduplication that no group of copies can slow down, in DataFrame operations only.

Texts are equal when they are the same after lower-casing the letters A to Z.  Copies are combined in three steps:
each task combines its own rows, then the winners of a text are merged per salt, then the few salt winners
globally.  Every step groups by digest and by the whole text, so two texts with the same digest are never taken
for copies.  After that a digest identifies its text (the rare exceptions carry their text along), and each
document finds its group by the digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import free_name, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with A to Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster, and the same where every character is ASCII.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def copies(docs: DataFrame, salts: int = 32, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``docs`` needs doc_id and text.  The largest doc_id of a group stays; rows that share it all count as kept.
    A null doc_id stays only where its whole group has none.  An empty table gives an empty result.
    """
    rows = (docs.select("doc_id", normalised(F.col("text")).alias("text"))
            .withColumn("digest", digest(F.col("text"))))
    salt = F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")
    by_text = (rows.groupBy("digest", "text", salt).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
               .groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    groups = written(by_text.groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")),
        "copies")
    clashes = groups.where("texts > 1").select("digest")
    found = rows.select("doc_id", "digest", sha256(F.col("text")).alias("sha")).join(
        groups.where("texts = 1").drop("texts"), "digest")
    if not clashes.isEmpty():  # different texts under one digest: their documents are matched by text
        few = rows.join(clashes, "digest", "left_semi")
        own = by_text.join(clashes, "digest", "left_semi")
        found = found.unionByName(few.join(own, ["digest", "text"]).select(
            "doc_id", "digest", sha256(F.col("text")).alias("sha"), "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text: the one of the largest doc_id, or any one of several that share it.

    Each task combines its own rows first, so a text costs no more than one row a task, however often it occurs.
    """
    text, digest, row = (free_name(docs, x) for x in ("same_text", "digest", "row"))
    same = normalised(F.col("text"))
    # The digest comes first, as it is quick to compare.
    kept = docs.groupBy(sha256(same).alias(digest), same.alias(text)).agg(
        F.max_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias(row))
    return kept.select(f"{row}.*")
