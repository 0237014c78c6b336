"""The corpus operators over the table ``documents`` of an input folder, with production settings."""

from __future__ import annotations

import os
import secrets as secrets_of

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm import (exact_dedup, jaccard_join, mixing, packing, perplexity, phrases, repeats, resharding,
                           secret_scan, spelling, surrogates, token_store, toxicity)

#: One large crawl beside curated sources: the crawl gives 30 % of the tokens, English 60 % of each domain.
MIXTURE = mixing.Mixture(
    weights={"domain": {"crawl": 0.3, "curated": 0.7}, "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}},
    domains={"src0": "crawl"}, domain="curated", other=0.05)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def perplexity_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics, perplexity and verdict of every document."""
    return perplexity.perplexity_filter(documents(spark, source_dir))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_dedup.copies(documents(spark, source_dir))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the target mixture uses each document."""
    rows = mixing.mix(documents(spark, source_dir), MIXTURE)
    return rows.select("doc_id", F.col("mix_domain").alias("domain"), "lang", "source",
                       F.col("mix_tokens").alias("tokens"), F.col("mix_copies").alias("copies"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: the place of every piece of every document."""
    return packing.pack(documents(spark, source_dir), remembered=1_400_000)


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenize every document to ORC files and read the index of token ids back from them."""
    return token_store.stored_tokens(documents(spark, source_dir))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of passwords, keys and other random strings in every document."""
    return secret_scan.find_secrets(documents(spark, source_dir))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near copies of every document, and how many documents it is linked to."""
    return jaccard_join.similar_documents(documents(spark, source_dir))


def even_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move a corpus from 12 shards, one or more sources in each, to 16 of equal size; as read from the new files."""
    old_shard = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(12)).cast("int")
    text = F.coalesce("text", F.lit(""))
    return resharding.resharded(documents(spark, source_dir), old_shard, shards=16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        old_shard.alias("old_shard"))


def without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text of every document with surrogates for personal data.

    CORPUS_SURROGATE_KEY holds the secret key.  Without it every call draws one of its own, so that the surrogates of two
    calls differ and nobody can match values to them.
    """
    docs = documents(spark, source_dir).select("doc_id", "text")
    return surrogates.replace_personal_data(docs, os.environ.get("CORPUS_SURROGATE_KEY") or secrets_of.token_hex(32))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, source_dir)
    return toxicity.score_toxicity(docs, toxicity.fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every word of seven letters or more that occurs twice, and the frequent word that it may be a misspelling of."""
    return spelling.spelling_variants(documents(spark, source_dir))


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occurred before."""
    kept = repeats.drop_repeats(documents(spark, source_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(documents(spark, source_dir))
