"""Token ids of a corpus in ORC files, in ascending order of document id.

ORC stores the ids with integer run-length encoding, in stripes that readers can take separately.  Row indexes and
Bloom filters on doc_id let a reader skip every part of a file that can't hold the document it looks for.
Texts are sorted before they are tokenized, so the shuffle moves compressed text and not the larger ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspark.llm.storage import scratch, slices, written
from wellspark.llm.tokenizing import ID_BYTES, encoder, tokenizer_file

ORC_OPTIONS = {
    "compression": "none",  # ids are packed by run-length encoding already; more costs much time and saves little
    "orc.stripe.size": str(64 * 1024 * 1024),
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write doc_id and ids (array of int) of every document to ORC files below ``path``.

    The files' names and the rows in them are in ascending order of doc_id, nulls first.  Null texts count as
    empty; each document ends with the end id.
    """
    file = tokenizer or tokenizer_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encoder(file).encode(batch.column("text").to_pylist())
            ends = pa.array([0, *map(len, ids)], pa.int64())
            offsets = pa.compute.cast(pa.compute.divide(pa.compute.cumulative_sum(ends), ID_BYTES), pa.int32())
            values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values)],
                                             ["doc_id", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, f"doc_id {kind}, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and ids of the documents stored below ``path``; filters on doc_id skip stripes."""
    return spark.read.orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, all taken from the stored ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets, data = ids.offsets.to_pylist(), memoryview(ids.values.buffers()[1] or b"")
            shift = ids.values.offset
            sums = [zlib.crc32(data[ID_BYTES * (a + shift):ID_BYTES * (b + shift)]) for a, b in zip(offsets, offsets[1:])]
            lengths = [b - a for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["file", "doc_id", "n_tokens", "ids_crc32"])

    stored = read_tokens(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
    kind = dict(stored.dtypes)["doc_id"]
    rows = written(stored.mapInArrow(digest, f"file string, doc_id {kind}, n_tokens long, ids_crc32 long"), "index")
    # One row per file, by the number in its name, which has more than five digits in large tables.
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")))
    inside = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("start") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"))


def stored_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Store ``docs`` below the shared folder and return the index read back from the files."""
    path = scratch(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer)
    return token_index(docs.sparkSession, path)
