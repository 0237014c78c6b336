"""Packing of documents into training sequences by vector best fit.

Every document is tokenized and, if it is longer than a sequence, cut into full pieces with the shorter rest in
front.  A full piece is a sequence of its own.  The others are packed longest first: each goes to the open
sequence that can take it under every limit (tokens, documents, attention cost) and fits best by residual norm or
by weighted dot product.  A piece's cost is the square of its length, as attention within a document costs.

Spark deals the pieces into groups of a fixed size, which tasks pack independently, so a group costs the same at
any scale and wastes at most one sequence.  Only lengths are shuffled, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import slices, written
from wellspark.llm.tokenizing import ID_BYTES, encoder, tokenizer_file


@dataclass(frozen=True)
class Limits:
    """What one sequence holds: tokens, documents and attention cost (sum of squared piece lengths)."""

    tokens: int = 1024
    documents: int = 1024
    cost: int = 1024 * 1024


def pieces(docs: DataFrame, tokenizer: str, size: int, remembered: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each piece of at most ``size`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, of = [], []
            for at, ids in enumerate(encoder(tokenizer, remembered).encode(batch.column("text").to_pylist())):
                n, start = len(ids) // ID_BYTES, 0
                end = (n - 1) % size + 1
                for piece in range((n + size - 1) // size):
                    of.append(at)
                    rows.append((piece, start, end - start, zlib.crc32(ids[ID_BYTES * start:ID_BYTES * end])))
                    start, end = end, end + size
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(of)), *columns],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, limits: Limits, weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset in it for each piece length.

    ``rule`` "norm" takes the sequence whose weighted free room is smallest after the piece is in it, "dot" the
    one whose weighted free room points most in the direction of the piece's needs.
    """
    full = np.array([limits.tokens, limits.documents, limits.cost], float)
    weight = np.array(weights) / full ** 2
    needs = np.stack([lengths, np.ones_like(lengths), lengths ** 2], 1).astype(float)
    if (needs > full).any():
        raise ValueError("a piece exceeds the limits of an empty sequence")
    room = np.empty((len(lengths), 3))  # free room of the open sequences
    number = np.empty(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    least = needs.min(0) if len(lengths) else None
    opened = used = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = room[:opened] - needs[i]
        fits = np.flatnonzero((left >= 0).all(1))
        if len(fits):
            score = left[fits] ** 2 @ weight if rule == "norm" else -(room[fits] * needs[i] @ weight)
            at = fits[score.argmin()]
        else:
            at, opened, used = opened, opened + 1, used + 1
            room[at], number[at] = full, used - 1
        sequence[i], offset[i] = number[at], full[0] - room[at, 0]
        room[at] -= needs[i]
        if (room[at] < least).any():  # nothing fits any more: close it
            opened -= 1
            room[at], number[at] = room[opened], number[opened]
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(),
         weights: tuple[float, float, float] = (1.0, 1.0, 1.0), rule: str = "norm", group: int = 8192,
         remembered: int = 400_000) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset``; ``docs`` needs doc_id and text.

    ``remembered`` words keep their token ids in each worker process, about 230 bytes each: more of them save time, fewer
    leave memory to other work in the same processes.  ``group`` is the number of pieces packed together.  Null and empty texts are documents of the end id alone.
    Rows that share a doc_id are packed as separate documents.  An empty table gives an empty result.
    """
    cut = written(pieces(docs, tokenizer or tokenizer_file(), limits.tokens, remembered), "pieces")
    whole = F.col("length") == limits.tokens
    groups = max(1, -(-cut.where(~whole).count() // group))
    # Sequence ids: whole pieces count up from 0 below 2**62, packed groups have 2**32 ids each from there.
    alone = (cut.where(whole).withColumn("sequence_id", F.monotonically_increasing_id())
             .withColumn("offset", F.lit(0).cast("long")))
    dealt = cut.where(~whole).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "ids_crc32", "length"), F.lit(groups)).cast("long"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(np.int64), limits, weights, rule)
        return rows.assign(sequence_id=sequence + (1 << 62) + rows["part"].to_numpy(np.int64) * (1 << 32),
                           offset=offset)[names]

    names = alone.columns
    schema = ", ".join(f"{c} {kind}" for c, kind in alone.dtypes)
    return alone.unionByName(dealt.groupBy("part").applyInPandas(fill, schema))
