"""Helpers shared by the corpus operators: written intermediates, free column names, ordered running totals."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspark.session import shared_dir

#: UTF-8 bytes of text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 2_000_000


def scratch(spark: SparkSession, name: str) -> str:
    """A new path below the cluster's shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/wellspark/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: lost executors re-read files, not the lineage."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``SLICE_BYTES`` of text; nulls become empty texts."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        filled = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, text, filled)
        total = pc.cumulative_sum(pc.cast(pc.binary_length(filled), pa.int64())).to_numpy(zero_copy_only=False)
        start, before = 0, 0
        while start < len(total):
            end = max(start + 1, int(total.searchsorted(before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start, before = end, total[end - 1]


def running_total(df: DataFrame, group: list[str], block: str, order: list[Column], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group, by (``block``, ``order``).

    ``block`` cuts a group into parts that one task can sort, so a group may hold any share of all rows:
    rows are summed per block first, only those sums are accumulated over the whole group, and the running
    total inside a block starts from there.  Group and block columns must not be null.
    """
    keys = [*group, block]
    before = free_name(df, f"{name}_before")
    sums = df.groupBy(*keys).agg(F.sum(value).alias(before))
    over = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn(before, F.coalesce(F.sum(before).over(over), F.lit(0)))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, keys)
            .withColumn(name, F.col(name) + F.col(before))
            .drop(before))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows or more (the last may have fewer), cut only where ``key`` changes.

    The batches must be sorted by ``key``, which is never null.
    """
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if n >= rows:
            other = pc.index(pc.equal(batch.column(key), held[-1].column(key)[-1]), False).as_py()
            if other >= 0:
                yield pa.Table.from_batches([*held, batch.slice(0, other)])
                batch, held, n = batch.slice(other), [], 0
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
