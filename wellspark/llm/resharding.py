"""Resharding: bring the shards of a corpus to new capacities while moving as few bytes as possible.

A minimum-cost flow from the old shards' sizes to the new shards' capacities says how many bytes go where; bytes
that stay cost nothing.  The documents of each old shard are put in order, in blocks whose sizes are added up, and
the flow cuts that order into ranges: the first range stays, each of the others moves to one new shard.  As a
range ends at a whole document, a second, far smaller flow evens out the rest with the shortest texts.
Only files of shards that gave or took documents are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import free_name, running_total, scratch, written


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: Sequence[Sequence[float]]) -> list[list[int]]:
    """Amounts from each supply to each capacity, at the least total cost, by successive cheapest paths.

    ``cost[i][j]`` is the price of one unit from i to j.  The capacities must hold all supplies.
    """
    n, m = len(supply), len(capacity)
    if sum(supply) > sum(capacity):
        raise ValueError("the new shards are too small for the documents")
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    while any(left):
        price = [0.0 if x else float("inf") for x in left] + [float("inf")] * m
        came = [-1] * (n + m)
        for _ in range(n + m):  # Bellman-Ford over forward edges and the ways back
            changed = False
            for i in range(n):
                for j in range(m):
                    if price[i] + cost[i][j] < price[n + j] - 1e-12:
                        price[n + j], came[n + j], changed = price[i] + cost[i][j], i, True
                    if flow[i][j] and price[n + j] - cost[i][j] < price[i] - 1e-12:
                        price[i], came[i], changed = price[n + j] - cost[i][j], n + j, True
            if not changed:
                break
        at = min((n + j for j in range(m) if room[j]), key=price.__getitem__)
        path = [at]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        amount = min([left[path[-1]], room[at - n], *(flow[b][a - n] for a, b in zip(path[1:], path) if b < n)])
        left[path[-1]] -= amount
        room[at - n] -= amount
        for to, source in zip(path, path[1:]):
            if source < n:
                flow[source][to - n] += amount
            else:
                flow[to][source - n] -= amount
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    """``total`` in ``shards`` parts at most one apart."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def _move(rows: DataFrame, shard: str, size: str, order: list[Column], block: Column, capacity: list[int] | None,
          shards: int, cost: Sequence[Sequence[float]] | None) -> DataFrame:
    """``rows`` with ``shard`` set anew: a flow by the shards' present sizes, then ranges of each shard's order."""
    start, part = free_name(rows, "range_start"), free_name(rows, "range_block")
    sizes = {r[0]: r[1] for r in rows.groupBy(shard).agg(F.sum(size)).collect()}  # one row per shard
    names = sorted({*sizes, *range(shards)})
    supply = [sizes.get(x, 0) for x in names]
    prices = cost or [[0.0 if x == j else 1.0 for j in range(shards)] for x in names]
    flow = cheapest_flow(supply, capacity or even_capacities(sum(supply), shards), prices)
    middle = F.col(start) + F.col(size) / 2
    new = F.col(shard)
    for name, row in zip(names, flow):
        stays = row[name] if name < shards else 0
        edge, target = stays, F.when(middle <= stays, F.lit(name))
        for j, amount in enumerate(row):
            if amount and j != name:
                edge += amount
                target = target.when(middle <= edge, F.lit(j))
        if edge > stays:
            new = F.when(F.col(shard) == name, F.coalesce(target, F.lit(name))).otherwise(new)
    placed = running_total(rows.withColumn(part, block), [shard], part, order, F.col(size), start)
    return placed.withColumn(shard, new.cast("int")).select(*rows.columns)


def reshard(docs: DataFrame, old_shard: Column, shards: int = 16, capacity: list[int] | None = None,
            cost: Sequence[Sequence[float]] | None = None, blocks: int = 256, key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, ``key`` if that is another column, size, text_crc32, old_shard, shard and slot (its place in the new shard).

    ``docs`` needs doc_id and text; a document's size is its UTF-8 bytes plus 1, null texts counting as empty.
    ``old_shard`` is an integer from 0; ``capacity`` gives the new shards' bytes, equal by default, and ``cost``
    the price of a byte from each old to each new shard, 1 unless it stays.  Equal shards end up about as near to
    each other as the shortest texts are long.  ``key`` is for ``rewrite`` to find the rows by.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = list(dict.fromkeys(["doc_id", key]))
    rows = docs.select(*keys, (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), old_shard.cast("int").alias("old_shard"))
    rows = written(rows.withColumn("shard", F.col("old_shard")), "shards")
    mixed = F.xxhash64("doc_id", "text_crc32")
    spread = F.pmod(F.shiftright(mixed, 40), F.lit(blocks))
    by_hash = [mixed, *map(F.col, keys)]
    if not rows.isEmpty():
        rows = written(_move(rows, "shard", "size", by_hash, spread, capacity, shards, cost), "shards")
        # Longest texts first, in blocks of like size, so that the shortest are in the ranges that move.
        short = spread - F.floor(F.log2("size") * 16) * blocks
        tail = [F.desc("size"), *by_hash]
        rows = written(_move(rows, "shard", "size", tail, short, capacity, shards, None), "shards")
    placed = running_total(rows.withColumn("block", spread), ["shard"], "block", by_hash, F.lit(1), "slot")
    return placed.select(*keys, "size", "text_crc32", "old_shard", "shard", "slot")


def rewrite(docs: DataFrame, plan: DataFrame, path: str, key: str = "doc_id", whole: bool = False) -> list[int]:
    """Write the texts of all shards that ``plan`` changes to ``path``/shard=N; returns their numbers.

    The other shards' files stay as they are; ``whole`` writes all shards, for documents that have no files by shard
    yet.  ``key`` must be unique and not null; if it isn't doc_id, the files leave it out.  The texts are shuffled once:
    each task writes its rows of every shard, in the order of their slots.
    """
    moved = plan.where(F.lit(whole) | (F.col("shard") != F.col("old_shard")))
    moved = moved.select(F.explode(F.array("shard", "old_shard")).alias("shard"))
    touched = sorted(r[0] for r in moved.distinct().collect())  # at most the number of shards
    kept = plan.where(F.col("shard").isin(touched)).select(key, "shard", "slot")
    rows = docs.drop("shard", "slot").join(kept, key)
    columns = [c for c in rows.columns if c == "doc_id" or c != key]
    rows.sortWithinPartitions("shard", "slot").select(columns).write.partitionBy("shard").parquet(path)
    return touched


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that is different in every row and stays the same whenever it is computed.

    That is the row's place in its Parquet file.  Other tables are written with row numbers first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        rows = docs.select("*", place.alias(name))
        rows.schema
    except AnalysisException:
        return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")
    return rows


def resharded(docs: DataFrame, old_shard: Column, shards: int = 16, capacity: list[int] | None = None,
              cost: Sequence[Sequence[float]] | None = None) -> DataFrame:
    """``docs`` written to new shards and read back from their files, with shard and slot; see ``reshard``.

    Every row arrives once, also where doc_id is null or repeated.
    """
    key = free_name(docs, "row")
    rows = numbered(docs, key)
    path = scratch(docs.sparkSession, "resharded")
    rewrite(rows, reshard(rows, old_shard, shards, capacity, cost, key=key), path, key, whole=True)
    fields = docs.drop("shard", "slot").schema.add("slot", "long").add("shard", "integer")
    return docs.sparkSession.read.schema(fields).parquet(path)
