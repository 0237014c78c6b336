"""Near duplicates: a chosen-path join on the Jaccard similarity of word n-grams.

1. Texts with the same set of n-grams form a class; one of them stands for it.
2. Each class is drawn down to a row of minima (the least value of its n-grams under each of many hash functions).
   Two classes agree at a position with a probability equal to their similarity, so positions are sampled tokens.
3. A run splits all classes by a sampled token.  Buckets that are still large are split again by another one, and
   some tokens open a second path, which makes up for the pairs that a split parts.  Small buckets are compared
   by brute force.  Runs repeat until the expected recall at the threshold is reached.
4. Classes whose minima look alike are gathered into clusters, and inside a cluster all pairs are compared by their
   real n-grams.  No pair is written anywhere: a task returns a count of links and a representative per class.

A large cluster is cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.components import components
from wellspark.llm.storage import free_name, slices, written
from wellspark.llm.words import Texts, mix, window_hashes

POSITIONS = 64  #: minima of each class
BLOCK = 1024  #: classes that one task compares with each other
BRANCH = 4  #: every how many splits open a second path: 1/0.8 paths on average
_HASH_BITS = 50


def gram_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in one array, and where each text's begin (one more at the end).

    Words are compared in lower case.  A text with fewer than ``size`` words has one n-gram, all of its words.
    """
    found = Texts(texts, fold_case=True)
    words, of = found.word_hashes(), found.word_text()
    grams, first = window_hashes(words, of, size)
    owner = of[first]
    counts = found.word_counts()
    few = np.flatnonzero((counts > 0) & (counts < size))
    if len(few):
        whole = np.array([window_hashes(words[a:a + n], of[a:a + n], n)[0][0] + np.uint64(n) for a, n in
                          zip(found.word_bounds[few], counts[few])], np.uint64)
        grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, few])
    keys = np.unique((owner.astype(np.uint64) << np.uint64(_HASH_BITS)) | (grams >> np.uint64(64 - _HASH_BITS)))
    bounds = np.searchsorted(keys >> np.uint64(_HASH_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << _HASH_BITS) - 1), bounds


def minima(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, the least value of its n-grams under each of ``POSITIONS`` hash functions."""
    result = np.empty((len(starts), POSITIONS), np.int32)
    spread = mix(grams)
    for k, factor in enumerate(mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)):
        values = ((spread * factor) >> np.uint64(33)).astype(np.int32)
        result[:, k] = np.minimum.reduceat(values, starts)
    return result


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, the identity of its n-gram set (two hashes), the n-grams as 32-bit values, and their minima.

    Texts without a word have null instead.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, bounds = gram_sets(batch.column("text").to_pylist(), size)
            some = np.flatnonzero(np.diff(bounds))
            low = grams.astype(np.uint32).tobytes()
            columns: list = [[None] * batch.num_rows for _ in range(4)]
            if len(some):
                starts = bounds[some]
                sums = [np.add.reduceat(mix(grams + np.uint64(k)), starts).astype(np.int64) for k in (1, 2)]
                for i, at, a, b, row in zip(some, starts, *sums, minima(grams, starts)):
                    columns[0][i], columns[1][i] = a, b
                    columns[2][i], columns[3][i] = low[4 * at:4 * bounds[i + 1]], row
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                             ["doc_id", "set_a", "set_b", "grams", "minima"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {dict(docs.dtypes)['doc_id']}, set_a long, set_b long, grams binary, minima array<int>"
    ).withColumn("row", F.monotonically_increasing_id())


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of one ``task`` each, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("task").to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if held and held[-1].column("task")[-1].as_py() != keys[a]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def in_tasks(rows: DataFrame, group: str, n: str) -> DataFrame:
    """``rows`` with ``task`` and ``side``: groups of over ``BLOCK`` rows are cut into pairs of blocks.

    Rows of different sides, or all rows if there is one side only, are to be compared; each pair of rows of a
    group meets in one task.
    """
    blocks = F.ceil(F.col(n) / BLOCK).cast("int")
    return (rows.withColumn("block", F.pmod(F.xxhash64("row"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("side", (F.col("block") > F.col("other")).cast("int"))
            .withColumn("task", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .drop("block", "other"))


def to_compare(side: np.ndarray) -> np.ndarray:
    """Which pairs of a task's rows are its own to compare."""
    return side[:, None] != side if side.any() and not side.all() else ~np.eye(len(side), dtype=bool)


def roots(linked: np.ndarray) -> np.ndarray:
    """Least row number that each row is connected to, by a matrix of links."""
    names = np.arange(len(linked))
    while True:
        new = np.minimum(names, np.where(linked, names, len(names)).min(1))
        new = new[new]
        if (new == names).all():
            return names
        names = new


def alike(rows: DataFrame, least: float) -> DataFrame:
    """(a, b) from each row to one that it is connected to in its task by an estimated similarity of ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            row = group.column("row").to_numpy()
            if len(row) < 2:
                continue
            values = group.column("minima").combine_chunks().flatten().to_numpy().reshape(-1, POSITIONS)
            equal = np.zeros((len(row), len(row)), np.uint8)
            for k in range(POSITIONS):
                equal += values[:, k, None] == values[:, k]
            root = roots((equal >= least * POSITIONS) & to_compare(group.column("side").to_numpy()))
            found = root != np.arange(len(row))
            yield pa.RecordBatch.from_arrays([pa.array(row[found]), pa.array(row[root[found]])], ["a", "b"])

    return (rows.select("task", "side", "row", "minima").repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "a long, b long"))


def chosen_paths(classes: DataFrame, runs: int, depth: int) -> DataFrame:
    """(row, bucket, n): the small buckets that ``runs`` runs of splitting by sampled tokens end in.

    After ``depth`` splits a bucket counts as final even if it is large: its classes are alike.
    """
    def child(parent: Column, position: Column) -> Column:
        return F.xxhash64(parent, position, F.get("minima", position))

    def sampled(parent: Column, salt: int) -> Column:
        return F.pmod(F.xxhash64(parent, F.lit(salt)), F.lit(POSITIONS)).cast("int")

    few = classes.select("row", "minima")
    parent = F.col("run").cast("long")
    open_ = few.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs)))).select(
        "row", child(parent, sampled(parent, 0)).alias("bucket"))
    ends = None
    for level in range(1, depth + 1):
        sizes = open_.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        sized = written(open_.join(sizes, "bucket"), "buckets")
        final = sized if level == depth else sized.where(F.col("n") <= BLOCK)
        ends = final if ends is None else ends.unionByName(final)
        large = sized.where(F.col("n") > BLOCK)
        if level == depth or large.isEmpty():
            break
        bucket = F.col("bucket")
        second = F.when(F.pmod(F.xxhash64(bucket, F.lit(2)), F.lit(BRANCH)) == 0, child(bucket, sampled(bucket, 1)))
        open_ = (large.select("row", "bucket").join(few, "row")
                 .select("row", F.explode(F.array_compact(F.array(child(bucket, sampled(bucket, 0)), second)))
                         .alias("bucket")).distinct())
    return ends


def links(rows: DataFrame, threshold: float) -> DataFrame:
    """(row, root, n_links) of each task: linked documents, and the row it is connected to, by real n-grams."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            row, members = group.column("row").to_numpy(), group.column("members").to_numpy()
            sets = [np.frombuffer(x, np.uint32) for x in group.column("grams").to_pylist()]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = uses > 1
            number = np.cumsum(shared) - 1
            owner, keep = np.repeat(np.arange(len(sets)), sizes), shared[gram]
            owner, gram = owner[keep], number[gram[keep]]
            order = np.argsort(gram, kind="stable")
            owner, gram = owner[order], gram[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for start in range(0, int(shared.sum()), 4096):
                a, b = np.searchsorted(gram, [start, start + 4096])
                has = np.zeros((len(sets), 4096), np.float32)
                has[owner[a:b], gram[a:b] - start] = 1
                common += has @ has.T
            linked = (common >= threshold * (sizes[:, None] + sizes - common) - 1e-4)
            linked &= to_compare(group.column("side").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), pa.array(row[roots(linked)]), pa.array(linked @ members)], ["row", "root", "n_links"])

    return (rows.select("task", "side", "row", "members", "grams").repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "row long, root long, n_links long"))


def runs_for(recall: float, threshold: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met in a bucket with a probability of ``recall``."""
    once = threshold * (1 - 1 / BRANCH) + (1 - (1 - threshold) ** 2) / BRANCH
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold * once ** (depth - 1))))


def similar_documents(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999,
                      depth: int = 4) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Two documents are linked if their sets of ``words``-word n-grams have a Jaccard similarity of ``threshold`` or
    more.  n_links counts the linked documents, copies included; class_id is the least doc_id among all documents
    connected by links.  ``docs`` needs doc_id and text.  Null texts and texts without a word have no links and are
    classes of their own.  An empty table gives an empty result.
    """
    all_rows = written(sketches(docs, words), "sketches")
    some = all_rows.where("minima is not null")
    # Copies need not be compared: one row stands for all with the same set.
    classes = written(some.groupBy("set_a", "set_b").agg(
        F.min("row").alias("row"), F.count("*").alias("members"), F.min_by("minima", "row").alias("minima")), "classes")
    ends = chosen_paths(classes, runs_for(recall, threshold, depth), depth)
    # An estimate from 64 positions is off by 0.05; 3.6 times that loses one pair in some thousands at most.
    doubt = 3.6 * (threshold * (1 - threshold) / POSITIONS) ** 0.5
    gathered = in_tasks(ends, "bucket", "n").join(classes.select("row", "minima"), "row")
    clusters = components(alike(gathered, threshold - doubt))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    tasks = in_tasks(clusters.withColumnRenamed("node", "row").join(sizes, "component"), "component", "n")
    compared = written(links(tasks.join(classes.select("row", "members"), "row")
                             .join(some.select("row", "grams"), "row"), threshold), "links")
    groups = components(compared.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    known = (classes.select("set_a", "set_b", "row", "members").join(counts, "row", "left")
             .join(groups.withColumnRenamed("node", "row"), "row", "left")
             .select("set_a", "set_b", (F.coalesce("n_links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
                     F.coalesce("component", "row").alias("component")))
    placed = written(all_rows.select("doc_id", "row", "set_a", "set_b").join(known, ["set_a", "set_b"], "left")
                     .select("doc_id", F.coalesce("component", "row").alias("component"),
                             F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")), "similar")
    least = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(least, "component").select("doc_id", "class_id", "n_links")


def drop_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """One row of ``docs`` for each class of linked documents: one of the least doc_id, or of none if no row has any."""
    number = free_name(docs, "number")
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    # Ids may be null or repeated; with the row's number they are neither, and sort as they should.
    place = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col(number).alias("number"))
    found = similar_documents(rows.select(place.alias("doc_id"), "text"), threshold, words)
    dropped = found.where("doc_id != class_id").select(F.col("doc_id.number").alias(number))
    return rows.join(dropped, number, "left_anti").select(docs.columns)
