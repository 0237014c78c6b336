"""Substring deduplication: passages of ``WINDOW`` words or more that occurred before, found in suffix trees.

A suffix tree over all texts fits nowhere, so it is cut by prefixes, and each task builds the subtrees of some.

1. Not every suffix is needed.  Of the suffixes that start inside a window, the one whose first words have the least
   hash is the window's sampled suffix; equal windows choose equal ones.
2. The first words of the sampled suffixes are counted.  One that occurs once is a leaf near the root and is left out.
   One that very many suffixes share is too large a subtree, and its windows are dealt by their whole length instead.
3. A suffix travels with the words around it that its windows cover.  Each task first combines equal ones of its own.
4. In a task the subtrees grow level by level, each level twice as deep.  Nodes with a single leaf are left out; those
   that reach the depth of a window are repeats.  Windows behind one node are equal, and all but the first are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.key_filter import in_bits, key_bits
from wellspark.llm.storage import free_name, slices, whole_groups
from wellspark.llm.words import Texts, window_hashes

WINDOW = 20  #: words
PREFIX = 5  #: words by which sampled suffixes are dealt
LARGEST = 100_000  #: suffixes that one prefix may bring into a task
HELD = 100_000  #: distinct suffixes that a task holds to combine equal ones
WORDS = 2_000_000  #: words in the subtrees that a task grows at once


def least_of(values: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` values, the place of the least one (of equal ones the first)."""
    place, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        one, two = place[:-step], place[step:]
        place, width = np.where(values[two] < values[one], two, one), width + step
    return place


class Suffixes:
    """Sampled suffixes of several texts: each stands for the ``count`` windows from word ``start`` on."""

    def __init__(self, texts: list[str], window: int):
        found = Texts(texts)
        self.words, text = found.word_hashes(), found.word_text()
        self.bounds = found.word_bounds
        none = np.zeros(0, np.int64)
        self.start, self.count, self.text, self.key = none, none, none, none.astype(np.uint64)
        if len(self.words) < window:
            return
        prefixes = np.zeros(len(self.words) - PREFIX + 1, np.uint64)
        some, first = window_hashes(self.words, text, PREFIX)
        prefixes[first] = some
        chosen = least_of(prefixes, window - PREFIX + 1)
        windows = np.flatnonzero(text[:len(chosen)] == text[window - 1:])
        if not len(windows):
            return
        new = np.ones(len(windows), bool)
        new[1:] = (chosen[windows[1:]] != chosen[windows[:-1]]) | (text[windows[1:]] != text[windows[:-1]])
        edge = np.flatnonzero(new)
        self.start, self.count = windows[edge], np.diff(np.append(edge, len(windows)))
        self.text, self.key = text[self.start], prefixes[chosen[self.start]]

    def keep(self, which: np.ndarray) -> None:
        self.start, self.count, self.text, self.key = (x[which] for x in (self.start, self.count, self.text, self.key))

    def split(self, which: np.ndarray, window: int) -> None:
        """Give each window of the suffixes ``which`` a suffix of its own, with the whole window as its prefix."""
        if not which.any():
            return
        times = np.where(which, self.count, 1)
        at = np.repeat(np.arange(len(times)), times)
        place = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        single = which[at]
        self.start = self.start[at] + place
        self.count, self.text, self.key = np.where(single, 1, self.count[at]), self.text[at], self.key[at]
        whole, first = window_hashes(self.words, np.zeros(len(self.words), np.int8), window)
        self.key[single] = whole[self.start[single]]  # windows of more than one text aren't asked for


def prefix_counts(docs: DataFrame, window: int) -> DataFrame:
    """(key, n): how many sampled suffixes begin with each prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, n = np.unique(Suffixes(batch.column("text").to_pylist(), window).key, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def first_of_equal(docs: DataFrame, window: int, repeated: bytes, frequent: bytes) -> DataFrame:
    """Sampled suffixes with a repeated prefix, and the words around them; of equal ones in a task only the first.

    The others are known to be repeats: their rows have no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast((repeated, frequent))
    ids, most = dict(docs.dtypes)["doc_id"], HELD

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = sent.value
        held: dict[bytes, tuple] = {}
        known: list[tuple] = []

        def repeat(place: tuple) -> None:
            """Note a known repeat: joined to the one before it if they touch, and dealt by its text."""
            _, doc, start, count = place
            if known and known[-1][1] == doc and known[-1][2] + known[-1][3] == start:
                start, count = known[-1][2], known.pop()[3] + count
            known.append((doc[2], doc, start, count))

        def rows() -> pa.RecordBatch:
            every = [(*place, words) for words, place in held.items()] + [(*place, None) for place in known]
            keys, docs, starts, counts, words = zip(*every) if every else [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([x[1] for x in docs], kind), pa.array([x[2] for x in docs], pa.int64()),
                 pa.array(starts, pa.int32()), pa.array(counts, pa.int32()), pa.array(words, pa.binary())],
                ["key", "doc_id", "digest", "start", "windows", "words"])

        kind = pa.null()
        for batch in slices(batches):
            kind = batch.schema.field("doc_id").type
            found = Suffixes(batch.column("text").to_pylist(), window)
            found.keep(in_bits(repeated, found.key))
            found.split(in_bits(frequent, found.key), window)
            order = [(x is None, x, y) for x, y in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "digest")))]
            end = found.start + found.count + window - 1
            for i, a, b, key, start, count in zip(
                    found.text.tolist(), found.start.tolist(), end.tolist(), found.key.view(np.int64).tolist(),
                    (found.start - found.bounds[found.text]).tolist(), found.count.tolist()):
                words, now = found.words[a:b].tobytes(), (key, order[i], start, count)
                other = held.setdefault(words, now)
                if other < now:
                    repeat(now)
                elif now < other:
                    repeat(other)
                    held[words] = now
            if len(held) + len(known) > most:
                yield rows()
                held.clear()
                known.clear()
        if held or known:
            yield rows()

    return docs.select("doc_id", "digest", "text").mapInArrow(
        suffixes, f"key long, doc_id {ids}, digest long, start int, windows int, words binary")


def repeated_windows(words: np.ndarray, group: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Node at the depth of a window that each suffix in ``starts`` belongs to; -1 for suffixes that are alone.

    ``group`` tells apart the subtrees, and each suffix has ``window`` words at least.
    """
    levels, depth = [np.unique(words, return_inverse=True)[1]], 1  # nodes of 1, 2, 4, ... words of every suffix
    while 2 * depth <= window:
        pairs = levels[-1][:-depth] * len(words) + levels[-1][depth:]
        levels.append(np.unique(pairs, return_inverse=True)[1])
        depth *= 2
    live, own = np.arange(len(starts)), np.unique(group, return_inverse=True)[1]
    covered = 0
    for level in range(len(levels) - 1, -1, -1):
        while covered + (1 << level) <= window and len(live):
            names = levels[level][starts[live] + covered]
            _, own, leaves = np.unique(own * len(words) + names, return_inverse=True, return_counts=True)
            live, own = live[leaves[own] > 1], own[leaves[own] > 1]
            covered += 1 << level
    result = np.full(len(starts), -1)
    result[live] = own
    return result


def subtrees(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, digest, start, windows) of the windows that occurred before, from suffixes sorted by key and place."""
    names = ["doc_id", "digest", "start", "windows"]
    for table in whole_groups(batches, "key", WORDS // (window + 8)):
        table = table.combine_chunks()
        told = table.column("words").is_null().to_numpy()
        yield from table.filter(pa.array(told)).select(names).to_batches()
        table = table.filter(pa.array(~told))
        if not table.num_rows:
            continue
        key, start, count = (table.column(c).to_numpy() for c in ("key", "start", "windows"))
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint64)
        first = np.cumsum(count + window - 1) - (count + window - 1)
        of = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        node = repeated_windows(words, key[of], first[of] + place, window)
        some = np.flatnonzero(node >= 0)
        of, place, node = of[some], place[some], node[some]
        # Rows of one document given twice are at the same place, so neither is before the other.
        digest = table.column("digest").to_numpy()
        ids = table.column("doc_id").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        new = np.ones(len(count), bool)
        new[1:] = (np.diff(key) != 0) | (np.diff(ids) != 0) | (np.diff(digest) != 0)
        at = (np.cumsum(new)[of] << 32) + start[of] + place
        order = np.lexsort([at, node])
        of, place, node, at = of[order], place[order], node[order], at[order]
        head = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else np.zeros(0, np.int64)
        later = at > np.repeat(at[head], np.diff(np.append(head, len(node))))
        of, place = of[later], place[later]
        order = np.lexsort([place, of])  # windows that follow one another make one row
        of, place = of[order], place[order]
        edge = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))
        count = np.diff(np.append(edge, len(of)))
        of, place = of[edge], place[edge]
        rows = table.select(["doc_id", "digest"]).take(pa.array(of)).combine_chunks()
        begin, count = (pa.array(x.astype(np.int32)) for x in (start[of] + place, count))
        yield from pa.table([*rows.columns, begin, count], names=names).to_batches()


def digest_of(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, digest, start, windows): windows that occurred before, ``windows`` of them from word ``start`` on.

    A window is ``window`` consecutive words of one text; it occurred before if the same words start earlier in the same
    document, or in one with a smaller doc_id (null counts as the largest; texts that share an id go by ``digest``, the
    hash of the text).  A document given twice counts once.  ``docs`` needs doc_id and text.
    """
    rows = docs.select("doc_id", digest_of(F.col("text")).alias("digest"), "text")
    counts = prefix_counts(rows, window).where("n > 1").persist()
    bits = [key_bits(counts.where(F.col("n") > least), F.col("key")) for least in (1, LARGEST)]
    counts.unpersist()
    order = [F.asc("key"), F.asc_nulls_last("doc_id"), F.asc("digest"), F.asc("start")]
    kind = dict(docs.dtypes)["doc_id"]
    return (first_of_equal(rows, window, *bits).repartition("key").sortWithinPartitions(*order)
            .mapInArrow(lambda batches: subtrees(batches, window), f"doc_id {kind}, digest long, start int, windows int"))


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words that a repeated window covers: ``text`` holds the kept words, joined by one blank.

    Adds n_words (before) and n_removed.  The columns of ``docs`` stay, save for clashing ones of these names.  Null texts
    become empty.  An empty table gives an empty result.  See ``repeats``.
    """
    docs = docs.drop("n_words", "n_removed")
    digest, same_id, spans = (free_name(docs, x) for x in ("digest", "same_id", "spans"))
    found = repeats(docs, window).groupBy("doc_id", "digest").agg(
        F.collect_list(F.struct("start", "windows")).alias(spans))
    found = found.withColumnsRenamed({"doc_id": same_id, "digest": digest})
    joined = docs.join(found, (digest_of(docs.text) == found[digest]) & docs.doc_id.eqNullSafe(found[same_id]), "left")
    fields = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, totals, removed = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column(spans)):
                words = text.encode("utf-8", "surrogatepass").split()  # at blanks, tabs and line ends
                totals.append(len(words))
                if ranges.is_valid:
                    start, count = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + count + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            at = batch.schema.get_field_index("text")
            columns = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(fields) - 2)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                                             fields.names)

    return joined.select(*(docs[c] for c in docs.columns), spans).mapInArrow(kept, fields)
