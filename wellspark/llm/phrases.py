"""Collocations: phrases whose words occur together far more often than apart, per language.

Phrases are counted by sorting: when pointers to all places of a text are sorted by the words that follow, the places of
a phrase lie together, and their number is its count.  A three-way quicksort over one word after another does so:
it splits the pointers into those with a smaller, an equal and a larger word, and sorts the equal ones by the next word.
A part with fewer pointers than a phrase needs is abandoned at once.

Before that the places are dealt to tasks by their leading words.  Only words that may be part of a phrase are sent: the
words are counted first, then pairs of frequent words, then runs of three in which both pairs are frequent.  Equal places
are combined before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.key_filter import in_bits, key_bits
from wellspark.llm.storage import slices, whole_groups, written
from wellspark.llm.words import Texts, mix

LONGEST = 4  #: words of a phrase
SORTED = 500_000  #: places that a task sorts at once
_BREAKS = ".,;:!?"
#: Reads A to Z as lower case, and signs that end a piece of text as line ends.
_AS = np.array([10 if chr(i) in _BREAKS else i + 32 if 65 <= i <= 90 else i for i in range(128)], np.uint32)
#: Phrases are told apart by 36 bits while only their frequent ones are sought, as shorter keys are sent faster.
_SHORT = np.uint64((1 << 36) - 1)
UNKNOWN = "und"


class Places:
    """The words of several texts: a key of each (its language is part of it), and the piece of text it is in."""

    def __init__(self, texts: list[str], langs: list[str]):
        self.found = found = Texts(texts, ascii_as=_AS)
        self.text = found.word_text()
        names, number = np.unique(np.array(langs, object), return_inverse=True)
        # Languages are told apart by the hash of their names, not by numbers that differ between tasks.
        own = np.array([int.from_bytes(blake2b(str(x).encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
        self.words = mix(found.word_hashes() ^ own[number][self.text])
        ends = (found.chars >= 10) & (found.chars <= 13)
        self.piece = np.cumsum(ends)[found.word_start]

    def grams(self, size: int) -> np.ndarray:
        """A key of the ``size`` words from each place on; without meaning at the last ``size`` - 1 places."""
        keys = self.words
        for step in range(1, size):
            keys = mix(keys * np.uint64(3) + np.roll(self.words, -step))
        return keys

    def possible(self, frequent: list[bytes]) -> np.ndarray:
        """Whether the next words may be a frequent phrase, one word longer than the last ``frequent`` ones."""
        size = len(frequent)
        if not size or not len(self.words):
            return np.ones(len(self.words), bool)
        known = in_bits(frequent[-1], self.grams(size))
        whole = np.zeros(len(known), bool)
        whole[:len(known) - size] = self.piece[size:] == self.piece[:-size]
        return known & np.roll(known, -1) & whole

    def strings(self, start: np.ndarray, count: np.ndarray) -> list[str]:
        """``count`` words from each ``start`` on, joined by one blank."""
        words, chars = self.found.word_start, self.found.chars
        stops = np.flatnonzero(~self.found.in_word)
        if not len(start):
            return []
        begin, end = words[start], stops[np.searchsorted(stops, words[start + count - 1])]
        text = np.where(chars == 9, 32, chars).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        found = [text[a:b] for a, b in zip(begin.tolist(), end.tolist())]
        return [" ".join(filter(None, x.split(" "))) if "  " in x else x for x in found]


def _frequent(docs: DataFrame, known: list[Broadcast], least: int) -> bytes:
    """Bits of the phrases that occur ``least`` times, one word longer than the last ``known`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [x.value for x in known]
        for batch in slices(batches):
            places = Places(batch.column("text").to_pylist(), batch.column("lang").to_pylist())
            keys = places.grams(len(bits) + 1)[places.possible(bits)] & _SHORT
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return key_bits(counts.where(F.col("n") >= least), F.col("key"))


def places(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, n): the places to sort, equal ones combined.

    Each place counts once by its first word, and once by its first two with up to two more; no words at all count every
    word.  Places are left out, or have fewer words, only where the others can't be part of a phrase that occurs ``least``
    times.
    """
    known: list[Broadcast] = []
    for _ in range(1, LONGEST):
        known.append(docs.sparkSession.sparkContext.broadcast(_frequent(docs, known, least)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [x.value for x in known]
        for batch in slices(batches):
            langs = batch.column("lang").to_pylist()
            x = Places(batch.column("text").to_pylist(), langs)
            size = np.zeros(len(x.words), np.int64)  # words from each place on that may be a phrase
            keys = x.words
            for length in range(1, LONGEST + 1):
                grams = x.grams(length)
                longer = (size == length - 1) & x.possible(bits[:length - 1])
                if length < LONGEST:
                    longer &= in_bits(bits[length - 1], grams)
                size[longer] = length
                keys = np.where(longer, grams, keys)
            single, pair = np.flatnonzero(size), np.flatnonzero(size > 1)
            start = np.concatenate([single, pair])
            count = np.concatenate([np.ones(len(single), np.int64), size[pair]])
            keys = np.concatenate([x.words[single], keys[pair]])
            _, some, n = np.unique(keys, return_index=True, return_counts=True)
            start, count = start[some], count[some]
            totals = np.bincount(x.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays(
                [pa.array([*(langs[i] for i in x.text[start].tolist()), *langs], pa.string()),
                 pa.array([*x.strings(start, count), *[""] * len(langs)], pa.string()),
                 pa.array(np.concatenate([n, totals]))], ["lang", "words", "n"])

    return docs.mapInArrow(rows, "lang string, words string, n long").groupBy("lang", "words").agg(F.sum("n").alias("n"))


def equal_parts(words: np.ndarray, n: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(row, depth, count) of all prefixes of the rows of ``words`` whose ``n`` add up to ``least`` or more.

    Multikey quicksort: ``depth`` words of ``row`` are the prefix.  Negative words are missing ones.
    """
    found = []
    parts = [(np.arange(len(n)), 0)]
    while parts:
        rows, depth = parts.pop()
        if n[rows].sum() < least:
            continue
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        equal = rows[column == pivot]
        parts += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        count = int(n[equal].sum())
        if pivot >= 0 and count >= least:
            found.append((int(equal[0]), depth + 1, count))
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))
    return found


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, f): all phrases of up to four words that occur ``least`` times or more in a language.

    The empty phrase stands for all words, however few.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "route", SORTED):
            group = group.combine_chunks()
            lead = pc.binary_join_element_wise(group.column("lang"), group.column("lead"), "\n")
            rest = pc.split_pattern(group.column("rest"), " ")
            columns = [lead, *(pc.list_element(pc.list_slice(rest, 0, LONGEST - 2, return_fixed_size_list=True), i)
                               for i in range(LONGEST - 2))]
            codes = np.stack([pc.fill_null(pc.if_else(pc.equal(x, ""), None, x).combine_chunks().dictionary_encode().indices, -1)
                              .to_numpy(zero_copy_only=False) for x in columns], axis=1)
            n = group.column("n").to_numpy()
            parts = equal_parts(codes, n, least)
            lang, lead, rest = (group.column(c).take([row for row, _, _ in parts]).to_pylist() for c in ("lang", "lead", "rest"))
            phrases = [" ".join([a, *b.split(" ")[:depth - 1]]) for a, b, (_, depth, _) in zip(lead, rest, parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(phrases, pa.string()), pa.array([x for *_, x in parts], pa.int64())],
                ["lang", "phrase", "f"])

    found = written(places(docs, least), "places")
    sums = found.where("words = ''").select("lang", F.lit("").alias("phrase"), F.col("n").alias("f"))
    lead = F.substring_index("words", " ", 2)
    dealt = found.where("words != ''").select(
        F.xxhash64("lang", lead).alias("route"), "lang", lead.alias("lead"),
        F.substring("words", F.char_length(lead) + 2, F.char_length("words")).alias("rest"), "n")
    return sums.unionByName(dealt.repartition("route").sortWithinPartitions("route")
                            .mapInArrow(count, "lang string, phrase string, f long"))


def _exact(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank (from 1), phrase, a, l, r, n and score.

    Words are runs of characters other than blanks, tabs, line ends and ``.,;:!?``, with A to Z in lower case; phrases have
    two to four of them and don't cross a line end or sign.  A phrase that occurs ``a`` times is cut in two where
    2,000,000 * a / (l + r), rounded down, is least; l and r count the parts, n all words of the language.  A phrase goes if
    a longer one contains it and occurs at least 0.8 times as often.  Equal scores go by ``a``, then by phrase.  ``docs``
    needs text and lang; null texts have no words, a null lang counts as ``und``.  An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    counts = written(frequent_phrases(docs, least), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))

    def part(start: Column | int, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)").alias("score")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")))
    # Every shorter phrase inside a longer one, with the count of the most frequent such one.
    inner = phrases.where(size > 2).withColumn("size", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    part_of = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * 80
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(part_of, F.lit(False)))
    # The best of each block of a language first, so that no task sorts all its phrases.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    blocks = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(blocks)).where(F.col("rank") <= top)
    order = Window.partitionBy("lang").orderBy(*order)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                    F.col("cut.score").cast("long").alias("score")))
