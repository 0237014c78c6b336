"""Spelling variants: words that differ from a far more frequent one by a single letter.

The vocabulary is a minimised acceptor: states that the same endings follow are one state.  Composing it with a
transducer that makes one edit, and with the acceptor again, gives a machine whose accepted paths are the pairs of
near words.  The words are dealt to tasks by the letters that a pair must share, before and after the stretch in which
it may differ, so each task composes only the machine behind one set of initial states.  A stretch that too many words
share is halved again, down to a single letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.exact_dedup import normalised
from wellspark.llm.storage import whole_groups, written
from wellspark.llm.words import mix

LETTERS = "A-Za-zÀ-ÿ"
LARGEST = 100_000  #: words that one set of shared letters may bring into a task; more are dealt by more letters
HELD = 300_000  #: words counted or compared at once in a task
_END = np.uint64(0x243F6A8885A308D3)


def word_counts(docs: DataFrame, least_length: int = 7, slip: int = 31) -> DataFrame:
    """(word, n) of all runs of letters with ``least_length`` letters or more, A to Z in lower case.

    One in ``slip`` distinct words of a document loses a letter first, chosen by a checksum of doc_id and word: a
    repeatable stand-in for typing errors.  0 leaves all words as they are.  A null doc_id counts as an empty one.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                start = crc32(f"{doc}:".encode())
                for word, n in Counter(runs.findall(text)).items():
                    if slip:
                        check = crc32(word.encode(), start)
                        if check % slip == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1:]
                            if len(word) < least_length:
                                continue
                    total[word] += n
                if len(total) > HELD:
                    yield rows()
                    total.clear()
        yield rows()

    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return (docs.select(doc_id.alias("id"), normalised(F.col("text")).alias("text"))
            .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


class Acceptor:
    """Minimised acceptor of words of ``codes`` (one row each, 0 for no letter), with an initial state per ``part``.

    The rows must be sorted by part and codes.  ``before`` of an arc counts the words of its state that take an
    earlier arc, so that a path adds up to the row of its word.
    """

    def __init__(self, part: np.ndarray, codes: np.ndarray):
        n, length = codes.shape
        new = np.zeros((length + 1, n), bool)  # whether a row is the first one with its first letters
        new[:, 0] = True
        new[0, 1:] = part[1:] != part[:-1]
        for at in range(length):
            new[at + 1, 1:] = new[at, 1:] | (codes[1:, at] != codes[:-1, at])
        state, arcs = np.full(n, _END), []
        for at in range(length - 1, -1, -1):
            rows, nodes = np.flatnonzero(new[at + 1]), np.flatnonzero(new[at])
            first = np.searchsorted(rows, nodes)
            letter = codes[rows, at].astype(np.uint64)
            # The name of a state depends on its endings alone, so equal states get one name.
            names = mix(np.add.reduceat(mix(state[rows] ^ (letter * np.uint64(0x9E3779B97F4A7C15))), first))
            owner = np.repeat(np.arange(len(nodes)), np.diff(np.append(first, len(rows))))
            arcs.append((names[owner], letter, state[rows], rows - nodes[owner]))
            state = np.repeat(names, np.diff(np.append(nodes, n)))
        source, letter, target, before = map(np.concatenate, zip(*arcs))
        names, source = np.unique(source, return_inverse=True)
        keys, some = np.unique((source.astype(np.uint64) << np.uint64(21)) | letter, return_index=True)
        self.keys = np.append(keys, np.uint64(2 ** 64 - 1))
        self.letter, self.before = letter[some].astype(np.int64), before[some]
        self.target = np.where(target[some] == _END, len(names), np.searchsorted(names, target[some]))
        self.bounds = np.searchsorted(keys >> np.uint64(21), np.arange(len(names) + 2, dtype=np.uint64))
        #: A bit for each letter that leaves a state: two states without a common bit share no ending.
        bits = np.uint64(1) << (letter[some] & np.uint64(63))
        self.mask = np.append(np.bitwise_or.reduceat(bits, self.bounds[:-2]), np.uint64(0))
        self.row = np.flatnonzero(new[0])
        self.first = np.searchsorted(names, state[self.row])

    def follow(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of ``states``: index into ``states`` and number of the arc."""
        counts = self.bounds[states + 1] - self.bounds[states]
        at = np.repeat(np.arange(len(states)), counts)
        place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        return at, self.bounds[states[at]] + place

    def arc(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each state has an arc for its letter, and the arc's number."""
        keys = (states.astype(np.uint64) << np.uint64(21)) | letters.astype(np.uint64)
        found = np.searchsorted(self.keys, keys)
        return self.keys[found] == keys, found


def near_pairs(part: np.ndarray, codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``codes`` in the same part that differ by one replaced letter, or by one that the second lacks.

    All rows have as many letters as ``codes`` has columns, or one less (the last is 0 then); two rows of the shorter
    kind are no pair.  ``after`` is the letter that follows each row's, 0 for none: of several equal letters in a row
    the last one counts as missing, and if that is ``after``, the pair is another part's.
    """
    machine, length = Acceptor(part, codes), codes.shape[1]
    none = np.zeros(0, np.int64)
    same, row = machine.first, machine.row  # paths without an edit so far
    swapped, dropped = (none,) * 4, (none,) * 5  # states and rows of both words; the letter that can't come next

    def both(pairs: tuple) -> tuple:
        """Paths on by a letter that both words have next."""
        one, _, two, *_ = pairs
        live = np.flatnonzero(machine.mask[one] & machine.mask[two])
        one, i, two, j, *ban = (x[live] for x in pairs)
        at, arc = machine.follow(one)
        letter = machine.letter[arc]
        known, other = machine.arc(two[at], letter)
        known &= letter != 0
        if ban:
            known &= letter != ban[0][at]
        at, arc, other = at[known], arc[known], other[known]
        moved = (machine.target[arc], i[at] + machine.before[arc], machine.target[other], j[at] + machine.before[other])
        return (*moved, np.zeros(len(at), np.int64)) if ban else moved

    for _ in range(length):
        swapped, dropped = both(swapped), both(dropped)
        at, arc = machine.follow(same)
        kept = machine.letter[arc] != 0
        at, arc = at[kept], arc[kept]
        letter, to, now = machine.letter[arc], machine.target[arc], row[at] + machine.before[arc]
        dropped = tuple(map(np.concatenate, zip(dropped, (to, now, same[at], row[at], letter))))
        # Each arc with the later arcs of its state.
        last = np.searchsorted(at, at, side="right")
        counts = last - np.arange(len(at)) - 1
        a = np.repeat(np.arange(len(at)), counts)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
        swapped = tuple(map(np.concatenate, zip(swapped, (to[a], now[a], to[b], now[b]))))
        same, row = to, now
    ended, arc = machine.arc(dropped[2], np.zeros(len(dropped[2]), np.int64))
    ended &= (dropped[4] == 0) | (dropped[4] != after[dropped[1]])
    return (np.concatenate([swapped[1], dropped[1][ended]]),
            np.concatenate([swapped[3], dropped[3][ended] + machine.before[arc[ended]]]))


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n_near, form_n, form) of the words with a near one; ``form`` is the most frequent of these."""
    for group in whole_groups(batches, "part", HELD):
        group = group.take(pc.sort_indices(group, [("width", "ascending"), ("part", "ascending"), ("middle", "ascending")]))
        width = group.column("width").to_numpy()
        edges = [*np.flatnonzero(np.diff(width, prepend=-1)).tolist(), len(width)]
        for start, end in zip(edges, edges[1:]):
            some, length = group.slice(start, end - start), int(width[start])
            part = some.column("part").combine_chunks().dictionary_encode().indices.to_numpy()
            letters = "".join([x.ljust(length, "\0") for x in some.column("middle").to_pylist()])
            codes = np.frombuffer(letters.encode("utf-32-le"), "<u4").reshape(-1, length)
            after = np.array([ord(x) if x else 0 for x in some.column("after").to_pylist()])
            one, two = near_pairs(part, codes, after)
            if not len(one):
                continue
            order = pc.sort_indices(some, [("n", "descending"), ("word", "ascending")]).to_numpy()
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            best = np.full(len(order), len(order))
            np.minimum.at(best, one, rank[two])
            np.minimum.at(best, two, rank[one])
            found = np.flatnonzero(best < len(order))
            form = some.select(["word", "n"]).take(order[best[found]])
            near = np.bincount(one, minlength=len(order)) + np.bincount(two, minlength=len(order))
            yield pa.RecordBatch.from_arrays(
                [some.column("word").take(found).combine_chunks(), pa.array(near[found]),
                 form.column("n").combine_chunks(), form.column("word").combine_chunks()],
                ["word", "n_near", "form_n", "form"])


def _dealt(words: DataFrame, largest: int) -> DataFrame:
    """``words`` by the letters that near pairs share: part, middle (the letters that may differ), its width, and the
    letter after it.

    A pair's longer word has ``size`` letters, and the edit lies at one of its letters ``low`` to ``high``.
    """
    length = F.char_length("word")
    rows = (words.withColumn("size", F.explode(F.array(length, length + 1)))
            .withColumn("low", F.lit(0)).withColumn("high", F.col("size")))
    final = None
    while True:
        half = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct("low", half.alias("high")), F.struct(half.alias("low"), F.col("high").alias("high")))
        rows = (rows.withColumn("half", F.explode(halves)).drop("low", "high").select("*", "half.*").drop("half")
                .where("low < high"))
        tail = F.col("size") - F.col("high")
        rows = rows.withColumn("part", F.concat_ws(
            " ", "size", "low", F.substring("word", F.lit(1), F.col("low")),
            F.substring("word", length - tail + 1, tail)))
        hot = rows.groupBy("part").agg(F.count("*").alias("rows")).where(F.col("rows") > largest).select("part")
        hot = written(hot, "frequent-letters")
        if hot.isEmpty():
            done = rows
        else:
            done = rows.join(hot, "part", "left_anti")
        done = done.select("part", (F.col("high") - F.col("low")).alias("width"), "word", "n",
                           F.substring("word", F.col("low") + 1, length - F.col("low") - tail).alias("middle"),
                           F.substring("word", length - tail + 1, F.least(tail, F.lit(1))).alias("after"))
        final = done if final is None else final.unionByName(done)
        if hot.isEmpty():
            return final
        rows = rows.join(hot, "part", "left_semi").drop("part")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word that following the forms leads to."""
    found = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = found.join(onward, "root", "left")
        if longer.where("next is not null").isEmpty():
            return found
        found = written(longer.select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame, ratio: int = 10, largest: int = LARGEST) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near and form_n.

    Two words are near if one inserted, missing or replaced letter makes one the other.  A word's form is its most
    frequent near word (of equal ones the first in code-point order), if it is at least ``ratio`` times as frequent;
    else null.  ``root`` is where the forms lead in the end, the word itself if it has none.  Words must be distinct and
    not null.  An empty table gives an empty result.
    """
    words = written(words, "vocabulary")
    near = (_dealt(words, largest).repartition("part").sortWithinPartitions("part")
            .mapInArrow(near_words, "word string, n_near long, form_n long, form string"))
    best: Column = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    rare = -F.col("best.less") >= ratio * F.col("n")
    rows = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(rare, F.col("best.form")).alias("form"),
        F.when(rare, -F.col("best.less")).alias("form_n")), "variants")
    last = roots(rows.where("form is not null"))
    return rows.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least: int = 2) -> DataFrame:
    """The words of all documents that occur ``least`` times or more, with their forms; see ``group_variants``.

    ``docs`` needs doc_id and text; null texts have no words.
    """
    return group_variants(word_counts(docs).where(F.col("n") >= least))
