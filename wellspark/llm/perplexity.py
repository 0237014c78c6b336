"""Quality filter: perplexity under Kneser-Ney models of words and of their spelling, counted over the whole corpus.

Spark counts every word, and then every pair of neighbouring words, of all texts.  Words with at least one in 500,000
of all occurrences form the vocabulary; the others count as one rare word, which a model of four-character sequences
spells out.  The counts grow with the corpus, the models that tasks receive don't: no more than 500,000 words, and as
many pairs, can have such a share, and at most 32**4 sequences of 32 symbols exist (letters without accents, digits,
punctuation, blanks).  Rarer pairs are scored by their words.

Modified Kneser-Ney smoothing turns the counts into probabilities, kept as sorted arrays of hashed or packed keys.
A text is rejected if the spelling model's bits per character lie outside the band of its language, above (noise) or
below (repetition), or if the word model's lie above theirs (words thrown together).  Few bits by the word model are no
fault: a text that the corpus holds many times has taught the model its own word pairs.  Bands are centred on the
language's median and widen for short texts, whose average varies more.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import slices, written
from wellspark.llm.words import GAP, Texts, window_hashes

ORDER = 4
BITS = 5
SIZE = 1 << (BITS * ORDER)
DIGIT, STOP, SIGN = 27, 28, 29

#: Numbers of the rare word and of the start of a text; the vocabulary follows.  A pair packs two numbers.
RARE, START, FIRST_WORD = 0, 1, 2
WORD_BITS = 24
#: Words or pairs that a task holds before it adds them up and hands them on.
HELD = 4_000_000
ROWS = 200_000

#: Prefixes of the columns of the spelling model and of the word model.
MODELS = ("", "word_")
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@cache
def symbol_table() -> np.ndarray:
    """Symbol of each character: 0 blank, 1-26 letters, then digits, sentence marks and other signs.

    Latin letters lose their accents; letters of other scripts share the 26 letter symbols by code point.
    """
    table = np.full(0x10000, SIGN, np.uint8)
    for i in range(0x10000):
        c = chr(i)
        kind = unicodedata.category(c)
        if c.isspace():
            table[i] = 0
        elif kind[0] == "L":
            base = unicodedata.normalize("NFKD", c)[0].lower()
            table[i] = ord(base) - 96 if "a" <= base <= "z" else 1 + i % 26
        elif kind[0] == "N":
            table[i] = DIGIT
        elif c in ".,;:!?'\"()-":
            table[i] = STOP
    return table


def sequences(texts: Texts) -> np.ndarray:
    """Packed symbols of the four characters that end at each character."""
    symbols = symbol_table()[np.minimum(texts.chars, 0xFFFF)].astype(np.int32)
    packed = symbols.copy()
    for back in range(1, ORDER):
        packed[back:] |= symbols[:-back] << (BITS * back)
    return packed


def inside(texts: Texts) -> np.ndarray:
    """Whether each character belongs to a text and not to the gap behind it."""
    mask = np.ones(len(texts.chars), bool)
    for k in range(len(GAP)):
        mask[texts.starts + texts.lengths + k] = False
    return mask


def added_up(keys: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and how often each occurs, for every ``HELD`` keys or so."""
    held: list[np.ndarray] = []
    for part in keys:
        held.append(part)
        if sum(map(len, held)) >= HELD:
            yield np.unique(np.concatenate(held), return_counts=True)
            held = []
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def count_rows(keys: np.ndarray, n: np.ndarray, **constant: bool) -> Iterator[pa.RecordBatch]:
    """Rows (key, n) in batches of moderate size, with the constant columns in front."""
    for at in range(0, len(keys), ROWS):
        part = keys[at:at + ROWS]
        fixed = [pa.array(np.full(len(part), value)) for value in constant.values()]
        yield pa.RecordBatch.from_arrays([*fixed, pa.array(part.astype(np.int64)), pa.array(n[at:at + ROWS])],
                                         [*constant, "key", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """(is_word, key, n) over all texts: hashed words, and packed four-character sequences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE, np.int64)

        def words() -> Iterator[np.ndarray]:
            for batch in slices(batches):
                texts = Texts(batch.column("text").to_pylist())
                total[:] += np.bincount(sequences(texts)[inside(texts)], minlength=SIZE)
                yield texts.word_hashes().view(np.int64)

        for keys, n in added_up(words()):
            yield from count_rows(keys, n, is_word=True)
        found = np.flatnonzero(total)
        yield from count_rows(found, total[found], is_word=False)

    return (docs.select("text").mapInArrow(count, "is_word boolean, key long, n long")
            .groupBy("is_word", "key").agg(F.sum("n").alias("n")))


def find(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return place, ordered[place] == keys


def word_pairs(texts: Texts, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number packed behind that of the word before it."""
    place, known = find(vocabulary, texts.word_hashes().view(np.int64))
    word = np.where(known, place + FIRST_WORD, RARE)
    before = np.concatenate([[START], word[:-1]])[:len(word)]
    firsts = texts.word_bounds[:-1][texts.word_counts() > 0]
    before[firsts] = START
    return before << WORD_BITS | word


def count_pairs(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(key, n) of all pairs of neighbouring words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (Texts(batch.column("text").to_pylist()) for batch in slices(batches))
        for keys, n in added_up(word_pairs(x, shared.value) for x in texts):
            yield from count_rows(keys, n)

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, if so many keys were counted once to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    cuts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return np.array([0.0, *(min(max(cut, 0.05), k - 0.05) for k, cut in enumerate(cuts, 1))])


def discounts_of(counts: np.ndarray) -> np.ndarray:
    """What is taken from each of the counts."""
    return discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]


class Spelling:
    """Modified Kneser-Ney model of characters: for each order the sorted packed sequences seen and their log2 probabilities.

    ``backoff`` holds, for each sorted context, the log2 weight that goes to the next shorter order.
    """

    def __init__(self, sequence: np.ndarray, n: np.ndarray):
        counts = {ORDER: np.zeros(SIZE, np.int64)}
        counts[ORDER][sequence] = n
        for order in range(ORDER - 1, 0, -1):  # in how many ways a shorter sequence is preceded
            seen = np.flatnonzero(counts[order + 1])
            counts[order] = np.bincount(seen & ((1 << BITS * order) - 1), minlength=1 << BITS * order)
        self.keys: list[np.ndarray] = []
        self.scores: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.backoff: list[np.ndarray] = []
        lower = np.full(1, 1 / (1 << BITS))
        for order in range(1, ORDER + 1):
            c = counts[order]
            cut = discounts_of(c)
            by_context = c.reshape(-1, 1 << BITS)
            total = by_context.sum(1)
            weight = np.where(total > 0, cut.reshape(by_context.shape).sum(1) / np.maximum(total, 1), 1.0)
            below = lower[np.arange(len(c)) & (len(lower) - 1)]
            p = (c - cut) / np.repeat(np.maximum(total, 1), 1 << BITS) + np.repeat(weight, 1 << BITS) * below
            keys, contexts = np.flatnonzero(c), np.flatnonzero(total)
            self.keys.append(keys.astype(np.int32))
            self.scores.append(np.log2(p[keys]).astype(np.float32))
            self.contexts.append(contexts.astype(np.int32))
            self.backoff.append(np.log2(np.maximum(weight[contexts], 1e-9)).astype(np.float32))
            lower = p

    def log2(self, sequence: np.ndarray) -> np.ndarray:
        """log2 probability of the last symbol of each sequence after the ones before it."""
        result = np.zeros(len(sequence), np.float32)
        open_ = np.arange(len(sequence))
        for order in range(ORDER, 0, -1):
            keys = sequence[open_] & ((1 << BITS * order) - 1)
            place = np.minimum(np.searchsorted(self.keys[order - 1], keys), max(0, len(self.keys[order - 1]) - 1))
            hit = self.keys[order - 1][place] == keys if len(self.keys[order - 1]) else np.zeros(len(keys), bool)
            result[open_[hit]] += self.scores[order - 1][place[hit]]
            open_, keys = open_[~hit], keys[~hit] >> BITS
            if len(self.contexts[order - 1]) and len(open_):
                place = np.minimum(np.searchsorted(self.contexts[order - 1], keys), len(self.contexts[order - 1]) - 1)
                known = self.contexts[order - 1][place] == keys
                result[open_[known]] += self.backoff[order - 1][place[known]]
        result[open_] -= BITS
        return result


class WordModel:
    """Modified Kneser-Ney model of word pairs: sorted pairs with their bits, and bits of single words behind them.

    ``follow`` holds how often anything follows each word, ``ways`` after how many different words each one comes,
    ``cuts`` the discounts of pairs.  Pairs left out of ``pairs`` get their share by way of the single words.
    """

    def __init__(self, vocabulary: np.ndarray, follow: np.ndarray, ways: np.ndarray, pairs: np.ndarray, n: np.ndarray,
                 cuts: np.ndarray):
        self.vocabulary = vocabulary
        cut, all_ways = discounts_of(ways), max(1, ways.sum())
        single = (ways - cut) / all_ways + (cut.sum() / all_ways if ways.any() else 1) / len(ways)
        order = np.argsort(pairs)
        self.pairs, n = pairs[order], n[order]
        before, word = self.pairs >> WORD_BITS, self.pairs & ((1 << WORD_BITS) - 1)
        taken = n - cuts[np.minimum(n, 3)]
        left = follow - np.bincount(before, taken, len(follow))
        weight = np.where(follow > 0, left / np.maximum(follow, 1), 1)
        self.pair_bits = -np.log2(taken / follow[before] + weight[before] * single[word]).astype(np.float32)
        self.single_bits = -np.log2(single).astype(np.float32)
        self.backoff_bits = -np.log2(np.maximum(weight, 1e-9)).astype(np.float32)

    def bits(self, pairs: np.ndarray) -> np.ndarray:
        """Bits of the second word of each pair after the first."""
        place, known = find(self.pairs, pairs)
        result = self.backoff_bits[pairs >> WORD_BITS] + self.single_bits[pairs & ((1 << WORD_BITS) - 1)]
        result[known] = self.pair_bits[place[known]]
        return result


def fit(docs: DataFrame, least_share: float = 2e-6, least_count: int = 10) -> tuple[Spelling, WordModel]:
    """Models of all texts of ``docs``.

    Words and pairs with at least ``least_share`` of all occurrences, and at least ``least_count`` of them, have
    entries of their own, so at most ``1 / least_share`` of each come to the driver.
    """
    counts = written(count_words(docs), "word-counts")
    letters = counts.where(~F.col("is_word")).toArrow()
    words = counts.where("is_word")
    total = words.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") >= max(least_count, least_share * total)
    vocabulary = np.sort(words.where(often).select("key").toArrow().column("key").to_numpy())

    pairs = written(count_pairs(docs, vocabulary), "word-pairs")
    size = len(vocabulary) + FIRST_WORD

    def per_word(word: Column, value: Column) -> np.ndarray:
        rows = pairs.groupBy(word.alias("word")).agg(value.alias("value")).toArrow()
        result = np.zeros(size, np.int64)
        result[rows.column("word").to_numpy()] = rows.column("value").to_numpy()
        return result

    follow = per_word(F.shiftright("key", WORD_BITS), F.sum("n"))
    ways = per_word(F.col("key").bitwiseAND((1 << WORD_BITS) - 1), F.count("n"))
    cuts = discounts(*pairs.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    kept = pairs.where(often).toArrow()
    return (Spelling(letters.column("key").to_numpy(), letters.column("n").to_numpy()),
            WordModel(vocabulary, follow, ways, kept.column("key").to_numpy(), kept.column("n").to_numpy(), cuts))


def repeated_words(texts: Texts, size: int = 8) -> np.ndarray:
    """Words of each text in windows of ``size`` words that occur there at least twice."""
    text = texts.word_text()
    windows, first = window_hashes(texts.word_hashes(), text, size)
    keys = windows + text[first].astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(texts.starts), np.int64)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    at = first[twice[place] == keys]
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + size, -1)
    return np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=len(texts.starts))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def text_bits(texts: Texts, letter_bits: np.ndarray, words: WordModel) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each text, and the squared deviations of its words from its own average per character.

    Blanks and rare words cost the bits of their characters, on top of what the word model asks.
    """
    edges = np.union1d(texts.word_start, texts.starts)  # a word and the blanks behind it, or blanks before the first
    text = np.searchsorted(texts.starts, edges, side="right") - 1
    is_word = texts.in_word[edges]
    pairs = word_pairs(texts, words.vocabulary)
    spelled = np.ones(len(edges), bool)
    spelled[is_word] = pairs & ((1 << WORD_BITS) - 1) == RARE
    sizes = np.diff(np.append(edges, len(texts.chars)))
    bits = np.add.reduceat(np.where(np.repeat(spelled, sizes) | ~texts.in_word, letter_bits, 0), edges)
    bits[is_word] += words.bits(pairs)
    total = np.bincount(text, bits, len(texts.starts))
    chars = np.minimum(edges + sizes, (texts.starts + texts.lengths)[text]) - edges
    average = total / np.maximum(texts.lengths, 1)
    return total, np.bincount(text, (bits - average[text] * chars) ** 2, len(texts.starts))


def measure(docs: DataFrame, models: tuple[Spelling, WordModel]) -> DataFrame:
    """doc_id and lang of each document with its word statistics, characters and bits under the models."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (spelling, words), known, seen = shared.value, np.zeros(SIZE, np.float32), np.zeros(SIZE, bool)
        for batch in slices(batches):
            raw = batch.column("text").to_pylist()
            texts = Texts(raw)
            packed = sequences(texts)
            fresh = np.zeros(SIZE, bool)
            fresh[packed] = True
            new = np.flatnonzero(fresh & ~seen).astype(np.int32)
            known[new] = spelling.log2(new)
            seen[new] = True
            letter_bits = np.where(inside(texts), -known[packed], 0).astype(np.float64)
            bits = texts.per_text(letter_bits)
            deviation = texts.per_text(letter_bits ** 2) - bits ** 2 / np.maximum(texts.lengths, 1)
            signs = np.isin(texts.chars, np.frombuffer("#*$%&|<>".encode("utf-32-le"), "<u4"))
            columns = [
                texts.word_counts(), texts.per_text(texts.in_word), texts.per_text(signs),
                np.fromiter(map(repeated_lines, raw), np.int64, len(raw)), repeated_words(texts),
                texts.lengths, bits, deviation, *text_bits(texts, letter_bits, words),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *map(pa.array, columns)],
                                             names)

    names = ["doc_id", "lang", *STATS, "chars", "bits", "deviation", "word_bits", "word_deviation"]
    kinds = dict(docs.select("doc_id", "lang").dtypes)
    schema = ", ".join(f"{c} {kinds.get(c, 'double' if c.endswith(('bits', 'deviation')) else 'long')}" for c in names)
    return docs.select("doc_id", "lang", "text").mapInArrow(score, schema)


def band(model: str, least_spread: float) -> Column:
    """Median bits per character of a language under a model, their variance between texts and the noise inside one."""
    quarters = F.percentile_approx(f"{model}bits_per_char", [0.25, 0.5, 0.75], 1000)
    noise = F.avg(F.try_divide(f"{model}deviation", "chars"))
    spread = ((quarters[2] - quarters[0]) / 1.349) ** 2 - F.try_divide(noise, F.percentile_approx("chars", 0.5, 1000))
    return F.struct(quarters[1].alias("median"), noise.alias("noise"),
                    F.greatest(spread, F.lit(least_spread ** 2)).alias("variance")).alias(f"{model}band")


def perplexity_filter(docs: DataFrame, width: float = 4.0, least_spread: float = 0.015, min_words: int = 20,
                      max_repeat_percent: int = 30) -> DataFrame:
    """One row per document: statistics, bits per character, its language's band and whether it is kept.

    ``docs`` needs doc_id, text and lang.  ``width`` is half the band in standard deviations; a language's spread
    counts as at least ``least_spread`` bits.  Null texts count as empty and fail the base rules (fewer than
    ``min_words`` words, or more than ``max_repeat_percent`` percent of words in repeated passages).  Documents
    without a language form a language of their own.  An empty table gives an empty result.
    """
    measured = written(measure(docs, fit(docs)), "perplexity")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed).withColumns(
        {f"{model}bits_per_char": F.try_divide(f"{model}bits", "chars") for model in MODELS})
    bands = (rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of"))
             .agg(*(band(model, least_spread) for model in MODELS)))

    def edge(model: str, side: int) -> Column:
        of = F.col(f"{model}band")
        return of["median"] + side * width * F.sqrt(of["variance"] + F.try_divide(of["noise"], F.col("chars")))

    return (rows.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumns({"lower": edge("", -1), "upper": edge("", 1), "word_upper": edge("word_", 1)})
            .withColumn("kept", ~F.col("base_failed") & F.col("bits_per_char").between(F.col("lower"), F.col("upper"))
                        & (F.col("word_bits_per_char") <= F.col("word_upper")))
            .select("doc_id", *STATS, "base_failed", "kept", "lang", "bits_per_char",
                    F.pow(F.lit(2.0), "bits_per_char").alias("perplexity"), "lower", "upper",
                    "word_bits_per_char", "word_upper"))
