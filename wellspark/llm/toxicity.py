"""Toxicity scores from a learned lexicon, misspellings of it, and the words around each find.

The lexicon holds the words that labelled toxic documents have far more often than chance allows.  An automaton
finds them in every text, also with one letter wrong, missing or added, unless labelled clean documents use that
spelling.  Finds in quotation marks count apart, and so does the largest number of finds within a few words of each
other: abuse comes in clusters, a quotation stands alone.  A logistic regression turns these into a score.

Only the fit reads labels, from a bounded sample of rows; every text is scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.automaton import LexiconAutomaton
from wellspark.llm.storage import slices, written
from wellspark.llm.words import Texts

FEATURES = 6
QUOTES = np.frombuffer('"“”„«»'.encode("utf-32-le"), "<u4")


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x10000)])


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of every run of letters."""
    letter = _letters()[np.minimum(texts.chars, 0xFFFF)]
    change = np.diff(letter.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return starts, ends - starts, np.searchsorted(texts.starts, starts, side="right") - 1


@dataclass
class ToxicityModel:
    """Lexicon with the weight of each term, spellings that are no misspellings, and the regression."""

    automaton: LexiconAutomaton
    weights: np.ndarray
    fine: frozenset[str]
    coefficients: np.ndarray
    window: int = 10

    def _with_signs(self, texts: Texts, starts: np.ndarray, lengths: np.ndarray, of: np.ndarray,
                    state: np.ndarray) -> np.ndarray:
        """``state`` with the terms in which a digit or sign takes the place of a letter, at their first letters."""
        if not len(self.automaton.sizes) or len(starts) < 2:
            return state
        ends, plain = starts + lengths, self.automaton.term[state] < 0
        first = np.flatnonzero((starts[1:] == ends[:-1] + 1) & (of[1:] == of[:-1]) & plain[1:] & plain[:-1]
                               & texts.in_word[np.minimum(ends[:-1], len(texts.chars) - 1)])
        whole = ends[first + 1] - starts[first]
        found = self.automaton.states(texts.chars, starts[first], whole)
        term = self.automaton.term[found]
        same = (term >= 0) & (self.automaton.sizes[term] == whole)
        state = state.copy()
        state[first[same]] = found[same]
        return state

    def features(self, raw: list[str]) -> np.ndarray:
        """One row per text: exact, misspelled and quoted finds, largest cluster, share of words, length."""
        texts = Texts(raw, fold_case=True)
        starts, lengths, of = letter_runs(texts)
        state = self.automaton.states(texts.chars, starts, lengths)
        state = self._with_signs(texts, starts, lengths, of, state)
        hit = np.flatnonzero(self.automaton.term[state] >= 0)
        edits = self.automaton.edits[state[hit]]
        if edits.any():
            words = [texts.chars[a:a + n].astype("<u4").tobytes().decode("utf-32-le")
                     for a, n in zip(starts[hit], lengths[hit])]
            keep = np.array([not e or w not in self.fine for w, e in zip(words, edits)])
            hit, edits = hit[keep], edits[keep]
        n, at, text = len(raw), starts[hit], of[hit]
        marks = np.flatnonzero(np.isin(texts.chars, QUOTES))
        line = np.flatnonzero(texts.chars == 10)
        line_start = np.concatenate([[0], line])[np.searchsorted(line, at)]
        quoted = (np.searchsorted(marks, at) - np.searchsorted(marks, line_start)) % 2 == 1
        value = self.weights[self.automaton.term[state[hit]]]
        near = np.searchsorted(hit, hit + self.window, side="right") - np.arange(len(hit))
        near = np.minimum(near, np.searchsorted(text, text, side="right") - np.arange(len(hit)))
        cluster = np.zeros(n)
        np.maximum.at(cluster, text, near)
        total = np.bincount(of, minlength=n)
        exact = np.bincount(text, value * (~quoted & (edits == 0)), n)
        return np.log1p(np.stack([
            exact, np.bincount(text, value * (~quoted & (edits > 0)), n), np.bincount(text, value * quoted, n),
            cluster, 100 * exact / np.maximum(total, 1), total / 100], 1))

    def score(self, raw: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(raw) @ self.coefficients[1:] + self.coefficients[0])))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit, to test on: one in five by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_counts(sample: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many labelled documents of each class each word is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in slices(batches):
            texts = Texts(batch.column("text").to_pylist(), fold_case=True)
            labels, (starts, lengths, of) = batch.column("toxic").to_pylist(), letter_runs(texts)
            flat, bounds = texts.chars.tobytes().decode("utf-32-le", "replace"), np.searchsorted(of, range(len(labels) + 1))
            for label, a, b in zip(labels, bounds, bounds[1:]):
                seen[label].update({flat[s:s + n] for s, n in zip(starts[a:b].tolist(), lengths[a:b].tolist())})
        words = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([x[w] for w in words], pa.int64())
                                                                          for x in seen[::-1])], ["word", "toxic", "clean"])

    return (sample.select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def regression(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[ridge] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        change = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += change
        if abs(change).max() < 1e-6:
            break
    return beta


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000, terms: int = 500) -> ToxicityModel:
    """Model from at most ``rows`` labelled documents outside the held-out part, with at most ``terms`` terms.

    ``labels`` needs doc_id and toxic (0 or 1).  The rows are those with the least hashes of their ids.  Without any
    labelled toxic document the lexicon is empty and every score low.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")  # rows is a bound
    size = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    words = written(word_counts(sample), "words")
    share = (toxic + 1) / (toxic + clean + 2)
    # Chernoff's bound for as many toxic documents by chance, over all words at once.
    n, t = F.col("toxic") + F.col("clean"), F.col("toxic")
    surprise = (t * F.log(t / n / share)
                + F.when(t < n, (n - t) * F.log((n - t) / n / (1 - share))).otherwise(0.0))
    lexicon = (words.where((t > 0) & (F.length("word") > 2)).where(t / n > share).withColumn("surprise", surprise)
               .where(F.col("surprise") > float(np.log(100.0 * max(1, words.count()))))
               .orderBy(F.desc("surprise"), "word").limit(terms).collect())
    automaton = LexiconAutomaton([r.word for r in lexicon])
    weights = np.array([np.log((r.toxic + 0.5) / (toxic + 1)) - np.log((r.clean + 0.5) / (clean + 1)) for r in lexicon])
    model = ToxicityModel(automaton, np.maximum(weights, 0.0), _fine_words(words, automaton), np.zeros(FEATURES + 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found.tolist(), pa.list_(pa.float64()))],
                                             ["toxic", "x"])

    known = sample.select("text", "toxic").mapInArrow(measure, "toxic int, x array<double>").toPandas()
    if len(known):
        model.coefficients = regression(np.array(known.x.tolist()), known.toxic.to_numpy(float))
    else:
        model.coefficients[0] = -10.0
    return model


def _fine_words(words: DataFrame, automaton: LexiconAutomaton) -> frozenset[str]:
    """Words of clean documents that are one edit from a term, as lower from loser."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts(batch.column("word").to_pylist())
            state = automaton.states(texts.chars, texts.starts, texts.lengths)
            found = np.flatnonzero((automaton.term[state] >= 0) & (automaton.edits[state] > 0))
            yield batch.take(pa.array(found))

    return frozenset(r[0] for r in words.where("clean > 0").select("word").mapInArrow(near, "word string").collect())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5) of every document.

    ``docs`` needs doc_id and text; null texts count as empty and get the score of a text without finds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text").to_pylist()))],
                ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``most``, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.Table.from_batches([batch]).select(["text"]).to_batches()
            scores = [shared.value.score(x.column("text").to_pylist()) for x in slices(iter(texts))]
            yield batch.filter(pa.array(np.concatenate(scores) < most)) if scores else batch

    return docs.mapInArrow(keep, docs.schema)
