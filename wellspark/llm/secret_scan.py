"""Search for secrets: known forms by pattern, others by tests of randomness.

Assignments to password-like names, access keys and long hexadecimal numbers are found by their form.  Any other
run of 16 or more characters that may be hexadecimal, base32, base64 or letters of mixed case is put to three tests
against evenly drawn characters of its encoding; shorter ones are too short for them.  These are a chi-squared test of how the alphabet is used, a runs test and a test of serial correlation.  The least of the
three p-values, corrected for their number, is its score; ordinary words score near 0.

How high a score must be depends on encoding and length, as short words pass for random more often.  The yardstick
is all of the corpus's own text, cut into strings of every length and put to the same tests.  Spark counts the scores of
both, and the threshold is the lowest one at which the expected share of false finds stays below the limit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import slices, written

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ENCODINGS = ("0123456789ABCDEF", BASE32, BASE64[:52], BASE64)
SCORES = 50  #: steps in which scores are counted
LENGTHS = range(16, 84, 4)  #: shortest length of each class; all from 80 on are one class


def length_class(n: int) -> int:
    """16 to 19 characters, 20 to 23 and so on; all from 80 on are one class."""
    return min(n, LENGTHS[-1]) // 4


def encoding(text: str) -> int | None:
    """Which of ``ENCODINGS`` ``text`` seems to be written in; none for ordinary words and numbers."""
    if not re.search("[0-9]", text):
        mixed = text.isalpha() and not text.islower() and not text.isupper()
        return 2 if mixed else None  # words and ruled lines
    if not re.search("[A-Za-z]", text):
        return None  # numbers
    if re.fullmatch("[0-9A-Fa-f-]+", text):
        return 0
    return 1 if re.fullmatch("[A-Z2-7]+=*", text) else 3


def place_table(alphabet: str) -> np.ndarray:
    """Place in ``alphabet`` of each byte, -1 if it has none; an alphabet of one case takes letters of both."""
    table = np.full(256, -1, np.int16)
    both = alphabet if alphabet.upper() != alphabet and alphabet.lower() != alphabet else alphabet.swapcase()
    for letters in (both, alphabet):
        table[np.frombuffer(letters.encode(), np.uint8)] = np.arange(len(alphabet))
    if "/" in alphabet:
        table[ord("-")], table[ord("_")] = alphabet.index("+"), alphabet.index("/")
    return table


TABLES = [place_table(x) for x in ENCODINGS]
_erfc = np.vectorize(erfc, otypes=[float])


def places(text: str, code: int) -> np.ndarray:
    """The characters of ``text`` as places in the alphabet of ``ENCODINGS[code]``, others left out."""
    found = TABLES[code][np.frombuffer(text.encode("ascii", "ignore"), np.uint8)]
    return found[found >= 0]


def randomness(drawn: np.ndarray, size: int) -> np.ndarray:
    """Score from 0 to 1 of each row: how well its places pass for evenly drawn from an alphabet of ``size``."""
    n = drawn.shape[1]
    groups = 4  # of neighbouring characters, enough to expect five in each
    group = drawn * groups // size
    seen = np.stack([(group == g).sum(1) for g in range(groups)], 1)
    share = np.diff(np.ceil(np.arange(groups + 1) * size / groups)) / size
    chi = ((seen - n * share) ** 2 / (n * share)).sum(1)
    # Wilson-Hilferty: the cube root of chi-squared is nearly normal.
    z = ((chi / (groups - 1)) ** (1 / 3) - 1 + 2 / (9 * (groups - 1))) / sqrt(2 / (9 * (groups - 1)))
    high = drawn >= size / 2
    up = high.sum(1)
    runs, usual = 1 + (high[:, 1:] != high[:, :-1]).sum(1), 1 + 2 * up * (n - up) / n
    spread = np.sqrt(np.maximum((usual - 1) * (usual - 2) / (n - 1), 1e-9))
    centred = drawn - (size - 1) / 2
    serial = (centred[:, 1:] * centred[:, :-1]).sum(1) / ((size * size - 1) / 12 * sqrt(n - 1))
    least = np.minimum(_erfc(z / sqrt(2)) / 2, _erfc(np.maximum(abs(runs - usual) / spread, abs(serial)) / sqrt(2)))
    # Repeated syllables use few characters again and again.
    distinct = 1 + (np.diff(np.sort(drawn, 1), axis=1) > 0).sum(1)
    varied = distinct >= size * (1 - (1 - 1 / size) ** n) / 2
    return np.minimum(1.0, 3 * least) * (varied & (up > 0) & (up < n))


def steps(scores: np.ndarray) -> np.ndarray:
    return np.minimum(SCORES - 1, (scores * SCORES).astype(int))


def usual_scores(text: str) -> list[dict[str, int]]:
    """How often strings of ordinary ``text`` get each score, for every encoding and length.

    For each encoding the whole text is cut into strings, one of every length in turn, so all of it counts once.  Words
    are joined by dashes, as in file names.
    """
    joined, found = text.replace(" ", "-"), []
    for code, alphabet in enumerate(ENCODINGS):
        drawn, first = places(joined, code), 0
        for n in LENGTHS:
            starts = np.arange(first, len(drawn) - n + 1, sum(LENGTHS))
            first += n
            if len(starts):
                scores = steps(randomness(drawn[starts[:, None] + np.arange(n)], len(alphabet)))
                found += [{"code": code, "length": length_class(n), "score": int(x), "n": int(k)}
                          for x, k in zip(*np.unique(scores, return_counts=True))]
    return found


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets known by their form; kind counts in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, known spans and the scored other runs of each document, and with the first of each slice the scores of its ordinary text."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known, runs, ordinary = [], [], []
            for text in batch.column("text").to_pylist():
                spans = known_spans(text)
                known.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                runs.append([])
                taken = [(a, b) for a, _, b in spans]
                for m in RUN.finditer(text):
                    code = encoding(m[0])
                    if code is None or any(a < m.end() and m.start() < b for a, _, b in spans):
                        continue
                    taken.append(m.span())
                    drawn = places(m[0], code)
                    if len(drawn) >= LENGTHS[0]:
                        score = int(steps(randomness(drawn[None], len(ENCODINGS[code])))[0])
                        runs[-1].append({"start": m.start(), "end": m.end(), "code": code,
                                         "length": length_class(len(drawn)), "score": score})
                at = 0
                for a, b in sorted(taken):
                    ordinary.append(text[at:a])
                    at = max(at, b)
                ordinary.append(text[at:])
            usual = [usual_scores(" ".join(ordinary)), *([] for _ in runs[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known, span), pa.array(runs, run), pa.array(usual, count)],
                ["doc_id", "known", "runs", "usual"])

    def lists(**fields: pa.DataType) -> pa.DataType:
        return pa.list_(pa.struct(list(fields.items())))

    span = lists(start=pa.int64(), kind=pa.int32(), end=pa.int64())
    run = lists(start=pa.int64(), end=pa.int64(), code=pa.int32(), length=pa.int32(), score=pa.int32())
    count = lists(code=pa.int32(), length=pa.int32(), score=pa.int32(), n=pa.int64())
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, known array<struct<start: long, kind: int, end: long>>, "
                "runs array<struct<start: long, end: long, code: int, length: int, score: int>>, "
                "usual array<struct<code: int, length: int, score: int, n: long>>")


def thresholds(counts: list[tuple[int, int, int, int, bool]], false_share: float) -> dict[tuple[int, int], int]:
    """Lowest score to report by (encoding, length class), from (encoding, length class, score, count, usual).

    Strings of ordinary text above a score, as a share of all of them and with one added so that a few say little,
    tell how many of the runs would get there by chance.
    """
    table: dict[tuple[int, int], np.ndarray] = {}
    for code, length, score, n, usual in counts:
        table.setdefault((code, length), np.zeros((2, SCORES)))[int(usual), score] += n
    found = {}
    for key, (other, usual) in table.items():
        above = other[::-1].cumsum()[::-1]
        chance = (usual[::-1].cumsum()[::-1] + 1) / (usual.sum() + 1)
        fine = np.flatnonzero((above > 0) & (chance * other.sum() <= false_share * above))
        if len(fine):
            found[key] = int(fine[0])
    return found


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """One row per document: counts of the known kinds, base_sha256, all spans as text and n_random.

    ``docs`` needs doc_id and text.  A span is kind:start:end in code points, the end not included; spans are in
    order of start, then kind, and joined by commas.  Null and empty texts have no spans.  An empty table gives an
    empty result.
    """
    found = written(scan(docs), "secrets")
    key = ["code", "length", "score"]
    runs = found.select(F.explode("runs").alias("r")).select("r.*").groupBy(key).agg(F.count("*").alias("n"))
    usual = found.select(F.explode("usual").alias("r")).select("r.*").groupBy(key).agg(F.sum("n").alias("n"))
    # At most one row for each encoding, length class and score.
    counts = runs.withColumn("usual", F.lit(False)).unionByName(usual.withColumn("usual", F.lit(True))).collect()
    limits = {100 * code + length: x for (code, length), x in thresholds(
        [tuple(r) for r in counts], false_share).items()}
    least = F.create_map(*(F.lit(x) for pair in (limits or {-1: SCORES}).items() for x in pair))
    random = F.transform(F.filter("runs", lambda r: r.score >= F.coalesce(
        F.try_element_at(least, 100 * r.code + r.length), F.lit(SCORES))), lambda r: F.struct(
            r.start.alias("start"), F.lit(3).alias("kind"), r.end.alias("end")))
    names = F.array(*map(F.lit, KINDS))

    def text(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s.kind), s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("known", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS[:3]),
                        F.sha2(text(F.col("known")), 256).alias("base_sha256"),
                        text(F.concat("known", random)).alias("spans"), F.size(random).cast("long").alias("n_random"))
