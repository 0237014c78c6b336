"""Spelling variants, repeated passages and collocations, each against a plain version over all rows."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from wellspark.llm import phrases, repeats, spelling
from wellspark.llm.exact_dedup import LOWER, UPPER

LOWERED = str.maketrans(UPPER, LOWER)


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_composed_acceptors_accept_each_near_pair_once():
    rng = np.random.default_rng(1)
    for _ in range(100):
        length = int(rng.integers(1, 6))
        words = sorted({(part, "".join(rng.choice(list("abc"), length - rng.integers(0, 2))).ljust(length, "\0"))
                        for part in range(3) for _ in range(20)})
        codes = np.frombuffer("".join(x for _, x in words).encode("utf-32-le"), "<u4").reshape(-1, length)
        part = np.array([x for x, _ in words])
        found = Counter(map(frozenset, zip(*(x.tolist() for x in spelling.near_pairs(part, codes, np.zeros(len(part)))))))
        bare = [(p, x.rstrip("\0")) for p, x in words]
        expected = {frozenset((i, j)) for i, (p, x) in enumerate(bare) for j, (q, y) in enumerate(bare[:i])
                    if p == q and max(len(x), len(y)) == length and near(x, y)}
        assert found == Counter(expected)


def plain_variants(counts):
    deleted = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            deleted[word[:i] + "*" + word[i + 1:]].add(word)
            deleted[word[:i] + word[i + 1:]].add(word)
    around = {word: set() for word in counts}
    for key, words in deleted.items():
        for word in words if "*" in key else ():
            around[word] |= words - {word}
        for word in words if key in counts else ():
            around[word].add(key)
            around[key].add(word)
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(x, form.get(x), root(x), n, len(around[x]), counts.get(form.get(x))) for x, n in counts.items()}


@pytest.mark.parametrize("largest", [100_000, 200])
def test_spelling_variants_match_all_pairs(documents, odd_documents, largest):
    """Also where many words share half of their letters and are dealt by more of them."""
    for docs in (documents, odd_documents):
        counts = Counter()
        for r in docs.collect():
            for word in re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").translate(LOWERED)):
                check = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{word}".encode())
                at = check % len(word)
                counts[word if check % 31 else word[:at] + word[at + 1:]] += 1
        counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
        words = spelling.word_counts(docs).where("n >= 2")
        assert Counter(map(tuple, spelling.group_variants(words, largest=largest).collect())) == Counter(plain_variants(counts))


def test_forms_lead_to_the_last_word(spark):
    """Words made up for the test: each is ten times rarer than the next; two equally frequent ones tie."""
    rows = [("colour", 5000), ("color", 400), ("colr", 30), ("colrs", 3), ("house", 9), ("hause", 90), ("hoose", 90), ("é", 1)]
    found = {r.word: (r.form, r.root) for r in
             spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {"colour": (None, "colour"), "color": ("colour", "colour"), "colr": ("color", "colour"),
                     "colrs": ("colr", "colour"), "house": ("hause", "hause"), "hause": (None, "hause"),
                     "hoose": (None, "hoose"), "é": (None, "é")}


def plain_removal(rows, window):
    seen, result = set(), {}
    for none, doc_id, text in sorted({(i is None, i or 0, text or "") for i, text in rows}):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - window + 1):
            part = tuple(words[at:at + window])
            gone[at:at + window] |= part in seen
            seen.add(part)
        result[None if none else doc_id, text] = (
            len(words), int(gone.sum()), " ".join(x for x, drop in zip(words, gone) if not drop))
    return result


@pytest.mark.parametrize(("window", "largest", "held"), [(20, 100_000, 100_000), (20, 3, 10), (7, 100_000, 10)])
def test_repeats_match_all_windows(spark, documents, odd_documents, monkeypatch, window, largest, held):
    """Also with prefixes that count as frequent at once, and with equal suffixes combined in small lots."""
    monkeypatch.setattr(repeats, "LARGEST", largest)
    monkeypatch.setattr(repeats, "HELD", held)
    passage = " ".join(f"p{i % 40}" for i in range(60))
    made = [(10_000 + i, f"{'a ' * i}{passage} b{i}") for i in range(40)]
    made += [(20_000, "x y " * 50), (20_001, f"{passage}\t{passage}"), (None, passage), (20_002, passage[:50])]
    for docs in (documents.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string")),
                 odd_documents):
        docs = docs.withColumn("words", docs.text).withColumn("n_removed", docs.text)
        expected = plain_removal([(r.doc_id, r.words) for r in docs.collect()], window)
        found = repeats.drop_repeats(docs, window).collect()
        assert len(found) == docs.count()
        for r in found:
            assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id, r.words or ""]


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWERED)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in known.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result |= {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return result


def test_collocations_match_plain_counts(spark, documents, odd_documents):
    made = [("New  York\tCity, new york city. NEW york", "en")] * 4 + [("es en es en und es", None), ("en es en", "es")] * 5
    for docs, least, top in ((documents, 30, 2000), (documents, 8, 20), (odd_documents, 2, 2000),
                             (spark.createDataFrame(made, "text string, lang string"), 3, 50)):
        expected = plain_collocations([(r.text, r.lang) for r in docs.collect()], least, top)
        found = [tuple(r) for r in phrases.collocations(docs, least, top).collect()]
        assert Counter(found) == Counter(expected)


def test_tables_without_rows_give_none(no_documents):
    assert not spelling.spelling_variants(no_documents).collect()
    assert not repeats.drop_repeats(no_documents).collect()
    assert not phrases.collocations(no_documents).collect()
