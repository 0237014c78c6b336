"""Deduplication, mixing, packing, sharding, token files and the pipeline."""

import hashlib
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wellspark.llm import exact_dedup, jaccard_join, mixing, packing, resharding, storage, token_store
from wellspark.llm.components import components
from wellspark.llm.tokenizing import END_ID, Encoder, tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(tokenizer_file())
    found.encode_special_tokens = True
    return found


def ids_of(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")


def test_encoder_equals_the_tokenizer_on_whole_texts(tokenizer):
    rng = np.random.default_rng(1)
    parts = ["a", "B", "é", "²", "3", "Ⅷ", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", ".", "$", "|", "_",
             "中", "　", "<|endoftext|>", "Don't", "😀"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(3000)]
    encoder = Encoder(tokenizer_file(), remembered=500)
    for i in range(0, len(texts), 100):
        some = texts[i:i + 100]
        assert encoder.encode(some) == [ids_of(tokenizer, x).tobytes() for x in some]


def lowered(text):
    return (text or "").translate(str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.sha2(text.substr(1, 1).cast("binary"), 256))])
def test_exact_copies_match_plain_grouping(documents, odd_documents, digest):
    """Also with a poor digest that many different texts share."""
    for docs in (documents, odd_documents):
        groups = defaultdict(list)
        for r in docs.collect():
            groups[lowered(r.text)].append(r.doc_id)
        expected = Counter()
        for text, ids in groups.items():
            keep = max((i for i in ids if i is not None), default=None)
            sha = hashlib.sha256(text.encode()).hexdigest()
            expected.update((i, keep, len(ids), i == keep, sha) for i in ids)
        assert Counter(map(tuple, exact_dedup.copies(docs, digest=digest).collect())) == expected


def word_sets(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_links(rows):
    sets = [word_sets(text) for _, text in rows]
    links, parent = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and common >= 0.8 * (len(sets[i]) + len(sets[j]) - common):
                links[i] += 1
                links[j] += 1
                a, b = (next(iter_root(parent, x)) for x in (i, j))
                parent[max(a, b)] = min(a, b)
    classes = defaultdict(list)
    for i in range(len(rows)):
        classes[next(iter_root(parent, i))].append(i)
    least = {i: min(rows[j][0] for j in members) for members in classes.values() for i in members}
    return {rows[i][0]: (least[i], links[i]) for i in range(len(rows))}


def iter_root(parent, x):
    while parent[x] != x:
        x = parent[x]
    yield x


def test_similar_documents_match_all_pairs(spark, documents, monkeypatch):
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in rng.integers(0, 1000, 120)]
    near = []
    for i in range(60):  # one dense group, larger than a block
        words = list(base)
        for at in rng.integers(0, 120, i % 4):
            words[at] = f"x{i}"
        near.append((10_000 + i, " ".join(words)))
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()] + near
    rows += [(20_000, None), (20_001, ""), (20_002, "two words"), (20_003, "Two  WORDS")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash"))
    expected = plain_links(rows)
    for block in (1024, 16):
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_documents(docs).collect()}
        assert found == expected
    kept = {r.doc_id for r in jaccard_join.drop_similar(docs).collect()}
    assert kept == {class_id for class_id, _ in expected.values()}


def test_copies_are_dropped_by_row_not_by_id(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "a b"), (None, "A b"), (None, "only here"), (2, "a b"), (2, "only there"), (3, long), (3, long),
            (None, long + " more"), (3, "not alike"), (None, "no id"), (None, "no id"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    alone = [(None, "no id"), (None, "only here"), (2, "a b"), (2, "only there"), (3, "not alike"), (3, long)]
    exact = exact_dedup.drop_copies(docs)
    assert Counter(map(tuple, exact.collect())) == Counter([*alone, (None, long + " more"), (5, "")])
    assert Counter(map(tuple, jaccard_join.drop_similar(exact).collect())) == Counter([*alone, (5, "")])
    near = jaccard_join.drop_similar(docs)
    assert Counter(map(tuple, near.collect())) == Counter(
        [(1, "a b") if x == (2, "a b") else x for x in alone] + [(4, None), (5, "")])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, x) for x in range(101, 140)] + [(7000, 7000)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 7000: 7000}


def test_budgets_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "s1", 100), ("a", "en", "s2", 1000), ("a", "de", "s1", 1000), ("b", "en", "s1", 2000)],
        "domain string, lang string, source string, tokens long")
    mixture = mixing.Mixture(weights={"domain": {"a": 3.0, "b": 1.0}}, budget=0.25, max_epochs=1)
    found = {r[:3]: round(r.budget, 6) for r in mixing.leaf_budgets(leaves, mixture).select(
        "domain", "lang", "source", "budget").collect()}
    # 1025 tokens: 768.75 for a, half of that for each language; s1 can give 100 only, its sibling s2 the rest.
    assert found == {("a", "en", "s1"): 100, ("a", "en", "s2"): 284.375, ("a", "de", "s1"): 384.375,
                     ("b", "en", "s1"): 256.25}


def test_mixture_reaches_each_leaf_budget(spark):
    rows = [(i, "x" * int(n), "en", f"s{i % 3}") for i, n in enumerate(np.random.default_rng(3).integers(1, 400, 900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixture = mixing.Mixture(weights={"source": {"s0": 0.6, "s1": 0.3, "s2": 0.1}}, max_epochs=3)
    chosen = mixing.mix(docs, mixture)
    used = {r.source: r.n for r in chosen.groupBy("source").agg(
        F.sum(F.col("mix_tokens") * F.col("mix_copies")).alias("n")).collect()}
    total = chosen.agg(F.sum("mix_tokens")).first()[0]
    for source, share in (("s0", 0.6), ("s1", 0.3), ("s2", 0.1)):
        assert abs(used[source] - share * total) <= 101  # the longest document
    assert mixing.mixed(docs, mixture).count() == chosen.agg(F.sum("mix_copies")).first()[0]
    again = mixing.mix(docs, mixture)
    assert again.exceptAll(chosen).isEmpty()


def test_best_fit_respects_every_limit():
    lengths = np.random.default_rng(4).integers(1, 1000, 2000)
    for rule in ("norm", "dot"):
        for limits in (packing.Limits(), packing.Limits(1024, 3, 600_000 + 1000 ** 2)):
            sequence, offset = packing.best_fit(lengths, limits, rule=rule)
            for s in range(sequence.max() + 1):
                mine = np.flatnonzero(sequence == s)
                mine = mine[np.argsort(offset[mine])]
                assert (offset[mine] == np.cumsum(lengths[mine]) - lengths[mine]).all()
                assert lengths[mine].sum() <= limits.tokens and len(mine) <= limits.documents
                assert (lengths[mine] ** 2).sum() <= limits.cost
    assert packing.best_fit(lengths, packing.Limits())[0].max() + 1 <= 1.02 * lengths.sum() / 1024 + 1


def test_packing_covers_every_token_once(documents, odd_documents, tokenizer):
    for docs in (documents, odd_documents.where("doc_id != 7")):
        rows = packing.pack(docs, group=50).toPandas()
        for r in docs.where("doc_id is not null").collect():
            ids, mine = ids_of(tokenizer, r.text), rows[rows.doc_id == r.doc_id].sort_values("piece")
            assert mine.length.sum() == len(ids) and list(mine.piece) == list(range(len(mine)))
            assert (mine.length.iloc[1:] == 1024).all()
            for x in mine.itertuples():
                assert x.ids_crc32 == zlib.crc32(ids[x.start:x.start + x.length].tobytes())
        for _, mine in rows.sort_values("offset").groupby("sequence_id"):
            assert list(mine.offset) == [0, *mine.length.cumsum()[:-1]] and mine.length.sum() <= 1024


def test_token_files_give_back_every_id(spark, odd_documents, tokenizer):
    path = storage.scratch(spark, "test-tokens")
    token_store.write_tokens(odd_documents, path)
    stored = Counter((r.doc_id, tuple(r.ids)) for r in token_store.read_tokens(spark, path).collect())
    assert stored == Counter((r.doc_id, tuple(ids_of(tokenizer, r.text).tolist())) for r in odd_documents.collect())
    at = 0
    for r in token_store.token_index(spark, path).orderBy("doc_id", "start").collect():
        assert r.start == at
        at += r.n_tokens


def test_flow_moves_as_little_as_possible():
    flow = resharding.cheapest_flow([90, 10, 0], [34, 33, 33], [[i != j for j in range(3)] for i in range(3)])
    assert [sum(x) for x in flow] == [90, 10, 0]
    assert sum(flow[i][j] for i in range(3) for j in range(3) if i != j) == 56
    far = resharding.cheapest_flow([10, 10], [10, 10], [[5, 1], [1, 5]])
    assert far == [[0, 10], [10, 0]]


def test_shards_become_even_and_files_are_rewritten(spark, documents, odd_documents):
    plan = resharding.reshard(documents, F.pmod("doc_id", F.lit(3)), shards=4).cache()
    sizes = {r.shard: r.n for r in plan.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    for shard in range(4):
        assert sorted(r.slot for r in plan.where(F.col("shard") == shard).collect()) == list(
            range(plan.where(F.col("shard") == shard).count()))
    path = storage.scratch(spark, "test-shards")
    assert resharding.rewrite(documents, plan, path) == [0, 1, 2, 3]
    assert spark.read.parquet(path).select("doc_id", "text").exceptAll(documents.select("doc_id", "text")).isEmpty()
    assert resharding.reshard(odd_documents, F.lit(0), shards=3).count() == odd_documents.count()


def test_new_shards_hold_every_row_once(odd_documents, no_documents):
    docs = odd_documents.unionByName(odd_documents.where("doc_id is null or doc_id = 7"))
    found = resharding.resharded(docs, F.pmod(F.coalesce("block", F.lit(0)), F.lit(3)), shards=4)
    assert Counter(found.select(docs.columns).collect()) == Counter(docs.collect())
    places = defaultdict(list)
    for r in found.collect():
        places[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert all("shard=" in x for x in found.inputFiles())
    assert resharding.resharded(no_documents, F.lit(0)).isEmpty()


def test_empty_tables(no_documents):
    assert exact_dedup.copies(no_documents).isEmpty()
    assert jaccard_join.similar_documents(no_documents).isEmpty()
    assert mixing.mix(no_documents).isEmpty()
    assert packing.pack(no_documents).isEmpty()
    assert token_store.stored_tokens(no_documents).isEmpty()
    assert resharding.reshard(no_documents, F.lit(0)).isEmpty()


def test_pipeline_keeps_columns_and_survives_odd_rows(spark, odd_documents, data_dir):
    source, docs = os.path.join(data_dir, "sf0.001"), odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == odd_documents.columns, name
    assert corpus_pipeline.run(spark, source).groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


def test_words_encode_as_in_whole_texts():
    """Odd words are made up for the test."""
    texts = ["", " ", "naïve Élan's ß ÿ\nŀel", "x  y \n z", "a×b º µm ÷", "ñandú" * 60, "I'm <|endoftext|> ǅ ɏ Ω слово 語"]
    coder = Encoder(tokenizer_file())
    whole = [array("I", [*coder.tokenizer.encode(x, add_special_tokens=False).ids, END_ID]).tobytes() for x in texts]
    assert coder.encode(texts) == whole
