from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import near_dedup
from ledgerline.llm.exact_dedup import drop_copies, mark_copies
from ledgerline.operators.components import components
from tests.llm.made import DOCUMENTS, frame, words

LONG = " ".join(words(60_000, 1))
ODD = {1: "a b", 2: None, 3: "", 4: "a b", 5: LONG, 6: LONG, 7: LONG + "x", 8: "a  b", 9: "a b"}


def test_equal_texts_keep_the_largest_id(spark):
    docs = frame(spark, ODD).repartition(5)
    for digest in (None, F.length):  # lengths make different texts share a digest
        marked = mark_copies(docs, **({"digest": digest} if digest else {}))
        got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in marked.collect()}
        groups = {}
        for i, text in ODD.items():
            groups.setdefault(text or "", []).append(i)
        assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_one_row_per_text_survives_with_its_columns(spark):
    docs = frame(spark, ODD).withColumns({"content": F.lit("x"),
                                          "digest": F.lit(None).cast("int")})
    twice = docs.unionByName(docs)
    left = drop_copies(twice)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"], r["content"]) for r in left.collect()) == [
        (3, "", "x"), (6, LONG, "x"), (7, LONG + "x", "x"), (8, "a  b", "x"), (9, "a b", "x")]
    assert mark_copies(twice).where("doc_id = 8").first()["group_size"] == 2


def test_empty_table(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert mark_copies(none).count() == drop_copies(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0


def edited(text: list[str], edits: int, rng: random.Random) -> str:
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = f"w{rng.random()}"
    return " ".join(text)


def brute_force(texts: dict, percent: int) -> dict:
    """Shingle counts and components over all pairs of documents."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and \
                    100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_components_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "ONE  two", 5: "one two three",
             6: LONG, 7: LONG + " end"}
    for base in range(12):
        own = words(rng.randint(8, 200), base)
        for _ in range(14):
            texts[len(texts)] = edited(own, rng.randint(0, 1 + len(own) // 40), rng)
    want = brute_force(texts, 85)
    assert len({c for _, c in want.values()}) < len(texts) - 40
    for crowd, block in ((2048, 4096), (3, 5)):  # the second pair splits every group
        monkeypatch.setattr(near_dedup, "CROWD", crowd)
        monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
        got = near_dedup.near_duplicates(frame(spark, texts), 85).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    common, apart = rng.integers(0, 2**63, 900, np.uint64), rng.integers(0, 2**63, 100, np.uint64)
    samples = np.stack([near_dedup.minhashes(s) for s in (common, np.concatenate((common, apart)))])
    a, b = near_dedup.odd_sketches(samples)
    assert abs(int(np.bitwise_count(a ^ b).sum()) - near_dedup.bits_apart(0.9)) < 30


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101), (7, 7)]
    got = {r["id"]: r["component"] for r in
           components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100}
