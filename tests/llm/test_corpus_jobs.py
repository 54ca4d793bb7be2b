from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import decontamination as D
from tests.llm.made import DOCUMENTS, frame, words

ITEMS = [" ".join(words(30, 900 + i)) + ". " + " ".join(words(4, 950 + i)) + "." for i in range(20)]


def test_search_finds_all_items_above_the_share():
    rng = random.Random(3)
    vocabulary = ["the", "of", "and"] * 8 + [f"w{i}" for i in range(40)]
    found = 0
    for _ in range(20):
        items = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(60)]
        index = D.ItemIndex.build(list(range(60)), items, [""] * 60)
        for _ in range(10):
            text = rng.choices(vocabulary, k=30) + rng.choice(items).split()
            hashes = D.pairs_of([" ".join(text)])[0]
            terms = np.flatnonzero(np.isin(index.terms, hashes))
            scores = np.zeros(60)
            for t in terms:
                own = slice(index.first[t], index.first[t + 1])
                scores[index.items[own]] += index.weights[own]
            want = np.flatnonzero(scores >= D.SHARE - 1e-9)
            got = index.search(terms)
            assert sorted(got) == want.tolist()
            assert np.allclose([got[i] for i in want], scores[want])
            found += len(want)
    assert found > 100


def test_documents_with_test_items(spark):
    filler = " ".join(words(3000, 7))
    texts = {1: None, 2: "", 3: filler, 4: f"{filler} {ITEMS[3]} {filler}",
             5: ITEMS[5].upper().replace(" ", "\n"), 6: ITEMS[6].rsplit(" ", 30)[0],
             7: f"{ITEMS[1]} {filler} {ITEMS[2]}"}
    items = spark.createDataFrame([*enumerate(ITEMS), (50, None), (51, "")],
                                  "item_id long, text string")
    indexes = D.item_indexes(items)
    found = frame(spark, texts).select(
        "doc_id", F.explode(D.contained_items(indexes, "text")).alias("m"))
    assert sorted((r["doc_id"], r["m"]["item_id"]) for r in found.collect()) == [
        (4, 3), (5, 5), (7, 1), (7, 2)]
    nothing = D.item_indexes(items.where("false"))
    assert frame(spark, texts).where(F.size(D.contained_items(nothing, "text")) > 0).count() == 0


def test_several_indexes_find_what_one_finds(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "and"] * 4 + [f"w{i}" for i in range(30)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 80))) for _ in range(120)]
    texts = [" ".join(rng.choices(vocabulary, k=60) + rng.choice(items).split()[rng.randint(0, 3):])
             for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = []
    for chars in (D.INDEX_CHARS, 5_000):
        indexes = D.item_indexes(table, chars=chars)
        rows = frame(spark, texts).select(
            "doc_id", F.explode(D.contained_items(indexes, "text")).alias("m")).select(
            "doc_id", "m.item_id", F.round("m.score", 9), "m.question_overlap").collect()
        found.append((len(indexes), sorted(map(tuple, rows))))
    assert found[0][0] == 1 and found[1][0] > 2
    assert found[0][1] == found[1][1] and len(found[0][1]) > 100
    alone = D.ItemIndex.build(list(range(120)), *zip(*map(D.question_and_answer, items)))
    assert sorted((i, m[0]) for i, ms in enumerate(alone.matches(texts)) for m in ms) == [
        row[:2] for row in found[0][1]]


@pytest.fixture
def corpus(spark, tmp_path):
    """A folder with good and bad documents, copies, near copies, test items and odd rows."""
    good = {i: " ".join(words(120, i)) + "." for i in range(80)}
    bad = {i: " | ".join(w.upper() + "!!" for w in words(80, i)) for i in range(100, 160)}
    labels = [(i, int(i < 100), 0) for i in [*good, *bad]]
    good |= {200: good[5], 201: good[6] + " end", 202: good[7] + " " + ITEMS[0], 203: None, 204: ""}
    docs = frame(spark, good | bad)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_keeps_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("found", F.lit(1)) \
        .withColumn("score", F.lit("x"))
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, corpus), "stage")
        assert docs.columns == columns
        left.append({r["doc_id"] for r in docs.collect()} - {203, 204})
    clean = set(range(80))
    assert left[0] == clean | {200, 201, 202}
    assert left[1] == left[0] - {5}
    assert left[2] == left[1] - {201}
    assert left[3] == left[2] - {202}
    packed = corpus_pipeline.run(spark, corpus)
    assert {r["doc_id"] for r in packed.collect()} - {203, 204} == left[3]


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
