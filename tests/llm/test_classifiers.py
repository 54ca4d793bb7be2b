from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.boosting import fit_trees
from ledgerline.llm.language import (fit_languages, language_of, model_from_samples,
                                     suffix_automaton)
from ledgerline.llm.quality import fit_quality, quality_score
from ledgerline.llm.toxicity import fit_toxicity, toxicity_score
from tests.llm.made import DOCUMENTS, frame, words

LABELS = "doc_id long, quality int, toxic int"
ODD = [None, "", " \n", "!", " ".join(words(50_000, 3))]


def scores(docs, column) -> list[float]:
    return [r[0] for r in docs.orderBy("doc_id").select(column).collect()]


def test_trees_learn_a_bent_border():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    assert ((fit_trees(x[:2000], y[:2000]).predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    assert fit_trees(np.zeros((0, 3)), np.zeros(0)).predict(x[:2]).tolist() == [0.5, 0.5]
    assert fit_trees(x[:50], np.ones(50)).predict(x[:9]).min() > 0.9


def test_quality_on_held_out_documents(spark):
    good = [" ".join(words(80, i)) + "." for i in range(60)]
    bad = [" | ".join(w.upper() + "!!" for w in words(80, i)) for i in range(60)]
    docs = frame(spark, good + bad + ODD)
    labels = [(i, int(i < 60), 0) for i in range(120) if i % 3] + [(1, None, None), (999, 1, 1)]
    labels = spark.createDataFrame(labels, LABELS)
    found = scores(docs, quality_score(fit_quality(docs, labels), "text"))
    assert min(found[:60:3]) > 0.5 > max(found[60:120:3])
    assert all(0 <= s <= 1 for s in found)
    unknown = fit_quality(docs, labels.where("false"))
    assert set(scores(docs, quality_score(unknown, "text"))) == {0.5}


def test_toxicity_on_held_out_documents(spark):
    rng, texts = random.Random(1), []
    for i in range(400):
        text = words(60, 1000 + i)
        if i % 4 == 0:  # made-up stand-ins for toxic words
            text[rng.randrange(60)] = rng.choice(["zorkface", "blarghead"])
        texts.append(" ".join(text))
    docs = frame(spark, texts + ODD)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400) if i % 5], LABELS)
    found = scores(docs, toxicity_score(fit_toxicity(docs, labels), "text"))
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(0, 400, 5)]) > 0.97
    assert found[400:403] == [found[400]] * 3 and found[400] < 0.5
    unknown = fit_toxicity(docs, labels.where("false"))
    assert max(scores(docs, toxicity_score(unknown, "text"))) < 0.5


def test_automaton_accepts_exactly_the_substrings():
    text = "abcbcabbcab"
    follow = suffix_automaton([ord(c) for c in text])

    def accepted(word: str) -> bool:
        state = 0
        for c in word:
            state = follow[state].get(ord(c))
            if state is None:
                return False
        return True

    rng = random.Random(0)
    for word in ("".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(500)):
        assert accepted(word) == (word in text)


def test_only_letters_have_a_language():
    model = model_from_samples({"en": "the words of a text", "got": "𐌰𐍄𐍄𐌰 𐌿𐌽𐍃𐌰𐍂"})
    found = model.predict(["👍 100", "𝟙 🎉", "👍 the text", "𐌰𐍄𐍄𐌰"])["lang"].tolist()
    assert found == ["und", "und", "en", "got"]


def test_languages(spark):
    texts = {i: " ".join(words(40, i, "en" if i % 2 else "de")) for i in range(60)}
    docs = frame(spark, texts).withColumn("lang", F.expr("if(doc_id % 2 = 1, 'en', 'de')"))
    model = fit_languages(docs.where("doc_id < 40"))
    more = docs.unionByName(frame(spark, {100 + i: t for i, t in enumerate(ODD)}, None))
    found = {r["doc_id"]: r["l"] for r in more.select(
        "doc_id", language_of(model, "text").alias("l")).collect()}
    assert all(found[i]["lang"] == ("en" if i % 2 else "de") for i in range(60))
    assert [found[100 + i]["lang"] for i in range(5)] == ["und"] * 4 + ["en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    empty = fit_languages(spark.createDataFrame([], DOCUMENTS))
    assert {r["l"]["lang"] for r in docs.select(language_of(empty, "text").alias("l")).collect()} \
        == {"und"}
