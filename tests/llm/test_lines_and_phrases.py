"""Repeated lines, fill-in-the-middle and collocations against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import collocations, fill_middle, line_dedup
from tests.llm.made import DOCUMENTS, frame, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NOTICE = "All rights reserved"


def key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def test_lines_stay_in_their_first_document_only(spark):
    rng = random.Random(2)
    lines = [" ".join(words(4, i)) for i in range(40)] + ["", "short", "ÄÖÜ äöü ÄÖÜ", NOTICE]
    texts = {i: "\n".join(rng.choice([x, x.upper(), f" {x}\t\r"]) for x in rng.choices(
        lines, k=rng.randint(1, 12))) for i in range(3, 60)}
    # The notice makes up most lines, so its key is spread over many partitions.
    texts |= {i: "\n".join([NOTICE] * 30 + [str(i) * 12] + [NOTICE] * 5) for i in range(60, 110)}
    texts |= {0: None, 1: "", 2: "\n\n", 110: "\n".join(words(30_000, 1)), 111: NOTICE + "\n"}
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {i: "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 10
                         or min(holders[key(x)]) == i) for i, text in texts.items()}
    docs = frame(spark, texts).withColumns({"keep": F.lit(1), "doc": F.lit("x")}).repartition(7)
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_dropped"]
    rows = got.collect()
    assert {r["doc_id"]: r["text"] or "" for r in rows} == want
    assert all(r["n_dropped"] == (texts[r["doc_id"]] or "").count("\n") - r["text"].count("\n")
               for r in rows if r["text"])


def test_repeated_rows_and_missing_ids_keep_their_lines(spark):
    rows = [(1, NOTICE), (1, NOTICE), (1, f"x\n{NOTICE}"), (None, NOTICE), (2, f"y\n{NOTICE}"),
            (2, f"{NOTICE}\ny")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter(
        [*rows[:4], (2, "y"), (2, "y")])
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("unit", [None, r"\S+", r"[^\n]*\n?"])
def test_ranks_lead_to_units(unit):
    infilling = fill_middle.Infilling(unit=unit)
    for text in ("", "a", "  é 😀́ b\n\nc ", " ".join(words(5000, 3)), "\n" * 300):
        starts = [m.start() for m in re.finditer(unit or "(?s).", text) if m.group()]
        units = infilling.units(text)
        assert units.count == len(starts)
        for rank in {*range(min(40, len(starts))), *range(0, len(starts), 97)}:
            assert units.offset(rank) == (starts[rank] if rank else 0)
        assert units.offset(len(starts)) == (len(text) if starts else 0)


def test_rearranged_texts_read_back(spark):
    texts = {i: " ".join(words(i % 50, i)) + "<S é😀" for i in range(200)}
    texts |= {200: None, 201: "", 202: "a<M>b", 203: " ".join(words(60_000, 1)), 204: "<"}
    docs = frame(spark, texts)
    docs = docs.unionByName(docs.where("doc_id < 3")).unionByName(
        spark.createDataFrame([(None, "no id", None, None, None)], DOCUMENTS))
    infilling = fill_middle.Infilling(plain=25, spm=50)
    rows = docs.select("doc_id", "text", fill_middle.infilled(infilling, "doc_id", "text")
                       .alias("x")).select("doc_id", "text", "x.*")
    rows = rows.withColumn("back", fill_middle.restored(infilling, F.col("output"),
                                                        F.col("form"))).collect()
    assert len(rows) == 209 and all(r["back"] == (r["text"] or "") for r in rows)
    forms = Counter(r["form"] for r in rows)
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 20
    for r in rows:
        text, n = r["text"] or "", len(r["text"] or "")
        assert r["n"] == n
        if r["form"] != "plain" and r["doc_id"] is not None:
            digest = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
            a, b = sorted(int(digest[i:i + 8], 16) % (n + 1) for i in (0, 8))
            assert (r["prefix_chars"], r["middle_chars"]) == (a, b - a)
            assert r["output"].endswith("<M>" + text[a:b])
        assert r["form"] == "plain" or not (r["doc_id"] in (200, 201, 202))


def brute_force(rows: list, longest: int, min_count: int, top: int) -> list:
    """The collocations of (lang, text) rows by counting every phrase as text."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                for i in range(len(found) - size + 1):
                    counts[lang or "und"][tuple(found[i:i + size])] += 1
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + m] for p, a in frequent.items() for m in range(2, len(p))
                  for i in range(len(p) - m + 1) if 100 * a >= 50 * frequent[p[i:i + m]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k)
                                 for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_equal_brute_force(spark, longest):
    rng = random.Random(5)
    vocabulary = [*words(25, 8), "É", "x y", "New"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(
        rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r"])
        for _ in range(rng.randint(0, 120)))) for _ in range(250)]
    rows += [("en", None), ("fr", ""), ("fr", "a b " * 20_000), ("en", rows[3][1])]
    docs = spark.createDataFrame([(i // 2 * 2, t, lang, 7) for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, phrase int")
    got = sorted(map(tuple, collocations.collocations(docs, longest, 5, top=40).collect()))
    assert got == brute_force(rows, longest, 5, 40)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_slices_do_not_change_phrase_counts(monkeypatch):
    import pandas as pd
    rows = pd.DataFrame({"doc": range(9), "language": 5, "text": [
        " ".join(random.Random(i).choices("abc", k=50)) for i in range(9)]})

    class Everything:
        value = np.full(1 << (collocations.FILTER_BITS - 3), 255, np.uint8)

    found = []
    for group, size in ((1 << 21, 1 << 19), (60, 7)):
        monkeypatch.setattr(collocations, "GROUP", group)
        monkeypatch.setattr(collocations, "SLICE", size)
        parts = pd.concat(collocations._run_counts(Everything, 3)([rows]))
        found.append(parts.groupby(["key", "key2"])["n"].sum().to_dict())
    assert found[0] == found[1] and len(found[0]) == 1 + 3 + 9 + 27


def test_a_run_of_words_takes_two_bytes_until_it_is_frequent():
    import pandas as pd
    texts = [" ".join(words(20_000, i)) + " so to say" * 4 for i in range(3)]
    rows = pd.DataFrame({"language": 5, "text": texts})
    listed = pd.concat(collocations._half_counts(3, 10)([rows])).sort_values("part")
    runs = sum(2 * len(t.split()) for t in texts)
    assert listed["low"].map(len).sum() <= 2 * runs
    kept = pd.concat(collocations._frequent_halves(10)([listed[:100], listed[100:]]))
    hashes, offsets = collocations._words([collocations._clean(t) for t in texts])
    found = np.concatenate([r for _, r, _, _ in collocations._runs(
        hashes, offsets, rows["language"], 3) if len(r) and r[0] & np.uint64(15) > 1])
    halves, n = np.unique(found >> np.uint64(32), return_counts=True)
    assert set(halves[n >= 10].tolist()) == set(
        (kept["key"].to_numpy().view(np.uint64) >> np.uint64(32)).tolist()) != set()


def test_phrases_of_texts_without_an_id_are_read(spark):
    docs = spark.createDataFrame([(None, "red tape " * 12, "en")],
                                 "doc_id long, text string, lang string")
    assert "red tape" in {r["phrase"] for r in collocations.collocations(
        docs, longest=2).collect()}
