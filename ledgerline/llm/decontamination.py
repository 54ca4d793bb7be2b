"""Finding documents that contain test questions.

Test items are indexed by their pairs of neighbouring words, with BM25 weights. Every passage
of every document is a query against that index, and all items that score enough come back:
the share of the item's own full score must reach ``SHARE``. Two bounds save most of the work
without changing the result. Passages whose telling pairs cannot add up to that share are set
aside with one running sum over the text. For the others, block-max WAND walks the posting
lists and steps over blocks of items that cannot reach it.

An item found this way is confirmed on the whole document: of the word shingles of its
question, and of those of its answer, at least ``OVERLAP`` must occur in the document. The
answer is the item's last sentence where no column names it. Words are runs of letters and
digits in lower case. Items and documents that are NULL or have no words match nothing; an
item of one word matches only a document of that word alone. Repeated rows of documents each
get their matches, repeated items are each found, and items with equal scores all come back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerline.llm.features import word_hashes
from ledgerline.llm.shingles import WORDS, shingle_hashes
from ledgerline.llm.tables import read
from ledgerline.operators.components import staged

SHARE, OVERLAP = 0.5, 0.8
#: Word pairs in a passage, at least. Passages hold twice the longest item and overlap by
#: half, so that each item lies whole in one of them.
PASSAGE = 128
#: Postings in a block with one upper bound.
BLOCK = 32
#: Characters of test items that one index holds; more items are spread over several.
INDEX_CHARS = 50_000_000
K1, B = 1.2, 0.75

NOT_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
_LAST_SENTENCE = re.compile(r"(?<=[.?!:])\s+(?=\S[^.?!:]*[.?!:]*\s*$)")
MATCH = "array<struct<item_id:{},score:double,question_overlap:double,answer_overlap:double>>"


def words_of(texts) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([(t or "").lower().encode("utf-8", "replace") for t in texts], NOT_WORDS)


def question_and_answer(text: str) -> tuple[str, str]:
    """The text before its last sentence, and that sentence; one sentence is all question."""
    parts = _LAST_SENTENCE.split(text.strip(), maxsplit=1)
    return (parts[0], parts[1]) if len(parts) == 2 else (text, "")


def _shingled(texts: list[str]) -> list[tuple[np.ndarray, int]]:
    """Each text's distinct shingles of five words, or of all its words if it has fewer."""
    hashes, offsets = words_of(texts)
    found = []
    for a, b in zip(offsets, offsets[1:]):
        size = int(max(1, min(WORDS, b - a)))
        found.append((np.unique(shingle_hashes(hashes[a:b], np.array([0, b - a]), size)[0]), size))
    return found


def pairs_of(texts) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*words_of(texts), 2)


@dataclass
class ItemStatistics:
    """What the weights of one index need to know about all items."""

    items: int
    mean: float                   # word pairs in an item
    longest: int
    terms: np.ndarray             # sorted hashes of word pairs
    found_in: np.ndarray          # [terms], the number of items with each

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> ItemStatistics:
        sizes = np.diff(offsets)
        distinct = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        return cls(len(sizes), float(sizes.mean()) if len(sizes) else 0.0,
                   int(sizes.max(initial=0)),
                   *np.unique(np.concatenate([hashes[:0], *distinct]), return_counts=True))


@dataclass
class ItemIndex:
    """Posting lists over test items; ``weights`` are shares of an item's full score."""

    keys: list
    questions: list[tuple[np.ndarray, int]]   # distinct shingles and their number of words
    answers: list[tuple[np.ndarray, int]]
    terms: np.ndarray             # sorted hashes of word pairs
    first: np.ndarray             # [terms + 1], where each term's postings begin
    items: np.ndarray             # postings, ascending within a term
    weights: np.ndarray
    most: np.ndarray              # [terms], the largest weight
    telling: np.ndarray           # [terms], the same, but 0 for common pairs
    needed: float                 # what telling pairs must add up to at least
    passage: int

    @classmethod
    def build(cls, keys: list, questions: list[str], answers: list[str],
              overall: ItemStatistics | None = None) -> ItemIndex:
        """An index of the given items, which are all there are unless ``overall`` tells more."""
        hashes, offsets = pairs_of([f"{q or ''} {a or ''}" for q, a in zip(questions, answers)])
        overall = overall or ItemStatistics.of(hashes, offsets)
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(keys)), sizes)
        terms, term = np.unique(hashes, return_inverse=True)
        pairs, times = np.unique(term * max(1, len(keys)) + owner, return_counts=True)
        term, item = pairs // max(1, len(keys)), pairs % max(1, len(keys))
        found_in = np.bincount(term, minlength=len(terms))
        spread = overall.found_in[np.searchsorted(overall.terms, terms)]
        rarity = np.log(1 + (overall.items - spread + 0.5) / (spread + 0.5))
        longer = sizes[item] / max(1.0, overall.mean)
        weights = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * longer))
        weights /= np.bincount(item, weights, len(keys))[item]
        first = np.concatenate(([0], np.cumsum(found_in))).astype(np.int64)
        most = np.maximum.reduceat(weights, first[:-1]) if len(terms) else np.zeros(0)
        # The most frequent pairs are common as long as no item owes them half the share.
        owed, telling, common = np.zeros(len(keys)), most.copy(), 0.0
        for t in np.argsort(-found_in, kind="stable"):
            own = slice(first[t], first[t + 1])
            owed[item[own]] += weights[own]
            if owed[item[own]].max() > SHARE / 2:
                break
            common, telling[t] = max(common, owed[item[own]].max()), 0
        return cls(keys, _shingled(questions), _shingled(answers), terms, first, item, weights,
                   most, telling, SHARE - common, max(PASSAGE, 2 * overall.longest))

    def search(self, terms: np.ndarray) -> dict[int, float]:
        """Items whose score for the distinct ``terms`` is at least ``SHARE``."""
        at, end = self.first[terms].tolist(), self.first[terms + 1].tolist()
        most, lists, found = self.most[terms].tolist(), list(range(len(terms))), {}
        items, weights = self.items, self.weights
        while True:
            lists = sorted((i for i in lists if at[i] < end[i]), key=lambda i: items[at[i]])
            bound, pivot = 0.0, None
            for n, i in enumerate(lists):
                bound += most[i]
                if bound >= SHARE - 1e-9:
                    pivot = items[at[i]]
                    break
            if pivot is None:
                return found
            while n + 1 < len(lists) and items[at[lists[n + 1]]] == pivot:
                n += 1
            before = lists[:n + 1]
            for i in before:
                at[i] += int(np.searchsorted(items[at[i]:end[i]], pivot))
            # Within their current blocks these lists may owe less than at their best.
            before = [i for i in before if at[i] < end[i]]
            ends = [min(end[i], at[i] + BLOCK) for i in before]
            if sum(weights[at[i]:e].max() for i, e in zip(before, ends)) < SHARE - 1e-9:
                skip = min([items[e - 1] + 1 for e in ends]
                           + [items[at[i]] for i in lists[n + 1:n + 2]])
                skip = max(skip, pivot + 1)
                for i in before:
                    at[i] += int(np.searchsorted(items[at[i]:end[i]], skip))
                continue
            own = [i for i in before if items[at[i]] == pivot]
            score = float(sum(weights[at[i]] for i in own))
            if score >= SHARE - 1e-9:
                found[int(pivot)] = score
            for i in own:
                at[i] += 1

    def matches(self, texts) -> list[list[tuple]]:
        """For each text the confirmed items: (key, score, question share, answer share)."""
        words, bounds = words_of(texts)
        if not len(self.terms):
            return [[] for _ in texts]
        hashes, offsets = shingle_hashes(words, bounds, 2)
        size, stride = self.passage, self.passage // 2
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        sums = np.concatenate(([0], np.cumsum(np.where(known, self.telling[term], 0))))
        counts = np.maximum(1, -(-(np.diff(offsets) - size) // stride) + 1)
        text = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = offsets[text] + nth * stride
        end = np.minimum(start + size, offsets[text + 1])
        found: list[dict[int, float]] = [{} for _ in counts]
        for i in np.flatnonzero(sums[end] - sums[start] >= self.needed - 1e-6):
            passage = slice(start[i], end[i])
            for item, score in self.search(np.unique(term[passage][known[passage]])).items():
                best = found[text[i]]
                best[item] = max(score, best.get(item, 0.0))
        return [self._confirmed(words[bounds[i]:bounds[i + 1]], items) if items else []
                for i, items in enumerate(found)]

    def _confirmed(self, words: np.ndarray, items: dict[int, float]) -> list[tuple]:
        held: dict[int, np.ndarray] = {}  # the document's shingles by their number of words

        def share(own: np.ndarray, size: int) -> float:
            if not len(own):
                return 1.0
            if size not in held:
                held[size] = shingle_hashes(words, np.array([0, len(words)]), size)[0]
            return float(np.isin(own, held[size]).mean())

        rows = []
        for item, score in sorted(items.items()):
            question = share(*self.questions[item])
            answer = share(*self.answers[item])
            if question >= OVERLAP and answer >= OVERLAP:
                rows.append((self.keys[item], score, question, answer))
        return rows


@F.pandas_udf(ArrayType(LongType()))
def _pairs(texts: pd.Series) -> pd.Series:
    hashes, offsets = pairs_of(texts)
    return pd.Series([hashes[a:b].view(np.int64) for a, b in zip(offsets, offsets[1:])],
                     dtype=object)


def item_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 answer_col: str | None = None, chars: int = INDEX_CHARS) -> list[ItemIndex]:
    """Indexes that together hold all items, each of about ``chars`` characters at most.

    Word weights and the length of passages come from all items, so the number of indexes
    does not change what is found.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("key"), F.col(text_col).alias("text"), answer.alias("answer"))
    whole = F.concat_ws(" ", "text", "answer")
    turns = 1 + (items.agg(F.sum(F.length(whole))).first()[0] or 0) // chars
    turn = F.pmod(F.xxhash64("key"), F.lit(turns))
    paired = staged(items.select(turn.alias("turn"), _pairs(whole).alias("pairs")), "item-pairs")
    count, mean, longest = paired.agg(F.count(F.lit(1)), F.avg(F.size("pairs")),
                                      F.max(F.size("pairs"))).first()
    spread = (paired.select("turn", F.explode(F.array_distinct("pairs")).alias("pair"))
              .groupBy("pair")
              .agg(F.count(F.lit(1)).alias("n"), F.collect_set("turn").alias("turns")))
    indexes = []
    for n in range(turns):
        pairs = spread.where(F.array_contains("turns", F.lit(n).cast("long"))).select(
            "pair", "n").toPandas()
        terms = pairs["pair"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        overall = ItemStatistics(count, mean or 0.0, longest or 0, terms[order],
                                 pairs["n"].to_numpy(np.int64)[order])
        rows = sorted(items.where(turn == n).collect(), key=lambda r: r["key"])
        parts = [(r["text"], r["answer"] or "") if answer_col else question_and_answer(r["text"])
                 for r in rows]
        indexes.append(ItemIndex.build([r["key"] for r in rows], [q for q, _ in parts],
                                       [a for _, a in parts], overall))
    return indexes


def contained_items(indexes: list[ItemIndex], text: str, id_type: str = "long") -> Column:
    """An array of the test items that the text in column ``text`` contains, with their
    score and the shares of question and answer found."""
    context = SparkSession.active().sparkContext
    fields = ["item_id", "score", "question_overlap", "answer_overlap"]

    def column(index: ItemIndex) -> Column:
        shared = context.broadcast(index)

        def find(texts: pd.Series) -> pd.Series:
            parts = [texts.iloc[a:a + 500] for a in range(0, len(texts), 500)]
            return pd.Series([[dict(zip(fields, row)) for row in rows] for part in parts
                              for rows in shared.value.matches(part)], dtype=object)
        return F.pandas_udf(find, MATCH.format(id_type)).asNondeterministic()(text)

    return reduce(F.concat, map(column, indexes))


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document that contains a test item, with the item and how much of it was found."""
    indexes = item_indexes(read(spark, root, "benchmark"))
    return (read(spark, root, "documents")
            .select("doc_id", F.explode(contained_items(indexes, "text")).alias("found"))
            .select("doc_id", "found.*"))
