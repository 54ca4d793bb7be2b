"""Language identification by cross-parsing.

A suffix automaton of sample text accepts exactly the substrings of that text. Reading a
document through it cuts the document into the longest phrases the sample contains: text
in the sample's language needs few, long phrases, other text many short ones. The language
with the fewest phrases per character wins.

Only lower-cased letters count; runs of anything else are one gap. Texts are read in
blocks of ``BLOCK`` characters, side by side in numpy, and phrases end with their block,
so a text of any length is read whole. Without a letter the language is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import fold, read

#: Sample text per language, at most: documents, and characters of all of them.
FIT_TEXTS, FIT_CHARS = 24, 30_000
BLOCK = 256
#: A phrase costs the logarithm of its sample's length, since longer samples hold longer
#: phrases of any language. So many characters are added, lest a tiny sample seem cheap.
FLOOR = 4096
UNKNOWN = "und"
#: Characters coded at a time, so that memory does not grow with a batch of long texts.
CHARS_AT_ONCE = 1 << 21

_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])


def _folded(text: str) -> np.ndarray:
    """Code points of the lower-cased text, each run without letters as one 0.

    Letters beyond the basic plane share code point 0xFFFF.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_LETTER[points], np.minimum(points, 0xFFFF), 0)
    return points[(points > 0) | (np.concatenate(([1], points[:-1])) > 0)]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``codes``."""
    follow, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and code not in follow[state]:
            follow[state][code] = new
            state = link[state]
        if state >= 0:
            target = follow[state][code]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = link[new] = copy
                while state >= 0 and follow[state].get(code) == target:
                    follow[state][code] = copy
                    state = link[state]
        last = new
    return follow


def parsing_table(codes: list[int], symbols: int) -> np.ndarray:
    """What reading a symbol does in each state, as a flat array.

    Entry [state, symbol] is twice the next state's offset, plus 1 if the symbol opens a
    new phrase. The last symbol is padding, which leads back to the start for free.
    """
    follow = suffix_automaton(codes)
    start = np.ones(symbols, np.int64)  # a symbol the sample lacks is a phrase by itself
    for code, target in follow[0].items():
        start[code] = 2 * target * symbols + 1
    table = np.tile(start, (len(follow), 1))
    for state, found in enumerate(follow[1:], 1):
        for code, target in found.items():
            table[state, code] = 2 * target * symbols
    table[:, -1] = 0
    return table.ravel().astype(np.int32 if table.max() < 2**31 else np.int64)


@dataclass
class LanguageModel:
    names: list[str]
    codes: np.ndarray          # [0x10000] code point -> symbol
    tables: list[np.ndarray]   # one parsing table per language
    symbols: int
    weights: np.ndarray        # what a phrase of each language costs

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """The weighted number of phrases of each folded text in each language."""
        blocks = np.array([-(-len(t) // BLOCK) for t in texts])
        lanes = np.full((blocks.sum(), BLOCK), self.symbols - 1, np.int32)
        flat, at = lanes.reshape(-1), 0
        for text, n in zip(texts, blocks):
            flat[at:at + len(text)] = self.codes[text]
            at += n * BLOCK
        steps = np.ascontiguousarray(lanes.T)
        owner = np.repeat(np.arange(len(texts)), blocks)
        found = np.zeros((len(texts), len(self.names)))
        for i, table in enumerate(self.tables):
            state, count = np.zeros(len(lanes), table.dtype), np.zeros(len(lanes), np.int64)
            for symbols in steps:
                read = table[state + symbols]
                count += read & 1
                state = read >> 1
            found[:, i] = np.bincount(owner, count, len(texts))
        return found * self.weights / max(self.weights)

    def predict(self, texts) -> pd.DataFrame:
        """Language and score of each text; the score is 1 if no other language comes near."""
        folded = [_folded(t or "") for t in texts]
        readable = np.array([bool(t.any()) for t in folded], bool)
        lang, score = np.full(len(folded), UNKNOWN, object), np.zeros(len(folded))
        todo = np.flatnonzero(readable) if self.names else np.zeros(0, int)
        if len(todo):
            group = np.cumsum([len(folded[i]) for i in todo]) // CHARS_AT_ONCE
            for own in np.split(todo, np.flatnonzero(np.diff(group)) + 1):
                phrases = self.phrases([folded[i] for i in own])
                share = np.exp(phrases.min(axis=1, keepdims=True) - phrases)
                best = phrases.argmin(axis=1)
                lang[own] = np.array(self.names, object)[best]
                score[own] = (share / share.sum(axis=1, keepdims=True))[range(len(own)), best]
        return pd.DataFrame({"lang": lang, "score": score})


def model_from_samples(samples: dict[str, str]) -> LanguageModel:
    """A model of one sample text per language."""
    folded = {name: t for name, text in sorted(samples.items()) if (t := _folded(text)).any()}
    letters = np.unique(np.concatenate(list(folded.values()) or [[0]]))
    letters = letters[letters > 0].astype(int)
    codes = np.full(0x10000, len(letters) + 1, np.int32)  # letters that no sample has
    codes[0], codes[letters] = 0, np.arange(1, len(letters) + 1)
    symbols = len(letters) + 3
    tables = [parsing_table(codes[t].tolist(), symbols) for t in folded.values()]
    sizes = np.array([len(t) for t in folded.values()])
    return LanguageModel(list(folded), codes, tables, symbols, np.log(sizes + FLOOR))


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text", max_texts: int = FIT_TEXTS,
                  max_chars: int = FIT_CHARS) -> LanguageModel:
    """Fit to the texts labelled with a language in ``lang_col``.

    Each language's sample is up to ``max_texts`` whole texts with ``max_chars`` characters
    together. Texts of about average share come first, in the order of their ids' hashes, then
    shorter and longer ones, those nearest to it first. One text is used whatever its length.
    """
    chars, share = F.length(text_col), max_chars // max_texts
    apart = F.when(chars.between(share // 2, 2 * share), 0).otherwise(F.abs(chars - share))
    ranked = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), apart.alias("apart"), chars.alias("chars"),
                      F.xxhash64(id_col).alias("rank"), F.col(id_col).alias("id"),
                      F.col(text_col).alias("text")))
    order = Window.partitionBy("lang").orderBy("apart", "rank", "id")
    first = ranked.withColumn("n", F.row_number().over(order)).where(f"n <= {max_texts}")
    so_far = Window.partitionBy("lang").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    chosen = first.withColumn("total", F.sum("chars").over(so_far)).where(
        f"n = 1 OR total <= {max_chars}")
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r["lang"], r["n"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return model_from_samples({name: "\n".join(texts) for name, texts in samples.items()})


def language_of(model: LanguageModel, text: str) -> Column:
    """A struct of the language ``lang`` of the text in column ``text`` and its ``score``."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)
    return F.pandas_udf(predict, "lang string, score double").asNondeterministic()(text)


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learned from two thirds of those that name one."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_of(model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))
