"""A convolutional toxicity classifier for whole texts.

Words are hashed into buckets. Every bucket seen in several labelled texts has a small
learned vector; all others count as unknown. Filters over one, two and
three neighbouring words slide over the text, each keeps its strongest response anywhere,
and a logistic layer weighs those responses. As a maximum over a text does not depend on
how the text is cut, long texts are read in blocks.

Languages differ in how strongly clean text responds, so every language gets its own
threshold. The language is told from common short words of the text itself. Scores are
shifted so that 0.5 is the threshold in every language. NULL and empty texts get the
score of a text without any response.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerline.llm.boosting import sigmoid
from ledgerline.llm.features import word_hashes
from ledgerline.llm.tables import fold, read

#: Labelled documents that a model is fitted on, at most.
FIT_ROWS = 12_000

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 21, 8, 8, (1, 2, 3)
#: Labelled texts in which a word must occur to get a vector.
LEAST_TEXTS = 4
BLOCK = 1 << 16
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

#: Frequent short words by which the language of a text is told.
COMMON_WORDS = {
    "en": "the of and to in is that it for was with",
    "de": "der die und das ist von mit den ein nicht auf",
    "fr": "le la les des et est un une dans pour que",
    "es": "el los las y en por para con una se del",
}


def words_of(texts) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the lower-cased words of all texts, and each text's offsets in them."""
    hashes, offsets = word_hashes([(t or "").lower().encode("utf-8", "replace") for t in texts],
                                  NOT_LETTERS)
    return hashes.astype(np.uint32), offsets


_COMMON = [words_of([w])[0] for w in COMMON_WORDS.values()]


def languages_of(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the number of the language with most common words; the last if none."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.stack([np.bincount(owner[np.isin(hashes, c)], minlength=len(offsets) - 1)
                       for c in _COMMON], axis=1)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), len(_COMMON))


@dataclass
class ToxicityModel:
    rows: np.ndarray                       # [BUCKETS], each bucket's row in vectors
    vectors: np.ndarray                    # [rows, SIZE]; the last, of zeros, is unknown words'
    filters: dict[int, np.ndarray]         # width -> [width, SIZE, FILTERS]
    weights: np.ndarray                    # [len(WIDTHS) * FILTERS]
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(_COMMON) + 1))

    def known(self, hashes: np.ndarray) -> np.ndarray:
        return self.rows[(hashes % BUCKETS).astype(np.int64)]

    def responses(self, words: np.ndarray, offsets: np.ndarray,
                  where: bool = False) -> tuple[np.ndarray, tuple | None]:
        """Each text's strongest response to every filter, 0 at least.

        With ``where``, also the padded words and the positions of those responses in them.
        """
        texts, pads = len(offsets) - 1, max(WIDTHS) - 1
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        starts = np.arange(len(words)) + owner * pads
        padded = np.full(len(words) + texts * pads + pads, len(self.vectors) - 1)
        padded[starts] = words
        best = np.zeros((texts, len(self.weights)), np.float32)
        at = np.zeros(best.shape, np.int64) if where else None
        tables = {k: self.vectors @ f for k, f in self.filters.items()}  # [width, row, filter]
        for a in range(0, len(starts), BLOCK):
            here, text = starts[a:a + BLOCK], owner[a:a + BLOCK]
            first = np.flatnonzero(np.diff(text, prepend=-1))
            for i, k in enumerate(WIDTHS):
                columns = slice(i * FILTERS, (i + 1) * FILTERS)
                found = sum(tables[k][j][padded[here + j]] for j in range(k))
                top = np.maximum.reduceat(found, first)
                if where:
                    sizes = np.diff(first, append=len(here))
                    row, column = np.nonzero(found == np.repeat(top, sizes, axis=0))
                    stronger = top > best[text[first], columns]
                    keep = stronger[np.searchsorted(first, row, "right") - 1, column]
                    at[text[row[keep]], column[keep] + columns.start] = here[row[keep]]
                best[text[first], columns] = np.maximum(best[text[first], columns], top)
        return best, (padded, at) if where else None

    def logits(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        best, _ = self.responses(self.known(hashes), offsets)
        return best @ self.weights + self.bias

    def predict(self, texts) -> np.ndarray:
        hashes, offsets = words_of(texts)
        shift = self.thresholds[languages_of(hashes, offsets)]
        return sigmoid(self.logits(hashes, offsets) - shift)


def _starting_model(hashes: np.ndarray, offsets: np.ndarray, y: np.ndarray,
                    rng: np.random.Generator) -> ToxicityModel:
    """Small random values; a word's first coordinate says how far its texts are toxic."""
    owner = np.repeat(np.arange(len(y)), np.diff(offsets))
    seen = np.unique((hashes % BUCKETS).astype(np.int64) * len(y) + owner)
    texts = np.bincount(seen // len(y), minlength=BUCKETS)
    toxic = np.bincount(seen // len(y), y[seen % len(y)], BUCKETS)
    known = np.flatnonzero(texts >= LEAST_TEXTS)
    rows = np.full(BUCKETS, len(known), np.int32)
    rows[known] = np.arange(len(known))
    texts, toxic, p = texts[known], toxic[known], y.mean()
    vectors = rng.normal(0, 0.02, (len(known) + 1, SIZE))
    vectors[:-1, 0] = np.clip((toxic - texts * p) / np.sqrt(texts * p * (1 - p) + 1), -3, 10) / 5
    vectors[-1] = 0
    filters = {k: rng.normal(0, 0.1, (k, SIZE, FILTERS)) for k in WIDTHS}
    for f in filters.values():
        f[:, 0] += 0.5
    return ToxicityModel(rows, vectors.astype(np.float32),
                         {k: f.astype(np.float32) for k, f in filters.items()},
                         np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -1.0)


def fit_model(hashes: np.ndarray, offsets: np.ndarray, y: np.ndarray, epochs: int = 6,
              rate: float = 0.05, batch: int = 128, seed: int = 7) -> ToxicityModel:
    """Fit to hashed texts and their labels by adaptive gradient steps (Adagrad).

    With one kind of label only, or none, nothing can be learned: every score is below 0.5
    unless all labels are 1.
    """
    rng, y = np.random.default_rng(seed), np.asarray(y, float)
    if len(np.unique(y)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.int32), np.zeros((1, SIZE), np.float32),
                             {k: np.zeros((k, SIZE, FILTERS), np.float32) for k in WIDTHS},
                             np.zeros(len(WIDTHS) * FILTERS, np.float32),
                             3.0 if len(y) and y.all() else -3.0)
    model = _starting_model(hashes, offsets, y, rng)
    rows = model.known(hashes)
    names = ["vectors", "weights", *WIDTHS]
    value = lambda n: model.filters[n] if n in model.filters else getattr(model, n)
    past = {n: np.full(value(n).shape, 1e-3, np.float32) for n in names}
    past_bias = 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for a in range(0, len(y), batch):
            own = order[a:a + batch]
            sizes = offsets[own + 1] - offsets[own]
            words = np.concatenate([rows[offsets[i]:offsets[i + 1]] for i in own])
            best, (padded, at) = model.responses(words, np.concatenate(([0], np.cumsum(sizes))),
                                                 where=True)
            error = (sigmoid(best @ model.weights + model.bias) - y[own]) / len(own)
            steps = {"weights": best.T @ error}
            steps["vectors"] = np.zeros_like(model.vectors)
            pull = (error[:, None] * model.weights * (best > 0)).astype(np.float32)
            for i, k in enumerate(WIDTHS):
                columns = slice(i * FILTERS, (i + 1) * FILTERS)
                d, f = pull[:, columns], model.filters[k]
                steps[k] = np.zeros_like(f)
                for j in range(k):
                    word = padded[at[:, columns] + j]
                    steps[k][j] = np.einsum("tfs,tf->sf", model.vectors[word], d)
                    np.add.at(steps["vectors"], word, d[:, :, None] * f[j].T[None])
            steps["vectors"][-1] = 0
            for n in names:
                past[n] += steps[n] ** 2
                value(n)[...] -= rate * steps[n] / np.sqrt(past[n])
            past_bias += error.sum() ** 2
            model.bias -= rate * error.sum() / past_bias ** 0.5
    _calibrate(model, hashes, offsets, y)
    return model


def _calibrate(model: ToxicityModel, hashes: np.ndarray, offsets: np.ndarray,
               y: np.ndarray) -> None:
    """Set each language's threshold in the middle of the gap with the best F1 score.

    A language with fewer than 10 toxic texts keeps the threshold of all texts together.
    """
    logits, language = model.logits(hashes, offsets), languages_of(hashes, offsets)

    def threshold(of: np.ndarray) -> float:
        order = of[np.argsort(-logits[of], kind="stable")]
        hits = np.cumsum(y[order])
        best = int(np.argmax(2 * hits / (np.arange(1, len(of) + 1) + hits[-1])))
        below = logits[order[min(best + 1, len(order) - 1)]]
        return float((logits[order[best]] + below) / 2)

    model.thresholds[:] = threshold(np.arange(len(y)))
    for i in range(len(model.thresholds)):
        own = np.flatnonzero(language == i)
        if y[own].sum() >= 10:
            model.thresholds[i] = threshold(own)


@F.pandas_udf(BinaryType())
def _hashed(texts: pd.Series) -> pd.Series:
    hashes, offsets = words_of(texts)
    return pd.Series([hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], dtype=object)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 id_col: str = "doc_id", text_col: str = "text",
                 max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit to the documents that ``labels`` (one label of 0 or 1 per id) marks.

    Of more than ``max_rows`` labels, those whose ids hash lowest are used; only they and
    their documents' hashed words reach the driver.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1))
              .select(id_col, F.col(label_col).alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    found = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
             .select(F.col(id_col).alias("id"), "label", _hashed(text_col).alias("words"))
             .toPandas().sort_values(["id", "label"], kind="stable"))
    words = [np.frombuffer(w, np.uint32) for w in found["words"]]
    offsets = np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int64)
    return fit_model(np.concatenate(words or [np.zeros(0, np.uint32)]), offsets,
                     found["label"].to_numpy())


def toxicity_score(model: ToxicityModel, text: str) -> Column:
    """The toxicity, from 0 to 1, of the text in column ``text``; from 0.5 on it is toxic."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.predict(texts), dtype=float)
    return F.pandas_udf(score, "double").asNondeterministic()(text)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 5) == 0
    model = fit_toxicity(docs, read(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity_score(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
