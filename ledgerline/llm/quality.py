"""A quality classifier over statistics of a document's text.

Each text becomes some twenty numbers: how many of its characters are letters, digits,
capitals or symbols, how long and how varied its words and lines are. Boosted trees
learn from labelled documents which of them mark text worth training on. NULL counts as
the empty text, which gets a score like any other.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerline.llm.boosting import Trees, fit_trees
from ledgerline.llm.tables import fold, read

#: Labelled documents that a model is fitted on, at most.
FIT_ROWS = 40_000

_CLASSES = {
    "letters": re.compile(rb"[A-Za-z\x80-\xff]"), "capitals": re.compile(rb"[A-Z]"),
    "digits": re.compile(rb"[0-9]"), "spaces": re.compile(rb"[\t\n\v\f\r ]"),
    "stops": re.compile(rb"[.?]"), "commas": re.compile(rb"[,;:]"), "cries": re.compile(rb"!"),
    "bars": re.compile(rb"[|<>{}\[\]\\/=_]"), "symbols": re.compile(rb"[#$%&*@^~+]"),
}
_IN_CLASS = np.array([[bool(c.match(bytes([b]))) for b in range(256)]
                      for c in _CLASSES.values()], float)


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one text, in a fixed order; all 0 for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    if not words:
        return [0.0] * (len(_CLASSES) + 11)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return [*(_IN_CLASS @ counts / len(data)), np.log1p(len(data)), np.log1p(len(words)),
            sizes.mean(), sizes.std(), sizes.max(), len(set(words)) / len(words),
            len(words) / len(lines), len(set(lines)) / len(lines), np.log1p(len(lines)),
            sum(map(bytes.isalpha, words)) / len(words), counts.max() / len(data)]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                id_col: str = "doc_id", text_col: str = "text",
                max_rows: int = FIT_ROWS) -> Trees:
    """Fit to the documents that ``labels`` (one label of 0 or 1 per id) marks.

    Of more than ``max_rows`` labels, those whose ids hash lowest are used; only they and
    their documents' statistics reach the driver.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1))
              .select(id_col, F.col(label_col).alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    found = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
             .select(F.col(id_col).alias("id"), "label", statistics(text_col).alias("x"))
             .toPandas().sort_values(["id", "label"], kind="stable"))
    width = len(text_statistics(""))
    x = np.array(found["x"].tolist(), float).reshape(len(found), width)
    return fit_trees(x, found["label"].to_numpy())


def quality_score(model: Trees, text: str) -> Column:
    """The probability that the text in column ``text`` is of good quality."""
    def score(texts: pd.Series) -> pd.Series:
        rows = [text_statistics(t) for t in texts]
        return pd.Series(model.predict(np.array(rows, float)) if rows else [], dtype=float)
    return F.pandas_udf(score, "double").asNondeterministic()(text)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labels."""
    docs, held_out = read(spark, root, "documents"), fold("doc_id", 3) == 1
    model = fit_quality(docs, read(spark, root, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality_score(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
