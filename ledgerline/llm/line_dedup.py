"""Lines that repeat across documents, such as menus and notices, kept only where they first occur.

The result says which lines of a document stay as a compressed bitmap, not as text:
``repeated_lines`` finds the bitmaps and ``without_repeated_lines`` applies them.

Every line becomes one small row: the hash of its key, its document and its position. The rows
are range-partitioned and sorted by all of these, so a key's first row names the first document
that has it, and one pass over a partition tells which lines go. A very frequent line is
spread over many partitions. Each of these knows its own first document only, so each reports
the first document of its last key; with that list, one row per partition, the rows at the
start of the others are decided.

* A line's key is the line without white space at its ends and with A-Z in lower case. Only
  keys of ``MIN_CHARS`` characters or more are compared; a NULL text is one empty line.
* Rows with the same id count as one document, so lines that only they share stay. Each row is
  marked by its own text, also if their texts differ.
* Rows without an id, and lines within their first document, are never dropped. An empty table
  gives an empty result. Other columns are left as they are, whatever their names.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ledgerline.llm.tables import read, unused
from ledgerline.operators.components import staged

MIN_CHARS = 10
_SPACE = " \t\n\v\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keyed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that is long enough: two hashes of its key, document, text, position."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    hashed = F.transform(F.transform(_lines(lower), lambda x: F.btrim(x, F.lit(_SPACE))),
                         lambda x, i: F.when(F.char_length(x) >= MIN_CHARS, F.struct(
                             F.xxhash64(x).alias("key"), F.xxhash64(F.lit(1), x).alias("key2"),
                             i.alias("line"))))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.xxhash64(text).alias("version"),
        F.explode(F.filter(hashed, lambda x: x.isNotNull())).alias("x"))
    return rows.select("x.key", "x.key2", "doc", "version", "x.line")


def _first_occurrences(batches):
    """Per sorted partition: lines that go, lines of its first key that may go, and its last key.

    ``kind`` is 0 for a line that goes, 1 for one that goes if another partition has its key in
    an earlier document, and 2 for the first document of the last key.
    """
    opening = last = None
    for rows in batches:
        if not len(rows):
            continue
        keys = rows[["key", "key2"]].to_numpy()
        docs = rows["doc"].to_numpy()
        if last is None:
            opening = tuple(keys[0])
        new = np.concatenate(([last is None or last[0] != tuple(keys[0])],
                              (keys[1:] != keys[:-1]).any(axis=1)))
        starts = np.flatnonzero(new)
        first = np.concatenate(([last[1] if last else 0], docs[starts]))[np.cumsum(new)]
        undecided = (first == docs) & (keys == opening).all(axis=1)
        last = tuple(keys[-1]), first[-1]
        kind = np.where(first != docs, 0, np.where(undecided, 1, -1)).astype(np.int32)
        yield rows.assign(kind=kind)[kind >= 0]
    if last is not None:
        yield pd.DataFrame({"key": [last[0][0]], "key2": [last[0][1]], "doc": [last[1]],
                            "version": [0], "line": [0], "kind": [2]})


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(lines: np.ndarray) -> bytes:
        keep = np.ones((max(lines) // 8 + 1) * 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return dropped.map(packed)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that lose lines: ``doc``, ``version``, ``n_dropped`` and ``keep``.

    ``keep`` is a zlib-compressed bitmap with a 1 for each line that stays. Lines beyond its
    end stay. ``version`` is a hash of the text that the bitmap belongs to.
    """
    order = ["key", "key2", "doc", "line"]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (_keyed_lines(docs, id_col, text_col).repartitionByRange(partitions, *order)
            .sortWithinPartitions(*order))
    found = staged(rows.mapInPandas(_first_occurrences, "key long, key2 long, doc long, "
                                    "version long, line int, kind int"), "repeated-lines")
    # One row per partition at most.
    begun = found.where("kind = 2").groupBy("key", "key2").agg(F.min("doc").alias("first"))
    late = found.where("kind = 1").join(F.broadcast(begun), ["key", "key2"]).where("first < doc")
    dropped = found.where("kind = 0").select("doc", "version", "line").unionByName(
        late.select("doc", "version", "line"))
    return dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines")).select(
        "doc", "version", F.size("lines").cast("long").alias("n_dropped"),
        _bitmap("lines").alias("keep"))


@F.pandas_udf(StringType())
def kept_lines(texts: pd.Series, keeps: pd.Series) -> pd.Series:
    """The lines of each text that its bitmap keeps, joined by line feeds; NULL without one."""
    def kept(text: str, keep: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i >= len(bits) or bits[i])
    return pd.Series([None if k is None else kept(t, k) for t, k in zip(texts, keeps)],
                     dtype=object)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           dropped: str = "n_dropped") -> DataFrame:
    """``docs`` without lines of earlier documents, and how many went in column ``dropped``."""
    doc, version, keep = (unused(docs, c) for c in ("doc", "version", "keep"))
    marks = repeated_lines(docs, id_col, text_col).select(
        F.col("doc").alias(doc), F.col("version").alias(version), F.col("keep").alias(keep),
        F.col("n_dropped").alias(dropped))
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = docs.drop(dropped).join(marks, (F.col(id_col).cast("long") == F.col(doc))
                                     & (F.xxhash64(text) == F.col(version)), "left")
    # Only texts that lose lines go to Python.
    changed = kept_lines(F.when(F.col(keep).isNotNull(), text), F.col(keep))
    return joined.withColumns({
        text_col: F.when(F.col(keep).isNull(), F.col(text_col)).otherwise(changed),
        dropped: F.coalesce(F.col(dropped), F.lit(0).cast("long"))}).drop(doc, version, keep)


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of lines, how many repeat an earlier one, and what is left."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
