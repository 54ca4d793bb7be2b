"""Exact deduplication that no large group of copies can slow down.

Texts are grouped by digest *and* content, so two texts that share a digest stay apart.
Copies meet in three steps. Each task first combines the copies it holds itself (Spark's
map-side aggregation). The task's number then salts the digest, so that a text with copies
in every task is merged by several reducers. Last, the few salt winners are combined.

NULL counts as the empty text. Of equal texts the row with the largest id stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, unused

SALTS = 32


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _combined(rows: DataFrame, winner: Column) -> DataFrame:
    """One row per distinct content: its ``digest``, ``content``, ``winner`` and ``copies``.

    ``rows`` has ``digest`` and ``content``; ``winner`` is the value whose maximum stays.
    """
    salted = rows.select("digest", (F.spark_partition_id() % SALTS).alias("salt"), "content",
                         winner.alias("winner"))
    merged = salted.groupBy("digest", "salt", "content").agg(
        F.max("winner").alias("winner"), F.count(F.lit(1)).alias("copies"))
    return merged.groupBy("digest", "content").agg(
        F.max("winner").alias("winner"), F.sum("copies").alias("copies"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per row of ``docs``: its id, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    A row repeated with the same id counts as another copy, and each repetition of the id
    that stays is marked as kept; ``drop_copies`` returns such a row once. An empty table
    gives an empty result.
    """
    content = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), digest(content).alias("digest"),
                       content.alias("content"))
    # A second checksum of the content leads each row to its group, even if texts share a
    # digest, so that the join back moves no text.
    check = F.xxhash64("content", F.length("content")).alias("check")
    groups = _combined(rows, F.col("id")).select("digest", check, "winner", "copies")
    return rows.select("id", "digest", check).join(groups, ["digest", "check"]).select(
        F.col("id").alias(id_col), "digest", F.col("winner").alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("id") == F.col("winner")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest id, all columns kept.

    Rows that repeat an id and its text count as copies too; of those, the largest in the
    other columns' values stays. The surviving row travels with its content through the
    grouping, so nothing is joined back. Columns must be orderable (no maps).
    """
    content, digest = unused(docs, "content"), unused(docs, "digest")
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    row = F.struct(F.col(id_col).alias("id"), F.col(text_col).isNotNull().alias("has_text"),
                   *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    rows = docs.withColumns({content: F.coalesce(F.col(text_col), F.lit(""))})
    rows = rows.withColumn(digest, sha256_hex(F.col(content)))
    groups = _combined(rows.select(F.col(digest).alias("digest"), F.col(content).alias("content"),
                                   row.alias("row")), F.col("row"))
    back = {id_col: F.col("winner.id"),
            text_col: F.when(F.col("winner.has_text"), F.col("content")),
            **{c: F.col(f"winner.c{i}") for i, c in enumerate(others)}}
    return groups.select(*[back[c].alias(c) for c in docs.columns])


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id that stays for its text and the number of equal texts."""
    marked = mark_copies(read(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))
