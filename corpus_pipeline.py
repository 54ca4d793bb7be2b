"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each works on all documents its predecessor kept and is
written to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, exact_dedup, near_dedup, packing, quality
from ledgerline.llm.tables import read, unused
from ledgerline.llm.tokens import tokenizer_file
from ledgerline.operators.components import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on all labels, does not reject."""
    model, score = quality.fit_quality(docs, read(spark, sf_dir, "labels")), unused(docs, "score")
    return (docs.withColumn(score, quality.quality_score(model, "text"))
            .where(F.col(score) >= 0.5).drop(score))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near duplicates; a repeated id stays with its group."""
    others = near_dedup.near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    indexes = decontamination.item_indexes(read(spark, sf_dir, "benchmark"))
    found = unused(docs, "found")
    return (docs.withColumn(found, decontamination.contained_items(indexes, "text"))
            .where(F.size(found) == 0).drop(found))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their places in training sequences."""
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents in the folder that pass every stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
