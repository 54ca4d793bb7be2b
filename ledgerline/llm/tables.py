"""Reading corpus tables and naming helper columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(id_col: str, parts: int) -> Column:
    """Which of ``parts`` folds a row belongs to, from the checksum of its id's text."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
