"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import scratch_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then reread files that every executor sees, instead of repeating the work
    above them, also after executors are lost.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The ``component`` of every ``id`` in ``links`` (columns a and b): its smallest id.

    Each round first ties the larger neighbours of every id to its smallest neighbour, then
    the smaller ones, until every component is a star around its smallest id. The number of
    rounds grows with the logarithm of the graph's size, and no task sees a whole component.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return staged(df.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = tidy(links)
    before, now = None, state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        nearest = nearest.select("a", F.least("a", "least").alias("least"))
        larger = tidy(both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"),
                                                                    F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = tidy(smaller.unionByName(least.select("a", F.col("least").alias("b"))))
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
