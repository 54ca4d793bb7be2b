"""Co-located storage for the tables that are always joined on the same keys.

PO lines meet their headers on (po_no, company_no) in nearly every purchasing job, and
payment details meet payments on (check_no, bank_no, company_no). Stored as catalog
tables bucketed and sorted on those keys with the same bucket count, the joins read
matching buckets side by side and plan no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import Tables

# Tables, their join keys, grouped so tables joined together share one bucketing.
CO_LOCATED = {
    "po_hdr": ("po_no", "company_no"),
    "po_line": ("po_no", "company_no"),
    "payments": ("check_no", "bank_no", "company_no"),
    "payment_detail": ("check_no", "bank_no", "company_no"),
}


def write_bucketed(df: DataFrame, table: str, keys, buckets: int) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``keys``."""
    (df.write.mode("overwrite").format("parquet")
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table))


def load_co_located(t: Tables, database: str, buckets: int) -> Tables:
    """Store the co-located tables of ``t`` in ``database``; return tables read from it.

    Tables other than the co-located ones are read as before. ``buckets`` should make
    each bucket a comfortable task (a few hundred MB of the larger table).
    """
    spark: SparkSession = t.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    frames = {}
    for name, keys in CO_LOCATED.items():
        write_bucketed(t[name], f"{database}.{name}", keys, buckets)
        frames[name] = spark.table(f"{database}.{name}")
    return t.with_frames(**frames)
