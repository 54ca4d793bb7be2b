"""Document extracts written as JSON lines, published together or not at all.

``extract_documents`` runs the purchase-order, payment and payment-terms extracts over the
given tables and writes each to its own folder under one run folder. Only after every dataset
is written does the run folder get its number, so a failed run leaves the previous output as it
was and readers never see half a run. The highest number is the current output. Earlier runs stay
on disk for readers that still use them; a retention job of the storage can drop them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.payables import payment_details
from ledgerline.plans.purchasing import purchase_orders, write_documents
from ledgerline.plans.terms import payment_terms
from ledgerline.session import scratch_folder
from ledgerline.sources.paths import list_names, publish_folder
from ledgerline.sources.tables import Tables

DATASETS = ("purchase_orders", "payment_details", "payment_terms")


def _documents(t: Tables, name: str, updated_since) -> DataFrame:
    if name == "purchase_orders":
        return purchase_orders(t, updated_since=updated_since, sort=False)
    if name == "payment_details":
        return payment_details(t, updated_since=updated_since, sort=False)
    return payment_terms(t.terms, updated_since=updated_since, sort=False)


def _runs(spark: SparkSession, out_root: str) -> list[int]:
    return sorted(int(n.removeprefix("run=")) for n in list_names(spark, out_root)
                  if n.startswith("run="))


def latest_run(spark: SparkSession, out_root: str) -> str | None:
    """Folder of the latest published run under ``out_root``, if any."""
    runs = _runs(spark, out_root)
    return f"{out_root.rstrip('/')}/run={runs[-1]}" if runs else None


def extract_documents(t: Tables, out_root: str, updated_since=None) -> DataFrame:
    """Write every document dataset under a new run folder, then publish the run.

    Returns one row per dataset with the number of documents written and its folder.
    """
    spark, out_root = t.spark, out_root.rstrip("/")
    draft = f"{out_root}/_drafts/{uuid.uuid4().hex}"

    def extract(name: str) -> tuple[str, int]:
        counted = Observation()
        docs = _documents(t, name, updated_since).observe(counted,
                                                          F.count(F.lit(1)).alias("rows"))
        write_documents(docs, f"{draft}/{name}")
        return name, counted.get["rows"]

    # The datasets are independent jobs; submitting them together lets the scheduler
    # overlap them. Any failure propagates before the run is published.
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        report = list(pool.map(extract, DATASETS))
    number = max(_runs(spark, out_root), default=0) + 1
    while not publish_folder(spark, draft, f"{out_root}/run={number}"):
        number += 1
    return spark.createDataFrame([(name, rows, f"{out_root}/run={number}/{name}")
                                  for name, rows in report],
                                 "dataset string, rows bigint, path string")


def run_extract_documents(spark: SparkSession, root: str) -> DataFrame:
    return extract_documents(Tables(spark, root), scratch_folder(spark, "documents"))
