"""Stored copies of document datasets, kept current by fetching only what changed.

A store holds two Parquet datasets, each with one folder per run. ``documents`` has what a run
fetched: the documents of changed headers, and a row marked ``removed`` for each changed header
that yields none. Of several rows with one key the latest run's counts. ``cursors`` has the time
up to which a run fetched. It is written last, so a run that was stopped before is repeated by
the next one, whose rows replace all that the stopped run had stored.

Nothing stored is rewritten, so a run costs as much as the changes it fetches. ``copy_current``
starts a new store without outdated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import ts_literal
from ledgerline.plans.purchasing import purchase_orders
from ledgerline.plans.receiving import receipts
from ledgerline.plans.vouchers import vouchers
from ledgerline.sources.paths import list_names
from ledgerline.sources.tables import Tables


@dataclass(frozen=True)
class Dataset:
    """Documents with a unique ``key``, one per row of the ``header`` table at most."""

    header: str
    key: str
    extract: Callable[..., DataFrame]


DATASETS = {
    "purchase_orders": Dataset("po_hdr", "po_no", purchase_orders),
    "receipts": Dataset("inventory_receipts_hdr", "receipt_number", receipts),
    "vouchers": Dataset("apinv_hdr", "voucher_no", vouchers),
}


class DocumentStore:
    """The stored documents of one dataset under ``path``, a folder or file-system URI.

    One run may write at a time: of two that begin together, one fails and changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _runs(self, part: str) -> list[int]:
        return sorted(int(n.removeprefix("run=")) for n in list_names(
            self.spark, f"{self.path}/{part}") if n.startswith("run="))

    def cursor(self) -> dt.datetime | None:
        """The time up to which all changes are stored; None if nothing is."""
        for run in reversed(self._runs("cursors")):
            row = self.spark.read.schema("cursor timestamp_ntz").parquet(
                f"{self.path}/cursors/run={run}").first()
            if row:  # a run stopped while it wrote its cursor left none
                return row["cursor"]
        return None

    def add(self, documents: DataFrame, cursor: dt.datetime | None) -> None:
        """Store ``documents``, which have a column ``removed``, then move the cursor."""
        run = max(self._runs("documents"), default=0) + 1
        documents.write.parquet(f"{self.path}/documents/run={run}")
        self._move_cursor(run, cursor)

    def _move_cursor(self, run: int, cursor: dt.datetime | None) -> None:
        self.spark.createDataFrame([(cursor,)], "cursor timestamp_ntz").coalesce(1).write.parquet(
            f"{self.path}/cursors/run={run}")

    def _latest(self) -> tuple[DataFrame, DataFrame]:
        """All stored rows, and the run that counts for each key that has a document."""
        rows = self.spark.read.parquet(f"{self.path}/documents")
        return rows, (rows.groupBy(self.key).agg(
            F.max("run").alias("run"), F.max_by("removed", "run").alias("removed"))
            .where("NOT removed").drop("removed"))

    def documents(self) -> DataFrame:
        """The current documents. The store must have been written once."""
        rows, latest = self._latest()
        return rows.join(latest, [self.key, "run"], "left_semi").drop("run", "removed")

    def count(self) -> DataFrame:
        """The number of current documents, counted from keys alone."""
        return self._latest()[1].agg(F.count(F.lit(1)).alias("stored"))

    def copy_current(self, path: str) -> "DocumentStore":
        """A new store under ``path`` with the current documents and cursor."""
        copy = DocumentStore(self.spark, path, self.key)
        copy.add(self.documents().withColumn("removed", F.lit(False)), self.cursor())
        return copy


def sync_dataset(t: Tables, dataset: Dataset, store: DocumentStore) -> None:
    """Bring ``store`` up to date with the tables.

    Documents are fetched again if their header changed at or after the cursor, and all of
    them if there is none. The new cursor is read before the documents, so that changes made
    meanwhile are fetched by the next run.
    """
    headers, since = t[dataset.header], store.cursor()
    cursor = headers.agg(F.max("date_last_modified")).first()[0]
    if since is None:
        documents = dataset.extract(t, sort=False).withColumn("removed", F.lit(False))
    else:
        changed = headers.where(F.col("date_last_modified") >= ts_literal(since))
        found = dataset.extract(t.with_frames(**{dataset.header: changed}), sort=False)
        documents = changed.select(dataset.key).join(
            found.withColumn("removed", F.lit(False)), dataset.key, "left").withColumn(
            "removed", F.coalesce("removed", F.lit(True))).select(*found.columns, "removed")
    store.add(documents, cursor)


def sync_documents(t: Tables, path: str, datasets: dict[str, Dataset] | None = None) -> DataFrame:
    """Bring the stores of all datasets under ``path`` up to date.

    Returns one row per dataset with the number of stored documents and the new cursor.
    """
    def sync(name: str, dataset: Dataset) -> DataFrame:
        store = DocumentStore(t.spark, f"{path.rstrip('/')}/{name}", dataset.key)
        sync_dataset(t, dataset, store)
        cursor = t.spark.createDataFrame([(name, store.cursor())],
                                         "dataset string, cursor timestamp_ntz")
        return cursor.crossJoin(store.count()).select("dataset", "stored", "cursor")

    chosen = DATASETS if datasets is None else datasets
    # Independent jobs; submitting them together lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        return reduce(DataFrame.unionByName, pool.map(sync, chosen, chosen.values()))
