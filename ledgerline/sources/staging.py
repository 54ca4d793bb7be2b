"""The staging store: a Parquet table with one row per submission and one folder per batch.

A row holds what became of a submission and, nested, the orders it staged, so a batch is written
by one job. Spark writes it beside the table, and renaming its folder makes the whole batch
visible at once. Batches are numbered in the order of their commits. A batch that is written
again, after a crash or on purpose, gets a new folder, and readers take the latest one.

One writer owns a store. Another one is refused, and so is a second process under the same name:
both would name their folder by the same number, and only one can.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.paths import list_names, publish_folder

#: What a batch's rows have in common is part of their folder's name.
PARTITIONS = ["writer", "batch_id", "first_number", "next_number"]
_FOLDER = re.compile(r"/commit=(\d+)/writer=([^/]+)/batch_id=(-?\d+)/first_number=(\d+)/"
                     r"next_number=(\d+)/")


class StoreInUse(RuntimeError):
    """Another writer owns the store or has just written to it."""


@dataclass(frozen=True, order=True)
class Batch:
    """One commit: a batch and the set numbers reserved for its orders."""

    commit: int
    writer: str
    batch_id: int
    first_number: int
    next_number: int


class StagingStore:
    """Staged batches under ``path``, a folder or file-system URI."""

    def __init__(self, spark: SparkSession, path: str, writer: str = "intake"):
        if not re.fullmatch(r"[A-Za-z0-9_-]+", writer):
            raise ValueError("a writer's name has only letters, digits, '_' and '-'")
        self.spark, self.path, self.writer = spark, path.rstrip("/"), writer

    def commits(self) -> list[Batch]:
        """All commits in order, from the names of their folders; no file is read."""
        if not any(n.startswith("commit=") for n in list_names(self.spark, self.path)):
            return []
        files = self.spark.read.schema("submission_id long").parquet(self.path).inputFiles()
        found = {m.groups() for m in map(_FOLDER.search, files) if m}
        return sorted(Batch(int(c), w, *map(int, rest)) for c, w, *rest in found)

    def numbers_for(self, batch_id: int, orders: int, after: int = 0) -> Batch:
        """The next commit, with the set numbers of a batch of ``orders`` orders.

        They follow all staged numbers and ``after``. A batch that was stored before, however
        long ago, keeps its numbers unless it has grown.
        """
        commits = self.commits()
        if any(c.writer != self.writer for c in commits):
            raise StoreInUse(f"{self.path} belongs to writer {commits[0].writer}")
        number = commits[-1].commit + 1 if commits else 1
        for c in reversed(commits):
            if c.batch_id == batch_id:
                if orders <= c.next_number - c.first_number:
                    return Batch(number, self.writer, batch_id, c.first_number, c.next_number)
                break
        first = max([after + 1, *(c.next_number for c in commits)])
        return Batch(number, self.writer, batch_id, first, first + orders)

    def commit(self, submissions: DataFrame, batch: Batch) -> None:
        """Store a batch's submissions, all or nothing, in place of an earlier run's."""
        draft = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        common = {c: F.lit(getattr(batch, c)) for c in PARTITIONS}
        submissions.withColumns(common).write.partitionBy(*PARTITIONS).parquet(draft)
        if not publish_folder(self.spark, draft, f"{self.path}/commit={batch.commit}"):
            raise StoreInUse(f"another process has just written to {self.path}")

    def submissions(self) -> DataFrame | None:
        """All stored submissions, each with its orders nested; None in an empty store."""
        latest = {c.batch_id: c.commit for c in self.commits()}
        if not latest:
            return None
        folders = [f"{self.path}/commit={c}" for c in sorted(latest.values())]
        rows = self.spark.read.option("basePath", self.path).parquet(*folders)
        return rows.withColumn("batch_id", F.col("batch_id").cast("long")).drop(
            "commit", "writer", "first_number", "next_number")

    def orders(self) -> DataFrame | None:
        """Staged orders, each with its lines nested; None in an empty store."""
        rows = self.submissions()
        return None if rows is None else rows.select("submission_id", "batch_id",
                                                     F.inline("orders"))

    def headers(self) -> DataFrame | None:
        """Staged orders as flat staging header rows (the export's header input)."""
        orders = self.orders()
        return None if orders is None else orders.drop(
            "lines", "submission_id", "position", "set_no", "batch_id")

    def lines(self) -> DataFrame | None:
        """Staged order lines as flat staging line rows (the export's line input)."""
        orders = self.orders()
        return None if orders is None else orders.select(F.inline("lines"))

    def outcomes(self) -> DataFrame | None:
        """What became of each submission."""
        rows = self.submissions()
        return None if rows is None else rows.drop("orders", "failed_order", "failed_rule")

    def rejects(self) -> DataFrame | None:
        """Rejected submissions with their reasons."""
        rows = self.submissions()
        return None if rows is None else rows.where("NOT accepted").select(
            "submission_id", "failed_order", "failed_rule", "reason", "batch_id")
