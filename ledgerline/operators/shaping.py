"""Shared shaping stages: nesting children, first row per key, gap-free numbering, paging.

These are the set-based forms of what a request-at-a-time service does with loops: a
document is one row whose children are an ordered array; a page is a slice of a sorted
result; a global position is computed without funnelling every row through one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerline.session import checkpoint_dir

DEFAULT_PAGE_SIZE = 500
MAX_PAGE_SIZE = 2000
#: Pages that end within so many rows are taken from each task's first rows.
NEAR_ROWS = 100_000


def nest_children(children: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  fields: Sequence[Column], name: str) -> DataFrame:
    """Fold child rows into one ordered array of structs per parent key.

    ``order`` columns lead the collected struct so ``array_sort`` orders by them; they
    are dropped from the elements afterwards. Partial aggregation is not possible for a
    list, so the children are shuffled once on the parent key.
    """
    sort_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, sort_names)],
                      F.struct(*fields).alias("v"))
    return (children.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(packed)).alias("_kids"))
            .select(*keys, F.transform("_kids", lambda x: x["v"]).alias(name)))


def attach_children(parents: DataFrame, nested: DataFrame, keys: Sequence[str],
                    name: str) -> DataFrame:
    """Left-join nested children to their parents; a parent without children gets []."""
    joined = parents.join(nested, on=list(keys), how="left")
    empty = F.array().cast(nested.schema[name].dataType)
    return joined.withColumn(name, F.coalesce(F.col(name), empty))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  n: int = 1) -> DataFrame:
    """The first ``n`` rows of each key in ``order``; planned as a per-key group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a gap-free 1-based global position in ``order``.

    An unpartitioned window would sort every row in one task. Instead rows are range
    partitioned and sorted, then numbered by :func:`number_ordered_partitions`.
    ``order`` must end in a unique tiebreak for positions to be repeatable.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return number_ordered_partitions(ordered, name)


def pinned(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder.

    The rows are persisted first, so the job that counts them and the job that writes
    the checkpoint compute them once; the persisted copy is released afterwards. Later
    passes read the checkpoint and never recompute the lineage.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = kept.checkpoint(eager=True)
    kept.unpersist(blocking=False)
    return fixed


def number_ordered_partitions(ordered: DataFrame, name: str = "position") -> DataFrame:
    """Number rows whose partitions are already in global order, gap-free from 1.

    The partitions are checkpointed to the shared checkpoint folder so every later pass
    sees identical partitions; the rows of each partition are counted (one small row
    per partition), and each row's position is its partition's offset plus its index
    inside the partition.
    """
    fixed = pinned(ordered.withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded side, safe to broadcast.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (fixed.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local_index + 1).cast("long"))
            .drop("_pid", "_mid", "_off"))


def clamp_page_size(size: int | None, default: int = DEFAULT_PAGE_SIZE,
                    maximum: int | None = MAX_PAGE_SIZE) -> int:
    size = default if size is None or size < 1 else size
    return min(size, maximum) if maximum else size


def page(df: DataFrame, order: Sequence[Column], page_no: int, size: int,
         position: str | None = None) -> DataFrame:
    """The sorted slice at offset ``(page - 1) * size``, optionally with its position.

    For pages near the beginning each task keeps only its first rows. For deeper ones positions
    come from :func:`number_rows`, so no task ever sorts all rows before the page. ``order``
    must end in a unique column for pages not to overlap.
    """
    start, name = (max(1, int(page_no)) - 1) * size, position or "_pos"
    if start + size <= NEAR_ROWS:
        rows = df.orderBy(*order).offset(start).limit(size)
        # No more rows than the page has.
        numbered = rows.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + start)
                                   .cast("long"))
    else:
        numbered = number_rows(df, order, name=name)
        numbered = numbered.where(F.col(name).between(start + 1, start + size))
    out = numbered.orderBy(*order)
    return out if position else out.drop("_pos")


def page_footer(total: Column, page_no: int, size: int) -> list[Column]:
    """Paging footer columns from a total: page, size, total, pages and last_page."""
    pages = F.ceil(total / F.lit(size)).cast("long")
    last = F.when(total == 0, F.lit(page_no == 1)).otherwise(F.lit(page_no) >= pages)
    return [F.lit(page_no).cast("int").alias("page"), F.lit(size).cast("int").alias("size"),
            total.cast("long").alias("total"), pages.alias("pages"), last.alias("last_page")]


def listing_summary(df: DataFrame, page_no: int = 1, size: int | None = None,
                    distinct_on: str | None = None, default: int = DEFAULT_PAGE_SIZE,
                    maximum: int | None = MAX_PAGE_SIZE) -> DataFrame:
    """Paging footer of any listing: one row with page, size, total, pages, last_page.

    The total counts rows, or distinct values of ``distinct_on`` (payment terms count
    ids, not tiers). The count aggregates partially on every task, so no rows move.
    """
    size = clamp_page_size(size, default, maximum)
    total = (F.count_distinct(F.col(distinct_on)) if distinct_on
             else F.count(F.lit(1))).alias("_total")
    return df.agg(total).select(*page_footer(F.col("_total"), int(page_no), size))


def pages_for(total: int, size: int) -> int:
    return math.ceil(total / size) if size else 0


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], amount: str,
                   position: str = "position", total: str = "total") -> DataFrame:
    """Each row's 1-based position within its key in ``order``, and the sum of ``amount`` so far.

    A window per key would put a key that holds much of the data into one task. Rows are range
    partitioned by key and order instead, so such a key spans several partitions, and each
    partition adds what the earlier ones hold of it. NULL is a key value of its own.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [*[F.col(k) for k in keys], *order]
    fixed = pinned(df.repartitionByRange(parts, *by).sortWithinPartitions(*by)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first key can have begun earlier: one row per partition at most.
    earlier = (fixed.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"),
                                                F.sum(amount).alias("_sum"))
               .select(F.col("_pid").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in
                                                    enumerate(keys)],
                       F.sum("_n").over(before).alias("_rows"),
                       F.sum("_sum").over(before).alias("_before"))
               .where("_rows IS NOT NULL"))
    same = F.col("_pid") == F.col("_p")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_k{i}"))
    own = Window.partitionBy("_pid", *keys).orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (fixed.withColumn("_row", F.count(F.lit(1)).over(own))
            .withColumn("_own", F.sum(amount).over(own))
            .join(F.broadcast(earlier), same, "left")
            .select(*df.columns, (F.col("_row") + F.coalesce("_rows", F.lit(0))).alias(position),
                    (F.col("_own") + F.coalesce("_before", F.lit(0))).alias(total)))
