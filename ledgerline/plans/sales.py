"""Sales-order status: headers and lines with derived statuses, found by reference.

A reference is either an order number or a job name. Both are matched with equi-joins
(an OR condition would plan a nested loop), then one order is kept per reference: a
number match beats a job-name match, then the lowest order number wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.shaping import attach_children, first_per_key, nest_children
from ledgerline.sources.tables import Tables


def order_status(oe_hdr: DataFrame) -> DataFrame:
    """Each order header with its status, the first matching rule winning."""
    status = (F.when(F.col("cancel_flag") == "Y", F.lit("Canceled"))
              .when(F.col("delete_flag") == "Y", F.lit("Deleted"))
              .when((F.col("completed") == "Y") & (F.col("approved") == "Y"), F.lit("Completed"))
              .when(F.col("approved") == "N", F.lit("Unapproved"))
              .otherwise(F.lit("Open")))
    return oe_hdr.withColumn("status", status)


def _none(name: str) -> F.Column:
    """NULL or zero."""
    return F.coalesce(F.col(name), F.lit(0)) == 0


def order_line_status(oe_line: DataFrame) -> DataFrame:
    """Each order line with its fulfilment status, the first matching rule winning."""
    ordered, invoiced = F.col("qty_ordered"), F.col("qty_invoiced")
    status = (F.when(invoiced >= ordered, F.lit("Fulfilled"))
              .when((invoiced > 0) & (invoiced < ordered), F.lit("Partially Fulfilled"))
              .when(F.col("cancel_flag") == "Y", F.lit("Canceled"))
              .when(F.col("delete_flag") == "Y", F.lit("Deleted"))
              .when(F.col("qty_allocated") > 0, F.lit("In Progress"))
              .when((ordered > 0) & _none("qty_allocated") & _none("qty_invoiced")
                    & _none("qty_canceled"),
                    F.lit("New"))
              .otherwise(F.lit("Unknown")))
    return oe_line.withColumn("status", status)


def order_lines_with_items(oe_line: DataFrame, inv_mast: DataFrame) -> DataFrame:
    """Order lines with their item id in place of the item uid; unknown items drop out."""
    return (oe_line.join(inv_mast.select("inv_mast_uid", "item_id"), "inv_mast_uid")
            .drop("inv_mast_uid"))


def resolve_order_refs(refs: DataFrame, oe_hdr: DataFrame) -> DataFrame:
    """One order per reference (column ``ref``): by number first, then by job name."""
    hdr = oe_hdr.select("order_no", "job_name")
    by_number = refs.join(hdr, F.col("ref").try_cast("bigint") == F.col("order_no")) \
        .select("ref", "order_no", F.lit(0).alias("_rank"))
    by_name = refs.join(hdr, F.col("ref") == F.col("job_name")) \
        .select("ref", "order_no", F.lit(1).alias("_rank"))
    both = by_number.unionByName(by_name)
    return first_per_key(both, ["ref"], [F.col("_rank"), F.col("order_no")]).drop("_rank")


def sales_order_status(t: Tables, refs: DataFrame | None = None) -> DataFrame:
    """Order headers with status and their lines with status, for refs or all orders."""
    hdr = order_status(t.oe_hdr)
    if refs is not None:
        chosen = resolve_order_refs(refs, t.oe_hdr)
        hdr = hdr.join(chosen.select("order_no").distinct(), "order_no", "left_semi")
    lines = order_line_status(order_lines_with_items(
        t.oe_line.join(hdr.select("order_no").distinct(), "order_no", "left_semi"), t.inv_mast))
    line_cols = [c for c in lines.columns if c != "order_no"]
    nested = nest_children(lines, ["order_no"], [F.col("line_no")],
                           [F.col(c) for c in line_cols], "lines")
    header_cols = [F.col(c) for c in hdr.columns if c != "job_name"]
    header = hdr.select(*header_cols, F.col("job_name").alias("order_ref"))
    return attach_children(header, nested, ["order_no"], "lines").orderBy("order_no")
