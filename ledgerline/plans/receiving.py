"""Goods receipts matched against vendor invoices.

A receipt line is fully vouched when the invoice lines recorded against it (ignoring
cancelled ones, status 700) cover the received quantity and none is unreconciled;
receipt lines no invoice mentions keep their stored flag. Invoice lines are aggregated
per (receipt, PO line) before they meet receipt lines, so the join carries one row per
receipt line however many invoice lines there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import clean_text, decode_currency, ts_literal
from ledgerline.operators.shaping import (
    clamp_page_size,
    listing_summary,
    nest_children,
    number_rows,
    page,
)
from ledgerline.sources.tables import Tables

# Receipts created before this day are outside the extract's history.
RECEIPT_FLOOR = dt.datetime(2020, 1, 1)
# Invoice line status that marks a cancelled invoice line.
CANCELLED_INVOICE_LINE = 700


def invoiced_by_receipt_line(vendor_invoice_line: DataFrame) -> DataFrame:
    """Quantity invoiced and unreconciled invoice lines per (receipt, PO line).

    Lines with status 700 or NULL status are left out; a NULL reconciled flag counts as
    reconciled.
    """
    live = vendor_invoice_line.where(F.col("row_status_flag") != CANCELLED_INVOICE_LINE)
    return live.groupBy("receipt_number", "po_line_number").agg(
        F.sum("quantity_invoiced").alias("quantity_invoiced"),
        F.count_if(F.col("reconciled_flag") == "N").alias("unreconciled_count"))


def receipt_lines(hdr: DataFrame, line: DataFrame, inv_mast: DataFrame,
                  po_hdr: DataFrame) -> DataFrame:
    """Receipt lines with their header, item and PO; unknown items or POs drop out."""
    items = inv_mast.select("inv_mast_uid", "item_id", "item_desc")
    pos = po_hdr.select(F.col("po_no").alias("po_number"), "company_no", "location_id")
    return (hdr.join(line, "receipt_number").join(items, "inv_mast_uid")
            .join(pos, "po_number"))


def receipt_vouch_status(lines: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Each receipt line's vouched flag from matched invoice totals, else the stored one.

    With a matched invoice aggregate whose receipt number is not 0 the line is 'Y' when
    invoiced >= received and nothing is unreconciled, else 'N'.
    """
    inv = invoiced.withColumn("_matched_receipt", F.col("receipt_number"))
    joined = lines.join(inv, ["receipt_number", "po_line_number"], "left")
    has_match = F.coalesce(F.col("_matched_receipt"), F.lit(0)) != 0
    derived = F.when((F.col("quantity_invoiced") >= F.col("qty_received"))
                     & (F.col("unreconciled_count") == 0), F.lit("Y")).otherwise(F.lit("N"))
    return (joined.withColumn("vouch_complete_derived",
                              F.when(has_match, derived).otherwise(F.col("vouch_complete")))
            .drop("_matched_receipt"))


def select_receipts(hdr: DataFrame, receipt_no=None, po_no=None, updated_since=None,
                    floor=RECEIPT_FLOOR) -> DataFrame:
    cond = (F.col("delete_flag") == "N") & (
        F.col("date_created") >= ts_literal(floor))
    if receipt_no is not None:
        cond &= F.col("receipt_number") == F.lit(int(receipt_no))
    if po_no is not None:
        cond &= F.col("po_number") == F.lit(int(po_no))
    if updated_since is not None:
        cond &= F.col("date_last_modified") >= ts_literal(updated_since)
    return hdr.where(cond)


def receipts(t: Tables, receipt_no=None, po_no=None, updated_since=None,
             sort: bool = True, page_no: int | None = None, size: int | None = None
             ) -> DataFrame:
    """Receipt documents with their lines, each marked fully vouched or not.

    With ``page_no`` the receipts are paged by receipt number before lines are matched.
    """
    hdr = select_receipts(t.inventory_receipts_hdr, receipt_no, po_no, updated_since)
    if page_no is not None:
        hdr = page(hdr, [F.col("receipt_number")], page_no, clamp_page_size(size))
    lines = receipt_lines(hdr, t.inventory_receipts_line, t.inv_mast, t.po_hdr)
    status = receipt_vouch_status(lines, invoiced_by_receipt_line(t.vendor_invoice_line))
    fields = [F.col("po_line_number"), F.col("item_id"), F.col("item_desc"),
              F.col("qty_received"), F.col("unit_size"),
              F.col("unit_of_measure").alias("unit"), F.col("unit_cost"),
              F.col("pricing_unit"), F.col("extended_cost").alias("total"),
              F.col("pricing_unit_size").alias("unitprice_size"),
              F.col("vouch_complete_derived").alias("vouch_complete")]
    keys = ["receipt_number", "po_number", "company_no", "location_id", "currency_id",
            "date_created", "date_last_modified", "approved"]
    nested = nest_children(status, keys, [F.col("po_line_number"), F.col("item_id")], fields,
                           "lines")
    docs = nested.select(
        "receipt_number", "po_number", clean_text("company_no").alias("company_id"),
        "location_id", decode_currency("currency_id", "document").alias("currency"),
        "date_created", "date_last_modified", "approved", "lines")
    return docs.orderBy("receipt_number") if sort else docs


def page_receipt_lines(t: Tables, size: int | None = None, **filters) -> DataFrame:
    """Every line that ``receipts`` keeps with its position and page in receipt order."""
    lines = receipt_lines(select_receipts(t.inventory_receipts_hdr, **filters),
                          t.inventory_receipts_line, t.inv_mast, t.po_hdr)
    numbered = number_rows(lines.select("receipt_number", "po_line_number", "item_id",
                                        "qty_received"),
                           [F.col("receipt_number"), F.col("po_line_number")])
    return numbered.select(
        "position", F.ceil(F.col("position") / clamp_page_size(size)).cast("long").alias("page"),
        "receipt_number", "po_line_number", "item_id", "qty_received")


def receipts_summary(t: Tables, page_no: int = 1, size: int | None = None, **filters) -> DataFrame:
    """Paging footer of the receipt listing, which counts receipt lines."""
    lines = receipt_lines(select_receipts(t.inventory_receipts_hdr, **filters),
                          t.inventory_receipts_line, t.inv_mast, t.po_hdr)
    return listing_summary(lines, page_no, size)


def receipt_line_status(t: Tables) -> DataFrame:
    """Flat receipt lines with matched invoice totals and the derived vouched flag."""
    hdr = select_receipts(t.inventory_receipts_hdr)
    lines = receipt_lines(hdr, t.inventory_receipts_line, t.inv_mast, t.po_hdr)
    return receipt_vouch_status(lines, invoiced_by_receipt_line(t.vendor_invoice_line)).select(
        "receipt_number", "po_line_number", "qty_received", "quantity_invoiced",
        "unreconciled_count", F.col("vouch_complete").alias("stored_flag"),
        F.col("vouch_complete_derived").alias("vouch_complete"))


def three_way_match(po_hdr: DataFrame, po_line: DataFrame, receipt_hdr: DataFrame,
                    receipt_line: DataFrame, vendor_invoice_line: DataFrame) -> DataFrame:
    """Ordered, received and invoiced quantities side by side for every PO line.

    Receipts count when not deleted and name a known PO (matched on PO number, as
    receipts carry no company); invoice lines count when not cancelled. Receipt and
    invoice quantities are summed per (PO, line) before meeting the PO lines, so each
    join carries one row per line. Repeated PO line rows are copies and count once.
    """
    lines = (po_line.join(po_hdr.select("po_no", "company_no"), ["po_no", "company_no"])
             .dropDuplicates(["po_no", "company_no", "line_no"])
             .select("po_no", "company_no", "line_no", "qty_ordered"))
    live = receipt_hdr.where(F.col("delete_flag") == "N").select("receipt_number", "po_number")
    po_key = [F.col("po_number").alias("po_no"), F.col("po_line_number").alias("line_no")]
    received = (receipt_line.join(live, "receipt_number").groupBy(*po_key)
                .agg(F.sum("qty_received").alias("qty_received")))
    invoiced = (vendor_invoice_line.where(F.col("row_status_flag") != CANCELLED_INVOICE_LINE)
                .join(live, "receipt_number").groupBy(*po_key)
                .agg(F.sum("quantity_invoiced").alias("qty_invoiced")))
    zero = F.lit(0).cast("decimal(38,4)")
    out = (lines.join(received, ["po_no", "line_no"], "left")
           .join(invoiced, ["po_no", "line_no"], "left")
           .select("po_no", "company_no", "line_no",
                   F.coalesce("qty_ordered", zero).cast("decimal(38,4)").alias("qty_ordered"),
                   F.coalesce("qty_received", zero).cast("decimal(38,4)").alias("qty_received"),
                   F.coalesce("qty_invoiced", zero).cast("decimal(38,4)").alias("qty_invoiced")))
    o, r, i = F.col("qty_ordered"), F.col("qty_received"), F.col("qty_invoiced")
    return out.withColumn(
        "match_status",
        F.when((o == r) & (r == i), F.lit("matched"))
        .when(r > o, F.lit("over_received"))
        .when(i > r, F.lit("over_invoiced"))
        .when(r < o, F.lit("awaiting_receipt"))
        .otherwise(F.lit("awaiting_invoice")))
