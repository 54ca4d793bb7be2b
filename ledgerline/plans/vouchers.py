"""Payable voucher documents: header figures, default location and detail lines.

A voucher's details are the union of its invoice lines, its purchase-account charges
and its VAT rows. Only details whose account exists in the chart of accounts are kept;
the chart is used as an existence test (a semi join), so a duplicated chart row never
multiplies details.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import clean_text, decode_currency, is_yes, ts_literal
from ledgerline.operators.shaping import (
    attach_children,
    clamp_page_size,
    listing_summary,
    nest_children,
    page,
)
from ledgerline.sources.tables import Tables

VOUCHER_FLOOR = dt.datetime(2020, 1, 1)
# Detail types in the order a voucher lists them.
DETAIL_TYPES = ("CHARGE", "LINE", "VAT")
DETAIL_AMOUNT = "decimal(19,4)"


def dbl(name: str) -> F.Column:
    return F.col(name).cast("double")


def voucher_locations(apinv_hdr: DataFrame, location: DataFrame) -> DataFrame:
    """Each voucher's default location: the lowest location of its company and branch.

    Locations are reduced to one row per (company, branch) first, so the join to the
    vouchers is an equi-join against a table no larger than the number of branches.
    """
    lowest = location.groupBy("company_id", "default_branch_id").agg(
        F.min("location_id").alias("location_id"))
    return (apinv_hdr.select("voucher_no", "company_no", "branch_id")
            .join(lowest, (F.col("company_no") == F.col("company_id"))
                  & (F.col("branch_id") == F.col("default_branch_id")), "left")
            .select("voucher_no", "company_no", "branch_id", "location_id"))


def voucher_details(headers: DataFrame, apinv_line: DataFrame,
                    voucher_purchase_acct: DataFrame, apinv_hdr_vat: DataFrame,
                    vat_code: DataFrame, chart_of_accts: DataFrame) -> DataFrame:
    """Invoice lines, charges and VAT rows of the given vouchers, with known accounts only."""
    hdr = headers.select("voucher_no", "vendor_id", "invoice_no",
                         F.col("company_no").alias("hdr_company_no"))
    chart = chart_of_accts.select("account_no", "company_no").distinct()
    zero = F.lit(0).cast(DETAIL_AMOUNT)

    lines = (apinv_line.join(hdr.select("voucher_no", "vendor_id"), "voucher_no")
             .join(chart, (F.col("purchase_account") == chart["account_no"])
                   & (apinv_line["company_no"] == chart["company_no"]), "left_semi")
             .select("voucher_no", "vendor_id", F.lit("LINE").alias("detail_type"),
                     "item_id", "description",
                     F.col("quantity").cast(DETAIL_AMOUNT).alias("quantity"),
                     F.col("unit_price").cast(DETAIL_AMOUNT).alias("unit_price"),
                     F.col("purchase_amount").cast(DETAIL_AMOUNT).alias("purchase_amount"),
                     "disputed_flag",
                     F.col("disputed_amt").cast(DETAIL_AMOUNT).alias("disputed_amount"),
                     F.col("freight_amount").cast(DETAIL_AMOUNT).alias("line_freight_amount"),
                     F.col("freight_amount_display").cast(DETAIL_AMOUNT)
                     .alias("line_freight_amount_display")))
    charges = (voucher_purchase_acct.join(hdr, "voucher_no")
               .join(chart, (F.col("purchase_acct_no") == chart["account_no"])
                     & (F.col("company_id") == chart["company_no"]), "left_semi")
               .select("voucher_no", "vendor_id", F.lit("CHARGE").alias("detail_type"),
                       F.col("purchase_desc").alias("item_id"),
                       F.col("invoice_no").alias("description"),
                       F.lit(1).cast(DETAIL_AMOUNT).alias("quantity"),
                       F.col("purchase_amt").cast(DETAIL_AMOUNT).alias("unit_price"),
                       F.col("purchase_amt").cast(DETAIL_AMOUNT).alias("purchase_amount"),
                       "disputed_flag",
                       F.when(F.col("disputed_flag") == "Y", F.col("purchase_amt"))
                       .otherwise(zero).cast(DETAIL_AMOUNT).alias("disputed_amount"),
                       zero.alias("line_freight_amount"),
                       zero.alias("line_freight_amount_display")))
    known_vat = vat_code.join(chart_of_accts.select("chart_of_accts_uid").distinct(),
                              "chart_of_accts_uid", "left_semi")
    vat_flag = F.coalesce(F.col("disputed_flag"), F.lit("N"))
    vats = (apinv_hdr_vat.join(hdr.select("voucher_no", "vendor_id"), "voucher_no")
            .join(known_vat, "vat_code_uid")
            .select("voucher_no", "vendor_id", F.lit("VAT").alias("detail_type"),
                    F.col("vat_cd").alias("item_id"), "description",
                    F.lit(1).cast(DETAIL_AMOUNT).alias("quantity"),
                    F.col("tax_amt").cast(DETAIL_AMOUNT).alias("unit_price"),
                    F.col("tax_amt").cast(DETAIL_AMOUNT).alias("purchase_amount"),
                    vat_flag.alias("disputed_flag"),
                    F.when(vat_flag == "Y", F.col("tax_amt")).otherwise(zero)
                    .cast(DETAIL_AMOUNT).alias("disputed_amount"),
                    zero.alias("line_freight_amount"),
                    zero.alias("line_freight_amount_display")))
    return lines.unionByName(charges).unionByName(vats)


def select_vouchers(apinv_hdr: DataFrame, voucher_no=None, vendor=None, updated_since=None,
                    floor=VOUCHER_FLOOR) -> DataFrame:
    cond = F.col("date_created") >= ts_literal(floor)
    if voucher_no is not None:
        cond &= F.col("voucher_no") == F.lit(int(voucher_no))
    if vendor is not None:
        cond &= F.col("vendor_id") == F.lit(int(vendor))
    if updated_since is not None:
        cond &= F.col("date_last_modified") >= ts_literal(updated_since)
    return apinv_hdr.where(cond)


def vouchers(t: Tables, voucher_no=None, vendor=None, updated_since=None,
             sort: bool = True, page_no: int | None = None, size: int | None = None
             ) -> DataFrame:
    """Voucher documents: header figures plus ordered detail lines (CHARGE, LINE, VAT).

    With ``page_no`` the headers are paged by voucher number before any detail is read.
    """
    hdr = select_vouchers(t.apinv_hdr, voucher_no, vendor, updated_since)
    if page_no is not None:
        hdr = page(hdr, [F.col("voucher_no")], page_no, clamp_page_size(size))
    loc = voucher_locations(hdr, t.location).select("voucher_no", "location_id")
    details = voucher_details(hdr, t.apinv_line, t.voucher_purchase_acct, t.apinv_hdr_vat,
                              t.vat_code, t.chart_of_accts)
    fields = [F.col("detail_type"), clean_text("item_id").alias("item_id"),
              clean_text("description").alias("description"),
              dbl("quantity").alias("quantity"), dbl("unit_price").alias("unit_price"),
              dbl("purchase_amount").alias("purchase_amount"),
              is_yes("disputed_flag").alias("disputed"),
              dbl("disputed_amount").alias("disputed_amount"),
              dbl("line_freight_amount").alias("line_freight_amount"),
              dbl("line_freight_amount_display").alias("line_freight_amount_display")]
    nested = nest_children(details, ["voucher_no", "vendor_id"],
                           [F.col("detail_type"), F.col("item_id")], fields, "lines")
    total = (F.col("amount_paid") + F.col("terms_amount_taken")
             + F.col("iva_withheld_amount") + F.col("iva_terms_amount_taken"))
    header = F.struct(
        F.col("voucher_no"), F.col("vendor_id"), clean_text("company_no").alias("company_id"),
        clean_text("branch_id").alias("branch_id"), F.col("location_id"),
        F.when(F.col("po_no").isNull(), F.lit("Non-PO")).otherwise(F.lit("PO")).alias("po_type"),
        F.col("po_no"), clean_text("invoice_no").alias("invoice_no"), F.col("invoice_date"),
        dbl("home_currency_amt").alias("home_currency_amount"),
        dbl("invoice_amount").alias("invoice_amount"),
        decode_currency("currency_id", "document").alias("currency_code"),
        dbl("exchange_rate").alias("exchange_rate"), F.col("period"),
        F.col("year_for_period"), is_yes("disputed_flag").alias("disputed"),
        dbl("freight_amount").alias("freight_amount"),
        dbl("terms_amount_taken").alias("terms_amount_taken"),
        dbl("amount_paid").alias("amount_paid"),
        total.cast("double").alias("total_amount_paid"),
        is_yes("paid_in_full").alias("paid_in_full"), is_yes("approved").alias("approved"),
        is_yes("reverse_flag").alias("canceled"), F.col("date_created"),
        F.col("date_last_modified"))
    docs = attach_children(hdr.join(loc, "voucher_no", "left"), nested,
                           ["voucher_no", "vendor_id"], "lines")
    out = docs.select("voucher_no", header.alias("header"), "lines")
    return out.orderBy("voucher_no") if sort else out


def voucher_page_summary(t: Tables, page_no: int = 1, size: int | None = None,
                         voucher_no=None, vendor=None, updated_since=None) -> DataFrame:
    """Paging footer of the voucher listing, counting headers."""
    return listing_summary(select_vouchers(t.apinv_hdr, voucher_no, vendor, updated_since),
                           page_no, size)
