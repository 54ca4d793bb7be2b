"""Supplier master: vendors with mailing address, accounts and default payment terms.

Vendors join their address (by vendor id) and their default terms id; since terms hold
one row per discount tier, a vendor whose terms have several tiers appears once per tier.
The terms table is a reference table bounded by the number of terms ids, and AQE turns
its join into a broadcast after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    clean_text,
    decode_currency,
    is_yes,
    join_nonblank,
    ts_literal,
)
from ledgerline.operators.shaping import clamp_page_size, listing_summary, page
from ledgerline.sources.tables import Tables


def supplier_profiles(vendor: DataFrame, address: DataFrame, terms: DataFrame) -> DataFrame:
    """Flat vendor rows joined to their address and default terms, before shaping."""
    addr = address.withColumnRenamed("delete_flag", "address_delete_flag")
    t = terms.select("terms_id", "terms_desc", "discount_pct", "discount_days", "net_days",
                     F.col("date_last_modified").alias("terms_date_last_modified"))
    return (vendor.join(addr, vendor["vendor_id"] == addr["id"])
            .join(t, vendor["default_terms_id"] == t["terms_id"]).drop("id"))


def suppliers(t: Tables, company=None, updated_since=None, sort: bool = True,
              page_no: int | None = None, size: int | None = None,
              source_id: str | None = None) -> DataFrame:
    """One supplier record per vendor and terms tier, sorted by vendor id.

    ``updated_since`` keeps vendors changed or whose terms changed since then; address
    changes do not count. Accounts are reported only for vendors with a company.
    """
    rows = supplier_profiles(t.vendor, t.address, t.terms)
    if company is not None:
        rows = rows.where(F.col("company_id") == F.lit(str(company)))
    if updated_since is not None:
        since = ts_literal(updated_since)
        rows = rows.where((F.col("date_last_modified") >= since)
                          | (F.col("terms_date_last_modified") >= since))
    company_col = clean_text("company_id")
    active = ~is_yes("address_delete_flag")
    ledger = F.when(company_col.isNotNull() & (F.col("ap_account_no") != ""),
                    F.col("ap_account_no"))
    tax = F.when(company_col.isNotNull() & (F.col("default_purch_acct_no") != ""),
                 F.col("default_purch_acct_no"))
    out = rows.select(
        F.col("vendor_id").cast("string").alias("external_id"),
        F.lit(source_id).cast("string").alias("erp_source_id"),
        F.col("vendor_id").cast("string").alias("supplier_id"),
        active.alias("is_active"), active.alias("is_procurable"),
        company_col.alias("company_id"),
        decode_currency("currency_id", "supplier").alias("currency_code"),
        F.nullif(F.col("vendor_name"), F.lit("")).alias("name"),
        F.nullif(F.col("terms_id"), F.lit("")).alias("payment_term"),
        ledger.alias("ledger_dimension1"), ledger.alias("clearance1_dimension1"),
        tax.alias("tax_dimension1"),
        F.lit(None).cast("string").alias("tax_indicator1"),
        F.lit(None).cast("string").alias("tax_indicator2"),
        clean_text(join_nonblank("mail_address1", "mail_address2")).alias("street_address"),
        F.nullif(F.col("mail_city"), F.lit("")).alias("city"),
        F.nullif(F.col("mail_state"), F.lit("")).alias("state"),
        F.nullif(F.col("mail_postal_code"), F.lit("")).alias("zip"),
        F.nullif(F.col("mail_country"), F.lit("")).alias("country"),
        F.nullif(F.col("central_phone_number"), F.lit("")).alias("telephone"),
        F.nullif(F.col("central_fax_number"), F.lit("")).alias("fax"),
        F.lit(None).cast("string").alias("homepage"),
        F.nullif(F.col("email_address"), F.lit("")).alias("email_address"),
        F.lit(True).alias("prepayment"),
        F.greatest("date_last_modified", "terms_date_last_modified").alias("updated_at"),
        F.struct(F.nullif(F.col("terms_id"), F.lit("")).alias("id"),
                 F.nullif(F.col("terms_desc"), F.lit("")).alias("description"),
                 F.col("discount_pct").alias("discount_percent"),
                 F.col("discount_days").alias("discount_days"),
                 F.col("net_days").alias("net_days")).alias("terms"),
        F.col("vendor_id"))
    # Tiers can agree in days and discount; with the whole record no two rows tie but copies.
    order = [F.col("vendor_id"), F.col("terms.discount_days"), F.col("terms.discount_percent"),
             F.col("terms"), F.col("updated_at"), F.struct(*out.drop("terms").columns)]
    if page_no is not None:
        return page(out, order, page_no, clamp_page_size(size))
    return out.orderBy(*order) if sort else out


def suppliers_summary(t: Tables, page_no: int = 1, size: int | None = None, **filters) -> DataFrame:
    """Paging footer of the supplier listing, which counts a vendor once per terms tier."""
    return listing_summary(suppliers(t, sort=False, **filters), page_no, size)
