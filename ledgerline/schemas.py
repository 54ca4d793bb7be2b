"""Declared schemas of the ERP tables.

Schemas are fixed, never inferred: every read names its columns and types, so a file
with a drifted type fails loudly instead of silently changing a result.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLAG = "string"
DEC = "decimal(19,4)"
RATE = "decimal(19,9)"
D2 = "decimal(18,2)"
TS = "timestamp_ntz"

TABLE_DDL: dict[str, str] = {
    "contacts": "id string, first_name string, last_name string",
    "inv_loc": "inv_mast_uid bigint, location_id bigint, gl_account_no string",
    "terms": (
        f"terms_id string, terms_desc string, discount_pct {DEC}, discount_days int, "
        "net_days int, day_of_month int, terms_day_of_month int, months int, "
        f"terms_months int, date_last_modified {TS}"
    ),
    "po_hdr": (
        "po_no bigint, company_no string, vendor_id bigint, location_id bigint, "
        "requested_by string, terms string, po_desc string, external_po_no string, "
        f"currency_id int, delete_flag {FLAG}, closed_flag {FLAG}, order_date {TS}, "
        f"date_due {TS}, date_created {TS}, date_last_modified {TS}"
    ),
    "po_line": (
        "po_no bigint, company_no string, line_no int, inv_mast_uid bigint, item_id string, "
        "item_desc string, unit_of_measure string, pricing_unit string, mfg_part_no string, "
        f"qty_ordered {DEC}, qty_received {DEC}, qty_to_vouch {DEC}, unit_price {DEC}, "
        f"unit_size {DEC}, unit_quantity {DEC}, pricing_unit_size {DEC}, "
        f"delete_flag {FLAG}, complete {FLAG}, vouch_completed {FLAG}, "
        f"cancel_flag {FLAG}, closed_flag {FLAG}"
    ),
    "po_hdr_notepad": f"note_id bigint, po_no bigint, topic string, note string, date_created {TS}",
    "apinv_hdr": (
        "voucher_no bigint, vendor_id bigint, po_no bigint, company_no string, branch_id string, "
        "invoice_no string, voucher_ref_inv_no string, ap_account_no string, "
        "cash_account_no string, currency_id int, period int, year_for_period int, "
        f"home_currency_amt {DEC}, invoice_amount {DEC}, freight_amount {DEC}, "
        f"terms_amount_taken {DEC}, amount_paid {DEC}, iva_withheld_amount {DEC}, "
        f"iva_terms_amount_taken {DEC}, exchange_rate {RATE}, disputed_flag {FLAG}, "
        f"paid_in_full {FLAG}, approved {FLAG}, reverse_flag {FLAG}, invoice_date {TS}, "
        f"date_created {TS}, date_last_modified {TS}"
    ),
    "payments": (
        "check_no string, company_no string, bank_no bigint, transmission_method int, "
        f"void {FLAG}, check_date {TS}, date_last_modified {TS}"
    ),
    "payment_detail": (
        "voucher_no bigint, bank_no bigint, check_no string, company_no string, "
        f"amount_paid {DEC}, terms_amount_taken {DEC}"
    ),
    "submissions": f"submission_id bigint, received_at {TS}, payload string",
    "staged_header": (
        f"import_set_no string, customer_id {D2}, customer_name string, company_id string, "
        f"sales_location_id {D2}, customer_po_number string, contact_id string, "
        "contact_name string, taker string, job_name string, order_date string, "
        f"requested_date string, quote string, approved string, ship_to_id {D2}, "
        "ship_to_name string, ship_to_address_1 string, ship_to_address_2 string, "
        "ship_to_city string, ship_to_state string, ship_to_zip_code string, "
        f"ship_to_country string, source_location_id {D2}, carrier_id {D2}, "
        "carrier_name string, route string, packing_basis string, "
        "delivery_instructions string, terms string, terms_desc string, will_call string, "
        "class_1 string, class_2 string, class_3 string, class_4 string, class_5 string, "
        "rma_flag string, freight_code string, third_party_billing_flag_desc string, "
        "capture_usage_default string, allocate string, contract_number string, "
        "invoice_batch_number string, ship_to_email_address string, "
        "set_invoice_exchange_rate_source_desc string, ship_to_phone string, "
        "currency_id string, apply_builder_allowance_flag string, "
        "quote_expiration_date string, promise_date string, exported string"
    ),
    "staged_line": (
        f"import_set_number string, line_no {D2}, item_id string, unit_quantity {D2}, "
        "unit_of_measure string, unit_price string, extended_description string, "
        f"source_location_id {D2}, ship_location_id {D2}, product_group_id string, "
        f"supplier_id {D2}, supplier_name string, required_date string, "
        "expedite_date string, will_call string, tax_item string, ok_to_interchange string, "
        "pricing_unit string, commission_cost string, other_cost string, po_cost string, "
        "disposition string, scheduled string, manual_price_override string, "
        "commission_cost_edited string, other_cost_edited string, capture_usage string, "
        "tag_and_hold_class_id string, contract_bin_id string, contract_no string, "
        f"allocation_qty {D2}, promise_date string"
    ),
    # Tables below are not in every source system export; jobs that need them take
    # them as DataFrames, so any equivalent feed can stand in.
    "inventory_receipts_hdr": (
        "receipt_number bigint, po_number bigint, currency_id int, approved string, "
        f"delete_flag string, date_created {TS}, date_last_modified {TS}"
    ),
    "inventory_receipts_line": (
        "receipt_number bigint, po_line_number int, inv_mast_uid bigint, "
        f"qty_received {DEC}, unit_size {DEC}, unit_cost {DEC}, extended_cost {DEC}, "
        f"pricing_unit_size {DEC}, unit_of_measure string, pricing_unit string, "
        "vouch_complete string"
    ),
    "vendor_invoice_line": (
        "receipt_number bigint, po_line_number int, row_status_flag int, "
        f"quantity_invoiced {DEC}, reconciled_flag string"
    ),
    "inv_mast": (
        "inv_mast_uid bigint, item_id string, item_desc string, "
        "default_sales_discount_group string, extended_desc string, keywords string, "
        f"base_unit string, commodity_code string, weight {DEC}, net_weight {DEC}, "
        f"length {DEC}, width {DEC}, height {DEC}, delete_flag string, inactive string"
    ),
    "location": "location_id bigint, company_id string, default_branch_id string",
    "apinv_line": (
        "voucher_no bigint, item_id string, description string, company_no string, "
        f"purchase_account string, quantity {DEC}, unit_price {DEC}, purchase_amount {DEC}, "
        f"disputed_amt {DEC}, freight_amount {DEC}, freight_amount_display {DEC}, "
        "disputed_flag string"
    ),
    "voucher_purchase_acct": (
        "voucher_no bigint, purchase_desc string, company_id string, purchase_acct_no string, "
        f"purchase_amt {DEC}, disputed_flag string"
    ),
    "apinv_hdr_vat": f"voucher_no bigint, vat_code_uid bigint, tax_amt {DEC}, disputed_flag string",
    "vat_code": "vat_code_uid bigint, chart_of_accts_uid bigint, vat_cd string, description string",
    "chart_of_accts": "chart_of_accts_uid bigint, account_no string, company_no string",
    "vendor": (
        "vendor_id bigint, company_id string, vendor_name string, ap_account_no string, "
        "default_purch_acct_no string, default_terms_id string, currency_id int, "
        f"date_last_modified {TS}"
    ),
    "address": (
        "id bigint, mail_address1 string, mail_address2 string, mail_city string, "
        "mail_state string, mail_postal_code string, mail_country string, "
        "central_phone_number string, central_fax_number string, email_address string, "
        "delete_flag string"
    ),
    "oe_hdr": (
        "order_no bigint, customer_id bigint, location_id bigint, company_id string, "
        "po_no string, taker string, job_name string, ship2_name string, "
        "delete_flag string, completed string, approved string, cancel_flag string, "
        f"order_date {TS}, date_created {TS}, promise_date {TS}"
    ),
    "oe_line": (
        "order_no bigint, line_no int, inv_mast_uid bigint, customer_part_number string, "
        f"qty_ordered {DEC}, qty_allocated {DEC}, qty_invoiced {DEC}, qty_canceled {DEC}, "
        f"unit_size {DEC}, delete_flag string, complete string, cancel_flag string, "
        f"required_date {TS}"
    ),
    "exchange_rate_current": (
        f"from_currency_id int, to_currency_id int, exchange_rate {RATE}, exchange_date {TS}"
    ),
    "periods": (
        "company_no string, year_for_period int, period int, period_closed string, "
        f"beginning_date {TS}, ending_date {TS}, date_last_modified {TS}"
    ),
}


_SIMPLE = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
           "timestamp_ntz": TimestampNTZType()}


def _type(text: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", text)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[text]


def columns_of(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a table, in stored order."""
    fields = re.split(r",\s*(?![^()]*\))", TABLE_DDL[name])
    return [tuple(f.strip().split(" ", 1)) for f in fields]


def schema_of(name: str) -> StructType:
    """The declared StructType of a table."""
    return StructType([StructField(c, _type(t.strip()), True) for c, t in columns_of(name)])
