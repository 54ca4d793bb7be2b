"""Order template files: a title row and tab-joined values in fixed template layouts.

Each staged order becomes ``order_<no>_header.txt`` (41 template columns) and
``order_<no>_lines.txt`` (47 template columns). Both carry the same 8-character
upper-case hexadecimal set id, derived from the order number by hashing so that a
rerun repeats it. Values are written as stored: nothing is formatted, and a column the
order does not have is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.shaping import first_per_key
from ledgerline.sources.files import write_text_files

# Header template column titles, in file order.
HEADER_TEMPLATE = [
    "Import Set Number", "Order No", "Customer ID", "Order Date", "Ship To Name",
    "Ship To Address1", "Ship To Address2", "Ship To City", "Ship To State", "Ship To Zip",
    "Ship To Country", "PO No", "Job Price Header UID", "Delete Flag", "Completed",
    "Company ID", "Date Created", "Currency", "Exchange Rate", "Terms", "Freight Amount",
    "Tax Amount", "Total Amount", "Discount Amount", "Payment Method", "Credit Card Number",
    "Credit Card Expiration", "Billing Address", "Billing City", "Billing State",
    "Billing Zip", "Billing Country", "Sales Rep", "Notes", "Custom Field 1",
    "Custom Field 2", "Custom Field 3", "Custom Field 4", "Custom Field 5", "Web Order",
    "Web Customer ID",
]

# Line template column titles, in file order; the first 32 follow the staging line layout.
LINE_TEMPLATE = [
    "Import Set Number", "Line No", "Item ID", "Unit Quantity", "Unit of Measure",
    "Unit Price", "Extended Description", "Source Location ID", "Ship Location ID",
    "Product Group ID", "Supplier ID", "Supplier Name", "Required Date", "Expedite Date",
    "Will Call", "Tax Item", "OK to Interchange", "Pricing Unit", "Commission Cost",
    "Other Cost", "PO Cost", "Disposition", "Scheduled", "Manual Price Override",
    "Commission Cost Edited", "Other Cost Edited", "Capture Usage", "Tag and Hold Class ID",
    "Contract Bin ID", "Contract No.", "Allocation Qty", "Promise Date", "Revision Level",
    "Resolve Item Contract", "Sample", "Quote Line No.", "Quote Complete", "Item Description",
    "Invoice No.", "Line No.1", "Line Custom Field 1", "Line Custom Field 2",
    "Line Custom Field 3", "Line Custom Field 4", "Line Custom Field 5", "Line Web Order Ref",
    "Line Web Customer Ref",
]

# Staging header columns that fill header template columns; the rest stay empty.
HEADER_SOURCES = {
    "Order No": "import_set_no", "Customer ID": "customer_id", "Order Date": "order_date",
    "Ship To Name": "ship_to_name", "Ship To Address1": "ship_to_address_1",
    "Ship To Address2": "ship_to_address_2", "Ship To City": "ship_to_city",
    "Ship To State": "ship_to_state", "Ship To Zip": "ship_to_zip_code",
    "Ship To Country": "ship_to_country", "PO No": "customer_po_number",
    "Company ID": "company_id", "Currency": "currency_id", "Terms": "terms",
    "Notes": "delivery_instructions",
}

# The staging line columns, in order, fill the first 32 line template columns.
LINE_SOURCES = [
    "import_set_number", "line_no", "item_id", "unit_quantity", "unit_of_measure",
    "unit_price", "extended_description", "source_location_id", "ship_location_id",
    "product_group_id", "supplier_id", "supplier_name", "required_date", "expedite_date",
    "will_call", "tax_item", "ok_to_interchange", "pricing_unit", "commission_cost",
    "other_cost", "po_cost", "disposition", "scheduled", "manual_price_override",
    "commission_cost_edited", "other_cost_edited", "capture_usage", "tag_and_hold_class_id",
    "contract_bin_id", "contract_no", "allocation_qty", "promise_date",
]


def set_id(key) -> F.Column:
    """Shared 8-character upper-case hexadecimal id of an order, hashed from its key."""
    return F.upper(F.substring(F.sha2(F.col(key).cast("string"), 256), 1, 8))


def _value(name: str | None) -> F.Column:
    return F.lit("") if name is None else F.coalesce(F.col(name).cast("string"), F.lit(""))


def template_records(staged_header: DataFrame, staged_line: DataFrame) -> DataFrame:
    """One row per staged order with both template texts and its file names.

    An order with several header rows uses the one with the smallest rendered row.
    """
    headers = staged_header.where(F.col("import_set_no").isNotNull()
                                  & (F.trim(F.col("import_set_no")) != ""))
    header_row = F.concat_ws("\t", *[
        set_id("import_set_no") if title == "Import Set Number" else
        _value(HEADER_SOURCES.get(title)) for title in HEADER_TEMPLATE])
    rows = headers.select("import_set_no", header_row.alias("_row"))
    one = first_per_key(rows, ["import_set_no"], [F.col("_row")])
    sources = LINE_SOURCES + [None] * (len(LINE_TEMPLATE) - len(LINE_SOURCES))
    line_row = F.concat_ws("\t", *[
        set_id("import_set_number") if title == "Import Set Number" else _value(src)
        for title, src in zip(LINE_TEMPLATE, sources)])
    lines = (staged_line.select(F.col("import_set_number").alias("import_set_no"),
                                F.struct("line_no", line_row.alias("row")).alias("_l"))
             .groupBy("import_set_no").agg(F.array_sort(F.collect_list("_l")).alias("_lines")))
    title_h, title_l = "\t".join(HEADER_TEMPLATE), "\t".join(LINE_TEMPLATE)
    joined = one.join(lines, "import_set_no", "left")
    line_rows = F.coalesce(F.transform("_lines", lambda x: x["row"]), F.array())
    return joined.select(
        "import_set_no", set_id("import_set_no").alias("set_id"),
        F.concat(F.lit("order_"), F.col("import_set_no"), F.lit("_header.txt"))
        .alias("header_file"),
        F.concat(F.lit("order_"), F.col("import_set_no"), F.lit("_lines.txt"))
        .alias("lines_file"),
        F.concat(F.lit(title_h + "\n"), F.col("_row"), F.lit("\n")).alias("header_text"),
        F.concat(F.lit(title_l + "\n"), F.array_join(line_rows, "\n"), F.lit("\n"))
        .alias("lines_text"))


def write_template_files(records: DataFrame, out_dir: str) -> DataFrame:
    """Write both template files of every order; one result row per order."""
    return write_text_files(
        records.select("import_set_no", "set_id", "header_file", "lines_file",
                       F.array("header_file", "lines_file").alias("names"),
                       F.array("header_text", "lines_text").alias("texts")),
        out_dir, "import_set_no")
