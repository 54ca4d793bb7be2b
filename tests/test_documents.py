"""Receipts, sales statuses, rates, items, paging footers and template files.

Rows are built by each test and worked out by hand from the business rules.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.shaping import page_footer
from ledgerline.plans import catalog, receiving, sales, templates
from ledgerline.plans.export import read_import_files
from ledgerline.schemas import schema_of
from ledgerline.sources.tables import Tables


def D(x):
    return None if x is None else Decimal(str(x))


def test_receipt_vouch_status_cases(spark):
    # (invoice lines as (quantity, reconciled, status), stored flag, expected), 10 received
    cases = [
        ([], "Y", "Y"),
        ([(6, "Y", 1), (4, "Y", 1)], "N", "Y"),
        ([(6, "Y", 1), (4, "N", 1)], "Y", "N"),
        ([(6, "Y", 1)], "Y", "N"),
        ([(10, None, 1)], "N", "Y"),
        ([(10, "Y", 700), (10, "Y", None)], "N", "N"),
    ]
    lines = spark.createDataFrame(
        [(1, i, D(10), flag) for i, (_, flag, _) in enumerate(cases)],
        "receipt_number bigint, po_line_number int, qty_received decimal(19,4), "
        "vouch_complete string")
    inv = spark.createDataFrame(
        [(1, i, status, D(q), rec) for i, (rows, _, _) in enumerate(cases)
         for q, rec, status in rows], schema_of("vendor_invoice_line"))
    got = {r.po_line_number: r.vouch_complete_derived for r in
           receiving.receipt_vouch_status(lines, receiving.invoiced_by_receipt_line(inv))
           .collect()}
    assert got == {i: c[2] for i, c in enumerate(cases)}


def test_receipt_documents(spark):
    t = Tables(spark, "/nonexistent", **{
        "inventory_receipts_hdr": spark.createDataFrame(
            [(1, 10, 3, "Y", "N", dt.datetime(2024, 1, 1), None),
             (2, 10, 3, "Y", "Y", dt.datetime(2024, 1, 1), None),      # deleted
             (3, 99, 3, "Y", "N", dt.datetime(2024, 1, 1), None),      # unknown PO
             (4, 10, 3, "Y", "N", dt.datetime(2019, 1, 1), None)],     # before history
            schema_of("inventory_receipts_hdr")),
        "inventory_receipts_line": spark.createDataFrame(
            [(1, 2, 7, D(5), None, D(1), D(5), None, "EA", "EA", "N"),
             (1, 1, 7, D(5), None, D(1), D(5), None, "EA", "EA", "Y"),
             (1, 3, 8, D(5), None, D(1), D(5), None, "EA", "EA", "Y"),   # unknown item
             (3, 1, 7, D(5), None, D(1), D(5), None, "EA", "EA", "Y")],
            schema_of("inventory_receipts_line")),
        "vendor_invoice_line": spark.createDataFrame(
            [(1, 2, 1, D(5), "Y")], schema_of("vendor_invoice_line")),
        "inv_mast": spark.createDataFrame([(7, "ITEM-7", "Widget")],
                                          "inv_mast_uid bigint, item_id string, item_desc string"),
        "po_hdr": spark.createDataFrame([(10, "10", 40)],
                                        "po_no bigint, company_no string, location_id bigint"),
    })
    docs = receiving.receipts(t).collect()
    assert [d.receipt_number for d in docs] == [1]
    assert [(x.po_line_number, x.vouch_complete) for x in docs[0].lines] == [(1, "Y"), (2, "Y")]
    assert docs[0].currency == "USD" and docs[0].company_id == "10"


def test_sales_line_status_cases(spark):
    rows = [(0, 0, 0, 0, "cancel", "Fulfilled"), (5, 2, 0, 3, "cancel", "Partially Fulfilled"),
            (5, 0, 0, 5, "cancel", "Canceled"), (5, 0, 2, 0, "delete", "Deleted"),
            (5, None, 2, 0, "none", "In Progress"), (5, None, None, None, "none", "New"),
            (5, 0, 0, 1, "none", "Unknown")]
    df = spark.createDataFrame(
        [(1, i, D(o), D(inv), D(a), D(c), "Y" if f == "cancel" else "N",
          "Y" if f == "delete" else "N") for i, (o, inv, a, c, f, _) in enumerate(rows)],
        "order_no bigint, line_no int, qty_ordered decimal(19,4), qty_invoiced decimal(19,4), "
        "qty_allocated decimal(19,4), qty_canceled decimal(19,4), cancel_flag string, "
        "delete_flag string")
    got = {r.line_no: r.status for r in sales.order_line_status(df).collect()}
    assert got == {i: r[5] for i, r in enumerate(rows)}


def test_order_status_and_refs(spark):
    hdr = spark.createDataFrame(
        [(15, "JOB-A", "Y", "N", "N", "Y"), (16, "JOB-A", "N", "Y", "N", "Y"),
         (17, "15", "N", "N", "Y", "Y"), (18, None, "N", "N", "Y", "N"),
         (19, "X", "N", "N", "N", None)],
        "order_no bigint, job_name string, cancel_flag string, delete_flag string, "
        "completed string, approved string")
    status = {r.order_no: r.status for r in sales.order_status(hdr).collect()}
    assert status == {15: "Canceled", 16: "Deleted", 17: "Completed", 18: "Unapproved",
                      19: "Open"}
    refs = spark.createDataFrame([("15",), ("JOB-A",), ("nope",)], "ref string")
    got = {r.ref: r.order_no for r in sales.resolve_order_refs(refs, hdr).collect()}
    assert got == {"15": 15, "JOB-A": 15}


def test_inverse_rate(spark):
    rates = spark.createDataFrame(
        [(3, 1, D("1.35"), None), (4, 3, D(0), None), (6, 3, D(2), None)],
        "from_currency_id int, to_currency_id int, exchange_rate decimal(19,9), "
        "exchange_date timestamp_ntz")
    got = [(r.from_currency, r.to_currency, r.exchange_rate, r.reverse_exchange_rate)
           for r in catalog.exchange_rates(rates).collect()]
    assert got == [("USD", "CAD", Decimal("1.3500"), Decimal("0.7407")),
                   ("EUR", "USD", Decimal("0.0000"), None),
                   (None, "USD", Decimal("2.0000"), Decimal("0.5000"))]


def test_items_and_lookup(spark):
    mast = spark.createDataFrame(
        [(1, "B", "b", "N"), (2, "A", "a", "Y"), (3, "C", "c", "N"), (4, "A", "a2", "N")],
        "inv_mast_uid bigint, item_id string, item_desc string, inactive string")
    for c in catalog.ITEM_RECORD:
        if c not in mast.columns:
            mast = mast.withColumn(c, F.lit(None).cast("string"))
    assert [r.item_id for r in catalog.items(mast).collect()] == ["A", "A", "B", "C"]
    assert [r.item_id for r in catalog.items(mast, inactive=False, descending=True)
            .collect()] == ["C", "B", "A"]
    assert [r.item_id for r in catalog.top_items(mast, 2).collect()] == ["A", "A"]
    keys = spark.createDataFrame([(" A ",), ("Z",)], "key string")
    got = [(r.key, r.inv_mast_uid) for r in catalog.item_lookup(mast, keys).collect()]
    assert got == [(" A ", 2)]


def test_page_footer(spark):
    one = spark.range(1)
    for total, page_no, pages, last in [(1001, 3, 3, True), (1001, 4, 3, True),
                                        (1001, 2, 3, False), (0, 1, 0, True), (0, 2, 0, False)]:
        r = one.select(*page_footer(F.lit(total), page_no, 500)).first()
        assert (r.pages, r.last_page) == (pages, last)


def test_template_files(spark):
    hdr = spark.createDataFrame([("15", "N")], "import_set_no string, exported string")
    for f in schema_of("staged_header").fields:
        if f.name not in hdr.columns:
            hdr = hdr.withColumn(f.name, F.lit(None).cast(f.dataType))
    line_rows = [("15", D(2)), ("15", D(1))]
    lines = spark.createDataFrame(line_rows, "import_set_number string, line_no decimal(18,2)")
    for f in schema_of("staged_line").fields:
        if f.name not in lines.columns:
            lines = lines.withColumn(f.name, F.lit(None).cast(f.dataType))
    recs = templates.template_records(hdr, lines)
    out = os.path.join(tempfile.mkdtemp(prefix="templates-test-"), "files")
    templates.write_template_files(recs, out)
    files = {r.file_name: r.content for r in read_import_files(spark, out).collect()}
    head = files["order_15_header.txt"].split("\n")
    body = files["order_15_lines.txt"].split("\n")
    assert head[0].split("\t") == templates.HEADER_TEMPLATE and head[2] == ""
    set_id = head[1].split("\t")[0]
    assert len(set_id) == 8 and set_id == set_id.upper()
    assert int(set_id, 16) >= 0 and head[1].split("\t")[1] == "15"
    assert len(body) == 4 and body[0].split("\t") == templates.LINE_TEMPLATE
    assert [b.split("\t")[1] for b in body[1:3]] == ["1.00", "2.00"]
    assert all(b.split("\t")[0] == set_id for b in body[1:3])
    assert len(body[1].split("\t")) == 47


def test_written_files_are_read_by_name_in_a_fixed_number_of_tasks(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="templates-test-"), "files")
    os.makedirs(os.path.join(out, "order_7_lines.txt"))  # a folder in the way of one file
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    orders = 20 * n  # 40 files for every task
    records = spark.range(orders).select(
        F.col("id").cast("string").alias("import_set_no"), F.lit("A").alias("set_id"),
        *[F.format_string(f"order_%d_{kind}.txt", "id").alias(f"{kind}_file")
          for kind in ("header", "lines")],
        F.format_string("hé %d\n", "id").alias("header_text"), F.lit("l\n").alias("lines_text"))
    with_odd = records.unionByName(records.where("id = 3")).unionByName(
        records.limit(1).withColumn("header_file", F.lit("../x.txt")))
    results = templates.write_template_files(with_odd, out)
    assert results.where("NOT written").count() == 2
    files = read_import_files(spark, out, results)
    assert files.rdd.getNumPartitions() == n
    got = sorted((r.file_name, r.content) for r in files.collect())
    want = [(f"order_{i}_header.txt", f"hé {i}\n") for i in range(orders)] + \
        [(f"order_{i}_lines.txt", "l\n") for i in range(orders) if i != 7]
    assert got == sorted(want)
    assert got == sorted((r.file_name, r.content) for r in read_import_files(spark, out).collect())
    # Nothing but the files is left, also where one could not be written.
    assert len(os.listdir(out)) == 2 * orders


def test_voucher_locations_and_details(spark):
    from ledgerline.plans import vouchers
    hdr = spark.createDataFrame(
        [(1, 5, "10", "B1", "INV-" + "X" * 40), (2, 6, "20", "B9", "SHORT")],
        "voucher_no bigint, vendor_id bigint, company_no string, branch_id string, "
        "invoice_no string")
    location = spark.createDataFrame([(30, "10", "B1"), (12, "10", "B1"), (7, "20", "B1")],
                                     schema_of("location"))
    got = {r.voucher_no: r.location_id for r in
           vouchers.voucher_locations(hdr, location).collect()}
    assert got == {1: 12, 2: None}
    lines = spark.createDataFrame(
        [(1, "IT", "line", "10", "4000", D(2), D(3), D(6), D(0), D(0), D(0), "N"),
         (1, "IT2", "line", "10", "9999", D(1), D(1), D(1), D(0), D(0), D(0), "N")],
        schema_of("apinv_line"))
    charges = spark.createDataFrame([(1, "FREIGHT", "10", "4000", D(9), "Y")],
                                    schema_of("voucher_purchase_acct"))
    vat = spark.createDataFrame([(1, 1, D(2), None), (1, 2, D(3), "Y")],
                                schema_of("apinv_hdr_vat"))
    codes = spark.createDataFrame([(1, 100, "V1", "vat one"), (2, 200, "V2", "vat two")],
                                  schema_of("vat_code"))
    # The chart repeats account 4000 and does not know account uid 200.
    chart = spark.createDataFrame([(100, "4000", "10"), (101, "4000", "10")],
                                  schema_of("chart_of_accts"))
    d = vouchers.voucher_details(hdr, lines, charges, vat, codes, chart).collect()
    kinds = sorted((r.detail_type, r.item_id) for r in d)
    assert kinds == [("CHARGE", "FREIGHT"), ("LINE", "IT"), ("VAT", "V1")]
    charge = [r for r in d if r.detail_type == "CHARGE"][0]
    assert len(charge.description) == 44 and charge.disputed_amount == D(9)
    vat_row = [r for r in d if r.detail_type == "VAT"][0]
    assert vat_row.disputed_flag == "N" and vat_row.disputed_amount == D(0)


def test_supplier_rules(spark):
    from ledgerline.plans import suppliers
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2025, 1, 1)
    vendor = spark.createDataFrame(
        [(1, "10", "Acme", "2100", "5000", "T1", 3, old),
         (2, None, "Beta", "2100", "5000", "T1", 9, old),
         (3, "10", "Gone", "2100", "5000", "T9", 1, new)], schema_of("vendor"))
    address = spark.createDataFrame(
        [(1, "1 Road", "Unit 2", "C", "S", "Z", "US", "555", None, "a@b.c", "N"),
         (2, " ", None, "C", "S", "Z", "US", "555", None, None, "Y"),
         (3, "3 Road", None, "C", "S", "Z", "US", "555", None, None, "N")],
        schema_of("address"))
    terms = spark.createDataFrame(
        [("T1", "Net 30", D("0.02"), 10, 30, None, None, None, None, new),
         ("T1", "Net 30", D("0.01"), 20, 30, None, None, None, None, old)],
        schema_of("terms"))
    t = Tables(spark, "/nonexistent", vendor=vendor, address=address, terms=terms)
    rows = suppliers.suppliers(t).collect()
    assert [(r.vendor_id, r.terms.discount_days) for r in rows] == [(1, 10), (1, 20), (2, 10),
                                                                     (2, 20)]
    acme, beta = rows[0], rows[2]
    assert acme.street_address == "1 Road Unit 2" and acme.is_active
    assert acme.ledger_dimension1 == "2100" and acme.tax_dimension1 == "5000"
    assert beta.ledger_dimension1 is None and not beta.is_active
    assert beta.currency_code == "UNKNOWN" and beta.street_address is None
    assert acme.updated_at == new
    since = suppliers.suppliers(t, updated_since=dt.datetime(2024, 1, 1)).collect()
    assert [(r.vendor_id, r.terms.discount_days) for r in since] == [(1, 10), (2, 10)]


def test_catalog_tables(spark, root):
    import uuid
    db = f"erp_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    Tables(spark, root).terms.withColumn("extra", F.lit(1)).createOrReplaceTempView("t_src")
    spark.table("t_src").write.saveAsTable(f"{db}.terms")
    t = Tables(spark, database=db)
    assert t.terms.columns == [f.name for f in schema_of("terms").fields]
    assert t.terms.count() == Tables(spark, root).terms.count()


def test_extract_documents_publishes_all_or_nothing(spark, root, tmp_path):
    import pytest

    from ledgerline.plans import documents
    t = Tables(spark, root)
    out = str(tmp_path / "docs")
    report = {r.dataset: r for r in documents.extract_documents(t, out).collect()}
    first = documents.latest_run(spark, out)
    assert set(report) == set(documents.DATASETS)
    for name, r in report.items():
        assert r.path.startswith(first) and spark.read.text(r.path).count() == r.rows
    # A dataset that fails while writing: the run is not published.
    failure = F.raise_error(F.lit("made-up failure")).cast("string")
    broken = t.terms.withColumn("terms_id", F.concat(F.col("terms_id"), failure))
    with pytest.raises(Exception):
        documents.extract_documents(t.with_frames(terms=broken), out)
    assert documents.latest_run(spark, out) == first
