"""Purchase-order jobs: line pricing, totals, requesters, GL accounts, comments and documents.

A purchase-order document is one row per header with its priced lines and its comments
as ordered arrays. Each building block is also its own flat job, so every rule can be
checked and reused on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    clean_text,
    decode_currency,
    is_yes,
    iso_utc,
    join_nonblank,
    line_raw_amount,
    round_cents,
    sql_clean,
    sql_is_yes,
    sql_raw_amount,
    sql_round_cents,
    sql_trim,
    trim_ws,
    ts_literal,
)
from ledgerline.operators.components import staged
from ledgerline.operators.shaping import (
    attach_children,
    clamp_page_size,
    first_per_key,
    nest_children,
    page,
    page_footer,
)
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import Tables

# Documents before this order date are outside the extract's history.
HISTORY_FLOOR = dt.datetime(2020, 1, 1)


def _ts(value) -> F.Column:
    return ts_literal(value)


def dbl(name: str) -> F.Column:
    return F.col(name).cast("double")


def po_line_amounts(po_line: DataFrame) -> DataFrame:
    """Price every line: unrounded ``raw_amount`` and ``amount`` rounded to cents."""
    raw = line_raw_amount("qty_ordered", "unit_size", "unit_quantity",
                          "pricing_unit_size", "unit_price")
    return po_line.select("po_no", "company_no", "line_no",
                          raw.alias("raw_amount")).withColumn(
        "amount", round_cents("raw_amount"))


def po_totals(po_hdr: DataFrame, po_line: DataFrame, keep: tuple = ()) -> DataFrame:
    """Total each header from its lines that are not cancelled, rounding once at the end.

    Lines count toward the header with equal (po_no, company_no). Amounts are added in
    double arithmetic in ascending line order starting from 0, which a running sum over
    an ordered window does row by row; the window streams, so even a purchase order with
    a very large number of lines never has to be held in memory as one array. Header
    columns named in ``keep`` are carried through, so reports need no second join.
    """
    # Only lines of the given headers are priced; the semi join and the window share
    # the same partitioning on (po_no, company_no), so the lines are shuffled once.
    keys = po_hdr.select("po_no", "company_no")
    counted = po_line_amounts(po_line.where(~is_yes("cancel_flag"))
                              .join(keys, ["po_no", "company_no"], "left_semi"))
    heads = po_hdr.select("po_no", "company_no", *keep)
    w = (Window.partitionBy("po_no", "company_no").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = counted.select(
        "po_no", "company_no",
        F.sum("raw_amount").over(w).alias("_run"),
        F.count(F.lit(1)).over(w).alias("_n"))
    per_po = running.groupBy("po_no", "company_no").agg(
        F.max_by("_run", "_n").alias("_raw"), F.max("_n").alias("line_count"))
    return (heads.join(per_po, ["po_no", "company_no"], "left")
            .select("po_no", "company_no", *keep,
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    round_cents(F.coalesce("_raw", F.lit(0.0))).alias("amount")))


def requester_name(first, last) -> F.Column:
    """Display name from name parts that are neither NULL nor blank, trimmed; else NULL."""
    return clean_text(join_nonblank(first, last))


def po_requesters(po_hdr: DataFrame, contacts: DataFrame) -> DataFrame:
    """Attach the requesting contact's display name to every header (exact id match)."""
    c = contacts.select(F.col("id").alias("_cid"), "first_name", "last_name")
    return (po_hdr.select("po_no", "requested_by")
            .join(c, F.col("requested_by") == F.col("_cid"), "left")
            .select("po_no", "requested_by",
                    requester_name("first_name", "last_name").alias("requester")))


def po_line_accounts(po_hdr: DataFrame, po_line: DataFrame, inv_loc: DataFrame) -> DataFrame:
    """GL account of each line's item at its header's location.

    Lines without a header of equal (po_no, company_no) drop out; repeated lines stay.
    """
    hdr = po_hdr.select("po_no", "company_no", "location_id")
    loc = inv_loc.select("inv_mast_uid", "location_id",
                         clean_text("gl_account_no").alias("gl_account"))
    return (po_line.select("po_no", "company_no", "line_no", "inv_mast_uid")
            .join(hdr, ["po_no", "company_no"], "inner")
            .join(loc, ["inv_mast_uid", "location_id"], "left")
            .select("po_no", "company_no", "line_no", "inv_mast_uid", "location_id",
                    "gl_account"))


def po_comments(po_hdr: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes of known POs as comments; matched on po_no alone, company from the header."""
    hdr = po_hdr.select("po_no", "company_no")
    return (notes.join(hdr, "po_no", "inner")
            .select("note_id", "po_no", "company_no",
                    F.concat_ws(";", F.col("po_no").cast("string"),
                                F.col("note_id").cast("string")).alias("comment_id"),
                    F.col("date_created").alias("comment_date"),
                    join_nonblank("topic", "note", trim_parts=True).alias("comment")))


def po_header_text(po_hdr: DataFrame) -> DataFrame:
    """Header ids and labels as trimmed text, empty values as NULL."""
    return po_hdr.select(
        "po_no",
        trim_ws(F.col("company_no")).alias("company_no"),
        trim_ws(F.col("vendor_id").cast("string")).alias("vendor_id"),
        *[clean_text(c).alias(c) for c in ("requested_by", "terms", "po_desc",
                                           "external_po_no")])


PO_TIMESTAMPS = ("order_date", "date_due", "date_created", "date_last_modified")


def po_header_timestamps(po_hdr: DataFrame) -> DataFrame:
    """Header timestamps as UTC ISO-8601 text with milliseconds."""
    return po_hdr.select("po_no", *[iso_utc(c).alias(c) for c in PO_TIMESTAMPS])


def currency_codes(po_hdr: DataFrame, apinv_hdr: DataFrame) -> DataFrame:
    """Every currency id used by orders or vouchers under each dataset's fallback rule."""
    ids = po_hdr.select("currency_id").unionByName(apinv_hdr.select("currency_id")).distinct()
    return ids.select(
        "currency_id",
        decode_currency("currency_id", "document").alias("document_code"),
        decode_currency("currency_id", "payment").alias("payment_code"),
        decode_currency("currency_id", "supplier").alias("supplier_code"),
        decode_currency("currency_id", "rate").alias("rate_code"))


def po_line_flags(po_line: DataFrame) -> DataFrame:
    """Line Y/N flags as booleans, plus activity (neither deleted nor cancelled)."""
    return po_line.select(
        "po_no", "company_no", "line_no",
        is_yes("delete_flag").alias("is_deleted"),
        is_yes("complete").alias("is_complete"),
        is_yes("vouch_completed").alias("is_vouch_completed"),
        is_yes("cancel_flag").alias("is_canceled"),
        is_yes("closed_flag").alias("is_closed"),
        (~is_yes("delete_flag") & ~is_yes("cancel_flag")).alias("is_active"))


def select_po_headers(po_hdr: DataFrame, po_no=None, company=None, vendor=None,
                      updated_since=None, date_from=None, date_to=None,
                      floor=HISTORY_FLOOR) -> DataFrame:
    """Headers in the extract: the history floor plus optional filters, all ANDed.

    Each filter is a plain column predicate, so all of them reach the Parquet scan.
    """
    cond = F.col("order_date") >= _ts(floor) if floor is not None else F.lit(True)
    if po_no is not None:
        cond &= F.col("po_no") == F.lit(int(po_no))
    if company is not None:
        cond &= F.col("company_no") == F.lit(str(company))
    if vendor is not None:
        cond &= F.col("vendor_id") == F.lit(int(vendor))
    if updated_since is not None:
        cond &= F.col("date_last_modified") >= _ts(updated_since)
    if date_from is not None:
        cond &= F.col("order_date") >= _ts(date_from)
    if date_to is not None:
        cond &= F.col("order_date") <= _ts(date_to)
    return po_hdr.where(cond)


def po_order() -> tuple[F.Column, F.Column]:
    """Listing order: order date, then PO number, both descending."""
    return (F.col("order_date").desc_nulls_last(), F.col("po_no").desc())


def purchase_orders(t: Tables, po_no=None, company=None, vendor=None, updated_since=None,
                    date_from=None, date_to=None, page_no: int | None = None,
                    size: int | None = None, source_id: str | None = None,
                    sort: bool = True) -> DataFrame:
    """One document per purchase order with requester, priced lines, total and comments.

    Headers are filtered (and paged, when a page is asked for) before any child is
    joined, so only the children of selected headers are shuffled. Lines belong to the
    header with equal (po_no, company_no); comments match on po_no alone. The total adds
    the unrounded amounts of lines that are not cancelled in line order, then rounds.
    """
    hdr = select_po_headers(t.po_hdr, po_no, company, vendor, updated_since, date_from,
                            date_to)
    if page_no is not None:
        hdr = page(hdr, po_order(), page_no, clamp_page_size(size))
    contacts = t.contacts.select(F.col("id").alias("_cid"),
                                 requester_name("first_name", "last_name").alias("requester"))
    # Lines need only the header keys and location; the requester and description that
    # every line repeats are added after nesting, so long texts never ride the shuffle.
    keys = hdr.select("po_no", "company_no", F.col("location_id").alias("_hdr_loc"))
    hdr = hdr.join(contacts, F.col("requested_by") == F.col("_cid"), "left").drop("_cid")

    loc = t.inv_loc.select(F.col("inv_mast_uid").alias("_item"),
                           F.col("location_id").alias("_loc"),
                           clean_text("gl_account_no").alias("gl_account"))
    lines = (t.po_line.join(keys, ["po_no", "company_no"], "inner")
             .join(loc, (F.col("inv_mast_uid") == F.col("_item"))
                   & (F.col("_hdr_loc") == F.col("_loc")), "left")
             .drop("_item", "_loc", "_hdr_loc"))
    raw = line_raw_amount("qty_ordered", "unit_size", "unit_quantity",
                          "pricing_unit_size", "unit_price")
    line_fields = [
        F.lit(source_id).cast("string").alias("erp_source_id"),
        F.concat_ws(";", F.col("po_no").cast("string"),
                    F.col("line_no").cast("string")).alias("line_id"),
        F.col("line_no"),
        (~is_yes("delete_flag") & ~is_yes("cancel_flag")).alias("is_active"),
        round_cents(raw).alias("amount"),
        raw.alias("raw_amount"),
        F.col("gl_account"),
        clean_text("item_id").alias("item_id"),
        clean_text("item_desc").alias("item_desc"),
        F.coalesce(dbl("qty_ordered"), F.lit(0.0)).alias("qty_ordered"),
        F.coalesce(dbl("qty_received"), F.lit(0.0)).alias("qty_received"),
        dbl("qty_to_vouch").alias("qty_to_vouch"),
        F.coalesce(dbl("unit_size"), dbl("unit_quantity")).alias("unit_size"),
        clean_text("unit_of_measure").alias("unit"),
        dbl("pricing_unit_size").alias("pricing_unit_size"),
        F.coalesce(dbl("unit_price"), F.lit(0.0)).alias("unit_price"),
        clean_text("pricing_unit").alias("pricing_unit"),
        clean_text("mfg_part_no").alias("mfg_part_no"),
        is_yes("complete").alias("is_complete"),
        is_yes("cancel_flag").alias("is_canceled"),
        is_yes("closed_flag").alias("is_closed"),
        is_yes("vouch_completed").alias("is_vouch_completed"),
        is_yes("delete_flag").alias("is_deleted"),
        F.lit(False).alias("is_two_way_match"),
    ]
    nested_lines = nest_children(lines, ["po_no", "company_no"], [F.col("line_no")],
                                 line_fields, "lines")

    notes = t.po_hdr_notepad.join(keys.select("po_no"), "po_no", "left_semi")
    comment_fields = [
        F.lit(source_id).cast("string").alias("erp_source_id"),
        F.concat_ws(";", F.col("po_no").cast("string"),
                    F.col("note_id").cast("string")).alias("comment_id"),
        F.col("date_created").alias("comment_date"),
        join_nonblank("topic", "note", trim_parts=True).alias("comment"),
    ]
    nested_notes = nest_children(
        notes, ["po_no"],
        [F.coalesce("date_created", ts_literal(dt.datetime(1970, 1, 1))),
         F.col("note_id")],
        comment_fields, "comments")

    docs = attach_children(hdr, nested_lines, ["po_no", "company_no"], "lines")
    docs = attach_children(docs, nested_notes, ["po_no"], "comments")
    counted = F.filter("lines", lambda x: ~x["is_canceled"])
    total = F.aggregate(counted, F.lit(0.0), lambda acc, x: acc + x["raw_amount"])
    out = docs.select(
        F.lit(source_id).cast("string").alias("erp_source_id"),
        "po_no",
        trim_ws(F.col("company_no")).alias("company_no"),
        (~is_yes("delete_flag") & ~is_yes("closed_flag")).alias("is_active"),
        "location_id",
        round_cents(total).alias("amount"),
        decode_currency("currency_id", "document").alias("currency_code"),
        F.coalesce(clean_text("external_po_no"), F.lit("")).alias("external_po_no"),
        "order_date", "date_due", "date_created", "date_last_modified",
        "vendor_id",
        "requester",
        F.coalesce(clean_text("po_desc"), F.lit("")).alias("po_desc"),
        clean_text("terms").alias("payment_term"),
        F.transform("lines", lambda x: x.dropFields("raw_amount", "is_two_way_match")
                    .withField("reference", F.col("requester"))
                    .withField("reference2", F.when(F.col("po_desc") != "", F.col("po_desc")))
                    .withField("is_two_way_match", x["is_two_way_match"])).alias("lines"),
        "comments")
    return out.orderBy(*po_order()) if sort else out


def purchase_order_lookup(t: Tables, keys: DataFrame, company=None, updated_since=None
                          ) -> DataFrame:
    """The first purchase-order document for each PO number in ``keys`` (column po_no).

    The history floor and the optional filters still apply; keys without a document
    are absent from the result.
    """
    hdr = select_po_headers(t.po_hdr, company=company, updated_since=updated_since)
    found = first_per_key(hdr.join(keys.select("po_no"), "po_no", "left_semi"), ["po_no"],
                          [F.col("company_no")])
    return purchase_orders(t.with_frames(po_hdr=found), sort=False).orderBy("po_no")


def po_page_summary(t: Tables, page_no: int = 1, size: int | None = None, **filters
                    ) -> DataFrame:
    """Paging footer of the purchase-order listing, counted before any enrichment."""
    size = clamp_page_size(size)
    hdr = select_po_headers(t.po_hdr, **filters)
    return hdr.agg(F.count(F.lit(1)).alias("_total")).select(
        *page_footer(F.col("_total"), int(page_no), size))


JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def documents_as_json(docs: DataFrame, key: str) -> DataFrame:
    """Each document as one JSON object with every field present and nulls written out."""
    return docs.select(key, F.to_json(F.struct(*docs.columns), JSON_OPTIONS).alias("json"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as compressed JSON lines with explicit nulls to a new folder."""
    (docs.write.option("ignoreNullFields", "false").option("compression", "gzip")
     .option("timestampNTZFormat", JSON_OPTIONS["timestampNTZFormat"]).json(path))


def write_json_lines(json_docs: DataFrame, path: str) -> None:
    """Write an already-serialised ``json`` column to a new folder, one document per line.

    The files are compressed, as documents repeat their field names in every line.
    """
    json_docs.select("json").write.option("compression", "gzip").text(path)


# Entry points taking (spark, root): each reads the tables it needs under ``root``.

def run_po_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    return po_line_amounts(Tables(spark, root).po_line)


def run_po_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return po_totals(t.po_hdr, t.po_line)


def run_po_requesters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return po_requesters(t.po_hdr, t.contacts)


def run_po_line_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return po_line_accounts(t.po_hdr, t.po_line, t.inv_loc)


def run_po_comments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return po_comments(t.po_hdr, t.po_hdr_notepad)


def run_clean_text(spark: SparkSession, root: str) -> DataFrame:
    return po_header_text(Tables(spark, root).po_hdr)


def run_conform_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return po_header_timestamps(Tables(spark, root).po_hdr)


def run_decode_currency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return currency_codes(t.po_hdr, t.apinv_hdr)


def run_decode_flags(spark: SparkSession, root: str) -> DataFrame:
    return po_line_flags(Tables(spark, root).po_line)


def run_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return purchase_orders(Tables(spark, root))


def run_purchase_order_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Look up the documents of every PO that a voucher names."""
    t = Tables(spark, root)
    keys = t.apinv_hdr.where(F.col("po_no").isNotNull()).select("po_no").distinct()
    return purchase_order_lookup(t, keys)


def run_page_summary(spark: SparkSession, root: str) -> DataFrame:
    return po_page_summary(Tables(spark, root))


def run_po_document_json(spark: SparkSession, root: str) -> DataFrame:
    """Write every purchase order as a line of JSON and return the same documents by number."""
    docs = staged(documents_as_json(purchase_orders(Tables(spark, root), sort=False), "po_no"),
                  "purchase-orders-json")
    write_json_lines(docs, scratch_folder(spark, "purchase-orders"))
    return docs


# Reference SQL (DuckDB) for the flat purchase-order jobs, used to check them.
PO_LINE_AMOUNTS_SQL = f"""
SELECT po_no, company_no, line_no, {sql_raw_amount()} AS raw_amount,
       {sql_round_cents(sql_raw_amount())} AS amount
FROM po_line
"""

PO_TOTALS_SQL = f"""
WITH l AS (
  SELECT po_no, company_no, line_no, {sql_raw_amount()} AS raw
  FROM po_line WHERE NOT {sql_is_yes('cancel_flag')}
), g AS (
  SELECT po_no, company_no, count(*) AS n,
         list_reduce(list_prepend(0.0::DOUBLE, list(raw ORDER BY line_no)),
                     lambda acc, x: acc + x) AS raw_total
  FROM l GROUP BY po_no, company_no
)
SELECT h.po_no, h.company_no, coalesce(g.n, 0)::BIGINT AS line_count,
       {sql_round_cents('coalesce(g.raw_total, 0.0)')} AS amount
FROM po_hdr h LEFT JOIN g ON g.po_no = h.po_no AND g.company_no = h.company_no
"""

_SQL_NAME_PARTS = ("list_filter([c.first_name, c.last_name], "
                   f"lambda x: x IS NOT NULL AND {sql_trim('x')} <> '')")
_SQL_NAME = f"nullif({sql_trim(f'array_to_string({_SQL_NAME_PARTS}, chr(32))')}, '')"

PO_REQUESTERS_SQL = f"""
SELECT h.po_no, h.requested_by, {_SQL_NAME} AS requester
FROM po_hdr h LEFT JOIN contacts c ON c.id = h.requested_by
"""

PO_LINE_ACCOUNTS_SQL = f"""
SELECT l.po_no, l.company_no, l.line_no, l.inv_mast_uid, h.location_id,
       {sql_clean('i.gl_account_no')} AS gl_account
FROM po_line l
JOIN po_hdr h ON h.po_no = l.po_no AND h.company_no = l.company_no
LEFT JOIN inv_loc i ON i.inv_mast_uid = l.inv_mast_uid AND i.location_id = h.location_id
"""

PO_COMMENTS_SQL = f"""
SELECT n.note_id, n.po_no, h.company_no, n.po_no::VARCHAR || ';' || n.note_id::VARCHAR
       AS comment_id, n.date_created AS comment_date,
       nullif(array_to_string(list_filter([{sql_trim('n.topic')}, {sql_trim('n.note')}],
              lambda x: x IS NOT NULL AND x <> ''), ' '), '') AS comment
FROM po_hdr_notepad n JOIN po_hdr h ON h.po_no = n.po_no
"""

CLEAN_PO_TEXT_SQL = f"""
SELECT po_no, {sql_trim('company_no')} AS company_no,
       {sql_trim('vendor_id::VARCHAR')} AS vendor_id,
       {sql_clean('requested_by')} AS requested_by, {sql_clean('terms')} AS terms,
       {sql_clean('po_desc')} AS po_desc, {sql_clean('external_po_no')} AS external_po_no
FROM po_hdr
"""

PO_TIMESTAMPS_SQL = """
SELECT po_no,
       strftime(order_date, '%Y-%m-%dT%H:%M:%S.%gZ') AS order_date,
       strftime(date_due, '%Y-%m-%dT%H:%M:%S.%gZ') AS date_due,
       strftime(date_created, '%Y-%m-%dT%H:%M:%S.%gZ') AS date_created,
       strftime(date_last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') AS date_last_modified
FROM po_hdr
"""

CURRENCY_CODES_SQL = """
WITH ids AS (SELECT DISTINCT currency_id FROM
  (SELECT currency_id FROM po_hdr UNION ALL SELECT currency_id FROM apinv_hdr))
SELECT currency_id,
  CASE currency_id WHEN 1 THEN 'CAD' WHEN 3 THEN 'USD' WHEN 4 THEN 'EUR' WHEN 6 THEN 'CNY'
       ELSE CASE WHEN currency_id = 0 THEN NULL ELSE currency_id::VARCHAR END END
       AS document_code,
  CASE currency_id WHEN 1 THEN 'CAD' WHEN 3 THEN 'USD' WHEN 4 THEN 'EUR' WHEN 6 THEN 'CNY'
       ELSE currency_id::VARCHAR END AS payment_code,
  CASE currency_id WHEN 1 THEN 'CAD' WHEN 3 THEN 'USD' WHEN 4 THEN 'EUR' WHEN 6 THEN 'CNY'
       ELSE 'UNKNOWN' END AS supplier_code,
  CASE currency_id WHEN 1 THEN 'CAD' WHEN 3 THEN 'USD' WHEN 4 THEN 'EUR' END AS rate_code
FROM ids
"""

PO_LINE_FLAGS_SQL = f"""
SELECT po_no, company_no, line_no, {sql_is_yes('delete_flag')} AS is_deleted,
       {sql_is_yes('complete')} AS is_complete,
       {sql_is_yes('vouch_completed')} AS is_vouch_completed,
       {sql_is_yes('cancel_flag')} AS is_canceled, {sql_is_yes('closed_flag')} AS is_closed,
       NOT {sql_is_yes('delete_flag')} AND NOT {sql_is_yes('cancel_flag')} AS is_active
FROM po_line
"""

PO_PAGE_SUMMARY_SQL = """
SELECT 1 AS page, 500 AS size, count(*)::BIGINT AS total,
       ceil(count(*) / 500.0)::BIGINT AS pages,
       CASE WHEN count(*) = 0 THEN true ELSE 1 >= ceil(count(*) / 500.0) END AS last_page
FROM po_hdr WHERE order_date >= TIMESTAMP '2020-01-01'
"""
