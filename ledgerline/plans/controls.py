"""Reviews that finance and purchasing run over receipts, vouchers, vendors and orders.

They read the source system's documents as given, with child rows as lists, and explode a
list only where its rows are counted or summed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import sql_trim, trim_ws
from ledgerline.functions.json_orders import same_orders_key
from ledgerline.operators.components import components
from ledgerline.plans.export import PENDING_SETS_SQL, pending_set_numbers
from ledgerline.plans.receiving import CANCELLED_INVOICE_LINE
from ledgerline.plans.sales import order_status
from ledgerline.sources.tables import Tables, table_path


def supplier_delivery(receipts: DataFrame, po_hdr: DataFrame) -> DataFrame:
    """Each vendor's deliveries, mean days from order to receipt, and how many came late.

    Only calendar days count. A receipt is late if it came after its order's due date.
    """
    orders = po_hdr.where("order_date IS NOT NULL").select(
        F.col("po_no").alias("po_number"), "vendor_id", "order_date", "date_due")
    came = F.to_date("date_created")
    return (receipts.where("delete_flag = 'N' AND date_created IS NOT NULL")
            .select("po_number", "date_created").join(orders, "po_number")
            .groupBy("vendor_id").agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.avg(F.datediff(came, F.to_date("order_date"))).alias("mean_lead_days"),
                F.count("date_due").alias("due_deliveries"),
                F.count_if(came > F.to_date("date_due")).alias("late_deliveries")))


def expense_by_account(apinv_hdr: DataFrame, details: DataFrame) -> DataFrame:
    """Voucher details summed per company, ledger account, fiscal period and currency.

    Reversed vouchers are left out. Details whose account the chart lacks count under NULL.
    """
    def part(name: str, company: Column, amount: str) -> Column:
        return F.transform(F.coalesce(name, F.array()), lambda d: F.struct(
            (d["company_no"] if company is None else company).alias("company_no"),
            F.when(d["chart_of_accts_uid"].isNotNull(), d["account_no"]).alias("account_no"),
            F.coalesce(d[amount].cast("decimal(38,4)"), F.lit(0)).cast("decimal(38,4)")
            .alias("amount")))

    vouchers = apinv_hdr.where("NOT reverse_flag <=> 'Y'").select(
        "voucher_no", F.col("company_no").alias("own_company"), "year_for_period", "period",
        "currency_id")
    rows = vouchers.join(details, "voucher_no").select(
        "year_for_period", "period", "currency_id", F.explode(F.concat(
            part("lines", None, "purchase_amount"), part("charges", None, "purchase_amt"),
            part("taxes", F.col("own_company"), "tax_amt"))).alias("d"))
    return (rows.groupBy("d.company_no", "d.account_no", "year_for_period", "period", "currency_id")
            .agg(F.count(F.lit(1)).alias("detail_count"),
                 F.sum("d.amount").cast("decimal(38,4)").alias("amount")))


def received_not_invoiced(receipts: DataFrame, po_hdr: DataFrame, inv_loc: DataFrame) -> DataFrame:
    """Value of received goods that no invoice covers yet, per company, currency and account.

    A line's open value is the share of its cost that its open quantity makes up. Lines of
    unknown orders or items count under NULL.
    """
    line = F.col("line")
    live = F.filter(F.coalesce(line["invoices"], F.array()),
                    lambda i: i["row_status_flag"] != CANCELLED_INVOICE_LINE)
    invoiced = F.aggregate(live, F.lit(0).cast("decimal(38,4)"), lambda total, i: (
        total + F.coalesce(i["quantity_invoiced"], F.lit(0))).cast("decimal(38,4)"))
    lines = (receipts.where("delete_flag = 'N'")
             .select("po_number", "currency_id", F.explode("lines").alias("line"))
             .select("po_number", "currency_id", line["inv_mast_uid"].alias("inv_mast_uid"),
                     line["qty_received"].alias("received"), invoiced.alias("invoiced"),
                     line["extended_cost"].cast("double").alias("cost"))
             .where("received > 0 AND received > invoiced"))
    orders = po_hdr.select(F.col("po_no").alias("po_number"), "company_no", "location_id")
    account = F.nullif(trim_ws(F.col("gl_account_no")), F.lit(""))
    accounts = inv_loc.select("inv_mast_uid", "location_id", account.alias("gl_account"))
    received = F.col("received").cast("double")
    open_share = (F.col("received") - F.col("invoiced")).cast("double") / received
    return (lines.join(orders, "po_number", "left")
            .join(accounts, ["inv_mast_uid", "location_id"], "left")
            .groupBy("company_no", "currency_id", "gl_account").agg(
                F.count(F.lit(1)).alias("open_lines"),
                F.coalesce(F.sum(F.col("cost") * open_share), F.lit(0.0)).alias("amount")))


def duplicate_vendors(vendor: DataFrame) -> DataFrame:
    """Vendors that share a phone number, e-mail or street address, directly or through others.

    One row per vendor in such a group, named after its lowest vendor id.
    """
    street = F.regexp_replace(trim_ws(F.lower("address.mail_address1")), r"\s+", " ")
    code = trim_ws(F.col("address.mail_postal_code"))
    contacts = {
        "phone": F.regexp_replace("address.central_phone_number", "[^0-9]", ""),
        "mail": F.lower(trim_ws(F.col("address.email_address"))),
        "street": F.when((street != "") & (code != ""), F.concat_ws("\n", street, code)),
    }
    shared = reduce(DataFrame.unionByName, [
        vendor.select("vendor_id", F.lit(kind).alias("kind"), value.alias("value"))
        for kind, value in contacts.items()]).where("value <> ''")
    # A link from each vendor to the first one with the same value connects all of them.
    first = shared.groupBy("kind", "value").agg(F.min("vendor_id").alias("b"))
    links = shared.join(first, ["kind", "value"]).select(F.col("vendor_id").alias("a"), "b")
    groups = components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("vendor_id"), F.col("component").alias("group_id"), "group_size")


def repeated_orders(submissions: DataFrame) -> DataFrame:
    """Submitted orders that equal an earlier one, with the earliest and the time since then.

    Orders are equal if their header and lines are equal as JSON values.
    """
    orders = (submissions.select("submission_id", "received_at", F.posexplode(
        same_orders_key("payload")).alias("pos", "same"))
        .where("same IS NOT NULL")
        .select("same", "received_at", "submission_id", (F.col("pos") + 1).alias("position")))
    first = orders.groupBy("same").agg(F.min(F.struct("submission_id", "position", "received_at"))
                                       .alias("first"))
    later = orders.join(first, "same").where(
        "struct(submission_id, position) > struct(first.submission_id, first.position)")
    micros = [F.unix_micros(t.cast("timestamp")) for t in (F.col("received_at"),
                                                           F.col("first.received_at"))]
    return later.select("submission_id", "position",
                        F.col("first.submission_id").alias("first_submission_id"),
                        F.col("first.position").alias("first_position"),
                        F.floor((micros[0] - micros[1]) / 1_000_000).alias("seconds_after"))


def submitted_order_progress(staged_header: DataFrame, orders: DataFrame) -> DataFrame:
    """How far each staged order has got: pending export, exported, or entered as an order.

    Staged and entered orders meet on their job name. Of several entered orders the one with
    the lowest number is described. ``orders`` holds each order's lines as a list.
    """
    job = F.nullif(trim_ws(F.col("job_name")), F.lit(""))
    staged = (staged_header.where(trim_ws(F.col("import_set_no")) != "")
              .select("import_set_no", job.alias("job_name")).distinct())
    fulfilled = F.filter("lines", lambda x: x["qty_invoiced"] >= x["qty_ordered"])
    entered = (order_status(orders).withColumn("job_name", job).where("job_name IS NOT NULL")
               .groupBy("job_name").agg(
                   F.count(F.lit(1)).alias("order_count"),
                   F.min(F.struct("order_no", "status", F.size("lines").alias("line_count"),
                                  F.size(fulfilled).alias("fulfilled_count"))).alias("first")))
    pending = pending_set_numbers(staged_header).withColumn("pending", F.lit(True))

    def number(name: str) -> Column:  # the size of a missing list is -1
        return F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("long").alias(
            name.split(".")[-1])

    return (staged.join(entered, "job_name", "left").join(pending, "import_set_no", "left")
            .select("import_set_no", "job_name",
                    F.when(F.col("first").isNotNull(), "in_erp").when(F.col("pending"), "pending")
                    .otherwise("exported").alias("stage"),
                    number("order_count"), "first.order_no", "first.status",
                    number("first.line_count"), number("first.fulfilled_count")))


def _documents(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def run_supplier_delivery(spark: SparkSession, root: str) -> DataFrame:
    return supplier_delivery(_documents(spark, root, "inventory_receipts_hdr"),
                             Tables(spark, root).po_hdr)


def run_expense_by_account(spark: SparkSession, root: str) -> DataFrame:
    return expense_by_account(Tables(spark, root).apinv_hdr,
                              _documents(spark, root, "apinv_details"))


def run_received_not_invoiced(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return received_not_invoiced(_documents(spark, root, "inventory_receipts_hdr"), t.po_hdr,
                                 t.inv_loc)


def run_duplicate_vendors(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_vendors(_documents(spark, root, "vendor"))


def run_repeated_orders(spark: SparkSession, root: str) -> DataFrame:
    return repeated_orders(Tables(spark, root).submissions)


def run_submitted_order_progress(spark: SparkSession, root: str) -> DataFrame:
    return submitted_order_progress(Tables(spark, root).staged_header,
                                    _documents(spark, root, "oe_hdr"))


# Reference SQL (DuckDB) for the reviews that it can state, used to check them.
SUPPLIER_DELIVERY_SQL = """
SELECT vendor_id, count(*) AS deliveries,
       avg(datediff('day', order_date::DATE, r.date_created::DATE)) AS mean_lead_days,
       count(date_due) AS due_deliveries,
       count(*) FILTER (WHERE r.date_created::DATE > date_due::DATE) AS late_deliveries
FROM inventory_receipts_hdr r JOIN po_hdr ON po_number = po_no
WHERE r.delete_flag = 'N' AND r.date_created IS NOT NULL AND order_date IS NOT NULL
GROUP BY vendor_id
"""

EXPENSE_BY_ACCOUNT_SQL = """
WITH d AS (
  SELECT voucher_no, unnest(lines).company_no AS c, unnest(lines).account_no AS a,
         unnest(lines).chart_of_accts_uid AS u, unnest(lines).purchase_amount AS x, true AS own
  FROM apinv_details
  UNION ALL
  SELECT voucher_no, unnest(charges).company_no, unnest(charges).account_no,
         unnest(charges).chart_of_accts_uid, unnest(charges).purchase_amt, true FROM apinv_details
  UNION ALL
  SELECT voucher_no, NULL, unnest(taxes).account_no, unnest(taxes).chart_of_accts_uid,
         unnest(taxes).tax_amt, false FROM apinv_details)
SELECT CASE WHEN own THEN c ELSE company_no END AS company_no,
       CASE WHEN u IS NOT NULL THEN a END AS account_no, year_for_period, period, currency_id,
       count(*) AS detail_count, sum(coalesce(x, 0))::DECIMAL(38,4) AS amount
FROM d JOIN apinv_hdr USING (voucher_no) WHERE reverse_flag IS DISTINCT FROM 'Y'
GROUP BY ALL
"""

RECEIVED_NOT_INVOICED_SQL = r"""
WITH l AS (SELECT po_number, currency_id, unnest(lines) AS l FROM inventory_receipts_hdr
           WHERE delete_flag = 'N'),
q AS (SELECT po_number, currency_id, l.inv_mast_uid AS item, l.qty_received AS r,
             l.extended_cost AS cost, coalesce(list_sum(list_transform(list_filter(l.invoices,
               lambda i: i.row_status_flag <> 700), lambda i: coalesce(i.quantity_invoiced, 0))), 0)
             AS inv FROM l)
SELECT company_no, q.currency_id, nullif(regexp_replace(gl_account_no, '^\s+|\s+$', '', 'g'), '')
       AS gl_account, count(*) AS open_lines,
       sum(coalesce(cost::DOUBLE, 0) * (r - inv)::DOUBLE / r::DOUBLE) AS amount
FROM q LEFT JOIN po_hdr ON po_no = po_number
LEFT JOIN inv_loc i ON i.inv_mast_uid = item AND i.location_id = po_hdr.location_id
WHERE r > 0 AND r > inv GROUP BY ALL
"""

_JOB = f"nullif({sql_trim('job_name')}, '')"
SUBMITTED_ORDER_PROGRESS_SQL = f"""
WITH s AS (SELECT DISTINCT import_set_no, {_JOB} AS job FROM staged_header
           WHERE {sql_trim('import_set_no')} <> ''),
o AS (SELECT {_JOB} AS job, order_no, coalesce(len(lines), 0) AS n,
             coalesce(len(list_filter(lines, lambda x: x.qty_invoiced >= x.qty_ordered)), 0) AS f,
             CASE WHEN cancel_flag = 'Y' THEN 'Canceled' WHEN delete_flag = 'Y' THEN 'Deleted'
                  WHEN completed = 'Y' AND approved = 'Y' THEN 'Completed'
                  WHEN approved = 'N' THEN 'Unapproved' ELSE 'Open' END AS status,
             row_number() OVER (PARTITION BY job ORDER BY order_no) AS r,
             count(*) OVER (PARTITION BY job) AS orders
      FROM oe_hdr WHERE job IS NOT NULL)
SELECT s.import_set_no, s.job, CASE WHEN order_no IS NOT NULL THEN 'in_erp'
       WHEN import_set_no IN (SELECT import_set_no FROM ({PENDING_SETS_SQL})) THEN 'pending'
       ELSE 'exported' END, coalesce(orders, 0), order_no, status, coalesce(n, 0), coalesce(f, 0)
FROM s LEFT JOIN o ON o.job = s.job AND r = 1
"""
