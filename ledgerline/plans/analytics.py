"""Reporting jobs over purchasing and payables: spend, quantiles, variance and orphans.

These reuse the priced totals of the purchase-order jobs and aggregate them further.
Every aggregate here is decomposable (sums, counts, mergeable quantile sketches), so
partial aggregation runs before the shuffle and a hot vendor or currency costs one
partial row per task, not one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    is_yes,
    line_raw_amount,
    round_cents,
    sql_is_yes,
    sql_trim,
    trim_ws,
    ts_literal,
)
from ledgerline.plans.purchasing import HISTORY_FLOOR, PO_TOTALS_SQL, po_totals
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import Tables

# Rank accuracy of the quantile sketch: errors stay within 1 / QUANTILE_ACCURACY of the
# group size, well inside one percent.
QUANTILE_ACCURACY = 10_000


def _in_history(po_hdr: DataFrame) -> DataFrame:
    return po_hdr.where(F.col("order_date") >= ts_literal(HISTORY_FLOOR))


def vendor_po_spend(po_hdr: DataFrame, po_line: DataFrame) -> DataFrame:
    """PO count and summed rounded totals per vendor, company, currency and month."""
    hdr = (_in_history(po_hdr).where(~is_yes("delete_flag"))
           .withColumn("month", F.trunc(F.to_date("order_date"), "month")))
    totals = po_totals(hdr, po_line, keep=("vendor_id", "currency_id", "month"))
    return (totals.groupBy("vendor_id", "company_no", "currency_id", "month")
            .agg(F.count(F.lit(1)).alias("po_count"), F.sum("amount").alias("amount")))


def po_amount_quantiles(po_hdr: DataFrame, po_line: DataFrame) -> DataFrame:
    """Exact PO count and sketched median and 90th percentile per company and currency."""
    totals = po_totals(_in_history(po_hdr), po_line, keep=("currency_id",))
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (totals.groupBy("company_no", "currency_id")
            .agg(F.count(F.lit(1)).alias("po_count"), q.alias("_q"))
            .select("company_no", "currency_id", "po_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def po_invoice_variance(po_hdr: DataFrame, po_line: DataFrame,
                        apinv_hdr: DataFrame) -> DataFrame:
    """PO total against the amounts invoiced on its vouchers that are not reversed."""
    live = ~is_yes("reverse_flag")
    invoiced = (apinv_hdr.where(F.col("po_no").isNotNull())
                .groupBy("po_no")
                .agg(F.count_if(live).alias("voucher_count"),
                     F.coalesce(F.sum(F.when(live, F.col("invoice_amount").cast("double"))),
                                F.lit(0.0)).alias("invoiced")))
    totals = po_totals(po_hdr.join(invoiced, "po_no"), po_line, keep=("voucher_count", "invoiced"))
    return (totals
            .select("po_no", F.col("amount").alias("po_amount"), "voucher_count", "invoiced",
                    (F.col("invoiced") - F.col("amount")).alias("variance")))


# Age buckets of open payables, in days since the invoice date: (label, first, last).
AGING_BUCKETS = (("0_30", 0, 30), ("31_60", 31, 60), ("61_90", 61, 90))


def payables_aging(apinv_hdr: DataFrame, payment_detail: DataFrame, payments: DataFrame,
                   as_of) -> DataFrame:
    """Open voucher balances per vendor and company, bucketed by invoice age.

    Balances come from the open-balance job (invoice amount less dated, non-void
    payments applied). Ages count days from the invoice date to ``as_of``; vouchers
    without an invoice date are reported apart. Only vouchers with a positive balance
    count; partial sums per task are combined after the shuffle on vendor and company.
    """
    from ledgerline.plans.payables import unpaid_vouchers
    open_ = unpaid_vouchers(apinv_hdr, payment_detail, payments,
                            keep=("company_no", "invoice_date")).where("is_open")
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("invoice_date"))
    amount = F.col("balance")
    sums = [F.sum(F.when(age.between(lo, hi), amount)).alias(f"balance_{label}")
            for label, lo, hi in AGING_BUCKETS]
    sums.append(F.sum(F.when(age > AGING_BUCKETS[-1][2], amount)).alias("balance_over_90"))
    sums.append(F.sum(F.when(age < 0, amount)).alias("balance_future"))
    sums.append(F.sum(F.when(F.col("invoice_date").isNull(), amount)).alias("balance_undated"))
    out = open_.groupBy("vendor_id", "company_no").agg(
        F.count(F.lit(1)).alias("open_vouchers"), *sums, F.sum(amount).alias("total_open"))
    money = [c for c in out.columns if c.startswith("balance_") or c == "total_open"]
    return out.select("vendor_id", "company_no", "open_vouchers",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,4)").alias(c)
                        for c in money])


def duplicate_invoices(apinv_hdr: DataFrame) -> DataFrame:
    """Vouchers that share a vendor and invoice number with another live voucher.

    Invoice numbers are compared trimmed and upper-cased; reversed vouchers and blank
    invoice numbers are left out. Groups are counted with a partial aggregation and the
    vouchers of groups larger than one are joined back, one row per voucher, so a large
    group never becomes one row.
    """
    key = F.upper(trim_ws(F.col("invoice_no")))
    live = (apinv_hdr.where(~is_yes("reverse_flag"))
            .withColumn("invoice_key", key)
            .where(F.col("invoice_key").isNotNull() & (F.col("invoice_key") != "")))
    groups = (live.groupBy("vendor_id", "invoice_key").agg(F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    return live.join(groups, ["vendor_id", "invoice_key"]).select(
        "vendor_id", "invoice_key", "voucher_no", "invoice_no", "invoice_date",
        "invoice_amount", "group_size")


def vendor_days_to_pay(apinv_hdr: DataFrame, payment_detail: DataFrame,
                       payments: DataFrame) -> DataFrame:
    """How long each vendor waits for its money: days from invoice date to cheque date.

    One observation per payment application with a dated payment that is not void and a
    dated invoice. Count, mean and maximum are exact; the median is sketched with the
    same rank accuracy as the PO quantiles. All four aggregate partially per task.
    """
    from ledgerline.plans.payables import applied_payments
    dated = applied_payments(apinv_hdr.where("invoice_date IS NOT NULL"), payment_detail, payments,
                             keep=("invoice_date",)).where("check_date IS NOT NULL AND NOT is_void")
    days = F.datediff(F.to_date("check_date"), F.to_date("invoice_date"))
    return (dated.select("vendor_id", "company_no", days.alias("days"))
            .groupBy("vendor_id", "company_no")
            .agg(F.count(F.lit(1)).alias("payments"), F.avg("days").alias("mean_days"),
                 F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).alias("median_days"),
                 F.max("days").alias("max_days")))


def open_po_lines(po_hdr: DataFrame, po_line: DataFrame) -> DataFrame:
    """Receiving backlog: lines of live POs still waiting for goods.

    A PO is live when neither deleted nor closed; a line is open when it is not deleted,
    cancelled or complete and less has been received than ordered (missing quantities
    count as 0). The open amount prices the open quantity with the line's own rule and
    rounds it to cents. Lines join their header on (po_no, company_no). Repeated line rows
    are copies and count once.
    """
    hdr = po_hdr.where(~is_yes("delete_flag") & ~is_yes("closed_flag")).select(
        "po_no", "company_no", "vendor_id")
    ordered = F.coalesce(F.col("qty_ordered"), F.lit(0))
    received = F.coalesce(F.col("qty_received"), F.lit(0))
    lines = (po_line.where(~is_yes("delete_flag") & ~is_yes("cancel_flag") & ~is_yes("complete")
                           & (ordered > received))
             .dropDuplicates(["po_no", "company_no", "line_no"]))
    open_qty = (ordered - received).cast("double")
    raw = line_raw_amount(open_qty, "unit_size", "unit_quantity", "pricing_unit_size",
                          "unit_price")
    return lines.join(hdr, ["po_no", "company_no"]).select(
        "po_no", "company_no", "line_no", "vendor_id", "item_id",
        open_qty.alias("open_qty"), round_cents(raw).alias("open_amount"))


def quarantine_orphans(t: Tables) -> DataFrame:
    """Child rows whose parent is missing, one row per child row and broken rule."""
    def key(*cols):
        return F.concat_ws(";", *[F.col(c).cast("string") for c in cols])

    hdr = t.po_hdr.select("po_no", "company_no")
    payments = t.payments.select("check_no", "bank_no", "company_no")
    vouchers = t.apinv_hdr.select("voucher_no")
    parts = [
        t.po_line.join(hdr, ["po_no", "company_no"], "left_anti")
        .select(F.lit("po_line").alias("rule"), key("po_no", "company_no").alias("parent_key")),
        t.po_hdr_notepad.join(hdr.select("po_no"), "po_no", "left_anti")
        .select(F.lit("po_hdr_notepad").alias("rule"), key("po_no").alias("parent_key")),
        t.apinv_hdr.where(F.col("po_no").isNotNull())
        .join(hdr.select("po_no"), "po_no", "left_anti")
        .select(F.lit("apinv_hdr").alias("rule"), key("po_no").alias("parent_key")),
        t.payment_detail.join(vouchers, "voucher_no", "left_anti")
        .select(F.lit("payment_detail_voucher").alias("rule"),
                key("voucher_no").alias("parent_key")),
        t.payment_detail.join(payments, ["check_no", "bank_no", "company_no"], "left_anti")
        .select(F.lit("payment_detail_payment").alias("rule"),
                key("check_no", "bank_no", "company_no").alias("parent_key")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_quarantine(orphans: DataFrame, path: str) -> None:
    """Write quarantined rows to a new side table partitioned by rule."""
    orphans.write.partitionBy("rule").parquet(path)


def run_vendor_po_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_po_spend(t.po_hdr, t.po_line)


def run_po_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return po_amount_quantiles(t.po_hdr, t.po_line)


def run_po_invoice_variance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return po_invoice_variance(t.po_hdr, t.po_line, t.apinv_hdr)


def latest_invoice_date(apinv_hdr: DataFrame):
    """The latest invoice date on any voucher, as the default aging date."""
    return apinv_hdr.agg(F.max("invoice_date")).first()[0]


def run_payables_aging(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payables_aging(t.apinv_hdr, t.payment_detail, t.payments,
                          latest_invoice_date(t.apinv_hdr))


def run_duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_invoices(Tables(spark, root).apinv_hdr)


def run_vendor_days_to_pay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_days_to_pay(t.apinv_hdr, t.payment_detail, t.payments)


def run_open_po_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return open_po_lines(t.po_hdr, t.po_line)


def run_quarantine_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Write all orphans to a side table and return what it holds."""
    folder = scratch_folder(spark, "orphans")
    write_quarantine(quarantine_orphans(Tables(spark, root)), folder)
    return spark.read.schema("parent_key string, rule string").parquet(folder).select(
        "rule", "parent_key")


# Reference SQL (DuckDB) for the reporting jobs, used to check them.
VENDOR_PO_SPEND_SQL = f"""
WITH t AS ({PO_TOTALS_SQL})
SELECT h.vendor_id, h.company_no, h.currency_id,
       date_trunc('month', h.order_date)::DATE AS month,
       count(*)::BIGINT AS po_count, sum(t.amount) AS amount
FROM po_hdr h JOIN t ON t.po_no = h.po_no AND t.company_no = h.company_no
WHERE h.order_date >= TIMESTAMP '2020-01-01' AND NOT coalesce(h.delete_flag = 'Y', false)
GROUP BY ALL
"""

PO_INVOICE_VARIANCE_SQL = f"""
WITH t AS ({PO_TOTALS_SQL}),
v AS (
  SELECT po_no,
         count(*) FILTER (WHERE NOT coalesce(reverse_flag = 'Y', false))::BIGINT
           AS voucher_count,
         coalesce(sum(CAST(invoice_amount AS DOUBLE))
                  FILTER (WHERE NOT coalesce(reverse_flag = 'Y', false)), 0.0) AS invoiced
  FROM apinv_hdr WHERE po_no IS NOT NULL GROUP BY po_no
)
SELECT t.po_no, t.amount AS po_amount, v.voucher_count, v.invoiced,
       v.invoiced - t.amount AS variance
FROM t JOIN v ON v.po_no = t.po_no
"""

QUARANTINE_ORPHANS_SQL = """
SELECT 'po_line' AS rule, l.po_no::VARCHAR || ';' || l.company_no AS parent_key
FROM po_line l ANTI JOIN po_hdr h ON h.po_no = l.po_no AND h.company_no = l.company_no
UNION ALL
SELECT 'po_hdr_notepad', n.po_no::VARCHAR
FROM po_hdr_notepad n ANTI JOIN po_hdr h ON h.po_no = n.po_no
UNION ALL
SELECT 'apinv_hdr', a.po_no::VARCHAR
FROM apinv_hdr a ANTI JOIN po_hdr h ON h.po_no = a.po_no WHERE a.po_no IS NOT NULL
UNION ALL
SELECT 'payment_detail_voucher', d.voucher_no::VARCHAR
FROM payment_detail d ANTI JOIN apinv_hdr a ON a.voucher_no = d.voucher_no
UNION ALL
SELECT 'payment_detail_payment', d.check_no || ';' || d.bank_no::VARCHAR || ';' || d.company_no
FROM payment_detail d ANTI JOIN payments p
  ON p.check_no = d.check_no AND p.bank_no = d.bank_no AND p.company_no = d.company_no
"""

DUPLICATE_INVOICES_SQL = f"""
WITH live AS (
  SELECT *, upper({sql_trim('invoice_no')}) AS invoice_key FROM apinv_hdr
  WHERE NOT coalesce(reverse_flag = 'Y', false)
), g AS (
  SELECT vendor_id, invoice_key, count(*) AS group_size FROM live
  WHERE invoice_key IS NOT NULL AND invoice_key <> ''
  GROUP BY ALL HAVING count(*) > 1
)
SELECT l.vendor_id, l.invoice_key, l.voucher_no, l.invoice_no, l.invoice_date,
       l.invoice_amount, g.group_size
FROM live l JOIN g ON g.vendor_id = l.vendor_id AND g.invoice_key = l.invoice_key
"""

PAYABLES_AGING_SQL = """
WITH a AS (
  SELECT d.voucher_no,
         sum(coalesce(d.amount_paid, 0) + coalesce(d.terms_amount_taken, 0)) AS applied
  FROM payment_detail d
  JOIN payments p ON p.check_no = d.check_no AND p.bank_no = d.bank_no
                  AND p.company_no = d.company_no
  WHERE p.check_date IS NOT NULL AND NOT coalesce(p.void = 'Y', false)
  GROUP BY d.voucher_no
), o AS (
  SELECT h.vendor_id, h.company_no, h.invoice_date,
         h.invoice_amount - coalesce(a.applied, 0) AS balance,
         date_diff('day', h.invoice_date::DATE,
                   (SELECT max(invoice_date) FROM apinv_hdr)::DATE) AS age
  FROM apinv_hdr h LEFT JOIN a ON a.voucher_no = h.voucher_no
  WHERE h.invoice_amount - coalesce(a.applied, 0) > 0
)
SELECT vendor_id, company_no, count(*)::BIGINT AS open_vouchers,
  coalesce(sum(balance) FILTER (WHERE age BETWEEN 0 AND 30), 0)::DECIMAL(38,4) AS balance_0_30,
  coalesce(sum(balance) FILTER (WHERE age BETWEEN 31 AND 60), 0)::DECIMAL(38,4) AS balance_31_60,
  coalesce(sum(balance) FILTER (WHERE age BETWEEN 61 AND 90), 0)::DECIMAL(38,4) AS balance_61_90,
  coalesce(sum(balance) FILTER (WHERE age > 90), 0)::DECIMAL(38,4) AS balance_over_90,
  coalesce(sum(balance) FILTER (WHERE age < 0), 0)::DECIMAL(38,4) AS balance_future,
  coalesce(sum(balance) FILTER (WHERE invoice_date IS NULL), 0)::DECIMAL(38,4)
    AS balance_undated,
  coalesce(sum(balance), 0)::DECIMAL(38,4) AS total_open
FROM o GROUP BY vendor_id, company_no
"""

_OPEN = "(coalesce(l.qty_ordered, 0) - coalesce(l.qty_received, 0))::DOUBLE"
_OPEN_SIZE = "coalesce(l.unit_size::DOUBLE, l.unit_quantity::DOUBLE, 1.0)"
_OPEN_PSIZE = ("(CASE WHEN l.pricing_unit_size IS NULL OR l.pricing_unit_size = 0 THEN 1.0 "
               "ELSE l.pricing_unit_size::DOUBLE END)")
_OPEN_RAW = (f"(CASE WHEN {_OPEN} = 0 OR l.unit_price IS NULL OR l.unit_price = 0 THEN 0.0 "
             f"ELSE (({_OPEN} * {_OPEN_SIZE}) / {_OPEN_PSIZE}) * l.unit_price::DOUBLE END)")

OPEN_PO_LINES_SQL = f"""
SELECT l.po_no, l.company_no, l.line_no, h.vendor_id, l.item_id, {_OPEN} AS open_qty,
       floor({_OPEN_RAW} * 100.0 + 0.5) / 100.0 AS open_amount
FROM (SELECT DISTINCT * FROM po_line) l
JOIN po_hdr h ON h.po_no = l.po_no AND h.company_no = l.company_no
WHERE NOT {sql_is_yes('h.delete_flag')} AND NOT {sql_is_yes('h.closed_flag')}
  AND NOT {sql_is_yes('l.delete_flag')} AND NOT {sql_is_yes('l.cancel_flag')}
  AND NOT {sql_is_yes('l.complete')}
  AND coalesce(l.qty_ordered, 0) > coalesce(l.qty_received, 0)
"""
