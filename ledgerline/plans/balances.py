"""What is owed, to whom and when: vendor accounts, payment forecast, orders in home currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import sql_trim, trim_ws
from ledgerline.operators.shaping import running_totals
from ledgerline.plans.payables import UNPAID_VOUCHERS_SQL, applied_payments, unpaid_vouchers
from ledgerline.plans.purchasing import PO_TOTALS_SQL, po_totals
from ledgerline.plans.terms import TERMS_SCHEDULE_SQL, payment_terms
from ledgerline.sources.tables import Tables

MONEY = "decimal(38,4)"


def payment_forecast(apinv_hdr: DataFrame, payment_detail: DataFrame, payments: DataFrame,
                     vendor: DataFrame, terms: DataFrame) -> DataFrame:
    """Open balances per company, currency and the week (from Monday) in which they fall due.

    A voucher is due by the net line of its vendor's default terms: so many months after the
    invoice day, at that month's end if the terms say so, and so many days later. Without such
    a line it is due on the invoice day. Reversed vouchers are left out.
    """
    keep = ("company_no", "currency_id", "invoice_date", "reverse_flag")
    due = (unpaid_vouchers(apinv_hdr, payment_detail, payments, keep)
           .where("is_open AND NOT reverse_flag <=> 'Y'"))
    net = F.filter("lines", lambda x: x["cash_discount_percentage"] == 0)
    schedules = payment_terms(terms, sort=False).select("terms_id",
                                                        F.try_element_at(net, F.lit(1)).alias("net"))
    vendors = (vendor.select("vendor_id", trim_ws(F.col("default_terms_id")).alias("terms_id"))
               .join(schedules, "terms_id").select("vendor_id", "net"))
    month = F.add_months(F.to_date("invoice_date"), F.coalesce("net.number_of_months", F.lit(0)))
    month = F.when(F.col("net.end_of_month"), F.last_day(month)).otherwise(month)
    day = F.date_add(month, F.coalesce("net.number_of_days", F.lit(0)))
    return (due.join(vendors, "vendor_id", "left")
            .groupBy("company_no", "currency_id", F.trunc(day, "week").alias("due_week"))
            .agg(F.count(F.lit(1)).alias("vouchers"), F.sum("balance").cast(MONEY).alias("amount")))


def vendor_ledger(apinv_hdr: DataFrame, payment_detail: DataFrame, payments: DataFrame
                  ) -> DataFrame:
    """Invoices and payments of every vendor account in date order with a running balance.

    An account is a vendor, company and currency. Invoices raise the balance; dated payments
    that aren't void lower it by what was paid and taken as discount. Reversed vouchers are
    left out.
    """
    account = ["vendor_id", "company_no", "currency_id"]
    live = apinv_hdr.where("NOT reverse_flag <=> 'Y'")

    def amount(*names: str) -> F.Column:
        return sum((F.coalesce(n, F.lit(0)).cast(MONEY) for n in names[1:]),
                   F.coalesce(names[0], F.lit(0)).cast(MONEY)).cast(MONEY)

    invoices = live.select(
        *account, F.col("invoice_date").alias("entry_date"), F.lit("INVOICE").alias("entry_type"),
        "voucher_no", F.lit(None).cast("string").alias("check_no"),
        F.lit(None).cast("long").alias("bank_no"), amount("invoice_amount").alias("amount"))
    paid = (applied_payments(live, payment_detail, payments, ("currency_id",))
            .where("check_date IS NOT NULL AND NOT is_void")
            .select(*account, F.col("check_date").alias("entry_date"),
                    F.lit("PAYMENT").alias("entry_type"), "voucher_no", "check_no", "bank_no",
                    (-amount("amount_paid", "terms_amount_taken")).cast(MONEY).alias("amount")))
    order = [F.col("entry_date").asc_nulls_last(), *map(F.col, (
        "voucher_no", "entry_type", "check_no", "bank_no", "amount"))]
    return running_totals(invoices.unionByName(paid), account, order, "amount",
                          total="balance").select(
        *account, "position", "entry_date", "entry_type", "voucher_no", "check_no", "bank_no",
        "amount", F.col("balance").cast(MONEY).alias("balance"))


def po_home_amounts(po_hdr: DataFrame, po_line: DataFrame, apinv_hdr: DataFrame) -> DataFrame:
    """Every purchase order's total at the latest voucher rate on or before its order date.

    One company and currency can hold most orders, so orders meet the vouchers of their own
    day only. The last rate of each day, a small table, covers the time before.
    """
    key = ["company_no", "currency_id", "day"]
    orders = (po_totals(po_hdr, po_line, ("currency_id", "order_date"))
              .select("company_no", "currency_id", F.col("order_date").alias("at"), "po_no",
                      "amount", F.lit(None).cast("struct<voucher_no: bigint, "
                                                 "exchange_rate: decimal(19,9)>").alias("rate")))
    rates = (apinv_hdr.where("invoice_date IS NOT NULL AND exchange_rate > 0 "
                             "AND company_no IS NOT NULL AND currency_id IS NOT NULL")
             .select("company_no", "currency_id", F.col("invoice_date").alias("at"),
                     F.lit(None).cast("long").alias("po_no"),
                     F.lit(None).cast("double").alias("amount"),
                     F.struct("voucher_no", "exchange_rate").alias("rate")))
    both = orders.unionByName(rates).withColumn("day", F.to_date("at"))
    # At the same time, rates come before orders, and the highest voucher number last.
    so_far = (Window.partitionBy(*key).orderBy("at", F.col("rate").isNull(), "rate.voucher_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy("company_no", "currency_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = both.groupBy(*key).agg(F.max_by("rate", F.when(F.col("rate").isNotNull(), F.struct(
        "at", "rate.voucher_no"))).alias("last"))
    days = days.select(*key, F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = (both.withColumn("today", F.last("rate", ignorenulls=True).over(so_far))
             .where("po_no IS NOT NULL").join(days, key, "left")
             .withColumn("rate", F.coalesce("today", "before")))
    return found.select("po_no", "amount", F.col("rate.voucher_no").alias("rate_voucher_no"),
                        "rate.exchange_rate",
                        (F.col("amount") * F.col("rate.exchange_rate").cast("double"))
                        .alias("home_amount"))


def run_payment_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_forecast(t.apinv_hdr, t.payment_detail, t.payments, t.vendor, t.terms)


def run_vendor_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_ledger(t.apinv_hdr, t.payment_detail, t.payments)


def run_po_home_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return po_home_amounts(t.po_hdr, t.po_line, t.apinv_hdr)


# Reference SQL (DuckDB) for these jobs, used to check them.
PAYMENT_FORECAST_SQL = f"""
WITH u AS ({UNPAID_VOUCHERS_SQL}), t AS ({TERMS_SCHEDULE_SQL}), d AS (
  SELECT h.company_no, h.currency_id, u.balance, invoice_date::DATE
         + to_months(coalesce(number_of_months, 0)::INT) AS m, end_of_month AS e,
         coalesce(number_of_days, 0)::INT AS n
  FROM u JOIN apinv_hdr h USING (voucher_no)
  LEFT JOIN vendor v ON v.vendor_id = h.vendor_id
  LEFT JOIN t ON t.terms_id = {sql_trim('v.default_terms_id')} AND cash_discount_percentage = 0
  WHERE is_open AND coalesce(h.reverse_flag, '') <> 'Y')
SELECT company_no, currency_id, date_trunc('week', CASE WHEN e THEN last_day(m) ELSE m END
                                           + to_days(n))::DATE AS due_week,
       count(*) AS vouchers, sum(balance)::DECIMAL(38,4) AS amount
FROM d GROUP BY ALL
"""

VENDOR_LEDGER_SQL = """
WITH v AS (SELECT * FROM apinv_hdr WHERE coalesce(reverse_flag, '') <> 'Y'), e AS (
  SELECT vendor_id, company_no, currency_id, invoice_date AS entry_date,
         'INVOICE' AS entry_type, voucher_no, NULL::VARCHAR AS check_no, NULL::BIGINT AS bank_no,
         coalesce(invoice_amount, 0)::DECIMAL(38,4) AS amount
  FROM v
  UNION ALL
  SELECT vendor_id, v.company_no, currency_id, check_date, 'PAYMENT', voucher_no, check_no,
         bank_no, -(coalesce(d.amount_paid, 0) + coalesce(d.terms_amount_taken, 0))
  FROM v JOIN payment_detail d USING (voucher_no)
  JOIN payments p USING (check_no, bank_no)
  WHERE p.company_no = d.company_no AND check_date IS NOT NULL AND coalesce(void, '') <> 'Y')
SELECT vendor_id, company_no, currency_id, row_number() OVER w AS position, entry_date, entry_type,
       voucher_no, check_no, bank_no, amount, (sum(amount) OVER w)::DECIMAL(38,4) AS balance
FROM e WINDOW w AS (PARTITION BY vendor_id, company_no, currency_id ORDER BY
  entry_date NULLS LAST, voucher_no, entry_type, check_no NULLS FIRST, bank_no NULLS FIRST, amount
  ROWS UNBOUNDED PRECEDING)
"""

PO_HOME_AMOUNTS_SQL = f"""
WITH t AS ({PO_TOTALS_SQL}), r AS (
  SELECT p.po_no, arg_max({{'v': voucher_no, 'r': exchange_rate}},
                          {{'d': invoice_date, 'v': voucher_no}}) AS x
  FROM po_hdr p JOIN apinv_hdr a ON a.company_no = p.company_no
    AND a.currency_id = p.currency_id AND invoice_date <= order_date
  WHERE exchange_rate > 0 GROUP BY p.po_no)
SELECT po_no, amount, x.v AS rate_voucher_no, x.r AS exchange_rate, amount * x.r::DOUBLE AS home_amount
FROM t LEFT JOIN r USING (po_no)
"""
