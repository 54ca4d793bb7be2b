"""What buyers look into: odd prices, items that belong together, invoices and their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.receiving import CANCELLED_INVOICE_LINE
from ledgerline.sources.tables import Tables, table_path

QUANTITY = "decimal(38,4)"


def allocate_invoices(receipts: DataFrame) -> DataFrame:
    """Quantities invoiced for a purchase-order line, applied to its deliveries oldest first.

    ``receipts`` holds each receipt's lines, and their invoices, as lists. Deliveries and
    invoiced quantities of one line are laid end to end, each in the order of their receipts.
    Where either kind ends, a stretch ends that belongs to one delivery and one invoiced
    receipt, so a single sorted pass finds all pairs without joining them.
    """
    line = F.col("line")
    live = F.filter(F.coalesce(line["invoices"], F.array()),
                    lambda i: i["row_status_flag"] != CANCELLED_INVOICE_LINE)
    invoiced = F.aggregate(live, F.lit(0).cast(QUANTITY), lambda total, i: (
        total + F.coalesce(i["quantity_invoiced"], F.lit(0))).cast(QUANTITY))
    key = ["po_number", "po_line_number"]
    lines = (receipts.where("delete_flag = 'N' AND po_number IS NOT NULL")
             .select("po_number", "receipt_number", "date_created", F.explode("lines").alias("line"))
             .select("po_number", line["po_line_number"].alias("po_line_number"), "receipt_number",
                     "date_created", line["qty_received"].cast(QUANTITY).alias("received"),
                     invoiced.alias("invoiced")))
    queue = (Window.partitionBy(*key).orderBy(F.col("date_created").asc_nulls_last(),
                                              "receipt_number")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def end(quantity: str) -> F.Column:
        """Where a quantity ends when all before it are laid end to end; NULL if there is none."""
        counted = F.when(F.col(quantity) > 0, F.col(quantity))
        return F.when(counted.isNotNull(), F.sum(counted).over(queue).cast(QUANTITY))

    ends = lines.select(*key, "receipt_number", end("received").alias("delivered"),
                        end("invoiced").alias("billed")).select(
        *key, "receipt_number", F.explode(F.array(
            F.struct(F.col("delivered").alias("end"), F.lit(True).alias("is_delivery")),
            F.struct(F.col("billed").alias("end"), F.lit(False).alias("is_delivery")))).alias("x"))
    stretches = ends.where("x.end IS NOT NULL").groupBy(*key, "x.end").agg(
        F.max(F.when(F.col("x.is_delivery"), F.col("receipt_number"))).alias("delivery"),
        F.max(F.when(~F.col("x.is_delivery"), F.col("receipt_number"))).alias("invoice"))
    back = Window.partitionBy(*key).orderBy(F.desc("end"))
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stretches.select(
        *key, F.last("delivery", ignorenulls=True).over(so_far).alias("receipt_number"),
        F.last("invoice", ignorenulls=True).over(so_far).alias("invoiced_receipt"),
        (F.col("end") - F.lead("end", 1).over(back)).alias("part"), "end").select(
        *key, "receipt_number", "invoiced_receipt",
        F.coalesce("part", "end").cast(QUANTITY).alias("quantity")).where(
        "receipt_number IS NOT NULL AND invoiced_receipt IS NOT NULL")


def unusual_prices(po_hdr: DataFrame, po_line: DataFrame, days: int = 365,
                   factor: float = 2.0) -> DataFrame:
    """Lines priced over ``factor`` times, or under that part of, the item's recent mean price.

    The mean covers all lines for the item in the same currency over the ``days`` before the
    order day. Prices are first summed per item and day, so the moving window has at most one
    row per day however often an item is bought.
    """
    key = ["inv_mast_uid", "currency_id", "day"]
    orders = po_hdr.where("order_date IS NOT NULL").select(
        "po_no", "company_no", "currency_id", F.unix_date(F.to_date("order_date")).alias("day"))
    size = F.coalesce(F.nullif("pricing_unit_size", F.lit(0)), F.lit(1)).cast("double")
    lines = (po_line.where("inv_mast_uid IS NOT NULL AND unit_price > 0")
             .dropDuplicates(["po_no", "company_no", "line_no"])
             .select("po_no", "company_no", "line_no", "inv_mast_uid",
                     (F.col("unit_price").cast("double") / size).alias("price"))
             .join(orders, ["po_no", "company_no"]))
    recent = Window.partitionBy(*key[:2]).orderBy("day").rangeBetween(-days, -1)
    usual = (lines.groupBy(*key).agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
             .select(*[F.col(k).alias(f"_{k}") for k in key],
                     F.sum("n").over(recent).alias("compared_lines"),
                     (F.sum("total").over(recent) / F.sum("n").over(recent)).alias("usual_price"))
             .where("compared_lines > 0"))
    same = [lines[k].eqNullSafe(usual[f"_{k}"]) for k in key]
    price, mean = F.col("price"), F.col("usual_price")
    return (lines.join(usual, same).where((price > factor * mean) | (factor * price < mean))
            .select("po_no", "company_no", "line_no", "inv_mast_uid", "price", "usual_price",
                    "compared_lines"))


def items_ordered_together(po_line: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of items that at least ``min_orders`` purchase orders have in common.

    ``share`` is how often the second item comes along with the first, ``lift`` how many times
    that exceeds its share of all orders. Items in fewer orders can't be part of such a pair
    and leave before pairs are made. Tasks add up the pairs they make before these are shuffled.
    """
    bought = (po_line.where("inv_mast_uid IS NOT NULL")
              .select("po_no", "company_no", "inv_mast_uid").distinct())
    orders = bought.select("po_no", "company_no").distinct().agg(F.count(F.lit(1)).alias("orders"))
    items = (bought.groupBy("inv_mast_uid").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_orders))
    common = bought.join(items.select("inv_mast_uid"), "inv_mast_uid", "left_semi")
    other = common.withColumnRenamed("inv_mast_uid", "with_uid")
    pairs = (common.join(other, ["po_no", "company_no"]).where("inv_mast_uid < with_uid")
             .groupBy("inv_mast_uid", "with_uid").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    both = pairs.unionByName(pairs.select(F.col("with_uid").alias("inv_mast_uid"),
                                          F.col("inv_mast_uid").alias("with_uid"),
                                          "orders_together"))
    share = F.col("orders_together") / F.col("n")
    return (both.join(items, "inv_mast_uid")
            .join(items.select(F.col("inv_mast_uid").alias("with_uid"), F.col("n").alias("with_n")),
                  "with_uid")
            .crossJoin(F.broadcast(orders))  # a single row
            .select("inv_mast_uid", "with_uid", "orders_together", share.alias("share"),
                    (share / (F.col("with_n") / F.col("orders"))).alias("lift")))


def run_allocate_invoices(spark: SparkSession, root: str) -> DataFrame:
    return allocate_invoices(spark.read.parquet(table_path(root, "inventory_receipts_hdr")))


def run_unusual_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unusual_prices(t.po_hdr, t.po_line)


def run_items_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    return items_ordered_together(Tables(spark, root).po_line)


# Reference SQL (DuckDB) for these jobs, used to check them.
ALLOCATE_INVOICES_SQL = """
WITH l AS (
  SELECT po_number, receipt_number, date_created, unnest(lines) AS x
  FROM inventory_receipts_hdr WHERE delete_flag = 'N' AND po_number IS NOT NULL
), q AS (
  SELECT po_number, x.po_line_number AS n, receipt_number AS r, date_created AS d,
         x.qty_received AS received, list_sum(list_transform(list_filter(x.invoices,
           lambda i: i.row_status_flag <> 700), lambda i: i.quantity_invoiced)) AS invoiced
  FROM l
), a AS (SELECT *, sum(received) OVER (PARTITION BY po_number, n ORDER BY d NULLS LAST, r) AS e
         FROM q WHERE received > 0
), b AS (SELECT *, sum(invoiced) OVER (PARTITION BY po_number, n ORDER BY d NULLS LAST, r) AS e
         FROM q WHERE invoiced > 0)
SELECT a.po_number, a.n AS po_line_number, a.r AS receipt_number, b.r AS invoiced_receipt,
       (least(a.e, b.e) - greatest(a.e - a.received, b.e - b.invoiced))::DECIMAL(38,4) AS quantity
FROM a JOIN b ON a.po_number = b.po_number AND a.n = b.n
  AND a.e > b.e - b.invoiced AND b.e > a.e - a.received
"""

UNUSUAL_PRICES_SQL = """
WITH l AS (
  SELECT DISTINCT po_no, company_no, line_no, inv_mast_uid, currency_id, order_date::DATE AS day,
         unit_price::DOUBLE / CASE WHEN coalesce(pricing_unit_size, 0) = 0 THEN 1
                                   ELSE pricing_unit_size::DOUBLE END AS price
  FROM po_line JOIN po_hdr USING (po_no, company_no)
  WHERE inv_mast_uid IS NOT NULL AND unit_price > 0 AND order_date IS NOT NULL
), u AS (
  SELECT *, avg(price) OVER w AS usual_price, count(*) OVER w AS compared_lines FROM l
  WINDOW w AS (PARTITION BY inv_mast_uid, currency_id ORDER BY day
               RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT po_no, company_no, line_no, inv_mast_uid, price, usual_price, compared_lines FROM u
WHERE compared_lines > 0 AND (price > 2 * usual_price OR price < usual_price / 2)
"""

ITEMS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT po_no, company_no, inv_mast_uid AS i FROM po_line
           WHERE inv_mast_uid IS NOT NULL
), n AS (SELECT i, count(*) AS n FROM b GROUP BY i)
SELECT a.i AS inv_mast_uid, b.i AS with_uid, count(*) AS orders_together,
       count(*) / any_value(x.n) AS share,
       count(*) / any_value(x.n) / (any_value(y.n) / (
         SELECT count(*) FROM (SELECT DISTINCT po_no, company_no FROM b))) AS lift
FROM b AS a JOIN b ON a.po_no = b.po_no AND a.company_no = b.company_no AND a.i <> b.i
JOIN n AS x ON x.i = a.i JOIN n AS y ON y.i = b.i
GROUP BY a.i, b.i HAVING count(*) >= 10
"""
