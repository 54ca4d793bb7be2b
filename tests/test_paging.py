"""Paging invariants: pages concatenate to the whole listing and footers agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.shaping import number_rows, page
from ledgerline.plans import catalog, purchasing, terms
from ledgerline.sources.tables import Tables


def test_terms_pages_and_footer(spark, root):
    tr = Tables(spark, root).terms
    full = [r.terms_id for r in terms.payment_terms(tr).collect()]
    got = []
    for n in range(1, 5):
        got += [r.terms_id for r in terms.payment_terms(tr, page_no=n, size=3).collect()]
    assert got == full
    footer = terms.terms_page_summary(tr, size=3).first()
    assert footer.total == len(full)


def test_deep_pages_use_global_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    order = [F.col("k").desc()]
    near = [r.k for r in page(df, order, 2, 100, position="pos").collect()]
    assert near == list(range(4899, 4799, -1))
    numbered = number_rows(df.repartition(7), order)
    rows = sorted((r.position, r.k) for r in numbered.collect())
    assert rows[0] == (1, 4999) and rows[-1] == (5000, 0)
    assert [p for p, _ in rows] == list(range(1, 5001))


def test_item_pages(spark):
    mast = spark.range(0, 250).select(
        F.col("id").alias("inv_mast_uid"),
        F.format_string("I%04d", (F.col("id") * 13) % 250).alias("item_id"),
        F.lit("x").alias("item_desc"),
        F.when(F.col("id") % 3 == 0, "Y").otherwise("N").alias("inactive"))
    full = [r.item_id for r in catalog.items(mast).collect()]
    got = []
    for n in range(1, 4):
        got += [r.item_id for r in catalog.items(mast, page_no=n).collect()]
    assert got == full
    footer = catalog.item_page_summary(mast, page_no=3, inactive=True).first()
    assert (footer.size, footer.total, footer.pages, footer.last_page) == (100, 84, 1, True)


def test_purchase_order_lookup(spark, root):
    t = Tables(spark, root)
    keys = spark.createDataFrame([(100000,), (100001,), (-1,)], "po_no bigint")
    got = purchasing.purchase_order_lookup(t, keys).select("po_no").collect()
    docs = purchasing.purchase_orders(t, sort=False).where("po_no IN (100000, 100001)")
    assert sorted(r.po_no for r in got) == sorted(r.po_no for r in docs.collect())


def test_deep_pages_and_empty_input(spark):
    df = spark.range(0, 1000).select((F.col("id") * 37 % 1000).alias("k"))
    order = [F.col("k").asc()]
    for n in (1, 3, 10):
        got = [(r.pos, r.k) for r in page(df, order, n, 100, position="pos").collect()]
        assert got == [(p, p - 1) for p in range(100 * n - 99, 100 * n + 1)]
    empty = spark.range(0).select(F.col("id").alias("k"))
    assert number_rows(empty, order).count() == 0
