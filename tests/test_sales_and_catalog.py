"""What sales orders, fiscal periods and numbered lines hold, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from ledgerline.plans import catalog, sales
from ledgerline.sources.tables import Tables


def test_sales_orders_with_statuses_and_items(spark):
    headers = spark.createDataFrame(
        [(1, "Dock", "N", "N", "Y", "N"), (2, "3", None, "N", "N", "N"), (3, None, "Y", "Y", "Y", "N"),
         (4, "Dock", "N", "N", "Y", "Y")],
        "order_no long, job_name string, completed string, cancel_flag string, approved string, "
        "delete_flag string")
    lines = spark.createDataFrame(
        [(1, 2, 10, 5, 5, 0, 0), (1, 1, 11, 5, 2, 0, 0), (1, 3, 99, 5, 0, 0, 0), (4, 1, 10, 5, 0, 1, 0),
         (4, 2, 10, 5, 0, 0, 0), (4, 3, 10, 5, None, None, 2), (3, 1, 10, 1, 1, 0, 0)],
        "order_no long, line_no int, inv_mast_uid long, qty_ordered int, qty_invoiced int, "
        "qty_allocated int, qty_canceled int").selectExpr("*", "'N' AS cancel_flag",
                                                          "'N' AS delete_flag")
    items = spark.createDataFrame([(10, "BOLT"), (11, "NUT")], "inv_mast_uid long, item_id string")
    with_items = sales.order_lines_with_items(lines, items)
    assert "inv_mast_uid" not in with_items.columns
    assert sorted((r["order_no"], r["line_no"], r["item_id"]) for r in with_items.collect()) == [
        (1, 1, "NUT"), (1, 2, "BOLT"), (3, 1, "BOLT"), (4, 1, "BOLT"), (4, 2, "BOLT"), (4, 3, "BOLT")]

    t = Tables(spark, oe_hdr=headers, oe_line=lines, inv_mast=items)

    def found(refs=None) -> dict:
        return {r["order_no"]: (r["order_ref"], r["status"], [
            (x["line_no"], x["item_id"], x["status"]) for x in r["lines"]])
            for r in sales.sales_order_status(t, refs).collect()}

    everything = {
        1: ("Dock", "Open", [(1, "NUT", "Partially Fulfilled"), (2, "BOLT", "Fulfilled")]),
        2: ("3", "Unapproved", []), 3: (None, "Canceled", [(1, "BOLT", "Fulfilled")]),
        4: ("Dock", "Deleted", [(1, "BOLT", "In Progress"), (2, "BOLT", "New"),
                                (3, "BOLT", "Unknown")])}
    assert found() == everything
    # A number wins over a job of that name; of several jobs the lowest order is taken.
    refs = spark.createDataFrame([("Dock",), ("3",), ("none",)], "ref string")
    assert found(refs) == {i: everything[i] for i in (1, 3)}


def test_fiscal_periods_of_one_year(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [(company, period, year, "N", day, day, day)
            for company, period, year in [("20", 1, 2024), ("10", 12, 2024), ("10", 2, 2024),
                                          ("10", 1, 2023), ("10", 1, None)]]
    got = catalog.fiscal_periods(spark.createDataFrame(
        rows, "company_no string, period int, year_for_period int, period_closed string, "
              "date_last_modified timestamp_ntz, beginning_date timestamp_ntz, "
              "ending_date timestamp_ntz"), 2024).collect()
    assert [tuple(r) for r in got] == [(c, p, 2024, "N", day, day, day)
                                       for c, p in (("10", 2), ("10", 12), ("20", 1))]
