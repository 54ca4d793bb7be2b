"""Reviews over receipts, vouchers, vendors and orders."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.plans import controls
from tests.oracle import compare, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["supplier_delivery", "expense_by_account",
                                 "received_not_invoiced", "submitted_order_progress"])
def test_reviews_equal_their_sql(spark, folder, job):
    root = data_root(folder)
    compare(getattr(controls, f"run_{job}")(spark, root), duck(root),
            getattr(controls, f"{job.upper()}_SQL"))


def test_vendors_are_grouped_over_any_chain_of_shared_contacts(spark):
    def vendor(i, phone=None, mail=None, street=None, code=None):
        return i, (street, code, phone, mail)

    rows = [vendor(1, "555-0100"), vendor(2, "(555) 0100", "A@x.org "), vendor(3, None, " a@X.org"),
            vendor(4, "", "", "1  Main St", "9"), vendor(5, None, None, " 1 main st", "9 "),
            vendor(6, "", None, "1 main st", None), (7, None), vendor(8, "555", "b@x.org")]
    df = spark.createDataFrame(rows, "vendor_id long, address struct<mail_address1: string, "
                               "mail_postal_code: string, central_phone_number: string, "
                               "email_address: string>")
    got = sorted(map(tuple, controls.duplicate_vendors(df).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)]
    assert controls.duplicate_vendors(df.where("false")).count() == 0


def test_equal_orders_are_found_however_they_were_written(spark):
    # Orders made up for the test.
    order = {"header": {"a": 1, "b": "é"}, "lines": [{"q": 2}, {"q": 3}]}
    payloads = [json.dumps({"orders": [order, order]}),
                '{"lines":[{"q":2.0},{"q":3e0}], "header":{"b":"\\u00e9","a":1.00}, "note":1}',
                json.dumps({"orders": [dict(order, lines=order["lines"][::-1])]}),
                json.dumps({"orders": [{"header": {"a": "1", "b": "é"}, "lines": order["lines"]}]}),
                '{"orders":[5]}', "no json", None]
    start = dt.datetime(2024, 1, 1)
    rows = [(i + 1, start - dt.timedelta(seconds=1.5 * i), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "submission_id long, received_at timestamp_ntz, payload string")
    got = sorted(map(tuple, controls.repeated_orders(df).collect()))
    assert got == [(1, 2, 1, 1, 0), (2, 1, 1, 1, -2)]
