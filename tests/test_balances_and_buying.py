"""Balances, forecasts and buyers' reviews against their SQL or plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.shaping import running_totals
from ledgerline.plans import balances, buying
from tests.oracle import compare, data_root, duck

JOBS = [(balances, "payment_forecast"), (balances, "vendor_ledger"), (balances, "po_home_amounts"),
        (buying, "allocate_invoices"), (buying, "unusual_prices"),
        (buying, "items_ordered_together")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, job", JOBS)
def test_jobs_equal_their_sql(spark, folder, module, job):
    root = data_root(folder)
    compare(getattr(module, f"run_{job}")(spark, root), duck(root),
            getattr(module, f"{job.upper()}_SQL"))


def test_running_totals_of_a_key_that_fills_many_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "a", "a", "a", "b"]), i, Decimal(rng.randint(-9, 9)))
            for i in range(2000)]
    got = running_totals(spark.createDataFrame(rows, "k string, i int, v decimal(10,0)"), ["k"],
                         [F.desc("i")], "v").collect()
    seen = defaultdict(lambda: (0, 0))
    want = {}
    for k, i, v in reversed(rows):
        seen[k] = (seen[k][0] + 1, seen[k][1] + v)
        want[i] = seen[k]
    assert {r["i"]: (r["position"], r["total"]) for r in got} == want


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def submissions(rows: list) -> list:
    """Orders made up for the test: (minute, customer ids of the orders in one payload)."""
    start = dt.datetime(2024, 1, 1)
    return [(i, start + dt.timedelta(minutes=minute), json.dumps(
        {"orders": [{"header": {"customerId": c}, "lines": []} for c in customers] + [5]}))
        for i, (minute, customers) in enumerate(rows)]
