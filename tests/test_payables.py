"""Payables, terms and reporting jobs checked against DuckDB and hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import analytics as A
from ledgerline.plans import terms as T
from ledgerline.sources.tables import Tables


TERMS = ("terms_id string, terms_desc string, discount_pct decimal(19,4), discount_days int, "
         "net_days int, day_of_month int, terms_day_of_month int, months int, "
         "terms_months int, date_last_modified timestamp_ntz")


def _tier(tid, pct, days, net):
    return (tid, None, Decimal(str(pct)), days, net, None, None, None, None, None)


def test_terms_worked_cases(spark):
    df = spark.createDataFrame([
        _tier("A", 0.01, 20, 30), _tier("A", 0.02, 10, 45),
        _tier("B", 0.02, None, 0), _tier("B", 0.01, 5, 0),
        _tier("C", 0, None, None), _tier(" ", 0.05, 1, 1), _tier("D", 0.07, 3, 0),
    ], TERMS)
    got = {}
    for r in T.terms_schedule(df).orderBy("terms_id", "position").collect():
        got.setdefault(r.terms_id, []).append((float(r.cash_discount_percentage),
                                                r.number_of_days))
    assert got == {"A": [(2.0, 10), (1.0, 20), (0.0, 45)], "B": [(1.0, 5), (2.0, 0)],
                   "C": [(0.0, 0)], "D": [(7.0, 3)]}
    pct = T.terms_schedule(df).where("terms_id = 'D'").first().cash_discount_percentage
    assert pct == Decimal("7.0000")


def test_quantiles_within_rank_tolerance(spark, root):
    t = Tables(spark, root)
    got = A.po_amount_quantiles(t.po_hdr, t.po_line).collect()
    hdr = t.po_hdr.where("order_date >= '2020-01-01'")
    totals = A.po_totals(hdr, t.po_line).join(hdr.select("po_no", "currency_id"), "po_no")
    groups = {}
    for r in totals.collect():
        groups.setdefault((r.company_no, r.currency_id), []).append(r.amount)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.company_no, r.currency_id)])
        n = len(values)
        assert r.po_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = max(0, int(q * n - 0.01 * n) - 1)
            hi = min(n - 1, int(q * n + 0.01 * n) + 1)
            assert values[lo] <= v <= values[hi]


def test_duplicate_invoices_rules(spark):
    rows = [(1, 7, "INV-1", None), (2, 7, " inv-1 ", None), (3, 7, "INV-1", "Y"),
            (4, 8, "INV-1", None), (5, 7, "", None), (6, 7, " ", "N"), (7, 7, None, None),
            (8, 9, "A", "N"), (9, 9, "a", "y")]
    df = spark.createDataFrame(
        [(v, vendor, inv, rev, None, None) for v, vendor, inv, rev in rows],
        "voucher_no bigint, vendor_id bigint, invoice_no string, reverse_flag string, "
        "invoice_date timestamp_ntz, invoice_amount decimal(19,4)")
    got = sorted((r.voucher_no, r.group_size) for r in A.duplicate_invoices(df).collect())
    # 1 and 2 match once trimmed and upper-cased; 3 is reversed; 8 and 9 match ('y' is
    # not a reversal); blanks never match.
    assert got == [(1, 2), (2, 2), (8, 2), (9, 2)]
