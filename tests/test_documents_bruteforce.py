"""Document fields checked against plain-Python readings of the rules."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import purchasing, terms
from ledgerline.sources.tables import Tables
from tests.oracle import data_root

# Unicode white space: the characters Python and Java both class as white space.
WS = "".join(chr(c) for c in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680,
                               *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                               0x3000))


def clean(v):
    if v is None:
        return None
    v = str(v).strip(WS)
    return v or None


def rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_terms_headers(spark, folder):
    root = data_root(folder)
    groups = {}
    for r in rows(root, "terms"):
        key = clean(r["terms_id"])
        if key:
            groups.setdefault(key, []).append(r)

    def top(rs, c):
        vals = [r[c] for r in rs if r[c] is not None]
        return max(vals) if vals else None

    got = {r.terms_id: r for r in terms.payment_terms(Tables(spark, root).terms).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        g = got[key]
        desc = top(rs, "terms_desc")
        assert g.name == (desc if desc else key)
        assert g.external_id == key and g.company_id is None
        assert g.updated_at == top(rs, "date_last_modified")
        tdom, tm = top(rs, "terms_day_of_month"), top(rs, "terms_months")
        assert g.start_months == (None if tdom is None and tm is None else (tm or 0))
        tiers = sorted([r for r in rs if r["discount_pct"] is not None and r["discount_pct"] > 0],
                       key=lambda r: (r["discount_days"] is None, r["discount_days"] or 0,
                                      r["discount_pct"]))
        want = [(r["discount_pct"] * 100, bool(r["day_of_month"]), r["discount_days"] or 0,
                 r["months"] or 0) for r in tiers]
        nd, nm = top(rs, "net_days") or 0, tm or 0
        if nd or nm:
            want.append((Decimal(0), bool(tdom), nd, nm))
        if not want:
            want = [(Decimal(0), False, 0, 0)]
        assert [(x.cash_discount_percentage, x.end_of_month, x.number_of_days,
                 x.number_of_months) for x in g.lines] == want


def js_round(x: float) -> float:
    return math.floor(x * 100 + 0.5) / 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_order_headers(spark, folder):
    root = data_root(folder)
    contacts = {r["id"]: r for r in rows(root, "contacts")}
    codes = {1: "CAD", 3: "USD", 4: "EUR", 6: "CNY"}
    got = {r.po_no: r for r in
           purchasing.purchase_orders(Tables(spark, root), sort=False).collect()}
    import datetime as dt
    floor = dt.datetime(2020, 1, 1)
    heads = [h for h in rows(root, "po_hdr") if h["order_date"] and h["order_date"] >= floor]
    assert set(got) == {h["po_no"] for h in heads}
    lines = {}
    for ln in rows(root, "po_line"):
        lines.setdefault((ln["po_no"], ln["company_no"]), []).append(ln)
    for h in heads:
        g = got[h["po_no"]]
        c = contacts.get(h["requested_by"]) if h["requested_by"] is not None else None
        parts = [p for p in ([c["first_name"], c["last_name"]] if c else [])
                 if p is not None and p.strip(WS)]
        assert g.requester == clean(" ".join(parts))
        assert g.is_active == (h["delete_flag"] != "Y" and h["closed_flag"] != "Y")
        cur = h["currency_id"]
        assert g.currency_code == codes.get(cur, None if not cur else str(cur))
        assert g.external_po_no == (clean(h["external_po_no"]) or "")
        assert g.po_desc == (clean(h["po_desc"]) or "")
        assert g.payment_term == clean(h["terms"])
        mine = sorted(lines.get((h["po_no"], h["company_no"]), []), key=lambda x: x["line_no"])
        assert [x.line_no for x in g.lines] == [x["line_no"] for x in mine]
        total = 0.0
        for x in mine:
            q = float(x["qty_ordered"]) if x["qty_ordered"] is not None else None
            p = float(x["unit_price"]) if x["unit_price"] is not None else None
            if x["cancel_flag"] == "Y":
                continue
            if not q or not p:
                continue
            size = next((float(v) for v in (x["unit_size"], x["unit_quantity"]) if v is not None),
                        1.0)
            ps = float(x["pricing_unit_size"]) if x["pricing_unit_size"] else 1.0
            total += ((q * size) / ps) * p
        assert g.amount == js_round(total)
