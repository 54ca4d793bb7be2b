"""Purchase-order jobs checked against DuckDB, plus hand-worked pricing cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerline.plans import purchasing as P
from ledgerline.sources.tables import Tables
from tests.oracle import compare

CASES = [
    ("run_po_line_amounts", P.PO_LINE_AMOUNTS_SQL),
    ("run_po_totals", P.PO_TOTALS_SQL),
    ("run_po_requesters", P.PO_REQUESTERS_SQL),
    ("run_po_line_accounts", P.PO_LINE_ACCOUNTS_SQL),
    ("run_po_comments", P.PO_COMMENTS_SQL),
    ("run_clean_text", P.CLEAN_PO_TEXT_SQL),
    ("run_conform_timestamps", P.PO_TIMESTAMPS_SQL),
    ("run_decode_currency", P.CURRENCY_CODES_SQL),
    ("run_decode_flags", P.PO_LINE_FLAGS_SQL),
    ("run_page_summary", P.PO_PAGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0][4:] for c in CASES])
def test_matches_duckdb(spark, root, con, job, sql):
    compare(getattr(P, job)(spark, root), con, sql)


LINE_SCHEMA = ("po_no bigint, company_no string, line_no int, qty_ordered decimal(19,4), "
               "unit_size decimal(19,4), unit_quantity decimal(19,4), "
               "pricing_unit_size decimal(19,4), unit_price decimal(19,4), cancel_flag string")


def _d(x):
    return None if x is None else Decimal(str(x))


def test_line_amount_worked_cases(spark):
    rows = [(1, "10", i, _d(q), _d(us), _d(uq), _d(ps), _d(pr), None)
            for i, (q, us, uq, ps, pr) in enumerate([
                (10, 12, None, 100, 5), (3, None, 4, 0, 2.5), (3, 0, 4, 1, 2.5),
                (None, 1, 1, 1, 9), (1, None, None, None, 1.005), (-1, 1, 1, 1, 0.125)])]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = [r.amount for r in P.po_line_amounts(df).orderBy("line_no").collect()]
    assert got == [6.0, 30.0, 0.0, 0.0, 1.0, -0.12]


def test_total_rounds_once(spark):
    # Three lines of 0.004 each round to 0.00 apiece but total 0.01.
    rows = [(7, "10", i, _d(1), None, None, None, _d(0.004), f) for i, f in
            [(1, None), (2, "y"), (3, "N")]]
    rows.append((7, "10", 4, _d(1), None, None, None, _d(5), "Y"))   # cancelled: left out
    rows.append((7, "20", 5, _d(1), None, None, None, _d(5), None))  # other company
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    hdr = spark.createDataFrame([(7, "10"), (8, "10")], "po_no bigint, company_no string")
    got = {r.po_no: (r.line_count, r.amount) for r in P.po_totals(hdr, lines).collect()}
    assert got == {7: (3, 0.01), 8: (0, 0.0)}
    assert [r.amount for r in P.po_line_amounts(lines).collect()][:3] == [0.0, 0.0, 0.0]


def test_documents_match_flat_jobs(spark, root):
    t = Tables(spark, root)
    docs = P.purchase_orders(t, sort=False)
    totals = {r.po_no: r.amount for r in P.po_totals(t.po_hdr, t.po_line).collect()}
    for r in docs.select("po_no", "amount").collect():
        assert r.amount == totals[r.po_no]
    floor = dt.datetime(2020, 1, 1)
    expected = t.po_hdr.where(f"order_date >= '{floor}'").count()
    assert docs.count() == expected


def test_document_json_round_trip(spark, root):
    t = Tables(spark, root)
    docs = P.purchase_orders(t, sort=False)
    js = {r.po_no: json.loads(r.json) for r in P.documents_as_json(docs, "po_no").collect()}
    for d in docs.limit(200).collect():
        parsed = js[d.po_no]
        assert set(parsed) == set(docs.columns)
        assert parsed["amount"] == d.amount
        assert parsed["requester"] == d.requester
        assert len(parsed["lines"]) == len(d.lines)
        assert [x["line_no"] for x in parsed["lines"]] == [x.line_no for x in d.lines]
        if d.order_date is not None:
            assert parsed["order_date"] == d.order_date.strftime("%Y-%m-%dT%H:%M:%S.") + \
                f"{d.order_date.microsecond // 1000:03d}Z"


def test_paging_concatenates(spark, root):
    t = Tables(spark, root)
    full = [r.po_no for r in P.purchase_orders(t).select("po_no").collect()]
    pages = []
    for n in range(1, 7):
        pages += [r.po_no for r in P.purchase_orders(t, page_no=n, size=500)
                  .select("po_no").collect()]
    assert pages == full
