"""Export jobs checked against DuckDB, worked formatting cases, and file round trips."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from ledgerline.plans import export as X
from ledgerline.sources.tables import Tables
from tests.oracle import compare

CASES = [
    (X.run_render_header_records, X.RENDER_HEADER_RECORDS_SQL),
    (X.run_render_line_records, X.RENDER_LINE_RECORDS_SQL),
    (X.run_normalise_export_dates, X.NORMALISE_EXPORT_DATES_SQL),
    (X.run_normalise_export_numbers, X.NORMALISE_EXPORT_NUMBERS_SQL),
    (X.run_pending_sets, X.PENDING_SETS_SQL),
    (X.run_exportable_sets, X.EXPORTABLE_SETS_SQL),
    (X.run_staging_backlog, X.STAGING_BACKLOG_SQL),
    (X.run_last_import_set, X.LAST_IMPORT_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_matches_duckdb(spark, root, con, job, sql):
    compare(job(spark, root), con, sql)


def test_records_hold_fixed_tab_counts(spark, root):
    t = Tables(spark, root)
    for r in X.render_header_records(t.staged_header).collect():
        assert r.record.count("\t") == 49 and "\n" not in r.record
    for r in X.render_line_records(t.staged_line).collect():
        assert r.record.count("\t") == 31 and "\n" not in r.record


def test_export_round_trip_and_rerun(spark, root):
    t = Tables(spark, root)
    base = tempfile.mkdtemp(prefix="export-test-")
    out, ledger = os.path.join(base, "files"), os.path.join(base, "ledger")
    first = X.export_orders(t.staged_header, t.staged_line, out, ledger, 1)
    exported = {r.import_set_no: r for r in first.exported.collect()}
    sets = X.exportable_sets(t.staged_header, t.staged_line, with_records=True)
    expected = {r.import_set_no for r in sets.where("exportable").collect()}
    unsafe = {s for s in expected if not X.SAFE_SET.match(s)}
    assert set(exported) == expected - unsafe
    files = {r.file_name: r.content for r in X.read_import_files(spark, out).collect()}
    for s, r in exported.items():
        assert files[f"SOH{s}.txt"] == r.header_text
        assert files[f"SOL{s}.txt"] == r.lines_text
        assert r.lines_text.count("\n") == r.line_count
        with open(os.path.join(out, f"SOH{s}.txt"), "rb") as fh:
            assert fh.read().decode("utf-8") == r.header_text
    ledger_rows = X.read_ledger(spark, ledger).collect()
    assert sorted(r.import_set_no for r in ledger_rows) == sorted(exported)
    second = X.export_orders(t.staged_header, t.staged_line, out, ledger, 2)
    assert second.exported.count() == 0
    assert X.read_ledger(spark, ledger).count() == len(exported)
    skipped = {r.import_set_no for r in first.skipped.collect()}
    pending = {r.import_set_no for r in X.pending_sets(t.staged_header).collect()}
    assert skipped == pending - expected


def test_consolidated_output_holds_the_same_records(spark, root, tmp_path):
    t = Tables(spark, root)
    out = str(tmp_path / "consolidated")
    sets = {r.import_set_no for r in X.write_consolidated_import(
        t.staged_header, t.staged_line, out).collect()}
    recs = X.exportable_sets(t.staged_header, t.staged_line, with_records=True) \
        .where("exportable").collect()
    assert sets == {r.import_set_no for r in recs}
    headers = [r.value for r in spark.read.text(f"{out}/headers").collect()]
    lines = [r.value for r in spark.read.text(f"{out}/lines").collect()]
    assert sorted(headers) == sorted(r.header_text[:-1] for r in recs)
    want_lines = [ln for r in recs for ln in r.lines_text[:-1].split("\n")]
    assert sorted(lines) == sorted(want_lines)
