"""Export runs: failed sets stay pending and are retried; streams survive restarts."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import export as X
from ledgerline.schemas import schema_of
from ledgerline.streaming.export_stream import exported_sets, start_export_stream


def _staging(spark, sets):
    hdr = spark.createDataFrame([(s, None) for s in sets], "import_set_no string, exported string")
    for f in schema_of("staged_header").fields:
        if f.name not in hdr.columns:
            value = F.lit("x") if f.dataType.simpleString() == "string" else F.lit(None)
            hdr = hdr.withColumn(f.name, value.cast(f.dataType))
    hdr = hdr.select(*[f.name for f in schema_of("staged_header").fields])
    lines = spark.createDataFrame([(s, Decimal(n)) for s in sets for n in (1, 2)],
                                  "import_set_number string, line_no decimal(18,2)")
    for f in schema_of("staged_line").fields:
        if f.name not in lines.columns:
            lines = lines.withColumn(f.name, F.lit(None).cast(f.dataType))
    return hdr, lines.select(*[f.name for f in schema_of("staged_line").fields])


def test_failed_set_stays_pending_and_is_retried(spark):
    base = tempfile.mkdtemp(prefix="export-retry-test-")
    out, ledger = os.path.join(base, "files"), os.path.join(base, "ledger")
    hdr, lines = _staging(spark, ["1", "2", "3"])
    blocker = os.path.join(out, "SOH2.txt", "blocker")
    os.makedirs(blocker)   # a folder where set 2's header file should go: its write fails
    first = X.export_orders(hdr, lines, out, ledger, 1)
    assert sorted(r.import_set_no for r in first.exported.collect()) == ["1", "3"]
    assert [r.import_set_no for r in first.failed.collect()] == ["2"]
    assert sorted(r.import_set_no for r in X.read_ledger(spark, ledger).collect()) == ["1", "3"]
    os.rmdir(blocker)
    os.rmdir(os.path.dirname(blocker))
    second = X.export_orders(hdr, lines, out, ledger, 2)
    assert [r.import_set_no for r in second.exported.collect()] == ["2"]
    got = {r.import_set_no: r.batch_id for r in X.read_ledger(spark, ledger).collect()}
    assert got == {"1": 1, "2": 2, "3": 1}
    with open(os.path.join(out, "SOL2.txt"), encoding="utf-8") as fh:
        text = fh.read()
    assert text.count("\n") == 2 and text.startswith("0002\t1\t")


def test_export_stream_restarts_without_reexporting(spark):
    base = tempfile.mkdtemp(prefix="export-stream-test-")
    hdr, lines = _staging(spark, ["7", "8"])
    hdr.coalesce(1).write.parquet(os.path.join(base, "staged_header", "batch=1"))
    lines.coalesce(1).write.parquet(os.path.join(base, "staged_line"))
    paths = dict(staged_header_path=os.path.join(base, "staged_header", "*"),
                 staged_line_path=os.path.join(base, "staged_line"),
                 out_dir=os.path.join(base, "files"), ledger_path=os.path.join(base, "ledger"),
                 checkpoint=os.path.join(base, "ck"))
    start_export_stream(spark, available_now=True, **paths).awaitTermination()
    assert sorted(r.import_set_no for r in exported_sets(spark, paths["ledger_path"], paths["out_dir"])
                  .collect()) == ["7", "8"]
    more, more_lines = _staging(spark, ["9"])
    more.coalesce(1).write.parquet(os.path.join(base, "staged_header", "batch=2"))
    more_lines.coalesce(1).write.mode("append").parquet(os.path.join(base, "staged_line"))
    start_export_stream(spark, available_now=True, **paths).awaitTermination()
    got = sorted(r.import_set_no for r in exported_sets(spark, paths["ledger_path"], paths["out_dir"]).collect())
    assert got == ["7", "8", "9"]
    assert X.read_ledger(spark, paths["ledger_path"]).count() == 3
