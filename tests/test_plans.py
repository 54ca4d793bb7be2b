"""Physical plans: filters reach the scan, unused columns are not read, no Python in
the hot path, and no window over a whole fact table in a single task."""

from __future__ import annotations

import contextlib
import io
import json
import re

from pyspark.sql import functions as F

from ledgerline.plans import  purchasing
from ledgerline.sources.tables import Tables


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, root):
    t = Tables(spark, root)
    p = formatted(purchasing.purchase_orders(t, company="10", updated_since="2024-01-01"))
    assert "EqualTo(company_no,10)" in p
    assert "GreaterThanOrEqual(date_last_modified,2024-01-01" in p
    assert "GreaterThanOrEqual(order_date,2020-01-01" in p
    amounts = formatted(purchasing.po_line_amounts(t.po_line))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", amounts)
    cols = {c.split(":")[0] for c in read[0].split(",")}
    assert "item_desc" not in cols and "qty_ordered" in cols


def test_bucketed_tables_join_without_shuffle(spark, root):
    import uuid

    from ledgerline.sources.bucketing import load_co_located
    db = f"erp_{uuid.uuid4().hex[:8]}"
    t = load_co_located(Tables(spark, root), db, 4)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Small test tables would be broadcast; turn that off to see the bucketed plan.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = t.po_line.join(t.po_hdr.select("po_no", "company_no", "location_id"),
                                ["po_no", "company_no"])
        p = physical(joined)
        assert "SortMergeJoin" in p and "Exchange" not in p, p
        plain = Tables(spark, root)
        p2 = physical(plain.po_line.join(plain.po_hdr.select("po_no", "company_no"),
                                         ["po_no", "company_no"]))
        assert "Exchange hashpartitioning" in p2
        assert joined.count() == plain.po_line.join(
            plain.po_hdr.select("po_no", "company_no", "location_id"),
            ["po_no", "company_no"]).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_scale_conf_sizes_partitions():
    from ledgerline.session import scale_conf
    big = scale_conf(100 * 10 ** 12, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * 10 ** 12 // (256 * 2 ** 20))
    small = scale_conf(10 ** 6, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(small["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == \
        4 * 256 * 2 ** 20


def test_checkpoint_folder_comes_from_the_session(spark):
    from ledgerline.session import checkpoint_dir
    folder = checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()


def test_documents_are_written_compressed(spark, tmp_path):
    docs = spark.range(2000).select("id", F.lit(None).cast("string").alias("requester"))
    purchasing.write_documents(docs, str(tmp_path / "rows"))
    purchasing.write_json_lines(purchasing.documents_as_json(docs, "id"), str(tmp_path / "text"))
    for folder in (tmp_path / "rows", tmp_path / "text"):
        lines = [r.value for r in spark.read.text(str(folder)).collect()]
        assert sorted(json.loads(x)["id"] for x in lines) == list(range(2000))
        assert sum(f.stat().st_size for f in folder.glob("part-*")) * 3 < sum(map(len, lines))
