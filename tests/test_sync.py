"""Stored documents equal a full extract after every run, also after an interrupted one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.purchasing import purchase_orders
from ledgerline.plans.sync import DATASETS, DocumentStore, sync_documents
from ledgerline.sources.tables import Tables
from tests.oracle import canon, data_root

ORDERS = {"purchase_orders": DATASETS["purchase_orders"]}


@pytest.fixture
def tables(spark):
    return Tables(spark, data_root("sf0.001"))


def changed(t: Tables, day: int) -> Tables:
    """The tables some days later: a third of the orders changed and some no longer qualify."""
    later = F.lit(dt.datetime(2030, 1, day)).cast("timestamp_ntz")
    hit = F.col("po_no") % 3 == day % 3
    return t.with_frames(po_hdr=t.po_hdr.select(*[
        F.when(hit, value).otherwise(F.col(name)).alias(name) if value is not None else F.col(name)
        for name, value in {c: {
            "date_last_modified": later, "po_desc": F.lit(f"changed on day {day}"),
            "order_date": F.when(F.col("po_no") % 2 == 0, F.lit(dt.datetime(2019, 1, 1)).cast(
                "timestamp_ntz")).otherwise(F.col("order_date"))}.get(c)
            for c in t.po_hdr.columns}.items()]))


def same_as_extract(store: DocumentStore, t: Tables) -> bool:
    return canon(store.documents().select(*purchase_orders(t, sort=False).columns).collect()) \
        == canon(purchase_orders(t, sort=False).collect())


def test_store_follows_the_tables(spark, tables, tmp_path, monkeypatch):
    path = str(tmp_path)
    store = DocumentStore(spark, f"{path}/purchase_orders", "po_no")
    first = sync_documents(tables, path, ORDERS).collect()
    assert same_as_extract(store, tables)
    assert [tuple(r) for r in first] == [("purchase_orders", purchase_orders(tables).count(),
                                          tables.po_hdr.agg(F.max("date_last_modified")).first()[0])]
    assert sync_documents(tables, path, ORDERS).collect() == first

    later = changed(tables, 1)
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(DocumentStore, "_move_cursor", stop)
        with pytest.raises(KeyboardInterrupt):
            sync_documents(later, path, ORDERS)
    assert store.cursor() == first[0]["cursor"]
    last = changed(later, 2)  # more changes before the run is repeated
    report = sync_documents(last, path, ORDERS).first()
    assert report["cursor"] == dt.datetime(2030, 1, 2) == store.cursor()
    assert report["stored"] < first[0]["stored"] and same_as_extract(store, last)

    copy = store.copy_current(f"{path}/copy")
    assert copy.cursor() == store.cursor() and same_as_extract(copy, last)


def test_only_changed_documents_are_fetched(spark, tables, tmp_path):
    newest = sync_documents(tables, str(tmp_path), ORDERS).first()["cursor"]
    sync_documents(changed(tables, 1), str(tmp_path), ORDERS)
    fetched = spark.read.parquet(f"{tmp_path}/purchase_orders/documents/run=2")
    others = [r["date_last_modified"] for r in fetched.where("po_no % 3 <> 1").collect()]
    assert set(others) <= {newest}
    assert fetched.where("removed AND po_no % 2 = 0").count() > 0


def test_empty_tables(spark, tables, tmp_path):
    none = tables.with_frames(po_hdr=tables.po_hdr.where("false"))
    assert tuple(sync_documents(none, str(tmp_path), ORDERS).first()) == ("purchase_orders", 0, None)
    assert sync_documents(tables, str(tmp_path), ORDERS).first()["stored"] > 0
