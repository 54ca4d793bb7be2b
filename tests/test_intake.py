"""Order intake: hand-worked submissions, staging commits and the intake stream.

Every payload below is made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from ledgerline.plans.export import last_import_set
from ledgerline.schemas import schema_of
from ledgerline.streaming.intake_stream import intake_outcomes, start_intake_stream

HEADER = {"customerId": 100, "companyId": "10", "salesLocationId": "5", "shipToId": 7,
          "jobName": "JOB-1"}
LINE = {"itemId": "ITEM-1", "unitQuantity": 2, "unitOfMeasure": "EA", "unitPrice": "12.5"}


def subs(spark, payloads):
    rows = [(i + 1, None, p if p is None or isinstance(p, str) else json.dumps(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "submission_id bigint, received_at timestamp_ntz, "
                                       "payload string")


def test_last_set_is_numeric_maximum(spark):
    df = spark.createDataFrame([("9",), ("10",), (" 8 ",), ("X1",), (None,), ("",)],
                               "import_set_no string")
    assert last_import_set(df).first().last_set_no == 10


def numbers(store) -> dict:
    return {(r.submission_id, r.position): r.set_no for r in store.orders().collect()}


def test_intake_stream_numbers_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="intake-stream-test-")
    src = os.path.join(base, "in")
    payloads = [{"header": HEADER, "lines": [LINE]},
                {"orders": [{"header": HEADER, "lines": [LINE]}] * 2},
                {"header": {}, "lines": [LINE]}]
    for i, chunk in enumerate([payloads[:2], payloads[2:], payloads[:1]]):
        rows = [(100 * i + j, None, json.dumps(p)) for j, p in enumerate(chunk)]
        spark.createDataFrame(rows, schema_of("submissions")).coalesce(1) \
            .write.parquet(os.path.join(src, f"part={i}"))
    staged = spark.createDataFrame([("41",)], "import_set_no string")
    store, ck = os.path.join(base, "store"), os.path.join(base, "ck")
    for _ in range(2):   # the second run restarts from the checkpoint and adds nothing
        q = start_intake_stream(spark, f"{src}/*", store, ck, staged, available_now=True,
                                max_files_per_trigger=1)
        q.awaitTermination()
    out = intake_outcomes(spark, store).collect()
    assert len(out) == 4
    numbers = sorted(n for r in out if r.accepted
                     for n in range(r.first_set_no, r.last_set_no + 1))
    assert numbers == list(range(42, 42 + len(numbers))) and len(numbers) == 4
