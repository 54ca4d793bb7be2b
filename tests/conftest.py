from __future__ import annotations

import tempfile

import pytest

from ledgerline.session import build_session
from tests.oracle import data_root, duck


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerline-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g",
                                  "spark.sql.warehouse.dir":
                                      tempfile.mkdtemp(prefix="ledgerline-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def con(root):
    return duck(root)
