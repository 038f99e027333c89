"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table sets; it must be set.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from eventlens.session import get_session
    ckpt = tempfile.mkdtemp(prefix="eventlens-test-ckpt-")
    session = get_session("eventlens-tests", master="local[8]", shuffle_partitions=8,
                          extra={"spark.checkpoint.dir": ckpt,
                                 "spark.driver.memory": "6g",
                                 "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
