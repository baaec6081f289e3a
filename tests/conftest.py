"""Shared fixtures: one local Spark session and the folder of delivered tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from frames import new_session


@pytest.fixture(scope="session")
def spark():
    session = new_session()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zoneflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]
