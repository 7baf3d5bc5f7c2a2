"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from starloom.session import build_session


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="starloom-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"},
    )
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-tests-"))
    sc.setLogLevel("ERROR")
    yield session
    session.stop()


def table_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, odd ...) under TEST_DATA_DIR."""
    return f"{_data_dir()}/{name}"
