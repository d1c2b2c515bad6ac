"""Shared fixtures: one local session, the test-data folder, small helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from fleetspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="fleetspark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path)


def approx(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(b))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
