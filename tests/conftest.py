"""Shared fixtures: a local Spark session and the test tables folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from talentlake.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g", "spark.sql.shuffle.partitions": "8"}
    session = build_session("local[4]", "talentlake-tests", extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="talentlake-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="talentlake-run-")
