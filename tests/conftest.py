"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest

from quire.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="quire-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
