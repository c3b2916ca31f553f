"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return str(data_dir / "sf0.01")
