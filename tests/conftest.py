"""Shared fixtures: one local Spark session with a private checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")


@pytest.fixture(scope="session")
def spark():
    from truckwise.session import build_session

    ckpt = tempfile.mkdtemp(prefix="truckwise-test-")
    session = build_session("local[*]", "truckwise-tests", 8, checkpoint_dir=ckpt, driver_memory="8g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
