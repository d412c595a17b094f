"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetscope.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="fleetscope-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="fleetscope-test-", dir="/tmp")
