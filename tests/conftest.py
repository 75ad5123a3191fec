"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001 and odd table folders")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="starmart-test-")
    session = local_session(app_name="starmart-tests", cores=4, checkpoint_dir=folder,
                            shuffle_partitions=8)
    yield session
    session.stop()
