"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers import the package from the repository too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def spark():
    from foldline.session import local_session

    session = local_session(cores=4, checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                            shuffle_partitions=8, app="foldline-tests")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
