"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from grantlake.session import create_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return create_session("local[4]", "grantlake-tests", shuffle_partitions=4,
                          extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="grantlake-ckpt-")})


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def lake_dir(spark) -> str:
    """A fresh lake folder for one test."""
    return tempfile.mkdtemp(prefix="grantlake-lake-")
