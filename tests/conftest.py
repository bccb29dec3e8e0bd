"""Shared fixtures: the Spark session and the test-data folders."""

from __future__ import annotations

import pytest

from comparing import data_root
from sessions import spark

__all__ = ["spark"]


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_root("sf0.01")
