"""Shared session-scoped test fixtures."""

import os

import pytest
from oddsmith.sources.tables import SCHEMAS
from tests.support import write_table


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to the smallest sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables():
    """Return the path to sample tables large enough for model evaluation."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
