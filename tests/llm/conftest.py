"""Fixtures for the tests of the language-model operators."""

import os

import pytest


@pytest.fixture(scope="session")
def sf_large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
