from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def no_python_on_executors(monkeypatch):
    """Fails the test if any Python function is prepared to be sent to the executors."""

    def fail_on_call(*args):
        pytest.fail("A Python function was sent to the executors")

    monkeypatch.setattr("pyspark.core.rdd._prepare_for_python_RDD", fail_on_call)
