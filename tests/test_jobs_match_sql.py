"""Check that every job with a deterministic result matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from liftwatch.cli import discover_jobs
from liftwatch.settings import SEGMENT_ROWS
from tests.comparing import assert_same_rows, run_sql

JOBS = discover_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {name: get_reference_sql(name) for name in JOBS}


@pytest.fixture(scope="module")
def results(request, spark, small_fleet, odd_fleet):
    """Run the selected jobs concurrently, since query planning dominates the runtime on such small inputs.

    ``odd_fleet`` uses a tiny segment size, so that its large well is split and its skewed keys are salted.
    """
    small_segment_session = spark.newSession()
    small_segment_session.conf.set(SEGMENT_ROWS.key, 40)
    inputs = {
        "small_fleet": (spark, small_fleet),
        "odd_fleet": (small_segment_session, odd_fleet),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_sql
    ]

    def run_job(name: str, fleet: str):
        return JOBS[name](*inputs[fleet]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["fleet"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if REFERENCE_SQL[name]])
@pytest.mark.parametrize("fleet", ["small_fleet", "odd_fleet"])
def test_job_matches_sql(request, results, name, fleet):
    expected = run_sql(REFERENCE_SQL[name], request.getfixturevalue(fleet))
    assert expected.num_rows > 0
    assert_same_rows(results[name, fleet].result(), expected)
