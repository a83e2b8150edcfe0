"""Tests that every job with reference SQL returns the same rows as that SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhall.jobs import JOBS
from tallyhall.specifications import get_reference_sql
from tests.support import assert_matches_reference_sql

JOBS_WITH_SPECS = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single small job leaves most cores idle."""

    def compare(job_name: str, source: str) -> None:
        assert_matches_reference_sql(
            JOBS[job_name](spark, source), JOBS[job_name], source
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
